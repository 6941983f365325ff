"""Comparison of projections with players' actual scores.

Both inputs must have a `name_key` column, and box scores also need `fp_tenths`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewright.functions.scoring import MOMENTS, mean_and_stddev, aggregate_moments
from slatewright.operators.game_log import LEAGUE_DAY_KEYS
from slatewright.operators.groups import (
    join_lookup,
    null_safe_join_keys,
    all_groups_fit_task,
)
from slatewright.operators.identity import NAME_KEYS
from slatewright.season import ROSTER_LOOKBACK_DAYS

PLAYER_DAY = (*NAME_KEYS, "game_date")
PICK_ORDER = ("game_date", "name_key", "round_no", "slate_id", "player_id")
# Maximum number of matching box-score lines that a pick fans out to per chunk.
MAX_LINES_PER_CHUNK = 1024
# Approximate cap on picks per task, so that the sort fits in memory.
PICKS_PER_PARTITION = 1_000_000
SALARY_BUCKET_WIDTH = 1000
# The quantile sketch has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def filter_days_with_box_scores(df: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Keep rows whose league and date have at least one box score."""
    return join_lookup(
        df, box_scores.select(*LEAGUE_DAY_KEYS).distinct(), LEAGUE_DAY_KEYS, "left_semi"
    )


def with_actuals(
    projections: DataFrame, box_scores: DataFrame, by_name: bool = False
) -> DataFrame:
    """Add the day's FP as `actual` and `actual_tenths`, and the match count as `n_matches`.

    If players share a name, the highest score is used, so the join never fans out and duplicate
    box-score lines affect only `n_matches`. A player who did not play gets null, not 0.

    Set `by_name` if an upstream join has already partitioned the projections by name. They are then
    joined on name without another shuffle and filtered by date, so candidates per row are bounded
    by the number of days. Box scores are shuffled only once, unless a name has too many rows for
    one task.
    """
    partition_keys = {}
    if by_name and all_groups_fit_task(box_scores, NAME_KEYS):
        partition_keys = null_safe_join_keys(box_scores, NAME_KEYS)
        box_scores = box_scores.repartition(*partition_keys.values()).withColumns(
            partition_keys
        )
    actuals = (
        box_scores.groupBy(*PLAYER_DAY, *partition_keys)
        .agg(F.expr("count(*) AS n_matches"), F.expr("max(fp_tenths) AS actual_tenths"))
        .drop(*partition_keys)
    )
    if by_name:
        same_day = (
            "nvl(datediff(game_date, played) = 0, nvl(game_date, played) IS NULL)"
        )
        actuals = actuals.withColumnRenamed("game_date", "played")
        matched = join_lookup(projections, actuals, NAME_KEYS, where=same_day).drop(
            "played"
        )
    else:
        matched = join_lookup(projections, actuals, PLAYER_DAY)
    return matched.withColumns(
        {
            "n_matches": F.expr("coalesce(n_matches, 0)"),
            "actual": F.expr("actual_tenths / 10"),
        }
    )


def with_all_matching_actuals(
    picks: DataFrame,
    box_scores: DataFrame,
    chunk_size: int = MAX_LINES_PER_CHUNK,
    n_picks: int = 0,
) -> DataFrame:
    """Add the day's `actual` FP, with one row per matching box-score line, sorted by day and name.

    Each name's lines are counted per score and split into chunks, so the join adds one small array
    per pick and chunk. These rows are repartitioned before being exploded, and the final sort is
    range-partitioned on the exploded rows. This avoids skew even if a pick has millions of matches.

    If picks have a `rounds` array, it is exploded just before the sort. Pass `n_picks`, if known,
    to give the sort enough partitions to avoid spilling.
    """
    score_window = Window.partitionBy(*PLAYER_DAY).orderBy("fp_tenths")
    chunk_expr = f"explode(sequence((last - count + 1) DIV {chunk_size}, last DIV {chunk_size})) AS run"
    score_range_expr = f"""struct(
        fp_tenths / 10 AS actual, greatest(last - count + 1, run * {chunk_size}) AS first_line,
        least(last, (run + 1) * {chunk_size} - 1) AS last_line)"""
    scores = (
        box_scores.groupBy(*PLAYER_DAY, "fp_tenths")
        .count()
        .withColumn("last", F.sum("count").over(score_window) - 1)
        .selectExpr("*", chunk_expr)
        .groupBy(*PLAYER_DAY, "run")
        .agg(F.expr(f"collect_list({score_range_expr}) AS scores"))
    )
    # An explicit count stops AQE from coalescing partitions that are small only before the explode.
    n_partitions = int(picks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(n_partitions, n_picks // PICKS_PER_PARTITION + 1)
    pick_exprs = [
        "explode(rounds) AS round_no" if name == "rounds" else name
        for name in picks.columns
    ]
    return (
        join_lookup(picks, scores, PLAYER_DAY)
        .repartition(
            n_partitions, *(name for name in PICK_ORDER if name in picks.columns), "run"
        )
        .selectExpr(*picks.columns, "inline_outer(scores)")
        .selectExpr(
            *picks.columns,
            "actual",
            "explode_outer(sequence(first_line, last_line)) AS n",
        )
        .selectExpr(*pick_exprs, "actual", "n")
        .repartitionByRange(n_partitions, *PICK_ORDER, "n")
        .sortWithinPartitions(*PICK_ORDER, "n")
        .drop("n")
    )


def with_rolling_stats(
    projections: DataFrame, box_scores: DataFrame, days: int = ROSTER_LOOKBACK_DAYS
) -> DataFrame:
    """Add `n_games`, `mean_fp` and `std_fp` over the prior `days`, and the projection z-score `z`.

    The window runs over daily aggregates per player rather than individual box-score lines.
    """
    daily_stats = box_scores.groupBy(*PLAYER_DAY).agg(*aggregate_moments())
    projection_keys = projections.selectExpr(*PLAYER_DAY, "true AS asked").distinct()
    lookback_window = (
        Window.partitionBy(*NAME_KEYS)
        .orderBy(F.unix_date("game_date"))
        .rangeBetween(-days, -1)
    )
    rolling_stats = (
        daily_stats.unionByName(projection_keys, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(lookback_window) for name in MOMENTS})
        .filter("asked")
        .withColumns(mean_and_stddev())
        .selectExpr(*PLAYER_DAY, "coalesce(n_games, 0) AS n_games", "mean_fp", "std_fp")
    )
    return join_lookup(projections, rolling_stats, PLAYER_DAY).selectExpr(
        "*", "try_divide(fp - mean_fp, std_fp) AS z"
    )


def compute_error_metrics(matched: DataFrame, *keys: str) -> DataFrame:
    """Compute the bias, MAE and RMSE of `fp` over players who played."""
    return (
        matched.filter("fp IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_projected"),
            F.expr("count(actual) AS n_scored"),
            F.expr("avg(actual - fp) AS bias"),
            F.expr("avg(abs(actual - fp)) AS mae"),
            F.expr("sqrt(avg((actual - fp) * (actual - fp))) AS rmse"),
        )
    )


def quantiles_by_salary(matched: DataFrame) -> DataFrame:
    """Compute the approximate p10, p50 and p90 of `actual` per position and salary bucket."""
    quantiles = f"percentile_approx(actual, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})"
    return (
        matched.dropna(subset=["salary", "actual"])
        .groupBy("pos", F.expr(f"int(floor(salary / {SALARY_BUCKET_WIDTH})) AS band"))
        .agg(F.expr("count(*) AS n_rows"), F.expr(f"{quantiles} AS q"))
        .selectExpr(
            "pos", "band", "n_rows", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
        )
    )
