"""Validation and summaries of saved lineups. A lineup is keyed by `slate_id` and `round_no`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.operators.groups import join_lookup
from slatewright.rules import DEFAULT_RULES, Rules
from slatewright.session import checkpoint

LINEUP_KEYS = ("slate_id", "round_no")
SLATE_PLAYER_KEYS = ("slate_id", "player_id")
# Number of consecutive lineups of a slate that one task compares with the others.
LINEUPS_PER_BLOCK = 64
# Number of consecutive rounds of a player's picks that are packed into one row.
PACKED_ROUNDS = 32


def deduplicate_picks(picks: DataFrame) -> DataFrame:
    """Return each lineup's distinct players. Null players are kept to preserve empty lineups."""
    return picks.select(*LINEUP_KEYS, "player_id").distinct()


def collect_pick_rounds(picks: DataFrame) -> DataFrame:
    """Pack picks that differ only in `round_no` into `rounds` arrays, one per `PACKED_ROUNDS` rounds.

    Counting per round is a plain hash aggregation, whereas collecting a list would sort all picks.
    """
    group_cols = picks.drop("round_no").columns
    offsets = range(PACKED_ROUNDS)
    offset_sql = f"pmod(round_no, {PACKED_ROUNDS})"
    round_counts = picks.groupBy(
        *group_cols, F.expr(f"round_no - {offset_sql} AS first_round")
    ).agg(*(F.expr(f"count_if({offset_sql} = {n}) AS n_{n}") for n in offsets))
    rounds_sql = ", ".join(
        f"array_repeat(first_round + {n}, int(n_{n}))" for n in offsets
    )
    return round_counts.selectExpr(
        *(
            name if name in group_cols else f"concat({rounds_sql}) AS rounds"
            for name in picks.columns
        )
    )


def validate_lineups(
    picks: DataFrame, pool: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate each lineup against the player `pool`, the position quotas and the salary cap."""
    quota_condition = " AND ".join(
        f"count_if(pos = '{pos}') = {n}" for pos, n in rules.quotas.items()
    )
    return (
        picks.join(pool, list(SLATE_PLAYER_KEYS), "left")
        .groupBy(*LINEUP_KEYS)
        .agg(
            F.expr("count(player_id) AS n_players"),
            F.expr("count(player_id) - count(salary) AS n_unknown"),
            F.expr("coalesce(sum(salary), 0) AS total_salary"),
            F.expr(
                f"count(player_id) = {rules.size} AND {quota_condition} AS quota_ok"
            ),
        )
        .selectExpr("*", f"total_salary <= {rules.cap} AS cap_ok")
        .selectExpr("*", "quota_ok AND cap_ok AND n_unknown = 0 AS valid")
    )


def compute_exposure(picks: DataFrame) -> DataFrame:
    """Compute each player's lineup count, first round and share of the slate's lineups."""
    slate_counts = picks.groupBy("slate_id").agg(
        F.expr("count(DISTINCT round_no) AS n_entered")
    )
    player_counts = (
        picks.filter("player_id IS NOT NULL")
        .groupBy(*SLATE_PLAYER_KEYS)
        .agg(F.expr("count(*) AS n_lineups"), F.expr("min(round_no) AS first_round"))
    )
    return join_lookup(player_counts, slate_counts, ["slate_id"]).selectExpr(
        "* EXCEPT (n_entered)", "n_lineups / n_entered AS exposure"
    )


def compute_overlap(picks: DataFrame) -> DataFrame:
    """Count the players in the intersection and union of each pair of lineups in a slate.

    The output is inherently quadratic. The self-join is done in blocks, so that a slate with very
    many lineups is distributed across many tasks.
    """
    pair_keys = ["slate_id", "round_a", "round_b"]
    picks_a, picks_b = (
        picks.withColumnRenamed("round_no", name) for name in pair_keys[1:]
    )
    shared_counts = (
        picks_a.join(picks_b, list(SLATE_PLAYER_KEYS))
        .filter("round_a < round_b")
        .groupBy(*pair_keys)
        .count()
    )
    sizes = picks.groupBy(*LINEUP_KEYS).agg(F.expr("count(player_id) AS size"))
    sizes_a = sizes.selectExpr("slate_id", "round_no AS round_a", "size AS size_a")
    sizes_b = sizes.selectExpr(
        "slate_id",
        "round_no AS round_b",
        "size AS size_b",
        f"round_no div {LINEUPS_PER_BLOCK} AS block",
    )
    return (
        sizes_a.join(sizes_b.select("slate_id", "block").distinct(), "slate_id")
        .join(sizes_b.hint("merge"), ["slate_id", "block"])
        .filter("round_a < round_b")
        .join(shared_counts.hint("merge"), pair_keys, "left")
        .selectExpr(
            *pair_keys, "coalesce(count, 0) AS n_shared", "size_a + size_b AS sizes"
        )
        .selectExpr(*pair_keys, "n_shared", "sizes - n_shared AS n_either")
        .selectExpr("*", "n_shared = n_either AS identical")
    )


def compute_lineup_totals(scored_picks: DataFrame) -> DataFrame:
    """Compute each lineup's player count, absent player count, and projected and actual FP."""
    return scored_picks.groupBy(*LINEUP_KEYS).agg(
        F.expr("count(*) AS n_players"),
        F.expr("count_if(actual_tenths IS NULL) AS n_absent"),
        F.expr("coalesce(sum(fp), 0) AS projected"),
        F.expr("coalesce(sum(actual_tenths), 0) / 10 AS actual"),
    )


def with_lineup_rank(lineups: DataFrame) -> DataFrame:
    """Add `place`, the rank within the slate, to `compute_lineup_totals` output. Ties share a rank.

    Only a slate's distinct scores are ranked, so the window stays small at any lineup count.
    """
    lineups = checkpoint(lineups)
    cumulative_count = "sum(count) OVER (PARTITION BY slate_id ORDER BY actual DESC)"
    ranks = (
        lineups.groupBy("slate_id", "actual")
        .count()
        .selectExpr(
            "slate_id", "actual", f"int({cumulative_count} - count + 1) AS place"
        )
    )
    return join_lookup(lineups, ranks, ["slate_id", "actual"])


def summarize_portfolios(lineups: DataFrame) -> DataFrame:
    """Summarize `compute_lineup_totals` output as each slate's first, best and mean lineup scores."""
    return lineups.groupBy("slate_id").agg(
        F.expr("min_by(actual, round_no) AS first_actual"),
        F.expr("max(actual) AS best_actual"),
        F.expr("min_by(round_no, struct(-actual, round_no)) AS best_round"),
        F.expr("avg(actual) AS mean_actual"),
        F.expr("avg(projected) AS mean_projected"),
    )
