"""Exact lineup optimization for any number of player pools.

Each row needs `pos`, `salary` and a player id that is unique within its pool.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.functions.scoring import to_millionths
from slatewright.operators.groups import (
    map_groups,
    build_output_schema,
    top_n_per_group,
)
from slatewright.operators.knapsack import best_lineups
from slatewright.rules import DEFAULT_RULES, Rules
from slatewright.session import checkpoint


def pick_lineups(
    pools: DataFrame,
    keys: Sequence[str] = ("slate_id",),
    *,
    player: str = "player_id",
    value: Column | None = None,
    rules: Rules = DEFAULT_RULES,
    n_lineups: int = 1,
    sweep: Mapping[str, Sequence[int]] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return each pool's selected rows with a 1-based `round_no`. Infeasible pools yield no rows.

    Each round maximizes the total `value`, an integer that defaults to `fp` in millionths, and
    then discounts the selected players. Ties are broken by lower salary, then by smaller ids.
    `sweep` solves every pool once per listed `cap` or `decay_pct` and adds that column. If
    `packed` is true, each selected row is returned once, with an array of its `rounds`.

    Values must sum exactly in 64 bits. A player below the safe range is never selected, and one
    above it leaves their pool without a lineup. `check_feasibility` reports both cases.
    """
    sweep = sweep or {}
    variants = [
        replace(rules, **dict(zip(sweep, params)))
        for params in product(*sweep.values())
    ]
    scored = pools.withColumn(
        "worth", _bound_value(to_millionths("fp") if value is None else value, rules)
    )
    within_cap = f"salary <= {max(variant.cap for variant in variants)}"
    candidates = _prune_candidates(
        _filter_eligible(scored, rules, "worth").filter(within_cap),
        keys,
        player,
        max(rules.quotas.values()) * n_lineups,
    )
    input_cols = pools.columns

    def solve(table: pa.Table, pool_ids: np.ndarray) -> Iterator[pa.Table]:
        for variant in variants:
            picks = list(islice(_solve_rounds(table, pool_ids, variant), n_lineups))
            for rows, rounds in (
                _iter_picks_by_player(picks) if packed else _iter_picks_by_round(picks)
            ):
                sweep_values = [
                    np.full(len(rows), getattr(variant, name), np.int32)
                    for name in sweep
                ]
                columns = table.select(input_cols).take(rows).columns
                yield pa.table([*columns, *sweep_values, rounds], schema.names)

    extra_fields = [
        *(f"{name} int" for name in sweep),
        "rounds array<int>" if packed else "round_no int",
    ]
    schema = build_output_schema(pools, input_cols, ", ".join(extra_fields))
    return map_groups(candidates, keys, solve, schema, order=["position", player])


def pick_fallback_lineups(
    pools: DataFrame, keys: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each player in a pool's best lineup, return the best one without them and the FP lost.

    Both are null if no lineup is feasible without that player.
    """
    scored = _filter_eligible(
        pools.withColumn("worth", _bound_value(to_millionths("fp"), rules)),
        rules,
        "worth",
    )
    candidates = _prune_candidates(
        scored, keys, "player_id", max(rules.quotas.values()) + 1
    )
    candidates = checkpoint(candidates.select(*pools.columns))
    lineup_aggs = (
        F.expr("sort_array(collect_list(player_id)) AS player_ids"),
        F.sum(to_millionths("fp")).alias("total"),
    )
    best = pick_lineups(candidates, keys, rules=rules).groupBy(*keys).agg(*lineup_aggs)
    scenario_exprs = ("total AS best_total", "explode(player_ids) AS scratched_id")
    scenarios = checkpoint(best.selectExpr(*keys, *scenario_exprs))
    scenario_keys = [*keys, "scratched_id"]
    scenario_pools = candidates.join(
        scenarios.select(*scenario_keys).hint("merge"), list(keys)
    )
    fallbacks = pick_lineups(
        scenario_pools.filter("player_id != scratched_id"), scenario_keys, rules=rules
    )
    return scenarios.join(
        fallbacks.groupBy(*scenario_keys).agg(*lineup_aggs), scenario_keys, "left"
    ).selectExpr(*scenario_keys, "player_ids", "(best_total - total) / 1e6 AS fp_lost")


def check_feasibility(
    pools: DataFrame, keys: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each pool's status: `ok`, `short` (too few players at a position) or `over_cap`.

    An otherwise feasible pool is `fp_out_of_range` if it has a player with hundreds of billions
    of FP, or requires one with an equally large negative value.
    """
    is_eligible = _is_eligible(rules, "fp")
    value = _bound_value(to_millionths("fp"), rules)
    exceeds_max_value = (
        is_eligible & (F.col("salary") <= rules.cap) & (value > _max_safe_value(rules))
    )
    pool_stats = pools.groupBy(*keys).agg(
        F.expr("count(*) AS n_players"),
        F.count_if(is_eligible).alias("n_eligible"),
        F.bool_or(exceeds_max_value).alias("absurd"),
    )

    def min_salary_expr(condition: str) -> Column:
        salaries_sql = "sort_array(collect_list(salary) FILTER (WHERE position = {} AND {}))".format
        slots = [
            (p, n)
            for p, quota in enumerate(rules.quotas.values())
            for n in range(quota)
        ]
        return F.expr(
            " + ".join(
                f"bigint(get({salaries_sql(p, condition)}, {n}))" for p, n in slots
            )
        )

    players = _filter_eligible(pools, rules, "fp").withColumn(
        "in_range", value.isNotNull()
    )
    group_keys = [*keys, "position", "in_range"]
    max_quota = max(rules.quotas.values())
    cheapest = top_n_per_group(players, group_keys, ["salary"], max_quota).groupBy(
        *keys
    )
    cheapest = cheapest.agg(
        min_salary_expr("true").alias("min_salary"),
        min_salary_expr("in_range").alias("min_in_range"),
    )
    return pool_stats.join(cheapest, list(keys), "left").selectExpr(
        "* EXCEPT (absurd, min_in_range)",
        f"""CASE WHEN min_salary IS NULL THEN 'short'
                 WHEN min_salary > {rules.cap} THEN 'over_cap'
                 WHEN absurd IS NOT TRUE AND min_in_range <= {rules.cap} THEN 'ok'
                 ELSE 'fp_out_of_range' END AS status""",
    )


def pivot_lineups(
    picks: DataFrame, keys: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot to one row per lineup, with a player id column for each roster slot, such as `pg_1`."""
    slot_exprs = (
        f"sort_array(collect_list(player_id) FILTER (WHERE pos = '{pos}'))[{n}]"
        f" AS `{pos.lower()}_{n + 1}`"
        for pos, quota in rules.quotas.items()
        for n in range(quota)
    )
    return picks.groupBy(*keys, "round_no").agg(
        *map(F.expr, slot_exprs),
        (F.sum(to_millionths("fp")) / 1e6).alias("total_fp"),
        F.expr("sum(salary) AS total_salary"),
    )


def compute_portfolio_diversity(picks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each portfolio's distinct lineup and player counts, max picks per player and mean FP.

    `picks` must be packed. Two rounds have the same lineup if they contain the same players.
    """
    lineups = "transform(sequence(1, n_rounds), n -> transform(players, p -> array_contains(p, n)))"
    return (
        picks.repartition(*keys)
        .groupBy(*keys, "player_id")
        .agg(
            F.expr("flatten(collect_list(rounds)) AS rounds"),
            F.expr("sum(fp * size(rounds)) AS fp"),
        )
        .groupBy(*keys)
        .agg(
            F.expr(
                "collect_list(rounds) FILTER (WHERE player_id IS NOT NULL) AS players"
            ),
            F.expr("max(array_max(rounds)) AS n_rounds"),
            F.expr("bigint(max(size(rounds))) AS max_picks"),
            F.expr("sum(fp) AS fp"),
        )
        .selectExpr(
            *keys,
            f"bigint(size(array_distinct({lineups}))) AS n_lineups",
            "bigint(size(players)) AS n_players",
            "max_picks",
            "fp / n_rounds AS mean_fp",
        )
    )


def _iter_picks_by_round(
    picks: list[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for round_no, rows in enumerate(picks, 1):
        yield rows, np.full(len(rows), round_no, np.int32)


def _iter_picks_by_player(
    picks: list[np.ndarray],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    if picks:
        rows, rounds = map(np.concatenate, zip(*_iter_picks_by_round(picks)))
        players, n_picks = np.unique(rows, return_counts=True)
        offsets = np.append(0, n_picks.cumsum()).astype(np.int32)
        yield players, pa.ListArray.from_arrays(
            offsets, rounds[np.argsort(rows, kind="stable")]
        )


def _solve_rounds(
    table: pa.Table, pool_ids: np.ndarray, rules: Rules
) -> Iterator[np.ndarray]:
    """Yield each round's selected row indices across all pools, then discount their values."""
    position, salary, value = (
        table[name].to_numpy().astype(np.int64)
        for name in ("position", "salary", "worth")
    )
    cap = np.full(pool_ids[-1] + 1, rules.cap)
    quotas = list(rules.quotas.values())
    exceeds_max_value = value > _max_safe_value(rules)
    (
        salary[np.isin(pool_ids, pool_ids[exceeds_max_value & (salary <= rules.cap)])],
        value[exceeds_max_value],
    ) = (rules.cap + 1, 0)
    while True:
        picks = best_lineups(pool_ids, position, salary, value, cap, quotas).ravel()
        yield picks
        # Equivalent to value * decay_pct // 100, but cannot overflow.
        hundreds, remainder = np.divmod(value[picks], 100)
        value[picks] = hundreds * rules.decay_pct + remainder * rules.decay_pct // 100


def _max_safe_value(rules: Rules) -> int:
    """Return the largest player value for which lineup totals and their differences fit in int64."""
    return (2**62 - 1) // rules.size


def _bound_value(value: Column, rules: Rules) -> Column:
    """Null out values below the safe range, and clamp those above it to the maximum plus one."""
    max_value = _max_safe_value(rules)
    return F.when(value >= -max_value, F.least(value, F.lit(max_value + 1)))


def _is_eligible(rules: Rules, value: str) -> Column:
    return F.col("pos").isin(*rules.quotas) & F.expr(
        f"{value} IS NOT NULL AND salary >= 0"
    )


def _filter_eligible(pools: DataFrame, rules: Rules, value: str) -> DataFrame:
    position = F.array_position(F.lit(list(rules.quotas)), F.col("pos")).cast("int") - 1
    return pools.filter(_is_eligible(rules, value)).withColumn("position", position)


def _prune_candidates(
    pools: DataFrame, keys: Sequence[str], player: str, max_picks: int
) -> DataFrame:
    """Drop players who can never be selected, so that pool size is bounded by the rules alone.

    All rounds combined make at most `max_picks` picks per position. If that many better players
    share a player's position and salary, one of them is always undiscounted and available. Under
    the standard rules this leaves at most 250 players per salary, regardless of the input size.
    """
    group_keys = [*keys, "position", "salary"]
    return top_n_per_group(
        pools, group_keys, [F.desc("worth"), player], max_picks
    ).drop("rank")
