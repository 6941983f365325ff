"""Monte Carlo simulation of lineup score distributions, based on each player's recent games.

Sampling is stratified: each of a player's scores is allocated a proportional share of the
scenarios, and only their order is random. This is more precise than simple random sampling, and it
bounds the data shuffled per player by the scenario count, however many stat lines share their name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.functions.scoring import to_millionths
from slatewright.operators.groups import join_lookup, map_groups, build_output_schema
from slatewright.operators.identity import NAME_KEYS
from slatewright.season import ROSTER_LOOKBACK_DAYS

# Enough scenarios to keep the standard error of an estimated probability at or below 0.004.
N_SCENARIOS = 1 << 14
QUANTILES = {"p10": 0.1, "p90": 0.9}
OUTCOMES_SCHEMA = "mean_fp double, outcomes array<struct<score: bigint, draws: bigint>>"


def with_outcomes(
    players: DataFrame, lines: DataFrame, n_scenarios: int = N_SCENARIOS
) -> DataFrame:
    """Add each player's exact `mean_fp` and `outcomes`, an array of `score` (millionths) and `draws`.

    Both are computed from the deduplicated `lines` of the previous 28 days, weighted equally. A
    player with no lines in that window scores their `fp` in every scenario.
    """
    daily_counts = (
        lines.dropna(subset="game_date")
        .groupBy(*NAME_KEYS, "game_date", "fp_tenths")
        .count()
    )
    game_struct = (
        "struct(bigint(fp_tenths) AS tenths, unix_date(game_date) AS played, count)"
    )
    careers = daily_counts.groupBy(*NAME_KEYS).agg(
        F.expr(f"sort_array(collect_list({game_struct})) AS career")
    )
    schema = build_output_schema(players, players.columns, OUTCOMES_SCHEMA)

    def add_recent_outcomes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcome_columns = _compute_recent_outcomes(
                batch["game_date"], batch["career"], n_scenarios
            )
            yield pa.record_batch(
                [*batch.columns[:-1], *outcome_columns], names=schema.names
            )

    distributions = join_lookup(players, careers, NAME_KEYS).mapInArrow(
        add_recent_outcomes, schema
    )
    default_outcome = F.struct(
        to_millionths("fp").alias("score"), F.expr(f"{n_scenarios}L AS draws")
    )
    return distributions.withColumns(
        {
            "mean_fp": F.coalesce("mean_fp", to_millionths("fp") / 1e6),
            "outcomes": F.coalesce("outcomes", F.array(default_outcome)),
        }
    )


def simulate_lineups(players: DataFrame, seed: int = 0) -> DataFrame:
    """Return the exact `mean_total`, the `QUANTILES` and `p_best` per slate and `round_no`.

    `players` is the output of `with_outcomes`, with one row per player and slate and the `rounds`
    that selected them, so the number of lineups bounds each slate's size. Within a scenario, a
    player has the same score in all of a slate's lineups, and ties go to the earliest round.
    Results are independent of row order and partitioning.
    """
    metric_fields = ", ".join(
        f"{name} double" for name in ("mean_total", *QUANTILES, "p_best")
    )
    schema = build_output_schema(
        players, ["slate_id"], f"round_no int, {metric_fields}"
    )

    def simulate_batch(table: pa.Table, slate_idx: np.ndarray) -> Iterator[pa.Table]:
        rounds, round_offsets = _flatten_with_offsets(table["rounds"])
        (scores, score_offsets), (draws, _) = _flatten_with_offsets(
            table["score"]
        ), _flatten_with_offsets(table["draws"])
        pick_rows = np.arange(len(table)).repeat(np.diff(round_offsets))
        means = table["mean_fp"].to_numpy()
        slate_offsets = np.searchsorted(slate_idx, np.arange(slate_idx[-1] + 2))
        results = []
        for start, end in pairwise(slate_offsets):
            pick_slice = slice(*round_offsets[[start, end]])
            score_slice = slice(score_offsets[start], score_offsets[end])
            lineup_idx = rounds[pick_slice] - 1
            player_idx = pick_rows[pick_slice]
            selections = np.zeros((lineup_idx.max() + 1, end - start), np.int64)
            np.add.at(selections, (lineup_idx, player_idx - start), 1)
            offsets = score_offsets[start : end + 1] - score_offsets[start]
            estimates = _simulate_slate(
                selections, scores[score_slice], draws[score_slice], offsets, seed
            )
            labels = np.full(len(selections), start), np.arange(
                1, len(selections) + 1, dtype=np.int32
            )
            results.append(
                (*labels, np.bincount(lineup_idx, means[player_idx]), *estimates)
            )
        row_indices, *columns = map(np.concatenate, zip(*results))
        yield pa.table([table["slate_id"].take(row_indices), *columns], schema.names)

    columns = (
        "slate_id",
        "player_id",
        "rounds",
        "mean_fp",
        "outcomes.score",
        "outcomes.draws",
    )
    return map_groups(
        players.select(*columns),
        ["slate_id"],
        simulate_batch,
        schema,
        order=["player_id"],
    )


def _compute_recent_outcomes(
    as_of_dates: pa.Array, careers: pa.Array, n_scenarios: int
) -> list[pa.Array]:
    """Compute the `OUTCOMES_SCHEMA` columns as of each date, or nulls if there are no recent games.

    The games in each career must be sorted by score.
    """
    parent_idx, row_indices = pc.list_parent_indices(careers).to_numpy(), np.arange(
        len(careers) + 1
    )
    tenths, game_dates, counts = (
        field.to_numpy() for field in careers.flatten().flatten()
    )
    age_days = (
        as_of_dates.cast(pa.int32()).to_numpy(zero_copy_only=False)[parent_idx]
        - game_dates
    )
    parent_idx, tenths, counts = (
        x[(age_days >= 1) & (age_days <= ROSTER_LOOKBACK_DAYS)]
        for x in (parent_idx, tenths, counts)
    )
    group_starts = np.flatnonzero(
        np.diff(parent_idx, prepend=-1) | np.diff(tenths, prepend=0)
    )
    parent_idx, tenths, counts = (
        parent_idx[group_starts],
        tenths[group_starts],
        np.add.reduceat(counts, group_starts),
    )

    prefix_sums = np.append(0, counts.cumsum())
    count_offsets = prefix_sums[np.searchsorted(parent_idx, row_indices)]
    n_games = np.diff(count_offsets)
    cum_counts = prefix_sums[1:] - count_offsets[parent_idx]
    bounds = (
        np.array([cum_counts - counts, cum_counts]) * n_scenarios
        + n_games[parent_idx] // 2
    ) // n_games[parent_idx]
    sampled_idx = np.flatnonzero(draws := bounds[1] - bounds[0])
    structs = pa.StructArray.from_arrays(
        [tenths[sampled_idx] * 100_000, draws[sampled_idx]], ["score", "draws"]
    )
    offsets = np.searchsorted(parent_idx[sampled_idx], row_indices).astype(np.int32)
    null_mask = n_games == 0
    means = (
        np.bincount(parent_idx, tenths * counts.astype(float), len(n_games))
        / np.maximum(n_games, 1)
        / 10
    )
    outcomes = pa.ListArray.from_arrays(offsets, structs, mask=pa.array(null_mask))
    return [pa.array(means, mask=null_mask), outcomes]


def _flatten_with_offsets(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and each list's start offset. The last offset is the total length."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.append(0, lengths.cumsum())


def _simulate_slate(
    selections: np.ndarray,
    scores: np.ndarray,
    draws: np.ndarray,
    offsets: np.ndarray,
    seed: int,
) -> list[np.ndarray]:
    """Estimate the `QUANTILES` and `p_best` for each row of the lineup-by-player matrix `selections`.

    A lineup total is the sum of its players' minimum scores plus a number of steps of a common
    unit. Step counts are small integers that floats represent exactly, so one matrix product gives
    all totals. Their low-order bits encode a tie-break rank, so a plain max identifies the winner.
    """
    n_rounds = len(selections)
    n_scenarios = int(draws[: offsets[1]].sum())
    min_scores = np.minimum.reduceat(scores, offsets[:-1])
    score_deltas = scores - min_scores.repeat(np.diff(offsets))
    unit = max(np.gcd.reduce(score_deltas), 1)
    base_totals = selections @ min_scores
    step_range = (
        int(
            (selections @ np.maximum.reduceat(score_deltas, offsets[:-1])).max() // unit
        )
        + 1
    )
    (base_steps, remainders), radix = (
        np.divmod(base_totals, unit),
        1 << n_rounds.bit_length(),
    )
    tiebreak_rank = np.argsort(np.lexsort((-np.arange(n_rounds), remainders)))
    bias = (
        np.maximum(base_steps - base_steps.max(), -step_range) * radix + tiebreak_rank
    )

    dtype = np.float32 if step_range * radix < 1 << 24 else np.float64
    steps = (score_deltas // unit).astype(dtype)
    varying_players = np.flatnonzero(np.diff(offsets) > 1)
    samples = np.empty((len(varying_players) + 1, n_scenarios), dtype)
    for row, player_idx in zip(samples, varying_players.tolist()):
        score_slice = slice(offsets[player_idx], offsets[player_idx + 1])
        order = _scenario_permutation(seed, player_idx, n_scenarios)
        steps[score_slice].repeat(draws[score_slice]).take(order, out=row, mode="wrap")
    samples[-1] = 1
    totals = (
        np.column_stack([selections[:, varying_players] * radix, bias]).astype(dtype)
        @ samples
    )

    wins = np.bincount(totals.max(0).astype(np.int64) & (radix - 1), minlength=n_rounds)
    quantiles = []
    for probability in QUANTILES.values():
        totals.partition(rank := math.ceil(probability * n_scenarios) - 1)
        quantiles.append(
            (base_totals + (totals[:, rank].astype(np.int64) - bias) // radix * unit)
            / 1e6
        )
    return [*quantiles, wins[tiebreak_rank] / n_scenarios]


@lru_cache(256)
def _scenario_permutation(seed: int, place: int, n_scenarios: int) -> np.ndarray:
    """Return the scenario permutation for the player at index `place` in a slate.

    Permutations must be independent within a slate, but can be reused across slates.
    """
    return np.random.default_rng([seed, place]).permutation(n_scenarios)
