"""Offensive and defensive ratings adjusted for opponent strength.

`games` has `offense`, `defense` and the offense's `score`. Each group of `keys` is rated
independently. Ratings are initialized to mean scores, and each round updates a rating by half the
mean error of its games, where a game's error is 2 * score - ortg - drtg.

A group that fits in one task runs all its rounds there after a single shuffle. Larger groups are
iterated with distributed joins. Splitting groups by size scans `games` twice, so it should come
from a table or a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.functions.dates import date_spine
from slatewright.operators import game_joins
from slatewright.operators.game_arrays import GameArrays
from slatewright.operators.groups import (
    TASK_ROWS,
    join_lookup,
    dispatch_by_group_size,
    map_groups,
    build_output_schema,
)
from slatewright.season import ALL_DAYS, RATING_LOOKBACK_DAYS, SEASON_START, Days
from slatewright.session import materialize_as_parquet

# Iteration limits for point and FP ratings. Point ratings stop early once a group's residual is
# below the tolerance.
POINT_ROUNDS = 50
POINT_RESIDUAL_TOLERANCE = 1.0
FANTASY_ROUNDS = 20

_TEAM_COLUMNS = """
    team string, n_for bigint, mean_scored double, ortg double,
    n_against bigint, mean_allowed double, drtg double"""


def get_window_date_range(
    as_of: Days | date,
    lookback: int = RATING_LOOKBACK_DAYS,
    season_start: date = SEASON_START,
) -> Days:
    """Return the range of game dates covered by the lookback windows of the `as_of` dates."""
    days = Days.of(as_of).shifted(-lookback, 0)
    return Days(max(days.first or season_start, season_start), days.last)


def explode_daily_windows(
    games: DataFrame,
    as_of: Days | date = ALL_DAYS,
    lookback: Column | int = RATING_LOOKBACK_DAYS,
) -> DataFrame:
    """Repeat each row for every requested `as_of` date from `game_date` to `lookback` days later."""
    as_of_range = Days.of(as_of)
    start_date = F.greatest("game_date", F.lit(as_of_range.first))
    end_date = F.least(F.date_add("game_date", lookback), F.lit(as_of_range.last))
    return games.withColumn("as_of", F.explode(date_spine(start_date, end_date)))


def compute_team_means(games: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each team's game count and unadjusted mean score on offense and on defense."""
    sides = game_joins.compute_side_means(games, keys).selectExpr("*", "mean AS rating")
    return _pivot_sides_by_team(sides, keys).drop("ortg", "drtg")


def compute_adjusted_ratings(
    games: DataFrame,
    keys: Sequence[str],
    n_rounds: int,
    tolerance: float = 0.0,
    task_rows: int = TASK_ROWS,
    together: bool = False,
) -> DataFrame:
    """Return the `compute_team_means` columns plus opponent-adjusted `ortg` and `drtg`.

    Iteration stops after `n_rounds`, or once a group's residual (twice the sum of its absolute
    errors) is below `tolerance`. A side with no games gets nulls. Set `together` to skip the
    shuffle when each group fits in one task and is already co-located in one partition.
    """
    return _compute_ratings(
        games,
        keys,
        task_rows,
        lambda arrays: next(islice(arrays.rounds(tolerance), n_rounds, None))[0],
        lambda large: next(
            islice(game_joins.rounds(large, keys, tolerance), n_rounds, None)
        ),
        together,
    )


def compute_converged_ratings(
    games: DataFrame, keys: Sequence[str], task_rows: int = TASK_ROWS
) -> DataFrame:
    """Compute the ratings that `compute_adjusted_ratings` converges to.

    The best-fit solution is not unique. Conjugate gradient, initialized at the means and
    preconditioned by the game counts, searches the same subspace as the iterative updates. It
    therefore reaches the same solution, in about the square root of the number of passes.
    """
    return _compute_ratings(
        games,
        keys,
        task_rows,
        GameArrays.limit,
        lambda large: game_joins.limit(large, keys),
    )


def trace_convergence(
    games: DataFrame, keys: Sequence[str], n_rounds: int, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return the `residual` and the largest rating change per group and 0-based `round_no`."""

    def solve(table: pa.Table, group_ids: np.ndarray) -> Iterator[pa.Table]:
        arrays = GameArrays(table, group_ids)
        groups = np.arange(group_ids[-1] + 1)
        group_offsets = 2 * np.searchsorted(arrays.team_group, groups)
        prev_rating = np.nan
        for round_no, (rating, residual) in zip(range(n_rounds + 1), arrays.rounds(0)):
            max_change = np.maximum.reduceat(
                np.abs(rating - prev_rating), group_offsets
            )
            prev_rating = rating
            yield pa.table(
                {
                    **arrays.keys_of(groups, keys),
                    "round_no": np.full(len(groups), round_no, np.int32),
                    "residual": residual,
                    "max_change": pa.array(max_change, from_pandas=True),
                }
            )

    def process_small_groups(small: DataFrame) -> DataFrame:
        schema = build_output_schema(
            small, keys, "round_no int, residual double, max_change double"
        )
        return map_groups(small, keys, solve, schema)

    def process_large_groups(large: DataFrame) -> DataFrame:
        iterations = zip(
            range(n_rounds + 1),
            game_joins.rounds(materialize_as_parquet(large), keys, 0),
        )
        return (
            reduce(
                DataFrame.union,
                (sides.selectExpr("*", f"{n} AS round_no") for n, sides in iterations),
            )
            .groupBy(*keys, "round_no")
            .agg(F.expr("sum(misfit) AS residual"), F.expr("max(change) AS max_change"))
        )

    return dispatch_by_group_size(
        _select_game_columns(games, keys),
        keys,
        task_rows,
        process_small_groups,
        process_large_groups,
    )


def find_connected_components(
    games: DataFrame, keys: Sequence[str], task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return each team's connected `component` in the game graph and its size, `n_teams`.

    A component is identified by its smallest team code.
    """

    def solve(table: pa.Table, group_ids: np.ndarray) -> Iterator[pa.Table]:
        arrays = GameArrays(table, group_ids)
        root = arrays.roots()
        yield pa.table(
            {
                **arrays.keys_of(arrays.team_group, keys),
                "team": arrays.codes,
                "component": arrays.codes.take(root),
                "n_teams": np.bincount(root)[root],
            }
        )

    def process_small_groups(small: DataFrame) -> DataFrame:
        schema = build_output_schema(
            small, keys, "team string, component string, n_teams bigint"
        )
        return map_groups(small, keys, solve, schema)

    def process_large_groups(large: DataFrame) -> DataFrame:
        teams = materialize_as_parquet(game_joins.roots(large, keys))
        sizes = teams.groupBy(*keys, "component").agg(F.expr("count(*) AS n_teams"))
        return join_lookup(teams, sizes, [*keys, "component"])

    edges = games.select(*keys, "offense", "defense")
    return dispatch_by_group_size(
        edges, keys, task_rows, process_small_groups, process_large_groups
    )


def _compute_ratings(
    games: DataFrame,
    keys: Sequence[str],
    task_rows: int,
    local_solver: Callable[[GameArrays], np.ndarray],
    distributed_solver: Callable[[DataFrame], DataFrame],
    together: bool = False,
) -> DataFrame:
    def solve(table: pa.Table, group_ids: np.ndarray) -> Iterator[pa.Table]:
        arrays = GameArrays(table, group_ids)
        n_games = arrays.n_games.astype(np.int64)
        mean = arrays.means()
        rating = local_solver(arrays)
        columns = [*arrays.keys_of(arrays.team_group, keys).values(), arrays.codes]
        for side in (slice(0, None, 2), slice(1, None, 2)):
            has_no_games = n_games[side] == 0
            columns += [
                n_games[side],
                *(pa.array(x[side], mask=has_no_games) for x in (mean, rating)),
            ]
        yield pa.table(columns, names=schema.names)

    schema = build_output_schema(games, keys, _TEAM_COLUMNS)
    if together:
        return map_groups(
            _select_game_columns(games, keys), keys, solve, schema, together=True
        )
    return dispatch_by_group_size(
        _select_game_columns(games, keys),
        keys,
        task_rows,
        lambda small: map_groups(small, keys, solve, schema),
        lambda large: _pivot_sides_by_team(
            distributed_solver(materialize_as_parquet(large)), keys
        ),
    )


def _select_game_columns(games: DataFrame, keys: Sequence[str]) -> DataFrame:
    return games.selectExpr(*keys, "offense", "defense", "double(score) AS score")


def _pivot_sides_by_team(sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sides.groupBy(*keys, "team").agg(
        F.expr("sum(if(attacks, n_games, 0)) AS n_for"),
        F.expr("max(if(attacks, mean, NULL)) AS mean_scored"),
        F.expr("max(if(attacks, rating, NULL)) AS ortg"),
        F.expr("sum(if(attacks, 0, n_games)) AS n_against"),
        F.expr("max(if(attacks, NULL, mean)) AS mean_allowed"),
        F.expr("max(if(attacks, NULL, rating)) AS drtg"),
    )
