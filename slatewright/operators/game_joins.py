"""Distributed, join-based versions of the `game_arrays` solvers, for groups too large for one task.

The state has one row per side, keyed by group, `team` and the `attacks` flag. Every pass is
materialized to shared storage, which truncates lineage and limits recomputation after an executor
loss to part of one pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.operators.game_arrays import CONVERGENCE_TOLERANCE
from slatewright.operators.groups import join_lookup
from slatewright.session import materialize_as_parquet

_UNPIVOT_SIDES_SQL = "stack(2, offense, true, defense, false) AS (team, attacks)"


def compute_side_means(games: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each side's game count and mean score."""
    return (
        games.selectExpr(*keys, "score", _UNPIVOT_SIDES_SQL)
        .groupBy(*keys, "team", "attacks")
        .agg(F.expr("count(*) AS n_games"), F.expr("avg(score) AS mean"))
    )


def rounds(
    games: DataFrame, keys: Sequence[str], tolerance: float
) -> Iterator[DataFrame]:
    """Yield each side's `rating`, last `change` and error (`misfit`) after 0, 1, 2, ... iterations."""
    sides = materialize_as_parquet(
        compute_side_means(games, keys).selectExpr(
            "*", "mean AS rating", "double(NULL) AS change"
        )
    )
    error_aggs = (
        "avg(2 * score - paired) / 2 AS pull",
        "sum(abs(2 * score - paired)) AS misfit",
    )
    while True:
        sides = materialize_as_parquet(
            _with_game_aggregates(games, sides, keys, "rating", *error_aggs)
        )
        yield sides
        convergence_status = sides.groupBy(*keys).agg(
            F.expr(f"round(sum(misfit), 9) >= {tolerance} AS moving")
        )
        sides = join_lookup(sides, convergence_status, keys).selectExpr(
            "* EXCEPT (rating, change, pull, misfit, moving)",
            "rating + if(moving, pull, 0) AS rating",
            "if(moving, abs(pull), 0) AS change",
        )


def limit(games: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Solve for each side's converged `rating` using the conjugate gradient method."""
    sides = materialize_as_parquet(
        compute_side_means(games, keys).selectExpr("*", "mean AS rating")
    )
    initial_aggs = (
        "sum(2 * score - paired) AS residual",
        "max(abs(score)) AS top_score",
    )
    sides = _with_game_aggregates(games, sides, keys, "rating", *initial_aggs)
    sides = materialize_as_parquet(
        sides.selectExpr("*", "residual / n_games AS direction")
    )
    while True:
        sides = materialize_as_parquet(
            _with_game_aggregates(
                games, sides, keys, "direction", "sum(paired) AS effect"
            )
        )
        # Derive the next squared residual norm from these sums to avoid a second pass per step.
        steps = (
            sides.groupBy(*keys)
            .agg(
                F.expr(
                    f"max(abs(residual) / n_games) > {CONVERGENCE_TOLERANCE} * max(top_score) AS moving"
                ),
                F.expr("sum(residual * residual / n_games) AS energy"),
                F.expr("sum(direction * effect) AS curvature"),
                F.expr("sum(residual * effect / n_games) AS linear"),
                F.expr("sum(effect * effect / n_games) AS quadratic"),
            )
            .filter("moving AND curvature > 0")
            .selectExpr("*", "energy / curvature AS step")
            .selectExpr(
                "*", "energy + step * (step * quadratic - 2 * linear) AS next_energy"
            )
            .selectExpr(*keys, "step", "next_energy / energy AS keep")
        )
        steps = materialize_as_parquet(steps)
        if steps.isEmpty():
            return sides
        sides = (
            join_lookup(sides, steps, keys)
            .fillna(0, ["step", "keep"])
            .selectExpr(
                "* EXCEPT (rating, residual, direction, effect, step, keep)",
                "rating + step * direction AS rating",
                "residual - step * effect AS residual",
                "(residual - step * effect) / n_games + keep * direction AS direction",
            )
        )


def roots(games: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each `team` with `component`, the smallest team code in its connected component.

    Alternating large-star and small-star steps (Kiveris et al., 2014) need a number of passes
    that is logarithmic in practice, regardless of the graph's diameter.
    """
    edges = games.filter("offense != defense").selectExpr(
        *keys, "greatest(offense, defense) AS team", "least(offense, defense) AS other"
    )
    bidirectional_exprs = (*keys, "stack(2, team, other, other, team) AS (team, other)")
    edges = materialize_as_parquet(edges.distinct())
    while True:
        edges_by_team = edges.selectExpr(*bidirectional_exprs).groupBy(*keys, "team")
        convergence_status = edges_by_team.agg(
            F.expr("min(other) < team AND count(*) > 1 AS tangled")
        )
        if convergence_status.filter("tangled").isEmpty():
            break
        larger_neighbors = _with_min_neighbor(
            edges.selectExpr(*bidirectional_exprs), keys
        ).filter("other > team")
        edges = materialize_as_parquet(
            larger_neighbors.selectExpr(
                *keys, "other AS team", "low AS other"
            ).distinct()
        )
        edges = _with_min_neighbor(edges, keys).selectExpr(
            *keys, "if(other = low, team, other) AS team", "low AS other"
        )
        edges = materialize_as_parquet(edges.distinct())
    all_teams = games.selectExpr(
        *keys, "explode(array(offense, defense)) AS team"
    ).distinct()
    return join_lookup(all_teams, edges, [*keys, "team"]).selectExpr(
        *keys, "team", "coalesce(other, team) AS component"
    )


def _with_min_neighbor(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    min_neighbors = edges.groupBy(*keys, "team").agg(
        F.expr("least(min(other), team) AS low")
    )
    return join_lookup(edges, min_neighbors, [*keys, "team"])


def _with_game_aggregates(
    games: DataFrame,
    sides: DataFrame,
    keys: Sequence[str],
    column: str,
    *aggregates: str,
) -> DataFrame:
    """Add aggregates over each side's games, where `paired` sums `column` of a game's two sides."""
    for role, predicate in (("offense", "attacks"), ("defense", "NOT attacks")):
        values = sides.filter(predicate).selectExpr(
            *keys, f"team AS {role}", f"{column} AS of_{role}"
        )
        games = join_lookup(games, values, [*keys, role])
    side_keys = [*keys, "team", "attacks"]
    totals = (
        games.selectExpr(
            *keys, "score", "of_offense + of_defense AS paired", _UNPIVOT_SIDES_SQL
        )
        .groupBy(*side_keys)
        .agg(*map(F.expr, aggregates))
    )
    return join_lookup(sides, totals, side_keys)
