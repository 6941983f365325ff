"""Fantasy point (FP) scoring. Sums and comparisons use integers to be independent of row order."""

from collections.abc import Mapping
from fractions import Fraction
from math import lcm

from pyspark.sql import Column
from pyspark.sql import functions as F

# FP per point, rebound, assist, block, steal and turnover. There are no bonuses.
WEIGHTS = {"pts": 1, "trb": 1.2, "ast": 1.5, "blk": 3, "stl": 3, "tov": -1}
SCORED_STATS = tuple(WEIGHTS)
MAX_LONG = 2**63 - 1

# Exact summary columns for a set of stat lines. They are additive across disjoint sets.
MOMENTS = ("n_games", "sum_tenths", "sum_squares")


def fantasy_points(weights: Mapping[str, float] = WEIGHTS) -> Column:
    """Compute the weighted sum of stat columns, with nulls as 0. Only the final division rounds."""
    scale = lcm(*(Fraction(str(weight)).denominator for weight in weights.values()))
    return _scaled_sum(weights, scale) / scale


def fantasy_tenths() -> Column:
    """Compute FP with the standard weights, in integer tenths of a point."""
    return _scaled_sum(WEIGHTS, 10)


def to_millionths(points: Column | str) -> Column:
    """Round projected points to integer millionths, saturating on 64-bit overflow."""
    points = F.col(points) if isinstance(points, str) else points
    return F.coalesce(
        F.round(points * 1e6).try_cast("long"), F.sign(points).cast("long") * MAX_LONG
    )


def aggregate_moments() -> list[Column]:
    """Aggregate `fp_tenths` into the `MOMENTS` columns."""
    square = "cast(fp_tenths AS decimal(13, 0)) * cast(fp_tenths AS decimal(14, 0))"
    agg_exprs = ("count(*)", "sum(fp_tenths)", f"sum({square})")
    return [
        F.expr(f"{agg_expr} AS {name}") for agg_expr, name in zip(agg_exprs, MOMENTS)
    ]


def mean_and_stddev() -> dict[str, Column]:
    """Compute `mean_fp` and the sample standard deviation `std_fp` from the `MOMENTS` columns.

    `std_fp` is 1 for a single game and exactly 0 if all scores are equal. Both columns are null if
    there are no games.
    """
    total = "cast(sum_tenths AS decimal(18, 0))"
    variance_numerator = f"double(n_games * sum_squares - {total} * {total})"
    return {
        "mean_fp": F.expr("try_divide(sum_tenths, 10 * n_games)"),
        "std_fp": F.expr(
            "CASE WHEN n_games = 1 THEN 1D "
            f"WHEN n_games > 1 THEN sqrt({variance_numerator} / n_games / (n_games - 1)) / 10 END"
        ),
    }


def _scaled_sum(weights: Mapping[str, float], scale: int) -> Column:
    terms = (
        f"{Fraction(str(w)) * scale}L * coalesce(`{stat}`, 0)"
        for stat, w in weights.items()
    )
    return F.expr(" + ".join(terms))
