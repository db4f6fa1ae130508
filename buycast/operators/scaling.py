"""Lower-bound clipping and z-score standardization."""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_pop, struct, when

from buycast.functions.missing import null_if_nan


class Moments(NamedTuple):
    """The mean and population standard deviation of a column; both None if it has no values."""

    mean: float | None
    deviation: float | None

    @property
    def scale(self) -> float:
        """The z-score denominator; 1 for a constant column, so it standardizes to all zeros."""
        return self.deviation or 1.0

    def after_filling(self, fill_value: float, null_fraction: float) -> "Moments":
        """Return the moments after imputing ``null_fraction`` of the rows with ``fill_value``."""
        if self.mean is None:
            return Moments(fill_value, 0.0)
        delta = fill_value - self.mean
        stddev = math.sqrt(1 - null_fraction) * math.hypot(
            self.deviation, math.sqrt(null_fraction) * delta
        )
        return Moments(self.mean + null_fraction * delta, stddev)


def apply_lower_bound(expr: Column, floor: float) -> Column:
    """Clip ``expr`` to at least ``floor``. Unlike ``greatest``, return null for missing values."""
    return when(expr < floor, float(floor)).otherwise(null_if_nan(expr))


def clip_below(df: DataFrame, name: str, floor: float) -> DataFrame:
    """Clip a column to at least ``floor`` and flag the changed rows in ``was_clipped``."""
    was_clipped = coalesce(col(name) < floor, lit(False))
    return df.withColumns(
        {name: apply_lower_bound(col(name), floor), "was_clipped": was_clipped}
    )


def fit_moments[K](df: DataFrame, exprs: Mapping[K, Column]) -> dict[K, Moments]:
    """Compute the moments of each expression's non-missing values in a single pass."""

    def aggregate_moments(expr: Column) -> Column:
        # Use the minimum for a constant column, since its average can have rounding error.
        mean = when(F.min(expr) == F.max(expr), F.min(expr)).otherwise(avg(expr))
        return struct(mean, stddev_pop(expr))

    if not exprs:
        return {}
    stats_row = df.agg(
        *(aggregate_moments(null_if_nan(expr)) for expr in exprs.values())
    ).first()
    return {key: Moments(*pair) for key, pair in zip(exprs, stats_row, strict=True)}


def to_z_scores(df: DataFrame, moments: Mapping[str, Moments]) -> DataFrame:
    """Replace each column with its z-score, using the given moments."""
    return df.withColumns(
        {
            name: (null_if_nan(name) - lit(stats.mean).cast("double")) / stats.scale
            for name, stats in moments.items()
        }
    )
