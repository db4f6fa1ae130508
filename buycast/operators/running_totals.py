"""Running totals and ranks over groups that are too large for one task.

A standard window sorts an entire group in one task. Here the rows are split into range partitions
of similar size; each partition is summed independently, then offset by the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from buycast.session import checkpoint_df

_RANGE = "_range"


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive running total as ``NAME`` and its group sum as ``NAME_total``.

    ``order_by`` must be unique within a group, and the ``groups`` columns must not be null.
    """
    # Range boundaries are resampled on each evaluation, so checkpoint before reading twice.
    partitioned_df = df.repartitionByRange(*groups, *order_by).withColumn(
        _RANGE, spark_partition_id()
    )
    partitioned_df = checkpoint_df(partitioned_df.withColumns(dict(measures)))
    keys = [*groups, _RANGE]

    group_window = Window.partitionBy(*groups)
    offset_window = group_window.orderBy(_RANGE)
    range_sums_df = partitioned_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets_df = range_sums_df.select(
        *keys,
        *(
            (F.sum(name).over(offset_window) - col(name)).alias(f"{name}_offset")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )

    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumns(
            {name: F.sum(name).over(local_window) for name in measures}
        )
        .join(offsets_df, keys)
        .withColumns({name: col(name) + col(f"{name}_offset") for name in measures})
        .drop(_RANGE, *(f"{name}_offset" for name in measures))
    )


def with_rank(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_by``."""
    return with_running_totals(df, groups, order_by, {rank_col: lit(1)}).drop(
        f"{rank_col}_total"
    )
