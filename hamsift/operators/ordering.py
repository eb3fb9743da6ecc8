"""Running totals and row numbers computed without forcing each group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hamsift.runtime import checkpoint

_RANGE_ID_COLUMN = "_range"


def with_running_totals(
    df: DataFrame,
    order_by: str | Sequence[str],
    value_cols: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum ``running_<name>`` and a group total ``total_<name>`` per value column.

    Ties in ``order_by`` are summed in arbitrary order; group keys must not be null. The rows are
    range-partitioned evenly, and each range is summed independently and offset by the totals of
    the preceding ranges. Range bounds are sampled, so the checkpoint is needed to keep them stable.
    """
    order_cols = [order_by] if isinstance(order_by, str) else order_by
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_cols).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )

    # One row per range and group, so these windows are bounded by the number of partitions.
    range_sums = partitioned.groupBy(*group_by, _RANGE_ID_COLUMN).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy(*group_by)
    preceding_ranges = group_window.orderBy(_RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = range_sums.select(
        *group_by,
        _RANGE_ID_COLUMN,
        *(
            F.sum(name).over(preceding_ranges).alias(f"running_{name}")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols),
    )

    range_window = Window.partitionBy(*group_by, _RANGE_ID_COLUMN).orderBy(*order_cols)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"running_{name}": F.zeroifnull(f"running_{name}")
        + F.sum(name).over(running_window)
        for name in value_cols
    }
    return (
        partitioned.join(offsets, [*group_by, _RANGE_ID_COLUMN])
        .withColumns(running_totals)
        .drop(_RANGE_ID_COLUMN)
    )


def with_position(
    df: DataFrame, order_by: str, output_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, ordered by ``order_by``."""
    counted = with_running_totals(
        df.withColumn("rows", F.lit(1)), order_by, ["rows"], group_by
    )
    return counted.select(
        *df.columns, (F.col("running_rows") - 1).cast("int").alias(output_col)
    )
