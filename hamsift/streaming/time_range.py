"""Prune a stored table to the time range that a batch can affect."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_covered_days(batch: DataFrame, start: Column, end: Column) -> list[date]:
    """Return the distinct dates that overlap at least one row's ``start`` to ``end`` interval."""
    days = F.explode(F.sequence(start.cast("date"), end.cast("date")))
    return [day for (day,) in batch.select(days).distinct().collect()]


def overlaps_batch_range(
    batch: DataFrame, start_col: str, end_col: str, tolerance: timedelta
) -> Column:
    """Return whether a row's interval overlaps the batch's time range, padded by ``tolerance``.

    The bounds are literals, so predicate pushdown can skip Parquet files outside the range.
    """
    bounds = batch.agg(
        F.min(start_col).cast("string"), F.max(end_col).cast("string")
    ).first()
    batch_start, batch_end = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    return (F.col(end_col) >= batch_start - F.lit(tolerance)) & (
        F.col(start_col) <= batch_end + F.lit(tolerance)
    )
