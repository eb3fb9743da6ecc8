"""Skew-tolerant joins against lookup tables of any size."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.runtime import MAX_BROADCAST_ROWS, checkpoint

MAX_BROADCAST_BYTES = 256 * 2**20

# Per-entry overhead in a worker's hash table, excluding the word and its values.
_BYTES_PER_ENTRY = 80


def entry_bytes(value_bytes: int) -> Column:
    """Estimate the Python worker memory needed for one ``word`` with ``value_bytes`` of values."""
    return F.octet_length("word") + value_bytes + _BYTES_PER_ENTRY


def estimate_worker_bytes(lookup_df: DataFrame, value_bytes: int) -> int:
    return lookup_df.agg(F.sum(entry_bytes(value_bytes))).first()[0] or 0


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: Literal["inner", "left"] = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a narrow ``lookup_df`` that has one row per ``join_key``.

    A lookup table within ``max_broadcast_rows`` is broadcast in full. Otherwise only the hot keys
    are broadcast: those in more than 1 / ``max_broadcast_rows`` of the rows, so there are at most
    ``max_broadcast_rows`` of them. Other keys are shuffled. Both inputs are read more than once.
    """
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), join_key, how)

    non_null_rows = df.filter(F.col(join_key).isNotNull())
    key_counts = non_null_rows.groupBy(join_key).count()
    skew_threshold = F.ceil(
        key_counts.agg(F.sum("count")).scalar() / max_broadcast_rows
    )
    hot_keys = F.broadcast(
        checkpoint(key_counts.filter(F.col("count") > skew_threshold).select(join_key))
    )
    hot_rows = non_null_rows.join(hot_keys, join_key, "left_semi").unionByName(
        df.filter(F.col(join_key).isNull())
    )
    cold_rows = non_null_rows.join(hot_keys, join_key, "left_anti")
    hot_lookup_df = F.broadcast(lookup_df.join(hot_keys, join_key, "left_semi"))
    return hot_rows.join(hot_lookup_df, join_key, how).unionByName(
        cold_rows.join(lookup_df, join_key, how)
    )
