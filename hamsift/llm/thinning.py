"""Remove a small fraction of rows from a wide table without shuffling the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.bloom import with_bloom_hits
from hamsift.llm.frames import text_or_empty
from hamsift.runtime import MAX_BROADCAST_ROWS, broadcast_if_small, checkpoint


def filter_documents(
    docs: DataFrame,
    join_keys: Sequence[Column | str],
    flagged: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Drop or deduplicate the rows of ``docs`` whose key is in ``flagged``, keeping all columns.

    ``flagged`` holds distinct values of ``join_keys`` and a ``kept`` column. If ``kept`` is false,
    all rows with that key are dropped. If it is true, only the row whose text sorts first in byte
    order is retained. Rows with a null ``doc_id`` are always dropped.

    Up to ``max_broadcast_rows`` flagged keys are broadcast. Beyond that, a Bloom filter is applied
    map-side, and only its hits are shuffled for an exact join.
    """
    keyed_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        *join_keys, F.struct("*").alias("row")
    )
    flagged = checkpoint(flagged)
    flagged_keys = flagged.drop("kept")
    counts = dict(flagged.groupBy("kept").count().collect())

    if sum(counts.values()) <= max_broadcast_rows:
        retained = keyed_docs.join(
            F.broadcast(flagged_keys), flagged_keys.columns, "left_anti"
        ).select("row")
    else:
        probed = with_bloom_hits(keyed_docs, flagged_keys, flagged_keys.columns)
        false_positives = probed.filter("is_hit").join(
            flagged_keys, flagged_keys.columns, "left_anti"
        )
        retained = (
            probed.filter("NOT is_hit")
            .select("row")
            .union(false_positives.select("row"))
        )

    if True in counts:
        duplicate_keys = broadcast_if_small(flagged.filter("kept"), max_broadcast_rows)
        duplicate_groups = keyed_docs.join(
            duplicate_keys, flagged_keys.columns, "left_semi"
        ).groupBy(flagged_keys.columns)
        deduplicated = duplicate_groups.agg(
            F.min_by("row", text_or_empty("row.text")).alias("row")
        )
        retained = retained.union(deduplicated.select("row"))
    return retained.select("row.*")
