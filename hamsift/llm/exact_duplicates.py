"""Exact deduplication by sorting full texts and comparing adjacent rows."""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.frames import select_id_and_text, text_or_empty
from hamsift.llm.thinning import filter_documents
from hamsift.operators.lookup import lookup_join
from hamsift.runtime import checkpoint

KeepStrategy = Literal["smallest", "largest"]

SPLITTER_BYTES = 48

_ROW_SCHEMA = "doc_id long, variant long"
_RUNS_SCHEMA = f"{_ROW_SCHEMA}, text_sha256 string, run_keep_id long, run_size long, edge_content binary"


def find_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    For each row, returns ``doc_id``, ``keep_id`` (the smallest or largest ID in its group),
    ``group_size``, ``kept`` and ``text_sha256`` (the digest of the normalised UTF-8 text).

    The normalised texts are range-partitioned and sorted, and each is compared byte for byte with
    the previous one. The partition key is a text prefix, with the digest and ID as tie-breakers.
    Range boundaries therefore stay small regardless of text length and can split a large duplicate
    group across many tasks, which avoids skew.

    Null text is treated as empty, and long texts are never truncated. Rows with a null ID are
    dropped, and repeated rows are each counted. Other columns are ignored, and empty input returns
    an empty result.
    """
    return _assign_duplicate_groups(docs, keep).drop("variant")


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping one row per group with all of its columns.

    Different texts that share an ID are handled independently, so an ID may appear more than once
    in the output. The sort shuffles the texts once; retained rows are not shuffled again.
    """
    duplicates = _assign_duplicate_groups(docs, keep).filter("group_size > 1")
    variant_counts = duplicates.groupBy(
        "doc_id", "variant", "text_sha256", "kept"
    ).count()
    kept_groups = variant_counts.filter("kept").groupBy("doc_id", "text_sha256")
    canonical_variants = kept_groups.agg(F.min("variant").alias("winner"))
    exceptions = (
        variant_counts.join(canonical_variants, ["doc_id", "text_sha256"], "left")
        .withColumn("kept", F.col("variant").eqNullSafe(F.col("winner")))
        .filter("NOT kept OR count > 1")
        .select("doc_id", "variant", "kept")
    )
    return filter_documents(
        docs, ["doc_id", _text_fingerprint().alias("variant")], exceptions
    )


def _text_fingerprint() -> Column:
    """Hash the text to distinguish different texts that share an ID."""
    return F.xxhash64(text_or_empty("text"))


def _assign_duplicate_groups(docs: DataFrame, keep: KeepStrategy) -> DataFrame:
    sort_order, keep_agg = {"smallest": (F.asc, F.min), "largest": (F.desc, F.max)}[
        keep
    ]
    texts = select_id_and_text(docs).withColumn("variant", _text_fingerprint())
    normalized = texts.mapInArrow(_normalize, f"{_ROW_SCHEMA}, content binary")
    runs = checkpoint(
        normalized.withColumn("head", F.substring("content", 1, SPLITTER_BYTES))
        .withColumn("text_sha256", F.sha2("content", 256))
        .repartitionByRange("head", "text_sha256", "doc_id")
        .sortWithinPartitions("head", "text_sha256", "content", sort_order("doc_id"))
        .mapInArrow(_group_adjacent_duplicates, _RUNS_SCHEMA)
    )

    # A run at a batch boundary may continue in the next batch. Merge these runs by full content.
    merged_runs = checkpoint(
        runs.filter(F.col("edge_content").isNotNull())
        .groupBy("text_sha256", "edge_content")
        .agg(
            keep_agg("run_keep_id").alias("keep_id"),
            F.sum("run_size").alias("group_size"),
        )
        .drop("edge_content")
    )
    keep_id = F.coalesce("keep_id", "run_keep_id")
    return lookup_join(
        runs.drop("edge_content"), merged_runs, "text_sha256", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"),
        "text_sha256",
        "variant",
    )


def _normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content = pc.ascii_lower(batch["text"]).cast(pa.binary())
        yield batch.drop_columns("text").append_column("content", content)


def _group_adjacent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Annotate each sorted row with the first ID and the size of its run of identical texts."""
    for batch in batches:
        content = batch["content"]
        is_new_run = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_starts = np.flatnonzero(np.append(True, is_new_run))
        run_sizes = np.diff(run_starts, append=len(batch))
        indices = np.arange(len(batch))
        boundary_indices = pa.array(
            indices, mask=(indices != 0) & (indices != run_starts[-1])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "variant": batch["variant"],
                "text_sha256": batch["text_sha256"],
                "run_keep_id": batch["doc_id"].take(np.repeat(run_starts, run_sizes)),
                "run_size": np.repeat(run_sizes, run_sizes),
                "edge_content": content.take(boundary_indices),
            }
        )
