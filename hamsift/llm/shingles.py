"""TF-IDF vectors of word shingles, using corpus-wide document frequencies.

Nearly all shingles are unique, so their frequency table is larger than the corpus and cannot be
broadcast. Instead, documents are hash-partitioned into blocks of bounded size, and shingles into
the same number of buckets. Each block emits one partial count per distinct shingle, packed into one
row per bucket (``reports``). Each bucket sums these counts and returns the totals to the senders.
Even a shingle found in every document therefore adds only one entry per block to its bucket. With
very many blocks, aggregation runs in two stages so that each shuffled row still holds hundreds of
shingles.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.llm.arrays import (
    MEGABYTE,
    lengths_to_offsets,
    pack,
    expand_ranges,
    split_words,
    unpack,
)
from hamsift.llm.frames import select_id_and_text

BLOCK_BYTES = 6 * MEGABYTE
# Default number of low hash bytes used as a shingle's key; the high bits select its bucket. A
# bucket has about a million shingles at any corpus size, so about one in a million keys collides.
KEY_BYTES = 5
# Maximum number of buckets for single-stage aggregation.
MAX_DIRECT_BUCKETS = 4096

_PARTIAL_COUNTS_SCHEMA = "sender long, bucket long, keys binary, counts binary"
_TOTALS_SCHEMA = "sender long, bucket long, totals binary"
_HASH_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TfidfVectors(NamedTuple):
    """Each document's distinct shingle hashes in ascending order, with weights and counts."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    counts: np.ndarray
    is_shared: np.ndarray


class _ShingleCounts(NamedTuple):
    doc_ids: np.ndarray
    offsets: np.ndarray
    distinct: np.ndarray
    codes: np.ndarray
    occurrences: np.ndarray


def map_tfidf_vectors(
    docs: DataFrame,
    n_words: int,
    func: Callable[[TfidfVectors], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    key_bytes: int = KEY_BYTES,
) -> DataFrame:
    """Apply ``func`` to the TF-IDF vectors of each block of documents; texts are shuffled once.

    A shingle is ``n_words`` consecutive lowercased, whitespace-delimited words. A shorter text,
    even an empty one, is a single shingle. Weights are ``tf * (1 + ln((1 + N) / (1 + df)))``.
    """
    texts = select_id_and_text(docs)
    sizes = texts.select("doc_id", (F.octet_length("text") + 8 * n_words).alias("size"))
    n_docs, n_bytes = sizes.agg(
        F.count_distinct("doc_id"), F.zeroifnull(F.sum("size"))
    ).first()
    n_blocks = max(
        n_bytes // block_bytes + 1, docs.sparkSession.sparkContext.defaultParallelism
    )
    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    partitioned = texts.withColumn("block", block_id).repartition("block")
    # Deduplicate ids in the sort that forms the blocks: it can spill to disk, but a block cannot.
    blocks = (
        partitioned.groupBy("block", "doc_id")
        .agg(F.min("text").alias("text"))
        .groupBy("block")
    )

    n_buckets, shuffle_key_bytes, aggregate = n_blocks, key_bytes, _aggregate_counts
    if n_blocks > MAX_DIRECT_BUCKETS:
        n_buckets, shuffle_key_bytes = math.isqrt(n_blocks) + 1, _HASH_BYTES
        aggregate = partial(_aggregate_counts_two_stage, n_buckets)

    def compute_partial_counts(block: pa.Table) -> pa.Table:
        counts = _count_shingles(block, n_words)
        sender = block["block"][0].as_py()
        return _pack_partial_counts(
            counts.distinct,
            np.bincount(counts.codes),
            sender,
            n_buckets,
            shuffle_key_bytes,
        )

    def map_block(block: pa.Table, packed_totals: pa.Table) -> pa.Table:
        return func(
            _compute_tfidf(
                _count_shingles(block, n_words), _unpack_totals(packed_totals), n_docs
            )
        )

    global_totals = aggregate(
        blocks.applyInArrow(compute_partial_counts, _PARTIAL_COUNTS_SCHEMA), key_bytes
    )
    return blocks.cogroup(global_totals.groupBy("sender")).applyInArrow(
        map_block, schema
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _count_shingles(docs: pa.Table, n_words: int) -> _ShingleCounts:
    hashes, shingles_per_doc = _hash_shingles(docs["text"].combine_chunks(), n_words)
    distinct_hashes, codes = np.unique(hashes, return_inverse=True)
    doc_keys = np.arange(len(docs) + 1) << 32
    doc_shingle_keys = np.repeat(doc_keys[:-1], shingles_per_doc) | codes
    distinct_keys, occurrences = np.unique(doc_shingle_keys, return_counts=True)
    offsets = np.searchsorted(distinct_keys, doc_keys)
    return _ShingleCounts(
        docs["doc_id"].to_numpy(),
        offsets,
        distinct_hashes,
        distinct_keys & 0xFFFFFFFF,
        occurrences,
    )


def _hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order and the number of shingles per document."""
    words = split_words(texts)
    vocabulary = (
        pc.utf8_lower(words.distinct).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, n_words))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[expand_ranges(padded_offsets[:-1], lengths)] = word_hashes[
        words.codes
    ]
    rolling_hashes = np.zeros(len(padded_hashes) - n_words + 1, np.uint64)
    for shift in range(n_words):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    shingles_per_doc = np.diff(padded_offsets) - n_words + 1
    return (
        mix64(rolling_hashes[expand_ranges(padded_offsets[:-1], shingles_per_doc)]),
        shingles_per_doc,
    )


def _aggregate_counts(reports: DataFrame, key_bytes: int) -> DataFrame:
    def aggregate_bucket(partial_counts: pa.Table) -> pa.Table:
        _, codes, totals = _sum_by_key(partial_counts, key_bytes)
        return _pack_totals(partial_counts, totals[codes])

    return reports.groupBy("bucket").applyInArrow(aggregate_bucket, _TOTALS_SCHEMA)


def _aggregate_counts_two_stage(
    n_ranges: int, reports: DataFrame, key_bytes: int
) -> DataFrame:
    """Aggregate partial counts over ``n_ranges`` hash ranges of ``n_ranges`` buckets each.

    Each intermediate group (``relay``) sums the counts of ``n_ranges`` blocks for one range, which
    is about one block of data, and then emits its own partial counts as a block would.
    """
    relay_id = F.col("sender") - F.col("sender") % n_ranges + F.col("bucket")
    relays = reports.withColumn("relay", relay_id).repartition("relay").groupBy("relay")

    def combine_counts(partial_counts: pa.Table) -> pa.Table:
        distinct_hashes, _, totals = _sum_by_key(partial_counts, _HASH_BYTES)
        return _pack_partial_counts(
            distinct_hashes,
            totals,
            partial_counts["relay"][0].as_py(),
            n_ranges**2,
            key_bytes,
        )

    def scatter_totals(partial_counts: pa.Table, packed_totals: pa.Table) -> pa.Table:
        _, codes, _ = _sum_by_key(partial_counts, _HASH_BYTES)
        return _pack_totals(partial_counts, _unpack_totals(packed_totals)[codes])

    global_totals = _aggregate_counts(
        relays.applyInArrow(combine_counts, _PARTIAL_COUNTS_SCHEMA), key_bytes
    )
    return relays.cogroup(global_totals.groupBy("sender")).applyInArrow(
        scatter_totals, _TOTALS_SCHEMA
    )


def _pack_partial_counts(
    distinct_hashes: np.ndarray,
    counts: np.ndarray,
    sender: int,
    n_buckets: int,
    key_bytes: int,
) -> pa.Table:
    buckets = ((distinct_hashes >> 32) * n_buckets >> 32).astype(np.int64)
    bounds = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
    keys = (
        distinct_hashes.astype("<u8")
        .view(np.uint8)
        .reshape(-1, _HASH_BYTES)[:, :key_bytes]
    )
    return pa.table(
        {
            "sender": np.full(len(bounds) - 1, sender),
            "bucket": buckets[bounds[:-1]],
            "keys": pack(keys.ravel(), bounds * key_bytes),
            "counts": pack(counts.astype(np.uint32), bounds),
        }
    )


def _sum_by_key(
    reports: pa.Table, key_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, each entry's index into them, and the total per key."""
    counts, _ = unpack(reports["counts"].combine_chunks(), np.uint32)
    keys = np.zeros((len(counts), _HASH_BYTES), np.uint8)
    keys[:, :key_bytes] = unpack(reports["keys"].combine_chunks())[0].reshape(
        -1, key_bytes
    )
    distinct_keys, codes = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    return distinct_keys, codes, np.bincount(codes, counts)


def _pack_totals(reports: pa.Table, totals: np.ndarray) -> pa.Table:
    _, offsets = unpack(reports["counts"].combine_chunks(), np.uint32)
    packed = pack(totals.astype(np.float32), offsets)
    return reports.select(["sender", "bucket"]).append_column("totals", packed)


def _unpack_totals(packed_totals: pa.Table) -> np.ndarray:
    return unpack(
        packed_totals.sort_by("bucket")["totals"].combine_chunks(), np.float32
    )[0]


def _compute_tfidf(
    counts: _ShingleCounts, doc_frequencies: np.ndarray, n_docs: int
) -> TfidfVectors:
    idf = 1 + np.log((1 + n_docs) / (1 + doc_frequencies.astype(np.float64)))
    weights = (counts.occurrences * idf[counts.codes]).astype(np.float32)
    is_shared = (doc_frequencies > 1)[counts.codes]
    hashes = counts.distinct[counts.codes]
    occurrences = counts.occurrences.astype(np.float32)
    return TfidfVectors(
        counts.doc_ids, counts.offsets, hashes, weights, occurrences, is_shared
    )
