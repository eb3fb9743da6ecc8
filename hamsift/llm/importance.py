"""Sample the documents most similar to a target dataset, using hashed word n-gram features.

This is importance resampling as in S. M. Xie et al., "Data Selection for Language Models via
Importance Resampling", NeurIPS 2023. Logarithms are stored as fixed-point integers (thousandths),
so sums are exact and results do not depend on partitioning.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.errors import InputError
from hamsift.llm.arrays import MEGABYTE, lengths_to_offsets, unpack
from hamsift.llm.bloom import with_bloom_hits
from hamsift.llm.frames import (
    select_id_and_text,
    map_texts,
    stored,
    slice_texts_by_bytes,
)
from hamsift.operators.ordering import with_running_totals
from hamsift.runtime import MAX_BROADCAST_ROWS, checkpoint

# Word separators after lowercasing A-Z: all ASCII characters except digits and lowercase letters.
SEPARATORS = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
# Each task holds one value per bucket; this limit caps that array at 32 MB.
MAX_BUCKETS = 2**22
UNITS_PER_NAT = 1000

_BYTE_NORMALIZATION_TABLE = re.sub(SEPARATORS, b" ", bytes(range(256)).lower())


@dataclass(frozen=True)
class HashedNgrams:
    """N-gram features of ``min_words`` to ``max_words`` words, hashed into buckets with CRC-32."""

    min_words: int = 1
    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if not (
            1 <= self.min_words <= self.max_words and 1 <= self.n_buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"Use runs of one word or more, and 1 to {MAX_BUCKETS:,} buckets."
            )

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.n_buckets - 1)

    def of(self, text: Column | str) -> Column:
        """Return ``n_words`` and the n-gram ``buckets`` (packed as ``dtype``) of the full text."""
        return map_texts(text, lambda: self._scan, "n_words long, buckets binary")

    def _scan(self, texts: pa.Array) -> pa.StructArray:
        """Extract and hash n-grams. Matches may overlap; lookarounds enforce word boundaries."""
        patterns = [
            regex.compile(rb"(?<![^ ])" + b" ".join([rb"[^ ]++"] * n) + rb"(?![^ ])")
            for n in range(self.min_words, self.max_words + 1)
        ]
        n_words, buckets, dtype = [], [], self.dtype
        for text in texts.cast(pa.binary()).to_pylist():
            line = b" ".join(words := text.translate(_BYTE_NORMALIZATION_TABLE).split())
            matches = chain.from_iterable(
                pattern.finditer(line, overlapped=True, concurrent=False)
                for pattern in patterns
            )
            checksums = np.fromiter(
                map(zlib.crc32, map(regex.Match.group, matches)), np.uint32
            )
            n_words.append(len(words))
            buckets.append((checksums % self.n_buckets).astype(dtype).tobytes())
        columns = pa.array(n_words, pa.int64()), pa.array(buckets, pa.binary())
        return pa.StructArray.from_arrays(columns, ["n_words", "buckets"])


DEFAULT_FEATURES = HashedNgrams()


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: float,
    features: HashedNgrams = DEFAULT_FEATURES,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample ``percent`` of documents with at least ``min_words``, weighted toward ``target``.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (1-based,
    null if not sampled) for every row. The weight is the floored mean log ratio of the row's
    bucket probabilities in ``target`` versus ``docs``. The score adds Gumbel noise derived from
    ``seed`` and the id, so taking the top scores samples without replacement. Each text is scanned
    once, without truncation, and is never shuffled.

    Null and empty texts have no features and a weight of 0. Score ties go to the smaller id.
    Duplicate rows are counted and ranked once per occurrence. Rows with a null id are dropped, and
    other columns are ignored. An empty ``target`` is treated as uniform over all buckets, and empty
    ``docs`` produce an empty result.
    """
    if not 0 <= percent <= 100:
        raise InputError(
            f"The percentage to draw must lie between 0 and 100, not {percent}."
        )
    ngrams_col = features.of("text").alias("scan")
    texts = select_id_and_text(docs)
    ngrams = stored(
        texts.select("doc_id", ngrams_col).select("doc_id", "scan.*"), "ngrams"
    )
    log_ratios = compute_bucket_log_ratios(
        _count_buckets(ngrams, features),
        _count_buckets(target.select(ngrams_col).select("scan.*"), features),
    )
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)
    weighted = ngrams.mapInArrow(
        lambda batches: _compute_importance_weights(
            log_ratios_bc.value, features.dtype, batches
        ),
        "doc_id long, n_words long, n_features long, weight long",
    )
    scored = checkpoint(
        weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )
    return _rank_top_percent(scored, F.col("n_words") >= min_words, percent)


def filter_sampled_documents(
    docs: DataFrame, sample: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Filter ``docs`` to the ids selected by ``resample``, preserving all columns.

    Up to ``max_broadcast_rows`` ids are broadcast. Above that, a Bloom filter prunes unsampled rows
    map-side, and only its hits are shuffled for an exact join.
    """
    sampled_ids = checkpoint(sample.filter(F.col("rank").isNotNull()).select("doc_id"))
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    if sampled_ids.count() <= max_broadcast_rows:
        sampled_ids = F.broadcast(sampled_ids)
    else:
        # Filtering with explode prevents Spark from pushing the join below the Bloom filter.
        hit_id = F.explode(F.when(F.col("is_hit"), F.array("doc_id"))).alias("doc_id")
        rows = with_bloom_hits(rows, sampled_ids, "doc_id").select(hit_id, "row")
    return rows.join(sampled_ids, "doc_id", "left_semi").select("row.*")


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return floored target-to-corpus log probability ratios per bucket, with add-one smoothing."""
    corpus = corpus_counts + 1.0
    target = target_counts + 1.0
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def _count_buckets(ngrams: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count n-grams per bucket, pre-aggregating so a frequent word shuffles one row per task."""
    partial_counts = ngrams.select("buckets").mapInArrow(
        partial(_count_partition_buckets, features), "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _count_partition_buckets(
    features: HashedNgrams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(features.n_buckets, np.int64)
    for batch in batches:
        np.add.at(counts, unpack(batch["buckets"], features.dtype)[0], 1)
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def _compute_importance_weights(
    log_ratios: np.ndarray, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_texts_by_bytes(batch["buckets"], 2 * MEGABYTE):
            buckets, offsets = unpack(batch["buckets"][rows], dtype)
            n_features = np.diff(offsets)
            totals = np.diff(lengths_to_offsets(log_ratios[buckets])[offsets])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_words": batch["n_words"][rows],
                    "n_features": n_features,
                    "weight": totals // np.maximum(n_features, 1),
                }
            )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))


def _rank_top_percent(
    scored: DataFrame, is_eligible: Column, percent: float
) -> DataFrame:
    """Rank the top ``percent`` of eligible rows by score; all other rows get a null rank.

    A histogram determines the cutoff score, so only rows at or above it are sorted. Logarithms of
    64-bit counts limit the histogram to fewer than 120,000 scores at any corpus size.
    """
    histogram = sorted(
        scored.filter(is_eligible).groupBy("score").count().collect(), reverse=True
    )
    cumulative_counts = np.cumsum([n for _, n in histogram])
    sample_size = math.floor(percent * sum(n for _, n in histogram) / 100)
    cutoff = (
        histogram[np.searchsorted(cumulative_counts, sample_size)].score
        if histogram
        else 0
    )

    is_candidate = is_eligible & (F.col("score") >= cutoff)
    candidates = scored.filter(is_candidate).withColumns(
        {"deficit": -F.col("score"), "rows": F.lit(1)}
    )
    ranked = with_running_totals(candidates, ["deficit", "doc_id", "n_words"], ["rows"])
    rank = F.when(F.col("running_rows") <= sample_size, F.col("running_rows")).alias(
        "rank"
    )
    return ranked.select(*scored.columns, rank).unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    )
