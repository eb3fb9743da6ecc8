"""Near-duplicate detection with weighted MinHash LSH over TF-IDF shingles and exact verification.

Two documents are linked if they share a band and their weighted Jaccard similarity meets the
threshold. Clusters are the connected components of the resulting graph. Buckets (documents sharing
a band) have no size cap. Members are first compared with one central pivot, which resolves a group
of near duplicates in linear time. Members still outside the bucket's largest cluster are then
compared with the rest of the bucket in tiles. No pair is compared twice. For texts that are similar
but below the threshold, such as form letters, this step is quadratic, with one matrix product per
pair of tiles.

Shingles are sketched and compared under two weightings, and either can link a pair. TF-IDF is
robust to added boilerplate, but duplicates lower the IDF of their shared text, so in a large group
a few edits can outweigh it. Plain term frequency is independent of the number of duplicates.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hamsift.llm.arrays import pack
from hamsift.llm.components import connected_components
from hamsift.llm.frames import stored
from hamsift.llm.shingles import BLOCK_BYTES, KEY_BYTES, TfidfVectors, map_tfidf_vectors
from hamsift.llm.thinning import filter_documents
from hamsift.llm.tiles import (
    BOUNDS,
    WEIGHTINGS,
    compare_in_tiles,
    within_similarity_bounds,
    aggregate_bounds,
)
from hamsift.llm.weighted_minhash import ConsistentSampler
from hamsift.operators.lookup import lookup_join
from hamsift.runtime import checkpoint

# Allow for single-precision rounding so that a similarity equal to the threshold still matches.
TOLERANCE = 1e-6

_SKETCH_SCHEMA = ", ".join(
    [
        "doc_id long, fingerprint binary, n_shingles long, bands array<long>, hashes binary"
    ]
    + [
        f"{name} binary, {name}_weight double, {name}_reach double"
        for name in WEIGHTINGS
    ]
)


@dataclass(frozen=True)
class MinHashSettings:
    """Shingling and MinHash LSH parameters.

    A pair with similarity ``s`` shares no band with probability
    ``(1 - s ** band_size) ** n_bands``. With the defaults, that is 4 in 10,000 at the threshold and
    2 in 100 million at 0.9. Shingle counts are keyed by ``key_bytes`` bytes of the hash. With 5,
    about one shingle in a million collides; 8 uses the full hash, at the cost of three more
    shuffled bytes per shingle.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 20
    band_size: int = 5
    block_bytes: int = BLOCK_BYTES
    key_bytes: int = KEY_BYTES

    def __post_init__(self):
        if not TOLERANCE < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        if not 1 <= self.key_bytes <= 8:
            raise ValueError("A shingle's key has 1 to 8 bytes.")


DEFAULT_SETTINGS = MinHashSettings()


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's smallest id) and ``kept`` for each document.

    Case and whitespace are normalized. A text shorter than one shingle only matches texts with the
    same words, so all null, empty and blank texts form one cluster. Long texts are sketched and
    compared without truncation. The similarity threshold is inclusive. Rows with a null id are
    dropped. For duplicate ids, the first text in byte order is used. Other columns are ignored,
    and empty input produces an empty result.
    """
    sketch_fn = partial(_compute_sketches, settings)
    byte_sizes = (settings.block_bytes, settings.key_bytes)
    sketches = stored(
        map_tfidf_vectors(
            docs, settings.shingle_words, sketch_fn, _SKETCH_SCHEMA, *byte_sizes
        ),
        "sketches",
    )

    # Deduplicate identical vectors so that only one representative per group is compared.
    banded = sketches.filter(F.col("bands").isNotNull())
    first_doc = F.min(F.struct("doc_id", "n_shingles", *BOUNDS, "bands")).alias("first")
    representatives = checkpoint(
        banded.groupBy("fingerprint").agg(first_doc).select("fingerprint", "first.*")
    )
    vectors = banded.drop("fingerprint", "n_shingles")
    clusters = _cluster_candidates(
        _find_candidate_buckets(representatives),
        vectors,
        settings.threshold - TOLERANCE,
    )

    class_id = F.coalesce("class_id", "doc_id").alias("class_id")
    cluster_lookup = representatives.join(clusters, "doc_id", "left").select(
        "fingerprint", class_id
    )
    members = sketches.select("doc_id", "fingerprint")
    clustered = lookup_join(members, checkpoint(cluster_lookup), "fingerprint", "left")
    return clustered.select("doc_id", class_id).withColumn(
        "kept", F.expr("doc_id = class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep one row of ``docs`` per near-duplicate cluster, preserving all columns.

    Clustering shuffles the texts once; the retained rows are not shuffled again.
    """
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    clustered = find_near_duplicates(docs, settings).join(
        duplicate_ids, "doc_id", "left"
    )
    exceptions = clustered.filter("NOT kept OR count > 1").select("doc_id", "kept")
    return filter_documents(docs, ["doc_id"], exceptions)


def _compute_sketches(settings: MinHashSettings, vectors: TfidfVectors) -> pa.Table:
    """Compute band keys and two exact pruning bounds per weighting.

    Both bounds derive from the shared weight, since only shared shingles can be in an intersection.
    A document whose shared fraction is below the threshold under both weightings has no near
    duplicate and needs no bands. Any other document can only match those whose total weight is at
    most its ``reach``.
    """
    threshold = settings.threshold - TOLERANCE
    starts = vectors.offsets[:-1]
    weightings = np.stack([vectors.weights, vectors.counts])
    total_weight = np.add.reduceat(weightings, starts, axis=1, dtype=np.float64)
    shared_weight = np.add.reduceat(
        weightings * vectors.is_shared, starts, axis=1, dtype=np.float64
    )
    may_match = (shared_weight >= threshold * total_weight).any(axis=0)
    max_match_weight = shared_weight * (1 + threshold) / threshold - total_weight

    sampler = ConsistentSampler(settings.n_bands * settings.band_size)
    fingerprints, bands = [], {}
    for (start, end), needs_bands in zip(
        pairwise(vectors.offsets), may_match, strict=True
    ):
        hashes, weights = vectors.hashes[start:end], weightings[:, start:end]
        fingerprints.append(
            xxhash.xxh3_128_digest(hashes.tobytes() + weights.tobytes())
        )
        if needs_bands and fingerprints[-1] not in bands:
            # Offset keys by the weighting index so that each weighting gets separate buckets.
            band_keys = [
                sampler.band_keys(hashes, w, settings.n_bands) for w in weights
            ]
            bands[fingerprints[-1]] = np.concatenate(
                [keys + i for i, keys in enumerate(band_keys)]
            )

    banded_rows = pa.array(np.arange(len(starts)), mask=~may_match)
    columns = {
        "doc_id": vectors.doc_ids,
        "fingerprint": fingerprints,
        "n_shingles": np.diff(vectors.offsets),
        "bands": pa.array(
            [bands.get(key) for key in fingerprints], pa.list_(pa.int64())
        ),
        "hashes": pack(vectors.hashes, vectors.offsets).take(banded_rows),
    }
    for i, name in enumerate(WEIGHTINGS):
        columns[name] = pack(weightings[i], vectors.offsets).take(banded_rows)
        columns |= {
            f"{name}_weight": total_weight[i],
            f"{name}_reach": max_match_weight[i],
        }
    return pa.table(columns)


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of all buckets with at least two documents.

    ``pivot_of`` lists the buckets for which a member is the pivot. A bucket's pivot is the member
    whose buckets have the largest combined size.
    """
    bucket = F.explode("bands").alias("bucket")
    entries = representatives.select("doc_id", "n_shingles", *BOUNDS, bucket)
    sizes = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    total_size = F.sum("size").over(Window.partitionBy("doc_id")).alias("company")
    members = checkpoint(
        lookup_join(entries, checkpoint(sizes), "bucket").select("*", total_size)
    )
    pivot_id = F.max_by("doc_id", F.struct("company", "doc_id")).alias("doc_id")
    pivots = members.groupBy("bucket").agg(pivot_id).groupBy("doc_id")
    joined = members.join(
        pivots.agg(F.collect_list("bucket").alias("pivot_of")), "doc_id", "left"
    )
    return checkpoint(joined.withColumn("pivot_of", F.coalesce("pivot_of", F.array())))


def _cluster_candidates(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    def find_edges(candidates: DataFrame, with_pivots: bool) -> DataFrame:
        results = compare_in_tiles(candidates, vectors, threshold, with_pivots)
        return results.select(F.explode("links").alias("link")).selectExpr(
            "link[0]", "link[1]"
        )

    initial_cols = {
        "class_id": F.col("doc_id"),
        "leads": F.array_contains("pivot_of", F.col("bucket")),
    }
    members = members.withColumns(initial_cols)
    clusters = connected_components(find_edges(members, with_pivots=True))
    if (
        unresolved := _find_unresolved_members(members.filter("NOT leads"), clusters)
    ).isEmpty():
        return clusters
    return connected_components(
        find_edges(unresolved, with_pivots=False).union(clusters)
    )


def _find_unresolved_members(candidates: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return members that could still match a different cluster within their bucket."""
    clustered = checkpoint(
        candidates.drop("class_id", "size", "leads")
        .join(clusters, "doc_id", "left")
        .withColumn("class_id", F.coalesce("class_id", "doc_id"))
    )
    cluster_stats = clustered.groupBy("bucket", "class_id").agg(
        F.count("*").alias("size"), *aggregate_bounds()
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.max(F.struct("size", "class_id")).alias("largest"),
        F.struct(*aggregate_bounds()).alias("widest"),
    )
    multi_cluster_buckets = checkpoint(bucket_stats.filter("size > largest.size"))
    return checkpoint(
        lookup_join(clustered, multi_cluster_buckets, "bucket")
        .filter(within_similarity_bounds("widest"))
        .select(
            *clustered.columns,
            "size",
            F.expr("class_id != largest.class_id").alias("leads"),
        )
    )
