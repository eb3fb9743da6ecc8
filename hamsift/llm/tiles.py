"""Compare bucket members in pairs of tiles, without materializing a row per document pair.

Each document is assigned to one tile of bounded size, grouped by its largest bucket. A document
pair therefore maps to one tile pair and is compared once, however many buckets it shares.
A vector is shuffled once for each tile that holds a candidate match.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.arrays import unpack
from hamsift.llm.weighted_minhash import overlap_bounds, weighted_jaccard
from hamsift.operators.ordering import with_running_totals
from hamsift.runtime import broadcast_if_small, checkpoint

# Tile capacity in documents or shingles, whichever is reached first.
MEMBERS_PER_TILE = 2048
SHINGLES_PER_TILE = 2**19
# With more candidates than this per document, a matrix product prunes most of them first.
_FEW_CANDIDATES = 4

# Vector weight columns. Under each weighting, a document's "reach" is an upper bound on the total
# weight of any similar document.
WEIGHTINGS = ("tfidf", "tf")
BOUNDS = tuple(
    f"{name}_{bound}" for name in WEIGHTINGS for bound in ("weight", "reach")
)

_COMPARISON_SCHEMA = (
    "n_vectors long, n_candidates long, n_verified long, links array<array<long>>"
)


def aggregate_bounds() -> list[Column]:
    """Return aggregates for a group's minimum weight and maximum reach, named as in ``BOUNDS``."""
    return [
        (F.min if name.endswith("weight") else F.max)(name).alias(name)
        for name in BOUNDS
    ]


def within_similarity_bounds(group: str) -> Column:
    """Check whether a document could match one in ``group``, a struct of ``aggregate_bounds``."""
    predicate_template = "({0}.{1}_weight <= {1}_reach AND {1}_weight <= {0}.{1}_reach)"
    return F.expr(
        " OR ".join(predicate_template.format(group, name) for name in WEIGHTINGS)
    )


def compare_in_tiles(
    members: DataFrame, vectors: DataFrame, threshold: float, with_pivots: bool
) -> DataFrame:
    """Compare each member flagged ``leads`` with the members of other classes in its bucket.

    ``members`` has one row per ``bucket`` and ``doc_id``. If ``with_pivots`` is true, compare the
    pairs where one document is the pivot of a shared bucket; otherwise compare all other pairs.
    Returns one row per tile pair, with comparison counts and ``links`` that connect all its
    similar documents.
    """

    def compare_tile_pair(docs: pa.Table) -> pa.Table:
        return _verify_candidates(threshold, with_pivots, docs)

    # With pivots, a tile is paired with only a few tiles; without, it may be paired with all.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled = checkpoint(
        _assign_tiles(
            members, n_partitions if with_pivots else math.isqrt(2 * n_partitions)
        )
    )
    assignments = broadcast_if_small(checkpoint(_assign_tile_pairs(tiled)))
    is_pivot = F.transform("bands", lambda bucket: F.array_contains("pivot_of", bucket))
    assigned_vectors = (
        vectors.join(assignments, "doc_id")
        .withColumn("is_pivot", is_pivot)
        .drop("pivot_of")
    )
    # Similar vectors compress so well that size-based partitioning would give one task many pairs.
    partitioned = assigned_vectors.repartitionByRange(
        n_partitions, "low_tile", "high_tile"
    )
    return partitioned.groupBy("low_tile", "high_tile").applyInArrow(
        compare_tile_pair, _COMPARISON_SCHEMA
    )


def _assign_tiles(members: DataFrame, min_tiles: int) -> DataFrame:
    """Assign documents to tiles, shrinking tiles if needed to get ``min_tiles`` for parallelism.

    Members flagged ``leads`` fill separate tiles when there are many of them, so few tiles are
    paired with all others.
    """
    doc_columns = "doc_id", "class_id", *BOUNDS, "pivot_of"
    docs = members.groupBy(*doc_columns).agg(
        F.max_by("bucket", F.struct("size", "bucket")).alias("largest_bucket"),
        F.bool_or("leads").alias("ever_leads"),
        F.greatest(
            F.max("n_shingles"), F.lit(SHINGLES_PER_TILE // MEMBERS_PER_TILE)
        ).alias("load"),
        F.collect_list(F.struct("bucket", "leads")).alias("seats"),
    )
    docs_with_totals = with_running_totals(
        docs, ["largest_bucket", "ever_leads", "doc_id"], ["load"]
    )
    tile_capacity = f"least({SHINGLES_PER_TILE}, ceil(total_load / {min_tiles}))"
    tile = F.expr(f"(running_load - load) DIV {tile_capacity}").alias("tile")
    return docs_with_totals.select(*doc_columns, tile, "seats")


def _assign_tile_pairs(tiled: DataFrame) -> DataFrame:
    """Map each document to the tile pairs in which it may have a match.

    Members are aggregated per tile before the self-join on bucket, so no join has a hot key.
    """
    memberships = tiled.select("*", F.inline("seats"))
    group_keys = ["bucket", "tile", "leads"]
    groups = (
        memberships.groupBy(group_keys)
        .agg(*aggregate_bounds())
        .select("bucket", F.struct("*").alias("one"))
    )
    group_pairs = groups.filter("one.leads").join(
        groups.toDF("bucket", "other"), "bucket"
    )
    swapped_pair = F.struct(F.col("other").alias("one"), F.col("one").alias("other"))
    symmetric_pairs = group_pairs.select(
        F.inline(F.array(F.struct("one", "other"), swapped_pair))
    )
    return (
        memberships.join(
            symmetric_pairs.select(*(f"one.{name}" for name in group_keys), "other"),
            group_keys,
        )
        .filter(within_similarity_bounds("other"))
        .select(
            "doc_id",
            "class_id",
            "pivot_of",
            "tile",
            F.least("tile", "other.tile").alias("low_tile"),
            F.greatest("tile", "other.tile").alias("high_tile"),
        )
        .distinct()
    )


def _verify_candidates(threshold: float, with_pivots: bool, docs: pa.Table) -> pa.Table:
    """Verify the candidate pairs of two tiles, skipping those already linked transitively."""
    tiles = docs["tile"].to_numpy()
    left, right = (
        np.flatnonzero(tiles == docs[n][0].as_py()) for n in ("low_tile", "high_tile")
    )
    hashes, offsets = unpack(docs["hashes"].combine_chunks(), np.uint64)
    weights = {
        name: unpack(docs[name].combine_chunks(), np.float32)[0] for name in WEIGHTINGS
    }

    def may_overlap(weighting: str) -> np.ndarray:
        totals = docs[f"{weighting}_weight"].to_numpy()
        min_overlap = (totals[left, None] + totals[right]) * (
            threshold / (1 + threshold)
        )
        return (
            overlap_bounds(hashes, weights[weighting], offsets, left, right)
            >= min_overlap
        )

    candidates = _candidate_mask(docs, left, right, with_pivots)
    if (n_candidates := np.count_nonzero(candidates)) > _FEW_CANDIDATES * len(docs):
        candidates &= np.any([may_overlap(name) for name in WEIGHTINGS], axis=0)

    def get_vector(row: int, weighting: str) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(offsets[row], offsets[row + 1])
        return hashes[row_slice], weights[weighting][row_slice]

    def is_similar(left_row: int, right_row: int, weighting: str) -> bool:
        return (
            weighted_jaccard(
                *get_vector(left_row, weighting), *get_vector(right_row, weighting)
            )
            >= threshold
        )

    doc_ids = docs["doc_id"].to_numpy()
    class_ids = docs["class_id"].to_numpy().copy()
    links, n_verified = [], 0
    for left_row, is_candidate in zip(left, candidates, strict=True):
        for right_row in right[
            is_candidate & (class_ids[right] != class_ids[left_row])
        ]:
            if class_ids[right_row] != class_ids[left_row]:
                n_verified += 1
                if any(is_similar(left_row, right_row, name) for name in WEIGHTINGS):
                    class_ids[class_ids == class_ids[right_row]] = class_ids[left_row]
                    links.append(doc_ids[[left_row, right_row]])
    metrics = {
        "n_vectors": [len(docs)],
        "n_candidates": [n_candidates],
        "n_verified": [n_verified],
    }
    return pa.table(
        metrics | {"links": pa.array([links], pa.list_(pa.list_(pa.int64())))}
    )


def _candidate_mask(
    docs: pa.Table, left: np.ndarray, right: np.ndarray, with_pivots: bool
) -> np.ndarray:
    """Flag the pairs that share a band, satisfy the weight bounds and are in different classes."""

    def get_values_by_band(column: str) -> np.ndarray:
        values = docs[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return values.reshape(len(docs), -1).T

    def is_within_bounds(weighting: str) -> np.ndarray:
        weight = docs[f"{weighting}_weight"].to_numpy()
        upper_bound = docs[f"{weighting}_reach"].to_numpy()
        return (weight[left, None] <= upper_bound[right]) & (
            upper_bound[left, None] >= weight[right]
        )

    shares_bucket, is_pivot_pair = np.zeros((2, len(left), len(right)), bool)
    for keys, is_pivot in zip(
        get_values_by_band("bands"), get_values_by_band("is_pivot"), strict=True
    ):
        shares_band = keys[left, None] == keys[right]
        shares_bucket |= shares_band
        is_pivot_pair |= shares_band & (is_pivot[left, None] | is_pivot[right])
    candidates = is_pivot_pair if with_pivots else shares_bucket & ~is_pivot_pair

    class_ids = docs["class_id"].to_numpy()
    candidates &= np.any([is_within_bounds(name) for name in WEIGHTINGS], axis=0)
    candidates &= class_ids[left, None] != class_ids[right]
    return np.triu(candidates, 1) if np.array_equal(left, right) else candidates
