"""Connected components over an edge list of document IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.operators.lookup import lookup_join
from hamsift.runtime import checkpoint

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``doc_id`` to ``class_id``, the smallest ID (root) of its component.

    ``input_edges`` has two ID columns. Each iteration hooks every document to its smallest
    neighbour and then jumps to that neighbour's parent, halving paths until every component is a
    star. Once the edges fit in one task, the algorithm runs there to avoid a shuffle per iteration.
    """
    edges = checkpoint(_normalize_edges(input_edges, *map(F.col, input_edges.columns)))
    while (n_edges := edges.count()) > max_edges_per_task:
        parents = checkpoint(edges.groupBy("high").agg(F.min("low").alias("parent")))
        grandparents = parents.toDF("parent", "above")
        pointers = checkpoint(lookup_join(parents, grandparents, "parent", "left"))
        if pointers.filter(F.col("above").isNull()).count() == n_edges:
            return edges.toDF("doc_id", "class_id")
        pointers = pointers.select(
            "high", "parent", F.coalesce("above", "parent").alias("target")
        )
        non_tree_edges = lookup_join(edges, pointers, "high").filter(
            F.col("low") != F.col("parent")
        )
        low_pointers = pointers.select(
            F.col("high").alias("low"), F.col("target").alias("low_target")
        )
        non_tree_edges = lookup_join(non_tree_edges, low_pointers, "low", "left")
        remapped_edges = _normalize_edges(
            non_tree_edges, F.col("target"), F.coalesce("low_target", "low")
        )
        edges = checkpoint(
            remapped_edges.union(pointers.select("high", "target")).distinct()
        )
    return checkpoint(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "doc_id long, class_id long"
        )
    )


def _normalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return edges.filter(src != dst).select(*endpoints)


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["high"], batch["low"]]) for batch in batches]
    if not endpoints:
        return
    ids, endpoints = np.unique(np.hstack(endpoints), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    is_non_root = ids[roots] != ids
    yield pa.record_batch(
        {"doc_id": ids[is_non_root], "class_id": ids[roots][is_non_root]}
    )
