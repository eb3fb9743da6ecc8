"""Random forests and gradient-boosted trees whose cost scales with the non-zero word counts.

MLlib's trees densify every vector, so their time and memory grow with rows times words. Here
examples stay sparse, in blocks of bounded size. Trees grow level by level: tasks build histograms
of their blocks, a shuffle merges them, and only each leaf's best split is collected to the driver.
Splits maximize variance reduction, which is equivalent to the Gini criterion for class labels.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Splits test whether a word count is at least a threshold between 1 and 7.
N_BINS = 8
# Target block size, measured as rows plus non-zero entries.
BLOCK_ENTRIES = 2**20
# Maximum (leaf, word) pairs for which a task holds histograms at once, at 128 bytes each.
MAX_CANDIDATES = 2**18

_MAX_LEAVES_PER_SEARCH = 128
# Differences between means below this tolerance are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-9


class _SparseCounts(NamedTuple):
    """Binned word counts in compressed sparse column (CSC) format; ``starts`` has word offsets."""

    n_rows: int
    starts: np.ndarray
    rows: np.ndarray
    bins: np.ndarray


class _Block(NamedTuple):
    counts: _SparseCounts
    targets: np.ndarray
    weights: np.ndarray
    name: tuple[int, int]


class _SplitSearch(NamedTuple):
    """A subset of one tree's leaves, with a row of candidate split words for each leaf."""

    tree: int
    leaves: list[int]
    words: np.ndarray


class Tree(NamedTuple):
    """A decision tree stored as ordered ``splits``, with each leaf's mean target in ``values``.

    All rows start in leaf 0. A split ``(leaf, word, threshold)`` moves that leaf's rows whose count
    of ``word`` is at least ``threshold`` to a new leaf, the right child. The left child keeps the
    parent's index, so rows without the word need no processing.
    """

    splits: list[tuple[int, int, int]]
    values: list[float]

    def leaves_of(self, counts: _SparseCounts) -> np.ndarray:
        leaves = np.zeros(counts.n_rows, np.int32)
        for new_leaf, (leaf, word, threshold) in enumerate(self.splits, start=1):
            word_slice = slice(counts.starts[word], counts.starts[word + 1])
            rows = counts.rows[word_slice]
            leaves[
                rows[
                    (leaves.take(rows) == leaf) & (counts.bins[word_slice] >= threshold)
                ]
            ] = new_leaf
        return leaves


class Ensemble(NamedTuple):
    """A tree ensemble that predicts spam when the weighted sum of outputs exceeds ``cutoff``."""

    n_words: int
    trees: Sequence[Tree] = ()
    shares: Sequence[float] = ()
    cutoff: float = 0.0

    def scores(self, counts: _SparseCounts) -> np.ndarray:
        scores = np.zeros(counts.n_rows)
        for tree, tree_weight in zip(self.trees, self.shares, strict=True):
            scores += np.multiply(tree_weight, tree.values).take(tree.leaves_of(counts))
        return scores

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from sparse ``features``."""

        @F.arrow_udf("double")
        def predict(words: pa.Array, values: pa.Array) -> pa.Array:
            scores = self.scores(_by_word(words, values, self.n_words))
            return pa.array((scores > self.cutoff).astype(float))

        return examples.withColumn("prediction", predict(*_sparse_vector_columns()))


def fit_forest(
    examples: DataFrame, n_words: int, n_trees: int, max_depth: int, seed: int
) -> Ensemble:
    """Fit a random forest, bootstrapping rows per tree and sampling sqrt(n_words) words per leaf.

    ``features`` must be sparse vectors of integer counts, as produced by a vocabulary.
    """
    rng = np.random.default_rng(seed)
    n_sampled = math.ceil(math.sqrt(n_words))

    def bootstrap(block: _Block, tree_idx: int) -> tuple[np.ndarray, np.ndarray]:
        sample_counts = np.random.default_rng([seed, tree_idx, *block.name]).poisson(
            1, block.counts.n_rows
        )
        return block.weights * sample_counts, block.targets

    def sample_words() -> np.ndarray:
        return np.sort(rng.choice(n_words, n_sampled, replace=False))

    with _cached_blocks(examples, n_words) as blocks:
        trees = _grow_trees(
            blocks, n_trees, max_depth, bootstrap, sample_words, pure_values=(0, 1)
        )
    return Ensemble(n_words, trees, [1 / n_trees] * n_trees, cutoff=0.5)


def fit_boosted_trees(
    examples: DataFrame, n_words: int, n_trees: int, max_depth: int, step: float
) -> Ensemble:
    """Fit gradient-boosted trees with log loss.

    As in MLlib, the first tree fits the labels and later trees fit the negative gradient. Every
    leaf considers every word. ``features`` has the same requirements as in ``fit_forest``.
    """
    model = Ensemble(n_words)
    all_words = partial(np.arange, n_words)
    with _cached_blocks(examples, n_words) as blocks:
        for tree_weight in [1.0] + [step] * (n_trees - 1):
            (tree,) = _grow_trees(
                blocks, 1, max_depth, partial(_residuals, model), all_words
            )
            model = Ensemble(
                n_words, [*model.trees, tree], [*model.shares, tree_weight]
            )
    return model


def _residuals(
    model: Ensemble, block: _Block, _tree: int
) -> tuple[np.ndarray, np.ndarray]:
    signs = 2.0 * block.targets - 1
    if not model.trees:
        return block.weights, signs
    return block.weights, 4 * signs / (
        1 + np.exp(2 * signs * model.scores(block.counts))
    )


def _sparse_vector_columns() -> list[Column]:
    return [
        F.unwrap_udt("features")[name].alias(name) for name in ("indices", "values")
    ]


def _by_word(words: pa.Array, values: pa.Array, n_words: int) -> _SparseCounts:
    word_indices = words.flatten().to_numpy()
    order = np.argsort(word_indices.astype(np.min_scalar_type(n_words)), kind="stable")
    rows = np.repeat(
        np.arange(len(words), dtype=np.int32), words.value_lengths().to_numpy()
    )
    bins = np.minimum(values.flatten().to_numpy(), N_BINS - 1).astype(np.uint8)
    starts = np.concatenate(
        [[0], np.bincount(word_indices, minlength=n_words).cumsum()]
    )
    return _SparseCounts(len(words), starts, rows[order], bins[order])


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        n_entries += len(batch) + len(batch["indices"].flatten())
        if n_entries >= BLOCK_ENTRIES:
            yield pa.Table.from_batches(buffer)
            buffer, n_entries = [], 0
    if n_entries:
        yield pa.Table.from_batches(buffer)


@contextmanager
def _cached_blocks(examples: DataFrame, n_words: int) -> Iterator[RDD]:
    """Yield a cached RDD of serialized blocks.

    The input is coalesced to one partition per core because each task shuffles full histograms.
    """

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_idx, table in enumerate(_coalesce_batches(batches)):
            words, values, targets, weights = (
                column.combine_chunks() for column in table.columns
            )
            counts = _by_word(words, values, n_words)
            block_id = (TaskContext.get().partitionId(), block_idx)
            fields = tuple(counts), targets.to_numpy(), weights.to_numpy(), block_id
            yield pa.record_batch({"block": [pickle.dumps(fields)]})

    rows = examples.select(*_sparse_vector_columns(), F.col("target").cast("byte"), "n")
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    serialized = rows.coalesce(n_cores).mapInArrow(serialize_blocks, "block binary")
    blocks = serialized.rdd.map(lambda row: row.block).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _grow_trees(
    blocks: RDD,
    n_trees: int,
    max_depth: int,
    get_weights_and_targets: Callable[[_Block, int], tuple[np.ndarray, np.ndarray]],
    sample_words: Callable[[], np.ndarray],
    pure_values: Sequence[float] = (),
) -> list[Tree]:
    """Grow all trees level by level. Leaves whose mean is in ``pure_values`` are terminal."""
    trees = [Tree([], [0.0]) for _ in range(n_trees)]
    active_leaves = [[0] for _ in trees]
    for _ in range(max_depth):
        best_splits = []
        for searches in _batch_split_searches(active_leaves, sample_words):
            best_splits += _find_best_splits(
                blocks, trees, searches, get_weights_and_targets
            )
        active_leaves = [[] for _ in trees]
        for tree_idx, leaf, mean, split in sorted(best_splits):
            splits, values = trees[tree_idx]
            values[leaf] = mean
            if split:
                word, threshold, right_mean = split
                splits.append((leaf, word, threshold))
                values.append(right_mean)
                active_leaves[tree_idx] += [
                    n for n in (leaf, len(splits)) if values[n] not in pure_values
                ]
    return trees


def _batch_split_searches(
    active_leaves: list[list[int]], sample_words: Callable[[], np.ndarray]
) -> Iterator[list[_SplitSearch]]:
    """Yield one level's split searches in batches whose histograms fit in a task's memory."""
    searches, n_candidates = [], 0
    for tree_idx, leaves in enumerate(active_leaves):
        if not leaves:
            continue
        words = np.array([sample_words() for _ in leaves], np.int32)
        stride = max(1, min(_MAX_LEAVES_PER_SEARCH, MAX_CANDIDATES // words.shape[1]))
        for start in range(0, len(leaves), stride):
            search = _SplitSearch(
                tree_idx, leaves[start : start + stride], words[start : start + stride]
            )
            if searches and n_candidates + search.words.size > MAX_CANDIDATES:
                yield searches
                searches, n_candidates = [], 0
            searches.append(search)
            n_candidates += search.words.size
    if searches:
        yield searches


def _find_best_splits(
    blocks: RDD,
    trees: list[Tree],
    searches: list[_SplitSearch],
    get_weights_and_targets: Callable,
) -> list[tuple]:
    def aggregate_histograms(
        partition: Iterable[bytes],
    ) -> Iterable[tuple[int, np.ndarray]]:
        totals = {}
        for counts, *other_fields in map(pickle.loads, partition):
            block = _Block(_SparseCounts(*counts), *other_fields)
            for search_idx, search in enumerate(searches):
                weights, targets = get_weights_and_targets(block, search.tree)
                histograms = _histograms(
                    block.counts, trees[search.tree], search, weights, targets
                )
                totals[search_idx] = totals.get(search_idx, 0) + histograms
        return totals.items()

    n_tasks = min(len(searches), blocks.context.defaultParallelism)
    totals = blocks.mapPartitions(aggregate_histograms).reduceByKey(np.add, n_tasks)
    return totals.flatMap(
        lambda kv: _choose_leaf_splits(searches[kv[0]], kv[1])
    ).collect()


def _histograms(
    counts: _SparseCounts,
    tree: Tree,
    search: _SplitSearch,
    weights: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Sum weights and weighted targets by leaf, word and bin. Bin 0 holds the leaf totals."""
    n_leaves, n_sampled = search.words.shape
    leaf_positions = np.full(len(tree.values), n_leaves, np.int32)
    leaf_positions[search.leaves] = np.arange(n_leaves)
    row_leaf_positions = leaf_positions.take(tree.leaves_of(counts))

    unique_words, word_codes = np.unique(search.words.ravel(), return_inverse=True)
    slot_table = np.full((len(unique_words), n_leaves + 1), -1, np.int32)
    slot_table[word_codes, np.arange(n_leaves).repeat(n_sampled)] = np.arange(
        len(word_codes)
    )
    ends = counts.starts[unique_words + 1]
    lengths = ends - counts.starts[unique_words]
    rows, bins = counts.rows, counts.bins
    if lengths.sum() < len(rows):
        entry_indices = np.arange(lengths.sum()) + (ends - lengths.cumsum()).repeat(
            lengths
        )
        rows = rows.take(entry_indices)
        bins = bins.take(entry_indices)
    table_offsets = np.arange(0, slot_table.size, n_leaves + 1).repeat(lengths)
    slots = slot_table.take(table_offsets + row_leaf_positions.take(rows))
    matches = np.flatnonzero(slots >= 0)
    rows = rows.take(matches)
    flat_bins = slots.take(matches) * N_BINS + bins.take(matches)

    histograms = np.empty((2, n_leaves, n_sampled, N_BINS))
    for hist, row_values in zip(histograms, (weights, weights * targets), strict=True):
        hist[:] = np.bincount(flat_bins, row_values.take(rows), hist.size).reshape(
            hist.shape
        )
        hist[..., 0] = np.bincount(row_leaf_positions, row_values, n_leaves)[
            :n_leaves, None
        ]
    return histograms


def _choose_leaf_splits(
    search: _SplitSearch, histograms: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(tree, leaf, left_mean, split)`` with the highest-gain split of each leaf.

    ``split`` is ``(word, threshold, right_mean)``. If there is no valid split, it is None and
    ``left_mean`` is the mean of the whole leaf.
    """
    for leaf_position, leaf in enumerate(search.leaves):
        weight, target_sum = histograms[:, leaf_position, 0, 0]
        right_weight, right_sum = histograms[:, leaf_position, :, :0:-1].cumsum(
            axis=-1
        )[..., ::-1]
        with np.errstate(divide="ignore", invalid="ignore"):
            left_mean, right_mean = (target_sum - right_sum) / (
                weight - right_weight
            ), right_sum / right_weight
            mean_diff = abs(left_mean - right_mean)
            is_valid = (
                (right_weight > 0)
                & (right_weight < weight)
                & (mean_diff > _ROUNDING_TOLERANCE)
            )
            gains = np.where(
                is_valid, right_weight * (weight - right_weight) * mean_diff**2, 0
            )
        if not is_valid.any():
            yield search.tree, leaf, float(target_sum / weight) if weight else 0.0, None
            continue
        best = divmod(int(gains.argmax()), N_BINS - 1)
        split = (
            int(search.words[leaf_position, best[0]]),
            best[1] + 1,
            float(right_mean[best]),
        )
        yield search.tree, leaf, float(left_mean[best]), split
