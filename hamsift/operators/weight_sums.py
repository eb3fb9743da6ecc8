"""Three strategies for summing a message's token weights, chosen by model size.

All three accumulate in token order, starting from 0, so their results are bitwise identical.
Each takes rows and their tokens. It returns the rows, possibly with a helper column, and an array
of sums: one per model, or just the sum for the model at index ``only``.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hamsift.functions.constants import dictionary
from hamsift.operators.lookup import estimate_worker_bytes
from hamsift.operators.word_table import WordTable
from hamsift.runtime import checkpoint, collect_if_small

MAX_INLINE_WEIGHTS = 100_000

WeightSumResult = tuple[DataFrame, Column]
WeightSums = Callable[[DataFrame, Column, Column | None], WeightSumResult]


def choose_weight_sums(
    weights: DataFrame,
    model_names: Sequence[str],
    max_inline_weights: int,
    max_broadcast_bytes: int,
) -> WeightSums:
    """Choose the cheapest strategy for the size of ``weights`` (model_name, word, weight)."""
    if (
        rows := collect_if_small(weights, max_inline_weights // len(model_names))
    ) is not None:
        return InlineSums(rows, model_names)
    model_weights = (
        F.when(F.col("model_name") == name, F.col("weight")) for name in model_names
    )
    weight_aggs = (F.zeroifnull(F.sum(weight)) for weight in model_weights)
    weights_by_word = checkpoint(
        weights.groupBy("word").agg(F.array(*weight_aggs).alias("weights"))
    )
    if (
        estimate_worker_bytes(weights_by_word, 8 * len(model_names))
        <= max_broadcast_bytes
    ):
        return BroadcastSums(weights_by_word)
    return JoinedSums(weights_by_word, len(model_names), max_broadcast_bytes)


class InlineSums:
    """Embed the weights in the query plan as a literal, avoiding shuffles and Python UDFs."""

    def __init__(self, weights: list[Row], model_names: Sequence[str]):
        self._n_models = len(model_names)
        self._by_word: dict[str, list[float]] = {}
        for name, word, weight in weights:
            self._by_word.setdefault(word, [0.0] * len(model_names))[
                model_names.index(name)
            ] = weight

    def __call__(
        self, rows: DataFrame, tokens: Column, only: Column | None
    ) -> WeightSumResult:
        lookup_weights = dictionary(self._by_word, "array<double>")
        token_weights = F.array_compact(
            F.transform(F.coalesce(tokens, F.array()), lookup_weights)
        )
        return rows, _sum_weights(
            token_weights, range(self._n_models) if only is None else [only]
        )


class BroadcastSums:
    """Broadcast the weights once per Python worker and sum in Arrow batches, without a shuffle."""

    def __init__(self, weights_by_word: DataFrame):
        table = weights_by_word.toArrow()
        weights = (
            table["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        words = pd.Index(table["word"].to_numpy(), dtype=object)
        self._shared = weights_by_word.sparkSession.sparkContext.broadcast(
            (words, weights)
        )

    def __call__(
        self, rows: DataFrame, tokens: Column, only: Column | None
    ) -> WeightSumResult:
        broadcast_weights = self._shared

        @F.arrow_udf("array<double>")
        def add_weights(token_lists: pa.Array) -> pa.Array:
            words, weights = broadcast_weights.value
            encoded = token_lists.flatten().dictionary_encode()
            distinct_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
            word_indices = words.get_indexer(distinct_tokens)[
                encoded.indices.to_numpy()
            ]
            row_indices = token_lists.value_parent_indices().to_numpy()[
                word_indices >= 0
            ]
            sums = [
                np.bincount(row_indices, w, len(token_lists))
                for w in weights[word_indices[word_indices >= 0]].T
            ]
            offsets = np.arange(len(token_lists) + 1, dtype=np.int32) * len(sums)
            return pa.ListArray.from_arrays(offsets, np.array(sums, float).ravel("F"))

        return rows, _select_model_sums(add_weights(tokens), only)


class JoinedSums:
    """Broadcast only the weights of frequent words, and join rare tokens by word."""

    def __init__(
        self, weights_by_word: DataFrame, n_models: int, max_broadcast_bytes: int
    ):
        self._names = [f"weight_{i}" for i in range(n_models)]
        columns = {name: F.col("weights")[i] for i, name in enumerate(self._names)}
        self._table = WordTable(
            weights_by_word.withColumns(columns), self._names, max_broadcast_bytes
        )

    def __call__(
        self, rows: DataFrame, tokens: Column, only: Column | None
    ) -> WeightSumResult:
        token_weights = F.transform(
            "_known", lambda token: F.array(*(token[n] for n in self._names))
        )
        sums = _sum_weights(
            token_weights, range(len(self._names)) if only is None else [only]
        )
        return self._table.match(rows, tokens, "_known", in_order=True), sums


def _sum_weights(
    token_weights: Column, model_indices: Sequence[int | Column]
) -> Column:
    def sum_for_model(weights: Column, model_idx: int | Column) -> Column:
        return F.aggregate(
            weights, F.lit(0.0), lambda acc, x: acc + F.get(x, model_idx)
        )

    # Bind the lookup to a lambda variable so that it is evaluated once instead of once per model.
    return F.transform(
        F.array(token_weights),
        lambda w: F.array(*(sum_for_model(w, m) for m in model_indices)),
    )[0]


def _select_model_sums(sums: Column, only: Column | None) -> Column:
    return sums if only is None else F.array(F.get(sums, only))
