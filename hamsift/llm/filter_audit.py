"""Audit filter overlap: the rows each filter removes in every ordering, and its Shapley value.

One aggregation over the corpus produces removal counts for every coalition (subset) of filters.
Counts for any step of any ordering are differences between coalitions, so no rescan is needed.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.errors import InputError
from hamsift.functions.constants import nested_literal
from hamsift.llm.arrays import (
    count_per_row,
    offsets_to_row_indices,
    split_words,
    unpack,
)
from hamsift.llm.frames import map_texts, text_or_empty
from hamsift.llm.shapley import shapley_coefficients
from hamsift.operators.lookup import lookup_join
from hamsift.runtime import checkpoint

# Coalitions grow exponentially and orderings factorially; both are literals in the query plan.
MAX_FILTERS = 12
MAX_FILTERS_FOR_ALL_ORDERS = 7

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = "#$%&*|"

_METRIC_NAMES = (
    "n_words",
    "n_distinct_words",
    "n_characters",
    "n_capitals",
    "n_symbols",
)
_STEPS_TYPE = "array<struct<filter_order: array<string>, step: int, place: int, own: int, earlier: int>>"
_IS_SYMBOL = bytes(byte in SYMBOLS.encode() for byte in range(256))


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and the metrics used by common quality filters for each row.

    The metrics are ``n_words`` (split on ASCII whitespace), ``n_distinct_words`` (case-sensitive),
    ``n_characters``, ``n_capitals`` (A to Z), ``n_symbols`` and ``is_copy`` (whether a row with a
    smaller ID has the same text by SHA-256). Texts are read once, in full, and never shuffled, so
    large duplicate groups stay distributed across tasks.

    Null text is treated as empty. Rows with a null ID, and rows tied for the smallest ID of their
    text, are not flagged as duplicates. Other columns are ignored, and empty input returns an empty
    result.
    """
    metrics = map_texts(
        "text",
        lambda: _compute_text_metrics,
        ", ".join(f"{name} long" for name in _METRIC_NAMES),
    )
    digest = F.unhex(F.sha2(text_or_empty("text"), 256))
    doc_metrics = checkpoint(
        docs.select(
            "doc_id", "source", digest.alias("digest"), metrics.alias("measures")
        )
    )
    digest_counts = doc_metrics.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicate_digests = checkpoint(digest_counts.filter(F.col("n") > 1).drop("n"))
    is_duplicate = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return lookup_join(doc_metrics, duplicate_digests, "digest", "left").select(
        "doc_id", "source", "measures.*", is_duplicate.alias("is_copy")
    )


@dataclass(frozen=True)
class FilterAudit:
    """The result of ``audit_filters``.

    ``coalitions`` has one row per ``part``, with ``n_rows``, a ``removals`` array and ``losses``,
    which holds one such array for each of the ``groups``. Entry ``c`` of each array counts the rows
    that fail any filter in bitmask ``c``, where the first filter is the least significant bit.
    """

    filters: Sequence[str]
    groups: Sequence[str]
    coalitions: DataFrame

    def shares(self) -> DataFrame:
        """Return ``fails``, ``unique_fails`` and ``shapley`` for each ``part`` and ``filter``.

        ``shapley`` is the filter's Shapley value multiplied by the number of orderings. This is an
        integer: the number of rows the filter removes, summed over all orderings.
        """
        return self.coalitions.select("part", F.inline(self._shares()))

    def steps(self, orders: Iterable[Sequence[str]] | None = None) -> DataFrame:
        """Return row counts per ``part``, ``filter_order`` and 1-based ``step``, including zeros.

        ``kept`` counts rows remaining after the step, ``removed`` counts rows it drops, and
        ``redundant`` counts rows that fail its filter but were dropped earlier. ``<group>_lost``
        counts the removed rows in each group. The columns of ``shares`` are appended. ``orders``
        defaults to all permutations of the filters.
        """
        prior_mask = F.col("earlier")
        filter_bit = F.col("own")
        losses = F.col("losses")
        share = F.col("shares")[F.col("place")]

        def marginal_removals(removals: Column) -> Column:
            return removals[prior_mask + filter_bit] - removals[prior_mask]

        removed = marginal_removals(F.col("removals"))
        steps = F.inline(nested_literal(self._listed_steps(orders), _STEPS_TYPE))
        with_shares = self.coalitions.withColumn("shares", self._shares())
        return with_shares.select("*", steps).select(
            "part",
            "filter_order",
            "step",
            (F.col("n_rows") - F.col("removals")[prior_mask + filter_bit]).alias(
                "kept"
            ),
            removed.alias("removed"),
            (share["fails"] - removed).alias("redundant"),
            *(
                marginal_removals(losses[i]).alias(f"{name}_lost")
                for i, name in enumerate(self.groups)
            ),
            *(
                share[name].alias(name)
                for name in ("filter", "fails", "unique_fails", "shapley")
            ),
        )

    def _shares(self) -> Column:
        n_filters = len(self.filters)
        removals = F.col("removals")
        full_mask, shares = 2**n_filters - 1, []
        for index, coefficients in enumerate(shapley_coefficients(n_filters)):
            weights = nested_literal(
                [int(c * factorial(n_filters)) for c in coefficients], "array<long>"
            )
            terms = F.zip_with(weights, removals, lambda a, b: a * b)
            share = F.struct(
                F.lit(self.filters[index]).alias("filter"),
                removals[2**index].alias("fails"),
                (removals[full_mask] - removals[full_mask - 2**index]).alias(
                    "unique_fails"
                ),
                _array_sum(terms).alias("shapley"),
            )
            shares.append(share)
        return F.array(*shares)

    def _listed_steps(self, orders: Iterable[Sequence[str]] | None) -> list[dict]:
        if orders is None and len(self.filters) > MAX_FILTERS_FOR_ALL_ORDERS:
            raise InputError(
                "These filters have too many orders to list; name those you want."
            )
        steps = []
        for order in map(
            list, permutations(self.filters) if orders is None else orders
        ):
            if len(set(order) & set(self.filters)) < len(order):
                raise InputError(
                    f"The order {order} repeats a filter or names an unknown one."
                )
            prior_mask = 0
            for step, index in enumerate(map(self.filters.index, order), start=1):
                mask_fields = {"place": index, "own": 2**index, "earlier": prior_mask}
                steps.append({"filter_order": order, "step": step, **mask_fields})
                prior_mask += 2**index
        return steps


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    segment: Column,
    groups: Mapping[str, Column] | None = None,
) -> FilterAudit:
    """Count the rows that each coalition of ``filters`` would remove, per ``segment`` value.

    ``filters`` maps names to predicates that are true when a row fails. ``groups`` defines subsets
    whose removals are counted separately, such as rows labelled good. The segment is output as
    ``part``. Each task shuffles one row per segment and failure pattern, so a segment need not fit
    in one task and the number of segments is unbounded.

    Null predicates count as false, and null is its own segment. Repeated rows are each counted.
    Filters that reject the same rows get equal Shapley values. Unreferenced columns are ignored,
    and empty input produces no segments.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise InputError(
            f"An audit takes 1 to {MAX_FILTERS} filters, not {len(filters)}."
        )
    groups = groups or {}
    failure_mask = sum(
        F.when(predicate, 2**i).otherwise(0)
        for i, predicate in enumerate(filters.values())
    )
    counts = F.array(F.count("*"), *map(F.count_if, groups.values()))
    patterns = df.groupBy(segment.alias("part"), failure_mask.alias("failed")).agg(
        counts.alias("counts")
    )
    segments = patterns.groupBy("part").agg(
        F.sum(F.col("counts")[0]).alias("n_rows"),
        F.collect_list(F.struct("failed", "counts")).alias("patterns"),
    )

    def build_removal_counts(count_index: int) -> Column:
        def count_removed(coalition: Column) -> Column:
            matched = F.filter(
                "patterns", lambda pattern: pattern.failed.bitwiseAND(coalition) != 0
            )
            return _array_sum(
                F.transform(matched, lambda pattern: pattern.counts[count_index])
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(2 ** len(filters) - 1)), count_removed
        )

    losses = F.array(*map(build_removal_counts, range(1, len(groups) + 1))).cast(
        "array<array<long>>"
    )
    coalitions = segments.select(
        "part",
        "n_rows",
        build_removal_counts(0).alias("removals"),
        losses.alias("losses"),
    )
    return FilterAudit(list(filters), list(groups), checkpoint(coalitions))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    (data, byte_offsets), words = unpack(texts), split_words(texts)
    row_word_keys = np.sort(offsets_to_row_indices(words.offsets) << 32 | words.codes)
    metrics = (
        np.diff(words.offsets),
        count_per_row(np.diff(row_word_keys, prepend=-1) != 0, words.offsets),
        pc.utf8_length(texts).to_numpy().astype(np.int64),
        count_per_row((data >= ord("A")) & (data <= ord("Z")), byte_offsets),
        count_per_row(
            np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool), byte_offsets
        ),
    )
    return pa.StructArray.from_arrays(metrics, _METRIC_NAMES)
