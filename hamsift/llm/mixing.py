"""Mix sources according to target weights using weighted fair queueing.

Each source is a randomly ordered queue of documents, served at a rate proportional to its target.
A document's virtual finish time is its queue's cumulative word count, including that document,
divided by the target. Sorting by finish time gives every prefix of the mix the target proportions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.errors import InputError
from hamsift.operators.lookup import lookup_join
from hamsift.operators.ordering import with_position, with_running_totals
from hamsift.runtime import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to sources in code point order, with nulls last."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_rank") % len(weights)
    ]


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted sources."""
    weight_map = F.create_map(
        *(F.lit(x) for name, w in weights.items() for x in (name, float(w)))
    )
    return F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default))


@dataclass(frozen=True)
class Mix:
    """The result of ``mix_sources``.

    ``sizes`` contains ``doc_id``, ``source``, ``size``, ``source_size`` and ``target`` for every
    document. ``schedule`` contains ``position`` (0-based), ``doc_id`` and ``repeat`` (0-based) for
    each occurrence of a document in the mix.
    """

    sizes: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with the scheduled ``copies`` and their total word count, ``taken``."""
        copy_counts = self.schedule.groupBy("doc_id").agg(F.count("*").alias("copies"))
        joined = self.sizes.join(copy_counts, "doc_id", "left").fillna({"copies": 0})
        return joined.withColumn("taken", F.col("copies") * F.col("size"))

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` in schedule order, once per scheduled occurrence.

        After writing to Parquet, positions can be recovered with ``frames.with_stored_position``.
        """
        rows = _deduplicate_by_id(docs, F.struct("*"))
        return self.schedule.join(rows, "doc_id").orderBy("position").select("row.*")


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> Mix:
    """Select and order documents, splitting a word budget across sources by ``weight``.

    ``weight`` is an expression over ``source``, ``source_rank`` and ``source_size``; null or
    negative values count as 0. The budget is ``budget_share`` times the total word count. A
    source's target is capped at ``max_repeats`` times its size, and the excess is redistributed by
    weight. Documents are never split, so a source can miss its target by about one document. The
    result depends on ``seed`` but not on partitioning. Texts are read once and not shuffled, and
    no source has to fit in a single task.

    Null is treated as a separate source. Documents with no words, including null texts, are never
    selected. Long documents are counted in full and selected only if they fit the budget entirely.
    Finish time ties go to the smaller id. Rows with a null id are dropped. Rows are deduplicated by
    id, with a hash of source and text as the tiebreaker. Other columns are ignored, and empty input
    produces an empty mix.
    """
    if budget_share < 0 or max_repeats < 1:
        raise InputError(
            "The budget share must not be negative, nor the repeats fewer than one."
        )
    size = (
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    # Non-null join key that sorts the null source last.
    queue_key = F.coalesce(F.concat(F.lit("0"), "row.source"), F.lit("1")).alias(
        "queue"
    )
    doc_sizes = checkpoint(
        _deduplicate_by_id(docs, F.struct("source", size)).select(
            "doc_id", "row.*", queue_key
        )
    )
    sources = checkpoint(
        doc_sizes.groupBy("queue", "source").agg(F.sum("size").alias("source_size"))
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sizes = lookup_join(
        doc_sizes,
        _allocate_budget(sources, weight, float(budget), max_repeats),
        "queue",
    )
    return Mix(
        sizes.select("doc_id", "source", "size", "source_size", "target"),
        _build_schedule(sizes, budget, max_repeats, seed),
    )


def _deduplicate_by_id(docs: DataFrame, row: Column) -> DataFrame:
    """Return one ``row`` per ``doc_id``, selecting the same record for any ``row`` expression."""
    hashed = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", row.alias("row"), F.xxhash64("source", "text").alias("draw")
    )
    return hashed.groupBy("doc_id").agg(F.min_by("row", "draw").alias("row"))


def _allocate_budget(
    sources: DataFrame, weight: Column, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget across sources by water-filling, in words per unit of weight.

    Sources saturate in order of cap / weight. Each source gives a candidate level by assuming that
    only the preceding sources are capped. No candidate exceeds the true level, so take the maximum.
    """
    weighted = with_position(sources, "queue", "source_rank").select(
        "queue",
        "source_size",
        F.greatest(weight.cast("double"), F.lit(0.0)).alias("weight"),
    )
    cap = F.when(F.col("weight") > 0, F.col("source_size") * max_repeats).otherwise(0)
    capped = weighted.withColumns(
        {"cap": cap, "full_at": F.try_divide(cap, F.col("weight"))}
    )
    totals = checkpoint(
        with_running_totals(capped, ["full_at", "queue"], ["cap", "weight"])
    )
    level = F.try_divide(
        budget - (F.col("running_cap") - F.col("cap")),
        F.col("total_weight") - F.col("running_weight") + F.col("weight"),
    )
    max_level = totals.agg(F.max(level)).first()[0] or 0.0
    target = F.least(F.col("cap").cast("double"), F.col("weight") * max_level)
    return totals.select("queue", "source_size", target.alias("target"))


def _build_schedule(
    sizes: DataFrame, budget: float, max_repeats: int, seed: int
) -> DataFrame:
    eligible = sizes.filter((F.col("size") > 0) & (F.col("target") > 0)).drop("source")
    hashed = eligible.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    queued = with_running_totals(hashed, ["draw", "doc_id"], ["size"], ["queue"])
    cumulative_words = F.col("repeat") * F.col("source_size") + F.col("running_size")
    occurrences = queued.withColumn(
        "repeat", F.explode(F.lit(list(range(max_repeats))))
    ).select(
        "doc_id",
        "repeat",
        "size",
        (cumulative_words / F.col("target")).alias("finish"),
        F.lit(1).alias("rows"),
    )
    ordered = with_running_totals(occurrences, ["finish", "doc_id"], ["size", "rows"])
    return ordered.filter(F.col("running_size") <= budget).select(
        (F.col("running_rows") - 1).alias("position"), "doc_id", "repeat"
    )
