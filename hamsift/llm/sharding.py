"""Size-balanced sharding that keeps identical texts in the same shard.

Groups of identical texts are sorted by digest and assigned contiguous byte ranges. Shard boundaries
are placed between groups so as to minimize the size of the largest shard.
"""

from bisect import bisect_right
from collections.abc import Sequence
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.errors import InputError
from hamsift.operators.ordering import with_running_totals
from hamsift.runtime import checkpoint

RECORD_HEADER_BYTES = 8
PROBES_PER_SHARD = 256


def assign_shards(
    docs: DataFrame, n_shards: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns, ``size``, ``shard`` and ``slot`` for each row.

    ``size`` is the text's UTF-8 byte length plus a record header. Slots are consecutive and start
    at 0 in each shard. A group that exceeds the capacity the other shards need gets its own shard,
    and the rest stay balanced. A shard is empty only if there are fewer groups than shards.

    Texts are read once and never shuffled. The boundary search collects a bounded number of group
    ranges per shard and iteration, regardless of the number of groups.

    Null text is treated as empty, and very long texts count at their full size. Slots are ordered
    by text digest, then by id with nulls first. Duplicate rows each get a slot. ``carry`` columns
    named ``size``, ``shard`` or ``slot`` are overwritten, other input columns are ignored, and
    empty input produces an empty result.
    """
    if n_shards < 1:
        raise InputError("There must be at least one shard.")
    text = F.coalesce("text", F.lit(""))
    doc_sizes = docs.select(
        "doc_id",
        F.struct("doc_id", *carry).alias("carried"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (F.octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.lit(1).alias("rows"),
    )
    running_totals = checkpoint(
        with_running_totals(
            checkpoint(doc_sizes), ["digest", "doc_id"], ["size", "rows"]
        )
    )
    groups = running_totals.groupBy("digest").agg(
        F.min(F.col("running_size") - F.col("size")).alias("start"),
        F.max("running_size").alias("end"),
        (F.min("running_rows") - 1).alias("start_row"),
        F.max("running_rows").alias("end_row"),
    )
    first_rows = _find_shard_boundaries(checkpoint(groups.drop("digest")), n_shards)

    row_index = F.col("running_rows") - 1
    shard = _find_interval_index(row_index, first_rows, 0, len(first_rows))
    slot = (
        row_index
        - F.array(*(F.lit(first_row).cast("long") for first_row in first_rows))[shard]
    )
    carry_cols = [
        F.col("carried")[c].alias(c)
        for c in carry
        if c not in ("size", "shard", "slot")
    ]
    return running_totals.select(
        "doc_id", *carry_cols, "size", shard.alias("shard"), slot.alias("slot")
    )


def write_shards(docs: DataFrame, n_shards: int, output_dir: str) -> None:
    """Write ids and texts to ``output_dir/shard=N``, sorted by slot across files in name order.

    Rows with a null id are dropped. All other rows are written, including those with duplicate ids.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    texts = valid_docs.select("doc_id", "text", F.xxhash64("text").alias("variant"))
    assignments = assign_shards(texts, n_shards, carry=["variant"]).drop("size")
    join_keys = ["doc_id", "variant"]
    sharded_docs = assignments.join(texts.dropDuplicates(join_keys), join_keys).drop(
        "variant"
    )
    partitioned = sharded_docs.repartitionByRange("shard", "slot")
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


class _GroupRange(NamedTuple):
    """The byte and row ranges of a group of identical texts; ends are exclusive."""

    start: int
    end: int
    start_row: int
    end_row: int


class _ShardPlan(NamedTuple):
    """A greedy shard assignment, which is exact if no boundary had to be estimated."""

    fits: bool
    first_rows: list[int]
    guessed_cuts: list[int]


def _find_shard_boundaries(groups: DataFrame, n_shards: int) -> list[int]:
    """Return each shard's first row at the smallest capacity for which a greedy plan fits.

    The search starts with only the trailing groups known and estimates the other boundaries. It
    then collects the groups around those estimates and repeats until one capacity is confirmed
    feasible and one byte less is confirmed infeasible.
    """
    last_groups = sorted(
        _GroupRange(*row) for row in groups.orderBy(F.desc("start")).take(n_shards)
    )
    if not last_groups:
        return [0]
    total_bytes = last_groups[-1].end
    known = last_groups
    while True:
        low, high = 0, total_bytes
        while high - low > 1:
            middle = (low + high) // 2
            if _plan_shards_greedily(known, middle, n_shards).fits:
                high = middle
            else:
                low = middle
        best_plan = _plan_shards_greedily(known, high, n_shards)
        estimates = (
            best_plan.guessed_cuts
            + _plan_shards_greedily(known, low, n_shards).guessed_cuts
        )
        if not estimates:
            break
        known = sorted(
            {*known, *_probe_boundary_groups(groups, known, estimates, n_shards)}
        )

    # Moving boundaries back to leave one group per later shard does not increase the maximum size.
    padded = best_plan.first_rows + [last_groups[-1].end_row] * n_shards
    return [
        min(first_row, group.start_row)
        for first_row, group in zip(padded, last_groups, strict=False)
    ]


def _plan_shards_greedily(
    known: list[_GroupRange], capacity: int, n_shards: int
) -> _ShardPlan:
    """Fill shards in order; ``known`` must be sorted and end with the dataset's last group."""
    offset, first_rows, estimates = 0, [0], []
    for _ in range(n_shards):
        limit = offset + capacity
        if limit >= known[-1].end:
            return _ShardPlan(True, first_rows, estimates)
        group = known[bisect_right(known, limit, key=attrgetter("end"))]
        if group.start > limit:
            offset = limit
            estimates.append(limit)
        elif group.start > offset:
            offset = group.start
            first_rows.append(group.start_row)
        else:
            offset = group.end
            first_rows.append(group.end_row)
    return _ShardPlan(offset == known[-1].end, first_rows, estimates)


def _probe_boundary_groups(
    groups: DataFrame, known: list[_GroupRange], estimates: list[int], n_shards: int
) -> list[_GroupRange]:
    """Collect groups at evenly spaced offsets in the unknown ranges around estimated boundaries."""
    next_indices = [
        bisect_right(known, offset, key=attrgetter("end")) for offset in estimates
    ]
    bin_width = max(
        known[i].start - (known[i - 1].end if i else 0) for i in next_indices
    )
    bins = sorted(
        {
            max(0, offset // bin_width + step)
            for offset in estimates
            for step in (-1, 0, 1)
        }
    )
    stride = max(1, bin_width * len(bins) // (PROBES_PER_SHARD * n_shards))
    is_near_boundary = F.expr(f"start div {bin_width}").isin(bins)
    is_probed = F.col("start") + F.pmod(-F.col("start"), F.lit(stride)) < F.col("end")
    return [
        _GroupRange(*row)
        for row in groups.filter(is_near_boundary & is_probed).collect()
    ]


def _find_interval_index(
    value: Column, starts: list[int], low: int, high: int
) -> Column:
    """Build a binary search expression for the index of the last ``starts[low:high] <= value``."""
    if high - low == 1:
        return F.lit(low)
    middle = (low + high) // 2
    left = _find_interval_index(value, starts, low, middle)
    right = _find_interval_index(value, starts, middle, high)
    return F.when(value < starts[middle], left).otherwise(right)
