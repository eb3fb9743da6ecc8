import hashlib
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from hamsift.llm import sharding
from hamsift.llm.sharding import assign_shards, write_shards
from hamsift.runtime import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import ODD_TEXTS, documents, with_clashing_columns


def group_sizes_in_order(texts):
    counts = Counter((text or "").encode() for text in texts)
    sorted_contents = sorted(
        counts, key=lambda content: hashlib.sha256(content).digest()
    )
    return [(len(content) + 8) * counts[content] for content in sorted_contents]


def min_max_shard_size(sizes, n_shards):
    """Return the smallest possible maximum shard size by searching all split points."""

    @cache
    def solve(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), solve(end, remaining_shards - 1)) for end in ends
        )

    return solve(0, n_shards)


def check_and_get_shard_sizes(spark, texts, n_shards):
    """Validate sizes, slots and co-location of duplicate texts, then return the bytes per shard."""
    rows = assign_shards(documents(spark, texts), n_shards).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        assert row.size == len((texts[row.doc_id] or "").encode()) + 8
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[texts[row.doc_id] or ""].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert sorted(shard_sizes) == list(range(min(n_shards, len(shards_by_text))))
    return shard_sizes


@pytest.mark.parametrize("n_shards", [1, 3, 7])
def test_boundaries_minimize_max_shard_size(spark, many_tasks, monkeypatch, n_shards):
    monkeypatch.setattr(sharding, "PROBES_PER_SHARD", 16)
    rng = random.Random(n_shards)
    texts = [str(rng.randrange(400)) * rng.choice([1, 5, 90]) for _ in range(250)]

    shard_sizes = check_and_get_shard_sizes(spark, texts, n_shards)

    assert max(shard_sizes.values()) == min_max_shard_size(
        group_sizes_in_order(texts), n_shards
    )


def test_skewed_group_is_isolated_and_other_shards_stay_balanced(spark):
    texts = ["hot" * 50] * 300 + [f"{i:04}" for i in range(600)]
    *others, largest = sorted(check_and_get_shard_sizes(spark, texts, 6).values())
    assert largest == 300 * 158
    assert max(others) <= 600 * 12 / 4


@pytest.mark.parametrize("n_shards", [5, 24])
def test_handles_edge_case_texts_and_more_shards_than_groups(spark, n_shards):
    check_and_get_shard_sizes(spark, ODD_TEXTS, n_shards)


def test_duplicate_and_null_id_rows_get_slots_and_keep_passthrough_columns(spark):
    docs = create_local_df(
        spark, [(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string"
    )
    assigned = assign_shards(with_clashing_columns(docs), 2, carry=["rows"])
    assert_same_rows(
        assigned, [(None, "own", 9, 0, 0), (1, "own", 9, 0, 1), (1, "own", 9, 0, 2)]
    )


def test_duplicates_are_ordered_by_id_and_output_columns_override_passthrough(spark):
    rows = [(doc_id, "same", "own") for doc_id in (5, None, -1)]
    docs = with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string, slot string")
    )

    assigned = assign_shards(docs, 1, carry=["size", "shard", "slot", "kept"])

    assert assigned.columns == ["doc_id", "kept", "size", "shard", "slot"]
    expected = [
        (doc_id, "own", 12, 0, slot) for slot, doc_id in enumerate([None, -1, 5])
    ]
    assert_same_rows(assigned, expected)


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_written_shards_contain_all_documents(spark, folder):
    docs = documents(spark, "abcdef")
    write_shards(docs, 3, f"{folder}/out")
    written = spark.read.parquet(f"{folder}/out")
    assert_same_rows(written.select("doc_id", "text"), docs)
    assert_same_rows(written.select("shard", "slot"), [divmod(i, 2) for i in range(6)])


def test_write_preserves_texts_of_rows_with_duplicate_ids(spark, folder):
    rows = [(1, "a"), (1, "a"), (1, "b"), (1, None), (1, "")]
    write_shards(
        create_local_df(spark, rows, "doc_id long, text string"), 2, f"{folder}/out"
    )
    assert_same_rows(spark.read.parquet(f"{folder}/out").select("doc_id", "text"), rows)
