import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hamsift.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from hamsift.runtime import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import ODD_TEXTS, documents, with_clashing_columns


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_python_reference(spark, many_tasks, keep, choose):
    shared_prefix_texts = [
        "x" * 500 + suffix for suffix in ("", "a", "A", "b", "É", "é")
    ]
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        *shared_prefix_texts,
        *["Hot text", "hot TEXT"] * 40,
    ]
    random.Random(1).shuffle(texts)
    contents = [(text or "").encode().lower() for text in texts]

    expected = []
    for doc_id, content in enumerate(contents):
        group = [other_id for other_id, text in enumerate(contents) if text == content]
        digest = hashlib.sha256(content).hexdigest()
        expected.append(
            (doc_id, choose(group), len(group), doc_id == choose(group), digest)
        )
    assert_same_rows(find_exact_duplicates(documents(spark, texts), keep), expected)


def test_skewed_duplicate_group_is_spread_across_all_partitions(spark, many_tasks):
    duplicates_df = find_exact_duplicates(documents(spark, ["same"] * 400))
    partition_counts = (
        duplicates_df.groupBy(F.spark_partition_id(), "keep_id", "group_size")
        .count()
        .collect()
    )
    assert [(row.keep_id, row.group_size) for row in partition_counts] == [(0, 400)] * 4
    assert max(row["count"] for row in partition_counts) < 200


def test_deduplication_preserves_columns_and_keeps_one_row_per_group(spark):
    rows = [(1, "a"), (1, "a"), (2, "A"), (3, None), (4, ""), (None, "nameless")]
    docs_df = with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )

    deduplicated_df = drop_exact_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(1, "a", "own"), (3, None, "own")],
    )
    group_sizes_df = find_exact_duplicates(docs_df).select("doc_id", "group_size")
    assert_same_rows(group_sizes_df, [(1, 3), (1, 3), (2, 3), (3, 2), (4, 2)])


def test_different_texts_with_same_id_are_deduplicated_independently(spark, many_tasks):
    rows = [
        (1, "copy"),
        (1, "own"),
        (2, "COPY"),
        (3, "x"),
        (3, "y"),
        (4, "Case"),
        (4, "case"),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string")

    deduplicated_df = drop_exact_duplicates(docs_df, keep="largest").select(
        "doc_id", F.lower("text")
    )

    assert_same_rows(
        deduplicated_df, [(1, "own"), (2, "copy"), (3, "x"), (3, "y"), (4, "case")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
