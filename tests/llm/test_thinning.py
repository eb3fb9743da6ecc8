import pytest
from pyspark.sql import functions as F

from hamsift.llm.exact_duplicates import drop_exact_duplicates
from hamsift.llm.near_duplicates import drop_near_duplicates
from hamsift.llm.thinning import filter_documents
from hamsift.runtime import create_local_df, session_setting
from tests.helpers import assert_same_rows, get_shuffle_stats
from tests.llm.corpora import documents, with_clashing_columns


def count_shuffled_text_rows(df):
    return sum(
        n_rows for columns, n_rows in get_shuffle_stats(df) if "text:" in columns
    )


@pytest.mark.parametrize(
    ("limit", "most_shuffled"), [(1000, 3), (10, 150)], ids=["ids", "bloom"]
)
def test_drops_only_listed_rows_with_bounded_shuffle(spark, limit, most_shuffled):
    rows = [*((i, f"text {i}") for i in range(2000)), (1, "z"), (1, None), (None, "")]
    docs = create_local_df(spark, rows, "doc_id long, text string")
    docs = with_clashing_columns(docs).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    exception_rows = [(1, True), *((doc_id, False) for doc_id in range(0, 2400, 20))]
    exceptions = create_local_df(spark, exception_rows, "doc_id long, kept boolean")

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        filtered = filter_documents(docs, ["doc_id"], exceptions, limit)
        actual = [row[:2] for row in filtered.collect()]

    assert filtered.dtypes == docs.dtypes
    assert_same_rows(actual, [(1, None), *(row for row in rows[2:2000] if row[0] % 20)])
    assert 0 < count_shuffled_text_rows(filtered) <= most_shuffled


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_dropping_detected_duplicates_does_not_shuffle_text(spark, drop):
    deduplicated = drop(documents(spark, [f"text number {i % 50}" for i in range(80)]))
    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(50))
    assert count_shuffled_text_rows(deduplicated) == 0
