"""Check the physical plan properties that determine how queries scale."""

import re

import pytest

from hamsift.operators.word_counts import with_tokens
from hamsift.plans import collections, evaluation, features, text, traffic
from hamsift.sources.tables import read_table
from tests.helpers import get_physical_plan

PROJECTIONS = [
    text.clean_text,
    text.tokenize,
    text.normalize_pattern,
    features.term_frequency_vectors,
    features.train_test_split,
    collections.to_documents,
    collections.score_stored_vectors,
    evaluation.score_with_weights,
]
CLEANING_QUERIES = [
    text.tokenize,
    features.word_frequencies,
    features.frequent_words,
    features.word_class_association,
    collections.to_documents,
    evaluation.confusion_matrix,
    evaluation.error_rates,
    evaluation.compare_model_pairs,
    evaluation.worst_errors,
    traffic.explain_spam_verdicts,
    traffic.sender_spam_rates,
    traffic.daily_error_rates,
    traffic.emerging_words,
    traffic.approx_frequent_words,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(PROJECTIONS)
def test_projections_avoid_keyed_shuffles_and_python_udfs(spark, tiny_tables, query):
    plan = get_physical_plan(query(spark, tiny_tables))
    assert not re.search(
        "hashpartitioning|SinglePartition|EvalPython|NestedLoop|Cartesian", plan
    )


@parametrize_queries(CLEANING_QUERIES)
def test_text_is_cleaned_only_once(spark, tiny_tables, query):
    baseline_df = with_tokens(read_table(spark, tiny_tables, "labeled_sms"))
    result_df = query(spark, tiny_tables)

    # Use the optimized plan because the physical plan omits an aggregate's result expressions.
    plan, baseline_plan = (
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (result_df, baseline_df)
    )
    assert plan.count("[0-9]+") == baseline_plan.count("[0-9]+") > 0
    assert not re.search(
        "EvalPython|NestedLoop|Cartesian", get_physical_plan(result_df)
    )


@parametrize_queries(
    [
        traffic.emerging_words,
        traffic.approx_frequent_words,
        traffic.approx_distinct_words,
    ]
)
def test_delivery_deduplication_avoids_sort_aggregate(spark, tiny_tables, query):
    assert "SortAggregate" not in get_physical_plan(query(spark, tiny_tables))


@parametrize_queries(
    [
        traffic.sender_spam_rates,
        traffic.daily_error_rates,
        traffic.approx_margin_quantiles,
    ]
)
def test_delivery_deduplication_does_not_shuffle_text(spark, tiny_tables, query):
    aggregates = re.findall(
        r"Aggregate\(.*", get_physical_plan(query(spark, tiny_tables))
    )
    assert aggregates
    assert not any("sms_text" in aggregate for aggregate in aggregates)


def test_scans_prune_unused_columns(spark, tiny_tables):
    assert "struct<sms_text:string>" in get_physical_plan(
        features.frequent_words(spark, tiny_tables)
    )
    assert "struct<sms_id:bigint>" in get_physical_plan(
        features.train_test_split(spark, tiny_tables)
    )
