"""Exercise the code paths for large inputs by lowering the size limits."""

import random
import re
from dataclasses import replace
from functools import reduce
from itertools import accumulate, permutations
from operator import add

import pytest
from pyspark.sql import functions as F

from hamsift import runtime
from hamsift.errors import TooLargeError
from hamsift.operators import ranking
from hamsift.operators.feature_reports import sweep_thresholds
from hamsift.operators.lookup import lookup_join
from hamsift.operators.ordering import with_position, with_running_totals
from hamsift.operators.scoring import Scorer
from hamsift.operators.traffic import measure_coverage, select_messages
from hamsift.operators.vocabulary import Vocabulary
from hamsift.operators.word_counts import with_tokens
from hamsift.plans import evaluation, features, inputs, traffic
from hamsift.runtime import create_local_df
from hamsift.sources.models import LinearModels
from hamsift.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    make_linear_model,
    get_physical_plan,
    run_sql,
)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffle partitions are not merged into one."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def test_running_totals_accumulate_across_range_partitions(spark, many_partitions):
    rng = random.Random(1)
    sizes = {"big": 900, "one": 1, "small": 60}
    groups = {name: rng.choices(range(9), k=size) for name, size in sizes.items()}
    rows = [
        (name, i, amount) for name in groups for i, amount in enumerate(groups[name])
    ]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "name string, nth int, amount int"
    )

    expected = [
        (name, i, running_total, sum(amounts))
        for name, amounts in groups.items()
        for i, running_total in enumerate(accumulate(amounts))
    ]
    totals_df = with_running_totals(df, "nth", ["amount"], group_by=["name"])
    assert_same_rows(
        totals_df.select("name", "nth", "running_amount", "total_amount"), expected
    )


def test_positions_are_contiguous(spark, many_partitions):
    numbered_df = with_position(spark.range(0, 3000, 3), "id", "position")
    assert_same_rows(numbered_df, [(3 * i, i) for i in range(1000)])


def test_ranking_is_exact_across_range_partitions(
    spark, awkward_tables, many_partitions
):
    scorer = inputs.all_models_scorer(spark, awkward_tables)
    scored_df = scorer.score(inputs.split_messages(spark, awkward_tables))
    for ranking_fn, sql in [
        (ranking.rate_rankings, evaluation.RANKING_QUALITY_SQL),
        (ranking.choose_cutoffs, evaluation.CHOOSE_CUTOFF_SQL),
    ]:
        assert_same_rows(
            ranking_fn(scored_df, scorer.names), run_sql(awkward_tables, sql)[1]
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_lookup_join_matches_regular_join(spark, how):
    keys = (
        ["hot"] * 300
        + ["hot_unknown"] * 200
        + [None] * 100
        + [f"k{n % 40}" for n in range(70)]
    )
    skewed_df = create_local_df(spark, enumerate(keys), "id int, key string")
    lookup_keys = ["hot", "unused", *(f"k{n}" for n in range(0, 40, 2))]
    lookup_df = create_local_df(spark, enumerate(lookup_keys), "value int, key string")

    joined_df = lookup_join(skewed_df, lookup_df, "key", how, max_broadcast_rows=5)

    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("limit", [1, 1000], ids=["shuffled", "broadcast"])
def test_select_messages_deduplicates_deliveries(spark, awkward_tables, limit):
    deliveries_df = read_table(spark, awkward_tables, "incoming_sms")
    expected_df = deliveries_df.filter("sender = 'metronome'").distinct()
    assert_same_rows(
        select_messages(deliveries_df, expected_df.select("msg_id"), limit), expected_df
    )


@pytest.mark.parametrize("max_bytes", [0, 10**6], ids=["joined", "broadcast"])
def test_large_model_scores_match_inlined_scores(spark, awkward_tables, max_bytes):
    models = LinearModels.from_tables(spark, awkward_tables)
    large_scorer = Scorer(models, 0, max_bytes)
    inline_scorer = Scorer(models)
    df = read_table(spark, awkward_tables, "incoming_sms")

    assert_same_rows(large_scorer.score(df), inline_scorer.score(df))
    event_time = F.col("received_at")
    assert_same_rows(
        large_scorer.score_as_of(df, event_time),
        inline_scorer.score_as_of(df, event_time),
    )


@pytest.mark.parametrize(
    "limits",
    [(9, 0), (0, 999), (0, 200), (0, 0)],
    ids=["inline", "broadcast", "split", "join"],
)
def test_margins_are_bit_identical_across_scoring_strategies(spark, limits):
    weights = {"a": 0.1, "b": 0.2, "c": 0.3, "d": -0.6}
    documents = [*permutations(weights), "a" * 10, "adxada", "x"]
    messages_df = create_local_df(
        spark, zip(map(" ".join, documents)), "sms_text string"
    )

    scored_df = Scorer(make_linear_model(spark, 0.0, **weights), *limits).score(
        messages_df
    )

    expected = {
        " ".join(doc): reduce(add, (weights.get(w, 0.0) for w in doc))
        for doc in documents
    }
    assert dict(scored_df.select("sms_text", "margin").collect()) == expected
    assert expected["c b a d"] == 0 < expected["a b c d"]


def test_million_word_model_scores_without_corpus_shuffle_or_checkpoint(
    spark, tiny_tables
):
    word_col = F.translate(
        F.col("id").cast("string"), "0123456789", "qxzjkvwyfg"
    ).alias("word")
    weights_df = spark.range(10**6).select(
        word_col, (F.col("id") + 1.0).alias("weight")
    )
    scorer = Scorer(LinearModels.from_word_weights("large", -1.0, weights_df))

    plan = get_physical_plan(
        scorer.score(read_table(spark, tiny_tables, "labeled_sms"))
    )

    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert not re.search("Exchange|ExistingRDD", plan)
    message_df = create_local_df(spark, [("GGGGGG x",)], "sms_text string")
    assert scorer.score(message_df).first().margin == 10**6 + 1


@pytest.mark.parametrize("max_bytes", [0, 10**6], ids=["joined", "broadcast"])
def test_coverage_with_a_distributed_vocabulary(spark, awkward_tables, max_bytes):
    corpus_df = with_tokens(read_table(spark, awkward_tables, "labeled_sms"))
    vocabulary = Vocabulary.from_corpus(corpus_df, max_broadcast_words=1)
    vocabulary = replace(vocabulary, max_broadcast_bytes=max_bytes)
    coverage_df = measure_coverage(
        read_table(spark, awkward_tables, "incoming_sms"), vocabulary
    )
    assert_same_rows(
        coverage_df, run_sql(awkward_tables, traffic.DAILY_VOCABULARY_COVERAGE_SQL)[1]
    )


def test_threshold_sweep_is_exact_when_counts_reach_max_threshold(
    spark, awkward_tables
):
    _, expected = run_sql(awkward_tables, features.VOCABULARY_THRESHOLD_SWEEP_SQL)
    messages_df = read_table(spark, awkward_tables, "labeled_sms")
    sweep_df = sweep_thresholds(messages_df, "sms_id", [2, 17, 136])
    assert_same_rows(sweep_df, [row for row in expected if row[0] in (2, 17, 136)])


def test_collect_bounded_enforces_row_limit(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooLargeError):
        runtime.collect_bounded(spark.range(4), 3, "rows")
