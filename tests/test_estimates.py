"""Tests that compare sketch and bootstrap estimates with exact counts."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from hamsift.operators import evaluation, ranking, sketches
from hamsift.operators.scoring import with_prediction
from hamsift.plans import sql, traffic
from hamsift.plans.evaluation import bootstrap_error_rates
from hamsift.runtime import create_local_df
from tests.helpers import assert_same_rows, run_sql

SCORED_SCHEMA = "model_name string, target int, margin double, is_training boolean"


@pytest.fixture(params=["awkward_tables", "small_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def make_rare_word_messages(spark, n_messages):
    """Build messages with one unique word each, plus shared words in 1/3, 1/100 and 1/900 of them."""
    periods = {"hot": 3, "ok": 100, "no": 900}
    shared_words = (
        F.when(F.col("id") % period == 0, word) for word, period in periods.items()
    )
    unique_word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    return spark.range(n_messages).select(
        F.col("id").alias("msg_id"),
        F.lit("2025-03-01").cast("timestamp_ntz").alias("received_at"),
        F.concat_ws(" ", unique_word, *shared_words).alias("sms_text"),
    )


def test_estimates_daily_weekly_and_cumulative_distinct_words(spark, tables):
    query = f"SELECT received_day, word, count(*) FROM {sql.MESSAGE_WORDS} GROUP BY ALL"
    _, counts = run_sql(tables, query)
    _, days = run_sql(tables, f"SELECT DISTINCT received_day FROM {sql.MESSAGES}")

    rows = traffic.approx_distinct_words(spark, tables).collect()

    assert sorted(row[:1] for row in rows) == sorted(days)
    for row in rows:
        assert row.n_tokens == sum(n for day, _, n in counts if day == row.received_day)
        for estimate, n_days in [
            (row.words_day, 1),
            (row.words_week, 7),
            (row.words_so_far, 999),
        ]:
            cutoff = row.received_day - timedelta(n_days)
            exact = len(
                {word for day, word, _ in counts if cutoff < day <= row.received_day}
            )
            assert estimate == pytest.approx(exact, rel=0.02)


def test_approx_frequent_words_are_within_error_bounds(spark, tables):
    _, exact = run_sql(
        tables, f"SELECT word, count(*) FROM {sql.MESSAGE_WORDS} GROUP BY word"
    )
    counts = Counter(dict(exact))
    total = counts.total()

    rows = traffic.approx_frequent_words(spark, tables).collect()

    assert {row.word for row in rows} >= {
        w for w, n in counts.items() if n >= 0.002 * total
    }
    for row in rows:
        assert row.n_tokens == total
        assert counts[row.word] >= 0.001 * total
        assert abs(row.approx_freq - counts[row.word]) <= 0.0005 * total


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    messages = make_rare_word_messages(spark, 540_000)

    heavy_hitters = sketches.estimate_dominant_words(messages).collect()
    daily_sketches = sketches.sketch_daily_words(messages)
    day_stats = daily_sketches.withColumn(
        "n_words", F.hll_sketch_estimate("sketch")
    ).first()

    assert {row.word: row.approx_freq for row in heavy_hitters} == pytest.approx(
        {"hot": 180_000, "ok": 5_400}, abs=0.0005 * day_stats.n_tokens
    )
    assert day_stats.n_words == pytest.approx(540_003, rel=0.05)
    assert len(day_stats.sketch) < 40_000


def test_sketches_count_empty_tokens(spark):
    messages = make_rare_word_messages(spark, 3).withColumn("sms_text", F.lit("?"))
    daily_counts = sketches.estimate_distinct_words(
        sketches.sketch_daily_words(messages)
    )

    assert_same_rows(sketches.estimate_dominant_words(messages), [("", 3, 3)])
    assert_same_rows(daily_counts.drop("received_day"), [(3, 1, 1, 1)])


def test_approx_margin_quantiles_are_within_rank_error(spark, tables):
    margins = defaultdict(list)
    query = f"SELECT received_day, margin FROM {sql.STANDARD_MESSAGES} ORDER BY margin"
    for day, margin in run_sql(tables, query)[1]:
        margins[day].append(margin)

    rows = traffic.approx_margin_quantiles(spark, tables).collect()

    assert len(rows) == 7 * len(margins)
    for day, pct, n, margin in rows:
        assert n == len(margins[day])
        ranks = [rank for rank, value in enumerate(margins[day], 1) if value == margin]
        assert min(abs(rank - n * pct / 100) for rank in ranks) <= 0.002 * n + 1


def test_confidence_intervals_match_row_level_bootstrap(spark, tables):
    _, scored = run_sql(
        tables,
        f"""SELECT model_name, target, margin <= 0 FROM {sql.SCORED_LABELED}
            WHERE NOT {sql.is_training("sms_id")} ORDER BY ALL""",
    )
    names, targets, predicted_ham = map(np.array, zip(*scored, strict=True))
    rng = np.random.default_rng(0)

    rows = bootstrap_error_rates(spark, tables).collect()

    assert len(rows) == 2 * len(set(names))
    assert sorted(rows) == sorted(bootstrap_error_rates(spark, tables).collect())
    for row in rows:
        indices = np.flatnonzero(names == row.model_name)
        in_class = targets == int(row.metric == "false_positive_rate")
        resamples = rng.choice(indices, (1000, len(indices)))
        rates = (in_class & predicted_ham)[resamples].sum(axis=1) / in_class[
            resamples
        ].sum(axis=1)
        assert row.n == in_class[indices].sum()
        assert row.estimate == pytest.approx(
            (in_class & predicted_ham)[indices].sum() / row.n
        )
        std_error = math.sqrt(row.estimate * (1 - row.estimate) / row.n)
        expected = np.percentile(rates, [2.5, 97.5])
        assert [row.ci_low, row.ci_high] == pytest.approx(
            expected, abs=std_error / 2 + 1 / row.n
        )


def test_rates_match_mllib_for_either_positive_class(spark):
    cells = {(0, -1.0): 8, (0, 1.0): 2, (1, 0.0): 1, (1, 1.0): 3}
    rows = [("m", *cell, False) for cell, n in cells.items() for _ in range(n)]
    scored = create_local_df(spark, rows, SCORED_SCHEMA)
    predictions = with_prediction(scored).selectExpr(
        "double(prediction)", "double(target) AS label"
    )

    rates = evaluation.rates_by_positive_class(
        evaluation.summarize_models(scored, ["m"])
    ).collect()

    assert rates[0] == ("m", 0, 0.25, 0.8)
    for _, positive_class, *values in rates:
        evaluator = MulticlassClassificationEvaluator(metricLabel=positive_class)
        assert values == [
            evaluator.setMetricName(f"{kind}PositiveRateByLabel").evaluate(predictions)
            for kind in ("false", "true")
        ]


def test_missing_classes_and_unused_models_return_zeros_and_nulls(spark):
    scored = create_local_df(
        spark, [("used", 1, 1000.0, True), ("used", 1, -1000.0, False)], SCORED_SCHEMA
    )
    names = ["unused", "used"]
    summaries = evaluation.summarize_models(scored, names)

    assert_same_rows(
        summaries, [("unused", 0, 0, 0, 0, None, None), ("used", 0, 0, 1, 1, 0.5, None)]
    )
    assert_same_rows(
        ranking.rate_rankings(scored, names),
        [("unused", None, None, None), ("used", None, 1.0, 500.0)],
    )
    cutoffs = ranking.choose_cutoffs(scored, names, [10])
    assert_same_rows(cutoffs, [(name, 10, None, 0, 0) for name in names])
    zero_support = (
        evaluation.bootstrap_rates(summaries)
        .filter("n = 0")
        .drop("model_name", "metric")
    )
    assert_same_rows(zero_support, [(0, None, None, None)] * 3)
