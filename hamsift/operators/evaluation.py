"""Classification metrics at the default decision threshold of 0.

The inputs are scored rows: ``model_name``, ``target`` and ``margin``. ``nAP`` counts the rows of
actual class A and predicted class P. Ham is the positive class, so the false positive rate is the
fraction of spam classified as ham and the true positive rate the fraction of ham classified as ham.
"""

import zlib
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsift.functions.constants import nested_literal
from hamsift.functions.labels import HAM, SPAM, SPLIT_SEED
from hamsift.functions.logistic import prediction, probability
from hamsift.operators.scoring import MAX_MODELS, Scorer
from hamsift.runtime import collect_bounded, create_local_df

CONFUSION_CELLS = {
    "n00": (HAM, HAM),
    "n01": (HAM, SPAM),
    "n10": (SPAM, HAM),
    "n11": (SPAM, SPAM),
}
RATES = ("false_positive_rate", "true_positive_rate")

_INTERVAL_SCHEMA = "model_name string, metric string, n bigint, estimate double, ci_low double, ci_high double"


def confusion_counts(
    predicted: Column | None = None, multiplicity: Column | int = 1
) -> list[Column]:
    """Build the aggregates ``n00``, ``n01``, ``n10`` and ``n11``, ignoring rows with a null target.

    ``predicted`` defaults to the class predicted from ``margin``.
    """
    predicted = prediction(F.col("margin")) if predicted is None else predicted

    def count_cell(actual_class: int, predicted_class: int) -> Column:
        in_cell = (F.col("target") == actual_class) & (predicted == predicted_class)
        return F.coalesce(F.sum(F.when(in_cell, multiplicity)), F.lit(0))

    return [
        count_cell(*classes).alias(name) for name, classes in CONFUSION_CELLS.items()
    ]


def rates(positive_class: int = HAM) -> list[Column]:
    """Compute false and true positive rates from confusion counts; null for an empty class."""

    def positive_rate(actual: int) -> Column:
        class_size = F.col(f"n{actual}{HAM}") + F.col(f"n{actual}{SPAM}")
        return F.try_divide(F.col(f"n{actual}{positive_class}"), class_size)

    return [
        positive_rate(1 - positive_class).alias("false_positive_rate"),
        positive_rate(positive_class).alias("true_positive_rate"),
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add false and true positive rates to rows of confusion counts."""
    return counts.select("*", *rates())


def rates_by_positive_class(summaries: DataFrame) -> DataFrame:
    """Return false and true positive rates per model and choice of ``positive_class``."""
    rate_structs = [
        F.struct(F.lit(positive_class).alias("positive_class"), *rates(positive_class))
        for positive_class in (HAM, SPAM)
    ]
    return summaries.select("model_name", F.inline(F.array(*rate_structs)))


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` to rows of confusion counts."""
    n_correct = F.col("n00") + F.col("n11")
    n_incorrect = F.col("n01") + F.col("n10")
    return counts.withColumn(
        "accuracy", F.try_divide(n_correct, n_correct + n_incorrect)
    )


def add_model_placeholder_rows(scored: DataFrame, model_names: list[str]) -> DataFrame:
    """Add a null-filled row per model so that models without messages appear in aggregates."""
    placeholders = create_local_df(
        scored.sparkSession, zip(model_names), "model_name string"
    )
    return scored.unionByName(placeholders, allowMissingColumns=True)


def summarize_models(scored: DataFrame, model_names: list[str]) -> DataFrame:
    """Return one row of confusion counts and rates for each model in ``model_names``."""
    counts = (
        add_model_placeholder_rows(scored, model_names)
        .groupBy("model_name")
        .agg(*confusion_counts())
    )
    return with_rates(counts)


def confusion_cells(summaries: DataFrame) -> DataFrame:
    """Unpivot each model's confusion matrix into rows of ``actual``, ``predicted`` and ``n``."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(name).alias("n"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return summaries.select("model_name", F.inline(F.array(*cells)))


def rates_by_segment(
    scored: DataFrame, model_names: list[str], segment: str
) -> DataFrame:
    """Compute class sizes, rates and accuracy per model and ``segment``, plus an '(all)' rollup."""
    segment_value = F.coalesce(segment, F.lit("(none)")).alias(segment)
    per_segment = scored.groupBy("model_name", segment_value).agg(*confusion_counts())
    rollup_keys = F.array_union(F.array_compact(F.array(segment)), F.lit(["(all)"]))
    counts = (
        add_model_placeholder_rows(per_segment, model_names)
        .withColumn(segment, F.explode(rollup_keys))
        .groupBy("model_name", segment)
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in CONFUSION_CELLS)
        )
    )
    return with_accuracy(with_rates(counts)).select(
        "model_name",
        segment,
        (F.col("n00") + F.col("n01")).alias("n_ham"),
        (F.col("n10") + F.col("n11")).alias("n_spam"),
        *RATES,
        "accuracy",
    )


def compare_models(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the correctness contingency table and McNemar's statistic for each model pair.

    Messages are pre-aggregated by which models classify them correctly, so the comparisons run
    once per pattern rather than once per message.
    """
    is_correct = F.transform(
        "margins", lambda margin: prediction(margin) == F.col("target")
    )
    patterns = (
        scorer.score_side_by_side(messages).groupBy(is_correct.alias("right")).count()
    )
    # Ensures that every model pair appears even when there are no messages.
    placeholder = create_local_df(
        messages.sparkSession, [(None, 0)], "right array<boolean>, count long"
    )

    model_pairs = nested_literal(
        [
            {"a": a, "model_a": name_a, "b": b, "model_b": name_b}
            for (a, name_a), (b, name_b) in combinations(enumerate(scorer.names), 2)
        ],
        "array<struct<a: int, model_a: string, b: int, model_b: string>>",
    )
    a_correct = F.get("right", F.col("a"))
    b_correct = F.get("right", F.col("b"))
    outcomes = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    totals = [
        F.sum(F.when(condition, F.col("count")).otherwise(0))
        for condition in outcomes.values()
    ]
    only_a = F.col("only_a_right")
    only_b = F.col("only_b_right")
    return (
        patterns.union(placeholder)
        .select("*", F.inline(model_pairs))
        .groupBy("model_a", "model_b")
        .agg(*totals)
        .toDF("model_a", "model_b", *outcomes)
        .withColumn("mcnemar", F.try_divide((only_a - only_b) ** 2, only_a + only_b))
    )


def calibration_by_decile(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed spam rates per model in ten equal-width probability bins."""
    decile = F.least(F.floor(10 * F.col("probability")), F.lit(9)).cast("int")
    return (
        scored.withColumn("probability", probability(F.col("margin")))
        .groupBy("model_name", decile.alias("decile"))
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("target").alias("n_spam"),
            F.avg("target").alias("spam_share"),
            F.avg("probability").alias("mean_probability"),
        )
    )


def most_confident_mistakes(
    scored: DataFrame, id_column: str, limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` errors by absolute margin per model and class, with ``error_rank``.

    Ties go to the smaller ``id_column``. Spark applies the limit in each task before the shuffle.
    """
    by_confidence = Window.partitionBy("model_name", "target").orderBy(
        F.abs("margin").desc(), id_column
    )
    return (
        scored.filter(prediction(F.col("margin")) != F.col("target"))
        .withColumn("error_rank", F.row_number().over(by_confidence))
        .filter(F.col("error_rank") <= limit)
    )


def bootstrap_rates(
    summaries: DataFrame,
    n_resamples: int = 2_000,
    level: float = 0.95,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Compute percentile bootstrap intervals for each model's false and true positive rates.

    Resampling rows with replacement affects the rates only through the four confusion counts,
    which are multinomial. Sampling the counts directly is therefore equivalent, and its cost is
    independent of the number of rows.
    """
    intervals = []
    for summary in collect_bounded(summaries, MAX_MODELS, "models"):
        counts = np.array([summary[name] for name in CONFUSION_CELLS])
        rng = np.random.default_rng([seed, zlib.crc32(summary.model_name.encode())])
        resamples = rng.multinomial(
            counts.sum(), counts / max(counts.sum(), 1), n_resamples
        )
        for metric, actual in zip(RATES, (SPAM, HAM), strict=True):
            class_size = int(counts.reshape(2, 2)[actual].sum())
            bounds = [None, None]
            if class_size:
                bounds = _ham_rate_interval(
                    resamples.reshape(-1, 2, 2)[:, actual], level
                )
            intervals.append(
                (summary.model_name, metric, class_size, summary[metric], *bounds)
            )
    return create_local_df(summaries.sparkSession, intervals, _INTERVAL_SCHEMA)


def _ham_rate_interval(predicted_counts: np.ndarray, level: float) -> list[float]:
    """Return the central interval of a class's predicted-ham rate, skipping empty resamples."""
    nonempty_counts = predicted_counts[predicted_counts.any(axis=1)]
    ham_rates = nonempty_counts[:, HAM] / nonempty_counts.sum(axis=1)
    return np.quantile(ham_rates, [(1 - level) / 2, (1 + level) / 2]).tolist()
