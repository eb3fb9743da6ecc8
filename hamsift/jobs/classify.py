"""Train classifiers and evaluate them against pretrained baseline models."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hamsift.errors import InputError
from hamsift.functions.labels import SPLIT_SEED, TRAIN_FRACTION, encode_label
from hamsift.operators.evaluation import CONFUSION_CELLS, RATES, summarize_models
from hamsift.operators.reports import reported_messages
from hamsift.operators.scoring import Scorer
from hamsift.operators.traffic import within_last_days
from hamsift.operators.training import (
    DEFAULT_FIT,
    Corpus,
    FitResult,
    FitSettings,
    fit_logistic,
    label_and_split,
)
from hamsift.operators.vocabulary import tokenized_once
from hamsift.operators.word_counts import MIN_COUNT, with_tokens
from hamsift.runtime import checkpoint, create_local_df
from hamsift.sources.labeled_text import read_labeled_tsv
from hamsift.sources.models import INTERCEPT_WORD, STANDARD_MODEL, LinearModels

TRAINED_MODEL = "trained"

_COMPARISON_SCHEMA = "metric string, trained double, supplied double, n_train bigint, n_test bigint, n_words bigint"
_RETRAINING_SCHEMA = (
    "n_train bigint, n_holdout bigint, n_words bigint, objective double, "
    "supplied_errors bigint, retrained_errors bigint, published boolean"
)


def train_classifier(
    messages: DataFrame,
    model_path: str,
    settings: FitSettings = DEFAULT_FIT,
    min_count: int = MIN_COUNT,
) -> tuple[FitResult, Corpus]:
    """Fit a model on the ``is_training`` rows and save it with its vocabulary."""
    corpus = Corpus.from_messages(messages, min_count=min_count, keep_test=False)
    fit = fit_logistic(corpus.training, corpus.vocabulary.size, settings)
    fit.by_word(corpus.vocabulary, TRAINED_MODEL).save(model_path)
    return fit, corpus


def describe_fit(fit: FitResult, corpus: Corpus) -> DataFrame:
    """Return a weight row per word and any fitted intercept, with ``objective`` and ``n_train``."""
    weights = corpus.vocabulary.name_weights(fit.weights)
    if fit.settings.intercept:
        intercept = [(INTERCEPT_WORD, -1, fit.intercept)]
        weights = weights.union(
            create_local_df(weights.sparkSession, intercept, weights.schema)
        )
    return weights.withColumns(
        {
            "objective": F.lit(fit.objective(corpus.training)),
            "n_train": F.lit(fit.n_train).cast("bigint"),
        }
    )


def classify_and_compare(
    spark: SparkSession,
    input_path: str,
    baseline_model: LinearModels,
    min_count: int = MIN_COUNT,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Train on labelled text files and compare with ``baseline_model`` on the same test set.

    The split is keyed on line content, so duplicates never leak between train and test. Returns
    one row per confusion matrix cell and rate, with a column for each model.
    """
    _require_one_model(baseline_model)
    messages = label_and_split(
        read_labeled_tsv(spark, input_path), "raw_line", train_fraction, seed
    )
    with tokenized_once(
        messages.select("sms_text", "target", "is_training")
    ) as tokenized:
        corpus = Corpus.from_tokens(tokenized, min_count=min_count, keep_test=False)
        fit = fit_logistic(corpus.training, corpus.vocabulary.size)
        trained_model = fit.by_word(corpus.vocabulary, TRAINED_MODEL)
        new_metrics, baseline_metrics = _evaluate_model_pair(
            tokenized.filter(~F.col("is_training")), trained_model, baseline_model
        )

    sizes = (
        fit.n_train,
        sum(new_metrics[cell] for cell in CONFUSION_CELLS),
        corpus.vocabulary.size,
    )
    rows = [
        (metric, new_metrics[metric], baseline_metrics[metric], *sizes)
        for metric in (*CONFUSION_CELLS, *RATES)
    ]
    return create_local_df(spark, rows, _COMPARISON_SCHEMA)


def retrain_from_reports(
    labeled_messages: DataFrame,
    incoming_messages: DataFrame,
    reports: DataFrame,
    models: LinearModels,
    publish_path: str,
    new_name: str = "retrained",
    baseline_name: str = STANDARD_MODEL,
    holdout_days: int = 4,
    penalty: float = 0.001,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Train on the corpus plus reported messages, and publish the model if it beats the baseline.

    Reported messages from the last ``holdout_days`` are excluded from the vocabulary and fit. If
    the new model makes fewer errors on them than ``baseline_name``, it is saved with ``models``; it
    serves live traffic once it is given an ``active_from``. Returns a one-row summary.
    """
    _require_one_model(models.only(baseline_name))
    is_holdout = within_last_days(incoming_messages, holdout_days).alias("held_out")
    reported = checkpoint(
        reported_messages(incoming_messages, reports).select(
            "sms_text", "target", is_holdout
        )
    )
    training = (
        labeled_messages.select(
            "sms_text", encode_label(F.col("label")).alias("target")
        )
        .unionByName(reported.filter(~F.col("held_out")).drop("held_out"))
        .withColumn("is_training", F.lit(True))
    )
    corpus = Corpus.from_messages(training, min_count=min_count)
    fit = fit_logistic(
        corpus.training, corpus.vocabulary.size, FitSettings.ridge(penalty)
    )
    candidate = fit.by_word(corpus.vocabulary, new_name)

    holdout = with_tokens(reported.filter("held_out"))
    new_metrics, baseline_metrics = _evaluate_model_pair(
        holdout, candidate, models.only(baseline_name)
    )
    new_errors = new_metrics.n01 + new_metrics.n10
    baseline_errors = baseline_metrics.n01 + baseline_metrics.n10
    should_publish = new_errors < baseline_errors
    if should_publish:
        models.without(new_name).union(candidate).save(publish_path)

    sizes = (
        fit.n_train,
        sum(new_metrics[cell] for cell in CONFUSION_CELLS),
        corpus.vocabulary.size,
    )
    summary = (
        *sizes,
        fit.objective(corpus.training),
        baseline_errors,
        new_errors,
        should_publish,
    )
    return create_local_df(labeled_messages.sparkSession, [summary], _RETRAINING_SCHEMA)


def _require_one_model(models: LinearModels) -> None:
    """Require exactly one model. Called before training so that a misspelt name fails fast."""
    if (n_models := models.models.count()) != 1:
        raise InputError(f"Expected one model to compare with, but got {n_models}.")


def _evaluate_model_pair(
    tokenized: DataFrame, new_model: LinearModels, baseline_model: LinearModels
) -> tuple[Row, Row]:
    """Compute confusion matrix counts and rates for two models in one pass over the messages."""
    scorer = Scorer(new_model.renamed("new").union(baseline_model.renamed("old")))
    scored = scorer.score(tokenized, F.col("tokens"))
    summaries = {
        row.model_name: row for row in summarize_models(scored, scorer.names).collect()
    }
    return summaries["new"], summaries["old"]
