"""Experiments that fit multiple models on one corpus. Independent fits run concurrently."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product
from statistics import fmean

from pyspark.ml.classification import GBTClassifier, LinearSVC, RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.functions.cleaning import (
    CLEANING_RULES,
    clean_text,
    clean_text_without_rule,
)
from hamsift.functions.labels import HAM, SPAM, SPLIT_SEED, draw, is_training
from hamsift.functions.logistic import prediction
from hamsift.operators.evaluation import confusion_counts, with_accuracy, with_rates
from hamsift.operators.scoring import with_prediction
from hamsift.operators.training import Corpus, FitSettings, count_classes, fit_logistic
from hamsift.operators.trees import N_BINS, fit_boosted_trees, fit_forest
from hamsift.operators.word_counts import MIN_COUNT
from hamsift.runtime import cached, checkpoint, create_local_df, map_concurrently
from hamsift.sources.models import LinearModels

INVERSE_PENALTIES = (10, 100, 1000)
TRAIN_PERCENTS = (10, 20, 40, 60)
# Use weak regularization so that predictions can reach the confidence threshold.
SELF_TRAINING_FIT = FitSettings(l2=0.001, intercept=True, tolerance=1e-3)
# Maximum rows x words for MLlib's trees, which store four bytes per cell, including zeros.
MAX_DENSE_CELLS = 2**25


def cross_validate(
    messages: DataFrame,
    id_column: str,
    inverse_penalties: Sequence[int] = INVERSE_PENALTIES,
    n_folds: int = 3,
    min_count: int = MIN_COUNT,
) -> tuple[DataFrame, LinearModels]:
    """Select a ridge penalty by cross-validation on the training rows, then refit on all of them.

    Returns the held-out log loss per penalty and fold, and the refitted model. The penalty with
    the lowest mean loss is selected, with ties going to the stronger penalty.
    """
    with_folds = messages.withColumn("fold", draw(F.col(id_column)) % n_folds)
    corpus = Corpus.from_messages(
        with_folds, "fold", min_count=min_count, keep_test=False
    )
    vocab_size = corpus.vocabulary.size

    def evaluate_fold(trial: tuple[int, int]) -> tuple[int, int, int, float | None]:
        inverse_penalty, fold = trial
        held_out = corpus.training.filter(F.col("fold") == fold)
        training = corpus.training.filter(F.col("fold") != fold)
        fit = fit_logistic(training, vocab_size, FitSettings.ridge(1 / inverse_penalty))
        return (
            inverse_penalty,
            fold,
            sum(count_classes(held_out)),
            fit.mean_log_loss(held_out),
        )

    spark = messages.sparkSession
    trials = map_concurrently(
        spark, evaluate_fold, product(inverse_penalties, range(n_folds))
    )

    def mean_loss(candidate: int) -> float:
        return fmean(
            loss for inverse, _, n, loss in trials if inverse == candidate and n
        )

    best_inverse_penalty = min(sorted(inverse_penalties), key=mean_loss)
    refit = fit_logistic(
        corpus.training, vocab_size, FitSettings.ridge(1 / best_inverse_penalty)
    )
    losses = create_local_df(
        spark,
        trials,
        "inverse_penalty int, fold int, n_held_out bigint, log_loss double",
    )
    return (
        losses.withColumn("chosen", F.col("inverse_penalty") == best_inverse_penalty),
        refit.by_word(corpus.vocabulary, "cross_validated"),
    )


def compute_learning_curve(
    messages: DataFrame,
    id_column: str,
    percents: Sequence[int] = TRAIN_PERCENTS,
    penalty: float = 0.01,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Compute training and test log loss per training set size, given as ``percents`` of all rows.

    The training sets are nested and share the same vocabulary and test rows.
    """
    subsets = [
        F.when(is_training(F.col(id_column), percent / 100), percent)
        for percent in sorted(percents)
    ]
    with_smallest_subset = messages.withColumn("percent", F.coalesce(*subsets))
    corpus = Corpus.from_messages(with_smallest_subset, "percent", min_count=min_count)

    def evaluate_subset(percent: int) -> tuple[int, int, float, float | None]:
        training = corpus.training.filter(F.col("percent") <= percent)
        fit = fit_logistic(training, corpus.vocabulary.size, FitSettings.ridge(penalty))
        return (
            percent,
            fit.n_train,
            fit.mean_log_loss(training),
            fit.mean_log_loss(corpus.test),
        )

    return create_local_df(
        messages.sparkSession,
        map_concurrently(messages.sparkSession, evaluate_subset, percents),
        "train_pct int, n_train bigint, train_log_loss double, test_log_loss double",
    )


def ablate_cleaning_rules(
    messages: DataFrame, penalty: float = 0.01, min_count: int = MIN_COUNT
) -> DataFrame:
    """Measure each cleaning rule's impact by rebuilding the vocabulary and ridge model without it.

    For each ``left_out`` rule and a 'none' baseline, returns the number of changed texts, the
    vocabulary size and the test log loss. Duplicate messages are cleaned only once per variant.
    """
    texts = messages.groupBy("sms_text", "target", "is_training").agg(
        F.count("*").alias("n")
    )
    texts = checkpoint(texts.withColumn("usual", clean_text(F.col("sms_text"))))

    def evaluate_without_rule(rule: str) -> tuple[str, int, int, float | None]:
        cleaned = texts.withColumn(
            "cleaned", clean_text_without_rule(F.col("sms_text"), rule)
        )
        changed = F.when(F.col("cleaned") != F.col("usual"), F.col("n")).alias(
            "changed"
        )
        with cached(
            cleaned.select("cleaned", "target", "is_training", "n", changed)
        ) as variant:
            n_changed = variant.agg(F.sum("changed")).first()[0] or 0
            tokenized = variant.withColumn("tokens", F.split("cleaned", " "))
            corpus = Corpus.from_tokens(tokenized, min_count=min_count, copies="n")
        fit = fit_logistic(
            corpus.training, corpus.vocabulary.size, FitSettings.ridge(penalty)
        )
        return rule, n_changed, corpus.vocabulary.size, fit.mean_log_loss(corpus.test)

    return create_local_df(
        messages.sparkSession,
        map_concurrently(
            messages.sparkSession, evaluate_without_rule, ["none", *CLEANING_RULES]
        ),
        "left_out string, n_changed bigint, n_words bigint, test_log_loss double",
    )


def compare_model_families(corpus: Corpus) -> DataFrame:
    """Return test metrics for logistic regression, a linear SVM, a random forest and boosted trees.

    All four train on the same rows and full feature vectors. Small corpora use MLlib's trees, which
    start faster. Larger ones use ``operators.trees`` with the same hyperparameters. That
    implementation keeps vectors sparse, but its forest uses a different random number sequence.
    """
    column_params = {"labelCol": "target", "weightCol": "n"}
    tree_params = column_params | {"maxBins": N_BINS, "seed": SPLIT_SEED}
    forest = RandomForestClassifier(numTrees=30, maxDepth=12, **tree_params)
    gbt = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, **tree_params)
    trainers = {
        "linear_svm": LinearSVC(
            regParam=0.01, maxIter=40, tol=1e-4, **column_params
        ).fit,
        "random_forest": forest.fit,
        "boosted_trees": gbt.fit,
    }
    if corpus.training.count() * corpus.vocabulary.size > MAX_DENSE_CELLS:
        trainers["random_forest"] = partial(
            fit_forest,
            n_words=corpus.vocabulary.size,
            n_trees=forest.getNumTrees(),
            max_depth=forest.getMaxDepth(),
            seed=forest.getSeed(),
        )
        trainers["boosted_trees"] = partial(
            fit_boosted_trees,
            n_words=corpus.vocabulary.size,
            n_trees=gbt.getMaxIter(),
            max_depth=gbt.getMaxDepth(),
            step=gbt.getStepSize(),
        )

    def train_and_evaluate(name: str) -> DataFrame:
        if name in trainers:
            predictions = trainers[name](corpus.training).transform(corpus.test)
        else:
            fit = fit_logistic(corpus.training, corpus.vocabulary.size)
            predictions = with_prediction(fit.with_margin(corpus.test))
        return _test_summary(
            predictions, F.col("prediction"), F.lit(name).alias("classifier")
        )

    model_names = ["logistic_regression", *trainers]
    summaries = map_concurrently(
        corpus.examples.sparkSession, train_and_evaluate, model_names
    )
    return reduce(DataFrame.union, summaries)


def self_train(
    messages: DataFrame,
    traffic: DataFrame,
    n_iterations: int = 2,
    min_confidence: float = 0.95,
    settings: FitSettings = SELF_TRAINING_FIT,
    min_count: int = MIN_COUNT,
) -> tuple[DataFrame, LinearModels]:
    """Iteratively refit on the training rows plus confidently pseudo-labeled ``traffic``.

    The vocabulary includes the traffic, so words absent from the labeled rows can gain weight.
    Pseudo-labels are recomputed in each iteration, so earlier errors can be corrected. Returns the
    test metrics per ``iteration`` (0 uses only labeled rows) and the final model. The reported
    counts of added messages are those used in that iteration's fit.
    """
    combined = messages.unionByName(
        traffic.select("sms_text"), allowMissingColumns=True
    )
    corpus = Corpus.from_messages(combined, min_count=min_count)
    unlabeled = corpus.examples.filter(F.col("target").isNull())
    n_labeled = count_classes(corpus.training)
    is_confident = F.abs("margin") >= math.log(min_confidence / (1 - min_confidence))
    predicted = prediction(F.col("margin"))

    summaries = []
    pseudo_labeled = unlabeled.filter(F.lit(False))
    for iteration in range(n_iterations + 1):
        n_pseudo_labeled = count_classes(pseudo_labeled)
        weights = _pseudo_label_weights(n_pseudo_labeled, n_labeled)
        reweighted = pseudo_labeled.withColumn(
            "n", F.col("n") * F.get(F.lit(weights), F.col("target"))
        )
        # The loss is a mean, so reduce the penalty or easy pseudo-labels would dilute real labels.
        added_weight = (
            weights[HAM] * n_pseudo_labeled[HAM]
            + weights[SPAM] * n_pseudo_labeled[SPAM]
        )
        scaled_settings = replace(
            settings, l2=settings.l2 / (1 + added_weight / max(1, sum(n_labeled)))
        )
        fit = fit_logistic(
            corpus.training.union(reweighted), corpus.vocabulary.size, scaled_settings
        )
        sizes = {
            "n_labeled": sum(n_labeled),
            "n_added_ham": n_pseudo_labeled[HAM],
            "n_added_spam": n_pseudo_labeled[SPAM],
        }
        summaries.append(
            _test_summary(
                fit.with_margin(corpus.test),
                predicted,
                F.lit(iteration).alias("iteration"),
                *(
                    F.lit(size).cast("bigint").alias(name)
                    for name, size in sizes.items()
                ),
            )
        )
        pseudo_labeled = (
            fit.with_margin(unlabeled)
            .filter(is_confident)
            .withColumn("target", predicted)
        )
        pseudo_labeled = pseudo_labeled.drop("margin")
    return reduce(DataFrame.union, summaries), fit.by_word(
        corpus.vocabulary, "self_trained"
    )


def _pseudo_label_weights(
    n_pseudo_labeled: tuple[int, int], n_labeled: tuple[int, int]
) -> list[float]:
    """Return class weights that rebalance pseudo-labels to match the labeled class distribution.

    Their total weight is capped at that of the labeled rows. Confident ham predictions are far
    more common than spam ones, so unweighted pseudo-labels would bias the model further towards
    ham in every iteration. Pseudo-labels are used even if they all belong to one class.
    """
    sizes = list(zip(n_pseudo_labeled, n_labeled, strict=True))
    scale = min([1, *(pseudo / labeled for pseudo, labeled in sizes if pseudo)])
    return [scale * labeled / pseudo if pseudo else 0.0 for pseudo, labeled in sizes]


def _test_summary(
    examples: DataFrame, predicted: Column, *leading_columns: Column
) -> DataFrame:
    counts = examples.agg(*confusion_counts(predicted, multiplicity=F.col("n")))
    return with_accuracy(with_rates(counts.select(*leading_columns, "*")))
