"""Fit logistic regressions on term-frequency vectors.

*Examples* are rows of ``features``, ``target`` and a sample weight ``n``, which is the number of
messages with those features and target.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.errors import MissingClassError, TooLargeError
from hamsift.functions.labels import (
    HAM,
    SPAM,
    SPLIT_SEED,
    TRAIN_FRACTION,
    encode_label,
    is_training,
)
from hamsift.functions.logistic import log_loss
from hamsift.functions.vectors import array_sum
from hamsift.operators.lasso import fit_lasso
from hamsift.operators.vocabulary import Vocabulary, tokenized_once
from hamsift.operators.word_counts import MIN_COUNT
from hamsift.runtime import checkpoint
from hamsift.sources.models import LinearModels

MAX_FEATURES = 10_000_000

_TYPICAL_CURVATURE = 0.02
_PRECONDITIONER_VALUE = 1e7


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters for logistic regression on unscaled counts.

    The objective is mean log loss + ``l2`` / 2 * sum(w^2) + ``l1`` * sum(|w|). The intercept is
    never regularized. The defaults use no intercept and no regularization, so a word seen in only
    one class gets an arbitrarily large weight; prefer ``ridge`` for new work. Fitting fails if
    there are more than ``max_features`` features, as the solver needs 200 bytes per feature.
    """

    l2: float = 0.0
    l1: float = 0.0
    intercept: bool = False
    max_iterations: int = 100
    tolerance: float = 1e-4
    max_features: int = MAX_FEATURES

    @classmethod
    def ridge(cls, penalty: float = 0.01) -> "FitSettings":
        """Return L2-regularized settings, which give finite, reproducible weights."""
        return cls(l2=penalty, intercept=True, max_iterations=500, tolerance=1e-6)

    @classmethod
    def sparse(cls, penalty: float = 0.002) -> "FitSettings":
        """Return L1-regularized settings, which give uninformative words a weight of exactly 0.

        The solver always runs to convergence.
        """
        return cls(l1=penalty, intercept=True)

    def __post_init__(self) -> None:
        if self.l1 and (self.l2 or not self.intercept):
            raise ValueError(
                "An absolute-value penalty needs an intercept and no squared penalty."
            )


DEFAULT_FIT = FitSettings()


@dataclass(frozen=True)
class Corpus:
    """Examples, split by ``is_training``, and the vocabulary used to vectorize them."""

    vocabulary: Vocabulary
    examples: DataFrame

    @classmethod
    def from_messages(
        cls,
        messages: DataFrame,
        *group_cols: str,
        min_count: int = MIN_COUNT,
        keep_test: bool = True,
    ) -> "Corpus":
        """Build a corpus as in ``from_tokens``, but from ``sms_text``, cleaning it only once."""
        projected = messages.select("sms_text", "target", "is_training", *group_cols)
        with tokenized_once(projected) as tokenized:
            return cls.from_tokens(
                tokenized, *group_cols, min_count=min_count, keep_test=keep_test
            )

    @classmethod
    def from_tokens(
        cls,
        tokenized: DataFrame,
        *group_cols: str,
        min_count: int = MIN_COUNT,
        keep_test: bool = True,
        copies: str | None = None,
    ) -> "Corpus":
        """Vectorize rows of ``tokens``, ``target`` and ``is_training`` over their frequent words.

        The vocabulary is built from all rows without using labels, even if the test rows are
        excluded from the examples. ``group_cols`` lists extra columns to retain, such as a fold.
        ``copies`` names a column with the number of messages that each row represents.
        """
        vocabulary = Vocabulary.from_corpus(tokenized, min_count, copies=copies)
        example_rows = tokenized if keep_test else tokenized.filter("is_training")
        vectors = vocabulary.vectorize(example_rows, F.col("tokens"), own_corpus=True)
        return cls(
            vocabulary,
            merge_duplicate_examples(
                vectors, "is_training", *group_cols, copies=copies
            ),
        )

    @property
    def training(self) -> DataFrame:
        return self.examples.filter("is_training")

    @property
    def test(self) -> DataFrame:
        return self.examples.filter(~F.col("is_training"))


def label_and_split(
    messages: DataFrame,
    key: str,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``target`` from ``label`` and ``is_training`` from the ``key`` column."""
    return messages.withColumns(
        {
            "target": encode_label(F.col("label")),
            "is_training": is_training(F.col(key), train_fraction, seed),
        }
    )


def merge_duplicate_examples(
    vectors: DataFrame, *group_cols: str, copies: str | None = None
) -> DataFrame:
    """Aggregate vectorized messages into weighted examples, checkpointed for iterative training.

    Canned replies and bulk messages are heavily duplicated; merging reduces each to one row per
    training pass.
    """
    n_messages = F.sum(copies) if copies else F.count("*")
    return checkpoint(
        vectors.groupBy("features", "target", *group_cols).agg(n_messages.alias("n"))
    )


def count_classes(examples: DataFrame) -> tuple[int, int]:
    """Return the ham and spam message counts represented by the examples."""
    class_counts = examples.agg(
        *(F.sum(F.when(F.col("target") == c, F.col("n"))) for c in (HAM, SPAM))
    )
    n_ham, n_spam = class_counts.first()
    return n_ham or 0, n_spam or 0


@dataclass(frozen=True)
class FitResult:
    """Fitted weights by feature index, and the number of training messages."""

    intercept: float
    weights: np.ndarray
    settings: FitSettings
    n_train: int

    def with_margin(self, examples: DataFrame) -> DataFrame:
        """Add a ``margin`` column computed from ``features``."""
        scaler = ElementwiseProduct(
            scalingVec=self.weights, inputCol="features", outputCol="margin"
        )
        margin = self.intercept + array_sum(F.unwrap_udt("margin")["values"])
        return scaler.transform(examples).withColumn("margin", margin)

    def mean_log_loss(self, examples: DataFrame) -> float | None:
        """Return the weighted mean log loss, or None if there are no examples."""
        total_loss = F.sum(F.col("n") * log_loss(F.col("margin"), F.col("target")))
        return self.with_margin(examples).agg(total_loss / F.sum("n")).first()[0]

    def objective(self, examples: DataFrame) -> float:
        """Return the regularized loss that training minimizes."""
        penalty = self.settings.l2 / 2 * self.weights**2 + self.settings.l1 * abs(
            self.weights
        )
        return self.mean_log_loss(examples) + float(penalty.sum())

    def by_word(self, vocabulary: Vocabulary, name: str) -> LinearModels:
        """Convert to a word-keyed model for saving and scoring raw text, omitting zero weights."""
        weights = vocabulary.name_weights(self.weights).filter(F.col("weight") != 0)
        return LinearModels.from_word_weights(name, self.intercept, weights)


def fit_logistic(
    examples: DataFrame, n_features: int, settings: FitSettings = DEFAULT_FIT
) -> FitResult:
    """Fit a distributed logistic regression without moving the examples.

    Only coefficients and aggregated derivatives are sent over the network.
    """
    n_ham, n_spam = _check_trainable(examples, n_features, settings)
    if settings.l1:
        unwrapped = examples.withColumn("features", F.unwrap_udt("features")).select(
            "*", "features.*"
        )
        coefficients = fit_lasso(
            unwrapped, n_features, settings.l1, prior=math.log(n_spam / n_ham)
        )
        intercept = float(coefficients[0])
        weights = coefficients[1:]
    else:
        model = _run_lbfgs(examples, n_features, settings, n_ham + n_spam)
        intercept = model.intercept
        weights = model.coefficients.toArray()
    return FitResult(intercept, weights, settings, n_ham + n_spam)


def fit_pipeline_stage(
    examples: DataFrame, n_features: int, penalty: float
) -> LogisticRegressionModel:
    """Fit an L2-regularized MLlib model for use as the last stage of a pipeline."""
    settings = FitSettings.ridge(penalty)
    n_messages = sum(_check_trainable(examples, n_features, settings))
    return _run_lbfgs(examples, n_features, settings, n_messages)


def _check_trainable(
    examples: DataFrame, n_features: int, settings: FitSettings
) -> tuple[int, int]:
    """Validate the feature limit and the classes needed for a finite fit; return class counts."""
    if n_features > settings.max_features:
        raise TooLargeError(
            f"{n_features:,} features exceed the limit of {settings.max_features:,}. "
            "Raise max_features or the minimum count, or train on hashed features."
        )
    n_ham, n_spam = count_classes(examples)
    if not (n_ham and n_spam if settings.intercept else n_ham or n_spam):
        raise MissingClassError(
            f"Training needs both classes, but there are {n_ham} ham and {n_spam} spam rows."
        )
    return n_ham, n_spam


def _run_lbfgs(
    examples: DataFrame, n_features: int, settings: FitSettings, n_messages: int
) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        family="binomial",
        labelCol="target",
        weightCol="n",
        fitIntercept=settings.intercept,
        regParam=settings.l2,
        standardization=False,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
    )
    preconditioner_row = _build_preconditioner_row(
        examples.sparkSession, n_features, n_messages, settings.l2
    )
    return estimator.fit(
        examples.select("features", "target", "n").union(preconditioner_row)
    )


def _build_preconditioner_row(
    spark: SparkSession, n_features: int, n_messages: int, l2: float
) -> DataFrame:
    """Build a synthetic example with near-zero sample weight that preconditions the solver.

    MLlib always scales features by their standard deviation internally. It drops zero-variance
    features, and the scaled L2 penalty on a rare word becomes so large that the solver needs many
    times more iterations. This row slightly increases every feature's variance, which fixes both
    problems. Variance grows quadratically with the row's values but loss only linearly, so the
    optimum shifts by no more than about 1e-5.
    """
    added_variance = l2 / _TYPICAL_CURVATURE + 1 / n_messages
    # Read the length from a column so that the array is not constant-folded into the query plan.
    return spark.range(n_features, n_features + 1, numPartitions=1).select(
        array_to_vector(
            F.array_repeat(F.lit(_PRECONDITIONER_VALUE), F.col("id").cast("int"))
        ),
        F.lit(HAM),
        F.lit(n_messages * added_variance / _PRECONDITIONER_VALUE**2),
    )
