"""Apply linear models to raw text or to stored vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.errors import InputError, TooLargeError
from hamsift.functions.cleaning import tokenize
from hamsift.functions.constants import nested_literal
from hamsift.functions.logistic import prediction
from hamsift.functions.vectors import dot, is_valid_vector, parse_vector
from hamsift.operators.lookup import MAX_BROADCAST_BYTES
from hamsift.operators.vocabulary import Vocabulary
from hamsift.operators.weight_sums import (
    MAX_INLINE_WEIGHTS,
    JoinedSums,
    choose_weight_sums,
)
from hamsift.runtime import collect_bounded
from hamsift.sources.models import LinearModels

MAX_MODELS = 200
MAX_VECTOR_WEIGHTS = 2_000_000


class Scorer:
    """Computes message margins: a model's intercept plus the sum of its token weights.

    Unknown words and null weights contribute zero, and null text scores the intercept. The
    word-by-model weight table is inlined in the query plan if it fits ``max_inline_weights``, or
    broadcast if it fits ``max_broadcast_bytes``; neither needs a shuffle. Larger models stay
    distributed and are joined by word. All strategies produce bit-identical margins. Each model
    grows the query plan, so exceeding ``max_models`` raises an error.
    """

    def __init__(
        self,
        models: LinearModels,
        max_inline_weights: int = MAX_INLINE_WEIGHTS,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        max_models: int = MAX_MODELS,
    ):
        metadata = models.models.select("model_name", "intercept", "active_from")
        self._models = sorted(collect_bounded(metadata, max_models, "models"))
        if not self._models:
            raise InputError("There is no model to score with; check the model's name.")
        self.names = [model.model_name for model in self._models]

        weight_filter = F.col("model_name").isin(self.names) & (F.col("weight") != 0)
        weights = models.weights.filter(weight_filter).select(
            "model_name", "word", "weight"
        )
        self._sums = choose_weight_sums(
            weights, self.names, max_inline_weights, max_broadcast_bytes
        )
        self.rereads_messages = isinstance(self._sums, JoinedSums)

    def score(self, messages: DataFrame, tokens: Column | None = None) -> DataFrame:
        """Return one row per message and model, with ``model_name`` and ``margin`` added.

        ``tokens`` defaults to the tokens of ``sms_text``, which is cleaned once for all models.
        """
        df, margins = self._margins(messages, tokens)
        return df.select(
            *messages.columns, _explode_scores(F.arrays_zip(F.lit(self.names), margins))
        )

    def score_side_by_side(self, messages: DataFrame) -> DataFrame:
        """Return one row per message, with a ``margins`` array in the same order as ``names``."""
        df, margins = self._margins(messages)
        return df.select(
            *messages.columns, F.explode(F.array(margins)).alias("margins")
        )

    def score_as_of(self, messages: DataFrame, timestamp: Column) -> DataFrame:
        """Score each message with the model that was active at ``timestamp``.

        The active model has the latest ``active_from`` at or before ``timestamp``, with ties broken
        by the name that sorts last. ``model_name`` and ``margin`` are null if no model was active.
        """
        schedule = [
            (m.active_from, i) for i, m in enumerate(self._models) if m.active_from
        ]
        candidate_indices = [
            F.when(timestamp >= F.lit(active_from.isoformat()).cast("timestamp_ntz"), i)
            for active_from, i in sorted(schedule, reverse=True)
        ]
        model_index = F.coalesce(*candidate_indices, F.lit(None).cast("int"))

        df, margins = self._margins(
            messages.withColumn("_model", model_index), only=F.col("_model")
        )
        active_score = F.struct(F.get(F.lit(self.names), "_model"), margins[0])
        return df.select(*messages.columns, _explode_scores(F.array(active_score)))

    def _margins(
        self,
        messages: DataFrame,
        tokens: Column | None = None,
        only: Column | None = None,
    ) -> tuple[DataFrame, Column]:
        """Return the messages, possibly with helper columns, and an array column of margins.

        The array covers all models, or just the model at index ``only`` if given.
        """
        tokens = tokenize(F.col("sms_text")) if tokens is None else tokens
        df, weight_sums = self._sums(messages, tokens, only)
        intercepts = F.lit([model.intercept for model in self._models])

        def add_intercept(weight_sum: Column, index: Column) -> Column:
            return F.get(intercepts, index if only is None else only) + weight_sum

        return df, F.transform(weight_sums, add_intercept)


def _explode_scores(scores: Column) -> Column:
    """Explode an array of scores into ``model_name`` and ``margin`` columns.

    Spark does not push a margin filter below the generator, so text cleaning is not repeated.
    """
    return F.inline(scores).alias("model_name", "margin")


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add a ``prediction`` column derived from ``margin``."""
    return scored.withColumn("prediction", prediction(F.col("margin")))


def map_weights_to_words(model: LinearModels, vocabulary: Vocabulary) -> LinearModels:
    """Map a single model's vector weights to ``vocabulary`` words so it can score raw text."""
    (model_row,) = collect_bounded(model.models, 1, "model")
    weights = vocabulary.name_weights(model_row.vector_weights or [])
    return LinearModels.from_word_weights(
        model_row.model_name, model_row.intercept, weights
    )


def score_vectors(
    documents: DataFrame,
    models: LinearModels,
    max_weights: int = MAX_VECTOR_WEIGHTS,
    max_models: int = MAX_MODELS,
) -> DataFrame:
    """Score each ``tf_vector`` string with every model that has vector weights.

    Adds ``model_name``, ``status`` and ``margin``. The status is 'bad_vector' for a malformed
    vector and 'wrong_length' for a dimension mismatch; only 'scored' rows have a margin. The models
    are inlined in the query plan, whose size is limited by ``max_weights`` and ``max_models``.
    """
    vector_models = models.models.filter(F.col("vector_weights").isNotNull())
    n_weights = vector_models.agg(F.sum(F.size("vector_weights"))).first()[0] or 0
    if n_weights > max_weights:
        raise TooLargeError(
            f"{n_weights:,} weights; raise max_weights or score fewer models."
        )
    model_params = [
        {
            "name": model.model_name,
            "intercept": model.intercept,
            "weights": [weight or 0.0 for weight in model.vector_weights],
        }
        for model in collect_bounded(vector_models, max_models, "models")
    ]
    models_literal = nested_literal(
        model_params,
        "array<struct<name: string, intercept: double, weights: array<double>>>",
    )
    text = F.col("tf_vector")
    vector = F.col("_numbers")

    def score_with_model(model: Column) -> Column:
        sizes_match = F.size(vector) == F.size(model["weights"])
        status = F.when(vector.isNull(), "bad_vector").when(sizes_match, "scored")
        return F.struct(
            model["name"].alias("model_name"),
            status.otherwise("wrong_length").alias("status"),
            F.when(
                sizes_match, model["intercept"] + dot(vector, model["weights"])
            ).alias("margin"),
        )

    parsed = documents.withColumn(
        "_numbers", F.when(is_valid_vector(text), parse_vector(text))
    )
    return parsed.select(
        *documents.columns, F.inline(F.transform(models_literal, score_with_model))
    )
