"""Update a linear model incrementally without reprocessing earlier batches.

The model is a distributed table with one row per word: its ``weight``, its ``start_weight`` and
its ``precision``, which measures how strongly past batches constrain the weight. Each batch applies
a Newton step damped by that precision, so new words adapt quickly and established ones slowly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsift.functions.cleaning import tokenize
from hamsift.functions.logistic import log_loss, prediction, probability
from hamsift.operators.lookup import lookup_join
from hamsift.runtime import checkpoint
from hamsift.sources.models import INTERCEPT_WORD, LinearModels

STATE_SCHEMA = "word string, weight double, start_weight double, precision double"

_DEFAULT_WORD_STATE = {"weight": 0.0, "start_weight": 0.0, "precision": 1.0}
_SUPPLIED_PRECISION = 10.0
_STEP_SIZES = (0.0, 1 / 32, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1.0)


def initial_state(model: LinearModels) -> DataFrame:
    """Build the initial state from a single model's weights and intercept."""
    intercept = model.models.select(F.lit(INTERCEPT_WORD), "intercept")
    word_weights = (
        model.weights.filter(F.col("word") != INTERCEPT_WORD)
        .select("word", "weight")
        .dropna()
    )
    return word_weights.union(intercept).withColumns(
        {"start_weight": F.col("weight"), "precision": F.lit(_SUPPLIED_PRECISION)}
    )


def state_as_model(state: DataFrame, name: str) -> LinearModels:
    """Convert the state to a model that can score raw text."""
    is_intercept = F.col("word") == INTERCEPT_WORD
    intercept = state.filter(is_intercept).first().weight
    return LinearModels.from_word_weights(name, intercept, state.filter(~is_intercept))


def evaluate_and_update(
    state: DataFrame, examples: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Evaluate, then train, on distinct rows of ``msg_id``, ``target`` and ``sms_text``.

    Returns one row with the error count and log loss of the current and initial models, and the
    updated state rows for the words in the batch.
    """
    # Treat the intercept as a word that occurs in every example.
    words = F.array_append(
        F.coalesce(tokenize(F.col("sms_text")), F.array()), INTERCEPT_WORD
    )
    occurrences = checkpoint(
        examples.select("msg_id", "target", F.explode(words).alias("word"))
    )
    terms = checkpoint(_weighted_terms(state, occurrences))

    spam_prob = probability(F.col("margin"))
    updates = checkpoint(
        terms.groupBy("word", "weight", "start_weight", "precision")
        .agg(
            F.sum(F.col("tf") * (spam_prob - F.col("target"))).alias("slope"),
            F.sum(F.col("tf") ** 2 * spam_prob * (1 - spam_prob)).alias("curvature"),
        )
        .withColumn("move", -F.col("slope") / (F.col("precision") + F.col("curvature")))
    )
    updated_state = updates.select(
        "word",
        (F.col("weight") + _best_step_size(terms, updates) * F.col("move")).alias(
            "weight"
        ),
        "start_weight",
        (F.col("precision") + F.col("curvature")).alias("precision"),
    )

    scored_examples = terms.filter(F.col("word") == INTERCEPT_WORD)
    metrics = scored_examples.agg(
        F.count("*").alias("n_examples"),
        *_errors_and_loss("online", F.col("margin")),
        *_errors_and_loss("start", F.col("start_margin")),
    )
    return metrics, updated_state


def _weighted_terms(state: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return one row per example and word, with the word's state and the example's margins."""
    example_window = Window.partitionBy("msg_id", "target")
    return (
        lookup_join(
            occurrences, state.select("word", *_DEFAULT_WORD_STATE), "word", "left"
        )
        .fillna(_DEFAULT_WORD_STATE)
        .groupBy("msg_id", "target", "word", *_DEFAULT_WORD_STATE)
        .agg(F.count("*").alias("tf"))
        .withColumns(
            {
                "margin": F.sum(F.col("tf") * F.col("weight")).over(example_window),
                "start_margin": F.sum(F.col("tf") * F.col("start_weight")).over(
                    example_window
                ),
            }
        )
    )


def _best_step_size(terms: DataFrame, updates: DataFrame) -> float:
    """Find the step size that minimizes batch loss plus a quadratic penalty on weight changes.

    Applying the full update to every weight would overshoot for co-occurring words.
    """
    examples = (
        lookup_join(terms, updates.select("word", "move"), "word")
        .groupBy("msg_id", "target", "margin")
        .agg(F.sum(F.col("tf") * F.col("move")).alias("shift"))
    )
    losses = examples.select(
        *(
            log_loss(F.col("margin") + size * F.col("shift"), F.col("target")).alias(
                f"cost_{i}"
            )
            for i, size in enumerate(_STEP_SIZES)
        )
    )
    penalties = updates.select(
        *(F.col("precision") * (size * F.col("move")) ** 2 / 2 for size in _STEP_SIZES)
    )
    costs = losses.union(penalties).groupBy().sum().fillna(0).first()
    return min(zip(costs, _STEP_SIZES, strict=True))[1]


def _errors_and_loss(prefix: str, margin: Column) -> list[Column]:
    return [
        F.count_if(prediction(margin) != F.col("target")).alias(f"{prefix}_errors"),
        F.avg(log_loss(margin, F.col("target"))).alias(f"{prefix}_log_loss"),
    ]
