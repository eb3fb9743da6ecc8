"""Ranking metrics that evaluate margins across all possible cutoffs.

The inputs are scored rows: ``model_name``, ``target`` and ``margin``. All results are exact.
Rows are first counted per distinct margin, which collapses ties and duplicate texts. The counts
are then accumulated in margin order using range partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.functions.labels import HAM, SPAM
from hamsift.functions.logistic import log_loss
from hamsift.operators.evaluation import add_model_placeholder_rows
from hamsift.operators.ordering import with_running_totals

HAM_BUDGETS_PER_MILLE = (1, 10, 50)


def compute_roc_curve(scored: DataFrame, steps_per_unit: int = 64) -> DataFrame:
    """Compute the true and false positive rates at each ``cutoff`` on a grid.

    Margins at or below the cutoff are classified as ham, which is the positive class here.
    """
    binned = scored.withColumn("step", F.ceil(F.col("margin") * steps_per_unit))
    return _cumulative_counts(binned, "step", ham=_is_ham(), spam=~_is_ham()).select(
        "model_name",
        "step",
        (F.col("step") / steps_per_unit).alias("cutoff"),
        F.col("running_ham").alias("n_ham_kept"),
        F.col("running_spam").alias("n_spam_passed"),
        F.try_divide("running_ham", "total_ham").alias("true_positive_rate"),
        F.try_divide("running_spam", "total_spam").alias("false_positive_rate"),
    )


def rate_rankings(scored: DataFrame, names: list[str]) -> DataFrame:
    """Compute ROC AUC (ties count as half), average precision and log loss per model."""
    margin_counts = _cumulative_counts(scored, "margin", ham=_is_ham(), spam=~_is_ham())
    margin = F.col("margin")
    ham = F.col("ham")
    spam = F.col("spam")

    ham_ranked_below = F.col("running_ham") - ham / 2
    spam_at_or_above = _count_above("spam") + spam
    ham_at_or_above = _count_above("ham") + ham
    precision = spam_at_or_above / (spam_at_or_above + ham_at_or_above)
    loss = ham * log_loss(margin, F.lit(HAM)) + spam * log_loss(margin, F.lit(SPAM))
    n_pairs = F.sum(spam).cast("double") * F.sum(ham)
    return (
        add_model_placeholder_rows(margin_counts, names)
        .groupBy("model_name")
        .agg(
            F.try_divide(F.sum(spam * ham_ranked_below), n_pairs).alias("auc"),
            F.try_divide(F.sum(spam * precision), F.sum(spam)).alias(
                "average_precision"
            ),
            F.try_divide(F.sum(loss), F.sum(ham + spam)).alias("log_loss"),
        )
    )


def choose_cutoffs(
    scored: DataFrame,
    names: list[str],
    budgets_per_mille: Sequence[int] = HAM_BUDGETS_PER_MILLE,
) -> DataFrame:
    """Find the lowest cutoff that keeps blocked training ham within each budget, per model.

    Candidates are the margins of ham rows with ``is_training``; margins strictly above the
    cutoff are blocked. The result includes the number of test rows blocked in each class.
    """
    is_training = F.col("is_training")
    margin_counts = _cumulative_counts(
        scored,
        "margin",
        train_ham=is_training & _is_ham(),
        test_ham=~is_training & _is_ham(),
        test_spam=~is_training & ~_is_ham(),
    )
    candidates = add_model_placeholder_rows(
        margin_counts.filter(F.col("train_ham") > 0), names
    )
    within_budget = 1000 * _count_above("train_ham") <= F.col(
        "budget_per_mille"
    ) * F.col("total_train_ham")
    cutoff = F.when(within_budget, F.col("margin"))
    return (
        candidates.withColumn(
            "budget_per_mille", F.explode(F.lit(list(budgets_per_mille)))
        )
        .groupBy("model_name", "budget_per_mille")
        .agg(
            F.min(cutoff).alias("cutoff"),
            *(
                F.coalesce(F.min_by(_count_above(name), cutoff), F.lit(0)).alias(
                    f"{name}_blocked"
                )
                for name in ("test_ham", "test_spam")
            ),
        )
    )


def _cumulative_counts(
    scored: DataFrame, order_col: str, **conditions: Column
) -> DataFrame:
    counts = scored.groupBy("model_name", order_col).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return with_running_totals(
        counts, order_col, list(conditions), group_by=["model_name"]
    )


def _count_above(count_col: str) -> Column:
    return F.col(f"total_{count_col}") - F.col(f"running_{count_col}")


def _is_ham() -> Column:
    return F.col("target") == HAM
