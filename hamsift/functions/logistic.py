"""Compute predictions, probabilities and log loss from a linear model's margin."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hamsift.functions.labels import SPAM


def prediction(margin: Column) -> Column:
    """Return 1 (spam) for a strictly positive margin, otherwise 0. Null stays null."""
    return (margin > 0).cast("int")


def probability(margin: Column) -> Column:
    """Return the spam probability, the sigmoid of the margin."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, target: Column) -> Column:
    """Return the unclipped negative log-likelihood of ``target``, finite for any finite margin."""
    wrong_class_margin = F.when(target == SPAM, -margin).otherwise(margin)
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
