"""Calibrate model probabilities on a corpus by rescaling margins (Platt scaling)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.functions.logistic import log_loss
from hamsift.operators.newton import fit_with_errors
from hamsift.runtime import checkpoint, create_local_df


def calibrate(
    scored: DataFrame, model_names: list[str], penalty: float = 0.05
) -> DataFrame:
    """Fit each model's ``slope`` and ``shift`` for the calibration ``slope * margin + shift``.

    All models are fitted in shared passes over the ``is_training`` rows. Log loss before and
    after calibration is computed on the held-out rows.
    """
    margin_counts = checkpoint(
        scored.groupBy("model_name", "is_training", "target", "margin").agg(
            F.count("*").alias("n")
        )
    )
    training = margin_counts.filter("is_training").withColumns(
        {
            "group": F.array_position(F.lit(model_names), F.col("model_name")) - 1,
            "indices": F.lit([0]),
            "values": F.array("margin"),
        }
    )
    fits = fit_with_errors(
        training, n_features=1, penalty=penalty, n_groups=len(model_names)
    )
    scaling_params = create_local_df(
        scored.sparkSession,
        [
            (name, *fit.coefficients)
            for name, fit in zip(model_names, fits, strict=True)
        ],
        "model_name string, shift double, slope double",
    )

    margins_by_metric = {
        "log_loss_before": F.col("margin"),
        "log_loss_after": F.col("slope") * F.col("margin") + F.col("shift"),
    }
    losses = (
        margin_counts.filter(~F.col("is_training"))
        .join(F.broadcast(scaling_params), "model_name")
        .groupBy("model_name")
        .agg(
            *(
                (
                    F.sum(F.col("n") * log_loss(margin, F.col("target"))) / F.sum("n")
                ).alias(name)
                for name, margin in margins_by_metric.items()
            )
        )
    )
    return scaling_params.select("model_name", "slope", "shift").join(
        losses, "model_name", "left"
    )
