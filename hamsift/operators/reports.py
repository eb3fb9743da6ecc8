"""Resolve late, duplicate and conflicting recipient reports into one label per message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.functions.labels import encode_label
from hamsift.operators.traffic import select_messages
from hamsift.runtime import checkpoint


def resolve_reports(reports: DataFrame) -> DataFrame:
    """Aggregate labeled reports into one row per ``msg_id``.

    ``target`` comes from the latest report, with ties broken by the highest ``report_id``.
    ``n_reports`` counts the distinct reports, and ``disputed`` is true if their labels conflict.
    """
    labeled_reports = reports.dropna(subset=["msg_id", "label"]).select(
        "msg_id",
        "reported_at",
        "report_id",
        encode_label(F.col("label")).alias("target"),
        F.lit(1).alias("n_reports"),
        F.lit(False).alias("disputed"),
    )
    return combine_resolutions(labeled_reports.distinct())


def combine_resolutions(resolutions: DataFrame, *message_columns: str) -> DataFrame:
    """Merge the resolutions of disjoint sets of reports, preserving message-level columns."""
    latest_report = F.max(F.struct("reported_at", "report_id", "target"))
    return (
        resolutions.groupBy("msg_id", *message_columns)
        .agg(
            latest_report.alias("decisive"),
            F.sum("n_reports").alias("n_reports"),
            (F.bool_or("disputed") | (F.min("target") != F.max("target"))).alias(
                "disputed"
            ),
        )
        .select("msg_id", "decisive.*", "n_reports", "disputed", *message_columns)
    )


def reported_messages(deliveries: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each distinct message that has a labeled report, along with its resolution."""
    return select_messages(deliveries, checkpoint(resolve_reports(reports)))
