"""Daily job that classifies incoming messages and partitions them by day and verdict."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.operators.scoring import Scorer
from hamsift.operators.traffic import received_day, with_verdict
from hamsift.sources.files import Files
from hamsift.sources.history import FolderHistory
from hamsift.sources.models import LinearModels
from hamsift.sources.tables import SCHEMAS

CLASSIFIED_MESSAGES_SCHEMA = (
    f"{SCHEMAS['incoming_sms']}, model_name string, margin double, "
    "received_day date, verdict string"
)
_DAY_PARTITION_PREFIX = "received_day="


def write_daily_partitions(
    messages: DataFrame,
    models: LinearModels,
    output_path: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> None:
    """Write classified messages in the date range as Parquet under ``received_day=.../verdict=...``.

    After staging all output, overwrite each day partition from ``first_day`` to ``last_day``,
    including all its verdict subpartitions. Other days are left unchanged.
    """
    spark = messages.sparkSession
    fs = Files(spark)
    history = FolderHistory(spark, output_path)
    staging_path = history.new_draft()
    verdicts = compute_daily_verdicts(
        _filter_by_received_date(messages, first_day, last_day), Scorer(models)
    )
    verdicts.write.parquet(staging_path, partitionBy=["received_day", "verdict"])

    fs.make_folder(output_path)
    staged_names = fs.names(staging_path)
    history.replace_partitions(staging_path)
    for name in set(fs.names(output_path)) - set(staged_names):
        if (
            f"{_DAY_PARTITION_PREFIX}{first_day}"
            <= name
            <= f"{_DAY_PARTITION_PREFIX}{last_day}"
        ):
            history.retire(name)


def compute_daily_verdicts(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Deduplicate messages and add their verdicts, shuffling the texts only once.

    Multi-day input is repartitioned by day and salt, so each task handles few days instead of
    writing a small file for every day. Deduplication happens within these partitions.
    """
    n_days = messages.select(received_day()).distinct().count()
    if n_days > 1:
        n_partitions = int(
            messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salt = F.pmod(F.xxhash64("msg_id"), F.lit(4 * n_partitions // n_days + 1))
        salted = messages.withColumns({"_day": received_day(), "_part": salt})
        messages = salted.repartition("_day", "_part")
    return with_verdict(messages.distinct().drop("_day", "_part"), scorer)


def read_classified_messages(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all classified messages written so far."""
    return spark.read.schema(CLASSIFIED_MESSAGES_SCHEMA).parquet(output_path)


def _filter_by_received_date(
    messages: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Filter on the raw timestamp so that predicate pushdown can skip other days."""
    received_at = F.col("received_at")
    if first_day > date.min:
        messages = messages.filter(
            received_at >= F.lit(first_day).cast("timestamp_ntz")
        )
    if last_day < date.max:
        next_day = last_day + timedelta(days=1)
        messages = messages.filter(received_at < F.lit(next_day).cast("timestamp_ntz"))
    return messages
