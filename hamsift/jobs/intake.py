"""Ingestion jobs: validate labelled files and dumps, and update word counts and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.operators.label_audit import SUSPECT_ODDS, flag_suspect_labels
from hamsift.operators.lookup import lookup_join
from hamsift.operators.reports import combine_resolutions, reported_messages
from hamsift.operators.word_counts import MIN_COUNT, occurrences, with_tokens
from hamsift.runtime import cached, checkpoint
from hamsift.sources.dump import parse_dump_lines
from hamsift.sources.labeled_text import (
    get_line_status,
    filter_malformed_lines,
    parse_labeled_lines,
    read_lines,
    write_lines,
)
from hamsift.sources.message_index import MessageIndex
from hamsift.sources.store import TableStore, Table
from hamsift.sources.tables import DOCUMENT_FIELDS, SCHEMAS
from hamsift.streaming.time_range import get_covered_days


def validate_delivery(
    lines: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid lines as label and text, and quarantine malformed lines unchanged with a verdict.

    ``lines`` has ``file_name``, ``line_id`` and ``raw_line``. Returns a summary of all lines:
    the line count and first line id per file and verdict.
    """
    parse_labeled_lines(lines).select("label", "sms_text").write.parquet(valid_path)
    filter_malformed_lines(lines).write.parquet(quarantine_path)
    return lines.groupBy(
        "file_name", get_line_status(F.col("raw_line")).alias("verdict")
    ).agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))


def load_dump(spark: SparkSession, dump_path: str, quarantine_path: str) -> DataFrame:
    """Load keyed documents from a JSON Lines dump and quarantine all other lines unchanged."""
    parsed = parse_dump_lines(read_lines(spark, dump_path))
    write_lines(parsed.filter(~F.col("is_document")), "raw_line", quarantine_path)
    return parsed.filter("is_document").select("_id", *DOCUMENT_FIELDS)


def audit_corpus(
    messages: DataFrame,
    corpus_path: str,
    quarantine_path: str,
    odds_threshold: float = SUSPECT_ODDS,
) -> DataFrame:
    """Write messages with plausible labels for training, and quarantine the rest for review.

    Rows are unchanged, except that quarantined rows gain a ``margin``. Returns every row without
    its text, plus ``target``, ``margin`` and ``suspect`` from ``flag_suspect_labels``.
    """
    with cached(flag_suspect_labels(messages, odds_threshold)) as audited:
        audited.filter("NOT suspect").select(messages.columns).write.parquet(
            corpus_path
        )
        audited.filter("suspect").select(*messages.columns, "margin").write.parquet(
            quarantine_path
        )
        return checkpoint(audited.drop("sms_text"))


class WordCountTable:
    """Persisted word counts, updated incrementally by merging each whole labelled file once."""

    _COUNTS = Table.of_sums("counts", keys="word string", amounts=("freq", "n_files"))
    _FILES = Table("merged_files", "file_name string")

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path)

    def merge(self, lines: DataFrame) -> None:
        """Add word counts from the files in ``lines`` that have not been merged yet.

        Counts and file names commit atomically, so a failure cannot lose or double-count a file.
        """
        merged_files = self._store.read(self._FILES)
        input_files = lines.select("file_name").distinct()
        new_files = checkpoint(input_files.join(merged_files, "file_name", "left_anti"))
        if new_files.isEmpty():
            return
        messages = parse_labeled_lines(lookup_join(lines, new_files, "file_name"))
        counts = (
            occurrences(with_tokens(messages), "file_name")
            .groupBy("word")
            .agg(
                F.count("*").alias("freq"),
                F.count_distinct("file_name").alias("n_files"),
            )
        )
        self._store.merge({self._COUNTS: counts, self._FILES: new_files})

    def read(self, min_count: int = MIN_COUNT) -> DataFrame:
        """Return ``word``, ``freq``, ``n_files`` and an ``in_vocabulary`` flag."""
        counts = self._store.read(self._COUNTS)
        return counts.withColumn("in_vocabulary", F.col("freq") >= min_count)


class LabelTable:
    """One persisted label per reported message, independent of load batching and order."""

    _LABELS = Table(
        "labels",
        "msg_id bigint, reported_at timestamp_ntz, report_id bigint, target int, "
        "n_reports bigint, disputed boolean, sms_text string",
        lambda labels: combine_resolutions(labels, "sms_text"),
    )
    _COUNTED = Table(
        "counted_reports", "report_id bigint, day date", partition_by=("day",)
    )
    _QUARANTINE = Table(
        "quarantine",
        f"{SCHEMAS['label_reports']}, reason string",
        lambda df: df.distinct(),
    )

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path)

    def merge(self, reports: DataFrame, message_index: MessageIndex) -> None:
        """Merge the reports that have not been processed yet.

        Reports missing a label or a known message are quarantined. They can be resubmitted and
        are counted if their message has since arrived. A load reads only processed reports from
        its own days, since duplicates share a timestamp, and only the id ranges it references.
        """
        day = F.col("reported_at").cast("date")
        is_batch_day = F.col("day").isin(get_covered_days(reports, day, day))
        processed_reports = self._store.read(self._COUNTED).filter(is_batch_day)
        new_reports = checkpoint(
            reports.distinct().join(processed_reports, "report_id", "left_anti")
        )
        labels = checkpoint(
            reported_messages(message_index.around(new_reports), new_reports)
        )

        known_ids = labels.select("msg_id", F.lit(True).alias("is_known"))
        reason = F.when(F.col("label").isNull(), "no_label").when(
            F.col("is_known").isNull(), "unknown_message"
        )
        checked_reports = lookup_join(
            new_reports, known_ids, "msg_id", "left"
        ).withColumn("reason", reason)
        valid_reports = checked_reports.filter(F.col("reason").isNull())
        self._store.merge(
            {
                self._LABELS: labels,
                self._COUNTED: valid_reports.withColumn("day", day).hint(
                    "rebalance", "day"
                ),
                self._QUARANTINE: checked_reports.filter(F.col("reason").isNotNull()),
            }
        )

    def read(self) -> DataFrame:
        """Return the deciding report, its ``target`` and the message text for each ``msg_id``."""
        return self._store.read(self._LABELS).drop("reported_at")

    def read_quarantine(self) -> DataFrame:
        """Return quarantined reports that are still unprocessed, with the rejection ``reason``."""
        processed_reports = self._store.read(self._COUNTED)
        return self._store.read(self._QUARANTINE).join(
            processed_reports, "report_id", "left_anti"
        )
