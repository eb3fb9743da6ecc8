"""Schemas and readers for the Parquet input tables.

Timestamps are time zone naive and represent UTC, so results never depend on the session time zone.
"""

from pyspark.sql import DataFrame, SparkSession

from hamsift.runtime import spread

DOCUMENT_FIELDS = ("label", "original_text", "cleaned_text", "tf_vector")
DOCUMENT_SCHEMA = ", ".join(f"{name} string" for name in ("_id", *DOCUMENT_FIELDS))

SCHEMAS = {
    "corpus_lines": "line_id bigint, file_name string, raw_line string",
    "labeled_sms": "sms_id bigint, feed string, label string, sms_text string",
    "incoming_sms": (
        "msg_id bigint, sender string, sent_at timestamp_ntz, received_at timestamp_ntz, "
        "sms_text string"
    ),
    "label_reports": "report_id bigint, msg_id bigint, reported_at timestamp_ntz, label string",
    "stored_docs": DOCUMENT_SCHEMA,
    "doc_writes": f"write_id bigint, written_at timestamp_ntz, {DOCUMENT_SCHEMA}",
    "collection_dump": "dump_line_id bigint, doc_json string",
    "supplied_models": (
        "model_name string, intercept double, active_from timestamp_ntz, "
        "vector_weights array<double>"
    ),
    "model_weights": "model_name string, word string, weight double",
    "word_lists": "list_name string, word string",
    "rewrite_rules": "rule_name string, regex string, replacement string",
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``tables_dir``."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_texts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table partitioned across all cores, which text processing needs even on small files."""
    return spread(read_table(spark, tables_dir, name))
