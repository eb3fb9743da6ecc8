"""Access to the corpus tables and tokenizer files used by the predefined queries."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.errors import InputError
from hamsift.runtime import spread
from hamsift.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
N_FOLDS = 4
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` for per-row work, repartitioning across all cores if it has few files."""
    return spread(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out fold (25%), whose labels no model may train on."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == HELD_OUT_FOLD


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``), excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def get_tokenizer_path(filename: str) -> str:
    """Return the path to ``filename`` in the directory set by the ``TOKENIZER_DIR`` env var."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
