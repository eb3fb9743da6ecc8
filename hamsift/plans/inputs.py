"""Shared helpers that load and stage query inputs from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.jobs.collections import keyed_lines
from hamsift.operators.scoring import Scorer
from hamsift.operators.training import label_and_split
from hamsift.operators.vocabulary import Vocabulary
from hamsift.runtime import new_work_dir
from hamsift.sources.collection import Collection
from hamsift.sources.labeled_text import write_lines
from hamsift.sources.models import STANDARD_MODEL, LinearModels
from hamsift.sources.tables import read_table, read_texts
from hamsift.streaming.replay import Feed, cut_into_loads, stored_order

CORE_LIST = "core"
WIDE_LIST = "wide"
N_BATCHES = 3


def split_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read ``labeled_sms`` and add the ``target`` and ``is_training`` columns."""
    return label_and_split(read_texts(spark, sf_dir, "labeled_sms"), "sms_id")


def word_list(spark: SparkSession, sf_dir: str, list_name: str) -> Vocabulary:
    word_lists = read_table(spark, sf_dir, "word_lists")
    return Vocabulary.from_words(word_lists.filter(F.col("list_name") == list_name))


def standard_model(spark: SparkSession, sf_dir: str) -> LinearModels:
    return LinearModels.from_tables(spark, sf_dir).only(STANDARD_MODEL)


def standard_scorer(spark: SparkSession, sf_dir: str) -> Scorer:
    return Scorer(standard_model(spark, sf_dir))


def all_models_scorer(spark: SparkSession, sf_dir: str) -> Scorer:
    return Scorer(LinearModels.from_tables(spark, sf_dir))


def stage_corpus(spark: SparkSession, sf_dir: str, work_dir: str) -> str:
    """Write ``corpus_lines`` as text files for the file-based jobs and return their path."""
    write_lines(
        read_table(spark, sf_dir, "corpus_lines"), "raw_line", f"{work_dir}/corpus"
    )
    return f"{work_dir}/corpus"


def stage_feed(spark: SparkSession, sf_dir: str, table_name: str) -> Feed:
    """Stage a table as streaming micro-batches, preserving row order."""
    batches = cut_into_loads(
        read_table(spark, sf_dir, table_name), stored_order(), N_BATCHES
    )
    return Feed(batches, new_work_dir(spark, "feed"))


def stage_collection(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str,
    file_format: str = "json",
    **options: str,
) -> Collection:
    """Write ``stored_docs`` as a collection."""
    collection = Collection(file_format, {"path": f"{work_dir}/collection", **options})
    collection.write(read_table(spark, sf_dir, "stored_docs"))
    return collection


def read_dumped_documents(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Read the dump's full documents with their ``dump_line_id``, quarantining invalid lines."""
    lines = read_texts(spark, sf_dir, "collection_dump").withColumnRenamed(
        "doc_json", "raw_line"
    )
    return keyed_lines(lines, f"{work_dir}/quarantine", object_ids_only=True)
