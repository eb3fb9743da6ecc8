"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsift.llm.arrays import MEGABYTE, slice_by_size
from hamsift.runtime import (
    broadcast_if_small,
    checkpoint,
    new_work_dir,
    session_setting,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_IDS_PER_PARTITION = 2**33
_SALT_COLUMN = "_salt"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, both guaranteed non-null.

    Rows with a null ID are dropped because results could not reference them.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )


def slice_texts_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` to bound task memory, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def map_texts(
    text: Column | str,
    function_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_bytes: int = 2 * MEGABYTE,
) -> Column:
    """Apply a vectorised function, built once per task by ``function_factory``, to ``text``."""

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = function_factory()
        for texts in batches:
            yield from (
                function(texts[rows])
                for rows in slice_texts_by_bytes(texts, slice_bytes)
            )

    return map_batches(text_or_empty(text))


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` as Parquet to the shared work directory and read them back.

    This acts as a checkpoint for wide rows: the data is compressed, downstream steps benefit from
    column pruning, and upstream shuffle files are released immediately.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, purpose)
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.option("parquet.block.size", 16 * MEGABYTE).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


def sample_documents(
    docs: DataFrame, limit: int, labels: DataFrame | None = None
) -> DataFrame:
    """Sample up to ``limit`` documents by ID hash, returning ``doc_id``, ``text`` and ``label``.

    If ``labels`` (``doc_id``, ``label``) is given, only documents with a non-null label are
    sampled, using the maximum label when a document has several. Otherwise, every label is 0.
    """
    texts = select_id_and_text(docs)
    if labels is None:
        eligible = texts.select("doc_id", F.lit(0).alias("label"))
    else:
        eligible = labels.filter(F.col("label").isNotNull()).join(
            texts, "doc_id", "left_semi"
        )
    # Prefilter by hash so the final top-k input stays small regardless of the number of tasks.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = eligible.filter(
        sample_key * eligible.count() <= 2 * limit + 100
    ).groupBy("doc_id")
    labelled = candidates.agg(F.max(F.col("label").cast("int")).alias("label"))
    sampled_ids = checkpoint(labelled.orderBy(sample_key, "doc_id").limit(limit))
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sample = texts.join(F.broadcast(sampled_ids), "doc_id").repartition(
        n_partitions, "doc_id"
    )
    return sample.dropDuplicates(["doc_id"])


def with_stored_position(rows: DataFrame, output_col: str) -> DataFrame:
    """Add a 0-based row number following the order in which Spark wrote a Parquet directory.

    Scans assign files to partitions by size, so the write order is recovered from each row's file
    name and index within the file. Rows are not shuffled. Other sources are numbered in their
    current order.
    """
    try:
        file, index = F.col("_metadata.file_name"), F.col("_metadata.row_index")
        indexed = rows.select(
            F.struct("*").alias("row"), file.alias("file"), index.alias("index")
        )
    except AnalysisException:
        file = F.concat(F.lit("part-"), F.spark_partition_id())
        index = F.monotonically_increasing_id() % _IDS_PER_PARTITION
        indexed = rows.select(
            F.struct("*").alias("row"), file.alias("file"), index.alias("index")
        )
        indexed = checkpoint(indexed)

    # Compute one starting offset per file, ordering files by the task that wrote them.
    file_counts = indexed.groupBy("file").agg((F.max("index") + 1).alias("n_rows"))
    task_id = F.regexp_extract("file", r"\Apart-(\d+)", 1).try_cast("long")
    end_offset = F.sum("n_rows").over(Window.orderBy(task_id, F.length("file"), "file"))
    file_offsets = checkpoint(
        file_counts.select("file", (end_offset - F.col("n_rows")).alias("start"))
    )
    row = F.col("row").withField(output_col, F.col("start") + F.col("index"))
    return (
        indexed.join(broadcast_if_small(file_offsets), "file")
        .select(row.alias("row"))
        .select("row.*")
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` with a salted shuffle hash join to mitigate key skew.

    ``lookup_df`` can be any size or width but must have one row per ``key``. Rows sharing a key are
    distributed across partitions by a hash of ``salt_by``, and each lookup row is replicated only
    for the salts that occur with its key. ``rows`` is scanned twice.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(_SALT_COLUMN, F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    replicated = lookup_df.join(
        salted.select(key, _SALT_COLUMN).distinct().hint("shuffle_hash"), key
    )
    return salted.join(replicated.hint("shuffle_hash"), [key, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )
