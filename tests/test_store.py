from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hamsift.runtime import create_local_df, get_shared_dir
from hamsift.sources.store import TableStore, Table

COUNTS = Table.of_sums("counts", "word string", ["n"])
LOG = Table("log", "entry string")


def counts(spark, **word_counts):
    return create_local_df(spark, word_counts.items(), COUNTS.schema)


def test_new_store_has_empty_tables(spark, folder):
    df = TableStore(spark, folder).read(COUNTS)
    assert (df.columns, df.count()) == (["word", "n"], 0)


def test_compaction_preserves_sums_and_skips_large_folder(spark, folder):
    store = TableStore(spark, folder, max_folders=3)
    store.merge(
        {
            COUNTS: spark.range(20_000).select(
                F.uuid().alias("word"), F.lit(1).alias("n")
            )
        }
    )
    (large_folder,) = store.folders(COUNTS)

    for batch_id in range(6):
        store.merge({COUNTS: counts(spark, a=1, b=batch_id)}, batch_id=batch_id)

    reopened = TableStore(spark, folder)
    assert dict(reopened.read(COUNTS).filter("n > 1").collect()) == {"a": 6, "b": 15}
    assert reopened.read(COUNTS).count() == 20_002
    assert reopened.last_batch_id == 5
    assert reopened.folders(COUNTS)[0] == large_folder
    assert len(reopened.folders(COUNTS)) <= 3


def test_merge_is_atomic_across_tables(spark, folder):
    TableStore(spark, folder).merge({COUNTS: counts(spark, a=1)})
    failing_df = spark.range(1).select(F.raise_error("lost").alias("entry"))

    with pytest.raises(PySparkException):
        TableStore(spark, folder).merge({COUNTS: counts(spark, a=1), LOG: failing_df})
    assert dict(TableStore(spark, folder).read(COUNTS).collect()) == {"a": 1}

    TableStore(spark, folder).merge({COUNTS: counts(spark, a=1)})
    assert dict(TableStore(spark, folder).read(COUNTS).collect()) == {"a": 2}


def test_readers_keep_their_snapshot_when_table_is_replaced(spark, folder):
    store = TableStore(spark, folder)
    store.replace({COUNTS: counts(spark, old=1)})
    snapshot_df = store.read(COUNTS)

    store.replace({COUNTS: counts(spark, new=2)})

    assert dict(snapshot_df.collect()) == {"old": 1}
    assert dict(store.read(COUNTS).collect()) == {"new": 2}


def test_conflicting_write_is_rejected(spark, folder):
    first_writer = TableStore(spark, folder)
    second_writer = TableStore(spark, folder)
    first_writer.merge({COUNTS: counts(spark, a=1)})
    with pytest.raises(FileExistsError):
        second_writer.merge({COUNTS: counts(spark, b=1)})


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_shared_dir(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///x/"}))
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))
