"""Shared streaming utilities: file sources, deduplication and exactly-once batch handling."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hamsift.runtime import cached, create_local_df
from hamsift.sources.store import TableStore

# Keep state in RocksDB instead of on the heap, unless the session is configured otherwise.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_CLUSTER_PARTITIONS = 200
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that merges each micro-batch into a store exactly once.

    ``merge_batch`` takes a batch and its ID, and must end with one ``store.merge`` using that ID.
    The checkpoint is stored alongside the tables. Each batch is computed once and cached. If
    ``cache_batch`` is disabled, a stateful job must consume each batch fully and only once.
    """

    rows: DataFrame
    store: TableStore
    merge_batch: Callable[[DataFrame, int], None]
    output_mode: str = "append"
    cache_batch: bool = True

    def start(
        self, state_partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query or resume from its checkpoint. Accepts Spark's ``trigger`` arguments.

        ``state_partitions`` cannot change after the first run. It defaults to one per core, with
        headroom on a cluster; the session's shuffle partition count is usually far too high for
        the state store.
        """
        writer = self.rows.writeStream.foreachBatch(self._merge_once).outputMode(
            self.output_mode
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _override_state_settings(self.store.spark, state_partitions):
            return writer.start(checkpointLocation=get_checkpoint_dir(self.store))

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(state_partitions, availableNow=True).awaitTermination()

    def _merge_once(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch idempotently.

        On restart, Spark replays the last batch unless it was committed to the checkpoint. If the
        store already has that batch, it is only consumed, so that Spark can rebuild its state.
        """
        last_batch_id = self.store.last_batch_id
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"The tables in {self.store.path} are ahead of the saved progress."
            )
        if batch_id == last_batch_id:
            _consume_batch(batch)
        elif self.cache_batch:
            with cached(_rebind_to_session(self.store.spark, batch)) as cached_batch:
                _consume_batch(cached_batch)
                self.merge_batch(cached_batch, batch_id)
        else:
            self.merge_batch(_rebind_to_session(self.store.spark, batch), batch_id)


def get_checkpoint_dir(store: TableStore) -> str:
    return f"{store.path}/progress"


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    file_format: str = "parquet",
    max_batch_bytes: int = 2**38,
) -> DataFrame:
    """Stream the files under ``source_dir``, regardless of age, in size-limited micro-batches."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxBytesPerTrigger=max_batch_bytes,
    )
    return reader.load(source_dir, file_format, schema)


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Unbounded lateness rules out a watermark, so the state retains every key, but no other columns.
    Spark sends all rows for a key to one task, so duplicates within each Arrow batch are dropped
    before the shuffle. Only the keys go to a Python worker; the other columns stay in the JVM.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(*columns: pa.Array) -> pa.Array:
        row_indices = np.arange(len(columns[0]))
        key_table = pa.table([*columns, row_indices], [*keys, "_place"])
        first_rows = key_table.group_by(keys, use_threads=False).aggregate(
            [("_place", "min")]
        )
        return pa.array(np.isin(row_indices, first_rows["_place_min"].to_numpy()))

    is_first = is_first_in_batch.asNondeterministic()(*keys)
    return stream.filter(is_first).dropDuplicates(list(keys))


@contextmanager
def _override_state_settings(
    spark: SparkSession, n_partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session config so that a query can copy it at startup."""
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else _MIN_CLUSTER_PARTITIONS
    with _QUERY_START_LOCK:
        original_conf = {
            name: spark.conf.get(name, None) for name in (*_STATE_DEFAULTS, _PARTITIONS)
        }
        try:
            for name, default in _STATE_DEFAULTS.items():
                spark.conf.set(name, original_conf[name] or default)
            spark.conf.set(
                _PARTITIONS, n_partitions or max(sc.defaultParallelism, min_partitions)
            )
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Rebind ``batch`` to the given session.

    The stream's own session disables adaptive query execution, which would cause many small files.
    """
    return create_local_df(spark, [], batch.schema).union(batch)


def _consume_batch(batch: DataFrame) -> None:
    batch.write.format("noop").mode("append").save()
