"""Message texts partitioned by ID range, so that lookups can use partition pruning."""

import json
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.operators.ordering import with_position
from hamsift.runtime import checkpoint
from hamsift.sources.files import Files

MESSAGES_PER_RANGE = 1_000_000
# Enough samples to keep most ranges within 10% of their target size.
SAMPLES_PER_RANGE = 200

_SCHEMA = "msg_id bigint, sms_text string, id_range int"


class MessageIndex:
    """Range-partitioned deliveries written to ``path`` by ``build``."""

    def __init__(self, spark: SparkSession, path: str):
        self._splits = json.loads(Files(spark).read_text(f"{path}/splits.json"))
        self._deliveries = spark.read.schema(_SCHEMA).parquet(f"{path}/deliveries")

    @classmethod
    def build(
        cls,
        deliveries: DataFrame,
        path: str,
        messages_per_range: int = MESSAGES_PER_RANGE,
    ) -> "MessageIndex":
        """Write ``msg_id`` and ``sms_text`` to evenly sized range partitions, despite ID skew."""
        splits = _compute_range_bounds(
            deliveries.select("msg_id"), messages_per_range
        ) or [0.0]
        bucketized = _with_id_range(deliveries.select("msg_id", "sms_text"), splits)
        writer = bucketized.hint("rebalance", "id_range").write.partitionBy("id_range")
        writer.parquet(f"{path}/deliveries")
        Files(deliveries.sparkSession).publish_text(
            f"{path}/splits.json", json.dumps(splits)
        )
        return cls(deliveries.sparkSession, path)

    def around(self, lookup_keys: DataFrame) -> DataFrame:
        """Return all deliveries in the partitions covering any ``msg_id`` in ``lookup_keys``."""
        key_ranges = _with_id_range(
            lookup_keys.select("msg_id").dropna(), self._splits
        ).select("id_range")
        range_ids = [row.id_range for row in key_ranges.distinct().collect()]
        return self._deliveries.filter(F.col("id_range").isin(range_ids)).drop(
            "id_range"
        )


def _compute_range_bounds(ids: DataFrame, messages_per_range: int) -> list[float]:
    """Estimate range bounds by sorting a sample on the executors and collecting one ID per range."""
    if ids.count() <= messages_per_range:
        return []
    step = min(SAMPLES_PER_RANGE, messages_per_range)
    sample = checkpoint(ids.dropna().sample(step / messages_per_range, seed=0))
    lower_bounds = with_position(sample, "msg_id", "place").filter(
        F.col("place") % step == 0
    )
    return sorted({float(row.msg_id) for row in lower_bounds.collect()})


def _with_id_range(df: DataFrame, splits: list[float]) -> DataFrame:
    bounds = [-math.inf, *splits, math.inf]
    bucketizer = Bucketizer(splits=bounds, inputCol="msg_id", outputCol="id_range")
    return bucketizer.transform(df).withColumn(
        "id_range", F.col("id_range").cast("int")
    )
