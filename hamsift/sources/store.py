"""File-based tables with atomic, incremental updates.

Each update writes only its own rows to new directories, then commits a versioned manifest listing
every table's data directories. Readers use the latest manifest, so an interrupted job leaves the
tables unchanged. Nothing is ever overwritten or deleted; directories that the latest manifest does
not reference can be left to the storage retention policy. A store supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hamsift.runtime import create_local_df, map_concurrently
from hamsift.sources.files import Files

MAX_FOLDERS = 32

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``combine`` merges rows from multiple updates into one row per key and must be associative.
    By default, updates are simply appended.
    """

    name: str
    schema: str
    combine: Transform = _identity
    partition_by: tuple[str, ...] = ()

    @classmethod
    def of_sums(cls, name: str, keys: str, amounts: Sequence[str]) -> "Table":
        """Define a table that sums integer ``amounts`` per key. ``keys`` is a DDL schema string."""

        def sum_by_key(rows: DataFrame) -> DataFrame:
            grouped = rows.groupBy(rows.drop(*amounts).columns)
            return grouped.agg(*(F.sum(amount).alias(amount) for amount in amounts))

        return cls(
            name,
            ", ".join([keys, *(f"{amount} bigint" for amount in amounts)]),
            sum_by_key,
        )


class TableStore:
    """The tables under ``path``, as of the last version this instance loaded or committed."""

    def __init__(self, spark: SparkSession, path: str, max_folders: int = MAX_FOLDERS):
        self.spark = spark
        self.path = path
        self._max_folders = max_folders
        self._files = Files(spark)

        manifest_names = self._files.names(f"{path}/manifests")
        self.version = max(
            (int(name.removesuffix(".json")) for name in manifest_names), default=0
        )
        manifest = {"batch_id": None, "folders": {}}
        if self.version:
            manifest = json.loads(
                self._files.read_text(f"{path}/manifests/{self.version}.json")
            )
        self.last_batch_id: int | None = manifest["batch_id"]
        self._folders: dict[str, list[str]] = manifest["folders"]

    def folders(self, table: Table) -> list[str]:
        """Return the paths of the table's current data directories."""
        return [f"{self.path}/{folder}" for folder in self._listed(table)]

    def read(self, table: Table, key_filter: Transform = _identity) -> DataFrame:
        """Read the table's current rows, applying ``key_filter`` before updates are combined."""
        return self._read(table, self._listed(table), key_filter)

    def merge(
        self, updates: Mapping[Table, DataFrame], batch_id: int | None = None
    ) -> None:
        """Merge one update into each table. An update must have at most one row per key."""
        changes = {
            table: self._compact(table, [*self._listed(table), folder])
            for table, folder in self._write_all(updates).items()
        }
        self._publish(changes, batch_id)

    def replace(self, table_data: Mapping[Table, DataFrame]) -> None:
        """Replace all rows of each table."""
        self._publish(
            {table: [folder] for table, folder in self._write_all(table_data).items()}
        )

    def _listed(self, table: Table) -> list[str]:
        return self._folders.get(table.name, [])

    def _publish(
        self, changes: Mapping[Table, list[str]], batch_id: int | None = None
    ) -> None:
        version = self.version + 1
        folders = self._folders | {
            table.name: paths for table, paths in changes.items()
        }
        batch_id = self.last_batch_id if batch_id is None else batch_id
        manifest = json.dumps({"batch_id": batch_id, "folders": folders}, indent=1)
        self._files.publish_text(f"{self.path}/manifests/{version}.json", manifest)
        self.version, self.last_batch_id, self._folders = version, batch_id, folders

    def _compact(self, table: Table, folders: list[str]) -> list[str]:
        """Compact the newer half of the directories into one when they exceed ``max_folders``.

        An older directory is included only if it is no larger than all newer ones combined, so
        small updates never trigger a rewrite of a large table.
        """
        if len(folders) <= self._max_folders:
            return folders
        sizes = [self._files.size(f"{self.path}/{folder}") for folder in folders]
        start = (len(folders) - 1) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return [
            *folders[:start],
            self._write(table, self._read(table, folders[start:])),
        ]

    def _read(
        self, table: Table, folders: list[str], key_filter: Transform = _identity
    ) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], table.schema)
        base_path = f"{self.path}/{table.name}"
        reader = self.spark.read.schema(table.schema).option("basePath", base_path)
        rows = key_filter(
            reader.parquet(*(f"{self.path}/{name}" for name in folders)).drop("update")
        )
        return table.combine(rows).select(rows.columns)

    def _write_all(self, table_data: Mapping[Table, DataFrame]) -> dict[Table, str]:
        folders = map_concurrently(
            self.spark, lambda item: self._write(*item), table_data.items()
        )
        return dict(zip(table_data, folders, strict=True))

    def _write(self, table: Table, rows: DataFrame) -> str:
        folder = f"{table.name}/update={self.version + 1}-{uuid.uuid4().hex}"
        schema = StructType.fromDDL(table.schema)
        writer = rows.select(
            [rows[field.name].cast(field.dataType) for field in schema]
        ).write
        writer.parquet(f"{self.path}/{folder}", partitionBy=table.partition_by)
        return folder
