"""Hadoop file system operations that Spark's readers and writers do not provide."""

import secrets
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that commits only the rows of ``df``.

    Hadoop commits all completed tasks under a job's attempt ID, which Spark always leaves at 0.
    A random attempt ID prevents this write from also committing orphaned task output from an
    earlier write that was killed.
    """
    attempt_id = 1 + secrets.randbelow(2**30)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


class Files:
    """File operations using the session's Hadoop configuration. None of them deletes data."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def uri(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI that resolves identically in every process."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, excluding those Spark treats as hidden."""
        return sorted(status.getPath().getName() for status in self._visible(directory))

    def sizes(self, directory: str) -> dict[str, int]:
        """Return the size in bytes of each non-hidden entry in ``directory``, keyed by name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._visible(directory)
        }

    def has_data(self, directory: str) -> bool:
        """Return whether ``directory`` has entries other than marker files and temporary output."""
        return len(self._visible(directory)) > 0

    def has_match(self, pattern: str) -> bool:
        return len(self._glob(pattern)) > 0

    def size(self, directory: str) -> int:
        """Return the total size of ``directory`` in bytes."""
        fs, hadoop_path = self._locate(directory)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}.")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _visible(self, directory: str) -> list[JavaObject]:
        return self._glob(f"{directory}/[^_.]*")

    def _glob(self, pattern: str) -> list[JavaObject]:
        fs, hadoop_path = self._locate(pattern)
        return fs.globStatus(hadoop_path) or []

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
