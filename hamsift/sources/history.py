"""Replace a directory, or one of its partitions, without deleting any data.

New data is staged in a hidden sibling directory and then renamed into place, so any tool that
reads the output sees only current rows. Replaced data is archived in the same hidden directory.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from hamsift.sources.files import Files

_WHOLE_FOLDER = "all"


class FolderHistory:
    """Staged and archived versions of ``folder``, stored in a sibling ``_<name>.history``.

    A replacement is committed by a single rename to ``next``. If the job stops after that,
    ``current`` already points to the new data and the next run moves it into place. Assumes a
    single writer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        parent, separator, name = self.folder.rpartition("/")
        self._history = f"{parent}{separator}_{name}.history"
        self.decided = f"{self._history}/next"
        self._files = Files(spark)

    def new_draft(self) -> str:
        """Return a unique staging path on the same file system."""
        return self.named_draft(uuid.uuid4().hex)

    def named_draft(self, name: str) -> str:
        return f"{self._history}/drafts/{name}"

    def current(self) -> str:
        """Return the read path for the whole directory, even after an interrupted replacement."""
        committed_path = f"{self.decided}/{_WHOLE_FOLDER}"
        return committed_path if self._files.exists(committed_path) else self.folder

    def replace(self, staging_dir: str) -> None:
        """Replace the whole directory with ``staging_dir``."""
        wrapper_dir = self.new_draft()
        self._files.make_folder(wrapper_dir)
        self._files.move(staging_dir, f"{wrapper_dir}/{_WHOLE_FOLDER}")
        self.replace_partitions(wrapper_dir)

    def replace_partitions(self, staging_dir: str) -> None:
        """Replace partitions with the same-named subdirectories of ``staging_dir``."""
        self.finish()
        self._files.move(staging_dir, self.decided)
        self.finish()

    def retire(self, partition: str = _WHOLE_FOLDER) -> None:
        """Move the directory, or its ``partition`` subdirectory, to the archive."""
        if self._files.exists(self._place(partition)):
            archive_dir = f"{self._history}/earlier/{partition}"
            self._files.make_folder(archive_dir)
            timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            self._files.move(self._place(partition), f"{archive_dir}/{timestamp}")

    def finish(self) -> None:
        """Apply any committed replacement, then move its emptied directory back to staging."""
        if self._files.exists(self.decided):
            for partition in self._files.names(self.decided):
                self.retire(partition)
                self._files.move(f"{self.decided}/{partition}", self._place(partition))
            self._files.move(self.decided, self.new_draft())

    def _place(self, partition: str) -> str:
        return (
            self.folder if partition == _WHOLE_FOLDER else f"{self.folder}/{partition}"
        )
