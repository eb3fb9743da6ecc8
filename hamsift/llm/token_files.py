"""Store a tokenized corpus as compressed files with random access to individual documents.

The folder holds ``tokens-N-M.zst`` files in the ``seekable`` format, sorted by document id within
and across files, and the Parquet table ``manifest`` with one row per file. It can be on any file
system accessible to both Spark and PyArrow.
"""

import io
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hamsift.llm.arrays import (
    MEGABYTE,
    as_lists,
    slice_by_size,
    lengths_to_offsets,
    pack,
)
from hamsift.llm.frames import select_id_and_text, slice_texts_by_bytes
from hamsift.llm.seekable import SeekableReader, write_documents
from hamsift.llm.text_encoder import TextEncoder
from hamsift.runtime import collect_bounded
from hamsift.sources.files import Files

MAX_FILES = 2_000_000
FILE_BYTES = 256 * MEGABYTE

# Approximate overhead per document: the frame header, document id and seek table entry.
_FRAME_BYTES = 32
_FILES = "name string, first_id long, last_id long, n_docs long, n_tokens long, id_bytes long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each whole ``text``, append ``end_id`` and write the token ids to a new ``folder``.

    Token ids take two bytes if the vocabulary allows, otherwise four. Each task writes one range
    of document ids and rolls over to a new file at the first new id after ``file_bytes``
    uncompressed bytes. This bounds each seek table and read task, regardless of partition count.
    Files are committed atomically, so tasks can be retried. The manifest is written last.

    Null or empty text produces only ``end_id``, and a very long text is still a single frame.
    Rows that share an id, including exact duplicates, are all written, sorted by text in byte
    order. Rows with a null id are dropped, other columns are ignored, and empty input produces
    no token files.
    """
    fs = Files(docs.sparkSession)
    if fs.has_data(folder):
        raise FileExistsError(folder)
    fs.make_folder(folder)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_bytes = 2 if max_token_id < 2**16 else 4

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_partition = partial(
        _write_partition, fs.uri(folder), definition, end_id, id_bytes, file_bytes
    )
    preceding_files = Window.orderBy("first_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offset = F.zeroifnull(F.sum("n_tokens").over(preceding_files))
    sorted_docs.mapInArrow(write_partition, _FILES).withColumn(
        "start", start_offset
    ).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    requested_ids: DataFrame | None = None,
    packed: bool = False,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Read ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``token_ids``.

    With ``requested_ids`` (``doc_id``), only those documents' frames are read. Unknown, null and
    duplicate ids add no rows, and the id ranges of up to ``max_files`` files are sent to the tasks.
    With ``packed``, ``token_ids`` is a binary column of little-endian unsigned 32-bit integers
    instead of an array. A corrupt frame fails the read.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    if requested_ids is not None:
        manifest = manifest.join(
            _group_doc_ids_by_file(requested_ids, manifest, max_files), "first_id"
        )
    n_partitions = max(1, manifest.count())
    token_ids_type = "binary" if packed else "array<int>"
    return manifest.repartition(n_partitions).mapInArrow(
        partial(_read_files, Files(spark).uri(folder), packed),
        f"doc_id long, start long, n_tokens long, token_ids {token_ids_type}",
    )


def _group_doc_ids_by_file(
    requested_ids: DataFrame, manifest: DataFrame, max_files: int
) -> DataFrame:
    id_ranges = collect_bounded(
        manifest.select("first_id", "last_id"), max_files, "token files"
    )
    first_ids, last_ids = np.array(sorted(id_ranges), np.int64).reshape(-1, 2).T

    @F.arrow_udf("long")
    def lookup_file_first_id(doc_ids: pa.Array) -> pa.Array:
        file_indices = np.searchsorted(last_ids, doc_ids.to_numpy())
        next_file_indices = np.searchsorted(first_ids, doc_ids.to_numpy(), side="right")
        return pa.array(first_ids).take(
            pa.array(file_indices, mask=next_file_indices == file_indices)
        )

    doc_ids = requested_ids.select(F.col("doc_id").cast("long")).dropna()
    matched_ids = doc_ids.withColumn(
        "first_id", lookup_file_first_id("doc_id")
    ).dropna()
    return matched_ids.groupBy("first_id").agg(F.collect_set("doc_id").alias("wanted"))


def _write_partition(
    folder: str,
    definition: str,
    end_id: int,
    id_bytes: int,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    # Disable tokenizer threads by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    documents = _encode_documents(
        chain([first_batch], batches), TextEncoder(definition), end_id, id_bytes
    )
    for file_index, file_documents in groupby(
        documents, _FileIndexAssigner(file_bytes)
    ):
        name = f"tokens-{TaskContext.get().partitionId():07}-{file_index:07}.zst"
        yield _write_file(folder, name, file_documents, id_bytes)


class _FileIndexAssigner:
    """Assigns a file index to each document in order. Rows with the same id go to the same file."""

    def __init__(self, file_bytes: int):
        self._file_bytes = file_bytes
        self._number = 0
        self._filled = 0
        self._last_id = None

    def __call__(self, document: tuple[int, bytes]) -> int:
        doc_id, content = document
        if self._filled >= self._file_bytes and doc_id != self._last_id:
            self._number, self._filled = self._number + 1, 0
        self._filled += len(content) + _FRAME_BYTES
        self._last_id = doc_id
        return self._number


def _write_file(
    folder: str, name: str, documents: Iterable[tuple[int, bytes]], id_bytes: int
) -> pa.RecordBatch:
    """Write one token file and return its manifest row."""
    fs, root = _resolve_filesystem(folder)
    temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=MEGABYTE
    ) as sink:
        write_documents(sink, documents)
    # All task attempts write identical bytes, so keep the file that was committed first.
    if fs.get_file_info(f"{root}/{name}").type == FileType.NotFound:
        fs.move(temp_path, f"{root}/{name}")
    else:
        fs.delete_file(temp_path)

    with _open_token_file(folder, name, io.DEFAULT_BUFFER_SIZE) as reader:
        manifest_row = {
            "name": [name],
            "first_id": reader.ids[:1],
            "last_id": reader.ids[-1:],
            "n_docs": [len(reader.ids)],
            "n_tokens": reader.offsets[-1:] // id_bytes,
            "id_bytes": [id_bytes],
        }
    return pa.record_batch(manifest_row)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, id_bytes: int
) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        for rows in slice_texts_by_bytes(batch["text"], 4 * MEGABYTE):
            token_ids, offsets = encoder(batch["text"][rows])
            terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                f"<u{id_bytes}"
            )
            contents = pack(terminated_ids, offsets + np.arange(len(offsets)))
            yield from zip(
                batch["doc_id"][rows].to_pylist(), contents.to_pylist(), strict=True
            )


def _read_files(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        buffer_size = io.DEFAULT_BUFFER_SIZE if "wanted" in file else 4 * MEGABYTE
        with _open_token_file(folder, file["name"], buffer_size) as reader:
            frames = np.flatnonzero(np.isin(reader.ids, file.get("wanted", reader.ids)))
            token_offsets = reader.offsets // file["id_bytes"]
            lengths = np.diff(token_offsets)[frames]
            for rows in slice_by_size(lengths, MEGABYTE):
                content = b"".join(map(reader.read, frames[rows]))
                token_ids = np.frombuffer(content, f"<u{file['id_bytes']}").astype(
                    "<i4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.ids[frames[rows]],
                        "start": file["start"] + token_offsets[frames[rows]],
                        "n_tokens": lengths[rows],
                        "token_ids": (pack if packed else as_lists)(
                            token_ids, lengths_to_offsets(lengths[rows])
                        ),
                    }
                )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a URI, mapping Hadoop's s3a scheme to s3."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


@contextmanager
def _open_token_file(
    folder: str, name: str, buffer_size: int
) -> Iterator[SeekableReader]:
    fs, root = _resolve_filesystem(folder)
    with io.BufferedReader(fs.open_input_file(f"{root}/{name}"), buffer_size) as source:
        yield SeekableReader(source)
