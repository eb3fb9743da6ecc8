"""Pack documents into fixed-size training sequences, splitting only those that are too long.

Implements best-fit packing from H. Ding et al., "Fewer Truncations Improve Language Modeling", ICML
2024. The packing plan is computed globally from a histogram of chunk lengths, so no capacity is
wasted at partition boundaries. Tasks then look up each chunk's placement by binary search.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.errors import InputError
from hamsift.llm.arrays import (
    MEGABYTE,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
)
from hamsift.llm.best_fit import Placement, best_fit_decreasing
from hamsift.llm.frames import select_id_and_text, stored, slice_texts_by_bytes
from hamsift.llm.word_encoder import create_encoder
from hamsift.operators.ordering import with_running_totals
from hamsift.runtime import broadcast_if_small, checkpoint

MAX_SEQUENCE_LENGTH = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``pieces`` and ``token_ids``.

    ``pieces`` lists each chunk's ``offset``, ``doc_id``, ``piece`` and ``length`` in order, as
    needed to build an attention mask. ``token_ids`` is not padded. See ``chunk_documents`` and
    ``assign_sequences`` for edge cases.
    """
    chunked = chunk_documents(docs, tokenizer_path, end_id, capacity)
    pieces = stored(
        chunked.withColumn("number", F.monotonically_increasing_id()), "pieces"
    )
    placements = assign_sequences(pieces.drop("token_ids"), capacity)
    placements = checkpoint(placements.select("number", "sequence_id", "offset"))
    placement = F.struct("offset", "doc_id", "piece", "length").alias("place")
    sorted_parts = F.sort_array(F.collect_list(F.struct(placement, "token_ids"))).alias(
        "parts"
    )
    return (
        pieces.join(broadcast_if_small(placements), "number")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_parts)
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.place").alias("pieces"),
            F.reduce("parts.token_ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias(
                "token_ids"
            ),
        )
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``token_ids`` as little-endian 32-bit integers, without a shuffle.
    Null or empty text yields one chunk containing only the end id, and long text is never
    truncated. Duplicate rows are chunked independently. Rows with a null id are dropped, other
    columns are ignored, and empty input yields no chunks.
    """
    if capacity < 1:
        raise InputError("A sequence must hold at least one token.")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or create_encoder(tokenizer_bc.value)
            for rows in slice_texts_by_bytes(batch["text"], 4 * MEGABYTE):
                ids, offsets = encode(batch["text"][rows])
                ids_with_eos = np.insert(ids.astype("<u4"), offsets[1:], end_id)
                yield _build_piece_batch(
                    batch["doc_id"][rows], ids_with_eos, np.diff(offsets) + 1, capacity
                )

    return select_id_and_text(docs).mapInArrow(chunk_batches, _PIECES_SCHEMA)


def assign_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and contiguous, by best-fit decreasing.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Ties on length are broken by
    ascending ``doc_id`` and ``piece``, nulls first; sequences with equal remaining capacity are
    filled in FIFO order. The result is independent of partitioning, and chunks of the same length
    need not fit in a single task.

    Duplicate rows are placed separately. Raises ``InputError`` if a length is null or not between
    1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are overwritten and all
    others preserved. Empty input yields empty output.
    """
    input_df = pieces.drop("sequence_id", "offset")
    rows = checkpoint(
        input_df.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise InputError(
            f"{counts[None]:,} pieces do not have a length from 1 to {capacity}."
        )
    plan = best_fit_decreasing(counts, capacity)

    with_sort_key = rows.withColumns({"shortness": -F.col("length"), "n": F.lit(1)})
    ranked = with_running_totals(with_sort_key, ["shortness", "doc_id", "piece"], ["n"])
    placement = _lookup_placement(pieces.sparkSession, plan, F.col("running_n") - 1)
    return ranked.select("row", placement.alias("place")).select("row.*", "place.*")


def _lookup_placement(
    spark: SparkSession, plan: Iterable[Placement], rank: Column
) -> Column:
    """Return ``sequence_id`` and ``offset`` for the chunk at zero-based ``rank`` in ``plan``.

    The plan size is bounded by the capacity. Placements can be heavily skewed towards one length,
    so this uses a binary search instead of a join.
    """
    plan_array = np.array(list(plan), np.int64).reshape(-1, len(Placement._fields))
    plan_bc = spark.sparkContext.broadcast(plan_array)

    @F.arrow_udf("sequence_id long, offset long")
    def find_placements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        runs = Placement(*plan_bc.value.T)
        run_starts = lengths_to_offsets(runs.end_rank - runs.first_rank)
        for ranks in map(np.asarray, batches):
            run = np.searchsorted(run_starts, ranks, side="right") - 1
            sequence_idx, piece_idx = np.divmod(
                ranks - run_starts[run], runs.per_sequence[run]
            )
            sequence_ids = runs.first_sequence[run] + sequence_idx
            offsets = runs.filled[run] + piece_idx * runs.length[run]
            yield pa.StructArray.from_arrays(
                [sequence_ids, offsets], ["sequence_id", "offset"]
            )

    return find_placements(rank)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, n_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_offsets = lengths_to_offsets(-(-n_tokens // capacity))
    doc_indices = offsets_to_row_indices(doc_offsets)
    piece_indices = np.arange(len(doc_indices)) - doc_offsets[doc_indices]
    lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "token_ids": pack(token_ids, lengths_to_offsets(lengths)),
        }
    )
