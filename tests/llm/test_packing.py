import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hamsift.errors import InputError
from hamsift.llm import queries
from hamsift.llm.arrays import as_lists
from hamsift.llm.best_fit import best_fit_decreasing
from hamsift.llm.packing import pack_sequences, assign_sequences
from hamsift.llm.tables import get_tokenizer_path
from hamsift.llm.word_encoder import WordEncoder, create_encoder
from hamsift.runtime import create_local_df
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpora import ODD_TEXTS, documents, with_clashing_columns
from tests.llm.test_token_files import reference_token_ids

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_best_fit(lengths, capacity):
    """Return the best-fit (sequence, offset) for each length by scanning every sequence.

    ``lengths`` must be sorted in descending order.
    """
    bins, placements = [], []
    for step, length in enumerate(lengths):
        candidates = [
            (*state, sequence)
            for sequence, state in enumerate(bins)
            if state[0] >= length
        ]
        remaining, _, sequence = min(candidates, default=(capacity, step, len(bins)))
        bins[sequence : sequence + 1] = [(remaining - length, step)]
        placements.append((sequence, capacity - remaining))
    return placements


def reference_placements(pieces, capacity):
    """Append the best-fit sequence ID and offset to each (doc_id, piece, length, ...) row."""
    ordered = sorted(pieces, key=lambda row: (-row[2], row[0] is not None, row[:2]))
    placements = reference_best_fit([row[2] for row in ordered], capacity)
    return [
        (*row, *placement) for row, placement in zip(ordered, placements, strict=True)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(1, 70), st.dictionaries(st.integers(1, 70), st.integers(0, 25)))
def test_batched_best_fit_matches_per_piece_reference(capacity, counts):
    counts = Counter({length: n for length, n in counts.items() if length <= capacity})
    placements = [
        (
            run.first_sequence + i // run.per_sequence,
            run.filled + i % run.per_sequence * length,
        )
        for run in best_fit_decreasing(counts, capacity)
        for i, length in enumerate([run.length] * (run.end_rank - run.first_rank))
    ]
    assert placements == reference_best_fit(
        sorted(counts.elements(), reverse=True), capacity
    )


def test_plan_for_a_trillion_pieces_is_compact_with_little_unused_capacity():
    rng = random.Random(1)
    counts = {
        length: rng.randrange(10**12 // (length + 99)) for length in range(1, 2049)
    }

    plan = list(best_fit_decreasing(counts, 2048))

    n_sequences = max(
        p.first_sequence + (p.end_rank - p.first_rank) // p.per_sequence for p in plan
    )
    assert len(plan) < 4 * 2048
    assert n_sequences * 2048 < 1.001 * sum(length * n for length, n in counts.items())


def test_word_encoder_matches_reference_tokenizer():
    rng = random.Random(1)
    path = get_tokenizer_path(queries.WORD_TOKENIZER)
    parts = [*"    aTJ\n\t\v\r..,!?'1éÉßµºÿİΣ漢😀\x00\x1c\x85\xa0\u2003\u0301\u030c"]
    parts += ["he", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
    encode = create_encoder(Path(path).read_text())
    assert isinstance(encode, WordEncoder)
    latin1_texts = [f"{chr(code)} a{chr(code)}. {chr(code)}b" for code in range(256)]
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
        texts += ODD_TEXTS[1:] + latin1_texts
        assert as_lists(*encode(pa.array(texts))).to_pylist() == reference_token_ids(
            path, texts
        )


def test_placements_match_global_best_fit(spark, many_tasks):
    rng = random.Random(2)
    rows = [(i // 2, i % 2, rng.choice([7, 7, rng.randint(1, 50)])) for i in range(400)]
    rows += [*rows[:20], (None, 0, 7)]
    pieces = with_clashing_columns(
        create_local_df(spark, rng.sample(rows, len(rows)), PIECES_SCHEMA)
    )

    assigned = assign_sequences(pieces.withColumn("offset", F.lit("old")), 50)

    assert assigned.columns == [*pieces.columns, "sequence_id", "offset"]
    actual = assigned.select("doc_id", "piece", "length", "sequence_id", "offset")
    assert_same_rows(actual, reference_placements(rows, 50))


def test_equal_length_pieces_fill_thousands_of_distinct_gap_sizes(spark):
    capacity, n_long, short_length = 32_768, 4000, 100
    gaps = range(1, n_long + 1)
    n_short = sum(gap // short_length for gap in gaps)
    length = F.when(F.col("id") < n_long, capacity - 1 - F.col("id")).otherwise(
        short_length
    )
    pieces = spark.range(n_long + n_short).select("id", F.lit(0), length)

    assigned = assign_sequences(pieces.toDF("doc_id", "piece", "length"), capacity)

    expected = [(gap - 1, 0) for gap in gaps]
    expected += [
        (gap - 1, capacity - gap + n * short_length)
        for gap in gaps
        for n in range(gap // short_length)
    ]
    actual = assigned.orderBy("doc_id").select("sequence_id", "offset")
    assert list(map(tuple, actual.collect())) == expected


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_packed_sequences_preserve_all_document_tokens(spark, many_tasks, name):
    texts = [*ODD_TEXTS, *("a" + " a" * n for n in (62, 63, 126))]
    path = get_tokenizer_path(name)
    rows = [*enumerate(texts), (4, texts[4]), (None, "nameless")]
    docs = with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    ).coalesce(2)

    actual = []
    for sequence in pack_sequences(docs, path, end_id=70_000, capacity=64).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert (
            len(ids)
            == sequence.n_tokens
            == sum(p.length for p in sequence.pieces)
            <= 64
        )
        actual += [
            (p.doc_id, p.piece, ids[p.offset :][: p.length]) for p in sequence.pieces
        ]

    encoded = [[*ids, 70_000] for ids in reference_token_ids(path, texts)]
    starts = [
        (doc_id, pos)
        for doc_id, _ in rows[:-1]
        for pos in range(0, len(encoded[doc_id]), 64)
    ]
    assert sorted(actual) == sorted(
        (i, pos // 64, encoded[i][pos : pos + 64]) for i, pos in starts
    )


@pytest.mark.parametrize("length", [None, 0, 51])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(InputError):
        assign_sequences(
            create_local_df(spark, [(1, 0, 50), (2, 0, length)], PIECES_SCHEMA), 50
        )


def test_handles_empty_input(spark):
    assert pack_sequences(
        documents(spark, []), get_tokenizer_path(queries.WORD_TOKENIZER), 0
    ).isEmpty()


def test_packed_pieces_query_matches_reference(spark, small_tables):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_tables, "documents")
    }
    encoded = reference_token_ids(
        get_tokenizer_path(queries.WORD_TOKENIZER), texts.values()
    )
    pieces = []
    for doc_id, ids in zip(texts, encoded, strict=True):
        for start in range(0, len(ids) + 1, 2048):
            piece = np.array([*ids, 0], "<u4")[start : start + 2048]
            pieces.append((doc_id, start // 2048, len(piece), start, zlib.crc32(piece)))

    columns = "doc_id", "piece", "length", "start", "ids_crc32", "sequence_id", "offset"
    actual = queries.packed_pieces(spark, small_tables).select(*columns)

    assert_same_rows(actual, reference_placements(pieces, 2048))
