"""Tests for reading and writing token files. The corrupt files are synthetic."""

import io
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from hamsift.llm.arrays import as_lists
from hamsift.llm.seekable import CorruptFileError, SeekableReader, write_documents
from hamsift.llm.tables import get_tokenizer_path
from hamsift.llm.text_encoder import TextEncoder
from hamsift.llm.token_files import read_token_files, write_token_files
from hamsift.runtime import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import ODD_TEXTS, documents, with_clashing_columns


@pytest.fixture(scope="module")
def tokenizer_path():
    return get_tokenizer_path("byte_bpe_50k.json")


def reference_token_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    path = get_tokenizer_path(name)
    parts = [*"   at\n\t\r.1é漢😀\x00\x85\xa0\u2003", "he", "'s", "<|endoftext|>"]
    encode = TextEncoder(Path(path).read_text())
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
        assert as_lists(*encode(pa.array(texts))).to_pylist() == reference_token_ids(
            path, texts
        )


def test_files_contain_all_token_ids_in_document_order(
    spark, many_tasks, folder, tokenizer_path
):
    texts = ODD_TEXTS + [f"text {i}" for i in range(50)]
    docs = with_clashing_columns(documents(spark, texts)).repartition(5)
    write_token_files(docs, f"{folder}/a b", tokenizer_path, end_id=0)

    token_ids = [[*tokens, 0] for tokens in reference_token_ids(tokenizer_path, texts)]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (i, next(offsets), len(tokens), tokens) for i, tokens in enumerate(token_ids)
    ]
    assert_same_rows(read_token_files(spark, f"{folder}/a b"), expected)

    files = sorted(Path(folder, "a b").glob("*.zst"))
    compressed = b"".join(file.read_bytes() for file in files)
    raw = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(files) == 4
    assert np.frombuffer(raw, "<u2").tolist() == [
        token for tokens in token_ids for token in tokens
    ]

    requested_ids = create_local_df(
        spark, zip([0, 40, 40, 62, -1, 999, None]), "doc_id long"
    )
    selected = read_token_files(spark, f"{folder}/a b", requested_ids)
    assert_same_rows(selected, [expected[0], expected[40], expected[62]])


def test_file_rollover_keeps_each_doc_id_in_one_file(spark, folder, tokenizer_path):
    ids = sorted([*range(40), *[7] * 9])
    docs = create_local_df(
        spark, [(doc_id, " a" * 33) for doc_id in ids], "doc_id long, text string"
    )
    write_token_files(docs, folder, tokenizer_path, end_id=0, file_bytes=400)

    files = sorted(Path(folder).glob("*.zst"))
    ids_by_file = [
        SeekableReader(io.BytesIO(file.read_bytes())).ids.tolist() for file in files
    ]
    assert [doc_id for doc_ids in ids_by_file for doc_id in doc_ids] == ids
    assert max(len(set(doc_ids)) for doc_ids in ids_by_file) == 4

    expected = [(doc_id, 34 * i) for i, doc_id in enumerate(ids)]
    assert_same_rows(
        read_token_files(spark, folder).select("doc_id", "start"), expected
    )
    selected = read_token_files(spark, folder, docs.filter("doc_id IN (7, 8)"))
    assert_same_rows(selected.select("doc_id", "start"), expected[7:18])


def test_writes_duplicates_and_32_bit_tokens_and_rejects_overwrite(
    spark, folder, tokenizer_path
):
    docs = create_local_df(
        spark, [(-5, None), (-5, None), (None, "x")], "doc_id long, text string"
    )
    write_token_files(docs, folder, tokenizer_path, end_id=70_000)

    eos_bytes = (70_000).to_bytes(4, "little")
    expected = [(-5, 0, 1, eos_bytes), (-5, 1, 1, eos_bytes)]
    assert_same_rows(read_token_files(spark, folder, packed=True), expected)
    with pytest.raises(FileExistsError):
        write_token_files(docs, folder, tokenizer_path, end_id=0)


def test_texts_with_duplicate_ids_are_written_in_byte_order(
    spark, folder, tokenizer_path
):
    docs = create_local_df(
        spark, [(1, text) for text in "bZa"], "doc_id long, text string"
    )
    write_token_files(docs, folder, tokenizer_path, end_id=0)

    ordered_tokens = enumerate(reference_token_ids(tokenizer_path, "Zab"))
    expected = [(1, 2 * i, 2, [*ids, 0]) for i, ids in ordered_tokens]
    assert_same_rows(read_token_files(spark, folder), expected)


def test_handles_empty_input(spark, folder, tokenizer_path):
    write_token_files(documents(spark, []), folder, tokenizer_path, end_id=0)
    assert read_token_files(spark, folder).collect() == []
    assert read_token_files(spark, folder, documents(spark, ["x"])).collect() == []


def test_corruption_is_detected_and_does_not_affect_other_documents():
    sink = io.BytesIO()
    write_documents(sink, [(7, b"first"), (8, b"second"), (9, b"")])

    reader = SeekableReader(io.BytesIO(sink.getvalue().replace(b"first", b"worst")))

    assert (reader.ids.tolist(), reader.read(1), reader.read(2)) == (
        [7, 8, 9],
        b"second",
        b"",
    )
    with pytest.raises(CorruptFileError, match="Document 7"):
        reader.read(0)
    for corrupt in (
        sink.getvalue()[:-3],
        b"",
        sink.getvalue().replace(b"\x07\0\0", b"\x06\0\0"),
    ):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(corrupt))
