import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hamsift.llm.arrays import WordCache
from hamsift.llm.piece_codec import (
    decode_pieces,
    encode_and_decode,
    encode_pieces,
    load_codec,
)
from hamsift.llm.tables import get_tokenizer_path
from hamsift.runtime import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import ODD_TEXTS, documents, with_clashing_columns


@pytest.fixture(scope="module")
def codec():
    return load_codec(get_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))


@settings(max_examples=100, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text(" ▁\r\n.=aeht"), min_size=1))
def test_encoding_and_decoding_match_sentencepiece(codec, library, texts):
    ids = codec.encoder()(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("length", [2, 17, 255, 256, 257, 50_000])
def test_tied_bpe_pairs_merge_left_to_right_at_any_word_length(codec, library, length):
    rng = random.Random(length)
    texts = [(unit * length)[:length] for unit in (" ", "a", "=", "the", "ab")]
    texts.append("".join(rng.choices("aeinrst", k=length)))
    assert codec.encoder()(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoding_control_ids_and_invalid_utf8_matches_sentencepiece(codec, library):
    rng = random.Random(1)
    edge_case_ids = [
        library.piece_to_id(piece)
        for piece in ("▁", "▁▁", "<0xC3>", "<0xA9>", "<0x20>")
    ]
    for _ in range(500):
        ids = rng.choices(
            [0, 1, 2, *edge_case_ids, rng.randrange(32_000)], k=rng.randrange(6)
        )
        (text,) = codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
        assert text == library.decode(ids)


def test_column_functions_handle_edge_case_and_duplicate_texts(
    spark, many_tasks, codec, library
):
    docs = with_clashing_columns(documents(spark, ODD_TEXTS * 2))
    ids = library.encode([text or "" for text in ODD_TEXTS * 2])
    expected = [
        (i, token_ids, library.decode(token_ids)) for i, token_ids in enumerate(ids)
    ]

    encoded = docs.select("doc_id", encode_pieces("text", codec).alias("ids"))
    assert_same_rows(encoded.withColumn("text", decode_pieces("ids", codec)), expected)
    round_tripped = docs.withColumn("both", encode_and_decode("text", codec))
    assert_same_rows(round_tripped.select("doc_id", "both.*"), expected)


def test_handles_null_ids_unknown_ids_and_empty_input(spark, codec, library):
    ids_df = create_local_df(spark, [(None,), ([None, -1, 32_000],)], "ids array<int>")
    assert_same_rows(
        ids_df.select(decode_pieces("ids", codec)), [("",), (library.decode([0] * 3),)]
    )
    assert documents(spark, []).select(encode_pieces("text", codec)).collect() == []


def test_full_word_cache_recomputes_uncached_words():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    cache = WordCache(compute_lengths, capacity=2)
    for words in (["a", "bb"], ["ccc", "a"], ["bb", "ccc"]):
        assert cache(pa.array(words)).to_pylist() == [len(word) for word in words]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]
