"""Encode texts with the tokenizers library, tokenizing each distinct word once per task."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hamsift.llm.arrays import (
    WordCache,
    split_at_word_starts,
    lengths_to_offsets,
    pack,
    unpack,
)

WORDS_PER_STRING = 256


class TextEncoder:
    """Encodes whole texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE tokenizer always starts a new token at a space adjacent to a visible
    ASCII character. For such a tokenizer, texts are split there and repeated words are read from
    a cache, which is several times faster. Any other tokenizer receives the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        config = json.loads(tokenizer_json)
        if _is_plain_byte_level(config):
            lengths = {i: len(token) for token, i in config["model"]["vocab"].items()}
            lengths |= {
                t["id"]: len(t["content"].encode()) for t in config["added_tokens"]
            }
            self._token_bytes = np.zeros(max(lengths) + 1, np.int64)
            self._token_bytes[list(lengths)] = list(lengths.values())
            self._memo = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        if self._memo is None:
            return self._encode(texts.to_pylist())
        data, offsets = unpack(texts)
        return self._memo.joined(
            split_at_word_starts(data, offsets, _find_safe_split_points(data, offsets)),
            np.int32,
        )

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode concatenated words, then recover word boundaries from the token byte lengths."""
        data, offsets = unpack(words)
        is_string_boundary = ~np.append(_find_safe_split_points(data, offsets), False)[
            offsets
        ]
        is_string_boundary[::WORDS_PER_STRING] = True
        ids, _ = self._encode(
            pack(data, offsets[is_string_boundary]).view(pa.string()).to_pylist()
        )
        return pack(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        lengths = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            lengths
        )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag the spaces that follow a visible character, or precede one within the same text."""
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    precedes_visible = is_visible[2:].copy()
    precedes_visible[offsets[offsets > 0] - 1] = False
    return (data == 0x20) & (is_visible[:-2] | precedes_visible)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("continuing_subword_prefix", "end_of_word_suffix", "dropout")
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
