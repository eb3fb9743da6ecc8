"""Encode text with BPE tokenizers that discard whitespace and use an end-of-word suffix."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hamsift.llm.arrays import (
    WordCache,
    as_lists,
    lengths_to_offsets,
    pack,
    split_words,
    unpack,
)
from hamsift.llm.text_encoder import WORDS_PER_STRING, TextEncoder

# The normalizers and pre-tokenization pattern that these tokenizers use.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SPLIT_PRE_TOKENIZER = dict(
    type="Split", pattern={"Regex": WORD_PATTERN}, behavior="Removed", invert=True
)
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_PUNCTUATION = ".,;:!?"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


class WordEncoder:
    """Word-caching text encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    No tokenizer step crosses whitespace, so each distinct word is encoded once. Most words consist
    of Latin letters with optional trailing punctuation. Normalization only lowercases these
    letters, so they take a fast path directly to the BPE merges.
    """

    def __init__(self, tokenizer_json: str):
        pre_tokenizer = {
            "type": "Sequence",
            "pretokenizers": [{"type": "WhitespaceSplit"}, _BYTE_LEVEL_PRE_TOKENIZER],
        }
        fast_path_overrides = {
            "normalizer": None,
            "pre_tokenizer": pre_tokenizer,
            "added_tokens": [],
        }
        config = json.loads(tokenizer_json) | fast_path_overrides
        self._encode_any = TextEncoder(tokenizer_json)
        self._merge = TextEncoder(json.dumps(config))
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[[vocab[token] for token in vocab if token.endswith(suffix)]] = (
            True
        )
        self._letters = WordCache(self._encode_letters)
        self._others = WordCache(lambda words: pack(*self._encode_any(words)))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset of each text."""
        words = split_words(texts)
        ids, offsets = unpack(
            self._encode_words(words.distinct).take(words.codes), np.int32
        )
        return ids, offsets[words.offsets]

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        use_fast_path = pc.equal(pc.ascii_rtrim(suffixes, _PUNCTUATION), "")
        letters = pc.utf8_lower(
            pc.if_else(use_fast_path, stems, "")
        ).dictionary_encode()
        remainders = pc.if_else(use_fast_path, suffixes, words).dictionary_encode()
        return pc.binary_join_element_wise(
            self._letters(letters.dictionary).take(letters.indices),
            self._others(remainders.dictionary).take(remainders.indices),
            b"",
        )

    def _encode_letters(self, words: pa.Array) -> pa.BinaryArray:
        """Encode space-joined batches of words; each non-empty word has one end-of-word token."""
        batch_offsets = np.append(
            np.arange(0, len(words), WORDS_PER_STRING), len(words)
        )
        ids, _ = self._merge(pc.binary_join(as_lists(words, batch_offsets), " "))
        word_offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return pack(
            ids,
            word_offsets[lengths_to_offsets(pc.binary_length(words).to_numpy() > 0)],
        )


def create_encoder(tokenizer_json: str) -> WordEncoder | TextEncoder:
    """Create the fastest encoder that reproduces the library's token ids for this tokenizer."""
    return (
        WordEncoder
        if _uses_end_of_word_suffix(json.loads(tokenizer_json))
        else TextEncoder
    )(tokenizer_json)


def _uses_end_of_word_suffix(config: dict) -> bool:
    model = config["model"]
    suffix = model.get("end_of_word_suffix") or ""
    return (
        suffix.startswith("<")
        and not model.get("dropout")
        and not model.get("continuing_subword_prefix")
        and not model.get("ignore_merges")
        and sum(token[1:] == suffix for token in model["vocab"]) == 256
        and config["normalizer"] == {"type": "Sequence", "normalizers": NORMALIZERS}
        and config["pre_tokenizer"]
        == {
            "type": "Sequence",
            "pretokenizers": [_SPLIT_PRE_TOKENIZER, _BYTE_LEVEL_PRE_TOKENIZER],
        }
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )
