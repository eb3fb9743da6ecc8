"""Exact word, line and character counts for text quality rules."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from hamsift.llm.arrays import (
    EncodedWords,
    count_per_row,
    offsets_to_row_indices,
    split_words,
    unpack,
)
from hamsift.llm.frames import map_texts

WHITESPACE = " \t\n\v\f\r"
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".!?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)
REPEAT_WINDOW = 3


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``STATISTICS`` for the whole text; all are 0 for null and empty texts.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_repeat_words`` counts the words covered by repeated trigrams, including the first
    occurrence. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. The remaining fields count the ``CHARACTER_CLASSES``.
    """
    return map_texts(
        text,
        lambda: _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    data, offsets = unpack(texts)
    content = data.tobytes()

    def count_characters(characters: str) -> np.ndarray:
        flags = content.translate(bytes(chr(byte) in characters for byte in range(256)))
        return count_per_row(np.frombuffer(flags, bool), offsets)

    counts = {
        name: count_characters(characters)
        for name, characters in CHARACTER_CLASSES.items()
    }
    counts["word_chars"] = pc.utf8_length(texts).to_numpy() - count_characters(
        WHITESPACE
    )
    counts |= _word_counts(split_words(texts)) | _line_counts(texts)
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _word_counts(words: EncodedWords) -> dict[str, np.ndarray]:
    row_indices = offsets_to_row_indices(words.offsets)
    row_word_codes, distinct_row_words = pd.factorize(row_indices << 32 | words.codes)

    # Factorize again after each added word so n-gram keys fit in 64 bits without collisions.
    ngram_codes = row_word_codes
    for shift in range(1, REPEAT_WINDOW):
        ngram_codes, _ = pd.factorize(ngram_codes[:-1] << 32 | row_word_codes[shift:])
    # Texts share no codes, so an n-gram that spans two texts occurs only once.
    repeat_starts = np.flatnonzero(np.bincount(ngram_codes)[ngram_codes] > 1)
    is_repeated = np.zeros(len(row_indices), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return {
        "n_words": np.diff(words.offsets),
        "n_distinct_words": np.bincount(
            distinct_row_words >> 32, minlength=len(words.offsets) - 1
        ),
        "n_repeat_words": count_per_row(is_repeated, words.offsets),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    row_indices = offsets_to_row_indices(lines_per_text.offsets.to_numpy())[has_word]
    distinct_row_lines = np.unique(
        row_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    n_lines = np.bincount(row_indices, minlength=len(texts))
    n_distinct = np.bincount(distinct_row_lines >> 32, minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
