"""A lexicon of abusive terms and their misspellings, learned from labelled documents."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.llm.arrays import (
    MEGABYTE,
    WordCache,
    EncodedWords,
    count_per_row,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    split_words,
    unpack,
)
from hamsift.llm.frames import slice_texts_by_bytes
from hamsift.llm.levenshtein import MAX_EDITS, MAX_TERM_LETTERS, Trie
from hamsift.runtime import checkpoint, create_local_df

# Word separators, quotation marks, and symbols that can replace a letter within a word.
SEPARATORS = ".,:;?/\\|()[]{}<>=_-"
QUOTATION_MARKS = "\"'`‘’‚“”„«»‹›"
SYMBOLS = "!#$%&*+@^~¡¿…"
# Digits and symbols substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "$": "s",
    "@": "a",
}

# Minimum term lengths for allowing one and two edits.
EDIT_LENGTH_THRESHOLDS = (4, 7)
# Prior probability that a match at 0, 1 and 2 edits is abusive, weighted as two observations.
PRIOR_PRECISION = (0.9, 0.7, 0.4)
PRIOR_STRENGTH = 2
# Minimum fraction of toxic uses for a candidate, a term with misspellings, and misspellings alone.
MIN_CANDIDATE_PRECISION = 0.7
MIN_TERM_PRECISION = 0.5
MIN_MISSPELLING_PRECISION = 0.35

_TO_SPACES = bytes.maketrans(SEPARATORS.encode(), b" " * len(SEPARATORS))
_TO_LETTERS = np.array(
    [ord(LEETSPEAK_MAP.get(chr(byte), chr(byte))) for byte in range(256)], "u1"
)


class Tokens(NamedTuple):
    """Aligned tokens: ``written`` is raw; ``bare`` is lowercased, trimmed and deobfuscated."""

    written: EncodedWords
    bare: EncodedWords


def tokenize(texts: pa.Array) -> Tokens:
    data, offsets = unpack(texts)
    spaced = np.frombuffer(data.tobytes().translate(_TO_SPACES), np.uint8)
    raw_words = split_words(pack(spaced, offsets).view(pa.string()))
    normalized = pc.utf8_lower(
        pc.utf8_trim(raw_words.distinct, QUOTATION_MARKS + SYMBOLS)
    )
    encoded = _deobfuscate(normalized).dictionary_encode()
    codes = encoded.indices.to_numpy()[raw_words.codes]
    return Tokens(raw_words, EncodedWords(encoded.dictionary, codes, raw_words.offsets))


def _deobfuscate(words: pa.Array) -> pa.Array:
    """Decode leetspeak and cap repeated ASCII characters at two in words containing any of a-z."""
    data, offsets = unpack(words)
    word_indices = offsets_to_row_indices(offsets)
    has_letter = count_per_row((data >= ord("a")) & (data <= ord("z")), offsets) > 0
    is_eligible = has_letter[word_indices] & (data < 0x80)
    data = np.where(is_eligible, _TO_LETTERS[data], data)
    keys = word_indices << 8 | data
    is_excess = np.zeros(len(data), bool)
    is_excess[2:] = is_eligible[2:] & (keys[2:] == keys[1:-1]) & (keys[2:] == keys[:-2])
    offsets = offsets - lengths_to_offsets(count_per_row(is_excess, offsets))
    return pack(data[~is_excess], offsets).view(pa.string())


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms with their match ``weights``, indexed by edit distance.

    ``harmless`` is an allowlist of benign words that resemble a term.
    """

    weights: Mapping[str, Sequence[float]]
    harmless: Sequence[str] = ()

    def matcher(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function mapping distinct normalized words to their best match weight, or 0."""
        trie = Trie({term: len(weights) - 1 for term, weights in self.weights.items()})
        weight_table = np.zeros((len(trie.terms), MAX_EDITS + 1))
        for row, term in zip(weight_table, trie.terms, strict=True):
            row[: len(self.weights[term])] = self.weights[term]
        allowlist = pa.array(self.harmless, pa.string())

        def score_words(words: pa.Array) -> pa.Array:
            matches = trie.search(words)
            scores = np.zeros(len(words))
            np.maximum.at(
                scores, matches.words, weight_table[matches.terms, matches.distances]
            )
            return pc.if_else(pc.is_in(words, allowlist), 0.0, pa.array(scores))

        return WordCache(score_words)


def learn_lexicon(examples: DataFrame, seed_terms: Sequence[str] = ()) -> Lexicon:
    """Learn the terms that predict label 1 in ``examples`` (``text``, ``label``).

    Words with mostly toxic uses are candidates. A candidate becomes a term if it, alone or with
    its misspellings, is significantly overrepresented in toxic texts after correcting for multiple
    comparisons. Seed terms skip this test, but are dropped if the examples show they are benign.
    Toxic uses are counted by distinct preceding word, so duplicates of one toxic text do not make
    all its rare words look abusive.
    """
    word_stats = examples.mapInArrow(
        _collect_word_stats, "word string, previous string, clean long"
    )
    counts = checkpoint(
        word_stats.groupBy("word").agg(
            F.count_distinct("previous").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    n_words, toxic, clean = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    base_rate = ((toxic or 0) + 1) / ((toxic or 0) + (clean or 0) + 2)

    seeds = set(
        _deobfuscate(pc.utf8_lower(pa.array(seed_terms, pa.string()))).to_pylist()
    )
    trie = Trie(
        {
            term: _max_edit_distance(term)
            for term in seeds | _select_candidate_terms(counts)
        }
    )
    schema = "word string, toxic long, clean long, term string, edits long"
    matches = counts.mapInArrow(partial(_neighbours, trie), schema)
    neighbours = checkpoint(
        matches.withColumn("is_ordinary", F.expr("clean >= 2 AND clean > toxic"))
    )
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    term_stats = (
        neighbours.groupBy("term", "edits", "is_ordinary")
        .agg(*sums)
        .toArrow()
        .to_pandas()
    )
    seeds -= set(term_stats.term[term_stats.is_ordinary & (term_stats.edits == 0)])
    terms = seeds | _select_significant_terms(
        term_stats[~term_stats.is_ordinary], base_rate, math.log(n_words + 1)
    )

    terms_df = create_local_df(examples.sparkSession, zip(terms), "term string")
    return _build_weighted_lexicon(
        terms, neighbours.join(terms_df, "term", "left_semi").toArrow().to_pandas()
    )


def _max_edit_distance(term: str) -> int:
    """Return the allowed edit distance. Terms too long for the automata must match exactly."""
    return sum(n <= len(term) <= MAX_TERM_LETTERS for n in EDIT_LENGTH_THRESHOLDS)


def _collect_word_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's clean text count and the word before its first use in each toxic text."""
    for batch in batches:
        for rows in slice_texts_by_bytes(batch["text"], 4 * MEGABYTE):
            vocab, codes, offsets = tokenize(batch["text"][rows]).bare
            row_indices = offsets_to_row_indices(offsets)
            _, first_indices = np.unique(row_indices << 32 | codes, return_index=True)
            is_toxic = batch["label"][rows].to_numpy()[row_indices[first_indices]] == 1
            toxic_indices = first_indices[is_toxic]
            previous_indices = np.maximum(
                toxic_indices - 1, offsets[row_indices[toxic_indices]]
            )
            yield pa.record_batch(
                {
                    "word": vocab.take(codes[toxic_indices]),
                    "previous": vocab.take(codes[previous_indices]),
                    "clean": np.zeros(len(toxic_indices), np.int64),
                }
            )
            yield pa.record_batch(
                {
                    "word": vocab,
                    "previous": pa.nulls(len(vocab), pa.string()),
                    "clean": np.bincount(
                        codes[first_indices[~is_toxic]], minlength=len(vocab)
                    ),
                }
            )


def _select_candidate_terms(counts: DataFrame) -> set[str]:
    """Collect the words whose uses are mostly toxic.

    Each occurs in at least two toxic examples, so the limit on examples also bounds the result.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    is_candidate = (toxic >= 2) & (toxic >= MIN_CANDIDATE_PRECISION * (toxic + clean))
    return set(
        counts.where(is_candidate).select("word").toArrow()["word"].to_pylist()
    ) - {""}


def _neighbours(
    trie: Trie, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    terms = pa.array(trie.terms, pa.string())
    for batch in batches:
        matches = trie.search(batch["word"])
        matched_rows = batch.take(matches.words).append_column(
            "term", terms.take(matches.terms)
        )
        yield matched_rows.append_column("edits", pa.array(matches.distances))


def _select_significant_terms(
    neighbours: pd.DataFrame, base_rate: float, min_llr: float
) -> set[str]:
    """Return terms whose matches up to some edit distance pass a log-likelihood ratio test."""
    counts_by_distance = neighbours.groupby(["term", "edits"])[["toxic", "clean"]].sum()
    cumulative = counts_by_distance.groupby("term").cumsum()
    cumulative = cumulative[cumulative.toxic > 0]
    precision = cumulative.toxic / (cumulative.toxic + cumulative.clean)
    llr = cumulative.toxic * np.log(precision / base_rate)
    llr += cumulative.clean * np.log((1 - precision).clip(lower=1e-9) / (1 - base_rate))
    is_significant = (precision >= max(MIN_TERM_PRECISION, base_rate)) & (
        llr >= min_llr
    )
    return set(cumulative[is_significant].index.get_level_values("term"))


def _build_weighted_lexicon(terms: set[str], neighbours: pd.DataFrame) -> Lexicon:
    """Weight each (term, edit distance) pair by the smoothed toxic fraction of its matches."""
    is_term = neighbours.word.isin(terms)
    is_harmless = ~is_term & neighbours.is_ordinary
    relevant_matches = neighbours[(neighbours.edits == 0) | ~(is_term | is_harmless)]
    totals = relevant_matches.groupby(["term", "edits"])[["toxic", "clean"]].sum()
    counts = dict(zip(totals.index, totals.to_numpy().tolist(), strict=True))

    weights = {}
    for term in sorted(terms):
        weights[term] = []
        for edits in range(1 + _max_edit_distance(term)):
            toxic, clean = counts.get((term, edits), (0, 0))
            pseudocount = PRIOR_STRENGTH * PRIOR_PRECISION[edits]
            precision = (toxic + pseudocount) / (toxic + clean + PRIOR_STRENGTH)
            if edits and precision < MIN_MISSPELLING_PRECISION:
                break
            weights[term].append(min([precision, *weights[term]]))
    return Lexicon(weights, sorted(set(neighbours.word[is_harmless])))
