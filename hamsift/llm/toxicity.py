"""Toxicity scoring from fuzzy lexicon matches, each weighted by its context.

A match is downweighted inside quotation marks or after a reporting verb, and upweighted near a
second-person word. A small logistic regression model turns a text's matches into its score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.arrays import MEGABYTE, EncodedWords
from hamsift.llm.frames import map_texts, sample_documents
from hamsift.llm.lexicon import (
    QUOTATION_MARKS,
    SYMBOLS,
    Lexicon,
    Tokens,
    learn_lexicon,
    tokenize,
)
from hamsift.runtime import cached

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000

# Cue words for reported speech and direct address in English, German, French and Spanish.
REPORTING_WORDS = (
    "called",
    "quote",
    "quoted",
    "said",
    "says",
    "term",
    "word",
    "wrote",
    "nannte",
    "sagte",
    "schrieb",
    "wort",
    "zitat",
    "citation",
    "dit",
    "écrit",
    "mot",
    "cita",
    "dijo",
    "escribió",
    "llamó",
    "palabra",
)
ADDRESSING_WORDS = (
    "you",
    "you're",
    "your",
    "yourself",
    "dich",
    "dir",
    "du",
    "toi",
    "tu",
    "vous",
    "eres",
    "tú",
    "usted",
)
# Window sizes in words: for the cues above, for quotation marks, and for an abusive passage.
CUE_WINDOW = 4
QUOTATION_WINDOW = 25
PASSAGE_WINDOW = 100
QUOTED_FACTOR = 0.2
REPORTED_FACTOR = 0.5
ADDRESSED_FACTOR = 1.3

FEATURES = ("total", "worst_passage", "density")
# Prior values of the intercept and the feature weights, before training.
PRIOR_COEFFICIENTS = (-4.0, 1.5, 1.5, 3.0)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic, computed without a shuffle.

        Null and empty texts score like any text without a match. The score is deterministic and
        depends only on the text.
        """
        intercept, *weights = self.coefficients
        features = _extract_features(text, self.lexicon)
        logit = sum(
            (features[n] * w for n, w in zip(FEATURES, weights, strict=True)), intercept
        )
        return 1 / (1 + F.exp(-logit))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on the texts of at most ``max_examples`` documents in ``labels`` (doc_id, label).

    Null labels and labels of unknown documents are ignored, and duplicate rows count once. With
    no examples, the model falls back to ``seed_terms`` and the prior coefficients. The lexicon
    includes every term that the examples give evidence for.
    """
    with cached(sample_documents(docs, max_examples, labels)) as examples:
        lexicon = learn_lexicon(examples, seed_terms)
        featurized = examples.select(
            "label", _extract_features("text", lexicon).alias("features")
        )
        table = featurized.select("label", "features.*").toArrow()
    design_matrix = np.column_stack(
        [np.ones(len(table)), *(table[name] for name in FEATURES)]
    )
    return ToxicityModel(
        lexicon, _fit_coefficients(design_matrix, table["label"].to_numpy() == 1)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose ``text`` scores strictly below ``threshold``.

    Duplicate rows and all columns, including null values, are preserved. Empty input produces
    empty output.
    """
    return docs.filter(model.score("text") < threshold)


def _extract_features(text: Column | str, lexicon: Lexicon) -> Column:
    schema = ", ".join(f"{name} double" for name in FEATURES)
    return map_texts(
        text,
        lambda: partial(_compute_batch_features, lexicon.matcher()),
        schema,
        4 * MEGABYTE,
    )


def _compute_batch_features(
    match: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.StructArray:
    tokens = tokenize(texts)
    distinct_words, codes, offsets = tokens.bare
    weights = match(distinct_words).to_numpy()
    hits = np.flatnonzero((weights > 0)[codes])
    row_indices = np.searchsorted(offsets, hits, side="right") - 1
    starts = offsets[row_indices]
    ends = offsets[row_indices + 1]
    hit_scores = weights[codes[hits]] * _context_factors(tokens, hits, starts, ends)

    # Round to integer thousandths so sums are exact and independent of other texts in the batch.
    prefix_sums = np.append(0, np.cumsum(np.rint(hit_scores * 1000)))
    passage_ends = np.searchsorted(hits, np.minimum(hits + PASSAGE_WINDOW, ends))
    worst_passage = np.zeros(len(texts))
    np.maximum.at(
        worst_passage,
        row_indices,
        (prefix_sums[passage_ends] - prefix_sums[:-1]) / 1000,
    )
    total = np.diff(prefix_sums[np.searchsorted(hits, offsets)]) / 1000
    density = total * PASSAGE_WINDOW / np.maximum(np.diff(offsets), PASSAGE_WINDOW)
    return pa.StructArray.from_arrays(
        list(np.log1p([total, worst_passage, density])), FEATURES
    )


def _context_factors(
    tokens: Tokens, hits: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a weight multiplier for each hit, based on the surrounding words in the same text."""

    def find_cue_distances(
        words: EncodedWords, is_cue: pa.Array, skip: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each hit's distance to the previous cue (at least ``skip`` back) and the next."""
        cue_positions = np.flatnonzero(
            is_cue.to_numpy(zero_copy_only=False)[words.codes]
        )
        padded = np.concatenate([[-1], cue_positions, [len(words.codes)]])
        previous_cue = padded[np.searchsorted(cue_positions, hits - skip, side="right")]
        next_cue = padded[np.searchsorted(cue_positions, hits) + 1]
        previous_distance = np.where(
            previous_cue >= starts, hits - previous_cue, np.inf
        )
        return previous_distance, np.where(next_cue < ends, next_cue - hits, np.inf)

    trimmed = pc.utf8_trim(tokens.written.distinct, SYMBOLS)
    has_opening_quote = pc.not_equal(pc.utf8_ltrim(trimmed, QUOTATION_MARKS), trimmed)
    has_closing_quote = pc.not_equal(pc.utf8_rtrim(trimmed, QUOTATION_MARKS), trimmed)
    open_distance, _ = find_cue_distances(tokens.written, has_opening_quote)
    previous_close_distance, next_close_distance = find_cue_distances(
        tokens.written, has_closing_quote, skip=1
    )
    is_quoted = (previous_close_distance > open_distance) & (
        np.maximum(open_distance, next_close_distance) <= QUOTATION_WINDOW
    )

    bare_words = tokens.bare
    reporting_distance, _ = find_cue_distances(
        bare_words, pc.is_in(bare_words.distinct, pa.array(REPORTING_WORDS))
    )
    addressing_distance = np.minimum(
        *find_cue_distances(
            bare_words, pc.is_in(bare_words.distinct, pa.array(ADDRESSING_WORDS))
        )
    )
    factors = np.select(
        [is_quoted, addressing_distance <= CUE_WINDOW],
        [QUOTED_FACTOR, ADDRESSED_FACTOR],
        1,
    )
    return factors * np.where(reporting_distance <= CUE_WINDOW, REPORTED_FACTOR, 1)


def _fit_coefficients(
    design_matrix: np.ndarray, is_toxic: np.ndarray, l2_penalty: float = 0.1
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps and L2 regularization towards the prior.

    Feature weights are constrained to be non-negative, so more abuse never lowers a score.
    """
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(100):
        probabilities = 0.5 + 0.5 * np.tanh(design_matrix @ coefficients / 2)
        gradient = design_matrix.T @ (probabilities - is_toxic) + l2_penalty * (
            coefficients - prior
        )
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + l2_penalty * np.eye(len(prior))
        is_free = (coefficients != 0) | (gradient < 0)
        step = np.linalg.solve(hessian[np.ix_(is_free, is_free)], gradient[is_free])
        coefficients[is_free] -= step / np.abs(step).max(initial=1)
        coefficients[1:] = coefficients[1:].clip(min=0)
    return tuple(coefficients.round(6).tolist())
