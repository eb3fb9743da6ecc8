"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import re
import time
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from hamsift.llm import tagger as network
from hamsift.llm.arrays import decode_code_points, lengths_to_offsets
from hamsift.llm.pii import (
    detect_pii_spans,
    redact,
    encode_span_tags,
    decode_tagged_spans,
)
from hamsift.llm.pii_patterns import find_pattern_spans
from hamsift.llm.pii_training import label_by_patterns, train_pii_tagger
from hamsift.runtime import create_local_df
from tests.helpers import evaluate
from tests.llm.corpora import ODD_TEXTS, documents, random_words, with_clashing_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD_NUMBER = "4111111111111111"


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])
    )
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])), key=lambda s: s[1]
    )


def test_optimized_patterns_match_reference():
    rng = random.Random(1)
    parts = [
        *"a@@..+- (é٣0",
        "b.c",
        "255",
        "256",
        "1.2",
        "007.",
        "12345",
        "+1 ",
        CARD_NUMBER,
    ]
    kinds = set()
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randrange(16)))
        assert find_pattern_spans(text) == reference_spans(text), text
        kinds.update(span.kind for span in find_pattern_spans(text))
    assert kinds == set(REFERENCE_PATTERNS)


@pytest.mark.parametrize("unit", ["a", "1", "a@", " @a.b", "+1 ", "1 "])
def test_patterns_take_linear_time(unit):
    start_time = time.process_time()
    find_pattern_spans(unit * 300_000)
    assert time.process_time() - start_time < 5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    tagger = network.Tagger(
        *(weights.astype(float) for weights in network.initialize_tagger(3, 1))
    )
    codes = rng.integers(0, 4, (7, 2))
    tags = rng.integers(0, 3, (7, 2))
    loss, gradients = network.loss_and_gradients(tagger, codes, tags)

    for name, gradient in gradients._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = tagger._replace(**{name: getattr(tagger, name) + step})
        loss_delta = network.loss_and_gradients(perturbed, codes, tags)[0] - loss
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_viterbi_matches_brute_force_and_mask_skips_only_outside_tags():
    rng = np.random.default_rng(2)
    offsets = lengths_to_offsets(rng.integers(1, 6, 300))
    transitions = rng.normal(0, 0.5, (3, 3))
    scores = rng.normal([2, 0, 0], 1, (offsets[-1], 3))

    def find_best_path(emissions):
        def score_path(path):
            return (
                emissions[range(len(emissions)), path].sum()
                + transitions[(0, *path), (*path, 0)].sum()
            )

        return max(product(range(3), repeat=len(emissions)), key=score_path)

    expected = np.concatenate(
        [find_best_path(emissions) for emissions in np.split(scores, offsets[1:-1])]
    )
    assert network.viterbi(scores, offsets, transitions).tolist() == expected.tolist()
    skipped = ~network.candidate_span_mask(
        scores[:, 1:].max(axis=1) - scores[:, 0], transitions
    )
    assert skipped.any()
    assert not expected[skipped].any()


def reference_tags(tagger, codes):
    """Decode the full text in one Viterbi pass over the emission scores of each window's core."""
    core = network.WINDOW_CORE
    margin = network.WINDOW_MARGIN
    padded = np.pad(codes, (margin, core + margin), constant_values=network.PADDING)
    best_scores = np.where(np.arange(len(tagger.transitions)), -np.inf, 0)
    backpointers = []
    for start in range(0, len(codes), core):
        emissions = network.compute_emissions(
            tagger, padded[start : start + core + 2 * margin, None]
        )
        for scores in emissions[margin:-margin, :, 0][: len(codes) - start]:
            candidate_scores = best_scores[:, None] + tagger.transitions
            best_scores = candidate_scores.max(axis=0) + scores
            backpointers.append(candidate_scores.argmax(axis=0))
    path = [(best_scores + tagger.transitions[:, 0]).argmax()]
    for previous_tags in reversed(backpointers):
        path.append(previous_tags[path[-1]])
    return path[-2::-1] if backpointers else []


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(3)
    pii_factories = [
        lambda: f"{random_words(rng, 1)[0]}.{rng.randrange(99)}@mail.example.com",
        lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        lambda: f"+1 ({rng.randrange(100, 999)}) 555-0100",
        lambda: f'token = "{rng.randbytes(20).hex()}"',
        lambda: CARD_NUMBER,
    ]
    texts = [
        [*random_words(rng, 30), pii_factories[i % 5](), *random_words(rng, 30)]
        for i in range(150)
    ]
    return train_pii_tagger(label_by_patterns(documents(spark, map(" ".join, texts))))


def test_tagger_detects_pii_missed_by_patterns_across_window_boundaries(spark, tagger):
    rng = random.Random(4)
    texts, expected = [], []
    for start in range(network.WINDOW_CORE - 45, network.WINDOW_CORE + 5):
        kind, value = rng.choice(
            [
                ("secret", rng.randbytes(20).hex()),
                ("phone", f"{rng.randrange(200, 999)}-555-{rng.randrange(1000, 9999)}"),
                ("card", "4111.1111.1111.1111"),
            ]
        )
        before, after = (" ".join(random_words(rng, 200)) for _ in range(2))
        texts.append(f"{before[: start - 2]}é {value} {after}")
        expected.append([(kind, start, start + len(value), False)])

    actual = evaluate(spark, lambda text: detect_pii_spans(text, tagger), texts)

    assert (
        np.mean(
            [
                spans == expected_spans
                for spans, expected_spans in zip(actual, expected, strict=True)
            ]
        )
        >= 0.9
    )


def test_windowed_tagging_matches_full_text_viterbi(tagger):
    rng = random.Random(6)
    values = [
        "415-555-0134",
        "joe[at]example.com",
        "10.1.2.3",
        "2021",
        rng.randbytes(500).hex(),
    ]
    words = [*random_words(rng, 40), *values]
    texts = [" ".join(rng.choices(words, k=rng.randrange(300))) for _ in range(12)]
    texts += ["", values[-1][: network.WINDOW_CORE], values[0]]
    code_points, offsets = decode_code_points(pa.array(texts))
    codes = network.encode_characters(code_points)

    tags = network.tag_texts(tagger, codes, offsets)

    expected_paths = (
        reference_tags(tagger, text_codes)
        for text_codes in np.split(codes, offsets[1:-1])
    )
    assert tags.tolist() == [tag for path in expected_paths for tag in path]
    assert 0 < np.count_nonzero(tags) < len(tags)


def test_redacts_adjacent_values_and_values_containing_a_pattern_match(spark, tagger):
    expected = {
        "call 415-555-0134, 415-555-0199 now": "call [PHONE], [PHONE] now",
        "here 415-555-0134 10.1.2.3 end": "here [PHONE] [IP] end",
        f"an be 9f3ab07c5de1f{CARD_NUMBER}e7c09ba4d3f8a2 co di": "an be [SECRET] co di",
    }
    assert evaluate(spark, lambda text: redact(text, tagger), expected) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("parts", "expected"),
    [
        (
            [("phone", "415 555 0134, 415 555 0199")],
            [("phone", 0, 12), ("phone", 14, 26)],
        ),
        ([("card", "415-555-0134")], [("phone", 0, 12)]),
        ([("phone", "415-555"), ("ip", "-0134")], [("phone", 0, 12)]),
        (
            [("phone", "4155550134"), ("phone", "4155550199")],
            [("phone", 0, 10), ("phone", 10, 20)],
        ),
        ([("secret", "1234")], [("secret", 0, 4)]),
        ([("secret", "word")], []),
        ([("card", "4111111111111112")], []),
    ],
)
def test_tagged_span_is_dropped_only_if_no_interpretation_is_valid(parts, expected):
    tags = np.array(
        [tag for kind, value in parts for tag in encode_span_tags(kind, len(value))]
    )
    assert (
        list(decode_tagged_spans("".join(value for _, value in parts), tags))
        == expected
    )


def test_clean_and_edge_case_texts_have_no_spans(spark, tagger):
    rng = random.Random(5)
    texts = [
        " ".join(random_words(rng, 2000)),
        "In 2021 version 2.0 cost $12.50.",
        *ODD_TEXTS[:8],
    ]
    docs = with_clashing_columns(documents(spark, texts * 2))
    assert [
        row[0] for row in docs.select(detect_pii_spans("text", tagger)).collect()
    ] == [[]] * 20


def test_redacts_overlapping_spans_at_end_of_long_text(spark, tagger):
    prefix = "😀 an be " * 20_000
    texts = [f"{prefix}{CARD_NUMBER}@example.com or 192.0.2.1", None]
    redacted = evaluate(spark, lambda text: redact(text, tagger), texts)
    assert redacted == [f"{prefix}[EMAIL] or [IP]", ""]


def test_falls_back_to_patterns_without_valid_training_spans(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    spans = [None, ("name", 0, 1), ("ip", None, 1), ("ip", 2, 2), ("ip", 0, 99)]
    assert (
        train_pii_tagger(
            create_local_df(spark, [("text", spans), (None, None)], schema)
        )
        is None
    )
    assert train_pii_tagger(label_by_patterns(documents(spark, []))) is None
    (spans,) = evaluate(spark, lambda text: detect_pii_spans(text, None), ["a@b.c"])
    assert spans == [("email", 0, 5, True)]
    assert evaluate(spark, lambda text: detect_pii_spans(text, None), []) == []
