"""Tests for toxicity scoring and filtering. The insults and surrounding texts are synthetic."""

import math
import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hamsift.llm import toxicity
from hamsift.llm.levenshtein import Trie
from hamsift.llm.lexicon import Lexicon, tokenize
from hamsift.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
)
from hamsift.runtime import create_local_df
from tests.helpers import assert_same_rows, evaluate
from tests.llm.corpora import ODD_TEXTS, documents, random_words, with_clashing_columns

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["idiot", "loser", "worthless"]
FIXED_MODEL = ToxicityModel(
    Lexicon({"idiot": [1.0, 0.7], "worthless": [1.0, 0.7, 0.4]})
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, char in enumerate(source, 1):
        previous, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous[j + 1] + 1,
                    previous[j] + (char != target_char),
                )
            )
    return row[-1]


@settings(max_examples=150, deadline=None, database=None)
@given(
    edits=st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    words=st.lists(st.text("abéx😀", max_size=8)),
)
def test_trie_search_returns_exactly_the_terms_within_max_edit_distance(edits, words):
    edits, words = edits | {"ab" * 30: 2, "ab" * 40: 0}, [*words, "ab" * 31, "ab" * 40]
    trie = Trie(edits)

    matches = zip(*trie.search(pa.array(words)), strict=True)

    pairs = [(w, t) for w in range(len(words)) for t in range(len(trie.terms))]
    distances = [(w, t, edit_distance(words[w], trie.terms[t])) for w, t in pairs]
    assert sorted(matches) == [
        (w, t, d) for w, t, d in distances if d <= edits[trie.terms[t]]
    ]


def test_context_separates_quotation_from_abuse(spark):
    addressed, plain, after_quote, reported, quoted, clean = evaluate(
        spark,
        FIXED_MODEL.score,
        [
            "You worthless idiot!",
            "What a WORTHLESS,idiot.",
            '"Fine." What a worthless idiot. "Bye"',
            "She said worthless idiot",
            "The note read “what a worthless idiot”, sadly",
            "What a nice day",
        ],
    )
    assert addressed > plain == after_quote > reported > quoted > clean
    assert plain > THRESHOLD > quoted


def test_score_uses_full_text_and_is_independent_of_other_rows(spark):
    texts = [
        'she said "you',
        "idiot",
        'you"',
        "fine " * 30_000 + "worthless idiot, idiot",
    ]
    batch_scores = (
        documents(spark, texts).coalesce(1).select(FIXED_MODEL.score("text")).collect()
    )
    assert batch_scores[1][0] == evaluate(spark, FIXED_MODEL.score, ["idiot"])[0]
    assert batch_scores[3][0] > THRESHOLD


def reference_score(model, text):
    """Compute the expected score word by word. Assumes lowercase text and ASCII quotes."""
    tokens = text.split()
    words = [word.strip('"') for word in tokens]
    scores = []
    for pos, word in enumerate(words):
        distances = [
            (edit_distance(word, t), ws) for t, ws in model.lexicon.weights.items()
        ]
        weight = max(
            (ws[edits] for edits, ws in distances if edits < len(ws)), default=0
        )
        in_quote = False
        for i in range(max(0, pos - 25), pos + 1):
            in_quote |= tokens[i].startswith('"')
            in_quote &= i == pos or not tokens[i].endswith('"')
        if in_quote and any(token.endswith('"') for token in tokens[pos : pos + 26]):
            weight *= 0.2
        elif set(words[max(0, pos - 4) : pos + 5]) & set(toxicity.ADDRESSING_WORDS):
            weight *= 1.3
        if set(words[max(0, pos - 4) : pos + 1]) & set(toxicity.REPORTING_WORDS):
            weight *= 0.5
        scores.append(round(weight, 3))

    max_window = max(
        (sum(scores[start : start + 100]) for start in range(len(words))), default=0
    )
    features = sum(scores), max_window, sum(scores) * 100 / max(len(words), 100)
    intercept, *weights = model.coefficients
    margin = intercept + sum(
        w * math.log1p(x) for w, x in zip(weights, features, strict=True)
    )
    return 1 / (1 + math.exp(-margin))


def test_scores_match_reference_implementation(spark):
    rng = random.Random(2)
    cues = [
        "idiot",
        "idiit",
        "wortles",
        "you",
        "said",
        '"so',
        'so"',
        '"idiot"',
        'idiot"',
        '"so"',
    ]
    words = [*cues, *["an"] * 60]
    texts = [" ".join(rng.choices(words, k=rng.randrange(250))) for _ in range(150)]
    model = ToxicityModel(FIXED_MODEL.lexicon, (-2.0, 0.3, 0.5, 0.2))

    scores = evaluate(spark, model.score, texts)

    assert scores == pytest.approx([reference_score(model, text) for text in texts])


def test_drops_document_with_score_equal_to_threshold(spark):
    docs = documents(spark, ["idiot"])
    (score,) = evaluate(spark, FIXED_MODEL.score, ["idiot"])
    assert drop_toxic(docs, FIXED_MODEL, score).count() == 0
    assert drop_toxic(docs, FIXED_MODEL, math.nextafter(score, 1)).count() == 1


def test_learns_entire_large_lexicon_including_long_terms(spark):
    rng = random.Random(3)
    terms = ["".join(rng.sample(string.ascii_lowercase, 9)) for _ in range(999)] + [
        "xy" * 50
    ]
    toxic = [[*random_words(rng, 20), term] for term in terms * 4]
    texts = [
        " ".join(words)
        for words in toxic + [random_words(rng, 150) for _ in range(15_000)]
    ]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]

    model = train_toxicity_model(
        documents(spark, texts), create_local_df(spark, labels, LABELS_SCHEMA)
    )

    unseen = [
        " ".join([*random_words(rng, 20), term]) for term in [*terms, *[""] * 100]
    ]
    flagged = [score >= THRESHOLD for score in evaluate(spark, model.score, unseen)]
    assert flagged == [True] * 1000 + [False] * 100


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(1)
    clean = [random_words(rng, 40) + rng.choice([[], ["closer"]]) for _ in range(300)]
    toxic = [random_words(rng, 40) + rng.choices(INSULTS, k=2) for _ in range(40)]
    duplicates = [["an", "innocent", "bystander", *toxic[0]]] * 50
    texts = [" ".join(words) for words in clean + toxic + duplicates] + [
        None,
        "unlabelled idiot",
    ]
    labels = [
        *enumerate([0] * 300 + [1] * 90 + [0, None]),
        (0, 0),
        (None, 1),
        (9999, 1),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    return train_toxicity_model(docs, create_local_df(spark, labels, LABELS_SCHEMA))


def test_lexicon_contains_insults_but_not_benign_words_from_duplicates(trained):
    assert sorted(trained.lexicon.weights) == INSULTS
    assert "closer" in trained.lexicon.harmless


def test_flags_unseen_misspellings_but_not_similar_benign_words(spark, trained):
    texts = ["an id1ot and a l0ser", "w*rthles idiiot", "come closer, closer, closer"]
    assert [score >= THRESHOLD for score in evaluate(spark, trained.score, texts)] == [
        1,
        1,
        0,
    ]


def test_leetspeak_and_elongated_letters_do_not_count_as_edits(spark):
    texts = [
        "idiot",
        "1d107",
        "worthless",
        "w0r7hl3$sssss",
        "idioot",
        "idiooooot",
        "fine",
        "10107",
    ]
    scores = evaluate(spark, FIXED_MODEL.score, texts)
    assert scores[::2] == scores[1::2]
    assert min(scores[:6]) > scores[6]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text("ao04 ₂é", max_size=12), min_size=1))
def test_deobfuscates_only_words_containing_a_letter(texts):
    def deobfuscate(word):
        normalized = word.replace("0", "o").replace("4", "a")
        return (
            re.sub(r"([ao])\1+", r"\1\1", normalized)
            if re.search("[ao]", word)
            else word
        )

    tokens = tokenize(pa.array(texts)).bare
    expected = [deobfuscate(word) for text in texts for word in text.split()]
    assert tokens.distinct.take(tokens.codes).to_pylist() == expected


def test_drops_seed_term_when_labels_show_it_is_benign(spark):
    docs = documents(spark, ["take the trash out", "a trash can", "nothing to see"])
    labels = create_local_df(spark, enumerate([0, 0, 0]), LABELS_SCHEMA)
    model = train_toxicity_model(docs, labels, seed_terms=["trash", "idiot"])
    assert list(model.lexicon.weights) == ["idiot"]


def test_drop_toxic_preserves_edge_case_rows_duplicates_and_columns(spark, trained):
    docs = with_clashing_columns(documents(spark, [*ODD_TEXTS, "idiot loser"]))
    clean = docs.filter(f"doc_id < {len(ODD_TEXTS)}")
    assert_same_rows(drop_toxic(docs.union(docs), trained), clean.union(clean))


@pytest.mark.parametrize("seed_terms", [[], ["Idiot"]])
def test_uses_only_seed_terms_without_training_data(spark, seed_terms):
    empty = documents(spark, [])
    model = train_toxicity_model(
        empty, create_local_df(spark, [], LABELS_SCHEMA), seed_terms
    )
    assert drop_toxic(empty, model).collect() == []
    assert (evaluate(spark, model.score, ["you idiot"])[0] >= THRESHOLD) == bool(
        seed_terms
    )
