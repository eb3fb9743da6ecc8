import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hamsift.llm.decision_list import Condition, Rule, first_matching_rule, learn_rules
from hamsift.llm.quality import apply_quality_rules, learn_quality_rules
from hamsift.runtime import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import ODD_TEXTS, documents, random_words, with_clashing_columns

BASE_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_match_reference(spark, many_tasks):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        "".join(rng.choices("ab  \n\r#<é\x1c", k=rng.randrange(30))) for _ in range(300)
    ]
    boundary_cases = [
        unique_words,
        unique_words[1:],
        *(unique_words[:45] + unique_words[:end] for end in (15, 16)),
    ]
    texts += [
        *ODD_TEXTS,
        "a b",
        "c",
        "a b",
        "c",
        "a a a a",
        *map(" ".join, boundary_cases),
    ]

    actual = apply_quality_rules(with_clashing_columns(documents(spark, texts)), [])

    expected = [
        (i, *reference_statistics(text or ""), "own") for i, text in enumerate(texts)
    ]
    assert_same_rows(actual.select("doc_id", *BASE_COLUMNS, "score"), expected)
    assert [row[-2] for row in expected[-4:]] == [False, True, False, True]
    assert get_physical_plan(actual).count("ArrowEvalPython") == 1


def test_sequential_covering_recovers_two_rules_from_noisy_labels():
    rng = np.random.default_rng(1)
    features, holdout = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def get_true_labels(values):
        return (values["a"] > 0.8) | ((values["b"] <= 0.3) & (values["c"] > 0.5))

    rules = learn_rules(features, get_true_labels(features) ^ (rng.random(4000) < 0.03))

    predicted = np.any([rule.covers(holdout) for rule in rules], axis=0)
    assert (predicted == get_true_labels(holdout)).mean() > 0.99
    rule_features = [
        sorted({condition.feature for condition in rule.conditions})
        for rule in rules[:2]
    ]
    assert sorted(rule_features) == [["a"], ["b", "c"]]
    assert len(rules) <= 4


def test_learns_no_rules_from_constant_feature_or_single_class():
    features = {"same": np.ones(30)}
    for labels in (np.arange(30) % 2 == 0, np.ones(30, bool), np.zeros(30, bool)):
        assert learn_rules(features, labels) == []


def test_breaks_gain_ties_by_widest_gap_then_feature_order():
    values = np.arange(60.0)
    separated = values + 100 * (values >= 30)
    (rule,) = learn_rules(
        {"narrow": values, "wide": separated, "twin": separated}, values >= 30
    )
    assert [condition.feature for condition in rule.conditions] == ["wide"]


def test_returns_description_of_first_matching_rule(spark):
    lower_bound = Condition("x", True, 1)
    upper_bound = Condition("x", False, 2)
    matched_rule = first_matching_rule(
        [Rule((lower_bound, upper_bound)), Rule((lower_bound,))], {"x": F.col("id")}
    )
    assert [row[0] for row in spark.range(1, 4).select(matched_rule).collect()] == [
        None,
        "x > 1 and x <= 2",
        "x > 1",
    ]


def test_learned_rules_reject_two_kinds_of_unseen_low_quality_text(spark):
    rng = random.Random(2)
    formatters = [" ".join, " ".join, " | ".join, lambda words: " ".join(words).upper()]
    docs = documents(
        spark, [formatters[i % 4](random_words(rng, 80)) for i in range(200)] + [None]
    )
    labels = [(i, int(i % 4 < 2)) for i in range(120)] + [(121, None), (200, 1), (0, 1)]

    rules = learn_quality_rules(
        docs, create_local_df(spark, labels, "doc_id long, label int")
    )

    expected = [(i, i % 4 < 2) for i in range(200)] + [(200, False)]
    assert_same_rows(
        apply_quality_rules(docs, rules).select("doc_id", "kept"), expected
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        learn_quality_rules(
            empty_df, create_local_df(spark, [], "doc_id long, label int")
        )
        == []
    )
    assert apply_quality_rules(empty_df, []).collect() == []
