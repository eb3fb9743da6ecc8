"""Tests for vectorization and label audits with vocabularies too large to broadcast, on synthetic text."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hamsift.jobs.intake import audit_corpus
from hamsift.operators.label_audit import flag_suspect_labels
from hamsift.operators.vocabulary import Vocabulary
from hamsift.operators.word_table import WordTable
from hamsift.runtime import create_local_df, session_setting
from tests.helpers import assert_same_rows, get_physical_plan, get_shuffle_stats

MESSAGES_SCHEMA = "sms_id int, label string, sms_text string"


@pytest.fixture
def no_automatic_broadcasts(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def zipf_words(rng, n_words):
    ranks = (int(rng.paretovariate(0.5)) for _ in range(n_words))
    return [
        str(rank).translate(str.maketrans("0123456789", "qxzjkvwyfg")) for rank in ranks
    ]


@pytest.mark.parametrize(
    "max_bytes", [0, 1000, 10**6], ids=["joined", "split", "broadcast"]
)
@pytest.mark.parametrize(
    "is_counted", [False, True], ids=["counting", "given_frequencies"]
)
def test_match_returns_expected_counts_for_any_broadcast_limit(
    spark, max_bytes, is_counted
):
    rng = random.Random(1)
    docs = [zipf_words(rng, rng.randrange(12)) for _ in range(200)]
    docs += [
        *docs[:20],
        *(doc[::-1] for doc in docs[:20]),
        None,
        [None, "", "😀", "😀"],
    ]
    words = sorted({word for doc in docs for word in doc or [] if word is not None})
    word_to_index = {word: i for i, word in enumerate(words) if i % 5 != 3}
    lookup_df = create_local_df(spark, word_to_index.items(), "word string, value int")
    docs_df = create_local_df(
        spark, [*enumerate(docs)] * 2, "id int, word array<string>"
    )

    frequency = F.xxhash64("word") % 9 if is_counted else None
    matched_df = WordTable(lookup_df, ["value"], max_bytes).match(
        docs_df, F.col("word"), "tf", frequency
    )

    doc_counts = (
        Counter(word_to_index[word] for word in doc or [] if word in word_to_index)
        for doc in docs
    )
    expected = [sorted(counts.items()) for counts in doc_counts]
    assert matched_df.columns == ["id", "word", "tf"]
    assert_same_rows(matched_df.drop("word"), [*enumerate(expected)] * 2)


@pytest.mark.parametrize("own_corpus", [False, True])
def test_vectorize_shuffles_only_rare_token_rows_without_materializing_corpus(
    spark, folder, no_automatic_broadcasts, own_corpus
):
    docs = [["a", "b", "a", "c", *[f"rare{i}"] * (i % 100 == 0)] for i in range(3000)]
    path = f"{folder}/corpus"
    create_local_df(
        spark, enumerate(docs), "sms_id int, tokens array<string>"
    ).write.parquet(path)
    corpus_df = spark.read.parquet(path)
    small_vocab = Vocabulary.from_corpus(corpus_df, min_count=1)
    large_vocab = replace(small_vocab, words=None, max_broadcast_bytes=3 * 90)

    vectors_df = large_vocab.vectorize(
        corpus_df, F.col("tokens"), own_corpus=own_corpus
    ).drop("tokens")

    expected_df = small_vocab.vectorize(corpus_df, F.col("tokens")).drop("tokens")
    assert dict(vectors_df.collect()) == dict(expected_df.collect())
    assert not re.search(
        r"ExistingRDD\[[^\]]*(sms_id|tokens)", get_physical_plan(vectors_df)
    )
    shuffle_stats = get_shuffle_stats(vectors_df)
    assert shuffle_stats
    assert all(
        n_rows <= 30 and "tokens" not in columns for columns, n_rows in shuffle_stats
    )


def test_frequent_unknown_words_and_unused_vocabulary_words_cause_no_shuffle(spark):
    words_df = spark.range(5000).select(F.concat(F.lit("w"), "id").alias("word"), "id")
    docs_df = spark.range(100).select(
        F.lit(["unknown", "w7", "w7", "w4999"]).alias("tokens")
    )

    matched_df = WordTable(words_df, ["id"], 1000).match(
        docs_df, F.col("tokens"), "found"
    )

    assert [row.found for row in matched_df.collect()] == [[(7, 2), (4999, 1)]] * 100
    assert not get_shuffle_stats(matched_df)


def test_large_vocabulary_with_special_characters_vectorizes_identically_across_strategies(
    spark,
):
    edge_case_words = ["", " ", "\n", "\r\n", "\\", "\\n", "\x00", "a b", "é", "😀"]
    words = sorted([*edge_case_words, *(f"w{i}" for i in range(50_000))])
    mllib_vocab = Vocabulary.from_words(
        create_local_df(spark, zip(words), "word string")
    )
    tokens = [*edge_case_words, "w49999", "😀", "unknown"]
    docs_df = create_local_df(spark, [(tokens,)], "tokens array<string>")

    broadcast_vocab = replace(mllib_vocab, words=None)
    expected = Counter(words.index(token) for token in tokens[:-1])
    for vocabulary in (
        mllib_vocab,
        broadcast_vocab,
        replace(broadcast_vocab, max_broadcast_bytes=300),
    ):
        (vector,) = (
            vocabulary.vectorize(docs_df, F.col("tokens")).select("features").first()
        )
        assert vector.size == len(words)
        assert dict(zip(vector.indices, vector.values, strict=True)) == expected


def margin_by_retraining(rows, held_out_row):
    def tokenize(text):
        return [] if text is None else text.lower().split(" ")

    n_words = len({word for _, _, text in rows for word in tokenize(text)})
    train_rows = [row for row in rows if row is not held_out_row]
    margin = 0
    for sign, is_ham in (1, False), (-1, True):
        texts = [text for _, label, text in train_rows if (label == "ham") == is_ham]
        counts = Counter(word for text in texts for word in tokenize(text))
        likelihoods = [
            (counts[word] + 1) / (counts.total() + n_words)
            for word in tokenize(held_out_row[2])
        ]
        margin += sign * sum(map(math.log, [len(texts) + 1, *likelihoods]))
    return margin


@pytest.fixture(scope="module")
def labeled_rows():
    rng = random.Random(2)
    templates = {"ham": "see you at home", "spam": "WIN a free prize"}
    labels = rng.choices(list(templates), [3, 1], k=120)
    rows = [
        (label, " ".join([templates[label], *zipf_words(rng, 3)])) for label in labels
    ]
    rows += [
        ("ham", templates["spam"]),
        (None, templates["ham"]),
        ("Ham", None),
        ("ham", ""),
        rows[0],
    ]
    return [(sms_id, *row) for sms_id, row in enumerate(rows)]


def test_margins_match_leave_one_out_retraining(spark, labeled_rows):
    messages_df = create_local_df(spark, labeled_rows, MESSAGES_SCHEMA)

    full_broadcast_margins, partial_broadcast_margins = (
        dict(
            flag_suspect_labels(messages_df, 99, max_bytes)
            .select("sms_id", "margin")
            .collect()
        )
        for max_bytes in (10**6, 1000)
    )

    assert full_broadcast_margins == partial_broadcast_margins
    expected = [
        (row[0], margin_by_retraining(labeled_rows, row)) for row in labeled_rows
    ]
    assert_same_rows(full_broadcast_margins.items(), expected)


def test_audit_quarantines_suspect_labels_and_keeps_other_rows_unchanged(
    spark, folder, labeled_rows
):
    audit_corpus(
        create_local_df(spark, labeled_rows, MESSAGES_SCHEMA),
        f"{folder}/kept",
        f"{folder}/suspect",
    )

    suspect_rows = [
        (*row, margin_by_retraining(labeled_rows, row)) for row in labeled_rows[120:122]
    ]
    assert_same_rows(spark.read.parquet(f"{folder}/suspect"), suspect_rows)
    assert_same_rows(
        spark.read.parquet(f"{folder}/kept"), labeled_rows[:120] + labeled_rows[122:]
    )


@pytest.mark.parametrize("rows", [[], [(1, "ham", None)]], ids=["empty", "no_words"])
def test_margin_is_zero_for_corpus_without_words(spark, rows):
    audited_df = flag_suspect_labels(create_local_df(spark, rows, MESSAGES_SCHEMA))
    assert_same_rows(audited_df, [(*row, 0, 0.0, False) for row in rows])
