import logging
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from hamsift.errors import EmptyVocabularyError, InputError
from hamsift.functions import vectors
from hamsift.functions.labels import is_training
from hamsift.operators.vocabulary import Vocabulary
from hamsift.operators.word_counts import (
    count_frequent_words,
    count_words,
    measure_vocabulary,
)
from hamsift.plans.features import vocabulary_index
from hamsift.runtime import create_local_df
from tests import brute_force

PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "limit", [100, 1], ids=["broadcast", "joined"]
)


def make_tokens_df(spark, *documents):
    return create_local_df(spark, enumerate(documents), "id int, tokens array<string>")


def make_vocabulary(spark, words, limit=100):
    return Vocabulary.from_words(
        create_local_df(spark, zip(words), "word string"), limit
    )


@pytest.mark.parametrize("words", ["a a a b b c", "a b c", "c b b a a a", ""])
def test_word_counts(spark, words):
    assert dict(count_words(make_tokens_df(spark, words.split())).collect()) == Counter(
        words.split()
    )


def test_frequency_threshold_counts_occurrences_not_messages(spark):
    corpus_df = make_tokens_df(spark, ["x"] * 136, *[["y"]] * 135)
    assert dict(count_frequent_words(corpus_df).collect()) == {"x": 136}


def test_vocabulary_stats_are_zero_for_corpus_without_tokens(spark):
    assert tuple(measure_vocabulary(make_tokens_df(spark, None)).first()) == (0, 0, 0)


@pytest.mark.parametrize(
    ("limit", "max_bytes"),
    [(100, 0), (1, 10**6), (1, 0)],
    ids=["mllib", "broadcast", "joined"],
)
@pytest.mark.parametrize(
    ("words", "expected"),
    [
        (
            "A be hello is one test this three two zoo",
            {
                "Hello this is a test One two three test test": [
                    1,
                    0,
                    1,
                    1,
                    1,
                    3,
                    1,
                    1,
                    1,
                    0,
                ]
            },
        ),
        (
            "be not To unused",
            {
                "To be or not to be that is the question": [2, 1, 2, 0],
                "": [0] * 4,
                None: [0] * 4,
            },
        ),
        ("b A a 😀 ｆ", {"b B a ｆ": [1, 2, 1, 0]}),
    ],
)
def test_vectorize_any_case_ignores_case_and_unknown_words(
    spark, limit, max_bytes, words, expected
):
    vocabulary = replace(
        make_vocabulary(spark, words.split(), limit), max_broadcast_bytes=max_bytes
    )
    texts_df = create_local_df(spark, zip([*expected, *expected]), "text string")

    rows = vocabulary.vectorize_any_case(texts_df, F.split("text", " ")).collect()

    assert (vocabulary.words is None) == (limit == 1)
    assert len(rows) == 2 * len(expected)
    assert all(row.features.toArray().tolist() == expected[row.text] for row in rows)


@PARAMETRIZE_JOIN_STRATEGY
def test_save_and_load_preserves_word_indices(spark, folder, limit):
    corpus_df = make_tokens_df(spark, ["b", "", "b", "rare"], ["a", "a", ""], None)
    vocabulary = Vocabulary.from_corpus(
        corpus_df, min_count=2, max_broadcast_words=limit
    )
    vocabulary.save(f"{folder}/words")

    assert sorted(map(tuple, vocabulary.terms.collect())) == [
        ("", 2, 0),
        ("a", 2, 1),
        ("b", 2, 2),
    ]
    assert Vocabulary.load(spark, f"{folder}/words").words == ["", "a", "b"]


def test_vectorize_raises_on_empty_vocabulary(spark):
    with pytest.raises(EmptyVocabularyError):
        make_vocabulary(spark, [None]).vectorize(
            make_tokens_df(spark, ["a"]), F.col("tokens")
        )


def test_vocabulary_index_warns_on_empty_word_lists(spark, awkward_tables, caplog):
    with caplog.at_level(logging.WARNING):
        vocabulary_index(spark, awkward_tables)
    assert [record.args for record in caplog.records] == [("draft",)]


def test_name_weights_maps_indices_to_words_and_validates_length(spark):
    vocabulary = make_vocabulary(spark, ["b", "a"])
    assert sorted(vocabulary.name_weights([1.0, -1.0]).collect()) == [
        ("a", 0, 1.0),
        ("b", 1, -1.0),
    ]
    with pytest.raises(InputError, match="3 weights"):
        vocabulary.name_weights([1.0, 2.0, 3.0])


def test_vectors_serialize_without_scientific_notation_and_round_trip(spark):
    counts = [[2, 0], [0, 0, 0], [0], [7], [0, 12_000_000, 0, 0, 1]]
    sparse_rows = [
        (SparseVector(len(c), {i: n for i, n in enumerate(c) if n}),) for c in counts
    ]
    vector_col = F.col("vector")

    rows = (
        spark.createDataFrame(sparse_rows, ["vector"])
        .select(
            vectors.format_dense(vector_col).alias("dense"),
            vectors.format_dense(vector_col, "\t", '"').alias("quoted"),
            vectors.format_sparse(vector_col).alias("sparse"),
            vectors.parse_vector(vectors.format_dense(vector_col)).alias("parsed"),
        )
        .collect()
    )

    assert [row.dense for row in rows] == [
        ", ".join(f"{n}.0" for n in c) for c in counts
    ]
    assert rows[0].quoted == '"2.0"\t"0.0"'
    assert [row.sparse for row in rows] == ["0:2", "", "", "0:7", "1:12000000 4:1"]
    assert [row.parsed for row in rows] == counts


@pytest.mark.parametrize("n_partitions", [1, 7])
@pytest.mark.parametrize(("share", "seed"), [(0.6, 11), (0.2, 5)])
def test_train_split_depends_only_on_key_seed_and_fraction(
    spark, share, seed, n_partitions
):
    keys_df = spark.range(500, numPartitions=n_partitions)
    train_df = keys_df.filter(is_training(F.col("id"), share, seed))
    expected = [
        key for key in range(500) if brute_force.draw(key, seed) / 2**32 < share
    ]
    assert [row.id for row in train_df.collect()] == expected
