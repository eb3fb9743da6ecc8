import hashlib
import math
import random
import re
import subprocess
import sys
import zlib
from collections import Counter

import pytest
from pyspark import cloudpickle

from hamsift.errors import InputError
from hamsift.llm import queries
from hamsift.llm.importance import HashedNgrams, filter_sampled_documents, resample
from hamsift.runtime import create_local_df, session_setting
from tests.helpers import assert_same_rows, get_shuffle_stats, read_table_rows
from tests.llm.corpora import ODD_TEXTS, documents, random_words, with_clashing_columns


def reference_sample(rows, target, percent, features, min_words, seed):
    """Compute each row's ID, word count, feature count, weight, score and rank in pure Python."""

    def tokenize(text):
        lowered = (text or "").encode().lower().decode()
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def hash_ngrams(text):
        words = tokenize(text)
        sizes = range(features.min_words, features.max_words + 1)
        ngrams = (
            words[start : start + n]
            for n in sizes
            for start in range(len(words) - n + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % features.n_buckets
            for ngram in ngrams
        ]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    n_source = source_counts.total() + features.n_buckets
    n_target = target_counts.total() + features.n_buckets
    scored = []
    for doc_id, text in rows:
        ratios = [
            (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            for b in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        id_hash = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            [doc_id, len(tokenize(text)), len(ratios), weight, weight + noise, None]
        )

    eligible = sorted(
        (row for row in scored if row[1] >= min_words), key=lambda r: (-r[4], r[0])
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[5] = rank
    return scored


@pytest.mark.parametrize(
    "features",
    [HashedNgrams(1, 1, 256), HashedNgrams(1, 3), HashedNgrams(2, 2, 100_000)],
    ids=str,
)
def test_resample_matches_reference(spark, many_tasks, features):
    rng = random.Random(1)
    parts = [*"aAzZ09/:@[`{\x7f\x00 \n-_éÉİ\xa0😀", "  ", "word"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(120)]
    rows = [*enumerate([*texts, *ODD_TEXTS], start=-5), *enumerate(texts[:9], start=-5)]
    docs = create_local_df(
        spark, [*rows, (None, "nameless")], "doc_id long, text string"
    )
    target = [*texts[:4], None, "", "word word é"]

    input_dfs = map(with_clashing_columns, [docs, documents(spark, target)])
    sample = resample(*input_dfs, 35, features, min_words=3, seed=7)

    assert_same_rows(sample, reference_sample(rows, target, 35, features, 3, 7))


def test_score_tie_at_cutoff_selects_smaller_id(spark):
    rows = [(doc_id, "same") for doc_id in range(5000)]
    features = HashedNgrams()
    ranked = sorted(
        reference_sample(rows, [], 100, features, 1, 0), key=lambda row: row[5]
    )
    percent = next(
        p for p in range(1, 100) if ranked[50 * p - 1][4] == ranked[50 * p][4]
    )

    sample = resample(
        documents(spark, ["same"] * 5000), documents(spark, []), percent, min_words=1
    )

    assert_same_rows(sample, reference_sample(rows, [], percent, features, 1, 0))


def test_samples_documents_similar_to_target_and_preserves_columns(spark):
    rng = random.Random(2)

    def make_text(suffix):
        return " ".join(word[:2] + suffix for word in random_words(rng, 60))

    texts = [make_text("x" if i % 10 == 0 else "") for i in range(1000)]
    docs = with_clashing_columns(documents(spark, texts))
    target = documents(spark, [make_text("x") for _ in range(1000)])

    sampled_docs = filter_sampled_documents(docs, resample(docs, target, 5))

    assert sampled_docs.columns == docs.columns
    matches_target = [row.doc_id % 10 == 0 for row in sampled_docs.collect()]
    assert len(matches_target) == 50
    assert sum(matches_target) >= 45


def test_large_sample_shuffles_few_unsampled_documents(spark):
    rows = [(i, f"text {i}") for i in range(5000)] + [(0, None), (None, "nameless")]
    docs = with_clashing_columns(
        create_local_df(spark, rows, "doc_id int, text string")
    )
    sample = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id % 10 = 0, id + 1, NULL) AS rank"
    )

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        sampled_docs = filter_sampled_documents(docs, sample, max_broadcast_rows=100)
        actual = sampled_docs.collect()

    assert sampled_docs.dtypes == docs.dtypes
    assert_same_rows([(row.doc_id, row.text) for row in actual], rows[::10])
    assert max(n_rows for _, n_rows in get_shuffle_stats(sampled_docs)) < 600


@pytest.mark.parametrize(
    ("texts", "percent"), [([], 100), (["a", None], 100), (["a " * 20], 99)]
)
def test_samples_nothing_when_too_few_documents_are_eligible(spark, texts, percent):
    sample = resample(documents(spark, texts), documents(spark, ["a"]), percent)
    assert [row.rank for row in sample.collect()] == [None] * len(texts)


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="runs of one word"):
        HashedNgrams(min_words=2, max_words=1)
    with pytest.raises(InputError):
        resample(documents(spark, []), documents(spark, []), 101)


def test_hashed_ngrams_unpickles_without_hamsift_installed(folder):
    script = "import pickle, sys; sys.modules['hamsift'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(HashedNgrams())
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=folder, check=True
    )


def test_importance_sample_query_matches_reference(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]
    target = [row["text"] for row in read_table_rows(small_tables, "benchmark")]
    expected = reference_sample(rows, target, 10, HashedNgrams(1, 1, 10_000), 20, 2024)
    without_word_count = [(doc_id, *rest) for doc_id, _, *rest in expected]
    assert_same_rows(queries.importance_sample(spark, small_tables), without_word_count)
