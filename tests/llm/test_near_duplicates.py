import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hamsift.llm import near_duplicates, shingles, tiles
from hamsift.llm.arrays import lengths_to_offsets
from hamsift.llm.components import connected_components
from hamsift.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from hamsift.llm.shingles import map_tfidf_vectors, mix64
from hamsift.llm.weighted_minhash import (
    ConsistentSampler,
    overlap_bounds,
    weighted_jaccard,
)
from hamsift.runtime import checkpoint, create_local_df
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import ODD_TEXTS, documents, random_words, with_clashing_columns


def components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_clusters(texts, threshold):
    words = [(text or "").lower().encode().split() for text in texts]
    counts = [
        Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in words
    ]
    doc_freq = Counter(shingle for doc_counts in counts for shingle in doc_counts)
    idf = {key: 1 + math.log((1 + len(texts)) / (1 + n)) for key, n in doc_freq.items()}
    vectors = [
        {key: n * idf[key] for key, n in doc_counts.items()} for doc_counts in counts
    ]

    def jaccard(left, right):
        overlap = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
        return overlap / (sum(left.values()) + sum(right.values()) - overlap)

    def similarity(a, b):
        return max(jaccard(vectors[a], vectors[b]), jaccard(counts[a], counts[b]))

    pairs = combinations(range(len(texts)), 2)
    return components(
        len(texts), (pair for pair in pairs if similarity(*pair) >= threshold - 1e-9)
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


@pytest.fixture
def work(monkeypatch):
    """Count the shuffled vectors, candidate pairs and verified pairs across all tiles."""
    totals = Counter()

    def compare_and_count(*args):
        results = checkpoint(tiles.compare_in_tiles(*args))
        for row in results.drop("links").collect():
            totals.update(row.asDict())
        return results

    monkeypatch.setattr(near_duplicates, "compare_in_tiles", compare_and_count)
    return totals


def test_clusters_match_brute_force(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(tiles, "MEMBERS_PER_TILE", 4)
    rng = random.Random(1)
    base = random_words(rng, 200)
    passage = random_words(rng, 60)
    chain = [random_words(rng, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    variants = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(60)]
    overlapping = [passage + random_words(rng, rng.randrange(1, 30)) for _ in range(40)]
    resized = [base[:170], base[:120], base * 2]
    word_lists = [
        *variants,
        *variants[:15],
        *chain,
        *overlapping,
        *overlapping[:15],
        *resized,
    ]
    texts = [" ".join(words) for words in word_lists] + [
        "\n".join(base).upper(),
        *ODD_TEXTS,
    ]
    rng.shuffle(texts)

    actual = find_near_duplicates(
        documents(spark, texts), MinHashSettings(block_bytes=20_000)
    )

    expected = brute_force_clusters(texts, 0.8)
    assert_same_rows(
        actual, [(i, label, i == label) for i, label in enumerate(expected)]
    )
    assert 40 < len(set(expected)) < len(set(texts)) - 30


def test_large_cluster_avoids_all_pairs_comparison(spark, work):
    rng = random.Random(2)
    base = random_words(rng, 600)
    texts = [" ".join(apply_random_edits(rng, base, 1)) for _ in range(400)] + [
        " ".join(base)
    ] * 400

    actual = find_near_duplicates(documents(spark, texts))

    assert [row.class_id for row in actual.collect()] == [0] * 800
    assert work["n_candidates"] < 3 * 400


@pytest.mark.parametrize("n_copies", [1, 500])
def test_finds_near_duplicates_regardless_of_exact_duplicate_count(spark, n_copies):
    rng = random.Random(5)
    base = random_words(rng, 400)
    # Eight edits leave at least 356 of 396 shingles, which is a similarity above 0.81.
    similar = [apply_random_edits(rng, base, 8) for _ in range(40)]
    dissimilar = [
        apply_random_edits(rng, base, 30),
        base[:200] + random_words(rng, 200),
        random_words(rng, 400),
    ]
    word_lists = [*dissimilar, *similar, *similar[:10], *[base] * n_copies]

    actual = find_near_duplicates(documents(spark, map(" ".join, word_lists)))

    assert_same_rows(
        actual.drop("kept"), [(i, min(i, 3)) for i in range(len(word_lists))]
    )


def test_finds_duplicate_despite_long_shared_footer(spark):
    rng = random.Random(6)
    footer = random_words(rng, 50)
    bodies = [random_words(rng, 100) for _ in range(100)]
    word_lists = [*(body + footer for body in bodies), bodies[7]]

    actual = find_near_duplicates(documents(spark, map(" ".join, word_lists)))

    assert_same_rows(actual.drop("kept"), enumerate([*range(100), 7]))


def test_templated_texts_match_brute_force_without_repeated_comparisons(
    spark, work, monkeypatch
):
    monkeypatch.setattr(tiles, "MEMBERS_PER_TILE", 64)
    rng = random.Random(3)
    template = [f"{{{i // 20}}}" if i % 20 == 9 else f"w{i}" for i in range(240)]
    texts = [" ".join(template).format(*rng.choices("abcd", k=12)) for _ in range(256)]

    # A band size of 1 makes nearly every pair collide in many LSH buckets.
    settings = MinHashSettings(band_size=1, key_bytes=8)
    actual = find_near_duplicates(documents(spark, texts), settings)

    expected = brute_force_clusters(texts, 0.8)
    assert_same_rows(actual.drop("kept"), enumerate(expected))
    assert set(expected) == {0, 44, 74, 123, 191}
    assert 0.99 * math.comb(256, 2) < work["n_candidates"] <= math.comb(256, 2)
    assert work["n_verified"] < 4 * work["n_vectors"] <= 4 * 2 * 4 * 256


def test_templated_texts_with_few_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MEMBERS_PER_TILE", 64)
    rng = random.Random(3)
    template = [f"{{{i // 20}}}" if i % 20 == 9 else f"w{i}" for i in range(240)]
    texts = [
        " ".join(template).format(*rng.choices("abcdefg", k=12)) for _ in range(256)
    ]

    actual = find_near_duplicates(documents(spark, texts))

    expected = brute_force_clusters(texts, 0.8)
    assert_same_rows(actual.drop("kept"), enumerate(expected))
    assert 200 < len(set(expected)) < 256


def test_overlap_bounds_are_upper_bounds_and_tight_for_equal_weights():
    rng = np.random.default_rng(1)
    dense = (rng.random((30, 5000)) < 0.3) * rng.lognormal(0, 1, 5000).astype(
        np.float32
    )
    dense[20:] *= rng.integers(1, 4, (10, 5000))
    sparse = (
        np.nonzero(dense)[1],
        dense[dense > 0],
        lengths_to_offsets(np.count_nonzero(dense, axis=1)),
    )

    bounds = overlap_bounds(*sparse, np.arange(10), np.arange(10, 30))

    overlaps = np.minimum(dense[:10, None], dense[10:]).sum(axis=2, dtype=float)
    assert (bounds >= overlaps).all()
    assert bounds[:, :10] == pytest.approx(overlaps[:, :10], rel=2e-3)


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    # Each of the five words occurs in two documents, so the weights are equal and the similarity
    # of documents 1 and 2 is exactly 4/5.
    rows = [
        (1, "a b c d e"),
        (1, "a b c d e"),
        (2, "a b c d"),
        (3, "e"),
        (None, "a"),
        (4, None),
    ]
    docs = with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )

    deduplicated = drop_near_duplicates(docs, MinHashSettings(shingle_words=1))

    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "class_id"), [(1, "own"), (3, "own"), (4, "own")]
    )


def test_duplicate_id_keeps_the_text_used_for_comparison(spark):
    rows = [(1, "taken text"), (2, "taken text"), (2, "own text"), (2, "taken  text")]
    docs = create_local_df(spark, rows, "doc_id long, text string").coalesce(1)
    assert_same_rows(drop_near_duplicates(docs), [(1, "taken text"), (2, "own text")])


def test_tfidf_counts_duplicate_ids_once_and_reuses_text_shuffle(spark):
    rows = [(1, "a b")] * 5000 + [(1, "z"), (2, "b c")]
    docs = create_local_df(spark, rows, "doc_id long, text string")

    def sum_weights(vectors):
        totals = np.add.reduceat(
            vectors.weights, vectors.offsets[:-1], dtype=float
        ).round(4)
        return pa.table({"doc_id": vectors.doc_ids, "weight": totals})

    doc_weights = map_tfidf_vectors(docs, 1, sum_weights, "doc_id long, weight double")

    assert_same_rows(
        doc_weights, [(doc_id, round(2 + math.log(3 / 2), 4)) for doc_id in (1, 2)]
    )
    assert "ReusedExchange" in get_physical_plan(doc_weights)


@pytest.mark.parametrize("direct_buckets", [1000, 1], ids=["direct", "relayed"])
def test_document_frequencies_are_aggregated_across_blocks(
    spark, monkeypatch, direct_buckets
):
    monkeypatch.setattr(shingles, "MAX_DIRECT_BUCKETS", direct_buckets)
    rng = random.Random(4)
    word_lists = [random_words(rng, 30) for _ in range(200)]

    def sum_weights(vectors):
        totals = np.add.reduceat(vectors.weights, vectors.offsets[:-1], dtype=float)
        return pa.table({"doc_id": vectors.doc_ids, "weight": totals})

    docs = documents(spark, map(" ".join, word_lists))
    doc_weights = map_tfidf_vectors(
        docs, 1, sum_weights, "doc_id long, weight double", 1000
    )

    doc_freq = Counter(word for words in word_lists for word in set(words))
    expected = [
        sum(1 + math.log(201 / (1 + doc_freq[word])) for word in words)
        for words in word_lists
    ]
    assert dict(doc_weights.collect()) == pytest.approx(dict(enumerate(expected)))


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("n_shingles", [3, 1000])
@pytest.mark.parametrize("spread", [0.2, 1.5])
def test_minhash_collision_rate_approximates_weighted_jaccard(n_shingles, spread):
    rng = np.random.default_rng(n_shingles)
    hashes = np.sort(mix64(np.arange(1, n_shingles + 1, dtype=np.uint64)))
    weights = rng.lognormal(0, 1, n_shingles).astype(np.float32)
    perturbed = (weights * rng.lognormal(0, spread, n_shingles)).astype(np.float32)
    sampler = ConsistentSampler(4000)

    collision_rate = (
        sampler.sample(hashes, weights) == sampler.sample(hashes[1:], perturbed[1:])
    ).mean()

    perturbed[0] = 0
    similarity = (
        np.minimum(weights, perturbed).sum() / np.maximum(weights, perturbed).sum()
    )
    assert weighted_jaccard(
        hashes, weights, hashes[1:], perturbed[1:]
    ) == pytest.approx(similarity)
    assert collision_rate == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize(
    "max_links_per_task", [0, 1000], ids=["distributed", "one_task"]
)
def test_connected_components_of_chains_stars_and_cycles(spark, max_links_per_task):
    chain = random.Random(1).sample(range(16), 16)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((30, leaf) for leaf in range(20, 30)),
    ]
    edges += [(40, 41), (41, 42), (42, 40), (41, 40), (45, 45)]

    actual = connected_components(
        create_local_df(spark, edges, "a long, b long"), max_links_per_task
    )

    node_labels = enumerate(components(50, edges))
    assert_same_rows(
        actual, [(node, label) for node, label in node_labels if node != label]
    )
