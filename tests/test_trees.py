"""Check tree ensembles trained on sparse counts against MLlib. All counts are synthetic."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from hamsift.functions.vectors import sparse_vector
from hamsift.operators import trees
from hamsift.operators.experiments import compare_model_families
from hamsift.operators.training import Corpus
from hamsift.operators.vocabulary import Vocabulary
from hamsift.runtime import checkpoint, create_local_df
from tests.helpers import assert_same_rows


def make_examples(spark, n_words, rows):
    schema = "id int, words array<int>, counts array<double>, target int, n bigint"
    vector = sparse_vector(n_words, F.col("words"), F.col("counts")).alias("features")
    df = create_local_df(spark, rows, schema).coalesce(2)
    return checkpoint(df.select("id", vector, "target", "n"))


@pytest.fixture(scope="module")
def noisy(spark):
    rng = np.random.default_rng(1)
    counts = np.minimum(rng.poisson(0.6, (1500, 16)), 4)
    is_spam = (counts[:, 3] > 1) | ((counts[:, 15] > 0) & (counts[:, 7] == 0))
    targets = is_spam ^ (rng.random(1500) < 0.1)
    rows = [
        (
            i,
            np.flatnonzero(vector).tolist(),
            vector[vector > 0].tolist(),
            int(target),
            1 + i % 5,
        )
        for i, (vector, target) in enumerate(zip(counts, targets, strict=True))
    ]
    return make_examples(spark, 16, rows)


def test_boosted_tree_predictions_match_mllib(noisy):
    params = {"maxIter": 4, "maxDepth": 3, "stepSize": 0.3, "maxBins": trees.N_BINS}
    mllib_model = GBTClassifier(labelCol="target", weightCol="n", **params).fit(noisy)

    model = trees.fit_boosted_trees(noisy, 16, 4, 3, 0.3)

    assert_same_rows(
        *(m.transform(noisy).select("id", "prediction") for m in (model, mllib_model))
    )
    leaf_values_df = (
        mllib_model.trees[-1].transform(noisy).select("prediction").distinct()
    )
    assert_same_rows(zip(model.trees[-1].values), leaf_values_df)


def test_random_forest_accuracy_is_comparable_to_mllib(noisy):
    train_df = noisy.filter("id < 1000")
    test_df = noisy.filter("id >= 1000")
    params = {"numTrees": 30, "maxDepth": 8, "seed": 1, "maxBins": trees.N_BINS}
    mllib_model = RandomForestClassifier(
        labelCol="target", weightCol="n", **params
    ).fit(train_df)

    model = trees.fit_forest(train_df, 16, 30, 8, seed=1)

    correct_df, mllib_correct_df = (
        m.transform(test_df).filter("prediction = target") for m in (model, mllib_model)
    )
    assert correct_df.count() >= mllib_correct_df.count() - 10 > 400


def test_multi_pass_forest_matches_single_pass(noisy, monkeypatch):
    single_pass_model = trees.fit_forest(noisy, 16, 2, 3, seed=1)
    monkeypatch.setattr(trees, "MAX_CANDIDATES", 8)
    assert trees.fit_forest(noisy, 16, 2, 3, seed=1) == single_pass_model


def test_wide_corpus_comparison_uses_all_features_without_densifying(
    spark, monkeypatch
):
    for dense_estimator in GBTClassifier, RandomForestClassifier:
        monkeypatch.setattr(
            dense_estimator, "fit", lambda *_: pytest.fail("The rows were made dense.")
        )
    # Only the last of the 6,000 features identifies spam.
    patterns = [([0], [1.0], 0), ([0, 5999], [1.0, 9.0], 1)]
    df = make_examples(spark, 6000, [(i, *patterns[i % 2], 1) for i in range(6100)])
    corpus = Corpus(
        Vocabulary(None, 6000, None), df.withColumn("is_training", df.id < 6000)
    )

    results = compare_model_families(corpus).collect()

    assert [row.n00 + row.n01 + row.n10 + row.n11 for row in results] == [100] * 4
    assert {row.classifier for row in results if row.accuracy < 1} <= {"random_forest"}
