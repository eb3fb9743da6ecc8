"""Check fitted models against exact reference solutions computed with NumPy."""

import math
import operator

import numpy as np
import pytest
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from hamsift.errors import (
    EmptyVocabularyError,
    InputError,
    MissingClassError,
    TooLargeError,
)
from hamsift.functions.vectors import sparse_vector
from hamsift.jobs import classify
from hamsift.operators.experiments import compare_model_families, self_train
from hamsift.operators.hashing import fit_hashed_classifier, score_hashed
from hamsift.operators.newton import fit_with_errors
from hamsift.operators.scoring import Scorer
from hamsift.operators.training import Corpus, FitSettings, fit_logistic
from hamsift.operators.vocabulary import Vocabulary
from hamsift.plans import collections, evaluation, inputs, labeled_files, sql, training
from hamsift.plans.traffic import RESOLVE_REPORTED_LABELS_SQL
from hamsift.runtime import checkpoint, create_local_df
from hamsift.sources.models import LinearModels
from hamsift.sources.store import TableStore
from hamsift.sources.tables import read_table
from tests import brute_force
from tests.brute_force import Dataset
from tests.helpers import make_linear_model, run_sql, read_table_rows


@pytest.fixture(scope="module")
def small(small_tables):
    return Dataset.of(read_table_rows(small_tables, "labeled_sms"), "sms_id")


@pytest.fixture(scope="module")
def awkward(awkward_tables):
    return Dataset.of(read_table_rows(awkward_tables, "labeled_sms"), "sms_id")


def examples(spark, *rows):
    vector_rows = [(Vectors.dense(features), target, n) for features, target, n in rows]
    return spark.createDataFrame(vector_rows, ["features", "target", "n"]).coalesce(1)


def make_sparse_examples(spark, n_features, rows):
    """Build sparse binary examples from rows of nonzero indices, ``target`` and ``n``."""
    df = create_local_df(
        spark, rows, "positions array<int>, target int, n bigint"
    ).coalesce(1)
    ones = F.array_repeat(F.lit(1.0), F.size("positions"))
    vector = sparse_vector(n_features, F.col("positions"), ones).alias("features")
    return checkpoint(df.select(vector, "target", "n"))


def extract_weights(rows, dataset):
    weight_by_word = {row.word: row.weight for row in rows}
    assert sorted(weight_by_word) == sorted(["(intercept)", *dataset.words])
    return np.array([weight_by_word[word] for word in ["(intercept)", *dataset.words]])


def test_default_fit_finds_known_optimum(spark):
    train_df = examples(
        spark, ([1, 0], 1, 3), ([1, 0], 0, 1), ([0, 1], 1, 1), ([0, 1], 0, 3)
    )
    fit = fit_logistic(train_df, 2)
    assert fit.weights == pytest.approx([math.log(3), -math.log(3)], abs=1e-2)
    assert (fit.intercept, fit.n_train) == (0, 8)


def test_constant_feature_acts_as_intercept(spark):
    fit = fit_logistic(examples(spark, ([1], 1, 1), ([1], 0, 9)), 1)
    assert fit.weights[0] == pytest.approx(-math.log(9), abs=1e-2)


def test_training_rejects_invalid_inputs(spark, awkward_tables, folder):
    ham_only_df = examples(spark, ([1], 0, 5))
    with pytest.raises(MissingClassError, match="5 ham and 0 spam"):
        fit_logistic(ham_only_df, 1, FitSettings.ridge())
    with pytest.raises(MissingClassError):
        fit_logistic(ham_only_df.limit(0), 1)
    with pytest.raises(TooLargeError):
        fit_logistic(ham_only_df, 6, FitSettings(max_features=5))
    messages_df = inputs.split_messages(spark, awkward_tables)
    with pytest.raises(EmptyVocabularyError):
        classify.train_classifier(messages_df, folder, min_count=10**9)


def test_default_fit_approaches_minimum_loss(spark, small_tables, small):
    rows = (
        training.train_logistic_regression(spark, small_tables)
        .orderBy("term_index")
        .collect()
    )
    loss = small.mean_loss(np.array([0, *(row.weight for row in rows)]), small.training)

    assert [row.word for row in rows] == small.words
    assert rows[0].n_train == small.training.sum()
    assert rows[0].train_log_loss == pytest.approx(loss)
    assert loss - brute_force.fit_unpenalised(*small.part(small.training))[1] < 0.005


def test_predictions_match_a_converged_fit(spark, small_tables, small):
    weights, _ = brute_force.fit_unpenalised(*small.part(small.training))
    is_test = ~small.training
    rows_by_id = {
        row.sms_id: row for row in training.predict(spark, small_tables).collect()
    }

    assert sorted(rows_by_id) == sorted(small.keys[is_test])
    predictions = np.array([rows_by_id[key].prediction for key in small.keys[is_test]])
    assert (predictions == (small.features[is_test] @ weights > 0)).mean() >= 0.98


def test_loaded_model_matches_fitted_model_on_raw_text(
    spark, awkward_tables, awkward, folder
):
    messages_df = inputs.split_messages(spark, awkward_tables)
    fit, _ = classify.train_classifier(messages_df, folder, FitSettings.sparse(0.05))
    weights = fit.weights

    loaded = LinearModels.load(spark, folder)
    margins = dict(
        Scorer(loaded).score(messages_df).select("sms_id", "margin").collect()
    )

    assert loaded.weights.count() == np.count_nonzero(weights) < len(weights)
    expected = awkward.features @ weights + fit.intercept
    assert [margins[key] for key in awkward.keys] == pytest.approx(expected)


def test_ridge_fit_finds_unique_minimiser(spark, small_tables, small):
    rows = training.train_ridge_model(spark, small_tables).collect()
    expected, min_objective = brute_force.ridge(*small.part(small.training), 0.01)

    assert extract_weights(rows, small) == pytest.approx(expected, abs=1e-3)
    assert rows[0].objective == pytest.approx(min_objective, rel=1e-7)


def test_sparse_fit_satisfies_optimality_conditions(spark, small_tables, small):
    rows = training.train_sparse_model(spark, small_tables).collect()
    weights = extract_weights(rows, small)
    features, targets = small.part(small.training)
    design = brute_force.add_intercept_column(features)
    gradient = (
        design.T
        @ (brute_force.probabilities(design @ weights) - targets)
        / len(targets)
    )
    is_zero = weights == 0

    assert is_zero.any()
    assert abs(gradient[is_zero]).max() < 0.002 + 1e-4
    l1_gradient = 0.002 * np.sign([0, *weights[1:]])
    assert abs(gradient + l1_gradient)[~is_zero].max() < 1e-4
    penalty = 0.002 * abs(weights[1:]).sum()
    assert rows[0].objective == pytest.approx(
        small.mean_loss(weights, small.training) + penalty
    )


@pytest.fixture(scope="module")
def wide(spark):
    """Return examples with 3,000 informative features and their mean-loss gradient function."""
    rng = np.random.default_rng(1)
    first_indices = np.tile(np.arange(3000), 3)
    pairs = np.sort(
        np.column_stack(
            [first_indices, (first_indices + rng.integers(1, 3000, 9000)) % 3000]
        )
    )
    n_spam = np.rint(
        100 * brute_force.probabilities(rng.choice([-1, 1], 3000)[pairs].sum(1))
    )
    pair_counts = zip(pairs.tolist(), n_spam.astype(int).tolist(), strict=True)
    rows = [
        row for pair, n in pair_counts for row in ((pair, 1, n), (pair, 0, 100 - n))
    ]

    def compute_gradient(fit):
        expected = 100 * brute_force.probabilities(
            fit.intercept + fit.weights[pairs].sum(1)
        )
        return np.bincount(pairs.ravel(), np.repeat(expected - n_spam, 2)) / 900_000

    return make_sparse_examples(spark, 3000, rows), compute_gradient


def test_sparse_fit_supports_thousands_of_nonzero_weights(wide):
    train_df, compute_gradient = wide
    fit = fit_logistic(train_df, 3000, FitSettings.sparse(2e-5))

    assert np.count_nonzero(fit.weights) > 2500
    assert (
        abs(compute_gradient(fit) + 2e-5 * np.sign(fit.weights))[fit.weights != 0].max()
        < 2e-6
    )
    assert abs(compute_gradient(fit)).max() < 2.2e-5


def test_preconditioning_preserves_optimum_for_large_vocabulary(wide):
    train_df, compute_gradient = wide
    fit = fit_logistic(train_df, 3000, FitSettings.ridge(1e-4))
    assert (
        abs(compute_gradient(fit) / 1e-4 + fit.weights).max()
        < 0.02
        < abs(fit.weights).mean() / 10
    )


def test_cleaning_rule_ablation(spark, awkward_tables, awkward):
    rows = training.cleaning_rule_ablation(spark, awkward_tables).collect()
    texts = [row["sms_text"] for row in read_table_rows(awkward_tables, "labeled_sms")]

    assert [row.left_out for row in rows] == ["none", *sql.CLEANING_RULES]
    for rule_index, row in enumerate(rows, start=-1):
        cleaned = [
            text and brute_force.clean(text, left_out=rule_index) for text in texts
        ]
        documents = [[] if text is None else text.split(" ") for text in cleaned]
        counts = brute_force.count_matrix(
            documents, brute_force.frequent_words(documents)
        )
        is_training = awkward.training
        weights, _ = brute_force.ridge(
            counts[is_training], awkward.targets[is_training], 0.01
        )
        losses = brute_force.log_losses(
            brute_force.add_intercept_column(counts) @ weights, awkward.targets
        )
        n_changed = sum(map(operator.ne, documents, awkward.documents))
        assert (row.n_changed, row.n_words) == (n_changed, counts.shape[1])
        assert row.test_log_loss == pytest.approx(
            losses[~awkward.training].mean(), rel=1e-3
        )


def test_classify_and_compare_evaluates_both_models_on_same_test_set(
    spark, small_tables
):
    columns, lines = run_sql(small_tables, f"FROM {sql.VALID_LINES}")
    data = Dataset.of(
        [dict(zip(columns, line, strict=True)) for line in lines], "raw_line"
    )
    _, standard_model_rows = run_sql(
        small_tables,
        """SELECT word, weight, intercept FROM model_weights JOIN supplied_models USING (model_name)
           WHERE model_name = 'standard' AND weight IS NOT NULL""",
    )
    words, weights, intercepts = zip(*standard_model_rows, strict=True)
    is_test = ~data.training

    def compute_confusion_matrix(margins):
        return np.bincount((2 * data.targets + (margins > 0))[is_test], minlength=4)

    supplied_counts = compute_confusion_matrix(
        brute_force.count_matrix(data.documents, words) @ weights + intercepts[0]
    )
    trained_counts = compute_confusion_matrix(
        data.features @ brute_force.fit_unpenalised(*data.part(data.training))[0]
    )

    rows = labeled_files.classify_and_compare(spark, small_tables).collect()

    assert rows[0][3:] == (data.training.sum(), is_test.sum(), len(data.words))
    rates = [
        supplied_counts[2] / supplied_counts[2:].sum(),
        supplied_counts[0] / supplied_counts[:2].sum(),
    ]
    assert [row.supplied for row in rows] == pytest.approx([*supplied_counts, *rates])
    assert [row.trained for row in rows[:4]] == pytest.approx(
        trained_counts, abs=0.015 * is_test.sum()
    )


def test_classify_and_compare_raises_on_missing_model(spark, awkward_tables, folder):
    missing_model = LinearModels.from_tables(spark, awkward_tables).only("missing")
    corpus = inputs.stage_corpus(spark, awkward_tables, folder)
    with pytest.raises(InputError, match="model"):
        classify.classify_and_compare(spark, corpus, missing_model)


def test_cross_validation(spark, awkward_tables, awkward):
    rows = training.cross_validate_penalty(spark, awkward_tables).collect()

    total_losses = dict.fromkeys((10, 100, 1000), 0)
    for row in rows:
        in_fold = awkward.draws % 3 == row.fold
        is_training = awkward.training & ~in_fold
        is_held_out = awkward.training & in_fold
        weights, _ = brute_force.ridge(
            *awkward.part(is_training), 1 / row.inverse_penalty
        )
        assert row.n_held_out == is_held_out.sum()
        assert row.log_loss == pytest.approx(
            awkward.mean_loss(weights, is_held_out), rel=1e-3
        )
        total_losses[row.inverse_penalty] += row.log_loss
    assert len(rows) == 9
    assert [row.inverse_penalty for row in rows if row.chosen] == [
        min(total_losses, key=total_losses.get)
    ] * 3


def test_learning_curve(spark, awkward_tables, awkward):
    rows = training.learning_curve(spark, awkward_tables).collect()

    assert [row.train_pct for row in rows] == [10, 20, 40, 60]
    for row in rows:
        is_training = awkward.draws / 2**32 < row.train_pct / 100
        weights, _ = brute_force.ridge(*awkward.part(is_training), 0.01)
        losses = [
            awkward.mean_loss(weights, mask)
            for mask in (is_training, ~awkward.training)
        ]
        assert row.n_train == is_training.sum()
        assert [row.train_log_loss, row.test_log_loss] == pytest.approx(
            losses, rel=1e-3
        )


def test_feature_hashing_matches_collision_free_reference(
    spark, awkward_tables, awkward
):
    documents = [
        [*words, *map(" ".join, zip(words, words[1:]))] for words in awkward.documents
    ]
    features = brute_force.count_matrix(
        documents, brute_force.frequent_words(documents, 1)
    )
    is_test = ~awkward.training
    weights, _ = brute_force.ridge(features[~is_test], awkward.targets[~is_test], 0.01)

    result_df = training.train_hashed_bigrams(spark, awkward_tables)

    margins = dict(result_df.select("sms_id", "margin").collect())
    expected = brute_force.add_intercept_column(features[is_test]) @ weights
    assert len(margins) == is_test.sum()
    assert [margins[key] for key in awkward.keys[is_test]] == pytest.approx(
        expected, abs=0.02
    )


def test_saved_hashed_model_scores_raw_text(spark, folder):
    rows = [("win now", 1), ("now win", 0), (None, 0)]
    messages_df = create_local_df(spark, rows, "sms_text string, target int")
    fit_hashed_classifier(messages_df, n_slots=64).save(f"{folder}/model")

    scored_df = score_hashed(
        PipelineModel.load(f"{folder}/model"), messages_df.drop("target")
    )

    assert [(row.sms_text, int(row.margin > 0)) for row in scored_df.collect()] == rows


def test_every_model_family_beats_majority_class_baseline(spark, small_tables, small):
    rows = training.compare_classifiers(spark, small_tables).collect()
    targets = small.targets[~small.training]

    assert len({row.classifier for row in rows}) == 4
    for row in rows:
        assert (row.n00 + row.n01, row.n10 + row.n11) == (
            (targets == 0).sum(),
            targets.sum(),
        )
        assert row.accuracy > 0.92 > (targets == 0).mean()


def test_every_model_family_trains_on_all_features(spark, monkeypatch):
    feature_counts, original_fit = [], Estimator.fit

    def spy_fit(estimator, df):
        model = original_fit(estimator, df)
        feature_counts.append(model.numFeatures)
        return model

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    # Only the last feature identifies the second spam pattern. A random forest samples it too
    # rarely to learn it reliably.
    patterns = [(list(range(300)), 1, 500), ([300], 1, 300), ([], 0, 200)]
    split_col = F.explode(F.lit([True, True, False]))
    examples_df = make_sparse_examples(spark, 301, patterns).withColumn(
        "is_training", split_col
    )

    results = compare_model_families(
        Corpus(Vocabulary(None, 301, None), examples_df)
    ).collect()

    assert feature_counts == [301] * 4
    assert {row.classifier for row in results if row.accuracy < 1} <= {"random_forest"}


@pytest.mark.parametrize("n_ham", [0, 40], ids=["only_spam_adopted", "both_adopted"])
def test_self_training_learns_new_word_from_unlabeled_data(spark, n_ham):
    labeled_rows = [("win prize", 1, True), ("see you", 0, True)] * 50 + [
        ("crypto " * 9, 1, False)
    ]
    messages_df = create_local_df(
        spark,
        labeled_rows + [("", 0, True)] * 5,
        "sms_text string, target int, is_training boolean",
    )
    texts = (
        ["win prize crypto crypto crypto"] * 40 + ["see you"] * n_ham + ["win see"] * 5
    )
    unlabeled_df = create_local_df(spark, zip(texts), "sms_text string")

    results_df, model = self_train(
        messages_df, unlabeled_df, n_iterations=1, min_count=1
    )

    before, after = results_df.orderBy("iteration").collect()
    assert (after.n_added_ham, after.n_added_spam) == (n_ham, 40)
    assert model.weights.filter("word = 'crypto'").first().weight > 0.3
    assert (before.n11, after.n11) == (0, 1)


def test_self_training_pseudo_labels_both_classes_and_maintains_accuracy(
    spark, small_tables, small
):
    baseline, *iterations = (
        training.self_training(spark, small_tables).orderBy("iteration").collect()
    )

    assert baseline[:4] == (0, small.training.sum(), 0, 0)
    assert len(iterations) == 2
    for row in iterations:
        assert row.n_added_ham > row.n_added_spam > 100
        assert row.accuracy > baseline.accuracy - 0.01 > 0.94


def retrain(spark, tables_dir, models, path, reports_df=None):
    labeled_df, deliveries_df = (
        read_table(spark, tables_dir, name) for name in ("labeled_sms", "incoming_sms")
    )
    reports_df = reports_df or read_table(spark, tables_dir, "label_reports")
    return classify.retrain_from_reports(
        labeled_df, deliveries_df, reports_df, models, path
    ).first()


def test_retraining_holds_out_most_recent_days(spark, small_tables, small, folder):
    _, reported_rows = run_sql(
        small_tables,
        f"""SELECT r.sms_text, target,
                   received_day > (SELECT max(received_at)::DATE - 4 FROM incoming_sms)
            FROM ({RESOLVE_REPORTED_LABELS_SQL}) r JOIN {sql.MESSAGES} USING (msg_id)""",
    )
    documents = small.documents + [
        brute_force.tokens(text) for text, _, _ in reported_rows
    ]
    targets = np.array([*small.targets, *(target for _, target, _ in reported_rows)])
    is_held_out = np.array(
        [False] * len(small.targets) + [is_recent for _, _, is_recent in reported_rows]
    )
    words = brute_force.frequent_words(
        [documents[i] for i in np.flatnonzero(~is_held_out)]
    )
    features = brute_force.count_matrix(documents, words)
    weights, min_objective = brute_force.ridge(
        features[~is_held_out], targets[~is_held_out], 0.001
    )
    n_errors = ((brute_force.add_intercept_column(features) @ weights > 0) != targets)[
        is_held_out
    ].sum()
    models = LinearModels.from_tables(spark, small_tables)

    result = retrain(spark, small_tables, models, folder)

    assert result[:3] == ((~is_held_out).sum(), is_held_out.sum(), len(words))
    assert result.objective == pytest.approx(min_objective, rel=1e-6)
    assert abs(result.retrained_errors - n_errors) <= 1
    assert result.published == (result.retrained_errors < result.supplied_errors)
    assert result.published == bool(TableStore(spark, folder).version)


def test_only_a_strictly_better_model_is_published(spark, awkward_tables, folder):
    reports_df = read_table(spark, awkward_tables, "label_reports").withColumn(
        "label", F.lit("spam")
    )
    always_right = make_linear_model(spark, 1.0)
    always_wrong = make_linear_model(spark, -1.0, see=-1.0)

    assert not retrain(
        spark, awkward_tables, always_right, folder, reports_df
    ).published
    assert not TableStore(spark, folder).version

    assert retrain(spark, awkward_tables, always_wrong, folder, reports_df).published
    published = LinearModels.load(spark, folder)
    for df in (published.models, published.weights):
        assert {row.model_name for row in df.collect()} == {"standard", "retrained"}


def test_coefficients_and_standard_errors_of_stored_vectors(spark, small_tables):
    _, valid_rows = run_sql(
        small_tables,
        f"SELECT numbers, {sql.TARGET} FROM {sql.PARSED_DOCS} WHERE len(numbers) = 102",
    )
    features, targets = map(np.array, zip(*valid_rows, strict=True))
    weights, min_objective, covariance = brute_force.minimise_log_loss(
        brute_force.add_intercept_column(features), targets, np.full(103, 0.1)
    )

    rows = collections.fit_stored_vectors(spark, small_tables).collect()

    assert [row.term_index for row in rows] == list(range(-1, 102))
    assert [row.coefficient for row in rows] == pytest.approx(weights, abs=1e-4)
    assert [row.std_error for row in rows] == pytest.approx(
        np.diag(covariance) ** 0.5, rel=1e-4
    )
    assert (rows[0].objective, rows[0].n_docs) == (
        pytest.approx(min_objective),
        len(targets),
    )


def test_positional_weights_map_to_correct_words(spark, awkward_tables, awkward):
    _, words = run_sql(awkward_tables, f"FROM {sql.listed_words('core')} ORDER BY word")
    counts = brute_force.count_matrix(awkward.documents, [word for (word,) in words])
    design = brute_force.add_intercept_column(counts)
    is_test = ~awkward.training
    penalties = np.full(len(words) + 1, 0.1)
    weights, _, _ = brute_force.minimise_log_loss(
        design[~is_test], awkward.targets[~is_test], penalties
    )
    confusion_matrix = np.bincount(
        (2 * awkward.targets + (design @ weights > 0))[is_test], minlength=4
    )

    summary_df = collections.evaluate_exported_fit(spark, awkward_tables)

    assert (
        list(summary_df.select("n00", "n01", "n10", "n11").first())
        == confusion_matrix.tolist()
    )
    assert confusion_matrix.all()


def test_newton_handles_separable_data_outliers_and_empty_groups(spark):
    rows = [
        (0, [1.0], 1, 10**9),
        (0, [-1.0], 0, 10**9),
        (1, [5000.0], 0, 1),
        (1, [0.5], 1, 40),
    ]
    train_df = create_local_df(
        spark, rows, "group int, values array<double>, target int, n bigint"
    )
    train_df = train_df.withColumn("indices", F.lit([0])).coalesce(1)

    separable_fit, outlier_fit, empty_fit = fit_with_errors(
        train_df, 1, 0.05, n_groups=3
    )

    slope = separable_fit.coefficients[1]
    assert 2e9 * brute_force.probabilities(-slope) == pytest.approx(
        0.1 * slope, rel=1e-4
    )
    design = brute_force.add_intercept_column(np.array([5000.0] + [0.5] * 40))
    expected, _, _ = brute_force.minimise_log_loss(
        design, np.array([0] + [1] * 40), np.full(2, 0.1)
    )
    assert outlier_fit.coefficients == pytest.approx(expected, abs=1e-5)
    assert (empty_fit.coefficients.tolist(), empty_fit.n_rows) == ([0, 0], 0)


def test_calibration(spark, awkward_tables):
    _, scored_rows = run_sql(
        awkward_tables,
        f"SELECT model_name, margin, target, {sql.is_training('sms_id')} FROM {sql.SCORED_LABELED}",
    )
    model_names, margins, targets, is_training = map(
        np.array, zip(*scored_rows, strict=True)
    )

    rows = evaluation.calibrate_supplied_models(spark, awkward_tables).collect()

    assert sorted(row.model_name for row in rows) == sorted(set(model_names))
    for row in rows:
        model_mask = model_names == row.model_name
        train_mask = model_mask & is_training
        test_mask = model_mask & ~is_training
        design = brute_force.add_intercept_column(margins[train_mask])
        (intercept, slope), _, _ = brute_force.minimise_log_loss(
            design, targets[train_mask], np.full(2, 0.1)
        )
        loss_before = brute_force.log_losses(
            margins[test_mask], targets[test_mask]
        ).mean()
        loss_after = brute_force.log_losses(
            slope * margins[test_mask] + intercept, targets[test_mask]
        ).mean()
        assert row[1:] == pytest.approx(
            (slope, intercept, loss_before, loss_after), abs=1e-5
        )
