"""Query plans for training classifiers on ``labeled_sms``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.jobs import classify
from hamsift.jobs.intake import audit_corpus
from hamsift.operators import experiments
from hamsift.operators.hashing import fit_hashed_classifier, score_hashed
from hamsift.operators.naive_bayes import fit_naive_bayes
from hamsift.operators.scoring import Scorer, with_prediction
from hamsift.operators.traffic import distinct_messages
from hamsift.operators.training import Corpus, FitSettings
from hamsift.plans import inputs, sql
from hamsift.runtime import new_work_dir
from hamsift.sources.models import LinearModels
from hamsift.sources.tables import read_table, read_texts


def _train_and_describe(
    spark: SparkSession, sf_dir: str, settings: FitSettings
) -> DataFrame:
    messages = inputs.split_messages(spark, sf_dir)
    fit, corpus = classify.train_classifier(
        messages, new_work_dir(spark, "model"), settings
    )
    return classify.describe_fit(fit, corpus)


def _filter_test_rows(messages: DataFrame) -> DataFrame:
    return messages.filter(~F.col("is_training"))


def _select_predictions(scored: DataFrame) -> DataFrame:
    return with_prediction(scored).select("sms_id", "target", "margin", "prediction")


def train_logistic_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the classifier with no intercept or regularization; return one row per word."""
    return _train_and_describe(spark, sf_dir, FitSettings()).select(
        "word",
        "term_index",
        "weight",
        "n_train",
        F.col("objective").alias("train_log_loss"),
    )


def train_ridge_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the classifier with an intercept and L2 regularization."""
    return _train_and_describe(spark, sf_dir, FitSettings.ridge()).drop("term_index")


def train_sparse_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the classifier with L1 regularization, and save the words with nonzero weights."""
    return _train_and_describe(spark, sf_dir, FitSettings.sparse()).drop("term_index")


def predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the default classifier, then reload it and score the raw test messages."""
    messages = inputs.split_messages(spark, sf_dir)
    path = new_work_dir(spark, "model")
    classify.train_classifier(messages, path)
    return _select_predictions(
        Scorer(LinearModels.load(spark, path)).score(_filter_test_rows(messages))
    )


def train_hashed_bigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a classifier on hashed unigrams and bigrams, and score the test set."""
    messages = inputs.split_messages(spark, sf_dir)
    model = fit_hashed_classifier(messages.filter("is_training"))
    model.save(new_work_dir(spark, "hashed-model"))
    return _select_predictions(score_hashed(model, _filter_test_rows(messages)))


def naive_bayes_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit naive Bayes on the training set and score the test set."""
    messages = inputs.split_messages(spark, sf_dir)
    return _select_predictions(
        Scorer(fit_naive_bayes(messages)).score(_filter_test_rows(messages))
    )


NAIVE_BAYES_BASELINE_SQL = f"""
WITH messages AS (SELECT sms_id, {sql.TARGET} AS target, {sql.is_training("sms_id")} AS training
                  FROM labeled_sms),
words AS (SELECT sms_id, word FROM {sql.LABELED_WORDS}),
weights AS (SELECT word, ln((spam / sum(spam) OVER ()) / (ham / sum(ham) OVER ())) AS weight
            FROM (SELECT word, count(*) FILTER (training AND target = 1) + 1 AS spam,
                         count(*) FILTER (training AND target = 0) + 1 AS ham
                  FROM words JOIN messages USING (sms_id) GROUP BY word HAVING count(*) >= 136)),
prior AS (SELECT ln((count(*) FILTER (target = 1) + 1) / (count(*) FILTER (target = 0) + 1))
          FROM messages WHERE training)
SELECT *, (margin > 0)::INT AS prediction
FROM (SELECT sms_id, target, (FROM prior) + coalesce(sum(weight), 0) AS margin
      FROM messages LEFT JOIN words USING (sms_id) LEFT JOIN weights USING (word)
      WHERE NOT training GROUP BY sms_id, target)"""


def cross_validate_penalty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Choose the ridge penalty by three-fold cross-validation, and save the refitted model."""
    losses, model = experiments.cross_validate(
        inputs.split_messages(spark, sf_dir), "sms_id"
    )
    model.save(new_work_dir(spark, "model"))
    return losses


def learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the test loss for increasing training set sizes."""
    return experiments.compute_learning_curve(
        inputs.split_messages(spark, sf_dir), "sms_id"
    )


def cleaning_rule_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return vocabulary size and ridge model test loss with each cleaning rule omitted in turn."""
    return experiments.ablate_cleaning_rules(inputs.split_messages(spark, sf_dir))


def compare_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the main classifier with an SVM, a random forest and boosted trees.

    Returns each model's confusion matrix and rates on the test set.
    """
    corpus = Corpus.from_messages(inputs.split_messages(spark, sf_dir))
    return experiments.compare_model_families(corpus)


def self_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Self-train on unlabelled messages, save the model and return test results per iteration."""
    unlabeled = distinct_messages(read_table(spark, sf_dir, "incoming_sms"), "sms_text")
    results, model = experiments.self_train(
        inputs.split_messages(spark, sf_dir), unlabeled
    )
    model.save(new_work_dir(spark, "model"))
    return results


def retrain_from_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain with reported messages, and publish the model if it outperforms the standard one."""
    return classify.retrain_from_reports(
        read_texts(spark, sf_dir, "labeled_sms"),
        read_table(spark, sf_dir, "incoming_sms"),
        read_table(spark, sf_dir, "label_reports"),
        LinearModels.from_tables(spark, sf_dir),
        new_work_dir(spark, "published-models"),
    )


def audit_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each message's leave-one-out margin and flag likely label errors.

    Flagged messages are quarantined for review, and the rest are written as a training corpus.
    """
    work_dir = new_work_dir(spark, "label-audit")
    messages = read_texts(spark, sf_dir, "labeled_sms")
    audited = audit_corpus(messages, f"{work_dir}/corpus", f"{work_dir}/quarantine")
    return audited.select("sms_id", "target", "margin", "suspect")


AUDIT_LABELS_SQL = f"""
WITH uses AS (SELECT sms_id, {sql.TARGET} AS target, word, count(*) AS tf
              FROM {sql.LABELED_WORDS} GROUP BY ALL),
others AS (
    SELECT sms_id, tf, (SELECT count(DISTINCT word) FROM uses) AS n_words,
           sum(tf * target) OVER (PARTITION BY word) - tf * target AS in_spam,
           sum(tf * (1 - target)) OVER (PARTITION BY word) - tf * (1 - target) AS in_ham,
           sum(tf * target) OVER () - sum(tf * target) OVER own AS spam_tokens,
           sum(tf * (1 - target)) OVER () - sum(tf * (1 - target)) OVER own AS ham_tokens
    FROM uses WINDOW own AS (PARTITION BY sms_id)),
evidence AS (
    SELECT sms_id, sum(tf * ln((in_spam + 1) / (spam_tokens + n_words)
                               / ((in_ham + 1) / (ham_tokens + n_words)))) AS total
    FROM others GROUP BY sms_id)
SELECT sms_id, target,
       ln((sum(target) OVER () - target + 1) / (sum(1 - target) OVER () - (1 - target) + 1))
           + coalesce(total, 0) AS margin,
       if(target = 0, margin > ln(99), margin < -ln(99)) AS suspect
FROM (SELECT sms_id, {sql.TARGET} AS target FROM labeled_sms) LEFT JOIN evidence USING (sms_id)"""
