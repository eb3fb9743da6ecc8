"""Queries that score and evaluate the supplied models on ``labeled_sms``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.operators import evaluation, ranking
from hamsift.operators.calibration import calibrate
from hamsift.operators.scoring import with_prediction
from hamsift.plans import inputs, sql


def _score_with_standard_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inputs.standard_scorer(spark, sf_dir).score(
        inputs.split_messages(spark, sf_dir)
    )


def _score_with_all_models(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, list[str]]:
    """Score the messages with every model and return the scored rows and the model names."""
    scorer = inputs.all_models_scorer(spark, sf_dir)
    return scorer.score(inputs.split_messages(spark, sf_dir)), scorer.names


def score_with_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the standard model's margin and prediction for each message."""
    scored = with_prediction(_score_with_standard_model(spark, sf_dir))
    return scored.select("sms_id", "target", "margin", "prediction")


SCORE_WITH_WEIGHTS_SQL = f"""
SELECT sms_id, target, margin, (margin > 0)::INT AS prediction
FROM {sql.SCORED_LABELED} WHERE model_name = 'standard'"""


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four confusion matrix counts for each model."""
    return evaluation.confusion_cells(
        evaluation.summarize_models(*_score_with_all_models(spark, sf_dir))
    )


CONFUSION_MATRIX_SQL = f"""
SELECT model_name, actual, predicted, count(sms_id) AS n
FROM (SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
      FROM supplied_models)
LEFT JOIN (SELECT *, target AS actual, (margin > 0)::INT AS predicted FROM {sql.SCORED_LABELED})
    USING (model_name, actual, predicted)
GROUP BY ALL"""


def error_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's true and false positive rates and accuracy, per feed and overall."""
    return evaluation.rates_by_segment(
        *_score_with_all_models(spark, sf_dir), segment="feed"
    )


ERROR_RATES_SQL = f"""
SELECT model_name, if(grouping(feed) = 1, '(all)', coalesce(feed, '(none)')) AS feed,
       count(*) FILTER (target = 0) AS n_ham, count(*) FILTER (target = 1) AS n_spam,
       avg((margin <= 0)::INT) FILTER (target = 1) AS false_positive_rate,
       avg((margin <= 0)::INT) FILTER (target = 0) AS true_positive_rate,
       avg(((margin > 0)::INT = target)::INT) AS accuracy
FROM {sql.SCORED_LABELED} s GROUP BY model_name, ROLLUP (s.feed)"""


def false_positive_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the test set false positive rate for each model and choice of positive class."""
    return _test_rates(spark, sf_dir).drop("true_positive_rate")


def true_positive_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the test set true positive rate for each model and choice of positive class."""
    return _test_rates(spark, sf_dir).drop("false_positive_rate")


def _test_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    scorer = inputs.all_models_scorer(spark, sf_dir)
    test_df = inputs.split_messages(spark, sf_dir).filter(~F.col("is_training"))
    return evaluation.summarize_models(scorer.score(test_df), scorer.names)


def _test_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.rates_by_positive_class(_test_summaries(spark, sf_dir))


def _test_rate_sql(alias: str, predicate: str) -> str:
    return f"""
        SELECT model_name, positive_class,
               avg(((margin > 0)::INT = positive_class)::INT) FILTER ({predicate}) AS {alias}
        FROM (SELECT *, unnest([0, 1]) AS positive_class FROM {sql.SCORED_LABELED})
        WHERE NOT {sql.is_training("sms_id")} GROUP BY ALL"""


FALSE_POSITIVE_RATE_SQL = _test_rate_sql(
    "false_positive_rate", "target <> positive_class"
)
TRUE_POSITIVE_RATE_SQL = _test_rate_sql("true_positive_rate", "target = positive_class")


def bootstrap_error_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's test set TPR and FPR."""
    return evaluation.bootstrap_rates(_test_summaries(spark, sf_dir))


def compare_model_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the errors of each pair of models using McNemar's test."""
    messages = inputs.split_messages(spark, sf_dir)
    return evaluation.compare_models(messages, inputs.all_models_scorer(spark, sf_dir))


COMPARE_MODEL_PAIRS_SQL = f"""
WITH judged AS (SELECT sms_id, model_name, (margin > 0)::INT = target AS ok
                FROM {sql.SCORED_LABELED})
SELECT a.model_name AS model_a, b.model_name AS model_b,
       count(*) FILTER (a.ok AND b.ok) AS both_right,
       count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right,
       count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
       (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM judged a JOIN judged b ON a.sms_id = b.sms_id AND a.model_name < b.model_name GROUP BY 1, 2"""


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the standard model's ROC curve: TPR and FPR at each decision threshold."""
    return ranking.compute_roc_curve(_score_with_standard_model(spark, sf_dir)).drop(
        "model_name"
    )


ROC_CURVE_SQL = f"""
SELECT DISTINCT step, step / 64 AS cutoff,
       (sum(1 - target) OVER (ORDER BY step))::BIGINT AS n_ham_kept,
       (sum(target) OVER (ORDER BY step))::BIGINT AS n_spam_passed,
       n_ham_kept / nullif(sum(1 - target) OVER (), 0) AS true_positive_rate,
       n_spam_passed / nullif(sum(target) OVER (), 0) AS false_positive_rate
FROM (SELECT target, ceil(margin * 64)::BIGINT AS step FROM ({SCORE_WITH_WEIGHTS_SQL}))"""


def ranking_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, average precision and log loss for each model."""
    return ranking.rate_rankings(*_score_with_all_models(spark, sf_dir))


RANKING_QUALITY_SQL = f"""
SELECT model_name,
       avg((ham_up_to - ham_tied / 2) / nullif(ham, 0)) FILTER (target = 1) AS auc,
       avg(spam_share_from) FILTER (target = 1) AS average_precision,
       avg(greatest(margin * (1 - 2 * target), 0) + ln(1 + exp(-abs(margin)))) AS log_loss
FROM (SELECT model_name, target, margin,
             sum(1 - target) OVER (PARTITION BY model_name ORDER BY margin) AS ham_up_to,
             sum(1 - target) OVER (PARTITION BY model_name, margin) AS ham_tied,
             sum(1 - target) OVER (PARTITION BY model_name) AS ham,
             avg(target) OVER (PARTITION BY model_name ORDER BY margin DESC) AS spam_share_from
      FROM {sql.SCORED_LABELED})
GROUP BY model_name"""


def choose_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select a threshold per model and blocked-ham budget, and count the test rows it blocks."""
    return ranking.choose_cutoffs(*_score_with_all_models(spark, sf_dir))


CHOOSE_CUTOFF_SQL = f"""
WITH scored AS (SELECT *, {sql.is_training("sms_id")} AS training FROM {sql.SCORED_LABELED}),
ham AS (SELECT model_name, margin, count(*) OVER (PARTITION BY model_name) AS total,
               rank() OVER (PARTITION BY model_name ORDER BY margin DESC) - 1 AS blocked
        FROM scored WHERE training AND target = 0),
cutoffs AS (SELECT model_name, budget_per_mille,
                   min(margin) FILTER (1000 * blocked <= budget_per_mille * total) AS cutoff
            FROM (SELECT model_name, unnest([1, 10, 50]) AS budget_per_mille FROM supplied_models)
            LEFT JOIN ham USING (model_name) GROUP BY ALL)
SELECT model_name, budget_per_mille, cutoff,
       count(*) FILTER (NOT training AND margin > cutoff AND target = 0) AS test_ham_blocked,
       count(*) FILTER (NOT training AND margin > cutoff AND target = 1) AS test_spam_blocked
FROM cutoffs LEFT JOIN scored USING (model_name) GROUP BY ALL"""


def calibration_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed spam rate."""
    scored, _ = _score_with_all_models(spark, sf_dir)
    return evaluation.calibration_by_decile(scored)


CALIBRATION_TABLE_SQL = f"""
SELECT model_name, least(floor(10 * probability), 9)::INT AS decile, count(*) AS n_messages,
       sum(target)::BIGINT AS n_spam, avg(target) AS spam_share,
       avg(probability) AS mean_probability
FROM (SELECT *, 1 / (1 + exp(-margin)) AS probability FROM {sql.SCORED_LABELED}) GROUP BY ALL"""


def calibrate_supplied_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calibrate each model's probabilities on this corpus and report the improvement."""
    return calibrate(*_score_with_all_models(spark, sf_dir))


def worst_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the standard model's 100 most confident misclassifications per class."""
    misclassified = evaluation.most_confident_mistakes(
        _score_with_standard_model(spark, sf_dir), "sms_id"
    )
    return misclassified.select("target", "error_rank", "sms_id", "margin", "sms_text")


WORST_ERRORS_SQL = f"""
SELECT target,
       (row_number() OVER (PARTITION BY target ORDER BY abs(margin) DESC, sms_id))::INT
           AS error_rank,
       sms_id, margin, sms_text
FROM {sql.SCORED_LABELED} WHERE model_name = 'standard' AND (margin > 0)::INT <> target
QUALIFY error_rank <= 100"""
