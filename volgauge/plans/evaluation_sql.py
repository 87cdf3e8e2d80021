"""DuckDB reference SQL for the queries in ``evaluation``."""

_LABELLED_PREDICTIONS = (
    "SELECT * FROM model_scores WHERE regime IS NOT NULL AND prediction IS NOT NULL"
)


def class_report_sql(predictions_sql: str, keys: str) -> str:
    """Build SQL for precision, recall, F1 and their underlying counts per group and label."""
    return f"""
    WITH judged AS MATERIALIZED ({predictions_sql}),
    labels AS (SELECT {keys}, regime AS label FROM judged UNION SELECT {keys}, prediction FROM judged),
    counts AS (
        SELECT {keys}, label, count(*) FILTER (regime = label) AS support,
               count(*) FILTER (prediction = label) AS predicted_rows,
               count(*) FILTER (regime = label AND prediction = label) AS hits
        FROM labels JOIN judged USING ({keys}) GROUP BY ALL),
    rates AS (
        SELECT *, coalesce(hits / nullif(predicted_rows, 0), 0) AS "precision",
               coalesce(hits / nullif(support, 0), 0) AS recall FROM counts)
    SELECT *, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1 FROM rates"""


CONFUSION_COUNTS = f"""
WITH judged AS ({_LABELLED_PREDICTIONS}),
labels AS (SELECT run_id, regime AS label FROM judged UNION SELECT run_id, prediction FROM judged),
grid AS (SELECT run_id, a.label AS regime, b.label AS prediction FROM labels a JOIN labels b USING (run_id))
SELECT run_id, regime AS actual, prediction AS predicted, count(score_id) AS row_count
FROM grid LEFT JOIN judged USING (run_id, regime, prediction) GROUP BY ALL"""

CLASS_REPORTS = f'SELECT run_id, label, "precision", recall, f1, support FROM ({class_report_sql(_LABELLED_PREDICTIONS, "run_id")})'

REPORT_SUMMARIES = f"""
SELECT run_id, sum(support)::BIGINT AS support, sum(hits) / sum(support) AS accuracy,
       avg("precision") AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro,
       sum("precision" * support) / sum(support) AS precision_weighted,
       sum(recall * support) / sum(support) AS recall_weighted, sum(f1 * support) / sum(support) AS f1_weighted
FROM ({class_report_sql(_LABELLED_PREDICTIONS, "run_id")}) GROUP BY run_id"""

TICKER_SCORECARDS = f"""
SELECT run_id, ticker, sum(support)::BIGINT AS row_count, sum(hits) / sum(support) AS accuracy, avg(f1) AS f1_macro,
       max(support) / sum(support) AS majority_share
FROM ({class_report_sql(_LABELLED_PREDICTIONS, "run_id, ticker")}) GROUP BY run_id, ticker"""

CLASS_SCORES = """
SELECT run_id, date, label::INTEGER AS label, probability[label + 1] AS score, regime = label AS positive, probability
FROM (SELECT *, unnest(range(class_count)) AS label FROM model_scores JOIN model_runs USING (run_id))
WHERE regime BETWEEN 0 AND class_count - 1 AND len(probability) = class_count
  AND len(list_filter(probability, lambda p: isfinite(p))) = class_count"""

_CLASS_AUC = f"""
WITH ranked AS (
    SELECT *, (rank() OVER scores + count(*) OVER scores) / 2 AS mean_rank
    FROM ({CLASS_SCORES}) WINDOW scores AS (PARTITION BY run_id, label ORDER BY score))
SELECT run_id, class_count, label, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
       (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT run_id, class_count, unnest(range(class_count))::INTEGER AS label FROM model_runs)
LEFT JOIN ranked USING (run_id, label) GROUP BY run_id, class_count, label"""

BINARY_AUC = f"SELECT run_id, positives, negatives, auc FROM ({_CLASS_AUC}) WHERE class_count = 2 AND label = 1"

ONE_VS_REST_AUC = f"""
SELECT run_id, label, positives, negatives, auc,
       CASE WHEN count(auc) OVER run = class_count THEN avg(auc) OVER run END AS macro_auc
FROM ({_CLASS_AUC}) WHERE class_count > 2 WINDOW run AS (PARTITION BY run_id)"""

CALIBRATION = f"""
SELECT run_id, label, least(floor(10 * score), 9)::INTEGER AS bin, count(*) AS row_count,
       avg(score) AS mean_probability, avg(positive::INTEGER) AS observed_share
FROM ({CLASS_SCORES}) WHERE list_min(probability) >= 0 AND list_max(probability) <= 1 GROUP BY ALL"""

MODEL_COMPARISONS = """
WITH verdicts AS (
    SELECT *, prediction = regime AS hit
    FROM (SELECT * FROM model_scores QUALIFY score_id = max(score_id) OVER (PARTITION BY run_id, ticker, date))
    JOIN model_runs USING (run_id) WHERE regime IS NOT NULL AND prediction IS NOT NULL)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_rows, count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right, count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong, avg((a.prediction = b.prediction)::INTEGER) AS agreement
FROM verdicts a JOIN verdicts b USING (ticker, date, class_count, horizon) WHERE a.run_id < b.run_id GROUP BY 1, 2"""

RUN_DOCUMENTS = f"""
WITH matrices AS (
    SELECT run_id, list(counts ORDER BY actual) AS confusion_matrix
    FROM (SELECT run_id, actual, list(row_count ORDER BY predicted) AS counts FROM ({CONFUSION_COUNTS}) GROUP BY ALL)
    GROUP BY run_id),
areas AS (
    SELECT run_id, auc FROM ({BINARY_AUC}) UNION ALL SELECT run_id, macro_auc FROM ({ONE_VS_REST_AUC}) WHERE label = 0)
SELECT run_id, model, support AS test_size, accuracy, f1_macro, auc AS roc_auc,
       range(class_count)::VARCHAR[] AS classes, confusion_matrix
FROM model_runs JOIN ({REPORT_SUMMARIES}) USING (run_id) JOIN matrices USING (run_id) LEFT JOIN areas USING (run_id)"""
