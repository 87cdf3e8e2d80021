"""DuckDB reference SQL for the queries in ``inputs``."""

from volgauge.plans.evaluation_sql import class_report_sql
from volgauge.plans.regimes_sql import (
    IS_TEST,
    IS_TRAIN,
    LABELLED_FEATURES,
    MODEL_TABLE,
    REGIME_EDGES,
)
from volgauge.plans.stages import INPUTS

_INPUT_LIST = ", ".join(INPUTS)

_USABLE_ROWS = f"""
SELECT date, ticker, CASE WHEN {IS_TRAIN} THEN 'train' ELSE 'test' END AS split, {_INPUT_LIST}, regime, fwd_rv_5
FROM ({LABELLED_FEATURES})
WHERE ({IS_TRAIN} OR {IS_TEST}) AND regime IS NOT NULL AND {" AND ".join(f"isfinite({name})" for name in INPUTS)}"""

MODEL_INPUT_ROWS = f"SELECT * EXCLUDE (fwd_rv_5) FROM ({_USABLE_ROWS})"

CUTOFF_CHECKS = f"""
SELECT train_end, test_start, count(*) FILTER (date <= train_end) AS train_rows,
       count(*) FILTER (date >= test_start) AS test_rows,
       count(*) FILTER (date BETWEEN test_start AND train_end) AS overlap_rows,
       count(*) FILTER (date > train_end AND date < test_start) AS unused_rows, overlap_rows = 0 AS accepted
FROM (SELECT date, unnest(['2023-12-29', '2023-12-29', '2023-12-31', '2024-01-31'])::DATE AS train_end,
             unnest(['2024-01-02', '2023-12-29', '2023-12-30', '2024-01-02'])::DATE AS test_start
      FROM ({MODEL_TABLE}))
GROUP BY train_end, test_start"""

_FEATURE_VALUES = (
    f"UNPIVOT ({MODEL_INPUT_ROWS}) ON {_INPUT_LIST} INTO NAME feature VALUE reading"
)

_SCALED_FEATURE_VALUES = f"""
WITH readings AS MATERIALIZED ({_FEATURE_VALUES}),
trained AS (
    SELECT feature, avg(reading) AS mean, stddev_pop(reading) AS deviation, min(reading) AS low, max(reading) AS high
    FROM readings WHERE split = 'train' GROUP BY feature)
SELECT *, CASE WHEN low = high THEN reading - low ELSE (reading - mean) / deviation END AS z
FROM readings JOIN trained USING (feature)"""

STANDARDIZED_FEATURES = f"""
SELECT date, ticker, split, {", ".join(f"max(z) FILTER (feature = '{name}') AS {name}" for name in INPUTS)}
FROM ({_SCALED_FEATURE_VALUES}) GROUP BY ALL"""

CLASS_WEIGHTS = f"""
SELECT regime, count(*) AS row_count, avg(count(*)) OVER () / count(*) AS weight
FROM ({MODEL_INPUT_ROWS}) WHERE split = 'train' GROUP BY regime"""

FEATURE_PROFILES = f"""
SELECT feature, regime, count(*) AS row_count, avg(reading) AS mean_value, stddev_samp(reading) AS std_value,
       min(reading) AS min_value, median(reading) AS median_value, max(reading) AS max_value
FROM ({_FEATURE_VALUES}) WHERE split = 'train' GROUP BY ALL"""

FEATURE_CORRELATIONS = f"""
WITH readings AS MATERIALIZED (
    UNPIVOT (SELECT * FROM ({_USABLE_ROWS}) WHERE split = 'train') ON {_INPUT_LIST}, fwd_rv_5
    INTO NAME feature VALUE reading)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS row_count,
       CASE WHEN min(a.reading) < max(a.reading) AND min(b.reading) < max(b.reading)
            THEN corr(a.reading, b.reading) END AS correlation
FROM readings a JOIN readings b USING (ticker, date) WHERE a.feature < b.feature GROUP BY 1, 2"""

FEATURE_DRIFT = f"""
SELECT feature, date_trunc('month', date)::DATE AS month_start, count(*) AS row_count, avg(z) AS mean_z,
       sqrt(avg(z * z)) AS rms_z, count(*) FILTER (reading < low OR reading > high) AS outside_rows
FROM ({_SCALED_FEATURE_VALUES}) WHERE split = 'test' GROUP BY 1, 2"""

_PERSISTENCE_PREDICTIONS = f"""
WITH bins AS MATERIALIZED ({REGIME_EDGES})
SELECT split, regime, (SELECT coalesce(max(bins.regime), 0) FROM bins WHERE rv_20 > lower_edge) AS prediction
FROM ({MODEL_INPUT_ROWS}) WHERE split = 'test'"""

PERSISTENCE_REPORT = f"""
SELECT label, "precision", recall, f1, support, predicted_rows
FROM ({class_report_sql(_PERSISTENCE_PREDICTIONS, "split")})"""
