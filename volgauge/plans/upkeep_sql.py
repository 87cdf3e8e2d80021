"""DuckDB reference SQL for the final tables produced by the queries in ``upkeep``."""

from volgauge.plans.bars_sql import (
    CLEAN_BARS,
    CLEAN_HOURLY_BARS,
    TRADE_BAR_VALUES,
    USABLE_TRADES,
    nan_to_null_sql,
    latest_valid_versions,
)
from volgauge.plans.evaluation_sql import class_report_sql
from volgauge.plans.features_sql import (
    BARS_WITH_CONTEXT,
    VOLATILITY_FEATURES,
    with_features,
)
from volgauge.plans.inputs_sql import MODEL_INPUT_ROWS
from volgauge.plans.regimes_sql import (
    HOURLY_BARS_WITH_CONTEXT,
    LABEL_SPANS,
    MODEL_TABLE,
    REGIME_EDGES,
)

_TRAILING = (
    "log_return, rv_10, rv_20, rv_60, vol_mean_10, vol_std_10, vol_mean_20, vol_std_20"
)

STAGE_EXTENTS = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
               min(date) AS first_date, max(date) AS last_date FROM ({stage_sql})"""
    for stage, stage_sql in {
        "clean_assets": CLEAN_BARS,
        "clean_index": latest_valid_versions("index_bars"),
        "merged": BARS_WITH_CONTEXT,
        "labelled": MODEL_TABLE,
        "train": f"SELECT * FROM ({MODEL_INPUT_ROWS}) WHERE split = 'train'",
        "test": f"SELECT * FROM ({MODEL_INPUT_ROWS}) WHERE split = 'test'",
    }.items()
)

_FIRST_LOAD = latest_valid_versions(
    "(SELECT * FROM raw_bars WHERE load_date <= DATE '2023-12-31')"
)

BAR_CHANGES = f"""
SELECT date, ticker, later.open, later.high, later.low, later.close, later.adj_close, later.volume,
       CASE WHEN earlier.close IS NULL THEN 'inserted' WHEN later.close IS NULL THEN 'deleted'
            WHEN [earlier.open, earlier.high, earlier.low, earlier.close, {nan_to_null_sql("earlier.adj_close")}, earlier.volume]
                 IS DISTINCT FROM [later.open, later.high, later.low, later.close, later.adj_close, later.volume]
            THEN 'updated' ELSE 'unchanged' END AS change
FROM ({_FIRST_LOAD}) earlier FULL JOIN ({CLEAN_BARS}) later USING (ticker, date)"""

REFRESHED_FEATURES = f"""
SELECT date, ticker, {_TRAILING}, fwd_rv_5, row_id IS NULL AS is_new
FROM ({VOLATILITY_FEATURES}) LEFT JOIN (SELECT ticker, date, row_id FROM ({_FIRST_LOAD})) USING (ticker, date)"""

CLEAN_BARS_WITH_ARRIVAL = f"""
SELECT date, ticker, open, high, low, close, {nan_to_null_sql("adj_close")} AS adj_close, volume, row_id
FROM ({latest_valid_versions("raw_bars")})"""

HOURLY_CLOSES_WITH_CONTEXT = (
    f"SELECT * EXCLUDE (open, high, low, volume) FROM ({HOURLY_BARS_WITH_CONTEXT})"
)

TIMELY_FIVE_MINUTE_BARS = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, local_ts) AS date, ticker, {TRADE_BAR_VALUES}
FROM ({USABLE_TRADES}) WHERE reported_at <= ts + INTERVAL 10 MINUTE GROUP BY 1, 2"""

LATEST_HOURLY_FEATURES = f"""
SELECT ticker, date, close, count(*) OVER (PARTITION BY ticker) AS bar_count, {_TRAILING}
FROM ({with_features(CLEAN_HOURLY_BARS)}) QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

MATURED_LABELS = f"""
SELECT date, ticker, fwd_rv_5, label_end
FROM ({VOLATILITY_FEATURES}) JOIN ({LABEL_SPANS}) USING (ticker, date) WHERE fwd_rv_5 IS NOT NULL"""

REGIME_ALERTS = f"""
SELECT date, ticker, CASE WHEN rv_10 > threshold THEN 'enter' ELSE 'leave' END AS direction, rv_10, threshold
FROM (SELECT *, lag(rv_10) OVER (PARTITION BY ticker ORDER BY date) AS previous,
             (SELECT max(lower_edge) FROM ({REGIME_EDGES})) AS threshold
      FROM ({VOLATILITY_FEATURES}))
WHERE (rv_10 > threshold) <> (previous > threshold)"""

_COUNTED_SCORES = """
SELECT *, date_trunc('week', date)::DATE AS week_start FROM model_scores
QUALIFY score_id = max(score_id) OVER (PARTITION BY run_id, ticker, date)
        AND regime IS NOT NULL AND prediction IS NOT NULL"""

WEEKLY_MODEL_METRICS = f"""
SELECT run_id, week_start, sum(support)::BIGINT AS row_count, sum(hits) / sum(support) AS accuracy, avg(f1) AS f1_macro
FROM ({class_report_sql(_COUNTED_SCORES, "run_id, week_start")}) GROUP BY run_id, week_start"""
