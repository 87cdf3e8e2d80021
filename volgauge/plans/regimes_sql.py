"""DuckDB reference SQL for the queries in ``regimes``."""

from volgauge.plans.bars_sql import (
    ADJUSTED_BARS,
    CLEAN_BARS,
    CLEAN_HOURLY_BARS,
    latest_valid_hourly_versions,
)
from volgauge.plans.features_sql import (
    BARS_WITH_CONTEXT,
    VOLATILITY_FEATURES,
    index_context_sql,
    full_window_sql,
    with_features,
)

IS_TRAIN = "date <= TIMESTAMP '2023-12-29'"
IS_TEST = "date >= TIMESTAMP '2024-01-02'"

_HAS_HISTORY = (
    "log_return + rv_10 + rv_20 + rv_60 + vix_close + vix_rv_10 + vix_rv_20 IS NOT NULL"
)


def quantiles_sql(values: str, n_bins: int | str) -> str:
    """Build SQL for ``n_bins + 1`` evenly spaced, linearly interpolated quantiles of the sorted list ``values``."""
    scaled = f"(step * (len({values}) - 1))"
    lower = f"{values}[{scaled} // {n_bins} + 1]"
    upper = f"{values}[({scaled} + {n_bins} - 1) // {n_bins} + 1]"
    weight = f"({scaled} % {n_bins} / {n_bins})"
    return f"list_transform(range({n_bins} + 1), lambda step: {lower} + ({upper} - {lower}) * {weight})"


def regime_bins_sql(relation: str, label: str, n_bins: int) -> str:
    """Build a query that returns one row per regime, with bin edges fitted on the training rows."""
    return f"""
    SELECT (row_number() OVER (ORDER BY edge) - 1)::INTEGER AS regime, edge AS lower_edge,
           lead(edge) OVER (ORDER BY edge) AS upper_edge
    FROM (SELECT DISTINCT unnest({quantiles_sql("ordered", n_bins)}) AS edge
          FROM (SELECT list({label} ORDER BY {label}) AS ordered FROM {relation} WHERE {IS_TRAIN} AND {label} IS NOT NULL))
    QUALIFY upper_edge IS NOT NULL"""


def _in_bin(label: str) -> str:
    return f"{label} <= upper_edge AND ({label} > lower_edge OR (regime = 0 AND {label} = lower_edge))"


def with_regimes(source_sql: str, label: str = "fwd_rv_5", n_bins: int = 3) -> str:
    """Build a query that adds a ``regime`` column to ``source_sql`` by binning ``label``."""
    return f"""
    WITH unlabelled AS MATERIALIZED ({source_sql})
    SELECT unlabelled.*, regime FROM unlabelled LEFT JOIN ({regime_bins_sql("unlabelled", label, n_bins)}) ON {_in_bin(label)}"""


def _model_table_sql(source_sql: str) -> str:
    return f"SELECT * FROM ({with_features(source_sql)}) WHERE {_HAS_HISTORY} AND fwd_rv_5 IS NOT NULL"


MODEL_TABLE = _model_table_sql(BARS_WITH_CONTEXT)

LABELLED_FEATURES = with_regimes(MODEL_TABLE)

HOURLY_BARS_WITH_CONTEXT = f"""
SELECT * FROM ({CLEAN_HOURLY_BARS})
LEFT JOIN ({index_context_sql(latest_valid_hourly_versions("hourly_index_bars"))}) USING (date)"""

HOURLY_LABELLED_FEATURES = with_regimes(_model_table_sql(HOURLY_BARS_WITH_CONTEXT))

_COMPLETE_FEATURES = f"SELECT * FROM ({VOLATILITY_FEATURES}) WHERE COLUMNS('log_return|rv_|vol_') IS NOT NULL"

FEATURE_SPLITS = f"""
SELECT *, CASE WHEN {IS_TRAIN} THEN 'train' WHEN date <= TIMESTAMP '2024-03-28' THEN 'validation' ELSE 'test' END
          AS split
FROM ({with_regimes(_COMPLETE_FEATURES)})"""

VOLATILITY_QUINTILES = with_regimes(
    f"SELECT date, ticker, rv_20 FROM ({VOLATILITY_FEATURES})", "rv_20", 5
)

REGIME_EDGES = f"""
WITH train AS MATERIALIZED (SELECT * FROM ({MODEL_TABLE}) WHERE {IS_TRAIN})
SELECT regime, lower_edge, upper_edge, count(fwd_rv_5) AS train_rows
FROM ({regime_bins_sql("train", "fwd_rv_5", 3)}) LEFT JOIN train ON {_in_bin("fwd_rv_5")} GROUP BY ALL"""

_EDGE_COLUMNS = (
    "edges[1] AS edge_0, edges[2] AS edge_1, edges[3] AS edge_2, edges[4] AS edge_3"
)

TICKER_EDGES = f"""
SELECT ticker, len(ordered) AS train_rows, {_EDGE_COLUMNS}
FROM (SELECT *, {quantiles_sql("ordered", 3)} AS edges
      FROM (SELECT ticker, list(fwd_rv_5 ORDER BY fwd_rv_5) AS ordered FROM ({MODEL_TABLE}) WHERE {IS_TRAIN}
            GROUP BY ticker))"""

QUARTERLY_EDGES = f"""
WITH labels AS MATERIALIZED (SELECT date_trunc('quarter', date)::DATE AS quarter, fwd_rv_5 AS y FROM ({MODEL_TABLE})),
histories AS (
    SELECT quarter_start, list(y ORDER BY y) AS ordered
    FROM (SELECT DISTINCT quarter AS quarter_start FROM labels) JOIN labels ON quarter < quarter_start GROUP BY 1),
fitted AS (
    SELECT quarter_start, len(ordered) AS train_rows, {_EDGE_COLUMNS}
    FROM (SELECT *, {quantiles_sql("ordered", 3)} AS edges FROM histories))
SELECT fitted.*, count(*) FILTER (y BETWEEN edge_0 AND edge_1) AS low_rows,
       count(*) FILTER (y > edge_1 AND y <= edge_2) AS mid_rows,
       count(*) FILTER (y > edge_2 AND y <= edge_3) AS high_rows,
       count(*) FILTER (y < edge_0 OR y > edge_3) AS outside_rows
FROM fitted JOIN labels ON quarter = quarter_start GROUP BY ALL"""

_SWEPT_LABELS = ", ".join(
    f"sqrt(252) * {full_window_sql('stddev_samp', 'log_return', 1, n)} AS y_{n}"
    for n in (5, 10, 21)
)
_SWEPT_SETTINGS = " UNION ALL ".join(
    f"""SELECT {horizon} AS horizon, {n_bins} AS n_regimes, regime, lower_edge, upper_edge,
               count(*) FILTER ({IS_TRAIN}) AS train_rows, count(*) FILTER ({IS_TEST}) AS test_rows
        FROM (SELECT * FROM ({regime_bins_sql("labels", f"y_{horizon}", n_bins)}) QUALIFY count(*) OVER () > 1)
        LEFT JOIN labels ON {_in_bin(f"y_{horizon}")} GROUP BY ALL"""
    for horizon in (5, 10, 21)
    for n_bins in (2, 3, 5)
)

REGIMES_PER_SETTING = f"""
WITH labels AS MATERIALIZED (
    SELECT * FROM (SELECT *, {_SWEPT_LABELS} FROM ({with_features(BARS_WITH_CONTEXT)})
                   WINDOW series AS (PARTITION BY ticker ORDER BY date))
    WHERE {_HAS_HISTORY})
{_SWEPT_SETTINGS}"""

REGIME_COUNTS = f"""
WITH labelled AS MATERIALIZED ({LABELLED_FEATURES})
SELECT scope, coalesce(regime::VARCHAR, 'missing') AS regime, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share
FROM (SELECT 'all' AS scope, regime FROM labelled
      UNION ALL SELECT 'train', regime FROM labelled WHERE {IS_TRAIN}
      UNION ALL SELECT 'test', regime FROM labelled WHERE {IS_TEST})
GROUP BY 1, 2"""

REGIME_TRANSITIONS = f"""
WITH numbered AS MATERIALIZED (
    SELECT ticker, regime, row_number() OVER (PARTITION BY ticker ORDER BY date) AS place FROM ({LABELLED_FEATURES}))
SELECT step_rows, earlier.regime AS from_regime, later.regime AS to_regime, count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY step_rows, earlier.regime) AS probability
FROM (SELECT *, unnest([1, 5]) AS step_rows FROM numbered) earlier
JOIN numbered later ON later.ticker = earlier.ticker AND later.place = earlier.place + step_rows
WHERE earlier.regime IS NOT NULL AND later.regime IS NOT NULL GROUP BY 1, 2, 3"""

REGIME_SPELLS = f"""
SELECT ticker, min(date) AS start_date, max(date) AS end_date, regime, count(*) AS bar_count,
       max(fwd_rv_5) AS peak_volatility
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
                - row_number() OVER (PARTITION BY ticker, regime ORDER BY date) AS island
      FROM ({LABELLED_FEATURES}))
WHERE regime IS NOT NULL GROUP BY ticker, regime, island"""

DAILY_REGIME_BREADTH = f"""
SELECT date, count(*) AS ticker_count, count(*) FILTER (regime = 0) AS regime_0_rows,
       count(*) FILTER (regime = 1) AS regime_1_rows, count(*) FILTER (regime = 2) AS regime_2_rows,
       count(*) FILTER (regime IS NULL) AS missing_rows, median(fwd_rv_5) AS median_fwd_rv, vix_close
FROM ({LABELLED_FEATURES}) GROUP BY date, vix_close"""

LABEL_SPANS = f"""
SELECT date, ticker, lead(date, 5) OVER series AS label_end,
       count(*) FILTER (NOT {IS_TRAIN}) OVER (series ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS bars_after_cutoff
FROM ({CLEAN_BARS}) WINDOW series AS (PARTITION BY ticker ORDER BY date)"""

LOOKAHEAD_ROWS = f"""
SELECT date, ticker, regime, label_end, bars_after_cutoff::INTEGER AS bars_after_cutoff,
       label_end >= TIMESTAMP '2024-01-02' AS reaches_test
FROM ({LABELLED_FEATURES}) JOIN ({LABEL_SPANS}) USING (ticker, date) WHERE {IS_TRAIN} AND bars_after_cutoff > 0"""

ADJUSTMENT_IMPACT = f"""
SELECT ticker, count(*) AS row_count, avg(plain) AS mean_plain, avg(adjusted) AS mean_adjusted,
       max(plain) AS max_plain, max(adjusted) AS max_adjusted,
       count(*) FILTER (abs(plain - adjusted) > 0.05) AS distorted_rows
FROM (SELECT ticker, date, fwd_rv_5 AS plain FROM ({VOLATILITY_FEATURES}))
JOIN (SELECT ticker, date, fwd_rv_5 AS adjusted FROM ({with_features(ADJUSTED_BARS)})) USING (ticker, date)
WHERE plain IS NOT NULL AND adjusted IS NOT NULL GROUP BY ticker"""
