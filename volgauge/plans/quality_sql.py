"""DuckDB reference SQL for the queries in ``quality``."""

from volgauge.plans.bars_sql import (
    CLEAN_BARS,
    CLEAN_HOURLY_BARS,
    IS_VALID,
    PAYLOAD_OBJECTS,
    VENDOR_BARS,
    nan_to_null_sql,
    latest_valid_versions,
    strip_sql,
)
from volgauge.plans.features_sql import (
    BARS_WITH_CONTEXT,
    INDEX_CONTEXT,
    VOLATILITY_FEATURES,
)

DOWNLOAD_COLUMN_CHECKS = f"""
WITH records AS ({PAYLOAD_OBJECTS}),
names AS (SELECT fetch_id, unnest(map_keys(fields)) AS name FROM records),
found AS (
    SELECT fetch_id, 'date' AS bar_column FROM names WHERE name IN ('Date', 'Datetime')
    UNION SELECT fetch_id, lower(split_part(name, '_', 1)) FROM names
          WHERE regexp_full_match(name, '(?s)(Open|High|Low|Close|Volume)(_.+)?')
    UNION SELECT fetch_id, 'ticker' FROM names
          WHERE regexp_full_match(name, '(?s)(Open|High|Low|Close|Adj Close|Volume)_.+|ticker|Ticker|Symbols|level_1')
    UNION SELECT fetch_id, 'ticker' FROM fetch_requests WHERE len(tickers) = 1),
checked AS (
    SELECT fetch_id, coalesce(total, 0) AS record_count, coalesce(total - readable, 0) AS unreadable_count,
           CASE WHEN readable > 0 THEN coalesce(array_to_string(list_filter(
               ['date', 'ticker', 'open', 'high', 'low', 'close', 'volume'],
               lambda wanted: NOT coalesce(list_contains(bar_columns, wanted), false)), ','), '') END AS missing_columns
    FROM fetch_requests
    LEFT JOIN (SELECT fetch_id, count(*) AS total, count(fields) AS readable FROM records GROUP BY 1) USING (fetch_id)
    LEFT JOIN (SELECT fetch_id, list(bar_column) AS bar_columns FROM found GROUP BY 1) USING (fetch_id))
SELECT *, CASE WHEN missing_columns IS NULL THEN 'empty' WHEN missing_columns = '' THEN 'ok' ELSE 'incomplete' END
          AS status
FROM checked"""

PANEL_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{panel}' AS panel, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
               count(DISTINCT ticker) AS ticker_count,
               coalesce(list_sort(list_distinct(list(ticker)))[1:10], []) AS first_tickers,
               count(DISTINCT ticker) > 10 AS has_more
        FROM {relation}"""
    for panel, relation in {
        "raw_assets": "raw_bars",
        "raw_index": "index_bars",
        "clean_assets": f"({CLEAN_BARS})",
        "clean_index": f"({latest_valid_versions('index_bars')})",
    }.items()
)

_BAR_VERSIONS = f"""
SELECT row_id, fetch_id, load_date, date, {strip_sql("ticker")} AS ticker, {nan_to_null_sql("open")} AS open,
       {nan_to_null_sql("high")} AS high, {nan_to_null_sql("low")} AS low, {nan_to_null_sql("close")} AS close,
       {nan_to_null_sql("volume")} AS volume
FROM raw_bars"""

REJECTED_BARS = f"""
SELECT row_id, fetch_id,
       CASE WHEN ticker IS NULL OR date IS NULL THEN 'missing_key'
            WHEN row_id < max(row_id) OVER (PARTITION BY ticker, date) THEN 'superseded'
            WHEN NOT coalesce(open > 0 AND high > 0 AND low > 0 AND close > 0, false) THEN 'bad_price'
            WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
            WHEN high < low THEN 'high_below_low' END AS reason
FROM ({_BAR_VERSIONS}) QUALIFY reason IS NOT NULL"""

RESTATED_BARS = f"""
SELECT date, ticker, count(*) AS version_count, count(*) FILTER (changed) AS change_count,
       first(close ORDER BY row_id) AS first_close, last(close ORDER BY row_id) AS last_close,
       last(load_date ORDER BY row_id) FILTER (changed) AS last_changed
FROM (SELECT *, row_number() OVER versions > 1 AND [open, high, low, close, volume]
                IS DISTINCT FROM lag([open, high, low, close, volume]) OVER versions AS changed
      FROM ({_BAR_VERSIONS}) WHERE ticker IS NOT NULL AND date IS NOT NULL
      WINDOW versions AS (PARTITION BY ticker, date ORDER BY row_id))
GROUP BY date, ticker HAVING change_count > 0"""

CONTEXT_COVERAGE = f"""
SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS row_count,
       count(*) FILTER (vix_close IS NULL) AS missing_rows,
       count(DISTINCT date) FILTER (vix_close IS NULL) AS missing_dates,
       count(vix_close) FILTER (vix_rv_10 IS NULL OR vix_rv_20 IS NULL) AS incomplete_rows,
       count(vix_close + vix_rv_10 + vix_rv_20) / count(*) AS coverage
FROM ({BARS_WITH_CONTEXT}) GROUP BY 1"""

TICKER_HISTORIES = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS island
    FROM ({VOLATILITY_FEATURES}))
SELECT ticker, count(*) AS bar_count, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (volume = 0) AS zero_volume_bars, max(run) AS longest_flat_run,
       count(log_return + rv_10 + rv_20 + rv_60 + vol_mean_10 + vol_std_10 + vol_mean_20 + vol_std_20 + fwd_rv_5)
       AS complete_rows
FROM (SELECT *, count(*) OVER (PARTITION BY ticker, close, island) AS run FROM islands) GROUP BY ticker"""

PRICE_JUMPS = f"""
WITH steps AS (
    SELECT *, row_number() OVER series AS step, lag(close) OVER series AS previous_close,
           adj_close / lag(adj_close) OVER series AS adjusted
    FROM ({CLEAN_BARS}) WINDOW series AS (PARTITION BY ticker ORDER BY date)),
jumps AS (
    SELECT *, row_number() OVER series AS number, lead(step) OVER series - step AS lasted,
           lead(close) OVER series / previous_close AS across
    FROM steps WHERE greatest(close / previous_close, previous_close / close) >= 1.4
    WINDOW series AS (PARTITION BY ticker ORDER BY date)),
judged AS (SELECT *, coalesce(lasted <= 5 AND across > 1 / 1.4 AND across < 1.4, false) AS undone FROM jumps)
SELECT date, ticker, close, previous_close,
       CASE WHEN (number - coalesce(max(number) FILTER (NOT undone) OVER earlier, 0)) % 2 = 0 THEN 'rebound'
            WHEN undone THEN 'bad_quote'
            WHEN adjusted > 1 / 1.4 AND adjusted < 1.4 AND adj_close > 0 THEN 'split' ELSE 'unexplained' END AS cause
FROM judged WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

RECONCILED_DOWNLOADS = f"""
WITH asked AS (
    SELECT DISTINCT fetch_id, {strip_sql("entry")} AS ticker, true AS was_asked
    FROM (SELECT fetch_id, unnest(tickers) AS entry FROM fetch_requests) WHERE entry IS NOT NULL),
delivered AS (
    SELECT fetch_id, {strip_sql("ticker")} AS ticker, count(*) AS total, count(*) FILTER ({IS_VALID}) AS usable,
           min(date) FILTER ({IS_VALID}) AS first_date, max(date) FILTER ({IS_VALID}) AS last_date
    FROM (FROM raw_bars UNION ALL BY NAME FROM ({VENDOR_BARS})) WHERE ticker IS NOT NULL AND date IS NOT NULL
    GROUP BY 1, 2)
SELECT fetch_id, ticker, coalesce(total, 0) AS row_count, coalesce(usable, 0) AS valid_rows, first_date, last_date,
       CASE WHEN was_asked IS NULL THEN 'unrequested' WHEN total IS NULL THEN 'missing'
            WHEN usable = 0 THEN 'unusable' ELSE 'delivered' END AS status
FROM asked FULL JOIN delivered USING (fetch_id, ticker)"""

MISSED_SESSION_RUNS = f"""
WITH sessions AS (
    SELECT day, row_number() OVER (ORDER BY day) AS number
    FROM (SELECT DISTINCT date::DATE AS day FROM ({INDEX_CONTEXT}))),
traded AS (SELECT DISTINCT ticker, date::DATE AS day FROM ({CLEAN_BARS})),
expected AS (
    SELECT ticker, day, number
    FROM (SELECT ticker, min(day) AS first_day, max(day) AS last_day FROM traded GROUP BY ticker)
    JOIN sessions ON day > first_day AND day < last_day)
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS session_count
FROM (SELECT *, number - row_number() OVER (PARTITION BY ticker ORDER BY day) AS island
      FROM expected ANTI JOIN traded USING (ticker, day))
GROUP BY ticker, island"""

RECONCILED_DAYS = f"""
WITH days AS (
    SELECT date::DATE::TIMESTAMP AS date, ticker, first(open ORDER BY bars.date) AS open, max(high) AS high,
           min(low) AS low, last(close ORDER BY bars.date) AS close, sum(volume) AS volume, count(*) AS bar_count
    FROM ({CLEAN_HOURLY_BARS}) bars GROUP BY 1, 2)
SELECT days.*,
       CASE WHEN daily.close IS NULL THEN 'no_daily_bar'
            WHEN days.open <> daily.open OR days.high <> daily.high OR days.low <> daily.low
                 OR days.close <> daily.close THEN 'price_mismatch'
            WHEN days.volume <> daily.volume THEN 'volume_mismatch' ELSE 'match' END AS status
FROM days LEFT JOIN ({CLEAN_BARS}) daily USING (ticker, date)"""
