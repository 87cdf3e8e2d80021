"""DuckDB reference SQL for the queries in ``features``."""

from volgauge.plans.bars_sql import (
    CLEAN_BARS,
    CLEAN_HOURLY_BARS,
    IS_VALID,
    USABLE_TRADES,
    latest_valid_versions,
    strip_sql,
)
from volgauge.settings import DEFAULT_FEATURES, FeatureSettings


def full_window_sql(agg_func: str, expr: str, start_row: int, end_row: int) -> str:
    """Build SQL that aggregates ``expr`` over row offsets ``start_row`` to ``end_row`` of the window ``series``.

    The result is null if the frame is incomplete or contains nulls.
    """
    start, end = (
        f"{abs(offset)} {'FOLLOWING' if offset > 0 else 'PRECEDING'}"
        for offset in (start_row, end_row)
    )
    values = f"list({expr}) OVER (series ROWS BETWEEN {start} AND {end})"
    return f"CASE WHEN list_count({values}) = {end_row - start_row + 1} THEN list_aggregate({values}, '{agg_func}') END"


def log_return_sql(price: str) -> str:
    """Build SQL for the log return over the window ``series``."""
    log_price = f"CASE WHEN isfinite({price}) THEN ln({price}) END"
    return f"{log_price} - lag({log_price}) OVER series"


def with_features(
    bars_sql: str, settings: FeatureSettings = DEFAULT_FEATURES, keys: str = "ticker"
) -> str:
    """Build SQL that adds all feature and label columns to the bars, with windows partitioned by ``keys``."""
    scale = f"sqrt({settings.annualization})"
    volume = "CASE WHEN isfinite(volume) THEN volume END"
    columns = [
        f"{scale} * {full_window_sql('stddev_samp', 'log_return', 1 - n, 0)} AS rv_{n}"
        for n in settings.return_windows
    ]
    for n in settings.volume_windows:
        columns.append(f"{full_window_sql('avg', volume, 1 - n, 0)} AS vol_mean_{n}")
        columns.append(
            f"{full_window_sql('stddev_samp', volume, 1 - n, 0)} AS vol_std_{n}"
        )
    columns.append(
        f"{scale} * {full_window_sql('stddev_samp', 'log_return', 1, settings.horizon)} AS {settings.label}"
    )
    window_clause = f"WINDOW series AS (PARTITION BY {keys} ORDER BY date)"
    return f"""
    SELECT *, {", ".join(columns)}
    FROM (SELECT *, {log_return_sql("close")} AS log_return FROM ({bars_sql}) {window_clause}) {window_clause}"""


def index_context_sql(clean_index_sql: str) -> str:
    """Build SQL for the index context from clean index bars, which must include ``row_id``."""
    return f"""
    SELECT *, {full_window_sql("stddev_samp", "vix_log_return", -9, 0)} AS vix_rv_10,
              {full_window_sql("stddev_samp", "vix_log_return", -19, 0)} AS vix_rv_20
    FROM (SELECT date, close AS vix_close, volume AS vix_volume, {log_return_sql("close")} AS vix_log_return
          FROM (SELECT * FROM ({clean_index_sql}) WHERE ticker IN ('^VIX', 'VIX')
                QUALIFY row_id = max(row_id) OVER (PARTITION BY date))
          WINDOW series AS (ORDER BY date))
    WINDOW series AS (ORDER BY date)"""


INDEX_CONTEXT = index_context_sql(latest_valid_versions("index_bars"))

BARS_WITH_CONTEXT = (
    f"SELECT * FROM ({CLEAN_BARS}) LEFT JOIN ({INDEX_CONTEXT}) USING (date)"
)

HOURLY_BARS_WITH_PRIOR_CONTEXT = f"""
SELECT bars.date, ticker, close, context.date AS context_date, context.* EXCLUDE (date)
FROM ({CLEAN_HOURLY_BARS}) bars
ASOF LEFT JOIN ({INDEX_CONTEXT}) context ON bars.date::DATE::TIMESTAMP > context.date"""

VOLATILITY_FEATURES = with_features(CLEAN_BARS)

LONG_WINDOW_FEATURES = f"""
SELECT date, ticker, log_return, rv_5, rv_126, vol_mean_63, vol_std_63, fwd_rv_21
FROM ({with_features(CLEAN_BARS, FeatureSettings((5, 126), (63,), horizon=21, annualization=365))})"""

EWMA_VOLATILITY = f"""
SELECT date, ticker, log_return,
       sqrt(252 * list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square)) AS ewma_vol
FROM (SELECT *, list(log_return * log_return) FILTER (log_return IS NOT NULL)
                OVER (PARTITION BY ticker ORDER BY date) AS squares
      FROM ({VOLATILITY_FEATURES}))"""

RANGE_VOLATILITY = f"""
SELECT date, ticker, sqrt(252 * {full_window_sql("avg", "spread ^ 2 / (4 * ln(2))", -19, 0)}) AS parkinson_20,
       sqrt(252 * {full_window_sql("avg", "spread ^ 2 / 2 - (2 * ln(2) - 1) * move ^ 2", -19, 0)}) AS garman_klass_20
FROM (SELECT *, ln(close) - ln(open) AS move,
             CASE WHEN isfinite(high) AND open BETWEEN low AND high AND close BETWEEN low AND high
                  THEN ln(high / low) END AS spread
      FROM ({CLEAN_BARS}))
WINDOW series AS (PARTITION BY ticker ORDER BY date)"""

TRADE_VOLATILITY = f"""
SELECT tick_id, ticker, log_return, {full_window_sql("stddev_samp", "log_return", -59, 0)} AS rv_60,
       {full_window_sql("avg", "volume", -19, 0)} AS vol_mean_20, {full_window_sql("stddev_samp", "log_return", 1, 5)} AS fwd_rv_5
FROM (SELECT *, {log_return_sql("price")} AS log_return FROM ({USABLE_TRADES})
      WINDOW series AS (PARTITION BY ticker ORDER BY ts, tick_id))
WINDOW series AS (PARTITION BY ticker ORDER BY ts, tick_id)"""

DAILY_TRADE_VOLATILITY = f"""
WITH intervals AS (
    SELECT ticker, local_ts::DATE AS trade_day, time_bucket(INTERVAL 5 MINUTE, local_ts) AS start,
           last(price ORDER BY ts, tick_id) AS price, count(*) AS trades
    FROM ({USABLE_TRADES}) GROUP BY ALL)
SELECT ticker, trade_day, sum(trades)::BIGINT AS trade_count, count(change) AS return_count,
       sqrt(252 * sum(change * change)) AS realized_vol
FROM (SELECT *, {log_return_sql("price")} AS change FROM intervals
      WINDOW series AS (PARTITION BY ticker, trade_day ORDER BY start))
GROUP BY ALL"""

MOST_VOLATILE_TICKERS = f"""
SELECT date, ticker, (row_number() OVER (PARTITION BY date ORDER BY rv_20 DESC, ticker))::INTEGER AS place,
       rv_20, rv_60, count(*) OVER (PARTITION BY date) AS ranked_tickers
FROM ({VOLATILITY_FEATURES}) WHERE rv_20 IS NOT NULL QUALIFY place <= 10"""

_LATEST_KNOWN_BARS = f"""
WITH versions AS (
    SELECT * REPLACE ({strip_sql("ticker")} AS ticker) FROM raw_bars WHERE ticker IS NOT NULL AND date IS NOT NULL),
winners AS (
    SELECT loads.load_date, max(row_id) AS row_id
    FROM (SELECT DISTINCT ticker, load_date FROM versions) loads JOIN versions USING (ticker)
    WHERE versions.load_date <= loads.load_date GROUP BY ticker, date, loads.load_date)
SELECT ticker, winners.load_date, date, close, volume, count(*) OVER known AS bar_count,
       row_number() OVER (known ORDER BY date DESC) AS age
FROM winners JOIN versions USING (row_id) WHERE {IS_VALID}
WINDOW known AS (PARTITION BY ticker, winners.load_date) QUALIFY age <= {DEFAULT_FEATURES.lookback + 1}"""

POINT_IN_TIME_FEATURES = f"""
SELECT ticker, load_date, date, close, bar_count, {", ".join(DEFAULT_FEATURES.trailing_columns)}, final_rv_20
FROM ({with_features(_LATEST_KNOWN_BARS, keys="ticker, load_date")})
LEFT JOIN (SELECT ticker, date, rv_20 AS final_rv_20 FROM ({VOLATILITY_FEATURES})) USING (ticker, date)
WHERE age = 1"""
