"""DuckDB reference SQL for the queries in ``bars``."""

IS_VALID = """open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume >= 0 AND high >= low
AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(volume))"""


def nan_to_null_sql(expr: str) -> str:
    """Build SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def strip_sql(column: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]"
    return f"regexp_replace({column}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a second-precision timestamp string as local time, ignoring any UTC offset."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return rf"try_cast(regexp_extract({expr}, '^({pattern})(Z|[+-]\d\d:\d\d)?$', 1) AS TIMESTAMP)"


def latest_valid_versions(source: str) -> str:
    """Build SQL that keeps the latest version of each bar if it is valid, preserving all input columns."""
    return f"""
    SELECT * FROM (
        SELECT * FROM (SELECT * REPLACE ({strip_sql("ticker")} AS ticker) FROM {source})
        WHERE ticker IS NOT NULL AND date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY row_id DESC) = 1)
    WHERE {IS_VALID}"""


def latest_valid_hourly_versions(source: str) -> str:
    """Build SQL that deduplicates and validates bars with string timestamps and integer volumes."""
    return latest_valid_versions(
        f"(SELECT * REPLACE ({parse_timestamp_sql('date')} AS date, volume::DOUBLE AS volume) FROM {source})"
    )


CLEAN_BARS = f"""
SELECT date, ticker, open, high, low, close, {nan_to_null_sql("adj_close")} AS adj_close, volume
FROM ({latest_valid_versions("raw_bars")})"""

CLEAN_HOURLY_BARS = (
    f"SELECT * EXCLUDE (row_id) FROM ({latest_valid_hourly_versions('hourly_bars')})"
)

PAYLOAD_OBJECTS = """
SELECT record_id, fetch_id,
       CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT'
            THEN payload::JSON::MAP(VARCHAR, VARCHAR) END END AS fields
FROM vendor_records"""

_VENDOR_VALUES = ", ".join(
    f"list_filter([try_cast(fields['{field}' || suffix] AS DOUBLE)], lambda x: isfinite(x))[1] AS "
    + field.lower().replace(" ", "_")
    for field in ("Open", "High", "Low", "Close", "Adj Close", "Volume")
)

VENDOR_BARS = f"""
WITH records AS (
    SELECT *, {parse_timestamp_sql("coalesce(fields['Date'], fields['Datetime'])")} AS date,
           list_distinct(list_transform(map_keys(fields), lambda name:
               nullif(regexp_extract(name, '(?s)^(?:Open|High|Low|Close|Adj Close|Volume)(_.+)$', 1), ''))) AS suffixes
    FROM ({PAYLOAD_OBJECTS}) LEFT JOIN fetch_requests USING (fetch_id)),
symbols AS (SELECT *, unnest(CASE WHEN len(suffixes) > 0 THEN suffixes ELSE [''] END) AS suffix FROM records)
SELECT record_id, fetch_id, date,
       CASE WHEN suffix <> '' THEN suffix[2:]
            ELSE coalesce(fields['ticker'], fields['Ticker'], fields['Symbols'], fields['level_1'],
                          CASE WHEN len(tickers) = 1 THEN tickers[1] END) END AS ticker,
       {_VENDOR_VALUES}
FROM symbols WHERE date IS NOT NULL AND ticker IS NOT NULL"""

LONG_QUOTES = " UNION ALL BY NAME ".join(
    rf"""SELECT row_id, datetime AS date, '{symbol.upper()}' AS ticker,
                {nan_to_null_sql(f"COLUMNS('(.*)_{symbol}$')")} AS "\1" FROM wide_quotes"""
    for symbol in ("quoza", "vuxel", "yorqa", "kizuv")
)

CLEAN_VENDOR_BARS = f"""
SELECT date, ticker, open, high, low, close, adj_close, volume, record_id, fetch_id
FROM ({latest_valid_versions(f"(SELECT *, (record_id, ticker) AS row_id FROM ({VENDOR_BARS}))")})"""

ADJUSTED_BARS = f"""
SELECT date, ticker, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close,
       volume, factor
FROM (SELECT *, CASE WHEN isfinite(adj_close / close) AND adj_close / close > 0 THEN adj_close / close ELSE 1 END
                AS factor
      FROM ({CLEAN_BARS}))"""

WEEKLY_BARS = f"""
SELECT date_trunc('week', date)::TIMESTAMP AS date, ticker, first(open ORDER BY bars.date) AS open,
       max(high) AS high, min(low) AS low, last(close ORDER BY bars.date) AS close,
       last(adj_close ORDER BY bars.date) AS adj_close, sum(volume) AS volume, count(*) AS bar_count
FROM ({CLEAN_BARS}) bars GROUP BY 1, 2"""

USABLE_TRADES = f"""
SELECT DISTINCT * REPLACE ({strip_sql("ticker")} AS ticker), timezone('America/New_York', ts) AS local_ts
FROM trade_ticks WHERE ticker IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0 AND volume >= 0"""

TRADE_BAR_VALUES = """
first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
last(price ORDER BY ts, tick_id) AS close, sum(volume)::DOUBLE AS volume, count(*) AS trade_count"""

HOURLY_TRADE_BARS = f"""
SELECT date_trunc('hour', local_ts - INTERVAL 30 MINUTE) + INTERVAL 30 MINUTE AS date, ticker, {TRADE_BAR_VALUES}
FROM ({USABLE_TRADES}) GROUP BY 1, 2"""

REQUESTED_BARS = f"""
WITH asked AS (
    SELECT DISTINCT fetch_id, start_date, end_date, auto_adjust, {strip_sql("entry")} AS ticker
    FROM (SELECT *, unnest(tickers) AS entry FROM fetch_requests WHERE bar_interval = '1d')),
offered AS (
    SELECT *, false AS auto_adjust FROM ({CLEAN_BARS})
    UNION ALL BY NAME SELECT *, true AS auto_adjust FROM ({ADJUSTED_BARS}))
SELECT fetch_id, date, ticker, open, high, low, close, adj_close, volume
FROM asked JOIN offered USING (ticker, auto_adjust)
WHERE date >= start_date AND (end_date IS NULL OR date < end_date)"""

BARS_PER_SLUG = f"""
SELECT replace(replace(replace(ticker, '^', ''), ' ', ''), '/', '_') AS slug, count(DISTINCT ticker) AS ticker_count,
       count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM ({CLEAN_BARS}) GROUP BY 1"""
