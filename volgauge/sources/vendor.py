"""Parse vendor responses, which contain one JSON object per record in wide, long or flat format.

Wide payloads have a ``<Field>_<symbol>`` key per value. Long payloads have unsuffixed keys and a symbol field. Flat
payloads have no symbol, so it is taken from the request, provided exactly one symbol was requested.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volgauge.functions.numbers import finite
from volgauge.functions.stamps import parse_stamp
from volgauge.operators.normalise import (
    VENDOR_FIELDS,
    VENDOR_TIMESTAMP_NAMES,
    VENDOR_SYMBOL_NAMES,
)
from volgauge.schema import REQUIRED_BAR_COLUMNS, require_columns

RECORD_COLUMNS = ("record_id", "fetch_id", "payload")

_SYMBOL_SUFFIX = "_(?s:.+)"
_DECIMAL_NUMBER = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def _build_key_pattern(names: Iterable[str], suffix: str = "") -> str:
    return rf"\A(?:{'|'.join(names)}){suffix}\z"


def _parse_payload_fields() -> Column:
    """Parse the payload into a string map, returning null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content, so the payload is wrapped in a two-element array that ends with a sentinel.
    The sentinel is the payload's own hash, so a payload that closes the array early cannot forge it.
    """
    payload_hash = F.sha1("payload")
    wrapped = F.concat(
        F.lit("["), F.col("payload"), F.lit(',{"seal":"'), payload_hash, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped, "array<map<string,string>>", {"allowSingleQuotes": "false"}
    )
    return F.when(F.get(parsed, 1)["seal"] == payload_hash, F.get(parsed, 0))


def _coalesce_fields(keys: tuple[str, ...]) -> Column:
    return F.coalesce(*(F.col("fields")[key] for key in keys))


def _build_bar_struct(ticker: Column, get_raw_value: Callable[[str], Column]) -> Column:
    """Build a bar struct, validating numbers first because Spark's cast also accepts words and forms like ``1d``."""
    raw_values = {name: get_raw_value(field) for field, name in VENDOR_FIELDS.items()}
    numbers = [
        F.when(raw.rlike(_DECIMAL_NUMBER), raw.try_cast("double")).alias(name)
        for name, raw in raw_values.items()
    ]
    return F.struct(ticker.alias("ticker"), *numbers)


def _with_wide_bars(records: DataFrame) -> DataFrame:
    """Add a ``bars`` array with one bar per symbol in the keys. Entries are sorted and grouped within each row."""
    cells, offsets = F.col("cells"), F.col("starts")

    def parse_entry(entry: Column) -> Column:
        field = F.substring_index(entry["key"], "_", 1)
        symbol = F.substr(entry["key"], F.length(field) + 2)
        return F.struct(
            symbol.alias("symbol"), field.alias("field"), entry["value"].alias("text")
        )

    def mark_group_start(cell: Column, index: Column) -> Column:
        return F.when(
            ~cell["symbol"].eqNullSafe(F.get(cells, index - 1)["symbol"]), index
        )

    def slice_group(start: Column, group_index: Column) -> Column:
        return F.slice(
            cells,
            start + 1,
            F.coalesce(F.get(offsets, group_index + 1), F.size(cells)) - start,
        )

    def build_bar(group: Column) -> Column:
        def get_raw_value(field: str) -> Column:
            return F.get(
                group["text"], (F.array_position(group["field"], field) - 1).cast("int")
            )

        return _build_bar_struct(group[0]["symbol"], get_raw_value)

    wide_key_pattern = _build_key_pattern(VENDOR_FIELDS, _SYMBOL_SUFFIX)
    wide_entries = F.filter(
        F.map_entries("fields"), lambda entry: entry["key"].rlike(wide_key_pattern)
    )
    return (
        records.withColumn(
            "cells", F.sort_array(F.transform(wide_entries, parse_entry))
        )
        .withColumn("starts", F.array_compact(F.transform(cells, mark_group_start)))
        .withColumn("bars", F.transform(F.transform(offsets, slice_group), build_bar))
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record's ``date`` and ``bars``. Cache the result for ``get_rejected_records`` and ``extract_bars``.

    The raw payload is retained only for records that may be rejected.
    """
    require_columns(records, RECORD_COLUMNS)
    single_bar = _build_bar_struct(
        _coalesce_fields(VENDOR_SYMBOL_NAMES), lambda field: F.col("fields")[field]
    )
    parsed_df = _with_wide_bars(
        records.withColumn("fields", _parse_payload_fields())
    ).select(
        *RECORD_COLUMNS,
        parse_stamp(_coalesce_fields(VENDOR_TIMESTAMP_NAMES)).alias("date"),
        F.when(F.size("cells") == 0, F.array(single_bar))
        .otherwise(F.col("bars"))
        .alias("bars"),
    )
    return parsed_df.withColumn(
        "payload", F.expr("if(date IS NULL OR bars[0].ticker IS NULL, payload, NULL)")
    )


def _with_rejection_reason(parsed_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the requested symbol (``asked_for``) and rejection ``reason``. Only flat records are joined to requests."""
    require_columns(requests, ["fetch_id", "tickers"])
    single_symbol_df = requests.filter(F.size("tickers") == 1).select(
        "fetch_id", F.get("tickers", 0).alias("asked_for")
    )
    is_flat = F.expr("bars[0].ticker IS NULL")
    reason = (
        F.when(F.isnull("bars"), "unreadable_payload")
        .when(F.isnull("date"), "no_valid_stamp")
        .when(is_flat & F.isnull("asked_for"), "no_symbol")
    )
    flat_df = parsed_df.filter(is_flat).join(single_symbol_df, "fetch_id", "left")
    return flat_df.unionByName(
        parsed_df.filter(~is_flat), allowMissingColumns=True
    ).withColumn("reason", reason)


def get_rejected_records(parsed_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the raw records that produce no bars, with their rejection ``reason``."""
    return (
        _with_rejection_reason(parsed_df, requests)
        .filter("reason IS NOT NULL")
        .select(*RECORD_COLUMNS, "reason")
    )


def extract_bars(parsed_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one unvalidated bar per accepted record and symbol. Values that are not finite numbers become null."""
    accepted_df = _with_rejection_reason(parsed_df, requests).filter("reason IS NULL")
    return accepted_df.select(
        "record_id", "fetch_id", "date", "asked_for", F.inline("bars")
    ).select(
        "record_id",
        "fetch_id",
        "date",
        F.coalesce("ticker", "asked_for").alias("ticker"),
        *(finite(name).alias(name) for name in VENDOR_FIELDS.values()),
    )


def check_download_columns(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Report each request's record counts, required bar columns missing from all its payloads, and ``status``."""
    required_fields = {
        name: field
        for field, name in VENDOR_FIELDS.items()
        if name in REQUIRED_BAR_COLUMNS
    }
    key_patterns = {
        "date": _build_key_pattern(VENDOR_TIMESTAMP_NAMES),
        "ticker": f"{_build_key_pattern(VENDOR_SYMBOL_NAMES)}|{_build_key_pattern(VENDOR_FIELDS, _SYMBOL_SUFFIX)}",
        **{
            name: _build_key_pattern([field], f"(?:{_SYMBOL_SUFFIX})?")
            for name, field in required_fields.items()
        },
    }

    def has_key(pattern: str) -> Column:
        return F.bool_or(F.exists("keys", lambda key: key.rlike(pattern)))

    fetch_stats_df = (
        records.select("fetch_id", F.map_keys(_parse_payload_fields()).alias("keys"))
        .groupBy("fetch_id")
        .agg(
            F.count("*").alias("records"),
            F.count("keys").alias("readable"),
            *(has_key(pattern).alias(name) for name, pattern in key_patterns.items()),
        )
    )
    joined_df = (
        requests.select("fetch_id", "tickers")
        .join(fetch_stats_df, "fetch_id", "left")
        .fillna(0, ["records", "readable"])
    )
    missing_names = F.concat_ws(
        ",", *(F.when(~F.col(name), name) for name in REQUIRED_BAR_COLUMNS)
    )
    report_df = joined_df.withColumn(
        "ticker", F.col("ticker") | (F.size("tickers") == 1)
    ).select(
        "fetch_id",
        F.col("records").alias("record_count"),
        (F.col("records") - F.col("readable")).alias("unreadable_count"),
        F.when(F.col("readable") > 0, missing_names).alias("missing_columns"),
    )
    missing_columns = F.col("missing_columns")
    status = (
        F.when(missing_columns.isNull(), "empty")
        .when(missing_columns == "", "ok")
        .otherwise("incomplete")
    )
    return report_df.withColumn("status", status)
