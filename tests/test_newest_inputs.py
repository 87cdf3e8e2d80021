"""Compare each ticker's latest valid model inputs with features computed over its full history."""

import pytest

from tests.support import collect_sorted_rows
from volgauge.operators import features
from volgauge.operators.cleaning import deduplicate_keep_last
from volgauge.operators.features import add_features, get_latest_inputs
from volgauge.operators.splits import has_finite_inputs
from volgauge.settings import FeatureSettings

SETTINGS = FeatureSettings(return_windows=(12,), volume_windows=(3,))
INPUTS = ["vix_close", "rv_12", "vol_mean_3"]
NUM_DAYS = 200


@pytest.fixture
def bars(spark):
    """Return bars with a null ``vix_close`` in the last ``n`` rows of ticker ``n`` and all rows of ticker 12."""
    ticker_days_df = spark.range(13 * NUM_DAYS).selectExpr(
        "id", f"id div {NUM_DAYS} AS n", f"int(id % {NUM_DAYS}) AS day"
    )
    return ticker_days_df.selectExpr(
        "string(n) AS ticker",
        "CAST(DATE '2024-01-01' + day AS timestamp_ntz) AS date",
        "10 + sin(id * id) AS close",
        "double(id % 7) AS volume",
        f"if(n < 12 AND day < {NUM_DAYS} - n, 20D + day, NULL) AS vix_close",
    )


def test_falls_back_to_full_history_only_for_tickers_without_recent_valid_bar(
    bars, monkeypatch
):
    def add_features_spy(df, settings):
        row_counts.append(df.count())
        return add_features(df, settings)

    row_counts = []
    valid_df = (
        add_features(bars, SETTINGS)
        .filter(has_finite_inputs(INPUTS))
        .select("ticker", "date", *INPUTS)
    )
    monkeypatch.setattr(features, "add_features", add_features_spy)
    latest_rows = collect_sorted_rows(get_latest_inputs(bars, INPUTS, SETTINGS))
    assert latest_rows == collect_sorted_rows(
        deduplicate_keep_last(valid_df, ["ticker"], "date")
    )
    assert len(latest_rows) == 12
    assert row_counts == [13 * 22, 3 * NUM_DAYS]
