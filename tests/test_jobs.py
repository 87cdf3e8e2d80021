"""Tests for the batch jobs, mostly run through the CLI."""

import json
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import (
    NAN,
    assert_matches_sql,
    bar,
    day,
    make_downloads_df,
    collect_sorted_rows,
    run_sql,
)
from volgauge import cli
from volgauge.jobs.label import EDGES_FILE
from volgauge.jobs.serve import read_fetch_response
from volgauge.operators.regimes import RegimeEdges
from volgauge.plans import bars_sql, regimes_sql
from volgauge.plans.stages import INPUTS, TEST_START, TRAIN_END
from volgauge.schema import BAR_VALUES
from volgauge.sources.tables import table_path


@pytest.fixture
def run(spark, capsys):
    def run_command(command, **options):
        arguments = [command]
        for name, value in options.items():
            arguments += [
                "--" + name.replace("_", "-"),
                *map(str, value if isinstance(value, list) else [value]),
            ]
        cli.main(arguments)
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def assets(small_data):
    return table_path(small_data, "raw_bars")


@pytest.fixture
def index(small_data):
    return table_path(small_data, "index_bars")


def assert_files_sorted(directory):
    files = list(Path(directory).glob("*.parquet"))
    assert files
    for file in files:
        keys = list(
            zip(*pq.read_table(file, columns=["ticker", "date"]).to_pydict().values())
        )
        assert keys == sorted(keys)


def test_commands_chain_through_intermediate_tables(
    spark, run, small_data, assets, index, tmp_path
):
    clean_path, clean_index_path, merged_path, labelled_path, model_dir = (
        tmp_path / name for name in "abcde"
    )
    clean_report = run("clean", input_path=assets, output_path=clean_path)
    run("clean", input_path=index, output_path=clean_index_path, keep_arrival=[])
    merge_report = run(
        "merge",
        assets_path=clean_path,
        index_path=clean_index_path,
        output_path=merged_path,
    )
    label_report = run(
        "label", input_path=merged_path, output_path=labelled_path, train_end=TRAIN_END
    )
    for directory in (clean_path, merged_path, labelled_path):
        assert_files_sorted(directory)
    assert_matches_sql(
        spark.read.parquet(str(labelled_path)),
        regimes_sql.LABELLED_FEATURES,
        small_data,
    )
    assert (
        merge_report["row_count"]
        == clean_report["row_count"]
        > merge_report["rows_without_context"]
        > 0
    )
    assert (
        clean_report["first_tickers"]
        == sorted(set(pq.read_table(clean_path)["ticker"].to_pylist()))[:10]
    )
    assert sum(label_report["rows_per_regime"].values()) == label_report["row_count"]
    assert (
        list(RegimeEdges.load(spark, f"{labelled_path}/{EDGES_FILE}").edges)
        == label_report["edges"]
    )

    train_options = {
        "data_path": labelled_path,
        "test_start": TEST_START,
        "output_folder": model_dir,
        "trees": 8,
    }
    with pytest.raises(ValueError, match=r"overlap in \d+ rows"):
        run("train", train_end="2024-01-31", **train_options)
    report = run("train", train_end=TRAIN_END, **train_options)
    metrics = json.loads((model_dir / "metrics.json").read_text())
    assert metrics == report["metrics"]
    assert metrics["feature_cols"] == list(INPUTS)
    assert set(metrics["models"]["rf"]["top_features"]) == set(INPUTS)
    assert all(
        sum(map(sum, model["confusion_matrix"])) == metrics["test_size"]
        for model in metrics["models"].values()
    )
    test_stats = report["splits"]["test"]
    assert test_stats["size"] + test_stats["without_regime"] + test_stats[
        "without_inputs"
    ] == sum(test_stats["rows_per_regime"].values())

    assert (
        run(
            "forecast",
            merged_path=merged_path,
            model_folder=model_dir,
            output_path=tmp_path / "f",
        )["row_count"]
        > 0
    )
    with pytest.raises(ValueError, match="vix_close"):
        run(
            "forecast",
            merged_path=clean_path,
            model_folder=model_dir,
            output_path=tmp_path / "f",
        )


def test_clean_and_train_accept_parquet_written_by_pandas(spark, run, tmp_path):
    dates = pd.date_range("2024-01-01 09:30", periods=60, tz="Asia/Tokyo")
    pd.DataFrame(
        {"date": dates, "ticker": "AAA", **dict.fromkeys(BAR_VALUES, 1)}
    ).to_parquet(tmp_path / "bars")
    clean_report = run(
        "clean",
        input_path=tmp_path / "bars",
        output_path=tmp_path / "clean",
        zone="Asia/Tokyo",
    )
    assert clean_report["first_date"].startswith("2024-01-01T09:30")

    labelled_data = {
        "date": dates.tz_localize(None),
        "rv_10": [0.1, 0.5, 9.0] * 20,
        "regime": [0.0, 1.0, NAN] * 20,
    }
    pd.DataFrame(labelled_data).to_parquet(tmp_path / "labelled")
    cutoffs = {"train_end": "2024-01-31", "test_start": "2024-01-31"}
    report = run(
        "train",
        data_path=tmp_path / "labelled",
        output_folder=tmp_path / "models",
        trees=3,
        **cutoffs,
    )
    assert report["splits"]["test"]["rows_per_regime"] == {
        "0": 10,
        "1": 10,
        "missing": 10,
    }
    assert [model["accuracy"] for model in report["metrics"]["models"].values()] == [
        1.0,
        1.0,
    ]


@pytest.mark.parametrize(
    "named", [True, False], ids=["zones in the files", "zones as options"]
)
def test_assets_and_index_in_different_timezones_join_on_local_time(
    spark, run, small_data, tmp_path, named
):
    sources = {
        "assets": ("raw_bars", "America/New_York"),
        "index": ("index_bars", "America/Chicago"),
    }
    options = {
        "train_end": TRAIN_END,
        "test_start": TEST_START,
        "output_folder": tmp_path,
        "trees": 2,
        "depth": 2,
    }
    for source, (table_name, timezone) in sources.items():
        bars_pdf = pd.read_parquet(table_path(small_data, table_name))
        dates = bars_pdf["date"].dt.tz_localize(timezone)
        bars_pdf.assign(date=dates if named else dates.dt.tz_convert("UTC")).to_parquet(
            tmp_path / source
        )
        options |= {f"{source}_path": tmp_path / source} | (
            {} if named else {f"{source}_zone": timezone}
        )
    run("run-all", **options)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/labelled"),
        regimes_sql.LABELLED_FEATURES,
        small_data,
    )


def test_purging_removes_only_lookahead_rows(
    spark, run, small_data, assets, index, tmp_path
):
    run(
        "merge-raw",
        assets_path=assets,
        index_path=index,
        output_path=tmp_path / "merged",
    )
    options = {
        "train_end": TRAIN_END,
        "test_start": TEST_START,
        "output_folder": tmp_path,
        "trees": 4,
    }
    report = run("train-purged", merged_path=tmp_path / "merged", **options)
    fits = {(fit["model"], fit["purged"]): fit for fit in report["fits"]}
    saved_metrics = json.loads((tmp_path / "purged" / "metrics.json").read_text())
    for model in ("logreg", "rf"):
        unpurged = fits[model, False]
        purged = fits[model, True]
        assert (
            unpurged["removed_rows"],
            unpurged["f1_change"],
            unpurged["test_size"],
        ) == (0, 0, purged["test_size"])
        assert (
            purged["removed_rows"]
            == len(run_sql(regimes_sql.LOOKAHEAD_ROWS, small_data)[1])
            > 0
        )
        assert purged["auc_change"] == pytest.approx(
            saved_metrics["models"][model]["roc_auc"] - unpurged["roc_auc"]
        )


def test_split_applies_settings_and_overwrites_previous_output(
    spark, run, assets, tmp_path
):
    run("clean", input_path=assets, output_path=tmp_path / "bars")
    options = {
        "input_path": tmp_path / "bars",
        "output_folder": tmp_path,
        "train_end": TRAIN_END,
    }
    assert (
        run("split", **options, validation_end="2024-03-28")["rows_per_split"][
            "validation"
        ]
        > 0
    )
    run("split", **options, return_windows=[3, 7], volume_windows=[4], horizon=2)
    validation_df, test_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("validation", "test")
    )
    assert validation_df.isEmpty() and validation_df.schema == test_df.schema
    assert test_df.columns[-6:] == [
        "rv_3",
        "rv_7",
        "vol_mean_4",
        "vol_std_4",
        "fwd_rv_2",
        "regime",
    ]


def test_extract_adjusts_prices_before_resampling(spark, run, tmp_path):
    matching_bars = [
        bar(1, day(1), close=20.0, adj_close=10.0),
        bar(2, day(2), close=11.0),
    ]
    bars = [*matching_bars, bar(3, day(3)), bar(4, day(1), "BBB")]
    make_downloads_df(spark, bars).write.parquet(f"{tmp_path}/bars")
    options = {
        "tickers": ["AAA"],
        "start": "2024-01-01",
        "end": "2024-01-03",
        "period": "week",
        "adjusted": [],
    }
    run("extract", bars_path=tmp_path / "bars", output_path=tmp_path / "out", **options)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (day(1), "AAA", 10.0, 11.0, 10.0, 11.0, None, 200.0, 2)
    ]


def test_fetch_responses_are_reported_and_retrievable_by_id(
    spark, run, small_data, assets, tmp_path
):
    paths = {"output_path": tmp_path / "answers", "report_path": tmp_path / "report"}
    run(
        "answer-requests",
        bars_path=assets,
        requests_path=table_path(small_data, "fetch_requests"),
        **paths,
    )
    response_df = read_fetch_response(spark, f"{tmp_path}/answers", 1)
    assert_matches_sql(
        response_df, f"FROM ({bars_sql.REQUESTED_BARS}) WHERE fetch_id = 1", small_data
    )
    assert (
        spark.read.parquet(f"{tmp_path}/report").where("fetch_id = 1").first().row_count
        == response_df.count()
    )


def test_unparseable_timestamps_are_quarantined_unchanged(
    spark, run, medium_data, tmp_path
):
    paths = {
        "output_path": tmp_path / "bars",
        "quarantine_path": tmp_path / "quarantine",
    }
    run("clean-intraday", input_path=table_path(medium_data, "hourly_bars"), **paths)
    reference_sql = f"SELECT row_id, date FROM hourly_bars WHERE {bars_sql.parse_timestamp_sql('date')} IS NULL"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/quarantine").select("row_id", "date"),
        reference_sql,
        medium_data,
    )


@pytest.mark.parametrize("command", [*cli.JOBS, *cli.STREAMS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"volgauge {command}" in capsys.readouterr().out
