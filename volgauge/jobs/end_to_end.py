"""Resumable end-to-end pipeline from downloaded bars to saved models."""

import hashlib
import json
from collections.abc import Callable
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from volgauge.analysis.summary import (
    SUMMARY_COLUMNS,
    summarise_bars,
    summary_from_record,
    union_named_tables,
)
from volgauge.functions.stamps import TimestampLike
from volgauge.jobs.clean import clean_bar_table
from volgauge.jobs.label import label_merged_table
from volgauge.jobs.merge import merge_clean_tables
from volgauge.jobs.result import JobResult, finish_job
from volgauge.jobs.train import train_baselines
from volgauge.models.forest import DEFAULT_FOREST, ForestSettings
from volgauge.operators.splits import add_split, input_columns, filter_usable_rows
from volgauge.settings import DEFAULT_FEATURES, DEFAULT_REGIME_COUNT
from volgauge.sources.filesystem import exists, fingerprint, read_json, write_json
from volgauge.sources.literals import create_local_dataframe
from volgauge.sources.parquet import read_parquet
from volgauge.sources.scratch import scratch_scope

TABLE_STAGES = ("clean_assets", "clean_index", "merged", "labelled")


class _StageRunner:
    """Runs pipeline stages, skipping those that have a completion marker in ``_receipts``.

    The marker is written after the output and named with a hash of the settings, inputs and output. A stage
    reruns if it was interrupted or if any of the three has changed, since no marker will match.
    Each marker stores the stage's report and the summary statistics of its table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.ran: list[str] = []
        self.reports: dict[str, dict[str, Any]] = {}
        self.extents: dict[str, dict[str, Any]] = {}

    def run(
        self,
        stage: str,
        job: Callable[..., JobResult],
        inputs: list[str],
        output_arg: str,
        **settings: Any,
    ) -> str:
        """Run ``job`` if needed, passing the stage's path as the keyword named by ``output_arg``. Return that path."""
        path = f"{self.folder}/{stage}"
        if exists(self.spark, path) and exists(
            self.spark, marker_path := self._receipt(stage, [*inputs, path], settings)
        ):
            self.reports[stage] = read_json(self.spark, marker_path)
            self.extents |= self.reports[stage].pop("extents", {})
            return path
        with scratch_scope(self.spark):
            result = job(self.spark, *inputs, **{output_arg: path}, **settings)
        write_json(
            self.spark,
            self._receipt(stage, [*inputs, path], settings),
            result.report | {"extents": result.extents},
        )
        self.reports[stage] = result.report
        self.extents |= result.extents
        self.ran.append(stage)
        return path

    def _receipt(self, stage: str, paths: list[str], settings: dict[str, Any]) -> str:
        state = json.dumps(
            [settings, {path: fingerprint(self.spark, path) for path in paths}],
            default=str,
        )
        return f"{self.folder}/_receipts/{stage}-{hashlib.sha256(state.encode()).hexdigest()}.json"


def prepare_model_table(
    spark: SparkSession,
    assets_path: str,
    index_path: str,
    train_end: TimestampLike,
    output_folder: str,
    horizon: int = DEFAULT_FEATURES.horizon,
    regime_count: int = DEFAULT_REGIME_COUNT,
    assets_zone: str | None = None,
    index_zone: str | None = None,
) -> JobResult:
    """Run and persist the clean, merge and label stages, skipping completed ones. Report on each stage."""
    runner = _StageRunner(spark, output_folder)
    assets = runner.run(
        "clean_assets", clean_bar_table, [assets_path], "output_path", zone=assets_zone
    )
    index = runner.run(
        "clean_index",
        clean_bar_table,
        [index_path],
        "output_path",
        keep_arrival=True,
        zone=index_zone,
    )
    merged_path = runner.run(
        "merged", merge_clean_tables, [assets, index], "output_path"
    )
    label_settings = {
        "train_end": train_end,
        "horizon": horizon,
        "regime_count": regime_count,
    }
    labelled_path = runner.run(
        "labelled", label_merged_table, [merged_path], "output_path", **label_settings
    )
    prepared = finish_job(
        output_folder,
        read_parquet(spark, labelled_path),
        stages_run=runner.ran,
        **runner.reports,
    )
    return replace(prepared, extents=runner.extents)


def run_end_to_end(
    spark: SparkSession,
    assets_path: str,
    index_path: str,
    train_end: TimestampLike,
    test_start: TimestampLike,
    output_folder: str,
    horizon: int = DEFAULT_FEATURES.horizon,
    regime_count: int = DEFAULT_REGIME_COUNT,
    forest: ForestSettings = DEFAULT_FOREST,
    assets_zone: str | None = None,
    index_zone: str | None = None,
) -> JobResult:
    """Run and persist the clean, merge, label and train stages, skipping completed ones. Summarise each stage."""
    prepared = prepare_model_table(
        spark,
        assets_path,
        index_path,
        train_end,
        output_folder,
        horizon,
        regime_count,
        assets_zone,
        index_zone,
    )
    runner = _StageRunner(spark, output_folder)
    labelled_path = f"{output_folder}/labelled"
    train_settings = {
        "train_end": train_end,
        "test_start": test_start,
        "forest": forest,
    }
    runner.run(
        "models", train_baselines, [labelled_path], "output_folder", **train_settings
    )

    def get_table_summary(path: str) -> DataFrame:
        # Completion markers written by older library versions have no summary statistics.
        record = prepared.extents.get(path)
        return (
            summary_from_record(spark, record)
            if record
            else summarise_bars(read_parquet(spark, path))
        )

    stage_stats = union_named_tables(
        {
            stage: get_table_summary(f"{output_folder}/{stage}")
            for stage in TABLE_STAGES
        },
        "stage",
    )
    usable_rows = filter_usable_rows(
        add_split(prepared.table, train_end, test_start), input_columns(prepared.table)
    )
    split_names = create_local_dataframe(spark, [("train",), ("test",)], "split string")
    split_stats = (
        split_names.join(summarise_bars(usable_rows, ["split"]), "split", "left")
        .fillna(0)
        .withColumnRenamed("split", "stage")
    )
    summary = stage_stats.unionByName(split_stats).select("stage", *SUMMARY_COLUMNS)
    return finish_job(
        output_folder, summary, stages_run=[*prepared.report["stages_run"], *runner.ran]
    )
