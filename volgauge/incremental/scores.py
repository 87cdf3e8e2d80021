"""Weekly model metrics, refreshed incrementally as scores are inserted or updated."""

from pyspark.sql import DataFrame, SparkSession

from volgauge.evaluation.archive import SCORE_KEY, compute_weekly_metrics
from volgauge.incremental.stored import BY_WEEK, BY_YEAR, StoredTable
from volgauge.operators.cleaning import deduplicate_keep_last


class WeeklyMetricsTable:
    """Stores accuracy and macro F1 per run and week, using the highest ``score_id`` per run, ticker and date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.scores = StoredTable(spark, f"{folder}/scores", BY_WEEK)
        self.table = StoredTable(
            spark, f"{folder}/metrics", BY_YEAR, time_column="week_start"
        )

    def merge(self, scores: DataFrame) -> None:
        """Upsert the scores and recompute metrics for the affected weeks. Replaying a batch writes no rows."""
        latest = deduplicate_keep_last(
            scores.select(*SCORE_KEY, "score_id", "regime", "prediction"),
            SCORE_KEY,
            "score_id",
        )
        self.scores.merge_last(latest, SCORE_KEY, "score_id")
        if not self.table.exists():
            self.table.replace(
                compute_weekly_metrics(self.scores.read()), source=self.scores
            )
            return
        affected_scores = self.scores.read(
            self.scores.partitions_during(
                self.scores.changes_for(self.table, "score_id")
            )
        )
        affected_weeks = affected_scores.select(
            self.scores.period_start().alias("week_start")
        ).distinct()
        stale_metrics = self.table.read().join(affected_weeks, "week_start", "semi")
        self.table.revise(
            compute_weekly_metrics(affected_scores),
            stale_metrics,
            ["run_id", "week_start"],
            self.scores,
        )

    def read(self) -> DataFrame:
        """Read the current metrics."""
        return self.table.read()
