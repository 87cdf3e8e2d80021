"""Job result type and reporting helpers."""

import json
import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger("volgauge")


@dataclass(frozen=True)
class JobResult:
    """A job's output table as written, with a report of JSON-serialisable metrics.

    ``extents`` maps the path of each table profiled for the report to its summary statistics.
    """

    table: DataFrame
    report: dict[str, Any]
    extents: dict[str, dict[str, Any]] = field(default_factory=dict)


def as_records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a small aggregated DataFrame as a list of JSON-serialisable dicts."""
    json_rows = df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).collect()
    return [json.loads(json_str) for (json_str,) in json_rows]


def finish_job(
    output_path: str,
    table: DataFrame,
    extent: dict[str, Any] | None = None,
    **report: Any
) -> JobResult:
    """Log the report and return it with the output table and its optional summary statistics (``extent``)."""
    logger.info("Wrote %s: %s", output_path, json.dumps(report, ensure_ascii=False))
    return JobResult(table, report, {output_path: extent} if extent else {})
