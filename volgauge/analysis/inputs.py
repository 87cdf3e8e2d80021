"""Distribution, correlation and drift reports for model input features."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volgauge.functions.numbers import is_finite
from volgauge.functions.stamps import period_start
from volgauge.models.scaler import Scaler
from volgauge.models.vectors import correlation_matrix
from volgauge.operators.quantiles import exact_quantiles
from volgauge.sources.literals import create_local_dataframe
from volgauge.sources.scratch import materialize


def profile_by_regime(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return the row count, mean, sample standard deviation, min, exact median and max per feature and regime."""
    long_df = df.unpivot("regime", list(feature_cols), "feature", "value")
    group_cols = ["feature", "regime"]
    # Force zero when all values are equal, since merging partial moments can introduce floating-point error.
    stddev = F.stddev_samp("value") * (F.min("value") < F.max("value")).cast("int")
    stats_df = long_df.groupBy(group_cols).agg(
        F.count("*").alias("row_count"),
        F.avg("value").alias("mean_value"),
        stddev.alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count_if(is_finite(F.col("value").cast("double"))).alias("count"),
    )
    stats_df = materialize(stats_df)
    profile_df = stats_df.join(
        exact_quantiles(long_df, "value", [Fraction(1, 2)], group_cols, sizes=stats_df),
        group_cols,
    )
    median = F.col("quantiles")[0].alias("median_value")
    return profile_df.select(
        *group_cols,
        "row_count",
        "mean_value",
        "std_value",
        "min_value",
        median,
        "max_value"
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation for each pair of ``columns``, or null if either is constant.

    The columns must contain only finite values.
    """
    coefficients: dict[tuple[str, str], float] = {}
    row_count = 0
    if not df.isEmpty():
        scaler = Scaler.fit(df, sorted(columns))
        row_count, non_constant_cols = scaler.row_count, scaler.varying_inputs
        matrix = correlation_matrix(scaler.varying_z_scores(df), non_constant_cols)
        coefficients = {
            (a, b): matrix[i, j]
            for (i, a), (j, b) in combinations(enumerate(non_constant_cols), 2)
        }
    rows = [
        (*pair, row_count, coefficients.get(pair))
        for pair in combinations(sorted(columns), 2)
    ]
    schema = "feature_a string, feature_b string, row_count long, correlation double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def compute_monthly_drift(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Return the mean z-score, RMS z-score and count of rows outside the training range per feature and month."""
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            scaler.z_score(name).alias("z"),
            F.col(name).between(statistics.minimum, statistics.maximum).alias("inside"),
        )
        for name, statistics in scaler.statistics.items()
    ]
    return (
        df.select(
            period_start("date", "month").alias("month_start"),
            F.inline(F.array(*feature_structs)),
        )
        .groupBy("feature", "month_start")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("z").alias("mean_z"),
            F.sqrt(F.avg(F.col("z") * F.col("z"))).alias("rms_z"),
            F.count_if(~F.col("inside")).alias("outside_rows"),
        )
    )
