"""Per-ticker ridge regression, solved from aggregated moments to avoid collecting each ticker's rows."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volgauge.schema import require_columns


def _determinant(matrix: list[list[Column]]) -> Column:
    """Compute the determinant by cofactor expansion along the first row, which suits the few inputs used here."""
    if len(matrix) == 1:
        return matrix[0][0]
    total = F.lit(0.0)
    for index, entry in enumerate(matrix[0]):
        term = entry * _determinant(
            [row[:index] + row[index + 1 :] for row in matrix[1:]]
        )
        total = total - term if index % 2 else total + term
    return total


def fit_ticker_regressions(
    train: DataFrame,
    target: str,
    slopes: Mapping[str, str],
    penalty: float = 0.001,
    min_rows: int = 30,
) -> DataFrame:
    """Fit tickers with at least ``min_rows`` rows; return ``train_rows``, ``intercept`` and the ``slopes`` columns.

    ``slopes`` maps each input column to its coefficient column. The fit minimises the sum of squared errors plus
    ``penalty`` times the sum of squared slopes.
    """
    inputs = list(slopes)
    require_columns(train, ["ticker", target, *inputs])
    row_count = F.count("*")

    def get_moment(first: str, second: str) -> Column:
        return F.col("_by_".join(sorted((first, second))))

    cross_products = [
        (
            F.covar_pop(first, second) * row_count
            + (penalty if first == second else 0.0)
        ).alias(f"{first}_by_{second}")
        for first, second in combinations_with_replacement(sorted([*inputs, target]), 2)
    ]
    means = [F.avg(name).alias(name) for name in [*inputs, target]]
    moments = train.groupBy("ticker").agg(
        row_count.alias("train_rows"), *means, *cross_products
    )

    def compute_determinant(columns: list[str]) -> Column:
        return _determinant(
            [[get_moment(name, column) for column in columns] for name in inputs]
        )

    denominator = compute_determinant(inputs)
    cramer_slopes = {
        slopes[name]: compute_determinant(
            [target if column == name else column for column in inputs]
        )
        / denominator
        for name in inputs
    }
    intercept = F.col(target) - sum(
        F.col(slopes[name]) * F.col(name) for name in inputs
    )
    coefficients = moments.filter(F.col("train_rows") >= min_rows).withColumns(
        cramer_slopes
    )
    return coefficients.select(
        "ticker", "train_rows", intercept.alias("intercept"), *slopes.values()
    )


def score_ticker_regressions(
    fits: DataFrame, test: DataFrame, target: str, slopes: Mapping[str, str], naive: str
) -> DataFrame:
    """Add ``test_rows``, the model's ``test_rmse`` and the baseline ``naive_rmse``, using ``naive`` as the forecast."""

    def root_mean_square_error(forecast: Column) -> Column:
        return F.sqrt(F.avg((forecast - F.col(target)) ** 2))

    prediction = F.col("intercept") + sum(
        F.col(slope) * F.col(name) for name, slope in slopes.items()
    )
    metrics = (
        test.join(fits, "ticker")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("test_rows"),
            root_mean_square_error(prediction).alias("test_rmse"),
            root_mean_square_error(F.col(naive)).alias("naive_rmse"),
        )
    )
    scored_df = fits.join(metrics, "ticker", "left").fillna(0, ["test_rows"])
    return scored_df.select(
        "ticker",
        "train_rows",
        "test_rows",
        "intercept",
        *slopes.values(),
        "test_rmse",
        "naive_rmse",
    )
