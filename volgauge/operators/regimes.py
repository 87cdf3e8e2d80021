"""Regimes: quantile bins of a numeric column, with edges fitted on the training period only."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.functions.stamps import TimestampLike, timestamp_literal
from volgauge.operators.quantiles import even_fractions, exact_quantiles
from volgauge.schema import require_columns
from volgauge.settings import DEFAULT_REGIME_COUNT
from volgauge.sources.filesystem import read_json, write_json


class RegimeFitError(ValueError):
    """Raised when the training labels cannot be divided into two or more regimes."""


@dataclass(frozen=True)
class RegimeEdges:
    """Ascending bin edges for ``column``. The bins ``[e0, e1], (e1, e2], ...`` are numbered from 0."""

    column: str
    edges: tuple[float, ...]

    @classmethod
    def from_quantiles(cls, column: str, quantiles: list[float]) -> "RegimeEdges":
        """Build bin edges from quantiles. Duplicate edges are dropped, resulting in fewer regimes."""
        edges = tuple(sorted(set(quantiles)))
        if len(edges) < 3:
            raise RegimeFitError(
                f"{column} has too little variation in the training period to form two regimes"
            )
        return cls(column, edges)

    @classmethod
    def fit(
        cls, train: DataFrame, column: str, regime_count: int = DEFAULT_REGIME_COUNT
    ) -> "RegimeEdges":
        """Fit bin edges to the exact quantiles of all finite values in ``train``, pooled across tickers."""
        require_columns(train, [column])
        if regime_count < 2:
            raise ValueError("At least two regimes are needed")
        quantile_row = exact_quantiles(
            train, column, even_fractions(regime_count)
        ).first()
        if quantile_row is None:
            raise RegimeFitError(
                f"The training period is empty: it has no {column} values"
            )
        return cls.from_quantiles(column, quantile_row.quantiles)

    @classmethod
    def fit_until(
        cls,
        df: DataFrame,
        column: str,
        train_end: TimestampLike,
        regime_count: int = DEFAULT_REGIME_COUNT,
    ) -> "RegimeEdges":
        """Fit bin edges on the rows dated up to and including ``train_end``."""
        require_columns(df, ["date", column])
        return cls.fit(
            df.filter(F.col("date") <= timestamp_literal(train_end)),
            column,
            regime_count,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RegimeEdges":
        payload = read_json(spark, path)
        return cls(payload["column"], tuple(payload["edges"]))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    @property
    def bins(self) -> list[tuple[int, float, float]]:
        """The ``(regime, lower_edge, upper_edge)`` tuple for each bin."""
        return [
            (regime, self.edges[regime], self.edges[regime + 1])
            for regime in range(len(self.edges) - 1)
        ]

    def nearest_regime(self, value: Column) -> Column:
        """Return the bin index of ``value``, clamping out-of-range values to the first or last bin."""
        return sum((value > edge).cast("int") for edge in self.edges[1:-1])

    def regime(self) -> Column:
        """Return the column's bin index, or null if the value is missing or outside the training range."""
        value = F.col(self.column)
        return F.when(
            value.between(self.edges[0], self.edges[-1]), self.nearest_regime(value)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``regime`` column without dropping any rows."""
        require_columns(df, [self.column])
        return df.withColumn("regime", self.regime())


def add_regimes(
    df: DataFrame,
    column: str,
    train_end: TimestampLike,
    regime_count: int = DEFAULT_REGIME_COUNT,
) -> DataFrame:
    """Fit edges on the training period and add ``regime`` to all rows. The input should be materialized or cached."""
    return RegimeEdges.fit_until(df, column, train_end, regime_count).apply(df)
