"""Regime distributions, durations and transitions in a labelled table."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from volgauge.functions.stamps import TimestampLike
from volgauge.operators.quantiles import exact_quantiles
from volgauge.operators.regimes import RegimeEdges
from volgauge.operators.series import Series
from volgauge.operators.splits import since, is_at_or_before
from volgauge.schema import BAR_KEY
from volgauge.settings import DEFAULT_REGIME_COUNT
from volgauge.sources.literals import create_local_dataframe


def describe_edges(train_df: DataFrame, edges: RegimeEdges) -> DataFrame:
    """Return the lower edge, upper edge and ``train_rows`` count of each regime, including empty regimes."""
    bins = create_local_dataframe(
        train_df.sparkSession,
        edges.bins,
        "regime int, lower_edge double, upper_edge double",
    )
    counts = (
        edges.apply(train_df).groupBy("regime").agg(F.count("*").alias("train_rows"))
    )
    return bins.join(counts, "regime", "left").fillna(0, ["train_rows"])


def count_rows_by_regime(
    labelled_df: DataFrame, train_end: TimestampLike, test_start: TimestampLike
) -> DataFrame:
    """Return each regime's row count and ``share`` in the ``all``, ``train`` and ``test`` scopes.

    Null regimes are reported as ``missing``.
    """
    scopes = F.array(
        F.lit("all"),
        F.when(is_at_or_before(train_end), "train"),
        F.when(since(test_start), "test"),
    )
    regime = F.coalesce(F.col("regime").cast("string"), F.lit("missing"))
    scoped_df = labelled_df.select(
        F.explode(scopes).alias("scope"), regime.alias("regime")
    ).filter("scope IS NOT NULL")
    counts = scoped_df.groupBy("scope", "regime").agg(F.count("*").alias("row_count"))
    return counts.withColumn(
        "share",
        F.col("row_count") / F.sum("row_count").over(Window.partitionBy("scope")),
    )


def count_regime_transitions(labelled_df: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Compute regime transition counts and probabilities for each row offset in ``steps``.

    Rows with a null regime still count towards the offset.
    """

    def add_future_regimes(df: DataFrame, window: WindowSpec) -> DataFrame:
        outcomes = [
            F.struct(
                F.lit(step).alias("step_rows"),
                F.lead("from_regime", step).over(window).alias("to_regime"),
            )
            for step in steps
        ]
        return df.withColumn("outcomes", F.array(*outcomes))

    series = Series.of(
        labelled_df.select(*BAR_KEY, F.col("regime").alias("from_regime"))
    )
    transitions = (
        series.rolling(add_future_regimes, after=max(steps))
        .rows.select("from_regime", F.inline("outcomes"))
        .dropna()
    )
    counts = transitions.groupBy("step_rows", "from_regime", "to_regime").agg(
        F.count("*").alias("pair_count")
    )
    from_regime_total = F.sum("pair_count").over(
        Window.partitionBy("step_rows", "from_regime")
    )
    return counts.withColumn("probability", F.col("pair_count") / from_regime_total)


def find_regime_spells(labelled_df: DataFrame, label: str) -> DataFrame:
    """Find each ticker's spells, or runs of consecutive rows in the same regime.

    A row with a null regime ends the current spell and is excluded.
    """
    numbered_df = (
        Series.of(labelled_df.select(*BAR_KEY, "regime", label))
        .number_runs("spell", F.col("regime"))
        .rows
    )
    spells = (
        numbered_df.filter("regime IS NOT NULL")
        .groupBy("ticker", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.max("regime").alias("regime"),
            F.count("*").alias("bar_count"),
            F.max(label).alias("peak_volatility"),
        )
    )
    return spells.drop("spell")


def compute_regime_breadth(
    labelled_df: DataFrame, label: str, regime_count: int = DEFAULT_REGIME_COUNT
) -> DataFrame:
    """Return the ticker count per regime, the exact median label and the index level for each date."""
    count_exprs = {
        "ticker_count": F.count("*"),
        **{
            f"regime_{regime}_rows": F.count_if(F.col("regime") == regime)
            for regime in range(regime_count)
        },
        "missing_rows": F.count_if(F.col("regime").isNull()),
    }
    counts_by_date = labelled_df.groupBy("date").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max("vix_close").alias("vix_close"),
    )
    medians = exact_quantiles(labelled_df, label, [Fraction(1, 2)], ["date"])
    median = F.col("quantiles")[0].alias("median_fwd_rv")
    return counts_by_date.join(medians, "date").select(
        "date", *count_exprs, median, "vix_close"
    )
