"""GARCH(1,1) per ticker, with the long-run variance fixed at the mean squared return.

In units of the long-run variance, the variance starts at 1 and moves to
``1 - alpha - beta + alpha * square + beta * variance``. That is ``1 + alpha * memory``, where the memory, the sum of
all earlier ``square - 1`` discounted by ``beta``, does not depend on ``alpha``. The likelihood can have several peaks,
so every ``beta`` of a grid gets a Newton search for ``alpha`` from the best of several starts, and the grid is then
refined around the best one.

Returns are packed into segments. A ticker that fits into one is searched inside a single task. The segments of a
longer one are evaluated in parallel, each from the exact memory of all before it, so their length changes nothing.
"""

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volgauge.operators.series import Series
from volgauge.operators.sizing import get_shuffle_partitions
from volgauge.schema import require_columns
from volgauge.settings import TRADING_DAYS_PER_YEAR
from volgauge.sources.scratch import materialize

MAX_PERSISTENCE = 0.999
SEGMENT_ROWS = 16_384

_BETA_STEPS = (0.01, 0.001, 0.0001)
_REFINEMENT_RADIUS = 10
# Starts for alpha, as shares of the most that beta leaves it. Outliers put peaks close to both ends.
_INITIAL_ALPHA_FRACTIONS = np.array([0, 0.003, 0.03, 0.15, 0.45, 0.8, 0.97, 1])
_NEWTON_STEPS = 4
# A search is a series of passes over the returns. Each lays a new grid of betas of some step, or takes a Newton step.
_SEARCH_PASSES = [
    step for grid_step in _BETA_STEPS for step in (grid_step, *[None] * _NEWTON_STEPS)
]
# Few enough to stay in the processor's cache.
_VARIANCE_BATCH_SIZE = 12_000
_ROUNDING_TOLERANCE = 1e-15

# The columns of a table of trials. Slope and curvature are the derivatives of the loss by alpha.
_TRIAL_COLUMNS = ("beta", "alpha", "loss", "slope", "curvature", "closing")
_BETA, _ALPHA, _LOSS = range(3)
_TRIAL_SCHEMA = "ticker string, " + ", ".join(
    f"{name} double" for name in _TRIAL_COLUMNS
)

# The functions below travel with their tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _select_best_trial(trials: np.ndarray) -> np.ndarray:
    return trials[np.lexsort(trials[:, [_ALPHA, _BETA, _LOSS]].T)[0]]


def _propose_next_points(
    trials: np.ndarray, grid_step: float | None
) -> tuple[np.ndarray, np.ndarray]:
    """The betas to try after ``trials``, and a column of alphas for each."""
    if grid_step is None:
        return _propose_newton_points(trials)
    centre = 0.0
    reach = round(1 / grid_step)
    shares = _INITIAL_ALPHA_FRACTIONS
    if len(trials):
        centre, alpha, *_ = _select_best_trial(trials)
        reach = _REFINEMENT_RADIUS
        shares = np.array([0, alpha and alpha / (MAX_PERSISTENCE - centre), 1])
    betas = np.around(centre + np.arange(-reach, reach + 1) * grid_step, 6)
    betas = np.abs(betas[(betas >= 0) & (betas <= MAX_PERSISTENCE)])
    return betas, shares[:, None] * np.maximum(
        MAX_PERSISTENCE - betas - _ROUNDING_TOLERANCE, 0
    )


def _propose_newton_points(trials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From each beta's best alpha, a Newton step, or else halfway to the next alpha that was tried downhill."""
    ordered = trials[np.lexsort(trials[:, [_ALPHA, _LOSS, _BETA]].T)]
    by_beta = ordered.reshape(len(np.unique(trials[:, _BETA])), -1, len(_TRIAL_COLUMNS))
    betas, alphas, _, slopes, curvatures, _ = by_beta[:, 0].T
    ahead = (by_beta[..., _ALPHA] - alphas[:, None]) * -np.sign(slopes)[:, None]
    room = np.nan_to_num(np.where(ahead > 0, ahead, np.inf).min(axis=1), posinf=0)
    steps = np.divide(
        np.abs(slopes),
        curvatures,
        out=room / 2,
        where=np.abs(slopes) < room * curvatures,
    )
    return betas, (alphas - np.sign(slopes) * steps)[None]


def _compute_decayed_sums(
    squares: np.ndarray, betas: np.ndarray, opening: np.ndarray | float = 0.0
) -> np.ndarray:
    """A row per beta: the memory before every return and after the last, by doubling the span that is summed."""
    memories = np.tile(np.append(0, squares - 1), (len(betas), 1))
    memories[:, 0] = opening
    for span in 2 ** np.arange(len(squares).bit_length()):
        memories[:, span:] += betas[:, None] ** span * memories[:, :-span]
    return memories


def _evaluate_points(
    squares: np.ndarray, memories: np.ndarray, betas: np.ndarray, alphas: np.ndarray
) -> np.ndarray:
    """A trial for each point. The loss is the sum of ``ln(variance) + square / variance``."""
    sums = np.empty((3, *alphas.shape))
    width = _VARIANCE_BATCH_SIZE // len(squares) + 1
    for own in (slice(first, first + width) for first in range(0, len(betas), width)):
        memory = memories[own, :-1].copy()
        for row, alpha in enumerate(alphas[:, own, None]):
            precision = 1 / (1 + alpha * memory)
            pull = memory * precision
            relief = pull * precision
            sums[0, row, own] = np.vecdot(precision, squares) - np.log(precision).sum(
                axis=1
            )
            sums[1, row, own] = pull.sum(axis=1) - np.vecdot(relief, squares)
            sums[2, row, own] = 2 * np.vecdot(pull * relief, squares) - np.vecdot(
                pull, pull
            )
    columns = (
        np.broadcast_to(betas, alphas.shape),
        alphas,
        *sums,
        1 + alphas * memories[:, -1],
    )
    return np.column_stack([column.ravel() for column in columns])


def _search_whole_series(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def search(squares: np.ndarray) -> np.ndarray:
        trials = np.empty((0, len(_TRIAL_COLUMNS)))
        bests = []
        for grid_step in _SEARCH_PASSES:
            betas, alphas = _propose_next_points(trials, grid_step)
            if grid_step:
                trials = trials[:0]
                memories = _compute_decayed_sums(squares, betas)
            trials = np.vstack(
                [trials, _evaluate_points(squares, memories, betas, alphas)]
            )
            bests.append(_select_best_trial(trials))
        return _select_best_trial(np.array(bests))

    for batch in batches:
        fits = [
            (row.ticker, *search(row.square / row.long_run_variance))
            for row in batch.itertuples()
        ]
        yield pd.DataFrame(fits, columns=["ticker", *_TRIAL_COLUMNS])


def _compute_initial_states(segments: DataFrame) -> DataFrame:
    """Each segment's ``opening`` memory for its ticker's ``betas``, chained from one sum per earlier segment."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            added = _compute_decayed_sums(
                row.square / row.long_run_variance, row.betas
            )[:, -1]
            sums = {
                "beta": row.betas,
                "kept": row.betas ** len(row.square),
                "memory": added,
            }
            yield pd.DataFrame({"ticker": row.ticker, "segment": row.segment, **sums})

    def chain(sums: pd.DataFrame) -> pd.DataFrame:
        ordered = sums.sort_values("segment")
        memories = [0.0]
        for kept, added in zip(ordered["kept"], ordered["memory"], strict=True):
            memories.append(kept * memories[-1] + added)
        return ordered.assign(memory=memories[:-1])

    schema = "ticker string, segment long, beta double, kept double, memory double"
    chained = (
        _repartition_segments(segments)
        .mapInPandas(summarise, schema)
        .groupBy("ticker", "beta")
        .applyInPandas(chain, schema)
    )
    by_beta = F.sort_array(F.collect_list(F.struct("beta", "memory")))
    return chained.groupBy("ticker", "segment").agg(by_beta["memory"].alias("opening"))


def _propose_candidates(trials: DataFrame, grid_step: float | None) -> DataFrame:
    def propose(own: pd.DataFrame) -> pd.DataFrame:
        betas, alphas = _propose_next_points(
            own.reindex(columns=_TRIAL_COLUMNS).dropna().to_numpy(), grid_step
        )
        return pd.DataFrame(
            {"ticker": own["ticker"][:1], "betas": [betas], "alphas": [alphas.ravel()]}
        )

    return trials.groupBy("ticker").applyInPandas(
        propose, "ticker string, betas array<double>, alphas array<double>"
    )


def _evaluate_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for row in (row for batch in batches for row in batch.itertuples()):
        squares = row.square / row.long_run_variance
        alphas = row.alphas.reshape(-1, len(row.betas))
        trials = _evaluate_points(
            squares,
            _compute_decayed_sums(squares, row.betas, row.opening),
            row.betas,
            alphas,
        )
        keys = {
            "ticker": row.ticker,
            "segment": row.segment,
            "point": range(len(trials)),
        }
        yield pd.DataFrame(trials, columns=_TRIAL_COLUMNS).assign(**keys)


def _search_across_segments(segments: DataFrame) -> DataFrame:
    """The passes of ``_search_whole_series``, each of them a job over all segments."""
    totals = [
        *(F.first(name).alias(name) for name in ("beta", "alpha")),
        *(F.sum(name).alias(name) for name in ("loss", "slope", "curvature")),
        F.max_by("closing", "segment").alias("closing"),
    ]
    trials = segments.select("ticker").distinct()
    passes = []
    for grid_step in _SEARCH_PASSES:
        asked = segments.join(
            materialize(_propose_candidates(trials, grid_step)), "ticker"
        )
        if grid_step:
            openings = materialize(_compute_initial_states(asked))
        opened = _repartition_segments(asked).join(openings, ["ticker", "segment"])
        parts = opened.mapInPandas(
            _evaluate_segments, f"{_TRIAL_SCHEMA}, segment long, point long"
        )
        passes.append(
            materialize(parts.groupBy("ticker", "point").agg(*totals).drop("point"))
        )
        trials = passes[-1] if grid_step else trials.union(passes[-1])
    best = F.min(
        F.struct("loss", *(name for name in _TRIAL_COLUMNS if name != "loss"))
    ).alias("best")
    return (
        reduce(DataFrame.union, passes)
        .groupBy("ticker")
        .agg(best)
        .select("ticker", "best.*")
    )


def _repartition_segments(segments: DataFrame) -> DataFrame:
    """Segments are few bytes but much work, so they get all shuffle partitions rather than a share by size."""
    return segments.repartition(get_shuffle_partitions(segments), "ticker", "segment")


def fit_garch(
    returns: DataFrame,
    min_returns: int = 100,
    annualization: float = TRADING_DAYS_PER_YEAR,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Fit every ticker that has ``min_returns`` known values of ``log_return``, not all of them 0.

    Gives ``return_count``, ``long_run_variance``, ``alpha``, ``beta``, the Gaussian ``log_likelihood`` without its
    constant, and ``next_volatility``, the annualised forecast for the step after the last return.
    """
    require_columns(returns, ["ticker", "date", "log_return"])
    squares = returns.dropna(subset="log_return").select(
        "ticker", "date", (F.col("log_return") ** 2).alias("square")
    )
    packed = materialize(Series.of(squares).segments(["square"], segment_rows))

    count = F.col("return_count")
    variance = F.col("long_run_variance")
    total = F.sum(
        F.aggregate("square", F.lit(0.0), lambda so_far, square: so_far + square)
    )
    size = F.sum(F.size("square"))
    tickers = packed.groupBy("ticker").agg(
        size.alias("return_count"), (total / size).alias("long_run_variance")
    )
    tickers = materialize(tickers.where((count >= min_returns) & (variance > 0)))

    short = tickers.where(count <= segment_rows)
    long = tickers.where(count > segment_rows)
    best = _repartition_segments(packed.join(short, "ticker")).mapInPandas(
        _search_whole_series, _TRIAL_SCHEMA
    )
    if not long.isEmpty():
        best = best.unionByName(_search_across_segments(packed.join(long, "ticker")))
    return tickers.join(best, "ticker").select(
        *tickers.columns,
        "alpha",
        "beta",
        (-0.5 * (F.col("loss") + count * F.log(variance))).alias("log_likelihood"),
        F.sqrt(annualization * variance * F.col("closing")).alias("next_volatility"),
    )
