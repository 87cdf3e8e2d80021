"""A hidden Markov model of returns, whose states differ in volatility and are shared by all tickers.

Emissions are zero-inflated: a return is exactly 0 (e.g. a stale quote) with a state-specific probability, and otherwise
follows a zero-centred Student t distribution. The heavy tails prevent stock splits and bad quotes from being fitted as
a separate state.

Returns are packed into segments, and each task processes a few hundred segments per vectorised batch. Each segment is
summarised by a small transfer matrix. Products of these matrices propagate the forward and backward probabilities
across segments, so fitting and filtering results do not depend on the segment length.
"""

import logging
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volgauge.functions.numbers import array_argmax
from volgauge.operators.series import Series
from volgauge.schema import require_columns
from volgauge.session import session_setting
from volgauge.sources.filesystem import read_json, write_json
from volgauge.sources.scratch import materialize, scratch_scope

DEGREES_OF_FREEDOM = 6
SEGMENT_ROWS = 2_048

_INITIAL_SELF_TRANSITION_PROBABILITY = 0.98
# Keeps every probability positive, so that no sequence of returns has zero likelihood.
_EPSILON = 1e-12
_SEGMENT_BATCH_SIZE = 512
# Cap Arrow batches by bytes: Spark otherwise batches thousands of rows, however many returns each row holds.
_ARROW_BATCH_CONFIG = ("spark.sql.execution.arrow.maxBytesPerBatch", str(2**21))
_SEGMENTS_PER_BUNDLE = 256

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _iter_padded_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield groups of similar-length segments, with their NaN-padded step-by-segment return matrix and their lengths.

    Only one group at a time is copied out of its batch.
    """
    for batch in batches:
        all_lengths = batch["log_return"].value_lengths().to_numpy().astype(np.int64)
        length_order = np.argsort(all_lengths)
        for start in range(0, len(batch), _SEGMENT_BATCH_SIZE):
            indices = length_order[start : start + _SEGMENT_BATCH_SIZE]
            segments = batch.take(indices)
            lengths = all_lengths[indices]
            values = segments["log_return"].flatten().to_numpy(zero_copy_only=False)
            returns = np.full((len(segments), lengths.max()), np.nan)
            returns[np.arange(lengths.max()) < lengths[:, None]] = values
            yield segments, returns.T, lengths


@dataclass(frozen=True)
class HiddenStateModel:
    """Initial, transition and zero-return probabilities and return scales, with states in ascending variance order."""

    initial: np.ndarray
    transitions: np.ndarray
    scales: np.ndarray
    zero_chances: np.ndarray
    converged: bool = True

    @property
    def variances(self) -> np.ndarray:
        """The variance of one return in each state."""
        return (
            (1 - self.zero_chances)
            * self.scales**2
            * DEGREES_OF_FREEDOM
            / (DEGREES_OF_FREEDOM - 2)
        )

    def likelihoods(self, returns: np.ndarray) -> np.ndarray:
        """Compute each return's emission likelihood per state, up to a constant factor. Missing returns get 1."""
        kernel_base = 1 + (returns[..., None] / self.scales) ** 2 / DEGREES_OF_FREEDOM
        density = kernel_base ** (-(DEGREES_OF_FREEDOM + 1) / 2) / self.scales
        emissions = np.where(
            returns[..., None] == 0,
            self.zero_chances,
            (1 - self.zero_chances) * density,
        )
        return np.where(np.isnan(returns[..., None]), 1.0, emissions)

    def filter(
        self, likelihoods: np.ndarray, initial_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return each step's filtered state probabilities and predictive likelihood."""
        filtered = np.empty(likelihoods.shape)
        evidence = np.empty((*likelihoods.shape[:2], 1))
        predicted = initial_probs
        for step, likelihood in enumerate(likelihoods):
            joint = predicted * likelihood
            evidence[step] = joint.sum(axis=-1, keepdims=True)
            filtered[step] = joint / evidence[step]
            predicted = filtered[step] @ self.transitions
        return filtered, evidence

    def transfer(self, likelihoods: np.ndarray) -> np.ndarray:
        """Compute the matrix mapping each segment's initial probabilities to the next segment's, up to a factor."""
        matrices = np.eye(len(self.scales))
        for likelihood in likelihoods:
            matrices = (matrices * likelihood[:, None, :]) @ self.transitions
            matrices /= matrices.sum(axis=(1, 2), keepdims=True)
        return matrices

    def expected_counts(
        self,
        returns: np.ndarray,
        lengths: np.ndarray,
        prefixes: pd.Series,
        suffixes: pd.Series,
    ) -> np.ndarray:
        """Run the forward-backward E-step and return the sufficient statistics, followed by the log likelihood.

        ``prefixes`` holds the ``transfer`` matrix of all earlier segments and ``suffixes`` the transposed matrix of all
        later segments, if any. A suffix is treated as an extra step that counts as a transition but has no observation.
        """
        returns = np.pad(returns, ((0, 1), (0, 0)), constant_values=np.nan)
        has_next = suffixes.notna().to_numpy()
        likelihoods = self.likelihoods(returns)
        likelihoods[lengths, np.arange(len(lengths))] = self.stacked(suffixes).sum(
            axis=1
        )
        filtered, evidence = self.filter(
            likelihoods, _normalise(self.initial @ self.stacked(prefixes))
        )
        scaled_likelihoods = likelihoods / evidence
        backward = np.ones_like(filtered)
        for step in range(len(returns) - 1, 0, -1):
            backward[step - 1] = (
                scaled_likelihoods[step] * backward[step]
            ) @ self.transitions.T
        smoothed = filtered * backward

        is_transition = (np.arange(1, len(returns))[:, None] < lengths + has_next)[
            ..., None
        ]
        transition_counts = (
            np.einsum(
                "tsi,tsj->ij",
                filtered[:-1] * is_transition,
                (scaled_likelihoods * backward)[1:],
            )
            * self.transitions
        )
        is_nonzero = np.abs(returns) > 0
        squares = returns[is_nonzero, None] ** 2
        posteriors = smoothed[is_nonzero]
        weighted_squares = (
            squares
            * (DEGREES_OF_FREEDOM + 1)
            / (DEGREES_OF_FREEDOM + squares / self.scales**2)
        )
        stats = (
            smoothed[0, prefixes.isna().to_numpy()],
            smoothed[returns == 0],
            posteriors,
            posteriors * weighted_squares,
        )
        return np.append(
            [*(stat.sum(axis=0) for stat in stats), *transition_counts],
            np.log(evidence[~np.isnan(returns)]).sum(),
        )

    def stacked(self, transfers: pd.Series) -> np.ndarray:
        """Reshape and stack flattened matrices into one array, replacing nulls with the identity matrix."""
        identity = np.eye(len(self.scales))
        return np.array(
            [
                identity if flat is None else flat.reshape(identity.shape)
                for flat in transfers
            ]
        )

    def improved(self, counts: np.ndarray) -> "HiddenStateModel":
        """Run the M-step and return the model re-estimated from the summed ``expected_counts``."""
        initial_counts, zero_counts, nonzero_counts, squares, *transition_counts = (
            counts[:-1].reshape(-1, len(self.scales))
        )
        scales = np.sqrt(
            (squares + _EPSILON * self.scales**2) / (nonzero_counts + _EPSILON)
        )
        zero_probs = np.clip(
            zero_counts / (zero_counts + nonzero_counts + _EPSILON),
            _EPSILON,
            1 - _EPSILON,
        )
        order = np.argsort((1 - zero_probs) * scales**2)
        transitions = _normalise(np.array(transition_counts) + _EPSILON)[
            np.ix_(order, order)
        ]
        return HiddenStateModel(
            _normalise(initial_counts + _EPSILON)[order],
            transitions,
            scales[order],
            zero_probs[order],
        )


def _initialise_model(segments: DataFrame, states: int) -> tuple[HiddenStateModel, int]:
    """Return an initial model with persistent states at scales a factor of two apart, and the non-zero return count."""
    abs_returns = (
        segments.select(F.explode("log_return").alias("size"))
        .select(F.abs("size").alias("size"))
        .where("size > 0")
    )
    geometric_mean, count = abs_returns.agg(
        F.exp(F.avg(F.log("size"))), F.count("*")
    ).first()
    if not count:
        raise ValueError("There are no training returns other than 0")
    switch_prob = (1 - _INITIAL_SELF_TRANSITION_PROBABILITY) / (states - 1)
    transitions = np.where(
        np.eye(states, dtype=bool), _INITIAL_SELF_TRANSITION_PROBABILITY, switch_prob
    )
    scales = 2 * geometric_mean * 2.0 ** (np.arange(states) - (states - 1) / 2)
    return (
        HiddenStateModel(
            np.full(states, 1 / states), transitions, scales, np.full(states, 0.01)
        ),
        count,
    )


def _sum_expected_counts(segments: DataFrame, model: HiddenStateModel) -> np.ndarray:
    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, returns, lengths in _iter_padded_batches(batches):
            counts = model.expected_counts(
                returns, lengths, group["past"].to_pandas(), group["future"].to_pandas()
            )
            yield pa.record_batch({"place": np.arange(len(counts)), "value": counts})

    counts_df = segments.select("log_return", "past", "future").mapInArrow(
        compute_counts, "place long, value double"
    )
    return np.array(
        [
            value
            for _, value in sorted(counts_df.groupBy("place").sum("value").collect())
        ]
    )


def fit_hidden_states(
    train: DataFrame,
    states: int = 3,
    tolerance: float = 1e-5,
    max_steps: int = 200,
    segment_rows: int = SEGMENT_ROWS,
) -> HiddenStateModel:
    """Fit the model to the ``log_return`` values of all tickers by expectation-maximisation.

    The fit converges once an iteration improves the log likelihood by less than ``tolerance`` per non-zero return. If
    ``max_steps`` is reached first, a warning is logged and the model is returned with ``converged=False``.
    """
    require_columns(train, ["ticker", "date", "log_return"])
    if states < 2:
        raise ValueError("At least two states are needed")
    spark = train.sparkSession
    with scratch_scope(spark), session_setting(spark, *_ARROW_BATCH_CONFIG):
        segments = materialize(Series.of(train).segments(["log_return"], segment_rows))
        multi_segment_df = _find_multi_segment_series(segments)
        model, return_count = _initialise_model(segments, states)
        log_likelihood = -np.inf
        for _ in range(max_steps):
            with scratch_scope(spark):
                counts = _sum_expected_counts(
                    _with_transfer_matrices(
                        segments, multi_segment_df, model, segment_rows
                    ),
                    model,
                )
            model, gain, log_likelihood = (
                model.improved(counts),
                counts[-1] - log_likelihood,
                counts[-1],
            )
            if gain < tolerance * return_count:
                return model
    logging.getLogger("volgauge").warning(
        "The hidden states have not converged in %d steps", max_steps
    )
    return replace(model, converged=False)


def _compute_prefix_products(
    matrices: DataFrame, states: int, block_rows: int
) -> DataFrame:
    """Replace each ``matrix`` with the cumulative product within its ``chain``, ordered by ``segment``.

    Matrices are multiplied in blocks of ``block_rows``. If a chain spans several blocks, the block totals are scanned
    recursively and each result is prepended to the next block.
    """

    def scan_block(block: pd.DataFrame) -> pd.DataFrame:
        sorted_block = block.sort_values("segment")
        product = np.eye(states)
        products = []
        for matrix in sorted_block["matrix"]:
            product = product / product.sum() @ matrix.reshape(states, states)
            products.append(product.ravel())
        return sorted_block.assign(matrix=products)

    def scan_all_blocks(df: DataFrame) -> DataFrame:
        return df.groupBy("chain", "chapter").applyInPandas(scan_block, df.schema)

    blocks = materialize(
        matrices.withColumn("chapter", F.expr(f"segment div {block_rows}"))
    )
    if blocks.where("chapter > 0").isEmpty():
        return scan_all_blocks(blocks).drop("chapter")
    totals = scan_all_blocks(blocks).where(
        F.col("segment") % block_rows == block_rows - 1
    )
    prefixes = _compute_prefix_products(
        totals.selectExpr("chain", "chapter AS segment", "matrix"), states, block_rows
    )
    carry_in_df = prefixes.selectExpr(
        "chain", "-1L AS segment", "matrix", "segment + 1 AS chapter"
    )
    return (
        scan_all_blocks(blocks.unionByName(carry_in_df))
        .where("segment >= 0")
        .drop("chapter")
    )


def _find_multi_segment_series(segments: DataFrame) -> DataFrame | None:
    """Return the segments of multi-segment tickers with their ``last`` segment index, or None if there are none."""
    later_segments = segments.where("segment > 0")
    if later_segments.isEmpty():
        return None
    return segments.join(
        later_segments.groupBy("ticker").agg(F.max("segment").alias("last")), "ticker"
    )


def _with_transfer_matrices(
    segments: DataFrame,
    multi_segment_df: DataFrame | None,
    model: HiddenStateModel,
    segment_rows: int,
) -> DataFrame:
    """Add the transfer matrices of all earlier (``past``) and later (``future``, transposed) segments; null if none."""
    if multi_segment_df is None:
        return segments.withColumns(
            dict.fromkeys(("past", "future"), F.lit(None).cast("array<double>"))
        )

    def summarise_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group, returns, _ in _iter_padded_batches(batches):
            forward = model.transfer(model.likelihoods(returns))
            segment = group["segment"].to_numpy()
            last = group["last"].to_numpy()
            for direction, positions, matrices in (
                (">", segment, forward),
                ("<", last - segment, forward.swapaxes(1, 2)),
            ):
                chain_keys = [
                    direction + ticker for ticker in group["ticker"].to_pylist()
                ]
                flat_matrices = list(matrices.reshape(len(group), -1))
                yield pa.record_batch(
                    {"chain": chain_keys, "segment": positions, "matrix": flat_matrices}
                )

    summaries = multi_segment_df.drop("date").mapInArrow(
        summarise_segments, "chain string, segment long, matrix array<double>"
    )
    products = materialize(
        _compute_prefix_products(summaries, len(model.scales), max(segment_rows, 2))
    )
    for name, direction, position_expr in (
        ("past", ">", "segment"),
        ("future", "<", "last - segment"),
    ):
        join_keys_df = multi_segment_df.selectExpr(
            "ticker",
            "segment",
            f"concat('{direction}', ticker) AS chain",
            f"{position_expr} - 1 AS neighbour",
        )
        neighbours = products.selectExpr(
            "chain", "segment AS neighbour", f"matrix AS {name}"
        )
        matched_df = join_keys_df.join(neighbours, ["chain", "neighbour"]).select(
            "ticker", "segment", name
        )
        segments = segments.join(matched_df, ["ticker", "segment"], "left")
    return segments


def _compute_filtered_probabilities(
    model: HiddenStateModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a batch of filtered state probabilities for each group of segments, with one row per time step."""
    for group, returns, lengths in _iter_padded_batches(batches):
        initial_weights = model.initial @ model.stacked(group["past"].to_pandas())
        probabilities, _ = model.filter(
            model.likelihoods(returns), _normalise(initial_weights)
        )
        segments, steps = np.nonzero(np.arange(len(returns)) < lengths[:, None])
        probability = pa.FixedSizeListArray.from_arrays(
            probabilities[steps, segments].ravel(), len(model.scales)
        )
        columns = {
            "ticker": group["ticker"].take(segments),
            "date": group["date"].flatten(),
            "log_return": group["log_return"].flatten(),
            "probability": probability.cast(pa.list_(pa.float64())),
        }
        yield pa.record_batch(columns)


def filter_hidden_states(
    returns: DataFrame, model: HiddenStateModel, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Return each state's ``probability`` given returns to date, and the most likely ``state``, per ticker and date."""
    require_columns(returns, ["ticker", "date", "log_return"])

    def run_forward_filter(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _compute_filtered_probabilities(model, table.to_batches())
        )

    segments = materialize(
        Series.of(returns).segments(["date", "log_return"], segment_rows)
    )
    transfers_df = _with_transfer_matrices(
        segments, _find_multi_segment_series(segments), model, segment_rows
    )
    template_df = transfers_df.selectExpr(
        "ticker",
        "date[0] AS date",
        "log_return[0] AS log_return",
        "past AS probability",
    )
    bucket_id = F.pmod(
        F.xxhash64("ticker", "segment"), segments.count() // _SEGMENTS_PER_BUNDLE + 1
    )
    buckets = transfers_df.select(
        "ticker", "date", "log_return", "past", bucket_id.alias("bundle")
    ).groupBy("bundle")
    return buckets.applyInArrow(run_forward_filter, template_df.schema).withColumn(
        "state", array_argmax("probability")
    )


def save_hidden_states(spark: SparkSession, model: HiddenStateModel, path: str) -> None:
    """Write the model as a JSON file."""
    write_json(
        spark,
        path,
        {name: np.asarray(values).tolist() for name, values in vars(model).items()},
    )


def load_hidden_states(spark: SparkSession, path: str) -> HiddenStateModel:
    """Read a model written by ``save_hidden_states``."""
    params = read_json(spark, path)
    converged = params.pop("converged")
    return HiddenStateModel(
        **{name: np.array(values) for name, values in params.items()},
        converged=converged,
    )
