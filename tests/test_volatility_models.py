"""Test models that need no regime labels against sequential reference implementations and synthetic ground truth."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_rows, day, collect_sorted_rows
from volgauge.models.clusters import MarketStates
from volgauge.models.garch import fit_garch
from volgauge.models.hidden_states import (
    DEGREES_OF_FREEDOM,
    HiddenStateModel,
    _compute_filtered_probabilities,
    filter_hidden_states,
    fit_hidden_states,
    load_hidden_states,
    save_hidden_states,
)
from volgauge.models.regression import fit_ticker_regressions, score_ticker_regressions
from volgauge.sources.literals import create_local_dataframe

TRUE_MODEL = HiddenStateModel(
    initial=np.full(3, 1 / 3),
    transitions=np.array(
        [[0.98, 0.015, 0.005], [0.01, 0.98, 0.01], [0.005, 0.025, 0.97]]
    ),
    scales=np.array([0.004, 0.012, 0.04]),
    zero_chances=np.array([0.05, 0.02, 0.01]),
)


def make_returns_df(spark, series):
    rows = [
        (day(step), ticker, value)
        for ticker, values in series.items()
        for step, value in enumerate(values)
    ]
    return create_local_dataframe(
        spark, rows, "date timestamp_ntz, ticker string, log_return double"
    )


def garch_log_likelihood(returns, alpha, beta):
    """Return the GARCH(1,1) log-likelihood and the one-step-ahead variance forecast."""
    long_run_variance = variance = np.mean(np.square(returns))
    total = 0.0
    for log_return in returns:
        total += np.log(variance) + log_return**2 / variance
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * log_return**2
            + beta * variance
        )
    return -total / 2, variance


def test_segmented_garch_fit_matches_unsegmented_fit(spark):
    variance, returns = 1e-4, []
    for shock in np.random.default_rng(6).normal(size=3000).tolist():
        returns.append(variance**0.5 * shock)
        variance = 0.15e-4 + 0.15 * returns[-1] ** 2 + 0.7 * variance
    returns_df = make_returns_df(
        spark, {"LONG": [None, *returns], "FLAT": [0.0] * 200, "BRIEF": returns[:99]}
    )
    [unsegmented], [segmented] = (
        fit_garch(returns_df).collect(),
        fit_garch(returns_df, segment_rows=700).collect(),
    )
    assert segmented[1:] == pytest.approx(unsegmented[1:])
    assert (unsegmented.alpha, unsegmented.beta) == pytest.approx((0.15, 0.7), abs=0.08)


def test_segmented_garch_fit_matches_unsegmented_fit_with_high_persistence(spark):
    drifting_returns = np.random.default_rng(1).normal(size=12_000) * np.linspace(
        0.010, 0.011, 12_000
    )
    returns_df = make_returns_df(spark, {"SLOW": drifting_returns.tolist()})
    [unsegmented], [segmented] = (
        fit_garch(returns_df).collect(),
        fit_garch(returns_df, segment_rows=200).collect(),
    )
    assert unsegmented.beta > 0.997
    assert segmented[1:] == pytest.approx(unsegmented[1:])


def simulate_returns(seed, length):
    rng = np.random.default_rng(seed)
    states = [seed % 3]
    while len(states) < length:
        states.append(rng.choice(3, p=TRUE_MODEL.transitions[states[-1]]))
    return (
        states,
        (
            TRUE_MODEL.scales[states] * rng.standard_t(DEGREES_OF_FREEDOM, length)
        ).tolist(),
    )


def test_hmm_recovers_simulated_states_despite_bad_quotes(spark, tmp_path):
    series = {
        f"T{seed}": simulate_returns(seed, 300 + 250 * seed)[1] for seed in range(10)
    }
    series["T9"][100:400] = [0.0] * 297 + [None, 4.6, -4.6]
    save_hidden_states(
        spark,
        fit_hidden_states(make_returns_df(spark, series)),
        f"{tmp_path}/model.json",
    )
    model = load_hidden_states(spark, f"{tmp_path}/model.json")
    assert model.converged
    np.testing.assert_allclose(model.scales, TRUE_MODEL.scales, rtol=0.05)
    np.testing.assert_allclose(model.transitions, TRUE_MODEL.transitions, atol=0.01)

    true_states, holdout_returns = simulate_returns(99, 2000)
    _, predicted_states = zip(
        *collect_sorted_rows(
            filter_hidden_states(
                make_returns_df(spark, {"NEW": holdout_returns}), model
            ),
            "date",
            "state",
        )
    )
    assert np.mean(np.array(predicted_states) == true_states) > 0.85


def test_segmented_hmm_fit_matches_unsegmented_fit_and_logs_non_convergence(
    spark, caplog
):
    series = {
        "LONG": [None, *simulate_returns(1, 90)[1], 0.0, 0.0],
        "EVEN": simulate_returns(2, 32)[1],
        "ONE": [0.01],
    }
    unsegmented, segmented = (
        fit_hidden_states(
            make_returns_df(spark, series), max_steps=2, segment_rows=size
        )
        for size in (99, 16)
    )
    for name in ("initial", "transitions", "scales", "zero_chances"):
        np.testing.assert_allclose(
            getattr(segmented, name), getattr(unsegmented, name), rtol=1e-9
        )
    assert unsegmented.zero_chances.max() > 0.01
    assert not unsegmented.converged and "not converged in 2 steps" in caplog.text


def test_segmented_hmm_filter_matches_sequential_forward_algorithm(spark):
    series = {
        "LONG": [None, *simulate_returns(1, 49)[1], 0.0],
        "EVEN": simulate_returns(2, 8)[1],
        "ONE": [None],
    }
    expected = []
    for ticker in sorted(series):
        state_probs = TRUE_MODEL.initial
        for log_return in series[ticker]:
            if log_return:
                t_kernel = (
                    1 + (log_return / TRUE_MODEL.scales) ** 2 / DEGREES_OF_FREEDOM
                ) ** (-(DEGREES_OF_FREEDOM + 1) / 2)
                state_probs = (
                    state_probs
                    * (1 - TRUE_MODEL.zero_chances)
                    * t_kernel
                    / TRUE_MODEL.scales
                )
            elif log_return == 0:
                state_probs = state_probs * TRUE_MODEL.zero_chances
            expected.append(state_probs / state_probs.sum())
            state_probs = expected[-1] @ TRUE_MODEL.transitions
    filtered_df = filter_hidden_states(
        make_returns_df(spark, series), TRUE_MODEL, segment_rows=4
    )
    np.testing.assert_allclose(
        [
            row[2]
            for row in collect_sorted_rows(filtered_df, "ticker", "date", "probability")
        ],
        expected,
    )


def test_hmm_filter_peak_memory_does_not_scale_with_batch_size():
    def measure_peak_memory(num_segments):
        returns = pa.array([np.linspace(-0.02, 0.02, 100)] * num_segments)
        past = pa.nulls(num_segments, returns.type)
        batch = pa.record_batch(
            {
                "ticker": ["AAA"] * num_segments,
                "date": returns,
                "log_return": returns,
                "past": past,
            }
        )
        tracemalloc.start()
        try:
            assert (
                sum(map(len, _compute_filtered_probabilities(TRUE_MODEL, [batch])))
                == 100 * num_segments
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(10_000) < 1.2 * measure_peak_memory(2_000)


def test_regularisation_handles_constant_and_collinear_features(spark):
    rows = (
        [("FLAT", 2, 2, 7)] * 30
        + [("TWINS", x, x, 1 + 4 * x) for x in range(30)]
        + [("BRIEF", 1, 2, 3)] * 29
    )
    train_df = create_local_dataframe(
        spark, rows, "ticker string, a double, b double, y double"
    )
    slope_cols = {"a": "by_a", "b": "by_b"}
    fits_df = fit_ticker_regressions(train_df, "y", slope_cols)
    scored_df = score_ticker_regressions(
        fits_df, train_df.filter("ticker = 'FLAT'"), "y", slope_cols, naive="a"
    )
    expected = [
        ("FLAT", 30, 30, 7.0, 0.0, 0.0, 0.0, 5.0),
        ("TWINS", 30, 0, 1.0, 2.0, 2.0, None, None),
    ]
    assert_rows(scored_df, expected, tolerance=1e-4)


@pytest.mark.parametrize("distinct", [[0.1], [0.1, 0.7], [0.1, 0.7, 5.0]])
def test_low_cardinality_input_yields_one_cluster_per_distinct_point(
    spark, tmp_path, distinct
):
    points_df = create_local_dataframe(
        spark, zip([0.1] * 500 + distinct), "level double"
    )
    MarketStates.fit(points_df, ["level"], ordered_by="level").save(
        spark, f"{tmp_path}/centres.json"
    )
    np.testing.assert_allclose(
        np.ravel(MarketStates.load(spark, f"{tmp_path}/centres.json").centres), distinct
    )
