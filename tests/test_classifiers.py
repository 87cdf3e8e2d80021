"""Test the classifiers against a reference Newton solver and evaluate them on held-out data."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    day,
    macro_f1,
    pairwise_auc,
    collect_sorted_rows,
    run_sql_to_pandas,
)
from volgauge.models.validation import tune_penalty, walk_forward
from volgauge.plans import inputs_sql, regimes_sql, upkeep
from volgauge.plans.features_sql import BARS_WITH_CONTEXT, with_features
from volgauge.plans.stages import INPUTS
from volgauge.sources.literals import create_local_dataframe

PROBABILITIES = ["p0", "p1", "p2"]
SYNTHETIC_INPUTS = ["signal", "twin", "noise", "constant"]


class ReferenceLogisticRegression:
    """L2-regularised logistic regression fitted with Newton's method."""

    def __init__(self, train, inputs=INPUTS, inverse_penalty=1.0):
        self.inputs = list(inputs)
        self.regimes = np.unique(train["regime"])
        self.mean, self.scale = train[self.inputs].mean(), train[self.inputs].std(
            ddof=0
        ).replace(0, 1)
        design = self.design(train)
        one_hot_labels = train["regime"].to_numpy()[:, None] == self.regimes
        fitted_classes = (
            [1] if len(self.regimes) == 2 else list(range(len(self.regimes)))
        )
        penalty = np.r_[0, np.ones(len(self.inputs))] / inverse_penalty
        self.terms = np.zeros((len(self.regimes), len(penalty)))
        for _ in range(25):
            p = self.probabilities(train)
            gradient = ((p - one_hot_labels).T @ design + self.terms * penalty)[
                fitted_classes
            ]
            hessian = np.block(
                [
                    [
                        design.T * p[:, a] * ((a == b) - p[:, b]) @ design
                        for b in fitted_classes
                    ]
                    for a in fitted_classes
                ]
            )
            step = np.linalg.lstsq(
                hessian + np.diag(np.tile(penalty, len(fitted_classes))),
                gradient.ravel(),
                rcond=1e-12,
            )[0]
            self.terms[fitted_classes] -= step.reshape(gradient.shape)

    def design(self, pdf):
        return np.c_[np.ones(len(pdf)), (pdf[self.inputs] - self.mean) / self.scale]

    def probabilities(self, pdf):
        logits = self.design(pdf) @ self.terms.T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, pdf):
        return self.regimes[self.probabilities(pdf).argmax(axis=1)]

    def accuracy(self, pdf):
        return np.mean(self.predict(pdf) == pdf["regime"])

    def f1(self, pdf):
        return macro_f1(pdf["regime"].to_numpy(), self.predict(pdf))


def mean_auc(probabilities, regimes):
    return np.mean(
        [
            pairwise_auc(scores, regimes.to_numpy() == label)
            for label, scores in enumerate(probabilities.T)
        ]
    )


def sort_by_key(pdf):
    return pdf.sort_values(["ticker", "date"], ignore_index=True)


def assert_well_formed(predictions, input_pdf):
    assert predictions[["ticker", "date"]].to_dict("list") == input_pdf[
        ["ticker", "date"]
    ].to_dict("list")
    np.testing.assert_allclose(predictions[PROBABILITIES].sum(axis=1), 1)
    np.testing.assert_array_equal(
        predictions["prediction"], predictions[PROBABILITIES].to_numpy().argmax(axis=1)
    )


def relabel_splits(train, test, regime_count):
    edges = np.quantile(train["fwd_rv_5"], np.linspace(0, 1, regime_count + 1))
    return [
        pdf.assign(
            regime=pd.cut(pdf["fwd_rv_5"], edges, include_lowest=True, labels=False)
        ).dropna(subset="regime")
        for pdf in (train, test)
    ]


@pytest.fixture(scope="module")
def input_rows(medium_data):
    return sort_by_key(run_sql_to_pandas(inputs_sql.MODEL_INPUT_ROWS, medium_data))


@pytest.fixture(scope="module")
def train(input_rows):
    return input_rows.query("split == 'train'")


@pytest.fixture(scope="module")
def held_out(input_rows):
    return input_rows.query("split == 'test'")


@pytest.fixture(scope="module")
def exact(train):
    return ReferenceLogisticRegression(train)


@pytest.fixture(scope="module")
def unlabelled(medium_data):
    query = f"FROM ({regimes_sql.MODEL_TABLE}) JOIN ({regimes_sql.LABEL_SPANS}) USING (ticker, date)"
    return run_sql_to_pandas(query, medium_data)


@pytest.fixture(scope="module")
def scorable(medium_data):
    return sort_by_key(
        run_sql_to_pandas(with_features(BARS_WITH_CONTEXT), medium_data).dropna(
            subset=list(INPUTS)
        )
    )


def test_streaming_predictions_match_reference_model(
    spark, medium_data, exact, scorable
):
    input_pdf = scorable.query("date >= '2024-01-02'")
    predictions = sort_by_key(
        upkeep.stream_model_scoring(spark, medium_data).toPandas()
    )
    assert_well_formed(predictions, input_pdf)
    np.testing.assert_allclose(
        predictions[PROBABILITIES], exact.probabilities(input_pdf), atol=1e-3
    )


@pytest.fixture
def planted(spark):
    """Build data where ``signal`` predicts regimes 0 and 2, ``twin`` is collinear with it, and regime 1 is absent."""
    signal, noise, label_noise = np.random.default_rng(8).normal(size=(3, 400)).tolist()
    rows = [
        (day(n), "AAA", x, 3 * x, noise[n], 0.1, 2 * (x + label_noise[n] / 2 > 0.5))
        for n, x in enumerate(signal)
    ]
    input_schema = ", ".join(f"{name} double" for name in SYNTHETIC_INPUTS)
    return create_local_dataframe(
        spark, rows, f"date timestamp_ntz, ticker string, {input_schema}, regime int"
    )


def test_empty_validation_set_selects_strongest_penalty(planted):
    splits = {"train": planted, "validation": planted.limit(0), "test": planted}
    trials_df, _ = tune_penalty(splits, SYNTHETIC_INPUTS, (0, -3))
    actual = collect_sorted_rows(
        trials_df, "log10_c", "validation_size", "validation_f1", "chosen"
    )
    assert actual == [(-3, 0, None, True), (0, 0, None, False)]


def test_walk_forward_skips_folds_without_train_or_test_rows(planted):
    df = planted.selectExpr("*", "signal AS y", "date + INTERVAL 5 DAYS AS label_end")
    quarters = [dt.date(2023, 10, 1), dt.date(2024, 7, 1), dt.date(2026, 1, 1)]
    [fold] = walk_forward(df, SYNTHETIC_INPUTS, "y", quarters).collect()
    assert (fold.quarter_start, fold.train_size) == (
        quarters[1],
        (quarters[1] - day(0).date()).days - 5,
    )
    assert fold.accuracy > 0.9
