import itertools
import json
from pathlib import Path

import numpy as np
import pytest

from tests.support import NAN, assert_rows, day, macro_f1, collect_sorted_rows
from volgauge.evaluation import archive
from volgauge.evaluation.bootstrap import macro_f1_standard_error
from volgauge.jobs.evaluate import document_runs
from volgauge.sources.literals import create_local_dataframe
from volgauge.sources.tables import MODEL_SCORES_SCHEMA


def make_predictions_df(spark, pairs):
    return create_local_dataframe(spark, pairs, "regime int, prediction int")


@pytest.fixture
def score_samples():
    rng = np.random.default_rng(11)
    is_positive = rng.random(4000) < 0.3
    scores = rng.normal(is_positive * 1.0)
    return {
        "by hand": (
            np.array([0.1, 0.4, 0.4, 0.8]),
            np.array([False, False, True, True]),
        ),
        "smooth": (scores, is_positive),
        "tied": (np.sign(scores), is_positive),
        "crowded": (0.5 + scores * 1e-12, is_positive),
        "rare": (scores, np.arange(4000) < 3),
        "one-sided": (scores[:5], np.ones(5, dtype=bool)),
    }


def test_bootstrap_standard_error_matches_exhaustive_resampling(spark):
    rng = np.random.default_rng(4)
    pairs_by_ticker = {}
    for ticker, (size, true_label_prob) in {
        "A": (60, 0.9),
        "B": (10, 0.1),
        "C": (30, 0.5),
        "D": (2, 1.0),
    }.items():
        y_true = rng.integers(0, 3, size)
        pairs_by_ticker[ticker] = np.column_stack(
            [y_true, np.where(rng.random(size) < true_label_prob, y_true, 0)]
        )
    rows = [
        (1, ticker, *pair)
        for ticker, pairs in pairs_by_ticker.items()
        for pair in pairs.tolist()
    ]
    rows += [(1, "E", None, 0), (2, "A", 0, 0)]
    df = create_local_dataframe(
        spark, rows, "run int, ticker string, regime int, prediction int"
    )

    resampled_f1 = [
        macro_f1(*np.vstack(resample).T)
        for resample in itertools.product(pairs_by_ticker.values(), repeat=4)
    ]
    actual = collect_sorted_rows(macro_f1_standard_error(df, ["run"]))
    expected_f1 = pytest.approx(macro_f1(*np.vstack(list(pairs_by_ticker.values())).T))
    assert actual == [
        (1, 4, expected_f1, pytest.approx(np.std(resampled_f1), rel=0.15)),
        (2, 1, 1.0, None),
    ]
    assert_rows(macro_f1_standard_error(df.repartition(7), ["run"]), actual)


def test_run_documents_contain_full_classification_report(spark, tmp_path):
    scores = [
        (0, 0, [0.8, 0.2]),
        (1, 0, [0.6, 0.4]),
        (1, 1, [NAN, 0.0]),
        (1, 1, [None, 0.0]),
        (1, 1, [0.0]),
    ]
    scores_df = create_local_dataframe(
        spark,
        [(n, 1, "A", day(n), *score) for n, score in enumerate(scores)],
        MODEL_SCORES_SCHEMA,
    )
    runs_df = create_local_dataframe(
        spark,
        [(1, "rf", 2), (2, "rf", 2), (3, "rf", 0)],
        "run_id long, model string, class_count int",
    )
    assert collect_sorted_rows(archive.binary_auc(scores_df, runs_df)) == [
        (1, 1, 1, 1.0),
        (2, 0, 0, None),
    ]

    scores_df.write.parquet(f"{tmp_path}/scores")
    runs_df.write.parquet(f"{tmp_path}/runs")
    document_runs(
        spark, f"{tmp_path}/scores", f"{tmp_path}/runs", f"{tmp_path}/documents"
    )
    [document] = [
        json.loads(file.read_text("utf-8"))
        for file in Path(tmp_path, "documents").glob("*/*.json")
    ]
    report = document["classification_report"]
    assert list(report) == ["0", "1", "accuracy", "macro avg", "weighted avg"]
    assert report["1"] == {
        "precision": 1.0,
        "recall": 0.75,
        "f1-score": 6 / 7,
        "support": 4,
    }
    assert report["accuracy"] == report["weighted avg"]["recall"] == 0.8
    assert (document["classes"], document["confusion_matrix"]) == (
        ["0", "1"],
        [[1, 0], [1, 3]],
    )
