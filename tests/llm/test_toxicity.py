import random

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import pairwise_auc, collect_sorted_rows
from volgauge.llm.ordinal import SparseRows, fit_ordinal
from volgauge.llm.queries import read_corpus_table, toxicity_scores
from volgauge.llm.toxicity import ToxicityModel
from volgauge.sources.literals import create_local_dataframe

LABELS = "doc_id long, toxic int"

# Synthetic insults, keyed by toxicity grade.
INSULTS = {0: [], 1: ["zork", "zilch"], 2: ["wexx", "wumpus"], 5: ["yarg", "yoink"]}


def graded(seed):
    grade = list(INSULTS)[seed % 4]
    insults = random.Random(seed).choices(INSULTS[grade], k=3) if grade else []
    return (
        seed,
        " ".join([prose(seed), *(f"{word.title()}!" for word in insults)]),
        grade,
    )


def fit_toxicity_model(spark, rows, **fit_kwargs):
    labels_df = create_local_dataframe(
        spark, [(doc_id, grade) for doc_id, _, grade in rows], LABELS
    )
    return ToxicityModel.fit(
        documents(spark, [row[:2] for row in rows]), labels_df, **fit_kwargs
    )


@pytest.fixture
def model(spark):
    return fit_toxicity_model(spark, list(map(graded, range(400))))


def test_ordinal_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.3, 2.0])
    features = rng.normal(size=(20_000, 3))
    grades = (
        (features @ weights + rng.logistic(size=len(features)))[:, None] > thresholds
    ).sum(axis=1)
    fitted = fit_ordinal(
        SparseRows(*np.nonzero(features), features.ravel(), len(features)),
        grades,
        np.ones(3),
        0.01,
        100,
    )
    np.testing.assert_allclose(fitted, [weights, thresholds], atol=0.06)


def test_predicts_grades_and_ordered_severities_for_unseen_texts(spark, model):
    test_rows = list(map(graded, range(1000, 1080)))
    scored = collect_sorted_rows(
        model.score(documents(spark, [row[:2] for row in test_rows])),
        "doc_id",
        "grade",
        "severity",
        "toxic",
    )
    assert (
        np.mean([row[1] == expected[2] for row, expected in zip(scored, test_rows)])
        > 0.9
    )
    assert all(toxic == (grade > 0) for _, grade, _, toxic in scored)
    mean_severities = [
        np.mean([row[2] for row in scored[start::4]]) for start in range(4)
    ]
    np.testing.assert_allclose(mean_severities, list(INSULTS), atol=0.5)


def test_held_out_scores_have_high_auc_and_no_false_positives(spark, medium_data):
    labels_df = read_corpus_table(spark, medium_data, "labels").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    held_out_pdf = (
        toxicity_scores(spark, medium_data)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        pairwise_auc(
            held_out_pdf["severity"].to_numpy(), held_out_pdf["truth"].to_numpy()
        )
        > 0.85
    )
    assert (
        held_out_pdf["toxic"].any()
        and held_out_pdf["truth"][held_out_pdf["toxic"]].all()
    )


def test_scores_all_edge_case_rows_and_reloaded_model_matches(spark, model, tmp_path):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    scores = collect_sorted_rows(model.score(df), "text", "severity")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= severity <= 5 for _, severity in scores
    )
    assert dict(scores)[None] == dict(scores)[""]
    assert model.score(df).columns == [*df.columns, "toxicity"]
    assert model.score(documents(spark, [])).isEmpty()
    model.save(spark, f"{tmp_path}/model.json")
    assert (
        collect_sorted_rows(
            ToxicityModel.load(spark, f"{tmp_path}/model.json").score(df),
            "text",
            "severity",
        )
        == scores
    )


@pytest.mark.parametrize(
    ("rows", "grade"),
    [([], 0), ([(1, "a", None), (None, "b", 1)], 0), ([(1, None, 2)], 2)],
)
def test_fewer_than_two_grades_yield_constant_model(spark, rows, grade):
    scored_df = fit_toxicity_model(spark, rows).score(
        documents(spark, [(1, "any text")])
    )
    assert collect_sorted_rows(scored_df, "severity", "grade", "toxicity") == [
        (grade, grade, grade > 0)
    ]


def test_training_on_blank_texts_learns_only_class_priors(spark):
    model = fit_toxicity_model(
        spark, [(1, None, 0), (2, "", 0), (3, " ", 0), (4, "", 1)]
    )
    assert model.score(
        documents(spark, [(1, "any text")])
    ).first().toxicity == pytest.approx(0.25, abs=1e-3)


def test_training_sample_respects_max_entries(spark):
    assert (
        0
        < len(
            fit_toxicity_model(
                spark, list(map(graded, range(400))), max_entries=1500
            ).features
        )
        <= 1500
    )
