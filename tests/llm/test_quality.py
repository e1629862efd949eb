"""Tests that the ordinal model recovers known parameters and generalises to unseen documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gangway.llm import plans
from gangway.llm.linear import SparseRows
from gangway.llm.quality import QualityModel, fit_cumulative_link
from gangway.session import create_local_df
from gangway.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    make_documents,
    with_clashing_columns,
    words,
)

GRADES = [1, 2, 4, 5]


def make_graded_text(seed: int, grade: int) -> str:
    """Generate text where each lower grade adds a defect: a fake toxic term, symbols, uppercase."""
    tokens = words(seed, 80)
    if grade < 5:
        tokens.insert(random.Random(seed).randrange(80), "blorp")
    text = ("$$ " if grade < 4 else " ").join(tokens)
    return text.upper() if grade < 2 else text


def fit(spark, texts, ratings) -> QualityModel:
    ratings_df = create_local_df(
        spark, ratings, "doc_id bigint, grade double"
    ).withColumn("text", F.lit(0))
    return QualityModel.fit(
        with_clashing_columns(make_documents(spark, texts)), ratings_df
    )


@pytest.fixture(scope="module")
def model(spark):
    ratings = list(enumerate(GRADES * 60))
    edge_cases = [(0, None), (1, float("nan")), (None, 1), (999, 3), ratings[2]]
    return fit(
        spark, [make_graded_text(*rating) for rating in ratings], ratings + edge_cases
    )


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = [1.5, -1.0, 0.0]
    thresholds = [-2.0, 0.0, 0.5]
    x = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    features = SparseRows(
        np.arange(0, x.size + 1, 3), np.tile(range(3), len(x)), x.ravel()
    )
    fitted_params = np.concatenate(
        fit_cumulative_link(features, 3, levels, penalty=0.0)
    )
    assert fitted_params == pytest.approx(thresholds + weights, abs=0.06)
    assert fit_cumulative_link(features, 3, levels, penalty=300.0)[1][2] == 0


def test_predicts_grades_for_unseen_texts(spark, many_partitions, model):
    grades = GRADES * 15
    texts = [make_graded_text(-i - 1, grade) for i, grade in enumerate(grades)]
    predictions = evaluate_column(spark, model.predict("text", min_grade=4), texts)
    assert model.grades.tolist() == GRADES
    assert np.all(np.diff(model.thresholds) > 0)
    assert [row.expected_grade for row in predictions] == pytest.approx(grades, abs=0.4)
    assert [row.tail_probability > 0.5 for row in predictions] == [
        grade >= 4 for grade in grades
    ]


def test_filters_held_out_documents_by_quality_and_toxicity(
    spark, medium_dir, tmp_path
):
    labels_df = read_table(spark, medium_dir, "labels")
    labels_df.filter("doc_id % 4 != 0").write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    graded_df = plans.grade_quality(spark, str(tmp_path))
    rows = graded_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id").collect()
    assert np.mean([row.kept for row in rows if row.quality and not row.toxic]) > 0.95
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.1
    assert np.mean([row.kept for row in rows if row.toxic]) < 0.35


def test_predict_handles_edge_case_texts(spark, model):
    predictions = evaluate_column(
        spark, model.predict("text", min_grade=4), EDGE_CASE_TEXTS * 2
    )
    assert predictions[:3] == [(1, 0)] * 3
    assert predictions[: len(EDGE_CASE_TEXTS)] == predictions[len(EDGE_CASE_TEXTS) :]
    assert all(
        1 <= round(grade, 9) <= 5 and 0 <= probability <= 1
        for grade, probability in predictions
    )


def test_fit_handles_insufficient_training_data(spark):
    def fit_and_predict(texts, ratings):
        return evaluate_column(
            spark, fit(spark, texts, ratings).predict("text", min_grade=3), ["text"]
        )[0]

    assert fit_and_predict([], []) is None
    assert fit_and_predict(["a", "b"], [(0, 3), (1, 3)]) == (3, 1)
    assert fit_and_predict([None, ""], [(0, 1), (1, 3)]) == pytest.approx((2, 0.5))
