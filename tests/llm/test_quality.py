"""Tests for the quality classifier's components and held-out accuracy."""

import math

import numpy as np
import pytest

from patronage.llm.quality import (
    MIN_QUALITY_SCORE,
    FourierFeatures,
    drop_low_quality,
    isotonic_regression,
    compute_normal_equations,
    score_quality,
)
from patronage.llm.queries import quality_scores
from patronage.llm.text_statistics import STATISTICS, text_statistics
from patronage.sources.scratch import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

CORPUS = [
    (n, generate_prose(n, 30 + n) if n % 4 else generate_low_quality_text(n))
    for n in range(400)
]
LABELS = [(n, int(n % 4 > 0)) for n in range(400) if n % 5]


def labels(spark, rows=LABELS):
    return create_small_df(spark, rows, "doc_id long, quality int")


def test_text_statistics_match_hand_computed_values(spark):
    docs = create_documents_df(
        spark, [(1, "go go go"), (2, "Go go go go,\ngo go go é7##"), (3, None)]
    )
    _, (text_stats,), (null_stats,) = (
        docs.coalesce(1).select(text_statistics("text")).collect()
    )
    expected_word_stats = [
        math.log(9),
        math.log(1 + 20 / 8),
        7 / 8,
        3 / 8,
        5 / 8,
        4 / 8,
        1 / 8,
    ]
    assert text_stats == pytest.approx(
        expected_word_stats + [count / 27 for count in (13, 1, 1, 6, 1, 1, 2, 2)]
    )
    assert null_stats == [0] * len(STATISTICS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(5, 3, (20, 4))
    features = FourierFeatures.draw(np.full(4, 5), np.full(4, 3), 40_000, 2, seed=1)(
        points
    )
    squared_distances = (((points[:, None] - points) / 3) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.02
    )


def test_distributed_normal_equations_match_numpy(cluster_like):
    points = np.random.default_rng(0).standard_normal((50, 3))
    features = FourierFeatures.draw(np.zeros(2), np.ones(2), 8, bandwidth=1, seed=0)
    rows = [(point[:2], point[2]) for point in points.tolist()]
    examples_df = create_small_df(
        cluster_like, rows, "statistics array<double>, label double"
    )
    gram, moments = compute_normal_equations(
        examples_df.repartition(7), features, base_rate=0.25
    )
    design_matrix = features(points[:, :2])
    assert gram == pytest.approx(design_matrix.T @ design_matrix)
    assert moments == pytest.approx(design_matrix.T @ (points[:, 2] - 0.25))


def test_isotonic_regression_matches_max_min_formula():
    values, weights = np.random.default_rng(2).random((2, 15))

    def weighted_mean(first, last):
        return np.average(values[first : last + 1], weights=weights[first : last + 1])

    expected = [
        max(min(weighted_mean(a, b) for b in range(n, 15)) for a in range(n + 1))
        for n in range(15)
    ]
    assert isotonic_regression(values, weights) == pytest.approx(expected)


@pytest.mark.parametrize("good", [0, 1])
def test_generalises_to_unlabelled_documents_with_either_label_polarity(spark, good):
    labels_df = labels(spark, [(n, good if label else 1 - good) for n, label in LABELS])
    filtered_df = drop_low_quality(
        create_documents_df(spark, CORPUS), labels_df
    ).filter("doc_id % 5 = 0")
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(n,) for n in range(0, 400, 5) if (n % 4 > 0) == good],
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(create_documents_df(spark, CORPUS + EDGE_CASE_ROWS))
    edge_case_labels = [
        (1, 1),
        (2, 0),
        (5, None),
        (10, 7),
        (None, 0),
        (123_456, 1),
        (9001, 1),
    ]
    labels_df = with_conflicting_columns(labels(spark, LABELS + edge_case_labels))
    scores = collect_rows(score_quality(docs, labels_df))
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[doc_id] for doc_id in (9001, 9002, 9003)] == [0, 0, 0]
    assert (
        dict(scores)[None] >= MIN_QUALITY_SCORE
        and scores.count((9006, dict(scores)[9006])) == 2
    )
    filtered_df = drop_low_quality(docs, labels_df)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [row[:1] for row in scores if row[1] >= MIN_QUALITY_SCORE],
    )


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, score):
    scores_df = score_quality(
        create_documents_df(spark, CORPUS[:4]), labels(spark, rows)
    )
    assert_rows_equal(scores_df, [(n, score) for n in range(4)])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(score_quality(create_documents_df(spark, []), labels(spark)), [])


def test_query_meets_held_out_accuracy_threshold(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions_df = (
        quality_scores(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.97
