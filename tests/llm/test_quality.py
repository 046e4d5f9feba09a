import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from peakledger.llm import quality


def compute_expected_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(0).normal(size=(500, 3)), [[9, 9, 9]]])
    scores = quality.IsolationForest.grow(
        points, trees=50, points_per_tree=128, seed=0
    ).scores(points)
    assert scores.argmax() == 500 and scores[500] > 0.65 > 0.5 > np.median(scores)


def test_identical_points_have_neutral_anomaly_scores():
    points = np.ones((40, 2))
    assert quality.IsolationForest.grow(points, 10, 32, 0).scores(
        points
    ) == pytest.approx(0.5)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5_000).toDF("doc_id")
    samples = [
        quality.sample_training_rows(
            ids_df.repartition(num_partitions), 70, seed=1
        ).collect()
        for num_partitions in (1, 5)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 70


def compute_reference_forest_scores(training_points, points, trees, size, seed):
    """Score points with closure-based isolation trees that use the same random sequence as ``IsolationForest``."""
    rng = np.random.default_rng(seed)

    def average_path_length(n):
        return 2 * sum(1 / k for k in range(2, n + 1))

    def build_tree(rows, depth):
        splittable_features = [
            feature
            for feature in range(rows.shape[1])
            if len(set(rows[:, feature])) > 1
        ]
        if depth == math.ceil(math.log2(size)) or not splittable_features:
            return lambda point: depth + average_path_length(len(rows))
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(rows[:, feature].min(), rows[:, feature].max())
        left = build_tree(rows[rows[:, feature] <= threshold], depth + 1)
        right = build_tree(rows[rows[:, feature] > threshold], depth + 1)
        return lambda point: (left if point[feature] <= threshold else right)(point)

    path_length_fns = [
        build_tree(
            training_points[rng.choice(len(training_points), size, replace=False)], 0
        )
        for _ in range(trees)
    ]
    return [
        2
        ** -(
            np.mean([path_length(point) for path_length in path_length_fns])
            / average_path_length(size)
        )
        for point in points
    ]


def test_forest_scores_match_recursive_reference():
    training_points, points = (
        np.random.default_rng(1).integers(0, 4, size=(2, 90, 3)).astype(float)
    )
    scores = quality.IsolationForest.grow(
        training_points, trees=9, points_per_tree=40, seed=5
    ).scores(points)
    assert scores == pytest.approx(
        compute_reference_forest_scores(
            training_points, points, trees=9, size=40, seed=5
        )
    )


@pytest.mark.parametrize("seed", range(4))
def test_threshold_minimizes_cost_and_retains_more_rows_on_ties(spark, seed):
    rng = np.random.default_rng(seed)
    rows = [
        (float(score / 10), int(rng.random() * 8 > score))
        for score in rng.integers(1, 9, 12 * seed)
    ]
    # Add a tie: rejecting these three rows costs the same as keeping them.
    rows += [(0.05, 1), (0.05, 0), (0.05, 0)]

    def compute_cost(threshold):
        return sum(
            2 * label if score > threshold else 1 - label for score, label in rows
        )

    expected_threshold = min(
        [0, *(score for score, _ in rows)],
        key=lambda threshold: (compute_cost(threshold), -threshold),
    )
    actual_threshold = quality._find_min_cost_threshold(
        spark.createDataFrame(rows, "score double, label int"), 2.0
    )
    assert [score > actual_threshold for score, _ in rows] == [
        score > expected_threshold for score, _ in rows
    ]
