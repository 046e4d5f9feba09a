"""Validate sketches and ML models against exact counts, brute-force results and held-out data."""

import itertools
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from peakledger.operators import load_shapes, propensity
from peakledger.operators.signups import clean_signups
from peakledger.plans import insights
from peakledger.plans.stages import refresh
from peakledger.plans.tables import PERFORMANCE, SIGNUPS
from peakledger.sources.raw import RawSources
from peakledger.sources.store import DatasetStore
from tests.support import collect_by_key, query, raw, values

CUTOFF = date(2024, 8, 1)


@pytest.fixture(params=["sample_dir", "untidy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, folder):
    exact = query(
        folder,
        """SELECT interval_start_local::DATE AS day, hour(interval_start_local) AS hour, list(usage_kwh) AS usage
        FROM meter_history WHERE day IS NOT NULL AND isfinite(usage_kwh) AND usage_kwh >= 0 GROUP BY ALL""",
    )
    groups = {
        (row["day"], row["hour"]): np.array(row["usage"]) for row in exact.to_pylist()
    }
    rows = insights.approx_usage_quantiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for day, hour, count, *estimates in rows:
        usage = groups[day, hour]
        assert count == len(usage)
        assert (
            usage.min()
            <= estimates[0]
            <= estimates[1]
            <= estimates[2]
            <= estimates[3]
            <= usage.max()
        )
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            assert (usage < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (usage <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_approx_meter_counts_are_within_five_percent(spark, folder):
    exact = query(
        folder,
        """SELECT interval_start_local::DATE AS day, count(*) AS reads, list(DISTINCT meter_id) AS meters,
            count(DISTINCT utility_account_id) AS accounts
        FROM meter_history WHERE day IS NOT NULL AND meter_id IS NOT NULL GROUP BY ALL""",
    )
    exact_by_day = {row["day"]: row for row in exact.to_pylist()}
    rows = insights.approx_reporting_meters(spark, folder).collect()
    assert len(rows) == len(exact_by_day)
    for day, read_count, *estimates in rows:
        meters_7d = {
            meter
            for other_day, row in exact_by_day.items()
            if 0 <= (day - other_day).days <= 6
            for meter in row["meters"]
        }
        assert read_count == exact_by_day[day]["reads"]
        assert estimates == pytest.approx(
            [
                len(exact_by_day[day]["meters"]),
                exact_by_day[day]["accounts"],
                len(meters_7d),
            ],
            rel=0.05,
        )


def make_shapes_df(spark, points):
    rows = [
        ("account", f"M{index:05d}", [float(share) for share in point])
        for index, point in enumerate(points)
    ]
    return spark.createDataFrame(
        rows, "utility_account_id string, meter_id string, shape array<double>"
    )


def collect_clusters(spark, points, partitions=3):
    return (
        load_shapes.cluster_shapes(
            make_shapes_df(spark, points).repartition(partitions)
        )
        .orderBy("meter_id")
        .collect()
    )


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def get_validated_labels(rows):
    """Return cluster labels after asserting that centroids are cluster means and at least 99% of rows use the nearest."""
    points, centroids, labels = (
        np.array([row[name] for row in rows])
        for name in ("shape", "centre", "cluster_id")
    )
    assert set(labels) == {0, 1, 2, 3}
    means = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert centroids == pytest.approx(means[labels], abs=1e-12)
    assert (
        ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99
    return labels


def test_shapes_require_all_six_hours_and_nonzero_usage(spark):
    usage_by_meter = {
        "whole": [1, 1, 2, 2, 2, 2],
        "gap": [1, 1, -1, 1, 1, 1],
        "idle": [0] * 6,
        None: [1] * 6,
    }
    rows = [
        dict(
            utility_account_id="1",
            meter_id=meter,
            interval_start_local=datetime(2024, 7, 1, hour, 59),
            usage_kwh=kwh,
        )
        for meter, usage in usage_by_meter.items()
        for hour, kwh in enumerate([9, *usage, 9], start=11)
    ]
    shapes_df = load_shapes.compute_afternoon_shapes(raw(spark, "meter_history", rows))
    assert collect_by_key(shapes_df, "meter_id", "shape") == {
        "whole": pytest.approx([0.1, 0.1, 0.2, 0.2, 0.2, 0.2])
    }


def test_cluster_inertia_is_close_to_brute_force_optimum(spark):
    points = np.random.default_rng(1).dirichlet(np.ones(6), size=8)
    min_inertia = min(
        compute_inertia(points, np.array([0, *labels]))
        for labels in itertools.product(range(4), repeat=7)
    )
    assert (
        compute_inertia(points, get_validated_labels(collect_clusters(spark, points)))
        <= 1.2 * min_inertia
    )


def test_overlapping_shapes_cluster_as_well_as_local_kmeans_with_restarts(spark):
    rng = np.random.default_rng(3)
    points = np.vstack(
        [rng.dirichlet(rng.uniform(2, 30, 6), size=500) for _ in range(10)]
    )

    def compute_lloyd_inertia():
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        return compute_inertia(points, labels)

    labels = get_validated_labels(collect_clusters(spark, points))
    assert compute_inertia(points, labels) <= 1.02 * min(
        compute_lloyd_inertia() for _ in range(30)
    )
    assert list(
        get_validated_labels(collect_clusters(spark, points, partitions=7))
    ) == list(labels)


def test_rare_shapes_form_own_cluster_regardless_of_partitioning(spark):
    rng = np.random.default_rng(2)
    true_labels = np.repeat(range(4), [6000, 3000, 1000, 5])
    points = np.array(
        [rng.dirichlet(500 + 20_000 * np.eye(6)[label]) for label in true_labels]
    )
    labels = get_validated_labels(collect_clusters(spark, points))
    assert compute_inertia(points, labels) <= 1.001 * compute_inertia(
        points, true_labels
    )
    assert list(
        get_validated_labels(collect_clusters(spark, points, partitions=7))
    ) == list(labels)


def test_empty_clusters_are_reseeded(spark):
    points = np.random.default_rng(3).dirichlet(np.ones(6), size=40)
    initial_centroids = np.array(
        [points.mean(axis=0), np.full(6, 7.0), np.full(6, 8.0), np.full(6, 9.0)]
    )
    get_validated_labels(
        load_shapes.refine_clusters(
            make_shapes_df(spark, points), initial_centroids
        ).collect()
    )


def test_fewer_shapes_than_clusters(spark):
    assert collect_clusters(spark, []) == []
    assert [
        row.cluster_id for row in collect_clusters(spark, np.eye(6)[[0, 0, 5]])
    ] == [0, 0, 1]
    assert [row.cluster_id for row in collect_clusters(spark, np.eye(6)[[2, 2]])] == [
        0,
        0,
    ]


def test_meter_history_clusters_are_valid(spark, folder):
    get_validated_labels(insights.load_shape_clusters(spark, folder).collect())


def generate_outcomes(seed=0):
    """Generate weekly event outcomes for meters that each have a fixed response probability."""
    rng = random.Random(seed)
    return [
        (
            "1",
            f"M{meter}",
            week,
            CUTOFF + timedelta(weeks=week),
            responded,
            1.0 if responded else 0.0,
        )
        for meter, response_probability in enumerate(rng.choices([0.15, 0.9], k=200))
        for week in range(-5, 4)
        for responded in [rng.random() < response_probability]
    ]


def predict_probabilities(spark, rows):
    schema = """utility_account_id string, meter_id string, event_id bigint, event_date date, responded_flag boolean,
        avg_kw_reduced double"""
    signups_df = clean_signups(raw(spark, "portal_signups", []))
    examples_df = propensity.build_response_examples(
        spark.createDataFrame(rows, schema), raw(spark, "dr_events", []), signups_df
    )
    scored_df = propensity.score_responses(examples_df, CUTOFF)
    return {
        (row.meter_id, row.event_id): row.probability for row in scored_df.collect()
    }


def test_predictions_have_no_leakage_from_same_day_or_future_outcomes(spark):
    original = generate_outcomes()
    flipped = [(*row[:4], not row[4], 9.0) if row[2] >= 2 else row for row in original]
    before = predict_probabilities(spark, original)
    after = predict_probabilities(spark, flipped)
    assert {
        week
        for (meter, week), probability in before.items()
        if after[meter, week] != probability
    } == {3}


def test_scoring_with_insufficient_training_data(spark):
    new_meter = ("2", "new", 1, CUTOFF, True, 1.0)
    unmeasured = ("2", "blind", 1, CUTOFF, False, None)
    assert predict_probabilities(spark, [new_meter, unmeasured]) == {("new", 1): 0.5}
    assert predict_probabilities(
        spark, [new_meter, ("1", "M1", 0, date(2024, 7, 1), True, 1.0)]
    ) == {("new", 1): 2 / 3}


def test_propensity_outperforms_base_rate_on_held_out_events(spark, data_dir, tmp_path):
    input_dir = str(data_dir / "sf0.1")
    store_dir = str(tmp_path)
    refresh(
        RawSources(spark, input_dir),
        DatasetStore(spark, store_dir),
        [SIGNUPS, PERFORMANCE],
    )
    scored_df = insights.response_propensity(spark, input_dir, store_dir)
    measured_df = (
        DatasetStore(spark, store_dir)
        .read(PERFORMANCE)
        .filter(F.isnotnull("avg_kw_reduced"))
    )
    [base_rate] = values(
        measured_df.filter(F.col("event_date") < CUTOFF),
        F.avg(F.col("responded_flag").cast("int")),
    )

    outcomes, probabilities = np.array(
        values(scored_df, "responded_flag", "probability")
    ).T
    brier_scores = np.mean((probabilities - outcomes) ** 2), np.mean(
        (base_rate - outcomes) ** 2
    )
    assert (
        len(outcomes)
        == measured_df.filter(F.col("event_date") >= CUTOFF).count()
        > 1000
    )
    assert 0 <= probabilities.min() <= probabilities.max() <= 1
    assert brier_scores[0] < 0.95 * brier_scores[1]
    report_df = DatasetStore(spark, store_dir).read("reports/propensity_error")
    assert values(report_df) == [pytest.approx((len(outcomes), *brier_scores))]
