"""Cluster meters by afternoon load shape using k-means.

Lloyd's algorithm only finds a local optimum, so several k-means++ initializations run in parallel. Each iteration
scans the shapes once for all initializations, and only centroids are collected to the driver. Sampling is based on
hashes of the meter keys and sums are exact. Unlike with MLlib's initialization, the clusters are therefore
deterministic regardless of how the data is partitioned.
"""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from peakledger.functions.numbers import denoised, exact_mean, exact_sum
from peakledger.metering import METER_KEYS
from peakledger.operators.profiles import filter_valid_history
from peakledger.sources.scratch import materialize

AFTERNOON_HOURS = range(12, 18)
NUM_CLUSTERS = 4
NUM_INITIALIZATIONS = 24
CONVERGENCE_TOLERANCE = 0.002

# Shapes are compared to twelve decimal places, so a squared distance below this is rounding error.
_EPSILON = 1e-28


class _KMeansState(NamedTuple):
    """The state of one k-means run.

    Each shape is assigned to the nearest of ``anchors``, the previous centroids. If ``is_whole`` is true,
    ``centres`` are the means of the resulting clusters.
    """

    anchors: list[list[float]]
    centres: list[list[float]]
    is_whole: bool


def compute_afternoon_shapes(history: DataFrame) -> DataFrame:
    """Compute ``shape``, the hourly mean loads normalized to sum to 1, per meter with usage in every afternoon hour."""
    hourly_means = [
        F.avg(F.when(F.col("hour") == hour, F.col("usage_kwh")))
        for hour in AFTERNOON_HOURS
    ]
    total = sum(hourly_means)
    shapes = (
        filter_valid_history(history)
        .withColumn("hour", F.hour("interval_start_local"))
        .groupBy(*METER_KEYS)
        .agg(
            total.alias("total"),
            F.array(*(F.try_divide(mean, total) for mean in hourly_means)).alias(
                "shape"
            ),
        )
    )
    return shapes.filter(F.col("total") > 0).drop("total")


def cluster_shapes(
    shapes: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    num_inits: int = NUM_INITIALIZATIONS,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Cluster the shapes, adding each one's ``cluster_id`` and that cluster's centroid as ``centre``.

    Each of the ``num_inits`` runs iterates until the fraction of meters that would change cluster is at most
    ``tolerance``. The run with the lowest sum of squared distances is selected, and its clusters are numbered
    from early to late load. This triggers jobs. The shapes are first materialized in scratch storage, so the history
    is read only once.
    """
    shapes = materialize(shapes, "load-shapes")
    if shapes.isEmpty():
        return shapes.withColumns({"cluster_id": F.lit(0), "centre": F.col("shape")})
    return _assign_clusters(
        shapes,
        _fit_best_clustering(
            shapes, _initialize_centroids(shapes, num_clusters, num_inits), tolerance
        ),
    )


def refine_clusters(
    shapes: DataFrame, centroids: np.ndarray, tolerance: float = CONVERGENCE_TOLERANCE
) -> DataFrame:
    """Like :func:`cluster_shapes`, but warm-start from ``centroids``, e.g. last season's. ``shapes`` must be non-empty."""
    return _assign_clusters(
        shapes, _fit_best_clustering(shapes, [centroids.tolist()], tolerance)
    )


def _replicate_per_initialization(
    shapes: DataFrame, states: list[_KMeansState]
) -> DataFrame:
    """Replicate each shape as a ``point`` per run, with the run's index (``start``), ``anchors`` and ``centres``."""
    # Pass the centroids as JSON, because nested literals would need one JVM call per number.
    states_json = json.dumps(
        [
            {"start": run_index, **state._asdict()}
            for run_index, state in enumerate(states)
        ]
    )
    schema = "array<struct<start int, anchors array<array<double>>, centres array<array<double>>>>"
    points = shapes.select(*METER_KEYS, F.transform("shape", denoised).alias("point"))
    return points.select("*", F.inline(F.from_json(F.lit(states_json), schema)))


def _squared_distances(centroids: Column) -> Column:
    """Return the squared Euclidean distance from the ``point`` column to each centroid in an array."""

    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("point", centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(centroids, squared_distance_to)


def _argmin(distances_col: str) -> Column:
    return (F.array_position(distances_col, F.array_min(distances_col)) - 1).cast("int")


def _initialize_centroids(
    shapes: DataFrame, num_clusters: int, num_inits: int
) -> list[list[list[float]]]:
    """Choose each run's initial centroids with k-means++.

    A run gets fewer than ``num_clusters`` centroids only if there are fewer distinct shapes. Each subsequent centroid
    is sampled with probability proportional to its squared distance from the nearest one already chosen. Every meter
    draws an exponential variate with that rate and the minimum is selected, so sampling is a single aggregation.
    """
    initial_centroids = [[] for _ in range(num_inits)]
    for cluster_index in range(num_clusters):
        uniform = (
            F.pmod(F.xxhash64(*METER_KEYS, "start", F.lit(cluster_index)), F.lit(2**52))
            + 1
        ) / 2**52
        sampled = (
            _replicate_per_initialization(
                shapes,
                [
                    _KMeansState(centroids, centroids, is_whole=False)
                    for centroids in initial_centroids
                ],
            )
            .withColumn(
                "rate",
                F.coalesce(
                    F.array_min(_squared_distances(F.col("centres"))), F.lit(1.0)
                ),
            )
            .filter(F.col("rate") > _EPSILON)
            .groupBy("start")
            .agg(F.min(F.struct(-F.log(uniform) / F.col("rate"), "point"))["point"])
        )
        for run_index, point in sampled.collect():
            initial_centroids[run_index].append(point)
    return initial_centroids


def _run_lloyd_iteration(shapes: DataFrame, states: list[_KMeansState]) -> list[Row]:
    """Assign each shape to its nearest centroid in every run, and return statistics per run and new cluster."""
    current_distances = _squared_distances(F.col("centres"))
    previous_distances = _squared_distances(F.col("anchors"))
    means = [exact_mean(F.col("point")[hour]) for hour in range(len(AFTERNOON_HOURS))]
    return (
        _replicate_per_initialization(shapes, states)
        .withColumns(
            {"to_centres": current_distances, "to_anchors": previous_distances}
        )
        .withColumns(
            {"cluster": _argmin("to_centres"), "was_in": _argmin("to_anchors")}
        )
        .groupBy("start", "cluster")
        .agg(
            F.array(*means).alias("mean"),
            F.count("*").alias("size"),
            F.count_if(F.col("cluster") != F.col("was_in")).alias("moved"),
            exact_sum(F.get("to_centres", "was_in")).alias("cost"),
        )
        .collect()
    )


def _update_centroids(
    shapes: DataFrame, centroids: list[list[float]], cluster_stats: list[Row]
) -> _KMeansState:
    """Move each centroid to its cluster's mean, and reseed the first empty cluster, if any, at the farthest point."""
    means = {row.cluster: row.mean for row in cluster_stats}
    new_centroids = [
        means.get(index, centroid) for index, centroid in enumerate(centroids)
    ]
    if empty_clusters := set(range(len(centroids))) - set(means):
        points = shapes.select(F.transform("shape", denoised).alias("point"))
        nearest_distance = F.array_min(_squared_distances(F.lit(list(means.values()))))
        distance, point = points.agg(
            F.max(F.struct(nearest_distance, "point"))
        ).first()[0]
        if distance > _EPSILON:
            new_centroids[min(empty_clusters)] = point
            return _KMeansState(centroids, new_centroids, is_whole=False)
    return _KMeansState(centroids, new_centroids, is_whole=True)


def _fit_best_clustering(
    shapes: DataFrame, initial_centroids: list[list[list[float]]], tolerance: float
) -> _KMeansState:
    """Iterate all runs together, stopping each once it converges, and return the one with the lowest cost."""
    active = [
        _KMeansState(centroids, centroids, is_whole=False)
        for centroids in initial_centroids
    ]
    converged = []
    while active:
        stats, unconverged = _run_lloyd_iteration(shapes, active), []
        for run_index, state in enumerate(active):
            cluster_stats = sorted(row for row in stats if row.start == run_index)
            num_reassigned, num_points, cost = (
                sum(row[name] for row in cluster_stats)
                for name in ("moved", "size", "cost")
            )
            if state.is_whole and num_reassigned <= tolerance * num_points:
                converged.append((cost, state))
            else:
                unconverged.append(
                    _update_centroids(shapes, state.centres, cluster_stats)
                )
        active = unconverged
    return min(converged)[1]


def _assign_clusters(shapes: DataFrame, state: _KMeansState) -> DataFrame:
    mean_hours = np.array(state.centres) @ np.array(AFTERNOON_HOURS)
    cluster_ids = np.argsort(np.argsort(mean_hours, kind="stable")).tolist()
    return (
        shapes.withColumn("point", F.transform("shape", denoised))
        .withColumn("to_anchors", _squared_distances(F.lit(state.anchors)))
        .withColumn("cluster", _argmin("to_anchors"))
        .select(
            *shapes.columns,
            F.get(F.lit(cluster_ids), "cluster").alias("cluster_id"),
            F.get(F.lit(state.centres), "cluster").alias("centre"),
        )
    )
