"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the longest path, and the number of edges never increases.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakledger.operators.keyed import with_group_totals
from peakledger.sources.scratch import new_scratch_path, scratch_folder


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of the node and all its neighbors, to each ``(node, neighbour)`` edge."""
    min_node = F.least(F.min("neighbour"), F.col("node")).alias("lowest")
    return with_group_totals(edges, ["node"], min_node, spread_by=["neighbour"])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(F.inline(F.array(F.struct("node", "neighbour"), reversed_edge)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    larger_neighbors = _with_min_neighbor(_symmetrize_edges(edges)).filter(
        F.col("neighbour") > F.col("node")
    )
    return larger_neighbors.select(
        F.col("neighbour").alias("node"), F.col("lowest").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node in its neighborhood."""
    source = F.when(F.col("neighbour") == F.col("lowest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return (
        _with_min_neighbor(edges)
        .select(source.alias("node"), F.col("lowest").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return degrees.filter(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the minimum node of its component.

    ``input_edges`` must have two columns of the same orderable type. Triggers Spark jobs: each iteration is written to
    the shared checkpoint directory to truncate lineage, so losing an executor costs at most one iteration. Only the
    final result is retained there.
    """
    src, dst = (F.col(name) for name in input_edges.columns)
    edges = (
        input_edges.filter(src != dst)
        .select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
        )
        .distinct()
    )
    spark = input_edges.sparkSession
    roots_path = new_scratch_path(input_edges.sparkSession, "components")
    with scratch_folder(spark, "passes") as scratch:
        # Alternate between two paths, so each iteration overwrites the checkpoint from two iterations earlier.
        for checkpoint_path in cycle([f"{scratch}/even", f"{scratch}/odd"]):
            edges.write.mode("overwrite").parquet(checkpoint_path)
            edges = spark.read.parquet(checkpoint_path)
            if _is_star_forest(edges):
                break
            edges = _small_star(_large_star(edges))
        edges.withColumnRenamed("neighbour", "root").write.parquet(roots_path)
    return spark.read.parquet(roots_path)
