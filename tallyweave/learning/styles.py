"""Cluster songs into broad styles using their tags or their similarity graph."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, sqrt, when, xxhash64

from tallyweave.learning.hashing import build_term_hasher
from tallyweave.operators.graph.fanout import PartitionedEdges
from tallyweave.operators.similarity import SimilarityGraph
from tallyweave.operators.skew import lookup_join
from tallyweave.scratch import materialize, stage

DEFAULT_NUM_STYLES = 20

_SEED = 1
_MAX_DIMENSIONS = 2**18
_STEPS_PER_CHECKPOINT = 4


def cluster_by_tags(
    songs: DataFrame, k: int = DEFAULT_NUM_STYLES, max_iterations: int = 25
) -> DataFrame:
    """Add a k-means `cluster_id` in [0, `k`) to songs with non-empty `elements`.

    Each song is an L2-normalised vector of equally weighted tags, so identical tag sets share a
    cluster and songs with many tags carry no extra weight. Centroids are dense, so feature hashing
    is used to bound the dimensionality without dropping rare tags.
    """
    staged_songs = stage(
        songs.withColumn("_terms", col("elements").cast("array<string>"))
    )
    if not staged_songs.count:
        return songs.withColumn("cluster_id", lit(0))
    hasher = build_term_hasher(staged_songs.rows, "_terms", "_tags", 1, _MAX_DIMENSIONS)
    normalizer = Normalizer(inputCol="_tags", outputCol="features")
    vectors = normalizer.transform(hasher.transform(staged_songs.rows))
    vectors = materialize(vectors.select(*songs.columns, "features"))
    return _run_kmeans(vectors, k, maxIter=max_iterations)


def cluster_by_power_iteration(
    songs: DataFrame, k: int = DEFAULT_NUM_STYLES, steps: int = 8, dimensions: int = 16
) -> DataFrame:
    """Assign a `cluster_id` in [0, `k`) to each `id` with `elements` by power iteration clustering.

    Initial vectors are multiplied `steps` times by the row-normalised Jaccard affinity matrix,
    which moves connected songs closer, and then clustered with k-means (Lin and Cohen, ICML 2010).
    The graph has many small connected components that the iteration cannot position relative to
    each other, so the initial vectors are random projections of the tags rather than noise. Songs
    with identical tag sets are collapsed into one point, weighted by their count.
    """
    graph = SimilarityGraph.build(songs)
    axes = [f"axis_{i}" for i in range(dimensions)]
    set_counts = graph.members.groupBy(col("set_id").alias("id")).agg(
        count("*").alias("copies")
    )
    initial_points = stage(
        set_counts.join(songs, "id").select(
            "id", "copies", *map(_random_projection, axes)
        )
    )
    if not initial_points.count:
        return graph.members.select("id", lit(0).alias("cluster_id"))

    affinity = col("weight") * col("copies")
    self_loop_count = F.max(when(col("src") == col("dst"), col("copies"))).alias(
        "copies"
    )
    weighted_means = [
        (F.sum(affinity * col(axis)) / F.sum(affinity)).alias(axis) for axis in axes
    ]
    points = initial_points.rows
    with PartitionedEdges(
        graph.directed_links().select("src", "dst", "weight")
    ) as edges:
        for step in range(1, steps + 1):
            messages_by_dst = edges.send(points).groupBy(col("dst").alias("id"))
            points = messages_by_dst.agg(self_loop_count, *weighted_means)
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                points = materialize(points)

    vectors = VectorAssembler(inputCols=axes, outputCol="features").transform(points)
    set_clusters = _run_kmeans(vectors, k, weightCol="copies").selectExpr(
        "id AS set_id", "cluster_id"
    )
    return lookup_join(graph.members, set_clusters, "set_id").select("id", "cluster_id")


def _run_kmeans(vectors: DataFrame, k: int, **options) -> DataFrame:
    """Fit k-means and replace the `features` column with the predicted `cluster_id`."""
    # The block solver fails when there are fewer than `k` distinct points.
    kmeans = KMeans(
        k=k, seed=_SEED, tol=1e-3, solver="row", predictionCol="cluster_id", **options
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def _random_projection(axis: str) -> Column:
    """Project the tag set's unit vector onto a deterministic direction with +1/-1 entries."""
    num_positive = size(
        F.filter("elements", lambda element: xxhash64(element, lit(axis)) > 0)
    )
    return ((2 * num_positive - size("elements")) / sqrt(size("elements"))).alias(axis)
