"""Impute missing member ages, assuming members who like each other tend to be close in age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, when

from tallyweave.operators.graph.edges import (
    symmetrize_edges,
    to_undirected_edges,
    out_degrees,
)
from tallyweave.operators.skew import lookup_join
from tallyweave.scratch import materialize, stage

_ESTIMATE_WEIGHT = 0.5
_PRIOR_WEIGHT = 0.05


def estimate_ages(
    known_ages: DataFrame,
    edges_df: DataFrame,
    target_ids_df: DataFrame,
    num_iterations: int = 2,
) -> DataFrame:
    """Add `estimated_age` to `target_ids_df` by propagating the (`id`, `age`) rows of `known_ages`.

    A missing age is estimated as the weighted mean of the neighbours' ages, with high-degree
    neighbours weighted less. Later iterations also use these estimates, at a reduced weight. The
    mean known age acts as a weak prior, so it dominates for members who are isolated or connected
    only to hubs.
    """
    known_ages = stage(known_ages.select("id", "age"), mean=avg("age"))
    mean_age = known_ages.metrics["mean"] or 0.0
    neighbors_df = symmetrize_edges(materialize(to_undirected_edges(edges_df)))
    vertices_df = materialize(
        out_degrees(neighbors_df).join(known_ages.rows, "id", "left")
    )
    missing_age_df = vertices_df.filter(col("age").isNull()).selectExpr("id AS dst")
    inbound_edges_df = materialize(
        lookup_join(neighbors_df, missing_age_df, "dst", "left_semi")
    )

    base_weight = when(col("age").isNull(), _ESTIMATE_WEIGHT).otherwise(1.0)
    weighted_age_sum = F.sum(col("said") * col("weight")) + _PRIOR_WEIGHT * mean_age
    estimated_age = (weighted_age_sum / (F.sum("weight") + _PRIOR_WEIGHT)).alias(
        "estimated_age"
    )
    vertex_state_df = vertices_df.withColumn("estimated_age", lit(None).cast("double"))
    for _ in range(num_iterations):
        messages_df = vertex_state_df.select(
            col("id").alias("src"),
            coalesce("age", "estimated_age").alias("said"),
            (base_weight / sqrt("out_deg")).alias("weight"),
        ).filter(col("said").isNotNull())
        updates_df = (
            lookup_join(inbound_edges_df, messages_df, "src")
            .groupBy(col("dst").alias("id"))
            .agg(estimated_age)
        )
        vertex_state_df = materialize(vertices_df.join(updates_df, "id", "left"))

    estimates_df = target_ids_df.join(
        vertex_state_df.select("id", "estimated_age"), "id", "left"
    )
    return estimates_df.fillna(mean_age, ["estimated_age"])
