"""Transformations and degree counts that need only an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    posexplode,
    struct,
)


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct `src`, `dst` pairs, excluding self-loops."""
    return edges.filter(col("src") != col("dst")).select("src", "dst").distinct()


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges as `src < dst` pairs, excluding self-loops."""
    ordered = edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return simplify_edges(ordered)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge and its reverse in one pass, swapping the `src...` and `dst...` columns."""
    opposite = {"src": "dst", "dst": "src"}

    def swap_prefix(name: str) -> str:
        prefix, separator, suffix = name.partition("_")
        return opposite.get(prefix, prefix) + separator + suffix

    reversed_cols = [col(swap_prefix(name)).alias(name) for name in edges.columns]
    return edges.select(inline(array(struct(*edges.columns), struct(*reversed_cols))))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Return `in_deg` for each vertex with an incoming edge, counting duplicates and self-loops."""
    return edges.groupBy(col("dst").alias("id")).agg(count("*").alias("in_deg"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return `out_deg` for each vertex with an outgoing edge, counting duplicates and self-loops."""
    return edges.groupBy(col("src").alias("id")).agg(count("*").alias("out_deg"))


def degrees(edges: DataFrame) -> DataFrame:
    """Return `in_deg` and `out_deg` for each edge endpoint, in one pass over a table or stream."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "id"))
    return endpoints.groupBy("id").agg(
        count_if(col("end") == 1).alias("in_deg"),
        count_if(col("end") == 0).alias("out_deg"),
    )
