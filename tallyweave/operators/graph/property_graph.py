"""A directed multigraph with attributes on its vertices and edges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when

from tallyweave.operators.graph.edges import degrees
from tallyweave.operators.latest import min_row_per_key
from tallyweave.operators.skew import lookup_join_endpoints
from tallyweave.scratch import materialize

ENDPOINT_COLUMNS = ("src", "dst")


@dataclass(frozen=True)
class Graph:
    """A property graph with one `vertices` row per `id` and one `edges` row per `src`-`dst` edge.

    An edge may reference an id that has no vertex row, in which case its attributes are null.
    `complete` adds the missing rows at the cost of a scan of the edges.
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_rows(cls, raw_vertices: DataFrame, edges: DataFrame) -> Graph:
        """Build a graph, deduplicating vertices by keeping the row per id that sorts first."""
        return cls(min_row_per_key(raw_vertices, ["id"]), edges)

    @classmethod
    def without_edges(cls, vertices: DataFrame) -> Graph:
        return cls(
            vertices, vertices.selectExpr("id AS src", "id AS dst").filter(lit(False))
        )

    def ids(self) -> DataFrame:
        """Return each distinct `id` that appears in the vertices or edges."""
        endpoint_ids = self.edges.select(explode(array(*ENDPOINT_COLUMNS)).alias("id"))
        return self.vertices.select("id").union(endpoint_ids).distinct()

    def complete(self) -> Graph:
        """Add a vertex with null attributes for every id that appears only in the edges."""
        endpoint_ids = self.edges.select(
            explode(array(*ENDPOINT_COLUMNS)).alias("id")
        ).distinct()
        return Graph(self.vertices.join(endpoint_ids, "id", "full"), self.edges)

    def with_degrees(self) -> Graph:
        """Add `in_deg` and `out_deg` to every vertex, filling in missing vertex rows."""
        vertices_with_degrees = self.vertices.join(degrees(self.edges), "id", "full")
        return Graph(vertices_with_degrees.fillna(0, ["in_deg", "out_deg"]), self.edges)

    def with_stored_vertices(self) -> Graph:
        """Return the graph with its vertices materialized, so repeated reads avoid recomputation."""
        return Graph(materialize(self.vertices), self.edges)

    def map_vertices(self, **attributes: Column) -> Graph:
        """Replace the vertex attributes, leaving ids and edges unchanged."""
        attribute_cols = [value.alias(name) for name, value in attributes.items()]
        return Graph(self.vertices.select("id", *attribute_cols), self.edges)

    def outer_join_vertices(self, lookup_df: DataFrame, **updates: Column) -> Graph:
        """Set attributes on every vertex from a lookup table with at most one row per `id`.

        The `updates` expressions can reference the vertex's own attributes and the struct `other`,
        which holds the matching lookup row or null if there is no match.
        """
        value_cols = [name for name in lookup_df.columns if name != "id"]
        lookup_structs = lookup_df.select("id", struct(*value_cols).alias("other"))
        joined = self.vertices.join(lookup_structs, "id", "left")
        return Graph(joined.withColumns(updates).drop("other"), self.edges)

    def join_vertices(self, lookup_df: DataFrame, **updates: Column) -> Graph:
        """Like `outer_join_vertices`, but unmatched vertices keep their attributes."""
        is_matched = col("other").isNotNull()
        conditional_updates = {
            name: when(is_matched, new_value).otherwise(col(name))
            for name, new_value in updates.items()
        }
        return self.outer_join_vertices(lookup_df, **conditional_updates)

    def subgraph(
        self, vertex_test: Column | None = None, edge_test: Column | None = None
    ) -> Graph:
        """Return the vertices matching `vertex_test` and edges between them matching `edge_test`."""
        edges = self.edges if edge_test is None else self.edges.filter(edge_test)
        if vertex_test is None:
            return Graph(self.vertices, edges)
        vertices = self.vertices.filter(vertex_test)
        induced_edges = lookup_join_endpoints(edges, vertices.select("id"), "left_semi")
        return Graph(vertices, induced_edges.select(*edges.columns))

    def triplets(self, ends: Sequence[str] = ENDPOINT_COLUMNS) -> DataFrame:
        """Return one row per edge with the structs `src`, `edge` and `dst`.

        Each endpoint in `ends` gets its attributes at the cost of a join. Others have only an id.
        """
        attributes = [name for name in self.vertices.columns if name != "id"]

        def build_vertex_struct(endpoint: str) -> Column:
            attribute_cols = [
                col(f"{endpoint}_{name}").alias(name)
                for name in attributes
                if endpoint in ends
            ]
            return struct(col(endpoint).alias("id"), *attribute_cols).alias(endpoint)

        joined = lookup_join_endpoints(self.edges, self.vertices, "left", ends)
        edge_struct = struct(*self.edges.columns).alias("edge")
        return joined.select(
            build_vertex_struct("src"), edge_struct, build_vertex_struct("dst")
        )

    def aggregate_neighbors(
        self, *, ends: Sequence[str] = ENDPOINT_COLUMNS, **aggregations: Column
    ) -> DataFrame:
        """Aggregate edge messages by destination `id`, omitting vertices with no incoming edges.

        Each keyword is an aggregate over triplets: in `F.max("src.age")` the argument is the
        message and the function combines messages. Partial aggregation runs before the shuffle.
        """
        agg_cols = [aggregate.alias(name) for name, aggregate in aggregations.items()]
        return self.triplets(ends).groupBy(col("dst.id").alias("id")).agg(*agg_cols)
