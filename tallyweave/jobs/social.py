"""Jobs that build member profiles and report lines, and persist the like graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bitwise_not, col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyweave.functions.text import format_template
from tallyweave.operators.graph import Graph
from tallyweave.operators.graph.components import connected_components
from tallyweave.operators.graph.edges import degrees
from tallyweave.scratch import scratch_scope
from tallyweave.sinks.tables import write_output
from tallyweave.sources.social import (
    like_edges,
    build_like_graph,
    select_member_columns,
)
from tallyweave.streaming.aggregates import start_aggregate_upsert

AGE_LIMIT = 30

# Templates for the report lines.
_LIKED_TEMPLATE = "User %s is called %s and is liked by %s people."
_OLDEST_FOLLOWER_TEMPLATE = "%s is the oldest follower of %s."
_AVERAGE_AGE_TEMPLATE = "The average age of %s's followers is %s."
_NO_FOLLOWERS_TEMPLATE = "%s does not have any followers."
_COMPONENT_TEMPLATE = "%s is in component %s"


def compute_follower_age_stats(graph: Graph) -> DataFrame:
    """Return the oldest follower and mean follower age for each member.

    Members with no follower of known age are omitted. Ties on age are broken by lowest id. The
    mean is computed over edges, so duplicate edges count separately.
    """
    sort_key = struct("src.age", bitwise_not("src.id").alias("inverse_id"), "src.name")
    stats_df = graph.aggregate_neighbors(
        ends=["src"], oldest=F.max(sort_key), avg_follower_age=avg("src.age")
    )
    return stats_df.filter(col("avg_follower_age").isNotNull()).select(
        "id",
        bitwise_not("oldest.inverse_id").alias("oldest_follower_id"),
        col("oldest.name").alias("oldest_follower_name"),
        col("oldest.age").alias("oldest_follower_age"),
        "avg_follower_age",
    )


def build_follower_profiles(graph: Graph) -> DataFrame:
    """Return each vertex with its attributes, degrees and follower age statistics."""
    return graph.with_degrees().vertices.join(
        compute_follower_age_stats(graph), "id", "left"
    )


def find_components_above_age(graph: Graph, age_limit: int = AGE_LIMIT) -> DataFrame:
    """Return the connected components of the subgraph of members older than `age_limit`."""
    subgraph = graph.subgraph(col("age") > age_limit)
    return connected_components(subgraph.vertices, subgraph.edges)


def build_member_profiles(graph: Graph, age_limit: int = AGE_LIMIT) -> DataFrame:
    """Return follower profiles, with the `component` of each member older than `age_limit`."""
    graph = graph.with_stored_vertices()
    return (
        build_follower_profiles(graph)
        .join(find_components_above_age(graph, age_limit), "id", "left")
        .drop("oldest_follower_age", "component_size")
    )


def format_follower_lines() -> list[Column]:
    """Return columns that format a `build_follower_profiles` row as report lines."""
    has_followers = col("avg_follower_age").isNotNull()
    no_followers_line = format_template(_NO_FOLLOWERS_TEMPLATE, "name")
    liked_line = format_template(_LIKED_TEMPLATE, "id", "name", "in_deg")
    oldest_line = format_template(
        _OLDEST_FOLLOWER_TEMPLATE, "oldest_follower_name", "name"
    )
    average_line = format_template(_AVERAGE_AGE_TEMPLATE, "name", "avg_follower_age")
    return [
        liked_line.alias("liked_line"),
        when(has_followers, oldest_line)
        .otherwise(no_followers_line)
        .alias("oldest_line"),
        when(has_followers, average_line)
        .otherwise(no_followers_line)
        .alias("average_line"),
    ]


def component_line() -> Column:
    """Return the report line for a member's component, or null if the member has none."""
    line = format_template(_COMPONENT_TEMPLATE, "name", "component")
    return when(col("component").isNotNull(), line).alias("component_line")


@scratch_scope()
def write_profiles(
    members: DataFrame, likes: DataFrame, output: str, age_limit: int = AGE_LIMIT
) -> DataFrame:
    """Write the `profiles` and `report_lines` tables, one row per member; return the profiles."""
    profiles_df = build_member_profiles(build_like_graph(members, likes), age_limit)
    stored_df = write_output(profiles_df, f"{output}/profiles")
    write_output(
        stored_df.select("id", *format_follower_lines(), component_line()),
        f"{output}/report_lines",
    )
    return stored_df


def store_graph(members: DataFrame, likes: DataFrame, output: str) -> Graph:
    """Write the `vertices` and `edges` tables, ensuring every edge endpoint has a vertex.

    Members are deduplicated by id. `source_rows` counts the input rows for each vertex, and
    `conflicting` flags vertices whose input rows had different attributes.
    """
    attributes = struct("name", "age")
    deduplicated_df = (
        select_member_columns(members)
        .groupBy("id")
        .agg(
            F.min(attributes).alias("kept"),
            count("*").alias("source_rows"),
            (F.min(attributes) != F.max(attributes)).alias("conflicting"),
        )
        .select("id", "kept.*", "source_rows", "conflicting")
    )
    graph = Graph(deduplicated_df, like_edges(likes)).complete()
    vertices_df = graph.vertices.fillna({"source_rows": 0, "conflicting": False})
    return Graph(
        write_output(vertices_df, f"{output}/vertices"),
        write_output(graph.edges, f"{output}/edges"),
    )


def start_live_degrees(
    edges: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each member's in-degree and out-degree in `degrees` from a stream of edges."""
    return start_aggregate_upsert(degrees(edges), f"{output}/degrees", ["id"], interval)
