"""Queries over the like graph. A member who likes another is that member's follower."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from tallyweave.functions.numbers import band
from tallyweave.functions.text import format_template
from tallyweave.jobs import social
from tallyweave.jobs.social import AGE_LIMIT
from tallyweave.learning.ages import estimate_ages
from tallyweave.operators.graph import Graph, components, edges, neighborhoods
from tallyweave.operators.graph.pagerank import pagerank
from tallyweave.operators.graph.paths import compute_hop_distances
from tallyweave.operators.graph.strong_components import strongly_connected_components
from tallyweave.operators.graph.suggestions import suggest_two_hop_neighbors
from tallyweave.operators.ranking import take_ordered
from tallyweave.operators.similarity.membership_rows import find_similar_set_pairs
from tallyweave.plans.backfill import backfill
from tallyweave.scratch import materialize, create_scratch_folder
from tallyweave.sources.social import like_edges, build_like_graph
from tallyweave.sources.tables import read_table, stream_table

_CASUAL_LIKES = 5
_MIN_TASTE_SIZE = 6
_HOLD_OUT_ONE_IN = 5


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    members, likes = (
        read_table(spark, data_dir, name) for name in ("members", "like_edges")
    )
    return build_like_graph(members, likes)


def _select_with_member_id(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `id` as `member_id`, followed by `columns` (all remaining columns by default)."""
    return rows.select(
        col("id").alias("member_id"), *(columns or rows.drop("id").columns)
    )


def social_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the graph and return its vertices, showing duplicate ids and ids only seen in edges."""
    members, likes = (
        read_table(spark, data_dir, name) for name in ("members", "like_edges")
    )
    stored_graph = social.store_graph(
        members, likes, create_scratch_folder(spark, "graph").path
    )
    return _select_with_member_id(stored_graph.vertices)


def social_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's degrees, oldest follower, mean follower age and over-30 component."""
    members, likes = (
        read_table(spark, data_dir, name) for name in ("members", "like_edges")
    )
    output_dir = create_scratch_folder(spark, "profiles").path
    return _select_with_member_id(social.write_profiles(members, likes, output_dir))


def members_aged_30_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members aged 30 or older, each with a formatted report line."""
    older_members = _load_graph(spark, data_dir).vertices.filter(
        col("age") >= AGE_LIMIT
    )
    return _select_with_member_id(
        older_members.withColumn("line", format_template("%s is %s", "name", "age"))
    )


def map_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex with its age replaced by a ten-year age band."""
    graph = _load_graph(spark, data_dir).complete()
    return _select_with_member_id(
        graph.map_vertices(name=col("name"), age_band=band(col("age"))).vertices
    )


def _describe_triplets(graph: Graph, verb: str, *fields: str) -> DataFrame:
    """Return each edge with the given fields of both endpoints and a formatted report line."""
    endpoint_cols = [
        col(side)[field].alias(f"{side}_{field}")
        for side in ("src", "dst")
        for field in fields
    ]
    line = format_template(f"%s {verb} %s", "src.name", "dst.name").alias("line")
    return graph.triplets().select(*endpoint_cols, "edge.likes", line)


def like_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with the id, name and age of both endpoints."""
    return _describe_triplets(
        _load_graph(spark, data_dir), "likes", "id", "name", "age"
    )


def strong_like_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges with more than five likes, with the id and name of both endpoints."""
    strong_graph = _load_graph(spark, data_dir).subgraph(
        edge_test=col("likes") > _CASUAL_LIKES
    )
    return _describe_triplets(strong_graph, "loves", "id", "name")


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree of each member with at least one incoming edge."""
    return _select_with_member_id(edges.in_degrees(_load_graph(spark, data_dir).edges))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree of each member with at least one outgoing edge."""
    return _select_with_member_id(edges.out_degrees(_load_graph(spark, data_dir).edges))


def outer_join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex with its name, age, in-degree and out-degree; degrees default to 0."""
    graph = _load_graph(spark, data_dir).complete()
    updates = {
        name: coalesce(f"other.{name}", lit(0)) for name in ("in_deg", "out_deg")
    }
    return _select_with_member_id(
        graph.outer_join_vertices(edges.degrees(graph.edges), **updates).vertices
    )


def live_member_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the edge stream and return the stored degrees of each member."""
    edge_stream = like_edges(stream_table(spark, data_dir, "like_edges"))
    return _select_with_member_id(
        backfill(social.start_live_degrees, edge_stream, "degrees")
    )


def balanced_degree_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members whose in-degree equals their out-degree."""
    vertices = _load_graph(spark, data_dir).with_degrees().vertices
    balanced_vertices = vertices.filter(col("in_deg") == col("out_deg"))
    return _select_with_member_id(
        balanced_vertices, "name", col("in_deg").alias("degree")
    )


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex count per in- and out-degree, and the share with at least that degree."""
    vertices = _load_graph(spark, data_dir).with_degrees().vertices
    degree_counts = (
        vertices.selectExpr(
            "stack(2, 'in', in_deg, 'out', out_deg) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(count("*").alias("vertex_count"))
    )
    # With m edges there are at most sqrt(2m) + 1 distinct degrees, so window partitions stay small.
    direction_window = Window.partitionBy("direction")
    cumulative_count = F.sum("vertex_count").over(
        direction_window.orderBy(desc("degree"))
    )
    return degree_counts.withColumn(
        "share_at_least",
        cumulative_count / F.sum("vertex_count").over(direction_window),
    )


def oldest_follower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest follower of each member who has a follower of known age."""
    return _select_with_member_id(
        social.compute_follower_age_stats(_load_graph(spark, data_dir)).drop(
            "avg_follower_age"
        )
    )


def avg_follower_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean follower age of each member who has a follower of known age."""
    return _select_with_member_id(
        social.compute_follower_age_stats(_load_graph(spark, data_dir)),
        "avg_follower_age",
    )


def follower_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report lines on each member's followers, with fallback text if there are none."""
    profiles = social.build_follower_profiles(_load_graph(spark, data_dir))
    return _select_with_member_id(profiles, *social.format_follower_lines())


def follower_like_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total likes, distinct followers and follower age range for each liked member."""
    totals = _load_graph(spark, data_dir).aggregate_neighbors(
        in_deg=count("*"),
        followers=count_distinct("src.id"),
        total_likes=F.sum("edge.likes"),
        youngest_age=F.min("src.age"),
        oldest_age=F.max("src.age"),
        from_older=count_if(col("src.age") > col("dst.age")),
    )
    return _select_with_member_id(totals)


def subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the subgraph induced by members over 30."""
    older_graph = _load_graph(spark, data_dir).subgraph(col("age") > AGE_LIMIT)
    return older_graph.edges.toDF("src_id", "dst_id", "likes")


def older_strong_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return over-30 subgraph edges with over five likes, plus a row for each isolated vertex."""
    is_older = col("age") > AGE_LIMIT
    is_strong = col("likes") > _CASUAL_LIKES
    filtered_graph = _load_graph(spark, data_dir).subgraph(is_older, is_strong)
    filtered_edges = materialize(filtered_graph.edges)
    isolated_vertices = filtered_graph.vertices.join(
        edges.degrees(filtered_edges), "id", "left_anti"
    )
    result = filtered_edges.unionByName(
        isolated_vertices.selectExpr("id AS src"), allowMissingColumns=True
    )
    return result.toDF("src_id", "dst_id", "likes")


def mutual_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of members who like each other, with the total likes in each direction."""
    is_low_to_high = col("src") < col("dst")
    likes = coalesce("likes", lit(0))
    return (
        _load_graph(spark, data_dir)
        .edges.filter(col("src") != col("dst"))
        .groupBy(
            least("src", "dst").alias("low_id"), greatest("src", "dst").alias("high_id")
        )
        .agg(
            F.sum(when(is_low_to_high, likes)).alias("low_to_high"),
            F.sum(when(~is_low_to_high, likes)).alias("high_to_low"),
        )
        .dropna()
    )


def age_band_like_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edges and likes per ten-year age band pair, with its share of source band edges."""
    age_band_graph = _load_graph(spark, data_dir).map_vertices(band=band(col("age")))
    flows = (
        age_band_graph.triplets()
        .groupBy(col("src.band").alias("src_band"), col("dst.band").alias("dst_band"))
        .agg(
            count("*").alias("edge_count"),
            coalesce(F.sum("edge.likes"), lit(0)).alias("total_likes"),
        )
    )
    src_band_total = F.sum("edge_count").over(Window.partitionBy("src_band"))
    return flows.withColumn("share_of_src", col("edge_count") / src_band_total)


def like_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest each member's top ten two-hop neighbors, ranked by number of connecting members."""
    return _select_with_member_id(
        suggest_two_hop_neighbors(_load_graph(spark, data_dir).edges)
    )


def member_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's triangle count and local clustering coefficient."""
    graph = _load_graph(spark, data_dir)
    return _select_with_member_id(
        neighborhoods.count_triangles(graph.ids(), graph.edges)
    )


def similar_taste_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member pairs who like near-identical sets of six or more people, e.g. fake accounts."""
    non_self_edges = _load_graph(spark, data_dir).edges.filter(col("src") != col("dst"))
    memberships = non_self_edges.selectExpr("src AS id", "dst AS element")
    pairs = find_similar_set_pairs(memberships, min_size=_MIN_TASTE_SIZE)
    return pairs.withColumnsRenamed({"src_id": "low_id", "dst_id": "high_id"})


def member_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's connected component in the full graph, with the component size."""
    graph = _load_graph(spark, data_dir)
    return _select_with_member_id(
        components.connected_components(graph.ids(), graph.edges)
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each member of the over-30 subgraph, with a report line."""
    graph = _load_graph(spark, data_dir).with_stored_vertices()
    labelled_vertices = graph.vertices.join(
        social.find_components_above_age(graph), "id"
    )
    return _select_with_member_id(
        labelled_vertices, "component", social.component_line()
    )


def older_community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, edge count, mean age and highest in-degree member of each over-30 component."""
    older_graph = (
        _load_graph(spark, data_dir)
        .with_stored_vertices()
        .subgraph(col("age") > AGE_LIMIT)
    )
    older_edges = materialize(older_graph.edges)
    return (
        older_graph.vertices.join(
            components.connected_components(older_graph.vertices, older_edges), "id"
        )
        .join(edges.in_degrees(older_edges), "id", "left")
        .fillna(0, ["in_deg"])
        .groupBy("component")
        .agg(
            count("*").alias("member_count"),
            F.sum("in_deg").alias("edge_count"),
            avg("age").alias("avg_age"),
            min_by("id", struct(-col("in_deg"), "id")).alias("top_member_id"),
        )
    )


def member_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's PageRank score, accurate to 0.1% and normalized to a mean of 1."""
    graph = _load_graph(spark, data_dir)
    return _select_with_member_id(pagerank(graph.ids(), graph.edges))


def follower_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's hop distance and next hop to the member with the highest in-degree."""
    graph = _load_graph(spark, data_dir)
    target_vertex = take_ordered(
        edges.in_degrees(graph.edges), [desc("in_deg"), "id"], 1
    )
    return _select_with_member_id(
        compute_hop_distances(graph.ids(), graph.edges, target_vertex)
    )


def mutual_reach_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's strongly connected component, with the component size."""
    graph = _load_graph(spark, data_dir)
    return strongly_connected_components(graph.ids(), graph.edges).toDF(
        "member_id", "group_id", "group_size"
    )


def label_spread_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities with five iterations of label propagation."""
    graph = _load_graph(spark, data_dir)
    return _select_with_member_id(
        neighborhoods.propagate_labels(graph.ids(), graph.edges)
    )


def approx_follower_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each member's reach, counting the member and all followers within three hops."""
    graph = _load_graph(spark, data_dir)
    return _select_with_member_id(
        neighborhoods.estimate_reach(graph.ids(), graph.edges)
    )


def member_age_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all missing ages, plus a fifth of the known ages held out for evaluation."""
    graph = _load_graph(spark, data_dir).with_stored_vertices()
    is_target = col("age").isNull() | (col("id") % _HOLD_OUT_ONE_IN == 0)
    train_vertices = graph.vertices.filter(~is_target)
    target_vertices = graph.vertices.filter(is_target)
    estimates = estimate_ages(train_vertices, graph.edges, target_vertices)
    return _select_with_member_id(
        estimates, col("age").alias("known_age"), "estimated_age"
    )
