"""The like graph: members as vertices, with edges from each follower to the member they like."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyweave.operators.graph import Graph
from tallyweave.operators.latest import min_row_per_key


def select_member_columns(members: DataFrame) -> DataFrame:
    """Select `id`, `name` and `age` from the raw rows, keeping duplicates."""
    return members.selectExpr("member_id AS id", "name", "age")


def member_vertices(members: DataFrame) -> DataFrame:
    """Deduplicate members by id, keeping the first row ordered by name, then age, nulls first."""
    return min_row_per_key(select_member_columns(members), ["id"])


def like_edges(likes: DataFrame) -> DataFrame:
    """Select `src`, `dst` and `likes` from a batch or streaming DataFrame."""
    return likes.selectExpr("src_id AS src", "dst_id AS dst", "likes")


def build_like_graph(members: DataFrame, likes: DataFrame) -> Graph:
    return Graph.from_rows(select_member_columns(members), like_edges(likes))
