"""A compact item similarity graph whose links do not grow with the number of duplicates.

Items with identical sets have the same matches, so the graph stores links between distinct sets
plus an item-to-set mapping. `n` duplicates take `n` rows instead of `n * n`. Only `pairs` expands
the links to item level; everything in `summaries` is computed from the compact representation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, size, struct, when

from tallyweave.operators.graph.edges import symmetrize_edges
from tallyweave.operators.similarity.copies import (
    deduplicate_sets,
    expand_links,
    assign_set_ids,
    build_self_links,
)
from tallyweave.operators.similarity.prefix_filter import prefix_candidates
from tallyweave.operators.similarity.scores import (
    DEFAULT_THRESHOLD,
    filter_similar_pairs,
)
from tallyweave.scratch import materialize

CandidateSearch = Callable[[DataFrame, float], DataFrame]


def filter_different_items(pairs_df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Keep pairs that differ in any `identity` attribute, e.g. `src_title` vs. `dst_title`."""

    def build_identity_struct(side: str) -> Column:
        return struct(*(col(f"{side}_{name}").alias(name) for name in identity))

    return pairs_df.filter(build_identity_struct("src") != build_identity_struct("dst"))


@dataclass(frozen=True)
class SimilarityGraph:
    """A graph linking items with similar sets, unless all their `identity` attributes are equal.

    `members` holds each item's `id`, attributes and `set_id`. `links` holds one row per pair of
    similar sets, plus a self-link for every set.
    """

    members: DataFrame
    links: DataFrame
    identity: Sequence[str] = ("id",)

    @classmethod
    def build(
        cls,
        items_df: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        identity: Sequence[str] = ("id",),
        find_candidates: CandidateSearch = prefix_candidates,
    ) -> SimilarityGraph:
        """Build the graph of items whose `elements` have similarity above `threshold`.

        Empty sets match nothing and are dropped. Every candidate pair is verified exactly.
        `items_df` is scanned twice, so pass a materialized table rather than an expensive plan.
        """
        items_df = items_df.filter(size("elements") > 0)
        sets_df = materialize(deduplicate_sets(items_df))
        similar_pairs_df = filter_similar_pairs(
            find_candidates(sets_df, threshold), sets_df, threshold
        )
        links_df = materialize(similar_pairs_df.unionByName(build_self_links(sets_df)))
        return cls(materialize(assign_set_ids(items_df, sets_df)), links_df, identity)

    def pairs(self, *attributes: str) -> DataFrame:
        """Return each linked item pair once, with `src_id < dst_id` and both items' `attributes`."""
        output_cols = dict.fromkeys(["id", *attributes])
        required_cols = dict.fromkeys([*output_cols, *self.identity])
        expanded_df = expand_links(
            self.links, self.members.select("set_id", *required_cols)
        )

        # Pairs within a set appear in both orders; pairs across sets appear once, in either order.
        is_ordered = col("src_id") < col("dst_id")
        deduplicated_df = expanded_df.filter(is_ordered | (col("src") != col("dst")))

        def swap_if_reversed(name: str, opposite_name: str) -> Column:
            return when(is_ordered, col(name)).otherwise(col(opposite_name)).alias(name)

        return filter_different_items(deduplicated_df, self.identity).select(
            *(swap_if_reversed(f"src_{name}", f"dst_{name}") for name in output_cols),
            *(swap_if_reversed(f"dst_{name}", f"src_{name}") for name in output_cols),
            "common",
            "combined",
            "weight",
        )

    def directed_links(self) -> DataFrame:
        """Return the links between sets in both directions, with self-links included only once."""
        direction_flags = {"src_leads": lit(True), "dst_leads": lit(False)}
        symmetric_df = symmetrize_edges(self.links.withColumns(direction_flags))
        return symmetric_df.filter("src_leads OR src != dst").drop(*direction_flags)

    def identified(self, members_df: DataFrame) -> DataFrame:
        """Select `set_id`, `id` and an `identity` struct for the given members."""
        return members_df.select(
            "set_id", "id", struct(*self.identity).alias("identity")
        )
