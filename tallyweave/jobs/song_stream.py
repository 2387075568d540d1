"""Incrementally build a song similarity graph from a stream of tag file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyweave.jobs.songs import MIN_TAGS, SONG_KEY_COLUMNS, to_tag_sets
from tallyweave.operators.pruning import (
    cluster_by_key,
    materialize_and_prune,
    prune_by_hashes,
    prune_by_keys,
)
from tallyweave.operators.similarity import SimilarityGraph
from tallyweave.operators.similarity.copies import (
    deduplicate_sets,
    assign_set_ids,
    build_self_links,
)
from tallyweave.operators.similarity.prefix_filter import (
    count_element_frequencies,
    matching_signatures,
    signatures,
)
from tallyweave.operators.similarity.scores import (
    DEFAULT_THRESHOLD,
    filter_similar_pairs,
)
from tallyweave.operators.similarity.summaries import find_earlier_matches
from tallyweave.operators.skew import estimate_row_count, sample_for_skew
from tallyweave.scratch import materialize
from tallyweave.sinks.tables import AppendTable, IndexTable, KeyedTable
from tallyweave.sources.songs import resolve_tag_names
from tallyweave.streaming.runner import for_each_batch

_ENDS = ("src", "dst")
_TAG_COUNTS = "element string, count bigint"
_MATCHES = "id bigint, match_count bigint, best_match_id bigint, weight double"
# Lookup key and schema for each table that a micro-batch queries.
_INDEXES = {
    "songs": ("set_id", "id bigint, title string, artist string, set_id bigint"),
    "tag_sets": ("id", "id bigint, elements array<string>"),
    "set_index": ("hash", "hash bigint, id bigint"),
    "signatures": (
        "signature",
        "signature bigint, id bigint, size int, most_common int, as_larger boolean,"
        " as_smaller boolean",
    ),
    "links": ("src", "src bigint, dst bigint, common int, combined int, weight double"),
    "backlinks": ("dst", "src bigint, dst bigint, weight double"),
}
# One side of a signature join reads only `as_smaller` rows, so co-locate them in the files.
_SECTIONS = {"signatures": ["as_smaller"]}


class StoredSongGraph:
    """An incremental graph stored as tables of songs, distinct tag sets and links between sets.

    Signatures of earlier sets are stored as an index. They are only valid for one tag ordering,
    so the tag counts from the first batch fix that ordering permanently. Each table is sorted and
    compacted by its lookup key, so a batch reads only the data it needs instead of scanning the
    whole graph or opening one file per previous batch.
    """

    def __init__(
        self, spark: SparkSession, output: str, threshold: float = DEFAULT_THRESHOLD
    ) -> None:
        self._threshold = threshold
        self._tag_counts = KeyedTable(
            spark, f"{output}/tag_counts", _TAG_COUNTS, ["element"], threshold=threshold
        )
        self._tables = {
            name: IndexTable(
                spark, f"{output}/{name}", schema, [key], _SECTIONS.get(name, ())
            )
            for name, (key, schema) in _INDEXES.items()
        }
        self.matches = AppendTable(spark, f"{output}/matches", _MATCHES)

    def read(self) -> SimilarityGraph:
        """Return the current graph; its `pairs` are the links between songs."""
        songs_df, links_df = (self._tables[name].read() for name in ("songs", "links"))
        return SimilarityGraph(songs_df, links_df, SONG_KEY_COLUMNS)

    def add(self, songs: DataFrame, batch_id: int) -> None:
        """Add songs and record their matches. Their ids must be greater than all stored ids."""
        songs = materialize(songs)
        set_hash = xxhash64("elements").alias("hash")
        index_df, existing_sets_df = (
            self._tables[name].read(batch_id) for name in ("set_index", "tag_sets")
        )
        pruned_index_df = prune_by_hashes(index_df, songs.select(set_hash))
        # An unpruned index contains every stored set id, so it would not filter out any sets.
        if pruned_index_df is not index_df:
            existing_sets_df = prune_by_keys(
                existing_sets_df, pruned_index_df.select("id")
            )
        unmatched_df = deduplicate_sets(songs).join(
            existing_sets_df.select("elements"), "elements", "left_anti"
        )
        new_sets_df = self._store("tag_sets", unmatched_df, batch_id)
        self._store("set_index", new_sets_df.select(set_hash, "id"), batch_id)
        assigned_df = assign_set_ids(songs, existing_sets_df.unionByName(new_sets_df))
        new_songs_df = self._store("songs", assigned_df, batch_id)
        subgraph = self._around(
            new_songs_df, self._link(new_sets_df, batch_id), batch_id
        )
        self.matches.append(find_earlier_matches(subgraph, new_songs_df), batch_id)

    def _link(self, new_sets_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return all links where at least one endpoint is a new set."""
        if self._tag_counts.read().isEmpty():
            self._tag_counts.upsert(count_element_frequencies(new_sets_df), batch_id)
        pairs_df = self._candidates(
            new_sets_df, self._tag_counts.read(), batch_id
        ).distinct()
        tag_sets_df = self._tables["tag_sets"].read()
        candidates_df, pruned_sets_df = materialize_and_prune(
            pairs_df, _ENDS, tag_sets_df, "id"
        )
        similar_df = filter_similar_pairs(
            candidates_df, pruned_sets_df, self._threshold
        )
        links_df = self._store(
            "links", similar_df.unionByName(build_self_links(new_sets_df)), batch_id
        )
        self._store("backlinks", links_df.filter("src != dst"), batch_id)
        return links_df.select("src", "dst", "weight")

    def _candidates(
        self, new_sets_df: DataFrame, tag_counts_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Index the new sets and pair each with the old and new sets that share a signature."""
        threshold = self._threshold
        index_table = self._tables["signatures"]
        new_df = self._store(
            "signatures", signatures(new_sets_df, tag_counts_df, threshold), batch_id
        )
        if index_table.starts_with(batch_id):
            sizes_df = self._signature_sizes(new_sets_df, tag_counts_df, batch_id)
            return matching_signatures(
                new_df,
                new_df,
                threshold,
                _select_join_side_counts(sizes_df, "smaller", "new_larger"),
            )

        index_df = index_table.read(before=batch_id)
        old_df = prune_by_hashes(index_df, new_df.select("signature"))
        new_join_sizes_df = None
        old_join_sizes_df = None
        # The joins can sample a pruned index cheaply; for the full index, estimate sizes up front.
        if old_df is index_df:
            sizes_df = materialize(
                self._signature_sizes(new_sets_df, tag_counts_df, batch_id)
            )
            new_join_sizes_df = _select_join_side_counts(
                sizes_df, "smaller", "new_larger"
            )
            old_join_sizes_df = _select_join_side_counts(
                sizes_df, "new_smaller", "old_larger"
            )
        pairs_df = matching_signatures(
            old_df.union(new_df), new_df, threshold, new_join_sizes_df
        )
        return pairs_df.union(
            matching_signatures(new_df, old_df, threshold, old_join_sizes_df)
        )

    def _signature_sizes(
        self, new_sets_df: DataFrame, tag_counts_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Estimate the number of old and new sets per `signature` on each side of the join.

        Each set has dozens of signatures, so computing them for a sample of sets reads far less
        data than scanning the index.
        """
        old_df, new_df = (
            signatures(sample_for_skew(sets_df), tag_counts_df, self._threshold)
            for sets_df in (self._tables["tag_sets"].read(before=batch_id), new_sets_df)
        )
        signatures_df = old_df.withColumn("is_new", lit(False)).union(
            new_df.withColumn("is_new", lit(True))
        )
        is_new = col("is_new")
        as_smaller = col("as_smaller")
        as_larger = col("as_larger")
        return signatures_df.groupBy("signature").agg(
            estimate_row_count(as_smaller).alias("smaller"),
            estimate_row_count(as_smaller & is_new).alias("new_smaller"),
            estimate_row_count(as_larger & is_new).alias("new_larger"),
            estimate_row_count(as_larger & ~is_new).alias("old_larger"),
        )

    def _around(
        self, new_songs_df: DataFrame, new_links_df: DataFrame, batch_id: int
    ) -> SimilarityGraph:
        """Return a subgraph with all links of the new songs' sets and their endpoint songs.

        Every new link belongs to the subgraph, so only links from earlier batches are looked up.
        """
        if self._tables["songs"].starts_with(batch_id):
            return SimilarityGraph(new_songs_df, new_links_df, SONG_KEY_COLUMNS)
        links_by_endpoint = [
            self._tables[name]
            .read(batch_id)
            .selectExpr(f"{endpoint} AS set_id", *new_links_df.columns)
            for name, endpoint in (("links", "src"), ("backlinks", "dst"))
        ]
        set_ids_df = new_songs_df.select("set_id")
        old_links_df = prune_by_keys(
            DataFrame.union(*links_by_endpoint), set_ids_df
        ).join(set_ids_df.distinct(), "set_id", "left_semi")
        links_df = old_links_df.drop("set_id").distinct().union(new_links_df)
        links_df, songs_df = materialize_and_prune(
            links_df, _ENDS, self._tables["songs"].read(), "set_id"
        )
        return SimilarityGraph(songs_df, links_df, SONG_KEY_COLUMNS)

    def _store(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        self._tables[name].upsert(rows, batch_id)
        return self._tables[name].read_batch(batch_id)


def _select_join_side_counts(
    sizes_df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    return sizes_df.selectExpr(
        "signature", f"{left_col} AS left_rows", f"{right_col} AS right_rows"
    )


def start_song_matching(
    tag_file_lines: DataFrame,
    catalogue: DataFrame,
    dictionary: DataFrame,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    min_tags: int = MIN_TAGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Match each song in a stream of tag lines against all earlier songs.

    Lines must arrive in ascending line order. The `matches` table gets one row for each song
    linked to an earlier song. The catalogue and dictionary are read once, at job startup.
    """
    graph = StoredSongGraph(tag_file_lines.sparkSession, output, threshold)
    catalogue, dictionary = materialize(cluster_by_key(catalogue, ["id"])), materialize(
        dictionary
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tags_df, songs_df = materialize_and_prune(
            resolve_tag_names(batch_df, dictionary), ["id"], catalogue, "id"
        )
        graph.add(to_tag_sets(songs_df.join(tags_df, "id"), min_tags), batch_id)

    return for_each_batch(tag_file_lines, process_batch, graph.matches.path, interval)
