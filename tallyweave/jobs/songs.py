"""Jobs that store and deduplicate a tagged song catalogue and link similar songs.

`songs` is the result of `tallyweave.sources.songs.read_tagged_songs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    posexplode_outer,
    size,
    sort_array,
)

from tallyweave.operators.graph.edges import symmetrize_edges
from tallyweave.operators.similarity import SimilarityGraph
from tallyweave.operators.similarity.prefix_filter import prefix_candidates
from tallyweave.operators.similarity.scores import DEFAULT_THRESHOLD
from tallyweave.operators.similarity.set_graph import CandidateSearch
from tallyweave.operators.skew import lookup_join, tiled_join
from tallyweave.scratch import materialize, scratch_scope
from tallyweave.sinks.tables import write_output
from tallyweave.sources.songs import with_tags_and_codes

# Natural key: rows with the same values in these columns are the same song.
SONG_KEY_COLUMNS = ("title", "artist")
MIN_TAGS = 6


def to_tag_sets(songs: DataFrame, min_tags: int = 0) -> DataFrame:
    """Return songs with at least `min_tags` tags, in the schema the similarity operators expect."""
    return songs.filter(size("tags") >= min_tags).withColumnRenamed("tags", "elements")


def build_song_graph(
    songs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    min_tags: int = MIN_TAGS,
    candidates: CandidateSearch = prefix_candidates,
) -> SimilarityGraph:
    """Link distinct songs in a materialized table that have at least `min_tags` tags and similar tag sets."""
    return SimilarityGraph.build(
        to_tag_sets(songs, min_tags), threshold, SONG_KEY_COLUMNS, candidates
    )


def write_tagged_catalogue(songs: DataFrame, output: str) -> DataFrame:
    """Write and return the `tagged_songs` table, with each song's tags as an array."""
    return write_output(songs, f"{output}/tagged_songs")


@scratch_scope()
def write_similarity_graph(
    catalogue: DataFrame,
    tag_file_lines: DataFrame,
    dictionary: DataFrame,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    min_tags: int = MIN_TAGS,
) -> DataFrame:
    """Write songs with at least `min_tags` tags to `vertices` and their links to `edges`.

    Each link is stored in both directions, with the title and artist of both endpoints. Only the
    vertices include tag names; the similarity search compares tag codes. Returns the edges.
    """
    tagged_df = with_tags_and_codes(catalogue, tag_file_lines, dictionary)
    songs_df = materialize(tagged_df.filter(size("tags") >= min_tags))
    write_output(songs_df.drop("codes"), f"{output}/vertices")
    encoded_df = songs_df.select("id", *SONG_KEY_COLUMNS, col("codes").alias("tags"))
    links_df = build_song_graph(encoded_df, threshold, min_tags).pairs(
        *SONG_KEY_COLUMNS
    )
    edges_df = symmetrize_edges(links_df).select(
        "src_id",
        "dst_id",
        "src_title",
        "src_artist",
        "dst_title",
        "dst_artist",
        "weight",
    )
    return write_output(edges_df, f"{output}/edges")


def find_duplicate_pairs(songs: DataFrame) -> DataFrame:
    """Return all id pairs `src < dst` that share a title and artist."""
    join_sides = [
        songs.select(*SONG_KEY_COLUMNS, col("id").alias(endpoint))
        for endpoint in ("src", "dst")
    ]
    return (
        tiled_join(*join_sides, SONG_KEY_COLUMNS)
        .filter(col("src") < col("dst"))
        .select("src", "dst")
    )


@scratch_scope()
def merge_duplicates(songs: DataFrame, output: str) -> DataFrame:
    """Deduplicate songs by title and artist, merging their tags; write and return `merged_songs`.

    Each group keeps its lowest id, and the `song_ids` table maps every original id to that id.
    """
    songs = materialize(songs)
    exploded_df = songs.select(
        "id", *SONG_KEY_COLUMNS, posexplode_outer("tags").alias("position", "tag")
    )
    merged_df = exploded_df.groupBy(*SONG_KEY_COLUMNS).agg(
        F.min("id").alias("id"),
        count_if(coalesce("position", lit(0)) == 0).alias("entries"),
        sort_array(collect_set("tag")).alias("tags"),
    )
    stored_df = write_output(
        merged_df.select("id", *SONG_KEY_COLUMNS, "entries", "tags"),
        f"{output}/merged_songs",
    )
    canonical_ids_df = stored_df.select(
        *SONG_KEY_COLUMNS, col("id").alias("surviving_id")
    )
    old_ids_df = songs.select(*SONG_KEY_COLUMNS, col("id").alias("old_id"))
    id_mapping_df = lookup_join(old_ids_df, canonical_ids_df, SONG_KEY_COLUMNS).select(
        "old_id", "surviving_id"
    )
    write_output(id_mapping_df, f"{output}/song_ids")
    return stored_df
