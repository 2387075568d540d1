"""Queries over the song catalogue, its tag file and its tag dictionary."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
    try_divide,
)

from tallyweave.functions.numbers import numeric_id
from tallyweave.jobs import songs as song_jobs
from tallyweave.jobs.song_stream import start_song_matching
from tallyweave.jobs.songs import MIN_TAGS, to_tag_sets, build_song_graph
from tallyweave.learning.styles import cluster_by_power_iteration, cluster_by_tags
from tallyweave.learning.tag_suggestions import hold_out_one_tag, suggest_tags
from tallyweave.operators.graph import Graph
from tallyweave.operators.graph.edges import symmetrize_edges
from tallyweave.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tallyweave.operators.ranking import take_ordered
from tallyweave.operators.similarity import SimilarityGraph, summaries
from tallyweave.operators.similarity.minhash import minhash_candidates
from tallyweave.operators.similarity.scores import score_pairs
from tallyweave.operators.skew import lookup_join_endpoints, lookup_join
from tallyweave.plans.backfill import backfill_in_order
from tallyweave.scratch import materialize, create_scratch_folder, stage
from tallyweave.sources import songs as song_files
from tallyweave.sources.lines import read_lines
from tallyweave.sources.tables import table_path

_FILES = ("song_lines", "song_tag_lines", "tag_lines")
_PREVIEW_SONGS = 5
_NEIGHBORS = 10
_MIN_SONGS_PER_TAG_PAIR = 5
_MIN_SONGS_PER_TAG_SET = 25
_MIN_PERCENT_PER_TAG_SET = 1
_LARGEST_TAG_SET = 4


def _read_song_file_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_lines(spark, table_path(data_dir, name)) for name in _FILES]


def _read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_files.read_tagged_songs(
        spark, *(table_path(data_dir, name) for name in _FILES)
    )


def _materialize_encoded_songs(
    spark: SparkSession, data_dir: str, min_tags: int = MIN_TAGS
) -> DataFrame:
    """Materialize songs with at least `min_tags` tags, encoding tag names as integers."""
    catalogue, tag_file, _ = _read_song_file_lines(spark, data_dir)
    tag_codes = song_files.encode_tag_names(_read_tag_dictionary(spark, data_dir))
    songs = song_files.with_tags(song_files.catalogue(catalogue), tag_file, tag_codes)
    return materialize(songs.filter(size("tags") >= min_tags))


def _read_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `id` and `elements` for every song with at least one tag."""
    return to_tag_sets(_materialize_encoded_songs(spark, data_dir, min_tags=1)).select(
        "id", "elements"
    )


def _read_tag_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_files.dictionary(read_lines(spark, table_path(data_dir, "tag_lines")))


def _read_tag_id_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tag ids on each line of the tag file, without a dictionary lookup."""
    lines = read_lines(spark, table_path(data_dir, "song_tag_lines"))
    return song_files.parse_tag_id_sets(lines).toDF("id", "elements")


def _select_with_song_id(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `id` as `song_id`, followed by `columns` (all other columns by default)."""
    return rows.select(
        col("id").alias("song_id"), *(columns or rows.drop("id").columns)
    )


def _format_tags() -> Column:
    return array_join("tags", "|").alias("tags")


def song_tagging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the catalogue, enriched with each song's tag names."""
    output_path = create_scratch_folder(spark, "catalogue").path
    tagged_songs = song_jobs.write_tagged_catalogue(
        _read_songs(spark, data_dir), output_path
    )
    return _select_with_song_id(
        tagged_songs, "title", "artist", _format_tags(), size("tags").alias("tag_count")
    )


def dictionary_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the tag names for each line of the tag file that has a known tag id."""
    _, tag_file, dictionary = _read_song_file_lines(spark, data_dir)
    tag_names = song_files.resolve_tag_names(
        tag_file, song_files.dictionary(dictionary)
    )
    return _select_with_song_id(tag_names, _format_tags())


def join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join songs to their raw tag ids, defaulting to an empty list if there is no tag line."""
    catalogue, tag_file, _ = _read_song_file_lines(spark, data_dir)
    untagged_songs = song_files.catalogue(catalogue).withColumn(
        "tags", array().cast("array<bigint>")
    )
    graph = Graph.without_edges(untagged_songs).join_vertices(
        song_files.parse_tag_id_sets(tag_file), tags=col("other.tag_ids")
    )
    tag_ids = array_join(col("tags").cast("array<string>"), " ").alias("tag_ids")
    return _select_with_song_id(graph.vertices, "title", "artist", tag_ids)


def song_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five songs with the lowest ids, along with their tags."""
    catalogue, tag_file, dictionary = _read_song_file_lines(spark, data_dir)
    preview_songs = materialize(
        take_ordered(song_files.catalogue(catalogue), ["id"], _PREVIEW_SONGS)
    )
    preview_tag_lines = lookup_join(
        tag_file, preview_songs.selectExpr("id AS line_no"), "line_no", "left_semi"
    )
    tagged_songs = song_files.with_tags(
        preview_songs, preview_tag_lines, song_files.dictionary(dictionary)
    )
    return _select_with_song_id(tagged_songs, "title", "artist", _format_tags())


def song_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed lines, superseded lines and dangling references in the three files."""
    catalogue, tag_file, dictionary = _read_song_file_lines(spark, data_dir)
    song_lines = song_files.parse_catalogue_lines(catalogue).select("line_no", "id")
    tag_lines = song_files.parse_dictionary_lines(dictionary).select("line_no", "id")

    song_refs = tag_file.withColumn("id", col("line_no"))
    tag_refs = song_files.parse_tag_id_sets(tag_file).selectExpr(
        "id AS line_no", "explode(tag_ids) AS id"
    )
    unmatched_tag_refs = lookup_join(
        tag_refs, _get_last_line_numbers(tag_lines), "id", "left_anti"
    )
    has_bad_token = (col("line") != song_files.NO_TAGS_MARKER) & exists(
        song_files.tokenize_tag_line(col("line")),
        lambda token: numeric_id(token).isNull(),
    )
    findings = [
        ("song_lines", "malformed", song_lines.filter(col("id").isNull())),
        ("song_lines", "superseded", _find_superseded_lines(song_lines)),
        ("tag_lines", "malformed", tag_lines.filter(col("id").isNull())),
        ("tag_lines", "superseded", _find_superseded_lines(tag_lines)),
        (
            "song_tag_lines",
            "no_song",
            song_refs.join(_get_last_line_numbers(song_lines), "id", "left_anti"),
        ),
        ("song_tag_lines", "bad_token", tag_file.filter(has_bad_token)),
        ("song_tag_lines", "unknown_tag", unmatched_tag_refs),
    ]
    labelled_findings = (
        lines.select(
            lit(table).alias("source_table"), "line_no", lit(problem).alias("problem")
        )
        for table, problem, lines in findings
    )
    return reduce(DataFrame.union, labelled_findings).distinct()


def _get_last_line_numbers(parsed_lines: DataFrame) -> DataFrame:
    return (
        parsed_lines.dropna().groupBy("id").agg(F.max("line_no").alias("last_line_no"))
    )


def _find_superseded_lines(parsed_lines: DataFrame) -> DataFrame:
    with_last_line_no = lookup_join(
        parsed_lines.dropna(), _get_last_line_numbers(parsed_lines), "id"
    )
    return with_last_line_no.filter(col("line_no") < col("last_line_no"))


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song count, artist count and top artist for each tag in the dictionary."""
    tag_artists = _read_songs(spark, data_dir).select(
        explode("tags").alias("tag"), "artist"
    )
    usage = (
        tag_artists.groupBy("tag", "artist")
        .count()
        .groupBy("tag")
        .agg(
            F.sum("count").alias("song_count"),
            count("*").alias("artist_count"),
            min_by("artist", struct(-col("count"), "artist")).alias("top_artist"),
        )
    )
    tag_names = (
        _read_tag_dictionary(spark, data_dir).selectExpr("name AS tag").distinct()
    )
    return tag_names.join(usage, "tag", "left").fillna(0)


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard index and lift of tag pairs that co-occur in at least five songs."""
    tag_sets = _read_tag_sets(spark, data_dir)
    tag_names = _read_tag_dictionary(spark, data_dir).withColumnRenamed("tag_id", "id")
    pair_count = col("count")
    src_count = col("src_count")
    dst_count = col("dst_count")
    return lookup_join_endpoints(
        find_frequent_pairs(tag_sets, _MIN_SONGS_PER_TAG_PAIR), tag_names
    ).select(
        least("src_name", "dst_name").alias("tag_a"),
        greatest("src_name", "dst_name").alias("tag_b"),
        pair_count.alias("both_count"),
        (pair_count / (src_count + dst_count - pair_count)).alias("jaccard"),
        (
            pair_count
            * float(tag_sets.count())
            / (src_count.cast("double") * dst_count)
        ).alias("lift"),
    )


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of up to four tag ids in at least 1% of tagged songs (minimum 25 songs)."""
    staged_sets = stage(_read_tag_id_sets(spark, data_dir).filter(size("elements") > 0))
    min_support_count = math.ceil(staged_sets.count * _MIN_PERCENT_PER_TAG_SET / 100)
    min_count = max(_MIN_SONGS_PER_TAG_SET, min_support_count)
    return find_frequent_itemsets(staged_sets.rows, min_count, _LARGEST_TAG_SET).select(
        array_join(col("items").cast("array<string>"), " ").alias("tag_ids"),
        size("items").alias("set_size"),
        col("count").alias("song_count"),
        try_divide("count", lit(staged_sets.count)).alias("support"),
    )


def duplicate_song_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the tag similarity of each pair of entries with the same title and artist."""
    songs = to_tag_sets(_materialize_encoded_songs(spark, data_dir, min_tags=0))
    scored_pairs = score_pairs(song_jobs.find_duplicate_pairs(songs), songs)
    return scored_pairs.withColumnsRenamed({"src": "src_id", "dst": "dst_id"})


def duplicate_song_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the catalogue deduplicated by title and artist, with tags merged."""
    output_path = create_scratch_folder(spark, "merged").path
    merged_songs = song_jobs.merge_duplicates(_read_songs(spark, data_dir), output_path)
    return _select_with_song_id(
        merged_songs, "title", "artist", "entries", _format_tags()
    )


def similar_song_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric affinity matrix of song pairs with Jaccard similarity above 0.7."""
    return symmetrize_edges(
        SimilarityGraph.build(_read_tag_sets(spark, data_dir)).pairs()
    )


def similarity_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affinity matrix including its diagonal, a self-match for each tagged song."""
    tag_sets = _read_tag_sets(spark, data_dir)
    off_diagonal = symmetrize_edges(SimilarityGraph.build(tag_sets).pairs())
    return off_diagonal.select("src_id", "dst_id", "weight").union(
        tag_sets.select("id", "id", lit(1.0))
    )


def different_item_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each similar pair once, regardless of tag count, excluding duplicate-song pairs."""
    return build_song_graph(
        _materialize_encoded_songs(spark, data_dir, min_tags=1), min_tags=1
    ).pairs()


def similarity_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return weighted similarity edges between distinct songs with over five tags."""
    catalogue, tag_file, dictionary = _read_song_file_lines(spark, data_dir)
    output_path = create_scratch_folder(spark, "similarity").path
    return song_jobs.write_similarity_graph(
        song_files.catalogue(catalogue),
        tag_file,
        song_files.dictionary(dictionary),
        output_path,
    )


def approx_similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similarity edges by exactly scoring MinHash candidates; a few may be missed."""
    graph = build_song_graph(
        _materialize_encoded_songs(spark, data_dir), candidates=minhash_candidates
    )
    return graph.pairs().select("src_id", "dst_id", "weight")


def new_song_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the songs and return each one's match count and best match among earlier songs."""
    catalogue, tag_file, dictionary = _read_song_file_lines(spark, data_dir)
    matches = backfill_in_order(
        start_song_matching,
        tag_file,
        "line_no",
        "matches",
        catalogue=song_files.catalogue(catalogue),
        dictionary=song_files.dictionary(dictionary),
    )
    return _select_with_song_id(matches)


def song_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbors of each song in the similarity graph."""
    graph = build_song_graph(_materialize_encoded_songs(spark, data_dir))
    return _select_with_song_id(summaries.find_nearest_neighbors(graph, _NEIGHBORS))


def artist_similarity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and weight of similarity edges for each pair of artists."""
    links = summaries.aggregate_links_by_attribute(
        build_song_graph(_materialize_encoded_songs(spark, data_dir)), "artist"
    )
    return links.withColumnsRenamed({"low": "artist_a", "high": "artist_b"})


def song_similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster songs with over five tags by connected component of the similarity graph."""
    return _select_with_song_id(
        summaries.find_clusters(
            build_song_graph(_materialize_encoded_songs(spark, data_dir))
        )
    )


def song_power_iteration_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tagged songs into twenty clusters by power iteration on the affinity matrix."""
    return _select_with_song_id(
        cluster_by_power_iteration(_read_tag_sets(spark, data_dir))
    )


def song_tag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each song with over five tag ids to one of twenty broad style clusters."""
    clustered_songs = cluster_by_tags(
        _read_tag_id_sets(spark, data_dir).filter(size("elements") >= MIN_TAGS)
    )
    return _select_with_song_id(
        clustered_songs, size("elements").alias("tag_count"), "cluster_id"
    )


def song_tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten tag ids for each song with over five tags, holding one out for evaluation."""
    training_df = materialize(
        hold_out_one_tag(_read_tag_id_sets(spark, data_dir), MIN_TAGS)
    )
    suggestions = suggest_tags(
        training_df, training_df.filter(col("hidden").isNotNull())
    )
    return _select_with_song_id(suggestions, "rank", col("tag").alias("tag_id"))
