"""Substring deduplication: remove long passages that repeat in a corpus, using seed-and-extend.

Seeding. Every window of `min_words` words selects an anchor: its n-gram of `anchor_words` words
with the lowest hash (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). Identical windows
select the same anchor and adjacent windows usually do, so joining on anchors misses no match and
shuffles about one row per fifteen words. A seed is a repeated anchor together with the words of the
windows that selected it.

Extension. Seeds that share an anchor are not compared pairwise, since a passage may occur in a
third of all documents. Instead, each is extended word by word in both directions against a single
pivot seed. Windows that extend past the match may still equal each other, in which case they
diverge from the pivot at the same offset with the same word. That defines a longer anchor, which
groups them in the next pass. Each pass is much smaller than the previous one, and there are fewer
than `min_words` passes.

Hashes are only used to group seeds. Matches are always verified on the words themselves.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    inline,
    least,
    lit,
    reverse,
    size,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tallyweave.llm import arrays
from tallyweave.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    bind_once,
    with_lookup_columns,
    matches,
    text_digest,
    words,
)
from tallyweave.operators.skew import lookup_join
from tallyweave.scratch import materialize, stage

_ANCHORS_SCHEMA = "array<struct<anchor: bigint, position: int, lead: int, trail: int>>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 8, text_col: str = "text"
) -> DataFrame:
    """Add `repeats`, `n_removed` and `kept_text`, the text with all repeated passages removed.

    A word is removed if it lies in a window of `min_words` consecutive words that also occurs
    elsewhere in the input, including in the same document. Every occurrence is removed. `repeats`
    lists the maximal spans of such words, from `start` (inclusive) to `end` (exclusive). Remaining
    words keep their trailing whitespace. `anchor_words` affects only performance.

    Null or empty texts and those under `min_words` words are returned unchanged. Text is never
    truncated. Duplicate rows count as repeats of each other, and ids are ignored. Empty input gives
    empty output. Existing columns with the same names as the added ones are overwritten.
    """
    if min_words < 1 or anchor_words < 1:
        raise ValueError("windows and anchors need at least one word")
    text = col(text_col)
    texts = docs.select(text_digest(text).alias("key"), text.alias("text"))
    winnow = partial(
        _winnow, window=min_words, anchor_words=min(anchor_words, min_words)
    )
    with _enable_shuffle_cleanup(docs.sparkSession):
        doc_anchors_df = materialize(
            texts.select(
                "key",
                arrays.sliced_udf(winnow, _ANCHORS_SCHEMA)("text").alias("anchors"),
            )
        )
        span_dfs = [
            _find_exact_duplicate_spans(doc_anchors_df),
            *_find_match_spans(_find_seeds(texts, doc_anchors_df), min_words),
        ]
        repeats_df = materialize(_merge_spans(reduce(DataFrame.union, span_dfs)))

    def build_output_columns(row: Column) -> dict[str, Column]:
        spans = coalesce(row.runs, array())
        return {
            "repeats": spans,
            "n_removed": aggregate(
                spans,
                lit(0).cast("bigint"),
                lambda acc, span: acc + span.end - span.start,
            ),
            "kept_text": when(row.runs.isNull(), text).otherwise(
                _remove_spans(text, spans)
            ),
        }

    return with_lookup_columns(
        docs,
        text_digest(text),
        repeats_df,
        build_output_columns,
        keys_like=doc_anchors_df,
    )


@contextlib.contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete each step's shuffle files as soon as its result has been written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _winnow(texts: pa.Array, window: int, anchor_words: int) -> pa.Array:
    """Select each text's anchors by winnowing.

    An anchor's windows cover `lead` words before `position` and `trail` words starting at it.
    """
    hashes, bounds = arrays.hash_words(texts, b" \t\n\v\f\r")
    hashes = np.pad(hashes, (0, window))
    ngram_hashes = hashes
    for step in range(1, anchor_words):
        ngram_hashes = ngram_hashes[:-1] * arrays.GOLDEN_RATIO_64 + hashes[step:]

    # Pack the position into the low 32 bits so that ties resolve to the leftmost minimum hash.
    window_min = ngram_hashes >> 32 << 32 | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    span = 1
    while step := min(span, window - anchor_words + 1 - span):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        span = span + step

    window_starts = arrays.concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - window + 1, 0)
    )
    selected_positions = (window_min[window_starts] & 0xFFFFFFFF).view(np.int64)
    first_windows = arrays.find_run_starts(selected_positions)
    last_windows = np.append(first_windows, len(selected_positions))[1:] - 1
    positions = selected_positions[first_windows]
    offsets = np.searchsorted(positions, bounds)
    fields = {
        "anchor": ngram_hashes[positions].view(np.int64),
        "position": (positions - np.repeat(bounds[:-1], np.diff(offsets))).astype(
            np.int32
        ),
        "lead": (positions - window_starts[first_windows]).astype(np.int32),
        "trail": (window_starts[last_windows] + window - positions).astype(np.int32),
    }
    return arrays.to_list_array(offsets, pa.record_batch(fields).to_struct_array())


def _find_exact_duplicate_spans(doc_anchors_df: DataFrame) -> DataFrame:
    """Return a full-length span for each anchored text that appears in more than one row."""
    last_anchor = try_element_at("anchors", lit(-1))
    return (
        doc_anchors_df.groupBy("key")
        .agg(
            count("*").alias("copies"),
            F.max(last_anchor.position + last_anchor.trail).alias("end"),
        )
        .filter("copies > 1 AND `end` IS NOT NULL")
        .select("key", lit(0).alias("start"), "end")
    )


def _find_seeds(texts: DataFrame, doc_anchors_df: DataFrame) -> DataFrame:
    """Return each occurrence of a repeated anchor, with the words `before` it and from it `onward`.

    `before` is reversed, so both sides read outwards from the anchor. Identical texts count once.
    """
    anchors_df = doc_anchors_df.select("key", inline("anchors"))
    location_hash = xxhash64("key", "position")
    repeated_anchors_df = materialize(
        anchors_df.groupBy("anchor")
        .agg((F.min(location_hash) != F.max(location_hash)).alias("is_repeated"))
        .filter("is_repeated")
        .select("anchor")
    )
    doc_seeds_df = materialize(
        lookup_join(anchors_df, repeated_anchors_df, "anchor", "left_semi")
        .groupBy("key")
        .agg(collect_set(struct("anchor", "position", "lead", "trail")).alias("seeds"))
    )
    anchor_start = col("position") + 1
    lead = col("lead")
    return materialize(
        texts.dropDuplicates(["key"])
        .join(doc_seeds_df, "key")
        .select("key", "seeds", words("text").alias("words"))
        .select("key", "words", inline("seeds"))
        .select(
            "key",
            "position",
            "anchor",
            concat_ws(" ", reverse(F.slice("words", anchor_start - lead, lead))).alias(
                "before"
            ),
            concat_ws(" ", F.slice("words", anchor_start, col("trail"))).alias(
                "onward"
            ),
        )
    )


def _find_match_spans(seeds_df: DataFrame, min_words: int) -> Iterator[DataFrame]:
    """Yield, per pass, the seed's and pivot's spans for each match of at least `min_words`."""
    pivot = F.min(struct("key", "position", "before", "onward")).alias("pivot")
    while True:
        counts_df = seeds_df.groupBy("anchor").agg(pivot, count("*").alias("seeds"))
        pivots = stage(counts_df.filter("seeds > 1").drop("seeds"))
        if not pivots.count:
            return
        extended_df = materialize(
            _extend_seeds(lookup_join(seeds_df, pivots.rows, "anchor"), min_words)
        )
        pivots.release()
        yield (
            extended_df.filter(col("back") + col("forth") >= min_words)
            .select("back", "forth", inline(array("own", "other")))
            .selectExpr("key", "position - back AS start", "position + forth AS `end`")
        )
        seeds_df = extended_df.select("own.*", inline("unsettled"))


def _extend_seeds(pairs_df: DataFrame, min_words: int) -> DataFrame:
    """Extend each seed against its pivot in both directions.

    `back` and `forth` count the matching words, and `unsettled` holds the seeds for the next pass.
    """
    backward_len = col("back")
    forward_len = col("forth")

    def split_words(side: str) -> Column:
        return when(col(side) == "", array()).otherwise(split(side, " "))

    def common_prefix_length(side: str) -> Column:
        is_equal = zip_with(
            side, f"pivot_{side}", lambda left, right: left.eqNullSafe(right)
        )
        return (array_position(array_append(is_equal, False), False) - 1).cast("int")

    def build_next_seed(
        side: str, mismatch_index: Column, lead: Column, trail: Column
    ) -> Column:
        """Build the seed for the windows that contain the first mismatched word on this side."""
        seed = struct(
            xxhash64(
                "anchor", lit(side), mismatch_index, get(side, mismatch_index)
            ).alias("anchor"),
            concat_ws(" ", F.slice("before", 1, lead)).alias("before"),
            concat_ws(" ", F.slice("onward", 1, trail)).alias("onward"),
        )
        return when(mismatch_index < size(side), seed)

    next_seeds = array(
        build_next_seed(
            "before", backward_len, size("before"), min_words - backward_len - 1
        ),
        build_next_seed(
            "onward",
            forward_len,
            least(backward_len, min_words - forward_len - 1),
            size("onward"),
        ),
    )
    sides = ("before", "onward", "pivot.before", "pivot.onward")
    return (
        pairs_df.select(
            "anchor",
            struct("key", "position").alias("own"),
            struct("pivot.key", "pivot.position").alias("other"),
            *(split_words(side).alias(side.replace(".", "_")) for side in sides),
        )
        .filter("own != other")
        .withColumns(
            {
                "back": common_prefix_length("before"),
                "forth": common_prefix_length("onward"),
            }
        )
        .select(
            "own",
            "other",
            "back",
            "forth",
            array_compact(next_seeds).alias("unsettled"),
        )
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans.

    Starts and ends are sorted independently; a gap exists where a start exceeds the previous end.
    """

    def merge_intervals(starts: Column, ends: Column) -> Column:
        last_index = size(starts) - 1
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == last_index) | (end < get(starts, i + 1))
        )
        return arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))

    merged_spans = bind_once(
        sort_array("spans.start"),
        lambda starts: bind_once(
            sort_array("spans.end"), lambda ends: merge_intervals(starts, ends)
        ),
    )
    grouped_df = spans_df.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return grouped_df.select("key", merged_spans.alias("runs"))


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining(tokens: Column) -> Column:
        segments = zip_with(
            array_prepend(spans.end, 0),
            array_append(spans.start, size(tokens)),
            lambda start, end: concat_ws("", F.slice(tokens, start + 1, end - start)),
        )
        return concat_ws("", segments)

    return bind_once(
        matches(text, f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), concat_remaining
    )
