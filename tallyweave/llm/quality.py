"""Quality filters for documents that are short, repetitive or mostly boilerplate.

A line is boilerplate if it appears in many distinct documents from the same host, as menus,
footers and cookie notices do. Lines are counted by hash to avoid shuffling text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tallyweave.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    with_derived_columns,
    bind_once,
    with_lookup_columns,
    null_to_empty,
    row_key,
    words,
)
from tallyweave.operators.skew import lookup_join
from tallyweave.scratch import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document needs at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated trigrams. A line is removed if it appears in more than `max_line_documents` and more
    than `max_line_share` of the host's documents. A document that had lines removed is rejected if
    fewer than `min_kept_words` words, or less than `min_kept_percent` of its words, remain.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_kept_words: int = 20
    min_kept_percent: int = 30


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Add the `STATISTICS`, `base_failed`, `n_removed_lines`, `n_kept_words`, `kept_text`, `kept`.

    `base_failed` flags short or repetitive texts, evaluated before boilerplate removal. `kept_text`
    is the text without boilerplate lines, and `kept` is false if `base_failed` is true or the
    removal leaves too few words. Lines are compared after lowercasing, collapsing whitespace and
    masking numbers. Identical texts count once, so duplicating a page does not make it boilerplate.

    Null or empty texts have no words and are returned unchanged, as are blank lines. Null hosts and
    ids are treated as regular values. All rows are evaluated, including duplicates, and texts are
    never truncated. Empty input gives empty output. Existing columns with the same names as the
    output columns are overwritten.
    """
    key = row_key(id_col, host_col, text_col)
    text = col(text_col)
    boilerplate_df = _find_boilerplate_lines(
        docs.select(key, xxhash64(host_col), text), rules
    )

    def build_stats_columns(stats: Column) -> dict[str, Column]:
        return {name: stats[name] for name in STATISTICS}

    def build_filter_columns(boilerplate: Column) -> dict[str, Column]:
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
        base_failed = (n_words < rules.min_words) | is_repetitive
        n_kept_words = n_words - coalesce(boilerplate.n_words, lit(0))
        too_few_words = (n_kept_words < rules.min_kept_words) | (
            100 * n_kept_words < rules.min_kept_percent * n_words
        )
        has_boilerplate = boilerplate.positions.isNotNull()
        return {
            "base_failed": base_failed,
            "n_removed_lines": coalesce(array_size(boilerplate.positions), lit(0)).cast(
                "bigint"
            ),
            "n_kept_words": n_kept_words,
            "kept_text": when(
                has_boilerplate, _remove_lines(text, boilerplate.positions)
            ).otherwise(text),
            "kept": ~base_failed & ~(has_boilerplate & too_few_words),
        }

    return with_lookup_columns(
        with_derived_columns(docs, compute_text_statistics(text), build_stats_columns),
        key,
        boilerplate_df,
        build_filter_columns,
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct column with the `STATISTICS` for `text`.

    `word_chars` counts code points in words, `n_symbols` counts characters from `#*$%&|<>`,
    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    words covered by trigrams that occur more than once.
    """
    lines = F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_stats_struct(tokens: Column) -> Column:
        values = (
            size(tokens),
            length(concat_ws("", tokens)),
            regexp_count(null_to_empty(text), lit(_SYMBOL_PATTERN)),
            bind_once(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            when(size(tokens) > _WINDOW_WORDS, _count_repeated_words(tokens)).otherwise(
                0
            ),
        )
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(STATISTICS, values)
            )
        )

    return bind_once(words(text), build_stats_struct)


def _count_repeated_words(tokens: Column) -> Column:
    """Count words covered by repeated trigrams, sorting by hash so that duplicates are adjacent.

    Integers sort much faster than structs, so each trigram is first packed into one 64-bit value
    (32 hash bits and a 32-bit start). Only those that collide are sorted again by their full hash.
    """

    def hash_ngram(start: Column) -> Column:
        return xxhash64(*(tokens[start + offset] for offset in range(_WINDOW_WORDS)))

    def pack_ngram(start: Column) -> Column:
        return shiftleft(hash_ngram(start), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(hash_ngram(start).alias("hash"), start.alias("start"))

    def get_word_positions(ngram: Column) -> Column:
        return array(*(ngram.start + offset for offset in range(_WINDOW_WORDS)))

    starts = sequence(lit(0), size(tokens) - _WINDOW_WORDS)
    candidates = _filter_duplicates(
        transform(starts, pack_ngram), lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_duplicates(
        transform(candidates, unpack_ngram), lambda ngram: ngram.hash
    )
    return size(array_distinct(flatten(transform(repeated, get_word_positions))))


def _filter_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the array elements whose `key` occurs more than once. Elements must sort by key first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, idx: Column) -> Column:
            prev_value = get(sorted_values, idx - 1)
            next_value = get(sorted_values, idx + 1)
            return (key(value) == key(prev_value)) | (key(value) == key(next_value))

        return F.filter(sorted_values, is_duplicate)

    return bind_once(sort_array(values), keep_adjacent_duplicates)


def _find_boilerplate_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the `positions` and total `n_words` of the boilerplate lines for each `key`.

    `docs` must have three columns, in order: key, host and text.
    """
    normalized_line = trim(
        regexp_replace(lower("line"), rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    n_spaces = octet_length("line") - octet_length(replace("line", lit(" "), lit("")))
    lines_df = materialize(
        docs.toDF("key", "host", "text")
        .select(
            "key", "host", posexplode(split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", regexp_replace(normalized_line, "[0-9]+", "0"))
        .withColumn("n_words", when(col("line") != "", n_spaces + 1))
        .withColumn("line", xxhash64("line"))
    ).filter(col("n_words").isNotNull())

    distinct_doc_count = count_distinct("key.content")
    candidate_lines_df = materialize(
        lines_df.groupBy("host", "line")
        .agg(distinct_doc_count.alias("documents"))
        .filter(col("documents") > rules.max_line_documents)
    )
    host_counts_df = materialize(
        lines_df.groupBy("host").agg(distinct_doc_count.alias("host_documents"))
    )
    frequent_lines_df = materialize(
        lookup_join(candidate_lines_df, host_counts_df, "host")
        .filter(col("documents") > rules.max_line_share * col("host_documents"))
        .select("host", "line")
    )
    n_removed_words = aggregate("lost.n_words", lit(0), lambda acc, x: acc + x)
    return materialize(
        lookup_join(lines_df, frequent_lines_df, ["host", "line"], "left_semi")
        .groupBy("key")
        .agg(collect_set(struct("position", "n_words")).alias("lost"))
        .select(
            "key",
            col("lost.position").alias("positions"),
            n_removed_words.alias("n_words"),
        )
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return bind_once(split(text, "\n"), join_remaining_lines)
