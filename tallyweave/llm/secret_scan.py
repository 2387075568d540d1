"""Detect and redact credentials in text, using a random forest to filter out false positives.

A permissive regex finds candidates: assigned values, long unbroken tokens and private key blocks.
Most are digests, identifiers or placeholders. A forest trained on labelled findings separates these
from credentials using their length, character class transitions, dictionary word coverage, the
document's path and the surrounding words.

Every step, including model inference, is a row-level expression, so a scan needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    get,
    greatest,
    inline,
    left,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyweave.llm.columns import (
    with_derived_columns,
    bind_once,
    matches,
    null_to_empty,
    unused_column_name,
)
from tallyweave.llm.forest import Forest, train_forest

FEATURES = (
    "length",
    "class_changes",
    "letter_digit_changes",
    "repeated_characters",
    "dictionary_coverage",
    "has_issuer_prefix",
    "path_is_sample",
    "path_is_settings",
    "is_assigned",
    "follows_credential_word",
    "follows_identifier_word",
    "near_example_word",
)

# Words commonly found in placeholders and identifiers, in both prose and code.
DICTIONARY = tuple("""
    access account admin api app application auth base bucket build cache change class client code
    config connection content context count create current data database default delete demo dummy
    empty enter env environ error event example factory fake false field file format from get group
    handler header here hidden home host image index input insert instance item key layer length
    list load local login manager message method model module name network new node none null number
    object option output page password path placeholder private project provider public query read
    redacted region replace request required resource response result sample secret server service
    session setting source state storage string system table target test text time todo token true
    type undefined update user value version view word write your
    """.split())

# Token prefixes of widely used services and formats.
_ISSUER_PREFIX_PATTERN = (
    r"^(-----BEGIN|AIza|AKIA|ASIA|eyJ|ghp_|github_pat_|glpat-|sk_live_|xoxb-)"
)

_ASSIGNMENT_PATTERN = r"""[=:](?!//)[ \t]{0,3}["']?"""
_CANDIDATE_PATTERN = "|".join(
    [
        rf"""{_ASSIGNMENT_PATTERN}(?!-----)[^\s"'`<>,;]{{6,}}+""",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\w+/=\s\\]*+-----END [A-Z ]*PRIVATE KEY-----)?",
        r"(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{10,}+\.[\w-]{10,}+)?",
    ]
)
_CONTEXT_CHARS = 48

_CREDENTIAL_WORD_PATTERN = (
    r"pass(word|wd|phrase)?|pwd|secret|token|key|credentials?|auth|bearer"
)
_IDENTIFIER_WORD_PATTERN = (
    r"sha\d*|md5|hash|digest|checksum|commit|etag|revision|integrity|(uu|\b|_)id"
)
_EXAMPLE_WORD_PATTERN = r"example|sample|dummy|fake|placeholder|such as|e\.g\."
_SAMPLE_PATH_PATTERN = (
    r"(?i)(^|[^a-z])(tests?|specs?|examples?|samples?|docs?|fixtures?|lock)([^a-z]|$)"
)
_SETTINGS_PATH_PATTERN = (
    r"(?i)\.env|config|settings|credentials|secrets|\.(pem|ya?ml|ini|properties)$"
)


@dataclass(frozen=True)
class SecretScanner:
    """A secret classifier: a trained forest, its training dictionary and a score threshold.

    Null or empty text has no candidates and is returned unchanged, and a null path is treated as
    empty. Text is never truncated. Rows are scanned independently, so null ids and duplicate rows
    are preserved, and empty input gives empty output. The threshold is inclusive.
    """

    forest: Forest
    dictionary: Sequence[str] = DICTIONARY
    threshold: float = 0.5

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        path: str,
        dictionary: Sequence[str] = DICTIONARY,
        max_examples: int = 100_000,
    ) -> SecretScanner:
        """Train on at most `max_examples` labelled findings and save the forest to `path`.

        `findings` needs `value`, `before`, `after` and `path` as `scan` returns them, plus the
        label `is_secret`.
        """
        input_cols = (
            null_to_empty(name) for name in ("value", "before", "after", "path")
        )
        features_df = findings.withColumn(
            "features", _extract_features(*input_cols, dictionary)
        )
        training_df = features_df.select("value", "features.*", "is_secret")
        train_forest(training_df, FEATURES, "is_secret", path, max_examples)
        return cls.load(findings.sparkSession, path, dictionary)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, dictionary: Sequence[str] = DICTIONARY
    ) -> SecretScanner:
        return cls(Forest.load(spark, path, FEATURES), dictionary)

    def scan(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        path_col: str = "source",
    ) -> DataFrame:
        """Return one row per candidate secret. Only the id, text and path columns are read.

        Each row has the document's id and `path`, `start` (a zero-based offset in code points),
        `value`, the context `before` and `after` it, `score` and `is_secret`.
        """
        input_df = docs.select(id_col, text_col, path_col).toDF("id", "text", "path")
        parts_df, parts = self._with_parts(input_df, "text", "path")
        is_secret = col("score") >= self.threshold
        return (
            parts_df.select("id", "path", inline(bind_once(parts, _with_end_offsets)))
            .select("id", "path", "end", "part.*")
            .filter(col("value").isNotNull())
            .withColumns(
                {"start": col("end") - F.length("value"), "is_secret": is_secret}
            )
            .select(
                col("id").alias(id_col),
                *("path", "start", "value", "before", "after", "score", "is_secret"),
            )
        )

    def redact(
        self,
        docs: DataFrame,
        mask: str = "<SECRET>",
        text_col: str = "text",
        path_col: str = "source",
    ) -> DataFrame:
        """Replace each secret in the text with `mask`, and add or overwrite `n_secrets`."""

        def is_secret(part: Column) -> Column:
            return part.score >= self.threshold

        def redact_part(part: Column) -> Column:
            return concat_ws(
                "", part.gap, when(is_secret(part), mask).otherwise(part.value)
            )

        def build_output_columns(parts: Column) -> dict[str, Column]:
            n_secrets = size(F.filter(parts, is_secret))
            redacted_text = concat_ws("", transform(parts, redact_part))
            text = when(n_secrets > 0, redacted_text).otherwise(col(text_col))
            return {text_col: text, "n_secrets": n_secrets}

        parts_df, parts = self._with_parts(docs, text_col, path_col)
        return with_derived_columns(parts_df, parts, build_output_columns).drop(
            unused_column_name(docs)
        )

    def _with_parts(
        self, docs: DataFrame, text_col: str, path_col: str
    ) -> tuple[DataFrame, Column]:
        """Return `docs` with a temporary column of text parts, and an expression scoring them."""
        temp_col = unused_column_name(docs)
        score_sql = f"IF(part.value IS NULL, NULL, {self.forest.probability_sql('part.features')})"
        fields = f"part.gap, part.value, part.before, part.after, {score_sql} AS score"
        parts = _parts(
            null_to_empty(text_col), null_to_empty(path_col), self.dictionary
        )
        return docs.withColumn(temp_col, parts), expr(
            f"transform({temp_col}, part -> struct({fields}))"
        )


def _parts(text: Column, path: Column, dictionary: Sequence[str]) -> Column:
    """Split text into parts: a `gap` followed by a candidate `value` (null in the last part)."""
    context_chars = lit(_CONTEXT_CHARS)

    def build_parts(candidates: Column, gaps: Column) -> Column:
        def build_part(gap: Column, index: Column) -> Column:
            match = get(candidates, index)
            assignment_prefix = regexp_extract(match, f"^{_ASSIGNMENT_PATTERN}", 0)
            preceding_text = concat_ws(
                "", get(candidates, index - 1), gap, assignment_prefix
            )
            return struct(
                concat_ws("", gap, assignment_prefix).alias("gap"),
                substr(match, F.length(assignment_prefix) + 1).alias("value"),
                when(match.isNotNull(), right(preceding_text, context_chars)).alias(
                    "before"
                ),
                left(get(gaps, index + 1), context_chars).alias("after"),
            )

        def add_features(part: Column) -> Column:
            features = _extract_features(
                part.value, part.before, part.after, path, dictionary
            )
            return part.withField("features", when(part.value.isNotNull(), features))

        return transform(transform(gaps, build_part), add_features)

    def split_on_candidates(candidates: Column) -> Column:
        gaps = when(size(candidates) > 0, split(text, _CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        return bind_once(gaps, lambda gaps: build_parts(candidates, gaps))

    return bind_once(matches(text, _CANDIDATE_PATTERN), split_on_candidates)


def _with_end_offsets(parts: Column) -> Column:
    """Pair each `part` with its `end` offset, computed with a Hillis-Steele prefix sum."""

    def prefix_sum_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    lengths = transform(
        parts, lambda part: F.length(concat_ws("", part.gap, part.value))
    )
    steps = sequence(lit(0), floor(log2(size(parts))).cast("int"))
    ends = aggregate(steps, lengths, prefix_sum_step)
    return when(size(parts) > 1, arrays_zip(parts.alias("part"), ends.alias("end")))


def _extract_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Return the `FEATURES` of one candidate as a struct of doubles."""
    length = greatest(F.length(value), lit(1))
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def is_preceded_by(word_pattern: str) -> Column:
        return before.rlike(rf"(?i)({word_pattern})( is)?\W{{0,6}}\z")

    features = {
        "length": length,
        "class_changes": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+") - 1 / length,
        "letter_digit_changes": match_rate("[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])"),
        "repeated_characters": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        "has_issuer_prefix": value.rlike(_ISSUER_PREFIX_PATTERN),
        "path_is_sample": path.rlike(_SAMPLE_PATH_PATTERN),
        "path_is_settings": path.rlike(_SETTINGS_PATH_PATTERN),
        "is_assigned": before.rlike(rf"{_ASSIGNMENT_PATTERN}\z"),
        "follows_credential_word": is_preceded_by(_CREDENTIAL_WORD_PATTERN),
        "follows_identifier_word": is_preceded_by(_IDENTIFIER_WORD_PATTERN),
        "near_example_word": concat_ws(" ", before, after).rlike(
            f"(?i){_EXAMPLE_WORD_PATTERN}"
        ),
    }
    return struct(*(features[name].cast("double").alias(name) for name in FEATURES))
