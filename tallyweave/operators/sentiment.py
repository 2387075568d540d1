"""Sentiment classification based on the first sentence of each text.

A scorer is any function that takes a DataFrame with a `sentence` column and adds `cls`, from 0
(very negative) to 4 (very positive). It may use a lexicon, a Spark ML model or a custom model.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count_if,
    get,
    greatest,
    least,
    lit,
    pandas_udf,
    posexplode,
    sha2,
    substring,
    unhex,
    when,
)

from tallyweave.functions.evaluation import evaluate_once
from tallyweave.functions.text import extract_first_sentence, is_blank, words
from tallyweave.operators.skew import lookup_join
from tallyweave.scratch import materialize, materialize_if_expensive

Scorer = Callable[[DataFrame], DataFrame]

# Labels for classes 0 to 4, followed by the label for class 5, which indicates missing text.
CLASS_LABELS = (
    "Very Negative",
    "Negative",
    "Neutral",
    "Positive",
    "Very Positive",
    "None",
)
NEUTRAL_CLASS = 2
MAX_CLASS = 4
NO_TEXT_CLASS = 5

_MAX_INLINE_WORDS = 20_000


def tone_to_class(score: Column) -> Column:
    """Map an integer sentiment score, where 0 is neutral, to a sentiment class."""
    return least(greatest(score + NEUTRAL_CLASS, lit(0)), lit(MAX_CLASS)).cast("int")


def sentiment_label(
    sentiment_class: Column, labels: Sequence[str] = CLASS_LABELS
) -> Column:
    return get(lit(list(labels)), sentiment_class)


def add_sentiment_labels(
    df: DataFrame,
    scorer: Scorer,
    text_col: str = "text",
    labels: Sequence[str] = CLASS_LABELS,
) -> DataFrame:
    """Add `cls` and `label` columns. Null or blank text is assigned `NO_TEXT_CLASS`."""
    sentence = coalesce(extract_first_sentence(col(text_col)), lit(""))
    scored_df = scorer(df.withColumn("sentence", sentence))
    sentiment_class = when(is_blank(col(text_col)), NO_TEXT_CLASS).otherwise(
        col("cls").cast("int")
    )
    return scored_df.select(
        *df.columns, evaluate_once(sentiment_class).alias("cls")
    ).withColumn("label", sentiment_label(col("cls"), labels))


def lexicon_scorer(
    lexicon: DataFrame, max_inline_words: int = _MAX_INLINE_WORDS
) -> Scorer:
    """Build a scorer that sums the lexicon `weight` of each word in a sentence.

    The lexicon's `word` column must be lowercase. A lexicon of up to `max_inline_words` entries is
    inlined into the expression, so scoring needs no shuffle and supports streaming. A larger one
    is joined, which requires a batch DataFrame or micro-batch.
    """
    entries_df = lexicon.where(col("weight") != 0).select("word", "weight")
    collected_entries = entries_df.take(max_inline_words + 1)
    if len(collected_entries) > max_inline_words:
        weights_df = materialize(
            entries_df.groupBy("word").agg(F.sum("weight").alias("weight"))
        )
        return lambda df: _score_by_join(df, weights_df)

    # Lookups in a map literal are linear scans, whereas `isin` is optimized to a hash set.
    words_by_weight = defaultdict(list)
    for word, weight in collected_entries:
        words_by_weight[weight].append(word)

    def add_weight(acc: Column, word: Column) -> Column:
        matches = (
            when(word.isin(group), weight) for weight, group in words_by_weight.items()
        )
        return acc + coalesce(*matches, lit(0))

    sentiment_class = tone_to_class(
        aggregate(words(col("sentence")), lit(0).cast("bigint"), add_weight)
    )
    return lambda df: df.withColumn("cls", sentiment_class)


def _score_by_join(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score with a lexicon join, keying words by sentence hash so that duplicates count once."""
    digest = unhex(substring(sha2("sentence", 256), 1, 32))
    hashed_df = materialize_if_expensive(df).withColumn("_digest", digest)
    exploded_words = posexplode(words(col("sentence"))).alias("position", "word")
    sentence_scores_df = materialize(
        lookup_join(hashed_df.select("_digest", exploded_words), lexicon, "word")
        .select("_digest", "position", "weight")
        .distinct()
        .groupBy("_digest")
        .agg(F.sum("weight").alias("_tone"))
    )
    scored_df = lookup_join(hashed_df, sentence_scores_df, "_digest", "left")
    sentiment_class = tone_to_class(coalesce("_tone", lit(0)))
    return scored_df.withColumn("cls", sentiment_class).drop("_digest", "_tone")


def external_model_scorer(
    load_model: Callable[[], Callable[[list[str]], Sequence[int]]],
) -> Scorer:
    """Build a scorer from a custom pretrained model, such as a parser with a neural classifier.

    `load_model` runs once per task and returns a function that maps sentences to classes.
    """

    @pandas_udf("int")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for sentences in batches:
            classes = pd.Series(model(sentences.tolist()), dtype="int32")
            if not classes.between(0, MAX_CLASS).all():
                raise ValueError(f"the model must return classes from 0 to {MAX_CLASS}")
            yield classes

    return lambda df: df.withColumn("cls", classify("sentence"))


def count_sentiments(labelled_df: DataFrame) -> DataFrame:
    """Count posts per country and class, in batch or streaming. `NO_TEXT_CLASS` always counts 0."""
    country_key = concat(coalesce("country", lit("null")), col("cls").cast("string"))
    return (
        labelled_df.groupBy("country", "cls", "label")
        .agg(count_if(col("cls") != NO_TEXT_CLASS).alias("post_count"))
        .select(
            "country", "cls", country_key.alias("country_key"), "label", "post_count"
        )
    )
