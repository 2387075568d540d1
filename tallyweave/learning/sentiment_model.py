"""A five-class sentence sentiment model trained on labeled sentences.

The classes are ordinal, so the model fits one sentiment weight per word with sparse linear
regression, then buckets the summed score with thresholds that match the training class
distribution. Feature hashing removes the need for a vocabulary, so no word is dropped.
"""

from __future__ import annotations

import math
import posixpath
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, floor, greatest, least, lit

from tallyweave.files import ManagedDirectory
from tallyweave.functions.text import words
from tallyweave.learning.hashing import build_term_hasher
from tallyweave.operators.sentiment import MAX_CLASS
from tallyweave.scratch import stage

_TONE_BINS_PER_CLASS = 100
_MAX_ITERATIONS = 30
_BUCKETS_PER_WORD = 12
_MAX_HASH_BUCKETS = 2**22


def select_valid_sentences(labeled_df: DataFrame, fold: str) -> DataFrame:
    """Return the distinct sentences in `fold` with non-null text and a valid `cls` label."""
    is_valid = (
        (col("fold") == fold)
        & col("text").isNotNull()
        & col("cls").between(0, MAX_CLASS)
    )
    return labeled_df.filter(is_valid).select("sentence_id", "text", "cls").distinct()


def _with_terms(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("_terms", words(col(text_col)))


@dataclass(frozen=True)
class SentimentModel:
    pipeline: PipelineModel

    @classmethod
    def train(cls, labeled_df: DataFrame) -> SentimentModel:
        """Fit the model on the valid sentences of the `train` fold."""
        sentences = _with_terms(select_valid_sentences(labeled_df, "train"), "text")
        examples = stage(sentences.select("_terms", "cls"))
        if not examples.count:
            raise ValueError("there are no usable training sentences")
        hasher = build_term_hasher(
            examples.rows, "_terms", "_counts", _BUCKETS_PER_WORD, _MAX_HASH_BUCKETS
        )
        features_df = hasher.transform(examples.rows)
        regressor = LinearRegression(
            featuresCol="_counts",
            labelCol="cls",
            predictionCol="_tone",
            regParam=1.0 / examples.count,
            elasticNetParam=0.7,
            standardization=False,
            solver="l-bfgs",
            maxIter=_MAX_ITERATIONS,
        ).fit(features_df)
        splits = [
            -math.inf,
            *_compute_class_thresholds(regressor.transform(features_df)),
            math.inf,
        ]
        bucketizer = Bucketizer(splits=splits, inputCol="_tone", outputCol="_class")
        return cls(PipelineModel([hasher, regressor, bucketizer]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        return cls(PipelineModel.read().session(spark).load(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model atomically to `path`, which must not already exist."""
        staging_dir = ManagedDirectory(spark, posixpath.dirname(path), "_unfinished")
        self.pipeline.write().session(spark).save(staging_dir.path)
        staging_dir.publish(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted `cls` for each row's `sentence`. Implements the scorer interface."""
        predictions = self.pipeline.transform(_with_terms(df, "sentence"))
        return predictions.select(*df.columns, col("_class").cast("int").alias("cls"))

    def predict_held_out(self, labeled_df: DataFrame) -> DataFrame:
        """Return the true `cls` and `predicted_cls` of each valid sentence in the `test` fold."""
        test_df = select_valid_sentences(labeled_df, "test").toDF(
            "sentence_id", "sentence", "rating"
        )
        return self.score(test_df).selectExpr(
            "sentence_id", "rating AS cls", "cls AS predicted_cls"
        )


def _compute_class_thresholds(scored_df: DataFrame) -> list[float]:
    """Compute the score thresholds between classes from a histogram with a fixed bin count."""
    clamped = least(greatest("_tone", lit(-1.0)), lit(MAX_CLASS + 1.0))
    score_bin = floor(clamped * _TONE_BINS_PER_CLASS).alias("bin")
    bins, classes, counts = np.array(
        sorted(scored_df.groupBy(score_bin, "cls").count().collect())
    ).T
    cumulative_counts = np.cumsum(counts)
    thresholds = []
    for upper_class in range(1, MAX_CLASS + 1):
        count_below = counts[classes < upper_class].sum()
        bin_edge = (
            bins[np.searchsorted(cumulative_counts, count_below)] + 1
            if count_below
            else bins[0] - 1
        )
        # The small offset keeps the thresholds strictly increasing when a class has no sentences.
        thresholds.append(float(bin_edge) / _TONE_BINS_PER_CLASS + upper_class * 1e-6)
    return thresholds


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count `sentences` per true and predicted class, with the overall `accuracy` on every row."""
    counts = predictions.groupBy("cls", "predicted_cls").agg(
        count("*").alias("sentences")
    )
    return counts.withColumn(
        "accuracy",
        expr(
            "sum(if(cls = predicted_cls, sentences, 0)) OVER () / sum(sentences) OVER ()"
        ),
    )
