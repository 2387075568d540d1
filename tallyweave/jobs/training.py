"""Train, save and evaluate the sentiment model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweave import files
from tallyweave.learning.sentiment_model import SentimentModel, compute_confusion_matrix
from tallyweave.sinks.tables import write_output


def _versions(spark: SparkSession, output: str) -> list[int]:
    return sorted(
        int(name)
        for name in files.children(spark, f"{output}/models")
        if name.isdigit()
    )


def load_latest_model(spark: SparkSession, output: str) -> SentimentModel:
    """Load the latest model version that `train_sentiment_model` saved under `output`."""
    versions = _versions(spark, output)
    if not versions:
        raise FileNotFoundError(f"no model has been saved under {output}")
    return SentimentModel.load(spark, f"{output}/models/{versions[-1]}")


def train_sentiment_model(rated: DataFrame, output: str) -> DataFrame:
    """Train a model, save it as the next version in `models`, and return its test predictions.

    Predictions are made with the reloaded model and written to the `predictions` table. The
    `confusion` table contains the held-out accuracy and the counts per true and predicted class.
    """
    spark = rated.sparkSession
    version = max(_versions(spark, output), default=0) + 1
    SentimentModel.train(rated).save(spark, f"{output}/models/{version}")
    held_out_df = load_latest_model(spark, output).predict_held_out(rated)
    predictions_df = write_output(held_out_df, f"{output}/predictions")
    write_output(compute_confusion_matrix(predictions_df), f"{output}/confusion")
    return predictions_df
