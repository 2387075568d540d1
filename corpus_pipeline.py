"""Pipeline that cleans raw documents and encodes them as token ids for training.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes `(spark, docs, sf_dir)`: the session, the output of the previous stage, and the
data directory. All stages but the last preserve the input columns, whatever their names.
Every stage processes texts of any length without truncation and returns no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, lit, struct, when

from tallyweave import build_session
from tallyweave.llm import pieces
from tallyweave.llm.decontamination import drop_contaminated
from tallyweave.llm.quality import evaluate_quality
from tallyweave.llm.secret_examples import train_default_scanner
from tallyweave.llm.simhash import drop_near_duplicates
from tallyweave.llm.tables import read_table
from tallyweave.scratch import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate, and drop short, repetitive and mostly boilerplate documents.

    Null and empty texts count as too short. Null ids and sources are treated as ordinary values,
    and duplicate rows get the same result.
    """
    passed_df = evaluate_quality(_pack_row(docs)).filter("kept")
    return _unpack_row(passed_df, col("kept_text"), changed=col("n_removed_lines") > 0)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each group of near duplicates.

    Null and empty texts form one group. A null id is kept only if its group has no other id, and
    duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Only the text is checked, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and null and empty texts are unchanged."""
    redacted_df = train_default_scanner(spark).redact(_pack_row(docs))
    return _unpack_row(redacted_df, col("text"), changed=col("n_secrets") > 0)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into `token_ids`, `n_tokens` and a `lossless` round-trip flag.

    No rows are dropped, but only `doc_id`, `lang` and `source` are carried over. A null text gives
    null ids and an empty text an empty array; both count as 0 tokens.
    """
    encoded_df = pieces.encode(docs.select("doc_id", "lang", "source", "text")).drop(
        "text"
    )
    token_count = coalesce(array_size("token_ids"), lit(0))
    return encoded_df.withColumn("n_tokens", token_count.cast("bigint"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each intermediate result."""
    *cleaning_stages, (_, final_stage_fn) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_staged = None
    for _, stage_fn in cleaning_stages:
        staged = stage(stage_fn(spark, docs, sf_dir))
        if previous_staged is not None:
            previous_staged.release()
        docs, previous_staged = staged.rows, staged
    return final_stage_fn(spark, docs, sf_dir)


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the row in a struct to avoid column name collisions."""
    row_struct = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", "source", row_struct.alias("rest"))


def _unpack_row(packed_df: DataFrame, new_text: Column, changed: Column) -> DataFrame:
    """Restore the packed columns with `new_text`, recomputing `n_chars` where `changed` is true."""
    n_chars = when(changed, length(new_text)).otherwise(col("rest.n_chars"))
    document = col("rest").withField("text", new_text).withField("n_chars", n_chars)
    return packed_df.select(document.alias("document")).select("document.*")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
