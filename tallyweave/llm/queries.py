"""Report queries that each apply a corpus operator to a full table in a data directory.

Results contain counts and checksums instead of text, so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from tallyweave.llm import pieces
from tallyweave.llm.columns import null_to_empty, text_digest, words
from tallyweave.llm.decontamination import find_leaks
from tallyweave.llm.quality import STATISTICS, evaluate_quality
from tallyweave.llm.secret_examples import train_default_scanner
from tallyweave.llm.sharding import assign_shards
from tallyweave.llm.simhash import find_near_duplicate_groups
from tallyweave.llm.substrings import remove_repeated_passages
from tallyweave.llm.tables import read_table
from tallyweave.llm.url_filter import UrlRule, extract_host_links, classify_urls
from tallyweave.llm.warc import payload_digest, read_warc, write_warc
from tallyweave.scratch import create_scratch_folder

SHARDS = 40
ROW_OVERHEAD_BYTES = 16

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    doc_sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(null_to_empty("text")).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        text_digest("text").alias("digest"),
    )
    return (
        assign_shards(doc_sizes_df, SHARDS, "size", ["digest"], ["doc_id"])
        .withColumns({"law": lit("bytes"), "grown_shard": lit(None).cast("int")})
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each record's metadata.

    Size and digest are computed from the payload for response records, and taken from the headers
    for revisit records, which have no payload.
    """
    archive_path = create_scratch_folder(spark, "archive").path
    write_warc(read_table(spark, data_dir, "pages"), archive_path)
    return read_warc(spark, archive_path).select(
        "page_id",
        coalesce(length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(payload_digest(col("payload")), "payload_digest").alias(
            "payload_digest"
        ),
        "record_type",
        "refers_to",
    )


def url_verdicts(pages: DataFrame) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the host link graph."""
    classified_df = classify_urls(
        pages.select("page_id", "url"), URL_RULES, extract_host_links(pages)
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location, score and prediction for each candidate secret, omitting its value."""
    findings_df = train_default_scanner(spark).scan(
        read_table(spark, data_dir, "documents")
    )
    return findings_df.select(
        "doc_id", "start", length("value").alias("length"), "score", "is_secret"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and hash of each document's SentencePiece ids, and whether they round-trip."""
    return pieces.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        coalesce(array_size("token_ids"), lit(0)).cast("bigint").alias("n_tokens"),
        xxhash64("token_ids").alias("ids_xxhash64"),
        "lossless",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35+ words and return word counts and a hash of the remainder."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    return deduplicated_df.withColumn("kept", words("kept_text")).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matching pair of document and benchmark item, with the matched span."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it is kept after boilerplate removal."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "n_removed_lines", "n_kept_words"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 2.
    """
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), 3, 2
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
