"""Read and write web pages as payload-deduplicated WARC 1.1 records in seekable Zstandard bundles.

Records are serialised and parsed with Spark expressions; `bundles` only packs their bytes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    octet_length,
    printf,
    regexp_extract,
    sha1,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from tallyweave.llm.bundles import read_bundles, write_bundles
from tallyweave.llm.columns import bind_once, matches, null_to_empty
from tallyweave.operators.skew import lookup_join
from tallyweave.scratch import materialize

# The WARC profile for identical-payload revisit records, and the RFC 4648 base32 alphabet.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_HEADER_TERMINATOR = "\r\n\r\n"


def record_id(page_id: Column, collection: str = "pages") -> Column:
    """The `WARC-Record-ID` of a page. The collection keeps those of different crawls apart."""
    return concat(
        lit(f"<urn:{collection}:"), null_to_empty(page_id.cast("string")), lit(">")
    )


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups_40bit = [substring(hex_digest, start, 10) for start in (1, 11, 21, 31)]
        digits = concat(*(lpad(conv(group, 16, 32), 8, "0") for group in groups_40bit))
        return translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_ALPHABET)

    return bind_once(sha1(payload), hex_to_base32)


def write_warc(
    pages: DataFrame,
    archive: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    collection: str = "pages",
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    **bundle_options: int,
) -> None:
    """Write one record per row to a new archive, passing `bundle_options` to `write_bundles`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    integer id becomes a response record and the others become revisit records that refer to it.
    Smaller pages are always responses. Records are dated `captured_at`, which defaults to now.

    A null payload is written as empty, and a null or empty URL as `about:blank`. Whitespace and
    control characters in URLs are percent-encoded. A page with a null id is a response that no
    record refers to. Duplicate rows are all written and share a record id. A record larger than a
    frame is not split. Other columns are ignored, and empty input gives an archive with no bundles.
    """
    payload = coalesce(col(payload_col).cast("binary"), lit(b""))
    captures = pages.select(
        col(id_col).cast("bigint").alias("id"),
        col(url_col).alias("url"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    digests = materialize(
        captures.select("id", "digest", length("payload").alias("bytes"))
    )
    originals = materialize(
        digests.filter(col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), count("id").alias("copies"))
        .filter("copies > 1")
    )
    joined = lookup_join(captures, originals, "digest", "left", keys_like=digests)

    warc_record_id = record_id(col("id"), collection)
    refers_to = when(
        col("id") != col("original"), record_id(col("original"), collection)
    )
    date = (captured_at or datetime.now()).astimezone(timezone.utc)
    record = _record(warc_record_id, refers_to, f"{date:%Y-%m-%dT%H:%M:%SZ}")
    records = joined.select(warc_record_id.alias("record_id"), record.alias("record"))
    write_bundles(records, archive, ".warc.zst", **bundle_options)


def read_warc(
    spark: SparkSession, archive: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records of an archive, or only those whose `record_id` is in `record_ids`.

    The columns are `record_id`, `page_id`, `record_type`, `url`, `captured_at`, `payload`,
    `payload_bytes` and `payload_digest` (both taken from the headers), and `refers_to`. A revisit
    record has a null payload, and its `refers_to` is the id of the page that stores the payload.
    """
    record_text = col("record").cast("string")
    headers = substring_index(record_text, _HEADER_TERMINATOR, 2)
    records = read_bundles(spark, archive, record_ids).select(
        "record",
        substring_index(record_text, _HEADER_TERMINATOR, 1).alias("warc"),
        substring_index(headers, _HEADER_TERMINATOR, -1).alias("http"),
    )

    def extract_field(name: str, pattern: str = "(.*)", header: str = "warc") -> Column:
        return regexp_extract(
            concat(header, lit("\r")), f"(?d)\n{name}: {pattern}\r", 1
        )

    def extract_page_id(name: str) -> Column:
        return extract_field(name, "<.*:(.*)>").try_cast("bigint")

    warc_bytes, http_bytes = (
        octet_length(header) + len(_HEADER_TERMINATOR) for header in ("warc", "http")
    )
    block_bytes = extract_field("Content-Length").cast("int")
    payload = substr("record", warc_bytes + http_bytes + 1, block_bytes - http_bytes)
    return records.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_page_id("WARC-Record-ID").alias("page_id"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Date").cast("timestamp").alias("captured_at"),
        when(extract_field("WARC-Type") == "response", payload).alias("payload"),
        extract_field("Content-Length", header="http")
        .cast("bigint")
        .alias("payload_bytes"),
        extract_field("WARC-Payload-Digest", "sha1:(.*)").alias("payload_digest"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
    )


def _record(warc_record_id: Column, refers_to: Column, date: str) -> Column:
    is_revisit = refers_to.isNotNull()
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": warc_record_id,
            "WARC-Date": lit(date),
            "WARC-Target-URI": _format_target_uri(col("url")),
            "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
            "WARC-Refers-To": refers_to,
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(http_header) + length(body),
        },
    )
    return concat(warc_header, http_header, body, lit(_HEADER_TERMINATOR.encode()))


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialise a header to bytes, including the trailing blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _format_target_uri(url: Column) -> Column:
    def percent_encode(part: Column) -> Column:
        code = F.ascii(part)
        return when(code <= 0x20, printf(lit("%%%02X"), code)).otherwise(part)

    parts = transform(matches(url, r"[\x00-\x20]|[^\x00-\x20]+"), percent_encode)
    return when(url != "", array_join(parts, "")).otherwise("about:blank")
