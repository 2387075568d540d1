"""Store records in seekable Zstandard files, with an index from record ID to location.

A bundle is a sequence of independent frames, each containing whole records, followed by a seek
table in the Zstandard seekable format. Any Zstandard tool decompresses it to the concatenated
records. With the index, fetching one record only requires reading the seek table and one frame.

An archive is a directory with bundles under `bundles` and a Parquet index under `index`. Only
bundles referenced by the index are part of the archive, so failed or retried tasks are harmless.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from tallyweave import files
from tallyweave.llm.arrays import counts_to_offsets
from tallyweave.llm.storage import resolve_uri
from tallyweave.sizing import get_shuffle_partitions

INDEX_SCHEMA = (
    "record_id string, bundle string, frame bigint, offset bigint, length bigint"
)

# The seek table is a skippable frame of (compressed size, decompressed size) pairs, ending in a
# footer with the frame count, a flag byte and a magic number.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FOOTER_FORMAT = "<IBI"

_FRAMES_PER_READ = 8

_Frame = list[tuple[str, bytes]]


def write_bundles(
    records: DataFrame,
    archive: str,
    suffix: str = ".zst",
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**28,
    compression_level: int = 3,
) -> None:
    """Write rows of `record_id` and binary `record` to a new archive, without a shuffle.

    A frame is closed once it holds `frame_bytes` of uncompressed records, and a bundle at
    `bundle_bytes`. Null records are stored as empty. An existing archive is never overwritten.
    """
    bundle_dir = f"{archive}/bundles"
    files.make_directory(records.sparkSession, bundle_dir)
    uri = files.qualify_path(records.sparkSession, bundle_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _group_into_frames(batches, frame_bytes)
        for bundle_number, first_frame in enumerate(frames):
            name_template = f"{TaskContext.get().partitionId():05d}-{bundle_number:04d}-{{digest}}{suffix}"
            yield from _write_bundle(
                chain([first_frame], frames),
                uri,
                name_template,
                bundle_bytes,
                compression_level,
            )

    output_df = records.select("record_id", coalesce("record", lit(b"")))
    output_df.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        f"{archive}/index"
    )


def read_index(spark: SparkSession, archive: str) -> DataFrame:
    """Read each record's `bundle`, `frame`, and `offset` and `length` in the decompressed frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive}/index")


def read_bundles(
    spark: SparkSession, archive: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read `record_id` and `record` for all records, or only for those in `record_ids`.

    Only the required frames are read, and a single bundle can be split across multiple tasks.
    """
    index = read_index(spark, archive)
    if record_ids is not None:
        index = index.join(record_ids, "record_id", "left_semi")
    frame_group = expr(f"frame DIV {_FRAMES_PER_READ}")
    read_partition = partial(
        _read_records, uri=files.qualify_path(spark, f"{archive}/bundles")
    )
    return (
        index.repartition(get_shuffle_partitions(spark), "bundle", frame_group)
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, "record_id string, record binary")
    )


def read_frame_offsets(bundle: pa.NativeFile) -> np.ndarray:
    """Read each frame's start offset and the final end offset from an open bundle's seek table."""
    footer_offset = bundle.size() - struct.calcsize(_FOOTER_FORMAT)
    num_frames, _, magic = struct.unpack(
        _FOOTER_FORMAT, bundle.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
    )
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("the bundle does not end in a seek table")
    sizes = np.frombuffer(
        bundle.read_at(8 * num_frames, footer_offset - 8 * num_frames), "<u4"
    )
    return counts_to_offsets(sizes[0::2])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _group_into_frames(
    batches: Iterable[pa.RecordBatch], frame_bytes: int
) -> Iterator[_Frame]:
    frame, size = [], 0
    for record_id, record in _rows(batches):
        frame.append((record_id, record))
        size += max(1, len(record))
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundle(
    frames: Iterable[_Frame],
    uri: str,
    file_name: str,
    bundle_bytes: int,
    compression_level: int,
) -> Iterator[pa.RecordBatch]:
    """Write frames until the bundle is full, then yield its index rows.

    The `{digest}` placeholder in `file_name` is replaced with a content hash, so task retries are
    idempotent.
    """
    file_system, bundle_dir = resolve_uri(uri)
    temp_path = f"{bundle_dir}/.{uuid.uuid4().hex}"
    compressor = zstandard.ZstdCompressor(compression_level, write_checksum=True)
    digest = xxhash.xxh3_64()
    seek_entries = []
    frame_metadata = []
    uncompressed_bytes = 0
    with file_system.open_output_stream(temp_path, compression=None) as bundle:
        for frame in frames:
            ids, records = zip(*frame)
            lengths = np.fromiter(map(len, records), np.int64)
            compressed = compressor.compress(b"".join(records))
            bundle.write(compressed)
            digest.update(compressed)
            seek_entries.append(struct.pack("<II", len(compressed), lengths.sum()))
            frame_metadata.append((pa.array(ids, pa.string()), lengths))
            uncompressed_bytes += np.maximum(lengths, 1).sum()
            if uncompressed_bytes >= bundle_bytes:
                break
        seek_table = b"".join(seek_entries) + struct.pack(
            _FOOTER_FORMAT, len(seek_entries), 0, _SEEKABLE_MAGIC
        )
        bundle.write(struct.pack("<II", _SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    file_name = file_name.format(digest=digest.hexdigest())
    file_system.move(temp_path, f"{bundle_dir}/{file_name}")
    for frame_number, (ids, lengths) in enumerate(frame_metadata):
        location = {
            "bundle": pa.repeat(file_name, len(ids)),
            "frame": pa.repeat(frame_number, len(ids)),
        }
        yield pa.record_batch(
            {
                "record_id": ids,
                **location,
                "offset": counts_to_offsets(lengths)[:-1],
                "length": lengths,
            }
        )


def _read_records(
    index: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, bundle_dir = resolve_uri(uri)
    decompressor = zstandard.ZstdDecompressor()
    for file_name, bundle_rows in groupby(_rows(index), lambda row: row[1]):
        with file_system.open_input_file(f"{bundle_dir}/{file_name}") as bundle:
            frame_offsets = read_frame_offsets(bundle)
            for frame, frame_rows in groupby(bundle_rows, lambda row: row[2]):
                compressed = bundle.read_at(
                    frame_offsets[frame + 1] - frame_offsets[frame],
                    frame_offsets[frame],
                )
                decompressed = decompressor.decompress(compressed)
                ids, _, _, offsets, lengths = zip(*frame_rows)
                records = [
                    decompressed[start : start + length]
                    for start, length in zip(offsets, lengths)
                ]
                yield pa.record_batch(
                    {"record_id": pa.array(ids, pa.string()), "record": records}
                )
