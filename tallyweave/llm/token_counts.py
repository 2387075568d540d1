"""Per-document token counts for flat token files that have no index.

Each file is a single array of token ids in which a separator id terminates each document. Files are
split into blocks that tasks scan independently. A prefix scan over the blocks then gives each block
the number of preceding documents and the start offset of the document that continues into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
)

from tallyweave.llm.arrays import to_list_array
from tallyweave.llm.storage import resolve_uri
from tallyweave.operators.running import compute_running_totals
from tallyweave.scratch import materialize
from tallyweave.sizing import get_shuffle_partitions

_BLOCKS_SCHEMA = "file string, file_tokens bigint, block bigint, ends array<bigint>"


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = 2**21,
) -> DataFrame:
    """Return one row per document in the files at `path` (a file, directory or glob pattern).

    The columns are `file`, `document` (zero-based index within the file), `start` (offset of the
    first token), `n_tokens` (excluding the separator) and `closed`. `token_type` is the NumPy
    integer dtype of the token ids.

    Two consecutive separators delimit an empty document, and a document may span any number of
    blocks. Tokens after a file's last separator form a document with `closed` set to false. Bytes
    after the last complete token are ignored. Duplicate documents each get a row; empty files and
    directories produce no rows.
    """
    dtype = np.dtype(token_type)
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"{separator} is no token of type {token_type}")
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    last_block = expr(f"(file_tokens - 1) DIV {block_tokens}")
    find_ends = partial(
        _find_document_ends, separator=separator, dtype=dtype, block_tokens=block_tokens
    )
    blocks = materialize(
        files.selectExpr("_metadata.file_path", f"length DIV {dtype.itemsize}")
        .toDF("file", "file_tokens")
        .filter("file_tokens > 0")
        .withColumn("block", explode(sequence(lit(0), last_block)))
        .repartition(get_shuffle_partitions(spark), "file", "block")
        .mapInArrow(find_ends, _BLOCKS_SCHEMA)
    )

    lagged_stats = blocks.selectExpr(
        "file",
        "block + 1 AS block",
        "size(ends) AS documents",
        "array_max(ends) AS last_end",
    )
    running_totals = compute_running_totals(
        lagged_stats, ["file"], "block", {"documents": F.sum, "last_end": F.max}
    )
    first_block_defaults = {"documents": 0, "last_end": -1}
    blocks_with_totals = blocks.join(running_totals, ["file", "block"], "left").fillna(
        first_block_defaults
    )
    previous_ends = F.slice(array_prepend("ends", col("last_end")), 1, size("ends"))
    spans = arrays_zip(previous_ends.alias("after"), col("ends").alias("until"))
    return blocks_with_totals.select(
        "*", posexplode(spans).alias("number", "span")
    ).selectExpr(
        "file",
        "documents + number AS document",
        "span.after + 1 AS start",
        "span.until - span.after - 1 AS n_tokens",
        "span.until < file_tokens AS closed",
    )


def _find_document_ends(
    batches: Iterable[pa.RecordBatch],
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Add an `ends` column with the file-relative token offsets of each block's document ends."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            start = block["block"] * block_tokens
            stop = min(start + block_tokens, block["file_tokens"])
            file_system, path = resolve_uri(block["file"])
            with file_system.open_input_file(path) as file:
                data = file.read_at(
                    (stop - start) * dtype.itemsize, start * dtype.itemsize
                )
            tokens = np.frombuffer(data, dtype, count=stop - start)
            ends = start + np.flatnonzero(tokens == separator)
            if stop == block["file_tokens"] and tokens[-1] != separator:
                ends = np.append(ends, stop)
            yield batch.slice(row_index, 1).append_column(
                "ends", to_list_array([0, len(ends)], ends)
            )
