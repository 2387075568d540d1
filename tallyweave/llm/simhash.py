"""Near-duplicate document detection with SimHash (Charikar, STOC 2002) and BK-trees.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Two fingerprints
within Hamming distance `r` agree on at least one of `r + 1` bands of bits. For each band, the
fingerprints are sharded by band value, and each shard is indexed by one or more trees of bounded
size. A fingerprint then probes only the trees of its own shards, without missing any match. A
skewed shard, such as one holding a large cluster of near-duplicates, is recursively resharded by
bands of its remaining bits.

The trees are broadcast to the probing tasks if they fit within the session's broadcast threshold;
otherwise a shuffle join is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyweave.llm.arrays import sliced_udf
from tallyweave.llm.bk_tree import BKTree
from tallyweave.llm.columns import row_key, unused_column_name
from tallyweave.operators.graph.components import (
    connected_components,
    label_by_min_node,
)
from tallyweave.operators.skew import lookup_join
from tallyweave.scratch import StagedResult, materialize, stage

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_TREE_SIZE = 2_048
_MAX_MASKS = 256
_TREES_SCHEMA = (
    "shard bigint, parts bigint, part bigint, nodes array<bigint>, edges array<bigint>"
)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a signed integer.

    ASCII letters are lowercased, and each shingle of `shingle_words` space-joined words is hashed
    with XXH64. A bit is set if it is set in more than half of the hashes, so a tie gives 0. A
    shorter text forms one shingle, and a text that is null or has no words has the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return sliced_udf(compute_fingerprints, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    tree_size: int = _TREE_SIZE,
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` of every row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Texts without words all share a
    component. `component_id` is null only if every id in the component is null. Duplicate rows are
    preserved, text is never truncated, other columns are ignored, and empty input gives empty
    output.
    """
    components_df = _assign_components(
        docs, shingle_words, max_distance, id_col, text_col, tree_size
    )
    return components_df.select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("first.key.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    tree_size: int = _TREE_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Duplicate rows are kept once.
    """
    components_df = _assign_components(
        docs, shingle_words, max_distance, id_col, text_col, tree_size
    )
    key_col = unused_column_name(docs)
    duplicates_df = materialize(
        components_df.filter("key != first.key").select(col("key").alias(key_col))
    )
    keyed_df = docs.withColumn(key_col, row_key(id_col, text_col))
    return (
        keyed_df.join(duplicates_df, key_col, "left_anti")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    tokens = text.lower().split()
    shifted = [
        islice(tokens, offset, None)
        for offset in range(min(shingle_words, len(tokens)))
    ]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    id_col: str,
    text_col: str,
    tree_size: int,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and component representative (`first`)."""
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError("shingles need a word, and the distance must be from 0 to 63")
    fingerprints_df = materialize(
        docs.select(
            row_key(id_col, text_col).alias("key"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    nulls_last = struct(col("key.id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )

    edges_df = materialize(
        _find_fingerprint_edges(distinct_fingerprints, radius, tree_size)
    )
    vertices_df = edges_df.select(explode(array("src", "dst")).alias("id")).distinct()
    components_df = connected_components(vertices_df, edges_df).selectExpr(
        "id AS fingerprint", "component"
    )
    members_df = materialize(
        distinct_fingerprints.rows.join(components_df, "fingerprint", "left")
    )
    isolated_df = members_df.filter("component IS NULL")
    connected_df = members_df.filter("component IS NOT NULL")
    representatives_df = connected_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    labelled_df = lookup_join(
        connected_df.drop("first"), representatives_df, "component"
    ).unionByName(isolated_df)
    return lookup_join(fingerprints_df, labelled_df.drop("component"), "fingerprint")


def _find_fingerprint_edges(
    fingerprints: StagedResult, radius: int, tree_size: int
) -> DataFrame:
    """Return enough (`src`, `dst`) edges to connect all fingerprints within `radius` bits."""
    trees_df = materialize(_build_bk_trees(fingerprints, radius, tree_size))
    # Edges are undirected, so a tree's values probe only that tree and later ones in its shard.
    probes_df = trees_df.select(
        "shard",
        col("nodes").alias("probes"),
        explode(sequence("part", col("parts") - 1)).alias("part"),
    )
    searches_df = lookup_join(probes_df, trees_df, ["shard", "part"]).select(
        "probes", "nodes", "edges"
    )
    return searches_df.mapInArrow(
        partial(_search, radius=radius), "src bigint, dst bigint"
    )


def _build_bk_trees(
    fingerprints: StagedResult, radius: int, tree_size: int
) -> DataFrame:
    """Return one row per tree: `shard`, tree count `parts`, index `part`, `nodes` and `edges`."""
    part = pmod(xxhash64("shard", "fingerprint"), "parts")
    return (
        reduce(DataFrame.union, _shards(fingerprints, radius + 1, tree_size))
        .groupBy("shard", "parts", part.alias("part"))
        .agg(sort_array(collect_set("fingerprint")).alias("nodes"))
        .mapInArrow(_build_tree_batches, _TREES_SCHEMA)
    )


def _shards(
    fingerprints: StagedResult, n_bands: int, tree_size: int
) -> Iterator[DataFrame]:
    """Yield each level's `fingerprint` to `shard` assignments, with the tree count `parts`.

    Resharding multiplies a shard's rows by `n_bands`, while keeping it multiplies its searches by
    half its tree count, so the cheaper option is chosen. The last level keeps all shards, whatever
    their size.
    """
    pending_df = fingerprints.rows.select("fingerprint", lit(0).alias("mask"))
    n_pending = fingerprints.count
    masks, shard_offset, mask_index = [0], 0, col("mask")
    while True:
        masks = [
            extended for mask in masks for extended in _extend_band_mask(mask, n_bands)
        ]
        mask_literals = ", ".join(
            f"{mask}L" for mask in np.array(masks, np.uint64).view(np.int64)
        )
        band_value = col("fingerprint").bitwiseAND(
            expr(f"array({mask_literals})")[mask_index]
        )
        n_shards = max(1, math.ceil(2 * n_bands * n_pending / tree_size))
        entries_df = pending_df.withColumn(
            "mask",
            explode(sequence(mask_index * n_bands, mask_index * n_bands + n_bands - 1)),
        ).withColumn(
            "shard", shard_offset + pmod(xxhash64(mask_index, band_value), n_shards)
        )

        should_reshard = (col("parts") > 2 * n_bands) & lit(
            1 < n_bands <= _MAX_MASKS // len(masks)
        )
        counts_df = entries_df.groupBy("shard").count()
        shard_sizes = stage(
            counts_df.withColumn("parts", ceil(col("count") / tree_size)),
            crowded=F.sum(when(should_reshard, col("count"))),
        )
        sized_df = lookup_join(entries_df, shard_sizes.rows.drop("count"), "shard")
        yield sized_df.filter(~should_reshard).select("fingerprint", "shard", "parts")
        if not (n_pending := shard_sizes.metrics["crowded"]):
            return
        pending_df = materialize(
            sized_df.filter(should_reshard).select("fingerprint", "mask")
        )
        shard_offset += n_shards


def _extend_band_mask(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits of `mask` into `n_bands` bands and return `mask` extended by each."""
    unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    bounds = (len(unset_bits) * band // n_bands for band in range(n_bands + 1))
    return [mask + sum(unset_bits[low:high]) for low, high in pairwise(bounds)]


def _build_tree_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [BKTree.build(row.values.to_numpy()) for row in batch["nodes"]]
        tree_batch = batch.drop_columns("nodes")
        for name, values in zip(BKTree._fields, zip(*trees)):
            tree_batch = tree_batch.append_column(
                name, pa.array(values, pa.list_(pa.int64()))
            )
        yield tree_batch


def _search(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            probes, nodes, edges = (cell.values.to_numpy() for cell in row)
            src, dst = BKTree(nodes, edges).within(probes, radius)
            # Reduce each component to a star graph, which keeps connectivity with far fewer edges.
            star_edges = label_by_min_node(pa.table({"src": src, "dst": dst}))
            src, dst = (column.to_numpy() for column in star_edges.columns)
            yield pa.record_batch({"src": src[src != dst], "dst": dst[src != dst]})
