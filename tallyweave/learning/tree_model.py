"""A pretrained recursive neural tensor network over parse trees (Socher et al., EMNLP 2013).

Each word has an embedding. A node's vector is the `tanh` of a composition layer applied to its two
children's vectors, and a classification layer maps the root vector to logits for the five classes.
Embeddings are looked up with a Spark join, so the vocabulary can be arbitrarily large. Each task
then evaluates trees in batches, processing all nodes of the same height together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
)

from tallyweave.operators.skew import lookup_join

UNKNOWN_WORD = "<unk>"

_WORD_PATTERN = r"[^() ]+"
_TREE_BATCH_SIZE = 1_000


def classify_trees(
    trees: DataFrame, embeddings: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return the most likely `cls` and its `probability` for each `id` with a well-formed `tree`.

    A tree is either a word or two subtrees written `(left right)`; null and malformed trees are
    dropped. `embeddings` holds the `vector` of each lowercase `word` and of `UNKNOWN_WORD`, the
    fallback for out-of-vocabulary words.

    Let x be a layer's input with a bias term x[0] = 1 prepended. Each row of `weights` adds
    `weight * x[i] * x[j]` to output `out_no` of its `layer`. Outputs are 1-based for `compose` and
    0-based for `classify`.
    """
    unknown_row = embeddings.filter(col("word") == UNKNOWN_WORD).first()
    if unknown_row is None:
        raise ValueError(f"the model has no vector for {UNKNOWN_WORD}")
    dim = len(unknown_row.vector)
    compose = _load_layer_tensor(weights, "compose", 2 * dim)[1:]
    classify = _load_layer_tensor(weights, "classify", dim)

    leaves = trees.select(
        "id",
        posexplode(regexp_extract_all("tree", lit(_WORD_PATTERN), 0)).alias(
            "place", "word"
        ),
    )
    vector = coalesce("vector", lit(unknown_row.vector)).alias("vector")
    ordered_vectors = sort_array(collect_list(struct("place", vector)))["vector"]
    embedded_leaves = lookup_join(
        leaves.withColumn("word", lower("word")), embeddings, "word", "left"
    )
    shapes = trees.select(
        "id", regexp_replace("tree", _WORD_PATTERN, "w").alias("shape")
    )
    return shapes.join(
        embedded_leaves.groupBy("id").agg(ordered_vectors.alias("leaves")), "id"
    ).mapInArrow(
        partial(_classify_batches, compose=compose, classify=classify),
        "id bigint, cls int, probability double",
    )


def _load_layer_tensor(
    weights: DataFrame, layer_name: str, input_dim: int
) -> np.ndarray:
    """Collect a layer's weights into a dense tensor indexed by output, `i` and `j`.

    The embedding dimension bounds the size of the tensor.
    """
    terms = (
        weights.filter(col("layer") == layer_name)
        .groupBy("out_no", "i", "j")
        .sum("weight")
    )
    outputs, i, j, values = zip(*terms.collect())
    tensor = np.zeros((max(outputs) + 1, input_dim + 1, input_dim + 1))
    tensor[outputs, i, j] = values
    return tensor


def _apply_layer(tensor: np.ndarray, *inputs: np.ndarray) -> np.ndarray:
    x = np.hstack([np.ones((len(inputs[0]), 1)), *inputs])
    return np.einsum("oni,ni->no", x @ tensor, x)


def _classify_batches(
    batches: Iterable[pa.RecordBatch], compose: np.ndarray, classify: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TREE_BATCH_SIZE):
            chunk = batch.slice(start, _TREE_BATCH_SIZE)
            # Each node overwrites the vector of its leftmost leaf, which is no longer needed.
            vectors = np.array(chunk["leaves"].flatten().flatten()).reshape(
                -1, len(compose)
            )
            valid_rows, roots, merges_by_height = _build_merge_schedule(
                chunk["shape"].to_pylist()
            )
            for height in sorted(merges_by_height):
                left, right = np.array(merges_by_height[height]).T
                vectors[left] = np.tanh(
                    _apply_layer(compose, vectors[left], vectors[right])
                )
            if valid_rows:
                logits = _apply_layer(classify, vectors[roots])
                exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
                cls = logits.argmax(axis=1).astype(np.int32)
                probability = 1 / exp_logits.sum(axis=1)
                columns = [chunk["id"].take(valid_rows), cls, probability]
                yield pa.record_batch(columns, names=["id", "cls", "probability"])


def _build_merge_schedule(
    shapes: list[str],
) -> tuple[list[int], list[int], dict[int, list[tuple[int, int]]]]:
    """Return the row and root indices of well-formed trees, and the pairs to merge by height."""
    valid_rows = []
    roots = []
    merges_by_height = defaultdict(list)
    leaf_index = 0
    for row_index, shape in enumerate(shapes):
        stack = []
        for symbol in shape:
            stack.append((leaf_index, 0) if symbol == "w" else symbol)
            leaf_index += symbol == "w"
            match stack[-5:]:
                case ["(", (left, left_height), " ", (right, right_height), ")"]:
                    height = max(left_height, right_height) + 1
                    merges_by_height[height].append((left, right))
                    stack[-5:] = [(left, height)]
        match stack:
            case [(root, _)]:
                valid_rows.append(row_index)
                roots.append(root)
    return valid_rows, roots, merges_by_height
