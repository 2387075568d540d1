"""Jaccard set similarity joins that avoid an all-pairs comparison.

A sets table has a 64-bit `id` and `elements`, a sorted array with no duplicates or nulls. A links
table has `src`, `dst`, `common` (intersection size) and `combined` (union size).
"""

from tallyweave.operators.similarity.set_graph import SimilarityGraph

__all__ = ["SimilarityGraph"]
