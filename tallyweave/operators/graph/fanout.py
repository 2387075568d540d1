"""Pre-partitioned, cached edges for iterative message-passing algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyweave.operators.skew import SALT, HotKeys
from tallyweave.scratch import materialize_if_expensive
from tallyweave.sizing import fits_broadcast, get_shuffle_partitions


class PartitionedEdges:
    """Cached edges, partitioned and sorted by `src`, with hot keys salted.

    Each `send` then shuffles only the vertex values. The cache can be recomputed from its source
    if an executor is lost. Use as a context manager, and materialize results before exiting it.
    """

    def __init__(self, edges: DataFrame) -> None:
        edges = materialize_if_expensive(edges)
        self._hot = HotKeys.find(edges, ["src"])
        self._key = ["src", SALT] if self._hot else ["src"]
        salted = self._hot.split(edges, by=["dst"]) if self._hot else edges
        num_partitions = get_shuffle_partitions(edges.sparkSession)
        self._edges = salted.repartition(
            num_partitions, *self._key
        ).sortWithinPartitions(*self._key)

    def __enter__(self) -> PartitionedEdges:
        self._edges.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._edges.unpersist()

    def send(self, values: DataFrame) -> DataFrame:
        """Return the outgoing edges of the ids in `values`, joined with the source vertex's columns.

        If `values` is within the session's broadcast threshold, it is broadcast to avoid a shuffle.
        """
        values = values.withColumnRenamed("id", "src")
        if fits_broadcast(values):
            return self._edges.join(broadcast(values), "src").drop(SALT)
        if self._hot:
            values = self._hot.replicate(values)
        return self._edges.join(values.hint("merge"), self._key).drop(SALT)
