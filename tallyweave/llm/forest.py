"""Train a random forest with Spark ML and compile it to a SQL expression for inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tallyweave.scratch import stage


def train_forest(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    path: str,
    max_examples: int = 100_000,
    num_trees: int = 30,
    max_depth: int = 8,
) -> None:
    """Train a random forest on numeric `features` and a boolean `label`, and save it to `path`.

    At most `max_examples` rows are sampled by a hash of all columns, so training is deterministic.
    Rows with a null label or feature are dropped. Both classes must be present, and `path` must
    not already exist.
    """
    sample = stage(
        examples.dropna(subset=[label, *features])
        .orderBy(xxhash64(*examples.columns))
        .limit(max_examples)
        .select(*features, col(label).cast("double")),
        labels=F.max(label) - F.min(label) + 1,
    )
    if sample.metrics["labels"] != 2:
        raise ValueError(
            f"training needs rows where {label} is true and rows where it is false"
        )
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(sample.rows)
    classifier = RandomForestClassifier(
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    classifier.fit(train_df).write().save(path)
    sample.release()


@dataclass(frozen=True)
class Forest:
    """A forest compiled to one nested `IF` per tree. `{row}` is the feature struct placeholder."""

    trees: tuple[str, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: Sequence[str]) -> Forest:
        """Load a saved model. Its depth and tree count bound the nodes collected to the driver."""
        node_rows = (
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
        )
        nodes = {(tree_id, node.id): node for tree_id, node in node_rows}

        def compile_node(tree_id: int, node_id: int) -> str:
            node = nodes[tree_id, node_id]
            if node.leftChild < 0:
                return f"{node.impurityStats[1] / sum(node.impurityStats)!r}D"
            feature_idx, (threshold,) = (
                node.split.featureIndex,
                node.split.leftCategoriesOrThreshold,
            )
            left_sql = compile_node(tree_id, node.leftChild)
            right_sql = compile_node(tree_id, node.rightChild)
            return f"IF({{row}}.{features[feature_idx]} <= {threshold!r}D, {left_sql}, {right_sql})"

        return cls(
            tuple(
                compile_node(tree_id, 0)
                for tree_id in sorted({tree_id for tree_id, _ in nodes})
            )
        )

    def probability_sql(self, row: str) -> str:
        """Return SQL for the positive-class probability, given SQL for a feature struct in `row`."""
        return f"({' + '.join(self.trees)}) / {len(self.trees)}".format(row=row)
