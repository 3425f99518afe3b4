"""A random forest trained with Spark ML and evaluated as a plain SQL expression.

The expression can score array elements in place, which avoids exploding findings into rows and
aggregating them again.
"""

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    from_json,
    lit,
    reduce,
    sort_array,
    to_json,
    when,
)

from epitally.sources.workspace import new_run_folder

_TREES = "array<array<struct<feature: int, cut: double, left: int, right: int, vote: double>>>"


@dataclass(frozen=True)
class Forest:
    """Trees serialized as JSON node lists, root first. Both children of a leaf point to itself."""

    trees_json: str
    depth: int

    @classmethod
    def fit(cls, examples: DataFrame, n_trees: int, depth: int, seed: int) -> "Forest":
        """Train on rows with ``features`` (an array of doubles) and a boolean ``label``."""
        spark = examples.sparkSession
        train = examples.select(
            array_to_vector(col("features")).alias("features"),
            col("label").cast("double"),
        )
        folder = new_run_folder(spark, "forest")
        RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=seed).fit(
            train
        ).save(folder)
        nodes = (
            spark.read.parquet(f"{folder}/data")
            .select("treeID", "nodeData.*")
            .selectExpr(
                "treeID",
                """struct(
                    id,
                    greatest(split.featureIndex, 0) AS feature,
                    coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS cut,
                    if(leftChild < 0, id, leftChild) AS left,
                    if(rightChild < 0, id, rightChild) AS right,
                    prediction AS vote) AS node""",
            )
        )
        by_tree = nodes.groupBy("treeID").agg(
            sort_array(collect_list("node")).alias("nodes")
        )
        return cls(
            by_tree.agg(to_json(sort_array(collect_list("nodes")))).first()[0], depth
        )

    def votes(self, features: Column) -> Column:
        """Return the fraction of trees that predict true for a feature array."""

        def predict_tree(nodes: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = features[node["feature"]] <= node["cut"]
                return nodes[when(goes_left, node["left"]).otherwise(node["right"])]

            return reduce(array_repeat(lit(0), self.depth), nodes[0], descend)["vote"]

        trees = from_json(lit(self.trees_json), _TREES)
        total = reduce(trees, lit(0.0), lambda acc, nodes: acc + predict_tree(nodes))
        return total / len(json.loads(self.trees_json))
