"""Train a random forest with Spark ML and compile it to a single SQL expression."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row

from staylens.workspace import new_work_folder


def train_forest(
    examples: DataFrame, feature_cols: Sequence[str], num_trees: int, max_depth: int
) -> str:
    """Train on the numeric ``feature_cols`` and return a SQL expression for the probability that ``label`` is 1.

    The expression runs in a scan's generated code and can be stored as plain text. It is 0.5 if ``examples`` is empty.
    """
    if examples.isEmpty():
        return "0.5D"
    spark = examples.sparkSession
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)
    model = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=0).fit(
        vectors
    )
    model_dir = new_work_folder(spark, "forest")
    model.save(model_dir)

    nodes: dict[int, dict[int, Row]] = defaultdict(dict)
    # The collect is bounded: each tree has fewer than 2**(max_depth + 1) nodes.
    for tree_id, node in (
        spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData").collect()
    ):
        nodes[tree_id][node.id] = node
    return f"({' + '.join(_subtree_to_sql(nodes[tree_id], 0, feature_cols) for tree_id in sorted(nodes))}) / {num_trees}"


def _subtree_to_sql(
    nodes: dict[int, Row], node_id: int, feature_cols: Sequence[str]
) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        return f"{sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)!r}D"
    condition = f"`{feature_cols[node.split.featureIndex]}` <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    return f"if({condition}, {_subtree_to_sql(nodes, node.leftChild, feature_cols)}, {_subtree_to_sql(nodes, node.rightChild, feature_cols)})"
