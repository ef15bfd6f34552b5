"""Random forest trained with MLlib and compiled to a plain SQL expression for scoring."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import double_literal


class Split(NamedTuple):
    """A decision tree node. Values <= ``threshold`` follow ``low``; leaves are labels, 0 or 1."""

    feature: int
    threshold: float
    low: "Split | int"
    high: "Split | int"


def _parse_tree(lines: Iterator[str]) -> Split | int:
    """Parse a tree from the lines of its MLlib debug string, starting at the root."""
    line = next(lines)
    if leaf := re.fullmatch(r"\s*Predict: (\S+)", line):
        return int(float(leaf[1]))
    feature, threshold = re.fullmatch(
        r"\s*If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    low = _parse_tree(lines)
    next(lines)
    return Split(int(feature), float(threshold), low, _parse_tree(lines))


def _tree_sql(tree: Split | int, features_column: str) -> str:
    if not isinstance(tree, Split):
        return str(tree)
    condition = f"{features_column}[{tree.feature}] <= {double_literal(tree.threshold)}"
    return f"if({condition}, {_tree_sql(tree.low, features_column)}, {_tree_sql(tree.high, features_column)})"


@dataclass(frozen=True)
class Forest:
    trees: Sequence[Split | int]

    def vote_sql(self, features_column: str) -> str:
        """Return SQL for the fraction of trees that predict 1 for the given array column."""
        votes = " + ".join(_tree_sql(tree, features_column) for tree in self.trees)
        return f"({votes}) / {len(self.trees)}"


def fit_forest(
    examples: DataFrame, max_examples: int, n_trees: int, max_depth: int, seed: int = 0
) -> Forest:
    """Fit a random forest on a ``features`` array column and a boolean ``label`` column.

    At most ``max_examples`` distinct rows are used. They are sampled and ordered by hash, so the
    model is independent of input partitioning. With no examples, the forest always predicts 1.
    """
    deduplicated = (
        examples.filter("label IS NOT NULL").select("features", "label").distinct()
    )
    sampled = deduplicated.orderBy(F.xxhash64("features", "label")).limit(max_examples)
    training_data = sampled.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("label").cast("double"),
    ).persist()
    try:
        if not training_data.count():
            return Forest([1])
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=seed
        )
        trees = classifier.fit(training_data).trees
    finally:
        training_data.unpersist()
    return Forest(
        [_parse_tree(iter(tree.toDebugString.splitlines()[1:])) for tree in trees]
    )
