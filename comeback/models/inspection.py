"""Model inspection: feature importances, tree rules and feature contributions as DataFrames."""

import json
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.models.classifiers import Classifier
from comeback.operators.encoding import feature_array
from comeback.sources.literals import create_small_df
from comeback.sources.workspace import materialize_as_parquet

# MLlib's debug string lists nodes in preorder: an "If" line per split, a "Predict" line per leaf.
_NODE_LINE = re.compile(
    r"^\s*(?:If \(feature (\d+) (\S+) (\S+)\)|Predict: (.*))$", re.MULTILINE
)
_NODE_SCHEMA = "tree_no int, node_id int, feature string, threshold double"


def get_feature_importances(
    spark: SparkSession, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Rank each model's features by descending ``importance``, which sums to 1 per model."""
    rows = []
    for model_name, classifier in classifiers.items():
        ranked = sorted(classifier.importances().items(), key=lambda item: -item[1])
        rows += [
            (model_name, feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, 1)
        ]
    schema = "model string, feature string, importance double, importance_rank int"
    return create_small_df(spark, rows, schema)


class _Node(NamedTuple):
    """A node parsed from MLlib's debug string. The root is 1; node n has children 2n and 2n + 1."""

    node_id: int
    feature_index: str
    comparison: str
    threshold: str
    prediction: str


def _parse_tree_nodes(debug_string: str) -> Iterator[_Node]:
    pending_ids = [1]
    for fields in _NODE_LINE.findall(debug_string):
        yield (node := _Node(pending_ids.pop(), *fields))
        if node.feature_index:
            pending_ids += [2 * node.node_id + 1, 2 * node.node_id]


def _iter_forest_nodes(
    forest: Classifier,
) -> Iterator[tuple[int, int, str | None, float | None]]:
    """Yield ``(tree_no, node_id, feature, threshold)`` for each tree's nodes in preorder."""
    for tree_no, tree in enumerate(forest.ensemble.trees, 1):
        for node_id, feature_index, comparison, threshold, _ in _parse_tree_nodes(
            tree.toDebugString
        ):
            if not feature_index:
                yield tree_no, node_id, None, None
            elif comparison == "<=":
                yield tree_no, node_id, forest.features[int(feature_index)], float(
                    threshold
                )
            else:
                raise ValueError(
                    "only trees that split on thresholds can be laid out as rules"
                )


def _with_leaf_indices(classifier: Classifier, rows: DataFrame) -> DataFrame:
    """Add ``_leaves``: for each tree, the preorder index of the leaf that the row reaches."""
    leaves_df = (
        classifier.ensemble.copy()
        .setLeafCol("_leaves")
        .transform(classifier.encode(rows))
    )
    leaf_indices = vector_to_array(F.col("_leaves")).cast("array<int>").alias("_leaves")
    return leaves_df.select(*rows.columns, leaf_indices)


def extract_forest_rules(forest: Classifier, rows: DataFrame) -> DataFrame:
    """Return every node of a random forest, with its row count and positive count over ``rows``.

    Rows with ``feature`` at most ``threshold`` go from node n to 2n, the others to 2n + 1. Rows are
    counted once per leaf, and the leaf counts are rolled up to their ancestors.
    """
    nodes = list(_iter_forest_nodes(forest))
    leaves_by_tree = {}
    for tree_no, node_id, feature, _ in nodes:
        if feature is None:
            leaves_by_tree.setdefault(tree_no, []).append(node_id)
    nodes_by_key = {node[:2]: node for node in nodes}
    paths = [
        (*nodes_by_key[tree_no, leaf_id >> levels_up], leaf_index)
        for tree_no, leaf_ids in leaves_by_tree.items()
        for leaf_index, leaf_id in enumerate(leaf_ids)
        for levels_up in range(leaf_id.bit_length())
    ]
    paths = create_small_df(rows.sparkSession, paths, f"{_NODE_SCHEMA}, leaf int")

    leaf_counts_df = (
        _with_leaf_indices(forest, rows)
        .select("label", F.posexplode("_leaves").alias("tree", "leaf"))
        .groupBy((F.col("tree") + 1).alias("tree_no"), "leaf")
        .agg(F.count("*").alias("row_count"), F.sum("label").alias("positives"))
    )
    path_counts_df = paths.join(leaf_counts_df, ["tree_no", "leaf"], "left")
    return path_counts_df.groupBy("tree_no", "node_id", "feature", "threshold").agg(
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.zeroifnull(F.sum("positives")).alias("positives"),
    )


def compute_feature_contributions(
    boosted_model: Classifier, rows: DataFrame
) -> DataFrame:
    """Compute each feature's ``contribution`` to the boosted model's log-odds, per customer.

    A node's value is the mean output of its tree over the ``rows`` that reach it. Each split on a
    customer's decision path changes that value, and the change is attributed to the split's
    feature. ``base_log_odds`` is therefore the mean over all customers, and adding a customer's
    contributions to it gives exactly the log-odds of their ``probability``. ``reason_rank`` ranks
    the contributions by descending magnitude, starting at 1.

    Only per-leaf row counts are collected to the driver, and customer rows are never shuffled.
    """
    features = boosted_model.features
    ensemble = boosted_model.ensemble
    leaves_df = _with_leaf_indices(
        boosted_model, boosted_model.score(rows.select("customer_id", *features))
    )
    leaves_df = materialize_as_parquet(leaves_df, "routed-customers")
    leaf_count_rows = (
        leaves_df.select(F.posexplode("_leaves"))
        .groupBy("pos", "col")
        .count()
        .collect()
    )
    base_log_odds, tree_contributions = 0.0, []
    for tree_index, (tree, weight) in enumerate(
        zip(ensemble.trees, ensemble.treeWeights)
    ):
        leaf_counts = {
            leaf_index: count
            for pos, leaf_index, count in leaf_count_rows
            if pos == tree_index
        }
        # MLlib's margin is half the log-odds.
        mean, leaf_contributions = _compute_leaf_contributions(
            tree.toDebugString, leaf_counts, 2 * weight, len(features)
        )
        base_log_odds += mean
        tree_contributions.append(leaf_contributions)

    lookup = F.from_json(
        F.lit(json.dumps(tree_contributions)), "array<array<array<double>>>"
    )
    path_contributions = [
        lookup[tree][F.col("_leaves")[tree]] for tree in range(len(tree_contributions))
    ]
    contributions = [
        sum(path[index] for path in path_contributions)
        for index in range(len(features))
    ]
    contributions_df = leaves_df.withColumns(
        {
            "feature": F.lit(list(features)),
            "value": feature_array(features),
            "contribution": F.array(*contributions),
        }
    ).withColumn("order", F.transform("contribution", lambda x: -F.abs(x)))
    ranked = F.posexplode(
        F.sort_array(F.arrays_zip("order", "feature", "value", "contribution"))
    )
    return contributions_df.select(
        "customer_id", "probability", ranked.alias("place", "reason")
    ).select(
        "customer_id",
        "probability",
        F.lit(base_log_odds).alias("base_log_odds"),
        *[f"reason.{name}" for name in ("feature", "value", "contribution")],
        (F.col("place") + 1).alias("reason_rank"),
    )


def _compute_leaf_contributions(
    debug_string: str, leaf_counts: Mapping[int, int], scale: float, num_features: int
) -> tuple[float, list[list[float]]]:
    """Return a tree's mean output and the feature contributions along each reached leaf's path."""
    nodes = {node.node_id: node for node in _parse_tree_nodes(debug_string)}
    leaves = [node for node in nodes.values() if not node.feature_index]
    paths = [
        [leaf.node_id >> levels_up for levels_up in range(leaf.node_id.bit_length())]
        for leaf in leaves
    ]
    node_counts, node_sums = Counter(), Counter()
    for leaf_index, count in sorted(leaf_counts.items()):
        node_counts.update(dict.fromkeys(paths[leaf_index], count))
        node_sums.update(
            dict.fromkeys(
                paths[leaf_index], count * scale * float(leaves[leaf_index].prediction)
            )
        )
    means = {
        node_id: node_sums[node_id] / row_count
        for node_id, row_count in node_counts.items()
    }
    contributions = [[0.0] * num_features for _ in leaves]
    for leaf_index in leaf_counts:
        for child, parent in pairwise(paths[leaf_index]):
            contributions[leaf_index][int(nodes[parent].feature_index)] += (
                means[child] - means[parent]
            )
    return means.get(1, 0.0), contributions
