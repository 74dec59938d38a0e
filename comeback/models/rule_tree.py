"""A small, deterministic decision tree, returned as human-readable rules.

MLlib picks its thresholds from a sample. Here every value of every feature is a candidate: each
level takes one running total over the distinct values in all active nodes.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from comeback.operators.features import FEATURES, unpivot_features
from comeback.operators.metrics import LABEL_COUNTS, label_counts, sum_label_counts
from comeback.operators.ordering import with_running_totals
from comeback.sources.literals import create_small_df
from comeback.sources.workspace import checkpoint

RULE_SCHEMA = (
    "node_id int, row_count bigint, positives bigint, feature string, threshold double"
)

# Gains are computed as doubles and accurate to within five ULPs, so the optimal split is
# guaranteed to be among this many highest distinct gains.
_TOP_GAIN_COUNT = 16


@dataclass
class _Node:
    node_id: int
    row_count: int
    positives: int
    feature: str | None = None
    threshold: float | None = None

    @property
    def cost(self) -> Fraction:
        return Fraction(
            self.positives * (self.row_count - self.positives), self.row_count or 1
        )

    def children(self, split: Row) -> tuple["_Node", "_Node"]:
        left = _Node(2 * self.node_id, split.row_count, split.positives)
        right_counts = (
            self.row_count - left.row_count,
            self.positives - left.positives,
        )
        return left, _Node(2 * self.node_id + 1, *right_counts)


def _find_candidate_splits(
    rows: DataFrame, features: Sequence[str]
) -> dict[int, list[Row]]:
    """Return the highest-gain splits for each node, with the counts of their left child."""
    values_df = unpivot_features(rows, ["node_id", *LABEL_COUNTS], features)
    counts_df = values_df.groupBy("node_id", "feature", "value").agg(
        *sum_label_counts()
    )
    left_positives = F.col("running_positives").cast("decimal(18,0)")
    left_negatives = F.col("running_negatives").cast("decimal(18,0)")
    left_count = F.col("running_positives") + F.col("running_negatives")
    right_count = F.col("all_positives") + F.col("all_negatives") - left_count
    # The cost reduction is imbalance^2 / (left_count * right_count * node size). The imbalance is
    # exact, and it is 0 for a split with no gain or an empty child.
    imbalance = left_positives * F.col("all_negatives") - left_negatives * F.col(
        "all_positives"
    )
    gain = F.try_divide(
        F.pow(imbalance.cast("double"), 2), left_count.cast("double") * right_count
    )
    candidates_df = with_running_totals(
        counts_df, LABEL_COUNTS, ["value"], ["node_id", "feature"]
    ).select(
        "node_id",
        "feature",
        F.col("value").alias("threshold"),
        left_count.alias("row_count"),
        F.col("running_positives").alias("positives"),
        gain.alias("gain"),
    )
    # Spark applies the rank limit before the shuffle, so no task gets all of a node's candidates.
    gain_rank = F.dense_rank().over(
        Window.partitionBy("node_id").orderBy(F.desc("gain"))
    )
    ranked_df = candidates_df.filter("gain > 0").withColumn("place", gain_rank)
    # Splits with the same counts have the same cost, so keep only the one that wins the tie-break.
    rule = F.struct(
        F.array_position(F.lit([*features]), F.col("feature")), "feature", "threshold"
    )
    tied_splits = ranked_df.filter(f"place <= {_TOP_GAIN_COUNT}").groupBy(
        "node_id", "row_count", "positives"
    )
    splits_by_node = defaultdict(list)
    for split in (
        tied_splits.agg(F.min(rule).alias("rule")).select("*", "rule.*").collect()
    ):
        splits_by_node[split.node_id].append(split)
    return splits_by_node


def _select_best_split(
    node: _Node, splits: Sequence[Row], features: Sequence[str]
) -> Row:
    def sort_key(split: Row) -> tuple[Fraction, int, float]:
        cost = sum(child.cost for child in node.children(split))
        return cost, features.index(split.feature), split.threshold

    return min(splits, key=sort_key)


def fit_rule_tree(
    rows: DataFrame, max_depth: int = 3, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit the tree on labelled feature rows and return one row per node.

    Node 1 is the root. Rows with ``feature`` at most ``threshold`` go from node n to 2n, the others
    to 2n + 1. A node's cost is positives * negatives / rows. The split with the lowest total child
    cost is chosen; exact ties go to the earlier feature, then to the lower threshold.
    """
    # Inactive customers repeat the same row across snapshots; aggregate so each level reads it once.
    distinct_df = checkpoint(rows.groupBy(*features).agg(*label_counts()))
    root_counts = distinct_df.agg(*sum_label_counts()).first()
    nodes = {
        1: _Node(
            1, root_counts.positives + root_counts.negatives, root_counts.positives
        )
    }
    active_df = distinct_df.withColumn("node_id", F.lit(1))
    for _ in range(max_depth):
        child_id_cases = []
        for node_id, splits in _find_candidate_splits(active_df, features).items():
            node = nodes[node_id]
            split = _select_best_split(node, splits, features)
            node.feature, node.threshold = split.feature, split.threshold
            nodes |= {child.node_id: child for child in node.children(split)}
            goes_right = (F.col(split.feature) > split.threshold).cast("int")
            child_id_cases.append(
                F.when(F.col("node_id") == node_id, goes_right + 2 * node_id)
            )
        if not child_id_cases:
            break
        active_df = active_df.withColumn("node_id", F.coalesce(*child_id_cases)).dropna(
            subset="node_id"
        )
    tree_df = create_small_df(
        rows.sparkSession, sorted(map(astuple, nodes.values())), RULE_SCHEMA
    )
    return tree_df.select("node_id", "feature", "threshold", "row_count", "positives")
