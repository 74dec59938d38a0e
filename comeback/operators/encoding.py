"""Feature encoders that output plain columns, for inspection and for models outside MLlib.

The encoders follow the same rules as the stages in the boosted model's pipeline. Each is fitted
with one aggregation, stores a few values per feature, and is applied without a shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.operators.features import FEATURES, unpivot_features
from comeback.operators.metrics import label_counts

MAX_CATEGORIES = 4


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Build the ``features`` column: an array of doubles with the feature names as metadata."""
    values = F.array(*[F.col(name).cast("double") for name in features])
    return values.alias("features", metadata={"feature_names": list(features)})


@dataclass(frozen=True)
class LabelIndex:
    """Frequency-ordered label encoding, where ``labels[i]`` is the label for class index ``i``."""

    labels: tuple[int, int]

    @classmethod
    def fit(cls, rows: DataFrame) -> Self:
        """Assign index 0 to the most frequent label, or to label 0 on a tie."""
        counts = rows.agg(*label_counts()).first()
        return cls((1, 0) if counts.positives > counts.negatives else (0, 1))

    def index(self) -> Column:
        """Build the ``indexed_label`` column, with the index-to-label mapping as metadata."""
        class_index = (F.col("label") == self.labels[1]).cast("int")
        return class_index.alias(
            "indexed_label", metadata={"labels": list(self.labels)}
        )

    def label_of(self, class_index: Column) -> Column:
        """Map a class index back to its original label."""
        return F.get(F.lit(list(self.labels)), class_index.cast("int"))


@dataclass(frozen=True)
class FeatureRanges:
    """Per-feature minimum and maximum for min-max scaling to [0, 1]."""

    ranges: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str] = FEATURES) -> Self:
        """Compute the minimum and maximum of each feature in ``rows``."""
        bounds = rows.agg(
            *[F.array(F.min(name), F.max(name)) for name in features]
        ).first()
        return cls({name: tuple(min_max) for name, min_max in zip(features, bounds)})

    def scale(self, rows: DataFrame) -> DataFrame:
        """Replace features with their scaled values, unclipped. Constant features become 0.5."""
        scaled_cols = {
            name: (
                F.lit(0.5)
                if low == high
                else (F.col(name) - float(low)) / float(high - low)
            )
            for name, (low, high) in self.ranges.items()
        }
        return rows.withColumns(scaled_cols)


@dataclass(frozen=True)
class FeatureCategories:
    """Distinct values of each low-cardinality feature, ordered by category index."""

    features: Sequence[str]
    categories: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str] = FEATURES,
        max_categories: int = MAX_CATEGORIES,
    ) -> Self:
        """Find the features with at most ``max_categories`` distinct values. Categories are
        ordered with 0 first, then ascending.
        """
        # max_categories + 1 values prove a feature is continuous, so no task needs to emit more.
        value_rank = F.row_number().over(Window.partitionBy("feature").orderBy("value"))
        ranked_df = (
            unpivot_features(rows, [], features)
            .distinct()
            .withColumn("place", value_rank)
        )
        smallest_values = {name: [] for name in features}
        for row in ranked_df.filter(F.col("place") <= max_categories + 1).collect():
            smallest_values[row.feature].append(row.value)
        categories = {
            name: sorted(values, key=lambda value: (value != 0, value))
            for name, values in smallest_values.items()
            if len(values) <= max_categories
        }
        return cls(tuple(features), categories)

    def index(self, rows: DataFrame) -> DataFrame:
        """Replace categorical values with their indices. Unseen values share the next index."""
        indexed_cols = {}
        for name, values in self.categories.items():
            cases = [
                F.when(F.col(name) == value, idx) for idx, value in enumerate(values)
            ]
            indexed_cols[name] = F.coalesce(*cases, F.lit(len(values))).cast("double")
        return rows.withColumns(indexed_cols)

    def listing(self, rows: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return the indexed rows in long format, with an ``is_categorical`` flag per feature."""
        return unpivot_features(self.index(rows), id_cols, self.features).select(
            *id_cols,
            "feature",
            F.col("feature").isin(list(self.categories)).alias("is_categorical"),
            F.col("value").alias("indexed_value"),
        )
