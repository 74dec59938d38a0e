"""Model input preprocessing: train/test splits, vector assembly, scaling and indexing."""

from pyspark.sql import DataFrame, SparkSession

from comeback.operators.encoding import (
    FeatureCategories,
    FeatureRanges,
    LabelIndex,
    feature_array,
)
from comeback.operators.features import (
    FEATURES,
    filter_snapshots,
    labelled_spend,
    build_training_set,
)
from comeback.operators.snapshots import ROW_KEY
from comeback.operators.splits import split_customers, split_rows
from comeback.queries import sql_parts as sql
from comeback.queries.inputs import (
    MODEL_MONTHS,
    SCORING_MONTH,
    TRAINING_MONTHS,
    read_ledger,
    build_training_rows,
)
from comeback.sources.workspace import checkpoint

# Customer histories are short in these months, so some features have low cardinality.
EARLY_MONTHS = ("2010-03", "2010-04")


def _build_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_spend(read_ledger(spark, data_dir), TRAINING_MONTHS).select(
        *ROW_KEY, "label"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a reproducible random 70:30 train/test split to the training rows."""
    return split_rows(_build_labels(spark, data_dir))


def customer_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training rows 70:30 by customer, so no customer is in both train and test."""
    return split_customers(_build_labels(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector and a reversible label index for each training row."""
    train_df = checkpoint(build_training_rows(spark, data_dir))
    return train_df.select(
        *ROW_KEY, feature_array(), "label", LabelIndex.fit(train_df).index()
    )


FEATURE_VECTORS_SQL = f"""
SELECT snapshot_month, customer_id, [{", ".join(FEATURES)}]::DOUBLE[] AS features, label,
       CASE WHEN avg(label) OVER () > 0.5 THEN 1 - label ELSE label END AS indexed_label
FROM {sql.labelled_rows()}"""


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the training and scoring months using ranges fitted on the training months."""
    features_df = checkpoint(
        build_training_set(read_ledger(spark, data_dir), MODEL_MONTHS)
    )
    return FeatureRanges.fit(filter_snapshots(features_df, TRAINING_MONTHS)).scale(
        features_df
    )


def _min_max_scale_sql(name: str) -> str:
    min_expr, max_expr = (
        f"{agg}({name}) FILTER (fitted) OVER ()" for agg in ("min", "max")
    )
    return f"coalesce(({name} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0.5) AS {name}"


SCALED_FEATURES_SQL = f"""
SELECT snapshot_month, customer_id, {", ".join(map(_min_max_scale_sql, FEATURES))}, label
FROM (SELECT *, snapshot_month < '{SCORING_MONTH}' AS fitted
      FROM {sql.labelled_rows(sql.snapshots(MODEL_MONTHS))})"""


def categorical_feature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index low-cardinality features in both early months, fitting on the first month only."""
    features_df = checkpoint(
        build_training_set(read_ledger(spark, data_dir), EARLY_MONTHS)
    )
    return FeatureCategories.fit(
        filter_snapshots(features_df, EARLY_MONTHS[:1])
    ).listing(features_df, ROW_KEY)


INDEXED_FEATURES_SQL = f"""
WITH cells AS {sql.unpivot_features(sql.labelled_rows(sql.snapshots(EARLY_MONTHS)))},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value <> 0, value) - 1 AS category
    FROM (SELECT DISTINCT feature, value FROM cells WHERE snapshot_month = '{EARLY_MONTHS[0]}')),
sizes AS (SELECT feature, count(*) AS categories FROM numbered GROUP BY 1)
SELECT snapshot_month, customer_id, feature, coalesce(categories, 0) <= 4 AS is_categorical,
       if(is_categorical, coalesce(category, categories, 0), value) AS indexed_value
FROM cells LEFT JOIN sizes USING (feature) LEFT JOIN numbered USING (feature, value)"""
