"""Tests that train/test splits are unbiased and deterministic, and encodings match MLlib."""

import pytest
from pyspark.ml.feature import MinMaxScaler, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from comeback.operators import splits
from comeback.operators.encoding import (
    FeatureCategories,
    FeatureRanges,
    LabelIndex,
    feature_array,
)
from comeback.queries import model_input
from comeback.sources.literals import create_small_df
from tests.support import (
    assert_same_rows,
    group_rows_by,
    is_fair_split,
    expected_snapshot_rows,
)

FEATURE_NAMES = ["few", "many", "constant"]
SCHEMA = ", ".join(f"{name} double" for name in FEATURE_NAMES)
FIT_ROWS = [(5, 1, 7), (0, 2, 7), (-2, 3, 7), (5, 4, 7), (1, 9, 7)]
TRANSFORM_ROWS = [*FIT_ROWS, (3, -7, 8), (0, 99, 7)]


def assert_covers_training_set(rows, data_dir):
    expected = [
        (row.snapshot_month, row.customer_id, row.label)
        for row in expected_snapshot_rows(data_dir)
    ]
    assert_same_rows([row[:3] for row in rows], expected)


def test_row_split_ratio_holds_per_month_and_label(spark, any_dir):
    rows = model_input.train_test_split(spark, any_dir).collect()
    assert_covers_training_set(rows, any_dir)
    groups = [
        rows,
        *group_rows_by(rows, "snapshot_month").values(),
        *group_rows_by(rows, "label").values(),
    ]
    assert all(map(is_fair_split, groups))
    assert any(
        len(group_rows_by(customer_rows, "split")) == 2
        for customer_rows in group_rows_by(rows, "customer_id").values()
    )


def test_customer_holdout_assigns_each_customer_to_one_split(spark, any_dir):
    rows = model_input.customer_holdout_split(spark, any_dir).collect()
    assert_covers_training_set(rows, any_dir)
    by_customer = group_rows_by(rows, "customer_id")
    assert all(
        len(group_rows_by(customer_rows, "split")) == 1
        for customer_rows in by_customer.values()
    )
    first_rows = [by_customer[customer][0] for customer in sorted(by_customer)]
    midpoint = len(first_rows) // 2
    assert all(
        map(is_fair_split, [first_rows, first_rows[:midpoint], first_rows[midpoint:]])
    )


@pytest.mark.parametrize("split", [splits.split_rows, splits.split_customers])
def test_split_assignment_depends_only_on_key_and_seed(spark, split):
    rows = spark.range(400).selectExpr(
        "'2011-05' AS snapshot_month", "id AS customer_id"
    )
    subset_df = rows.filter("customer_id < 100")
    assignments = set(split(subset_df).collect())
    assert assignments <= set(split(rows.repartition(5)).collect())
    assert assignments != set(split(subset_df, seed=1).collect())


def test_rejects_invalid_split_parameters(spark):
    with pytest.raises(ValueError, match="within 0..1"):
        splits.split_rows(spark.range(1), test_share=30)
    with pytest.raises(ValueError, match="two folds"):
        splits.with_folds(spark.range(1), 1)


def encode_with_mllib(estimator, fit_df, transform_df):
    assemble = VectorAssembler(inputCols=FEATURE_NAMES, outputCol="vector").transform
    model = (
        estimator.setInputCol("vector").setOutputCol("encoded").fit(assemble(fit_df))
    )
    return model.transform(assemble(transform_df)).select(
        vector_to_array(F.col("encoded"))
    )


def test_scaling_matches_mllib(spark):
    fit_df = create_small_df(spark, FIT_ROWS, SCHEMA)
    transform_df = create_small_df(spark, TRANSFORM_ROWS, SCHEMA)
    scaled_df = (
        FeatureRanges.fit(fit_df, FEATURE_NAMES)
        .scale(transform_df)
        .select(feature_array(FEATURE_NAMES))
    )
    assert_same_rows(scaled_df, encode_with_mllib(MinMaxScaler(), fit_df, transform_df))


def test_category_indexes_match_mllib(spark):
    fit_df = create_small_df(spark, FIT_ROWS, SCHEMA)
    transform_df = create_small_df(spark, TRANSFORM_ROWS, SCHEMA)
    indexed_df = (
        FeatureCategories.fit(fit_df, FEATURE_NAMES)
        .index(transform_df)
        .select(feature_array(FEATURE_NAMES))
    )
    indexer = VectorIndexer(maxCategories=4, handleInvalid="keep")
    assert_same_rows(indexed_df, encode_with_mllib(indexer, fit_df, transform_df))
    assert indexed_df.schema["features"].metadata == {"feature_names": FEATURE_NAMES}


@pytest.mark.parametrize(
    ("labels", "first"), [([0, 0, 1], 0), ([1, 0], 0), ([1, 1, 0], 1)]
)
def test_label_index_orders_by_frequency_and_round_trips(spark, labels, first):
    rows = create_small_df(spark, [[label] for label in labels], "label int")
    label_index = LabelIndex.fit(rows)
    indexed_df = rows.select("label", label_index.index())
    decoded_df = indexed_df.select("*", label_index.label_of(F.col("indexed_label")))
    assert_same_rows(
        decoded_df, [(label, int(label != first), label) for label in labels]
    )
