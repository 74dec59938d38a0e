"""Tests that each join returns the same rows with broadcast and shuffle strategies."""

import pytest

from comeback.operators import joins
from comeback.sources.literals import create_small_df
from tests.support import assert_same_rows, largest_task_share, physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def lines(spark):
    """Return skewed lines: customers 0 and 1 each have a third, and a few IDs are null."""
    customer_expr = (
        "CASE WHEN id % 3 < 2 THEN id % 3 WHEN id > 20 THEN id % 500 END AS customer_id"
    )
    return spark.range(0, 6000, numPartitions=8).selectExpr(customer_expr, "id")


@pytest.fixture(params=["broadcast", "shuffled"])
def join_method(request, spark, as_if_large):
    """Configure a broadcast join, or a shuffle join with skew thresholds this data exceeds."""
    settings = {
        "broadcast": {"spark.sql.autoBroadcastJoinThreshold": "10m"},
        "shuffled": {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        },
    }[request.param]
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield request.param
    for key, value in original_settings.items():
        spark.conf.set(key, value)


def test_semi_and_anti_joins_split_lines_without_skew(spark, lines, join_method):
    even_ids = range(0, 600, 2)
    customers_df = create_small_df(
        spark, [[key] for key in (*even_ids, *even_ids, None)], "customer_id bigint"
    )
    matched_df = joins.semi_join_customers(lines, customers_df.distinct())
    unmatched_df = joins.anti_join_customers(lines, customers_df)
    rows = lines.collect()
    assert_same_rows(matched_df, [row for row in rows if row.customer_id in even_ids])
    assert_same_rows(
        unmatched_df, [row for row in rows if row.customer_id not in even_ids]
    )
    for plan in map(physical_plan, (matched_df, unmatched_df)):
        assert ("Broadcast" if join_method == "broadcast" else "skew=true") in plan
    # Spark measures skew in bytes, so count full rows rather than only the join key.
    for df in (matched_df, unmatched_df):
        partition_sizes = df.rdd.glom().map(len).collect()
        assert max(partition_sizes) / sum(partition_sizes) < 0.2


@pytest.mark.parametrize("broadcast_bytes", [10, joins.BROADCAST_BYTES])
def test_low_cardinality_join_avoids_skew(spark, broadcast_bytes):
    df = spark.range(0, 800, numPartitions=8).selectExpr(
        "id AS customer_id", "5 AS month"
    )
    periods = [(5, "spring"), (5, "year"), (7, "year")]
    lookup_df = create_small_df(spark, periods, "month int, name string")
    joined_df = joins.join_on_low_cardinality_key(
        df, lookup_df, "month", broadcast_bytes
    )
    assert ("Broadcast" in physical_plan(joined_df)) == (
        broadcast_bytes == joins.BROADCAST_BYTES
    )
    expected = [
        (5, customer, name) for customer in range(800) for name in ("spring", "year")
    ]
    assert_same_rows(joined_df, expected)
    assert largest_task_share(joined_df) < 0.6


@pytest.mark.parametrize("broadcast_keys", [10, joins.BROADCAST_KEYS])
def test_finds_existing_keys_with_and_without_broadcast(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    incoming_df = create_small_df(
        spark, [[key] for key in [*range(300, 600)] * 2], "id int"
    )
    existing_df = joins.filter_by_keys(spark.range(-500, 500), incoming_df)
    assert ("Broadcast" in physical_plan(existing_df)) == (broadcast_keys > 600)
    assert_same_rows(existing_df, spark.range(300, 500))
    assert_same_rows(
        joins.select_new_rows(incoming_df, existing_df, ["id"]), spark.range(500, 600)
    )
