"""Scalability tests: scan pruning, task skew and shared checkpoint storage."""

import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from comeback.operators import joins
from comeback.operators.features import DISTINCT_COUNT_FEATURES, customer_features
from comeback.operators.ordering import with_range_ids, with_range_running_totals
from comeback.operators.preparation import union_feed_messages
from comeback.operators.totals import explode_distinct_count_values
from comeback.plans.training_tables import RefreshableTrainingSet
from comeback.queries import customers, lines, training
from comeback.queries.inputs import read_ledger
from comeback.sources import tables as stored_tables
from comeback.sources.workspace import (
    SHARED_FOLDER_CONF_KEY,
    checkpoint,
    get_shared_folder,
)
from comeback.streaming.customers import LiveFeatures, LiveLabels
from tests.support import (
    assert_same_rows,
    make_feed_df,
    largest_task_share,
    make_line,
    make_lines_df,
    physical_plan,
    count_rows_read,
    run_sql,
)

LEDGER_SCAN_PATTERN = r"invoice_lines\.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)"


@pytest.mark.parametrize(
    "query",
    [
        customers.month_buyers,
        lines.billing_period_totals,
        training.training_set,
        training.lookback_training_set,
        training.extended_features,
        training.snapshot_label_balance,
    ],
    ids=lambda query: query.__name__,
)
def test_ledger_is_scanned_at_most_twice_with_pushdown_and_column_pruning(
    spark, odd_dir, query
):
    plan = physical_plan(query(spark, odd_dir))
    scans = re.findall(LEDGER_SCAN_PATTERN, plan)
    assert 1 <= len(scans) == plan.count("invoice_lines.parquet") <= 2
    for pushed_filters, read_schema in scans:
        assert "LessThan(invoice_date" in pushed_filters
        assert "description" not in read_schema
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    "query", [customers.buyer_history, customers.non_buyer_history]
)
def test_history_query_reads_ledger_at_most_twice_at_scale(
    spark, sample_dir, as_if_large, query
):
    row_count = read_ledger(spark, sample_dir).count()
    assert (
        row_count
        <= count_rows_read(spark, lambda: query(spark, sample_dir).count())
        < 2.1 * row_count
    )


def test_refresh_reads_ledger_once(spark, sample_dir, tmp_path):
    ledger_df = read_ledger(spark, sample_dir)
    table = RefreshableTrainingSet(spark, str(tmp_path), ["2011-09"])
    table.open_with(ledger_df)
    assert count_rows_read(spark, lambda: table.open_with(ledger_df)) == 0
    feed_df = make_feed_df(spark, (1, make_line(1, "2011-03-01")))
    assert (
        count_rows_read(spark, lambda: table.refresh(ledger_df, feed_df))
        < 1.1 * ledger_df.count()
    )


@pytest.mark.parametrize("job_class", [LiveFeatures, LiveLabels])
def test_single_message_batch_reads_small_fraction_of_state(
    spark, sample_dir, tmp_path, job_class
):
    job = job_class(spark, str(tmp_path), "2011-12")
    job.open_with(read_ledger(spark, sample_dir))
    state_tables = [job.table, job.seen] if job_class is LiveFeatures else [job.table]
    top_customer_id = (
        read_ledger(spark, sample_dir).agg(F.mode("customer_id")).first()[0]
    )
    invoice_date = "2011-11-30" if job_class is LiveFeatures else "2011-12-01"
    batch_df = job.transform(
        make_feed_df(spark, (1, make_line(top_customer_id, invoice_date)))
    )
    rows_read = count_rows_read(spark, lambda: job.store(batch_df, "batch-0"))
    assert 0 < rows_read < 0.1 * sum(table.read().count() for table in state_tables)


def test_batch_too_large_to_broadcast_anti_joins_seen_values_once(
    spark, tmp_path, monkeypatch, as_if_large
):
    for module in (joins, stored_tables):
        monkeypatch.setattr(module, "BROADCAST_KEYS", 0, raising=False)
    known_line = make_line(1, "2011-01-05")
    new_line = make_line(1, "2011-02-05", "C2", "B")
    lines_with_nulls = [
        make_line(1, "2011-03-05", None, None),
        make_line(None, "2011-03-05"),
        make_line(2, None),
    ]
    initial_df = make_lines_df(spark, known_line)
    feed_df = make_feed_df(
        spark,
        (0, new_line),
        *enumerate([new_line, new_line, known_line, *lines_with_nulls]),
    )
    job = LiveFeatures(spark, str(tmp_path))
    job.open_with(initial_df)
    job.seen.append = Mock(wraps=job.seen.append)
    job.store(job.transform(feed_df), "batch-0")
    plan = physical_plan(job.seen.append.call_args.args[0])
    assert re.findall(r"Join type: (\w+)", plan) == ["LeftAnti"]
    assert_same_rows(
        job.result(), customer_features(union_feed_messages(initial_df, feed_df))
    )


def test_batch_is_cached_only_when_deduplicating_against_earlier_messages(
    spark, tmp_path
):
    sale = make_line(1, "2011-01-05")
    line_with_nulls = make_line(1, "2011-02-05", None, None, None, None)
    initial_df = make_lines_df(spark, sale)
    feed_df = make_feed_df(
        spark, (1, sale), (1, sale), (2, line_with_nulls), (3, make_line(None, None))
    )
    job = LiveFeatures(spark, str(tmp_path))
    job.open_with(initial_df)
    original_append = job.received.append
    cached_flags = []

    def spy_append(df, tag):
        cached_flags.append("InMemoryTableScan" in physical_plan(df))
        original_append(df, tag)

    job.received.append = spy_append
    for batch_id, batch_df in enumerate([feed_df, feed_df, make_feed_df(spark)]):
        job.store(job.transform(batch_df), f"batch-{batch_id}")
    assert cached_flags[:2] == [False, True]
    assert_same_rows(
        job.result(), customer_features(union_feed_messages(initial_df, feed_df))
    )


def test_running_totals_use_one_shuffle_with_balanced_ranges(spark, as_if_large):
    skewed_df = spark.range(20_000).selectExpr(
        "if(id < 100, 'few', 'many') AS kind", "id * id AS score"
    )
    ranged_df = with_range_ids(skewed_df, ["score"], ["kind"])
    totals_df = with_range_running_totals(ranged_df, ["score"], ["score"], ["kind"])
    assert len(re.findall(r"\) Exchange", physical_plan(totals_df))) == 1
    assert largest_task_share(totals_df.filter("within_score >= 0")) < 0.2


def test_distinct_values_of_one_customer_do_not_skew_tasks(spark, as_if_large):
    single_customer_df = spark.range(8000).select(
        F.lit(1).alias("customer_id"),
        F.lit("1").alias("invoice"),
        F.col("id").cast("string").alias("stock_code"),
        F.lit("2011-01-01").cast("timestamp_ntz").alias("invoice_date"),
    )
    assert (
        largest_task_share(
            explode_distinct_count_values(
                single_customer_df, DISTINCT_COUNT_FEATURES
            ).distinct()
        )
        < 0.2
    )


def test_checkpoint_uses_reliable_storage(spark):
    checkpointed_df = checkpoint(spark.range(3))
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()


def test_checkpoint_joins_back_to_its_source_with_aqe_disabled(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    history_df = customers.buyer_history(session, odd_dir)
    assert_same_rows(history_df, run_sql(odd_dir, customers.BUYER_HISTORY_SQL))


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, used=[])
    context.setCheckpointDir = context.used.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_shared_folder_and_raises_if_unset():
    configured_session = mock_cluster_session(
        {SHARED_FOLDER_CONF_KEY: "hdfs:///scratch"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///scratch"
    assert configured_session.sparkContext.used == ["hdfs:///scratch"]
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF_KEY):
        get_shared_folder(mock_cluster_session({}))
