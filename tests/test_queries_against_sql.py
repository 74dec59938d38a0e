"""Tests that every query expressible in SQL matches its reference statement run in DuckDB."""

import pytest

from comeback.queries import (
    baselines,
    customers,
    lines,
    loading,
    model_input,
    streams,
    training,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    loading.csv_ingest: loading.STORE_LINES_SQL,
    loading.branch_csv_ingest: loading.BRANCH_LINES_SQL,
    loading.csv_quarantine: loading.REJECTED_RECORDS_SQL,
    loading.any_format_scan: loading.CONTROL_TOTALS_SQL,
    loading.feed_merge: loading.MERGED_MONTHS_SQL,
    lines.prepared_lines: lines.PREPARED_LINES_SQL,
    lines.bill_period_lines: lines.CLOSED_PERIOD_LINES_SQL,
    lines.trading_days: lines.TRADING_DAYS_SQL,
    lines.monthly_spend_by_flags: lines.SPEND_BY_FLAGS_SQL,
    lines.line_quality_report: lines.LINE_QUALITY_SQL,
    lines.billing_period_totals: lines.PERIOD_TOTALS_SQL,
    lines.cancellation_matching: lines.MATCHED_CANCELLATIONS_SQL,
    customers.customer_list: customers.CUSTOMERS_SQL,
    customers.month_buyers: customers.BUYERS_SQL,
    customers.month_non_buyers: customers.NON_BUYERS_SQL,
    customers.buyer_history: customers.BUYER_HISTORY_SQL,
    customers.non_buyer_history: customers.NON_BUYER_HISTORY_SQL,
    customers.customer_month_days: customers.MONTH_DAYS_SQL,
    customers.customer_features: customers.CUSTOMER_FEATURES_SQL,
    customers.purchase_features: customers.PURCHASE_FEATURES_SQL,
    customers.cancel_features: customers.CANCEL_FEATURES_SQL,
    customers.buying_delay: customers.BUYING_DELAY_SQL,
    customers.buying_gap_histogram: customers.GAP_HISTOGRAM_SQL,
    customers.customers_by_spend: customers.SPEND_RANKS_SQL,
    customers.cohort_repurchase: customers.COHORT_REPURCHASE_SQL,
    customers.buyer_transitions: customers.BUYER_TRANSITIONS_SQL,
    training.training_set: training.TRAINING_SET_SQL,
    training.out_of_time_set: training.OUT_OF_TIME_SET_SQL,
    training.lookback_training_set: training.LOOKBACK_TRAINING_SET_SQL,
    training.extended_features: training.EXTENDED_FEATURES_SQL,
    training.csv_training_set: training.STORE_TRAINING_SET_SQL,
    training.requested_training_sets: training.REQUESTED_TRAINING_SETS_SQL,
    training.snapshot_backfill: training.BACKFILLED_SNAPSHOTS_SQL,
    training.training_set_refresh: training.REFRESHED_TRAINING_SET_SQL,
    training.snapshot_label_balance: training.LABEL_BALANCE_SQL,
    model_input.feature_vectors: model_input.FEATURE_VECTORS_SQL,
    model_input.scaled_features: model_input.SCALED_FEATURES_SQL,
    model_input.categorical_feature_index: model_input.INDEXED_FEATURES_SQL,
    baselines.feature_profile: baselines.FEATURE_PROFILE_SQL,
    baselines.feature_drift: baselines.FEATURE_DRIFT_SQL,
    baselines.feature_auc: baselines.FEATURE_AUC_SQL,
    baselines.spend_roc_curve: baselines.SPEND_ROC_CURVE_SQL,
    baselines.spend_decile_lift: baselines.SPEND_DECILE_LIFT_SQL,
    baselines.last_month_rule_accuracy: baselines.LAST_MONTH_RULE_SQL,
    streams.stream_csv_ingest: streams.LOAD_REPORT_SQL,
    streams.stream_prepared_lines: streams.PREPARED_MESSAGES_SQL,
    streams.stream_customer_month_days: streams.FEED_MONTH_DAYS_SQL,
    streams.stream_daily_spend: streams.FEED_DAILY_SPEND_SQL,
    streams.stream_customer_features: streams.CURRENT_FEATURES_SQL,
    streams.stream_snapshot_labels: streams.OPEN_MONTH_LABELS_SQL,
}


def parametrize_queries(odd: bool):
    cases = [
        pytest.param(
            statement, id=query.__name__, marks=pytest.mark.runs(query=query, odd=odd)
        )
        for query, statement in SQL_BY_QUERY.items()
    ]
    return pytest.mark.parametrize("statement", cases)


def assert_matches_sql(result, statement, data_dir):
    expected = run_sql(data_dir, statement)
    assert list(result[0].asDict()) == list(expected[0].asDict())
    assert_same_rows(result, expected)


@parametrize_queries(odd=False)
def test_matches_sql_on_sample_data(result, statement, sample_dir):
    assert_matches_sql(result, statement, sample_dir)


@parametrize_queries(odd=True)
def test_matches_sql_on_edge_cases_with_large_table_plans(result, statement, odd_dir):
    assert_matches_sql(result, statement, odd_dir)
