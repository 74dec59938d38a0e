"""Shared test helpers: row builders, assertions and reference implementations of the jobs."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from comeback.operators.features import FEATURES
from comeback.operators.snapshots import ROW_KEY
from comeback.queries import sql_parts as sql
from comeback.queries.inputs import TRAINING_MONTHS
from comeback.sources.files import table_path
from comeback.sources.literals import create_small_df
from comeback.sources.schemas import (
    EXPORT_COLUMNS,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    TABLE_SCHEMAS,
)

HEADER = ",".join(EXPORT_COLUMNS)


def make_line(
    customer_id,
    iso_timestamp,
    invoice="1",
    item="A",
    quantity=1,
    price="1.00",
    country="France",
):
    """Build an invoice line tuple in ``LINE_SCHEMA`` column order."""
    timestamp = iso_timestamp and datetime.fromisoformat(iso_timestamp)
    return (
        invoice,
        item,
        "mug",
        quantity,
        timestamp,
        price and Decimal(price),
        customer_id,
        country,
    )


def make_lines_df(spark: SparkSession, *lines: tuple) -> DataFrame:
    return create_small_df(spark, lines, LINE_SCHEMA)


def make_feed_df(spark: SparkSession, *messages: tuple[int, tuple]) -> DataFrame:
    rows = [
        (message_id, datetime(2012, 1, 5), *fields) for message_id, fields in messages
    ]
    return create_small_df(spark, rows, MESSAGE_SCHEMA)


def run_sql(data_dir: str, statement: str) -> list[Row]:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(statement)
        row_factory = Row(*result.columns)
        return [row_factory(*values) for values in result.fetchall()]


def expected_snapshot_rows(
    data_dir: str,
    months: Sequence[str] = TRAINING_MONTHS,
    source: str = "invoice_lines",
) -> list[Row]:
    """Compute the expected labelled feature rows for the given snapshot months in DuckDB."""
    return run_sql(data_dir, f"FROM {sql.labelled_rows(sql.snapshots(months), source)}")


def _values_match(found, expected) -> bool:
    if isinstance(found, list | tuple):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-13)
    return found == expected


def assert_same_rows(
    found: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding."""

    def collect_sorted(rows: DataFrame | Iterable) -> list[tuple]:
        rows = rows.collect() if isinstance(rows, DataFrame) else rows
        return sorted(
            map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
        )

    found = collect_sorted(found)
    expected = collect_sorted(expected)
    for found_row, expected_row in zip(found, expected):
        assert _values_match(found_row, expected_row), f"{found_row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def group_rows_by(rows: Iterable[Row], column: str) -> dict[object, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return dict(groups)


def index_by_key(
    rows: Sequence[Row], key_columns: Sequence[str] = ROW_KEY
) -> dict[tuple, Row]:
    """Index rows by their key columns, asserting that the key is unique."""
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def join_features(
    scored_rows: Sequence[Row], feature_rows: Sequence[Row]
) -> list[dict]:
    """Join scored rows to feature rows, asserting a one-to-one match and equal shared columns."""
    join_keys = [name for name in ROW_KEY if name in scored_rows[0]]
    found = index_by_key(scored_rows, join_keys)
    expected = index_by_key(feature_rows, join_keys)
    assert found.keys() == expected.keys()
    pairs = [(found[key].asDict(), expected[key].asDict()) for key in found]
    assert all(left | right == right | left for left, right in pairs)
    return [left | right for left, right in pairs]


def pairwise_auc(rows: Sequence, score_column: str) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    positives = np.array(
        [float(row[score_column]) for row in rows if row["label"] == 1]
    )[:, None]
    negatives = np.array(
        [float(row[score_column]) for row in rows if row["label"] == 0]
    )[None, :]
    return float(np.mean(positives > negatives) + np.mean(positives == negatives) / 2)


def assert_ranks_well(rows: Sequence[dict], features: Sequence[str] = FEATURES) -> None:
    """Assert that ``probability`` depends only on the features and that its AUC is at most 0.05
    below the baseline of ranking by the number of months with a purchase.
    """
    probability_by_features = {}
    for row in rows:
        assert 0 <= row["probability"] <= 1
        values = tuple(row[name] for name in features)
        assert (
            probability_by_features.setdefault(values, row["probability"])
            == row["probability"]
        )
    assert (
        pairwise_auc(rows, "probability")
        >= pairwise_auc(rows, "total_distinct_month") - 0.05
    )


def is_plausible_sample_size(sample_size: int, total: int, fraction: float) -> bool:
    """Return whether ``sample_size`` is plausible for Bernoulli sampling of ``total`` rows at ``fraction``."""
    return abs(sample_size - fraction * total) <= 2 * math.sqrt(total)


def is_fair_split(rows: Sequence) -> bool:
    """Return whether every row is assigned to train or test, with roughly 30% in test."""
    splits = [row["split"] for row in rows]
    return set(splits) <= {"train", "test"} and is_plausible_sample_size(
        splits.count("test"), len(splits), 0.3
    )


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_counts_df = (
        rows.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


def list_parquet_files(directory: Path) -> dict[Path, int]:
    """Map each Parquet file under a directory to its modification time."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its Spark jobs read from files and caches."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each of its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
