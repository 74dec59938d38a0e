"""Jobs driven by manually maintained lists. Invalid entries are reported and skipped."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions.months import is_month
from comeback.operators.features import TRAINING_SCHEMA, build_training_set
from comeback.operators.joins import join_on_low_cardinality_key
from comeback.operators.periods import invalid_periods, period_totals
from comeback.sources.literals import create_small_df
from comeback.sources.schemas import TABLE_SCHEMAS
from comeback.sources.tables import Table

log = logging.getLogger(__name__)


def _report_skipped(
    report_table: Table, invalid_entries: DataFrame, entry_type: str
) -> None:
    """Write the invalid entries with their reasons, and log their counts and the report path."""
    report_table.replace(invalid_entries)
    if counts := dict(sorted(report_table.read().groupBy("reason").count().collect())):
        total = sum(counts.values())
        log.warning(
            "skipped %d invalid %s, listed in %s: %s",
            total,
            entry_type,
            report_table.path,
            counts,
        )


def get_skipped_periods_table(spark: SparkSession, report_path: str) -> Table:
    """Return the table to which ``aggregate_billing_periods`` writes invalid periods."""
    return Table(
        spark, report_path, f"{TABLE_SCHEMAS['billing_periods']}, reason string"
    )


def aggregate_billing_periods(
    lines: DataFrame, periods: DataFrame, report_path: str
) -> DataFrame:
    """Return customer totals per valid billing period; write invalid periods to ``report_path``."""
    report_table = get_skipped_periods_table(lines.sparkSession, report_path)
    _report_skipped(report_table, invalid_periods(periods), "billing periods")
    return period_totals(lines, periods)


def _run_folder_name(run_name: Column) -> Column:
    """Hash an arbitrary run name to a fixed-length partition directory name."""
    return F.sha2(run_name, 256)


class RunTables(Table):
    """Analysts' training sets, partitioned by run, with invalid requests listed in ``skipped``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"run_name string, {TRAINING_SCHEMA}, folder string"
        super().__init__(spark, path, schema, partition_by=["folder"])
        report_schema = f"{TABLE_SCHEMAS['snapshot_requests']}, reason string"
        self.skipped = Table(spark, f"{self.path}/skipped", report_schema)

    def build(self, lines: DataFrame, requests: DataFrame) -> None:
        """Write the training set of every run in ``requests`` (``run_name``, ``snapshot_month``).

        Each month is computed once, regardless of how many runs request it.
        """
        reason = F.lit("snapshot_month is not written yyyy-MM")
        invalid_requests = requests.filter(~is_month("snapshot_month")).withColumn(
            "reason", reason
        )
        _report_skipped(self.skipped, invalid_requests, "snapshot requests")
        valid_requests = requests.filter(is_month("snapshot_month")).select(
            "run_name", "snapshot_month"
        )
        # Safe to collect: the number of distinct valid months is bounded.
        if months := [
            month
            for (month,) in valid_requests.select("snapshot_month").distinct().collect()
        ]:
            rows = build_training_set(lines, months)
        else:
            rows = create_small_df(self.spark, [], TRAINING_SCHEMA)
        run_rows = join_on_low_cardinality_key(
            rows, valid_requests.distinct(), "snapshot_month"
        )
        self.replace(run_rows.withColumn("folder", _run_folder_name(F.col("run_name"))))

    def all_runs(self) -> DataFrame:
        """Return the rows of all runs, including the ``run_name`` column."""
        return self.read().drop("folder")

    def run(self, run_name: str) -> DataFrame:
        """Return one run's training set, reading only its partition."""
        rows = self.read().filter(F.col("folder") == _run_folder_name(F.lit(run_name)))
        return rows.drop("run_name", "folder")
