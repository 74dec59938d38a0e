"""Jobs that build, backfill and incrementally refresh training tables."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions.months import is_in_month_range, format_month, parse_months
from comeback.operators.customers import distinct_customers
from comeback.operators.features import (
    FEATURES,
    TRAINING_SCHEMA,
    DISTINCT_COUNT_FEATURES,
    filter_snapshots,
    labelled_features,
    build_training_set,
)
from comeback.operators.joins import semi_join_customers
from comeback.operators.preparation import deduplicate_messages
from comeback.operators.snapshots import (
    ROW_KEY,
    expand_to_snapshots,
    build_customer_timelines,
)
from comeback.sources.schemas import LINE_COLUMNS
from comeback.sources.tables import UpsertTable, MonthlyTable
from comeback.sources.workspace import checkpoint, materialize_as_parquet

log = logging.getLogger(__name__)

MONTHS_PER_WRITE = 6
_AGGREGATION_COLUMNS = [name for name in LINE_COLUMNS if name != "description"]


def get_snapshot_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Return a training table whose snapshot months can be overwritten independently."""
    return MonthlyTable(spark, path, TRAINING_SCHEMA, "snapshot_month")


def build_snapshots(lines: DataFrame, months: Iterable[str], path: str) -> DataFrame:
    """Build or overwrite only the given months, and return the full table."""
    months = [format_month(month) for month in parse_months(months)]
    table = get_snapshot_table(lines.sparkSession, path)
    table.replace_months(build_training_set(lines, months), months)
    return table.read()


def backfill_snapshots(
    lines: DataFrame,
    months: Iterable[str],
    path: str,
    months_per_write: int = MONTHS_PER_WRITE,
) -> DataFrame:
    """Build only the missing or incomplete months, and return the full table.

    The ledger is aggregated once for all of them. They are then written in batches of
    ``months_per_write``, oldest first, so an interrupted run keeps its completed batches.
    """
    table = get_snapshot_table(lines.sparkSession, path)
    existing_months = table.months()
    missing_months = [
        month
        for month in parse_months(months)
        if format_month(month) not in existing_months
    ]
    if not missing_months:
        return table.read()
    totals = checkpoint(
        build_customer_timelines(lines, missing_months, DISTINCT_COUNT_FEATURES)
    )
    for start in range(0, len(missing_months), months_per_write):
        batch = missing_months[start : start + months_per_write]
        formatted_months = [format_month(month) for month in batch]
        table.replace_months(
            labelled_features(expand_to_snapshots(totals, batch)), formatted_months
        )
        log.info("stored the snapshots %s", ", ".join(formatted_months))
    return table.read()


class RefreshableTrainingSet:
    """A persisted training set that is incrementally updated with late-arriving invoice lines."""

    def __init__(self, spark: SparkSession, path: str, months: Iterable[str]):
        month_numbers = parse_months(months)
        self.months = [format_month(month) for month in month_numbers]
        self._relevant = is_in_month_range(None, month_numbers[-1])
        self.table = UpsertTable(
            spark, path, TRAINING_SCHEMA, ROW_KEY, partition_by=ROW_KEY[:1]
        )

    def open_with(self, lines: DataFrame) -> None:
        """Build and upsert training rows from the ledger for any months missing from the table."""
        if missing_months := set(self.months) - self.table.partition_values():
            self.table.upsert(build_training_set(lines, missing_months))

    def refresh(self, lines: DataFrame, feed: DataFrame) -> DataFrame:
        """Update the table from the ledger ``lines`` plus all ``feed`` messages received so far.

        Only customers with a message dated in or before the last snapshot month are recomputed, and
        only changed rows are upserted. Rows are recomputed rather than incremented, so reapplying
        the same feed is idempotent. Returns all rows for the configured months with ``row_status``:
        inserted, updated or unchanged.
        """
        late_lines = checkpoint(
            deduplicate_messages(feed.filter(self._relevant)).select(
                *_AGGREGATION_COLUMNS
            )
        )
        affected_customers = distinct_customers(late_lines)
        history = semi_join_customers(
            lines.filter(self._relevant).select(*_AGGREGATION_COLUMNS),
            affected_customers,
        )
        recomputed = build_training_set(
            materialize_as_parquet(history, "touched-lines").unionByName(late_lines),
            self.months,
        )

        row_values = F.struct(*FEATURES, "label")
        old_values = F.col("before")
        existing = self.table.read(affected_customers).select(
            *ROW_KEY, row_values.alias("before")
        )
        status = F.when(old_values.isNull(), "inserted").when(
            old_values != row_values, "updated"
        )
        changes = checkpoint(
            recomputed.join(existing, list(ROW_KEY), "left")
            .select(*recomputed.columns, status.alias("row_status"))
            .dropna(subset="row_status")
        )
        self.table.upsert(changes)
        statuses = changes.select(*ROW_KEY, "row_status")
        refreshed = filter_snapshots(self.table.read(), self.months)
        return refreshed.join(statuses, list(ROW_KEY), "left").fillna(
            "unchanged", "row_status"
        )
