"""The invoice ledger table and incremental merges of the feed into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions.lines import line_spend, money_sum
from comeback.functions.months import timestamp_to_month_text, month_or_unknown
from comeback.operators.joins import select_new_rows, filter_by_keys
from comeback.sources.schemas import LINE_SCHEMA
from comeback.sources.tables import Table


def _with_invoice_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "invoice_month", month_or_unknown(timestamp_to_month_text("invoice_date"))
    )


class InvoiceLedger(Table):
    """Invoice lines partitioned by invoice month. Lines from the feed keep their ``message_id``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{LINE_SCHEMA}, message_id bigint, invoice_month string"
        super().__init__(spark, path, schema, partition_by=["invoice_month"])

    def open_with(self, rows: DataFrame) -> None:
        """Run the initial load of the lines that predate the feed, unless it has already run.

        Each write task sorts its lines by month, and one input split can decompress to gigabytes.
        Rebalancing to Spark's advisory partition size avoids this and splits skewed timestamps too.
        """
        rebalanced = rows.hint("rebalance", "invoice_date")
        super().open_with(
            _with_invoice_month(rebalanced).withColumn("message_id", F.lit(None))
        )

    def merge(self, feed: DataFrame) -> None:
        """Append new messages to their month partitions without rewriting existing files.

        Only the months present in the feed are scanned for existing ids. Within those, Parquet's
        null count statistics let the scan skip the lines from the initial load.
        """
        incoming = _with_invoice_month(feed)
        months = [
            month for (month,) in incoming.select("invoice_month").distinct().collect()
        ]
        affected_partitions = self.read().filter(F.col("invoice_month").isin(months))
        existing = filter_by_keys(
            affected_partitions.dropna(subset="message_id"), feed.select("message_id")
        )
        # Keep new lines partitioned by message id to avoid skew, as most are in the same month.
        self.append(select_new_rows(incoming, existing, ["message_id"]))

    def reconciliation(self) -> DataFrame:
        """Return the initial, feed and total line counts and the total spend per month."""
        by_month = self.read().groupBy("invoice_month")
        return by_month.agg(
            F.count_if(F.col("message_id").isNull()).alias("lines_before"),
            F.count("message_id").alias("lines_added"),
            F.count("*").alias("lines_after"),
            money_sum(line_spend()).alias("spend_after"),
        )
