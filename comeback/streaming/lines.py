"""Streaming jobs that load, prepare and aggregate invoice lines."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions.lines import MONEY_TYPE, line_spend, money_sum
from comeback.operators.customers import monthly_activity
from comeback.operators.preparation import filter_attributable_lines, prepare_lines
from comeback.operators.reports import daily_spend
from comeback.operators.totals import merge_partial_totals
from comeback.plans.ingest import GOOD, RecordTable, classify_records
from comeback.sources.delimited import Dialect
from comeback.sources.tables import AppendOnlyTable, UpsertTable
from comeback.streaming.jobs import FeedJob, StreamJob


class FileLoadJob(StreamJob):
    """Loads a stream of text lines into ``records``; the result is a load report per file."""

    def __init__(self, spark: SparkSession, folder: str, dialect: Dialect = Dialect()):
        super().__init__(spark, folder)
        self.dialect = dialect
        self.records = RecordTable(spark, f"{self.folder}/records")
        self._reports = AppendOnlyTable(
            spark,
            f"{self.folder}/reports",
            "file_name string, good_records bigint, bad_records bigint, "
            f"anonymous_records bigint, spend {MONEY_TYPE}",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return classify_records(stream, self.dialect)

    def store(self, batch: DataFrame, tag: str) -> None:
        self.records.append(batch, tag)
        is_valid = F.col("status") == GOOD
        records_by_file = self.records.read_write(tag).groupBy("file_name")
        report = records_by_file.agg(
            F.count_if(is_valid).alias("good_records"),
            F.count_if(~is_valid).alias("bad_records"),
            F.count_if(is_valid & F.col("customer_id").isNull()).alias(
                "anonymous_records"
            ),
            money_sum(line_spend()).alias("spend"),
        )
        self._reports.append(report, tag)

    def result(self) -> DataFrame:
        # A large file may span several micro-batches.
        return merge_partial_totals(self._reports.read(), "file_name")


class PreparedLines(FeedJob):
    """Deduplicates feed messages that have a customer and appends them as prepared lines."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return prepare_lines(stream)

    def result(self) -> DataFrame:
        return self.received.read().drop("posted_at", "posted_day")


class _RunningTotalsJob(FeedJob):
    """Merges each batch's totals with the stored rows by ``key`` and upserts the result."""

    schema: str
    key: Sequence[str]
    inputs: Sequence[str]
    bucket_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        path = f"{self.folder}/table"
        self.table = UpsertTable(
            spark, path, self.schema, self.key, bucket_by=self.bucket_by
        )

    @abstractmethod
    def totals(self, messages: DataFrame) -> DataFrame:
        """Aggregate the messages by ``key``."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_attributable_lines(stream).select(
            "message_id", "posted_at", *self.inputs
        )

    def fold(self, messages: DataFrame, tag: str) -> None:
        batch_totals = self.totals(messages)
        existing_totals = self.table.read(batch_totals.select(*self.key))
        self.table.upsert(
            merge_partial_totals(existing_totals.unionByName(batch_totals), *self.key),
            tag,
        )

    def result(self) -> DataFrame:
        return self.table.read()


class CustomerMonthDays(_RunningTotalsJob):
    """Maintains the first and last active day and the line count per customer and month."""

    schema = (
        "customer_id bigint, invoice_month string, first_purchase_date date, "
        "last_purchase_date date, line_count bigint"
    )
    key = bucket_by = ("customer_id", "invoice_month")
    inputs = ("customer_id", "invoice_date")

    def totals(self, messages: DataFrame) -> DataFrame:
        return monthly_activity(messages)


class DailySpend(_RunningTotalsJob):
    """Maintains daily purchase and cancellation totals, including their late-arriving portion.

    The table's size is bounded by the number of days, so it needs no bucketing.
    """

    schema = (
        f"invoice_day date, cancel_flag string, line_count bigint, spend {MONEY_TYPE}, "
        f"late_lines bigint, late_spend {MONEY_TYPE}"
    )
    key = ("invoice_day", "cancel_flag")
    inputs = ("customer_id", "invoice_date", "invoice", "quantity", "price")

    def totals(self, messages: DataFrame) -> DataFrame:
        return daily_spend(messages)
