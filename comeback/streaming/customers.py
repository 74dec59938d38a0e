"""Streaming jobs that bootstrap from the historical ledger and maintain one row per customer.

Only ``open_with`` reads the ledger. After that, each micro-batch upserts only its own customers.
A job scoped to a month uses a subfolder named after it, so each new month starts with fresh state.
"""

from collections.abc import Sequence
from functools import cached_property, partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comeback.functions.lines import MONEY_TYPE, is_cancellation
from comeback.functions.months import is_in_month_range, parse_month
from comeback.models.classifiers import Classifier
from comeback.operators.features import (
    DISTINCT_COUNT_FEATURES,
    feature_columns,
    build_training_set,
)
from comeback.operators.preparation import filter_attributable_lines
from comeback.operators.totals import (
    merge_aggregate_sql,
    pivot_distinct_counts,
    day_bitmask,
    monthly_totals,
    explode_distinct_count_values,
    filter_has_purchases,
)
from comeback.parallel import map_concurrently
from comeback.plans.prediction import train_and_save
from comeback.sources.tables import INITIAL_LOAD, AppendOnlyTable, UpsertTable
from comeback.streaming.jobs import FeedJob, StreamJob, read_once

_AMOUNT_TYPES = {
    "total_spend": MONEY_TYPE,
    "total_quantity": "bigint",
    "total_spend_c": MONEY_TYPE,
    "total_quantity_c": "bigint",
    "first_day": "date",
    "last_day": "date",
}
_TOTAL_TYPES = {
    **_AMOUNT_TYPES,
    **dict.fromkeys(DISTINCT_COUNT_FEATURES, "bigint"),
    "label": "int",
}

# The calendar column maps each active month to a bitmask: bit n for a purchase on day n, and bit 0
# for any cancellation. Merging is idempotent, so days and months can safely recur in later batches.
_CALENDAR_TYPE = "map<int, bigint>"
_MERGE_CALENDARS_EXPR = f"""aggregate(
    collect_list(calendar), CAST(map() AS {_CALENDAR_TYPE}),
    (merged, part) -> map_zip_with(merged, part, (month, a, b) -> ifnull(a, 0) | ifnull(b, 0))
)"""
_CALENDAR_COUNT_EXPRS = {
    "total_buying_days": "bit_count(shiftright(bits, 1))",
    "total_distinct_month": "int(bits > 1)",
    "total_distinct_month_c": "bits % 2",
}


def _merge_partial_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals and calendars into one row per customer."""
    agg_exprs = {name: merge_aggregate_sql(name) for name in _TOTAL_TYPES} | {
        "calendar": _MERGE_CALENDARS_EXPR
    }
    return totals.groupBy("customer_id").agg(
        *[F.expr(agg_exprs[name]).alias(name) for name in agg_exprs]
    )


class _CustomerJob(StreamJob):
    """Base class for jobs whose ``table`` is keyed by customer and initialized from the ledger."""

    row_schema: str

    def __init__(self, spark: SparkSession, folder: str, month: str | None):
        self.month = None if month is None else parse_month(month)
        super().__init__(spark, folder if month is None else f"{folder}/{month}")
        schema = f"customer_id bigint, {self.row_schema}"
        key_cols = ["customer_id"]
        self.table = UpsertTable(
            spark, f"{self.folder}/table", schema, key_cols, bucket_by=key_cols
        )

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if self.table.is_unwritten():
            raise RuntimeError(f"{self.folder} has not been opened with the ledger yet")
        return super().start(stream, trigger_interval)

    def result(self) -> DataFrame:
        return self.table.read()


class LiveLabels(_CustomerJob):
    """Maintains labels for a month in progress: a prior purchaser's first line in it sets label 1.

    A redelivered message can't change the earliest timestamp, so no deduplication state is needed.
    """

    row_schema = "label int, first_line_at timestamp_ntz"

    def open_with(self, lines: DataFrame) -> None:
        """Write the initial labels from the ledger. No-op if already initialized."""
        in_month = is_in_month_range(self.month, self.month)
        eligible_lines = filter_attributable_lines(lines).filter(
            is_in_month_range(None, self.month)
        )
        customers = eligible_lines.groupBy("customer_id").agg(
            F.max(~in_month & ~is_cancellation()).alias("purchased_before"),
            F.max(in_month).cast("int").alias("label"),
            F.min(F.when(in_month, F.col("invoice_date"))).alias("first_line_at"),
        )
        self.table.open_with(customers.filter("purchased_before"))

    def transform(self, stream: DataFrame) -> DataFrame:
        month_lines = filter_attributable_lines(stream).filter(
            is_in_month_range(self.month, self.month)
        )
        return month_lines.select("customer_id", "invoice_date")

    def store(self, batch: DataFrame, tag: str) -> None:
        first_lines = batch.groupBy("customer_id").agg(
            F.min("invoice_date").alias("arrived")
        )
        with read_once(first_lines) as cached_first_lines:
            updates = (
                self.table.read(cached_first_lines.select("customer_id"))
                .join(cached_first_lines, "customer_id")
                .filter("first_line_at IS NULL OR arrived < first_line_at")
                .withColumns({"label": F.lit(1), "first_line_at": F.col("arrived")})
            )
            self.table.upsert(updates, tag)


class LiveFeatures(_CustomerJob, FeedJob):
    """Incrementally maintains the twelve features for every customer.

    ``table`` holds running totals and a calendar, which each batch is merged into. ``seen`` holds
    the items and invoices already in a customer's distinct counts, so only new ones are counted. It
    is bucketed by all three columns to avoid skew from wholesalers. With a snapshot ``month``,
    features use only earlier months, and lines in that month set ``label``.
    """

    row_schema = ", ".join(
        map(" ".join, [*_TOTAL_TYPES.items(), ("calendar", _CALENDAR_TYPE)])
    )

    def __init__(self, spark: SparkSession, folder: str, month: str | None = None):
        super().__init__(spark, folder, month)
        schema = "customer_id bigint, kind int, value string"
        key_cols = ["customer_id", "kind", "value"]
        self.seen = AppendOnlyTable(
            spark, f"{self.folder}/seen", schema, bucket_by=key_cols
        )

    def open_with(self, lines: DataFrame) -> None:
        """Write the initial features from the ledger. No-op if already initialized."""
        self.seen.open_with(self._values(lines).distinct())
        self.table.open_with(
            _merge_partial_totals(self._additions(lines, INITIAL_LOAD))
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_attributable_lines(stream)
            .filter(is_in_month_range(None, self.month))
            .drop("description")
        )

    def fold(self, messages: DataFrame, tag: str) -> None:
        # Each write depends only on the writes before it, so a replay can resume between them.
        self.seen.append(self.seen.missing(self._values(messages)), tag)
        existing_totals = self.table.read(messages.select("customer_id"))
        self.table.upsert(
            _merge_partial_totals(
                existing_totals.unionByName(self._additions(messages, tag))
            ),
            tag,
        )

    def result(self) -> DataFrame:
        return self._features(self.table.read())

    def written_by(self, tag: str) -> DataFrame:
        """Return features for the customers updated by the batch or initial load tagged ``tag``."""
        return self._features(self.table.read_write(tag))

    def _features(self, totals: DataFrame) -> DataFrame:
        count_cols = {
            name: F.expr(
                f"aggregate(map_values(calendar), 0L, (total, bits) -> total + {count_expr})"
            )
            for name, count_expr in _CALENDAR_COUNT_EXPRS.items()
        }
        totals = filter_has_purchases(totals).withColumns(count_cols)
        features = totals.select("customer_id", *feature_columns(), "label")
        return features.drop("label") if self.month is None else features

    def _values(self, lines: DataFrame) -> DataFrame:
        history = lines.filter(
            is_in_month_range(None, None if self.month is None else self.month - 1)
        )
        return explode_distinct_count_values(history, DISTINCT_COUNT_FEATURES).drop(
            "month"
        )

    def _additions(self, lines: DataFrame, tag: str) -> DataFrame:
        """Return the deltas for ``lines``, whose new values must be in ``seen`` under ``tag``."""
        in_month = F.col("month").eqNullSafe(self.month)
        eligible_lines = lines.filter(is_in_month_range(None, self.month))
        amounts = monthly_totals(eligible_lines, day_bitmask().alias("days")).select(
            "customer_id",
            *[F.when(~in_month, F.col(name)).alias(name) for name in _AMOUNT_TYPES],
            in_month.cast("int").alias("label"),
            F.when(~in_month, F.expr("map(month, ifnull(days, 1))")).alias("calendar"),
        )
        distinct_counts = pivot_distinct_counts(
            self.seen.read_write(tag), DISTINCT_COUNT_FEATURES, "customer_id"
        )
        return distinct_counts.unionByName(amounts, allowMissingColumns=True)


class LiveScoresJob(_CustomerJob):
    """Updates each customer's purchase probability for ``month`` as their lines arrive.

    The model is saved in the job's folder before the stream starts, so restarts use the same one.
    """

    row_schema = (
        "total_spend double, total_buying_days int, label int, probability double"
    )

    def __init__(self, spark: SparkSession, folder: str, month: str):
        super().__init__(spark, folder, month)
        self.features = LiveFeatures(spark, f"{self.folder}/features", month)
        self.model_path = f"{self.folder}/model"

    @cached_property
    def classifier(self) -> Classifier:
        """The job's saved model."""
        return Classifier.load(self.spark, self.model_path)

    def open_with(self, lines: DataFrame, training_months: Sequence[str]) -> None:
        """Train and save the model and score the ledger's customers, skipping completed steps."""

        def train_if_missing() -> None:
            if not Classifier.is_saved(self.spark, self.model_path):
                training_df = build_training_set(lines, training_months)
                self.classifier = train_and_save(training_df, self.model_path)

        map_concurrently(
            self.spark,
            call,
            [train_if_missing, partial(self.features.open_with, lines)],
        )
        self.table.open_with(self._scores(INITIAL_LOAD))

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.features.transform(stream)

    def store(self, batch: DataFrame, tag: str) -> None:
        self.features.store(batch, tag)
        self.table.upsert(self._scores(tag), tag)

    def _scores(self, tag: str) -> DataFrame:
        return self.classifier.score(self.features.written_by(tag))
