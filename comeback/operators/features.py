"""Customer features for training the classifiers, and related customer aggregates."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.lines import (
    MONEY_TYPE,
    invoice_day,
    is_cancellation,
    line_spend,
    money_sum,
)
from comeback.operators.lookback import lookback_totals
from comeback.operators.ordering import with_rank
from comeback.operators.preparation import filter_attributable_lines
from comeback.operators.snapshots import ROW_KEY, snapshot_totals
from comeback.operators.totals import compute_lifetime_totals, filter_has_purchases

DAYS_PER_MONTH = 30
DELAY_COLUMN = "delay_between_2_buying_act"
DELAY_IN_MONTHS_COLUMN = "delay_in_month_between_2_buying_act"

# The twelve model features in vector order; the _c suffix marks cancellation features.
FEATURE_TYPES = {
    "total_spend": "double",
    "total_quantity": "bigint",
    "total_distinct_items": "bigint",
    "total_distinct_month": "bigint",
    "total_buying_days": "int",
    DELAY_COLUMN: "double",
    DELAY_IN_MONTHS_COLUMN: "double",
    "total_spend_c": "double",
    "total_quantity_c": "bigint",
    "total_distinct_items_c": "bigint",
    "total_distinct_month_c": "bigint",
    "total_invoice_c": "bigint",
}
FEATURES = tuple(FEATURE_TYPES)
FEATURE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items())
TRAINING_SCHEMA = (
    f"snapshot_month string, customer_id bigint, {FEATURE_SCHEMA}, label int"
)

# These features are not additive across months, because an item or invoice can recur.
DISTINCT_COUNT_FEATURES = (
    "total_distinct_items",
    "total_distinct_items_c",
    "total_invoice_c",
)
PURCHASE_FEATURES = (*FEATURES[:3], "total_invoice", *FEATURES[3:7])
CANCEL_FEATURES = FEATURES[7:]


def feature_columns(features: Sequence[str] = FEATURES) -> list[Column]:
    """Build expressions that derive ``features`` from customer totals. Null totals become 0.

    The gaps between consecutive buying days sum to last day minus first day. The delay divides
    that by the number of buying days rather than gaps, so a one-time buyer has a delay of 0.
    """
    delay_sql = "datediff(last_day, first_day) / total_buying_days"
    delay_exprs = {
        DELAY_COLUMN: delay_sql,
        DELAY_IN_MONTHS_COLUMN: f"{delay_sql} / {DAYS_PER_MONTH}",
    }

    def build_feature_sql(name: str) -> str:
        return delay_exprs.get(
            name, f"CAST(zeroifnull({name}) AS {FEATURE_TYPES.get(name, 'bigint')})"
        )

    return [F.expr(f"{build_feature_sql(name)} AS {name}") for name in features]


def labelled_features(totals_df: DataFrame) -> DataFrame:
    """Convert snapshot totals to labelled training rows."""
    return totals_df.select(*ROW_KEY, *feature_columns(), "label")


def build_training_set(
    lines: DataFrame, months: Iterable[str], lookback: int | None = None
) -> DataFrame:
    """Build one labelled row of twelve features per snapshot month and customer.

    Features cover all lines before the snapshot month, or only the preceding ``lookback`` months.
    Customers with no purchase in that window are excluded. ``label`` is 1 if the customer has any
    line in the snapshot month.
    """
    if lookback is None:
        return labelled_features(
            snapshot_totals(lines, months, DISTINCT_COUNT_FEATURES)
        )
    return labelled_features(
        lookback_totals(lines, months, DISTINCT_COUNT_FEATURES, lookback)
    )


def labelled_spend(lines: DataFrame, months: Iterable[str]) -> DataFrame:
    """Build a much cheaper training set whose only feature is ``total_spend``, as a decimal."""
    total_spend = F.zeroifnull("total_spend").cast(MONEY_TYPE).alias("total_spend")
    return snapshot_totals(lines, months).select(*ROW_KEY, total_spend, "label")


def extended_features(lines: DataFrame, months: Iterable[str]) -> DataFrame:
    """Compute tenure, recency, invoice count, postage spend and domestic share per training row."""
    snapshot_start = F.to_date("snapshot_month")
    return snapshot_totals(lines, months, ["total_invoice"]).select(
        *ROW_KEY,
        F.datediff(snapshot_start, "first_day").alias("days_since_first_purchase"),
        F.datediff(snapshot_start, "last_day").alias("days_since_last_purchase"),
        F.zeroifnull("total_invoice").alias("total_invoice"),
        F.zeroifnull("postage_spend").cast("double").alias("postage_spend"),
        (F.col("domestic_lines") / F.col("purchase_lines")).alias("uk_share"),
        "label",
    )


def customer_features(lines: DataFrame) -> DataFrame:
    """Compute the twelve model features over ``lines`` for each customer with a purchase."""
    totals_df = filter_has_purchases(
        compute_lifetime_totals(lines, DISTINCT_COUNT_FEATURES)
    )
    return totals_df.select("customer_id", *feature_columns())


def purchase_features(lines: DataFrame) -> DataFrame:
    """Compute the lifetime purchase features and invoice count for each customer."""
    purchases_df = lines.filter(~is_cancellation())
    totals_df = compute_lifetime_totals(
        purchases_df, ["total_distinct_items", "total_invoice"]
    )
    return totals_df.select("customer_id", *feature_columns(PURCHASE_FEATURES))


def cancel_features(lines: DataFrame) -> DataFrame:
    """Compute the lifetime cancellation features for each customer with a cancellation."""
    cancellations_df = lines.filter(is_cancellation())
    totals_df = compute_lifetime_totals(
        cancellations_df, ["total_distinct_items_c", "total_invoice_c"]
    )
    return totals_df.select("customer_id", *feature_columns(CANCEL_FEATURES))


def buying_days(lines: DataFrame) -> DataFrame:
    """Return the distinct (``customer_id``, ``day``) pairs with a purchase.

    The row count per customer is bounded by the number of calendar days.
    """
    purchases_df = filter_attributable_lines(lines).filter(~is_cancellation())
    return purchases_df.select("customer_id", invoice_day().alias("day")).distinct()


def buying_delay(lines: DataFrame) -> DataFrame:
    """Return each customer's sorted buying days and the delay features derived from them."""
    by_customer = buying_days(lines).groupBy("customer_id")
    totals_df = by_customer.agg(
        F.sort_array(F.collect_list("day")).alias("buying_dates"),
        F.count("*").alias("total_buying_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    delay_cols = feature_columns(
        ["total_buying_days", DELAY_COLUMN, DELAY_IN_MONTHS_COLUMN]
    )
    return totals_df.select("customer_id", "buying_dates", *delay_cols)


def rank_by_spend(lines: DataFrame) -> DataFrame:
    """Rank purchasing customers by descending spend, breaking ties by ``customer_id``."""
    purchases_df = filter_attributable_lines(lines).filter(~is_cancellation())
    spend_df = purchases_df.groupBy("customer_id").agg(
        money_sum(line_spend()).alias("total_spend")
    )
    ranked_df = with_rank(
        spend_df, "spend_rank", [-F.col("total_spend"), "customer_id"]
    )
    return ranked_df.withColumn("total_spend", F.col("total_spend").cast("double"))


def filter_snapshots(rows: DataFrame, months: Iterable[str]) -> DataFrame:
    """Filter ``rows`` to the given snapshot months."""
    return rows.filter(F.col("snapshot_month").isin(*months))


def unpivot_features(
    rows: DataFrame, id_cols: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot to long format: ``id_cols``, ``feature``, and ``value`` as a double."""
    wide_df = rows.select(*id_cols, *[F.col(name).cast("double") for name in features])
    return wide_df.unpivot(list(id_cols), list(features), "feature", "value")
