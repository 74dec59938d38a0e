"""Skew-aware joins for data in which one key may account for a large share of the rows.

Each join broadcasts the other side only when it is known to be small. Otherwise it shuffles in a
way that prevents a hot key from overloading a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.parallel import get_shuffle_partitions
from comeback.sources.workspace import materialize_as_parquet

# Maximum number of short keys to broadcast (a few tens of megabytes).
BROADCAST_KEYS = 2_000_000
# Maximum size of a broadcast lookup table containing free text, measured as serialized JSON.
BROADCAST_BYTES = 32 * 2**20


def semi_join_customers(lines: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return the lines whose customer is in ``customers_df``, with ``customer_id`` first."""
    return lines.join(_materialize_customers(customers_df), "customer_id", "left_semi")


def anti_join_customers(lines: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return the lines whose customer is not in ``customers_df``, with ``customer_id`` first."""
    return lines.join(_materialize_customers(customers_df), "customer_id", "left_anti")


def _materialize_customers(customers_df: DataFrame) -> DataFrame:
    """Materialize the customer IDs so Spark can broadcast them if small, or else split skewed
    partitions. Skew join handling doesn't apply when this side comes directly from an aggregation.
    """
    return materialize_as_parquet(customers_df.select("customer_id"), "customers")


def join_on_low_cardinality_key(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join customer rows to a lookup table on a low-cardinality ``key``, such as the month.

    If the lookup table is too large to broadcast, salt the rows by customer and replicate the
    lookup table for each salt value.
    """
    size_bytes = F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    if lookup_df.agg(size_bytes).first()[0] <= broadcast_bytes:
        return rows.join(F.broadcast(lookup_df), key)
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn("_slice", F.pmod(F.xxhash64("customer_id"), num_salts))
    replicated_df = lookup_df.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [key, "_slice"]).drop("_slice")


def filter_by_keys(
    table: DataFrame, keys_df: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Semi-join a much larger ``table`` to ``keys_df``. Pass ``key_count`` to skip the count."""
    can_broadcast = (
        keys_df.count() if key_count is None else key_count
    ) <= BROADCAST_KEYS
    return table.join(
        F.broadcast(keys_df) if can_broadcast else keys_df, keys_df.columns, "left_semi"
    )


def select_new_rows(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Deduplicate ``rows`` by ``key`` and drop those whose key is already in ``existing_df``."""
    return rows.dropDuplicates(list(key)).join(
        existing_df.select(*key), list(key), "left_anti"
    )
