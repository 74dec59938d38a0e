"""Deterministic train/test splits and folds based on a hash of the row key.

``randomSplit`` depends on partitioning, so a rerun or a retried task can move rows between splits.
A seeded hash of the key is stable and needs neither a sort nor a cache.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.operators.snapshots import ROW_KEY

TRAIN, TEST = "train", "test"
TEST_SHARE = 0.3
SEED = 42
_NUM_BUCKETS = 1_000_000


def _hash_bucket(key_cols: Sequence[str], num_buckets: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *key_cols), num_buckets)


def _split(
    rows: DataFrame, key_cols: Sequence[str], test_share: float, seed: int
) -> DataFrame:
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must lie within 0..1, got {test_share}")
    is_test = _hash_bucket(key_cols, _NUM_BUCKETS, seed) < test_share * _NUM_BUCKETS
    return rows.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def split_rows(
    rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column, assigned independently for each snapshot month and customer."""
    return _split(rows, ROW_KEY, test_share, seed)


def split_customers(
    rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column, assigned per customer so that none is in both train and test."""
    return _split(rows, ["customer_id"], test_share, seed)


def select_split(rows: DataFrame, split_name: str) -> DataFrame:
    """Return the rows that belong to the given split."""
    return rows.filter(F.col("split") == split_name)


def with_folds(rows: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a ``fold`` column from 1 to ``num_folds``, assigned per customer."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {num_folds}")
    return rows.withColumn(
        "fold", (_hash_bucket(["customer_id"], num_folds, seed) + 1).cast("int")
    )
