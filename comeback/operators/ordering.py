"""Distributed ranks and running totals for groups too large for a single task.

Rows are range-partitioned into ranges of similar size. Each range is summed independently, then
offset by the total of the preceding ranges. Only the offsets (fewer rows than ranges plus groups)
are broadcast or pass through a window over an entire group. Use this for a few large groups, such
as months or features; for many small groups, a plain window is enough.

Group keys must be non-null, and the sort key must be unique within each group. Sorting is
ascending, so negate a numeric column for descending order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.parallel import get_shuffle_partitions
from comeback.sources.workspace import materialize_as_parquet

RANGE_COLUMN = "range_no"
_SAMPLES_PER_RANGE = 50


def with_range_ids(
    rows: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str]
) -> DataFrame:
    """Materialize the rows and add ``range_no``, which increases with the group and sort keys.

    Range boundaries come from a fixed-size sample. They affect only how evenly tasks are balanced,
    never the final results.
    """
    rows, num_partitions = materialize_as_parquet(
        rows, "ordered-rows"
    ), get_shuffle_partitions(rows.sparkSession)
    key_cols = [
        F.col(col) if isinstance(col, str) else col for col in (*group_cols, *order_by)
    ]
    sort_key = F.struct(*[col.alias(f"part_{i}") for i, col in enumerate(key_cols)])
    sample_df = rows.sample(
        min(1.0, _SAMPLES_PER_RANGE * num_partitions / max(rows.count(), 1)), seed=0
    )
    keys_df = sample_df.agg(F.sort_array(F.collect_list(sort_key)).alias("keys"))
    split_points = F.expr(
        f"filter(keys, (key, at) -> (at + 1) % (size(keys) DIV {num_partitions} + 1) = 0)"
    )
    bounds = F.from_json(
        F.lit(keys_df.select(F.to_json(split_points)).first()[0]),
        keys_df.schema[0].dataType,
    )

    def binary_search_step(position: Column, step: Column) -> Column:
        return position + F.when(
            sort_key > F.get(bounds, position + step - 1), step
        ).otherwise(0)

    steps = F.lit(
        [1 << power for power in reversed(range(num_partitions.bit_length()))]
    )
    return rows.withColumn(
        RANGE_COLUMN, F.aggregate(steps, F.lit(0), binary_search_step)
    )


def with_range_running_totals(
    ranged_df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column | str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Add ``within_<col>``, the running total within each range, using a single shuffle."""
    # Assign one range per partition; hash partitioning would overload some and leave others empty.
    partitioned_df = ranged_df.repartitionById(
        get_shuffle_partitions(ranged_df.sparkSession), RANGE_COLUMN
    )
    running_window = Window.partitionBy(*group_cols, RANGE_COLUMN).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned_df.withColumns(
        {f"within_{name}": F.sum(name).over(running_window) for name in value_cols}
    )


def sum_preceding_ranges(value_col: str, group_cols: Sequence[str]) -> Column:
    """Sum ``value_col`` over the group's preceding ranges. Expects one row per group and range."""
    return F.sum(value_col).over(
        Window.partitionBy(*group_cols).orderBy(RANGE_COLUMN)
    ) - F.col(value_col)


def with_running_totals(
    rows: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<col>`` (inclusive running total) and ``all_<col>`` (total) per group."""
    ranged_df = with_range_ids(rows, order_by, group_cols)
    range_key = [*group_cols, RANGE_COLUMN]
    group_window = Window.partitionBy(*group_cols)
    range_totals_df = ranged_df.groupBy(*range_key).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets_df = range_totals_df.select(
        *range_key,
        *[
            sum_preceding_ranges(name, group_cols).alias(f"before_{name}")
            for name in value_cols
        ],
        *[F.sum(name).over(group_window).alias(f"all_{name}") for name in value_cols],
    )
    within_range_df = with_range_running_totals(
        ranged_df, value_cols, order_by, group_cols
    )
    return within_range_df.join(F.broadcast(offsets_df), range_key).select(
        *rows.columns,
        *[
            F.expr(f"before_{name} + within_{name} AS running_{name}")
            for name in value_cols
        ],
        *[f"all_{name}" for name in value_cols],
    )


def with_rank(
    rows: DataFrame,
    rank_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``rank_col``.

    If ``size`` is given, also add the group's row count under that column name.
    """
    counted_df = with_running_totals(
        rows.withColumn("ones", F.lit(1)), ["ones"], order_by, group_cols
    )
    ranked_df = counted_df.withColumnRenamed("running_ones", rank_col).drop("ones")
    return (
        ranked_df.withColumnRenamed("all_ones", size)
        if size
        else ranked_df.drop("all_ones")
    )
