"""Exact evaluation metrics for scores and predictions against the binary ``label`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.lines import sum_or_zero
from comeback.operators.ordering import (
    RANGE_COLUMN,
    sum_preceding_ranges,
    with_running_totals,
    with_range_ids,
    with_rank,
    with_range_running_totals,
)

LABEL_COUNTS = ("positives", "negatives")


def label_counts() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    label = F.col("label")
    return [
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    ]


def sum_label_counts() -> list[Column]:
    """Return aggregate expressions that sum the columns produced by ``label_counts``."""
    return [sum_or_zero(name).alias(name) for name in LABEL_COUNTS]


def cumulative_label_counts(
    rows: DataFrame,
    score_col: str,
    group_cols: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Count positives and negatives per distinct score, with running and group totals."""
    counts_df = rows.groupBy(*group_cols, score_col).agg(*label_counts())
    sort_key = -F.col(score_col) if descending else F.col(score_col)
    return with_running_totals(counts_df, LABEL_COUNTS, [sort_key], group_cols)


def concordant_pairs(running_negatives_col: str) -> Column:
    """Return an aggregate that counts positive-negative pairs in which the positive scores higher.
    Ties count as half. The running total must be in ascending score order.
    """
    return F.expr(f"sum(positives * ({running_negatives_col} - negatives / 2))")


def pair_fraction(pair_count: Column) -> Column:
    """Divide ``pair_count`` by the number of positive-negative pairs; null if there are none."""
    return F.try_divide(pair_count, F.expr("double(sum(positives)) * sum(negatives)"))


def roc_auc(
    rows: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the label counts and exact ROC AUC per group, without binning.

    Concordant pairs are counted within each score range, then each range's positives are paired
    with the negatives of all lower ranges.
    """
    counts_df = rows.groupBy(*group_cols, score_col).agg(*label_counts())
    ranges_df = (
        with_range_running_totals(
            with_range_ids(counts_df, [score_col], group_cols),
            ["negatives"],
            [score_col],
            group_cols,
        )
        .groupBy(*group_cols, RANGE_COLUMN)
        .agg(*sum_label_counts(), concordant_pairs("within_negatives").alias("won"))
        .withColumn("lower_negatives", sum_preceding_ranges("negatives", group_cols))
    )
    concordant_count = F.expr("sum(won + double(positives) * lower_negatives)")
    return ranges_df.groupBy(*group_cols).agg(
        *sum_label_counts(), pair_fraction(concordant_count).alias("auc")
    )


def overall_auc(rows: DataFrame, score_col: str) -> float | None:
    """Return the ROC AUC over all rows, or ``None`` unless both labels are present."""
    return roc_auc(rows, score_col).first().auc


def roc_curve(rows: DataFrame, score_col: str) -> DataFrame:
    """Return one ROC point per distinct score, predicting 1 at or above that threshold."""
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    positives = F.col("all_positives")
    negatives = F.col("all_negatives")
    return cumulative_label_counts(rows, score_col, descending=True).select(
        F.col(score_col).alias("threshold"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        F.try_divide(tp, positives).alias("true_positive_rate"),
        F.try_divide(fp, negatives).alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision_value"),
        ((tp + negatives - fp) / (positives + negatives)).alias("accuracy"),
    )


def decile_lift(
    rows: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute lift and cumulative recall per customer decile, highest scores first."""
    ranked_df = with_rank(
        rows, "rank", [-F.col(score_col), "customer_id"], group_cols, size="size"
    )
    decile = F.expr("CAST(10 * (rank - 1) DIV size + 1 AS INT)").alias("decile")
    deciles_df = ranked_df.groupBy(*group_cols, decile).agg(
        F.count("*").alias("customers"), F.count_if(F.col("label") == 1).alias("buyers")
    )
    group_window = Window.partitionBy(*group_cols)
    total_buyers = F.sum("buyers").over(group_window)
    base_rate = total_buyers / F.sum("customers").over(group_window)
    cumulative_buyers = F.sum("buyers").over(group_window.orderBy("decile"))
    return deciles_df.withColumns(
        {
            "lift": F.try_divide(F.col("buyers") / F.col("customers"), base_rate),
            "cumulative_recall": F.try_divide(cumulative_buyers, total_buyers),
        }
    )


def confusion_matrix(
    rows: DataFrame, prediction_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, accuracy and error rate of a binary prediction per group."""
    predicted = F.col(prediction_col) == 1
    actual = F.col("label") == 1
    accuracy = F.try_divide(F.count_if(predicted == actual), F.count("*"))
    return rows.groupBy(*group_cols).agg(
        F.count_if(predicted & actual).alias("true_positives"),
        F.count_if(predicted & ~actual).alias("false_positives"),
        F.count_if(~predicted & ~actual).alias("true_negatives"),
        F.count_if(~predicted & actual).alias("false_negatives"),
        accuracy.alias("accuracy"),
        (1 - accuracy).alias("error_rate"),
    )


def calibration_curve(
    rows: DataFrame, probability_col: str, num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed buying rates in equal-width probability bins (1-based)."""
    bin_number = F.least(
        F.floor(F.col(probability_col) * num_bins) + 1, F.lit(num_bins)
    ).cast("int")
    return rows.groupBy(bin_number.alias("band")).agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("label") == 1).alias("buyers"),
        F.avg(probability_col).alias("predicted_rate"),
        F.avg("label").alias("observed_rate"),
    )


def log_loss(
    rows: DataFrame, probability_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean negative log-probability of the true label per group."""
    true_label_prob = F.when(F.col("label") == 1, F.col(probability_col)).otherwise(
        1 - F.col(probability_col)
    )
    loss = F.when(true_label_prob > 0, -F.ln(true_label_prob)).otherwise(float("inf"))
    return rows.groupBy(*group_cols).agg(F.avg(loss).alias("log_loss"))
