"""Month ranges and input readers shared by the standard jobs."""

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.months import month_range
from comeback.operators.features import filter_snapshots, build_training_set
from comeback.sources.delimited import Dialect, restore_files
from comeback.sources.files import read_table, stream_messages, table_path
from comeback.sources.workspace import checkpoint

TRAINING_MONTHS = tuple(month_range("2011-05", "2011-09"))
VALIDATION_MONTH = "2011-10"
SCORING_MONTH = "2011-11"
MODEL_MONTHS = (*TRAINING_MONTHS, SCORING_MONTH)
MONITORED_MONTHS = (*TRAINING_MONTHS, VALIDATION_MONTH, SCORING_MONTH)

STORE_DIALECT = Dialect(line_end="\n")
BRANCH_DIALECT = Dialect(
    separator=";", header=False, date_format="dd/MM/yyyy HH:mm", line_end="\n"
)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main store's invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main store's feed messages as a stream."""
    return stream_messages(spark, table_path(data_dir, "invoice_feed"))


def restore_archive_table(
    spark: SparkSession, data_dir: str, table_name: str, work_dir: str
) -> str:
    """Restore an archive table as text files under ``work_dir`` and return their directory."""
    path = f"{work_dir}/files"
    restore_files(read_table(spark, data_dir, table_name), path)
    return path


def build_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature rows for the training months."""
    return build_training_set(read_ledger(spark, data_dir), TRAINING_MONTHS)


def build_training_and_later_rows(
    spark: SparkSession, data_dir: str, later_month: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training and ``later_month`` rows, checkpointed from a single ledger scan."""
    features_df = checkpoint(
        build_training_set(
            read_ledger(spark, data_dir), [*TRAINING_MONTHS, later_month]
        )
    )
    return filter_snapshots(features_df, TRAINING_MONTHS), filter_snapshots(
        features_df, [later_month]
    )
