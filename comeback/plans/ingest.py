"""Load invoice files into typed tables."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from comeback.operators.reports import control_totals
from comeback.parallel import map_concurrently
from comeback.plans.ledger import InvoiceLedger
from comeback.sources.delimited import Dialect, parse_records, read_text_lines
from comeback.sources.files import read_lines, read_wide_lines, write_lines
from comeback.sources.schemas import (
    ARCHIVE_SCHEMA,
    EXPORT_COLUMNS,
    LINE_COLUMNS,
    LINE_SCHEMA,
)
from comeback.sources.tables import Table
from comeback.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

GOOD, QUARANTINED = "good", "quarantined"
MAX_EXTRAS = 1000


def classify_records(text_lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Build ``RecordTable`` rows: parsed values for valid records, raw text for invalid ones."""
    is_valid = F.col("reason").isNull()
    return parse_records(text_lines, dialect).select(
        "file_name",
        *[F.when(is_valid, F.col(name)).alias(name) for name in LINE_COLUMNS],
        F.when(is_valid, F.col("extras") if dialect.by_name else None).alias("extras"),
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        "reason",
        F.when(is_valid, GOOD).otherwise(QUARANTINED).alias("status"),
    )


class RecordTable(Table):
    """Ingested records, partitioned by status into valid typed lines and quarantined records.

    Both partitions come from one write, so each file is parsed once and they are always consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"file_name string, {LINE_SCHEMA}, extras map<string, string>, line_text string, "
            "reason string, status string"
        )
        super().__init__(spark, path, schema, partition_by=["status"])

    def lines(self) -> DataFrame:
        """Return the valid records as typed invoice lines, with their source file name."""
        return (
            self.read()
            .filter(F.col("status") == GOOD)
            .select("file_name", *LINE_COLUMNS)
        )

    def wide_lines(self, extra_names: Collection[str] | None = None) -> DataFrame:
        """Return the valid records as typed invoice lines, plus a string column per extra field.

        If ``extra_names`` is not given, the records are scanned to discover the names.
        """
        valid_records = self.read().filter(F.col("status") == GOOD)
        if extra_names is None:
            distinct_keys = valid_records.select(
                F.explode(F.map_keys("extras"))
            ).distinct()
            extra_names = [name for (name,) in distinct_keys.take(MAX_EXTRAS + 1)]
        if len(extra_names) > MAX_EXTRAS:
            raise ValueError(f"the files have more than {MAX_EXTRAS} further columns")
        extra_cols = [F.col("extras")[name].alias(name) for name in sorted(extra_names)]
        return valid_records.select(*LINE_COLUMNS, *extra_cols)

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their file name, raw text and rejection reason."""
        rejected = self.read().filter(F.col("status") == QUARANTINED)
        return rejected.select("file_name", "line_text", "reason")


def report_rejected_records(rejected: DataFrame, path: str) -> dict[str, int]:
    """Log the quarantine path and the rejected record counts by reason, and return the counts."""
    counts = dict(sorted(rejected.groupBy("reason").count().collect()))
    level = logging.WARNING if counts else logging.INFO
    log.log(
        level, "quarantined %d records in %s: %s", sum(counts.values()), path, counts
    )
    return counts


def ingest_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    dialect: Dialect = Dialect(),
    extras: Observation | None = None,
) -> RecordTable:
    """Load delimited files into a table, quarantining invalid records instead of failing.

    A rerun overwrites the table. If given, the ``extras`` observation collects the ``names`` metric
    during the write: the distinct lists of extra column names found in valid records.
    """
    table = RecordTable(spark, table_path)
    records = classify_records(read_text_lines(spark, input_path, dialect), dialect)
    if extras is not None:
        records = records.observe(
            extras, F.collect_set(F.map_keys("extras")).alias("names")
        )
    table.replace(records)
    report_rejected_records(table.quarantine(), table.path)
    return table


def load_lines(
    spark: SparkSession,
    input_path: str,
    file_format: str,
    records_path: str | None = None,
    dialect: Dialect = Dialect(),
    columns: Sequence[str] = LINE_COLUMNS,
) -> DataFrame:
    """Load invoice lines from files in any supported format.

    CSV is staged in a record table, at ``records_path`` or in the shared scratch directory, so that
    it is validated and parsed only once. The ``records`` and ``ledger`` formats read an existing
    ``RecordTable`` and ``InvoiceLedger``. Other Spark formats are read in place, with ``columns``
    naming the eight standard fields. If ``dialect.by_name`` is set, any extra columns in the files
    follow those eight, regardless of format.
    """
    match file_format.lower():
        case "csv":
            records_path = records_path or new_scratch_path(spark, "records")
            observation = Observation() if dialect.by_name else None
            table = ingest_files(spark, input_path, records_path, dialect, observation)
            if observation is not None:
                return table.wide_lines(set().union(*observation.get["names"]))
        case "records":
            table = RecordTable(spark, input_path).existing()
        case "ledger":
            return (
                InvoiceLedger(spark, input_path).existing().read().select(*LINE_COLUMNS)
            )
        case _:
            read_fn = read_wide_lines if dialect.by_name else read_lines
            return read_fn(spark, input_path, file_format, columns)
    return table.wide_lines() if dialect.by_name else table.lines().drop("file_name")


def load_mixed_layouts(
    spark: SparkSession,
    formats: Mapping[str, str],
    records_folder: str,
    dialect: Dialect = Dialect(),
    columns: Sequence[str] = EXPORT_COLUMNS,
) -> DataFrame:
    """Load lines from each path in ``formats`` (path to file format) and union them by name.

    Columns beyond the eight standard ones are null for lines from files that lack them.
    """
    dialect = replace(dialect, by_name=True)
    source_dfs = [
        load_lines(
            spark, path, file_format, f"{records_folder}/{index}", dialect, columns
        )
        for index, (path, file_format) in enumerate(formats.items(), 1)
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)


def audit_archive(
    archive: DataFrame, quarantine_path: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Validate archived text lines; write and return the invalid ones with location and reason."""
    table = Table(
        archive.sparkSession, quarantine_path, f"{ARCHIVE_SCHEMA}, reason string"
    )
    table.replace(parse_records(archive, dialect).filter(F.col("reason").isNotNull()))
    rejected = table.read()
    report_rejected_records(rejected, table.path)
    return rejected


def export_and_reconcile(
    lines: DataFrame, output_dir: str, formats: Sequence[str]
) -> DataFrame:
    """Write ``lines`` in each format, read each copy back and return its control totals."""
    spark = lines.sparkSession

    def round_trip(file_format: str) -> DataFrame:
        path = f"{output_dir}/{file_format}"
        write_lines(lines, path, file_format)
        return read_lines(spark, path, file_format).withColumn(
            "file_format", F.lit(file_format)
        )

    reloaded_lines = reduce(
        DataFrame.unionByName, map_concurrently(spark, round_trip, formats)
    )
    return control_totals(reloaded_lines, "file_format")
