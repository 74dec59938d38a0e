"""Readers and writers for invoice lines and feed messages in structured file formats."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from comeback.sources import folders, headers
from comeback.sources.schemas import (
    LINE_COLUMNS,
    LINE_TYPES,
    MESSAGE_SCHEMA,
    TABLE_SCHEMAS,
    quoted,
)

SELF_DESCRIBING_FORMATS = ("parquet", "orc")

# Spark's defaults for text formats truncate timestamps to milliseconds, trim CSV values, read
# malformed values as null, and resolve CSV columns by position regardless of the header.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {"header": "true", "escape": '"'}
_NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_STRICT_OPTIONS = {"mode": "FAILFAST", "enforceSchema": "false"}
_READ_OPTIONS = {"json": _STRICT_OPTIONS, "csv": _STRICT_OPTIONS | _CSV_OPTIONS}
# Compress JSON, which repeats field names on every line. Gzip is not splittable, so cap file size.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "1000000",
}
_WRITE_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS | _COMPRESSION_OPTIONS,
    "csv": _TIMESTAMP_OPTIONS | _CSV_OPTIONS | _NO_TRIM_OPTIONS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the retailer's Parquet tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_lines(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    columns: Sequence[str] = LINE_COLUMNS,
    **options: str,
) -> DataFrame:
    """Read invoice lines from any file format available to Spark.

    ``columns`` are the source names of the eight fields; ``options`` are passed to Spark's reader.
    For CSV files that may be corrupt, use ``plans.ingest``, which quarantines invalid records.
    """
    file_format = file_format.lower()
    reader = spark.read.format(file_format).options(
        **_READ_OPTIONS.get(file_format, {}) | options
    )
    if file_format in SELF_DESCRIBING_FORMATS:
        # With an explicit schema, a missing column would silently be read as null.
        _require_columns(path, reader.load(path).columns, columns)
    fields = zip(columns, LINE_TYPES.values(), strict=True)
    lines_df = reader.schema(
        ", ".join(f"`{name}` {dtype}" for name, dtype in fields)
    ).load(path)
    return lines_df.withColumnsRenamed(dict(zip(columns, LINE_COLUMNS)))


def read_wide_lines(
    spark: SparkSession,
    path: str,
    file_format: str,
    columns: Sequence[str] = LINE_COLUMNS,
) -> DataFrame:
    """Read invoice lines like ``read_lines``, appending any extra columns in the merged schema.

    Raises ValueError if a Parquet or ORC file lacks one of the eight required columns. In formats
    that omit null fields, a missing column is only detected if it is absent from every file.
    """
    file_format = file_format.lower()

    def load(source_path: str, schema: str | None = None) -> DataFrame:
        options = _READ_OPTIONS.get(file_format, {})
        return spark.read.load(
            source_path, file_format, schema, mergeSchema=True, **options
        )

    merged_df = load(path)
    _require_columns(path, merged_df.columns, columns)
    if file_format in SELF_DESCRIBING_FORMATS and not _all_files_have_columns(
        merged_df, file_format, columns
    ):
        # A missing column is read as null, so only check files with an all-null required column.
        min_count = F.least(*[F.count(quoted(name)) for name in columns]).alias(
            "fewest"
        )
        candidates_df = (
            merged_df.groupBy("_metadata.file_path").agg(min_count).filter("fewest = 0")
        )
        for file_path, _ in candidates_df.toLocalIterator():
            _require_columns(file_path, load(unquote(file_path)).columns, columns)
    required_types = dict(zip(columns, LINE_TYPES.values(), strict=True))
    extra_types = {
        name: dtype for name, dtype in merged_df.dtypes if name not in required_types
    }
    fields = {
        quoted(name): dtype for name, dtype in (required_types | extra_types).items()
    }
    lines_df = load(path, ", ".join(map(" ".join, fields.items())))
    return lines_df.select(*fields).toDF(*LINE_COLUMNS, *extra_types)


def _all_files_have_columns(
    df: DataFrame, file_format: str, columns: Sequence[str]
) -> bool:
    """Return whether footers alone confirm that every input file of ``df`` has all ``columns``."""
    if (
        file_format != "parquet"
        or len(files := df.inputFiles()) > headers.MAX_OPENED_FILES
    ):
        return False
    return headers.footers_contain_columns(df.sparkSession, files, columns)


def _require_columns(
    path: str, actual_columns: Sequence[str], columns: Sequence[str]
) -> None:
    if missing := [name for name in columns if name not in actual_columns]:
        raise ValueError(f"{path} lacks the columns {missing}; it has {actual_columns}")


def write_lines(
    lines_df: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> None:
    """Write invoice lines to a new directory so that they round-trip through ``read_lines``.

    JSON is gzip-compressed unless ``compression`` is set to another codec or "none".
    """
    file_format = file_format.lower()
    options = _WRITE_OPTIONS.get(file_format, {}) | options
    lines_df.write.format(file_format).options(**options).save(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read feed messages from Parquet files."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader. With no limit, each micro-batch reads all pending files."""
    limit_options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    # By default, Spark ignores files modified more than a week before the newest file.
    return spark.readStream.options(maxFileAge="36500d", **limit_options)


def stream_messages(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed messages from a single Parquet file or a landing directory."""
    if folders.is_file(spark, path):
        # File streams require a directory or a glob, so convert the file path to a glob.
        parent, sep, file_name = path.rpartition("/")
        path = f"{parent}{sep}{{{file_name}}}"
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(MESSAGE_SCHEMA)
        .parquet(path)
    )
