"""Strict parsing of delimited invoice files with one record per line.

Spark's CSV reader tolerates stray quotes and loosely formatted numbers, so a corrupt record could
be accepted as a sale. This module reads files as splittable text and validates each line before
casting its fields to the declared schema. Invalid lines retain their raw text and an error reason.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from comeback.sources import folders, headers
from comeback.sources.files import create_stream_reader
from comeback.sources.schemas import EXPORT_COLUMNS, LINE_COLUMNS, LINE_TYPES
from comeback.sources.workspace import materialize_as_parquet

ISO_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Accepted numeric formats. The digit limits prevent values from overflowing their column types.
NUMBER_PATTERNS = {
    "quantity": "-?[0-9]{1,9}",
    "price": r"-?[0-9]{1,10}(?:\.[0-9]{1,2})?",
    "customer_id": "[0-9]{1,18}",
}

_NAMES = "restored-names"
_PARTS = "restored-parts"

# Date format tokens: numeric fields, quoted literals and punctuation.
_DATE_TOKEN_RE = re.compile(r"(yyyy|MM?|dd?|HH?|mm?|ss?|S{2,6})|'([^']+)'|([^A-Za-z'])")


def _escape_regex(text: str) -> str:
    """Escape ``text`` as a Java regex literal, valid inside or outside a character class."""
    return "".join(char if char.isalnum() else f"\\{char}" for char in text)


def _anchor_regex(pattern: str) -> str:
    return rf"\A{pattern}\z"


def _date_format_to_regex(date_format: str) -> tuple[str, str]:
    """Return a regex for ``date_format`` and a replacement that puts its fields in ISO order."""
    tokens = _DATE_TOKEN_RE.findall(date_format)
    letters = [field[0] for field, _, _ in tokens if field]
    if _DATE_TOKEN_RE.sub("", date_format) or sorted(letters) != sorted(
        {*letters, *"yMd"}
    ):
        raise ValueError(
            f"expected yyyy, M, d and perhaps H, m, s, S once each: {date_format!r}"
        )
    pattern = ""
    for field, literal, punctuation in tokens:
        if not field:
            pattern += _escape_regex(literal or punctuation)
        elif field == "yyyy":
            pattern += "(?<y>(?!0000)[0-9]{4})"
        else:
            pattern += f"(?<{field[0]}>[0-9]{{{len(field)},{max(len(field), 2)}}})"
    groups = {
        letter: f"${{{letter}}}" if letter in letters else "0" for letter in "yMdHmsS"
    }
    return pattern, "{y}-{M}-{d} {H}:{m}:{s}.{S}".format(**groups)


@dataclass(frozen=True)
class Dialect:
    """Format options for a source's delimited files.

    ``date_format`` is a Spark datetime pattern of numeric fields. If ``line_end`` is unset, lines
    may end in LF, CRLF or CR. Columns are resolved by position in export order. With ``by_name``,
    they are resolved from each file's header instead, which allows any order and extra columns.
    """

    separator: str = ","
    header: bool = True
    date_format: str = ISO_DATE_FORMAT
    line_end: str | None = None
    by_name: bool = False

    def __post_init__(self):
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(f"{self.separator!r} can't separate fields")
        if self.by_name and not self.header:
            raise ValueError("files without a header can't be read by name")
        _date_format_to_regex(self.date_format)

    @property
    def header_line(self) -> str:
        """The expected header line for this dialect."""
        return self.separator.join(EXPORT_COLUMNS)


def _split_fields(line: Column, separator: str) -> Column:
    """Split a line into raw fields, returning null if its quoting is malformed."""
    terminated_line = F.concat(line, F.lit(separator))
    separator = _escape_regex(separator)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    field_pattern = f'("(?:[^"]++|"")*+"|[^"{separator}]*+){separator}'
    quoted_fields = F.regexp_extract_all(terminated_line, F.lit(field_pattern))
    plain_fields = F.when(~line.contains('"'), F.split(line, separator))
    return plain_fields.when(
        terminated_line.rlike(_anchor_regex(f"(?:{field_pattern})++")), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _typed(name: str, dialect: Dialect) -> Column:
    """Cast the named string column to its declared type, returning null for malformed values."""
    text = F.col(name)
    if name == "invoice_date":
        pattern, replacement = _date_format_to_regex(dialect.date_format)
        is_iso = dialect.date_format == ISO_DATE_FORMAT
        iso_text = text if is_iso else F.regexp_replace(text, pattern, replacement)
        text = F.when(text.rlike(_anchor_regex(pattern)), iso_text)
    elif name in NUMBER_PATTERNS:
        text = F.when(text.rlike(_anchor_regex(NUMBER_PATTERNS[name])), text)
    return text.try_cast(LINE_TYPES[name])


def parse_records(lines_df: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Parse ``line_text`` and add the eight typed invoice columns and a ``reason`` column.

    Empty lines and headers are dropped wherever they appear. ``reason`` is null for valid records,
    ``fields`` for bad quoting or a wrong field count, and otherwise the first malformed field's
    name. With ``dialect.by_name``, rows must include their file's ``layout``, and any additional
    fields are returned in the ``extras`` map.
    """
    line = F.col("line_text")
    fields = F.col("_fields")
    if dialect.by_name:
        header = F.col("layout.header")
        num_fields = F.col("layout.width")
        positions = [F.col("layout.places")[i] for i in range(len(LINE_COLUMNS))]
        # Keep empty extra fields as empty strings, since null means the file lacks the column.
        extra_values = F.transform_values(
            "layout.extra_places",
            lambda _, pos: F.coalesce(_unquote(F.get(fields, pos)), F.lit("")),
        )
        extra_cols = [
            F.when(F.array_size(fields) == num_fields, extra_values).alias("extras")
        ]
    else:
        header = F.lit(dialect.header_line if dialect.header else "")
        num_fields = len(LINE_COLUMNS)
        positions, extra_cols = range(num_fields), []
    raw_cols = {
        name: _unquote(F.get(fields, pos)) for name, pos in zip(LINE_COLUMNS, positions)
    }
    records_df = (
        lines_df.filter(~line.isin(F.lit(""), header))
        .withColumn("_fields", _split_fields(line, dialect.separator))
        .withColumns(raw_cols)
        .withColumns({f"_{name}": _typed(name, dialect) for name in LINE_COLUMNS})
    )
    reason = F.when(~F.array_size(fields).eqNullSafe(num_fields), "fields")
    for name, dtype in LINE_TYPES.items():
        if dtype != "string":
            reason = reason.when(F.isnotnull(name) & F.isnull(f"_{name}"), name)
    typed_cols = [F.col(f"_{name}").alias(name) for name in LINE_COLUMNS]
    input_cols = lines_df.drop("layout").columns
    parsed_df = records_df.select(
        *input_cols, *typed_cols, reason.alias("reason"), *extra_cols
    )
    # The generator blocks predicate pushdown, which would re-parse the line for each predicate.
    return parsed_df.select(
        *input_cols, F.inline(F.array(F.struct(*parsed_df.columns[len(input_cols) :])))
    )


def restore_files(archive_df: DataFrame, output_dir: str) -> None:
    """Write archived lines (``file_name``, ``line_no``, ``line_text``) back out as text files.

    Each file becomes a directory of part files, so no single task has to write all of a large file.
    Directories are named by a hash of the file name, which may itself be too long, and a lookup
    table alongside them maps hashes back to names. Lines end in LF.
    """
    hashed_df = archive_df.withColumn("file_id", F.sha2("file_name", 256))
    hashed_df.select("file_id", "file_name").distinct().write.parquet(
        f"{output_dir}/{_NAMES}"
    )
    # Readers strip a BOM (U+FEFF) at the start of a part file; prepend an empty line to keep it.
    line = F.col("line_text")
    bom_safe_line = F.when(
        line.startswith("\ufeff"), F.concat(F.lit("\n"), line)
    ).otherwise(line)
    sorted_df = hashed_df.sortWithinPartitions("file_id", "line_no").select(
        "file_id", bom_safe_line
    )
    sorted_df.write.partitionBy("file_id").text(f"{output_dir}/{_PARTS}")


def read_text_lines(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read ``file_name`` and ``line_text`` from plain text files or ``restore_files`` output.

    With ``dialect.by_name``, only plain files are supported and each file's ``layout`` is added.
    """
    if not dialect.by_name:
        return _load_text_lines(spark, spark.read, path, dialect)
    text_df = spark.read.text(path, lineSep=dialect.line_end)
    lines_df = text_df.select(
        _plain_file_name(), text_df["value"].alias("line_text"), "_metadata.file_path"
    )
    return lines_df.join(_resolve_layouts(text_df, dialect), "file_path").drop(
        "file_path"
    )


def stream_text_lines(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files as they arrive in a directory, with the same output as ``read_text_lines``."""
    if dialect.by_name:
        raise ValueError("a stream of files can't be read by name")
    return _load_text_lines(
        spark, create_stream_reader(spark, files_per_batch), path, dialect
    )


def _load_text_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    dialect: Dialect,
) -> DataFrame:
    if folders.glob(spark, f"{path}/{_NAMES}"):
        names_df = spark.read.schema("file_id string, file_name string").parquet(
            f"{path}/{_NAMES}"
        )
        reader = reader.schema("value string, file_id string")
        parts_df = reader.text(f"{path}/{_PARTS}", lineSep=dialect.line_end)
        text_df = parts_df.join(names_df, "file_id").select("file_name", "value")
    else:
        text_df = reader.text(path, lineSep=dialect.line_end).select(
            _plain_file_name(), "value"
        )
    return text_df.toDF("file_name", "line_text")


def _plain_file_name() -> Column:
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded_name).alias("file_name")


def _read_headers(text_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return each ``file_path`` with its first non-empty line as ``header``."""
    files = text_df.inputFiles()
    if len(files) <= headers.MAX_OPENED_FILES:
        return headers.read_first_lines(text_df.sparkSession, files, dialect.line_end)
    first_block_df = text_df.filter("_metadata.file_block_start = 0 AND value != ''")
    numbered_df = first_block_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id()
    )
    by_file = numbered_df.toDF("file_path", "line", "number").groupBy("file_path")
    return by_file.agg(F.min_by("line", "number").alias("header"))


def _resolve_layouts(text_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return each ``file_path`` with a ``layout`` struct of its header and column positions.

    Raises ValueError if a file lacks one of the eight required columns or has duplicate names.
    """
    fields = F.coalesce(_split_fields(F.col("header"), dialect.separator), F.array())
    names = F.transform(
        fields, lambda field: F.coalesce(_unquote(field), F.lit("unnamed"))
    )
    headers_df = materialize_as_parquet(
        _read_headers(text_df, dialect).withColumn("names", names), "file-layouts"
    )

    missing = F.array_except(F.lit(list(EXPORT_COLUMNS)), "names")
    invalid_df = headers_df.filter(
        (F.size(missing) > 0) | (F.array_distinct("names") != F.col("names"))
    )
    for file_path, actual_names, missing_names in invalid_df.select(
        "file_path", "names", missing
    ).take(1):
        error = (
            f"lacks the columns {missing_names}"
            if missing_names
            else "names a column twice"
        )
        raise ValueError(f"{file_path} {error}; it has {actual_names}")

    def get_position(name: Column | str) -> Column:
        return F.array_position("names", name).cast("int") - 1

    extra_names = F.array_except("names", F.lit(list(EXPORT_COLUMNS)))
    layout = F.struct(
        "header",
        F.size("names").alias("width"),
        F.array(*map(get_position, EXPORT_COLUMNS)).alias("places"),
        F.map_from_arrays(extra_names, F.transform(extra_names, get_position)).alias(
            "extra_places"
        ),
    )
    return headers_df.select("file_path", layout.alias("layout"))
