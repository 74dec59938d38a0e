"""Read column names from file headers and footers without scanning the data.

Spark's readers can't stop after a file's header, so the files are opened on the driver. This costs
one round trip per file, so callers fall back to a scan above ``MAX_OPENED_FILES``.
"""

from codecs import BOM_UTF8
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.parallel import map_concurrently
from comeback.sources.literals import create_small_df

MAX_OPENED_FILES = 1000


def read_first_lines(
    spark: SparkSession, files: Sequence[str], line_end: str | None
) -> DataFrame:
    """Return ``file_path`` and ``header`` (the first non-empty line) for each file that has one.

    ``files`` are URIs from ``inputFiles``. ``file_path`` uses the same format as ``_metadata``.
    """
    hadoop = spark._jvm.org.apache.hadoop
    codecs = spark._jvm.org.apache.spark.io.HadoopCodecStreams
    conf = spark._jsparkSession.sessionState().newHadoopConf()

    def read_header(uri: str) -> tuple[str, bytes]:
        path = _to_hadoop_path(spark, uri)
        line = hadoop.io.Text()
        with closing(codecs.createInputStream(conf, path)) as stream:
            reader = hadoop.util.LineReader(
                stream, conf, line_end and line_end.encode()
            )
            reader.readLine(line)
            header = line.copyBytes().removeprefix(BOM_UTF8)
            while not header and reader.readLine(line):
                header = line.copyBytes()
        return path.toUri().toString(), header

    # Pass headers as bytes so they still match their source lines when they are not valid UTF-8.
    header_rows = map_concurrently(spark, read_header, files)
    headers_df = create_small_df(
        spark, header_rows, "file_path string, header binary"
    ).coalesce(1)
    return headers_df.withColumn("header", F.col("header").cast("string")).filter(
        "header != ''"
    )


def footers_contain_columns(
    spark: SparkSession, files: Sequence[str], columns: Sequence[str]
) -> bool:
    """Return whether every Parquet file's footer schema contains all ``columns``."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    conf = spark._jsparkSession.sessionState().newHadoopConf()

    def has_all_columns(uri: str) -> bool:
        input_file = parquet.util.HadoopInputFile.fromPath(
            _to_hadoop_path(spark, uri), conf
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return all(map(reader.getFileMetaData().getSchema().containsField, columns))

    return all(map_concurrently(spark, has_all_columns, files))


def _to_hadoop_path(spark: SparkSession, uri: str):
    """Convert an escaped URI to a Hadoop path, via a string so ``file:///`` becomes ``file:/``."""
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    return path_cls(path_cls(spark._jvm.java.net.URI(uri)).toString())
