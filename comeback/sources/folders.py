"""Versioned output directories on any file system that Spark can write to.

Jobs never overwrite or delete data. Each write goes to a new ``version=<n>/write=<tag>`` directory
and is committed only once its ``_SUCCESS`` marker exists, so readers never see partial output from
an interrupted job. Each path supports a single writer at a time.
"""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True, order=True)
class Version:
    """The version number, tag and output directory of a single write."""

    number: int
    tag: str
    path: str


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def mark_committed(spark: SparkSession, version_dir: str) -> None:
    """Commit a version that spans multiple Spark writes by creating its success marker."""
    fs, hadoop_path = _resolve_path(spark, f"{version_dir}/{SUCCESS_MARKER}")
    fs.createNewFile(hadoop_path)


def list_committed_versions(spark: SparkSession, path: str) -> list[Version]:
    """Return the committed versions under ``path``, oldest first."""
    versions = []
    for marker in glob(spark, f"{path}/version=*/write=*/{SUCCESS_MARKER}"):
        version_dir, number, tag = re.match(
            r"(.*/version=(\d+)/write=([^/]+))/", marker
        ).groups()
        versions.append(Version(int(number), tag, version_dir))
    return sorted(versions)


def next_version(
    spark: SparkSession, path: str, tag: str, last_number: int | None = None
) -> Version:
    """Return the next version, after ``last_number`` if given. Uncommitted numbers aren't reused."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", tag):
        raise ValueError(
            f"a write's tag may hold letters, digits, _ and -, got {tag!r}"
        )
    if last_number is None:
        last_number = max(
            map(int, parse_partition_values(glob(spark, f"{path}/version=*"))),
            default=0,
        )
    fs, hadoop_path = _resolve_path(
        spark, f"{path}/version={last_number + 1}/write={tag}"
    )
    return Version(last_number + 1, tag, fs.makeQualified(hadoop_path).toString())


def parse_partition_values(paths: list[str]) -> list[str]:
    """Extract the values from ``<column>=<value>`` partition paths."""
    return [path.rpartition("=")[2] for path in paths]
