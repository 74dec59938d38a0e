"""Parquet tables with atomic, retry-safe writes.

Plain Parquet has no upsert, and Spark's overwrite deletes before it writes, so an interrupted job
would lose the table. Instead, each write adds a version directory (see ``folders``) and readers
resolve the current ones. Jobs write only through these classes, so a table format could replace
them.
"""

import itertools
import re
from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comeback.operators.joins import BROADCAST_KEYS, select_new_rows, filter_by_keys
from comeback.parallel import get_shuffle_partitions
from comeback.sources import folders
from comeback.sources.literals import create_small_df

INITIAL_LOAD = "opening"
FULL_WRITE = "full"
COMPACT_AFTER = 8
MIN_BUCKETS = 32

# A merge tag encodes the compaction level and the first version number that it supersedes.
_MERGE_TAG_RE = re.compile(r"merge-(\d+)-from-(\d+)")
_MAX_LISTED_PARTITIONS = 16


class Table:
    """A versioned table that supports appends and full overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._struct = StructType.fromDDL(schema)
        self.columns = self._struct.fieldNames()
        self.partition_by = list(partition_by)
        self._written: list[folders.Version] = []

    def is_unwritten(self) -> bool:
        """Return whether the table has no committed versions."""
        return not self._versions()

    def existing(self) -> Self:
        """Return this table, or raise FileNotFoundError if it has no committed versions."""
        if self.is_unwritten():
            raise FileNotFoundError(f"no table has been written under {self.path}")
        return self

    def holds(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(version.tag == tag for version in self._versions())

    def open_with(self, rows: DataFrame) -> None:
        """Write ``rows`` as the initial load, unless the table already has a committed version."""
        if self.is_unwritten():
            self.append(rows, INITIAL_LOAD)

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append ``rows``. The write is idempotent if ``tag`` is given."""
        if tag is None or not self.holds(tag):
            self._write(rows, self._next_version(tag or "append"))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._write(rows, self._next_version(FULL_WRITE))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._scan(self._current_folders()).select(*self.columns)

    def read_write(self, tag: str) -> DataFrame:
        """Read only the rows from the latest write with this tag."""
        paths = [version.path for version in self._versions() if version.tag == tag]
        return self._scan(paths[-1:]).select(*self.columns)

    def partition_values(self) -> set[str]:
        """Return the values of the first partition column, parsed from directory names."""
        return set(self._partition_folders())

    def superseded_folders(self) -> list[str]:
        """Return committed directories with no current rows, for a retention policy to expire."""
        current_dirs = [f"{directory}/" for directory in self._current_folders()]
        return [
            version.path
            for version in self._versions()
            if not any(
                directory.startswith(f"{version.path}/") for directory in current_dirs
            )
        ]

    def _wrote_last(self) -> bool:
        """Return whether this instance wrote the latest version, so its version cache is valid."""
        next_path = (
            self._written and f"{self.path}/version={self._written[-1].number + 1}"
        )
        return bool(next_path) and not folders.glob(self.spark, next_path)

    def _versions(self) -> list[folders.Version]:
        if self._wrote_last():
            return self._written
        return folders.list_committed_versions(self.spark, self.path)

    def _next_version(self, tag: str) -> folders.Version:
        last_number = self._written[-1].number if self._wrote_last() else None
        return folders.next_version(self.spark, self.path, tag, last_number)

    def _current_versions(self) -> list[folders.Version]:
        current = []
        for version in self._versions():
            if version.tag == FULL_WRITE:
                current = []
            elif merge_match := _MERGE_TAG_RE.fullmatch(version.tag):
                current = [v for v in current if v.number < int(merge_match[2])]
            current.append(version)
        return current

    def _current_folders(self) -> list[str]:
        return [version.path for version in self._current_versions()]

    def _partition_folders(self) -> dict[str, str]:
        """Map each value of the first partition column to its latest directory."""
        paths = self._partitions_like("*")
        return dict(zip(folders.parse_partition_values(paths), paths))

    def _partitions_like(self, pattern: str) -> list[str]:
        dir_glob = f"{self.partition_by[0]}={pattern}"
        versions = self._current_versions()
        return [
            path
            for v in versions
            for path in folders.glob(self.spark, f"{v.path}/{dir_glob}")
        ]

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows

    def _write(self, rows: DataFrame, version: folders.Version) -> None:
        previous_versions = self._versions()
        writer = self._laid_out(rows.to(self._struct)).write.partitionBy(
            *self.partition_by
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("append").parquet(version.path)
        self._written = [*previous_versions, version]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        extra_cols = [
            name for name in ("version", *self.partition_by) if name not in self.columns
        ]
        schema = ", ".join([self.schema, *(f"{name} bigint" for name in extra_cols)])
        if not paths:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


class MonthlyTable(Table):
    """A table partitioned by month that supports overwriting individual partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str, month_column: str):
        super().__init__(spark, path, schema, [month_column])
        self.month_column = month_column

    def months(self) -> set[str]:
        """Return the committed months, including empty ones."""
        return self.partition_values()

    def replace_months(self, rows: DataFrame, months: Sequence[str]) -> None:
        """Overwrite the ``months`` partitions with ``rows``, leaving other months unchanged."""
        version = self._next_version("months")
        # Spark creates no directory for an empty partition, but the month must count as written.
        for month in months:
            folders.make_folder(
                self.spark, f"{version.path}/{self.month_column}={month}"
            )
        self._write(rows.filter(F.col(self.month_column).isin(*months)), version)

    def _current_folders(self) -> list[str]:
        return list(self._partition_folders().values())


class AppendOnlyTable(Table):
    """A table for per-batch key lookups and appends, whose cost scales with the batch size.

    Once ``compact_after`` versions accumulate at one level, they are compacted into one version at
    the next, so the current directory count and write amplification both grow logarithmically with
    the number of batches. With ``bucket_by``, rows are hash-partitioned and sorted by those
    columns, and lookups read only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        compact_after: int = COMPACT_AFTER,
    ):
        if compact_after < 2:
            raise ValueError("a merge takes at least two writes")
        partition_by = ["bucket", *partition_by] if bucket_by else partition_by
        super().__init__(spark, path, schema, partition_by)
        self.bucket_by = list(bucket_by)
        self.compact_after = compact_after

    @cached_property
    def buckets(self) -> int:
        """The bucket count, derived from the first session's shuffle partitions and persisted."""
        if stored_counts := folders.parse_partition_values(
            folders.glob(self.spark, f"{self.path}/_buckets=*")
        ):
            return int(stored_counts[0])
        num_buckets = max(MIN_BUCKETS, get_shuffle_partitions(self.spark))
        folders.make_folder(self.spark, f"{self.path}/_buckets={num_buckets}")
        return num_buckets

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        # Compact first so the latest write stays a current directory, which a replay may read.
        if tag is None or not self.holds(tag):
            self._compact()
            super().append(rows, tag)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``keys_df`` on all of its columns."""
        current_dirs = self._current_folders()
        rows = (
            self._scan(current_dirs)
            if keys_df is None or not current_dirs
            else self._lookup(keys_df)
        )
        return (self._merged(rows) if len(current_dirs) > 1 else rows).select(
            *self.columns
        )

    def missing(self, keys_df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``keys_df`` with no stored match on all of its columns."""
        keys_df = self._typed(keys_df)
        existing_df, num_keys = self._candidates(keys_df)
        # Prefiltering with broadcast keys avoids shuffling most stored rows. With too many keys to
        # broadcast, it would only duplicate the work of the anti join.
        if num_keys <= BROADCAST_KEYS:
            existing_df = filter_by_keys(existing_df, keys_df, num_keys)
        return select_new_rows(keys_df, existing_df, keys_df.columns)

    def _lookup(self, keys_df: DataFrame) -> DataFrame:
        keys_df = self._typed(keys_df)
        rows, num_keys = self._candidates(keys_df)
        return filter_by_keys(rows, keys_df, num_keys)

    def _typed(self, keys_df: DataFrame) -> DataFrame:
        # Cast keys to the table's types, since equal numbers of different types hash differently.
        return keys_df.to(StructType([self._struct[name] for name in keys_df.columns]))

    def _candidates(self, keys_df: DataFrame) -> tuple[DataFrame, int]:
        """Return stored rows pruned to the keys' partitions and range, and the key count."""
        bucketed_df = self._with_bucket(keys_df)
        leading_col = keys_df.columns[0]
        if not self.partition_by or self.partition_by[0] not in bucketed_df.columns:
            return self._scan(self._current_folders()), keys_df.count()
        partition_col = F.col(self.partition_by[0])
        aggs = [
            F.collect_set(partition_col),
            F.count("*"),
            F.min(leading_col),
            F.max(leading_col),
        ]
        partitions, num_keys, min_key, max_key = bucketed_df.agg(*aggs).first()
        if len(partitions) <= _MAX_LISTED_PARTITIONS:
            rows = self._scan(
                self._partitions_like(f"{{{','.join(map(str, partitions))}}}")
            )
        else:
            rows = self._scan(self._current_folders()).filter(
                partition_col.isin(partitions)
            )
        return rows.filter(F.col(leading_col).between(min_key, max_key)), num_keys

    def _compact(self) -> None:
        def get_level(version: folders.Version) -> int | None:
            if merge_match := _MERGE_TAG_RE.fullmatch(version.tag):
                return int(merge_match[1])
            return None if version.tag in (INITIAL_LOAD, FULL_WRITE) else 0

        for level in itertools.count():
            latest_versions = self._current_versions()[-self.compact_after :]
            if list(map(get_level, latest_versions)) != [level] * self.compact_after:
                return
            rows = self._merged(
                self._scan([version.path for version in latest_versions])
            )
            self._write(
                rows,
                self._next_version(
                    f"merge-{level + 1}-from-{latest_versions[0].number}"
                ),
            )

    def _merged(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple versions. Keeps all rows unless overridden."""
        return rows

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        if not self.bucket_by or not set(self.bucket_by) <= set(rows.columns):
            return rows
        return rows.withColumn(
            "bucket", F.pmod(F.xxhash64(*self.bucket_by), self.buckets)
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        if not self.partition_by:
            return rows
        # Rebalance to write few files per partition while splitting any too large for one task.
        rebalanced_df = self._with_bucket(rows).hint("rebalance", *self.partition_by)
        return rebalanced_df.sortWithinPartitions(*self.partition_by, *self.bucket_by)


class UpsertTable(AppendOnlyTable):
    """A merge-on-read table: upserts append their rows and reads return the latest row per key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str], **layout
    ):
        super().__init__(spark, path, schema, **layout)
        self.key = list(key)

    def upsert(self, rows: DataFrame, tag: str | None = None) -> None:
        """Insert or update ``rows``, which must not contain duplicate keys."""
        self.append(rows, tag)

    def _merged(self, rows: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.key).orderBy(F.desc("version"))
        return rows.withColumn("_age", F.row_number().over(latest_first)).filter(
            "_age = 1"
        )
