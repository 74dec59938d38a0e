"""Base classes for streaming jobs: storage layout, checkpointing and exactly-once processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comeback.operators.joins import select_new_rows
from comeback.sources.literals import create_small_df
from comeback.sources.schemas import MESSAGE_SCHEMA
from comeback.sources.tables import AppendOnlyTable


@contextmanager
def read_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse within the context, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    A job restarted on the same folder resumes from its checkpoint, and Spark replays the
    interrupted micro-batch. Writes are idempotent: each is tagged with the batch ID, and a table
    skips any batch it has already committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateless, row-level transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, tag: str) -> None:
        """Write one transformed micro-batch, tagging every write with ``tag``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 hour"``, or as ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream)
            .writeStream.foreachBatch(
                lambda batch, batch_id: self.store(batch, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class FeedJob(StreamJob):
    """A job that processes each feed message exactly once, despite duplicate or late delivery.

    Lateness is unbounded, so a watermark would drop messages, and without one Spark's state store
    would grow indefinitely on the executors. Instead, messages are deduplicated against the
    append-only ``received`` table. A redelivery has the same ``posted_at``, so the lookup is pruned
    to the ``posted_day`` partitions present in the batch.

    ``transform`` must keep ``message_id`` and ``posted_at``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        transformed_ddl = (
            self.transform(create_small_df(spark, [], MESSAGE_SCHEMA))
            .schema.toNullable()
            .toDDL()
        )
        schema = f"{transformed_ddl}, posted_day date"
        self.received = AppendOnlyTable(
            spark, f"{self.folder}/received", schema, ["posted_day"]
        )

    def fold(self, messages: DataFrame, tag: str) -> None:
        """Update the job's other tables, if any, with new, deduplicated messages."""

    def store(self, batch: DataFrame, tag: str) -> None:
        # Skip caching the first batch: with no earlier messages to look up, it is read only once.
        cache_context = nullcontext if self.received.is_unwritten() else read_once
        with cache_context(
            batch.withColumn("posted_day", F.to_date("posted_at"))
        ) as incoming:
            existing = self.received.read(incoming.select("message_id", "posted_day"))
            self.received.append(
                select_new_rows(incoming, existing, ["message_id"]), tag
            )
        with read_once(self.received.read_write(tag)) as new_messages:
            self.fold(new_messages, tag)
