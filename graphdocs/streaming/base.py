"""Base class and shared helpers for streaming jobs.

Feeds may contain out-of-order and duplicate rows, and late data is never dropped, so there are no
watermarks. Spark's checkpoint tracks each job's read progress. Every micro-batch ends in idempotent
upserts by key, so batches are safe to replay and a job can be stopped at any time.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from graphdocs.session import set_defaults
from graphdocs.sinks.keyed_table import KeyedTable
from graphdocs.workspace import hadoop_path, temporary_steps

# State grows with the feed, so store it off-heap in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, location: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single Parquet file, as a stream."""
    file_system, path = hadoop_path(spark, location)
    if file_system.isFile(path):
        # The file source treats a plain path as a directory, but accepts a glob that matches a single file.
        folder, slash, name = location.rpartition("/")
        location = f"{folder}{slash}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(location)
    )


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store defaults so a starting query inherits them. User settings take precedence."""
    applied_keys = set_defaults(spark, _STATE_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


class FeedJob(ABC):
    """Base class for streaming jobs that maintain tables under ``folder``. Reuse the folder to resume."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def updates(self, feed: DataFrame) -> DataFrame:
        """Build the job's streaming transformation, whose state is managed by Spark."""

    @abstractmethod
    def commit(self, batch: DataFrame) -> None:
        """Write one micro-batch of ``updates``. Must read it only once and be idempotent, as it may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, feed: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, with an optional trigger such as ``processingTime="1 minute"``."""

        def process_batch(batch: DataFrame, _: int) -> None:
            with temporary_steps(self.spark):
                self.commit(batch)

        writer = (
            self.updates(feed)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
        )
        with _apply_state_settings(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the ``result``."""
        self.start(feed, availableNow=True).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, partition_by=partition_by
        )
