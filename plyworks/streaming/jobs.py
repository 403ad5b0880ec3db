"""Base classes and helpers for checkpointed streaming jobs whose output survives restarts.

No job sets a watermark. Games can be corrected months later and plies can arrive up to a day late,
and none may be dropped, so state never expires. The state store defaults to RocksDB unless the
session configures another provider.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plyworks.session import STATE_DEFAULTS, falling_back_on
from plyworks.sources.commits import CommitLog, KeyedTable


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under one directory."""

    feed_schema: str

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on any streaming DataFrame that matches `feed_schema`.

        With a trigger `interval` such as "1 minute", the query runs until stopped. Without one, it
        processes all available data and terminates.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        )
        # Each shuffle partition has its own state store, and AQE cannot coalesce them.
        num_cores = self.spark.sparkContext.defaultParallelism
        defaults = {**STATE_DEFAULTS, "spark.sql.shuffle.partitions": str(num_cores)}
        with falling_back_on(stream_df.sparkSession, defaults):
            return writer.trigger(**trigger).start()

    def follow(
        self, inbox_dir: str, files_per_batch: int = 1000, interval: str | None = None
    ) -> None:
        """Stream Parquet files from `inbox_dir` and block until the query terminates."""
        reader = self.spark.readStream.schema(self.feed_schema)
        stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            inbox_dir
        )
        self.start(stream_df, interval).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer, including its sink and output mode."""


class AppendJob(StreamJob):
    """An append-only streaming job. Spark's file sink writes each row exactly once."""

    schema: str

    @abstractmethod
    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        """Return the rows to append."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.output_dir}/table")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self.new_rows(stream_df).writeStream.format("parquet")
        return writer.option("path", f"{self.output_dir}/table")


class UpsertJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a table after each batch."""

    schema: str
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = KeyedTable(spark, f"{output_dir}/table", self.schema, self.keys)

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per key."""

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return commit_updates(
            self.aggregate(stream_df), self.table.log, self.table.upsert
        )


def commit_updates(
    updates_df: DataFrame,
    commit_log: CommitLog,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that commits each batch to `commit_log` exactly once, via `write_batch`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if commit_log.has(batch_id):
            # A batch replayed after a restart must still be fully evaluated to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return updates_df.writeStream.outputMode("update").foreachBatch(process_batch)


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], delivery: Column, num_salts: int = 256
) -> DataFrame:
    """Emit the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side combine, so all rows of a hot key would go to one task.
    To limit skew, a first pass is salted by `delivery`, which should differ between duplicates.
    """
    salted_df = stream_df.withColumn(
        "salt", F.pmod(F.xxhash64(delivery), F.lit(num_salts))
    )
    return (
        salted_df.dropDuplicates([*keys, "salt"])
        .drop("salt")
        .dropDuplicates(list(keys))
    )
