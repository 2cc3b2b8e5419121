"""Run streaming queries with Spark-managed state and plain Parquet output.

    <output>/_checkpoints/<table>/           Spark's offsets and state
    <output>/<table>.parquet/                an append-only table, written by Spark's exactly-once file sink
    <output>/<table>_updates/batch=<n>/      a keyed table's changelog: the new values of the rows a batch updated

Each micro-batch writes only its changes. A run that stops after processing all available input also publishes a full
snapshot of its keyed tables, like any other job.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64
from pyspark.sql.types import StructField, StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fiberbooks.operators.skew import get_shuffle_partitions
from fiberbooks.sources.files import Folder
from fiberbooks.sources.scratch import materialize
from fiberbooks.sources.store import PendingRelease, Outcome, SourceError, Store
from fiberbooks.sources.tables import Table

_SAMPLED_FILES = 32
_WAIT_SECONDS = 1
# Redelivered rows distort partition size estimates, so write tasks are several times smaller than shuffle tasks.
_WRITERS_PER_TASK = 4


@dataclass(frozen=True)
class StreamConfig:
    """A stream's source and output paths, batch size and trigger interval.

    Input files are expected in `<source>/<table>.parquet`. Without `poll_seconds`, the stream stops after processing
    the available files; on restart, it processes only new ones.
    """

    spark: SparkSession
    source: str
    output: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def stream(self, table: Table) -> DataFrame:
        """Read a source table as a streaming DataFrame."""
        return Store(self.spark, self.source).read_stream(table, self.files_per_batch)

    def at_rest(self, table: Table) -> DataFrame:
        """Read a static snapshot of a source table as of the start of the stream."""
        return Store(self.spark, self.source).read(table)

    def some_arrivals(self, table: Table) -> DataFrame:
        """Read a sample of a few dozen existing source files, for detecting the stream's hot keys."""
        source_df = _read_append_table(self.spark, self.source, table)
        modulus = math.ceil(len(source_df.inputFiles()) / _SAMPLED_FILES)
        return source_df.filter(xxhash64("_metadata.file_path") % max(modulus, 1) == 0)

    def backlog(self, source_table: Table, target_table: Table) -> DataFrame | None:
        """Return all source rows if this run backfills `target_table` in one initial batch and stops, else `None`."""
        has_checkpoint = Folder(self.spark, self.output).exists(
            _checkpoint_path(target_table)
        )
        if has_checkpoint or self.files_per_batch or self.poll_seconds:
            return None
        return _read_append_table(self.spark, self.source, source_table)

    def start(self, stream: "Stream") -> "Running":
        """Start or resume a streaming query for each of the stream's output tables."""
        return Running(self, stream(self))


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table with one row per key, maintained by a streaming aggregation in update mode.

    `folds` maps each column to an aggregate function: `min`, `max` or integer `sum`. These are independent of arrival
    order and batch boundaries, and their state equals their result. `finish` is a row-wise transformation from the
    aggregates to the table's columns. `reports` are derived tables published alongside this one.
    """

    table: Table
    keys: Sequence[str]
    folds: Mapping[str, Callable[[str], Column]]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    reports: Mapping[Table, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )

    @property
    def name(self) -> str:
        """The table's name."""
        return self.table.name

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the table from the state store as of the last committed batch. Safe while the stream is running."""
        folder = Folder(spark, output_dir)
        if not folder.last_match(f"{_checkpoint_path(self)}/commits/[0-9]*"):
            return self.table.empty(spark)
        state_df = spark.read.format("statestore").load(
            folder.path(_checkpoint_path(self))
        )
        agg_fields = zip(self.folds, state_df.schema["value"].dataType, strict=True)
        renamed_value = col("value").cast(
            StructType(
                [
                    StructField(name, agg_field.dataType)
                    for name, agg_field in agg_fields
                ]
            )
        )
        return self._finished(
            state_df.withColumn("value", renamed_value).select("key.*", "value.*")
        )

    def updates(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the changelog of rows updated by each `batch`. Nothing depends on it, so old batches can be deleted."""
        return spark.read.schema(f"{self.table.ddl}, batch bigint").parquet(
            Folder(spark, output_dir).path(_folder(self))
        )

    def writer(self, df: DataFrame, output: Folder) -> DataStreamWriter:
        """Return a writer that aggregates the stream by key and writes each batch's updates to the changelog."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_dir = f"{_folder(self)}/batch={batch_id}"
            # A replayed batch that was already written must still be evaluated to advance the state.
            already_written = output.exists(f"{batch_dir}/_SUCCESS")
            self._finished(batch_df).write.save(
                output.path(batch_dir),
                "noop" if already_written else "parquet",
                "append",
            )

        aggregated_df = df.groupBy(*self.keys).agg(
            *(agg_fn(column).alias(column) for column, agg_fn in self.folds.items())
        )
        return aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)

    def _finished(self, aggregated_df: DataFrame) -> DataFrame:
        return self.table.conform(self.finish(aggregated_df))


# A stream maps each output table to its input rows, which are appended to a `Table` or aggregated into a `KeyedTable`.
StreamOutputs = Mapping[Table | KeyedTable, DataFrame]
Stream = Callable[[StreamConfig], StreamOutputs]


class Running:
    """A stream's running queries, one per output table. Each has its own checkpoint and resumes independently."""

    def __init__(self, config: StreamConfig, outputs: StreamOutputs):
        self._feed = config
        self._output = Folder(config.spark, config.output)
        self._keyed = [table for table in outputs if isinstance(table, KeyedTable)]
        self.queries: list[StreamingQuery] = []
        writers = [self._writer(table, df) for table, df in outputs.items()]
        try:
            for writer in writers:
                self.queries.append(writer.start())
        except Exception:
            self.stop()
            raise

    def wait(self) -> None:
        """Wait for all queries to terminate, then `publish`. If one fails, stop the others and raise its error."""
        try:
            while not all(
                [query.awaitTermination(_WAIT_SECONDS) for query in self.queries]
            ):
                continue
        finally:
            self.stop()
        self.publish()

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is replayed on the next run."""
        for query in self.queries:
            query.stop()

    def publish(self) -> None:
        """Publish a snapshot of the keyed tables and their reports as a single release."""
        spark = self._feed.spark
        output_dir = self._feed.output
        tables = {}
        for keyed_table in self._keyed:
            df = keyed_table.read(spark, output_dir)
            tables |= {
                keyed_table.table: df,
                **{
                    table: report_fn(df)
                    for table, report_fn in keyed_table.reports.items()
                },
            }
        if tables:
            release = PendingRelease(Store(spark, output_dir))
            release.replace_all(tables)
            release.publish(
                Outcome(
                    "-".join(
                        ["stream", *(keyed_table.name for keyed_table in self._keyed)]
                    )
                )
            )

    def _writer(self, table: Table | KeyedTable, df: DataFrame) -> DataStreamWriter:
        checkpoint = self._output.path(_checkpoint_path(table))
        poll_seconds = self._feed.poll_seconds
        if self._output.exists(_folder(table)) and not self._output.exists(checkpoint):
            raise SourceError(
                f"{checkpoint} is missing, so the stream cannot tell what is new"
            )
        if isinstance(table, KeyedTable):
            writer = table.writer(df, self._output)
        else:
            writer = (
                table.conform(df)
                .writeStream.format("parquet")
                .partitionBy(*table.partition_by)
            )
            writer = writer.option("path", self._output.path(_folder(table)))
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).option("checkpointLocation", checkpoint)


def repartition_for_write(
    table: Table, df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    """Repartition evenly shuffled rows so that each task writes to only a few table partitions.

    Stateful streams cannot use adaptive rebalancing. Instead, each table partition gets a contiguous range of write
    tasks proportional to its share of `expected_df`, so large partitions are still written in parallel.
    """
    num_tasks = get_shuffle_partitions(df)
    partition_hash = xxhash64(*table.partition_by)
    row_count = col("count")
    partition_sizes = expected_df.groupBy(partition_hash.alias("_folder")).count()
    total = F.sum(row_count).over(Window.partitionBy())
    offset = F.sum(row_count).over(Window.orderBy("_folder")) - row_count
    ranges = materialize(
        partition_sizes.select(
            "_folder",
            (offset / total).alias("_start"),
            (row_count / total).alias("_length"),
        )
    )
    # Safe to broadcast: one range per table partition, regardless of row count. Unexpected partitions go to task 0.
    joined_df = df.join(broadcast(ranges), partition_hash == col("_folder"), "left")
    position = col("_start") + col("_length") * spark_partition_id() / num_tasks
    num_writers = _WRITERS_PER_TASK * num_tasks
    assigned_df = joined_df.select(
        *table.columns, (position * num_writers).cast("int").alias("_writer")
    )
    return assigned_df.repartitionById(num_writers, "_writer")


def read_appended(spark: SparkSession, output_dir: str, table: Table) -> DataFrame:
    """Read the rows that committed batches wrote to an append-only table. The result may be empty."""
    return _read_append_table(spark, output_dir, table).select(table.columns)


def _read_append_table(spark: SparkSession, root: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(
        Folder(spark, root).path(_folder(table))
    )


def _folder(table: Table | KeyedTable) -> str:
    return (
        f"{table.name}_updates"
        if isinstance(table, KeyedTable)
        else f"{table.name}.parquet"
    )


def _checkpoint_path(table: Table | KeyedTable) -> str:
    return f"_checkpoints/{table.name}"
