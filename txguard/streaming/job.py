"""Base class for streaming jobs, and idempotent sinks that make micro-batch replays safe."""

import os
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txguard.functions.scalars import columns
from txguard.functions.times import DAY, period_index
from txguard.schemas import TABLE_SCHEMAS
from txguard.storage.files import Location
from txguard.storage.scratch import collect_if_small, scratch_scope
from txguard.storage.tables import StateTable, VersionedTable

_MAX_DAYS_IN_A_FILTER = 64


def read_stream(
    spark: SparkSession,
    path: str | os.PathLike,
    table_name: str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of the given input table."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(os.fspath(path))


class StreamingJob(ABC):
    """A job that stores its outputs and checkpoint in one folder and resumes from there on restart.

    Spark replays the last micro-batch after a failure. Jobs therefore write their outputs first,
    idempotently, and only then update the table that marks the batch as committed.
    """

    output_mode = "append"

    # Spark cannot prune columns inside foreachBatch, so each job declares the ones it needs from its first stream.
    inputs: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.folder = Location(spark, path)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`process`."""
        (stream_df,) = streams
        return stream_df.selectExpr(*self.inputs)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def finish(self) -> None:
        """Finalize the outputs as if the input had ended. The job must not be running.

        This is idempotent, and the job can still be resumed afterwards.
        """

    def start(
        self,
        *streams: DataFrame,
        interval: str = "0 seconds",
        until_drained: bool = False,
    ) -> StreamingQuery:
        """Start or resume the job, triggering every ``interval``, or with ``availableNow`` if ``until_drained``."""
        trigger = (
            {"availableNow": True} if until_drained else {"processingTime": interval}
        )
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(self._run)
            .start()
        )

    def drain(self, *streams: DataFrame) -> None:
        """Process all available input, then call :meth:`finish`."""
        self.start(*streams, until_drained=True).awaitTermination()
        self.finish()

    def _run(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch_df, batch_id)


def has_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the table has already committed this micro-batch, based on the ``batch_id`` in its notes."""
    return table.notes().get("batch_id", -1) >= batch_id


def get_latest_arrival(payments_df: DataFrame) -> int | None:
    """Return the latest ``indexed_at`` in epoch microseconds, or ``None`` if there are no payments."""
    return payments_df.selectExpr("unix_micros(max(indexed_at))").first()[0]


def max_timestamp(*timestamps: int | None) -> int | None:
    """Return the latest non-null timestamp, or ``None`` if there is none."""
    return max((ts for ts in timestamps if ts is not None), default=None)


class BatchLog:
    """An append-only Parquet table with one partition per micro-batch, each written atomically and at most once."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._conclusion = folder / "batch_id=-1"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it already exists. Appending retracts any rows written by :meth:`conclude`."""
        self._add(df, self.folder / f"batch_id={batch_id}")

    def conclude(self, df: DataFrame) -> None:
        """Flush the rows still pending at the end of the input. They remain until the next micro-batch is appended."""
        self._add(df, self._conclusion)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one micro-batch, or all of them by default. At least one micro-batch must have run."""
        folder = (
            self.folder if batch_id is None else self.folder / f"batch_id={batch_id}"
        )
        return folder.spark.read.parquet(folder.path).drop("batch_id")

    def _add(self, df: DataFrame, partition: Location) -> None:
        if not partition.exists():
            staging_folder = self.folder.fresh("_staged")
            df.write.parquet(staging_folder.path)
            if self._conclusion.exists():
                self._conclusion.rename(self.folder.fresh("_withdrawn"))
            staging_folder.rename(partition)


class DeliveryDeduplicator:
    """Deduplicates deliveries across micro-batches, no matter how late a duplicate arrives.

    A watermark would evict ids and drop late rows, while state without one would grow unbounded. Duplicates
    share a timestamp, so ids are stored in a few files sorted by day and id, and each micro-batch reads
    only the days and id ranges that it contains.
    """

    def __init__(self, folder: Location, id_column: str, time_column: str):
        self.ids = StateTable(
            folder.spark,
            folder,
            lambda ids_df: ids_df.sortWithinPartitions("day", "id"),
        )
        self.id_column = id_column
        self.time_column = time_column

    def first_time(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows whose id was not recorded by an earlier micro-batch."""
        if not self.ids.exists():
            return batch_df
        id_ranges_df = (
            self._ids(batch_df)
            .groupBy("day")
            .agg(*columns({"low": "min(id)", "high": "max(id)"}))
        )
        seen_ids_df = self.ids.read().filter(f"batch_id < {batch_id}")
        if id_ranges := collect_if_small(id_ranges_df, _MAX_DAYS_IN_A_FILTER):
            predicates = (
                "day = {day}L AND id BETWEEN {low}L AND {high}L".format(**row)
                for row in id_ranges.to_pylist()
            )
            seen_ids_df = seen_ids_df.filter(" OR ".join(predicates))
        return batch_df.join(
            seen_ids_df.selectExpr(f"id AS {self.id_column}"),
            self.id_column,
            "left_anti",
        )

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record the batch's ids as seen. This is idempotent."""
        if not has_batch(self.ids, batch_id):
            self.ids.append(
                self._ids(batch_df)
                .distinct()
                .selectExpr("*", f"{batch_id}L AS batch_id"),
                batch_id=batch_id,
            )

    def _ids(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.selectExpr(
            f"{self.id_column} AS id", f"{period_index(self.time_column, DAY)} AS day"
        )
