"""Base class for streaming jobs with a file source, checkpointing and a quarantine sink."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyworks.sources.storage import Location

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """Processes files as they land in ``inbox`` and stores all state under ``folder``.

    Input files must be added atomically, for example by renaming them into ``inbox``.
    """

    file_format = "parquet"
    input_schema: str

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder
        self.quarantine = f"{folder}/quarantine"

    def prepare(self, df: DataFrame) -> DataFrame:
        """Transform the input for :meth:`apply_batch`. Aggregations emit only updated groups."""
        return df

    def refused(self, df: DataFrame) -> DataFrame | None:
        """Return the stream of rows to quarantine, or None if the job never rejects rows."""
        return None

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as the batch is replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def start(self, **trigger: Any) -> list[StreamingQuery]:
        """Start or resume the job's queries with the given trigger (default: once a minute)."""
        Location(self.spark, self.inbox).make_folder()
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        )
        input_df = reader.load(self.inbox, self.file_format, self.input_schema)
        main_writer = self.prepare(input_df).writeStream.outputMode("update")
        writers: dict[str, DataStreamWriter] = {
            "main": main_writer.foreachBatch(self.apply_batch)
        }
        rejected_df = self.refused(input_df)
        if rejected_df is not None:
            quarantine_writer = rejected_df.writeStream.format("parquet")
            writers["refused"] = quarantine_writer.option("path", self.quarantine)

        trigger = trigger or {"processingTime": "1 minute"}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress/{name}"
            )
            for name, writer in writers.items()
        ]

    @contextmanager
    def running(self, **trigger: Any) -> Iterator[list[StreamingQuery]]:
        """Start the job's queries and stop them when the context exits."""
        queries = self.start(**trigger)
        try:
            yield queries
        finally:
            for query in queries:
                query.stop()

    def catch_up(self) -> None:
        """Process the files that have landed since the last run, then stop."""
        with self.running(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()
