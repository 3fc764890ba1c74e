"""Streaming jobs over raw traffic logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_millis

from tallyworks.functions.times import HOUR, period_start
from tallyworks.sources.snapshots import KeyedTable, PartitionedTable
from tallyworks.streaming.job import StreamJob
from tallyworks.traffic.log import (
    get_malformed_lines,
    parse_timestamped_records,
    parse_valid_records,
)
from tallyworks.traffic.totals import byte_sums, line_bytes


class LogStream(StreamJob):
    """Base class for streaming jobs that read text log files from an input folder."""

    file_format = "text"
    input_schema = "line string"


class PhoneTotalsStream(LogStream):
    """Maintains byte totals and line counts per phone. Malformed lines are quarantined."""

    def __init__(self, spark: SparkSession, input_path: str, folder: str):
        super().__init__(spark, input_path, folder)
        schema = "phone string, up bigint, down bigint, total bigint, n_lines bigint"
        self.totals = KeyedTable(spark, f"{folder}/totals", schema, keys=["phone"])

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            parse_valid_records(df)
            .groupBy("phone")
            .agg(*byte_sums(), count("*").alias("n_lines"))
        )

    def refused(self, df: DataFrame) -> DataFrame:
        return get_malformed_lines(df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.totals.read()


class StationHoursStream(LogStream):
    """Maintains each station's load per UTC hour. Late records update their event-time hour."""

    def __init__(self, spark: SparkSession, input_path: str, folder: str):
        super().__init__(spark, input_path, folder)
        schema = (
            "station string, hour_start timestamp, n_lines bigint, up bigint, down bigint, "
            "max_bytes bigint"
        )
        self.hours = KeyedTable(
            spark, f"{folder}/hours", schema, keys=["station", "hour_start"]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        hour_start = timestamp_millis(period_start(col("millis"), HOUR)).alias(
            "hour_start"
        )
        up, down, _ = byte_sums()
        max_bytes = F.max(line_bytes()).alias("max_bytes")
        by_station_hour = parse_timestamped_records(df).groupBy("station", hour_start)
        return by_station_hour.agg(count("*").alias("n_lines"), up, down, max_bytes)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.hours.read()


class CleanLogStream(LogStream):
    """Appends valid lines to a clean log, dropping duplicates no matter how late they arrive.

    Deduplicating against the clean log itself avoids unbounded streaming state. Duplicates share
    a timestamp, so each batch is compared only with the day partitions it touches.
    """

    def __init__(self, spark: SparkSession, input_path: str, folder: str):
        super().__init__(spark, input_path, folder)
        schema = "day date, line string, phone string, up bigint, down bigint"
        self.clean_log = PartitionedTable(
            spark, f"{folder}/clean-log", schema, partition_by="day"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return parse_valid_records(df).select("day", "line", "phone", "up", "down")

    def refused(self, df: DataFrame) -> DataFrame:
        return get_malformed_lines(df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        records = batch_df.distinct()
        if self.clean_log.exists():
            existing_lines = self.clean_log.read_partitions_of(batch_df).select("line")
            records = records.join(existing_lines, "line", "left_anti")
        self.clean_log.append(records)

    def result(self) -> DataFrame:
        """Return the billable record count and byte totals per phone."""
        records = self.clean_log.read()
        return records.groupBy("phone").agg(count("*").alias("n_records"), *byte_sums())
