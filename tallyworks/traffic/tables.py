"""Persisted traffic tables that ingest log deliveries idempotently and in any order."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from tallyworks.cells.model import Family
from tallyworks.cells.table import CellTable
from tallyworks.cells.writes import unpivot_to_cells
from tallyworks.functions.times import day_start
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.pruning import empty_dataframe
from tallyworks.sources.quarantine import quarantine_or_fail
from tallyworks.sources.snapshots import PartitionedTable
from tallyworks.traffic.log import is_valid, parse_lines, parse_timestamped_records
from tallyworks.traffic.totals import byte_sums, compute_daily_totals
from tallyworks.workspace import materialize, save_and_read

RECORD_SCHEMA = (
    "line_id bigint, event_time timestamp, day date, phone string, device string, "
    "station string, host string, category string, up_packets bigint, down_packets bigint, "
    "up bigint, down bigint, status string"
)
DAILY_SCHEMA = (
    "phone string, day date, up bigint, down bigint, total bigint, n_lines bigint, "
    "last_delivered_at timestamp"
)
DELIVERY_SCHEMA = "log_file string, delivered_at timestamp"
DELIVERY_KEY_COLUMNS = ["log_file", "delivered_at"]

# One version per day, so each phone retains its last seven days with usage.
USAGE_FAMILY = Family("usage", max_versions=7)


class RecordTable:
    """Typed traffic records partitioned by event date. Undated records have their own partition."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = PartitionedTable(spark, folder, RECORD_SCHEMA, partition_by="day")

    def read(self) -> DataFrame:
        """Return all loaded records."""
        return self.table.read()

    def load(self, lines: DataFrame, quarantine: str | None = None) -> None:
        """Append the valid ``(line_id, line)`` rows whose ID has not already been loaded.

        Malformed lines go to ``quarantine``. If it is unset, they fail the load before it writes.
        """
        # Parse the log once, retaining the raw text and field count only for malformed lines.
        diagnostic_cols = {
            name: when(~is_valid(), col(name)) for name in ("line", "n_fields")
        }
        parsed = materialize(parse_lines(lines).withColumns(diagnostic_cols), "parsed")
        quarantine_or_fail(
            parsed.filter(~is_valid()).select(*lines.columns, "reason", "n_fields"),
            quarantine,
        )
        records = parsed.filter(is_valid()).withColumn(
            "event_time", timestamp_millis("millis")
        )
        if self.table.exists():
            # A redelivered line has the same event date, so other partitions can be pruned.
            existing_ids = self.table.read_partitions_of(records).select("line_id")
            records = records.join(existing_ids, "line_id", "left_anti")
        self.table.append(records)


class DailyTotalsTable:
    """Totals per phone and day, with a manifest of the deliveries merged into them.

    A delivery is the set of lines sharing ``log_file`` and ``delivered_at``. Totals and manifest
    are committed atomically, so a failed run has no effect and is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = PartitionedTable(spark, folder, DAILY_SCHEMA, partition_by="day")

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.table.read()

    def merged_deliveries(self) -> DataFrame:
        """Return ``(log_file, delivered_at)`` for each delivery included in the totals."""
        spark = self.table.spark
        manifest_path = self.table.notes().get("deliveries")
        if manifest_path is None:
            return empty_dataframe(spark, DELIVERY_SCHEMA)
        return spark.read.schema(DELIVERY_SCHEMA).parquet(
            f"{self.table.folder}/{manifest_path}"
        )

    def merge(self, lines: DataFrame) -> int:
        """Merge timestamped lines from new deliveries and return the number of new deliveries.

        Late lines update their event date. Partitions with no new lines are not read or rewritten.
        """
        manifest_path = f"deliveries/{uuid.uuid4().hex}"
        deliveries = save_and_read(
            self._mark_new(lines), f"{self.table.folder}/{manifest_path}"
        )
        pending = deliveries.filter("is_new").select(*DELIVERY_KEY_COLUMNS)
        n_pending, earliest_micros = pending.agg(
            count("*"), unix_micros(F.min("delivered_at"))
        ).first()
        if n_pending == 0:
            return 0

        # This predicate is pushed down to the scan, which skips files from older deliveries.
        recent_lines = lines.filter(
            col("delivered_at") >= timestamp_micros(lit(earliest_micros))
        )
        new_lines = recent_lines.join(
            broadcast_if_small(pending, n_pending), DELIVERY_KEY_COLUMNS, "left_semi"
        )
        totals = _merge_daily_totals(
            parse_timestamped_records(new_lines).withColumns(
                {"n_lines": lit(1), "last_delivered_at": col("delivered_at")}
            )
        )
        if self.table.exists():
            new_totals = materialize(totals, "new-totals")
            totals = _merge_daily_totals(
                self.table.read_partitions_of(new_totals).unionByName(new_totals)
            )
        self.table.replace_partitions(totals, deliveries=manifest_path)
        return n_pending

    def _mark_new(self, lines: DataFrame) -> DataFrame:
        """Return the distinct merged and incoming deliveries with an ``is_new`` flag."""
        incoming = lines.select(*DELIVERY_KEY_COLUMNS, lit(True).alias("is_new"))
        merged = self.merged_deliveries().withColumn("is_new", lit(False))
        is_new = bool_and("is_new").alias("is_new")
        return incoming.unionByName(merged).groupBy(*DELIVERY_KEY_COLUMNS).agg(is_new)


def publish_usage(records: DataFrame, table: CellTable) -> None:
    """Upsert daily totals into a cell table's ``usage`` family, for lookup by phone.

    The cell version is the start of the day, so republishing a day overwrites it. Records without
    a phone have no row key and are skipped.
    """
    daily_totals = compute_daily_totals(records.filter(col("phone") != "")).withColumns(
        {"row_key": col("phone"), "version": day_start(col("day"))}
    )
    cells = unpivot_to_cells(daily_totals, {USAGE_FAMILY.name: ["up", "down", "total"]})
    table.put(materialize(cells, "usage"))


def _merge_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("phone", "day").agg(
        *byte_sums(),
        F.sum("n_lines").alias("n_lines"),
        F.max("last_delivered_at").alias("last_delivered_at"),
    )
