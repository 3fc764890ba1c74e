"""Streaming replication of a cell table from client calls."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyworks.cells.calls import filter_calls_by_op
from tallyworks.cells.model import CELL, CELL_SCHEMA
from tallyworks.cells.versions import get_latest_cells
from tallyworks.cells.writes import (
    accepted_puts,
    delete_up_to_version,
    get_rejected_puts,
)
from tallyworks.session import run_concurrently
from tallyworks.sources.datasets import SCHEMAS
from tallyworks.sources.snapshots import KeyedTable
from tallyworks.streaming.job import StreamJob


class CellReplicaStream(StreamJob):
    """Maintains a replica from puts and deletes that may be late, out of order or duplicated.

    Stores the latest version of each cell and the latest tombstone for each row. Both increase
    monotonically, so arrival order is irrelevant and a tombstone also masks late, older puts.
    """

    input_schema = SCHEMAS["cell_calls"]

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, families: Collection[str]
    ):
        super().__init__(spark, inbox, folder)
        self._families = families
        self.cells = KeyedTable(
            spark, f"{folder}/cells", f"{CELL_SCHEMA}, is_put boolean", CELL
        )
        self.deletes = KeyedTable(
            spark, f"{folder}/deletes", "row_key string, version bigint", ["row_key"]
        )

    def seed(self, cells: DataFrame) -> None:
        """Initialize the replica from existing cells, unless it is already initialized."""
        if not self.cells.exists():
            self.cells.replace(get_latest_cells(cells).withColumn("is_put", lit(False)))

    def refused(self, df: DataFrame) -> DataFrame:
        return get_rejected_puts(filter_calls_by_op(df, "put"), self._families)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        puts = accepted_puts(filter_calls_by_op(batch_df, "put"), self._families)
        puts = puts.withColumn("is_put", lit(True))
        deletes = filter_calls_by_op(batch_df, "delete").filter(
            col("row_key").isNotNull()
        )
        run_concurrently(
            self.spark,
            lambda: self.cells.upsert_greatest(puts, ["version", "is_put", "value"]),
            lambda: self.deletes.upsert_greatest(deletes, ["version"]),
        )

    def result(self) -> DataFrame:
        cells = delete_up_to_version(self.cells.read(), self.deletes.read())
        return cells.select(*CELL, "value", "version")
