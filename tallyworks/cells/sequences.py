"""End-to-end table workflows, from create to drop, with a snapshot after each stage.

Snapshots are materialized outside the table, so they remain readable after it is dropped.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tallyworks.cells.calls import filter_calls_by_op
from tallyworks.cells.model import ALL_VERSIONS, CELL, CELL_COLUMNS, Family
from tallyworks.cells.table import CellTable
from tallyworks.cells.writes import accepted_puts
from tallyworks.operators.joins import lookup_join
from tallyworks.workspace import materialize


def run_lifecycle(
    table_name: str, calls: DataFrame, quarantine: str | None = None
) -> DataFrame:
    """Create a student table, run put, scan, get, delete and rescan, then drop the table.

    Returns the cells read by the ``scan``, ``get`` and ``rescan`` stages, which run in that order
    regardless of call versions. Rejected puts raise an error unless ``quarantine`` is set.
    """
    table = CellTable.create(
        calls.sparkSession, table_name, [Family("info"), Family("score")]
    )
    table.put(filter_calls_by_op(calls, "put"), quarantine)
    # The families retain one version, so every stored cell is current.
    cells = table.read()
    requested_keys = filter_calls_by_op(calls, "get").select("row_key").distinct()
    scan_results = _stage("scan", cells)
    get_results = _stage(
        "get", lookup_join(cells, requested_keys, "row_key", "left_semi")
    )
    before_df = materialize(scan_results.unionByName(get_results), "scan")

    table.delete_rows(filter_calls_by_op(calls, "delete"))
    after_df = materialize(_stage("rescan", table.read()), "rescan")
    table.drop()
    return before_df.unionByName(after_df).select("stage", *CELL, "value", "version")


def run_schema_evolution(
    table_name: str, cells: DataFrame, calls: DataFrame
) -> DataFrame:
    """Create a single-family student table; add, alter and drop a family; then drop the table.

    Returns every stored version, with its family's settings, after each of the stages
    ``created``, ``added``, ``altered`` and ``dropped``.
    """
    table = CellTable.create(
        cells.sparkSession, table_name, [Family("info", "none", 1)]
    )
    table.put(cells.filter(col("family") == "info"))
    snapshots = [_snapshot_table("created", table)]

    table.add_family(Family("score", "gzip", ALL_VERSIONS))
    table.put(cells.filter(col("family") == "score"))
    snapshots.append(_snapshot_table("added", table))

    table.alter_family(Family("info", "gzip", ALL_VERSIONS))
    table.put(accepted_puts(filter_calls_by_op(calls, "put"), ["info"]))
    snapshots.append(_snapshot_table("altered", table))

    table.drop_family("info")
    snapshots.append(_snapshot_table("dropped", table))
    table.drop()
    return reduce(DataFrame.unionByName, snapshots)


def _stage(stage: str, cells: DataFrame) -> DataFrame:
    return cells.select(lit(stage).alias("stage"), *CELL_COLUMNS)


def _snapshot_table(stage: str, table: CellTable) -> DataFrame:
    snapshot = _stage(stage, table.read()).join(
        broadcast(table.definitions()), "family"
    )
    return materialize(
        snapshot.select("stage", *CELL_COLUMNS, "compression", "max_versions"), stage
    )
