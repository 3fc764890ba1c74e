"""Scans and lookups over a DataFrame of cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    concat_ws,
    lit,
    size,
    transform,
)

from tallyworks.cells.model import CELL
from tallyworks.cells.versions import get_latest_cells
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordered import collect_in_order, number_rows
from tallyworks.sources.text import write_lines

# Chinese display labels for a cell's row key, column family, column and value.
LABELS = ("行键", "列簇", "列", "值")


def scan(cells: DataFrame) -> DataFrame:
    """Return the current version of every cell, in byte order of row key, family and qualifier."""
    return get_latest_cells(cells).orderBy(*CELL)


def get_row(cells: DataFrame, row_key: str) -> DataFrame:
    """Return the current cells of one row. The key predicate is pushed down to the file scan."""
    return get_latest_cells(cells.filter(col("row_key") == row_key))


def get_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the current cells for each distinct ``row_key`` in ``keys``.

    Versions are aggregated before the join to reduce skew from hot rows. Spark pushes the join
    below the aggregation automatically if the key set is small enough to broadcast.
    """
    requested_keys = keys.select("row_key").distinct()
    return lookup_join(get_latest_cells(cells), requested_keys, "row_key", "left_semi")


def assemble_rows(cells: DataFrame, *, paged: bool = False) -> DataFrame:
    """Collect current cells into one record per row key, sorted by family and qualifier.

    With ``paged``, very wide rows are split into multiple records.
    """
    fields = ["family", "qualifier", "value", "version"]
    latest_cells = get_latest_cells(cells)
    rows = collect_in_order(
        latest_cells, ["row_key"], fields, "cells", paged=paged, sized_by=cells
    )
    return rows.select(
        "row_key",
        size("cells").cast("bigint").alias("n_cells"),
        array_max("cells.version").alias("latest_version"),
        transform("cells", lambda cell: cell.dropFields("version")).alias("cells"),
    )


def format_cell_line(labels: Sequence[str] = LABELS) -> Column:
    """Format a cell as four tab-separated ``label: text`` pairs, without escaping."""
    pairs = zip(labels, [*CELL, "value"], strict=True)
    return concat_ws("\t", *[concat(lit(f"{label}: "), name) for label, name in pairs])


def build_scan_report(cells: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Return every cell with its 1-based ``position`` in scan order and its formatted ``line``."""
    numbered_df = number_rows(get_latest_cells(cells), [], CELL, "position")
    return numbered_df.select(*CELL, "position", format_cell_line(labels).alias("line"))


def write_scan_report(report: DataFrame, folder: str) -> None:
    """Write the lines of :func:`build_scan_report` in position order to a new folder."""
    write_lines(report.orderBy(*CELL), folder)
