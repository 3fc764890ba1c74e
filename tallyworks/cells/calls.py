"""Replay a log of client calls: ``(call_id, op, row_key, family, qualifier, value, version)``.

``op`` is ``put``, ``get`` or ``delete``; gets and deletes apply to a whole row. A call's version
defines its position in the write order. The log may contain duplicate and out-of-order calls.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, struct, when

from tallyworks.cells.model import CELL, CELL_COLUMNS
from tallyworks.cells.reads import get_rows
from tallyworks.cells.table import CellTable
from tallyworks.cells.versions import get_latest_cells
from tallyworks.cells.writes import (
    accepted_puts,
    delete_up_to_version,
    merge_versions,
    get_rejected_puts,
    union_stored_and_puts,
    is_newer_than_delete,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordered import RunningAggregate, with_preceding
from tallyworks.sources.quarantine import quarantine_or_fail
from tallyworks.workspace import materialize, save_and_read

ANSWER_COLUMNS = ["call_id", *CELL, "value", "version"]


def filter_calls_by_op(calls: DataFrame, op: str) -> DataFrame:
    """Return the calls with the given operation type."""
    return calls.filter(col("op") == op)


def replay_mutations(
    stored: DataFrame, puts: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Return all versions left after interleaved puts and deletes; a later put recreates a row."""
    return delete_up_to_version(merge_versions(stored, puts), deletes).drop("is_put")


def compute_net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff the current cell values of two snapshots into inserts, updates and deletes."""
    old_df = get_latest_cells(before).select(*CELL, col("value").alias("old_value"))
    new_df = get_latest_cells(after).select(*CELL, col("value").alias("new_value"))
    change_type = (
        when(col("old_value").isNull(), "insert")
        .when(col("new_value").isNull(), "delete")
        .otherwise("update")
    )
    return (
        old_df.join(new_df, CELL, "full")
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(*CELL, change_type.alias("change"), "old_value", "new_value")
    )


def apply_calls(
    stored: DataFrame,
    calls: DataFrame,
    target: CellTable,
    changes_folder: str,
    quarantine: str | None = None,
    writable_families: Collection[str] | None = None,
) -> DataFrame:
    """Apply the calls, writing the result to ``target`` and the net changes to a new folder.

    Returns the net changes. ``stored`` may be ``target.read()``, in which case replaying the same
    calls is idempotent. Puts are limited to ``writable_families`` (default: all target families).
    Rejected puts are written to ``quarantine``, or raise an error if it is not set.
    """
    writable_families = (
        target.families() if writable_families is None else writable_families
    )
    puts = filter_calls_by_op(calls, "put")
    quarantine_or_fail(get_rejected_puts(puts, writable_families), quarantine)
    updated_df = materialize(
        replay_mutations(
            stored,
            accepted_puts(puts, writable_families),
            filter_calls_by_op(calls, "delete"),
        )
    )
    # Save the changes first: they cannot be recomputed once the table is overwritten.
    changes = save_and_read(compute_net_changes(stored, updated_df), changes_folder)
    target.replace(updated_df)
    return changes


def execute_gets(cells: DataFrame, gets: DataFrame) -> DataFrame:
    """Return the current cells of each get's row. Null or unknown keys return no rows."""
    requests = gets.select("call_id", "row_key").distinct()
    return lookup_join(requests, get_rows(cells, gets), "row_key").select(
        *ANSWER_COLUMNS
    )


def execute_gets_as_of(
    stored: DataFrame,
    puts: DataFrame,
    deletes: DataFrame,
    gets: DataFrame,
    *,
    may_be_hot: bool = True,
) -> DataFrame:
    """Return the cells visible to each get as of its version.

    Joining a hot row's gets to its versions would cause a join explosion. Instead, each get is
    sorted into the version history of each cell in its row and takes the preceding version.

    Disable ``may_be_hot`` to skip the skew-handling passes when there are no hot row keys.
    """
    requests = materialize(_with_last_delete(gets, deletes, may_be_hot), "gets")
    requested_keys = requests.select("row_key").distinct()
    if may_be_hot:
        # Duplicate puts share a sort key, so they could not be split across slices.
        puts = puts.select(*CELL_COLUMNS).distinct()
    all_versions = union_stored_and_puts(stored, puts)
    history = materialize(
        lookup_join(all_versions, requested_keys, "row_key", "left_semi"), "history"
    )
    version_bounds = history.groupBy(*CELL).agg(
        F.min("version").alias("first"), F.max("version").alias("last")
    )
    may_be_visible = (col("first") <= col("version")) & (
        col("deleted_up_to").isNull() | (col("last") > col("deleted_up_to"))
    )
    probes = (
        requests.join(version_bounds, "row_key")
        .filter(may_be_visible)
        .drop("first", "last")
    )
    if may_be_hot:
        probes = materialize(probes, "probes")

    is_write = col("call_id").isNull()
    timeline = with_preceding(
        history.unionByName(probes, allowMissingColumns=True),
        CELL,
        ["version", asc_nulls_first("call_id"), "value"],
        may_be_hot=may_be_hot,
        seen=RunningAggregate(
            F.max, when(is_write, struct("version", "is_put", "value"))
        ),
    )
    results = timeline.filter(~is_write).select(
        "call_id", *CELL, "deleted_up_to", "seen.*"
    )
    return results.filter(is_newer_than_delete()).select(*ANSWER_COLUMNS)


def _with_last_delete(
    gets: DataFrame, deletes: DataFrame, may_be_hot: bool
) -> DataFrame:
    """Deduplicate gets and add the version of the row's latest delete at or before each get."""
    calls = gets.select("row_key", "version", "call_id").unionByName(
        deletes.select("row_key", "version"), allowMissingColumns=True
    )
    is_delete = col("call_id").isNull()
    return with_preceding(
        calls.filter(col("row_key").isNotNull()).distinct(),
        ["row_key"],
        ["version", asc_nulls_first("call_id")],
        may_be_hot=may_be_hot,
        deleted_up_to=RunningAggregate(F.max, when(is_delete, col("version"))),
    ).filter(~is_delete)
