"""Execute batches of client calls on a persisted table as if run serially in ``call_id`` order.

Calls are evaluated in bulk. An *era* is the interval between two deletes of a row. Each call's
result is computed from running aggregates within its era, sliced for hot rows to handle skew.
"""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyworks.cells.calls import execute_gets_as_of, filter_calls_by_op
from tallyworks.cells.model import CELL, Family
from tallyworks.cells.table import CellTable
from tallyworks.cells.versions import get_latest_cells
from tallyworks.cells.writes import rejection_reason
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordered import (
    RunningAggregate,
    split_hot_groups,
    with_preceding,
)
from tallyworks.operators.placement import repartition_by_keys
from tallyworks.session import run_concurrently
from tallyworks.workspace import materialize, save_and_read

INITIAL_VERSION = -(2**63)

# An event has several string columns and is buffered in two sorts, so size it as many narrow rows.
_EVENT_WEIGHT = 10


def create_initial_table(
    name: str, cells: DataFrame, families: list[Family]
) -> CellTable:
    """Create a table seeded with each cell's current value, at a version preceding all calls."""
    single_version_families = [
        Family(family.name, family.compression) for family in families
    ]
    table = CellTable.create(cells.sparkSession, name, single_version_families)
    table.replace(get_latest_cells(cells).withColumn("version", lit(INITIAL_VERSION)))
    return table


def serve_calls(table: CellTable, calls: DataFrame, folder: str) -> DataFrame:
    """Execute a batch, reading only its row keys' buckets. Call ids must exceed all earlier ones.

    Writes the ``cells`` read by each get and the ``answers`` to a new folder. Returns the latter:
    ``(call_id, op, row_key, outcome, old_value, n_cells)``. The outcome is ``inserted`` or
    ``replaced`` (with ``old_value``) for puts, and ``found`` or ``missing`` for gets and deletes.
    ``n_cells`` is the row's cell count just before the call. Malformed calls are marked
    ``refused``, and duplicate calls are processed once.

    The table is updated atomically as the last step, so a failed batch can be retried.
    """
    is_valid = when(
        col("op") == "put", rejection_reason(table.families()).isNull()
    ).otherwise(col("op").isin("get", "delete") & col("row_key").isNotNull())
    versioned_calls = calls.withColumn("version", col("call_id")).distinct()
    batch, n_calls = _materialize_and_count(
        versioned_calls.withColumn("is_sound", is_valid.eqNullSafe(True)), "calls"
    )
    valid_calls = batch.filter("is_sound").drop("is_sound")
    keys = valid_calls.select("row_key").distinct()
    matched_cells = lookup_join(
        table.read_buckets_of(valid_calls), keys, "row_key", "left_semi"
    )
    stored, n_stored = _materialize_and_count(matched_cells, "stored")

    events = valid_calls.withColumn("is_call", lit(True)).unionByName(
        stored.withColumns({"op": lit("put"), "is_call": lit(False)}),
        allowMissingColumns=True,
    )
    # Every window partition key includes row_key, so hot keys only need to be detected once.
    regular_events, hot_events = split_hot_groups(events.drop("version"), ["row_key"])
    puts, deletes, gets = (
        filter_calls_by_op(valid_calls, op) for op in ("put", "delete", "get")
    )
    rejected_calls = batch.filter(~col("is_sound")).select("call_id", "op", "row_key")

    def save_responses() -> DataFrame:
        outcomes = _replay_events(regular_events, n_calls + n_stored, may_be_hot=False)
        if hot_events is not None:
            outcomes = outcomes.union(
                _replay_events(hot_events, n_calls + n_stored, may_be_hot=True)
            )
        outcomes = outcomes.unionByName(rejected_calls, allowMissingColumns=True)
        return save_and_read(
            outcomes.fillna({"outcome": "refused"}), f"{folder}/answers"
        )

    def save_cells() -> None:
        get_results = execute_gets_as_of(
            stored, puts, deletes, gets, may_be_hot=hot_events is not None
        )
        get_results.drop("version").write.parquet(f"{folder}/cells")

    responses, _ = run_concurrently(table.spark, save_responses, save_cells)
    table.put(puts, deletes=deletes)
    return responses


def _materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count("*").alias("n_rows")), label
    )
    return materialized_df, observation.get["n_rows"]


def _replay_events(
    events: DataFrame, max_events: int, *, may_be_hot: bool
) -> DataFrame:
    """Compute call outcomes, treating stored cells as null-id puts that start a row's first era.

    A regular row stays in one partition while it is sorted by cell and then by call. Hot rows are
    re-sliced for each sort order and materialized in between.
    """
    with_running_agg = partial(with_preceding, may_be_hot=may_be_hot)
    is_put = col("op") == "put"
    call_order = [asc_nulls_first("call_id")]
    last_delete = RunningAggregate(F.max, when(col("op") == "delete", col("call_id")))
    calls = with_running_agg(
        events.filter("is_call"), ["row_key"], call_order, era=last_delete
    )
    events = calls.unionByName(events.filter("NOT is_call"), allowMissingColumns=True)
    if may_be_hot:
        events = materialize(events, "events")
    else:
        events = repartition_by_keys(events, _EVENT_WEIGHT * max_events, "row_key")

    last_write = RunningAggregate(F.max, when(is_put, struct("call_id", "value")))
    events = with_running_agg(events, [*CELL, "era", "op"], call_order, old=last_write)
    if may_be_hot:
        events = materialize(events, "writes")
    is_insert = is_put & col("old").isNull()
    n_inserted = RunningAggregate(F.sum, is_insert.cast("bigint"))
    events_with_counts = with_running_agg(
        events, ["row_key", "era"], [*call_order, *CELL], n_cells=n_inserted
    )
    outcome = (
        when(is_insert, "inserted")
        .when(is_put, "replaced")
        .when(col("n_cells") > 0, "found")
        .otherwise("missing")
    )
    return events_with_counts.filter(col("call_id").isNotNull()).select(
        "call_id",
        "op",
        "row_key",
        outcome.alias("outcome"),
        col("old.value").alias("old_value"),
        zeroifnull("n_cells").alias("n_cells"),
    )
