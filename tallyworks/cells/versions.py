"""Cell version retention, ranking and history. Data may be arbitrarily skewed toward one cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, zeroifnull

from tallyworks.cells.model import ALL_VERSIONS, CELL
from tallyworks.operators.ordered import RunningAggregate, number_rows, with_preceding
from tallyworks.operators.ranking import greatest_per_key, top_k_per_group
from tallyworks.workspace import materialize


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell."""
    return greatest_per_key(cells, CELL, ["version", "value"])


def retain_versions(cells: DataFrame, max_versions: int) -> DataFrame:
    """Retain at most the latest ``max_versions`` versions of each cell."""
    if max_versions == ALL_VERSIONS:
        return cells
    return top_k_per_group(cells, CELL, [desc("version")], max_versions).drop("place")


def rank_versions(cells: DataFrame) -> DataFrame:
    """Add ``version_rank``: 1 for a cell's latest version, 2 for the previous one, and so on."""
    ranked = number_rows(cells, CELL, [desc("version")], "version_rank")
    return ranked.withColumn("version_rank", col("version_rank").cast("int"))


def build_value_history(cells: DataFrame) -> DataFrame:
    """Build the validity intervals of each cell's values (SCD Type 2).

    Consecutive versions with equal values form one interval, from ``valid_from`` (inclusive) to
    ``valid_to`` (exclusive). ``valid_to`` is null for the current value.
    """
    # In descending version order, each value change marks a new interval.
    with_next_version = with_preceding(
        cells,
        CELL,
        [desc("version")],
        newer=RunningAggregate(F.min, struct("version", "value")),
        n_newer=RunningAggregate(F.sum, lit(1)),
    )
    changes = with_next_version.filter(
        ~col("value").eqNullSafe(col("newer.value"))
    ).select(
        *CELL,
        "value",
        col("newer.version").alias("valid_to"),
        zeroifnull("n_newer").alias("n_newer"),
    )
    # A sentinel interval ending at each cell's first version supplies the earliest valid_from.
    sentinels = cells.groupBy(*CELL).agg(
        F.min("version").alias("valid_to"), count("*").alias("n_newer")
    )
    intervals = with_preceding(
        materialize(
            changes.unionByName(sentinels, allowMissingColumns=True), "intervals"
        ),
        CELL,
        [desc("n_newer")],
        older=RunningAggregate(F.min, struct("n_newer", "valid_to")),
    )
    return intervals.filter(col("older").isNotNull()).select(
        *CELL,
        col("older.valid_to").alias("valid_from"),
        "valid_to",
        "value",
        (col("older.n_newer") - col("n_newer")).alias("n_versions"),
    )
