"""Puts and deletes as transformations of a DataFrame of cells.

DataFrames are unordered, so conflicts are resolved by version. When a cell has duplicate versions,
a put takes precedence over the stored value, and the greater value breaks any remaining tie.
Writes are therefore order-independent and idempotent.

When ``families`` is None, a put may target any column family.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tallyworks.cells.model import CELL, CELL_COLUMNS, CELL_VERSION
from tallyworks.cells.versions import retain_versions
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import greatest_per_key


def rejection_reason(families: Collection[str] | None) -> Column:
    """Return the reason a put is invalid for the given families, or null if it is valid."""
    return coalesce(
        *[when(col(name).isNull(), f"null_{name}") for name in CELL_COLUMNS],
        when(~_is_in_families(families), "undeclared_family"),
    )


def accepted_puts(puts: DataFrame, families: Collection[str] | None) -> DataFrame:
    """Return the puts that have no null fields and target one of ``families``."""
    return puts.filter(_is_in_families(families)).select(*CELL_COLUMNS).dropna()


def get_rejected_puts(puts: DataFrame, families: Collection[str] | None) -> DataFrame:
    """Return the invalid puts with an added ``reason`` column."""
    with_reason = puts.withColumn("reason", rejection_reason(families))
    return with_reason.filter(col("reason").isNotNull())


def unpivot_to_cells(
    df: DataFrame, columns_by_family: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot wide rows with ``row_key`` and ``version`` into puts, given each family's columns.

    Column names become qualifiers and values are cast to strings. Null values are skipped.
    """
    cell_structs = [
        struct(
            lit(family).alias("family"),
            lit(name).alias("qualifier"),
            df[name].cast("string").alias("value"),
        )
        for family, column_names in columns_by_family.items()
        for name in column_names
    ]
    unpivoted = df.select("row_key", "version", inline(array(*cell_structs)))
    return unpivoted.filter(col("value").isNotNull()).select(*CELL_COLUMNS)


def union_stored_and_puts(stored: DataFrame, puts: DataFrame) -> DataFrame:
    """Union stored versions with puts, flagging each row's source in ``is_put``."""
    return stored.select(*CELL_COLUMNS, lit(False).alias("is_put")).unionByName(
        puts.select(*CELL_COLUMNS, lit(True).alias("is_put"))
    )


def merge_versions(stored: DataFrame, puts: DataFrame) -> DataFrame:
    """Merge in puts and deduplicate by cell version, adding ``is_put``. No version limit applies."""
    return greatest_per_key(
        union_stored_and_puts(stored, puts), CELL_VERSION, ["is_put", "value"]
    )


def upsert(stored: DataFrame, puts: DataFrame, max_versions: int) -> DataFrame:
    """Upsert puts into the stored cells, retaining at most ``max_versions`` versions per cell."""
    if max_versions == 1:
        retained = greatest_per_key(
            union_stored_and_puts(stored, puts), CELL, ["version", "is_put", "value"]
        )
    else:
        retained = retain_versions(merge_versions(stored, puts), max_versions)
    return retained.select(*CELL_COLUMNS)


def with_origin(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Add ``origin``: ``put`` if the cell version appears in ``puts``, otherwise ``stored``."""
    put_versions = puts.select(*CELL_VERSION, lit("put").alias("origin")).distinct()
    return cells.join(put_versions, CELL_VERSION, "left").fillna("stored", ["origin"])


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Delete all cells and versions for the ``row_key`` values in ``keys``."""
    remaining = lookup_join(
        cells, keys.select("row_key").distinct(), "row_key", "left_anti"
    )
    return remaining.select(*cells.columns)


def delete_up_to_version(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Apply ``(row_key, version)`` tombstones, deleting row versions at or below ``version``."""
    tombstones = deletes.groupBy("row_key").agg(F.max("version").alias("deleted_up_to"))
    return (
        lookup_join(cells, tombstones, "row_key", "left")
        .filter(is_newer_than_delete())
        .select(*cells.columns)
    )


def is_newer_than_delete() -> Column:
    """Return whether ``deleted_up_to`` is null or ``version`` is greater than it."""
    return col("deleted_up_to").isNull() | (col("version") > col("deleted_up_to"))


def _is_in_families(families: Collection[str] | None) -> Column:
    return lit(True) if families is None else col("family").isin(list(families))
