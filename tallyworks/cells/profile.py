"""Data profiling for cell tables, by dynamic column and by family."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    octet_length,
    when,
)

from tallyworks.cells.model import CELL
from tallyworks.cells.table import CellTable


def profile_columns(cells: DataFrame, definitions: DataFrame) -> DataFrame:
    """Compute row counts and current-value statistics for each family and qualifier.

    ``declared`` indicates whether the family appears in ``definitions``.
    """
    latest_cells = cells.groupBy(*CELL).agg(
        count("*").alias("n_versions"), max_by("value", "version").alias("value")
    )
    # Pre-aggregate by value to keep the distinct count parallel for densely populated columns.
    value_counts = latest_cells.groupBy("family", "qualifier", "value").agg(
        count("*").alias("n_rows"), F.sum("n_versions").alias("n_versions")
    )
    is_numeric = col("value").rlike(r"\A[0-9]+\z")
    column_stats = value_counts.groupBy("family", "qualifier").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_versions").alias("n_versions"),
        count("*").alias("n_values"),
        F.sum(when(is_numeric, col("n_rows")).otherwise(0)).alias("n_numeric"),
        F.max(octet_length("value")).cast("bigint").alias("max_bytes"),
    )
    n_row_keys = cells.agg(count_distinct("row_key")).scalar()
    declared_families = definitions.select("family", lit(True).alias("listed"))
    return column_stats.join(declared_families, "family", "left").select(
        "family",
        "qualifier",
        col("listed").isNotNull().alias("declared"),
        "n_rows",
        (col("n_rows") / n_row_keys).alias("fill_share"),
        "n_versions",
        "n_values",
        "n_numeric",
        "max_bytes",
    )


def build_family_report(table: CellTable) -> DataFrame:
    """Report the codec, cell statistics and storage size of each family in a persisted table."""
    cell_stats = (
        table.read()
        .groupBy("family")
        .agg(
            count("*").alias("n_versions"),
            count_distinct("row_key").alias("n_rows"),
            F.sum(octet_length("value")).alias("value_bytes"),
        )
    )
    storage_stats = (
        table.file_sizes().groupBy("family").agg(F.sum("n_bytes").alias("stored_bytes"))
    )
    families = table.definitions().select("family", "compression")
    return families.join(
        cell_stats.join(storage_stats, "family"), "family", "left"
    ).fillna(0)
