"""Individual cell table lifecycle operations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyworks.cells import reads
from tallyworks.cells.export import TEXT_COLUMNS, encode_cells
from tallyworks.cells.model import (
    ALL_VERSIONS,
    CELL_COLUMNS,
    Family,
    parse_family_definitions,
)
from tallyworks.cells.profile import build_family_report
from tallyworks.cells.table import CellTable
from tallyworks.cells.versions import get_latest_cells
from tallyworks.plans.cells.tables import create_student_table
from tallyworks.sources.datasets import read_dataset, read_datasets
from tallyworks.workspace import materialize


def created_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a table with the declared column families, and return the retained cells."""
    return _load_declared_table(spark, data_dir).read()


def scanned_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the latest value of every cell in key order."""
    return reads.scan(read_dataset(spark, data_dir, "student_cells"))


def printed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the latest version of each cell as a labelled line."""
    latest_cells = get_latest_cells(read_dataset(spark, data_dir, "student_cells"))
    return latest_cells.select(reads.format_cell_line().alias("line"))


def encoded_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the text columns as UTF-8 and return them as hex strings."""
    encoded = encode_cells(
        read_dataset(spark, data_dir, "student_cells").select(*CELL_COLUMNS)
    )
    return encoded.withColumns({column: F.hex(column) for column in TEXT_COLUMNS})


def table_with_added_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ``score`` column family to a table with only ``info``, and write the scores to it."""
    cells = read_dataset(spark, data_dir, "student_cells")
    table = create_student_table(cells, [Family("info")])
    table.add_family(Family("score", "gzip", ALL_VERSIONS))
    table.put(cells.filter(col("family") == "score"))
    return table.read()


def table_with_dropped_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ``info`` column family from a table and return the remaining ``score`` cells."""
    cells = read_dataset(spark, data_dir, "student_cells")
    table = create_student_table(cells, [Family("info"), Family("score")])
    table.drop_family("info")
    return table.read()


def dropped_table_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a loaded table and return each family's version and row counts from before the drop."""
    table = _load_declared_table(spark, data_dir)
    summary = materialize(
        build_family_report(table).select("family", "n_versions", "n_rows"), "receipt"
    )
    table.drop()
    return summary.withColumn("dropped", lit(not table.exists()))


def _load_declared_table(spark: SparkSession, data_dir: str) -> CellTable:
    cells, family_definitions = read_datasets(
        spark, data_dir, "student_cells", "cell_families"
    )
    return create_student_table(cells, parse_family_definitions(family_definitions))
