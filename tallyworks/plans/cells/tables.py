"""Create student tables in separate scratch databases to keep jobs isolated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.cells.model import Family
from tallyworks.cells.table import CellTable
from tallyworks.workspace import create_scratch_database


def new_table_name(spark: SparkSession) -> str:
    """Create a scratch database and return a qualified name for a student table in it."""
    return f"{create_scratch_database(spark, 'school')}.student"


def create_student_table(
    cells: DataFrame, families: Sequence[Family] | None
) -> CellTable:
    """Create a student table with the cells that ``families`` retain, or all cells if ``None``."""
    table = CellTable.create(
        cells.sparkSession, new_table_name(cells.sparkSession), families
    )
    table.replace(cells)
    return table
