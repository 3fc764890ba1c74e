"""Ingest weekly student sheets and build typed rows, class rankings and a score regression."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    regr_count,
    regr_intercept,
    regr_slope,
    struct,
    when,
    zeroifnull,
)

from tallyworks.cells.model import CELL
from tallyworks.cells.table import CellTable
from tallyworks.cells.versions import get_latest_cells
from tallyworks.cells.writes import unpivot_to_cells, union_stored_and_puts
from tallyworks.functions.numbers import parse_digits
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordered import RunningAggregate, with_preceding
from tallyworks.sources.quarantine import quarantine_or_fail
from tallyworks.workspace import materialize

# Standard student columns, by family.
STUDENT_COLUMNS = {
    "info": ["student_id", "class"],
    "score": ["understanding", "programming"],
}


def sheets_to_puts(sheets: DataFrame) -> DataFrame:
    """Unpivot sheet rows with a non-null ``row_key`` into cell puts."""
    return unpivot_to_cells(sheets.filter(col("row_key").isNotNull()), STUDENT_COLUMNS)


def put_sheets(
    table: CellTable, sheets: DataFrame, quarantine: str | None = None
) -> None:
    """Write wide student rows to a table. Null-key rows go to ``quarantine``, or raise if unset."""
    null_key_rows = sheets.filter(col("row_key").isNull())
    quarantine_or_fail(
        null_key_rows.withColumn("reason", lit("null_row_key")), quarantine
    )
    table.put(sheets_to_puts(sheets))


def get_sheet_write_results(stored: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the current value and origin (sheet or stored) of each cell the sheets write."""
    cells = (
        union_stored_and_puts(stored, sheets_to_puts(sheets))
        .groupBy(*CELL)
        .agg(
            F.max(struct("version", "is_put", "value")).alias("winner"),
            bool_or("is_put").alias("on_sheet"),
        )
    )
    origin = when(col("winner.is_put"), "sheet").otherwise("stored").alias("origin")
    return cells.filter("on_sheet").select(
        *CELL, "winner.value", "winner.version", origin
    )


def build_student_table(cells: DataFrame) -> DataFrame:
    """Pivot to one typed row per row key, with the standard columns and a count of other cells.

    Scores are parsed from current values of one to nine digits. Any other value becomes null,
    with no fallback to an older version.
    """

    def is_column(family: str, qualifier: str) -> Column:
        return (col("family") == family) & (col("qualifier") == qualifier)

    predicates = {
        name: is_column(family, name)
        for family, names in STUDENT_COLUMNS.items()
        for name in names
    }
    students = (
        get_latest_cells(cells)
        .groupBy("row_key")
        .agg(
            *[
                F.max(when(predicate, col("value"))).alias(name)
                for name, predicate in predicates.items()
            ],
            count_if(~greatest(*predicates.values())).alias("n_other"),
        )
    )
    parsed_scores = {
        name: parse_digits(col(name), 1, 9, "int") for name in STUDENT_COLUMNS["score"]
    }
    return students.withColumns(parsed_scores)


def rank_students_by_class(students: DataFrame) -> DataFrame:
    """Rank students with a class and both scores by total within their class; ties share a rank.

    Ranks are computed once per distinct total, so large classes do not skew the ranking step.
    """
    total = col("understanding").cast("bigint") + col("programming")
    student_totals = materialize(
        students.select("row_key", "class", total.alias("total")).filter(
            (col("class") != "") & col("total").isNotNull()
        ),
        "totals",
    )
    ranks = with_preceding(
        student_totals.groupBy("class", "total").count(),
        ["class"],
        [desc("total")],
        n_better=RunningAggregate(F.sum, col("count")),
    ).select("class", "total", (zeroifnull("n_better") + 1).alias("class_rank"))
    class_stats = student_totals.groupBy("class").agg(
        count("*").alias("class_size"), avg("total").alias("class_avg")
    )
    ranks_with_stats = lookup_join(ranks, class_stats, "class")
    return student_totals.join(ranks_with_stats, ["class", "total"]).select(
        "row_key", "class", "total", "class_rank", "class_size", "class_avg"
    )


@dataclass(frozen=True)
class MarkModel:
    """Least-squares linear regression of the programming score on the understanding score.

    The slope and intercept are ``None`` if there are fewer than two distinct understanding scores.
    """

    slope: float | None
    intercept: float | None
    n_students: int

    @classmethod
    def fit(cls, students: DataFrame) -> "MarkModel":
        """Fit the model on students with both scores, in a single aggregation."""
        score_cols = ("programming", "understanding")
        regression_stats = students.agg(
            regr_slope(*score_cols),
            regr_intercept(*score_cols),
            regr_count(*score_cols),
        )
        return cls(*regression_stats.first())

    def estimate(self, students: DataFrame) -> DataFrame:
        """Predict the programming score (``estimate``) for students with an understanding score."""
        prediction = lit(self.intercept) + lit(self.slope) * col("understanding")
        return students.filter(col("understanding").isNotNull()).select(
            "row_key",
            "understanding",
            "programming",
            prediction.cast("double").alias("estimate"),
        )
