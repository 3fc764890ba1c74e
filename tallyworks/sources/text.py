"""Readers and writers for plain and delimited text files with one record per line."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.numbers import INTEGER_PATTERN
from tallyworks.functions.text import NULL_MARKER, join_fields

_FIELD_TYPES = ("string", "tinyint", "smallint", "int", "bigint")


@dataclass(frozen=True)
class Field:
    """A field in a delimited record. Strings are truncated to ``max_length`` code points."""

    name: str
    data_type: str = "string"
    max_length: int | None = None
    comment: str | None = None

    def __post_init__(self) -> None:
        if self.data_type not in _FIELD_TYPES:
            raise ValueError(
                f"Field {self.name!r} must have one of the types {_FIELD_TYPES}"
            )


@dataclass(frozen=True)
class DelimitedFormat:
    """A delimited text format with a separator of any length, no quoting and no header.

    Parsing is permissive: missing fields, the null marker and invalid or out-of-range integers are
    read as null. Extra fields are ignored, and strings are never padded or trimmed.
    """

    fields: Sequence[Field]
    separator: str
    null_mark: str | None = NULL_MARKER

    def split_sql(self, line_col: str) -> str:
        """Return a SQL expression that splits ``line_col`` into the array column ``_pieces``."""
        return f"split({quote_identifier(line_col)}, {quote_literal(re.escape(self.separator))}) AS _pieces"

    def fields_sql(self) -> str:
        """Return a SQL expression that expands ``_pieces`` into one column per field.

        Uses a generator because Spark would inline plain expressions into every downstream filter,
        splitting and parsing each line several times.
        """
        field_exprs = [
            f"{self._convert(field, f'get(_pieces, {index})')} AS {quote_identifier(field.name)}"
            for index, field in enumerate(self.fields)
        ]
        return f"inline(array(struct({', '.join(field_exprs)})))"

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the ``line`` column and add one typed column per field."""
        split_df = lines.selectExpr("*", self.split_sql("line"))
        return split_df.selectExpr("*", self.fields_sql()).drop("_pieces")

    def _convert(self, field: Field, expr: str) -> str:
        if field.data_type != "string":
            is_integer = f"{expr} RLIKE {quote_literal(INTEGER_PATTERN)}"
            return f"IF({is_integer}, TRY_CAST({expr} AS {field.data_type}), NULL)"
        if self.null_mark is not None:
            expr = f"nullif({expr}, {quote_literal(self.null_mark)})"
        return (
            expr
            if field.max_length is None
            else f"substring({expr}, 1, {field.max_length})"
        )


def quote_identifier(name: str) -> str:
    """Quote and escape a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, into a ``line`` column. Large files are split.

    Lines end at LF, CRLF or a lone CR.
    """
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def read_delimited(
    spark: SparkSession, path: str, text_format: DelimitedFormat
) -> DataFrame:
    """Read delimited text as typed rows."""
    split_df = read_lines(spark, path).selectExpr(text_format.split_sql("line"))
    return split_df.selectExpr(text_format.fields_sql())


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column as text files to a directory that must not already exist.

    If the input is sorted, reading the files by part number preserves that order.
    """
    lines.select("line").write.mode("errorifexists").text(folder)


def to_delimited_lines(df: DataFrame, separator: str) -> DataFrame:
    """Concatenate all columns into ``line`` without quoting. Nulls become the null marker."""
    return df.select(
        join_fields(separator, *[df[name] for name in df.columns]).alias("line")
    )


def write_delimited(df: DataFrame, folder: str, separator: str = "\t") -> None:
    """Write all columns as delimited text without a header. ``folder`` must not already exist."""
    write_lines(to_delimited_lines(df, separator), folder)
