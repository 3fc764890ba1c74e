"""Helpers for managing external tables in the Spark catalog."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct

from tallyworks.session import RELATION_CACHE_SETTING
from tallyworks.sources.storage import Location
from tallyworks.sources.text import DelimitedFormat, quote_identifier, quote_literal
from tallyworks.workspace import get_shared_root


def register_text_table(
    spark: SparkSession, name: str, directory: str, text_format: DelimitedFormat
) -> None:
    """Register a directory of delimited text files as a schema-on-read table.

    The directory backs the external table ``<name>_lines``. ``name`` is a view over it with
    typed, commented columns, because no built-in Spark format parses lines the same way.
    """
    lines_table = _lines_table_name(name)
    location = quote_literal(Location(spark, directory).path)
    if spark.catalog.tableExists(lines_table):
        spark.sql(f"ALTER TABLE {lines_table} SET LOCATION {location}")
    else:
        spark.sql(
            f"CREATE TABLE {lines_table} (value string) USING text LOCATION {location}"
        )
    column_defs = [
        quote_identifier(field.name)
        + (f" COMMENT {quote_literal(field.comment)}" if field.comment else "")
        for field in text_format.fields
    ]
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_table(name)} ({', '.join(column_defs)}) AS "
        f"SELECT {text_format.fields_sql()} "
        f"FROM (SELECT {text_format.split_sql('value')} FROM {lines_table})"
    )


def drop_text_table(spark: SparkSession, name: str) -> None:
    """Drop the view and table created by :func:`register_text_table`, keeping the data files."""
    spark.sql(f"DROP VIEW {quote_table(name)}")
    spark.sql(f"DROP TABLE {_lines_table_name(name)}")


def read_refreshed_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table, refreshing it first if the session caches file listings."""
    if spark.conf.get(RELATION_CACHE_SETTING) != "0":
        is_text_table = spark.catalog.tableExists(_lines_table_name(name))
        spark.catalog.refreshTable(
            _lines_table_name(name) if is_text_table else quote_table(name)
        )
    return spark.table(quote_table(name))


def build_data_dictionary(spark: SparkSession, name: str) -> DataFrame:
    """Return one row per column with its type, comment, and row, null and distinct counts."""
    column_profiles = [
        struct(
            lit(name.rpartition(".")[2]).alias("table_name"),
            lit(position).alias("position"),
            lit(column.name).alias("column_name"),
            lit(column.dataType).alias("data_type"),
            lit(column.description).cast("string").alias("comment"),
            count("*").alias("n_rows"),
            (count("*") - count(quote_identifier(column.name))).alias("n_nulls"),
            count_distinct(quote_identifier(column.name)).alias("n_distinct"),
        )
        for position, column in enumerate(
            spark.catalog.listColumns(quote_table(name)), start=1
        )
    ]
    stats = read_refreshed_table(spark, name).agg(
        array(*column_profiles).alias("columns")
    )
    return stats.select(inline("columns"))


def register_parquet_table(
    spark: SparkSession, name: str, path: str, schema: str
) -> None:
    """Register existing Parquet data as an external table. Dropping it keeps the data files."""
    spark.sql(
        f"CREATE TABLE {quote_table(name)} ({schema}) USING parquet LOCATION :path",
        {"path": Location(spark, path).path},
    )


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create a database if it does not exist, by default in the warehouse directory.

    On a cluster whose warehouse is on a local filesystem, the database is created under the
    shared root instead, so that all executors can access it.
    """
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_table(name)}"
    is_cluster = not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    if is_cluster and spark.conf.get("spark.sql.warehouse.dir").startswith("file:"):
        statement += f" LOCATION {quote_literal(f'{get_shared_root(spark)}/{name}.db')}"
    spark.sql(statement)


def quote_table(name: str) -> str:
    """Quote each part of a qualified name such as ``database.table`` for use in SQL."""
    return ".".join(quote_identifier(part) for part in name.split("."))


def _lines_table_name(name: str) -> str:
    return quote_table(f"{name}_lines")
