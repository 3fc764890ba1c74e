"""Input tables for the built-in jobs, stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "flow_log": "line_id bigint, log_file string, delivered_at timestamp, line string",
    "ratings": "user_id bigint, movie_id bigint, rate tinyint, times int",
    "viewers": "user_id bigint, sex string, age tinyint, occupation tinyint, zipcode string",
    "movies": "movie_id bigint, movie_name string, movie_type string",
    "rating_feed": "line_id bigint, folder string, line string",
    "cell_families": "family string, compression string, max_versions int",
    "student_cells": (
        "row_key string, family string, qualifier string, value string, version bigint"
    ),
    "cell_calls": (
        "call_id bigint, op string, row_key string, family string, qualifier string, "
        "value string, version bigint"
    ),
    "student_rows": (
        "row_key string, student_id string, class int, understanding int, programming int, "
        "version bigint"
    ),
    "text_files": "path string, content string",
    "file_changes": "change_id bigint, path string, content string",
    "saved_searches": "search_id bigint, terms string",
    "documents": "doc_id bigint, text string",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_dataset(spark, data_dir, name) for name in names]


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"
