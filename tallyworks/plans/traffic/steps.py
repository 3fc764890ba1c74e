"""Individual steps of the traffic totals pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.functions.text import split_fields
from tallyworks.sources.datasets import read_dataset
from tallyworks.sources.text import to_delimited_lines, read_lines, write_lines
from tallyworks.traffic.log import parse_lines, parse_valid_records
from tallyworks.traffic.totals import line_bytes, compute_phone_totals
from tallyworks.workspace import new_scratch_path


def exported_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log lines to text files and read them back."""
    export_path = new_scratch_path(spark, "log-export")
    write_lines(read_dataset(spark, data_dir, "flow_log"), export_path)
    return read_lines(spark, export_path)


def line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line on tabs, dropping trailing empty fields."""
    fields = split_fields(col("line"), "\t").alias("fields")
    return read_dataset(spark, data_dir, "flow_log").select("line_id", fields)


def parsed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's byte counts; values that are not 64-bit integers become null."""
    return parse_lines(read_dataset(spark, data_dir, "flow_log")).select(
        "line_id", "up", "down"
    )


def billed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the phone and the upload and download byte counts from each valid line."""
    records = parse_valid_records(read_dataset(spark, data_dir, "flow_log"))
    return records.select("line_id", "phone", "up", "down")


def line_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total bytes (upload plus download) for each valid line."""
    return billed_fields(spark, data_dir).select("line_id", line_bytes().alias("total"))


def phone_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum upload and download bytes per phone."""
    return compute_phone_totals(billed_fields(spark, data_dir)).drop("total")


def sorted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the totals by phone, in byte order."""
    return compute_phone_totals(billed_fields(spark, data_dir)).orderBy("phone")


def total_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each phone's totals as a tab-separated output line."""
    return to_delimited_lines(
        compute_phone_totals(billed_fields(spark, data_dir)), "\t"
    )
