"""Manifest of the input files for an index build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyworks.functions.paths import file_name, file_stem
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.tree import list_files


def build_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """List each file's path, name, document ID and size, and the number of files sharing its ID."""
    path = col("path")
    files = list_files(spark, root).withColumn("doc_id", file_stem(path))
    file_counts = files.groupBy("doc_id").agg(count("*").alias("n_sharing"))
    return lookup_join(files, file_counts, "doc_id").select(
        path, file_name(path).alias("file_name"), "doc_id", "n_bytes", "n_sharing"
    )
