"""Export the ``text_files`` table as files for jobs that read a directory tree."""

from pyspark.sql import SparkSession

from tallyworks.sources.datasets import read_dataset
from tallyworks.sources.tree import write_tree
from tallyworks.workspace import new_scratch_path


def write_file_tree(spark: SparkSession, data_dir: str) -> str:
    """Write each ``text_files`` row to its path under a new root directory, and return the root."""
    root = new_scratch_path(spark, "tree")
    write_tree(read_dataset(spark, data_dir, "text_files"), root)
    return root
