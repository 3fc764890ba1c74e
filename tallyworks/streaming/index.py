"""Incremental updates to an inverted index from a stream of file changes."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.index.saved import FileIndex
from tallyworks.sources.datasets import SCHEMAS
from tallyworks.streaming.job import StreamJob


class IndexStream(StreamJob):
    """Maintains an index as files are added, replaced and deleted, in any order."""

    input_schema = SCHEMAS["file_changes"]

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.index = FileIndex(spark, f"{folder}/index")

    def seed(self, files: DataFrame) -> None:
        """Build the initial index from a full directory tree, unless the index already exists."""
        if not self.index.table.exists():
            self.index.build(files)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.index.apply(batch_df)

    def result(self) -> DataFrame:
        return self.index.postings()
