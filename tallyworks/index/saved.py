"""Persisted indexes, optimized for word lookups or for incremental updates from file changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    zeroifnull,
)

from tallyworks.functions.paths import file_stem
from tallyworks.functions.text import words
from tallyworks.index.tokens import filter_visible_files
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import greatest_per_key
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.json_files import read_json, write_json
from tallyworks.sources.snapshots import KeyedTable


class WordTable:
    """A table bucketed by its ``word`` column, so that a lookup scans only a small part of it.

    Words are hash-partitioned into bucket directories, and each file is sorted by word to enable
    row group skipping. A high-frequency word is split across several files in its bucket.
    """

    def __init__(self, spark: SparkSession, folder: str):
        layout = read_json(spark, f"{folder}/_layout.json")
        self._n_buckets = layout["n_buckets"]
        self._rows = spark.read.schema(f"{layout['schema']}, bucket int").parquet(
            folder
        )

    @classmethod
    def save(
        cls, df: DataFrame, folder: str, n_buckets: int | None = None
    ) -> "WordTable":
        """Write a new table. ``n_buckets`` defaults to the number of shuffle partitions."""
        spark = df.sparkSession
        n_buckets = n_buckets or get_shuffle_partitions(spark)
        rebalanced = df.hint("rebalance", n_buckets, "word")
        bucketed = rebalanced.withColumn("bucket", _bucket(col("word"), n_buckets))
        bucketed.sortWithinPartitions("bucket", "word").write.partitionBy(
            "bucket"
        ).parquet(folder)
        layout = {"n_buckets": n_buckets, "schema": df.schema.toDDL()}
        write_json(spark, layout, f"{folder}/_layout.json")
        return cls(spark, folder)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._rows.drop("bucket")

    def lookup(self, word: str) -> DataFrame:
        """Return the rows for a single word."""
        in_bucket = col("bucket") == _bucket(lit(word), self._n_buckets)
        return self._rows.filter(in_bucket & (col("word") == word)).drop("bucket")

    def read_subfolders_of(self, lookup_df: DataFrame) -> DataFrame:
        """Read all rows of the buckets that the words in ``lookup_df`` hash to, pruning others."""
        buckets = lookup_df.select(_bucket(col("word"), self._n_buckets)).distinct()
        bucket_ids = [row[0] for row in buckets.collect()]
        return self._rows.filter(col("bucket").isin(bucket_ids)).drop("bucket")

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Inner-join ``lookup_df`` to the table on ``word``."""
        return lookup_join(self.read_subfolders_of(lookup_df), lookup_df, "word")


class SearchIndex:
    """Persisted postings, along with the document lengths needed for ranking."""

    def __init__(self, spark: SparkSession, folder: str):
        self.postings = WordTable(spark, f"{folder}/postings")
        self.lengths = spark.read.parquet(f"{folder}/lengths")

    @classmethod
    def save(cls, postings: DataFrame, folder: str) -> "SearchIndex":
        """Write a new index."""
        saved = WordTable.save(postings, f"{folder}/postings").read()
        saved.groupBy("doc_id").agg(F.sum("tf").alias("n_words")).write.parquet(
            f"{folder}/lengths"
        )
        return cls(postings.sparkSession, folder)


class FileIndex:
    """An incremental index over ``(change_id, path, content)`` changes; null content is a delete.

    Words are counted per file, so a change needs only its own content, even if other files belong
    to the same document. Each file also has a sentinel row with a null word. It stores the file's
    latest change id, so that stale or duplicate changes are ignored, even after a delete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "path string, change_id bigint, word string, tf bigint"
        self.table = KeyedTable(spark, folder, schema, keys=["path"])

    def build(self, files: DataFrame) -> None:
        """Index a full snapshot of ``(path, content)`` rows, replacing the existing index."""
        snapshot = filter_visible_files(files).withColumn(
            "change_id", lit(None).cast("bigint")
        )
        self.table.replace(_count_words(snapshot))

    def apply(self, changes: DataFrame) -> None:
        """Apply changes incrementally, upserting only the postings of the changed files."""
        latest = greatest_per_key(
            filter_visible_files(changes), ["path"], ["change_id", "content"]
        )
        applied = (
            self.table.read_buckets_of(changes)
            .filter(col("change_id").isNotNull() & col("word").isNull())
            .select("path", col("change_id").alias("applied_id"))
        )
        is_newer = col("applied_id").isNull() | (col("change_id") > col("applied_id"))
        self.table.upsert(
            _count_words(latest.join(applied, "path", "left").filter(is_newer))
        )

    def apply_and_compare(self, changes: DataFrame) -> DataFrame:
        """Apply changes and return ``(word, doc_id, old_tf, new_tf)`` where the counts differ."""
        before = self._file_postings().withColumnRenamed("tf", "old_tf")
        self.apply(changes)
        after = self._file_postings().withColumnRenamed("tf", "new_tf")

        combined = filter_visible_files(
            before.unionByName(after, allowMissingColumns=True)
        )
        changed_docs = filter_visible_files(changes).select("doc_id").distinct()
        affected = lookup_join(combined, changed_docs, "doc_id", "left_semi").drop(
            "doc_id"
        )
        return _aggregate_by_document(affected, "old_tf", "new_tf").filter(
            col("old_tf") != col("new_tf")
        )

    def postings(self) -> DataFrame:
        """Return the current ``(word, doc_id, tf)`` postings."""
        return _aggregate_by_document(self._file_postings(), "tf")

    def _file_postings(self) -> DataFrame:
        return self.table.read().filter(col("word").isNotNull())


def _bucket(word: Column, n_buckets: int) -> Column:
    """Compute the bucket id with Spark's partitioning hash, so each task writes to one bucket."""
    return pmod(F.hash(word), lit(n_buckets))


def _aggregate_by_document(file_postings: DataFrame, *count_cols: str) -> DataFrame:
    grouped = file_postings.groupBy("word", file_stem(col("path")).alias("doc_id"))
    return grouped.agg(*[zeroifnull(F.sum(name)).alias(name) for name in count_cols])


def _count_words(files: DataFrame) -> DataFrame:
    """Return each file's word counts, plus its sentinel row with a null word."""
    sentinel = lit(None).cast("string")
    tokens = array_append(words(coalesce("content", lit(""))), sentinel)
    exploded = files.select("path", "change_id", explode(tokens).alias("word"))
    return exploded.groupBy("path", "change_id", "word").agg(count("*").alias("tf"))
