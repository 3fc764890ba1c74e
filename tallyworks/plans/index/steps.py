"""Individual stages of an inverted index build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, transform

from tallyworks.functions.text import line_feeds_to_spaces, words
from tallyworks.index.postings import (
    build_posting_lists,
    term_frequencies,
    union_postings,
)
from tallyworks.index.rendering import concat_postings, format_posting
from tallyworks.index.tokens import (
    explode_lines,
    tokenize_lines,
    filter_visible_files,
    whole_file_words,
)
from tallyworks.operators.placement import ensure_min_parallelism
from tallyworks.plans.index.trees import write_file_tree
from tallyworks.sources.datasets import read_dataset
from tallyworks.sources.tree import read_file_lines, read_whole_files


def tree_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory tree as one record per line, with the source file path."""
    return read_file_lines(spark, write_file_tree(spark, data_dir))


def tree_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory tree as one record per file."""
    return read_whole_files(spark, write_file_tree(spark, data_dir))


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each file's document ID from its path."""
    return filter_visible_files(_read_files(spark, data_dir)).select("path", "doc_id")


def files_on_one_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each file's line feeds with spaces."""
    return _read_files(spark, data_dir).withColumn(
        "content", line_feeds_to_spaces(col("content"))
    )


def words_with_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each file into an array of ``(word, doc_id)`` structs."""
    tokens = words(col("content"))
    pairs = transform(tokens, lambda word: struct(word.alias("word"), "doc_id"))
    return filter_visible_files(_read_files(spark, data_dir)).select(
        "path", pairs.alias("words")
    )


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into one row per word."""
    return tokenize_lines(explode_lines(_read_files(spark, data_dir)))


def line_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document term frequencies from the line tokens."""
    return term_frequencies(line_tokens(spark, data_dir))


def nested_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key each posting by word, nesting the document ID and term frequency in a struct."""
    return line_postings(spark, data_dir).select(
        "word", struct("doc_id", "tf").alias("posting")
    )


def printed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each posting as it appears in an index line."""
    posting = format_posting(col("doc_id"), col("tf")).alias("posting")
    return line_postings(spark, data_dir).select("word", posting)


def gathered_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each word's postings into a sorted list."""
    return build_posting_lists(line_postings(spark, data_dir)).select(
        "word", "postings"
    )


def postings_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each word's formatted postings into a comma-separated string."""
    return concat_postings(line_postings(spark, data_dir)).select("word", "entries")


def postings_of_both_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the postings from line-by-line and whole-file tokenization."""
    file_postings = term_frequencies(whole_file_words(_read_files(spark, data_dir)))
    return union_postings(
        spark, {"lines": line_postings(spark, data_dir), "whole_files": file_postings}
    )


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_dataset(spark, data_dir, "text_files"))
