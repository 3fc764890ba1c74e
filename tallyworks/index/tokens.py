"""Three tokenizers that split text into ``(doc_id, word)`` occurrences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from tallyworks.functions.paths import file_stem, is_hidden
from tallyworks.functions.text import (
    line_feeds_to_spaces,
    split_fields,
    split_lines,
    words,
)


def filter_visible_files(files: DataFrame) -> DataFrame:
    """Keep rows whose ``path`` is not hidden, adding a ``doc_id`` column if it is missing."""
    visible = files.filter(~is_hidden(col("path")))
    if "doc_id" in files.columns:
        return visible
    return visible.withColumn("doc_id", file_stem(col("path")))


def explode_lines(files: DataFrame) -> DataFrame:
    """Split ``(path, content)`` into ``(path, line)`` rows, matching a line-by-line file read."""
    lines = explode(split_lines(col("content"))).alias("line")
    return files.filter(col("content") != "").select("path", lines)


def tokenize_files(files: DataFrame) -> DataFrame:
    """Split ``content`` into non-empty tokens on spaces and line breaks, as for search queries."""
    return explode_words(filter_visible_files(files), words(col("content")))


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Split each ``line`` into tokens on single spaces.

    An empty line, a leading space and a double space each produce an empty token. Trailing spaces
    produce no tokens.
    """
    return explode_words(filter_visible_files(lines), split_fields(col("line"), " "))


def whole_file_words(files: DataFrame) -> DataFrame:
    """Tokenize like :func:`tokenize_lines`, with ``content`` as one line and each LF as a space.

    A CR therefore stays attached to its token, and a space before an LF produces an empty token.
    """
    non_empty = filter_visible_files(files).filter(col("content") != "")
    return explode_words(
        non_empty, split_fields(line_feeds_to_spaces(col("content")), " ")
    )


def explode_words(documents: DataFrame, tokens: Column) -> DataFrame:
    """Explode an array of tokens into one ``(doc_id, word)`` row per element."""
    return documents.select("doc_id", explode(tokens).alias("word"))
