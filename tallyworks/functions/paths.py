"""Column expressions for ``/``-separated file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)


def file_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Return the file name before its first dot, or the whole name if it has no dot."""
    return substring_index(file_name(path), ".", 1)


def is_hidden(path: Column) -> Column:
    """Return whether any segment of a relative path starts with ``_`` or ``.``."""
    prefixed_path = concat(lit("/"), path)
    return prefixed_path.contains("/_") | prefixed_path.contains("/.")


def decode_uri(uri: Column) -> Column:
    """Decode a percent-encoded URI, preserving literal ``+`` characters."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)
