"""The parts of a URL that filters and per-site work go by, as built-in expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    rtrim,
    split,
    try_url_decode,
)

# An optional scheme and user, the host, an optional port, and the path. Browsers read \ as /.
_URL_REGEX = (
    r"(?i)\A\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/\\?#]*@)?"
    r"(\[[0-9a-f:.]*\]|[^/\\?#:\s]*)(?::[0-9]*)?([/\\][^?#]*)?(?:[?#]|\s*\z)"
)


def extract_host(url: Column) -> Column:
    """The host in lower case, without user, port or outer dots; null if there is none."""
    return nullif(btrim(lower(regexp_extract(url, _URL_REGEX, 1)), lit(".")), lit(""))


def extract_path_segments(url: Column) -> Column:
    """The non-empty segments of the path, percent-decoded if that is possible, in their case."""
    path = rtrim(regexp_extract(url, _URL_REGEX, 2))
    decoded = try_url_decode(replace(path, lit("+"), lit("%2B")))
    return array_remove(split(coalesce(decoded, path), r"[/\\]"), "")
