"""Column expressions for splitting, joining and lowercasing text."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    collate,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    translate,
    when,
)

# Represents null in delimited text files.
NULL_MARKER = "\\N"


def split_fields(text: Column, separator: str) -> Column:
    """Split at each occurrence of one character and drop the empty pieces at the end.

    Leading and doubled separators give empty pieces. Empty text is one empty piece, while text
    made of separators alone has none.
    """
    if len(separator) != 1:
        raise ValueError(f"The separator must be one character, not {separator!r}")
    trimmed = rtrim(text) if separator == " " else rtrim(text, lit(separator))
    return when(
        (text != "") & (trimmed == ""), array().cast("array<string>")
    ).otherwise(split(trimmed, re.escape(separator)))


def join_fields(separator: str, *values: Column) -> Column:
    """Join values as strings, writing nulls as ``\\N`` to preserve field positions."""
    fields = [coalesce(value.cast("string"), lit(NULL_MARKER)) for value in values]
    return concat_ws(separator, *fields)


def line_feeds_to_spaces(text: Column) -> Column:
    """Replace each LF with a space, leaving CRs unchanged."""
    return replace(text, lit("\n"), lit(" "))


def split_lines(text: Column) -> Column:
    """Split non-empty text on LF, CRLF or CR, ignoring one trailing line terminator."""
    return split(regexp_replace(text, r"(\r\n|\n|\r)\z", ""), r"\r\n|\n|\r")


def words(text: Column) -> Column:
    """Split on spaces, LFs and CRs into non-empty tokens, preserving order, case and punctuation."""
    single_line = replace(line_feeds_to_spaces(text), lit("\r"), lit(" "))
    return array_remove(split(single_line, " "), "")


def tokenize_words(text: Column) -> Column:
    """Extract maximal runs of Unicode letters, marks and numbers as tokens, in order."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def unicode_lower(text: Column) -> Column:
    """Lowercase using Unicode rules, since plain ``lower`` depends on the executor's locale."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        lower(collate(text, "UNICODE")).cast("binary").cast("string")
    )
