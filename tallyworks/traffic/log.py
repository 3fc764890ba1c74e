"""Parsing of raw traffic lines.

A line holds tab-separated fields. It is *valid* if both of its byte counts are 64-bit integers,
and *timed* if, besides, its time is exactly 13 digits. No other field is checked: text fields are
taken verbatim, so a phone may be empty and leading zeros or spaces make another phone.
"""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif, size, split, when

from tallyworks.functions.numbers import parse_digits, parse_integer
from tallyworks.functions.text import split_fields
from tallyworks.functions.times import utc_day
from tallyworks.operators.pruning import evaluate_once
from tallyworks.sources.quarantine import quarantine_or_fail


@dataclass(frozen=True)
class LogLayout:
    """The place of each field in a line, counted from 0."""

    time: int = 0
    phone: int = 1
    device: int = 2
    station: int = 3
    host: int = 4
    category: int = 5
    up_packets: int = 6
    down_packets: int = 7
    up: int = 8
    down: int = 9
    status: int = 10


STANDARD_LAYOUT = LogLayout()


def parse_lines(lines: DataFrame, layout: LogLayout = STANDARD_LAYOUT) -> DataFrame:
    """Add the typed fields of column ``line``, and a ``reason`` that is null if it is valid.

    ``millis`` is the time in epoch milliseconds and ``day`` its UTC date, or both are null.
    ``n_fields`` does not count empty fields at the end of the line.
    """
    measures, others = _build_field_columns(lines.sparkSession, layout)
    measured = evaluate_once(
        lines.withColumn("_fields", split("line", "\t")), **measures
    )
    return measured.withColumns(others).drop("_fields")


def is_valid() -> Column:
    """Whether a parsed line is valid."""
    return col("up").isNotNull() & col("down").isNotNull()


def parse_valid_records(
    lines: DataFrame, layout: LogLayout = STANDARD_LAYOUT
) -> DataFrame:
    """The valid lines, parsed. Repeated lines all stay."""
    return parse_lines(lines, layout).filter(is_valid()).drop("reason", "n_fields")


def parse_timestamped_records(
    lines: DataFrame, layout: LogLayout = STANDARD_LAYOUT
) -> DataFrame:
    """The timed lines, parsed. Repeated lines all stay."""
    records = evaluate_once(parse_valid_records(lines, layout), _millis=col("millis"))
    millis = col("_millis")
    timed = records.filter(millis.isNotNull())
    return timed.withColumns({"millis": millis, "day": utc_day(millis)}).drop("_millis")


def get_malformed_lines(
    lines: DataFrame, layout: LogLayout = STANDARD_LAYOUT
) -> DataFrame:
    """The lines that are not valid, unchanged, with ``reason`` and ``n_fields``."""
    malformed = parse_lines(lines, layout).filter(~is_valid())
    return malformed.select(*lines.columns, "reason", "n_fields")


def validate_log(
    lines: DataFrame, quarantine: str | None = None, layout: LogLayout = STANDARD_LAYOUT
) -> None:
    """Save malformed lines with their reasons in ``quarantine``; without it, fail on any."""
    quarantine_or_fail(get_malformed_lines(lines, layout), quarantine)


@lru_cache(maxsize=8)
def _build_field_columns(
    session: SparkSession, layout: LogLayout
) -> tuple[dict[str, Column], dict[str, Column]]:
    """The two byte counts and all other columns, over ``_fields``.

    They are slow to build and live in the JVM, so they are remembered for each ``session``.
    """

    def field(place: int) -> Column:
        return get("_fields", place)

    millis = parse_digits(field(layout.time), 13, 13, "bigint")
    n_fields = size(split_fields(col("line"), "\t"))
    reason = (
        when(is_valid(), lit(None).cast("string"))
        .when(n_fields <= max(layout.up, layout.down), "too_few_fields")
        .when(col("up").isNull(), "bad_up")
        .otherwise("bad_down")
    )
    measures = {
        "up": parse_integer(field(layout.up)),
        "down": parse_integer(field(layout.down)),
    }
    return measures, {
        "millis": millis,
        "day": utc_day(millis),
        "phone": field(layout.phone),
        "device": field(layout.device),
        "station": field(layout.station),
        "host": field(layout.host),
        "category": field(layout.category),
        "up_packets": parse_integer(field(layout.up_packets)),
        "down_packets": parse_integer(field(layout.down_packets)),
        "status": nullif(field(layout.status), lit("")),
        "n_fields": n_fields,
        "reason": reason,
    }
