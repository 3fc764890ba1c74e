"""Upload, download and combined bytes per phone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    raise_error,
    try_add,
    when,
)

from tallyworks.functions.numbers import exact_sum, to_bigint, to_wide_decimal
from tallyworks.session import run_concurrently
from tallyworks.sources.quarantine import quarantine_or_fail
from tallyworks.sources.storage import require_path_absent
from tallyworks.sources.text import (
    DelimitedFormat,
    Field,
    read_delimited,
    read_lines,
    write_delimited,
)
from tallyworks.traffic.log import STANDARD_LAYOUT, LogLayout, is_valid, parse_lines
from tallyworks.workspace import materialize

# Totals are never null, so the null marker is disabled and a phone matching it is read verbatim.
TOTALS_FORMAT = DelimitedFormat(
    [
        Field("phone"),
        Field("up", "bigint"),
        Field("down", "bigint"),
        Field("total", "bigint"),
    ],
    separator="\t",
    null_mark=None,
)


def line_bytes() -> Column:
    """A record's upload plus download. A size beyond 64 bits fails the job."""
    up, down = col("up"), col("down")
    return coalesce(try_add(up, down), to_bigint(to_wide_decimal(up) + down))


def byte_sums() -> list[Column]:
    """The aggregates ``up``, ``down`` and ``total``. One beyond 64 bits fails the job."""
    return [
        exact_sum("up").alias("up"),
        exact_sum("down").alias("down"),
        exact_sum("up", "down").alias("total"),
    ]


def compute_phone_totals(records: DataFrame) -> DataFrame:
    """Aggregate valid records into ``(phone, up, down, total)``."""
    return records.groupBy("phone").agg(*byte_sums())


def compute_daily_totals(records: DataFrame) -> DataFrame:
    """Aggregate timestamped records into ``(phone, day, up, down, total)``."""
    return records.groupBy("phone", "day").agg(*byte_sums())


def aggregate_log_folder(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine: str | None = None,
    layout: LogLayout = STANDARD_LAYOUT,
) -> None:
    """Aggregate a folder of logs into a new folder of tab-separated totals, sorted by phone.

    Malformed lines fail the job unless a ``quarantine`` folder is given, in which case each
    distinct one is written there with its reason and count. Either way the logs are read once, and
    the output folder is not created until all totals are known to fit in 64 bits.
    """
    require_path_absent(spark, output_path)
    parsed = parse_lines(read_lines(spark, input_path), layout)
    if quarantine is None:
        write_totals(
            materialize(compute_phone_totals(_fail_on_malformed(parsed)), "totals"),
            output_path,
        )
        return
    aggregated = materialize(_aggregate_totals_and_malformed(parsed), "totals")
    totals = aggregated.filter(col("reason").isNull())
    malformed = aggregated.filter(col("reason").isNotNull()).select(
        "line", "reason", "n_lines"
    )
    run_concurrently(
        spark,
        lambda: write_totals(totals, output_path),
        lambda: quarantine_or_fail(malformed, quarantine),
    )


def write_totals(totals: DataFrame, folder: str) -> None:
    """Write totals as headerless tab-separated text, globally sorted by phone in byte order."""
    write_delimited(
        totals.select("phone", "up", "down", "total").orderBy("phone"), folder
    )


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read totals written by :func:`write_totals`."""
    return read_delimited(spark, folder, TOTALS_FORMAT)


def _fail_on_malformed(parsed: DataFrame) -> DataFrame:
    message = format_string("Malformed traffic line (%s): %s", "reason", "line")
    return parsed.withColumn(
        "phone", when(is_valid(), col("phone")).otherwise(raise_error(message))
    )


def _aggregate_totals_and_malformed(parsed: DataFrame) -> DataFrame:
    """Group valid lines by phone and malformed lines by raw text in a single aggregation."""
    projected = parsed.select(
        *[when(is_valid(), col(name)).alias(name) for name in ("phone", "up", "down")],
        when(~is_valid(), col("line")).alias("line"),
        "reason",
    )
    n_lines = count("*").alias("n_lines")
    return projected.groupBy("phone", "line", "reason").agg(*byte_sums(), n_lines)
