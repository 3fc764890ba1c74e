"""Event-time analyses per phone: sessionization and monthly quota crossings.

A gateway phone can heavily skew a log, so no window here runs over a phone's raw records. Each
runs over fixed time buckets, or over the milliseconds of one hour, so its partition size is
bounded regardless of traffic volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    min_by,
    nullif,
    timestamp_millis,
    when,
    zeroifnull,
)

from tallyworks.functions.numbers import final_sum, partial_sum, to_bigint, wide_sum
from tallyworks.functions.times import HOUR, MINUTE, period_start, utc_month
from tallyworks.workspace import materialize

SESSION_TIMEOUT = 30 * MINUTE
MONTHLY_QUOTA_BYTES = 20_000_000


def sessionize(records: DataFrame, max_gap_ms: int = SESSION_TIMEOUT) -> DataFrame:
    """Split each phone's timestamped records into sessions at gaps longer than ``max_gap_ms``."""
    # A gap within a period cannot exceed max_gap_ms, so sessions only split between periods.
    period = period_start(col("millis"), max_gap_ms).alias("period")
    visits = records.groupBy("phone", period, "station").agg(
        F.min("millis").alias("first"),
        F.max("millis").alias("last"),
        count("*").alias("n_lines"),
        partial_sum("up"),
        partial_sum("down"),
    )
    visits = materialize(visits, "visits")
    phone_window = Window.partitionBy("phone").orderBy("period")
    gap = col("first") - lag("last").over(phone_window)
    periods = (
        visits.groupBy("phone", "period")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opening", when(gap.isNull() | (gap > max_gap_ms), col("first")))
        .select("phone", "period", F.max("opening").over(phone_window).alias("start"))
    )
    return (
        visits.join(periods, ["phone", "period"])
        .groupBy("phone", timestamp_millis("start").alias("started_at"))
        .agg(
            timestamp_millis(F.max("last")).alias("ended_at"),
            F.sum("n_lines").alias("n_lines"),
            final_sum("up").alias("up"),
            final_sum("down").alias("down"),
            count_distinct(nullif("station", lit(""))).alias("n_stations"),
        )
    )


def find_quota_crossings(
    records: DataFrame, allowance: int = MONTHLY_QUOTA_BYTES
) -> DataFrame:
    """Return each phone's monthly bytes and when its running total first reached ``allowance``.

    Records in the same millisecond are summed together. Negative corrections are included but
    never undo a crossing.
    """
    hour = period_start(col("millis"), HOUR)
    usage = materialize(records.select("phone", "millis", "up", "down")).withColumn(
        "hour", hour
    )
    # Grouping by the ``hour`` column again would stop Spark from splitting skewed join partitions.
    running_window = Window.partitionBy("phone", hour).orderBy("millis")
    running_totals = (
        usage.join(_find_candidate_crossing_hours(usage, allowance), ["phone", "hour"])
        .groupBy("phone", "month", "total", "before", "millis")
        .agg(wide_sum("up", "down").alias("bytes"))
        .withColumn("running", col("before") + F.sum("bytes").over(running_window))
    )
    reached_at = when(col("running") >= allowance, col("millis"))
    return running_totals.groupBy("phone", "month", "total").agg(
        timestamp_millis(F.min(reached_at)).alias("crossed_at"),
        to_bigint(min_by("running", reached_at)).alias("bytes_at_crossing"),
    )


def _find_candidate_crossing_hours(usage: DataFrame, allowance: int) -> DataFrame:
    """Return the hours in which a phone may first reach ``allowance``.

    ``before`` holds the month-to-date bytes at the start of the hour. There is nearly always one
    candidate per month. A month that never reaches the allowance keeps its last hour.
    """
    hourly_usage = usage.groupBy("phone", "hour").agg(
        wide_sum("up", "down").alias("bytes"),
        wide_sum("greatest(up, 0)", "greatest(down, 0)").alias("gained"),
    )
    month_window = Window.partitionBy("phone", "month").orderBy("hour")
    full_month_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hourly_usage = hourly_usage.withColumn("month", utc_month(col("hour"))).withColumns(
        {
            "before": F.sum("bytes").over(
                month_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "total": to_bigint(F.sum("bytes").over(full_month_window)),
            "is_last": col("hour") == F.max("hour").over(full_month_window),
        }
    )
    prior_bytes = zeroifnull("before")
    reached_earlier = coalesce(
        F.max("before").over(month_window) >= allowance, lit(False)
    )
    may_reach = prior_bytes + col("gained") >= allowance
    return (
        hourly_usage.withColumn(
            "deciding", ~reached_earlier & (may_reach | col("is_last"))
        )
        .filter("deciding")
        .select("phone", "hour", "month", "total", prior_bytes.alias("before"))
    )
