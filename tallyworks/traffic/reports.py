"""Operational traffic reports: delivery quality, top phones by usage, sites and station load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    grouping,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_millis,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from tallyworks.functions.numbers import (
    exact_sum,
    final_sum,
    partial_sum,
    safe_divide,
    to_bigint,
    to_wide_decimal,
)
from tallyworks.functions.text import ascii_lower
from tallyworks.functions.times import DAY, HOUR, MINUTE, day_start, period_of_day
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.traffic.log import is_valid, parse_lines, parse_valid_records
from tallyworks.traffic.totals import compute_daily_totals

# Collectors deliver once a day; allow one extra hour for the transfer.
LATE_ARRIVAL_THRESHOLD = 25 * HOUR

SLOT = 5 * MINUTE
SLOTS_PER_DAY = DAY // SLOT
# The 95th percentile of a day's 288 slots is the 274th smallest.
P95_RANK = 274


def audit_files(
    lines: DataFrame, late_threshold_ms: int = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Count each log file's malformed, untimestamped, late and resent lines, and resent bytes.

    A valid line is resent if it duplicates an earlier line in any file. Resends are computed as
    valid lines minus first occurrences, using an aggregate that scales to any duplicate count.
    """
    total_bytes = F.sum(to_wide_decimal(col("up")) + col("down"))
    delay_micros = unix_micros("delivered_at") - col("millis") * 1000
    file_stats = (
        parse_lines(lines)
        .groupBy("log_file")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_valid()).alias("n_valid"),
            count_if(is_valid() & col("millis").isNull()).alias("n_untimed"),
            count_if(is_valid() & (delay_micros > late_threshold_ms * 1000)).alias(
                "n_late"
            ),
            total_bytes.alias("valid_bytes"),
        )
    )
    first_occurrence = F.min(struct("delivered_at", "line_id", "log_file"))
    deduplicated_stats = (
        parse_valid_records(
            lines.groupBy("line").agg(first_occurrence["log_file"].alias("log_file"))
        )
        .groupBy("log_file")
        .agg(count("*").alias("n_original"), total_bytes.alias("original_bytes"))
    )
    resent_bytes = zeroifnull("valid_bytes") - zeroifnull("original_bytes")
    return file_stats.join(deduplicated_stats, "log_file", "left").select(
        "log_file",
        "n_lines",
        (col("n_lines") - col("n_valid")).alias("n_malformed"),
        "n_untimed",
        "n_late",
        (col("n_valid") - zeroifnull("n_original")).alias("n_resent"),
        to_bigint(resent_bytes).alias("resent_bytes"),
    )


def get_top_phones_by_bytes(records: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` phones by bytes, with their share of that day's total."""
    phone_totals = compute_daily_totals(records).select("day", "phone", "total")
    day_totals = phone_totals.groupBy("day").agg(
        F.sum(to_wide_decimal(col("total"))).alias("day_total")
    )
    top_phones = top_k_per_group(phone_totals, ["day"], [desc("total"), "phone"], k)
    share = safe_divide(col("total"), col("day_total")).alias("share")
    return top_phones.join(day_totals, "day").select(
        "day", "place", "phone", "total", share
    )


def detect_usage_spikes(
    records: DataFrame,
    factor: int = 5,
    lookback_days: int = 7,
    min_active_days: int = 3,
) -> DataFrame:
    """Find days when a phone's usage exceeded ``factor`` times its mean on recent active days."""
    lookback_window = (
        Window.partitionBy("phone")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    total = col("total")
    active_days = col("active_days")
    recent_total = col("recent_total")
    with_history = compute_daily_totals(records).withColumns(
        {
            "active_days": count("*").over(lookback_window).cast("int"),
            "recent_total": F.sum(to_wide_decimal(total)).over(lookback_window),
        }
    )
    # Compare as integers so rounding cannot flag a day that is exactly at the threshold.
    is_spike = (recent_total > 0) & (
        to_wide_decimal(total) * active_days > recent_total * factor
    )
    return with_history.filter((active_days >= min_active_days) & is_spike).select(
        "phone",
        "day",
        total,
        active_days,
        safe_divide(recent_total, active_days).alias("baseline"),
    )


def compute_site_rollup(records: DataFrame) -> DataFrame:
    """Roll up line counts, distinct phones and bytes per host, per site category and overall."""
    # Pre-aggregate by category, host and phone because the rollup triples its input rows.
    visitors = records.groupBy(
        "category", ascii_lower(col("host")).alias("host"), "phone"
    ).agg(count("*").alias("n_lines"), partial_sum("up"), partial_sum("down"))
    level = (
        when(grouping("category") == 1, "all")
        .when(grouping("host") == 1, "category")
        .otherwise("host")
    )
    report = visitors.rollup("category", "host").agg(
        level.alias("level"),
        F.sum("n_lines").alias("n_lines"),
        count_distinct("phone").alias("n_phones"),
        final_sum("up").alias("up"),
        final_sum("down").alias("down"),
        final_sum("up", "down").alias("total"),
    )
    return report.select(
        "level", "category", "host", "n_lines", "n_phones", "up", "down", "total"
    )


def compute_station_peaks(records: DataFrame) -> DataFrame:
    """Return each station's daily peak and p95 bytes per 5-minute slot; idle slots count as 0."""
    station_days = (
        records.groupBy(
            "station", "day", period_of_day(col("millis"), SLOT).alias("slot")
        )
        .agg(exact_sum("up", "down").alias("load"))
        .groupBy("station", "day")
        .agg(collect_list(struct("slot", "load")).alias("busy"))
    )
    idle_loads = array_repeat(lit(0).cast("bigint"), SLOTS_PER_DAY - size("busy"))
    station_days = station_days.withColumn(
        "loads", sort_array(concat("busy.load", idle_loads))
    )

    peak = element_at("loads", SLOTS_PER_DAY)
    idle_slots = array_except(sequence(lit(0), lit(SLOTS_PER_DAY - 1)), "busy.slot")
    peak_slot = least(
        array_min(F.filter("busy", lambda slot: slot["load"] == peak)["slot"]),
        when(peak == 0, array_min(idle_slots)),
    )
    return station_days.select(
        "station",
        "day",
        size("busy").alias("busy_slots"),
        peak.alias("peak_bytes"),
        timestamp_millis(day_start(col("day")) + peak_slot * SLOT).alias("peak_at"),
        element_at("loads", P95_RANK).alias("p95_bytes"),
    )
