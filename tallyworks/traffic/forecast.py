"""Next-day forecast of hourly connections per station."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    zeroifnull,
)

from tallyworks.functions.numbers import root_mean_square
from tallyworks.functions.times import HOUR, period_of_day
from tallyworks.operators.joins import lookup_join
from tallyworks.workspace import materialize

HOURS_PER_DAY = 24
# At this line count, a station's hourly profile and the network's have equal weight.
# Tuned by forecasting the last training day from the preceding days.
HOURLY_PROFILE_PRIOR_LINES = 500


def count_hourly_lines(records: DataFrame) -> DataFrame:
    """Return ``(station, day, hour, n_lines)`` for every UTC hour with a timestamped record."""
    hour = period_of_day(col("millis"), HOUR).alias("hour")
    return records.groupBy("station", "day", hour).agg(count("*").alias("n_lines"))


def forecast_next_day(history: DataFrame) -> DataFrame:
    """Return ``(station, hour, forecast, flat)`` for all 24 hours of the next day.

    ``history`` is the output of :func:`count_hourly_lines`. Each station's daily mean is
    distributed by its hourly profile, smoothed towards the network's because low-traffic profiles
    are mostly noise. ``flat`` is a uniform baseline for comparison.
    """
    n_days = history.agg(count_distinct("day")).scalar()
    network_lines = history.agg(F.sum("n_lines")).scalar()
    network_hourly = history.groupBy("hour").agg(F.sum("n_lines").alias("network_hour"))

    all_hours = explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))).alias("hour")
    zero_counts = (
        history.select("station")
        .distinct()
        .select("*", all_hours, lit(0).alias("n_lines"))
    )
    station_hourly = (
        history.drop("day")
        .unionByName(zero_counts)
        .groupBy("station", "hour")
        .agg(F.sum("n_lines").alias("own_hour"))
        .withColumn("own_lines", F.sum("own_hour").over(Window.partitionBy("station")))
    )
    prior_lines = HOURLY_PROFILE_PRIOR_LINES * (
        zeroifnull("network_hour") / network_lines
    )
    hour_share = (col("own_hour") + prior_lines) / (
        col("own_lines") + HOURLY_PROFILE_PRIOR_LINES
    )
    daily_mean = col("own_lines") / n_days
    return lookup_join(station_hourly, network_hourly, "hour", "left").select(
        "station",
        "hour",
        (daily_mean * hour_share).alias("forecast"),
        (daily_mean / HOURS_PER_DAY).alias("flat"),
    )


def backtest_last_day(records: DataFrame) -> DataFrame:
    """Forecast the log's last day from the preceding days and join the actual ``n_lines``."""
    hourly_counts = materialize(count_hourly_lines(records), "station-hours")
    last_day = lit(hourly_counts.agg(F.max("day")).first()[0]).cast("date")
    forecast = forecast_next_day(hourly_counts.filter(col("day") < last_day))
    actual = hourly_counts.filter(col("day") == last_day).drop("day")
    return forecast.join(actual, ["station", "hour"], "left").select(
        "station", "hour", zeroifnull("n_lines").alias("n_lines"), "forecast", "flat"
    )


def compute_forecast_rmse(backtest: DataFrame) -> DataFrame:
    """Return one row with the root mean squared error of the forecast and the flat baseline."""
    return backtest.agg(
        count("*").alias("n_hours"),
        root_mean_square(col("forecast") - col("n_lines")).alias("rmse"),
        root_mean_square(col("flat") - col("n_lines")).alias("baseline_rmse"),
    )
