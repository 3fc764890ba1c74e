"""Cohort retention analysis, grouping users by the month of their first rating."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    months_between,
    sequence,
)

from tallyworks.functions.times import SECOND, utc_month
from tallyworks.workspace import materialize


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Return one row per ``cohort`` and ``months_since``, up to the latest month with activity.

    Of the cohort's ``n_users``, ``n_active`` rated in that UTC month and ``n_remaining`` rated in
    that month or later. ``retention`` is ``n_active / n_users``. The set collected per user is
    bounded by the number of calendar months.
    """
    month = utc_month(col("times").cast("bigint") * SECOND)
    by_user = ratings.dropna(subset=["user_id", "times"]).groupBy("user_id")
    active_months = by_user.agg(collect_set(month).alias("months")).select(
        array_min("months").alias("cohort"),
        array_max("months").alias("last"),
        explode("months").alias("month"),
    )
    counts = active_months.groupBy("cohort", "month").agg(
        count("*").alias("n_active"),
        count_if(col("month") == col("last")).alias("n_last"),
    )
    counts = materialize(counts, "cohorts")

    end_month = lit(counts.agg(F.max("month")).first()[0]).cast("date")
    month_offsets = sequence(lit(0), months_between(end_month, "cohort").cast("int"))
    date_spine = (
        counts.filter(col("month") == col("cohort"))
        .select("cohort", explode(month_offsets).alias("months_since"), "n_active")
        .withColumnRenamed("n_active", "n_users")
        .withColumn("month", add_months("cohort", "months_since"))
    )
    remaining_months_window = Window.partitionBy("cohort").orderBy(desc("month"))
    return (
        date_spine.join(counts, ["cohort", "month"], "left")
        .fillna(0)
        .select(
            "cohort",
            "months_since",
            "n_users",
            "n_active",
            F.sum("n_last").over(remaining_months_window).alias("n_remaining"),
            (col("n_active") / col("n_users")).alias("retention"),
        )
    )
