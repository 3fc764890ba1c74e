"""Join ratings to viewers, representing duplicate viewer rows as weights to avoid fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyworks.functions.numbers import safe_divide
from tallyworks.operators.joins import lookup_join


def join_viewers(
    ratings: DataFrame, viewers: DataFrame, *viewer_cols: str
) -> DataFrame:
    """Inner-join on ``user_id``, adding ``viewer_cols`` and the weight column ``copies``.

    A plain join repeats a rating for every matching viewer row, which explodes when a key is
    frequent on both sides. Instead, viewers are deduplicated on the selected columns before the
    join, and ``copies`` holds the original row count.
    """
    viewer_counts = viewers.groupBy("user_id", *viewer_cols).agg(
        count("*").alias("copies")
    )
    return lookup_join(ratings, viewer_counts, "user_id")


def weighted_count() -> Column:
    """Return an aggregate for the number of rows a plain join would produce."""
    return F.sum("copies")


def weighted_rate_totals() -> tuple[Column, Column]:
    """Return the weighted ``rate_sum`` and ``n_rates`` aggregates over non-null ratings."""
    rate, weight = col("rate"), col("copies")
    n_rates = F.sum(when(rate.isNotNull(), weight))
    return F.sum(rate * weight).alias("rate_sum"), n_rates.alias("n_rates")


def weighted_mean_rate() -> Column:
    """Return an aggregate for the weighted mean of non-null ratings."""
    return safe_divide(*weighted_rate_totals())
