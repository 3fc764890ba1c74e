"""Bounded-size sketches for distinct counts and quantiles that are costly to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
)

from tallyworks.functions.text import ascii_lower
from tallyworks.traffic.totals import line_bytes

# HyperLogLog with 2^14 registers: at most 16 KiB, and a standard error of 0.8%.
AUDIENCE_SKETCH_BITS = 14
# A KLL sketch of this size has a normalized rank error below 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384


def build_audience_sketches(records: DataFrame) -> DataFrame:
    """Return ``(host, day, n_lines, phones)``, where ``phones`` is a mergeable HLL sketch."""
    return (
        records.filter(col("phone") != "")
        .groupBy(ascii_lower(col("host")).alias("host"), "day")
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("phone", AUDIENCE_SKETCH_BITS).alias("phones"),
        )
    )


def estimate_audience(sketches: DataFrame) -> DataFrame:
    """Estimate distinct phones per host, both daily and across all days (null ``day``)."""
    all_days = sketches.groupBy("host").agg(
        F.sum("n_lines").alias("n_lines"), hll_union_agg("phones").alias("phones")
    )
    return sketches.unionByName(all_days, allowMissingColumns=True).select(
        "host", "day", "n_lines", hll_sketch_estimate("phones").alias("approx_phones")
    )


def estimate_size_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of bytes per connection for each site category.

    The sketch stores sizes as 64-bit integers, so every estimate is an observed value.
    """
    ranks = array(*[lit(percentile / 100) for percentile in percentiles])
    sketch = kll_sketch_agg_bigint(line_bytes(), QUANTILE_SKETCH_SIZE)
    category_quantiles = records.groupBy("category").agg(
        count("*").alias("n_lines"),
        kll_sketch_get_quantile_bigint(sketch, ranks).alias("sizes"),
    )
    estimates = category_quantiles.select(
        "*", posexplode("sizes").alias("place", "approx_bytes")
    )
    percentile = get(lit(list(percentiles)), "place").alias("percent")
    return estimates.select("category", percentile, "n_lines", "approx_bytes")
