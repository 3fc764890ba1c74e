"""Skew-safe ordered operations on groups: running aggregates, row numbers and sorted arrays.

A window function processes each group in a single task. Groups that are too large for that are
range-partitioned into consecutive slices, processed in parallel and combined into an exact result.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyworks.functions.numbers import hash_bucket
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize

HOT_GROUP_SETTING = "spark.tallyworks.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Expected number of sampled rows for a group whose size equals the hot group threshold.
_SAMPLE_ROWS_AT_THRESHOLD = 50
# Maximum number of hot keys in an isin() filter. Larger sets are materialized and joined.
_FEW_HOT_KEYS = 1_000

_FINGERPRINT_COL = "_fingerprint"
_SLICE_COL = "_slice"
_CARRY_COL = "_carried"
_GLOBAL_KEY_COL = "_whole_table"

SortOrder = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """An input column and an aggregate that can merge its own partial results: sum, min or max."""

    aggregate: Callable[[Column | str], Column]
    value: Column


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def split_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
    member: str | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular and hot groups. The second result is None if no group is hot.

    Group sizes are estimated from a sample, which only affects how a group is processed: every row
    appears in exactly one of the two results. There is no limit on the number of hot keys.

    If ``df`` is expensive to compute, set ``sized_by`` to a cheaper DataFrame whose groups are at
    least as large. Alternatively, set ``member`` to a column that is unique within each group.
    Sampling then uses a hash filter on it, which Spark pushes down ahead of the expensive steps.
    """
    threshold = get_hot_group_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    fingerprint = xxhash64(*keys)
    sizing_df = df if sized_by is None else sized_by
    if member is None:
        sample_df = sizing_df.sample(fraction, seed=0)
    else:
        sample_df = sizing_df.filter(
            hash_bucket(member, threshold) < _SAMPLE_ROWS_AT_THRESHOLD
        )
    key_counts_df = sample_df.groupBy(fingerprint.alias(_FINGERPRINT_COL)).count()
    hot_keys_df = key_counts_df.filter(col("count") >= threshold * fraction).select(
        _FINGERPRINT_COL
    )
    hot_fingerprints = [
        row[_FINGERPRINT_COL] for row in hot_keys_df.take(_FEW_HOT_KEYS + 1)
    ]
    if not hot_fingerprints:
        return df, None
    if len(hot_fingerprints) <= _FEW_HOT_KEYS:
        is_hot = fingerprint.isin(hot_fingerprints)
        return df.filter(~is_hot), df.filter(is_hot)
    hot_keys_df, join_condition = materialize(
        hot_keys_df, "hot-keys"
    ), fingerprint == col(_FINGERPRINT_COL)
    return df.join(hot_keys_df, join_condition, "left_anti"), df.join(
        hot_keys_df, join_condition, "left_semi"
    )


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    *,
    may_be_hot: bool = True,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add a column for each named aggregate, computed over the preceding rows in the group.

    The first row of each group gets nulls. With no keys, the whole DataFrame is one group. ``df``
    is scanned more than once, so materialize it first if it is expensive to compute. If hot groups
    are already ruled out, pass ``may_be_hot=False`` to scan keyed input only once.
    """
    if not keys:
        single_group_df = df.withColumn(_GLOBAL_KEY_COL, lit(True))
        return with_preceding_sliced(
            single_group_df, [_GLOBAL_KEY_COL], order_by, **aggs
        ).drop(_GLOBAL_KEY_COL)
    df = df.withColumns({name: agg.value for name, agg in aggs.items()})
    regular_df, hot_df = split_hot_groups(df, keys) if may_be_hot else (df, None)
    result_df = _with_running_aggregates(
        regular_df, Window.partitionBy(*keys).orderBy(*order_by), aggs
    )
    return (
        result_df
        if hot_df is None
        else result_df.unionByName(
            _with_running_aggregates_sliced(hot_df, keys, order_by, aggs)
        )
    )


def with_preceding_sliced(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, **aggs: RunningAggregate
) -> DataFrame:
    """Like ``with_preceding``, but slice all rows evenly across tasks. Use when large groups dominate."""
    df = df.withColumns({name: agg.value for name, agg in aggs.items()})
    return _with_running_aggregates_sliced(df, keys, order_by, aggs)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number within each group, or globally if there are no keys."""
    counted_df = with_preceding(
        df, keys, order_by, **{name: RunningAggregate(F.sum, lit(1))}
    )
    return counted_df.withColumn(name, coalesce(name, lit(0)) + 1)


def collect_in_order(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    name: str,
    *,
    paged: bool = False,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Collect each group's ``fields`` into an array of structs, sorted by those fields.

    Hot groups are collected and sorted in parallel as pages, which are then concatenated in order.
    The resulting array must still fit in a single row. With ``paged=True``, each page is returned
    as a separate row instead, so groups can be any size.
    """
    arrays_df, pages_df = collect_pages(df, keys, fields, name, sized_by)
    if pages_df is None:
        return arrays_df
    if paged:
        return arrays_df.unionByName(pages_df.drop("page"))
    sorted_pages = sort_array(collect_list(struct("page", name)))
    return arrays_df.unionByName(
        pages_df.groupBy(*keys).agg(flatten(sorted_pages[name]).alias(name))
    )


def collect_pages(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    name: str,
    sized_by: DataFrame | None = None,
    member: str | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return sorted arrays for regular groups, and sorted pages for hot groups if there are any.

    The ``page`` column gives the ascending order of each hot group's pages.
    """
    sorted_entries = sort_array(collect_list(struct(*fields))).alias(name)
    regular_df, hot_df = split_hot_groups(
        df.select(*keys, *fields), keys, sized_by, member
    )
    arrays_df = regular_df.groupBy(*keys).agg(sorted_entries)
    if hot_df is None:
        return arrays_df, None
    paged_df = _slice(hot_df, [*keys, *fields]).withColumnRenamed(_SLICE_COL, "page")
    return arrays_df, paged_df.groupBy("page", *keys).agg(sorted_entries)


def _slice(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition ``df`` into slices of roughly equal size and tag each row with its slice ID.

    The result is materialized because recomputing it could produce different range boundaries.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        _SLICE_COL, spark_partition_id()
    )
    return materialize(partitioned_df, "slices")


def _with_running_aggregates(
    df: DataFrame, window: WindowSpec, aggs: dict[str, RunningAggregate]
) -> DataFrame:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {name: agg.aggregate(name).over(preceding_window) for name, agg in aggs.items()}
    )


def _with_running_aggregates_sliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    aggs: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates per slice, seeded with a carry row that aggregates earlier slices."""
    sliced_df = _slice(df, [*keys, *order_by])
    slice_totals_df = sliced_df.groupBy(_SLICE_COL, *keys).agg(
        *[agg.aggregate(name).alias(name) for name, agg in aggs.items()]
    )
    carry_df = _with_running_aggregates(
        slice_totals_df, Window.partitionBy(*keys).orderBy(_SLICE_COL), aggs
    )
    combined_df = sliced_df.withColumn(_CARRY_COL, lit(False)).unionByName(
        carry_df.withColumn(_CARRY_COL, lit(True)), allowMissingColumns=True
    )
    partitioned_df = combined_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), _SLICE_COL
    )
    slice_window = Window.partitionBy(_SLICE_COL, *keys).orderBy(
        desc(_CARRY_COL), *order_by
    )
    return (
        _with_running_aggregates(partitioned_df, slice_window, aggs)
        .filter(~col(_CARRY_COL))
        .drop(_SLICE_COL, _CARRY_COL)
    )
