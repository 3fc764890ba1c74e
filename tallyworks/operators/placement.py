"""Repartitioning helpers that balance expensive work where Spark's defaults would not."""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import pmod

from tallyworks.session import get_shuffle_partitions

ROWS_PER_TASK = 500_000


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to use all cores. Larger scans are unchanged.

    Parquet splits only at row group boundaries, and one row group can hold an entire text corpus.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() <= n_cores else df


def repartition_by_keys(df: DataFrame, n_rows: int, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys``, sizing the partition count for about ``n_rows`` rows.

    When most groups have one row, map-side aggregation saves nothing and builds a hash table as
    large as the split. Grouping after this needs no extra shuffle and only a small table per task.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, math.ceil(n_rows / ROWS_PER_TASK)), *keys)


def group_round_robin(df: DataFrame, group_id: Column) -> GroupedData:
    """Group rows by a sequential zero-based ID and assign the groups to partitions round-robin.

    With only a few large groups, hash partitioning would give some tasks several and others none.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    assigned = df.withColumns(
        {"group": group_id, "task": pmod(group_id, n_partitions).cast("int")}
    )
    return assigned.repartitionById(n_partitions, "task").groupBy("task", "group")
