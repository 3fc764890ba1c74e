"""Iterative algorithms on bipartite graphs of items and their owners, such as movies and users.

The only state between iterations is one value per item. Each iteration joins those values to the
distinct ``(owner, item)`` links, sums them per owner, and aggregates the result per item. The last
step shuffles only partial sums, so popular items do not cause skew.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tallyworks.functions.numbers import hash_bucket
from tallyworks.operators.joins import NARROW_ROW_BYTES, fits_in_memory, lookup_join
from tallyworks.workspace import materialize

# Each partition emits one partial sum per item, so large partitions keep the shuffle small.
LINKS_PER_PARTITION = 5_000_000

_PARTITION_COL = "_part"


@dataclass(frozen=True)
class PartitionedLinks:
    """Links between the ``owner`` and ``item`` columns, to be joined to ``n_items`` item values.

    The links are partitioned by owner into ``n_parts`` partitions and are never shuffled during an
    iteration. Item values are broadcast if small enough. Otherwise each is sent once to every
    partition that contains the item, as recorded in ``routes``. If an owner has too many links for
    that, the links stay unpartitioned and iterations use joins in which Spark can split both hot
    items and hot owners.
    """

    rows: DataFrame
    owner: str
    item: str
    n_items: int
    n_parts: int = 0
    routes: DataFrame | None = None
    join_method: str = "broadcast"

    def with_items(self, item_values: DataFrame, how: str = "inner") -> DataFrame:
        """Join the links to ``item_values``, which has one row per item."""
        if not self.n_parts:
            return self.rows.join(item_values, self.item, how)
        if self.routes is None:
            return self.rows.join(item_values.hint(self.join_method), self.item, how)
        routed_values = self.routes.join(item_values, self.item).repartitionById(
            self.n_parts, _PARTITION_COL
        )
        return self.rows.join(
            routed_values.hint(self.join_method), [_PARTITION_COL, self.item], how
        )

    def by_owner(self, links: DataFrame) -> GroupedData:
        """Group a subset of the links by owner, reusing any existing partitioning."""
        return (
            links.groupBy(_PARTITION_COL, self.owner)
            if self.n_parts
            else links.groupBy(self.owner)
        )

    def with_owner_sums(self, links: DataFrame, **values: Column) -> DataFrame:
        """Add a per-owner sum column for each keyword argument to a subset of the links."""
        if self.n_parts:
            owner_window = Window.partitionBy(_PARTITION_COL, self.owner)
            sums = [
                F.sum(value).over(owner_window).alias(name)
                for name, value in values.items()
            ]
            return links.select("*", *sums)
        sums = [F.sum(value).alias(name) for name, value in values.items()]
        return lookup_join(links, self.by_owner(links).agg(*sums), self.owner)


@contextmanager
def prepared_links(
    df: DataFrame,
    owner_col: str,
    item_col: str,
    n_items: int,
    item_bytes: float = NARROW_ROW_BYTES,
) -> Iterator[PartitionedLinks]:
    """Prepare links for joins to ``n_items`` item values. Materialize results inside the context.

    ``df`` is read several times. Cached links keep their lineage, so partitions on a lost executor
    are recomputed.
    """
    can_broadcast = fits_in_memory(n_items, item_bytes)
    if not can_broadcast and not fits_in_memory(_max_group_size(df, owner_col)):
        yield PartitionedLinks(materialize(df, "links"), owner_col, item_col, n_items)
        return
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_parts = n_cores * max(1, math.ceil(df.count() / LINKS_PER_PARTITION / n_cores))
    partitioned = df.withColumn(
        _PARTITION_COL, hash_bucket(owner_col, n_parts)
    ).repartitionById(n_parts, _PARTITION_COL)
    # Also sort by item to make the floating-point summation order deterministic.
    cached = partitioned.sortWithinPartitions(
        _PARTITION_COL, owner_col, item_col
    ).persist()
    try:
        if can_broadcast:
            yield PartitionedLinks(cached, owner_col, item_col, n_items, n_parts)
        else:
            routes = materialize(
                cached.select(_PARTITION_COL, item_col).distinct(), "routes"
            )
            can_hash_join = fits_in_memory(
                _max_group_size(routes, _PARTITION_COL), item_bytes
            )
            join_method = "shuffle_hash" if can_hash_join else "merge"
            yield PartitionedLinks(
                cached, owner_col, item_col, n_items, n_parts, routes, join_method
            )
    finally:
        cached.unpersist()


def iterate_with_checkpoints(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, n_iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing the state after each iteration.

    This truncates lineage and gives every iteration the same plan, so Spark reuses compiled code.
    """
    for _ in range(n_iterations):
        state = materialize(step(state), "pass")
    return state


def _max_group_size(df: DataFrame, key: str) -> int:
    return df.groupBy(key).count().agg(zeroifnull(F.max("count"))).first()[0]
