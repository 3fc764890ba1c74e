"""Top-k selection per group without shuffling entire groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from tallyworks.operators.ordered import SortOrder, number_rows

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in a new ``place`` column.

    For small ``k``, Spark's window group limit shuffles at most ``k`` rows per group and task.
    Above the threshold for that optimization, hot groups are ranked in slices instead.
    """
    if k <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn("place", row_number().over(window)).filter(
            col("place") <= k
        )
    top_rows = number_rows(df, keys, order_by, "place").filter(col("place") <= k)
    return top_rows.withColumn("place", col("place").cast("int"))


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the row with the lexicographically greatest ``fields`` per key. Nulls sort lowest."""
    max_struct = F.max(struct(*fields)).alias("_greatest")
    return df.groupBy(*keys).agg(max_struct).select(*keys, "_greatest.*")
