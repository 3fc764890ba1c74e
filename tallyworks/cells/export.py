"""Exports for byte-keyed stores: binary cells, and sorted key ranges for bulk loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    desc,
    encode,
    floor,
    lit,
    octet_length,
    size,
    zeroifnull,
)

from tallyworks.cells.model import CELL, CELL_COLUMNS, CELL_SCHEMA
from tallyworks.operators.ordered import RunningAggregate, with_preceding
from tallyworks.sources.storage import require_path_absent

TEXT_COLUMNS = [*CELL, "value"]


def encode_cells(cells: DataFrame) -> DataFrame:
    """Encode the four string columns as UTF-8 bytes."""
    return cells.withColumns({name: encode(name, "UTF-8") for name in TEXT_COLUMNS})


def decode_cells(encoded_df: DataFrame) -> DataFrame:
    """Decode the four binary columns as UTF-8 strings."""
    return encoded_df.withColumns(
        {name: decode(name, "UTF-8") for name in TEXT_COLUMNS}
    )


def with_hex_and_size(encoded_df: DataFrame) -> DataFrame:
    """Add the hex-encoded key and value, and the total byte size of the four binary columns."""
    return encoded_df.withColumns(
        {
            "key_hex": F.hex("row_key"),
            "value_hex": F.hex("value"),
            "n_bytes": sum(octet_length(name).cast("bigint") for name in TEXT_COLUMNS),
        }
    )


def compute_split_keys(cells: DataFrame, n_ranges: int) -> list[str]:
    """Return the start keys of at most ``n_ranges`` contiguous ranges of roughly equal size.

    Each key is assigned to the range that would hold its first version if the sorted table were
    split evenly, so no range exceeds the target size by more than one key's versions.
    """
    key_counts = with_preceding(
        cells.groupBy("row_key").count(),
        [],
        ["row_key"],
        before=RunningAggregate(F.sum, col("count")),
    )
    range_index = floor(
        zeroifnull("before") * n_ranges / cells.agg(count("*")).scalar()
    )
    start_keys = (
        key_counts.withColumn("share", range_index)
        .groupBy("share")
        .agg(F.min("row_key").alias("key"))
    )
    return [row.key for row in start_keys.orderBy("share").take(n_ranges)]


def write_key_ranges(cells: DataFrame, folder: str, n_ranges: int = 16) -> DataFrame:
    """Write sorted cells to a new folder, partitioned by key range, and return per-range stats.

    A large range is written by multiple tasks, as files covering consecutive subranges.
    """
    spark = cells.sparkSession
    require_path_absent(spark, folder)
    start_keys = lit(compute_split_keys(cells, n_ranges)).cast("array<string>")
    range_no = size(F.filter(start_keys, lambda start_key: start_key <= col("row_key")))
    sort_cols = [*CELL, desc("version")]
    partitioned_df = (
        cells.select(*CELL_COLUMNS)
        .repartitionByRange(*sort_cols)
        .withColumn("range_no", range_no)
    )
    partitioned_df.sortWithinPartitions("range_no", *sort_cols).write.partitionBy(
        "range_no"
    ).parquet(folder)

    exported_df = spark.read.schema(f"{CELL_SCHEMA}, range_no int").parquet(folder)
    return exported_df.groupBy("range_no").agg(
        F.min("row_key").alias("first_key"),
        F.max("row_key").alias("last_key"),
        count("*").alias("n_versions"),
    )
