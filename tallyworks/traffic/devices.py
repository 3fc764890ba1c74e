"""Groups of phones that are linked through shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tallyworks.functions.numbers import final_sum, merged_sum, partial_sum
from tallyworks.operators.components import connected_components
from tallyworks.operators.joins import lookup_join
from tallyworks.workspace import materialize


def compute_device_groups(records: DataFrame) -> DataFrame:
    """Return each phone with its group's minimum phone, size and total bytes.

    A group is a connected component of phones linked by shared devices. Empty device values
    create no edges, and records with an empty phone are excluded.
    """
    usage = materialize(
        records.filter(col("phone") != "")
        .groupBy("phone", "device")
        .agg(partial_sum("up"), partial_sum("down")),
        "device-usage",
    )
    components = connected_components(_build_device_edges(usage)).withColumnRenamed(
        "node", "phone"
    )
    phones = materialize(
        usage.groupBy("phone")
        .agg(merged_sum("up"), merged_sum("down"))
        .join(components, "phone", "left")
        .withColumn("component", coalesce("component", "phone")),
        "phone-groups",
    )
    groups = phones.groupBy("component").agg(
        F.min("phone").alias("group_phone"),
        count("*").alias("group_size"),
        final_sum("up", "down").alias("group_total"),
    )
    members = lookup_join(phones.select("phone", "component"), groups, "component")
    return members.select("phone", "group_phone", "group_size", "group_total")


def _build_device_edges(usage: DataFrame) -> DataFrame:
    """Build an edge from each phone to its device's minimum phone, avoiding all-pairs edges."""
    device_phones = usage.filter(col("device") != "").select(
        "device", col("phone").alias("a")
    )
    min_phones = device_phones.groupBy("device").agg(F.min("a").alias("b"))
    return lookup_join(device_phones, min_phones, "device").select("a", "b")
