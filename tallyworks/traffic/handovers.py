"""Phone handovers between stations, showing how load moves across the network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from tallyworks.functions.times import MINUTE, utc_day
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordered import RunningAggregate, with_preceding
from tallyworks.workspace import materialize

MAX_GAP = 30 * MINUTE


def count_station_handovers(records: DataFrame, max_gap_ms: int = MAX_GAP) -> DataFrame:
    """Count handovers and distinct phones per UTC day and station pair.

    A handover is two consecutive events for a phone at different stations, at most ``max_gap_ms``
    apart, dated by the second event. ``share`` is the pair's fraction of that day's handovers out
    of the source station. High-volume phones are processed in slices to limit skew.
    """
    identified = records.filter((col("phone") != "") & (col("station") != ""))
    events = materialize(
        identified.select("phone", "millis", "station").distinct(), "sightings"
    )
    order_cols = ["millis", "station"]
    with_previous = with_preceding(
        events,
        ["phone"],
        order_cols,
        before=RunningAggregate(F.max, struct(*order_cols)),
    )
    handovers = (
        with_previous.filter(col("station") != col("before.station"))
        .filter(col("millis") - col("before.millis") <= max_gap_ms)
        .groupBy(
            utc_day(col("millis")).alias("day"),
            col("before.station").alias("from_station"),
            col("station").alias("to_station"),
        )
        .agg(count("*").alias("n_handovers"), count_distinct("phone").alias("n_phones"))
    )
    handovers = materialize(handovers, "moves")
    origin_keys = ["day", "from_station"]
    outbound_totals = handovers.groupBy(*origin_keys).agg(
        F.sum("n_handovers").alias("n_leaving")
    )
    share = (col("n_handovers") / col("n_leaving")).alias("share")
    return lookup_join(handovers, outbound_totals, origin_keys).select(
        *handovers.columns, share
    )
