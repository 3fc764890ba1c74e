"""Judging captured URLs by a block list as it stood when each was fetched.

A list is a log of entries ``(pattern, action, effective_at)``. A pattern is a domain, which covers
its subdomains, and optionally a path, which covers what lies below it: ``example.com/forum``. The
action is ``block``, ``allow`` (an exception to a broader block) or ``remove``.

The log becomes validity intervals, and an as-of join finds each capture's. That join sorts captures
and intervals together and carries the latest interval forward, in even slices. So it pairs nothing
up, and neither a hot host nor a long history lands on one task. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    least,
    length,
    lit,
    max_by,
    md5,
    sequence,
    size,
    split,
    struct,
    substring_index,
    unhex,
    unix_micros,
)

from tallyworks.llm.urls import extract_host, extract_path_segments
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordered import RunningAggregate, with_preceding_sliced
from tallyworks.workspace import materialize

# Of entries for one pattern and instant, the action that is later in this list wins.
ACTIONS = ("remove", "allow", "block")

_MAX_TIMESTAMP = 2**63 - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """``(pattern, action, valid_from, valid_to)``: each entry holds until its pattern's next one.

    Intervals include their start only, and a null ``valid_to`` means still in force. Repeated
    entries count once. Entries without a host, a date or one of the three actions are ignored.
    """
    actions = array(*map(lit, ACTIONS))
    host = extract_host(col("pattern"))
    changes = (
        entries.filter(host.isNotNull() & col("effective_at").isNotNull())
        .filter(col("action").isin(*ACTIONS))
        .groupBy(
            _build_pattern(host, extract_path_segments(col("pattern"))).alias(
                "pattern"
            ),
            col("effective_at").cast("timestamp").alias("valid_from"),
        )
        .agg(max_by("action", array_position(actions, col("action"))).alias("action"))
    )
    intervals = with_preceding_sliced(
        materialize(changes, "list-changes"),
        ["pattern"],
        [desc("valid_from")],
        valid_to=RunningAggregate(F.min, col("valid_from")),
    )
    in_force = intervals.filter(col("action") != "remove")
    return in_force.select("pattern", "action", "valid_from", "valid_to")


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add to rows with ``url`` and ``fetched_at`` whether the list ``blocked`` them at that time.

    Of the patterns in force, the one with the longest host decides, and then the longest path. Its
    ``pattern``, ``action``, ``valid_from`` and ``valid_to`` are added too, or nulls if there is
    none. A URL without a host matches nothing. A capture without a time is judged by the list's
    last state. Every row is returned, and repeated rows get equal verdicts.
    """
    judged = _with_matching_rules(captures, entries)
    row = col("row").withField("blocked", col("rule.action").eqNullSafe("block"))
    for name in ("pattern", "action", "valid_from", "valid_to"):
        row = row.withField(name, col("rule")[name])
    return judged.select(row.alias("row")).select("row.*")


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures, unchanged, that ``judge_captures`` does not find blocked."""
    judged = _with_matching_rules(captures, entries)
    return judged.filter(~col("rule.action").eqNullSafe("block")).select("row.*")


def _with_matching_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture as a struct ``row``, and the interval that decides on it as ``rule``."""
    intervals = materialize(build_validity_intervals(entries), "intervals")
    instant = coalesce(
        unix_micros(col("fetched_at").cast("timestamp")), lit(_MAX_TIMESTAMP)
    )
    rows = captures.select(
        struct("*").alias("row"),
        "url",
        unhex(md5(coalesce("url", lit("")))).alias("address"),
        instant.alias("instant"),
    )
    listed = materialize(intervals.select("pattern").distinct(), "patterns")
    probes = _generate_candidate_patterns(rows, listed).join(
        listed, "pattern", "left_semi"
    )

    starts = intervals.select(
        "pattern",
        unix_micros("valid_from").alias("instant"),
        struct("valid_from", "valid_to", "action", "pattern").alias("interval"),
    )
    timeline = materialize(
        probes.unionByName(starts, allowMissingColumns=True), "timeline"
    )
    order = ["instant", asc_nulls_first("address")]
    latest = RunningAggregate(F.max, col("interval"))
    as_of = with_preceding_sliced(timeline, ["pattern"], order, rule=latest)

    has_ended = coalesce(unix_micros("rule.valid_to") <= col("instant"), lit(False))
    active = as_of.filter(
        col("address").isNotNull() & col("rule").isNotNull() & ~has_ended
    )
    precedence = struct(length(substring_index("pattern", "/", 1)), length("pattern"))
    rules = active.groupBy("address", "instant").agg(
        max_by("rule", precedence).alias("rule")
    )
    return lookup_join(rows, rules, ["address", "instant"], "left")


def _generate_candidate_patterns(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Every pattern that covers each URL, up to the greatest depths that the list has."""
    domain = substring_index("pattern", "/", 1)
    depths = F.max(size(split(domain, r"\."))), F.max(size(split("pattern", "/"))) - 1
    most_labels, most_segments = listed.agg(*depths).first()

    def up_to(first: int, parts: str, most: int | None) -> Column:
        return explode(sequence(lit(first), least(size(parts), lit(most or first))))

    parsed = rows.select(
        "address",
        "instant",
        split(extract_host(col("url")), r"\.").alias("labels"),
        extract_path_segments(col("url")).alias("segments"),
    ).filter(col("labels").isNotNull())
    suffix = array_join(F.slice("labels", -col("n_labels"), col("n_labels")), ".")
    pattern = _build_pattern(suffix, F.slice("segments", 1, col("n_segments")))
    return (
        parsed.withColumn("n_labels", up_to(1, "labels", most_labels))
        .withColumn("n_segments", up_to(0, "segments", most_segments))
        .select("address", "instant", pattern.alias("pattern"))
    )


def _build_pattern(host: Column, segments: Column) -> Column:
    return concat_ws("/", host, segments)
