"""Tests for point-in-time URL blocklists against a per-capture replay. All URLs are fictional."""

import random
from collections import Counter

from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from tallyworks.llm.url_lists import (
    ACTIONS,
    drop_blocked,
    flag_blocked_captures,
    build_validity_intervals,
)
from tallyworks.llm.urls import extract_host, extract_path_segments
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    NO_COALESCE_SETTINGS,
    NO_BROADCAST_SETTINGS,
    create_df,
    recorded_plans,
    collect_sorted_rows,
    settings,
)

EXPECTED_URL_PARTS = {
    "https://WWW.Example.com.:8080/A//b%20c/?q=/x#y": ("www.example.com", ["A", "b c"]),
    " example.com:80/a+b/100% ": ("example.com", ["a+b", "100%"]),
    "http://good.example@bad.example": ("bad.example", []),
    "http://bad.example\\@good.example": ("bad.example", ["@good.example"]),
    "//[::1]/x?a@b": ("[::1]", ["x"]),
    "http://example.com?x=/y": ("example.com", []),
    "not a url": (None, []),
    "": (None, []),
    None: (None, None),
}


def create_timestamped_df(spark, schema: str, timestamp_col: str, rows: list[tuple]):
    """Create a DataFrame, converting each row's last value from epoch seconds to a timestamp."""
    df = create_df(spark, f"{schema}, {timestamp_col} bigint", rows)
    return df.withColumn(timestamp_col, timestamp_seconds(timestamp_col))


def create_entries_df(spark, rows: list[tuple]):
    return create_timestamped_df(
        spark, "pattern string, action string", "effective_at", rows
    )


def reference_url_decision(
    url: str | None, fetched_at: int | None, entries: list[tuple]
) -> tuple:
    """Return the most specific matching (pattern, action) as of the fetch time."""
    state = {}
    for pattern, action, effective_at in sorted(
        entries, key=lambda row: (row[2], ACTIONS.index(row[1]))
    ):
        if fetched_at is None or effective_at <= fetched_at:
            state[pattern] = action
    host, _, path = (url or "").removeprefix("http://").partition("/")
    matches = []
    for pattern, action in state.items():
        domain, *prefix = pattern.split("/")
        if (
            f".{host}".endswith(f".{domain}")
            and path.split("/")[: len(prefix)] == prefix
        ):
            matches += [(len(domain), len(prefix), pattern, action)] * (
                action != "remove"
            )
    return max(matches)[2:] if matches else (None, None)


def test_extracts_host_and_path_segments(spark):
    urls_df = create_df(spark, "url string", [*zip(EXPECTED_URL_PARTS)])
    url_col = col("url")
    rows = urls_df.select(
        url_col, extract_host(url_col), extract_path_segments(url_col)
    ).collect()
    assert {row[0]: row[1:] for row in rows} == EXPECTED_URL_PARTS


def test_builds_validity_intervals_from_entries(spark):
    entries = [("A.example/", "block", 1), ("https://a.example", "remove", 3)]
    entries += [("a.example", "allow", 5), ("a.example", "allow", None)]
    entries += [
        ("a.example", "block", 5),
        ("a.example", "block", 5),
        ("b.example", "remove", 2),
    ]
    entries += [(None, "block", 1), ("", "block", 1), ("a.example", None, 2)]
    intervals_df = build_validity_intervals(create_entries_df(spark, entries))
    epoch_cols = [unix_seconds(name) for name in ("valid_from", "valid_to")]
    assert collect_sorted_rows(
        intervals_df.select("pattern", "action", *epoch_cols)
    ) == [
        ("a.example", "block", 1, 3),
        ("a.example", "block", 5, None),
    ]


def test_flags_captures_as_of_fetch_time_without_udfs_or_nested_loop_joins(spark):
    rng = random.Random(10)
    hosts = ["hot.example"] * 3 + ["www.hot.example", "nothot.example", "a.b.c.example"]

    def generate_url(max_depth: int) -> str:
        return "/".join(
            [rng.choice(hosts), *rng.choices(["x", "xy"], k=rng.randint(0, max_depth))]
        )

    actions = [*ACTIONS, "remove"]
    entries = [
        (generate_url(2), rng.choice(actions), rng.randint(3, 30)) for _ in range(150)
    ]
    captures = [
        (f"http://{generate_url(4)}", rng.choice([None, *range(33)]))
        for _ in range(600)
    ]
    captures += [
        (None, 5),
        ("", None),
        (f"http://{'a.' * 3_000}hot.example{'/x' * 3_000}", 20),
    ]
    captures_df = with_conflicting_columns(
        create_timestamped_df(spark, "url string", "fetched_at", captures)
    )
    with settings(spark, NO_BROADCAST_SETTINGS | NO_COALESCE_SETTINGS), recorded_plans(
        spark
    ) as plans:
        flagged_df = flag_blocked_captures(
            captures_df, create_entries_df(spark, entries)
        )
        actual = flagged_df.select(
            "url", unix_seconds("fetched_at"), "pattern", "action", "blocked"
        )
        actual = Counter(map(tuple, actual.collect()))
    expected = [
        (*capture, *reference_url_decision(*capture, entries)) for capture in captures
    ]
    assert actual == Counter((*row, row[3] == "block") for row in expected)
    assert {row[3] for row in expected} == {None, "allow", "block"}
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "NestedLoop")
        if keyword in "".join(plans)
    ]


def test_drop_blocked_uses_half_open_validity_intervals(spark):
    captures = [("a.example", second) for second in range(5)]
    captures_df = with_conflicting_columns(
        create_timestamped_df(spark, "url string", "fetched_at", captures)
    )
    entries_df = create_entries_df(
        spark, [("example", "block", 1), ("example", "remove", 3)]
    )
    allowed_df = drop_blocked(captures_df, entries_df)
    assert allowed_df.columns == captures_df.columns
    assert collect_sorted_rows(allowed_df.select(unix_seconds("fetched_at"))) == [
        (0,),
        (3,),
        (4,),
    ]


def test_handles_empty_blocklist_and_empty_captures(spark):
    captures_df = create_timestamped_df(
        spark, "url string", "fetched_at", [("a.example", 1)]
    )
    assert drop_blocked(captures_df, create_entries_df(spark, [])).count() == 1
    assert (
        flag_blocked_captures(
            captures_df.limit(0), create_entries_df(spark, [("a", "block", 0)])
        ).collect()
        == []
    )
