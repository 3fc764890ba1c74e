"""Tests for batch serving against a sequential replay of the calls. All data is synthetic."""

from collections import defaultdict
from random import Random

import pytest

from tallyworks.cells import serving
from tallyworks.cells.model import Family
from tallyworks.operators import ordered
from tests.support import NO_COALESCE_SETTINGS, create_df, collect_sorted_rows, settings

CELLS = [
    (key, "info", qualifier, f"{key}{qualifier}", 1)
    for key in ("busy", "a", "idle")
    for qualifier in "xy"
]


def generate_random_calls(n_calls: int) -> list[tuple]:
    """Generate calls with nulls, empty strings and unknown names. About half target one row key."""
    choice = Random(0).choice
    return [
        (
            call_id,
            choice(["put"] * 8 + ["get"] * 4 + ["delete", "scan", None]),
            choice(["busy"] * 6 + ["a", "b", "c", "d", "", None]),
            choice(["info"] * 8 + ["other", None]),
            choice(["x", "y", "z", "", None]),
            choice([f"v{call_id}"] * 6 + ["", None]),
            -call_id,
        )
        for call_id in range(n_calls)
    ]


def replay_calls(calls: list[tuple]) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Replay calls sequentially and return the responses, cells read by gets, and final cells."""
    rows = defaultdict(dict)
    responses = []
    read_cells = []
    for key, family, qualifier, value, _ in CELLS:
        rows[key][family, qualifier] = value
    for call_id, op, key, family, qualifier, value, _ in calls:
        row = rows[key]
        if op == "put" and family == "info" and None not in (key, qualifier, value):
            old_value = row.get((family, qualifier))
            response = (
                "inserted" if old_value is None else "replaced",
                old_value,
                len(row),
            )
            row[family, qualifier] = value
        elif op in ("get", "delete") and key is not None:
            response = ("found" if row else "missing", None, len(row))
            if op == "delete":
                row.clear()
            read_cells += [
                (call_id, key, *column, cell_value)
                for column, cell_value in row.items()
            ]
        else:
            response = ("refused", None, None)
        responses.append((call_id, op, key, *response))
    final_cells = [
        (key, *column, cell_value)
        for key, row in rows.items()
        for column, cell_value in row.items()
    ]
    return responses, sorted(read_cells), sorted(final_cells)


@pytest.fixture
def table(spark, database):
    cells = create_df(spark, "student_cells", CELLS)
    return serving.create_initial_table(f"{database}.student", cells, [Family("info")])


@pytest.mark.parametrize("hot_rows", [40, 1_000], ids=["one hot row", "no hot row"])
def test_batch_with_invalid_and_duplicate_calls_matches_sequential_replay(
    spark, table, tmp_path, hot_rows
):
    calls = generate_random_calls(400)
    calls_df = create_df(spark, "cell_calls", calls + calls[::3])
    with settings(spark, {**NO_COALESCE_SETTINGS, ordered.HOT_GROUP_SETTING: hot_rows}):
        responses = serving.serve_calls(table, calls_df, str(tmp_path))
    expected_responses, expected_read_cells, expected_final_cells = replay_calls(calls)
    assert collect_sorted_rows(responses) == expected_responses
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "cells")))
        == expected_read_cells
    )
    assert collect_sorted_rows(table.read().drop("version")) == expected_final_cells


def test_hot_key_detection_runs_once_per_batch(spark, table, tmp_path, monkeypatch):
    original_split = ordered.split_hot_groups
    recorded_keys = []

    def split_spy(df, keys):
        recorded_keys.append(keys)
        return original_split(df, keys)

    for module in (ordered, serving):
        monkeypatch.setattr(module, "split_hot_groups", split_spy, raising=False)
    serving.serve_calls(
        table, create_df(spark, "cell_calls", generate_random_calls(40)), str(tmp_path)
    )
    assert recorded_keys == [["row_key"]]
