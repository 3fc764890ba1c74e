"""Tests for readers, writers, persisted tables and the workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col

from tallyworks.errors import RejectedRowError, TallyworksError
from tallyworks.ratings.tables import MOVIES_FORMAT, USERS_FORMAT
from tallyworks.sources import tree
from tallyworks.sources.catalog import (
    register_text_table,
    drop_text_table,
    ensure_database,
)
from tallyworks.sources.quarantine import quarantine_or_fail
from tallyworks.sources.snapshots import KeyedTable, PartitionedTable, SnapshotTable
from tallyworks.sources.text import read_delimited, write_lines
from tallyworks.workspace import CHECKPOINT_SETTING, materialize, get_shared_root
from tests.support import (
    with_failing_column,
    create_df,
    collect_sorted_rows,
    write_files,
)

PAIR_SCHEMA = "key string, amount int"
FILES = {
    "1.txt": "a\r\nb\rc\n",
    "deep/er/x y+z%20.txt": "é",
    "k=v/[1] {a,b}.md": "\n\n",
    "empty.txt": "",
    "_list": "hidden",
    "_k=v/1.txt": "hidden",
    "deep/.git/1.txt": "hidden",
}


def test_read_delimited_truncates_or_nulls_invalid_fields_without_rejecting_rows(
    spark, tmp_path
):
    lines = [
        "1::M::25::4::20002-1234",
        "2::Female::300::\\N::03003::extra",
        "x::::+7",
        "",
    ]
    input_dir = write_files(tmp_path, {"users.dat": "\n".join(lines) + "\n"})
    assert collect_sorted_rows(read_delimited(spark, input_dir, USERS_FORMAT)) == [
        (None, None, None, None, None),
        (None, "", 7, None, None),
        (1, "M", 25, 4, "20002"),
        (2, "F", None, None, "03003"),
    ]


def test_text_table_reads_new_files_and_preserves_files_on_drop(
    spark, database, tmp_path
):
    table_dir = write_files(
        tmp_path / "it's `here`", {"a.dat": '20::"Beta", The::Comedy|War\n'}
    )
    register_text_table(spark, f"{database}.movies", table_dir, MOVIES_FORMAT)
    assert collect_sorted_rows(spark.table(f"{database}.movies")) == [
        (20, '"Beta", The', "Comedy|War")
    ]

    write_files(Path(table_dir), {"b.dat": "10::Alpha:::Drama\n"})
    assert collect_sorted_rows(spark.table(f"{database}.movies"))[0] == (
        10,
        "Alpha",
        ":Drama",
    )

    assert spark.catalog.getTable(f"{database}.movies_lines").tableType == "EXTERNAL"
    drop_text_table(spark, f"{database}.movies")
    assert not spark.catalog.listTables(database)
    assert len(list(Path(table_dir).iterdir())) == 2


def test_write_lines_fails_if_output_dir_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_lines(create_df(spark, "line string", [("a",)]), str(tmp_path))


def test_write_tree_preserves_exact_bytes(spark, tmp_path):
    root = tmp_path / "my tree+%"
    tree.write_tree(create_df(spark, "text_files", list(FILES.items())), str(root))
    output_files = [path for path in root.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(root)): path.read_bytes().decode() for path in output_files
    } == FILES


@pytest.mark.parametrize(
    "path", ["../outside.txt", "/absolute.txt", "a/../../outside.txt"]
)
def test_write_tree_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(SparkRuntimeException, match="Not a plain relative path"):
        tree.write_tree(
            create_df(spark, "text_files", [(path, "x")]), str(tmp_path / "tree")
        )
    assert not (tmp_path / "outside.txt").exists()


def test_tree_readers_return_exact_relative_paths_of_visible_files(spark, tmp_path):
    root = write_files(tmp_path / "_parent" / "my tree+%", FILES) + "/"
    visible_files = list(FILES.items())[:3]
    assert collect_sorted_rows(tree.read_whole_files(spark, root)) == visible_files
    assert collect_sorted_rows(tree.list_files(spark, root)) == [
        (p, len(text.encode())) for p, text in visible_files
    ]
    expected_lines = [
        (path, line) for path, text in visible_files for line in text.splitlines()
    ]
    assert collect_sorted_rows(tree.read_file_lines(spark, root)) == expected_lines


@pytest.mark.parametrize(
    "read", [tree.list_files, tree.read_file_lines, tree.read_whole_files]
)
def test_tree_readers_return_no_rows_for_empty_dir_and_fail_on_missing_dir(
    spark, tmp_path, read
):
    assert read(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="does not exist"):
        read(spark, str(tmp_path / "missing"))


@pytest.mark.parametrize(
    ("source", "paths"),
    [
        ("k=v/[1] {a,b}.md", ["[1] {a,b}.md"]),
        ("*", ["1.txt"]),
        ("*/e?/*.txt", ["deep/er/x y+z%20.txt"]),
        ("k=v/[1]*", ["[1] {a,b}.md"]),
    ],
)
def test_read_whole_files_accepts_single_file_or_glob(spark, tmp_path, source, paths):
    files_df = tree.read_whole_files(spark, f"{write_files(tmp_path, FILES)}/{source}")
    assert [row.path for row in files_df.collect()] == paths
    scan = files_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == len(paths)


@pytest.mark.parametrize("name", ["a.txt", "a.gz", "12:30"])
def test_file_name_does_not_affect_decoding(spark, tmp_path, name):
    root = write_files(
        tmp_path, {name: "\ufeff\ufeffa\r\n\nb", f"only-{name}": "\ufeff"}
    )
    lines = tree.read_file_lines(spark, root).collect()
    assert lines == [(name, "\ufeffa"), (name, ""), (name, "b")]


def test_strict_mode_error_includes_rejected_row(spark):
    rejected_df = create_df(
        spark, "line string, reason string", [("broken", "too_short")]
    )
    quarantine_or_fail(rejected_df.limit(0), None)
    with pytest.raises(RejectedRowError, match="too_short.*broken"):
        quarantine_or_fail(rejected_df, None)


def test_quarantine_deduplicates_across_runs_but_not_within_a_run(spark, tmp_path):
    quarantine_dir = str(tmp_path / "quarantine")
    rows = [("a", "bad"), ("a", "bad"), ("b", "bad")]
    quarantine_or_fail(
        create_df(spark, "line string, reason string", rows[:2]), quarantine_dir
    )
    quarantine_or_fail(
        create_df(spark, "line string, reason string", rows), quarantine_dir
    )
    assert collect_sorted_rows(spark.read.parquet(quarantine_dir)) == rows


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), PAIR_SCHEMA)
    assert not table.exists() and table.read().isEmpty()
    table.replace(create_df(spark, PAIR_SCHEMA, [("a", 1)]), run=1)
    with pytest.raises(SparkRuntimeException):
        table.replace(with_failing_column(table.read()), run=2)

    reopened_table = SnapshotTable(spark, str(tmp_path), PAIR_SCHEMA)
    reopened_table.append(create_df(spark, PAIR_SCHEMA, [("b", 2)]))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert table.notes() == {"run": 1}


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), PAIR_SCHEMA)
    table.replace(create_df(spark, PAIR_SCHEMA, [("a", 1)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", col("amount") + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_replace_partitions_does_not_rewrite_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), PAIR_SCHEMA, partition_by="amount")
    table.replace(create_df(spark, PAIR_SCHEMA, [("a", 1), ("b", 2), ("c", None)]))
    original_files = set(table.read().inputFiles())
    updates_df = create_df(spark, PAIR_SCHEMA, [("x", 2), ("y", None)])
    assert collect_sorted_rows(table.read_partitions_of(updates_df)) == [
        ("b", 2),
        ("c", None),
    ]

    table.replace_partitions(updates_df)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("x", 2), ("y", None)]
    assert [
        "amount=1" in path for path in original_files & set(table.read().inputFiles())
    ] == [True]


def test_append_compacts_only_partitions_exceeding_max_writes(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), PAIR_SCHEMA, partition_by="amount", max_writes=2
    )
    rows = [("a", 1), ("b", 2), ("c", 2), ("d", 2), ("e", 2)]
    for row in rows:
        table.append(create_df(spark, PAIR_SCHEMA, [row]))
    assert collect_sorted_rows(table.read()) == rows
    assert len(table.data_folders()) == 3
    assert "write=00000001" in table.data_folders()[0]


def test_concurrent_write_fails_without_overwriting_earlier_commit(
    spark, tmp_path, monkeypatch
):
    slow_writer, fast_writer = (
        SnapshotTable(spark, str(tmp_path), PAIR_SCHEMA) for _ in range(2)
    )
    original_write_files = slow_writer._write_files

    def write_after_concurrent_commit(df, name):
        fast_writer.append(create_df(spark, PAIR_SCHEMA, [("quick", 1)]))
        return original_write_files(df, name)

    monkeypatch.setattr(slow_writer, "_write_files", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.append(create_df(spark, PAIR_SCHEMA, [("slow", 2)]))
    assert collect_sorted_rows(slow_writer.read()) == [("quick", 1)]


def test_upsert_replaces_all_rows_for_a_key_across_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), PAIR_SCHEMA, ["key"], max_writes=3, n_buckets=1
    )
    expected = []
    for batch in (
        [("a", 1), ("a", 2), ("b", 3)],
        [("a", 4)],
        [("a", 5), ("c", 6)],
        [],
        [("b", 7)],
    ):
        table.upsert(create_df(spark, PAIR_SCHEMA, batch))
        expected = sorted(
            [row for row in expected if row[0] not in dict(batch)] + batch
        )
        assert collect_sorted_rows(table.read()) == expected
        assert collect_sorted_rows(table.last_upsert()) == batch
        assert len(table.data_folders()) <= 3


def test_single_key_upsert_reads_and_compacts_one_bucket(spark, tmp_path):
    rows = [(f"k{i}", 0) for i in range(40)]
    KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"], n_buckets=4).replace(
        create_df(spark, PAIR_SCHEMA, rows)
    )
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"], max_writes=2)
    (target_bucket_file,) = table.read_buckets_of(
        create_df(spark, PAIR_SCHEMA, rows[:1])
    ).inputFiles()
    files = tmp_path.rglob("*.parquet")
    other_bucket_contents = {
        path: path.read_bytes() for path in files if str(path) not in target_bucket_file
    }
    assert len(other_bucket_contents) == 3
    for path in other_bucket_contents:
        path.write_text("spoilt on purpose")
    for amount in (1, 2):
        table.upsert_greatest(
            create_df(spark, PAIR_SCHEMA, [("k0", amount)]), ["amount"]
        )
    for path, content in other_bucket_contents.items():
        path.write_bytes(content)
    assert collect_sorted_rows(table.read()) == sorted([("k0", 2), *rows[1:]])
    assert (
        len(table.data_folders()) == 5
        and target_bucket_file not in table.read().inputFiles()
    )


def test_ensure_database_avoids_local_warehouse_on_cluster():
    statements = []
    conf = {
        "spark.sql.warehouse.dir": "file:/warehouse",
        CHECKPOINT_SETTING: "hdfs:///shared",
    }
    spark_context = SimpleNamespace(master="yarn")
    ensure_database(
        SimpleNamespace(sparkContext=spark_context, conf=conf, sql=statements.append),
        "db",
    )
    assert statements == [
        "CREATE DATABASE IF NOT EXISTS `db` LOCATION 'hdfs:///shared/db.db'"
    ]


def test_upsert_greatest_applies_only_greater_rows_and_records_replaced_values(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), f"{PAIR_SCHEMA}, replaced struct<amount: int>", ["key"]
    )
    table.upsert_greatest(
        create_df(spark, PAIR_SCHEMA, [("a", 1), ("a", 3), ("b", 5), ("c", 1)]),
        ["amount"],
    )
    table.upsert_greatest(
        create_df(spark, PAIR_SCHEMA, [("a", 4), ("b", 5), ("c", 0), ("d", 0)]),
        ["amount"],
    )
    assert collect_sorted_rows(table.last_upsert()) == [("a", 4, (3,)), ("d", 0, None)]
    assert collect_sorted_rows(table.read().drop("replaced")) == [
        ("a", 4),
        ("b", 5),
        ("c", 1),
        ("d", 0),
    ]


def test_materialize_writes_to_shared_root(spark):
    (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in file_path


def test_shared_root_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TallyworksError, match=CHECKPOINT_SETTING):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
