"""Tests for distributed listing and reading of large directory trees. All files are synthetic."""

import pytest

from tallyworks.index.rendering import index_folder
from tallyworks.sources import listing, tree
from tests.support import recorded_stages, collect_sorted_rows, write_files

MANY_FILES = {f"box{n % 40}/{n}.txt": f"file {n}\nend" for n in range(3_000)}


@pytest.fixture(scope="module")
def many_files(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("many"), MANY_FILES)


def test_listing_many_files_uses_few_tasks(spark, many_files):
    with recorded_stages(spark) as stages:
        actual = collect_sorted_rows(tree.list_files(spark, many_files))
    assert actual == sorted((path, len(text)) for path, text in MANY_FILES.items())
    assert sum(stage.numTasks() for stage in stages) < 20


@pytest.mark.parametrize(("pattern", "n_files"), [("", 4), ("/*/*/*.txt", 2)])
def test_directory_traversal_continues_across_tasks(
    spark, tmp_path, monkeypatch, pattern, n_files
):
    monkeypatch.setattr(listing, "ENTRIES_PER_TASK", 2)
    paths = [
        "a/b/1.txt",
        "é +%20/[1]:/2.txt",
        "a/b/c/3.txt",
        "4.txt",
        "a/_b/5.txt",
        "a/b/.6.txt",
    ]
    root = write_files(tmp_path, dict.fromkeys(paths, "x") | {"a/b/empty.txt": ""})
    actual = collect_sorted_rows(tree.list_files(spark, root + pattern))
    assert actual == sorted((path, 1) for path in paths[:n_files])


def test_indexing_does_not_collect_file_listing_to_driver(spark, many_files, tmp_path):
    with recorded_stages(spark) as stages:
        index_df = index_folder(spark, many_files, str(tmp_path / "index"))
    assert index_df.count() == len(MANY_FILES) + 2
    assert max(stage.resultSize() for stage in stages) < 100 * len(MANY_FILES)


@pytest.mark.parametrize("piece_bytes", [1, 2, 7, 1_000_000])
def test_reading_handles_arbitrary_split_boundaries(
    spark, tmp_path, monkeypatch, piece_bytes
):
    contents = ["\ufeff\ufeffé\r\n\r\n\ufeffb\r\rc\n\n", "\ufeff", "\ufeff\n", "\r"]
    contents += ["a\x0b\x85\u2028b", "x" * 4_097 + "\r\ny\r"]
    files = {
        f"a b+%20/{n}:{n}.{extension}": text
        for n, text in enumerate(contents)
        for extension in ("md", "gz")
    }
    root = write_files(tmp_path / "my tree+%", files)
    native_reader_rows = collect_sorted_rows(tree.read_file_lines(spark, root))
    monkeypatch.setattr(tree, "_FEW_FILES", 0)
    monkeypatch.setattr(tree, "_BYTES_PER_PIECE", piece_bytes)
    assert collect_sorted_rows(tree.read_file_lines(spark, root)) == native_reader_rows
    assert collect_sorted_rows(tree.read_whole_files(spark, root)) == sorted(
        files.items()
    )


@pytest.mark.parametrize(
    ("read", "n_each"), [(tree.read_file_lines, 2), (tree.read_whole_files, 1)]
)
def test_reading_does_not_collect_file_listing_to_driver(
    spark, many_files, read, n_each
):
    with recorded_stages(spark) as stages:
        assert read(spark, many_files).count() == n_each * len(MANY_FILES)
    assert sum(stage.resultSize() for stage in stages) < 100 * len(MANY_FILES)
