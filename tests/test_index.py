"""Tests for building, rendering, parsing, saving and updating inverted indexes."""

import hypothesis
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyworks.errors import RejectedRowError
from tallyworks.index import postings, rendering, tokens
from tallyworks.index.saved import FileIndex, WordTable
from tallyworks.plans.index import sql
from tallyworks.sources.datasets import read_datasets
from tallyworks.sources.text import write_lines
from tallyworks.sources.tree import read_file_lines
from tests.support import (
    LOW_SKEW_THRESHOLD_SETTINGS,
    assert_results_equal,
    get_executed_plan,
    create_df,
    read_output_lines,
    recorded_plans,
    collect_sorted_rows,
    run_sql,
    settings,
    write_files,
)

SENTENCES = {
    "1.txt": "it is what it is",
    "2.txt": "what is it",
    "3.txt": "it is a banana",
}
SPECIAL_CHARS_STRATEGY = st.text('"{}(),: 1a', max_size=7)


def index_text(spark, tmp_path, files, **options) -> list[str]:
    input_dir = write_files(tmp_path / "in", files)
    rendering.index_folder(spark, input_dir, str(tmp_path / "out"), **options)
    return sorted(read_output_lines(tmp_path / "out"))


@pytest.mark.parametrize("whole_files", [False, True])
def test_words_are_counted_per_document_across_lines(spark, tmp_path, whole_files):
    files = {**SENTENCES, "1.txt": "it is what it is\nrun run very run\n"}
    assert index_text(spark, tmp_path, files, whole_files=whole_files) == [
        '"a":{(3,1)}',
        '"banana":{(3,1)}',
        '"is":{(1,2), (2,1), (3,1)}',
        '"it":{(1,2), (2,1), (3,1)}',
        '"run":{(1,3)}',
        '"very":{(1,1)}',
        '"what":{(1,1), (2,1)}',
    ]


def test_index_without_frequencies(spark, tmp_path):
    assert index_text(spark, tmp_path, SENTENCES, frequencies=False) == [
        '"a":{3}',
        '"banana":{3}',
        '"is":{1, 2, 3}',
        '"it":{1, 2, 3}',
        '"what":{1, 2}',
    ]


def test_files_with_same_stem_share_doc_id_and_ids_sort_lexicographically(
    spark, tmp_path
):
    files = {
        "2.txt": "x",
        "deep/2.v2.txt": " x  x",
        "10": "x",
        "1 (copy).txt": "x",
        "1.txt": "x",
    }
    actual = index_text(spark, tmp_path, files, drop_empty=True)
    assert actual == ['"x":{(1,1), (1 (copy),1), (10,1), (2,3)}']


def test_paths_can_be_used_as_doc_ids(spark, tmp_path):
    actual = index_text(
        spark, tmp_path, {"2.txt": "x", "deep/2.v2.txt": "x x"}, path_ids=True
    )
    assert actual == ['"x":{(2.txt,1), (deep/2.v2.txt,2)}']


@pytest.mark.parametrize(
    ("content", "by_line", "whole"),
    [
        (" a  b ", ["", "a", "", "b"], ["", "a", "", "b"]),
        ("a\n\nb", ["a", "", "b"], ["a", "", "b"]),
        ("a \nb", ["a", "b"], ["a", "", "b"]),
        ("a\n\n", ["a", ""], ["a"]),
        ("a\r\nb", ["a", "b"], ["a\r", "b"]),
        ("A a,\tb", ["A", "a,\tb"], ["A", "a,\tb"]),
        ("  ", [], []),
        ("", [], []),
    ],
)
def test_line_and_whole_file_tokenization_edge_cases(spark, content, by_line, whole):
    files_df = create_df(spark, "text_files", [("1.txt", content)])
    assert [
        row.word
        for row in tokens.tokenize_lines(tokens.explode_lines(files_df)).collect()
    ] == by_line
    assert [row.word for row in tokens.whole_file_words(files_df).collect()] == whole


def test_large_file_is_split_across_partitions_without_losing_words(spark, tmp_path):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1001"}):
        lines = index_text(spark, tmp_path, {"big.txt": "é b\r\n" * 2000})
        assert read_file_lines(spark, str(tmp_path / "in")).rdd.getNumPartitions() > 10
    assert lines == ['"b":{(big,2000)}', '"é":{(big,2000)}']


def test_existing_output_is_not_overwritten(spark, tmp_path):
    with pytest.raises(FileExistsError):
        rendering.index_folder(
            spark, write_files(tmp_path / "in", SENTENCES), str(tmp_path)
        )


@hypothesis.settings(max_examples=4, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    st.dictionaries(
        st.tuples(SPECIAL_CHARS_STRATEGY, SPECIAL_CHARS_STRATEGY),
        st.integers(1, 2**62),
        min_size=60,
    )
)
def test_postings_containing_delimiters_round_trip(spark, tmp_path_factory, counts):
    index_dir = str(tmp_path_factory.mktemp("index") / "lines")
    postings_df = create_df(
        spark, postings.POSTING_SCHEMA, [(*key, tf) for key, tf in counts.items()]
    )
    postings_df = postings_df.filter(rendering.is_parseable_id(col("doc_id")))
    write_lines(rendering.render_index(postings_df), index_dir)
    assert_results_equal(
        rendering.read_index(spark, index_dir).drop("slot"), postings_df
    )


def test_paged_index_round_trips(spark, tmp_path):
    postings_df = create_df(
        spark, postings.POSTING_SCHEMA, [("the", str(n), n + 1) for n in range(200)]
    )
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        write_lines(
            rendering.render_index(postings_df, paged=True), str(tmp_path / "out")
        )
    assert len(read_output_lines(tmp_path / "out")) > 2
    assert_results_equal(
        rendering.read_index(spark, str(tmp_path / "out")).drop("slot"), postings_df
    )


def test_hot_words_are_streamed_in_pages_to_one_line_each(spark, tmp_path):
    rows = [
        (word, str(n), n + 1) for word in ["", "é", *"abcdefghij"] for n in range(60)
    ]
    postings_df = create_df(spark, postings.POSTING_SCHEMA, [*rows, ("rare", "1", 1)])
    expected = collect_sorted_rows(rendering.render_index(postings_df))
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS), recorded_plans(spark) as plans:
        lines_df = rendering.write_index(postings_df, str(tmp_path / "out"))
    assert sorted(read_output_lines(tmp_path / "out")) == sorted(
        line for *_, line in expected
    )
    assert list((tmp_path / "out").glob("part-long-*"))
    assert "collect_list(struct(page" not in "".join(plans)
    assert collect_sorted_rows(lines_df) == expected
    assert "collect_list(struct(doc_id" not in get_executed_plan(lines_df)


def test_parallel_read_of_streamed_lines_preserves_posting_order(spark, tmp_path):
    hot_words = ["", "é", '"a":{(1,2)}', "{", ")}"]
    rows = [(word, f"({n}, x)}}", n + 1) for word in hot_words for n in range(60)]
    postings_df = create_df(spark, postings.POSTING_SCHEMA, [*rows, ("rare", "1", 1)])
    write_lines(rendering.render_index(postings_df), str(tmp_path / "whole"))
    expected = collect_sorted_rows(rendering.read_index(spark, str(tmp_path / "whole")))
    with settings(
        spark,
        {**LOW_SKEW_THRESHOLD_SETTINGS, "spark.sql.files.maxPartitionBytes": "500"},
    ):
        rendering.write_index(postings_df, str(tmp_path / "streamed"))
        actual = collect_sorted_rows(
            rendering.read_index(spark, str(tmp_path / "streamed"))
        )
    assert list((tmp_path / "streamed").glob("part-long-*"))
    assert actual == expected and len(actual) == len(rows) + 1


def test_malformed_streamed_lines_are_quarantined_as_fragments(spark, tmp_path):
    # Intentionally malformed index lines.
    malformed_lines = [
        "",
        '"b":{(1,2), (3,x), (5,6)}',
        '"c":{(1,2), (3,4',
        "7,8), (9,1)}",
        '"d":{}',
    ]
    malformed_lines += ['"e":{(1,2), ("f":{(3,4)}', '"g":{(1,2)}), (3,4)}']
    text = "\n".join(['"a":{(1,2), (3,4)}', *malformed_lines, '"z":{(5,6)}', ""])
    index_dir = write_files(tmp_path / "in", {"part-long-0.txt": text})
    parsed_df = rendering.read_index(spark, index_dir, str(tmp_path / "aside"))
    assert collect_sorted_rows(parsed_df) == [
        ("a", "1", 2, 1),
        ("a", "3", 4, 2),
        ("z", "5", 6, 1),
    ]
    rejected_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "aside")))
    fragments = [
        fragment for line in malformed_lines for fragment in line.split("), (")
    ]
    assert [fragment for fragment, _ in rejected_rows] == sorted(fragments)


def test_malformed_lines_are_quarantined_intact(spark, tmp_path):
    # Intentionally malformed index lines.
    malformed_lines = [
        "",
        "text",
        '":{(1,2)}',
        '"a":{}',
        '"a":{1, 2}',
        '"a":{(1,2), (3,x)}',
        '"a":{(12)}',
    ]
    malformed_lines += ['"a":{(1,2)', 'a":{(1,2)}', '"a":{(1,2)} ', "(1,2)}"]
    index_dir = write_files(
        tmp_path / "in", {"part": "\n".join([*malformed_lines, '"a\r":{(1,2), (3,4)}'])}
    )
    with pytest.raises(RejectedRowError):
        rendering.read_index(spark, index_dir)
    parsed_df = rendering.read_index(spark, index_dir, str(tmp_path / "aside"))
    assert collect_sorted_rows(parsed_df) == [("a\r", "1", 2, 1), ("a\r", "3", 4, 2)]
    rejected_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "aside")))
    assert [line for line, _ in rejected_rows] == sorted(malformed_lines)


def test_union_postings_accepts_any_number_of_inputs(spark):
    postings_df = create_df(spark, postings.POSTING_SCHEMA, [("a", "1", 2)])
    empty_df = postings.union_postings(spark, {})
    union_df = postings.union_postings(
        spark, {"x": postings_df, "y": postings_df, "z": postings_df.limit(0)}
    )
    assert empty_df.isEmpty() and empty_df.dtypes == union_df.dtypes
    assert collect_sorted_rows(union_df) == [("x", "a", "1", 2), ("y", "a", "1", 2)]


def test_lookup_reads_only_matching_partition(spark, tmp_path):
    rows = [(f"word{n}", "1", n) for n in range(50)]
    WordTable.save(
        create_df(spark, postings.POSTING_SCHEMA, rows), str(tmp_path / "index"), 5
    )
    for part_file in (tmp_path / "index").glob("*/part-*"):
        if "word7" not in pq.ParquetFile(part_file).read()["word"].to_pylist():
            part_file.write_text("spoilt on purpose")

    index = WordTable(spark, str(tmp_path / "index"))
    assert collect_sorted_rows(index.lookup("word7")) == [("word7", "1", 7)]
    assert collect_sorted_rows(
        index.join(create_df(spark, "word string", [("word7",)]))
    ) == [("word7", "1", 7)]
    assert "EqualTo(word,word7)" in get_executed_plan(index.lookup("word7"))


def test_out_of_order_incremental_updates_match_full_rebuild(
    spark, awkward_dir, tmp_path
):
    files_df, changes_df = read_datasets(
        spark, awkward_dir, "text_files", "file_changes"
    )
    index = FileIndex(spark, str(tmp_path))
    index.build(files_df)
    initial_files = set(index.postings().inputFiles())
    index.apply(changes_df.filter("change_id > 25"))
    index.apply(changes_df.filter("change_id <= 25"))

    assert index.apply_and_compare(changes_df).isEmpty()
    assert_results_equal(index.postings(), run_sql(awkward_dir, sql.UPDATED_POSTINGS))
    assert initial_files <= set(index.postings().inputFiles())
