"""Tests for whole-file term frequencies computed in fixed-size tasks. All text is synthetic."""

import pytest

from tallyworks.index import postings
from tallyworks.index.rendering import index_folder
from tallyworks.index.tokens import whole_file_words
from tests.support import (
    assert_results_equal,
    create_df,
    recorded_stages,
    settings,
    write_files,
)


def test_whole_file_indexing_does_not_shuffle_individual_postings(spark, tmp_path):
    files = {
        f"{n}.txt": " ".join(f"w{word_id}" for word_id in range(100))
        for n in range(200)
    }
    input_dir = write_files(tmp_path / "in", files)
    with recorded_stages(spark) as stages:
        index_df = index_folder(
            spark, input_dir, str(tmp_path / "out"), whole_files=True
        )
    assert [row.n_docs for row in index_df.collect()] == [200] * 100
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 200 * 100 / 2


@pytest.mark.parametrize("large_bytes", [0, 8, 1_000])
@pytest.mark.parametrize("own_ids", [False, True])
def test_edge_case_postings_are_independent_of_size_threshold(
    spark, monkeypatch, large_bytes, own_ids
):
    monkeypatch.setattr(postings, "LARGE_DOCUMENT_BYTES", large_bytes)
    rows = [
        ("a/1.txt", "x y  x\r\n", None),
        ("b/1.md", " x é", None),
        ("2", "y", "two"),
    ] * 2
    rows += [
        ("3.txt", None, "two"),
        ("4.txt", "", ""),
        ("5.txt", " \n", ""),
        (None, "x", "two"),
    ]
    files_df = create_df(
        spark, "path string, content string, doc_id string", [*rows, ("_c/1", "x", "")]
    )
    files_df = files_df if own_ids else files_df.drop("doc_id")
    expected_df = postings.term_frequencies(whole_file_words(files_df))
    assert_results_equal(
        postings.file_postings(files_df, whole_file_words), expected_df
    )


def test_empty_input_produces_no_postings(spark):
    assert postings.file_postings(
        create_df(spark, "text_files", []), whole_file_words
    ).isEmpty()


@pytest.mark.parametrize("path", ["concat(id, '.txt')", "concat(id, '/index.html')"])
def test_task_count_scales_with_input_even_for_single_document(
    spark, monkeypatch, path
):
    monkeypatch.setattr(postings, "LARGE_DOCUMENT_BYTES", 1_000)
    monkeypatch.setattr("tallyworks.operators.placement.ROWS_PER_TASK", 200)

    def emit_partition_ids(df):
        return df.selectExpr("doc_id", "string(spark_partition_id()) AS word")

    files_df = spark.range(4_000, numPartitions=1).selectExpr(
        f"{path} AS path", "'a word' AS content"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        counts_df = postings.word_counts(
            postings.file_postings(files_df, emit_partition_ids)
        )
        files_per_task = [row.total_tf for row in counts_df.collect()]
    assert sum(files_per_task) == 4_000 and max(files_per_task) < 200
