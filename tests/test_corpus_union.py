"""Tests for shuffle volume when indexing the documents table. All text is synthetic."""

from tallyworks.plans.index import jobs, sql
from tests.support import assert_results_equal, recorded_stages, run_sql, write_tables


def test_shuffles_documents_instead_of_postings(spark, tmp_path):
    documents = [
        (n % 90, " ".join(f"w{n + offset}" for offset in range(200)))
        for n in range(100)
    ]
    data_dir = write_tables(tmp_path, {"documents": [*documents, (100, None)]})
    with recorded_stages(spark) as stages:
        actual = jobs.index_union_corpora(spark, data_dir).toArrow()
    assert_results_equal(actual, run_sql(data_dir, sql.COMBINED_CORPUS_POSTINGS))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * len(documents)
