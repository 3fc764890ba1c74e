"""Test each stage of the corpus pipeline on injected and edge-case documents."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyworks.workspace import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, create_df

RNG = random.Random(11)
LANGS = [*SYLLABLES] * 20
CLEAN_DOCUMENTS = {
    1_000 + index: (generate_text(RNG, 300, lang), lang)
    for index, lang in enumerate(LANGS)
}
DUPLICATE_PASSAGE = " ".join(CLEAN_DOCUMENTS[1_000][0].split()[100:160])
SURROUNDING_TEXT = generate_text(RNG, 150) + " before", "after " + generate_text(
    RNG, 150
)
INJECTED_DOCUMENTS = {
    2_000: CLEAN_DOCUMENTS[1_001],
    2_001: (CLEAN_DOCUMENTS[1_003][0].upper(), "aa"),
    2_002: (f"{SURROUNDING_TEXT[0]} {DUPLICATE_PASSAGE} {SURROUNDING_TEXT[1]}", "aa"),
    2_003: ("1234 5678", "aa"),
    2_004: (DUPLICATE_PASSAGE, "aa"),
}


@pytest.fixture(scope="module")
def outputs(spark) -> dict[str, list]:
    texts = [
        (doc_id, *row) for doc_id, row in (CLEAN_DOCUMENTS | INJECTED_DOCUMENTS).items()
    ]
    texts += [(*row, None) for row in generate_edge_case_texts()]
    rows = [
        (*row, [None, "a", "b"][(row[0] or 0) % 3], len(row[1] or "") or None)
        for row in texts
    ]
    docs_df = input_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows)
    )
    results = {"input": input_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results[name] = docs_df.collect()
    return results


def test_each_filter_removes_expected_injected_documents(outputs):
    remaining_ids = {
        name: {row.doc_id for row in rows} & INJECTED_DOCUMENTS.keys()
        for name, rows in outputs.items()
    }
    assert remaining_ids["language_id"] == {2_000, 2_001, 2_002, 2_004}
    assert remaining_ids["simhash_dedup"] == {2_002, 2_004}
    assert remaining_ids["substring_dedup"] == {2_002}
    (deduped_row,) = (row for row in outputs["substring_dedup"] if row.doc_id == 2_002)
    assert (deduped_row.text, deduped_row.n_chars) == (
        " ".join(SURROUNDING_TEXT),
        len(" ".join(SURROUNDING_TEXT)),
    )


def test_clean_documents_pass_filters_unchanged(outputs):
    clean_rows = {row for row in outputs["input"] if row.doc_id in CLEAN_DOCUMENTS}
    assert clean_rows <= set(outputs["substring_dedup"])


def test_source_mix_upsamples_rows_and_every_copy_is_packed(outputs):
    assert set(outputs["source_mix"]) <= set(outputs["substring_dedup"])
    assert max(Counter(outputs["source_mix"]).values()) == 2
    packed_counts = Counter(
        row.doc_id for row in outputs["best_fit_packing"] if row.piece == 0
    )
    assert packed_counts == Counter(row.doc_id for row in outputs["source_mix"])


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    pq.write_table(
        create_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
