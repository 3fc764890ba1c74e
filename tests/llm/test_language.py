"""Test the string kernel against exact n-gram sets, and the classifier on held-out texts."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyworks.llm import jobs
from tallyworks.llm.language import (
    drop_unidentified,
    fit_language_model,
    compute_ngram_features,
    with_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_shared_data_dir

LABELLED_DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on imbalanced data in which the majority language exceeds the sample size."""
    rng = random.Random(7)
    langs = ["aa"] * 400 + ["bb"] * 40 + ["cc"] * 15
    rows = [
        (n, generate_text(rng, rng.randint(5, 400), lang), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [
        rows[0],
        (None, generate_text(rng, 9), "aa"),
        (900, None, "xx"),
        (901, "1 2", "yy"),
    ]
    rows += [(902, generate_text(rng, 50), None)]
    return fit_language_model(
        with_conflicting_columns(create_df(spark, LABELLED_DOCUMENT_SCHEMA, rows)),
        60,
        n_landmarks=96,
    )


def test_kernel_approximates_cosine_similarity_of_ngram_sets():
    rng = random.Random(8)
    texts = [
        "",
        "É",
        *(generate_text(rng, 30, lang) for lang in [*SYLLABLES, *SYLLABLES]),
    ]
    ngram_sets = [
        {
            text[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) - n + 1)
        }
        for text in (f" {text.lower()} " for text in texts)
    ]
    expected = [
        [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngram_sets] for a in ngram_sets
    ]
    np.testing.assert_allclose(
        compute_ngram_features(texts) @ compute_ngram_features(texts).T,
        expected,
        atol=0.05,
    )


def test_classifies_unseen_texts_using_their_full_length(spark, model):
    rng = random.Random(9)
    texts = [
        (generate_text(rng, n, lang), lang)
        for lang in SYLLABLES
        for n in (3, 20, 300, 20_000)
    ]
    texts += [
        (f"{generate_text(rng, 1_000, 'aa')} {generate_text(rng, 4_000, 'cc')}", "cc")
    ]
    rows = with_languages(
        create_df(spark, "text string, truth string", texts), model
    ).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert all(row.lang_pred == row.truth and row.score > 0.5 for row in rows)


def test_handles_edge_case_rows(spark, model):
    texts = generate_edge_case_texts()
    rows = with_languages(create_documents_df(spark, texts), model).collect()
    assert [row[:2] for row in rows] == texts
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_drops_texts_in_unknown_languages(spark, model):
    texts = [
        generate_text(random.Random(1), 40),
        "выдуманный текст без смысла " * 9,
        "12 + 3",
        "",
        None,
    ]
    identified_rows = drop_unidentified(
        create_documents_df(spark, list(enumerate(texts))), model
    ).collect()
    assert [(row.doc_id, row.score) for row in identified_rows] == [(0, "score")]


def test_untrained_model_predicts_und_and_drops_only_texts_without_letters(spark):
    untrained_model = fit_language_model(create_df(spark, LABELLED_DOCUMENT_SCHEMA, []))
    docs_df = create_documents_df(spark, [(1, "word"), (2, "42")])
    assert {
        (row.lang_pred, row.score)
        for row in with_languages(docs_df, untrained_model).collect()
    } == {("und", 0)}
    assert [
        row.doc_id for row in drop_unidentified(docs_df, untrained_model).collect()
    ] == [1]
    assert (
        with_languages(create_documents_df(spark, []), untrained_model).collect() == []
    )


def test_job_is_accurate_on_held_out_documents_without_label_leakage(spark, tmp_path):
    table = pq.read_table(f"{get_shared_data_dir('sf0.01')}/documents.parquet").sort_by(
        "doc_id"
    )
    rows = sorted(jobs.language_id(spark, get_shared_data_dir("sf0.01")).collect())
    pairs = list(zip(rows, table["lang"].to_pylist(), strict=True))
    is_correct = [row.lang_pred == lang for row, lang in pairs if row.held_out]
    assert 200 < len(is_correct) < 300
    assert np.mean(is_correct) > 0.97

    masked_labels = [["zz" if row.held_out else lang for row, lang in pairs]]
    relabelled_table = table.drop("lang").append_column("lang", masked_labels)
    pq.write_table(relabelled_table, tmp_path / "documents.parquet")
    assert sorted(jobs.language_id(spark, str(tmp_path)).collect()) == rows
