"""Tests for search, suggestions and text models over an inverted index. All data is synthetic."""

import itertools
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from tallyworks.index import keywords, postings, search, semantics, suggestions
from tallyworks.index.saved import WordTable
from tallyworks.index.topics import TopicModel
from tallyworks.plans.index import jobs, sql
from tallyworks.sources.datasets import read_dataset
from tests.support import (
    create_df,
    collect_sorted_rows,
    run_sql,
    get_shared_data_dir,
    write_tables,
)

TOPICS = "abcd"


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def generate_topic_postings(spark, seed: int):
    """Generate postings with topic-prefixed document IDs and words, mixed with common words."""
    rng, rows = Random(seed), []
    for topic, doc_index in itertools.product(TOPICS, range(40)):
        prefixes = rng.choices([topic, "_", rng.choice(TOPICS)], [5, 6, 1], k=80)
        counts = Counter(f"{prefix}{rng.randrange(30)}" for prefix in prefixes)
        rows += [(word, f"{topic}{doc_index}", tf) for word, tf in counts.items()]
    return create_df(spark, postings.POSTING_SCHEMA, rows)


def test_phrase_matches_can_overlap_and_span_lines_but_not_files(spark, tmp_path):
    files = create_df(
        spark, "text_files", [("1.txt", "b a  a\r\na"), ("1.md", "a"), ("2", "a b a")]
    )
    positions = WordTable.save(postings.word_positions(files), str(tmp_path / "index"))
    matches = search.match_phrases(
        positions, create_df(spark, "saved_searches", [(1, " a a"), (2, " ")])
    )
    assert collect_sorted_rows(matches) == [(1, "1.txt", 2, 1)]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_matching_finds_all_words_within_edit_distance(spark, max_edits):
    spellings = (itertools.product("a😀", repeat=length) for length in range(1, 8))
    words = ["".join(letters) for letters in itertools.chain(*spellings)] + [
        "b",
        "bcd",
        "abcda",
    ]
    words_df = create_df(spark, "word string", [(word,) for word in words])
    matches = suggestions.find_fuzzy_matches(words_df, words_df, max_edits)
    pairs = [(a, b, edit_distance(a, b)) for a, b in itertools.product(words, repeat=2)]
    actual = collect_sorted_rows(
        matches.select("word", "suggestion", "distance").distinct()
    )
    assert actual == sorted(pair for pair in pairs if pair[2] <= max_edits)


def test_spelling_matches_brute_force(spark, awkward_dir):
    doc_freq = Counter(
        word for word, _, _ in collect_sorted_rows(run_sql(awkward_dir, sql.POSTINGS))
    )
    expected = []
    for search_id, terms in read_dataset(
        spark, awkward_dir, "saved_searches"
    ).collect():
        for word in sorted(set((terms or "").split(" ")) - {"", *doc_freq}):
            distance, _, best_match = min(
                (edit_distance(word, w), -n, w) for w, n in doc_freq.items()
            )
            suggestion = (
                (best_match, distance, doc_freq[best_match])
                if distance <= 2
                else (None, None, None)
            )
            expected.append((search_id, word, *suggestion))
    assert collect_sorted_rows(jobs.search_spelling(spark, awkward_dir)) == expected


def test_frequent_words_are_exact_for_small_vocabulary(spark, awkward_dir):
    exact_sql = f"""
        SELECT word, total_tf, CAST(sum(total_tf) OVER () AS BIGINT) AS n_words
        FROM ({sql.VOCABULARY}) QUALIFY total_tf >= 0.00075 * n_words
    """
    actual = jobs.approx_frequent_words(spark, awkward_dir)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        run_sql(awkward_dir, exact_sql)
    )


def test_frequent_words_are_found_when_vocabulary_exceeds_sketch_capacity(spark):
    n_words = 600_000
    word_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 999 = 1 THEN 'just' ELSE string(id) END"
    actual = collect_sorted_rows(
        keywords.find_frequent_words(
            spark.range(n_words).selectExpr(f"{word_expr} AS word")
        )
    )
    assert [(row[0], row[2]) for row in actual] == [("hot", n_words), ("just", n_words)]
    assert [row[1] for row in actual] == pytest.approx(
        [200_000, 601], abs=0.00025 * n_words
    )


def test_related_words_share_topic_and_expand_searches(spark):
    embedding = semantics.embed_words(generate_topic_postings(spark, seed=0))
    related_words = semantics.find_related_words(
        semantics.normalize_word_vectors(embedding)
    )
    pairs = [
        (word, other)
        for word, _, other, _ in collect_sorted_rows(related_words)
        if word[0] in TOPICS
    ]
    assert len(pairs) == len(TOPICS) * 30 * 5
    assert all(word != other and word[0] == other[0] for word, other in pairs)

    searches = create_df(spark, "saved_searches", [(1, "a1 a2 unknown"), (2, None)])
    expansions = collect_sorted_rows(
        semantics.expand_searches(searches, related_words, min_similarity=0.5)
    )
    assert {(search_id, word[0]) for search_id, word, _ in expansions} == {(1, "a")}
    assert not {"a1", "a2"} & {word for _, word, _ in expansions}


def test_topic_model_recovers_topics_and_classifies_new_documents(spark, tmp_path):
    TopicModel.train(generate_topic_postings(spark, seed=0), str(tmp_path))
    model = TopicModel.load(spark, str(tmp_path))
    assert sorted(
        "".join({word[0] for word in label.split()}) for label in model.labels
    ) == list(TOPICS)
    by_document = model.mixes(generate_topic_postings(spark, seed=1)).groupBy("doc_id")
    dominant_topics = collect_sorted_rows(
        by_document.agg(max_by("topic_words", "share"), F.max("share"))
    )
    assert all(
        doc_id[0] == label[0] and share > 0.5
        for doc_id, label, share in dominant_topics
    )


@pytest.fixture(scope="module")
def forty_subjects(tmp_path_factory) -> str:
    """Write a 40-topic corpus where the last topic's words are rarer than the other topics' 5,070."""
    rng, files = Random(2), []
    for topic in range(40):
        for doc_index in range(10 if topic < 39 else 5):
            words = [f"s{topic}w{word}" for word in rng.sample(range(130), 110)]
            words += [f"common{word}" for word in rng.sample(range(60), 40)]
            words.append(f"s{topic}wonce{doc_index}")
            files.append((f"s{topic}w{doc_index}.txt", " ".join(words)))
    searches = [(1, "s39wonce0 s3w1")]
    data_dir = tmp_path_factory.mktemp("subjects")
    return write_tables(data_dir, {"text_files": files, "saved_searches": searches})


def get_topic(name: str) -> str:
    return name.partition("w")[0]


def test_topic_model_recovers_all_forty_topics(spark, forty_subjects):
    by_document = jobs.document_topics(spark, forty_subjects).groupBy("doc_id")
    dominant_topics = collect_sorted_rows(
        by_document.agg(max_by("topic_words", "share"), count("*"))
    )
    assert {n_topics for *_, n_topics in dominant_topics} == {40}
    assert all(
        get_topic(doc_id) == get_topic(label) for doc_id, label, _ in dominant_topics
    )


def test_topic_model_recovers_small_topics_in_imbalanced_corpus(spark, tmp_path):
    rng, files = Random(4), []
    for rank in range(1, 21):
        for doc_index in range(200 // rank):
            words = [f"s{rank}w{word}" for word in rng.sample(range(130), 110)]
            words += [f"common{word}" for word in rng.sample(range(60), 40)]
            files.append((f"s{rank}w{doc_index}.txt", " ".join(words)))
    mixtures = jobs.document_topics(
        spark, write_tables(tmp_path, {"text_files": files})
    )
    dominant_topics = collect_sorted_rows(
        mixtures.groupBy("doc_id").agg(max_by("topic_words", "share"), count("*"))
    )
    assert {n_topics for *_, n_topics in dominant_topics} == {20}
    assert all(
        get_topic(doc_id) == get_topic(label) for doc_id, label, _ in dominant_topics
    )


def test_related_words_share_topic_even_for_single_occurrence_words(
    spark, forty_subjects
):
    related_words = collect_sorted_rows(
        jobs.search_related_words(spark, forty_subjects)
    )
    vocabulary = run_sql(forty_subjects, sql.VOCABULARY)["word"].to_pylist()
    assert Counter(word for word, *_ in related_words) == dict.fromkeys(vocabulary, 5)
    pairs = [
        (word, other)
        for word, _, other, _ in related_words
        if not word.startswith("common")
    ]
    assert all(get_topic(word) == get_topic(other) for word, other in pairs)


def test_saved_searches_are_expanded_with_similar_terms(spark):
    expansions = collect_sorted_rows(
        jobs.search_widened_terms(spark, get_shared_data_dir("sf0.001"))
    )
    assert expansions and all(
        0.9 <= similarity < 1.001 for *_, similarity in expansions
    )


@pytest.mark.parametrize("source", ["awkward", "generated"])
def test_similar_documents_have_correct_and_near_optimal_cosine_scores(
    spark, awkward_dir, source
):
    data_dir = awkward_dir if source == "awkward" else get_shared_data_dir("sf0.01")
    cosines = defaultdict(dict)
    for doc_id, other_id, cosine in collect_sorted_rows(
        run_sql(data_dir, sql.DOCUMENT_COSINES)
    ):
        cosines[doc_id][other_id] = cosine
    actual = collect_sorted_rows(jobs.similar_documents(spark, data_dir))
    assert [row[3] for row in actual] == pytest.approx(
        [cosines[row[0]][row[2]] for row in actual]
    )
    optimal_total = sum(
        sum(sorted(doc_cosines.values())[-5:]) for doc_cosines in cosines.values()
    )
    assert 0.95 * optimal_total <= sum(row[3] for row in actual) <= optimal_total + 1e-6


@pytest.mark.parametrize("n_documents", [1, 3])
def test_identical_documents_produce_single_topic(spark, tmp_path, n_documents):
    postings_df = create_df(
        spark, postings.POSTING_SCHEMA, [("a", str(n), 1) for n in range(n_documents)]
    )
    mixtures = TopicModel.train(postings_df, str(tmp_path)).mixes(postings_df)
    assert (
        collect_sorted_rows(mixtures.select("topic", "share"))
        == [(0, 1.0)] * n_documents
    )


@pytest.mark.parametrize("source", ["awkward", "generated"])
def test_topic_shares_sum_to_one_for_every_document(spark, awkward_dir, source):
    data_dir = awkward_dir if source == "awkward" else get_shared_data_dir("sf0.001")
    mixtures = jobs.document_topics(spark, data_dir).filter("share BETWEEN 0 AND 1")
    totals = dict(collect_sorted_rows(mixtures.groupBy("doc_id").sum("share")))
    doc_ids = run_sql(data_dir, sql.FOLDED_TERMS)["doc_id"].to_pylist()
    assert totals == pytest.approx(dict.fromkeys(doc_ids, 1.0))
