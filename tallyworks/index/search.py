"""Run a batch of ``(search_id, terms)`` queries against a persisted index.

Queries are tokenized the same way as documents. Wildcards are not supported, and a query with no
tokens returns no results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_min,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    posexplode,
    size,
    struct,
    transform,
)

from tallyworks.functions.text import words
from tallyworks.index.saved import SearchIndex, WordTable
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import top_k_per_group

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75


def tokenize_searches(searches: DataFrame) -> DataFrame:
    """Return ``(search_id, n_wanted, word)`` for each distinct word in each query."""
    tokenized = searches.select(
        "search_id", array_distinct(words(col("terms"))).alias("words")
    )
    return tokenized.select(
        "search_id", size("words").alias("n_wanted"), explode("words").alias("word")
    )


def match_all_words(postings: WordTable, searches: DataFrame) -> DataFrame:
    """Return ``(search_id, doc_id, total_tf)`` for documents that contain every query term."""
    return (
        postings.join(tokenize_searches(searches))
        .groupBy("search_id", "n_wanted", "doc_id")
        .agg(count("*").alias("n_found"), F.sum("tf").alias("total_tf"))
        .filter(col("n_found") == col("n_wanted"))
        .select("search_id", "doc_id", "total_tf")
    )


def match_phrases(positions: WordTable, searches: DataFrame) -> DataFrame:
    """Return ``(search_id, path, n_matches, first_position)`` for exact phrase matches.

    Each word's offset in the phrase is subtracted from its positions. Intersecting the shifted
    positions of all words gives the start positions of the phrase. Matches may overlap.
    """
    phrases = searches.select("search_id", words(col("terms")).alias("words"))
    query_terms = phrases.select(
        "search_id",
        size("words").alias("n_wanted"),
        posexplode("words").alias("place", "word"),
    )
    shifted_positions = transform(
        "found",
        lambda word: transform(word["positions"], lambda pos: pos - word["place"]),
    )
    start_positions = aggregate("moved", col("moved")[0], array_intersect)
    candidates = (
        positions.join(query_terms)
        .groupBy("search_id", "n_wanted", "path")
        .agg(collect_list(struct("place", "positions")).alias("found"))
        .filter(size("found") == col("n_wanted"))
        .withColumn("moved", shifted_positions)
        .withColumn("starts", start_positions)
    )
    return candidates.filter(size("starts") > 0).select(
        "search_id",
        "path",
        size("starts").cast("bigint").alias("n_matches"),
        array_min("starts").alias("first_position"),
    )


def rank_documents(index: SearchIndex, searches: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's top ``k`` documents by BM25, among those matching any query term."""
    postings, lengths = index.postings, index.lengths
    total_docs, mean_length = lengths.agg(count("*"), avg("n_words")).first()
    query_terms = tokenize_searches(searches)
    candidates = postings.read_subfolders_of(query_terms)
    doc_freq = count("*")
    idf = (
        candidates.groupBy("word")
        .agg(log(1 + (total_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf"))
        .join(query_terms, "word", "left_semi")
    )
    hits = lookup_join(candidates, query_terms.join(idf, "word"), "word").join(
        lengths, "doc_id"
    )

    tf = col("tf")
    saturation = tf + K1 * (1 - B + B * col("n_words") / lit(mean_length))
    scored = hits.groupBy("search_id", "doc_id").agg(
        count("*").cast("int").alias("n_matched"),
        F.sum(col("idf") * (K1 + 1) * tf / saturation).alias("score"),
    )
    top_docs = top_k_per_group(
        scored, ["search_id"], [F.round("score", 9).desc(), "doc_id"], k
    )
    return top_docs.select("search_id", "place", "doc_id", "n_matched", "score")
