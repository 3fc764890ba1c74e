"""Word embeddings learned from word-document co-occurrence, and similarity search over them."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    log1p,
    octet_length,
    pmod,
    sqrt,
    transform,
    xxhash64,
    zeroifnull,
)

from tallyworks.functions.vectors import (
    elementwise_product,
    sum_elements,
    vector_literal,
)
from tallyworks.index.postings import word_counts
from tallyworks.index.search import tokenize_searches
from tallyworks.operators.joins import NARROW_ROW_BYTES, broadcast_if_small, lookup_join
from tallyworks.operators.neighbours import find_nearest_neighbours
from tallyworks.operators.spectral import Embedding, embed_items, fold_in_items
from tallyworks.session import run_concurrently
from tallyworks.workspace import materialize

# Words in fewer documents are too sparse to fit on. They are folded in from their documents.
MIN_DOCUMENTS = 3
MAX_DIMENSIONS = 256

_INITIAL_DIMENSIONS = 16

logger = logging.getLogger(__name__)


def build_word_edges(postings: DataFrame) -> DataFrame:
    """Convert postings to document-word edges, weighted by log-scaled term frequency."""
    return postings.select("doc_id", "word", log1p("tf")).toDF(
        "owner", "item", "weight"
    )


def filter_common_words(df: DataFrame, postings: DataFrame) -> DataFrame:
    """Keep rows whose ``item`` is a word that occurs in at least ``MIN_DOCUMENTS`` documents."""
    vocab = word_counts(postings).filter(col("n_docs") >= MIN_DOCUMENTS).select("word")
    vocab = materialize(vocab.toDF("item"), "words")
    n_words, avg_bytes = vocab.agg(
        count("*"), zeroifnull(avg(octet_length("item")))
    ).first()
    vocab = broadcast_if_small(vocab, n_words, NARROW_ROW_BYTES + avg_bytes)
    return df.join(vocab, "item", "left_semi")


def build_common_word_edges(postings: DataFrame) -> DataFrame:
    """Build edges for the words that are frequent enough to fit the embedding on."""
    return filter_common_words(build_word_edges(postings), postings)


def embed_words(postings: DataFrame, max_dimensions: int = MAX_DIMENSIONS) -> Embedding:
    """Embed every word using latent semantic analysis. ``postings`` is scanned many times.

    The number of dimensions is doubled until the last quarter is no stronger than a randomized
    baseline, so that small topics get a dimension too. Logs a warning if ``max_dimensions`` or the
    precision limit of the fit is reached first.
    """
    word_edges = materialize(build_common_word_edges(postings), "links")
    random_edges = _randomize_edges(word_edges)
    n_dimensions = min(_INITIAL_DIMENSIONS, max_dimensions)
    while True:
        fits = [
            partial(embed_items, edges, n_dimensions)
            for edges in (word_edges, random_edges)
        ]
        fitted, baseline = run_concurrently(postings.sparkSession, *fits)
        # The first dimension reflects word frequency, which randomization does not change.
        if len(baseline.strengths) > 1:
            fitted = replace(
                fitted, noise=baseline.strengths[1] * baseline.scale / fitted.scale
            )
        elif 0 < len(fitted.strengths) < n_dimensions:
            logger.warning(
                "Subjects under %.2f of the greatest strength go unseen", fitted.noise
            )
        tail_strengths = fitted.strengths[3 * n_dimensions // 4 :]
        if len(tail_strengths) == 0 or tail_strengths[0] <= fitted.noise:
            break
        if n_dimensions == max_dimensions:
            logger.warning(
                "%d dimensions may be too few for these subjects", max_dimensions
            )
            break
        n_dimensions = min(2 * n_dimensions, max_dimensions)
    return fold_in_items(fitted, build_word_edges(postings))


def normalize_word_vectors(embedding: Embedding) -> DataFrame:
    """Return L2-normalized ``(word, vector)`` rows, with weak, noisy dimensions downweighted."""
    vector = col("vector")
    with_norms = (
        embedding.items.withColumn(
            "vector", elementwise_product(vector, vector_literal(embedding.strengths))
        )
        .withColumn("norm", sqrt(sum_elements(elementwise_product(vector, vector))))
        .filter(col("norm") > 0)
    )
    unit_vector = transform("vector", lambda value: (value / col("norm")).cast("float"))
    return with_norms.select(col("item").alias("word"), unit_vector.alias("vector"))


def find_related_words(
    unit_vectors: DataFrame, k: int = 5, only: DataFrame | None = None
) -> DataFrame:
    """Find each word's ``k`` approximate nearest neighbours by cosine similarity.

    Returns ``(word, place, related_word, similarity)`` for all words, or just those in ``only``.
    """
    queries = (
        unit_vectors if only is None else unit_vectors.join(only, "word", "left_semi")
    )
    matches = find_nearest_neighbours(
        queries.toDF("seeker", "vector"), unit_vectors.toDF("candidate", "vector"), k
    )
    return matches.select("seeker", "place", "candidate", "score").toDF(
        "word", "place", "related_word", "similarity"
    )


def expand_searches(
    searches: DataFrame, related: DataFrame, min_similarity: float = 0.9
) -> DataFrame:
    """Return ``(search_id, word, similarity)`` for related words not already in each query."""
    query_terms = tokenize_searches(searches).select("search_id", "word")
    return (
        lookup_join(
            query_terms, related.filter(col("similarity") >= min_similarity), "word"
        )
        .groupBy("search_id", col("related_word").alias("word"))
        .agg(F.max("similarity").alias("similarity"))
        .join(query_terms, ["search_id", "word"], "left_anti")
    )


def _randomize_edges(edges: DataFrame) -> DataFrame:
    """Randomly reassign edges to as many owners, keeping word weights but not topic structure."""
    n_owners = max(1, edges.select("owner").distinct().count())
    random_owner = pmod(xxhash64("owner", "item"), lit(n_owners)).cast("string")
    return edges.withColumn("owner", random_owner)
