"""Topic modelling: learn the topics of a corpus and each document's topic mixture.

Anchor words, which belong to a single topic, lie at the vertices of the convex hull of all word
vectors, and every other word is a convex combination of them (Arora, Ge and Moitra, 2012). Unlike
sampling or variational inference, this is insensitive to initialization and infers the topic count.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    get,
    greatest,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    try_divide,
    zip_with,
)

from tallyworks.functions.vectors import (
    elementwise_product,
    sum_elements,
    multiply_by_matrix,
    weighted_sum,
)
from tallyworks.index.semantics import (
    MAX_DIMENSIONS,
    embed_words,
    filter_common_words,
    build_word_edges,
)
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.operators.spectral import (
    OWNER_DAMPING,
    MIN_STRENGTH,
    Embedding,
    prepare_vector_links,
)
from tallyworks.sources.json_files import read_json, write_json
from tallyworks.workspace import materialize

WORDS_PER_LABEL = 5
# Noise can put a word just outside the simplex. Its negative coefficients are clamped to this.
_EPSILON = 1e-9


@dataclass(frozen=True)
class TopicModel:
    """Each topic's label and corpus-wide share, and a persisted ``(item, leanings)`` row per word.

    ``leanings`` holds topic affinities: how far the word's share of each topic exceeds the average.
    """

    labels: list[str]
    shares: list[float]
    words: DataFrame

    @classmethod
    def train(
        cls, postings: DataFrame, folder: str, max_dimensions: int = MAX_DIMENSIONS
    ) -> "TopicModel":
        """Train a topic model on all words in the postings and save it to a new directory."""
        embedding = embed_words(postings, max_dimensions)
        n_topics = _count_topics(embedding, postings)
        if n_topics == 0:
            labels = [""]
            shares = [1.0]
            mixtures = _compute_topic_mixtures(embedding.items, np.zeros((0, 1)))
        else:
            unmixing_matrix = np.linalg.pinv(
                _find_simplex_vertices(embedding.items, n_topics)
            )
            mixtures = materialize(
                _compute_topic_mixtures(embedding.items, unmixing_matrix), "blends"
            )
            labels, shares = _summarize_topics(mixtures, n_topics)

        spark = postings.sparkSession
        mixtures.select(
            "item", _excess_topic_shares(shares).alias("leanings")
        ).write.parquet(f"{folder}/words")
        write_json(spark, {"labels": labels, "shares": shares}, f"{folder}/model.json")
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TopicModel":
        """Load a model saved by :meth:`train`."""
        words = spark.read.parquet(f"{folder}/words")
        return cls(**read_json(spark, f"{folder}/model.json"), words=words)

    def mixes(self, postings: DataFrame) -> DataFrame:
        """Return ``(doc_id, topic, share, topic_words)`` for every document and topic.

        A document's shares sum to 1. Documents with no informative words get the corpus-wide shares.
        """
        n_topics = len(self.labels)
        with prepare_vector_links(
            build_word_edges(postings), self.words, n_topics
        ) as graph:
            by_document = graph.by_owner(graph.with_items(self.words, "left"))
            affinities = by_document.agg(
                weighted_sum("leanings", n_topics).alias("leanings")
            )
            affinities = materialize(affinities, "leanings")
        doc_topics = (
            affinities.withColumnRenamed("owner", "doc_id")
            .withColumn("total", sum_elements(col("leanings")))
            .select("doc_id", "total", posexplode("leanings").alias("topic", "leaning"))
        )
        share = coalesce(try_divide("leaning", "total"), get(lit(self.shares), "topic"))
        label = get(lit(self.labels), "topic")
        return doc_topics.select(
            "doc_id", "topic", share.alias("share"), label.alias("topic_words")
        )


def _count_topics(embedding: Embedding, postings: DataFrame) -> int:
    """Count the dimensions above the noise floor, plus those up to the largest later spectral gap.

    An earlier gap only separates large topics from small ones. The first dimension reflects only
    word frequency, so the gap after it is ignored too.
    """
    if len(embedding.strengths) < 2:
        return len(embedding.strengths)
    is_significant = _compute_robust_strengths(embedding, postings) > embedding.noise
    n_significant = 1 + int(np.flatnonzero(is_significant).max(initial=1))
    spectrum = np.append(embedding.strengths, MIN_STRENGTH)[
        n_significant - 1 : embedding.n_sought
    ]
    return n_significant + (
        int(np.argmax(spectrum[:-1] / spectrum[1:])) if len(spectrum) > 1 else 0
    )


def _compute_robust_strengths(embedding: Embedding, postings: DataFrame) -> np.ndarray:
    """Compute each strength without its top document, as one long document is not a topic."""
    n_dimensions = len(embedding.strengths)
    contribution = col("sum") ** 2 / col("mass")
    sums = weighted_sum("vector", n_dimensions).alias("sums")
    vectors = filter_common_words(embedding.items.select("item", "vector"), postings)
    with prepare_vector_links(
        build_word_edges(postings), vectors, n_dimensions
    ) as graph:
        documents = (
            graph.by_owner(graph.with_items(vectors))
            .agg((F.sum("weight") + OWNER_DAMPING).alias("mass"), sums)
            .select("mass", posexplode("sums").alias("place", "sum"))
        )
        max_shares = (
            documents.groupBy("place")
            .agg(F.max(contribution) / F.sum(contribution))
            .collect()
        )
    return embedding.strengths * np.sqrt([1 - share for _, share in sorted(max_shares)])


def _find_simplex_vertices(word_vectors: DataFrame, n_topics: int) -> np.ndarray:
    """Greedily select the vector farthest from the span of those already selected."""
    vertices = np.zeros((0, n_topics))
    for _ in range(n_topics):
        null_space = (
            np.linalg.svd(vertices)[2][len(vertices) :].T
            if len(vertices)
            else np.eye(n_topics)
        )
        residuals = word_vectors.withColumn(
            "rest", multiply_by_matrix(col("vector"), null_space)
        )
        squared_distance = sum_elements(transform("rest", lambda x: x * x))
        (farthest,) = residuals.agg(
            max_by("vector", struct(squared_distance, "item"))
        ).first()
        vertices = np.vstack([vertices, farthest[:n_topics]])
    return vertices


def _compute_topic_mixtures(
    word_vectors: DataFrame, unmixing_matrix: np.ndarray
) -> DataFrame:
    """Return ``(item, degree, blend)``: each word as a convex combination of the vertices."""
    coefficients = multiply_by_matrix(col("vector"), unmixing_matrix)
    clamped = word_vectors.withColumn(
        "parts", transform(coefficients, lambda x: greatest(x, lit(_EPSILON)))
    )
    scale = array_repeat(1 / sum_elements(col("parts")), unmixing_matrix.shape[1])
    return clamped.select(
        "item", "degree", elementwise_product(col("parts"), scale).alias("blend")
    )


def _summarize_topics(
    mixtures: DataFrame, n_topics: int
) -> tuple[list[str], list[float]]:
    """Return each topic's most representative words and its share of the corpus."""
    weighted = mixtures.withColumn("weight", col("degree"))
    (topic_weights,) = weighted.agg(weighted_sum("blend", n_topics)).first()
    shares = [weight / sum(topic_weights) for weight in topic_weights]
    affinities = mixtures.select(
        "*", posexplode(_excess_topic_shares(shares)).alias("topic", "leaning")
    )
    order_by = [(col("degree") * col("leaning") ** 2).desc(), "item"]
    top_words = top_k_per_group(
        affinities.drop("blend"), ["topic"], order_by, WORDS_PER_LABEL
    )
    rows = sorted(top_words.select("topic", "place", "item").collect())
    return [
        " ".join(r.item for r in rows if r.topic == topic) for topic in range(n_topics)
    ], shares


def _excess_topic_shares(shares: list[float]) -> Column:
    return zip_with(
        "blend", lit(shares), lambda share, mean: greatest(share - mean, lit(0.0))
    )
