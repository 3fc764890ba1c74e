"""TF-IDF keyword extraction per document and heavy-hitter detection across the corpus."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    log,
    spark_partition_id,
)

from tallyworks.functions.numbers import hash_bucket
from tallyworks.index.postings import word_counts
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize


def extract_keywords(postings: DataFrame, k: int = 5) -> DataFrame:
    """Return each document's top ``k`` words by TF-IDF ``weight``, excluding words in all documents.

    ``postings`` is scanned several times, so it should be a materialized table.
    """
    n_documents = postings.select("doc_id").distinct().count()
    candidate_words = (
        word_counts(postings)
        .select("word", "n_docs")
        .filter(col("n_docs") < n_documents)
    )
    weighted = postings.join(materialize(candidate_words, "words"), "word").withColumn(
        "weight", col("tf") * log(n_documents / col("n_docs"))
    )
    top_keywords = top_k_per_group(
        weighted, ["doc_id"], [F.round("weight", 9).desc(), "word"], k
    )
    return top_keywords.select("doc_id", "place", "word", "tf", "n_docs", "weight")


def find_frequent_words(
    word_occurrences: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Return ``(word, approx_tf, n_words)`` for words with relative frequency >= ``min_support``.

    Fixed-size frequent-item sketches are built in one pass, so the vocabulary is never shuffled.
    The estimation error is less than a quarter of the threshold: every word that meets the
    threshold is reported, and no word below half of it is.
    """
    # A sketch tracking m items has an error below 3.5 / m of the total occurrence count.
    n_tracked = math.ceil(14 / min_support)
    n_reported = math.ceil(2 / min_support)
    # Merge sketches in two stages so that no task receives a sketch from every input split.
    n_groups = get_shuffle_partitions(word_occurrences.sparkSession)
    sketches = word_occurrences.groupBy(
        hash_bucket(spark_partition_id(), n_groups)
    ).agg(
        call_function("approx_top_k_accumulate", col("word"), lit(n_tracked)).alias(
            "sketch"
        ),
        count("*").alias("n_words"),
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), lit(n_tracked))
    # Unlike a global aggregate, grouping by a constant returns no rows when there are no sketches.
    global_top_k = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_estimate", merged_sketch, lit(n_reported)).alias(
            "top"
        ),
        F.sum("n_words").alias("n_words"),
    )
    estimates = global_top_k.select(inline("top").alias("word", "approx_tf"), "n_words")
    return estimates.filter(col("approx_tf") >= 0.75 * min_support * col("n_words"))
