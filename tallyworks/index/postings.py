"""Build postings in a scalable long format, and the tables derived from them."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    zeroifnull,
)

from tallyworks.functions.text import unicode_lower, tokenize_words, words
from tallyworks.index.tokens import explode_words, filter_visible_files
from tallyworks.operators.ordered import (
    RunningAggregate,
    collect_in_order,
    with_preceding,
)
from tallyworks.operators.placement import repartition_by_keys
from tallyworks.operators.pruning import empty_dataframe
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize

POSTING_SCHEMA = "word string, doc_id string, tf bigint"

# Documents above this size are aggregated across multiple tasks.
LARGE_DOCUMENT_BYTES = 1_000_000

_BYTES_PER_WORD = 6


def term_frequencies(word_occurrences: DataFrame) -> DataFrame:
    """Aggregate ``(doc_id, word)`` occurrences into ``(word, doc_id, tf)`` postings."""
    return word_occurrences.groupBy("word", "doc_id").agg(count("*").alias("tf"))


def repartition_by_document(documents: DataFrame, text: str) -> DataFrame:
    """Repartition by ``doc_id`` so that counting words needs no further shuffle.

    Shuffling raw text takes much less space and time than shuffling its postings.
    """
    (n_bytes,) = documents.agg(zeroifnull(F.sum(octet_length(text)))).first()
    return repartition_by_keys(documents, n_bytes // _BYTES_PER_WORD, "doc_id")


def file_postings(
    files: DataFrame, tokenize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build postings from ``(path, content)`` files, using ``tokenize`` to get word occurrences.

    Each task gets a fixed amount of text, so its aggregation state does not grow with the corpus.
    A regular document is aggregated in one task, without shuffling its postings. The files of a
    large document, such as all files named ``index.html``, are distributed across tasks.
    """
    sized_files = filter_visible_files(files).withColumn(
        "n_bytes", octet_length("content")
    )
    texts = materialize(sized_files, "texts")
    sizes = texts.groupBy("doc_id").agg(F.sum("n_bytes").alias("n_bytes"))
    large_docs = materialize(
        sizes.filter(col("n_bytes") > LARGE_DOCUMENT_BYTES), "large-documents"
    )
    (total_bytes,) = texts.agg(zeroifnull(F.sum("n_bytes"))).first()
    (large_bytes,) = large_docs.agg(zeroifnull(F.sum("n_bytes"))).first()

    def count_terms(df: DataFrame, n_bytes: int, key: str) -> DataFrame:
        # Double the estimate: the same task holds both the partial and the final aggregates.
        return term_frequencies(
            tokenize(repartition_by_keys(df, 2 * n_bytes // _BYTES_PER_WORD, key))
        )

    if not large_bytes:
        return count_terms(texts, total_bytes, "doc_id")
    regular = count_terms(
        texts.join(large_docs, "doc_id", "left_anti"),
        total_bytes - large_bytes,
        "doc_id",
    )
    return regular.union(
        count_terms(texts.join(large_docs, "doc_id", "left_semi"), large_bytes, "path")
    )


def word_counts(postings: DataFrame) -> DataFrame:
    """Return ``(word, total_tf, n_docs)``: each word's total term and document frequencies."""
    return postings.groupBy("word").agg(
        F.sum("tf").alias("total_tf"), count("*").alias("n_docs")
    )


def union_postings(spark: SparkSession, corpora: Mapping[str, DataFrame]) -> DataFrame:
    """Union any number of posting sets, each tagged with its ``corpus``, without merging rows."""
    tagged = [
        postings.select(lit(corpus).alias("corpus"), "word", "doc_id", "tf")
        for corpus, postings in corpora.items()
    ]
    empty_df = empty_dataframe(spark, f"corpus string, {POSTING_SCHEMA}")
    return reduce(DataFrame.unionByName, tagged, empty_df)


def build_posting_lists(postings: DataFrame, *, paged: bool = False) -> DataFrame:
    """Return ``(word, n_docs, total_tf, postings)``, with each list sorted bytewise by ``doc_id``.

    With ``paged``, a high-frequency word spans several rows, each with the counts for its own page.
    """
    materialized = materialize(postings, "postings")
    posting_lists = collect_in_order(
        materialized, ["word"], ["doc_id", "tf"], "postings", paged=paged
    )
    total_tf = aggregate(
        "postings.tf", lit(0).cast("bigint"), lambda total, tf: total + tf
    )
    return posting_lists.select(
        "word",
        size("postings").cast("bigint").alias("n_docs"),
        total_tf.alias("total_tf"),
        "postings",
    )


def count_normalized_terms(files: DataFrame) -> DataFrame:
    """Return ``(term, doc_id, tf, n_forms)`` for lowercased runs of letters, marks and numbers.

    ``n_forms`` counts the term's distinct surface forms in the document. Accents are preserved.
    """
    forms = term_frequencies(
        explode_words(filter_visible_files(files), tokenize_words(col("content")))
    )
    return forms.groupBy(unicode_lower(col("word")).alias("term"), "doc_id").agg(
        F.sum("tf").alias("tf"), count("*").alias("n_forms")
    )


def word_positions(files: DataFrame) -> DataFrame:
    """Return ``(word, path, tf, positions)``, with zero-based word positions across each file.

    A position list is bounded by the length of its file, which already fits in a single value.
    Files are shuffled instead of their positions, which take several times the space.
    """
    indexed_words = posexplode(words(col("content"))).alias("position", "word")
    repartitioned = filter_visible_files(files).repartition(
        get_shuffle_partitions(files.sparkSession), "path"
    )
    tokens = repartitioned.select("path", indexed_words)
    positions = sort_array(collect_list(col("position").cast("bigint")))
    return tokens.groupBy("word", "path").agg(
        count("*").alias("tf"), positions.alias("positions")
    )


def build_vocabulary(postings: DataFrame) -> DataFrame:
    """Rank all words by frequency, with their cumulative share of occurrences as ``coverage``."""
    counts = materialize(word_counts(postings), "words")
    ranked = with_preceding(
        counts,
        [],
        [desc("total_tf"), "word"],
        words_before=RunningAggregate(F.sum, lit(1)),
        tf_before=RunningAggregate(F.sum, col("total_tf")),
    )
    cumulative_tf = zeroifnull("tf_before") + col("total_tf")
    return ranked.select(
        *counts.columns,
        (zeroifnull("words_before") + 1).alias("word_rank"),
        (cumulative_tf / counts.agg(F.sum("total_tf")).scalar()).alias("coverage"),
    )
