"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes one full table.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``pages (page_id, url, html)``
and ``embeddings (vec_id, embedding, label)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from tallyworks.llm.embeddings import find_near_duplicate_vectors
from tallyworks.llm.extraction import extract_main_text
from tallyworks.llm.language import fit_language_model, with_languages
from tallyworks.llm.mixing import assign_round_robin_weights, plan_mix
from tallyworks.llm.packing import pack_documents
from tallyworks.llm.simhash import find_near_duplicate_groups
from tallyworks.llm.substrings import remove_repeated_passages
from tallyworks.llm.suffixes import remove_repeated_bytes
from tallyworks.llm.texts import hex_digits, normalize_whitespace
from tallyworks.sources.datasets import dataset_path

SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table."""
    return spark.read.parquet(dataset_path(data_dir, name))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set excluded from language ID training."""
    return (crc32(doc_id.cast("string").cast("binary")) % 4).eqNullSafe(2)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return counts and the output's hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped = remove_repeated_passages(docs)
    digest = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 1.5x the corpus, capped at two epochs."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(col("doc_id"))
    predictions = with_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", hex_digits(col("fingerprint")))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and add its character count."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("bigint"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    return pack_documents(read_table(spark, data_dir, "documents"), keep_ids=False)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings; return counts and the output's hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped = remove_repeated_bytes(docs)
    n_spans = size("removed").cast("bigint").alias("n_spans")
    digest = sha2(coalesce("text", lit(b"")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's component and number of same-label neighbours at cosine >= 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
