"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the input columns, including extra ones. Empty input produces empty output;
for null and duplicate handling, see each stage and its operator in ``tallyworks.llm``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tallyworks.llm.jobs import SOURCE_WEIGHTS, read_table
from tallyworks.llm.language import drop_unidentified, fit_language_model
from tallyworks.llm.mixing import assign_round_robin_weights, mix_sources
from tallyworks.llm.packing import pack_documents
from tallyworks.llm.simhash import drop_near_duplicates
from tallyworks.llm.substrings import remove_repeated_passages
from tallyworks.session import build_session
from tallyworks.sources.storage import require_path_absent
from tallyworks.workspace import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id per cluster linked by Hamming distance <= 3."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, dropping rows that lose every word.

    ``n_chars`` is recomputed for modified texts. All other rows are unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduped_df = remove_repeated_passages(nested_df)
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(~is_modified | (col("n_removed") < col("n_words")))
    return filtered_df.select(row.alias("row")).select("row.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each row up to twice, splitting a budget of 150% of input words by source weight."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position, token ids and checksum of each document chunk, including duplicates."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    require_path_absent(spark, args.output)
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
