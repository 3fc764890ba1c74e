"""Query autocompletion and spelling correction from a ``(word, n_docs)`` vocabulary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
)

from tallyworks.index.search import tokenize_searches
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import top_k_per_group


def build_prefix_completions(
    vocabulary: DataFrame, max_prefix_length: int = 4, k: int = 5
) -> DataFrame:
    """Return the top ``k`` words by ``n_docs`` per prefix, up to ``max_prefix_length`` code points."""
    prefix_length = _explode_range(
        lit(1), least(F.length("word"), lit(max_prefix_length))
    )
    prefixes = vocabulary.withColumn("typed", prefix_length).withColumn(
        "prefix", left("word", "typed")
    )
    completions = top_k_per_group(prefixes, ["prefix"], [desc("n_docs"), "word"], k)
    return completions.select("prefix", "place", "word", "n_docs")


def correct_spelling(
    vocabulary: DataFrame, searches: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest word within ``max_edits``, if any, for each out-of-vocabulary query term.

    Ties are broken by highest document frequency, then by byte order.
    """
    known_words = vocabulary.select("word", "n_docs")
    unknown_words = tokenize_searches(searches).join(known_words, "word", "left_anti")
    best_match = F.min(
        struct("distance", (-col("n_docs")).alias("rarity"), "suggestion", "n_docs")
    )
    corrections = (
        find_fuzzy_matches(
            unknown_words.select("word").distinct(), known_words, max_edits
        )
        .groupBy("word")
        .agg(best_match.alias("best"))
    )
    return lookup_join(unknown_words, corrections, "word", "left").select(
        "search_id", "word", "best.suggestion", "best.distance", "best.n_docs"
    )


def find_fuzzy_matches(
    query_terms: DataFrame, vocabulary: DataFrame, max_edits: int
) -> DataFrame:
    """Return every vocabulary row, as ``suggestion``, within ``max_edits`` of a query ``word``.

    A word split into ``max_edits + 1`` segments keeps at least one intact, shifted by at most
    ``max_edits`` positions (Li, Deng, Wang and Feng, "Pass-Join", 2011). An equi-join on segments
    therefore finds all matches, using a few rows per word regardless of its length. The result may
    contain duplicate pairs.
    """
    n_segments = max_edits + 1
    length = col("length")
    segment_index = col("piece_no")
    shift = col("shift")
    segment_indices = _explode_range(lit(0), lit(max_edits))
    start = floor(length * segment_index / n_segments).cast("int")
    width = floor(length * (segment_index + 1) / n_segments).cast("int") - start

    segments = (
        vocabulary.withColumnRenamed("word", "suggestion")
        .withColumn("length", F.length("suggestion"))
        .withColumn("piece_no", segment_indices)
        .withColumn("piece", substr("suggestion", start + 1, width))
    )
    term_length = F.length("word")
    min_edits = F.abs(shift) + F.abs(term_length - length - shift)
    probes = (
        query_terms.withColumn(
            "length", _explode_range(term_length - max_edits, term_length + max_edits)
        )
        .withColumn("piece_no", segment_indices)
        .withColumn("shift", _explode_range(lit(-max_edits), lit(max_edits)))
        .filter((length > 0) & (start + shift >= 0) & (min_edits <= max_edits))
        .select(
            "word",
            length,
            segment_index,
            substr("word", start + shift + 1, width).alias("piece"),
        )
        .distinct()
    )
    return (
        lookup_join(segments, probes, ["length", "piece_no", "piece"])
        .drop("length", "piece_no", "piece")
        .withColumn("distance", levenshtein("word", "suggestion", max_edits))
        .filter(col("distance") >= 0)
    )


def _explode_range(first: Column, last: Column) -> Column:
    return explode(sequence(first, last))
