"""Source mixing to target weights by weighted sampling without replacement.

Each source first contributes as many full epochs as fit its target. To sample the remainder, every
document gets an exponential key divided by its quality weight (Efraimidis and Spirakis, 2006). The
source is sorted by key and cut off where the cumulative size reaches the budget. If that falls deep
inside a long document, it is replaced by the next documents that are short enough to fit.

Only keys and sizes are sorted, in even slices regardless of source skew. One row of cutoffs per
source is joined back to the documents, so texts are not shuffled unless there are too many sources
to broadcast.
"""

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.llm.texts import apply_text_udf, word_count
from tallyworks.operators.ordered import (
    RunningAggregate,
    number_rows,
    with_preceding,
    with_preceding_sliced,
)
from tallyworks.workspace import materialize

MIN_QUALITY = 1e-3
# Skip the search for replacement documents when a source is within this fraction of its target.
TARGET_TOLERANCE = 1e-3

_SYMBOLS = (string.punctuation + string.digits).encode()


def prose_quality_weight(text: Column) -> Column:
    """Return a weight in [0, 1] that halves for about every 8% of ASCII punctuation and digits."""

    def compute_weights(texts: list[bytes]) -> np.ndarray:
        prose_ratios = [
            len(text.translate(None, _SYMBOLS)) / max(1, len(text)) for text in texts
        ]
        return np.array(prose_ratios) ** 8

    return apply_text_udf(text, compute_weights, "double")


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``(source, weight)``, cycling weights over sources in code point order, null last."""
    sources = materialize(
        docs.select("source", lit(True).alias("all")).distinct(), "sources"
    )
    numbered = number_rows(sources, ["all"], [asc_nulls_last("source")], "place")
    weights = array(*[lit(float(weight)) for weight in weight_cycle])
    weight_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    return numbered.select("source", get(weights, weight_index).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.5,
    max_epochs: float = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's number of copies in a mix of ``scale`` times the total word count.

    ``weights`` has ``(source, weight)`` rows; see ``compute_source_targets``. Adds ``size`` (in
    words), ``source_size``, ``target`` (per source), ``copies`` and ``taken`` (``copies * size``).
    Documents are never split, so a source misses its target by at most half a document, and by
    less if shorter documents can replace a long one at the cutoff.

    Null is treated as a regular source. ``quality`` defaults to ``prose_quality_weight``; values
    that are null, NaN or below ``MIN_QUALITY`` are set to that minimum. The random draw depends
    only on ``seed``, id and text, so reruns are deterministic, ids may be null, and duplicate rows
    are sampled together as one document.
    """
    quality = (
        prose_quality_weight(col("text")) if quality is None else quality.cast("double")
    )
    doc_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    weight = greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))
    sampling_key = -log((doc_hash + 0.5) / 2**52) / weight
    size = word_count(col("text")).alias("size")
    keyed_docs = docs.select(
        struct("*").alias("row"), "source", size, sampling_key.alias("key")
    )
    draws = keyed_docs.groupBy("source", "key", "size").agg(
        F.sum("size").alias("words")
    )
    draws = materialize(draws, "draws")
    source_sizes = draws.groupBy("source").agg(F.sum("words").alias("source_size"))
    plans = _with_cutoffs(
        compute_source_targets(source_sizes, weights, scale, max_epochs), draws
    )

    is_replacement = _is_replacement_candidate() & (col("key") <= col("last_stand_in"))
    fills_gap = when(col("takes_cutoff"), col("key") == col("cutoff")).otherwise(
        is_replacement
    )
    is_sampled = coalesce((col("key") < col("cutoff")) | fills_gap, lit(False))
    copies = col("epochs") + is_sampled.cast("bigint")
    plan_columns = {name: col(name) for name in ("size", "source_size", "target")}
    row = col("row")
    for name, value in {
        **plan_columns,
        "copies": copies,
        "taken": copies * col("size"),
    }.items():
        row = row.withField(name, value)
    return _join_by_source(keyed_docs, plans).select(row.alias("row")).select("row.*")


def mix_sources(docs: DataFrame, weights: DataFrame, **plan_kwargs) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` from ``plan_mix``, preserving the schema."""
    quality = plan_kwargs.pop("quality", None)
    inputs = docs.select(
        "doc_id",
        "text",
        "source",
        (prose_quality_weight(col("text")) if quality is None else quality).alias(
            "quality"
        ),
        struct("*").alias("original"),
    )
    mix_plan = plan_mix(inputs, weights, quality=col("quality"), **plan_kwargs)
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return mix_plan.select("original", repeats).select("original.*")


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Allocate ``scale`` times the total size by weight, as ``(source, source_size, target)``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by
    weight. A source without a positive weight gets 0; multiple weights for a source are summed.

    This is water-filling: sources reach their caps in order of size / weight. Assuming all earlier
    sources are capped gives a lower bound on words per unit weight; the largest bound is exact.
    """
    positive_weights = weights.filter(col("weight") > 0)
    source_weights = positive_weights.groupBy("source").agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(_join_by_source(source_sizes, source_weights), "sources")
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    weight = col("weight")
    max_words = col("source_size") * float(max_epochs)
    running_totals = with_preceding(
        sources.filter(weight.isNotNull()).withColumn("all", lit(True)),
        ["all"],
        [max_words / weight, "source"],
        full_words=RunningAggregate(F.sum, max_words),
        full_weight=RunningAggregate(F.sum, weight),
    ).fillna(0, ["full_words", "full_weight"])
    remaining_words = scale * (total_words or 0) - col("full_words")
    lower_bound = try_divide(remaining_words, (total_weight or 0) - col("full_weight"))
    words_per_weight = running_totals.agg(F.max(lower_bound)).first()[0] or 0.0
    target = least(max_words, coalesce(weight, lit(0)) * words_per_weight)
    return sources.select(
        "source", "source_size", target.cast("double").alias("target")
    )


def _with_cutoffs(targets: DataFrame, draws: DataFrame) -> DataFrame:
    """Add each source's number of full ``epochs`` and the cutoffs for its final partial epoch.

    The budget ends ``gap`` words into the document with key ``cutoff``. The source includes either
    that document (``takes_cutoff``) or the replacements with keys up to ``last_stand_in``,
    whichever is closer to the target.
    """
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumn("epochs", epochs)
    budget = col("target") - col("epochs") * col("source_size")
    gap, words = col("gap"), col("words")
    cutoffs = (
        _join_by_source(_with_preceding_word_count(draws), targets)
        .withColumn("gap", budget - col("before"))
        .filter((gap > 0) & (gap <= words))
        .withColumn("excess", words - gap)
        .withColumn("is_far", least(gap, "excess") > TARGET_TOLERANCE * col("target"))
        .select("source", col("key").alias("cutoff"), "gap", "excess", "is_far")
    )
    cutoffs = materialize(cutoffs, "borders")
    candidates = _join_by_source(draws, cutoffs.filter("is_far")).filter(
        _is_replacement_candidate()
    )
    replacements = (
        _with_preceding_word_count(candidates)
        .filter(col("before") + words / 2 < gap)
        .groupBy("source")
        .agg(F.max("key").alias("last_stand_in"), F.sum(words).alias("filled"))
    )
    takes_cutoff = col("excess") < F.abs(gap - zeroifnull("filled"))
    plans = _join_by_source(_join_by_source(targets, cutoffs), replacements)
    return materialize(plans.withColumn("takes_cutoff", takes_cutoff), "cutoffs")


def _with_preceding_word_count(draws: DataFrame) -> DataFrame:
    running_totals = with_preceding_sliced(
        draws, ["source"], ["key"], before=RunningAggregate(F.sum, col("words"))
    )
    return running_totals.fillna({"before": 0})


def _is_replacement_candidate() -> Column:
    return (col("key") > col("cutoff")) & (col("size") <= col("gap"))


def _join_by_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    """Null-safe left join on ``source``. Broadcasting and skew handling are left to Spark."""
    join_condition = col("source").eqNullSafe(col("listed"))
    lookup = per_source.withColumnRenamed("source", "listed")
    return df.join(lookup, join_condition, "left").drop("listed")
