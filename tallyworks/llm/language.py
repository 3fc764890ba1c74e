"""Language identification by kernel ridge regression over a string kernel.

The kernel is the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, EMNLP 2014): the
number of distinct character n-grams, of all lengths up to four, that two texts share, normalised to
a cosine. N-grams are feature-hashed into slots, so a batch of texts is a binary matrix. Each
language is fitted one-vs-rest in the span of a few landmark texts (the Nystroem method).

Presence features are less informative for long texts, so texts are split into segments. A text's
score is the length-weighted mean of all its segment scores. Prediction needs no shuffle.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    pmod,
    size,
    substring,
    xxhash64,
)

from tallyworks.llm.arrays import sizes_to_offsets
from tallyworks.llm.memory import release_freed_memory
from tallyworks.operators.placement import group_round_robin
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.workspace import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.3

_MAX_NGRAM_LENGTH = 4
_SLOT_BITS = 15
_SEGMENT_CHARS = 2_048
_SEGMENTS_PER_BATCH = 32
_TRAINING_PARTS = 8
_RIDGE_PENALTY = 0.05
# Each training text is augmented with an excerpt of one of these lengths to cover short inputs.
_EXCERPT_CHARS = (12, 24, 48, 96, 192)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one weight per n-gram slot and language.

    Scores are ``presence @ weights``, where ``weights = landmarks.T @ coefficients``.
    """

    languages: Sequence[str]
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` in [0, 1]. Ties go to the first language.

        Mixed or unknown languages score low. Null texts and texts without letters return ``und``
        with score 0, as does every text if the model has no languages.
        """

        def predict(texts: pa.Array) -> pa.Array:
            labels = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            if self.languages:
                outputs, has_letter = self._regress(texts)
                scores = outputs.max(axis=1) / outputs.sum(axis=1).clip(1)
                labels[has_letter] = np.array(self.languages, object)[
                    outputs[has_letter].argmax(1)
                ]
            fields = [pa.array(labels, pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return arrow_udf(predict, "lang_pred string, score double")(text.cast("binary"))

    def _regress(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        outputs = np.zeros((len(texts), len(self.languages)))
        has_letter = np.zeros(len(texts), bool)
        weighted_segments = (
            (row_index, len(segment) / len(text), segment)
            for row_index, text in enumerate(map(_decode, texts))
            for segment in _split_segments(text)
        )
        for batch in batched(weighted_segments, _SEGMENTS_PER_BATCH):
            row_indices, segment_weights, segments = map(list, zip(*batch, strict=True))
            scores = compute_ngram_features(segments) @ self.weights
            np.add.at(outputs, row_indices, scores * np.array(segment_weights)[:, None])
            has_letter[row_indices] = True
        return outputs.clip(0), has_letter


def fit_language_model(
    labelled: DataFrame, texts_per_language: int = 1_000, n_landmarks: int = 512
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    At most ``texts_per_language`` texts per language are sampled by a hash of id and text, to keep
    the classes roughly balanced. Tasks accumulate the normal equations; only those sums and the
    landmarks (one segment each) are collected to the driver. The model takes 128 kB per language.
    """
    sample = materialize(
        _sample_training_texts(labelled, texts_per_language), "language-sample"
    )
    distinct_langs = sample.filter(col("place") == 1).select("lang")
    languages = sorted(row.lang for row in distinct_langs.collect())
    if not languages:
        return LanguageModel([], np.zeros((2**_SLOT_BITS, 0), np.float32))
    lengths = array(*map(lit, (_SEGMENT_CHARS, *_EXCERPT_CHARS[2:])))
    landmark = substring(
        "text", lit(1), get(lengths, (col("place") - 1) % size(lengths))
    )
    prefixes = sample.select("place", "lang", landmark.cast("binary").alias("text"))
    prefixes = (
        prefixes.orderBy("place", "lang")
        .limit(max(n_landmarks, len(languages)))
        .toArrow()
    )
    landmarks = [_decode(text) for text in prefixes["text"]]

    partial_sums = group_round_robin(
        sample, col("place") % _TRAINING_PARTS
    ).applyInArrow(
        lambda table: _normal_equations(table, landmarks, languages),
        "part int, sums binary",
    )
    sums = sum(
        np.frombuffer(partial.sums) for partial in sorted(partial_sums.collect())
    )
    gram, moments = np.hsplit(sums.reshape(len(landmarks), -1), [len(landmarks)])
    basis = compute_ngram_features(landmarks)
    # Diagonal jitter keeps the system non-singular when there are duplicate landmarks.
    penalty = _RIDGE_PENALTY * (basis @ basis.T) + 1e-4 * np.eye(len(landmarks))
    coefficients = np.linalg.solve(gram + penalty, moments)
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, predicted from ``text`` only."""
    prediction = model.predict(col("text"))
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows whose predicted language scores at least ``min_score``, adding no columns.

    If the model has no languages to score against, only texts without letters are dropped.
    """
    if not model.languages or min_score <= 0:
        return docs.filter(_has_letter(col("text")))
    return docs.filter(model.predict(col("text"))["score"] >= min_score)


def compute_ngram_features(texts: Sequence[str]) -> np.ndarray:
    """Return an L2-normalised n-gram presence vector per text, so dot products give the kernel."""
    padded = [f" {text.lower()} " for text in texts]
    offsets = sizes_to_offsets([len(text) for text in padded]).tolist()
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ngram_hashes = np.ones(len(code_points) + 1, np.uint32)
    slots = []
    for shift in range(_MAX_NGRAM_LENGTH):
        # Fibonacci hashing: the multiplier is about 2^32 divided by the golden ratio.
        ngram_hashes = (ngram_hashes[:-1] ^ code_points[shift:]) * np.uint32(0x9E3779B1)
        slots.append(ngram_hashes >> (32 - _SLOT_BITS))

    features = np.zeros((len(texts), 2**_SLOT_BITS), np.float32)
    for row, start, stop in zip(features, offsets, offsets[1:], strict=False):
        text_slots = [
            ids[start : max(start, stop - shift)] for shift, ids in enumerate(slots)
        ]
        active_slots = np.concatenate(text_slots, dtype=np.intp)
        seen = np.zeros(len(row), bool)
        seen[active_slots] = True
        row[active_slots] = np.count_nonzero(seen) ** -0.5
    return features


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_training_texts(labelled: DataFrame, n_texts: int) -> DataFrame:
    """Sample ``(lang, text, place)`` per language, prefiltering by hash to reduce the shuffle."""
    valid_docs = labelled.filter(col("lang").isNotNull() & _has_letter(col("text")))
    df = valid_docs.select("lang", "text", xxhash64("doc_id", "text").alias("lot"))
    stride = greatest(floor(count("*") / (1.25 * n_texts)), lit(1)).alias("stride")
    rates = materialize(
        df.groupBy("lang").agg(stride, F.min("lot").alias("least")), "languages"
    )
    is_sampled = pmod("lot", "stride") == pmod("least", "stride")
    candidates = df.join(rates, "lang").filter(is_sampled)
    return top_k_per_group(candidates, ["lang"], ["lot"], n_texts).select(
        "lang", "text", "place"
    )


def _normal_equations(
    table: pa.Table, landmarks: list[str], languages: list[str]
) -> pa.Table:
    """Compute weighted ``K.T @ [K, Y]`` for example-landmark kernel ``K`` and one-hot ``Y``."""
    release_freed_memory()
    basis = compute_ngram_features(landmarks).T
    one_hot = np.eye(len(languages))
    sums = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    table = table.sort_by([("place", "ascending"), ("lang", "ascending")])
    labels = map(languages.index, table["lang"].to_pylist())
    texts = map(_decode, table["text"].cast(pa.binary()))
    for batch in batched(_generate_examples(labels, texts), 4 * _SEGMENTS_PER_BATCH):
        targets, sample_weights, segments = map(list, zip(*batch, strict=True))
        kernel = (compute_ngram_features(segments) @ basis).astype(np.float64)
        sums += (kernel.T * sample_weights) @ np.hstack([kernel, one_hot[targets]])
    return pa.table({"part": table["group"][:1], "sums": [sums.tobytes()]})


def _generate_examples(
    labels: Iterable[int], texts: Iterable[str]
) -> Iterator[tuple[int, float, str]]:
    """Yield ``(label, weight, text)`` for a text's segments (total weight 1) and excerpt (1)."""
    for label, text in zip(labels, texts, strict=True):
        for segment in _split_segments(text):
            yield label, len(segment) / len(text), segment
        start = text.rfind(" ", 0, len(text) // 2) + 1
        yield label, 1.0, text[
            start : start + _EXCERPT_CHARS[len(text) % len(_EXCERPT_CHARS)]
        ]


def _split_segments(text: str) -> Iterator[str]:
    """Split a text into segments of roughly equal length. Yield nothing if it has no letters."""
    if any(map(str.isalpha, text)):
        length = math.ceil(len(text) / math.ceil(len(text) / _SEGMENT_CHARS))
        yield from (
            text[start : start + length] for start in range(0, len(text), length)
        )


def _decode(text: pa.Scalar) -> str:
    return (text.as_py() or b"").decode(errors="replace")
