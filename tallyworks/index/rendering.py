"""Serialize the inverted index as text, one line per word, and parse it back.

The line format is ``"word":{(doc,2), (other,1)}`` with frequencies, else ``"word":{doc, other}``.
Nothing is escaped. Documents are sorted bytewise by id, so 10 precedes 2.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    every,
    forall,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from tallyworks.functions.numbers import parse_digits
from tallyworks.index.postings import file_postings, term_frequencies
from tallyworks.index.tokens import tokenize_lines, whole_file_words
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordered import (
    RunningAggregate,
    collect_pages,
    with_preceding_sliced,
)
from tallyworks.operators.pruning import evaluate_once
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.quarantine import quarantine_or_fail
from tallyworks.sources.storage import Location, require_path_absent
from tallyworks.sources.text import write_lines
from tallyworks.sources.tree import read_file_lines, read_whole_files
from tallyworks.workspace import materialize

# Name prefix of the files that hold the lines of high-frequency words.
_LONG_LINE_FILE_PREFIX = "part-long-"
_POSTING_SEPARATOR = "), ("
# Matches a separator not preceded by a count of up to 18 digits (which always fits in 64 bits).
_SUSPECT_SEPARATOR_PATTERN = r"\), \((?<!,[0-9]{1,18}\), \()"


def format_posting(doc_id: Column, tf: Column) -> Column:
    """Format a posting as ``(doc_id,tf)``."""
    return concat(lit("("), doc_id, lit(","), tf.cast("string"), lit(")"))


def concat_postings(
    postings: DataFrame, *, frequencies: bool = True, paged: bool = False
) -> DataFrame:
    """Return ``(word, n_docs, entries)``, where ``entries`` is the text between a line's braces."""
    return _combine_pages(
        *_render_pages(materialize(postings, "postings"), frequencies), paged
    )


def render_index(
    postings: DataFrame, *, frequencies: bool = True, paged: bool = False
) -> DataFrame:
    """Return ``(word, n_docs, line)`` for each word.

    Spark cannot hold a line larger than 2 GB. If the most frequent words would exceed that limit,
    use ``paged`` to split them across several lines, which :func:`read_index` reads as if one.
    """
    return _format_lines(
        concat_postings(postings, frequencies=frequencies, paged=paged)
    )


def write_index(
    postings: DataFrame, output: str, *, frequencies: bool = True, paged: bool = False
) -> DataFrame:
    """Write the lines of :func:`render_index` to a new directory and return its rows.

    Output lines can be any length: a high-frequency word's pages are rendered in parallel and
    streamed to its file in order. Postings are grouped by word once, for both files and result.

    ``postings`` is scanned with separate filters for a few documents, regular words and any
    high-frequency words. Materialize it first if Spark cannot push these below its expensive steps.
    """
    require_path_absent(postings.sparkSession, output)
    unpaged, pages = _render_pages(postings, frequencies)
    unpaged = materialize(unpaged, "lines")
    pages = None if pages is None else materialize(pages, "pages")
    lines = _format_lines(_combine_pages(unpaged, pages, paged))
    write_lines(lines if paged else _format_lines(unpaged), output)
    if pages is not None and not paged:
        _stream_long_lines(pages, output)
    return lines


def index_folder(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    whole_files: bool = False,
    frequencies: bool = True,
    drop_empty: bool = False,
    path_ids: bool = False,
    paged: bool = False,
) -> DataFrame:
    """Index a directory tree, file or glob pattern and write the result with :func:`write_index`.

    Files are read line by line, so they can be any size. ``whole_files`` reads each as one record
    instead, which suits many small files. ``drop_empty`` filters out empty tokens, and
    ``path_ids`` treats each file as a separate document, identified by its full relative path.
    """
    require_path_absent(spark, output)
    texts = (
        read_whole_files(spark, source)
        if whole_files
        else read_file_lines(spark, source)
    )
    if path_ids:
        texts = texts.withColumn("doc_id", col("path"))

    def tokenize(df: DataFrame) -> DataFrame:
        tokens = whole_file_words(df) if whole_files else tokenize_lines(df)
        return tokens.filter(col("word") != "") if drop_empty else tokens

    postings = (
        file_postings(texts, tokenize)
        if whole_files
        else term_frequencies(tokenize(texts))
    )
    # Filters cannot prune the input files, so materialize the postings to avoid rereading them.
    materialized = materialize(postings, "postings")
    return write_index(materialized, output, frequencies=frequencies, paged=paged)


def is_parseable_id(doc_id: Column) -> Column:
    """Check whether a document id can be parsed unambiguously from an index line."""
    return ~doc_id.rlike(r"[{\n\r]|\), \(")


def read_index(
    spark: SparkSession, folder: str, quarantine: str | None = None
) -> DataFrame:
    """Parse ``(word, doc_id, tf, slot)`` from lines with frequencies; ``slot`` is one-based.

    Words may contain any character, as the postings start at a line's last ``{``. Ids must satisfy
    :func:`is_parseable_id`. Malformed lines go to ``quarantine``, or raise an error if it is unset.

    Lines streamed by :func:`write_index` can be any length, because they are read in parallel with
    one posting per record. If such a line is malformed, it is quarantined as those fragments.
    """
    is_long = col("_metadata.file_name").startswith(_LONG_LINE_FILE_PREFIX)
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    postings, rejected = _parse_lines(lines.filter(~is_long).toDF("line"))
    records = spark.read.text(
        folder,
        lineSep=_POSTING_SEPARATOR,
        recursiveFileLookup=True,
        pathGlobFilter=f"{_LONG_LINE_FILE_PREFIX}*",
    )
    if records.inputFiles():
        long_line_postings, rejected_fragments = _parse_fragments(
            _split_line_fragments(records)
        )
        postings = postings.union(long_line_postings)
        rejected = rejected.union(rejected_fragments)
    quarantine_or_fail(
        rejected.withColumn("reason", lit("not_an_index_line")), quarantine
    )
    return postings


def _parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the postings parsed from valid lines, and the malformed lines.

    Postings are validated individually only if a regex pre-check flags the line as suspect.
    """
    line, entries = col("line"), col("entries")
    head = left(line, F.length(line) - F.length("tail"))
    parsed = evaluate_once(
        lines.withColumn("tail", substring_index(line, "{", -1)),
        word=_extract_between(head, '"', '":{'),
        entries=_extract_between(col("tail"), "(", ")}"),
    )
    raw_postings = split(entries, re.escape(_POSTING_SEPARATOR))
    is_suspect = concat(entries, lit(_POSTING_SEPARATOR)).rlike(
        _SUSPECT_SEPARATOR_PATTERN
    )
    has_counts = ~is_suspect | forall(
        raw_postings, lambda p: _parse_posting(p)["tf"].isNotNull()
    )
    is_valid = col("word").isNotNull() & entries.isNotNull() & has_counts
    postings = parsed.filter(is_valid).select(
        "word", posexplode(raw_postings).alias("place", "entry")
    )
    postings = postings.withColumn("entry", _parse_posting(col("entry")))
    slot = (col("place") + 1).cast("bigint").alias("slot")
    return postings.select("word", "entry.*", slot), parsed.filter(~is_valid).select(
        "line"
    )


def _split_line_fragments(records: DataFrame) -> DataFrame:
    """Split records on line feeds, giving each ``piece`` a line number and index in its file."""
    fragments = records.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        posexplode(split("value", r"\n(?!\z)")).alias("place", "piece"),
    ).withColumn("arrival", monotonically_increasing_id())
    is_line_start = (col("place") > 0).cast("bigint")
    numbered = with_preceding_sliced(
        fragments,
        ["file"],
        ["split", "arrival"],
        line_number=RunningAggregate(F.sum, is_line_start),
        number=RunningAggregate(F.sum, lit(1)),
    )
    return numbered.select(
        "file",
        (zeroifnull("line_number") + is_line_start).alias("line_number"),
        zeroifnull("number").alias("number"),
        regexp_replace("piece", r"\n\z", "").alias("piece"),
    )


def _parse_fragments(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the postings of valid lines and fragments of malformed ones, without reassembly."""
    line_keys = ["file", "line_number"]
    fragment = col("piece")
    index = col("number")
    fragments = materialize(fragments, "pieces")
    bounds = fragments.groupBy(*line_keys).agg(
        F.min(index).alias("first"), F.max(index).alias("last")
    )
    is_first = index == col("first")
    is_last = index == col("last")
    tail = substring_index(fragment, "{", -1)
    head = left(fragment, F.length(fragment) - F.length(tail))
    unprefixed = when(is_first, _extract_between(tail, "(", "")).when(head == "", tail)
    parsed = evaluate_once(
        lookup_join(fragments, materialize(bounds, "extents"), line_keys),
        word=when(is_first, _extract_between(head, '"', '":{')),
        entry=when(is_last, _extract_between(unprefixed, "", ")}")).otherwise(
            unprefixed
        ),
    ).withColumn("entry", _parse_posting(col("entry")))
    word = when(every(col("entry.tf").isNotNull()), F.max("word")).alias("word")
    words = materialize(parsed.groupBy(*line_keys).agg(word), "words")
    joined = parsed.drop("word").join(words, line_keys)
    is_valid = col("word").isNotNull()
    postings = joined.filter(is_valid).select(
        "word", "entry.*", index - col("first") + 1
    )
    return postings, joined.filter(~is_valid).select("piece")


def _render_pages(
    postings: DataFrame, frequencies: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``(word, n_docs, entries)`` per regular word, and per ``page`` of any frequent one."""
    fields = ["doc_id", "tf"] if frequencies else ["doc_id"]
    entries = col("postings.doc_id")
    if frequencies:
        entries = transform("postings", lambda p: format_posting(p["doc_id"], p["tf"]))
    rendered = {
        "n_docs": size("postings").cast("bigint"),
        "entries": array_join(entries, ", "),
    }
    posting_lists = collect_pages(
        postings, ["word"], fields, "postings", member="doc_id"
    )
    return tuple(
        df and df.withColumns(rendered).drop("postings") for df in posting_lists
    )


def _combine_pages(
    unpaged: DataFrame, pages: DataFrame | None, paged: bool
) -> DataFrame:
    if pages is None:
        return unpaged
    if paged:
        return unpaged.unionByName(pages.drop("page"))
    sorted_entries = sort_array(collect_list(struct("page", "entries")))["entries"]
    merged = pages.groupBy("word").agg(
        F.sum("n_docs"), array_join(sorted_entries, ", ")
    )
    return unpaged.union(merged)


def _format_lines(df: DataFrame) -> DataFrame:
    line = concat(lit('"'), "word", lit('":{'), "entries", lit("}"))
    return df.select("word", "n_docs", line.alias("line"))


def _stream_long_lines(pages: DataFrame, output: str) -> None:
    """Add files with each word's pages on one line; Spark's writer would emit a newline per page.

    Each file is written to a temporary path and renamed by partition id, so retries are idempotent.
    """
    folder_uri = Location(pages.sparkSession, output).arrow_uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        current_word = None
        with fs.open_output_stream(temp_path) as stream:
            for batch in chain([first_batch], batches):
                for word, entries in zip(batch["word"], batch["entries"], strict=True):
                    if word == current_word:
                        stream.write(b", ")
                    else:
                        stream.write(b'"' if current_word is None else b'}\n"')
                        stream.write(word.as_buffer().to_pybytes() + b'":{')
                    stream.write(entries.as_buffer())
                    current_word = word
            stream.write(b"}\n")
        file_name = f"{_LONG_LINE_FILE_PREFIX}{TaskContext.get().partitionId():05d}.txt"
        fs.move(temp_path, f"{folder}/{file_name}")
        yield pa.record_batch({"name": [file_name]})

    by_word = pages.repartition(get_shuffle_partitions(pages.sparkSession), "word")
    written = by_word.sortWithinPartitions("word", "page").mapInArrow(
        write_partition, "name string"
    )
    written.write.format("noop").mode("append").save()


def _extract_between(text: Column, prefix: str, suffix: str) -> Column:
    """Strip ``prefix`` and ``suffix`` from the text, or return null if either is missing."""
    length = F.length(text) - len(prefix) - len(suffix)
    is_enclosed = text.startswith(prefix) & text.endswith(suffix) & (length >= 0)
    return when(is_enclosed, substr(text, lit(len(prefix) + 1), length))


def _parse_posting(text: Column) -> Column:
    """Split ``doc_id,tf`` at its last comma. ``tf`` is null if the count is missing or invalid."""
    tf_text = substring_index(text, ",", -1)
    return struct(
        left(text, F.length(text) - F.length(tf_text) - 1).alias("doc_id"),
        when(text.contains(","), parse_digits(tf_text, 1, 19, "bigint")).alias("tf"),
    )
