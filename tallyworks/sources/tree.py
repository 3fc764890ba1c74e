"""Readers and writers for directory trees of text files that preserve each file's path.

A reader's ``source`` is a directory, a single file or, if that literal path does not exist, a glob
over full paths in which ``*`` and ``?`` match any characters except ``/``. Readers return ``path``
relative to the deepest literal directory in the source. They skip empty files and any path with a
segment that starts with ``_`` or ``.``. Compression is never inferred from a file extension.

Spark's file sources hold the full listing on the driver and cost milliseconds per file. Directories
are therefore listed and read directly on executors, unless only Spark can access the file system.
"""

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    raise_error,
    regexp_replace,
    sequence,
    substr,
    when,
    zeroifnull,
)

from tallyworks.functions.paths import decode_uri, is_hidden
from tallyworks.functions.text import split_lines
from tallyworks.operators.pruning import evaluate_once
from tallyworks.session import run_concurrently
from tallyworks.sources.listing import walk_tree, glob_to_regex
from tallyworks.sources.storage import Location, require_path_absent

# Matches the scheme and host prefix of a fully qualified path.
_SCHEME_AND_HOST = r"\A[^/]*(//[^/]*)?"
# Matches an empty, ``.`` or ``..`` segment, which could allow path traversal outside the root.
_UNSAFE_SEGMENT = r"(\A|/)\.{0,2}(/|\z)"
# File extensions that Spark's text reader would try to decompress.
_CODEC_SUFFIX = r"(?i)\.(bz2|deflate|gz|gzip|lz4|passthrough|snappy|zst|zstd)\z"
_BYTES_PER_TASK = 16_000_000
_BYTES_PER_PIECE = 1_000_000
# Opening a file takes about as long as processing this many bytes.
_FILE_OPEN_COST_BYTES = 1_000
# Maximum number of files to pass to Spark's readers as explicit paths, avoiding another listing.
_FEW_FILES = 32
_ARROW_SCHEMES = ("file:", "hdfs:", "s3:", "gs:", "abfs:", "abfss:")
_READER_OPTIONS = {
    "recursiveFileLookup": "true",
    # Treat paths literally. Hadoop's globbing and checksum files both fail on names with a colon.
    "__globPaths__": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class _FileListing:
    """A root directory's Arrow URI and ``(path, n_bytes)`` for each file to read under it."""

    root_uri: str
    files: DataFrame


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Return ``(path, n_bytes)`` for each file without opening it."""
    if (listing := _list_files(spark, source)) is not None:
        return listing.files
    files = _read(spark, source, "binaryFile", col("length").alias("n_bytes"))
    return files.filter(col("n_bytes") > 0)


def read_file_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return ``(path, line)`` for each line, stripping each file's leading byte order mark.

    Large files are split across tasks. Only files with a compression extension may be read whole.
    """
    listing = _list_files(spark, source)
    explicit_paths = _collect_paths_if_small(listing)
    if listing is not None and not explicit_paths:
        splits = _read_in_tasks(listing, as_lines=True)
        lines = splits.select("path", explode("records").alias("line"))
        return lines.withColumn("line", col("line").cast("string"))

    has_codec_suffix = col("_metadata.file_name").rlike(_CODEC_SUFFIX)
    content = regexp_replace(col("content").cast("string"), "\\A\ufeff", "").alias(
        "content"
    )
    lines, files = run_concurrently(
        spark,
        lambda: _read(
            spark,
            source,
            "text",
            col("value").alias("line"),
            ~has_codec_suffix,
            explicit_paths,
        ),
        lambda: _read(
            spark, source, "binaryFile", content, has_codec_suffix, explicit_paths
        ),
    )
    non_empty_files = files.filter(col("content") != "")
    return lines.union(
        non_empty_files.select("path", explode(split_lines(col("content"))))
    )


def read_whole_files(spark: SparkSession, source: str) -> DataFrame:
    """Return ``(path, content)`` for each file. Each file must fit in a task's memory."""
    listing = _list_files(spark, source)
    explicit_paths = _collect_paths_if_small(listing)
    if listing is not None and not explicit_paths:
        files = _read_in_tasks(listing, as_lines=False)
        return files.select("path", col("records")[0].cast("string").alias("content"))
    content = col("content").cast("string").alias("content")
    return _read(
        spark, source, "binaryFile", content, col("length") > 0, explicit_paths
    )


def write_tree(files: DataFrame, root: str) -> None:
    """Write ``(path, content)`` rows as UTF-8 files under a root that must not already exist.

    Spark's writers generate their own file names, so tasks write through Arrow file systems
    instead. Each file is written atomically, making task retries and speculative execution safe.
    """
    require_path_absent(files.sparkSession, root)
    target = Location(files.sparkSession, root)
    target.make_folder()
    root_uri = target.arrow_uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        temp_name = f".draft-{uuid.uuid4().hex}"
        for batch in batches:
            paths = [f"{root_path}/{path}" for path in batch["path"].to_pylist()]
            for folder in {path.rpartition("/")[0] for path in paths}:
                fs.create_dir(folder)
            for path, content in zip(paths, batch["content"], strict=True):
                # Stage in the same directory: cross-directory renames take a file-system-wide lock.
                temp_path = f"{path.rpartition('/')[0]}/{temp_name}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, path)
            yield batch.select(["path"])

    path = col("path")
    safe_path = when(~path.rlike(_UNSAFE_SEGMENT), path).otherwise(
        raise_error(concat(lit("Not a plain relative path: "), path))
    )
    rebalanced_df = files.select(safe_path.alias("path"), "content").hint("rebalance")
    rebalanced_df.mapInArrow(write_files, "path string").write.format("noop").mode(
        "append"
    ).save()


def _list_files(spark: SparkSession, source: str) -> _FileListing | None:
    """List the source on executors, or return None if it is not a directory Arrow can access."""
    scan_path, _, pattern = _resolve_source(spark, source)
    root_uri = Location(spark, scan_path).arrow_uri
    if not root_uri.startswith(_ARROW_SCHEMES):
        return None
    try:
        fs, root = pyarrow.fs.FileSystem.from_uri(root_uri)
        is_folder = fs.get_file_info(root).type == pyarrow.fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return None
    return (
        _FileListing(root_uri, walk_tree(spark, root_uri, pattern))
        if is_folder
        else None
    )


def _collect_paths_if_small(listing: _FileListing | None) -> list[str]:
    """Collect all paths if there are at most ``_FEW_FILES``; otherwise return an empty list."""
    rows = [] if listing is None else listing.files.take(_FEW_FILES + 1)
    return [row.path for row in rows] if len(rows) <= _FEW_FILES else []


def _read_in_tasks(listing: _FileListing, *, as_lines: bool) -> DataFrame:
    """Return ``(path, records)`` with one record per file, or the lines starting in each split."""
    root_uri = listing.root_uri

    def find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
        """Return the first line start at or after ``offset``, capped at ``limit``."""
        if offset == 0:
            return 0
        for chunk_start in range(offset - 1, limit - 1, chunk_size := 4_096):
            # Read one extra byte to distinguish a lone CR from the start of a CRLF.
            newline = re.search(
                rb"\r\n|\n|\r", file.read_at(chunk_size + 1, chunk_start)
            )
            if newline and newline.start() < chunk_size:
                return min(chunk_start + newline.end(), limit)
        return limit

    def read_split_lines(file: pa.NativeFile, start: int, n_bytes: int) -> list[bytes]:
        end = min(start + _BYTES_PER_PIECE, n_bytes)
        if (offset := find_line_start(file, start, end)) == end:
            return []
        data = file.read_at(find_line_start(file, end, n_bytes) - offset, offset)
        return (data if offset else data.removeprefix("\ufeff".encode())).splitlines()

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            records, buffered_bytes = [], 0
            for n_processed, split in enumerate(batch.to_pylist(), start=1):
                path = split["path"]
                start = split["start"]
                n_bytes = split["n_bytes"]
                with fs.open_input_file(f"{root}/{path}") as file:
                    split_records = (
                        read_split_lines(file, start, n_bytes)
                        if as_lines
                        else [file.read()]
                    )
                records.append(split_records)
                buffered_bytes += len(split_records) + sum(map(len, split_records))
                if buffered_bytes >= _BYTES_PER_PIECE or n_processed == len(batch):
                    paths = batch["path"][n_processed - len(records) : n_processed]
                    records_array = pa.array(records, pa.list_(pa.binary()))
                    yield pa.record_batch([paths, records_array], ["path", "records"])
                    records, buffered_bytes = [], 0

    (cost_bytes,) = listing.files.agg(
        zeroifnull(F.sum(col("n_bytes") + _FILE_OPEN_COST_BYTES))
    ).first()
    n_cores = listing.files.sparkSession.sparkContext.defaultParallelism
    max_offset = col("n_bytes") - 1 if as_lines else lit(0)
    start_offsets = explode(sequence(lit(0), max_offset, lit(_BYTES_PER_PIECE)))
    splits = listing.files.withColumn("start", start_offsets)
    repartitioned_df = splits.repartition(
        max(n_cores, math.ceil(cost_bytes / _BYTES_PER_TASK))
    )
    return repartitioned_df.mapInArrow(
        read_splits, "path string, records array<binary>"
    )


def _read(
    spark: SparkSession,
    source: str,
    file_format: str,
    value_col: Column,
    only: Column | None = None,
    named: Sequence[str] = (),
) -> DataFrame:
    """Read each row's relative path and ``value_col`` with a Spark reader, skipping hidden files.

    Filters on ``_metadata`` are pushed down to the file listing, so pruned files are never opened.
    Pass the files' relative paths in ``named`` to avoid listing the directory again.
    """
    scan_path, root, pattern = _resolve_source(spark, source)
    root_path = re.sub(_SCHEME_AND_HOST, "", root).rstrip("/") + "/"
    abs_path = decode_uri(regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, ""))
    rel_path = substr(abs_path, lit(len(root_path) + 1))
    paths = [f"{root}/{path}" for path in named] or scan_path
    files = spark.read.load(paths, format=file_format, **_READER_OPTIONS)
    if only is not None:
        files = files.filter(only)
    if pattern:
        files = files.filter(rel_path.rlike(rf"\A{glob_to_regex(pattern)}\z"))
    with_path_df = evaluate_once(
        files.select(value_col, rel_path.alias("found")), path=col("found")
    )
    return with_path_df.filter(~is_hidden(col("path"))).select(
        "path", with_path_df.columns[0]
    )


def _resolve_source(spark: SparkSession, source: str) -> tuple[str, str, str]:
    """Return the path to scan, the base directory for relative paths, and the glob, if any."""
    location = Location(spark, source)
    if location.is_folder():
        return location.path, location.path, ""
    root, _, pattern = location.path.rpartition("/")
    if location.exists() or not re.search("[*?]", source):
        return location.path, root, ""
    while re.search("[*?]", root) and not Location(spark, root).is_folder():
        root, _, parent = root.rpartition("/")
        pattern = f"{parent}/{pattern}"
    return root, root, pattern
