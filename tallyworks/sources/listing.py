"""Recursive file listing as a DataFrame. Runs on executors to scale to any number of files."""

import os
import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyworks.workspace import materialize

# After scanning this many entries, a task returns pending subdirectories for other tasks to list.
ENTRIES_PER_TASK = 10_000

_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = "path string, n_bytes bigint, is_folder boolean"

_Batches = Iterator[pa.RecordBatch]


def walk_tree(spark: SparkSession, root_uri: str, pattern: str = "") -> DataFrame:
    """Recursively list non-hidden, non-empty files as materialized ``(path, n_bytes)`` rows.

    ``root_uri`` is opened by Arrow. Directories that are hidden or cannot contain a match for
    ``pattern`` are pruned.
    """
    list_dirs = _make_folder_lister(root_uri, pattern)
    n_cores = spark.sparkContext.defaultParallelism
    pending_dirs = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    listings = []
    while True:
        entries = materialize(
            pending_dirs.mapInArrow(list_dirs, _ENTRY_SCHEMA), "entries"
        )
        listings.append(entries.filter(~col("is_folder")).select("path", "n_bytes"))
        pending_dirs = entries.filter("is_folder").select("path")
        if (n_dirs := pending_dirs.count()) == 0:
            return reduce(DataFrame.union, listings)
        pending_dirs = pending_dirs.repartition(min(n_dirs, n_cores))


def glob_to_regex(pattern: str) -> str:
    """Convert a glob pattern to a regex in which neither ``*`` nor ``?`` matches ``/``."""
    return re.escape(pattern).replace(r"\*", "[^/]*").replace(r"\?", "[^/]")


def _make_folder_lister(root_uri: str, pattern: str) -> Callable[[_Batches], _Batches]:
    """Build the ``mapInArrow`` function that lists directories.

    Directory paths are relative to the root and end in ``/``. The root's own path is empty.
    """
    segment_regexes = [glob_to_regex(segment) for segment in pattern.split("/")]

    def should_include(name: str, depth: int, is_dir: bool) -> bool:
        if name.startswith(("_", ".")) or name.endswith("._COPYING_"):
            return False
        if not pattern:
            return True
        is_last_segment = depth == len(segment_regexes) - 1
        return is_dir != is_last_segment and bool(
            re.fullmatch(segment_regexes[depth], name)
        )

    def scan_dir(
        fs: pyarrow.fs.FileSystem, directory: str
    ) -> Iterator[tuple[str, int, bool]]:
        # Arrow loads a whole listing at once, so use os.scandir to stream local directories.
        if fs.type_name != "local":
            for info in fs.get_file_info(pyarrow.fs.FileSelector(directory)):
                yield info.base_name, info.size or 0, info.type == pyarrow.fs.FileType.Directory
            return
        with os.scandir(directory) as entries:
            for entry in entries:
                yield entry.name, (
                    entry.stat().st_size if entry.is_file() else 0
                ), entry.is_dir()

    def walk_entries(batches: _Batches) -> Iterator[tuple[str, int, bool]]:
        fs, root = pyarrow.fs.FileSystem.from_uri(root_uri)
        n_scanned = 0
        for dir_stack in (
            [path] for batch in batches for path in batch["path"].to_pylist()
        ):
            while dir_stack:
                directory = dir_stack.pop()
                for name, n_bytes, is_dir in scan_dir(fs, f"{root}/{directory}"):
                    n_scanned += 1
                    if not should_include(name, directory.count("/"), is_dir):
                        continue
                    if is_dir:
                        dir_stack.append(f"{directory}{name}/")
                    elif n_bytes > 0:
                        yield directory + name, n_bytes, False
                while dir_stack and n_scanned >= ENTRIES_PER_TASK:
                    yield dir_stack.pop(), 0, True

    def list_dirs(batches: _Batches) -> _Batches:
        for entries in batched(walk_entries(batches), _ENTRIES_PER_BATCH):
            columns = [pa.array(values) for values in zip(*entries, strict=True)]
            yield pa.record_batch(columns, ["path", "n_bytes", "is_folder"])

    return list_dirs
