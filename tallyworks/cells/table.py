"""Cell tables registered in the Spark catalog."""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tallyworks.cells.layout import Layout, Segment, file_prefix
from tallyworks.cells.model import CELL_COLUMNS, CELL_SCHEMA, Family
from tallyworks.cells.reads import get_row, get_rows
from tallyworks.cells.versions import retain_versions
from tallyworks.cells.writes import (
    accepted_puts,
    delete_rows,
    delete_up_to_version,
    rejection_reason,
    get_rejected_puts,
    upsert,
)
from tallyworks.errors import TableError
from tallyworks.operators.pruning import empty_dataframe
from tallyworks.session import run_concurrently
from tallyworks.sources.catalog import quote_table
from tallyworks.sources.quarantine import quarantine_or_fail
from tallyworks.sources.storage import Location

LAYOUT_PROPERTY = "tallyworks.layout"
BUCKET_BYTES = 256 * 2**20

# Estimated size of a cell in Parquet, used only for bucket sizing.
_CELL_BYTES = 32

# Computes the new cells for a set of segments from their stored cells, families and version limit.
_Mutation = Callable[[DataFrame, list[str] | None, int], DataFrame]


class CellTable:
    """A managed Parquet table, partitioned by family and row-key bucket and queryable with SQL.

    Gets read, and puts and deletes rewrite, only the buckets containing their row keys. Buckets
    are split as the table grows to keep that cost bounded. New files become visible only when a
    single ``ALTER TABLE`` commits the new layout, so any earlier failure leaves the table
    unchanged. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._sql_name = quote_table(name)
        self._root = ""
        self._own_folders: set[str] = set()

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, families: Sequence[Family] | None
    ) -> "CellTable":
        """Create an empty table, replacing any existing table with the same name.

        If ``families`` is None, the table accepts any column family and retains all versions.
        """
        if families and len({family.name for family in families}) < len(families):
            raise TableError(f"{name} would have a family twice")
        table = cls(spark, name)
        layout = Layout(None if families is None else dict(enumerate(families)))
        spark.sql(f"DROP TABLE IF EXISTS {table._sql_name}")
        spark.sql(
            f"CREATE TABLE {table._sql_name} ({CELL_SCHEMA}) USING parquet "
            f"OPTIONS ('recursiveFileLookup' = 'true', {_build_table_options(layout)})"
        )
        return table

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._sql_name)

    def drop(self) -> None:
        """Drop the managed table, which also deletes its data."""
        self._require_table()
        self.spark.sql(f"DROP TABLE {self._sql_name}")

    def families(self) -> dict[str, Family] | None:
        """Return the family definitions by name, or None if the table accepts any family."""
        families = self._layout().families
        return families and {family.name: family for family in families.values()}

    def definitions(self) -> DataFrame:
        """Return the declared families as ``(family, compression, max_versions)`` rows."""
        family_structs = [
            struct(lit(family.name), lit(family.compression), lit(family.max_versions))
            for family in (self.families() or {}).values()
        ]
        row_type = "struct<family: string, compression: string, max_versions: int>"
        family_array = array(*family_structs).cast(f"array<{row_type}>")
        return self.spark.range(0, 1, 1, 1).select(inline(family_array))

    def read(self) -> DataFrame:
        """Read all stored versions. Filtering on ``family`` prunes other families' files."""
        layout = self._layout()
        return self._read(layout, layout.pieces)

    def read_buckets_of(self, keys: DataFrame) -> DataFrame:
        """Read all stored versions in the buckets containing the given ``row_key`` values."""
        layout = self._layout()
        return self._read(layout, _get_segments_for_keys(layout, keys))

    def get(self, keys: DataFrame) -> DataFrame:
        """Return the latest cells for the ``row_key`` values in ``keys``."""
        return get_rows(self.read_buckets_of(keys), keys)

    def get_row(self, row_key: str) -> DataFrame:
        """Return one row's latest cells, scanning only the candidate row groups in its bucket."""
        key_df = self.spark.sql("SELECT :key AS row_key", {"key": row_key})
        return get_row(self.read_buckets_of(key_df), row_key)

    def file_sizes(self) -> DataFrame:
        """Return ``(family, path, n_bytes)`` for each data file that contains cells."""
        layout = self._layout()
        if not layout.pieces:
            return empty_dataframe(
                self.spark, "family string, path string, n_bytes bigint"
            )
        path = col("_metadata.file_path")
        size = col("_metadata.file_size")
        files = self._read(
            layout, layout.pieces, path.alias("path"), size.alias("n_bytes")
        )
        return files.select("family", "path", "n_bytes").distinct()

    def put(
        self,
        cells: DataFrame,
        quarantine_path: str | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Upsert cells into the table and enforce each family's version limit.

        Cells with a null field or an undeclared family are written to ``quarantine_path``. If it
        is not set, they fail the whole put before anything is written. In the same commit, each
        ``(row_key, version)`` in ``deletes`` removes that row's versions at or below ``version``.
        """
        layout = self._layout()
        family_names = layout.names(layout.numbers())
        target_segment = when(
            rejection_reason(family_names).isNull(),
            struct(layout.part(), layout.bucket()),
        )
        put_counts = dict(cells.groupBy(target_segment).count().collect())
        if put_counts.pop(None, 0):
            quarantine_or_fail(get_rejected_puts(cells, family_names), quarantine_path)
        affected_segments = set(map(tuple, put_counts))
        if deletes is not None:
            affected_segments |= _get_segments_for_keys(layout, deletes)

        def merge(
            stored: DataFrame, family_names: list[str] | None, max_versions: int
        ) -> DataFrame:
            merged = upsert(stored, accepted_puts(cells, family_names), max_versions)
            return merged if deletes is None else delete_up_to_version(merged, deletes)

        stored_bytes = sum(n_bytes for _, n_bytes in layout.pieces.values())
        resized_layout = _with_room(
            layout, stored_bytes + _CELL_BYTES * sum(put_counts.values())
        )
        self._rewrite(
            resized_layout,
            (
                affected_segments
                if resized_layout is layout
                else {*affected_segments, *layout.pieces}
            ),
            merge,
        )

    def replace(self, cells: DataFrame) -> None:
        """Overwrite the table with ``cells``, which must not contain duplicate cell versions.

        Version limits are enforced, and cells in undeclared families are dropped.
        """
        layout = _with_room(self._layout(), _CELL_BYTES * cells.count())
        self._rewrite(
            replace(layout, pieces={}),
            {(family_id, 0) for family_id in layout.numbers()},
            lambda _, family_names, max_versions: retain_versions(
                accepted_puts(cells, family_names), max_versions
            ),
        )

    def delete_rows(self, keys: DataFrame) -> None:
        """Delete all cells and versions for the ``row_key`` values in ``keys``."""
        layout = self._layout()
        affected_segments = _get_segments_for_keys(layout, keys)
        self._rewrite(
            layout, affected_segments, lambda stored, *_: delete_rows(stored, keys)
        )

    def add_family(self, family: Family) -> None:
        """Add an empty column family."""
        layout = self._layout()
        if layout.families is None or family.name in layout.names(layout.numbers()):
            raise TableError(f"{self.name} already has the family {family.name!r}")
        family_id = max(layout.numbers(), default=-1) + 1
        self._publish(replace(layout, families={**layout.families, family_id: family}))

    def alter_family(self, family: Family) -> None:
        """Change a family's codec or version limit. Dropped versions are not restored."""
        layout, family_id = self._require_family(family.name)
        codec, max_versions = layout.settings(family_id)
        needs_rewrite = (
            family.compression != codec or family.max_versions < max_versions
        )
        self._rewrite(
            replace(layout, families={**layout.families, family_id: family}),
            {
                segment
                for segment in layout.pieces
                if needs_rewrite and segment[0] == family_id
            },
            lambda stored, _, max_versions: retain_versions(stored, max_versions),
        )

    def drop_family(self, name: str) -> None:
        """Drop a family and its cells. File cleanup has the same limits as :meth:`vacuum`."""
        layout, dropped_id = self._require_family(name)
        families = {
            family_id: family
            for family_id, family in layout.families.items()
            if family_id != dropped_id
        }
        retained_segments = {
            segment: metadata
            for segment, metadata in layout.pieces.items()
            if segment[0] != dropped_id
        }
        self._publish(Layout(families, layout.n_buckets, retained_segments))
        self._remove(
            set(self._folders(layout, layout.pieces.keys() - retained_segments))
        )

    def vacuum(self) -> None:
        """Delete superseded directories written by this instance. Earlier reads may then fail.

        Directories written by other runs are deleted only when the table is dropped.
        """
        layout = self._layout()
        self._remove(self._own_folders.difference(self._folders(layout, layout.pieces)))

    def _remove(self, folders: set[str]) -> None:
        for folder in folders & self._own_folders:
            Location(self.spark, folder).remove()
        self._own_folders -= folders

    def _folders(self, layout: Layout, segments: Collection[Segment]) -> list[str]:
        stored_segments = sorted(layout.pieces.keys() & segments)
        return [f"{self._root}/{layout.folder(segment)}" for segment in stored_segments]

    def _read(
        self, layout: Layout, segments: Collection[Segment], *extra_columns: Column
    ) -> DataFrame:
        if not (folders := self._folders(layout, segments)):
            return empty_dataframe(self.spark, CELL_SCHEMA)
        reader = self.spark.read.schema(
            f"{CELL_SCHEMA}, write string, part int, bucket int"
        )
        cells = reader.option("basePath", self._root).parquet(*folders)
        family = layout.family().alias("family")
        return cells.select(
            "row_key", family, "qualifier", "version", "value", *extra_columns
        )

    def _rewrite(
        self, layout: Layout, affected_segments: set[Segment], mutation: _Mutation
    ) -> None:
        """Apply a mutation to the affected segments, in one job per codec and version limit."""
        segments_by_settings = defaultdict(set)
        for segment in affected_segments:
            segments_by_settings[layout.settings(segment[0])].add(segment)

        def rewrite_group(
            codec: str, max_versions: int
        ) -> dict[Segment, tuple[str, int]]:
            segments = segments_by_settings[codec, max_versions]
            family_names = layout.names({family_id for family_id, _ in segments})
            return self._write(
                mutation(self._read(layout, segments), family_names, max_versions),
                layout,
                codec,
            )

        segments = {
            segment: metadata
            for segment, metadata in layout.pieces.items()
            if segment not in affected_segments
        }
        for new_segments in run_concurrently(
            self.spark,
            *[partial(rewrite_group, *settings) for settings in segments_by_settings],
        ):
            segments |= new_segments
        self._publish(replace(layout, pieces=segments))

    def _write(
        self, cells: DataFrame, layout: Layout, codec: str
    ) -> dict[Segment, tuple[str, int]]:
        """Write new segments sorted by row key. Rebalancing spreads a skewed key across tasks."""
        write_id = uuid.uuid4().hex[:16]
        folder = f"{self._root}/write={write_id}"
        bucketed_cells = cells.select(*CELL_COLUMNS).withColumns(
            {"part": layout.part(), "bucket": layout.bucket()}
        )
        sorted_cells = bucketed_cells.hint(
            "rebalance", "part", "bucket"
        ).sortWithinPartitions(
            "part", "bucket", "row_key", "qualifier", desc("version")
        )
        sorted_cells.write.parquet(
            folder, partitionBy=["part", "bucket"], compression=codec
        )

        segment_sizes = defaultdict(int)
        for path, n_bytes in Location(self.spark, folder).files("*/*/part-*"):
            parent, _, name = path.rpartition("/")
            segment = tuple(
                int(partition_dir.partition("=")[2])
                for partition_dir in parent.split("/")[-2:]
            )
            Location(self.spark, path).move_to(
                f"{parent}/{file_prefix(write_id, segment)}{name}"
            )
            segment_sizes[segment] += n_bytes
        new_segments = {
            segment: (write_id, n_bytes) for segment, n_bytes in segment_sizes.items()
        }
        self._own_folders.update(
            self._folders(replace(layout, pieces=new_segments), new_segments)
        )
        return new_segments

    def _layout(self) -> Layout:
        self._require_table()
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._sql_name} AS JSON"
        ).collect()
        metadata = json.loads(describe_rows[0][0])
        if LAYOUT_PROPERTY not in metadata.get("storage_properties", {}):
            raise TableError(f"{self.name} is not a cell table")
        self._root = metadata["location"]
        return Layout.decode(metadata["storage_properties"][LAYOUT_PROPERTY])

    def _publish(self, layout: Layout) -> None:
        """Invalidate Spark's cached file listing, then commit the layout in a single final step."""
        self.spark.catalog.refreshTable(self._sql_name)
        self.spark.sql(
            f"ALTER TABLE {self._sql_name} SET SERDEPROPERTIES ({_build_table_options(layout)})"
        )

    def _require_table(self) -> None:
        if not self.exists():
            raise TableError(f"There is no table {self.name}")

    def _require_family(self, name: str) -> tuple[Layout, int]:
        layout = self._layout()
        for family_id, family in (layout.families or {}).items():
            if family.name == name:
                return layout, family_id
        raise TableError(f"{self.name} has no family {name!r}")


def _get_segments_for_keys(layout: Layout, keys: DataFrame) -> set[Segment]:
    """Return the stored segments, across all families, in the buckets of the given row keys."""
    buckets = set(keys.agg(collect_set(layout.bucket())).first()[0])
    return {segment for segment in layout.pieces if segment[1] in buckets}


def _with_room(layout: Layout, n_bytes: int) -> Layout:
    """Grow an undersized layout to twice the required bucket count, to keep rebucketing rare."""
    required_buckets = math.ceil(n_bytes / BUCKET_BYTES)
    return (
        layout
        if required_buckets <= layout.n_buckets
        else replace(layout, n_buckets=2 * required_buckets)
    )


def _build_table_options(layout: Layout) -> str:
    """Build options for the encoded layout and a glob that limits SQL reads to its segments."""
    prefixes = [
        file_prefix(write_id, segment)
        for segment, (write_id, _) in layout.pieces.items()
    ]
    glob_pattern = "{" + ",".join(prefixes or ["nothing"]) + "}*"
    return f"'{LAYOUT_PROPERTY}' = '{layout.encode()}', 'pathGlobFilter' = '{glob_pattern}'"
