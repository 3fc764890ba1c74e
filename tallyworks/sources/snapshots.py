"""Directory-based Parquet tables with atomic commits.

Plain Parquet cannot be updated in place, and a job that fails during an overwrite loses the
table. Each write therefore goes to a new directory and becomes visible only once a small numbered
commit file references it::

    <table>/data/write=00000002-<id>/day=2024-02-23/part-*.parquet
    <table>/commits/00000002.json

Files are never overwritten or deleted, so a DataFrame keeps reading the snapshot it was created
from. A table supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.pruning import empty_dataframe
from tallyworks.sources.storage import Location

MAX_WRITES = 50

_WRITE_COL = "write"
_BUCKET_COL = "bucket"
# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SnapshotTable:
    """A table with atomic writes.

    Each write accepts ``notes``: small JSON metadata values that are committed atomically with the
    data and retained until a later write overrides them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = Location(spark, folder).path
        self._schema = schema
        self._commit_number = 0
        self._commit: dict[str, Any] = {"folders": [], "notes": {}}

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._commit_file(1).exists()

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest commit."""
        return dict(self._latest()["notes"])

    def data_folders(self) -> list[str]:
        """Return the current snapshot's data directories, oldest first. All others are stale."""
        return [f"{self.folder}/data/{name}" for name in self._latest()["folders"]]

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table has never been written."""
        return self._read_folders(self.data_folders()).drop(_WRITE_COL)

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        self._publish(self._stage(df), notes)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append ``df`` to the table."""
        self._publish(self._latest()["folders"] + self._stage(df), notes)

    def _stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` without committing it and return the new directory names."""
        self._latest()
        return self._write_as(df, self._commit_number + 1)

    def _write_as(self, df: DataFrame, commit_number: int) -> list[str]:
        write_dir = f"{_WRITE_COL}={commit_number:08d}-{uuid.uuid4().hex}"
        return self._write_files(df.to(StructType.fromDDL(self._schema)), write_dir)

    def _write_files(self, df: DataFrame, write_dir: str) -> list[str]:
        df.write.parquet(f"{self.folder}/data/{write_dir}")
        return [write_dir]

    def _write_divided(
        self, df: DataFrame, write_dir: str, partition_col: str
    ) -> list[str]:
        target = f"{self.folder}/data/{write_dir}"
        # Rebalance to write one file per small partition and split large ones across tasks.
        df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
            target
        )
        return [
            f"{write_dir}/{part}" for part in Location(self.spark, target).subfolders()
        ]

    def _publish(self, folders: list[str], notes: dict[str, Any]) -> None:
        """Write the commit file. Fails if another writer committed after the data was staged."""
        commit = {"folders": folders, "notes": {**self._commit["notes"], **notes}}
        self._commit_file(self._commit_number + 1).publish_text(
            json.dumps(commit, indent=1)
        )

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read ``folders`` with each row's write ID. IDs sort in commit order."""
        schema = f"{self._schema}, {_WRITE_COL} string"
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/data"
        )
        return reader.parquet(*folders).select(*StructType.fromDDL(schema).names)

    def _latest(self) -> dict[str, Any]:
        cached_commit_number = self._commit_number
        while self._commit_file(self._commit_number + 1).exists():
            self._commit_number += 1
        if self._commit_number > cached_commit_number:
            self._commit = json.loads(
                self._commit_file(self._commit_number).read_text()
            )
        return self._commit

    def _commit_file(self, commit_number: int) -> Location:
        return Location(self.spark, f"{self.folder}/commits/{commit_number:08d}.json")


class PartitionedTable(SnapshotTable):
    """A table partitioned by a date or numeric column.

    A partition is compacted after ``max_writes`` appends to limit the number of small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: str,
        max_writes: int = MAX_WRITES,
    ):
        super().__init__(spark, folder, schema)
        self._partition_by = partition_by
        self._max_writes = max_writes

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions whose values appear in ``df``, without listing any others."""
        value = coalesce(col(self._partition_by).cast("string"), lit(_NULL_PARTITION))
        partition_values = {row[0] for row in df.select(value).distinct().collect()}
        return self._read_partitions(partition_values)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append ``df``, first compacting any partitions that have reached ``max_writes``."""
        write_counts = Counter(map(_parse_partition_value, self.data_folders()))
        to_compact = {
            value for value, count in write_counts.items() if count >= self._max_writes
        }
        if to_compact:
            self.replace_partitions(self._read_partitions(to_compact))
        super().append(df, **notes)

    def replace_partitions(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the partitions present in ``df`` without rewriting any others."""
        existing = self._latest()["folders"]
        staged = self._stage(df)
        replaced = set(map(_parse_partition_value, staged))
        unchanged = [
            name for name in existing if _parse_partition_value(name) not in replaced
        ]
        self._publish(unchanged + staged, notes)

    def _read_partitions(self, values: set[str]) -> DataFrame:
        folders = [
            folder
            for folder in self.data_folders()
            if _parse_partition_value(folder) in values
        ]
        return self._read_folders(folders).drop(_WRITE_COL)

    def _write_files(self, df: DataFrame, write_dir: str) -> list[str]:
        return self._write_divided(df, write_dir, self._partition_by)


class KeyedTable(SnapshotTable):
    """A merge-on-read table for frequent upserts.

    An upsert appends only its own rows, and reads filter out the superseded ones. Keys are hashed
    into buckets, by default one per core at the time of the first write, and an upsert reads only
    the buckets it affects. Each bucket is compacted after ``max_writes`` writes to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        max_writes: int = MAX_WRITES,
        n_buckets: int | None = None,
    ):
        super().__init__(spark, folder, schema)
        self._keys = list(keys)
        self._max_writes = max_writes
        self._n_buckets_if_new = n_buckets or spark.sparkContext.defaultParallelism

    def read(self) -> DataFrame:
        """Read the most recently written rows for each key."""
        return self._current_rows(self.data_folders())

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Read the current rows of the buckets that the keys in ``df`` hash to."""
        return self._current_rows(self._folders_for(df))

    def upsert(self, df: DataFrame, **notes: Any) -> None:
        """Insert ``df``, replacing all existing rows with matching keys. Keys must not be null."""
        staged = self._stage(df)
        existing = self._commit["folders"]
        write_counts = Counter(map(_parse_partition_value, existing))
        to_compact = {
            b
            for b in map(_parse_partition_value, staged)
            if write_counts[b] >= self._max_writes
        }
        if to_compact:
            stale = [
                name for name in existing if _parse_partition_value(name) in to_compact
            ]
            compacted_df = self._current_rows(
                [f"{self.folder}/data/{name}" for name in stale]
            )
            existing = [
                name
                for name in existing
                if _parse_partition_value(name) not in to_compact
            ]
            existing += self._write_as(compacted_df, self._commit_number)
        self._publish(existing + staged, notes)

    def upsert_greatest(
        self, df: DataFrame, fields: Sequence[str], **notes: Any
    ) -> None:
        """Upsert each key's maximum ``fields`` tuple if it exceeds all those stored for that key.

        If the schema has a struct column ``replaced``, it is populated with the previous values.
        """
        # Superseded rows are never the maximum, so there is no need to filter them out.
        history_df = self._read_folders(self._folders_for(df))
        matched_df = lookup_join(
            history_df, df.select(*self._keys).distinct(), self._keys, "left_semi"
        )
        incoming_df = df.select(*self._keys, struct(*fields).alias("offered"))
        existing_df = matched_df.select(*self._keys, struct(*fields).alias("replaced"))
        updates_df = (
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*self._keys)
            .agg(F.max("offered").alias("offered"), F.max("replaced").alias("replaced"))
            .filter(col("replaced").isNull() | (col("offered") > col("replaced")))
        )
        self.upsert(updates_df.select(*self._keys, "offered.*", "replaced"), **notes)

    def last_upsert(self) -> DataFrame:
        """Read the rows of the most recent write."""
        folders = self.data_folders()
        prefix = f"{self.folder}/data/{_WRITE_COL}={self._commit_number:08d}-"
        return self._read_folders(
            [path for path in folders if path.startswith(prefix)]
        ).drop(_WRITE_COL)

    def _current_rows(self, folders: list[str]) -> DataFrame:
        df = self._read_folders(folders)
        base_folders = set(
            {
                _parse_partition_value(folder): folder for folder in reversed(folders)
            }.values()
        )
        if delta_folders := [
            folder for folder in folders if folder not in base_folders
        ]:
            upserts_df = self._read_folders(delta_folders)
            last_writes_df = upserts_df.groupBy(*self._keys).agg(
                F.max(_WRITE_COL).alias("_last")
            )
            df = (
                lookup_join(df, last_writes_df, self._keys, "left")
                .filter(col("_last").isNull() | (col("_last") == col(_WRITE_COL)))
                .select(*df.columns)
            )
        return df.drop(_WRITE_COL)

    def _folders_for(self, df: DataFrame) -> list[str]:
        if not (folders := self.data_folders()):
            return []
        bucket_ids = set(df.agg(collect_set(self._bucket())).first()[0])
        return [
            folder
            for folder in folders
            if int(_parse_partition_value(folder)) in bucket_ids
        ]

    def _n_buckets(self) -> int:
        return self._commit["notes"].get("n_buckets", self._n_buckets_if_new)

    def _bucket(self) -> Column:
        schema = StructType.fromDDL(self._schema)
        key_cols = [col(key).cast(schema[key].dataType) for key in self._keys]
        return pmod(xxhash64(*key_cols), lit(self._n_buckets()))

    def _write_files(self, df: DataFrame, write_dir: str) -> list[str]:
        return self._write_divided(
            df.withColumn(_BUCKET_COL, self._bucket()), write_dir, _BUCKET_COL
        )

    def _publish(self, folders: list[str], notes: dict[str, Any]) -> None:
        super()._publish(folders, {**notes, "n_buckets": self._n_buckets()})


def _parse_partition_value(folder: str) -> str:
    """Extract the partition value from a directory name, such as the date in ``day=2024-02-23``."""
    return folder.rpartition("=")[2]
