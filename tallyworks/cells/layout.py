"""Storage layout of a persisted cell table.

Cells are partitioned by family and by a hash bucket of the row key. Each resulting *segment* is
one immutable folder, ``write=<id>/part=<family id>/bucket=<bucket>``.
"""

import json
from collections.abc import Iterable
from dataclasses import astuple, dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at

from tallyworks.cells.model import ALL_VERSIONS, Family
from tallyworks.functions.numbers import hash_bucket

MIN_BUCKETS = 8

# (family id, bucket). Families use numeric ids because their names may not be valid file names.
Segment = tuple[int, int]

_ANY_FAMILY = Family("", max_versions=ALL_VERSIONS)


@dataclass(frozen=True)
class Layout:
    """Table manifest: the families by id, and each segment's write id and size in bytes.

    If ``families`` is None, the table accepts any family and stores them all under id 0.
    """

    families: dict[int, Family] | None
    n_buckets: int = MIN_BUCKETS
    pieces: dict[Segment, tuple[str, int]] = field(default_factory=dict)

    def numbers(self) -> list[int]:
        """Return the family ids under which cells may be stored."""
        return [0] if self.families is None else list(self.families)

    def settings(self, family_id: int) -> tuple[str, int]:
        """Return the compression codec and version limit for a family id."""
        family = _ANY_FAMILY if self.families is None else self.families[family_id]
        return family.compression, family.max_versions

    def names(self, family_ids: Iterable[int]) -> list[str] | None:
        """Return the family names for these ids, or None if the table accepts any family."""
        return (
            None
            if self.families is None
            else [self.families[n].name for n in sorted(family_ids)]
        )

    def folder(self, segment: Segment) -> str:
        """Return a segment's path relative to the table root."""
        return f"write={self.pieces[segment][0]}/part={segment[0]}/bucket={segment[1]}"

    def part(self) -> Column:
        """Map a cell's ``family`` to its family id."""
        if self.families is None:
            return lit(0)
        return self._lookup(
            self.names(self.families), sorted(self.families), "family", "int"
        )

    def family(self) -> Column:
        """Return a stored cell's family, derived from ``part`` to enable partition pruning."""
        if self.families is None:
            return col("family")
        return self._lookup(
            sorted(self.families), self.names(self.families), "part", "string"
        )

    def bucket(self, row_key: Column | str = "row_key") -> Column:
        """Return the hash bucket of a row key."""
        return hash_bucket(row_key, self.n_buckets)

    def encode(self) -> str:
        """Serialize to hex-encoded JSON, as Spark redacts properties with words such as "url"."""
        families = self.families and {
            n: astuple(family) for n, family in self.families.items()
        }
        return (
            json.dumps([families, self.n_buckets, list(self.pieces.items())])
            .encode()
            .hex()
        )

    @classmethod
    def decode(cls, encoded: str) -> "Layout":
        """Deserialize a layout produced by :meth:`encode`."""
        families, n_buckets, segments = json.loads(bytes.fromhex(encoded))
        families = families and {
            int(n): Family(*fields) for n, fields in families.items()
        }
        return cls(
            families,
            n_buckets,
            {tuple(segment): tuple(metadata) for segment, metadata in segments},
        )

    @staticmethod
    def _lookup(keys: list, values: list, column: str, data_type: str) -> Column:
        if not keys:
            return lit(None).cast(data_type)
        return try_element_at(map_from_arrays(lit(keys), lit(values)), col(column))


def file_prefix(write_id: str, segment: Segment) -> str:
    """Return the file name prefix for a segment."""
    return f"{write_id}-{segment[0]}-{segment[1]}-"
