"""The data model of cell tables.

A *cell* is identified by row key, column family and qualifier, all matched exactly. Families are
declared in advance; qualifiers are not. A table has one row per *version* of a cell, and the
highest version holds the cell's *current* value. All values, including numbers, are strings.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallyworks.errors import TableError

CELL = ["row_key", "family", "qualifier"]
CELL_VERSION = [*CELL, "version"]
CELL_COLUMNS = [*CELL_VERSION, "value"]
CELL_SCHEMA = (
    "row_key string, family string, qualifier string, version bigint, value string"
)

CODECS = ("none", "snappy", "gzip")
ALL_VERSIONS = 2_147_483_647

# Declared families are capped because they are part of the table schema and its query plans.
# A table with no declared families accepts any number of them.
MAX_DECLARED_FAMILIES = 1_000


@dataclass(frozen=True)
class Family:
    """A column family with its compression codec and per-cell version retention limit."""

    name: str
    compression: str = "snappy"
    max_versions: int = 1

    def __post_init__(self) -> None:
        if self.compression not in CODECS:
            raise ValueError(
                f"Compression must be one of {CODECS}, not {self.compression!r}"
            )
        if not 1 <= self.max_versions <= ALL_VERSIONS:
            raise ValueError(f"A family keeps 1 to {ALL_VERSIONS} versions")

    def keeping_all_versions(self) -> "Family":
        """Return a copy of this family with no version limit."""
        return replace(self, max_versions=ALL_VERSIONS)


def parse_family_definitions(definitions: DataFrame) -> list[Family]:
    """Parse families from a ``(family, compression, max_versions)`` DataFrame."""
    sorted_df = definitions.select("family", "compression", "max_versions").orderBy(
        "family"
    )
    rows = sorted_df.take(MAX_DECLARED_FAMILIES + 1)
    if len(rows) > MAX_DECLARED_FAMILIES:
        raise TableError(
            f"A cell table declares at most {MAX_DECLARED_FAMILIES} families"
        )
    return [Family(*row) for row in rows]
