"""Near-duplicate vector detection via exact metric range join (Das Sarma, He and Chaudhuri, 2014).

On the unit sphere, a cosine threshold is equivalent to a Euclidean radius. Each vector's home cell
is the Voronoi cell of its nearest pivot. By the triangle inequality, it can match a vector in
another cell only if that cell's pivot is at most twice the radius further away, so it is replicated
only to such cells. Cells are then joined independently using matrix multiplication.

Identical vectors are deduplicated first, skewed cells are split into tiles of bounded size, and
each task emits only link counts and a spanning forest. Pivots are a bounded sample and affect only
performance. Each distinct vector is materialized once, with its list of cells, and is sent to each
of its tiles once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    first,
    floor,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyworks.llm.texts import hex_digits
from tallyworks.operators.components import connected_components, union_nodes
from tallyworks.operators.joins import lookup_join
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize

CELL_ROWS = 2_048
MAX_PIVOTS = 4_096

# Pivots are truncated to this many dimensions, which caps their total size at 64 MB.
_MAX_PIVOT_ENTRIES = 2_048
_ROWS_PER_BATCH = 256
# Well above the rounding error of a distance, so rounding cannot drop a required replica.
_EPSILON = 1e-6


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Link same-label ``(vec_id, embedding, label)`` rows with cosine similarity >= ``threshold``.

    For each row, returns ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``).

    Rows with a null id or label, and vectors that are null, empty, all zero or contain a null or
    non-finite value, are never linked and always kept. Vectors of different lengths are not linked.
    Duplicate rows link to each other and get identical results.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & _is_valid_embedding("embedding")
    )
    hash_parts = [
        hex_digits(xxhash64(lit(seed), "label", "embedding")) for seed in (0, 1)
    ]
    node_id = unhex(concat(*hash_parts))
    space = struct("label", size("embedding").alias("length")).alias("space")
    points = vectors.filter(is_valid).select(node_id.alias("node"), space, "embedding")
    rows = vectors.select("vec_id", when(is_valid, node_id).alias("node"), space)
    rows = materialize(rows, "nodes")
    valid_rows = rows.filter(col("node").isNotNull())

    nodes = valid_rows.groupBy("node", "space").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes, "classes")
    cell_assignments = _assign_cells(points, nodes, threshold, cell_rows)
    links = materialize(_join_cells(cell_assignments, threshold, cell_rows), "links")

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("node", "root").toDF("a", "b"))
    labelled_nodes = (
        nodes.join(degrees, "node", "left")
        .join(components, "node", "left")
        .select(
            "node",
            "least",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    component_ids = labelled_nodes.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    valid_results = lookup_join(
        valid_rows, lookup_join(labelled_nodes, component_ids, "component"), "node"
    )
    invalid_results = rows.filter(col("node").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    result = valid_results.select("vec_id", "n_links", "component_id").union(
        invalid_results
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _is_valid_embedding(embedding_col: str) -> Column:
    """Return true if all values are finite and at least one is nonzero, otherwise false or null.

    Spark orders NaN above infinity, and ``array_contains`` is never false if an element is null.
    """
    min_value = array_min(embedding_col)
    max_value = array_max(embedding_col)
    is_finite = (max_value < np.inf) & ~array_contains(embedding_col, -np.inf)
    return is_finite & ((min_value != 0) | (max_value != 0))


def _sample_pivots(
    points: DataFrame, nodes: DataFrame, n_pivots: int
) -> list[np.ndarray]:
    """Sample pivots deterministically by taking the distinct vectors with the smallest hashes."""
    sampled_nodes = broadcast(nodes.select("node").orderBy("node").limit(n_pivots))
    truncated_embedding = first(F.slice("embedding", 1, _MAX_PIVOT_ENTRIES)).alias(
        "entries"
    )
    pivots = (
        points.join(sampled_nodes, "node", "left_semi")
        .groupBy("node")
        .agg(truncated_embedding)
        .toArrow()
    )
    return [pivot.values.to_numpy() for pivot in pivots.sort_by("node")["entries"]]


def _assign_cells(
    points: DataFrame, nodes: DataFrame, threshold: float, cell_rows: int
) -> DataFrame:
    """Assign each distinct vector its ``cells``, home cell last. Larger spaces get more cells."""
    n_pivots = least(ceil(F.count("*") / cell_rows), lit(MAX_PIVOTS)).alias("n_pivots")
    pivot_counts = materialize(nodes.groupBy("space").agg(n_pivots), "spaces")
    sample = _sample_pivots(
        points, nodes, pivot_counts.agg(F.max("n_pivots")).first()[0] or 0
    )
    radius = np.sqrt(2 - 2 * threshold) + _EPSILON

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack(
                [batch["space"].field("length"), batch["n_pivots"]]
            )
            for dim, pivot_count in np.unique(shapes, axis=0):
                shape_rows = batch.filter((shapes == (dim, pivot_count)).all(axis=1))
                # Any point is a valid pivot, so truncate or repeat each to match the dimension.
                pivots = _l2_normalize(
                    np.array([np.resize(pivot, dim) for pivot in sample[:pivot_count]])
                )
                for start in range(0, len(shape_rows), _ROWS_PER_BATCH):
                    chunk = shape_rows.slice(start, _ROWS_PER_BATCH)
                    unit_vectors = _l2_normalize(_to_scaled_matrix(chunk["embedding"]))
                    _, cells, is_home = find_cells_within_radius(
                        unit_vectors, pivots, radius
                    )
                    offsets = np.append(0, np.flatnonzero(is_home) + 1).astype(np.int32)
                    yield chunk.append_column(
                        "cells", pa.ListArray.from_arrays(offsets, cells)
                    )

    distinct_points = points.groupBy("node", "space").agg(
        F.count("*").alias("copies"), first("embedding").alias("embedding")
    )
    rows = distinct_points.join(pivot_counts, "space")
    schema = StructType([*rows.schema, *StructType.fromDDL("cells array<bigint>")])
    return materialize(
        rows.mapInArrow(assign_batches, schema).drop("n_pivots"), "cells"
    )


def find_cells_within_radius(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the point index, cell index and home-cell flag of every required cell assignment.

    A cross-cell pair is compared in the lower-numbered cell, so points are only replicated to
    cells numbered below their home cell.
    """
    sq_distances = _squared_distances(points, pivots)
    distances = np.sqrt(sq_distances)
    home_cells = distances.argmin(axis=1)
    min_distances = distances.min(axis=1)
    is_home_or_lower = np.arange(len(pivots)) <= home_cells[:, None]
    point_indices, cells = np.nonzero(
        is_home_or_lower & (distances <= min_distances[:, None] + 2 * radius)
    )
    # Tighter Euclidean bound: the hyperplane bisecting the two pivots must be within the radius.
    pivot_distances = np.sqrt(
        _squared_distances(pivots[home_cells], pivots)[point_indices, cells]
    )
    max_sq_diff = 2 * radius * pivot_distances + _EPSILON
    is_near = (
        sq_distances[point_indices, cells]
        - sq_distances[point_indices, home_cells[point_indices]]
        <= max_sq_diff
    )
    point_indices = point_indices[is_near]
    cells = cells[is_near]
    return point_indices, cells, cells == home_cells[point_indices]


def _join_cells(
    cell_assignments: DataFrame, threshold: float, cell_rows: int
) -> DataFrame:
    """Join each cell's home vectors to all its vectors; emit ``(node, n_links, root)`` per tile."""
    tile_size = 2 * cell_rows
    exploded = cell_assignments.withColumn("cell", explode("cells"))
    exploded = exploded.withColumn(
        "is_home", col("cell") == element_at("cells", -1)
    ).drop("cells")
    grid_sizes = exploded.groupBy("space", "cell").agg(
        ceil(count_if("is_home") / tile_size).alias("n_rows"),
        ceil(F.count("*") / tile_size).alias("n_columns"),
    )
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    with_grid_sizes = exploded.join(
        materialize(grid_sizes.filter(n_rows > 0), "cell-sizes"), ["space", "cell"]
    )

    # Tile ids are row-major. Each vector goes to one grid column; home vectors also go to one row.
    row, column = (pmod(xxhash64("node"), count) for count in (n_rows, n_columns))
    row_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    column_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    tile_ids = when(col("is_home"), array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    tiles = with_grid_sizes.withColumn("tile", explode(tile_ids)).select(
        *exploded.columns,
        "tile",
        (col("is_home") & (floor(col("tile") / n_columns) == row)).alias("is_left"),
        (col("tile") % n_columns == column).alias("is_right"),
    )
    tile_keys = ["space", "cell", "tile"]
    # Tiles are compute-heavy relative to their size, so Spark must not coalesce these partitions.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(cell_assignments.sparkSession), *tile_keys
    )
    return repartitioned.groupBy(*tile_keys).applyInArrow(
        lambda rows: _join_tile(rows, threshold),
        "node binary, n_links bigint, root binary",
    )


def _join_tile(rows: pa.Table, threshold: float) -> pa.Table:
    """Compute the link count and union-find root of each linked vector in one tile.

    A pair of home vectors is compared twice across the cell, once in each order. A home vector and
    a replica are compared only once, so that match is counted for both.
    """
    copies = rows["copies"].to_numpy()
    is_replica = ~rows["is_home"].to_numpy()
    left, right = (
        np.flatnonzero(rows[side].to_numpy()) for side in ("is_left", "is_right")
    )
    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for src, dst in _find_similar_pairs(
        _to_scaled_matrix(rows["embedding"]), left, right, threshold
    ):
        dst_is_replica = is_replica[dst]
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst[dst_is_replica], copies[src[dst_is_replica]])
        union_nodes(roots, src, dst)
    links = pa.table(
        {"node": rows["node"], "n_links": n_links, "root": rows["node"].take(roots)}
    )
    return links.filter(n_links > 0)


def _find_similar_pairs(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of left/right index pairs with cosine >= ``threshold``, excluding self-pairs.

    A float32 prefilter only drops candidates that miss the threshold by more than its rounding
    error. The final comparison uses float64.
    """
    norms = np.linalg.norm(points, axis=1)
    normalized_f32 = (points / norms[:, None]).astype(np.float32)
    right_f32 = normalized_f32[right].T
    prefilter_threshold = threshold - (points.shape[1] + 4) * np.finfo(np.float32).eps
    for start in range(0, len(left), _ROWS_PER_BATCH):
        batch = left[start : start + _ROWS_PER_BATCH]
        candidates = right[
            (normalized_f32[batch] @ right_f32).max(axis=0) >= prefilter_threshold
        ]
        cosines = (
            points[batch]
            @ points[candidates].T
            / np.outer(norms[batch], norms[candidates])
        )
        i, j = np.nonzero((cosines >= threshold) & (batch[:, None] != candidates))
        yield batch[i], candidates[j]


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    ).clip(0)


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return float64 rows, each scaled by a power of two to avoid over/underflow when squared."""
    points = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )
    return _rescale_rows(points)


def _rescale_rows(points: np.ndarray) -> np.ndarray:
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    points = _rescale_rows(points.astype(np.float64))
    return points / np.linalg.norm(points, axis=1, keepdims=True).clip(_EPSILON)
