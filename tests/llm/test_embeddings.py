"""Test the vector range join against a brute-force pairwise comparison."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq

from tallyworks.llm import jobs, sql
from tallyworks.llm.embeddings import (
    find_cells_within_radius,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import compute_component_ids, with_conflicting_columns
from tests.support import create_arrow_table, assert_results_equal, create_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 0.0],
    [1.0, np.nan, 0.0],
    [1.0, np.inf, 0.0],
]
INVALID_EMBEDDINGS += [[1.0, -np.inf, 0.0], [None], [np.nan]]


def brute_force_dedup(rows: list[tuple]) -> Counter:
    groups, adjacency = {}, [[] for _ in rows]
    for index, (vec_id, embedding, label) in enumerate(rows):
        vector = np.array(embedding or [0], np.float32).astype(np.float64)
        if None not in (vec_id, label) and np.isfinite(vector).all() and vector.any():
            groups.setdefault((label, len(vector)), {})[index] = vector
    for members in groups.values():
        indices = np.array(list(members))
        points = np.array(list(members.values()))
        norms = np.linalg.norm(points, axis=1)
        for index, similarities in zip(
            indices, points @ points.T / np.outer(norms, norms), strict=True
        ):
            adjacency[index] = indices[
                (similarities >= 0.98) & (indices != index)
            ].tolist()
    ids = [row[0] for row in rows]
    results = zip(
        ids, map(len, adjacency), compute_component_ids(ids, adjacency), strict=True
    )
    return Counter(
        (row_id, n_links, component_id, row_id == component_id)
        for row_id, n_links, component_id in results
    )


def generate_vector_rows(n_rows: int) -> list[tuple]:
    """Generate vectors, a third in one cluster, in few dimensions so that matches often span cells."""
    rng = np.random.default_rng(4)
    points = rng.normal(size=(n_rows, 4))
    points[::3] = 1 + 0.08 * points[::3]
    points[::10] = points[0]
    points *= 2.0 ** rng.integers(-1, 2, (n_rows, 1))
    return [
        (n_rows - index, point.tolist(), index % 7 // 5)
        for index, point in enumerate(points)
    ]


def test_partitioned_join_finds_each_pair_exactly_once(spark):
    rows = generate_vector_rows(900)
    rows += [
        (1_000 + index, vector, 0)
        for index, vector in enumerate(INVALID_EMBEDDINGS * 2)
    ]
    rows += [
        (2_000, [1.0] * 4, None),
        (2_001, [1.0] * 4, None),
        (None, [1.0] * 4, 0),
        rows[1],
    ]
    # The first two have a cosine similarity of exactly 49/50; the third is just below the threshold.
    rows += [(3_000, [1.0, 0, 0, 0, 0], 0), (3_001, [49.0, 9, 3, 3, 0], 0)]
    rows += [
        (3_002, [49.0, -9, -3, -3, 0.1], 0),
        (3_003, [1e-30], 0),
        (3_004, [1e30], 0),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(create_df(spark, VECTOR_SCHEMA, rows)), cell_rows=30
    )
    actual = Counter(map(tuple, result_df.collect()))
    assert actual == brute_force_dedup(rows)
    assert {(3_001, 1, 3_000, False), (3_002, 0, 3_002, True)} <= actual.keys()


def test_pairs_near_threshold_use_double_precision(spark):
    rng, rows = np.random.default_rng(6), []
    for pair_index in range(200):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        neighbor = 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal
        rows += [
            (2 * pair_index, base.tolist(), 0),
            (2 * pair_index + 1, neighbor.tolist(), 0),
        ]
    actual = find_near_duplicate_vectors(
        create_df(spark, VECTOR_SCHEMA, rows), cell_rows=40
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows)
    assert 100 < sum(row.n_links for row in actual) < 300


def test_replicates_only_points_near_cell_boundaries():
    points = np.random.default_rng(5).normal(size=(2_000, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    point_indices, _, is_primary_cell = find_cells_within_radius(
        points, points[:20], 0.05
    )
    assert point_indices[is_primary_cell].tolist() == list(range(len(points)))
    assert len(points) < len(point_indices) < 1.3 * len(points)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_df(spark, VECTOR_SCHEMA, [])).collect() == []
    )


def test_job_matches_reference_sql(spark, tmp_path):
    rows = generate_vector_rows(200) + [
        (500 + index, vector, 0) for index, vector in enumerate(INVALID_EMBEDDINGS)
    ]
    table = create_arrow_table(VECTOR_SCHEMA, rows)
    pq.write_table(table, tmp_path / "embeddings.parquet")
    with duckdb.connect() as connection:
        expected = (
            connection.register("embeddings", table)
            .sql(sql.EMBEDDING_DEDUP_SQL)
            .to_arrow_table()
        )
    assert_results_equal(jobs.embedding_dedup(spark, str(tmp_path)), expected)
