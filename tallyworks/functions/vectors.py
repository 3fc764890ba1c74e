"""Arithmetic on low-dimensional vectors stored as arrays of doubles."""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, from_json, lit, transform, zip_with


def vector_literal(values: np.ndarray) -> Column:
    """Convert a small vector or matrix to a single literal column."""
    data_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), data_type)


def sum_elements(vector: Column) -> Column:
    """Sum the elements of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def elementwise_product(left: Column, right: Column) -> Column:
    """Multiply two vectors element-wise."""
    return zip_with(left, right, lambda a, b: a * b)


def multiply_by_matrix(vector: Column, matrix: np.ndarray) -> Column:
    """Multiply the first ``len(matrix)`` elements of a vector by the matrix."""
    truncated = F.slice(vector, 1, len(matrix))
    return transform(
        vector_literal(matrix.T),
        lambda matrix_column: sum_elements(
            elementwise_product(truncated, matrix_column)
        ),
    )


def weighted_sum(vector_column: str, n_dimensions: int) -> Column:
    """Sum the vectors in ``vector_column``, weighted by each row's ``weight``.

    Each element uses a plain sum, allowing map-side aggregation. Null vectors count as zero.
    """
    sums = [
        f"coalesce(sum(weight * {vector_column}[{i}]), 0)" for i in range(n_dimensions)
    ]
    return expr(f"CAST(array({', '.join(sums)}) AS ARRAY<DOUBLE>)")
