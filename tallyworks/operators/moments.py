"""Second moments of low-dimensional vectors, for solving linear models in closed form."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from tallyworks.functions.vectors import weighted_sum


def compute_gram_matrices(
    df: DataFrame, n_dimensions: int, part_id: Column, n_parts: int
) -> np.ndarray:
    """Compute a weighted Gram matrix for each value of the zero-based ``part_id``.

    ``df`` must have ``vector`` and ``weight`` columns. A single aggregation yields ``n_parts``
    square matrices, regardless of the row count.
    """
    entries = df.select(
        "*", part_id.alias("part"), posexplode("vector").alias("place", "entry")
    )
    sums = (
        entries.withColumn("weight", col("weight") * col("entry"))
        .groupBy("part", "place")
        .agg(weighted_sum("vector", n_dimensions))
    )
    matrices = np.zeros((n_parts, n_dimensions, n_dimensions))
    for part_index, row_index, gram_row in sums.take(n_parts * n_dimensions):
        matrices[part_index, row_index] = gram_row
    return matrices
