"""Item embeddings from ``(owner, item, weight)`` links, computed by truncated SVD.

Owners are users or documents, and items are movies or words. Items linked to similar owners get
similar vectors. The method is subspace iteration (Halko, Martinsson and Tropp, 2011) on the link
matrix, scaled by regularised degrees (Qin and Rohe, 2013): each iteration averages the item vectors
per owner, then averages the owner vectors per item.
"""

from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    octet_length,
    transform,
    zeroifnull,
)

from tallyworks.functions.vectors import (
    elementwise_product,
    multiply_by_matrix,
    vector_literal,
    weighted_sum,
)
from tallyworks.operators.iteration import (
    PartitionedLinks,
    prepared_links,
    iterate_with_checkpoints,
)
from tallyworks.operators.joins import NARROW_ROW_BYTES, lookup_join
from tallyworks.operators.moments import compute_gram_matrices
from tallyworks.workspace import materialize

# Each iteration amplifies the dominant dimensions. Many more would push the weaker ones below
# double precision, because the vectors are orthogonalized only at the end.
_N_PASSES = 3
_GROWTH_TOLERANCE = 1e-14
# A dimension's squared norm scales as its singular value to this power: 2, plus 4 per iteration.
_GROWTH_EXPONENT = 2 + 4 * _N_PASSES
# Dimensions below this relative singular value are lost in rounding error and are dropped.
MIN_STRENGTH = _GROWTH_TOLERANCE ** (1 / _GROWTH_EXPONENT)

# Added to each owner's degree when averaging, to limit the influence of low-degree owners.
OWNER_DAMPING = 20


@dataclass(frozen=True)
class Embedding:
    """Materialized ``(item, degree, mass, vector)`` rows and their relative singular values.

    ``degree`` is an item's total weight, and ``mass`` is its degree plus the mean degree. There are
    fewer than ``n_sought`` dimensions if the link matrix has lower rank. ``strengths`` holds the
    relative singular values, descending from 1; multiply by ``scale`` to compare fits of the same
    dimensionality. ``noise`` is the noise floor for the strengths, if it was measured.
    """

    items: DataFrame
    strengths: np.ndarray
    n_sought: int
    scale: float
    noise: float = MIN_STRENGTH


def embed_items(
    links: DataFrame, n_dimensions: int, damping: int = OWNER_DAMPING
) -> Embedding:
    """Fit item embeddings to links with positive weights.

    ``links`` is read several times. The weights of duplicate links are summed.
    """
    dims = range(n_dimensions)
    weight = col("weight")

    def sum_by_item(df: DataFrame, element_exprs: list[str]) -> DataFrame:
        return (
            df.withColumn("vector", expr(f"array({', '.join(element_exprs)})"))
            .groupBy("item")
            .agg(
                F.sum(weight).alias("degree"),
                weighted_sum("vector", n_dimensions).alias("sum"),
            )
        )

    random_init_exprs = [f"xxhash64({dim}, owner) / 1E19" for dim in dims]
    initial_sums = materialize(sum_by_item(links, random_init_exprs), "start")
    averages = avg("degree"), avg(octet_length(col("item").cast("string")))
    n_items, mean_degree, id_bytes = initial_sums.agg(
        count("*"), *map(zeroifnull, averages)
    ).first()
    item_bytes = NARROW_ROW_BYTES + id_bytes + 8 * n_dimensions
    regularised_degree = col("degree") + mean_degree
    item_mean = transform("sum", lambda x: x / regularised_degree)

    weighted_terms = {f"sum_{dim}": expr(f"weight * vector[{dim}]") for dim in dims}
    owner_mean_exprs = [
        f"{name} / (owner_degree + {damping})" for name in weighted_terms
    ]
    with prepared_links(links, "owner", "item", n_items, item_bytes) as graph:

        def update_item_sums(item_sums: DataFrame) -> DataFrame:
            joined = graph.with_items(
                item_sums.select("item", item_mean.alias("vector"))
            )
            links_with_sums = graph.with_owner_sums(
                joined, owner_degree=weight, **weighted_terms
            )
            return sum_by_item(links_with_sums, owner_mean_exprs)

        item_sums = iterate_with_checkpoints(update_item_sums, initial_sums, _N_PASSES)
    items = item_sums.select(
        "item", "degree", regularised_degree.alias("mass"), item_mean.alias("vector")
    )
    return _orthogonalize(items, n_dimensions)


def fold_in_items(embedding: Embedding, links: DataFrame) -> Embedding:
    """Add the unseen items in ``links``, with the vectors one more iteration would give them."""
    n_dimensions = len(embedding.strengths)
    vector = col("vector")
    (mean_degree,) = embedding.items.agg(zeroifnull(avg("degree"))).first()
    item_vectors = embedding.items.select("item", "vector")

    def average_vectors(grouped: GroupedData, damping: float) -> DataFrame:
        degree = F.sum("weight").alias("degree")
        sums = grouped.agg(degree, weighted_sum("vector", n_dimensions).alias("vector"))
        damped = sums.withColumn("mass", col("degree") + damping)
        return damped.withColumn(
            "vector", transform("vector", lambda x: x / col("mass"))
        )

    with prepare_vector_links(links, item_vectors, n_dimensions) as graph:
        owner_vectors = average_vectors(
            graph.by_owner(graph.with_items(item_vectors)), OWNER_DAMPING
        )
        owner_vectors = materialize(owner_vectors.select("owner", "vector"), "owners")
        unmatched_links = graph.with_items(item_vectors.select("item"), "left_anti")
        new_item_groups = lookup_join(
            unmatched_links, owner_vectors, "owner", "left"
        ).groupBy("item")
        rescaled_vector = elementwise_product(
            vector, vector_literal(embedding.strengths**-2.0)
        )
        new_items = average_vectors(new_item_groups, mean_degree).withColumn(
            "vector", rescaled_vector
        )
        return replace(
            embedding,
            items=materialize(embedding.items.unionByName(new_items), "vectors"),
        )


def prepare_vector_links(
    links: DataFrame, vectors: DataFrame, n_dimensions: int
) -> AbstractContextManager[PartitionedLinks]:
    """Prepare links for joins to materialized item vectors without shuffling a vector per link."""
    mean_id_length = zeroifnull(avg(octet_length(col("item").cast("string"))))
    n_items, id_bytes = vectors.agg(count("*"), mean_id_length).first()
    item_bytes = NARROW_ROW_BYTES + id_bytes + 8 * n_dimensions
    return prepared_links(links, "owner", "item", n_items, item_bytes)


def _orthogonalize(items: DataFrame, n_dimensions: int) -> Embedding:
    """Project the vectors onto orthogonal dimensions, ordered by descending singular value."""
    weighted = items.withColumn("weight", col("mass"))
    (gram_matrix,) = compute_gram_matrices(weighted, n_dimensions, lit(0), n_parts=1)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    top_dims = np.flatnonzero(eigenvalues > _GROWTH_TOLERANCE * eigenvalues[-1])[::-1]
    projected = multiply_by_matrix(
        col("vector"), eigenvectors[:, top_dims] / np.sqrt(eigenvalues[top_dims])
    )
    strengths = (eigenvalues[top_dims] / eigenvalues[-1]) ** (1 / _GROWTH_EXPONENT)
    item_vectors = materialize(items.withColumn("vector", projected), "vectors")
    return Embedding(
        item_vectors, strengths, n_dimensions, eigenvalues[-1] ** (1 / _GROWTH_EXPONENT)
    )
