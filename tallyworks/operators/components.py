"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyworks.operators.ordered import get_hot_group_threshold
from tallyworks.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the undirected graph with edges ``(a, b)``.

    Each component is identified by one of its nodes. Nodes with only self-loops are omitted.

    Each iteration merges every node into the node with the highest random priority in its
    neighbourhood. This removes a constant fraction of the nodes, so the number of iterations is
    logarithmic in component size regardless of diameter, and no neighbourhood is collected in one
    task. Once the edge count is within the hot group threshold, local union-find labels the rest.
    """
    merges = []
    edges = materialize(edges.select("a", "b").filter(col("a") != col("b")), "edges")
    while edges.count() > get_hot_group_threshold(edges.sparkSession):
        merges.append(
            materialize(_pick_random_representatives(edges, seed=len(merges)), "merges")
        )
        edges = materialize(_contract_edges(edges, merges[-1]), "edges")
    return _compose_merges(
        [*merges, materialize(_label_components_locally(edges), "merges")]
    )


def union_nodes(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair of nodes in ``a`` and ``b`` using in-place, local union-find.

    ``roots`` starts as ``arange(n_nodes)`` and always maps each node to the smallest in its set.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _label_components_locally(edges: DataFrame) -> DataFrame:
    """Label connected components in a single task. The number of edges must be bounded."""

    def label_nodes(edge_table: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            edge_table["a"].chunks + edge_table["b"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        roots = np.arange(len(endpoints.dictionary))
        union_nodes(roots, *np.split(endpoints.indices.to_numpy(), 2))
        return pa.table({"node": nodes, "component": nodes.take(roots)})

    node_type = edges.schema["a"].dataType
    schema = StructType().add("node", node_type).add("component", node_type)
    return (
        edges.withColumn("rest", lit(True))
        .groupBy("rest")
        .applyInArrow(label_nodes, schema)
    )


def _pick_random_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the highest seeded hash among itself and its neighbours."""
    priorities = [
        struct(
            xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("component")
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), greatest(*priorities).alias("to")
    )
    return candidates.groupBy("node").agg(F.max("to")["component"].alias("component"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        joined = edges.join(
            representatives.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _compose_merges(merges: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings into final labels, starting from the last and smallest."""
    labels = merges[-1]
    for representatives in reversed(merges[:-1]):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = representatives.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels
