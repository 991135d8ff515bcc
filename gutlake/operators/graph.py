"""Connected components for graphs of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gutlake.operators.joins import with_group_totals
from gutlake.storage import materialize, materialize_as_parquet

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``Node`` of a two-column edge list with the smallest node in its ``Component``.

    The graph is contracted until its edges fit in one task: each node picks itself or a neighbour
    as leader, and nodes with the same leader are merged. The leader hash is reseeded on every
    iteration, so even a long path shrinks by a constant factor (Łącki, Mirrokni and Włodarczyk 2018).
    """
    edges = materialize(edges.toDF("Node", "Other"))
    contractions = []
    while edges.count() > edges_per_task:
        leaders = materialize_as_parquet(
            _choose_leaders(edges, seed=len(contractions)), "leaders"
        )
        contractions.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))
    node_type = dict(edges.dtypes)["Node"]
    roots = edges.repartition(1).mapInArrow(
        _find_roots, f"Node {node_type}, Root {node_type}"
    )
    for leaders in reversed(contractions):
        # A component contracted to a single node has no edges left, so that node is its root.
        leader_roots = leaders.join(roots.toDF("Leader", "Root"), "Leader", "left")
        roots = leader_roots.selectExpr("Node", "coalesce(Root, Leader) AS Root")
    components = with_group_totals(
        materialize(roots), ["Root"], expr("min(Node) AS Component")
    )
    return components.select("Node", "Component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, Node, Node, Node, Other, Other, Node, Other, Other) AS (Node, Candidate)"
    )
    leader = expr(
        f"min(struct(xxhash64({seed}, Candidate), Candidate)).Candidate AS Leader"
    )
    return candidates.groupBy("Node").agg(leader)


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("Node", "One"), "Node")
        .join(leaders.toDF("Other", "Two"), "Other")
        .filter("One != Two")
        .selectExpr("least(One, Two) AS Node", "greatest(One, Two) AS Other")
        .distinct()
    )


def _find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each node's root using vectorized union-find with path compression."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("Node", "Other") for batch in batches]
    )
    nodes = endpoints.dictionary_encode()
    src, dst = nodes.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(nodes.dictionary))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch(
        {"Node": nodes.dictionary, "Root": nodes.dictionary.take(root)}
    )
