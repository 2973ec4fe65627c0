"""Connected components of a graph with integer nodes.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020) until no
edges remain. Each iteration merges every node into the known reachable node with the smallest hash. Considering
direct neighbours alone would remove a constant fraction of the nodes, so the number of iterations is logarithmic in
the graph's size rather than dependent on its diameter. Like a partial aggregate, each task also computes the local
components of a batch of its own edges, which reduces both shuffle volume and the number of iterations.
"""

from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.scratch import checkpointed
from tillworks.session import enable_skew_join_optimization

# Half a million edges at Spark's default Arrow batch size.
ARROW_BATCHES_AT_ONCE = 50


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build edges between nodes that have equal, non-null values in all ``value_cols``.

    Each node is connected only to the smallest node in its group, so n nodes produce n - 1 edges, not all pairs.
    """
    node_values = df.select(F.col(node_col).alias("a"), *value_cols).dropna()
    hubs = (
        node_values.groupBy(*value_cols)
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b != last")
    )
    return node_values.join(hubs, list(value_cols)).filter("a != b").select("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with the smallest node of its ``component``.

    Nodes that have only self-loops are omitted, like isolated nodes.
    """
    enable_skew_join_optimization(edges.sparkSession)
    edges = checkpointed(
        edges.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a != b")
    )
    contractions = []
    while not (contractions and edges.isEmpty()):
        node_mapping = checkpointed(
            _contract_local_components(edges, seed=len(contractions))
        )
        contractions.append(node_mapping)
        edges = checkpointed(_relabel_edges(edges, node_mapping))

    labels = contractions.pop().toDF("node", "component")
    for node_mapping in reversed(contractions):
        labels = checkpointed(
            node_mapping.join(labels.toDF("into", "component"), "into", "left").select(
                "node", F.coalesce("component", "into").alias("component")
            )
        )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    # Checkpoint the minima so that adaptive execution can split a giant component's skewed partition in this join.
    return labels.join(checkpointed(min_nodes), "component").select(
        "node", F.col("smallest").alias("component")
    )


def _contract_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` ``into`` the node with the smallest hash reachable within any single batch of edges."""
    batches_per_chunk = ARROW_BATCHES_AT_ONCE

    # Nested so that it is serialised with the job and executors do not need this package installed.
    def find_local_roots(batches):
        while chunk := list(islice(batches, batches_per_chunk)):
            endpoints, hashes = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk)]
            ).reshape(2, -1)
            # For a fixed seed, distinct 64-bit integers never have colliding hashes.
            hashes, first_index, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            a, b = np.split(inverse, 2)
            root = np.arange(len(hashes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {
                    "node": endpoints[first_index],
                    "into": endpoints[first_index][root],
                    "hash": hashes[root],
                }
            )

    return (
        edges.select(
            "a",
            "b",
            *(
                F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_hash")
                for endpoint in "ab"
            ),
        )
        .mapInArrow(find_local_roots, "node long, into long, hash long")
        .groupBy("node")
        .agg(F.min_by("into", "hash").alias("into"))
    )


def _relabel_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    return (
        edges.join(node_mapping.toDF("a", "new_a"), "a")
        .join(node_mapping.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
