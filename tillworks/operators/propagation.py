"""Propagate values along weighted edges until they converge, as in PageRank or an absorbing Markov chain.

Only joins and aggregations are used, regardless of graph size. Each pass propagates the residual one hop. Where the
residual decays slowly, as among pages that only a crawler visits, plain iteration would never finish, so:

* edges with a weight close to 1 are first replaced by shortcut edges, doubling their hop length each time;
* after each round of passes, the remaining flow is estimated from the last few by least squares (reduced-rank
  extrapolation). Only a small Gram matrix of their inner products is collected to the driver.

The edge count can be quadratic in the node count, yet edges compress so well that Spark would collect and broadcast
them on every pass. Join hints keep them on the executors.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.errors import JobError
from tillworks.operators.frames import union_by_name
from tillworks.scratch import checkpointed
from tillworks.session import map_concurrently, enable_skew_join_optimization

HEAVY_EDGE_WEIGHT = 0.9
# Enough doublings for any weight distinguishable from 1 in double precision to decay.
MAX_DOUBLINGS = 56
PASSES_PER_ROUND = 16
PASSES_PER_CHECKPOINT = 8
EXTRAPOLATED_PASSES = 8
ROUNDING_TOLERANCE = 1e-14


def propagate(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-8, max_rounds: int = 100
) -> DataFrame:
    """Solve for each node's ``value``: its ``base`` plus the sum of ``weight`` times ``origin`` value over its edges.

    ``nodes`` has the columns ``node`` and ``base``; ``edges`` has ``node``, ``origin`` and ``weight``, with both
    endpoints in ``nodes``. Bases and weights must be non-negative, and flow must decay along every cycle it reaches.
    A node that receives no flow gets exactly 0. Iteration stops when no relative change exceeds ``tolerance``.
    """
    enable_skew_join_optimization(nodes.sparkSession)
    nodes, edges = _shortcut_heavy_edges(
        nodes.selectExpr("node", "double(base) AS base"),
        edges.selectExpr("node", "origin", "double(weight) AS weight"),
    )
    # A self-loop flagged ``own`` preserves each node's columns through a pass without a second join.
    augmented_edges = checkpointed(
        edges.withColumn("own", F.lit(False)).union(
            nodes.selectExpr("node", "node AS origin", "0D", "true")
        )
    )
    state = nodes.withColumn("value", F.lit(0.0))
    for _ in range(max_rounds):
        state = _propagate_residuals(state, augmented_edges)
        if state.filter(F.col("change") > tolerance * F.col("value")).isEmpty():
            return state.select("node", "value")
    raise JobError(
        f"Values were still moving after {max_rounds * PASSES_PER_ROUND} passes"
    )


def _shortcut_heavy_edges(nodes: DataFrame, edges: DataFrame) -> list[DataFrame]:
    """Substitute the origin's equation for every heavy edge until none remain. The solution is unchanged."""
    is_heavy = F.col("weight") > HEAVY_EDGE_WEIGHT
    for _ in range(MAX_DOUBLINGS):
        nodes, edges = map_concurrently(
            nodes.sparkSession, checkpointed, _eliminate_self_loops(nodes, edges)
        )
        heavy_edges = edges.filter(is_heavy).toDF("node", "via", "share").hint("merge")
        if heavy_edges.isEmpty():
            break
        base_contributions = heavy_edges.join(
            nodes.toDF("via", "base"), "via"
        ).selectExpr("node", "share * base AS base")
        two_hop_paths = heavy_edges.join(edges.toDF("via", "origin", "weight"), "via")
        nodes = (
            union_by_name([nodes, base_contributions])
            .groupBy("node")
            .agg(F.sum("base").alias("base"))
        )
        edges = (
            union_by_name(
                [
                    edges.filter(~is_heavy),
                    two_hop_paths.selectExpr(
                        "node", "origin", "share * weight AS weight"
                    ),
                ]
            )
            .groupBy("node", "origin")
            .agg(F.sum("weight").alias("weight"))
        )
    return [nodes, edges]


def _eliminate_self_loops(nodes: DataFrame, edges: DataFrame) -> list[DataFrame]:
    """Remove self-loops by rescaling each node's base and remaining edge weights."""
    loop_gains = (
        edges.filter("node = origin")
        .groupBy("node")
        .agg(F.expr("try_divide(1, 1 - sum(weight)) AS gain"))
    )
    non_loop_edges = edges.filter("node != origin")
    return [
        nodes.join(loop_gains, "node", "left").selectExpr(
            "node", "base * coalesce(gain, 1) AS base"
        ),
        non_loop_edges.join(loop_gains, "node", "left").selectExpr(
            "node", "origin", "weight * coalesce(gain, 1) AS weight"
        ),
    ]


def _propagate_residuals(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate each equation's residual for one round and add the resulting correction to the values."""
    flow_cols = [f"flow_{pass_number}" for pass_number in range(PASSES_PER_ROUND + 1)]
    residual = F.col("base") + F.col("inflow") - F.col("value")
    significant_residual = F.when(
        F.abs(residual) > ROUNDING_TOLERANCE * F.abs("value"), residual
    ).otherwise(0)
    state = _run_propagation_pass(
        state.select("node", "base", "value"), edges, "value", "inflow"
    )
    state = state.select(
        "node", "base", "value", significant_residual.alias(flow_cols[0])
    )
    for pass_number, (input_col, output_col) in enumerate(pairwise(flow_cols), start=1):
        state = _run_propagation_pass(state, edges, input_col, output_col)
        if pass_number % PASSES_PER_CHECKPOINT == 0:
            state = checkpointed(state)
    coefficients = _fit_extrapolation_coefficients(
        state, flow_cols[-EXTRAPOLATED_PASSES - 1 :]
    )
    delta = sum(
        F.col(flow_col) * (1 + coefficients.get(flow_col, 0))
        for flow_col in flow_cols[:-1]
    )
    return state.withColumns(
        {
            "value": F.col("value") + delta,
            "change": F.greatest(F.abs(delta), F.abs(flow_cols[0])),
        }
    )


def _run_propagation_pass(
    state: DataFrame, edges: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    passthrough_cols = (
        F.expr(f"sum(if(own, {name}, 0)) AS {name}") for name in state.columns[1:]
    )
    return (
        edges.join(
            state.withColumnRenamed("node", "origin").hint("shuffle_hash"), "origin"
        )
        .groupBy("node")
        .agg(*passthrough_cols, F.expr(f"sum(weight * {input_col}) AS {output_col}"))
    )


def _fit_extrapolation_coefficients(
    state: DataFrame, flow_cols: list[str]
) -> dict[str, float]:
    """Fit least-squares coefficients so that the differences between successive flows approximate the last flow."""
    terms = [
        *(f"({earlier} - {later})" for earlier, later in pairwise(flow_cols)),
        flow_cols[-1],
    ]
    row_indices, col_indices = np.triu_indices(len(terms))
    gram = np.zeros((len(terms), len(terms)))
    inner_products = (
        f"coalesce(sum({terms[i]} * {terms[j]}), 0)"
        for i, j in zip(row_indices, col_indices, strict=True)
    )
    gram[row_indices, col_indices] = gram[col_indices, row_indices] = list(
        state.selectExpr(*inner_products).first()
    )
    norms = np.sqrt(gram.diagonal()[:-1])
    norms[norms == 0] = 1
    normalized_gram = gram[:-1, :-1] / norms / norms[:, None]
    coefficients = (
        np.linalg.lstsq(
            normalized_gram, gram[:-1, -1] / norms, rcond=ROUNDING_TOLERANCE
        )[0]
        / norms
    )
    return dict(zip(flow_cols[:-1], coefficients.tolist(), strict=True))
