"""PageRank and hitting probabilities for random walks over observed transitions.

Both are linear systems ``x = base + M x`` over the nodes. Each iteration joins the node values to
the edges and aggregates, so it scales to any number of nodes.
Edges have ``source``, ``target`` and ``weight`` columns, with one row per distinct pair.
"""

from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from millrace.frames import create_literal_df
from millrace.operators.columns import union_by_name
from millrace.operators.skew import (
    SALT_COLUMN,
    SkewedKeys,
    find_skewed_keys,
    salted_join,
)
from millrace.storage.scratch import materialize

STEPS_PER_CYCLE = 10
EDGES_PER_TASK = 2_000_000


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, damping: float = 0.85, **solver_options
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Scores sum to 1.

    With probability ``damping`` the walk follows an edge, chosen by weight. Otherwise, and always from a
    dangling node, it teleports to a random node. Teleportation is uniform and only scales the scores,
    so normalizing once at the end avoids a sum over all nodes in every iteration.
    """
    matrix_df = _normalize_edge_weights(edges_df).selectExpr(
        "source AS giver", "target AS taker", f"{damping}D * share AS factor"
    )
    ranks_df = solve_fixed_point(
        nodes_df.selectExpr("node", "1D AS base"), matrix_df, **solver_options
    )
    return ranks_df.select(
        "node", (col("value") / ranks_df.agg(F.sum("value")).scalar()).alias("score")
    )


def compute_hitting_probabilities(
    edges_df: DataFrame, goal, dead_end, tolerance: float = 1e-12, **solver_options
) -> DataFrame:
    """Compute the probability (``chance``) that a walk from each ``node`` reaches ``goal`` before ``dead_end``.

    Nodes missing from the result cannot reach the goal.
    """
    spark = edges_df.sparkSession
    node_type = dict(edges_df.dtypes)["source"]
    # Self-loops only delay a walk, so dropping them does not change the probabilities.
    transitions_df = edges_df.filter(
        (col("source") != col("target")) & ~col("source").isin(goal, dead_end)
    )
    goal_df = create_literal_df(spark, [(goal, 1.0)], f"node {node_type}, base double")
    nodes_df = union_by_name(
        goal_df, transitions_df.selectExpr("source AS node", "0D AS base").distinct()
    )
    matrix_df = _normalize_edge_weights(transitions_df).selectExpr(
        "target AS giver", "source AS taker", "share AS factor"
    )
    probabilities_df = solve_fixed_point(
        nodes_df, matrix_df, tolerance, **solver_options
    )
    return probabilities_df.selectExpr("node", "least(greatest(value, 0), 1) AS chance")


def solve_fixed_point(
    nodes_df: DataFrame,
    matrix_df: DataFrame,
    tolerance: float = 1e-9,
    max_steps: int = 2_000,
) -> DataFrame:
    """Solve ``x = base + M x`` by fixed-point iteration and return the ``value`` of each ``node``.

    ``matrix_df`` holds the entries of ``M`` as ``giver`` (column), ``taker`` (row) and ``factor``.
    Plain iteration converges slowly when a few nodes link only to each other, so the solver runs in
    cycles. Each ends with the linear combination of its iterates that minimizes the residual
    (reduced rank extrapolation), which takes one small aggregation to find.
    Iteration stops when another step would change no value by more than the relative ``tolerance``.
    Raises ``RuntimeError`` after ``max_steps`` rather than returning unconverged values.
    """
    # A self-loop on each node adds its base in every step and carries its previous iterates forward.
    edges_df = materialize(
        union_by_name(
            matrix_df, nodes_df.selectExpr("node AS giver", "node AS taker", "base")
        )
    )
    hot_keys = find_skewed_keys(edges_df, ["giver"])
    # Cache the edges partitioned and sorted by join key, so they are shuffled and sorted only once.
    join_keys = ["giver", SALT_COLUMN] if hot_keys.pieces else ["giver"]
    num_partitions = max(ceil(edges_df.count() / EDGES_PER_TASK), 1)
    edges_df = (
        hot_keys.salt(edges_df)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    iterates_df = nodes_df.selectExpr("node", "base AS x0")
    try:
        for _ in range(ceil(max_steps / STEPS_PER_CYCLE)):
            for step in range(STEPS_PER_CYCLE):
                iterates_df = _compute_next_iterate(
                    iterates_df, edges_df, hot_keys, step
                )
            iterates_df = materialize(iterates_df)
            weights, residual_bound = _compute_extrapolation_weights(iterates_df)
            weighted_sum_sql = " + ".join(
                f"{weight!r}D * x{step}" for step, weight in enumerate(weights, 1)
            )
            iterates_df = iterates_df.selectExpr("node", f"{weighted_sum_sql} AS x0")
            if residual_bound <= tolerance:
                return iterates_df.toDF("node", "value")
    finally:
        edges_df.unpersist()
    raise RuntimeError(f"No convergence within {max_steps} steps")


def _normalize_edge_weights(edges_df: DataFrame) -> DataFrame:
    totals_df = edges_df.groupBy("source").agg(F.sum("weight").alias("total"))
    return salted_join(edges_df, totals_df, ["source"]).selectExpr(
        "source", "target", "weight / total AS share"
    )


def _compute_next_iterate(
    iterates_df: DataFrame, edges_df: DataFrame, hot_keys: SkewedKeys, step: int
) -> DataFrame:
    """Append the next iterate to the columns ``x0`` through ``x<step>``."""
    joined_df = hot_keys.join(edges_df, iterates_df.withColumnRenamed("node", "giver"))
    previous_iterates = (
        expr(f"max(IF(base IS NULL, NULL, x{k})) AS x{k}") for k in range(step + 1)
    )
    next_iterate = expr(f"sum(coalesce(base, factor * x{step})) AS x{step + 1}")
    return joined_df.groupBy(expr("taker AS node")).agg(
        *previous_iterates, next_iterate
    )


def _compute_extrapolation_weights(iterates_df: DataFrame) -> tuple[list[float], float]:
    """Return weights that sum to 1 and minimize a cycle's combined residual, plus an upper bound on that residual."""
    steps = STEPS_PER_CYCLE
    residuals_df = iterates_df.selectExpr(
        *(
            f"(x{k + 1} - x{k}) / greatest(abs(x{steps}), 1) AS d{k}"
            for k in range(steps)
        )
    )
    upper_indices = np.triu_indices(steps)
    gram_matrix = np.zeros((steps, steps))
    gram_matrix[upper_indices] = residuals_df.selectExpr(
        *(f"coalesce(sum(d{i} * d{j}), 0)" for i, j in zip(*upper_indices))
    ).first()
    gram_matrix += np.triu(gram_matrix, 1).T
    norms = np.sqrt(gram_matrix.diagonal())
    if not norms.all():
        return [0.0] * (steps - 1) + [1.0], 0.0
    # The ridge term dominates the rounding error of the sums, which keeps the bound conservative.
    normalized_gram = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(steps)
    weights = np.linalg.solve(normalized_gram, 1 / norms) / norms
    return (weights / weights.sum()).tolist(), float(weights.sum() ** -0.5)
