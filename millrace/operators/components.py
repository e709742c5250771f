"""Connected components for graphs of any diameter.

Uses iterative graph contraction (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration assigns nodes a new pseudo-random rank and merges each node into its
leader, the lowest-ranked locally reachable node. The graph shrinks by a constant factor per iteration
regardless of topology, so a chain of n nodes takes about log n iterations rather than n.

Local reachability follows the edges processed in the same task as one of the node's own edges. This
covers at least its neighbours and cuts off the long tail of small iterations. Edges are never grouped
by node, so the edges of a high-degree node stay distributed across tasks.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from millrace.operators.local_components import propose_leaders
from millrace.operators.skew import find_skewed_keys, salted_join
from millrace.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by one of its member nodes."""
    edges = edges.toDF("a", "b").dropna()
    leader_mappings = []
    for seed in count():
        leader_mappings.append(materialize(_choose_leaders(edges, seed)))
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
        if edges.isEmpty():
            break
    # Later mappings are smaller, so resolve them in reverse order, joining each one only once.
    components = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        resolved = salted_join(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = resolved.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.dtypes[0][1]
    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    candidates = ranked_edges.mapInArrow(
        propose_leaders, f"node {node_type}, leader {node_type}, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    skew_by_endpoint = {
        endpoint: find_skewed_keys(edges, [endpoint]) for endpoint in ("a", "b")
    }
    for endpoint, skewed_keys in skew_by_endpoint.items():
        edges = skewed_keys.join(
            skewed_keys.salt(edges), leaders.toDF(endpoint, f"leader_{endpoint}")
        )
    cross_edges = edges.filter("leader_a != leader_b")
    return cross_edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()
