"""Partition-local step of the connected components algorithm, run in Python workers."""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# About a million edges at Spark's default batch size. Limits task memory without affecting correctness.
BATCHES_PER_CHUNK = 100


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in 0..num_nodes-1 with the lowest node ID in its connected component."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[src] != labels[dst]).any():
        src, dst = src[labels_differ], dst[labels_differ]
        endpoint_labels = labels[src], labels[dst]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node with the lowest-ranked node reachable within its chunk of edges, and that leader's rank."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = (
            pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
            .combine_chunks()
            .dictionary_encode()
        )
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[node_indices] = np.concatenate(
            [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(ranks, kind="stable")
        rank_positions = np.argsort(rank_order)
        leader_indices = rank_order[
            label_components(len(nodes), *np.split(rank_positions[node_indices], 2))[
                rank_positions
            ]
        ]
        yield pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(leader_indices),
                "rank": ranks[leader_indices],
            }
        )
