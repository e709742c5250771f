"""Build the trie for one shard of sorted paths from a padded matrix of turn ids.

A path is a row of digests: a prefix digest covering all earlier turns, followed by one digest per turn.
After sorting, the paths under any node are contiguous. A row starts a new node at the first column where it differs
from the previous row, and at every later column. Each node metric is then a sum or minimum over a run of rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DIGEST_BYTES = 16
_PADDING = 0

SUM_COLUMNS = ["n_convs", "n_children", "n_forks", "saved_bytes"]
NODE_SCHEMA = (
    f"conv_id long, depth long, parent_conv_id long, {' long, '.join(SUM_COLUMNS)} long, "
    "ends array<long>, border binary, parent_border binary"
)
CONTRIBUTION_SCHEMA = (
    "conv_id long, band long, goes_on boolean, opens boolean, forks long, saved long"
)


class Shard:
    """The segments of one range partition, preceded by the previous partition's last segment (flagged ``is_halo``).

    The halo row is only used to find where the first row differs from its predecessor, and is not counted itself.
    """

    def __init__(self, segments: pa.Table):
        lengths = pc.list_value_length(segments["sizes"]).to_numpy()
        is_filled = np.arange(lengths.max() + 1) <= lengths[:, None]
        digests = np.frombuffer(
            b"".join(segments["path"].to_pylist()), f"S{DIGEST_BYTES}"
        )
        # Assign ids in digest order so the local sort matches Spark's range partitioning.
        turn_ids = np.full(is_filled.shape, _PADDING, np.int32)
        turn_ids[is_filled] = 1 + np.unique(digests, return_inverse=True)[1]
        order = np.lexsort([segments["conv_id"].to_numpy(), *turn_ids.T[::-1]])
        turn_ids = turn_ids[order]
        lengths = lengths[order]

        changes = np.ones(turn_ids.shape, bool)
        changes[1:] = turn_ids[1:] != turn_ids[:-1]
        starts = np.logical_or.accumulate(changes, axis=1)
        # Last column of the prefix shared with the previous row. If both rows continue, the trie forks there.
        shared = np.minimum((~starts).sum(axis=1) - 1, lengths)
        forks = (shared >= 0) & (shared < np.roll(lengths, 1))

        keep = ~segments["is_halo"].to_numpy()[order]
        self.rows = segments.take(order[keep])
        self.starts = starts[keep]
        self.lengths = lengths[keep]
        self.shared = shared[keep]
        self.forks = forks[keep]
        columns = np.arange(starts.shape[1])
        sizes = np.zeros(self.starts.shape, np.int64)
        sizes[(columns > 0) & (columns <= self.lengths[:, None])] = pc.list_flatten(
            self.rows["sizes"]
        ).to_numpy()
        # Bytes saved from each column onward: the total size of the turns shared with the previous row.
        self.saved = np.cumsum(
            (sizes * (columns <= self.shared[:, None]))[:, ::-1], axis=1
        )[:, ::-1]

    def shares(self) -> pa.Table:
        """Return each segment's contribution to the nodes of its conversation's earlier segments."""
        has_turns = self.lengths > 0
        metrics = {
            "goes_on": has_turns,
            "opens": has_turns & (self.shared < 1),
            "forks": self.forks.astype(np.int64),
        }
        segment_keys = {name: self.rows[name] for name in ("conv_id", "band")}
        return pa.table({**segment_keys, **metrics, "saved": self.saved[:, 0]})

    def nodes(self) -> pa.Table:
        """Return the nodes at all depths. Those with the first or last row may span shards and have ``border`` set."""
        return pa.Table.from_batches(self._nodes_by_column())

    def _nodes_by_column(self) -> Iterator[pa.RecordBatch]:
        ids, depths, continues, starts_child, later_forks, later_saved = (
            self.rows[name].to_numpy()
            for name in ("conv_id", "depth", "goes_on", "opens", "forks", "saved")
        )
        parent_idx = np.zeros(len(ids), int)
        parents = pa.nulls(1, pa.int64())
        parent_borders = pa.nulls(1, pa.binary())
        for column, starts in enumerate(self.starts.T):
            starts = np.append(True, starts[1:])
            offsets, run_idx = np.flatnonzero(starts), np.cumsum(starts) - 1
            is_last = self.lengths == column
            metrics = (
                np.ones(len(ids), bool),
                np.where(
                    is_last,
                    starts_child,
                    (self.lengths > column) & (self.shared <= column),
                ),
                (self.forks & (self.shared >= column)) + later_forks,
                self.saved[:, column] + later_saved,
            )
            end_rows = np.flatnonzero(is_last & ~continues)
            borders = np.full(len(offsets), None)
            for boundary in (0, -1):
                borders[boundary] = self.rows["path"][boundary].as_py()[
                    : DIGEST_BYTES * (column + 1)
                ]
            min_ids = pa.array(np.minimum.reduceat(ids, offsets))
            borders = pa.array(borders, pa.binary())
            nodes = {
                "conv_id": min_ids,
                "depth": depths[offsets] + column,
                "parent_conv_id": parents.take(parent_idx[offsets]),
                **{
                    name: np.add.reduceat(vals, offsets, dtype=np.int64)
                    for name, vals in zip(SUM_COLUMNS, metrics)
                },
                "ends": pa.ListArray.from_arrays(
                    np.int32(end_rows.searchsorted([*offsets, len(ids)])), ids[end_rows]
                ),
                "border": borders,
                "parent_border": parent_borders.take(parent_idx[offsets]),
            }
            # Drop runs of padding, which are not real nodes.
            yield pa.record_batch(nodes).filter(self.lengths[offsets] >= column)
            parent_idx = run_idx
            parents = min_ids
            parent_borders = borders
