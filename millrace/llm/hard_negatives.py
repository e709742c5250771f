"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Positives and negatives are both found by top-k search within a score window. The window for an anchor's
positives has no upper bound, and each positive then defines a window for its negatives. A search starts with
a threshold near each window's upper bound, where the threshold join prunes most, and lowers it only for
windows with fewer than k results. The final threshold is the window's lower bound, so the result is exact.

Each (anchor block, row shard) pair is searched in a task of bounded size, and Spark merges the per-shard results.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, row_number, struct

from millrace.llm.threshold_join import Normed, SuffixNormIndex
from millrace.llm.vectors import (
    INT64_INFO,
    VectorBatch,
    search_in_tiles,
    iter_matrix_pairs,
    select_valid_vectors,
)
from millrace.storage.scratch import materialize

# Successive search thresholds, each expressed as the fraction of the score window above it.
SEARCH_DEPTHS = (0.125, 0.5, 0.75, 1.0)
# Number of anchors that share an index and are joined in one batch.
JOINED_ANCHORS = 256
# Scores that exceed int64 are clamped and flagged in ``overflow``.
_RESULT_COLUMNS = [
    "anchor_id",
    "positive_id",
    "positive_score",
    "id",
    "score",
    "overflow",
]


def mine_hard_negatives(
    corpus: DataFrame,
    anchors: DataFrame,
    num_positives: int = 5,
    num_negatives: int = 5,
    low_percent: int = 80,
    high_percent: int = 100,
    shard_rows: int = 32_768,
    block_rows: int = 8_192,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    label_col: str = "label",
) -> DataFrame:
    """Mine hard negatives for each anchor's top-scoring positives.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Both inputs have an integer id, an integer array and a label of any primitive type. A row's score is its
    inner product with the anchor. An anchor's positives are the top ``num_positives`` rows with the same label
    and a different id. Each positive gets up to ``num_negatives`` top rows with a different label that score
    between ``low_percent`` and ``high_percent`` of its score. That range is empty for a positive scoring
    below 0, which therefore produces no rows.

    Ties go to the smaller id. A row is excluded if its id, label, vector or any component is null or
    non-finite. Vectors may have any length; shorter ones are treated as zero-padded. An error is raised if a
    positive's score overflows 64 bits. Duplicate rows are ranked individually, and a duplicate anchor id is mined
    once, using its smallest (label, vector). Other columns are ignored regardless of their names, and empty input
    produces empty output.
    """
    if (
        min(num_positives, num_negatives) < 1
        or not 0 <= low_percent < high_percent <= 100
    ):
        raise ValueError(
            "There must be a positive and a negative, and the percentages must rise within 0 to 100"
        )
    valid_rows = materialize(
        select_valid_vectors(corpus, id_col, vector_col, label=label_col)
    )
    valid_anchors = select_valid_vectors(anchors, id_col, vector_col, label=label_col)
    min_anchor = F.min(
        struct(
            col("label").cast(valid_rows.schema["label"].dataType).alias("label"),
            "vector",
        )
    )
    unique_anchors = materialize(
        valid_anchors.groupBy("id").agg(min_anchor.alias("row")).select("id", "row.*")
    )

    def find_top_k(
        windowed_anchors: DataFrame, count: int, same_label: bool
    ) -> DataFrame:
        search = partial(_search_shard, count=count, same_label=same_label)
        schema = ", ".join(f"{name} long" for name in ["slot", *_RESULT_COLUMNS])
        candidates = search_in_tiles(
            valid_rows,
            materialize(windowed_anchors),
            search,
            schema,
            shard_rows,
            block_rows,
        )
        rank_window = Window.partitionBy("anchor_id", "slot").orderBy(
            desc("overflow"), desc("score"), "id"
        )
        return candidates.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= count
        )

    positive_window = expr(
        f"array(struct(0L AS id, 0L AS score, 0L AS low, {INT64_INFO.max}L AS high))"
    )
    overflow_error = "raise_error(format_string('The score of anchor %d and row %d exceeds 64 bits', anchor_id, id))"
    negative_window = struct(
        "id",
        expr(f"IF(overflow = 0, score, {overflow_error}) AS score"),
        expr(f"(CAST(score AS DECIMAL(19)) * {low_percent:d} + 99) div 100 AS low"),
        expr(f"(CAST(score AS DECIMAL(19)) * {high_percent:d}) div 100 AS high"),
    )
    positives = find_top_k(
        unique_anchors.withColumn("windows", positive_window),
        num_positives,
        same_label=True,
    )
    windows = (
        positives.groupBy("anchor_id")
        .agg(collect_list(negative_window))
        .toDF("id", "windows")
    )
    return find_top_k(
        unique_anchors.join(windows, "id"), num_negatives, same_label=False
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, same_label: bool
) -> pa.Table:
    """Return the shard's top ``count`` rows for each score window of each anchor in the block."""
    results = [np.empty((1 + len(_RESULT_COLUMNS), 0), np.int64)]
    for rows, anchors in iter_matrix_pairs(shard.sort_by("id"), block):
        windows = anchors.rows["windows"].combine_chunks()
        anchor_indices = windows.value_parent_indices().to_numpy()
        positive_id, positive_score, low, high = (
            field.to_numpy() for field in windows.flatten().flatten()
        )
        slot = np.arange(len(anchor_indices)) - anchor_indices.searchsorted(
            anchor_indices
        )
        window_metadata = np.stack(
            [
                slot,
                anchors.rows["id"].to_numpy()[anchor_indices],
                positive_id,
                positive_score,
            ]
        )
        # Extremely large norms overflow. The bounds then prune nothing, and every pair is scored exactly.
        with np.errstate(all="ignore"):
            for window, row, score in _WindowSearch(
                rows, anchors, anchor_indices, low, high, count, same_label
            ).run():
                match_columns = [
                    rows.rows["id"].to_numpy()[row],
                    score.clip(max=INT64_INFO.max),
                    score > INT64_INFO.max,
                ]
                results.append(
                    np.vstack(
                        [window_metadata[:, window], np.array(match_columns, np.int64)]
                    )
                )
    return pa.table(list(np.concatenate(results, axis=1)), ["slot", *_RESULT_COLUMNS])


class _WindowSearch:
    """Top-k search per score window. ``owner`` maps windows to anchors; ``same_label`` windows have no upper bound."""

    def __init__(
        self,
        rows: VectorBatch,
        anchors: VectorBatch,
        anchor_indices: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        count: int,
        same_label: bool,
    ):
        self.rows, self.anchors = Normed.pair(rows.matrix, anchors.matrix)
        self.row_ids, self.anchor_ids = (
            batch.rows["id"].to_numpy() for batch in (rows, anchors)
        )
        labels = pa.concat_arrays(
            [batch.rows["label"].combine_chunks() for batch in (rows, anchors)]
        )
        label_codes = labels.dictionary_encode().indices.to_numpy()
        self.row_labels, self.anchor_labels = np.split(label_codes, [len(self.row_ids)])
        self.owner = anchor_indices
        self.low = low
        self.count = count
        self.same_label = same_label
        self.high = np.full(len(high), np.inf) if same_label else high

    def run(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (window index, row index, score) arrays for the top rows in every window."""
        score_bounds = self.anchors.norms[self.owner] * self.rows.norms.max()
        score_spans = np.fmax(
            np.fmin(np.fmin(self.high, score_bounds), 2.0**62) - self.low, 0
        )
        pending_windows = np.arange(len(self.owner))
        for depth in SEARCH_DEPTHS:
            thresholds = self.low + ((1 - depth) * score_spans).astype(np.int64)
            is_done = np.zeros(len(self.owner), bool)
            for windows in self._in_batches(pending_windows, thresholds):
                window, row, score = self._best_above(windows, thresholds)
                is_done[windows] = (
                    np.bincount(window, minlength=len(is_done))[windows] == self.count
                ) | (depth == 1)
                yield window[is_done[window]], row[is_done[window]], score[
                    is_done[window]
                ]
            pending_windows = pending_windows[~is_done[pending_windows]]

    def _shares(self, windows: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        return np.where(
            thresholds[windows] > 0,
            thresholds[windows] / self.anchors.norms[self.owner[windows]],
            0,
        )

    def _in_batches(
        self, windows: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Batch the windows of anchors with similar thresholds, since the lowest limits how much their index prunes."""
        min_thresholds = np.full(len(self.anchor_ids), np.inf)
        np.minimum.at(
            min_thresholds, self.owner[windows], self._shares(windows, thresholds)
        )
        anchors = np.unique(self.owner[windows])
        anchors = anchors[np.argsort(min_thresholds[anchors])]
        for start in range(0, len(anchors), JOINED_ANCHORS):
            yield windows[
                np.isin(self.owner[windows], anchors[start : start + JOINED_ANCHORS])
            ]

    def _best_above(
        self, windows: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the top rows per window in one join, from each anchor's lowest threshold to its highest upper bound."""
        anchors, offsets, window_counts = np.unique(
            self.owner[windows], return_index=True, return_counts=True
        )
        low = np.minimum.reduceat(thresholds[windows], offsets)
        high = np.maximum.reduceat(self.high[windows], offsets)
        index = SuffixNormIndex(self.rows, self._shares(windows, thresholds).min())
        top_k = (np.empty(0, np.int64),) * 3
        for query, row, score in index.join(self.anchors[anchors], low, high):
            is_eligible = (
                self.anchor_labels[anchors[query]] == self.row_labels[row]
            ) == self.same_label
            if self.same_label:
                is_eligible &= self.anchor_ids[anchors[query]] != self.row_ids[row]
            query = query[is_eligible]
            row = row[is_eligible]
            score = score[is_eligible]
            candidates = [top_k]
            for slot in range(window_counts.max()):
                window = windows.take(offsets[query] + slot, mode="clip")
                in_window = (
                    (slot < window_counts[query])
                    & (thresholds[window] <= score)
                    & (score <= self.high[window])
                )
                candidates.append((window[in_window], row[in_window], score[in_window]))
            top_k = self._first_of_each(*map(np.concatenate, zip(*candidates)))
        return top_k

    def _first_of_each(
        self, window: np.ndarray, row: np.ndarray, score: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        order = np.lexsort((row, -score, window))
        window = window[order]
        is_top_k = np.arange(len(window)) - window.searchsorted(window) < self.count
        return window[is_top_k], row[order[is_top_k]], score[order[is_top_k]]
