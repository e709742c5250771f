"""Build a prefix trie over conversations to measure the savings from prefix caching or deduplication.

Each turn is reduced to a digest of its role and text, so no text is shuffled. Conversations are range-partitioned
by their digests, and each shard is aggregated as a padded matrix (see ``trie_shard``). Only nodes on a
shard's two boundaries can span shards, and Spark merges their partial aggregates. This handles skew: a
first turn, or an entire conversation, shared by a third of the corpus is spread across many tasks.

A matrix has at most ``BAND_TURNS`` columns. Longer conversations are split into segments, and each later
segment starts with a digest of its prefix, so a long conversation is never collected into a single row.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    lead,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from millrace.functions.names import as_column
from millrace.llm.rows import row_key, with_decisions
from millrace.llm.trie_shard import (
    DIGEST_BYTES,
    NODE_SCHEMA,
    CONTRIBUTION_SCHEMA,
    SUM_COLUMNS,
    Shard,
)
from millrace.operators.columns import union_by_name
from millrace.operators.ordering import running_total
from millrace.operators.skew import salted_join
from millrace.storage.scratch import materialize

# Column count and approximate row count of a shard's matrix.
BAND_TURNS, SHARD_ROWS = 32, 65_536
_DIGEST_BATCH_SIZE = 10_000
_TURN_ENCODING_SQL = "concat(octet_length(role), ':', role, text)"


class Trie(NamedTuple):
    """A prefix trie with nodes keyed by smallest member ``conv_id`` and ``depth`` (the position of the last turn).

    ``nodes`` also has ``parent_conv_id``, ``n_convs``, ``n_children`` and two subtree metrics that include the node
    itself: ``n_leaves`` and ``saved_bytes``, the text saved by storing each shared turn once. ``ends`` lists the
    conversations (``members``) that terminate at each node, in ascending chunks of bounded size.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(
    turns: DataFrame,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based position (``place``), role and text ``digest``, and text ``n_bytes``.

    Turns are sorted ascending, nulls first, with ties broken by role and then text. Null roles and texts are
    treated as empty, and long texts are hashed in full. Duplicate rows count as separate turns. Ids must be
    integers, and rows with a null id are dropped. Other columns are ignored and cannot cause name collisions.
    """
    normalized_turns = _select_turn_columns(
        turns, id_col, order_col, role_col, text_col
    )
    turn_key = row_key("conv_id", "turn")
    ties = (
        normalized_turns.groupBy(turn_key)
        .agg(count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    hashed_turns = with_decisions(normalized_turns, turn_key, ties).select(
        "conv_id",
        "turn",
        # Carry the text only where it is needed to break a tie.
        when(isnotnull("rivals"), struct("role", "text")).alias("tie_break"),
        _digest(_TURN_ENCODING_SQL).alias("digest"),
        octet_length("text").alias("n_bytes"),
    )
    numbered_turns = running_total(
        materialize(hashed_turns), ["conv_id"], ["turn", "tie_break"], place=lit(1)
    )
    return numbered_turns.select("conv_id", "place", "digest", "n_bytes")


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build a trie from the output of ``number_turns``. The root has depth 0, no turn and no parent.

    ``conversations`` optionally supplies the ``conv_id`` of conversations with no turns, which end at the root.
    Identical conversations end at the same node. Empty input produces no nodes, not even a root.
    """
    segments = _build_segments(
        turns,
        union_by_name(
            turns.select("conv_id"), conversations and conversations.select("conv_id")
        ),
    )
    shards = _shard_segments(segments)

    def apply_per_shard(
        df: DataFrame, func: Callable[[Shard], pa.Table], schema: str
    ) -> DataFrame:
        return materialize(
            df.groupBy("shard").applyInArrow(lambda table: func(Shard(table)), schema)
        )

    continuations = shards.filter("band > 0")
    contributions = (
        None
        if continuations.isEmpty()
        else apply_per_shard(continuations, Shard.shares, CONTRIBUTION_SCHEMA)
    )
    return _merge_shard_parts(
        apply_per_shard(
            _with_continuations(shards, contributions), Shard.nodes, NODE_SCHEMA
        )
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame, **columns: str) -> DataFrame:
    """Add the ``role`` and ``text`` of the last turn to trie nodes built from ``number_turns(turns, **columns)``.

    Both are null for the root. This is the only step that shuffles text.
    """
    positions = number_turns(turns, **columns).selectExpr(
        "conv_id", "place AS depth", "digest"
    )
    texts = (
        _select_turn_columns(turns, **columns)
        .select("conv_id", _digest(_TURN_ENCODING_SQL).alias("digest"), "role", "text")
        .distinct()
    )
    nodes_with_digest = materialize(nodes.join(positions, ["conv_id", "depth"], "left"))
    return salted_join(nodes_with_digest, texts, ["conv_id", "digest"], "left").select(
        *nodes.columns, "role", "text"
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the SHA-256 of the ascending, comma-separated conversation ids that end there.

    SHA-256 cannot be merged from partial results, so each node's chunks are streamed through it to bound memory.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hash_node(node_key: tuple, node_chunks: Iterator[tuple]) -> tuple:
            hasher = hashlib.sha256(next(node_chunks)[-1])
            for *_, member_ids in node_chunks:
                hasher.update(b"," + member_ids)
            return *node_key, hasher.hexdigest()

        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        digests = (
            hash_node(node_key, node_chunks)
            for node_key, node_chunks in groupby(rows, lambda row: row[:2])
        )
        while batch_rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), [*key_cols, "ends_sha256"]
            )

    key_cols = ["conv_id", "depth"]
    chunks = trie.ends.selectExpr(
        *key_cols, "members[0] AS first", "binary(array_join(members, ',')) AS listed"
    )
    sorted_chunks = chunks.repartition(*key_cols).sortWithinPartitions(
        *key_cols, "first"
    )
    digests = sorted_chunks.mapInArrow(
        hash_partition, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, key_cols, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _select_turn_columns(
    turns: DataFrame,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    role, text = (
        coalesce(as_column(name).cast("string"), lit(""))
        for name in (role_col, text_col)
    )
    projected = turns.select(
        as_column(id_col).cast("long"), as_column(order_col), role, text
    )
    return projected.toDF("conv_id", "turn", "role", "text").dropna(subset="conv_id")


def _digest(sql: str) -> Column:
    return expr(f"unhex(left(sha2({sql}, 256), {2 * DIGEST_BYTES}))")


def _build_segments(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Build a digest ``path`` and turn ``sizes`` per conversation and ``band``. The last segment is never full."""
    banded = turns.withColumn("band", expr(f"(place - 1) div {BAND_TURNS}"))
    next_bands = banded.filter(col("place") % BAND_TURNS == 0).selectExpr(
        "conv_id", "band + 1 AS band"
    )
    sorted_turns = sort_array(
        collect_list(when(isnotnull("place"), struct("place", "digest", "n_bytes")))
    )
    bands = union_by_name(
        banded, next_bands, conversations.withColumn("band", lit(0))
    ).groupBy("conv_id", "band")
    path = expr(
        "aggregate(turns.digest, binary(''), (path, digest) -> concat(path, digest)) AS path"
    )
    segments = materialize(
        bands.agg(sorted_turns.alias("turns")).select(
            "conv_id", "band", path, "turns.n_bytes"
        )
    )
    segments = segments.withColumnRenamed("n_bytes", "sizes")

    prefixed = segments.filter("band = 0").withColumn("stem", lit(bytes(DIGEST_BYTES)))
    multi_band = segments.filter(f"band > 0 OR size(sizes) = {BAND_TURNS}")
    if not multi_band.isEmpty():
        # Unlike one hash of the whole prefix, digest sums combine across tasks. Hashing the band preserves order.
        hash_sql = "sha2(concat(binary(string(band)), path), 256)"
        halves = {
            half: f"CAST(conv({half}({hash_sql}, 16), 16, 10) AS DECIMAL(28))"
            for half in ("left", "right")
        }
        summed = running_total(
            multi_band,
            ["conv_id"],
            ["band"],
            **{half: expr(sql) for half, sql in halves.items()},
        )
        prefix_sums_sql = ", ".join(f"`{half}` - {sql}" for half, sql in halves.items())
        prefix_digest = _digest(f"concat_ws(':', {prefix_sums_sql})")
        prefixed = union_by_name(
            prefixed,
            summed.filter("band > 0").withColumn("stem", prefix_digest).drop(*halves),
        )
    return prefixed.withColumn("path", concat("stem", "path")).drop("stem")


def _shard_segments(segments: DataFrame) -> DataFrame:
    """Range-partition segments into shards, copying each ``shard``'s last segment to the next as a halo row."""
    sort_cols = ["path", "conv_id"]
    spark = segments.sparkSession
    num_shards = max(
        ceil(segments.count() / SHARD_ROWS), spark.sparkContext.defaultParallelism
    )
    sharded = materialize(
        segments.repartitionByRange(num_shards, *sort_cols).withColumn(
            "shard", spark_partition_id()
        )
    )
    last_rows = sharded.groupBy("shard").agg(
        F.max(struct(*sort_cols, "band", "sizes")).alias("last")
    )
    # The unpartitioned window is safe because there is only one row per shard.
    halos = last_rows.select(
        lead("shard").over(Window.orderBy("shard")).alias("shard"), "last.*"
    ).dropna(subset="shard")
    return union_by_name(
        sharded.withColumn("is_halo", lit(False)),
        halos.withColumn("is_halo", lit(True)),
    )


def _with_continuations(
    shards: DataFrame, contributions: DataFrame | None
) -> DataFrame:
    """Add ``depth``, the next segment's ``goes_on`` and ``opens`` flags, and totals over all later segments."""
    defaults = {"goes_on": False, "opens": False, "forks": 0, "saved": 0}
    shards = shards.withColumn("depth", col("band") * BAND_TURNS)
    if contributions is None:
        return shards.withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )
    sums = {"all_forks": col("forks"), "all_saved": col("saved")}
    suffix_sums = running_total(
        contributions.withColumn("backwards", -col("band")),
        ["conv_id"],
        ["backwards"],
        **sums,
    )
    shifted = suffix_sums.selectExpr(
        "conv_id", "band - 1", "goes_on", "opens", *sums
    ).toDF("conv_id", "band", *defaults)
    return shards.join(materialize(shifted), ["conv_id", "band"], "left").fillna(
        defaults
    )


def _merge_shard_parts(partials: DataFrame) -> Trie:
    """Merge each boundary node's partial aggregates and propagate its minimum ``conv_id`` to its children and ends."""
    aggregations = (
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
    )
    merged = materialize(
        partials.dropna(subset="border")
        .groupBy("border", "parent_border", "depth")
        .agg(*aggregations)
    )

    def resolve_ids(df: DataFrame, border_col: str, id_col: str) -> DataFrame:
        joined = salted_join(
            df,
            merged.select("border", "conv_id").toDF(border_col, "smallest"),
            [border_col],
            "left",
        )
        return joined.withColumn(id_col, coalesce("smallest", id_col))

    nodes = resolve_ids(
        union_by_name(partials.filter("border IS NULL").drop("ends"), merged),
        "parent_border",
        "parent_conv_id",
    )
    # A later segment's prefix node duplicates the previous segment's last node and is only needed to resolve parents.
    nodes = nodes.filter("depth = 0 OR parent_conv_id IS NOT NULL")
    ends = resolve_ids(
        partials.filter("size(ends) > 0 AND (depth = 0 OR parent_conv_id IS NOT NULL)"),
        "border",
        "conv_id",
    )
    metrics = ["n_convs", "n_children", "n_forks + 1 AS n_leaves", "saved_bytes"]
    return Trie(
        nodes.selectExpr("conv_id", "depth", "parent_conv_id", *metrics),
        ends.selectExpr("conv_id", "depth", "ends AS members"),
    )
