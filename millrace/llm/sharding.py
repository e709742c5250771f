"""Assign documents to shards with a consistent hashing lookup table (Eisenbud et al., "Maglev", 2016).

Each shard has its own permutation of the slots in a prime-sized table. In round-robin order, each shard
claims the first free slot in its permutation. Slot counts therefore differ by at most one, and few
slots are reassigned when a shard is added. A document's hash determines its slot.
"""

from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from millrace.frames import create_literal_df
from millrace.functions.names import as_column
from millrace.llm.rows import BROADCAST_ROWS, unique_column_name

DEFAULT_SLOTS = 65_537


def build_slot_table(num_shards: int, num_slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard for each slot. With 100 slots per shard, the imbalance is at most 1%."""
    if not 1 <= num_shards <= num_slots <= BROADCAST_ROWS:
        raise ValueError(
            f"There must be at least one shard, a slot for each, and at most {BROADCAST_ROWS} slots"
        )
    if num_slots < 2 or any(
        num_slots % factor == 0 for factor in range(2, isqrt(num_slots) + 1)
    ):
        raise ValueError(
            "The number of slots must be prime, so that every stride visits them all"
        )
    preferences = [
        count(
            xxh64_intdigest(b"start %d" % shard) % num_slots,
            xxh64_intdigest(b"stride %d" % shard) % (num_slots - 1) + 1,
        )
        for shard in range(num_shards)
    ]
    shard_by_slot: dict[int, int] = {}
    for shard in islice(cycle(range(num_shards)), num_slots):
        shard_by_slot[
            next(
                probe % num_slots
                for probe in preferences[shard]
                if probe % num_slots not in shard_by_slot
            )
        ] = shard
    return [shard_by_slot[slot] for slot in range(num_slots)]


def assign_shards(
    docs: DataFrame,
    num_shards: int = 256,
    num_slots: int = DEFAULT_SLOTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a 0-based ``shard`` column. The slot table is broadcast to avoid a shuffle.

    Rows are hashed by id, so duplicate ids go to the same shard regardless of text. Rows with a null id
    are hashed by text, and rows where both are null share one shard. An existing ``shard`` column is
    overwritten, and other columns pass through. Empty input returns an empty result.
    """
    slot_col = unique_column_name(docs, "slot")
    shard_col = unique_column_name(docs, "owner")
    lookup = create_literal_df(
        docs.sparkSession,
        enumerate(build_slot_table(num_shards, num_slots)),
        f"{slot_col} bigint, {shard_col} int",
    )
    doc_slot = pmod(
        xxhash64(coalesce(as_column(id_col).cast("string"), as_column(text_col))),
        lit(num_slots),
    )
    joined = docs.join(broadcast(lookup), doc_slot == col(slot_col), "left")
    return joined.withColumn("shard", col(shard_col)).drop(slot_col, shard_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory partitioned by ``shard``. Large shards use multiple tasks."""
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
