"""Group near-duplicate documents by circulant MinHash, LSH banding and exact Jaccard similarity.

Pairs within a bucket are never enumerated, so the cost of a large duplicate group is roughly linear in its rows.

1. Compute MinHash signatures, and collapse texts with identical shingle sets into one node.
2. Pick a pivot for each bucket, and merge all buckets with the same pivot into a candidate group (a star). Any two
   nodes that share a bucket then share a star, and each node is in few stars however many bands match.
3. Split each star into blocks of bounded size, each including the pivot. A task compares a block's texts
   exactly and returns a spanning forest. This resolves every single-block star.
4. In larger stars, most members now belong to one component. If the rest fit in a few blocks, compare those
   with every other block. Every candidate pair has then been compared or is already connected.
5. For stars with more unlinked members, such as pages that share a template, apply exact prefix, length and
   positional filters to build new stars of only the members that could match, then repeat steps 3 and 4.

Only candidate texts are shuffled into blocks.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from millrace.llm.minhash import (
    SimilarityConfig,
    to_shingle_sets,
    sign,
    find_spanning_edges,
)
from millrace.llm.prefix_filter import build_prefix_stars
from millrace.llm.rows import (
    select_keyed_texts,
    prepare_lookup_table,
    row_key,
    rows_with,
    rows_without,
    unique_column_name,
)
from millrace.operators.columns import union_by_name
from millrace.operators.components import connected_components
from millrace.operators.skew import salted_join
from millrace.storage.scratch import materialize

# A block is full at this many texts, or this many shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1_000_000
# A star is prefix-filtered if the members outside its largest component fill more than this many blocks.
FEW_BLOCKS = 2
EDGES_PER_TASK = 500_000


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id``, ``kept`` flag and ``doc_key`` of every row.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts
    as one shingle. ``component_id`` is the smallest id in the connected component, and that document is kept.

    A text that is null or has no words matches nothing, and very long texts are compared in full. Null ids
    sort last, and a hash of the text breaks ties between equal ids. Rows with the same id and text count
    as one document and all get the same result. Other columns are ignored regardless of their names, and
    empty input produces empty output.
    """
    texts_df = select_keyed_texts(docs, id_col, text_col).withColumnRenamed(
        "doc_key", "key"
    )
    schema = f"id {texts_df.dtypes[0][1]}, key long, size long, digest binary, buckets array<long>"
    signatures_df = materialize(
        texts_df.mapInArrow(lambda batches: sign(batches, similarity), schema)
    )

    sort_key = struct(isnull("id").alias("nameless"), "id", "key")
    grouped_by_digest = signatures_df.filter("size > 0").groupBy(
        "digest", "size", "buckets"
    )
    nodes_df = materialize(
        grouped_by_digest.agg(F.min(sort_key).alias("first")).withColumn(
            "node", col("first.key")
        )
    )
    labeled_df = nodes_df.join(
        _find_components(nodes_df, texts_df, similarity), "node", "left"
    )
    components_df = materialize(
        labeled_df.select(
            "digest", "first", coalesce("component", "node").alias("component")
        )
    )
    canonical_df = materialize(
        components_df.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    digest_lookup_df = salted_join(
        components_df.drop("first"), canonical_df, ["component"]
    ).drop("component")

    canonical_doc = coalesce("keeper", sort_key)
    return salted_join(
        signatures_df.drop("buckets"), digest_lookup_df, ["digest"], "left"
    ).select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        canonical_doc["id"].alias("component_id"),
        (canonical_doc["key"] == col("key")).alias("kept"),
        col("key").alias("doc_key"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row, with all its columns, for each document that ``group_near_duplicates`` keeps."""
    grouped_df = group_near_duplicates(docs, similarity, id_col, text_col)
    duplicate_keys_df = materialize(
        grouped_df.groupBy("doc_key", "kept").count().filter("count > 1 OR NOT kept")
    )
    key = row_key(id_col, text_col)
    key_col = unique_column_name(docs, "key")
    repeated_df = rows_with(
        docs, key, duplicate_keys_df.filter("kept").select("doc_key")
    )
    deduplicated_df = (
        repeated_df.withColumn(key_col, key).dropDuplicates([key_col]).drop(key_col)
    )
    return rows_without(docs, key, duplicate_keys_df.select("doc_key")).union(
        deduplicated_df
    )


def _find_components(
    nodes_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    builder = _ComponentBuilder(texts_df.drop("id"), similarity)
    if unresolved_df := builder.meet_pivots(materialize(_build_stars(nodes_df))):
        builder.meet_blocks(unresolved_df.filter(col("outside") <= FEW_BLOCKS))
        oversized_df = unresolved_df.filter(col("outside") > FEW_BLOCKS)
        if not oversized_df.isEmpty() and (
            unresolved_df := builder.meet_pivots(builder.narrowed(oversized_df))
        ):
            builder.meet_blocks(unresolved_df)
    return builder.components


class _ComponentBuilder:
    """Compares texts within stars and tracks the connected ``components`` of all edges found so far."""

    def __init__(self, texts_df: DataFrame, similarity: SimilarityConfig):
        self.texts, self.similarity = texts_df, similarity
        self.links = self.components = None

    def meet_pivots(self, members_df: DataFrame) -> DataFrame | None:
        """Compare within blocks. Return the members of unresolved stars, or None if no star has multiple blocks."""
        large_stars_df = prepare_lookup_table(
            members_df.groupBy("pivot")
            .agg(_block_count(F.sum("load")).alias("blocks"))
            .filter("blocks > 1")
        )
        num_blocks = coalesce("blocks", lit(1))
        tile_ids = when(
            expr("key = pivot"), sequence(lit(0), num_blocks - 1)
        ).otherwise(array(_block(num_blocks)))
        self._compare(
            members_df.join(large_stars_df, "pivot", "left").withColumn(
                "node", col("key")
            ),
            tile_ids,
        )
        if large_stars_df.isEmpty():
            return None
        non_pivot_df = members_df.join(large_stars_df, "pivot", "left_semi").filter(
            "key != pivot"
        )
        labeled_df = non_pivot_df.join(
            self.components.toDF("key", "node"), "key", "left"
        )
        labeled_df = materialize(labeled_df.withColumn("node", coalesce("node", "key")))
        star_stats_df = (
            labeled_df.groupBy("pivot", "node")
            .agg(F.sum("load").alias("load"))
            .groupBy("pivot")
            .agg(
                F.max(struct("load", "node"))["node"].alias("largest"),
                _block_count(F.max("load")).alias("inside"),
                _block_count(F.sum("load") - F.max("load")).alias("outside"),
            )
        )
        return labeled_df.join(
            prepare_lookup_table(star_stats_df.filter("outside > 0")), "pivot"
        )

    def meet_blocks(self, unresolved_df: DataFrame) -> None:
        """Compare each block ``outside`` of a star's ``largest`` component with every other block of the star."""
        num_inside = col("inside")
        num_outside = col("outside")
        is_inside = col("node") == col("largest")
        own_block = when(is_inside, num_outside + _block(num_inside)).otherwise(
            _block(num_outside)
        )
        other_blocks = array_remove(
            sequence(
                lit(0), num_outside - 1 + when(is_inside, 0).otherwise(num_inside)
            ),
            own_block,
        )
        tile_ids = transform(
            other_blocks,
            lambda other: least(own_block, other) * (num_outside + num_inside)
            + greatest(own_block, other),
        )
        if not unresolved_df.isEmpty():
            self._compare(unresolved_df, tile_ids)

    def narrowed(self, candidates_df: DataFrame) -> DataFrame:
        """Prefix-filter the candidates into new stars that cover every pair that could connect two components."""
        similarity = self.similarity
        members_df = self._with_texts(candidates_df.select("key", "node").distinct())
        shingle_sets_df = members_df.mapInArrow(
            lambda batches: to_shingle_sets(batches, similarity),
            "key long, node long, shingles array<long>",
        )
        return materialize(
            build_prefix_stars(materialize(shingle_sets_df), similarity.least).select(
                "pivot", "key", _text_load()
            )
        )

    def _with_texts(self, members_df: DataFrame) -> DataFrame:
        return members_df.join(
            rows_with(self.texts, col("key"), members_df.select("key")).dropDuplicates(
                ["key"]
            ),
            "key",
        )

    def _compare(self, members_df: DataFrame, tile_ids: Column) -> None:
        """Compare members that share a pivot and tile id, add edges between matching nodes and update components."""
        similarity = self.similarity
        exploded_df = self._with_texts(members_df).select(
            "pivot", explode(tile_ids).alias("tile"), "node", "text"
        )
        grouped_by_tile = exploded_df.groupBy("pivot", "tile")
        edges_df = materialize(
            grouped_by_tile.applyInArrow(
                lambda tile: find_spanning_edges(tile, similarity), "a long, b long"
            )
        )
        if self.links is None or not edges_df.isEmpty():
            self.links = union_by_name(self.links, edges_df)
            self.components = _connect_edges(self.links)


def _build_stars(nodes_df: DataFrame) -> DataFrame:
    """Return each ``pivot`` with the ``key`` of every node in its buckets and the ``load`` that node adds to a block."""
    entries_df = nodes_df.select(
        col("node").alias("key"), _text_load(), explode("buckets").alias("bucket")
    )
    bucket_stats_df = entries_df.groupBy("bucket").agg(
        F.min("key").alias("pivot"), count("*").alias("entries")
    )
    pivots_df = materialize(bucket_stats_df.filter("entries > 1").drop("entries"))
    return (
        salted_join(entries_df, pivots_df, ["bucket"])
        .select("pivot", "key", "load")
        .distinct()
    )


def _text_load() -> Column:
    return greatest("size", lit(BLOCK_SHINGLES // BLOCK_TEXTS)).alias("load")


def _block_count(load: Column) -> Column:
    return F.ceil(load / BLOCK_SHINGLES)


def _block(num_blocks: Column) -> Column:
    return pmod("key", num_blocks)


def _connect_edges(edges_df: DataFrame) -> DataFrame:
    """Compute connected components, coalescing first because more edges per task means fewer iterations."""
    return materialize(
        connected_components(
            edges_df.coalesce(max(ceil(edges_df.count() / EDGES_PER_TASK), 1))
        )
    )
