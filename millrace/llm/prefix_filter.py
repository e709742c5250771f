"""Prune large candidate groups with exact filters (Xiao, Wang, Lin and Yu, "Efficient similarity joins", 2008).

Pages built from the same template share MinHash buckets without being near-duplicates. They differ in their rare
shingles, so each set is sorted by frequency among the candidates, rarest first. The overlap of two sets is at most
the shorter of their suffixes starting at the first common shingle. This bounds the size of a matching set at each
position, and only positions in a short prefix allow a match at all. These bounds cause no false negatives.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array, struct

from millrace.operators.skew import salted_join
from millrace.storage.scratch import materialize


def build_prefix_stars(shingle_sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return star members (``pivot``, ``key``, ``size``) such that similar sets from different nodes share a star.

    The input is a materialized table of ``key``, ``node`` and distinct ``shingles``. A star's pivot is its smallest set.
    """
    numerator, denominator = threshold.as_integer_ratio()
    spans_nodes = (F.min("node") < F.max("node")).alias("spans_nodes")
    exploded_df = shingle_sets_df.selectExpr(
        "key", "node", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    # A shingle found in only one node adds no cross-node overlap, so drop it and treat it as sorting first.
    shared_df = materialize(
        exploded_df.groupBy("shingle")
        .agg(count("*").alias("holders"), spans_nodes)
        .filter("spans_nodes")
    )
    rarest_first = sort_array(collect_list(struct("holders", "shingle")))[
        "shingle"
    ].alias("shingles")
    sorted_sets_df = (
        salted_join(exploded_df, shared_df, ["shingle"])
        .groupBy("key", "node", "size")
        .agg(rarest_first)
    )

    prefix_expr = f"slice(shingles, 1, greatest(size(shingles) - int(({numerator} * size - 1) div {denominator}), 0))"
    prefix_df = sorted_sets_df.selectExpr(
        "*",
        "size(shingles) AS length",
        f"posexplode({prefix_expr}) AS (place, shingle)",
    )
    max_match_size_expr = f"(bigint(length - place) * {numerator + denominator}) div {numerator} - size AS largest_partner"
    entries_df = materialize(
        prefix_df.selectExpr("key", "node", "size", "shingle", max_match_size_expr)
    )

    # The smaller set of a pair must allow a match of at least its own size.
    pivot_candidates_df = entries_df.filter("size <= largest_partner")
    pivots_df = materialize(
        pivot_candidates_df.groupBy("shingle").agg(
            F.min(struct("size", "key")).alias("lead")
        )
    )
    candidates_df = salted_join(entries_df, pivots_df, ["shingle"]).filter(
        "lead.size <= least(size, largest_partner)"
    )
    members_df = materialize(
        candidates_df.selectExpr("lead.key AS pivot", "key", "node", "size").distinct()
    )
    multi_node_stars_df = materialize(
        members_df.groupBy("pivot").agg(spans_nodes).filter("spans_nodes")
    )
    return salted_join(members_df, multi_node_stars_df, ["pivot"], "left_semi").drop(
        "node"
    )
