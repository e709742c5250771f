"""Page view analytics on the shop's web feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, substring_index

from millrace.functions.times import parse_utc_timestamp
from millrace.operators.asof import as_of_join
from millrace.operators.sketches import frequent_values
from millrace.operators.walks import page_rank
from millrace.plans.logs.feeds import LINE_KEY, well_formed
from millrace.storage.scratch import materialize


def strip_query_string(path_col: str) -> Column:
    """Remove the query string from a URL path."""
    return substring_index(path_col, "?", 1)


def find_frequent_pages(
    lines: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return pages with at least ``min_share`` of all views. Counts are accurate to ``max_error`` times total views."""
    views = well_formed(lines, ["web"], ["path"])
    return frequent_values(
        views, strip_query_string("path"), min_share, max_error
    ).toDF("page", "view_count")


def rank_pages(lines: DataFrame) -> DataFrame:
    """Compute each page's link counts and PageRank ``score``, treating every view as a link from its referrer."""
    views = well_formed(lines, ["web"], ["referrer", "path"])
    by_edge = views.groupBy(
        strip_query_string("referrer").alias("source"),
        strip_query_string("path").alias("target"),
    )
    edges = materialize(by_edge.agg(count("*").alias("weight")))
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (node, links_in, links_out)"
    )
    pages = materialize(endpoints.groupBy("node").sum().toDF(*endpoints.columns))
    return pages.join(page_rank(pages, edges), "node").withColumnRenamed("node", "page")


def attribute_purchases(lines: DataFrame) -> DataFrame:
    """Attribute each purchase to the shopper's last page view at or before it, with no lookback limit."""
    purchases = well_formed(
        lines, ["purchase"], ["timestamp", "user_id", "order_id"]
    ).select(
        *LINE_KEY,
        "user_id",
        "order_id",
        parse_utc_timestamp("timestamp").alias("purchased_at")
    )
    views = well_formed(
        lines, ["web"], ["timestamp", "event_id", "user_id", "path"]
    ).select(
        "user_id",
        parse_utc_timestamp("timestamp").alias("viewed_at"),
        "event_id",
        col("path").alias("last_path"),
    )
    valid_purchases = purchases.filter("purchased_at IS NOT NULL")
    return as_of_join(
        valid_purchases, views, ["user_id"], "purchased_at", "viewed_at"
    ).select(*purchases.columns, "last_path", "viewed_at")
