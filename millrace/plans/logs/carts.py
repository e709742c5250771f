"""Reconcile the cart feed with the purchase feed. Monetary amounts use integer cents, never doubles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from millrace.functions.numbers import MONEY_TYPE, to_cents
from millrace.functions.times import parse_utc_timestamp
from millrace.operators.dedup import first_per_key
from millrace.operators.joins import null_safe_join
from millrace.plans.logs.feeds import ARRIVAL_ORDER, well_formed

CART_KEY = ["user_id", "cart_id"]


def aggregate_carts(lines: DataFrame) -> DataFrame:
    """Aggregate add and remove events into net totals per cart, deduplicating redelivered lines."""
    fields = [*CART_KEY, "timestamp", "cart_action", "quantity", "price"]
    cart_events = (
        well_formed(lines, ["cart"], fields, types={"price": MONEY_TYPE})
        .filter("cart_action IN ('add', 'remove') AND quantity IS NOT NULL")
        # Deduplicate on a hash: it distinguishes lines as well as the full text at a fifth of the shuffle size.
        .selectExpr(*fields, "unhex(sha2(message, 256)) AS digest")
        .distinct()
        .withColumn("units", expr("IF(cart_action = 'add', 1L, -1L) * quantity"))
    )
    return cart_events.groupBy(*CART_KEY).agg(
        count("*").alias("moves"),
        F.sum("units").alias("units"),
        to_cents(expr("sum(CAST(units AS DECIMAL(10)) * price)")).alias("value_cents"),
        F.max(parse_utc_timestamp("timestamp")).alias("last_move_at"),
    )


def find_abandoned_carts(lines: DataFrame) -> DataFrame:
    """Return non-empty carts that have no matching purchase."""
    purchased_carts = (
        well_formed(lines, ["purchase"], CART_KEY).select(*CART_KEY).distinct()
    )
    return (
        aggregate_carts(lines)
        .filter("units > 0")
        .join(purchased_carts, CART_KEY, "left_anti")
    )


def reconcile_orders(lines: DataFrame) -> DataFrame:
    """Compare each order's total with its cart value, using the first record received for the order."""
    fields = ["order_id", *CART_KEY, "currency", "total_amount"]
    purchases = well_formed(
        lines, ["purchase"], fields, types={"total_amount": MONEY_TYPE}
    )
    orders = first_per_key(
        purchases.select(*fields, *ARRIVAL_ORDER), ["order_id"], ARRIVAL_ORDER
    )
    carts = aggregate_carts(lines).select(
        *CART_KEY, col("value_cents").alias("cart_cents")
    )
    orders_with_carts = null_safe_join(
        orders.withColumn("total_cents", to_cents("total_amount")), carts, CART_KEY
    )
    outcome = expr(
        "IF(cart_cents IS NULL, 'no_cart', IF(cart_cents = total_cents, 'match', 'mismatch')) AS outcome"
    )
    return orders_with_carts.select(
        "order_id", *CART_KEY, "currency", "total_cents", "cart_cents", outcome
    )
