"""Order-level results: the wide order table, orders under way, and a preview of an order update."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import ORDERS
from ..operators.keyed import greatest_per_key, upsert
from . import marts
from . import staging as stg
from .tables import prepare_batch
from .updates import typed_updates, with_reason

Tables = Mapping[str, DataFrame]

MONEY = "decimal(28,2)"


def order_facts(tables: Tables) -> DataFrame:
    """One row per order with its customer and the totals of its items, payments and reviews.

    Each child table is reduced to one row per order before it is joined, so
    no child multiplies the rows of another.  Counts and sums are 0 where an
    order has nothing to count; the mean score is NULL then.
    """
    per_seller = stg.stg_order_items(tables).groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight")
    )
    items = per_seller.groupBy("order_id").agg(
        F.sum("n").alias("qty_items"),
        F.count("seller_id").alias("qty_sellers"),
        F.sum("price").alias("price_total"),
        F.sum("freight").alias("freight_total"),
    )
    payments = stg.stg_payments(tables).groupBy("order_id").agg(F.sum("payment_value").alias("payments_total"))
    score = F.when(F.col("review_score").between(1, 5), F.col("review_score"))
    reviews = stg.stg_reviews(tables).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("qty_reviews"), F.avg(score).alias("avg_review_score")
    )
    customers = stg.stg_customers(tables).select("customer_id", "customer_unique_id", "city", "state")
    wide = stg.stg_orders(tables).join(customers, "customer_id", "left")
    for part in (items, payments, reviews):
        wide = wide.join(part, "order_id", "left")

    def count(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)

    def money(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(MONEY).alias(name)

    return wide.select(
        "order_id", "order_status", "is_delivered", "purchased_at", "delivered_customer_at",
        "estimated_delivery_at", "customer_unique_id", "city", "state",
        count("qty_items"), count("qty_sellers"), money("price_total"), money("freight_total"),
        money("payments_total"), count("qty_reviews"), "avg_review_score",
    )


def orders_in_transit_by_day(tables: Tables) -> DataFrame:
    """Orders taken over by carriers, delivered and still under way, per customer state and day.

    Orders delivered before they were taken over, and delivered ones without a
    delivery time, are left out.  The running total is formed over one row per
    state and day.
    """
    taken, delivered = F.col("delivered_carrier_at"), F.col("delivered_customer_at")
    lost = F.coalesce(F.col("is_delivered"), F.lit(False)) & delivered.isNull()
    orders = stg.stg_orders(tables).where(
        taken.isNotNull() & ~lost & (delivered.isNull() | (delivered >= taken))
    )
    moves = orders.join(stg.stg_customers(tables).select("customer_id", "state"), "customer_id").select(
        "state",
        F.explode(F.array(
            F.struct(F.to_date(taken).alias("day"), F.lit(1).alias("taken"), F.lit(0).alias("delivered")),
            F.struct(F.to_date(delivered).alias("day"), F.lit(0).alias("taken"), F.lit(1).alias("delivered")),
        )).alias("m"),
    ).where("m.day IS NOT NULL")
    days = moves.groupBy("state", F.col("m.day").alias("day")).agg(
        F.sum("m.taken").alias("qty_taken_over"), F.sum("m.delivered").alias("qty_delivered")
    )
    so_far = Window.partitionBy("state").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("qty_in_transit", F.sum(F.col("qty_taken_over") - F.col("qty_delivered")).over(so_far))


def orders_after_updates(tables: Tables, updates: DataFrame) -> DataFrame:
    """The orders table as it would be after its valid updates, without storing anything."""
    valid = with_reason(updates, tables["customers"]).where(F.col("reason").isNull()).drop("reason")
    batch = greatest_per_key(prepare_batch(typed_updates(valid), ORDERS), ORDERS.key)
    return upsert(tables["orders"], batch, ORDERS.key)


def preview_delivery_changes(tables: Tables, updates: DataFrame) -> DataFrame:
    """Rows of the delivery performance mart that an order update would add, remove or change.

    Both versions of the mart are grouped by state and city, NULL included, so
    rows meet without a join.
    """
    after = {"customers": tables["customers"], "orders": orders_after_updates(tables, updates)}
    old, new = marts.delivery_performance(tables), marts.delivery_performance(after)
    row = F.struct(*[c for c in old.columns if c not in ("state", "city")])
    both = old.select("state", "city", row.alias("before"), F.lit(None).cast(new.select(row).schema[0].dataType)
                      .alias("after")).unionByName(
        new.select("state", "city", F.lit(None).cast(old.select(row).schema[0].dataType).alias("before"),
                   row.alias("after"))
    )
    met = both.groupBy("state", "city").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return met.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "state", "city", change.alias("change"),
        F.col("before.qty_orders").alias("qty_orders_before"), F.col("after.qty_orders").alias("qty_orders_after"),
        F.col("before.pct_on_time").alias("pct_on_time_before"), F.col("after.pct_on_time").alias("pct_on_time_after"),
    )
