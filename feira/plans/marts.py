"""The three analytical marts.

All averages and percentages are formed from exact integer sums and counts
and rounded once, half away from zero (see ``functions.expressions``).
Every aggregate is decomposable, so Spark computes a partial aggregate per
input partition before shuffling on the group key; a city or seller that
holds a large share of rows therefore costs one partial row per partition,
not a skewed task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (
    MICROS_PER_DAY,
    elapsed_micros,
    exact_ratio,
    mean_rounded,
    percentage,
    whole,
)
from .staging import Tables, stg_customers, stg_order_items, stg_orders, stg_sellers


def orders_per_customer_from(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count and delivered share per person, people without orders included.

    ``customers`` and ``orders`` are the staging models.  City and state are
    the greatest value of each, taken independently.
    """
    joined = customers.join(
        orders.select("customer_id", "order_id", "is_delivered"), on="customer_id", how="left"
    )
    agg = joined.groupBy("customer_unique_id").agg(
        F.max("city").alias("city"),
        F.max("state").alias("state"),
        F.count("order_id").alias("qty_orders"),
        F.sum(F.col("is_delivered").cast("long")).alias("qty_delivered"),
    )
    return agg.select(
        "customer_unique_id",
        "city",
        "state",
        "qty_orders",
        "qty_delivered",
        percentage(F.col("qty_delivered"), F.col("qty_orders"), 2).alias("pct_delivered"),
    )


def orders_per_customer(tables: Tables) -> DataFrame:
    return orders_per_customer_from(stg_customers(tables), stg_orders(tables))


# (output column, start time, end time) of each mean lead time, in days.
LEAD_TIMES = (
    ("avg_days_to_approval", "purchased_at", "approved_at"),
    ("avg_days_approval_to_carrier", "approved_at", "delivered_carrier_at"),
    ("avg_days_carrier_to_customer", "delivered_carrier_at", "delivered_customer_at"),
    ("avg_days_total", "purchased_at", "delivered_customer_at"),
    ("avg_days_vs_estimate", "delivered_customer_at", "estimated_delivery_at"),
)


def delivery_sums(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Sums and counts behind the delivery performance per state and city; those of several sets of orders add up."""
    delivered = orders.where(F.col("is_delivered"))
    joined = delivered.join(customers.select("customer_id", "state", "city"), on="customer_id", how="inner")
    parts = []
    for name, start, end in LEAD_TIMES:
        m = elapsed_micros(start, end)
        parts += [F.coalesce(F.sum(whole(m)), whole(F.lit(0))).alias(f"{name}__sum"), F.count(m).alias(f"{name}__n")]
    on_time = F.col("delivered_customer_at") <= F.col("estimated_delivery_at")
    return joined.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("qty_orders"),
        F.count_if(on_time).alias("qty_on_time"),
        *parts,
    )


def delivery_performance_finish(sums: DataFrame) -> DataFrame:
    """Turn the sums into the mart's columns."""
    return sums.select(
        "state",
        "city",
        "qty_orders",
        *[
            mean_rounded(F.col(f"{name}__sum"), F.col(f"{name}__n"), MICROS_PER_DAY, 1).alias(name)
            for name, _, _ in LEAD_TIMES
        ],
        percentage(F.col("qty_on_time"), F.col("qty_orders"), 1).alias("pct_on_time"),
    )


def delivery_performance_from(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Lead times and on-time rate of delivered orders per customer state and city."""
    return delivery_performance_finish(delivery_sums(orders, customers))


def delivery_performance(tables: Tables) -> DataFrame:
    return delivery_performance_from(stg_orders(tables), stg_customers(tables))


def seller_order_facts(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items joined to their order and pre-aggregated per (seller, order).

    The join and the pre-aggregate share the order_id partitioning, so the
    pre-aggregate adds no shuffle; later steps move one row per seller and
    order instead of one per item, and the distinct order count per seller
    becomes a plain count of these rows.
    """
    facts = items.join(
        orders.select("order_id", "is_delivered", "purchased_at", "delivered_customer_at"),
        on="order_id",
        how="inner",
    )
    days = elapsed_micros("purchased_at", "delivered_customer_at")
    return facts.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("qty_items_sold"),
        F.sum("price").alias("total_revenue"),
        F.sum(F.col("price") * F.lit(100)).cast("decimal(38,0)").alias("price_cents"),
        F.count("price").alias("qty_priced"),
        F.sum("freight_value").alias("total_freight"),
        F.count("freight_value").alias("qty_freighted"),
        F.count_if(F.col("is_delivered")).alias("qty_delivered_items"),
        F.sum(whole(days)).alias("days_sum"),
        F.count(days).alias("days_n"),
    )


def revenue_per_seller_finish(agg: DataFrame) -> DataFrame:
    """Turn the seller aggregates into the mart's columns."""
    return agg.select(
        "seller_id",
        "city",
        "state",
        "qty_orders",
        "qty_items_sold",
        F.col("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        exact_ratio(F.col("price_cents"), F.col("qty_priced") * F.lit(100), 2).alias("avg_ticket"),
        F.col("total_freight").cast("decimal(28,2)").alias("total_freight"),
        percentage(F.col("qty_delivered_items"), F.col("qty_orders"), 1).alias("pct_delivered"),
        F.coalesce(
            mean_rounded(F.col("days_sum"), F.col("days_n"), MICROS_PER_DAY, 1),
            F.lit(0).cast("decimal(18,1)"),
        ).alias("avg_days_to_deliver"),
    )


def seller_sums(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Sums and counts per seller; those of sets of items without common orders add up."""

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    counts = ("qty_items_sold", "qty_priced", "qty_freighted", "qty_delivered_items", "days_n")
    return seller_order_facts(items, orders).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("qty_orders"),
        *[total(name, "bigint") for name in counts],
        *[total(name, "decimal(38,2)") for name in ("total_revenue", "total_freight")],
        *[total(name, "decimal(38,0)") for name in ("price_cents", "days_sum")],
    )


def revenue_per_seller_join(sums: DataFrame, sellers: DataFrame) -> DataFrame:
    """The mart from the sums per seller; a total without any value is NULL, not 0."""
    agg = sums.withColumns({
        "total_revenue": F.when(F.col("qty_priced") > 0, F.col("total_revenue")),
        "total_freight": F.when(F.col("qty_freighted") > 0, F.col("total_freight")),
    })
    return revenue_per_seller_finish(agg.join(sellers.select("seller_id", "city", "state"), on="seller_id", how="inner"))


def revenue_per_seller_from(items: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Volume, revenue, freight and delivery figures per seller, all order statuses.

    ``pct_delivered`` divides delivered items by distinct orders, so it can
    exceed 100.  Items with an unknown order or seller drop out.  Figures
    are aggregated per seller (partially, before the shuffle) and only then
    joined to the sellers table, so a seller with a large share of the items
    never lands whole in one join task.
    """
    return revenue_per_seller_join(seller_sums(items, orders), sellers)


def revenue_per_seller(tables: Tables) -> DataFrame:
    return revenue_per_seller_from(stg_order_items(tables), stg_orders(tables), stg_sellers(tables))


MARTS = {
    "orders_per_customer": orders_per_customer,
    "delivery_performance": delivery_performance,
    "revenue_per_seller": revenue_per_seller,
}

# The staging models that each mart reads.
MART_INPUTS = {
    "orders_per_customer": ("stg_customers", "stg_orders"),
    "delivery_performance": ("stg_customers", "stg_orders"),
    "revenue_per_seller": ("stg_order_items", "stg_orders", "stg_sellers"),
}
