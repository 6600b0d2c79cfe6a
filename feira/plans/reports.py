"""Analytical reports over the staging models.

Each function takes a mapping of typed tables and returns a lazy DataFrame.
Joins are equi-joins on ids that Spark plans as shuffle or broadcast joins
from measured sizes (adaptive execution); aggregates are partial before the
shuffle, so hot sellers, cities or categories cost one partial row per input
partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (
    cents,
    elapsed_days,
    elapsed_hours,
    exact_ratio,
    floor_days,
    month_start,
    percentage,
)
from ..functions.text import plain_words
from ..operators.ranking import top_k_per_group
from . import staging as stg

Tables = Mapping[str, DataFrame]


def _items_with_orders(tables: Tables) -> DataFrame:
    return stg.stg_order_items(tables).join(stg.stg_orders(tables), on="order_id", how="inner")


def top_sellers_per_state(tables: Tables, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most item revenue in each seller state.

    Revenue is summed per seller before the sellers table is joined, so a
    hot seller is one partial row per partition by the time it is joined.
    """
    items = stg.stg_order_items(tables).join(
        stg.stg_orders(tables).select("order_id"), on="order_id", how="inner"
    )
    per_seller = items.groupBy("seller_id").agg(F.sum("price").cast("decimal(28,2)").alias("revenue"))
    sellers = stg.stg_sellers(tables).select("seller_id", "state")
    revenue = per_seller.where(F.col("revenue").isNotNull()).join(sellers, on="seller_id", how="inner")
    ranked = top_k_per_group(revenue, ["state"], [F.col("revenue").desc(), F.col("seller_id").asc()], k)
    return ranked.select("state", F.col("rank").cast("int"), "seller_id", "revenue")


def top_products_per_category(tables: Tables, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by item count in each category."""
    items = stg.stg_order_items(tables).select("product_id")
    products = stg.stg_products(tables).select("product_id", "category_name")
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("qty_items"))
    per_product = counts.join(products, on="product_id", how="inner")
    ranked = top_k_per_group(
        per_product, ["category_name"], [F.col("qty_items").desc(), F.col("product_id").asc()], k
    )
    return ranked.select("category_name", F.col("rank").cast("int"), "product_id", "qty_items")


def daily_orders_running_total(tables: Tables) -> DataFrame:
    """Orders per purchase day and the running total since the first day.

    The running sum is a window over the per-day counts, whose size is the
    number of days in the data, not the number of orders.
    """
    daily = (
        stg.stg_orders(tables)
        .where(F.col("purchased_at").isNotNull())
        .groupBy(F.to_date("purchased_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("qty_orders"))
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", "qty_orders", F.sum("qty_orders").over(w).cast("long").alias("running_orders"))


def review_response_time(tables: Tables) -> DataFrame:
    """Answer delay of reviews in hours, per review score."""
    r = stg.stg_reviews(tables).where(F.col("created_at").isNotNull() & F.col("answered_at").isNotNull())
    hours = elapsed_hours("created_at", "answered_at")
    return r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("qty_reviews"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
        F.count_if(hours < 0).alias("qty_negative"),
    )


def duplicate_review_ids(reviews_extract: DataFrame) -> DataFrame:
    """Review ids of the raw extract attached to two or more distinct orders."""
    return (
        reviews_extract.groupBy("review_id")
        .agg(F.count_distinct("order_id").alias("qty_orders"), F.count(F.lit(1)).alias("qty_rows"))
        .where(F.col("qty_orders") >= 2)
    )


def persons_with_many_records(tables: Tables) -> DataFrame:
    """People under two or more customer records, with their orders and states."""
    customers = stg.stg_customers(tables).where(F.col("customer_unique_id").isNotNull())
    people = (
        customers.groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("qty_records"), F.count_distinct("state").alias("qty_states"))
        .where(F.col("qty_records") >= 2)
    )
    orders = (
        stg.stg_orders(tables)
        .select("customer_id", "purchased_at")
        .join(customers.select("customer_id", "customer_unique_id"), on="customer_id", how="inner")
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("qty_orders"),
            F.min("purchased_at").alias("first_purchase"),
            F.max("purchased_at").alias("last_purchase"),
        )
    )
    return people.join(orders, on="customer_unique_id", how="left").select(
        "customer_unique_id",
        "qty_records",
        F.coalesce(F.col("qty_orders"), F.lit(0)).alias("qty_orders"),
        "qty_states",
        "first_purchase",
        "last_purchase",
    )


def seller_monthly_performance(tables: Tables) -> DataFrame:
    """Orders, items, revenue and items delivered on time per seller and purchase month.

    Items are first summed per (seller, order) on the order_id partitioning
    of the join, so distinct orders become a plain count afterwards.
    """
    f = _items_with_orders(tables)
    on_time = F.col("is_delivered") & (F.col("delivered_customer_at") <= F.col("estimated_delivery_at"))
    per_order = f.groupBy("seller_id", "order_id", month_start("purchased_at").alias("month")).agg(
        F.count(F.lit(1)).alias("qty_items"),
        F.sum("price").alias("revenue"),
        F.count_if(on_time).alias("qty_on_time"),
    )
    return per_order.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("qty_orders"),
        F.sum("qty_items").alias("qty_items"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("qty_on_time").alias("qty_on_time"),
    )


def late_deliveries_by_state_month(tables: Tables) -> DataFrame:
    """Share of delivered orders that arrived after their estimate, per state and month."""
    o = stg.stg_orders(tables).where(F.col("is_delivered"))
    f = o.join(stg.stg_customers(tables).select("customer_id", "state"), on="customer_id", how="inner")
    agg = f.groupBy("state", month_start("purchased_at").alias("month")).agg(
        F.count(F.lit(1)).alias("qty_orders"),
        F.count_if(F.col("delivered_customer_at") > F.col("estimated_delivery_at")).alias("qty_late"),
        F.count_if(F.col("delivered_customer_at").isNull()).alias("qty_no_time"),
    )
    return agg.select(
        "state", "month", "qty_orders", "qty_late", "qty_no_time",
        percentage(F.col("qty_late"), F.col("qty_orders") - F.col("qty_no_time"), 1).alias("pct_late"),
    )


def order_payment_reconciliation(tables: Tables) -> DataFrame:
    """Orders whose payments differ from their items' price plus freight.

    Items and payments are aggregated per order before the join, so both
    sides arrive hash-partitioned on order_id and the joins add no shuffle.
    """
    zero = F.lit(0).cast("decimal(28,2)")
    items = stg.stg_order_items(tables).groupBy("order_id").agg(
        (F.coalesce(F.sum("price"), zero) + F.coalesce(F.sum("freight_value"), zero)).alias("items_total")
    )
    pays = stg.stg_payments(tables).groupBy("order_id").agg(
        F.coalesce(F.sum("payment_value"), zero).alias("payments_total")
    )
    orders = stg.stg_orders(tables).select("order_id")
    f = orders.join(items, on="order_id", how="left").join(pays, on="order_id", how="left")
    items_total = F.coalesce(F.col("items_total"), zero).cast("decimal(28,2)")
    payments_total = F.coalesce(F.col("payments_total"), zero).cast("decimal(28,2)")
    return (
        f.select("order_id", items_total.alias("items_total"), payments_total.alias("payments_total"))
        .where(F.col("items_total") != F.col("payments_total"))
        .withColumn("difference", (F.col("payments_total") - F.col("items_total")).cast("decimal(28,2)"))
    )


def monthly_revenue_by_category(tables: Tables) -> DataFrame:
    """Monthly item revenue and volume per English product category, every status.

    Items are summed per (order, product) on the order_id partitioning of
    the order join, then given their category; a second pre-aggregate per
    (order, month, category) turns the distinct order count into a plain
    count, so no distinct aggregate is needed.
    """
    f = _items_with_orders(tables).select("order_id", "product_id", "price", "purchased_at")
    per_product = f.groupBy("order_id", "product_id", month_start("purchased_at").alias("month")).agg(
        F.count(F.lit(1)).alias("qty_items"), F.sum("price").alias("revenue")
    )
    products = stg.stg_products(tables).select("product_id", "category_name")
    cats = stg.stg_product_category(tables)
    named = per_product.join(products, on="product_id", how="left").join(cats, on="category_name", how="left")
    per_order = named.groupBy("order_id", "month", "category_name_english").agg(
        F.sum("qty_items").alias("qty_items"), F.sum("revenue").alias("revenue")
    )
    return per_order.groupBy("month", "category_name_english").agg(
        F.count(F.lit(1)).alias("qty_orders"),
        F.sum("qty_items").alias("qty_items"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def category_translation_gaps(tables: Tables) -> DataFrame:
    """Product categories missing from the translation table, with product counts."""
    products = stg.stg_products(tables).where(F.col("category_name").isNotNull())
    cats = stg.stg_product_category(tables).select("category_name")
    return (
        products.join(cats, on="category_name", how="left_anti")
        .groupBy("category_name")
        .agg(F.count(F.lit(1)).alias("qty_products"))
    )


def seller_shipping_sla(tables: Tables) -> DataFrame:
    """Per seller, how often items reached the carrier after the shipping limit."""
    f = _items_with_orders(tables).where(
        F.col("shipping_limit_at").isNotNull() & F.col("delivered_carrier_at").isNotNull()
    )
    agg = f.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("qty_items"),
        F.count_if(F.col("delivered_carrier_at") > F.col("shipping_limit_at")).alias("qty_late"),
    )
    return agg.select("seller_id", "qty_items", "qty_late",
                      percentage(F.col("qty_late"), F.col("qty_items"), 1).alias("pct_late"))


def seller_delivery_sla_by_month(tables: Tables) -> DataFrame:
    """Per seller and purchase month, the share of items handed to the carrier after the shipping limit."""
    f = _items_with_orders(tables).where(
        F.col("shipping_limit_at").isNotNull() & F.col("delivered_carrier_at").isNotNull()
    )
    agg = f.groupBy("seller_id", month_start("purchased_at").alias("month")).agg(
        F.count(F.lit(1)).alias("qty_items"),
        F.count_if(F.col("delivered_carrier_at") > F.col("shipping_limit_at")).alias("qty_late"),
    )
    return agg.withColumn("pct_late", percentage(F.col("qty_late"), F.col("qty_items"), 1))


def review_words_by_score(tables: Tables) -> DataFrame:
    """For each word of the review messages, how many reviews use it and how many of those score 1 or 2."""
    r = stg.stg_reviews(tables).where(F.col("review_score").between(1, 5) & F.col("comment_message").isNotNull())
    words = r.select("review_score", F.explode(plain_words(F.col("comment_message"))).alias("word"))
    agg = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("qty_reviews"), F.count_if(F.col("review_score") <= 2).alias("qty_low")
    )
    return agg.withColumn("pct_low", percentage(F.col("qty_low"), F.col("qty_reviews"), 1))


def review_score_by_delivery_delay(tables: Tables) -> DataFrame:
    """Mean review score by whole days a delivery came before or after its estimate."""
    r = stg.stg_reviews(tables).where(F.col("review_score").between(1, 5)).select("order_id", "review_score")
    o = stg.stg_orders(tables).where(
        F.col("is_delivered")
        & F.col("delivered_customer_at").isNotNull()
        & F.col("estimated_delivery_at").isNotNull()
    )
    f = r.join(o, on="order_id", how="inner")
    return f.groupBy(floor_days("estimated_delivery_at", "delivered_customer_at").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("qty_reviews"),
        F.avg(F.col("review_score").cast("double")).alias("avg_score"),
    )


def seller_review_scores(tables: Tables) -> DataFrame:
    """Mean review score per seller; a review counts once for each seller of its order."""
    r = stg.stg_reviews(tables).where(
        F.col("review_score").between(1, 5) & F.col("order_id").isNotNull()
    ).select("review_id", "order_id", "review_score")
    pairs = stg.stg_order_items(tables).where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    f = r.join(pairs, on="order_id", how="inner")
    return f.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("qty_reviews"),
        F.avg(F.col("review_score").cast("double")).alias("avg_score"),
        (F.lit(100.0) * F.count_if(F.col("review_score") <= 2) / F.count(F.lit(1))).alias("pct_low"),
    )


def customer_cohort_retention(tables: Tables) -> DataFrame:
    """Monthly purchase cohorts of people and how many buy again in each later month.

    Orders are first collapsed to distinct (person, month) pairs, so the
    per-person window that finds the cohort sees at most one row per month.
    """
    o = stg.stg_orders(tables).where(F.col("purchased_at").isNotNull()).select("customer_id", "purchased_at")
    c = stg.stg_customers(tables).where(F.col("customer_unique_id").isNotNull())
    pm = (
        o.join(c.select("customer_id", "customer_unique_id"), on="customer_id", how="inner")
        .select("customer_unique_id", month_start("purchased_at").alias("month"))
        .distinct()
    )
    w = Window.partitionBy("customer_unique_id")
    pm = pm.withColumn("cohort_month", F.min("month").over(w))
    pm = pm.withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
    active = pm.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_persons"))
    sizes = active.where(F.col("month_offset") == 0).select("cohort_month", F.col("active_persons").alias("cohort_size"))
    return active.join(sizes, on="cohort_month", how="inner").select(
        "cohort_month", "month_offset", "active_persons", "cohort_size"
    )


def basket_size_distribution(tables: Tables) -> DataFrame:
    """How many orders have one, two, three or more item rows, with their share.

    The share's denominator is a window over the distinct basket sizes,
    which number a few dozen whatever the data size.
    """
    per_order = stg.stg_order_items(tables).groupBy("order_id").agg(F.count(F.lit(1)).alias("items_per_order"))
    dist = per_order.groupBy("items_per_order").agg(F.count(F.lit(1)).alias("qty_orders"))
    total = F.sum("qty_orders").over(Window.partitionBy(F.lit(1)))
    return dist.select(
        F.col("items_per_order").cast("long"),
        "qty_orders",
        (F.col("qty_orders").cast("double") / total).alias("share"),
    )


def payment_mix_by_type(tables: Tables) -> DataFrame:
    """Counts, value and installments of payments per payment type."""
    return stg.stg_payments(tables).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("qty_payments"),
        F.count_distinct("order_id").alias("qty_orders"),
        F.sum("payment_value").cast("decimal(28,2)").alias("total_value"),
        F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"),
    )


def freight_share_by_route(tables: Tables) -> DataFrame:
    """Freight against price for each route from seller state to customer state.

    Items meet their order and customer first (joins on order and customer
    ids), are summed per (seller, customer state), and only then meet the
    sellers table, so a hot seller is pre-aggregated before that join.
    """
    f = (
        stg.stg_order_items(tables)
        .join(stg.stg_orders(tables).select("order_id", "customer_id"), "order_id")
        .join(stg.stg_customers(tables).select("customer_id", F.col("state").alias("customer_state")), "customer_id")
    )
    per_seller = f.groupBy("seller_id", "customer_state").agg(
        F.count(F.lit(1)).alias("qty_items"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
    )
    routes = per_seller.join(
        stg.stg_sellers(tables).select("seller_id", F.col("state").alias("seller_state")), "seller_id"
    )
    agg = routes.groupBy("seller_state", "customer_state").agg(
        F.sum("qty_items").alias("qty_items"),
        F.sum("total_price").cast("decimal(28,2)").alias("total_price"),
        F.sum("total_freight").cast("decimal(28,2)").alias("total_freight"),
    )
    return agg.select(
        "seller_state", "customer_state", "qty_items", "total_price", "total_freight",
        exact_ratio(cents("total_freight"), cents("total_price"), 4).alias("freight_ratio"),
    )


def approx_distinct_persons_by_state(tables: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per customer state (HyperLogLog++)."""
    return stg.stg_customers(tables).groupBy("state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("persons")
    )


def approx_delivery_days_quantiles(tables: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of purchase-to-delivery days per state.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the result is within ``1/accuracy`` in rank of the exact percentile.
    """
    o = stg.stg_orders(tables).where(
        F.col("is_delivered") & F.col("purchased_at").isNotNull() & F.col("delivered_customer_at").isNotNull()
    )
    f = o.join(stg.stg_customers(tables).select("customer_id", "state"), "customer_id")
    days = elapsed_days("purchased_at", "delivered_customer_at")
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    agg = f.groupBy("state").agg(F.count(F.lit(1)).alias("qty_orders"), q.alias("q"))
    return agg.select("state", "qty_orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_heavy_hitter_products(tables: Tables, share: float = 0.01) -> DataFrame:
    """Products that each hold at least ``share`` of all item rows, with their counts.

    Counts per product come from a partial aggregate; the total is one
    number computed first, so the threshold is a literal in the filter.
    The counts are exact, which satisfies any error bound.
    """
    items = stg.stg_order_items(tables).select("product_id")
    n = items.count()
    counts = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("qty_items")
    )
    return counts.where(F.col("qty_items") >= F.lit(share * n))


def sampled_revenue_by_state(tables: Tables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Item revenue per customer state estimated from a Bernoulli sample of items.

    Each item is kept with probability ``fraction``, decided by a seeded
    64-bit hash of its key: draws are independent across items, and the
    same seed always selects the same items however the rows are
    partitioned or recomputed.  Sampling happens before the joins, so only
    the sample is shuffled.
    """
    resolution = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), "order_id", "order_item_id"), F.lit(resolution))
    items = stg.stg_order_items(tables).where(draw < F.lit(int(round(fraction * resolution)))).select(
        "order_id", "price")
    f = items.join(stg.stg_orders(tables).select("order_id", "customer_id"), "order_id").join(
        stg.stg_customers(tables).select("customer_id", "state"), "customer_id"
    )
    return f.groupBy("state").agg(
        F.count(F.lit(1)).alias("sampled_items"),
        (F.sum(F.col("price").cast("double")) / F.lit(fraction)).alias("est_revenue"),
    )


def review_comment_rate_by_score(tables: Tables) -> DataFrame:
    """How often reviews carry a title or a message, per review score.

    Blank text (empty or only spaces) counts as no comment.
    """
    r = stg.stg_reviews(tables)
    has_title = F.col("comment_title").isNotNull() & (F.trim("comment_title") != "")
    has_message = F.col("comment_message").isNotNull() & (F.trim("comment_message") != "")
    agg = r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("qty_reviews"),
        F.count_if(has_title).alias("qty_with_title"),
        F.count_if(has_message).alias("qty_with_message"),
    )
    return agg.select(
        "review_score", "qty_reviews", "qty_with_title", "qty_with_message",
        percentage(F.col("qty_with_message"), F.col("qty_reviews"), 1).alias("pct_with_message"),
    )


def order_status_breakdown(tables: Tables) -> DataFrame:
    """Orders per status as stored, with how many have items, payments and a delivery time.

    Items and payments are reduced to distinct order ids before the joins,
    so each join matches at most one row per order.
    """
    orders = stg.stg_orders(tables).select("order_id", "order_status", "delivered_customer_at")
    with_items = stg.stg_order_items(tables).select("order_id").distinct().withColumn("has_items", F.lit(True))
    with_pays = stg.stg_payments(tables).select("order_id").distinct().withColumn("has_payments", F.lit(True))
    f = orders.join(with_items, "order_id", "left").join(with_pays, "order_id", "left")
    agg = f.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("qty_orders"),
        F.count_if(F.col("has_items")).alias("qty_with_items"),
        F.count_if(F.col("has_payments")).alias("qty_with_payments"),
        F.count("delivered_customer_at").alias("qty_with_delivery_time"),
    )
    total = F.sum("qty_orders").over(Window.partitionBy(F.lit(1)))
    return agg.select(
        "order_status", "qty_orders", "qty_with_items", "qty_with_payments", "qty_with_delivery_time",
        (F.col("qty_orders").cast("double") / total).alias("share"),
    )
