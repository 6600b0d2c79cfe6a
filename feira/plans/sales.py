"""Product categories in baskets and over time: what sells together, and what will sell."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import staging as stg

Tables = Mapping[str, DataFrame]

#: Weeks from which the expected sales of all categories together are taken.
LEVEL_WEEKS = 8


def _category_items(tables: Tables) -> DataFrame:
    products = stg.stg_products(tables).where(F.col("category_name").isNotNull()).select("product_id", "category_name")
    return stg.stg_order_items(tables).select("order_id", "product_id").join(products, "product_id")


def categories_bought_together(tables: Tables) -> DataFrame:
    """Pairs of categories that orders hold together, with how much more often than by chance (lift).

    An order counts once for each of its categories.  Its set of categories is bounded by
    the number of categories, however many items it has, so pairs are formed within that
    set and not by joining items with items.
    """
    baskets = _category_items(tables).groupBy("order_id").agg(F.array_sort(F.collect_set("category_name")).alias("held"))
    per_category = baskets.select(F.explode("held").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("qty"))
    pairs = (
        baskets.where(F.size("held") > 1)
        .select("held", F.posexplode("held").alias("at", "category_a"))
        .select("category_a", F.explode(F.expr("slice(held, at + 2, size(held))")).alias("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("qty_orders"))
    )
    for side in ("a", "b"):
        counts = per_category.select(F.col("category").alias(f"category_{side}"), F.col("qty").alias(f"qty_orders_{side}"))
        pairs = pairs.join(counts, f"category_{side}")
    orders = baskets.select(F.count(F.lit(1)).cast("double")).scalar()
    by_chance = F.col("qty_orders_a").cast("double") * F.col("qty_orders_b")
    return pairs.select(
        "category_a", "category_b", "qty_orders", "qty_orders_a", "qty_orders_b",
        (F.col("qty_orders") * orders / by_chance).alias("lift"),
    )


def category_sales_forecast(tables: Tables, first_week: date = date(2018, 7, 2), weeks: int = 12) -> DataFrame:
    """Items that each category is expected to sell per week, beside those it did sell.

    Single categories sell few items a week, so their own recent weeks are mostly noise.
    The forecast takes the level of all sales from the last ``LEVEL_WEEKS`` weeks, which
    follows growth, and each category's share from all earlier sales.  Only sales before
    ``first_week``, a Monday, are learned from.  A category without any gets no rows.
    """
    orders = stg.stg_orders(tables).where(F.col("purchased_at").isNotNull())
    sold = (
        _category_items(tables)
        .join(orders.select("order_id", F.to_date(F.date_trunc("week", "purchased_at")).alias("week")), "order_id")
        .groupBy("category_name", "week")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    start = F.lit(first_week)
    past = sold.where(F.col("week") < start)
    recent = F.when(F.col("week") >= F.lit(first_week - timedelta(weeks=LEVEL_WEEKS)), F.col("items"))
    level = past.select(F.coalesce(F.sum(recent), F.lit(0)) / F.sum("items") / LEVEL_WEEKS).scalar()
    ahead = F.sequence(start, F.lit(first_week + timedelta(weeks=weeks - 1)), F.expr("INTERVAL 7 DAYS"))
    expected = past.groupBy("category_name").agg(F.sum("items").alias("past_items")).select(
        "category_name", F.explode(ahead).alias("week"), (F.col("past_items") * level).cast("double").alias("forecast_items")
    )
    return expected.join(sold, ["category_name", "week"], "left").select(
        "category_name", "week", "forecast_items", F.coalesce("items", F.lit(0)).alias("actual_items")
    )
