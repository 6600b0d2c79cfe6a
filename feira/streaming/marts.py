"""Marts kept current from changes: what replaced rows added is taken off, what new rows add is put on.

The figures of a mart are sums and counts per group.  A warehouse stores them in a table
beside its own, and a batch's new table version and the new sums become current in
one record.  So a replayed batch, which changes no row, changes no sum either, and the
rows of the mart always belong to the stored table, even if none are left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import ORDER_ITEMS, ORDERS
from ..operators.keyed import greatest_per_key, upsert
from ..plans import marts
from ..plans.staging import stg_customers, stg_order_items, stg_orders, stg_sellers
from ..warehouse import Warehouse

DELIVERY_SUMS = "delivery_performance_sums"
SELLER_SUMS = "revenue_per_seller_sums"


def shifted_sums(sums: DataFrame, added: DataFrame, removed: DataFrame, group: Sequence[str], count: str) -> DataFrame:
    """``sums`` per group after adding and removing the sums of some rows; groups whose ``count`` falls to 0 go."""
    figures = [f for f in sums.schema.fields if f.name not in group]
    taken = removed.select(*group, *[(-F.col(f.name)).cast(f.dataType).alias(f.name) for f in figures])
    whole = sums.unionByName(added).unionByName(taken)
    return whole.groupBy(*group).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in figures]).where(F.col(count) > 0)


def merge_orders(wh: Warehouse, batch: DataFrame) -> None:
    """Merge orders (greatest row per key) and shift the sums of delivery performance with them."""
    if DELIVERY_SUMS not in wh.versions:
        wh.commit([wh.write_base(DELIVERY_SUMS, marts.delivery_sums(stg_orders(wh), stg_customers(wh)))])
    rows = greatest_per_key(batch, ORDERS.key).checkpoint()
    version = wh.merged("orders", rows, rows.count(), only_greater=True, keep_replaced=True)
    if version is wh.versions["orders"]:
        return
    changed = wh.spark.read.schema(ORDERS.schema).parquet(version.folders[-1])
    size = changed.count()
    replaced = wh.replaced_rows(version)
    concerned = changed.select("customer_id").unionByName(replaced.select("customer_id")).distinct()
    customers = stg_customers({"customers": wh.stored_rows("customers", concerned, 2 * size).checkpoint()})
    added, removed = (marts.delivery_sums(stg_orders({"orders": o}), customers) for o in (changed, replaced))
    sums = shifted_sums(wh.model(DELIVERY_SUMS), added, removed, ["state", "city"], "qty_orders")
    wh.commit([version, wh.write_base(DELIVERY_SUMS, sums)])


def delivery_performance(wh: Warehouse) -> DataFrame:
    """The delivery performance mart as of the last merged orders."""
    return marts.delivery_performance_finish(wh.model(DELIVERY_SUMS))


def merge_order_items(wh: Warehouse, batch: DataFrame) -> None:
    """Merge order items (greatest row per key) and shift the sums per seller with them.

    A seller's distinct orders are counted order by order, so the orders of the batch
    are summed up as they were and as they become, with all their items.
    """
    if SELLER_SUMS not in wh.versions:
        wh.commit([wh.write_base(SELLER_SUMS, marts.seller_sums(stg_order_items(wh), stg_orders(wh)))])
    rows = greatest_per_key(batch, ORDER_ITEMS.key).checkpoint()
    touched = rows.select("order_id").distinct().checkpoint()
    before = wh.stored_rows("order_items", touched, touched.count(), ["order_id"]).checkpoint()
    version = wh.merged("order_items", rows, rows.count(), only_greater=True, stored_rows=before)
    if version is wh.versions["order_items"]:
        return
    changed = wh.spark.read.schema(ORDER_ITEMS.schema).parquet(version.folders[-1])
    after = upsert(before, changed, ORDER_ITEMS.key)
    orders = stg_orders({"orders": wh.stored_rows("orders", touched, touched.count())})
    orders = orders.select("order_id", "is_delivered", "purchased_at", "delivered_customer_at").checkpoint()
    added, removed = (marts.seller_sums(stg_order_items({"order_items": i}), orders) for i in (after, before))
    sums = shifted_sums(wh.model(SELLER_SUMS), added, removed, ["seller_id"], "qty_orders")
    wh.commit([version, wh.write_base(SELLER_SUMS, sums)])


def revenue_per_seller(wh: Warehouse) -> DataFrame:
    """The revenue per seller mart as of the last merged order items."""
    return marts.revenue_per_seller_join(wh.model(SELLER_SUMS), stg_sellers(wh))
