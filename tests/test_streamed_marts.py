"""Marts kept from changes equal the batch marts after every merge. Orders are made up."""

import datetime as dt
from decimal import Decimal

from feira import warehouse
from feira.catalog import CUSTOMERS, ORDER_ITEMS, ORDERS, SELLERS
from feira.plans import marts as batch_marts
from feira.streaming import marts
from feira.warehouse import fresh_warehouse

DAYS = [dt.datetime(2018, 1, d) for d in range(1, 20)]


def same(one, other):
    rows = sorted(map(tuple, one.collect()), key=repr)
    assert rows == sorted(map(tuple, other.collect()), key=repr) and one.dtypes == other.dtypes
    return rows


def test_delivery_sums_follow_orders_that_change(spark):
    wh = fresh_warehouse(spark)
    people = [("c1", "u1", 1, "a", "SP"), ("c2", "u2", 1, "b", "SP"), ("c3", "u3", 1, None, None)]
    wh.upsert("customers", spark.createDataFrame(people, CUSTOMERS.schema))

    def order(id, customer, status, delivered):
        return id, customer, status, DAYS[0], DAYS[1], None, delivered, DAYS[9]

    batches = [
        [order("o1", "c1", "delivered", DAYS[5]), order("o2", "c2", "delivered", DAYS[12]), order("o3", "c3", "delivered", None)],
        [order("o1", "c2", "delivered", DAYS[7]), order("o4", None, "delivered", DAYS[3]), order("o2", "c2", "canceled", None)],
        [order(o, "c9", "shipped", None) for o in ("o1", "o2", "o3", "o4")],  # nothing stays delivered
        [order("o1", "c1", "delivered", DAYS[2])],  # a lesser row changes nothing
    ]
    counts = []
    for rows in batches:
        for _ in range(2):  # a replay changes nothing
            marts.merge_orders(wh, spark.createDataFrame(rows, ORDERS.schema))
        counts.append(len(same(marts.delivery_performance(wh), batch_marts.delivery_performance(wh))))
    assert counts == [3, 2, 0, 0]


def test_seller_sums_follow_items_that_change(spark):
    wh = fresh_warehouse(spark)
    wh.upsert("sellers", spark.createDataFrame([("s1", 1, "a", "SP"), ("s2", 1, None, "RJ")], SELLERS.schema))
    stored = [(f"o{i}", None, "delivered" if i else "shipped", DAYS[0], None, None, DAYS[i], None) for i in range(4)]
    wh.upsert("orders", spark.createDataFrame(stored, ORDERS.schema))

    def item(order, n, seller, price):
        return order, n, "p", seller, DAYS[0], price and Decimal(price), None

    batches = [
        [item("o0", 1, "s1", "1.05"), item("o0", 2, "s1", "2.00"), item("o1", 1, "s1", None), item("o9", 1, "s1", "5.00")],
        [item("o0", 2, "s2", "2.01"), item("o1", 2, "s9", "3.00"), item("o2", 1, None, "3.00")],
        [item("o0", 1, "s2", "9.00"), item("o1", 1, "s2", "0.01")],
    ]
    for rows in batches:
        for _ in range(2):
            marts.merge_order_items(wh, spark.createDataFrame(rows, ORDER_ITEMS.schema))
        found = same(marts.revenue_per_seller(wh), batch_marts.revenue_per_seller(wh))
    assert [r[0] for r in found] == ["s2"]


def test_a_batch_of_items_looks_stored_ones_up_once(spark, monkeypatch):
    wh = fresh_warehouse(spark)
    looked_up, stored_rows = [], wh.stored_rows
    monkeypatch.setattr(wh, "stored_rows", lambda name, *a, **k: looked_up.append(name) or stored_rows(name, *a, **k))
    for n, price in enumerate(("3.00", "9.00"), 1):
        rows = [("o0", 1, "p", "s1", DAYS[0], Decimal(price), None), (f"o{n}", 2, "p", "s1", DAYS[0], Decimal(1), None)]
        marts.merge_order_items(wh, spark.createDataFrame(rows, ORDER_ITEMS.schema))
        assert looked_up.count("order_items") == n
    assert len(wh.versions["order_items"].folders) == 2
    keys = spark.createDataFrame([("o0",), ("o7",)], "order_id string")
    for small, few in ((2, 2), (1, 2), (1, 1)):  # keys, their hashes or none go to all workers
        monkeypatch.setattr(warehouse, "SMALL_BATCH", small)
        monkeypatch.setattr(warehouse, "FEW_HASHES", few)
        found = stored_rows("order_items", keys, 2, ["order_id"]).collect()
        assert [(r["order_item_id"], r["price"]) for r in found] == [(1, Decimal("9.00"))]
