"""Held rows, gained columns and stored check results of a warehouse. People, orders and payments are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feira.catalog import CUSTOMERS, ORDERS, PAYMENTS
from feira.early_rows import held_rows, load_arrived
from feira.operators.checks import check_report
from feira.stored_checks import CHECKS, refresh_checks, run_checks
from feira.warehouse import LoadError, Warehouse, fresh_warehouse

T0 = dt.datetime(2018, 1, 1)


def people(spark, *rows):
    return spark.createDataFrame([(i, u, 1, city, "SP") for i, u, city in rows], CUSTOMERS.schema)


def orders(spark, *rows):
    return spark.createDataFrame([(o, c, status, T0, T0, None, None, T0) for o, c, status in rows], ORDERS.schema)


def payments(spark, *rows):
    return spark.createDataFrame([(o, n, "card", 1, Decimal(value)) for o, n, value in rows], PAYMENTS.schema)


def values(df):
    return {(r.order_id, r.payment_sequential): int(r.payment_value) for r in df.collect()}


def test_payments_wait_for_their_orders(spark):
    wh = fresh_warehouse(spark)
    wh.upsert("orders", orders(spark, ("o1", None, "created")))
    batch = payments(spark, ("o1", 1, 5), ("o2", 1, 6), ("o2", 1, 7), ("o3", 1, 8))
    assert load_arrived(wh, "payments", batch).final_rows == 1
    assert values(wh["payments"]) == {("o1", 1): 5} and values(held_rows(wh, "payments")) == {("o2", 1): 7, ("o3", 1): 8}
    versions = dict(wh.versions)
    load_arrived(wh, "payments", batch)
    assert wh.versions == versions
    load_arrived(wh, "payments", payments(spark, ("o3", 1, 4)))  # replaces the held row
    reopened = Warehouse(spark, wh.root, f"{wh.database}_again")
    reopened.upsert("orders", orders(spark, ("o3", None, "created")))
    load_arrived(reopened, "payments")
    assert values(reopened["payments"]) == {("o1", 1): 5, ("o3", 1): 4}
    assert values(held_rows(reopened, "payments")) == {("o2", 1): 7}
    with pytest.raises(LoadError):
        load_arrived(reopened, "payments", payments(spark, (None, 1, 1)))


def test_a_table_gains_the_columns_of_a_later_extract(spark):
    wh = fresh_warehouse(spark)
    narrow = ["customer_id", "customer_unique_id", "customer_state"]
    wh.commit([wh.write_base("customers", people(spark).select(*narrow))])
    wh.upsert("customers", people(spark, ("c1", "u1", "x"), ("c2", "u2", "x")).select(*narrow), narrow)
    assert wh["customers"].columns == narrow
    batch = people(spark, ("c2", "u2", "a"), ("c3", "u3", "b"))
    assert wh.upsert("customers", batch).final_rows == 3 and len(wh.versions["customers"].changes) == 1
    stored = {r.customer_id: (r.customer_city, r.customer_zip_code_prefix) for r in wh["customers"].collect()}
    assert wh["customers"].columns == CUSTOMERS.columns
    assert stored == {"c1": (None, None), "c2": ("a", 1), "c3": ("b", 1)}
    versions = dict(wh.versions)
    wh.upsert("customers", batch)
    assert wh.versions == versions
    # An extract without some columns leaves their stored values.
    wh.upsert("customers", people(spark, ("c3", "changed", "-"), ("c4", None, "-")).select(*narrow), narrow)
    rows = {r.customer_id: (r.customer_unique_id, r.customer_city) for r in wh["customers"].collect()}
    assert rows == {"c1": ("u1", None), "c2": ("u2", "a"), "c3": ("changed", "b"), "c4": (None, None)}
    with pytest.raises(ValueError):
        wh.upsert("customers", batch, ["customer_city"])


def test_refreshed_checks_equal_a_full_run(spark):
    wh = fresh_warehouse(spark)
    wh.upsert("customers", people(spark, ("c1", "u1", "a"), ("c2", None, None)))
    wh.upsert("orders", orders(spark, ("o1", "c1", "delivered"), ("o2", None, None), ("o3", "c2", None)))
    first = {tuple(r)[:3]: r for r in run_checks(wh).collect()}
    assert len(first) == 93 and first["stg_orders", "order_status", "not_null"].failures_after == 2

    wh.upsert("orders", orders(spark, ("o2", "c1", "created"), ("o4", None, None), ("o5", None, None)))
    wh.upsert("customers", people(spark, ("c2", "u1", None), ("c3", None, "b")))
    after = {tuple(r)[:3]: r for r in refresh_checks(wh).collect()}
    full = check_report({**wh, **wh.models()}, CHECKS).select("relation", "column_name", "check_name", F.col("failures"))
    assert {k: r.failures_after for k, r in after.items()} == {tuple(r)[:3]: r.failures for r in full.collect()}
    assert {k: r.failures_before for k, r in after.items()} == {k: r.failures_after for k, r in first.items()}
    assert after["stg_orders", "order_status", "not_null"].failures_after == 3
    assert all(r.failures_before == r.failures_after for r in refresh_checks(wh).collect())
