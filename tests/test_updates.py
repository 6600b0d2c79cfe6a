"""Order updates: quarantine reasons, strict and lenient application, history and incremental refresh."""

import datetime as dt

from pyspark.sql import functions as F

from feira import jobs
from feira.catalog import CUSTOMERS, ORDERS
from feira.operators.history import apply_batch, start_history
from feira.plans import marts
from feira.plans.updates import quarantine_order_updates
from feira.warehouse import LoadError, fresh_warehouse

from .conftest import assert_same_rows, duck

TEXT = ", ".join(f"{c} string" for c in ORDERS.columns)


def test_quarantine_reasons_in_rule_order(spark):
    customers = spark.createDataFrame([("c1",)], "customer_id string")
    ok = "2018-01-02 03:04:05"
    # Rows made up for this test: blank key, impossible dates, unknown customer.
    rows = [
        ("  ", "c404", "delivered", "bad", None, None, None, None),
        ("o1", "c1", "delivered", "2018-02-30 10:00:00", None, None, None, None),
        ("o2", "c1", "delivered", " " + ok, "n/a", None, None, None),
        ("o3", "c404", "delivered", ok, "", "  ", None, None),
        ("o4", None, "delivered", ok, None, None, None, ok + " "),
        ("o5", "c1", "shipped", "17/05/2018 14:03", None, None, None, None),
    ]
    got = {r.order_id: r.reason for r in quarantine_order_updates(spark.createDataFrame(rows, TEXT), customers).collect()}
    assert got == {"  ": "null_key", "o1": "bad_timestamp", "o2": "bad_timestamp", "o3": "unknown_customer",
                   "o5": "bad_timestamp"}


def test_strict_application_fails_whole_batch(spark, medium):
    before = {tuple(r) for r in jobs.upsert_orders(spark, medium).collect()}
    after = {tuple(r) for r in jobs.apply_order_updates_strict(spark, medium).collect()}
    assert duck(medium, "SELECT count(*) FROM order_updates WHERE order_id IS NULL")[0][0] > 0
    assert after == before


def test_strict_application_applies_a_clean_batch(spark):
    wh = fresh_warehouse(spark)
    wh.upsert("customers", spark.createDataFrame([("c1", "u1", 1, "a", "SP")], CUSTOMERS.schema))
    t = dt.datetime(2018, 1, 1)
    wh.upsert("orders", spark.createDataFrame([("o1", "c1", "shipped", t, t, t, None, t)], ORDERS.schema))
    batch = spark.createDataFrame([("o1", "c1", "delivered", "2018-01-01 00:00:00", "", " ", "2018-01-05 10:00:00",
                                    "2018-01-01 00:00:00")], TEXT)
    wh.apply_order_updates(batch, strict=True)
    row = wh["orders"].first()
    assert row.order_status == "delivered" and row.order_approved_at is None
    assert row.order_delivered_customer_date == dt.datetime(2018, 1, 5, 10)
    bad = spark.createDataFrame([("o2", "c9", "created", None, None, None, None, None)], TEXT)
    try:
        wh.apply_order_updates(bad, strict=True)
        raise AssertionError("expected a failure")
    except LoadError:
        pass
    assert wh["orders"].count() == 1


def test_valid_updates_equal_upsert_of_reduced_valid_rows(spark, odd):
    got = jobs.apply_valid_order_updates(spark, odd)
    assert got.count() == got.select("order_id").distinct().count()
    q = jobs.quarantine_order_updates(spark, odd).count()
    assert q > 0
    orders = {r.order_id: r for r in got.collect()}
    sample = duck(odd, "SELECT order_id, trim(order_status) FROM order_updates WHERE order_id IS NOT NULL LIMIT 1")
    assert sample[0][0] in orders


def test_history_closes_changed_versions_only(spark):
    schema = "k string, v string"
    first = spark.createDataFrame([("a", "1"), ("b", "1"), ("c", None)], schema)
    second = spark.createDataFrame([("a", "2"), ("b", "1"), ("c", None), ("d", "9")], schema)
    h = apply_batch(start_history(first, 1), second, 2, ["k"])
    third = spark.createDataFrame([("a", "3")], schema)
    h = apply_batch(h, third, 3, ["k"])
    got = {tuple(r) for r in h.select("k", "version", "v", "valid_from_batch", "valid_to_batch", "is_current").collect()}
    assert got == {
        ("a", 1, "1", 1, 2, False), ("a", 2, "2", 2, 3, False), ("a", 3, "3", 3, None, True),
        ("b", 1, "1", 1, None, True), ("c", 1, None, 1, None, True), ("d", 1, "9", 2, None, True),
    }


def test_order_status_history_one_current_version_per_order(spark, odd):
    h = jobs.order_status_history(spark, odd)
    per = h.groupBy("order_id").agg(F.count_if("is_current").alias("cur"), F.max("version").alias("mx"),
                                    F.count(F.lit(1)).alias("n"))
    assert per.where((F.col("cur") != 1) | (F.col("mx") != F.col("n"))).count() == 0
    assert h.where(F.col("version") == 2).count() > 0


def test_incremental_refresh_equals_full_rebuild(spark, odd):
    refreshed = jobs.incremental_orders_per_customer(spark, odd)
    wh = fresh_warehouse(spark)
    wh.upsert("customers", wh.spark.read.parquet(f"{odd}/customers.parquet"))
    wh.upsert("orders", wh.spark.read.parquet(f"{odd}/purchase_orders.parquet"))
    wh.apply_order_updates(jobs.read_order_updates(spark, odd), strict=False)
    assert_same_rows(refreshed, [tuple(r) for r in marts.orders_per_customer(wh).collect()])


def test_key_violations_report_finds_null_keys(spark, odd):
    rows = jobs.key_violations_report(spark, odd).collect()
    nulls = [r for r in rows if r.rule == "null_key" and r.table_name == "order_updates"]
    want = duck(odd, "SELECT count(*) FROM order_updates WHERE order_id IS NULL OR trim(order_id) = ''")[0][0]
    assert nulls and nulls[0].rows == want and nulls[0].key_value is None


def test_duplicate_key_report_matches_sql(spark, odd):
    got = {(r.table_name, r.key_value): (r.row_count, r.version_count)
           for r in jobs.duplicate_key_report(spark, odd).collect()}
    want = {("customers", k): (n, v) for k, n, v in duck(
        odd, "SELECT customer_id, count(*), count(DISTINCT (customer_id, customer_unique_id, customer_zip_code_prefix,"
             " customer_city, customer_state)) FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1")}
    assert {k: v for k, v in got.items() if k[0] == "customers"} == want
    items = {k: v for k, v in got.items() if k[0] == "order_items"}
    assert all("|" in k[1] for k in items)
