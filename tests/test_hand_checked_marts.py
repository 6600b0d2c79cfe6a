"""The marts and their checks on a few rows whose results were worked out by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from feira.catalog import TABLES
from feira.plans import marts, quality


def _at(day: int, hour: int = 0) -> datetime:
    return datetime(2018, 1, day, hour)


def _table(spark, name, columns, rows):
    """Rows of the named columns; the table's other columns are NULL."""
    schema = TABLES[name].schema
    full = [tuple(dict(zip(columns, r)).get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def shop(spark):
    """Five customer records of four people, four orders and three sellers, made up for the test."""
    d = Decimal
    return {
        "customers": _table(spark, "customers",
                            ["customer_id", "customer_unique_id", "customer_city", "customer_state"],
                            [("c1", "u1", "são paulo", "SP"), ("c2", "u1", "vitoria", "ES"),
                             ("c3", "u2", "são paulo", "SP"), ("c4", "u3", "recife", "PE"),
                             ("c5", "u4", "natal", "RN")]),
        "orders": _table(spark, "orders",
                         ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                          "order_delivered_carrier_date", "order_delivered_customer_date",
                          "order_estimated_delivery_date"],
                         [("o1", "c1", "delivered", _at(1), _at(1, 6), _at(2, 6), _at(5), _at(5)),
                          ("o2", "c2", "shipped", _at(2), _at(2, 12), _at(3), None, _at(10)),
                          ("o3", "c3", "delivered", _at(3), None, _at(4), _at(10, 12), _at(10)),
                          ("o4", "c5", "delivered", _at(4), _at(5), _at(4, 18), None, _at(12))]),
        "order_items": _table(spark, "order_items",
                              ["order_id", "order_item_id", "seller_id", "price", "freight_value"],
                              [("o1", 1, "s1", d("10.00"), d("1.00")), ("o1", 2, "s1", d("10.00"), d("1.00")),
                               ("o3", 1, "s1", d("20.01"), d("2.50")), ("o2", 1, "s2", d("5.00"), d("0.50")),
                               ("o2", 2, "s2", d("5.01"), d("0.50"))]),
        "sellers": _table(spark, "sellers", ["seller_id", "seller_city", "seller_state"],
                          [("s1", "curitiba", "PR"), ("s2", "maringá", "PR"), ("s3", "santos", "SP")]),
    }


def _rows(df):
    return {tuple(None if v is None else str(v) for v in r) for r in df.collect()}


def test_orders_per_customer(shop):
    assert _rows(marts.orders_per_customer(shop)) == {
        ("u1", "VITORIA", "SP", "2", "1", "50.00"),
        ("u2", "SÃO PAULO", "SP", "1", "1", "100.00"),
        ("u3", "RECIFE", "PE", "0", None, None),
        ("u4", "NATAL", "RN", "1", "1", "100.00"),
    }


def test_delivery_performance(shop):
    """Ties at 0.25, 5.75 and -0.25 days round away from zero; no delivery time counts as late."""
    assert _rows(marts.delivery_performance(shop)) == {
        ("RN", "NATAL", "1", "1.0", "-0.3", None, None, None, "0.0"),
        ("SP", "SÃO PAULO", "2", "0.3", "1.0", "4.6", "5.8", "-0.3", "50.0"),
    }


def test_revenue_per_seller(shop):
    """Sellers without items are absent; the mean of 5.005 rounds up; a missing mean is 0."""
    assert _rows(marts.revenue_per_seller(shop)) == {
        ("s1", "CURITIBA", "PR", "2", "3", "40.01", "13.34", "4.50", "150.0", "5.2"),
        ("s2", "MARINGÁ", "PR", "1", "2", "10.01", "5.01", "1.00", "0.0", "0.0"),
    }


def test_five_mart_checks_fail_on_one_row_each(shop):
    failed = quality.quality_checks_marts(shop).where("NOT passed").select("relation", "column_name", "failures")
    assert _rows(failed) == {
        ("orders_per_customer", "qty_delivered", "1"),
        ("orders_per_customer", "pct_delivered", "1"),
        ("delivery_performance", "avg_days_carrier_to_customer", "1"),
        ("delivery_performance", "avg_days_total", "1"),
        ("delivery_performance", "avg_days_vs_estimate", "1"),
    }
