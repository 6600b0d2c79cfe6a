"""The declared quality checks of the warehouse, in three suites.

Sources (23 checks) run on the typed tables, staging (43) on the eight
staging models and marts (27) on the three marts.  The relation names in
the report are the table or model names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ..operators.checks import Check, check_report
from . import marts, staging

_NN = "not_null"
_UQ = "unique"
_REL = "relationships"


def _nn(relation: str, *columns: str) -> list[Check]:
    return [Check(relation, c, _NN) for c in columns]


SOURCE_CHECKS: tuple[Check, ...] = tuple(
    _nn("customers", "customer_id", "customer_unique_id")
    + [Check("customers", "customer_id", _UQ)]
    + _nn("orders", "order_id", "customer_id")
    + [Check("orders", "order_id", _UQ), Check("orders", "customer_id", _REL, "customers", "customer_id")]
    + _nn("order_items", "order_id", "order_item_id")
    + [Check("order_items", "order_id", _REL, "orders", "order_id")]
    + _nn("payments", "order_id", "payment_sequential")
    + [Check("payments", "order_id", _REL, "orders", "order_id")]
    + _nn("reviews", "review_id", "order_id")
    + [Check("reviews", "review_id", _UQ), Check("reviews", "order_id", _REL, "orders", "order_id")]
    + _nn("products", "product_id")
    + [Check("products", "product_id", _UQ)]
    + _nn("sellers", "seller_id")
    + [Check("sellers", "seller_id", _UQ)]
    + _nn("products_category", "product_category_name")
    + [Check("products_category", "product_category_name", _UQ)]
)

STAGING_CHECKS: tuple[Check, ...] = tuple(
    _nn("stg_customers", "customer_id", "customer_unique_id", "zip_code", "city", "state")
    + [Check("stg_customers", "customer_id", _UQ)]
    + _nn("stg_orders", "order_id", "customer_id", "order_status", "is_delivered", "purchased_at",
          "estimated_delivery_at")
    + [Check("stg_orders", "order_id", _UQ),
       Check("stg_orders", "customer_id", _REL, "stg_customers", "customer_id")]
    + _nn("stg_order_items", "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    + [Check("stg_order_items", "order_id", _REL, "stg_orders", "order_id"),
       Check("stg_order_items", "product_id", _REL, "stg_products", "product_id"),
       Check("stg_order_items", "seller_id", _REL, "stg_sellers", "seller_id")]
    + _nn("stg_payments", "order_id", "payment_sequential", "payment_type", "payment_value")
    + [Check("stg_payments", "order_id", _REL, "stg_orders", "order_id")]
    + _nn("stg_reviews", "review_id", "order_id", "review_score")
    + [Check("stg_reviews", "review_id", _UQ),
       Check("stg_reviews", "order_id", _REL, "stg_orders", "order_id"),
       Check("stg_reviews", "review_score", "accepted_values", values=(1, 2, 3, 4, 5))]
    + _nn("stg_products", "product_id")
    + [Check("stg_products", "product_id", _UQ)]
    + _nn("stg_sellers", "seller_id", "city", "state")
    + [Check("stg_sellers", "seller_id", _UQ)]
    + _nn("stg_product_category", "category_name", "category_name_english")
    + [Check("stg_product_category", "category_name", _UQ)]
)

MART_CHECKS: tuple[Check, ...] = tuple(
    _nn("orders_per_customer", "customer_unique_id", "city", "state", "qty_orders", "qty_delivered",
        "pct_delivered")
    + [Check("orders_per_customer", "customer_unique_id", _UQ)]
    + _nn("delivery_performance", "state", "city", "qty_orders", "avg_days_to_approval",
          "avg_days_approval_to_carrier", "avg_days_carrier_to_customer", "avg_days_total",
          "avg_days_vs_estimate", "pct_on_time")
    + _nn("revenue_per_seller", "seller_id", "city", "state", "qty_orders", "qty_items_sold", "total_revenue",
          "avg_ticket", "total_freight", "pct_delivered", "avg_days_to_deliver")
    + [Check("revenue_per_seller", "seller_id", _UQ)]
)


def quality_checks_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The 23 checks on the typed tables."""
    return check_report(tables, SOURCE_CHECKS)


def quality_checks_staging(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The 43 checks on the staging models."""
    models = {name: build(tables) for name, build in staging.STAGING_MODELS.items()}
    return check_report(models, STAGING_CHECKS)


def quality_checks_marts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The 27 checks on the marts."""
    built = {name: build(tables) for name, build in marts.MARTS.items()}
    return check_report(built, MART_CHECKS)
