"""Staging models: one projection per typed table.

Each model maps its table row for row with no filter: it renames columns,
casts where the type could differ, upper-cases city names and derives the
exact delivered flag.  The functions take a mapping of typed tables (a
``LoadedTables`` or a ``Warehouse``) and return lazy DataFrames, so a mart
built on them is planned as one query.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]


def stg_customers(tables: Tables) -> DataFrame:
    """Customers with zip, upper-cased city and state renamed."""
    return tables["customers"].select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code"),
        F.upper("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    )


def delivered_flag(status: str = "order_status"):
    """Exact, case-sensitive test for the delivered status; NULL stays NULL."""
    return F.col(status) == F.lit("delivered")


def stg_orders(tables: Tables) -> DataFrame:
    """Orders with renamed times and the exact delivered flag."""
    return tables["orders"].select(
        "order_id",
        "customer_id",
        "order_status",
        delivered_flag().alias("is_delivered"),
        F.col("order_purchase_timestamp").cast("timestamp_ntz").alias("purchased_at"),
        F.col("order_approved_at").cast("timestamp_ntz").alias("approved_at"),
        F.col("order_delivered_carrier_date").cast("timestamp_ntz").alias("delivered_carrier_at"),
        F.col("order_delivered_customer_date").cast("timestamp_ntz").alias("delivered_customer_at"),
        F.col("order_estimated_delivery_date").cast("timestamp_ntz").alias("estimated_delivery_at"),
    )


def stg_order_items(tables: Tables) -> DataFrame:
    """Order items with renamed shipping limit and exact money."""
    return tables["order_items"].select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.col("shipping_limit_date").cast("timestamp_ntz").alias("shipping_limit_at"),
        F.col("price").cast("decimal(18,2)").alias("price"),
        F.col("freight_value").cast("decimal(18,2)").alias("freight_value"),
    )


def stg_payments(tables: Tables) -> DataFrame:
    """Payments with integer installments and exact values."""
    return tables["payments"].select(
        "order_id",
        "payment_sequential",
        "payment_type",
        F.col("payment_installments").cast("int").alias("payment_installments"),
        F.col("payment_value").cast("decimal(18,2)").alias("payment_value"),
    )


def stg_reviews(tables: Tables) -> DataFrame:
    """Reviews with renamed comment and time columns; text kept as loaded."""
    return tables["reviews"].select(
        "review_id",
        "order_id",
        F.col("review_score").cast("int").alias("review_score"),
        F.col("review_comment_title").alias("comment_title"),
        F.col("review_comment_message").alias("comment_message"),
        F.col("review_creation_date").cast("timestamp_ntz").alias("created_at"),
        F.col("review_answer_timestamp").cast("timestamp_ntz").alias("answered_at"),
    )


def stg_products(tables: Tables) -> DataFrame:
    """Products with category, measures and photo count; the two length columns dropped."""
    return tables["products"].select(
        "product_id",
        F.col("product_category_name").alias("category_name"),
        F.col("product_weight_g").cast("decimal(18,2)").alias("weight_g"),
        F.col("product_length_cm").cast("decimal(18,2)").alias("length_cm"),
        F.col("product_height_cm").cast("decimal(18,2)").alias("height_cm"),
        F.col("product_width_cm").cast("decimal(18,2)").alias("width_cm"),
        F.col("product_photos_qty").cast("int").alias("photos_qty"),
    )


def stg_sellers(tables: Tables) -> DataFrame:
    """Sellers with renamed zip and upper-cased city."""
    return tables["sellers"].select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_code"),
        F.upper("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
    )


def stg_product_category(tables: Tables) -> DataFrame:
    """The category translation with renamed columns."""
    return tables["products_category"].select(
        F.col("product_category_name").alias("category_name"),
        F.col("product_category_name_english").alias("category_name_english"),
    )


STAGING_MODELS = {
    "stg_customers": stg_customers,
    "stg_orders": stg_orders,
    "stg_order_items": stg_order_items,
    "stg_payments": stg_payments,
    "stg_reviews": stg_reviews,
    "stg_products": stg_products,
    "stg_sellers": stg_sellers,
    "stg_product_category": stg_product_category,
}
