"""Jobs over an extract folder: each takes ``(spark, source)`` and returns a DataFrame.

``source`` is a folder of extract files (``<extract>.parquet``).  Report and
mart jobs read the typed tables as a first load of that folder leaves them
(``LoadedTables``); jobs with side effects build a warehouse under the
session's shared checkpoint folder and return what they published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from .catalog import EXTRACT_NAMES, spec
from .operators import history
from .operators.keyed import greatest_per_key
from .plans import facts, incremental, keys, marts, models, profiling, quality, reports, sales, staging, updates
from .plans.raw_staging import model_columns
from .plans.tables import loaded_tables
from .sources.extracts import read_extract, read_extract_raw, read_order_updates
from .stored_checks import refresh_checks, run_checks
from .warehouse import LoadError, Warehouse, fresh_warehouse, scratch_root


def orders_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Order count and delivered share per person, including people with no orders."""
    return marts.orders_per_customer(loaded_tables(spark, source))


def delivery_performance(spark: SparkSession, source: str) -> DataFrame:
    """Lead times and on-time rate of delivered orders per customer state and city."""
    return marts.delivery_performance(loaded_tables(spark, source))


def revenue_per_seller(spark: SparkSession, source: str) -> DataFrame:
    """Volume, revenue, freight and delivery figures per seller, all order statuses."""
    return marts.revenue_per_seller(loaded_tables(spark, source))


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    return staging.stg_customers(loaded_tables(spark, source))


def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    return staging.stg_orders(loaded_tables(spark, source))


def stg_order_items(spark: SparkSession, source: str) -> DataFrame:
    return staging.stg_order_items(loaded_tables(spark, source))


def stg_payments(spark: SparkSession, source: str) -> DataFrame:
    return staging.stg_payments(loaded_tables(spark, source))


def stg_reviews(spark: SparkSession, source: str) -> DataFrame:
    return staging.stg_reviews(loaded_tables(spark, source))


def stg_products(spark: SparkSession, source: str) -> DataFrame:
    return staging.stg_products(loaded_tables(spark, source))


def stg_sellers(spark: SparkSession, source: str) -> DataFrame:
    return staging.stg_sellers(loaded_tables(spark, source))


def stg_product_category(spark: SparkSession, source: str) -> DataFrame:
    return staging.stg_product_category(loaded_tables(spark, source))


# -- warehouse loads -------------------------------------------------------

def create_warehouse_tables(spark: SparkSession, source: str) -> DataFrame:
    """Create the eight typed tables empty, with the extracts' column layout."""
    wh = Warehouse(spark, scratch_root(spark, "warehouse"), database=_fresh_database())
    return wh.create_tables(source)


def load_raw_dataset(spark: SparkSession, source: str) -> DataFrame:
    """Replace the eight raw all-text tables with full copies of the extracts."""
    wh = Warehouse(spark, scratch_root(spark, "warehouse"), database=_fresh_database())
    return wh.load_raw(source)


def ingest_dataset(spark: SparkSession, source: str) -> DataFrame:
    """Upsert all eight extracts into an empty warehouse, parents first, with the load audit."""
    return fresh_warehouse(spark).ingest(source)


def build_models(spark: SparkSession, source: str) -> DataFrame:
    """Load the extracts, publish the eleven models as views and count their rows."""
    wh = fresh_warehouse(spark)
    wh.ingest(source)
    return wh.build_models()


def _upsert_with_parents(spark: SparkSession, source: str, name: str) -> DataFrame:
    wh = fresh_warehouse(spark)
    chain = [p for p in ("customers", "orders") if p in _ancestors(name)] + [name]
    for table in chain:
        wh.upsert(table, read_extract(spark, source, table))
    return wh[name]


def _ancestors(name: str) -> set[str]:
    out: set[str] = set()
    frontier = set(spec(name).references.values())
    while frontier:
        out |= frontier
        frontier = {p for f in frontier for p in spec(f).references.values()} - out
    return out


def upsert_customers(spark: SparkSession, source: str) -> DataFrame:
    """The customers table after upserting its extract into an empty table."""
    return _upsert_with_parents(spark, source, "customers")


def upsert_orders(spark: SparkSession, source: str) -> DataFrame:
    """The orders table after upserting the orders extract, customers loaded first."""
    return _upsert_with_parents(spark, source, "orders")


def upsert_order_items(spark: SparkSession, source: str) -> DataFrame:
    """The order_items table after upserting its extract, its parents loaded first."""
    return _upsert_with_parents(spark, source, "order_items")


def upsert_payments(spark: SparkSession, source: str) -> DataFrame:
    """The payments table after upserting its extract, its parents loaded first."""
    return _upsert_with_parents(spark, source, "payments")


def upsert_reviews(spark: SparkSession, source: str) -> DataFrame:
    """The reviews table after upserting its extract, its parents loaded first."""
    return _upsert_with_parents(spark, source, "reviews")


def upsert_products(spark: SparkSession, source: str) -> DataFrame:
    """The products table after upserting its extract into an empty table."""
    return _upsert_with_parents(spark, source, "products")


def upsert_sellers(spark: SparkSession, source: str) -> DataFrame:
    """The sellers table after upserting its extract into an empty table."""
    return _upsert_with_parents(spark, source, "sellers")


def upsert_products_category(spark: SparkSession, source: str) -> DataFrame:
    """The category translation table after upserting its extract."""
    return _upsert_with_parents(spark, source, "products_category")


def _fresh_database() -> str:
    return f"feira_{uuid.uuid4().hex[:10]}"


# -- quality checks --------------------------------------------------------

def quality_checks_sources(spark: SparkSession, source: str) -> DataFrame:
    """The 23 declared checks on the loaded typed tables."""
    return quality.quality_checks_sources(loaded_tables(spark, source))


def quality_checks_staging(spark: SparkSession, source: str) -> DataFrame:
    """The 43 declared checks on the staging models."""
    return quality.quality_checks_staging(loaded_tables(spark, source))


def quality_checks_marts(spark: SparkSession, source: str) -> DataFrame:
    """The 27 declared checks on the three marts."""
    return quality.quality_checks_marts(loaded_tables(spark, source))


def quality_checks_after_update(spark: SparkSession, source: str) -> DataFrame:
    """Failures of all 93 declared checks before and after the order updates, with only the changed rows checked again."""
    wh = fresh_warehouse(spark)
    wh.ingest(source)
    wh.register_models()
    run_checks(wh)
    wh.apply_order_updates(read_order_updates(spark, source))
    return refresh_checks(wh)


# -- reports ---------------------------------------------------------------

def top_sellers_per_state(spark: SparkSession, source: str) -> DataFrame:
    """The ten sellers with the most item revenue in each seller state."""
    return reports.top_sellers_per_state(loaded_tables(spark, source))


def top_products_per_category(spark: SparkSession, source: str) -> DataFrame:
    """The five best-selling products by item count in each category."""
    return reports.top_products_per_category(loaded_tables(spark, source))


def daily_orders_running_total(spark: SparkSession, source: str) -> DataFrame:
    """Orders per purchase day with the running total."""
    return reports.daily_orders_running_total(loaded_tables(spark, source))


def review_response_time(spark: SparkSession, source: str) -> DataFrame:
    """Review answer delays per score."""
    return reports.review_response_time(loaded_tables(spark, source))


def duplicate_review_ids(spark: SparkSession, source: str) -> DataFrame:
    """Review ids of the reviews extract attached to more than one order."""
    return reports.duplicate_review_ids(read_extract(spark, source, "reviews"))


def persons_with_many_records(spark: SparkSession, source: str) -> DataFrame:
    """People with several customer records."""
    return reports.persons_with_many_records(loaded_tables(spark, source))


def city_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Spellings of city names grouped under one normal form."""
    return profiling.city_name_variants(read_extract(spark, source, "customers"),
                                        read_extract(spark, source, "sellers"))


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Row, NULL and distinct counts for every column of every extract."""
    return profiling.column_profile({name: read_extract_raw(spark, source, name) for name in EXTRACT_NAMES})


def seller_monthly_performance(spark: SparkSession, source: str) -> DataFrame:
    """Orders, items, revenue and on-time items per seller and month."""
    return reports.seller_monthly_performance(loaded_tables(spark, source))


def late_deliveries_by_state_month(spark: SparkSession, source: str) -> DataFrame:
    """Late share of delivered orders per customer state and month."""
    return reports.late_deliveries_by_state_month(loaded_tables(spark, source))


def order_payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose payments do not add up to items plus freight."""
    return reports.order_payment_reconciliation(loaded_tables(spark, source))


def monthly_revenue_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Monthly item revenue and volume per English category."""
    return reports.monthly_revenue_by_category(loaded_tables(spark, source))


def category_translation_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Categories the translation table lacks."""
    return reports.category_translation_gaps(loaded_tables(spark, source))


def seller_shipping_sla(spark: SparkSession, source: str) -> DataFrame:
    """How often each seller's items reached the carrier after the limit."""
    return reports.seller_shipping_sla(loaded_tables(spark, source))


def review_score_by_delivery_delay(spark: SparkSession, source: str) -> DataFrame:
    """Mean review score by days early or late."""
    return reports.review_score_by_delivery_delay(loaded_tables(spark, source))


def seller_review_scores(spark: SparkSession, source: str) -> DataFrame:
    """Mean review score per seller."""
    return reports.seller_review_scores(loaded_tables(spark, source))


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Monthly cohorts of people and their repeat purchases."""
    return reports.customer_cohort_retention(loaded_tables(spark, source))


def basket_size_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Orders by number of item rows."""
    return reports.basket_size_distribution(loaded_tables(spark, source))


def payment_mix_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Payments per payment type."""
    return reports.payment_mix_by_type(loaded_tables(spark, source))


def freight_share_by_route(spark: SparkSession, source: str) -> DataFrame:
    """Freight against price per seller-state to customer-state route."""
    return reports.freight_share_by_route(loaded_tables(spark, source))


def approx_distinct_persons_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct people per customer state."""
    return reports.approx_distinct_persons_by_state(loaded_tables(spark, source))


def approx_delivery_days_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate delivery-day percentiles per customer state."""
    return reports.approx_delivery_days_quantiles(loaded_tables(spark, source))


def approx_heavy_hitter_products(spark: SparkSession, source: str) -> DataFrame:
    """Products with at least one percent of all item rows."""
    return reports.approx_heavy_hitter_products(loaded_tables(spark, source))


def sampled_revenue_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Item revenue per customer state estimated from a one-percent sample."""
    return reports.sampled_revenue_by_state(loaded_tables(spark, source))


# -- order updates ---------------------------------------------------------

def _warehouse_with_orders(spark: SparkSession, source: str) -> Warehouse:
    wh = fresh_warehouse(spark)
    wh.upsert("customers", read_extract(spark, source, "customers"))
    wh.upsert("orders", read_extract(spark, source, "orders"))
    return wh


def quarantine_order_updates(spark: SparkSession, source: str) -> DataFrame:
    """Rows of the order update extract that cannot be loaded, with the first rule broken."""
    return updates.quarantine_order_updates(read_order_updates(spark, source),
                                            read_extract(spark, source, "customers"))


def apply_order_updates_strict(spark: SparkSession, source: str) -> DataFrame:
    """The orders table after an all-or-nothing load of the order updates."""
    wh = _warehouse_with_orders(spark, source)
    try:
        wh.apply_order_updates(read_order_updates(spark, source), strict=True)
    except LoadError:
        pass
    return wh["orders"]


def apply_valid_order_updates(spark: SparkSession, source: str) -> DataFrame:
    """The orders table after upserting the valid order updates; invalid rows quarantined."""
    wh = _warehouse_with_orders(spark, source)
    wh.apply_order_updates(read_order_updates(spark, source), strict=False)
    return wh["orders"]


def order_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Versions of each order across the orders extract (batch 1) and the valid updates (batch 2)."""
    first = loaded_tables(spark, source)["orders"]
    second = updates.valid_order_updates(read_order_updates(spark, source), read_extract(spark, source, "customers"))
    h = history.apply_batch(history.start_history(first, 1), second, 2, ["order_id"])
    return h.select("order_id", "version", "order_status", "order_delivered_customer_date",
                    "valid_from_batch", "valid_to_batch", "is_current")


def incremental_orders_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """orders_per_customer refreshed for the people an order update batch touches."""
    wh = _warehouse_with_orders(spark, source)
    stored_dir = scratch_root(spark, "mart-orders-per-customer")
    marts.orders_per_customer(wh).write.parquet(stored_dir)
    stored = spark.read.parquet(stored_dir)
    old_orders = wh["orders"]
    batch = read_order_updates(spark, source)
    wh.apply_order_updates(batch, strict=False)
    refreshed = incremental.refresh_orders_per_customer(
        stored, wh["customers"], old_orders.join(batch, "order_id", "left_semi"),
        wh["orders"].join(batch, "order_id", "left_semi"), staging.stg_customers(wh), staging.stg_orders(wh)
    )
    out_dir = scratch_root(spark, "mart-orders-per-customer")
    refreshed.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


# -- key reports -----------------------------------------------------------

def key_violations_report(spark: SparkSession, source: str) -> DataFrame:
    """Extract rows that would make a typed load fail: NULL keys and missing parents."""
    return keys.key_violations_report(_all_extracts(spark, source))


def duplicate_key_report(spark: SparkSession, source: str) -> DataFrame:
    """Keys that occur more than once in an extract, with row and version counts."""
    return keys.duplicate_key_report(_all_extracts(spark, source))


def _all_extracts(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    out = {t: read_extract_raw(spark, source, t) for t in EXTRACT_NAMES if t != "order_updates"}
    out["order_updates"] = read_order_updates(spark, source)
    return out


# -- models ----------------------------------------------------------------

def customer_segments_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Five recency-frequency-money segments of people, with stable nearest-centre assignment."""
    return models.customer_segments_rfm(loaded_tables(spark, source))


def review_low_score_model(spark: SparkSession, source: str) -> DataFrame:
    """Chance of a 1 or 2 review score from delivery facts, for reviews of later orders."""
    return models.review_low_score_model(loaded_tables(spark, source))


def delivery_time_model(spark: SparkSession, source: str) -> DataFrame:
    """Predicted purchase-to-delivery days per order from facts known at purchase."""
    return models.delivery_time_model(loaded_tables(spark, source))


def late_delivery_risk_model(spark: SparkSession, source: str) -> DataFrame:
    """Chance at purchase that each order is delivered after its estimate."""
    return models.late_delivery_risk_model(loaded_tables(spark, source))


def product_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Products recommended to each person from everyone's purchase history."""
    return models.product_recommendations(loaded_tables(spark, source))


def repurchase_propensity(spark: SparkSession, source: str) -> DataFrame:
    """Chance that each person orders again within 90 days of their latest purchase."""
    return models.repurchase_propensity(loaded_tables(spark, source))


# -- keyed operators -------------------------------------------------------

def dedup_by_key(spark: SparkSession, source: str) -> DataFrame:
    """The order items extract cut to one row per (order_id, order_item_id), greatest row kept."""
    items = read_extract(spark, source, "order_items")
    return greatest_per_key(items, spec("order_items").key)


def review_comment_rate_by_score(spark: SparkSession, source: str) -> DataFrame:
    """How often reviews carry a title or a message, per score."""
    return reports.review_comment_rate_by_score(loaded_tables(spark, source))


def order_status_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Orders per stored status with item, payment and delivery-time coverage."""
    return reports.order_status_breakdown(loaded_tables(spark, source))


def seller_delivery_sla_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Share of each seller's items that reached the carrier late, per purchase month."""
    return reports.seller_delivery_sla_by_month(loaded_tables(spark, source))


def review_words_by_score(spark: SparkSession, source: str) -> DataFrame:
    """Words of review messages with how many reviews use them and how many score low."""
    return reports.review_words_by_score(loaded_tables(spark, source))


def orders_in_transit_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Orders taken over, delivered and under way per customer state and day."""
    return facts.orders_in_transit_by_day(loaded_tables(spark, source))


def preview_delivery_changes(spark: SparkSession, source: str) -> DataFrame:
    """Rows of the delivery performance mart that the order updates would change."""
    return facts.preview_delivery_changes(loaded_tables(spark, source), read_order_updates(spark, source))


def categories_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of product categories in the same orders, and how much more often than by chance."""
    return sales.categories_bought_together(loaded_tables(spark, source))


def category_sales_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Items that each category is expected to sell in each of twelve weeks, beside those sold."""
    return sales.category_sales_forecast(loaded_tables(spark, source))


# -- published results -----------------------------------------------------

def order_facts(spark: SparkSession, source: str) -> DataFrame:
    """The wide order table, published under its name."""
    return fresh_warehouse(spark).publish_result("order_facts", facts.order_facts(loaded_tables(spark, source)))


def run_models_with_checks(spark: SparkSession, source: str) -> DataFrame:
    """Load the extracts, then publish and check the models; marts on failed models are skipped."""
    wh = fresh_warehouse(spark)
    wh.ingest(source)
    return wh.run_models_with_checks()


def stage_raw_dataset(spark: SparkSession, source: str) -> DataFrame:
    """Columns of the staging models published over the raw text tables."""
    wh = fresh_warehouse(spark)
    wh.load_raw(source)
    return model_columns(wh.stage_raw())
