"""Reports, staging models and loaded tables against their reference SQL."""

import pytest

from feira import jobs
from feira.plans import marts_sql, reports_sql
from feira.plans.tables import loaded_table_sql

from .conftest import assert_matches_sql

REPORTS = {
    "top_sellers_per_state": reports_sql.TOP_SELLERS_PER_STATE_SQL,
    "top_products_per_category": reports_sql.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "daily_orders_running_total": reports_sql.DAILY_ORDERS_RUNNING_TOTAL_SQL,
    "review_response_time": reports_sql.REVIEW_RESPONSE_TIME_SQL,
    "duplicate_review_ids": reports_sql.DUPLICATE_REVIEW_IDS_SQL,
    "persons_with_many_records": reports_sql.PERSONS_WITH_MANY_RECORDS_SQL,
    "seller_monthly_performance": reports_sql.SELLER_MONTHLY_PERFORMANCE_SQL,
    "late_deliveries_by_state_month": reports_sql.LATE_DELIVERIES_BY_STATE_MONTH_SQL,
    "order_payment_reconciliation": reports_sql.ORDER_PAYMENT_RECONCILIATION_SQL,
    "monthly_revenue_by_category": reports_sql.MONTHLY_REVENUE_BY_CATEGORY_SQL,
    "category_translation_gaps": reports_sql.CATEGORY_TRANSLATION_GAPS_SQL,
    "seller_shipping_sla": reports_sql.SELLER_SHIPPING_SLA_SQL,
    "review_score_by_delivery_delay": reports_sql.REVIEW_SCORE_BY_DELIVERY_DELAY_SQL,
    "seller_review_scores": reports_sql.SELLER_REVIEW_SCORES_SQL,
    "customer_cohort_retention": reports_sql.CUSTOMER_COHORT_RETENTION_SQL,
    "basket_size_distribution": reports_sql.BASKET_SIZE_DISTRIBUTION_SQL,
    "payment_mix_by_type": reports_sql.PAYMENT_MIX_BY_TYPE_SQL,
    "freight_share_by_route": reports_sql.FREIGHT_SHARE_BY_ROUTE_SQL,
    "quarantine_order_updates": reports_sql.QUARANTINE_ORDER_UPDATES_SQL,
    "review_comment_rate_by_score": reports_sql.REVIEW_COMMENT_RATE_BY_SCORE_SQL,
    "seller_delivery_sla_by_month": reports_sql.SELLER_DELIVERY_SLA_BY_MONTH_SQL,
    "orders_in_transit_by_day": reports_sql.ORDERS_IN_TRANSIT_BY_DAY_SQL,
    "order_facts": reports_sql.ORDER_FACTS_SQL,
    "order_status_breakdown": reports_sql.ORDER_STATUS_BREAKDOWN_SQL,
}

STAGING = ["stg_customers", "stg_orders", "stg_order_items", "stg_payments", "stg_reviews", "stg_products",
           "stg_sellers", "stg_product_category"]

UPSERTS = ["customers", "orders", "order_items", "payments", "reviews", "products", "sellers", "products_category"]


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_report_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, path), path, REPORTS[name])


@pytest.mark.parametrize("name", STAGING)
def test_staging_matches_reference_sql(spark, odd, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd), odd, marts_sql.STAGING_SQL + f" SELECT * FROM {name}")


@pytest.mark.parametrize("table", UPSERTS)
def test_upsert_on_empty_table_keeps_greatest_row_per_key(spark, odd, table):
    assert_matches_sql(getattr(jobs, f"upsert_{table}")(spark, odd), odd, loaded_table_sql(table))
