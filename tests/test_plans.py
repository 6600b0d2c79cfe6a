"""Physical plans: built-in expressions only, no Cartesian products, pushed-down filters."""

import pytest

from feira import jobs

HOT_PATH = ["orders_per_customer", "delivery_performance", "revenue_per_seller", "top_sellers_per_state",
            "monthly_revenue_by_category", "freight_share_by_route", "customer_cohort_retention",
            "order_payment_reconciliation", "seller_review_scores"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HOT_PATH)
def test_no_python_udf_or_cartesian_product(spark, small, name):
    text = plan(getattr(jobs, name)(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_customer_filter_reaches_the_scan(spark, small):
    text = plan(jobs.delivery_performance(spark, small))
    assert "PushedFilters: [IsNotNull(customer_id)]" in text


def test_reduction_aggregates_before_the_shuffle(spark, small):
    text = plan(jobs.stg_orders(spark, small))
    assert "partial_max" in text


def test_top_k_is_trimmed_before_the_shuffle(spark, small):
    text = plan(jobs.top_products_per_category(spark, small))
    assert "WindowGroupLimit" in text
