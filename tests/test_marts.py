"""The three marts against their reference SQL on three table sets."""

import pytest

from feira.plans import marts, marts_sql
from feira.plans.tables import loaded_tables

from .conftest import assert_matches_sql

CASES = [
    (marts.orders_per_customer, marts_sql.ORDERS_PER_CUSTOMER_SQL),
    (marts.delivery_performance, marts_sql.DELIVERY_PERFORMANCE_SQL),
    (marts.revenue_per_seller, marts_sql.REVENUE_PER_SELLER_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_mart_matches_reference_sql(spark, request, build, sql, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(build(loaded_tables(spark, path)), path, sql)
