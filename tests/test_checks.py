"""Quality checks: planted violations, suite sizes and counts against SQL."""

import pytest

from feira import jobs
from feira.operators.checks import Check, check_report
from feira.plans import marts_sql
from feira.plans.quality import MART_CHECKS, SOURCE_CHECKS, STAGING_CHECKS

from .conftest import duck


def test_unique_counts_repeated_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "v string")
    rows = check_report({"t": df}, [Check("t", "v", "unique"), Check("t", "v", "not_null")]).collect()
    got = {r.check_name: (r.failures, r.passed) for r in rows}
    assert got == {"unique": (1, False), "not_null": (2, False)}


def test_null_and_unique_checks_share_a_scan_and_accept_empty_tables(spark, tmp_path):
    checks = [Check("t", "order_id", "unique"), Check("t", "order_id", "not_null"), Check("t", "customer_id", "not_null")]
    spark.createDataFrame([("a", None), ("a", "x"), (None, "x")], "order_id string, customer_id string").write.parquet(f"{tmp_path}/t")
    orders = spark.read.parquet(f"{tmp_path}/t")
    plan = check_report({"t": orders}, checks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert [r.failures for r in check_report({"t": orders}, checks).collect()] == [1, 1, 1]
    assert [r.failures for r in check_report({"t": orders.where("false")}, checks).collect()] == [0, 0, 0]


def test_accepted_values_counts_distinct_outsiders(spark):
    df = spark.createDataFrame([(0,), (0,), (6,), (5,), (None,)], "score int")
    row = check_report({"r": df}, [Check("r", "score", "accepted_values", values=(1, 2, 3, 4, 5))]).first()
    assert (row.failures, row.passed) == (2, False)


def test_relationships_counts_orphan_rows_and_ignores_nulls(spark):
    child = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    row = check_report({"c": child, "p": parent}, [Check("c", "k", "relationships", "p", "k")]).first()
    assert row.failures == 2


def test_declared_suites_have_their_sizes():
    assert (len(SOURCE_CHECKS), len(STAGING_CHECKS), len(MART_CHECKS)) == (23, 43, 27)


def _expected(folder, checks, relation_sql):
    out = {}
    for c in checks:
        rel = relation_sql(c.relation)
        if c.kind == "not_null":
            q = f"SELECT count(*) FROM {rel} WHERE {c.column} IS NULL"
        elif c.kind == "unique":
            q = (f"SELECT count(*) FROM (SELECT {c.column} FROM {rel} WHERE {c.column} IS NOT NULL "
                 f"GROUP BY 1 HAVING count(*) > 1)")
        elif c.kind == "relationships":
            q = (f"SELECT count(*) FROM {rel} x WHERE x.{c.column} IS NOT NULL AND NOT EXISTS "
                 f"(SELECT 1 FROM {relation_sql(c.parent)} p WHERE p.{c.parent_column} = x.{c.column})")
        else:
            q = (f"SELECT count(DISTINCT {c.column}) FROM {rel} WHERE {c.column} IS NOT NULL AND "
                 f"{c.column} NOT IN ({', '.join(map(str, c.values))})")
        out[(c.relation, c.column, c.kind)] = duck(folder, marts_sql.STAGING_SQL + ", z AS (SELECT 1) " + q)[0][0]
    return out


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_source_and_staging_suites_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    for job, checks, rel in [
        (jobs.quality_checks_sources, SOURCE_CHECKS, lambda r: f"t_{r}"),
        (jobs.quality_checks_staging, STAGING_CHECKS, lambda r: r),
    ]:
        got = {(r.relation, r.column_name, r.check_name): r.failures for r in job(spark, path).collect()}
        assert got == _expected(path, checks, rel)


def test_mart_suite_reports_people_without_orders(spark, odd):
    got = {(r.relation, r.column_name, r.check_name): r for r in jobs.quality_checks_marts(spark, odd).collect()}
    assert len(got) == 27
    without = duck(odd, marts_sql.ORDERS_PER_CUSTOMER_SQL.replace("FROM g\n", "FROM g WHERE qty_orders = 0\n"))
    assert got[("orders_per_customer", "qty_delivered", "not_null")].failures >= len(without) > 0
    assert got[("orders_per_customer", "customer_unique_id", "unique")].passed
