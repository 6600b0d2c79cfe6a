"""Column profiles, city spellings and the approximate reports."""

import duckdb
from pyspark.sql import functions as F

from feira import jobs

from .conftest import EXTRACTS, duck


def test_column_profile_matches_sql(spark, odd):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.column_profile(spark, odd).collect()}
    con = duckdb.connect()
    for t in EXTRACTS:
        for name, kind, *_ in con.execute(f"DESCRIBE SELECT * FROM '{odd}/{t}.parquet'").fetchall():
            ln = f'min(length("{name}")), max(length("{name}"))' if kind == "VARCHAR" else "NULL, NULL"
            want = con.execute(f'SELECT count(*), count(*) - count("{name}"), count(DISTINCT "{name}"), {ln} '
                               f"FROM '{odd}/{t}.parquet'").fetchone()
            assert got[(t, name)] == tuple(want), (t, name)


def test_approx_distinct_persons_within_five_percent(spark, medium):
    got = {r.state: r.persons for r in jobs.approx_distinct_persons_by_state(spark, medium).collect()}
    from feira.plans.marts_sql import STAGING_SQL
    want = dict(duck(medium, STAGING_SQL + " SELECT state, count(DISTINCT customer_unique_id) FROM stg_customers GROUP BY 1"))
    assert set(got) == set(want)
    for s, n in want.items():
        assert abs(got[s] - n) <= 0.05 * n, s


def test_quantiles_are_values_within_rank_error(spark, medium):
    from feira.plans.marts_sql import STAGING_SQL
    q = jobs.approx_delivery_days_quantiles(spark, medium).collect()
    days = duck(medium, STAGING_SQL + """ SELECT c.state, (epoch_us(o.delivered_customer_at) - epoch_us(o.purchased_at))
        / 86400000000.0 FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
        WHERE o.is_delivered AND o.purchased_at IS NOT NULL AND o.delivered_customer_at IS NOT NULL""")
    by_state = {}
    for s, d in days:
        by_state.setdefault(s, []).append(d)
    for r in q:
        vals = sorted(by_state[r.state])
        assert r.qty_orders == len(vals)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert any(abs(v - x) < 1e-9 for x in vals)
            rank = sum(1 for x in vals if x <= v + 1e-12) / len(vals)
            assert abs(rank - p) <= 0.01 or len(vals) < 100


def test_heavy_hitters_meet_bounds(spark, medium):
    got = {r.product_id: r.qty_items for r in jobs.approx_heavy_hitter_products(spark, medium).collect()}
    from feira.plans.marts_sql import STAGING_SQL
    counts = dict(duck(medium, STAGING_SQL + " SELECT product_id, count(*) FROM stg_order_items "
                                            "WHERE product_id IS NOT NULL GROUP BY 1"))
    n = duck(medium, STAGING_SQL + " SELECT count(*) FROM stg_order_items")[0][0]
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_sample_is_repeatable_and_roughly_one_percent(spark, medium):
    a = sorted(tuple(r) for r in jobs.sampled_revenue_by_state(spark, medium).collect())
    b = sorted(tuple(r) for r in jobs.sampled_revenue_by_state(spark, medium).collect())
    assert a == b
    total = sum(r[1] for r in a)
    assert 5 <= total <= 100


def test_sample_estimates_revenue_across_seeds(spark, medium):
    from feira.plans import reports
    from feira.plans.tables import loaded_tables

    tables = loaded_tables(spark, medium)
    sizes = [r.n for r in [reports.sampled_revenue_by_state(tables, fraction=0.5, seed=s)
                           .agg(F.sum("sampled_items").alias("n")).first() for s in (1, 2)]]
    total = tables["order_items"].count()
    assert all(abs(n - total / 2) < 0.05 * total for n in sizes) and sizes[0] != sizes[1]
