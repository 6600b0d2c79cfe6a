"""Shared expressions: exact rounding, day arithmetic, text times, fixed width and top-k."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from feira.functions.expressions import exact_ratio, floor_days, mean_rounded, parse_text_timestamp
from feira.operators.ranking import top_k_per_group
from feira.plans.tables import fixed_width_value, fixed_width_violation


def test_exact_ratio_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame([(1, 4), (-1, 4), (1001, 200), (2, 3), (0, 5), (7, 0)], "n long, d long")
    got = [r[0] for r in df.select(exact_ratio("n", "d", 1)).collect()]
    assert got == [Decimal("0.3"), Decimal("-0.3"), Decimal("5.0"), Decimal("0.7"), Decimal("0.0"), None]
    cents = [r[0] for r in spark.createDataFrame([(1001, 2)], "s long, n long")
             .select(mean_rounded(F.col("s"), F.col("n"), 100, 2)).collect()]
    assert cents == [Decimal("5.01")]


def test_floor_days_rounds_towards_minus_infinity(spark):
    base = dt.datetime(2018, 1, 10)
    rows = [(base, base + dt.timedelta(hours=12)), (base, base - dt.timedelta(seconds=1)),
            (base, base + dt.timedelta(days=2)), (base, base - dt.timedelta(days=2, hours=1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(floor_days("a", "b")).collect()] == [0, -1, 2, -3]


def test_text_times_need_a_real_date_in_the_exact_layout(spark):
    # Made-up time texts, including impossible dates and other layouts.
    texts = ["2018-02-28 23:59:59", " 2018-02-28 23:59:59 ", "2018-02-29 00:00:00", "2018-2-28 10:00:00",
             "28/02/2018 10:00", "", "   ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_text_timestamp("t")).collect()]
    assert got[:2] == [dt.datetime(2018, 2, 28, 23, 59, 59)] * 2
    assert got[2:] == [None] * 6


def test_fixed_width_drops_trailing_spaces_and_flags_long_values(spark):
    df = spark.createDataFrame([("SP",), ("SP ",), ("S  ",), ("ABC",), ("sp",), (None,)], "s string")
    rows = df.select(fixed_width_value("s", 2).alias("v"), fixed_width_violation("s", 2).alias("bad")).collect()
    assert [(r.v, r.bad) for r in rows] == [("SP", False), ("SP", False), ("S ", False), ("ABC", True),
                                            ("sp", False), (None, False)]


def test_top_k_breaks_ties_by_the_last_order_column(spark):
    rows = [("hot", f"p{i:03d}", 5) for i in range(50)] + [("cold", "a", 1), (None, "z", 2)]
    df = spark.createDataFrame(rows, "g string, p string, n int")
    top = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("p").asc()], 3).collect()
    got = sorted((r.g or "", r.rank, r.p) for r in top)
    assert got == [("", 1, "z"), ("cold", 1, "a"), ("hot", 1, "p000"), ("hot", 2, "p001"), ("hot", 3, "p002")]
