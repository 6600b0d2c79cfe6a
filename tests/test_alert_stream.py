"""Alerts for low review scores, from reviews that arrive in increments. Reviews are made up."""

import datetime as dt

from feira.catalog import REVIEWS
from feira.streaming.streams import latest_snapshot, start_low_score_alerts
from feira.warehouse import scratch_root

DAY, NEXT = dt.datetime(2018, 3, 1), dt.datetime(2018, 3, 2)


def review(id, order, day, score=1):
    return id, order, score, None, None, day, None


def test_each_alert_is_raised_once_without_state_per_partition(spark):
    sellers = spark.createDataFrame([("o1", "s1"), ("o2", "s1"), ("o2", "s2")], "order_id string, seller_id string")
    landing, state, raised, progress = (scratch_root(spark, f"alerts-{n}") for n in ("landing", "state", "raised", "progress"))
    increments = [
        [review("r1", "o1", DAY), review("r2", "o1", DAY), review("n1", "o1", None), review("n2", "o1", None), review("n3", "o1", None)],
        [review("r2", "o2", DAY), review("r3", "o2", NEXT), review("r4", "o1", DAY, 2)],  # a repeat, for another seller too
        [review("r5", "o1", DAY), review("n4", "o1", None)],  # late: an earlier increment had later days
        [review("r6", "o2", DAY), review("r1", "o1", DAY)],
    ]
    for rows in increments:
        spark.createDataFrame(rows, REVIEWS.schema).coalesce(1).write.mode("append").parquet(landing)
        query = start_low_score_alerts(spark, landing, sellers, state, raised, progress)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
    day = DAY.date()
    assert sorted(map(tuple, latest_snapshot(spark, state).collect()), key=repr) == [("s1", None, 4), ("s1", day, 4)]
    found = [(r.batch, r.seller_id, r.day) for r in spark.read.parquet(raised).orderBy("batch").collect()]
    assert found == [(0, "s1", None), (2, "s1", day)]
