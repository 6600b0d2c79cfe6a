"""Models: the laws their outputs must satisfy."""

import numpy as np
from pyspark.sql import functions as F

from feira import jobs
from feira.plans import staging
from feira.plans.tables import loaded_tables


def test_rfm_segments_are_stable_nearest_means(spark, small):
    seg = jobs.customer_segments_rfm(spark, small).toPandas()
    feats = ["recency_z", "frequency_z", "monetary_z"]
    assert sorted(seg.segment.unique().tolist()) == [0, 1, 2, 3, 4]
    assert seg.customer_unique_id.is_unique
    means = seg.groupby("segment")[feats].mean().sort_index().to_numpy()
    x = seg[feats].to_numpy()
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), seg.segment.to_numpy()]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)
    for f in feats:
        assert abs(seg[f].mean()) < 1e-6 and abs(seg[f].std(ddof=0) - 1) < 1e-6


def test_review_low_score_model_ranks_and_calibrates(spark, medium):
    p = jobs.review_low_score_model(spark, medium).toPandas()
    labels = staging.stg_reviews(loaded_tables(spark, medium)).select(
        "review_id", (F.col("review_score") <= 2).cast("int").alias("y")).toPandas()
    m = p.merge(labels, on="review_id")
    assert len(m) == len(p) > 0 and p.review_id.is_unique
    assert ((m.p_low >= 0) & (m.p_low <= 1)).all()
    r = m.p_low.rank(method="average")
    n1 = m.y.sum()
    n0 = len(m) - n1
    auc = (r[m.y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.57
    assert abs(m.p_low.mean() - m.y.mean()) <= 0.05


def test_free_form_models_score_every_row(spark, small):
    orders = loaded_tables(spark, small)["orders"].where(F.col("order_purchase_timestamp").isNotNull()).count()
    late = jobs.late_delivery_risk_model(spark, small)
    assert late.count() == orders and late.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    days = jobs.delivery_time_model(spark, small)
    assert days.count() == orders and days.where(F.col("predicted_days").isNull()).count() == 0
    rec = jobs.product_recommendations(spark, small)
    assert rec.groupBy("customer_unique_id", "rank").count().where("count > 1").count() == 0


def test_delivery_time_model_matches_the_best_constant_on_later_orders(spark, medium):
    p = jobs.delivery_time_model(spark, medium).toPandas()
    train = p[(p.split == "train") & p.actual_days.notna()]
    later = p[(p.split == "later") & p.actual_days.notna()]
    assert len(later) > 0
    model_mae = (later.predicted_days - later.actual_days).abs().mean()
    median_mae = (later.actual_days - train.actual_days.median()).abs().mean()
    assert model_mae <= 1.02 * median_mae


def test_late_delivery_risk_ranks_later_orders(spark, medium):
    p = jobs.late_delivery_risk_model(spark, medium).toPandas()
    m = p[p.late.notna() & (p.purchased_at >= "2018-04-01")]
    r = m.p_late.rank(method="average")
    n1 = m.late.sum()
    n0 = len(m) - n1
    assert n1 > 0 and (r[m.late == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0) > 0.7


def test_review_model_reads_the_tables_once(spark, small):
    assert jobs.review_low_score_model(spark, small).inputFiles() == []  # its rows come from the stored features
