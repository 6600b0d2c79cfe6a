"""Stored versions, models, file merging, erasure and CSV export of a warehouse. People and texts are made up."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feira.catalog import CUSTOMERS, ORDERS, REVIEWS
from feira.plans.quality import MART_CHECKS
from feira.sources.csv import read_csv_extract
from feira.warehouse import Warehouse, fresh_warehouse, scratch_root
from tests.conftest import assert_same_rows

T0 = dt.datetime(2018, 1, 1)


def people(spark, *rows):
    return spark.createDataFrame([(i, u, 1, city, "SP") for i, u, city in rows], CUSTOMERS.schema)


def orders(spark, *rows):
    return spark.createDataFrame([(o, c, status, T0, T0, None, None, T0) for o, c, status in rows], ORDERS.schema)


def rows_in(spark, folder):
    return spark.read.parquet(folder).count()


def test_stored_models_equal_the_dataframe_models(spark, odd):
    wh, other = fresh_warehouse(spark), fresh_warehouse(spark)
    wh.ingest(odd)
    wh.register_models()
    other.register_models()
    reopened = Warehouse(spark.newSession(), wh.root, f"{wh.database}_again")
    assert len(reopened.published_models()) == 11
    for name, model in wh.models().items():
        stored = wh.model(name)
        assert stored.dtypes == model.dtypes, name
        assert_same_rows(stored, [tuple(r) for r in model.collect()])
    other.create_tables()  # drops its own models only
    assert other.published_models() == [] and wh.model("stg_orders").count() == wh["orders"].count() > 0
    assert {c.relation for c in MART_CHECKS} <= set(wh.published_models())


TEXTS = [None, "", " ", "a,b", 'say "hi"', '"', "one\ntwo", "one\r\ntwo", "one\rtwo", "\n", "back\\", '\\"', " outer ", "\ttab",
         "😀 é é", "NULL", "#1", "x" * 20_000, "'", ",", '""']


def test_csv_export_loads_back_row_for_row(spark):
    wh, second = fresh_warehouse(spark), fresh_warehouse(spark)
    rows = [(f"r{i}", None, i, t, TEXTS[-i], T0, None) for i, t in enumerate(TEXTS)]
    wh.upsert("reviews", spark.createDataFrame(rows, REVIEWS.schema))
    wh.upsert("customers", people(spark, ("", None, ""), ("c", "u", None)))
    target = scratch_root(spark, "csv-export")
    wh.export_csv(target)
    assert {r.status for r in second.ingest(target, read_csv_extract).collect()} == {"loaded"}
    for name in wh:
        assert {tuple(r) for r in wh[name].collect()} == {tuple(r) for r in second[name].collect()}, name


def test_a_failed_first_table_is_reported(spark, small):
    wh = Warehouse(spark, scratch_root(spark, "unprepared"), "feira_unprepared")

    def reader(session, source, table):
        raise ValueError("unreadable")

    assert [tuple(r) for r in wh.ingest(small, reader, ["customers"]).collect()] == [("customers", None, 0, "failed")]


@pytest.mark.parametrize("value", ["1,5", "x"])
def test_text_that_does_not_fit_fails_whatever_the_session_says(spark, value):
    wh = fresh_warehouse(spark)
    target = scratch_root(spark, "csv-bad")
    wh.upsert("customers", people(spark, ("c", "u", "a")))
    wh.export_csv(target)
    bad = wh["customers"].withColumn("customer_zip_code_prefix", F.lit(value))
    bad.write.mode("overwrite").option("header", True).csv(f"{target}/customers.csv")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="customer_zip_code_prefix"):
            read_csv_extract(spark, target, CUSTOMERS).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def stored_bytes(folder):
    return sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).rglob("*") if f.is_file())


def test_a_first_load_stores_its_rows_once_and_compressed(spark):
    wh = fresh_warehouse(spark)
    kept = spark.sparkContext.getCheckpointDir()
    rows = spark.range(20_000).selectExpr(
        "md5(string(id % 19990)) AS customer_id", "md5(string(-id)) AS customer_unique_id", "'1' AS customer_zip_code_prefix",
        "string(id) AS customer_city", "'SP' AS customer_state",
    )
    before = stored_bytes(kept) - stored_bytes(wh.root)
    assert wh.upsert("customers", rows).final_rows == 19_990
    assert wh["customers"].count() == wh["customers"].select("customer_id").distinct().count() == 19_990
    assert wh["customers"].where("customer_id = md5('3')").first().customer_unique_id == max(
        hashlib.md5(str(-i).encode()).hexdigest() for i in (3, 19_993)
    )
    assert stored_bytes(kept) - stored_bytes(wh.root) - before < 50_000
    (file, *_) = Path(wh.versions["customers"].base.removeprefix("file:")).glob("*.parquet")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"


def test_changes_can_keep_the_rows_they_replace(spark):
    wh = fresh_warehouse(spark)
    first = wh.merged("customers", people(spark, ("c1", "u1", "a"), ("c2", "u2", None)), 2, keep_replaced=True)
    assert wh.replaced_rows(first).isEmpty()
    wh.commit([first])
    batch = people(spark, ("c1", "u1", "a"), ("c2", "u2", "b"), ("c3", "u3", "c"))
    version = wh.merged("customers", batch, 3, only_greater=True, keep_replaced=True)
    assert [tuple(r) for r in wh.replaced_rows(version).collect()] == [("c2", "u2", 1, None, "SP")]
