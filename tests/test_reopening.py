"""A warehouse keeps its rows when a table is missing or another session opens it."""

import os
import subprocess
import sys
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feira.catalog import spec
from feira.functions.expressions import elapsed_days
from feira.plans.profiling import column_profile
from feira.sources.csv import csv_typed_scan
from feira.sources.extracts import read_extract
from feira.warehouse import Warehouse, as_text, fresh_warehouse, scratch_root

OTHER_SESSION = """
import sys
from pyspark.sql import SparkSession
from feira.catalog import spec
from feira.sources.extracts import read_extract
from feira.warehouse import Warehouse

root, source, scratch = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.sql.warehouse.dir", scratch).getOrCreate())
wh = Warehouse(spark, root, database="reopened")
wh.spark.sparkContext.setCheckpointDir(scratch)
wh.upsert("products", read_extract(spark, source, spec("products")))
print("ROWS", wh["customers"].count(), wh["sellers"].count(), wh["products"].count())
"""


def test_another_process_finds_every_earlier_row(spark, small):
    wh = fresh_warehouse(spark)
    for name in ("customers", "sellers"):
        wh.upsert(name, read_extract(spark, small, spec(name)))
    counts = [wh["customers"].count(), wh["sellers"].count()]
    scratch = scratch_root(spark, "other").removeprefix("file:")
    repository = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", OTHER_SESSION, wh.root, small, scratch], capture_output=True, text=True,
                         env=os.environ | {"PYTHONPATH": repository}, timeout=300, cwd=repository)
    found = [line.split()[1:] for line in run.stdout.splitlines() if line.startswith("ROWS")]
    assert found, run.stderr[-2000:]
    assert [int(x) for x in found[0][:2]] == counts and int(found[0][2]) > 0
    again = Warehouse(spark, wh.root, database="reopened_here")
    assert again["products"].count() == int(found[0][2])


def test_a_missing_table_leaves_the_others_alone(spark, small):
    wh = fresh_warehouse(spark)
    wh.upsert("customers", read_extract(spark, small, spec("customers")))
    n = wh["customers"].count()
    spark.sql(f"DROP VIEW {wh.qualified('products')}")
    wh.upsert("sellers", read_extract(spark, small, spec("sellers")))
    assert wh["customers"].count() == n > 0 == wh["products"].count()


def test_a_failed_table_reports_the_rows_it_read(spark, small):
    wh = fresh_warehouse(spark)

    def reader(session, source, table):
        rows = read_extract(session, source, table)
        return rows.withColumn("seller_id", F.lit(None).cast("string")) if table.name == "sellers" else rows

    audit = {r.table_name: r for r in wh.ingest(small, reader, ["sellers"]).collect()}
    assert audit["sellers"].status == "failed"
    assert audit["sellers"].staged_rows == read_extract(spark, small, spec("sellers")).count()


def test_times_do_not_depend_on_the_session_zone(spark):
    times = [(datetime(2017, 10, 15), datetime(2017, 10, 15, 12))]  # clocks went forward at midnight in São Paulo
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        table = spark.createDataFrame(times, "a timestamp_ntz, b timestamp_ntz")
        assert table.select(elapsed_days("a", "b")).first()[0] == 0.5
        assert as_text(table).first() == ("2017-10-15 00:00:00", "2017-10-15 12:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_an_empty_extract_has_a_profile(spark):
    rows = column_profile({"none": spark.createDataFrame([], "a int, b string")}).collect()
    assert sorted((r.column_name, r.row_count, r.distinct_count) for r in rows) == [("a", 0, 0), ("b", 0, 0)]


def test_a_price_with_too_many_decimals_is_rejected(spark):
    table = spec("order_items")
    text = {c: "1" for c in table.columns} | {"shipping_limit_date": "2018-01-01 00:00:00"}
    path = scratch_root(spark, "csv")
    for price, fits in (("1.50", True), ("1.005", False)):
        spark.createDataFrame([tuple((text | {"price": price}).values())], list(text)).coalesce(1).write.mode(
            "overwrite").option("header", True).csv(path)
        if fits:
            assert str(csv_typed_scan(spark, path, table).first()["price"]) == price
        else:
            with pytest.raises(Exception, match="too many decimals"):
                csv_typed_scan(spark, path, table).collect()
