"""Loads: reduction to one row per key, upserts, key checks and all-or-nothing publishing."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feira.catalog import CUSTOMERS, ORDERS, SELLERS, TableSpec
from feira.operators.keyed import greatest_per_key, upsert
from feira.sources.csv import csv_text_scan, csv_typed_scan
from feira.sources.extracts import read_extract
from feira.warehouse import LoadError, fresh_warehouse

from .conftest import duck


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS.schema)


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS.schema)


def test_greatest_row_survives_with_null_lowest(spark):
    df = spark.createDataFrame([("k1", "a"), ("k1", "b"), ("k1", None), ("k2", None)], "k string, v string")
    got = {tuple(r) for r in greatest_per_key(df, ["k"]).collect()}
    assert got == {("k1", "b"), ("k2", None)}


def test_greatest_row_compares_columns_left_to_right(spark):
    df = spark.createDataFrame([("k", 1, "z"), ("k", 2, "a"), ("k", 2, None)], "k string, a int, b string")
    assert [tuple(r) for r in greatest_per_key(df, ["k"]).collect()] == [("k", 2, "a")]


def test_upsert_overwrites_with_nulls_and_keeps_absent_keys(spark):
    target = spark.createDataFrame([("k1", "a"), ("k2", "b")], "k string, v string")
    batch = spark.createDataFrame([("k2", None), ("k3", "c")], "k string, v string")
    once = upsert(target, batch, ["k"])
    twice = upsert(once, batch, ["k"])
    want = {("k1", "a"), ("k2", None), ("k3", "c")}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in twice.collect()} == want


def test_key_only_table_inserts_if_absent(spark):
    target = spark.createDataFrame([("k1",)], "k string")
    batch = spark.createDataFrame([("k1",), ("k2",)], "k string")
    assert sorted(r.k for r in upsert(target, batch, ["k"]).collect()) == ["k1", "k2"]


def test_warehouse_upsert_audits_and_is_idempotent(spark):
    wh = fresh_warehouse(spark)
    first = customers(spark, [("c1", "u1", 1, "a", "SP"), ("c2", "u2", 2, "b", "RJ")])
    wh.upsert("customers", first)
    batch = customers(spark, [("c2", None, None, None, None), ("c3", "u3", 3, "c", "MG"), ("c3", "u3", 3, "c", "MG")])
    result = wh.upsert("customers", batch)
    assert (result.staged_rows, result.final_rows) == (3, 3)
    rows = {tuple(r) for r in wh["customers"].collect()}
    assert rows == {("c1", "u1", 1, "a", "SP"), ("c2", None, None, None, None), ("c3", "u3", 3, "c", "MG")}
    wh.upsert("customers", batch)
    assert {tuple(r) for r in wh["customers"].collect()} == rows


def test_null_key_rejects_batch_and_keeps_table(spark):
    wh = fresh_warehouse(spark)
    wh.upsert("customers", customers(spark, [("c1", "u1", 1, "a", "SP")]))
    with pytest.raises(LoadError):
        wh.upsert("customers", customers(spark, [(None, "u9", 9, "z", "SP"), ("c2", "u2", 2, "b", "SP")]))
    assert [r.customer_id for r in wh["customers"].collect()] == ["c1"]


def test_state_trailing_spaces_dropped_and_long_state_rejected(spark):
    wh = fresh_warehouse(spark)
    wh.upsert("customers", customers(spark, [("c1", "u1", 1, "a", "SP "), ("c2", "u2", 2, "b", "S  ")]))
    assert {r.customer_state for r in wh["customers"].collect()} == {"SP", "S "}
    with pytest.raises(LoadError):
        wh.upsert("sellers", spark.createDataFrame([("s1", 1, "x", "ABC")], SELLERS.schema))
    assert wh["sellers"].count() == 0


def test_unknown_customer_rejects_orders_but_null_customer_passes(spark):
    wh = fresh_warehouse(spark)
    wh.upsert("customers", customers(spark, [("c1", "u1", 1, "a", "SP")]))
    t = dt.datetime(2018, 1, 1)
    with pytest.raises(LoadError):
        wh.upsert("orders", orders(spark, [("o1", "c404", "delivered", t, t, t, t, t)]))
    assert wh["orders"].count() == 0
    wh.upsert("orders", orders(spark, [("o1", None, "delivered", t, t, t, t, t)]))
    assert wh["orders"].count() == 1


def test_later_status_in_code_point_order_wins(spark):
    wh = fresh_warehouse(spark)
    wh.upsert("customers", customers(spark, [("c1", "u1", 1, "a", "SP")]))
    t = dt.datetime(2018, 1, 1)
    wh.upsert("orders", orders(spark, [("o1", "c1", "delivered", t, t, t, t, t),
                                       ("o1", "c1", "shipped", t, t, t, None, t)]))
    assert wh["orders"].collect()[0].order_status == "shipped"


def test_ingest_skips_dependants_of_a_failed_table(spark, tmp_path, small):
    wh = fresh_warehouse(spark)
    source = str(tmp_path / "extracts")
    for name in ("customers", "sellers", "products", "products_category", "order_items", "payments", "reviews"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    # An order whose customer does not exist, made up for this test.
    bad = spark.read.parquet(f"{small}/purchase_orders.parquet").limit(5).withColumn(
        "customer_id", F.lit("no-such-customer"))
    bad.write.parquet(f"{source}/purchase_orders.parquet")
    audit = {r.table_name: r for r in wh.ingest(source).collect()}
    assert audit["orders"].status == "failed" and audit["orders"].final_rows == 0
    for child in ("order_items", "payments", "reviews"):
        assert audit[child].status == "skipped" and audit[child].staged_rows is None
    for ok in ("customers", "sellers", "products", "products_category"):
        assert audit[ok].status == "loaded"


def test_ingest_counts_rows_read_and_distinct_keys(spark, small):
    wh = fresh_warehouse(spark)
    audit = {r.table_name: r for r in wh.ingest(small).collect()}
    keys = {"customers": "customer_id", "orders": "order_id", "order_items": "order_id, order_item_id",
            "payments": "order_id, payment_sequential", "reviews": "review_id", "products": "product_id",
            "sellers": "seller_id", "products_category": "product_category_name"}
    extract = {"orders": "purchase_orders"}
    for table, key in keys.items():
        name = extract.get(table, table)
        rows, distinct = duck(small, f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {name})) "
                                     f"FROM {name}")[0]
        assert (audit[table].staged_rows, audit[table].final_rows, audit[table].status) == (rows, distinct, "loaded")
    again = {r.table_name: r.final_rows for r in wh.ingest(small).collect()}
    assert again == {t: audit[t].final_rows for t in audit}


def test_create_tables_layout_and_emptiness(spark, small):
    wh = fresh_warehouse(spark)
    wh.ingest(small, tables=["customers"])
    layout = wh.create_tables(small).collect()
    assert len(layout) == 47
    assert {(r.table_name, r.column_name) for r in layout if r.is_key} == {
        ("customers", "customer_id"), ("orders", "order_id"), ("order_items", "order_id"),
        ("order_items", "order_item_id"), ("payments", "order_id"), ("payments", "payment_sequential"),
        ("reviews", "review_id"), ("products", "product_id"), ("sellers", "seller_id"),
        ("products_category", "product_category_name")}
    types = {(r.table_name, r.column_name): r.data_type for r in layout}
    assert types[("orders", "order_purchase_timestamp")] == "timestamp_ntz"
    assert types[("order_items", "price")] == "decimal(18,2)"
    assert types[("products", "product_name_lenght")] == "int"
    assert all(wh[t].count() == 0 for t in wh)


def test_raw_load_keeps_every_row_as_text(spark, odd):
    wh = fresh_warehouse(spark)
    out = {r.table_name: r for r in wh.load_raw(odd).collect()}
    assert out["orders"].row_count == duck(odd, "SELECT count(*) FROM purchase_orders")[0][0]
    raw = spark.table(f"`{wh.raw_database}`.`order_items`")
    assert all(f.dataType.simpleString() == "string" for f in raw.schema.fields)
    price = raw.where(F.col("price").isNotNull()).select("price").first()[0]
    assert len(price.split(".")[1]) == 2
    ts = raw.where(F.col("shipping_limit_date").isNotNull()).select("shipping_limit_date").first()[0]
    assert dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
    assert raw.where(F.col("price") == "nan").count() == 0


def test_build_models_follows_the_tables(spark, small):
    wh = fresh_warehouse(spark)
    wh.ingest(small)
    counts = {r.model_name: r.row_count for r in wh.build_models().collect()}
    assert counts["stg_customers"] == wh["customers"].count()
    assert len(counts) == 11
    wh.upsert("sellers", spark.createDataFrame([("brand-new-seller", 1, "x", "SP")], SELLERS.schema))
    assert wh.model("stg_sellers").count() == counts["stg_sellers"] + 1


CSV_TABLE = TableSpec(
    name="notes", extract="notes",
    schema=CUSTOMERS.schema, key=("customer_id",),
)


def write(path, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return str(path)


def test_csv_typed_scan_binds_by_position_and_keeps_text(spark, tmp_path):
    text = ("\ufeffid,uid,zip,city,state\r\n"
            'c1,u1,01234,"são paulo, centro",SP\r\n'
            'c2,,7,"",RJ\r\n'
            'c3,u3, 7 ,"diz ""oi""",MG')
    df = csv_typed_scan(spark, write(tmp_path / "c.csv", text), CSV_TABLE)
    rows = {r.customer_id: r for r in df.collect()}
    assert df.columns == CSV_TABLE.columns
    assert rows["c1"].customer_zip_code_prefix == 1234 and rows["c1"].customer_city == "são paulo, centro"
    assert rows["c2"].customer_unique_id is None and rows["c2"].customer_city == ""
    assert rows["c3"].customer_zip_code_prefix == 7 and rows["c3"].customer_city == 'diz "oi"'


def test_csv_typed_scan_rejects_bad_values(spark, tmp_path):
    bad = write(tmp_path / "bad.csv", "id,uid,zip,city,state\nc1,u1,3.0,x,SP\n")
    with pytest.raises(Exception):
        csv_typed_scan(spark, bad, CSV_TABLE).collect()
    money = TableSpec(name="m", extract="m", schema=spark.createDataFrame([], "k string, price decimal(18,2)").schema,
                      key=("k",))
    with pytest.raises(Exception):
        csv_typed_scan(spark, write(tmp_path / "m.csv", 'k,price\na,"1,5"\n'), money).collect()
    with pytest.raises(Exception):
        csv_typed_scan(spark, str(tmp_path / "missing.csv"), CSV_TABLE).collect()


def test_csv_multiline_text_scan_keeps_line_breaks(spark, tmp_path):
    text = 'id,msg\nr1,"bom\nfim"\nr2,"barra \\"\n'
    df = csv_text_scan(spark, write(tmp_path / "r.csv", text), multiline=True)
    rows = {r.id: r.msg for r in df.collect()}
    assert rows == {"r1": "bom\nfim", "r2": "barra \\"}


def test_extract_reader_binds_to_declared_types(spark, small):
    df = read_extract(spark, small, "orders")
    assert df.columns == ORDERS.columns
    assert dict(df.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    assert os.path.exists(f"{small}/purchase_orders.parquet")
    assert isinstance(read_extract(spark, small, "order_items").first().price, Decimal)


def test_csv_extracts_load_like_parquet_extracts(spark, tmp_path, small):
    from feira.catalog import LOAD_ORDER
    from feira.sources.csv import read_csv_extract, read_csv_text_extract
    from feira.warehouse import as_text

    folder = str(tmp_path / "csv")
    for t in LOAD_ORDER:
        text = as_text(read_extract(spark, small, t))
        (text.coalesce(1).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{folder}/{t.csv_file}"))
    from_csv = fresh_warehouse(spark)
    audit_csv = {r.table_name: (r.staged_rows, r.final_rows, r.status)
                 for r in from_csv.ingest(folder, reader=read_csv_extract).collect()}
    from_parquet = fresh_warehouse(spark)
    audit_parquet = {r.table_name: (r.staged_rows, r.final_rows, r.status)
                     for r in from_parquet.ingest(small).collect()}
    assert audit_csv == audit_parquet
    for t in LOAD_ORDER:
        assert sorted(map(tuple, from_csv[t.name].collect()), key=repr) == \
            sorted(map(tuple, from_parquet[t.name].collect()), key=repr), t.name
    raw = {r.table_name: r.row_count for r in from_csv.load_raw(folder, reader=read_csv_text_extract).collect()}
    assert raw == {t: audit_parquet[t][0] for t in raw}
