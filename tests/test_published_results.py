"""Checked model runs, raw staging, review words and the preview of an order update."""

import unicodedata
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from feira import jobs
from feira.plans import marts
from feira.plans.raw_staging import typed_values
from feira.plans.tables import loaded_tables
from feira.warehouse import fresh_warehouse


def test_preview_equals_the_difference_of_two_marts(spark, medium):
    tables = loaded_tables(spark, medium)
    stored = {"customers": tables["customers"], "orders": jobs.apply_valid_order_updates(spark, medium)}
    before, after = ({(r["state"], r["city"]): r for r in marts.delivery_performance(t).collect()}
                     for t in (tables, stored))
    want = set()
    for place in before.keys() | after.keys():
        old, new = before.get(place), after.get(place)
        if old != new:
            change = "added" if old is None else "removed" if new is None else "changed"
            want.add((*place, change, old and old["qty_orders"], new and new["qty_orders"],
                      old and old["pct_on_time"], new and new["pct_on_time"]))
    got = [tuple(r) for r in jobs.preview_delivery_changes(spark, medium).collect()]
    assert want and set(got) == want and len(got) == len(want)


def test_review_words_match_a_plain_count(spark, odd):
    used, low = Counter(), Counter()
    for r in loaded_tables(spark, odd)["reviews"].collect():
        if r["review_score"] in (1, 2, 3, 4, 5) and r["review_comment_message"] is not None:
            text = unicodedata.normalize("NFD", r["review_comment_message"].lower())
            letters = "".join(c if unicodedata.category(c)[0] == "L" else " "
                              for c in text if unicodedata.category(c)[0] != "M")
            for word in set(letters.split(" ")) - {""}:
                used[word] += 1
                low[word] += r["review_score"] <= 2
    got = {r["word"]: (r["qty_reviews"], r["qty_low"]) for r in jobs.review_words_by_score(spark, odd).collect()}
    assert got == {w: (n, low[w]) for w, n in used.items()}


def test_marts_on_failed_staging_models_are_skipped(spark, small):
    warehouse = fresh_warehouse(spark)
    status = {r["model_name"]: r for r in warehouse.run_models_with_checks().collect()}
    assert len(status) == 11 and {r["status"] for r in status.values()} == {"passed"}
    assert sum(r["qty_checks"] for r in status.values()) == 43 + 27
    # A seller without a city, made up for the test, fails a check of its staging model.
    seller = spark.createDataFrame([("s", 1, None, "SP")], warehouse["sellers"].schema)
    warehouse.upsert("sellers", seller)
    status = {r["model_name"]: tuple(r)[1:] for r in warehouse.run_models_with_checks().collect()}
    assert status["stg_sellers"][::2] == ("failed", 1)
    assert status["revenue_per_seller"] == ("skipped", None, None)
    assert status["delivery_performance"][0] == "passed"


def test_raw_staging_keeps_every_row_and_types_values(spark, odd):
    rows = {(r["model_name"], r["column_name"]): r for r in jobs.stage_raw_dataset(spark, odd).collect()}
    assert len(rows) == 46
    assert rows["stg_order_items", "price"]["data_type"] == "decimal(18,2)"
    assert rows["stg_order_items", "order_item_id"]["data_type"] == "string"
    assert rows["stg_sellers", "zip_code"]["data_type"] == "string"
    assert rows["stg_orders", "purchased_at"]["data_type"] == "timestamp_ntz"
    extract = spark.read.parquet(f"{odd}/order_items.parquet")
    assert rows["stg_order_items", "price"]["row_count"] == extract.count()


def test_raw_staging_rejects_text_that_does_not_fit(spark):
    columns = "order_id string, payment_sequential string, payment_type string, payment_installments string, " \
              "payment_value string"
    for installments, value in (("two", "1.00"), ("1", "1.005")):  # made up for the test
        raw = spark.createDataFrame([("o", "1", "card", installments, value)], columns)
        with pytest.raises(PySparkException):
            typed_values({"payments": raw})["payments"].collect()
