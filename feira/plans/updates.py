"""The later all-text orders extract: validation, quarantine, upserts and history.

Rules, in the order they are checked, give a row's quarantine reason:
``null_key`` (order_id NULL or blank), ``bad_timestamp`` (a time text that
is neither blank nor a real ``YYYY-MM-DD HH:MM:SS`` after trimming) and
``unknown_customer`` (a non-NULL customer_id that matches no customer).
The customer test is a left join on customer_id against the distinct
customer ids, shuffled on the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import ORDER_TIME_COLUMNS, ORDERS
from ..functions.expressions import is_blank, parse_text_timestamp, text_timestamp_is_valid
from ..operators.keyed import greatest_per_key

_KNOWN = "__known_customer"


def with_reason(updates: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """The text rows with a ``reason`` column: the first rule broken, NULL if none."""
    known = customer_ids.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn(_KNOWN, F.lit(True))
    j = updates.join(known, on="customer_id", how="left")
    bad_time: Column = F.lit(False)
    for c in ORDER_TIME_COLUMNS:
        bad_time = bad_time | ~text_timestamp_is_valid(c)
    reason = (
        F.when(is_blank("order_id"), F.lit("null_key"))
        .when(bad_time, F.lit("bad_timestamp"))
        .when(F.col("customer_id").isNotNull() & F.col(_KNOWN).isNull(), F.lit("unknown_customer"))
    )
    return j.select(*ORDERS.columns, reason.alias("reason"))


def quarantine_order_updates(updates: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Rows of the text extract that cannot be loaded, each with the first rule it breaks."""
    return with_reason(updates, customer_ids).where(F.col("reason").isNotNull())


def typed_updates(valid_text: DataFrame) -> DataFrame:
    """Valid text rows cast to the orders schema: times from trimmed text, blank as NULL."""
    return valid_text.select(
        *[parse_text_timestamp(c).alias(c) if c in ORDER_TIME_COLUMNS else F.col(c) for c in ORDERS.columns]
    )


def valid_order_updates(updates: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """The valid rows, typed and reduced to one row per order_id (greatest row wins)."""
    valid = with_reason(updates, customer_ids).where(F.col("reason").isNull()).drop("reason")
    return greatest_per_key(typed_updates(valid), ORDERS.key)


def touched_people(old_orders: DataFrame, new_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """customer_unique_id of every person with a record on an old or new version of a changed order."""
    values = [c for c in ORDERS.columns if c != "order_id"]
    o = old_orders.alias("o")
    n = new_orders.alias("n")
    j = o.join(n, F.col("o.order_id") == F.col("n.order_id"), "full_outer")
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    changed = j.where(differs)
    ids = changed.select(F.col("o.customer_id").alias("customer_id")).unionByName(
        changed.select(F.col("n.customer_id").alias("customer_id"))
    ).where(F.col("customer_id").isNotNull()).distinct()
    return customers.join(ids, on="customer_id", how="left_semi").select("customer_unique_id").distinct()
