"""Incremental refresh of the orders-per-customer mart after an order batch.

Only people with a customer record on an old or new version of a changed
order are recomputed; every other row of the stored mart is kept as it is.
The recomputation filters customers and orders with semi joins on the
touched ids, so its cost follows the batch, not the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .marts import orders_per_customer_from
from .updates import touched_people


def refresh_orders_per_customer(stored: DataFrame, customers: DataFrame, old_orders: DataFrame,
                                new_orders: DataFrame, stg_customers: DataFrame,
                                stg_orders: DataFrame) -> DataFrame:
    """The mart after the batch: untouched rows from ``stored``, touched people recomputed.

    ``customers`` is the typed table; ``old_orders`` and ``new_orders`` are the
    batch's orders before and after it; ``stg_customers`` and ``stg_orders`` are the
    staging models over the tables after it.
    """
    people = touched_people(old_orders, new_orders, customers)
    keep = stored.join(people, stored["customer_unique_id"].eqNullSafe(people["customer_unique_id"]), "left_anti")
    records = stg_customers.join(
        people, stg_customers["customer_unique_id"].eqNullSafe(people["customer_unique_id"]), "left_semi"
    )
    ids = records.select("customer_id").where(F.col("customer_id").isNotNull())
    orders = stg_orders.join(ids, on="customer_id", how="left_semi")
    fresh = orders_per_customer_from(records, orders)
    return keep.unionByName(fresh)
