"""Structured Streaming jobs over extracts that arrive as files.

Each job reads a landing folder as a file stream and keeps warehouse tables
current through ``foreachBatch``.  Progress lives in the query's checkpoint
folder; a restarted query replays the micro-batch that was in flight, so
every write of a micro-batch is idempotent:

* keyed tables take the greatest row per key (``merge_greatest``), and the
  maximum does not change when a batch is applied twice or out of order;
* rows set aside are written to a folder named after the batch id and
  replaced on replay, never appended twice;
* marts shift their sums by the rows that a batch changes, in one record with the table.

Windowed counts need only Spark's own state: they use the native operators
with a watermark instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..catalog import ORDER_ITEMS, ORDERS, REVIEWS, TableSpec
from ..operators.keyed import greatest_per_key, merge_greatest
from ..plans.updates import typed_updates, with_reason
from ..warehouse import Warehouse
from .marts import merge_order_items, merge_orders


def file_stream(spark: SparkSession, landing: str, table: TableSpec | None = None,
                schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing``, oldest first."""
    reader = spark.readStream.schema(schema if schema is not None else table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _start(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool = True, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_snapshot(spark: SparkSession, directory: str) -> DataFrame:
    """The newest ``batch=n`` snapshot under ``directory``, without the batch column."""
    snapshots = spark.read.parquet(directory)
    last = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == F.lit(last)).drop("batch")


def _merge_greatest_into(wh: Warehouse, name: str, batch: DataFrame, key: list[str]) -> None:
    """Store the batch's rows that are new or greater than the stored ones; the others write nothing."""
    reduced = greatest_per_key(batch, key).checkpoint()
    wh.merge(name, reduced, reduced.count(), only_greater=True)


# -- keyed tables ----------------------------------------------------------

def orders_upsert_handler(wh: Warehouse) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler: set NULL keys aside, merge the greatest row per order_id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*ORDERS.columns)
        wh.write_quarantine("orders_null_key", batch.where(F.col("order_id").isNull()), f"batch-{batch_id}")
        _merge_greatest_into(wh, "orders", batch.where(F.col("order_id").isNotNull()), list(ORDERS.key))

    return handle


def start_orders_upsert(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``wh``'s orders table current from orders files arriving in ``landing``."""
    stream = file_stream(spark, landing, ORDERS, max_files_per_trigger=max_files_per_trigger)
    return _start(stream, orders_upsert_handler(wh), checkpoint, available_now)


def orders_merge_handler(wh: Warehouse) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler: set rows with a NULL key or an unknown customer aside, merge the rest."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*ORDERS.columns).checkpoint()
        customers = batch.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
        known = wh.stored_rows("customers", customers, batch.count()).select("customer_id", F.lit(True).alias("known"))
        rows = batch.join(known, "customer_id", "left").checkpoint()
        loads = F.col("order_id").isNotNull() & (F.col("customer_id").isNull() | F.col("known").isNotNull())
        wh.write_quarantine("orders", rows.where(~loads).select(*ORDERS.columns), f"batch-{batch_id}")
        _merge_greatest_into(wh, "orders", rows.where(loads).select(*ORDERS.columns), list(ORDERS.key))

    return handle


def start_orders_merge(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Like :func:`start_orders_upsert`, but orders of unknown customers are set aside as well.

    What a micro-batch writes depends on the orders that it changes: a row that is
    repeated, late or replayed writes nothing.
    """
    stream = file_stream(spark, landing, ORDERS, max_files_per_trigger=max_files_per_trigger)
    return _start(stream, orders_merge_handler(wh), checkpoint, available_now)


def start_delivery_performance(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str,
                               available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the orders table and the delivery performance mart from arriving orders.

    A micro-batch shifts the mart's sums by the orders that it changes; read the mart
    with :func:`feira.streaming.marts.delivery_performance`.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*ORDERS.columns)
        wh.write_quarantine("orders_null_key", batch.where(F.col("order_id").isNull()), f"batch-{batch_id}")
        merge_orders(wh, batch.where(F.col("order_id").isNotNull()))

    stream = file_stream(spark, landing, ORDERS, max_files_per_trigger=max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now)


def start_revenue_per_seller(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain order items (greatest row per key) and revenue per seller from arriving items.

    A micro-batch shifts the mart's sums by the orders whose items it changes; read the
    mart with :func:`feira.streaming.marts.revenue_per_seller`.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*ORDER_ITEMS.columns)
        no_key = F.col("order_id").isNull() | F.col("order_item_id").isNull()
        wh.write_quarantine("order_items_null_key", batch.where(no_key), f"batch-{batch_id}")
        merge_order_items(wh, batch.where(~no_key))

    stream = file_stream(spark, landing, ORDER_ITEMS, max_files_per_trigger=max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now)


def start_order_updates_ingest(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str,
                               applied_dir: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate, quarantine and upsert order update text files as they arrive.

    The greatest valid update row per order seen so far is kept in
    ``applied_dir/batch=n`` after batch ``n``; each batch merges into the
    previous snapshot and overwrites the orders of its keys with that row.
    Both steps give the same result when a batch is replayed, and the result
    does not depend on how rows fall into batches.
    """
    text_schema = ", ".join(f"`{c}` string" for c in ORDERS.columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        reasoned = with_reason(batch.select(*ORDERS.columns), wh["customers"]).checkpoint(eager=True)
        wh.write_quarantine("order_updates", reasoned.where(F.col("reason").isNotNull()), f"batch-{batch_id}")
        valid = greatest_per_key(typed_updates(reasoned.where(F.col("reason").isNull()).drop("reason")), ORDERS.key)
        if batch_id == 0:
            applied = spark_.createDataFrame([], ORDERS.schema)
        else:
            applied = spark_.read.schema(ORDERS.schema).parquet(f"{applied_dir}/batch={batch_id - 1}")
        merged = merge_greatest(applied, valid, list(ORDERS.key))
        merged.write.mode("overwrite").parquet(f"{applied_dir}/batch={batch_id}")
        merged = spark_.read.schema(ORDERS.schema).parquet(f"{applied_dir}/batch={batch_id}")
        touched = merged.join(valid.select("order_id"), on="order_id", how="left_semi").checkpoint()
        wh.merge("orders", touched, touched.count())

    stream = spark.readStream.schema(text_schema)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return _start(stream.parquet(landing), handle, checkpoint, available_now)


# -- alerts ----------------------------------------------------------------

def low_score_reviews(reviews: DataFrame, seller_orders: DataFrame) -> DataFrame:
    """(seller_id, day, review_id): distinct reviews scored 1, for every seller of the reviewed order.

    ``seller_orders`` is a static table of distinct (order_id, seller_id).
    """
    ones = reviews.where(F.col("review_score") == 1).select(
        "review_id", "order_id", F.to_date("review_creation_date").alias("day")
    )
    return ones.join(seller_orders, on="order_id", how="inner").select("seller_id", "day", "review_id").distinct()


def low_score_counts(found: DataFrame) -> DataFrame:
    """Distinct reviews per seller and day; ``found`` has rows of :func:`low_score_reviews`, repeats included."""
    return found.distinct().groupBy("seller_id", "day").agg(F.count(F.lit(1)).alias("qty_reviews"))


def start_low_score_alerts(spark: SparkSession, landing: str, seller_orders: DataFrame, state_dir: str,
                           raised_dir: str, checkpoint: str, threshold: int = 3, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Raise an alert per (seller, day) once it reaches ``threshold`` reviews scored 1.

    The reviews scored 1 of batch ``n`` are kept in ``state_dir/_reviews/batch=n``, and the
    days that a batch touches are counted anew from all kept reviews, however late they are.
    The alert table after batch ``n`` is written to ``state_dir/batch=n``;
    the alerts a batch raises are those absent from the table of batch ``n-1``,
    written to ``raised_dir/batch=n``.
    All are replaced on replay, so each alert is raised once.

    Every micro-batch reads ``seller_orders``: store it first if it is costly to compute.
    """
    kept_schema = "seller_id string, day date, review_id string"
    alert_schema = "seller_id string, day date, qty_reviews bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        kept = f"{state_dir}/_reviews"
        low_score_reviews(batch, seller_orders).write.mode("overwrite").parquet(f"{kept}/batch={batch_id}")
        first, last = (
            spark_.read.schema(kept_schema).parquet(f"{kept}/batch={batch_id}").agg(F.min("day"), F.max("day")).first()
        )
        touched = F.col("day").isNull()
        if first is not None:
            touched = touched | F.col("day").between(first, last)
        if batch_id == 0:
            previous = spark_.createDataFrame([], alert_schema)
        else:
            previous = spark_.read.schema(alert_schema).parquet(f"{state_dir}/batch={batch_id - 1}")
        counts = low_score_counts(spark_.read.schema(kept_schema).parquet(kept).where(touched).drop("batch"))
        alerts = previous.where(~touched).unionByName(counts.where(F.col("qty_reviews") >= threshold))
        alerts.write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}")
        alerts = spark_.read.schema(alert_schema).parquet(f"{state_dir}/batch={batch_id}")
        known = previous.select(F.col("seller_id").alias("known_seller"), F.col("day").alias("known_day"))
        same = (F.col("seller_id") == F.col("known_seller")) & F.col("day").eqNullSafe(F.col("known_day"))
        alerts.join(known, same, "left_anti").write.mode("overwrite").parquet(f"{raised_dir}/batch={batch_id}")

    stream = file_stream(spark, landing, REVIEWS, max_files_per_trigger=max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now)


# -- native stateful streams -------------------------------------------------

def hourly_orders(stream: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Orders per purchase hour; rows older than the watermark are dropped.

    Append mode emits an hour once the watermark has passed its end, so each
    hour is written exactly once.
    """
    counts = (
        stream.where(F.col("order_purchase_timestamp").isNotNull())
        .select(F.col("order_purchase_timestamp").cast("timestamp").alias("ts"))
        .withWatermark("ts", watermark)
        .groupBy(F.window("ts", "1 hour"))
        .agg(F.count(F.lit(1)).alias("qty_orders"))
    )
    return counts.select(
        F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
        F.col("window.end").cast("timestamp_ntz").alias("hour_end"),
        "qty_orders",
    )


def start_hourly_orders(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                        watermark: str = "1 day", available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write hourly order counts to ``out_dir`` with the exactly-once file sink."""
    stream = file_stream(spark, landing, ORDERS, max_files_per_trigger=max_files_per_trigger)
    writer = (
        hourly_orders(stream, watermark).writeStream.format("parquet").outputMode("append")
        .option("path", out_dir).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
