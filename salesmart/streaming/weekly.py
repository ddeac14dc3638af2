"""Weekly sales kept current from streams of orders and order lines.

Orders and lines arrive as files in two folders. A stream-stream join gives each line the purchase
week of its order, whichever of them arrives first; the state store keeps what it needs for that, so
no micro-batch searches the history. Every micro-batch is then merged into a ``WeeklySalesStore``,
which rebuilds only the weeks the batch touches. Merges are keyed by the micro-batch id and skipped
when already applied, so replays after a restart change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions import week_end_sunday
from salesmart.plans.incremental import HISTORY_WEEK, WeeklySalesStore
from salesmart.schemas import columns_of, schema_of


# Longest time from a purchase to the shipping limit of its lines, for streams with bounded lateness.
SHIP_WITHIN = "60 days"

ADAPTIVE = "spark.sql.adaptive.enabled"


def _feed(spark: SparkSession, table: str, source_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def place_lines(orders: DataFrame, lines: DataFrame, lateness: str | None = None) -> DataFrame:
    """Lines with the purchase week of their order, whichever of them arrives first.

    Without ``lateness`` the state keeps all orders and lines. With it, watermarks on the purchase time
    and on the shipping limit let the state forget what can find no partner any more: a line's
    limit lies between its order's purchase and ``SHIP_WITHIN`` later.
    """
    weeks = orders.where(F.col("order_id").isNotNull()).select(
        "order_id", week_end_sunday("order_purchase_timestamp").alias(HISTORY_WEEK),
        F.col("order_purchase_timestamp").cast("timestamp").alias("purchased"))
    if lateness is None:
        return lines.join(weeks.drop("purchased").dropDuplicates(["order_id", HISTORY_WEEK]), "order_id")
    weeks = (
        weeks.where(F.col("purchased").isNotNull()).withColumnRenamed("order_id", "of_order")
        .withWatermark("purchased", lateness).dropDuplicates(["of_order", "purchased"])
    )
    limited = lines.withColumn("ship_by", F.col("shipping_limit_date").cast("timestamp")).where(
        F.col("ship_by").isNotNull()).withWatermark("ship_by", lateness)
    in_time = F.expr(f"ship_by >= purchased AND ship_by <= purchased + INTERVAL {SHIP_WITHIN}")
    return limited.join(weeks, (F.col("order_id") == F.col("of_order")) & in_time).select(
        *lines.columns, HISTORY_WEEK)


def weekly_sales_stream(spark: SparkSession, orders_dir: str, items_dir: str,
                        products: DataFrame, translations: DataFrame, customers: DataFrame,
                        store_root: str, checkpoint: str, available_now: bool = True,
                        files_per_batch: int | None = None,
                        lateness: str | None = None) -> StreamingQuery:
    """Start the stream; the table is read with ``WeeklySalesStore(spark, store_root).read()``.

    By default every line counts however late it or its order arrives. With ``lateness`` (for example
    ``"61 days"``) the state stays as small as that time's orders; rows that arrive later than that after
    newer ones do not count, nor do lines without a purchase time or shipping limit. A stream keeps
    the choice it was started with.
    """
    orders_feed = _feed(spark, "purchase_orders", orders_dir, files_per_batch)
    placed = place_lines(orders_feed, _feed(spark, "order_items", items_dir, files_per_batch), lateness)
    feed = orders_feed.withColumn("_table", F.lit("purchase_orders")).unionByName(
        placed.withColumn("_table", F.lit("order_items")), allowMissingColumns=True
    )
    store = WeeklySalesStore(spark, store_root)
    order_cols, item_cols = columns_of("purchase_orders"), columns_of("order_items")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Streams with state run without adaptive execution. The merge is an ordinary job and takes
        # the caller's setting: only adaptive execution brings the rows of a week together before
        # they are written, instead of every task writing a file for every week.
        conf = batch.sparkSession.conf
        in_stream = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, spark.conf.get(ADAPTIVE))
        # The merge reads the batch several times; keep it instead of computing it again. Counting
        # it completes the state of this batch even if its merge is skipped.
        batch = batch.persist()
        try:
            batch.count()
            orders = batch.where(F.col("_table") == "purchase_orders").select(*order_cols)
            items = batch.where(F.col("_table") == "order_items").select(*item_cols, HISTORY_WEEK)
            # Batch ids restart with a new checkpoint, so the checkpoint names the merge too.
            store.merge_placed(f"{checkpoint}#{batch_id}", orders, items, products, translations,
                               customers)
        finally:
            batch.unpersist()
            conf.set(ADAPTIVE, in_stream)

    writer = feed.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
