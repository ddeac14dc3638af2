"""Streaming jobs over the orders feed: deduplicated delivery and daily order counts.

Both jobs deduplicate in two stages. A first query removes repeats inside each micro-batch with an
ordinary aggregation, which combines copies in the task that read them, and appends the result to
a staging folder. A second query reads the staging folder as a stream and drops orders seen in
earlier batches with the state store. However many copies of one order a batch carries, the
stateful step sees at most one per staged batch, so a hot group of copies never lands in one task.

Both queries keep their progress in checkpoint folders. A replayed first-stage batch may append
its rows again, which the second stage drops; the second stage writes with an exactly-once sink.
A query stopped at any point and started again with the same checkpoint neither loses nor repeats
input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions import EXCLUDED_STATUSES, is_kept_status
from salesmart.schemas import columns_of, schema_of

# A lateness bound for ``daily_orders_stream``: rows arriving this long after rows with later
# purchase times still count, and older dedup state is forgotten. One day more than a 60-day
# promise, as the watermark trails the latest purchase time seen.
LATENESS_60_DAYS = "61 days"


def orders_feed(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The orders arriving as Parquet files in ``source_dir``, with their declared schema."""
    reader = spark.readStream.schema(schema_of("purchase_orders"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _ensure_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def staged_distinct(spark: SparkSession, feed: DataFrame, keys: list[str], checkpoint: str,
                    available_now: bool) -> DataFrame:
    """Start the first stage over ``feed`` and return the stream of its staged rows.

    Each micro-batch is reduced to one row per key and appended below ``checkpoint``. With
    ``available_now`` the first stage runs to the end of its input before the stream is returned.
    """
    staging = f"{checkpoint}/staged"
    _ensure_folder(spark, staging)

    def stage(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(keys).write.mode("append").parquet(staging)

    first = _start(feed.writeStream.foreachBatch(stage), f"{checkpoint}/stage", available_now)
    if available_now:
        first.awaitTermination()
    return spark.readStream.schema(feed.schema).parquet(staging)


def orders_stream_dedup(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str,
                        available_now: bool = True,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Append each order once to a Parquet table, however far apart its copies arrive.

    Seen order ids live in the streaming state store, so each micro-batch costs work in
    proportion to its own size. The Parquet file sink records committed batches in its log, which
    makes the output exactly-once across restarts. Returns the second-stage query.
    """
    staged = staged_distinct(spark, orders_feed(spark, source_dir, files_per_batch),
                             ["order_id"], checkpoint, available_now)
    deduped = staged.dropDuplicates(["order_id"])
    return _start(deduped.writeStream.format("parquet").outputMode("append")
                  .option("path", output_dir), f"{checkpoint}/dedup", available_now)


def read_deduplicated_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(schema_of("purchase_orders")).parquet(output_dir).select(
        *columns_of("purchase_orders")
    )


def daily_orders_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None,
                        lateness: str | None = None) -> StreamingQuery:
    """Distinct orders per purchase day and status group from the orders feed.

    Each micro-batch writes its per-day counts of first-seen orders to a folder of its own,
    replacing that folder if the batch is replayed; the daily totals are the sum over batch
    folders. By default every row counts however late it arrives, and the state store keeps the
    ids of all orders seen. With ``lateness`` (for example ``LATENESS_60_DAYS``) a watermark on
    the purchase time bounds that state: copies of an order share its purchase time, so
    deduplicating on (order id, purchase time) lets the state forget orders older than the bound,
    and rows arriving later than the bound are dropped.
    """
    feed = staged_distinct(
        spark,
        orders_feed(spark, source_dir, files_per_batch).where(
            F.col("order_purchase_timestamp").isNotNull()
        ),
        ["order_id"], checkpoint, available_now,
    )
    if lateness is None:
        first_seen = feed.dropDuplicates(["order_id"])
    else:
        first_seen = (
            feed.withColumn("_event_time", F.col("order_purchase_timestamp").cast("timestamp"))
            .withWatermark("_event_time", lateness)
            .dropDuplicates(["order_id", "_event_time"])
        )
    excluded = list(EXCLUDED_STATUSES)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(
            F.to_date("order_purchase_timestamp").alias("purchase_date"),
            is_kept_status("order_status", excluded).alias("kept"),
        ).agg(F.count(F.lit(1)).alias("orders"))
        counts.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    return _start(first_seen.writeStream.foreachBatch(write_batch), f"{checkpoint}/count",
                  available_now)


def read_daily_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Daily distinct orders per status group, summed over the batches written so far."""
    return (
        spark.read.schema("purchase_date DATE, kept BOOLEAN, orders BIGINT, batch_id BIGINT")
        .parquet(output_dir)
        .groupBy("purchase_date", "kept")
        .agg(F.sum("orders").alias("orders"))
    )
