"""Streaming jobs: invoice ingestion, monthly item revenue, daily order status,
running customer totals."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions import dates
from quarry.plans.common import write_new_table
from quarry.plans.rental import value_segment
from quarry.plans.retail import with_time_and_revenue
from quarry.session import new_output_dir
from quarry.sources.tables import read_table, table_schema


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` from ``folder``: each ``name*.parquet`` there is a file or a folder of files."""
    reader = spark.readStream.schema(table_schema(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _run(query_writer, available_now: bool = True):
    q = query_writer.trigger(availableNow=True).start() if available_now else query_writer.start()
    q.awaitTermination()
    return q


def retail_stream_ingest_run(
    spark: SparkSession, folder: str, output: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Parse invoice times, derive revenue, and split good rows from unparsable ones.

    Good rows go to ``output``, unparsable ones (with the raw text) to
    ``output + '_quarantine'``. Both use Spark's file sink, whose metadata log
    makes each batch visible exactly once: a batch replayed after a stop is
    committed once and files of failed attempts are never read.
    """
    src = stream_table(spark, folder, "retail_lines", max_files)
    parsed = src.withColumn("__ts", dates.parse_mdy_hm(F.col("invoice_date")))
    good = with_time_and_revenue(parsed.filter(F.col("__ts").isNotNull()).drop("__ts"))
    bad = parsed.filter(F.col("__ts").isNull()).drop("__ts").withColumn("reason", F.lit("unparsable invoice_date"))
    q1 = good.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/lines").trigger(availableNow=True).start(output)
    q2 = (
        bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True).start(output + "_quarantine")
    )
    q1.awaitTermination()
    q2.awaitTermination()


def retail_stream_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the invoice-line stream over ``data_dir`` to completion; return the ingested rows."""
    out = output_dir or new_output_dir(spark, "retail_stream_ingest")
    retail_stream_ingest_run(spark, data_dir, f"{out}/lines", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/lines").select(*[f.name for f in StructType.fromDDL(_RETAIL_OUT_DDL).fields])


_RETAIL_OUT_DDL = (
    "invoice_no BIGINT, stock_code STRING, description STRING, quantity INT, invoice_ts TIMESTAMP_NTZ, "
    "unit_price DOUBLE, customer_id BIGINT, country STRING, revenue DOUBLE"
)


def _append_batch(batch: DataFrame, output: str, batch_id: int) -> None:
    """Append one micro-batch tagged with its batch id and a fresh attempt id.

    Appends never remove files. When all rows are there, the attempt is recorded in
    a log beside them, and readers take recorded attempts only: what a stop within
    a batch left behind stays unread, and the replay lands under a new attempt id.
    """
    attempt = uuid.uuid4().hex
    tag = batch.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string")
    batch.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)}).write.mode("append").parquet(output)
    tag.write.mode("append").parquet(_finished(output))


def _finished(output: str) -> str:
    return f"{output.rstrip('/')}_finished"


def latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """Rows of the newest finished batch (one attempt of it) from a complete-mode change log."""
    log = spark.read.parquet(output)
    last = spark.read.parquet(_finished(output)).agg(F.max(F.struct("batch_id", "attempt")).alias("__m")).select("__m.batch_id", "__m.attempt")
    return log.join(F.broadcast(last), ["batch_id", "attempt"]).drop("batch_id", "attempt")


def latest_per_key(spark: SparkSession, output: str, key: str) -> DataFrame:
    """Current row per ``key`` from the finished batches of an update-mode change log.

    A grouped ``max_by`` on (batch_id, attempt): partial aggregation keeps one
    candidate per key and partition, so keys with many updates stay cheap.
    """
    log = spark.read.parquet(output).join(spark.read.parquet(_finished(output)), ["batch_id", "attempt"], "left_semi")
    cols = [c for c in log.columns if c not in ("batch_id", "attempt")]
    best = log.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct("batch_id", "attempt")).alias("__r"))
    return best.select("__r.*")


def _complete_mode_to_log(agg: DataFrame, output: str, checkpoint: str) -> None:
    """Keep an aggregate in the state store and append the small full result each batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        _append_batch(batch, output, batch_id)

    _run(agg.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", checkpoint))


def stream_monthly_item_revenue_run(
    spark: SparkSession, folder: str, orders_dir: str, output: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Item stream joined to the static orders table, aggregated per purchase month.

    State holds one row per month (bounded by the calendar); late rows update
    their month like any other.
    """
    items = stream_table(spark, folder, "mkt_order_items", max_files)
    orders = read_table(spark, orders_dir, "mkt_orders").select("order_id", "order_purchase_timestamp")
    agg = items.join(orders, "order_id", "inner").groupBy(
        dates.month_start(F.col("order_purchase_timestamp")).alias("order_month")
    ).agg(F.sum("price").alias("price_sum"), F.avg("price").alias("price_mean"), F.count(F.lit(1)).alias("items"))
    _complete_mode_to_log(agg, output, checkpoint)


def stream_monthly_item_revenue(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or new_output_dir(spark, "stream_monthly_item_revenue")
    stream_monthly_item_revenue_run(spark, data_dir, data_dir, f"{out}/monthly", f"{out}/_checkpoint")
    return latest_snapshot(spark, f"{out}/monthly")


def stream_daily_order_status_run(spark: SparkSession, folder: str, output: str, checkpoint: str, max_files: int | None = None) -> None:
    """Orders per purchase date and status, late rows included (no watermark).

    State is one row per (date, status), bounded by calendar days times statuses.
    """
    orders = stream_table(spark, folder, "mkt_orders", max_files)
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    agg = orders.groupBy(F.to_date("order_purchase_timestamp").alias("order_date"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("delivered_late")
    )
    _complete_mode_to_log(agg, output, checkpoint)


def stream_daily_order_status(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or new_output_dir(spark, "stream_daily_order_status")
    stream_daily_order_status_run(spark, data_dir, f"{out}/daily", f"{out}/_checkpoint")
    return latest_snapshot(spark, f"{out}/daily")


def stream_rental_customer_totals_run(spark: SparkSession, folder: str, output: str, checkpoint: str, max_files: int | None = None) -> None:
    """Running totals per customer (state store, update mode) upserted by customer_id.

    Each batch appends the customers whose totals changed (absolute values) to
    a change log; ``latest_per_key`` reads the current table, so replaying a
    batch cannot double count.
    """
    pays = stream_table(spark, folder, "rental_payments", max_files)
    agg = pays.groupBy("customer_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("customer_id", "payments", "total", value_segment(F.col("total")).alias("category"))
        _append_batch(rows, output, batch_id)

    _run(agg.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint))


def stream_rental_customer_totals(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stream to completion and publish a table with one row per customer."""
    out = output_dir or new_output_dir(spark, "stream_rental_customer_totals")
    stream_rental_customer_totals_run(spark, data_dir, f"{out}/totals", f"{out}/_checkpoint")
    current = latest_per_key(spark, f"{out}/totals", "customer_id").select("customer_id", "payments", "total", "category")
    return write_new_table(current, f"{out}/customers/{uuid.uuid4().hex}")


RETAIL_STREAM_INGEST_SQL = """
SELECT invoice_no, stock_code, description, quantity, try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS invoice_ts,
       unit_price, customer_id, country, quantity * unit_price AS revenue
FROM retail_lines WHERE try_strptime(invoice_date, '%m/%d/%Y %H:%M') IS NOT NULL
"""

STREAM_MONTHLY_ITEM_REVENUE_SQL = """
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month,
       SUM(i.price) AS price_sum, AVG(i.price) AS price_mean, COUNT(*) AS items
FROM mkt_order_items i JOIN mkt_orders o ON i.order_id = o.order_id GROUP BY 1
"""

STREAM_DAILY_ORDER_STATUS_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS order_date, order_status, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS delivered_late
FROM mkt_orders GROUP BY 1, 2
"""

STREAM_RENTAL_CUSTOMER_TOTALS_SQL = """
SELECT customer_id, COUNT(*) AS payments, SUM(amount) AS total,
       CASE WHEN SUM(amount) > 100 THEN 'High Value Customer' WHEN SUM(amount) >= 50 THEN 'Medium Value Customer'
            ELSE 'Low Value Customer' END AS category
FROM rental_payments GROUP BY 1
"""
