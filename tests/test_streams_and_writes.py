"""Streams resume from their checkpoint without loss or double counting;
written tables are replaced, not appended to, on a rerun."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import products, rental
from quarry.plans.retail import with_time_and_revenue
from quarry.sources.tables import read_table
from quarry.streaming import jobs


def _split_files(src_dir: str, name: str, dest: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` row ranges, one file each (arrival order = file order)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{name}-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(files: list[str], folder: str) -> None:
    for f in files:
        os.link(f, os.path.join(folder, os.path.basename(f)))


def _exact(df):
    """Columns with sums of doubles rounded, as these depend on the order of rows in the last digits."""
    return [F.round(c, 4).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes]


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def test_retail_stream_resumes_without_loss_or_repeats(spark, sf001, scratch):
    files = _split_files(sf001, "retail_lines", scratch, 4)
    inbox = os.path.join(scratch, "inbox")
    os.mkdir(inbox)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _stage(files[:2], inbox)
    jobs.retail_stream_ingest_run(spark, inbox, out, ck, max_files=1)
    _stage(files[2:], inbox)
    jobs.retail_stream_ingest_run(spark, inbox, out, ck, max_files=1)
    got = spark.read.parquet(out)
    want = with_time_and_revenue(read_table(spark, sf001, "retail_lines")).filter(F.col("invoice_ts").isNotNull())
    assert _sorted_rows(got) == _sorted_rows(want.select(*got.columns))
    bad = spark.read.parquet(out + "_quarantine").count() if os.path.exists(out + "_quarantine") else 0
    assert got.count() + bad == read_table(spark, sf001, "retail_lines").count()


def test_customer_totals_stream_upserts_and_resumes(spark, sf001, scratch):
    files = _split_files(sf001, "rental_payments", scratch, 3)
    inbox = os.path.join(scratch, "inbox")
    os.mkdir(inbox)
    out, ck = os.path.join(scratch, "totals"), os.path.join(scratch, "ck")
    _stage(files[:1], inbox)
    jobs.stream_rental_customer_totals_run(spark, inbox, out, ck, max_files=1)
    _stage(files[1:], inbox)
    jobs.stream_rental_customer_totals_run(spark, inbox, out, ck, max_files=1)
    got = jobs.latest_per_key(spark, out, "customer_id").select("customer_id", "payments", "total", "category")
    assert got.count() == got.select("customer_id").distinct().count()
    want = rental.rental_value_segments(spark, sf001)
    counts = read_table(spark, sf001, "rental_payments").groupBy("customer_id").count()
    want = want.join(counts, "customer_id").select("customer_id", F.col("count").alias("payments"), "total", "category")
    assert _sorted_rows(got) == _sorted_rows(want)


def test_daily_status_stream_counts_late_rows_once(spark, sf001, scratch):
    files = _split_files(sf001, "mkt_orders", scratch, 3)
    inbox = os.path.join(scratch, "inbox")
    os.mkdir(inbox)
    out, ck = os.path.join(scratch, "daily"), os.path.join(scratch, "ck")
    _stage(files[:2], inbox)
    jobs.stream_daily_order_status_run(spark, inbox, out, ck)
    _stage(files[2:], inbox)
    jobs.stream_daily_order_status_run(spark, inbox, out, ck)
    got = jobs.latest_snapshot(spark, out)
    assert got.agg(F.sum("orders")).collect()[0][0] == read_table(spark, sf001, "mkt_orders").count()


@pytest.mark.parametrize("job, tables", [
    (jobs.retail_stream_ingest, ["retail_lines"]),
    (jobs.stream_daily_order_status, ["mkt_orders"]),
    (jobs.stream_monthly_item_revenue, ["mkt_order_items", "mkt_orders"]),
    (jobs.stream_rental_customer_totals, ["rental_payments"]),
])
def test_streams_read_tables_kept_as_folders(spark, sf001, scratch, job, tables):
    inbox = os.path.join(scratch, "inbox")
    for name in tables:
        folder = os.path.join(inbox, f"{name}.parquet")
        os.makedirs(folder)
        for i, path in enumerate(_split_files(sf001, name, scratch, 3)):
            os.link(path, os.path.join(folder, f"part-{i}.parquet"))
    rows = job(spark, inbox)
    assert _sorted_rows(rows.select(*_exact(rows))) == _sorted_rows(job(spark, sf001).select(*_exact(rows)))


def test_product_cleaning_also_writes_its_missing_report(spark, odd):
    folder = products.clean_products(spark, odd)
    cleaned = products.products_clean_for_eda(spark, odd, folder)
    report = {r.column_name: r.missing for r in spark.read.parquet(f"{folder}/missing").collect()}
    assert report == {c: cleaned.where(F.col(c).isNull()).count() for c in products.PRODUCT_COLUMNS}
    assert _sorted_rows(products.products_clean_missing_report(spark, odd, folder)) == _sorted_rows(spark.read.parquet(f"{folder}/missing"))
