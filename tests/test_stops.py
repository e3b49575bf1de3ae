"""Jobs that are stopped halfway and started again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from quarry.session import new_output_dir
from quarry.streaming import jobs


def test_unfinished_batches_are_not_read(spark):
    output = new_output_dir(spark, "unfinished")
    batch = lambda total: spark.createDataFrame([(k, total) for k in range(3)], "customer_id long, total long")
    jobs._append_batch(batch(1), output, 0)
    # A stop within the next batch leaves one of its rows and no record.
    part = batch(2).limit(1).withColumns({"batch_id": F.lit(1).cast("bigint"), "attempt": F.lit("f" * 32)})
    part.write.mode("append").parquet(output)
    for read in (jobs.latest_snapshot(spark, output), jobs.latest_per_key(spark, output, "customer_id")):
        assert sorted(map(tuple, read.collect())) == [(0, 1), (1, 1), (2, 1)]
    jobs._append_batch(batch(2), output, 1)
    for read in (jobs.latest_snapshot(spark, output), jobs.latest_per_key(spark, output, "customer_id")):
        assert sorted(map(tuple, read.collect())) == [(0, 2), (1, 2), (2, 2)]
