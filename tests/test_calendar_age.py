"""calendar_age agrees with DuckDB's age() on many random timestamp pairs."""

import datetime
import random

import duckdb
from pyspark.sql import functions as F

from quarry.functions.dates import calendar_age


def test_calendar_age_matches_duckdb(spark):
    rng = random.Random(7)
    base = datetime.datetime(2016, 1, 1)
    pairs = []
    for i in range(600):
        a = base + datetime.timedelta(seconds=rng.randrange(0, 4 * 365 * 86400))
        # Near month ends and in both directions, including equal stamps.
        b = a + datetime.timedelta(seconds=rng.randrange(-90 * 86400, 400 * 86400)) if i % 10 else a
        if i % 7 == 0:
            month_end = (a.replace(day=1) + datetime.timedelta(days=32)).replace(day=1) - datetime.timedelta(days=1)
            a = a.replace(day=max(1, month_end.day - (i % 3)))
        pairs.append((i, a, b))
    df = spark.createDataFrame(pairs, "id int, s timestamp_ntz, e timestamp_ntz")
    got = {r.id: (r.a.months, r.a.days, r.a.seconds) for r in df.select("id", calendar_age(F.col("e"), F.col("s")).alias("a")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE p (id INTEGER, s TIMESTAMP, e TIMESTAMP)")
    con.executemany("INSERT INTO p VALUES (?, ?, ?)", pairs)
    rows = con.execute("""
        SELECT id, CAST(date_part('year', g) * 12 + date_part('month', g) AS INTEGER),
               CAST(date_part('day', g) AS INTEGER),
               CAST(date_part('hour', g) * 3600 + date_part('minute', g) * 60 + date_part('second', g) AS BIGINT)
        FROM (SELECT id, age(e, s) AS g FROM p)""").fetchall()
    want = {r[0]: tuple(r[1:]) for r in rows}
    assert got == want
