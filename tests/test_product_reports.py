"""Product, customer and experiment reports on small cases worked out by hand, and matrix products against numpy."""

import datetime
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.mathx import t_critical
from quarry.operators import matrices
from quarry.operators.stats import compare_columns
from quarry.plans.churn_model import churn_scores, subscriber_churn_scores
from quarry.plans.integrity import check_marketplace
from quarry.plans.merchandise import abc_classes, match_returns, product_catalog, recommend_products
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

LINES = "invoice_no long, stock_code string, description string, quantity int, invoice_date string, unit_price double, customer_id long, country string"


@pytest.mark.parametrize("rows,inner,columns", [(3, 5, 2), (600, 1100, 530)])
def test_matrix_product(spark, rows, inner, columns):
    r = np.random.default_rng(1)
    a, b = (np.where(r.random(shape) < 0.01, r.integers(1, 9, shape), 0) for shape in ((rows, inner), (inner, columns)))
    a[0], b[:, 1] = 1, 2  # a full row and a full column
    table = lambda m: spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))], "row long, column long, value double")
    got = np.zeros((rows, columns))
    for x in matrices.matrix_product(table(a), table(b)).toLocalIterator():
        got[x.row, x.column] = x.value
    assert (got == a @ b).all()


def test_best_entries_of_a_matrix_product(spark):
    r = np.random.default_rng(2)
    rows, inner, columns = 3, 700, 1100
    a, b, known = (np.where(r.random(shape) < share, r.integers(1, 3, shape), 0) for shape, share in (((rows, inner), 0.1), ((inner, columns), 0.1), ((rows, columns), 0.3)))
    place = np.array([0, 600, 20_000])  # far apart, so that tasks share no row
    table = lambda m, at: spark.createDataFrame([(int(at[i]), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))], "row long, column long, value double")
    got = matrices.matrix_product(table(a, place), table(b, range(inner)), best=4, without=table(known, place)).collect()
    # Instead of all columns, each row keeps four for each of the three tiles that it crosses.
    assert len(got) == rows * 4 * 3
    for i, row in enumerate(place):
        product = np.where(known[i] > 0, 0, a[i] @ b)
        want = sorted((-v, j) for j, v in enumerate(product) if v)[:4]
        assert sorted((-x.value, x.column) for x in got if x.row == row)[:4] == want


def test_critical_values_of_student(spark):
    got = spark.createDataFrame([(1,), (10,), (1000,), (0,)], "df long").select(t_critical(0.025, F.col("df"))).collect()
    assert [x[0] for x in got] == [pytest.approx(12.706204736, rel=1e-8), pytest.approx(2.228138852, rel=1e-8), pytest.approx(1.962339081, rel=1e-8), None]


def test_compared_columns(spark):
    df = spark.createDataFrame([(1.0, 11.0, 5.0, None), (2.0, 12.0, 5.0, None), (3.0, None, 5.0, 1.0)], "a double, b double, c double, d double")
    far, flat, short = compare_columns(df, [("a", "b"), ("c", "c"), ("a", "d")]).orderBy("n_b", ascending=False).sort("second").collect()
    assert (far.n_a, far.n_b, far.difference) == (3, 2, 9.5)
    assert far.t == pytest.approx(9.5 / (2.5 / 3 * 5 / 6) ** 0.5) and far.differs and 0 < far.low < 9.5 < far.high
    assert flat.difference == 0 and flat.t is flat.p_value is flat.low is flat.differs is None
    assert short.n_b == 1 and short.difference == -1 and short.t is short.differs is None


def test_classes_by_share(spark):
    rows = [("d", 5), ("b", 40), ("a", 40), ("c", 14), ("e", 1)]
    got = abc_classes(spark.createDataFrame(rows, "item string, cents long"), "item", "cents").orderBy("rank").collect()
    # The better items of c hold exactly 80 of 100, and those of d hold 94.
    assert [(x.item, x["class"]) for x in got] == [("a", "A"), ("b", "A"), ("c", "B"), ("d", "B"), ("e", "C")]
    assert [x.cum_share for x in got] == [0.4, 0.8, 0.94, 0.99, 1.0]


def test_catalog_takes_the_usual_values(spark):
    rows = [
        (1, "A", " Red Cup\t", 1, "7/4/2021 9:05", 2.0, 1, ""),
        (2, "A", "red cup", 1, "12/01/2020 09:05", 3.0, 1, ""),
        (3, "A", "blue cup", 1, "no date", 3.0, 1, ""),
        (4, "A", "blue cup", 1, None, 2.0, 1, ""),
        (5, "B", " \n", -1, "1/2/2021 9:05", 0.0, 1, ""),
    ]
    a, b = product_catalog(spark.createDataFrame(rows, LINES)).orderBy("stock_code").collect()
    assert tuple(a) == ("A", "blue cup", 2, 2.0, 4, datetime.date(2020, 12, 1), datetime.date(2021, 7, 4))
    assert tuple(b) == ("B", None, 0, None, 1, datetime.date(2021, 1, 2), datetime.date(2021, 1, 2))


def test_returns_find_the_latest_earlier_purchase(spark):
    line = lambda no, quantity, at, price=1.0, customer=7, code="A": (no, code, None, quantity, at, price, customer, "")
    rows = [
        line(1, 5, "1/1/2021 9:00", 1.0), line(3, 5, "1/2/2021 9:00", 2.0), line(2, 5, "1/2/2021 9:00", 9.0),
        line(10, -1, "1/4/2021 8:59"), line(10, -1, "1/4/2021 8:59"),
        line(11, -2, "1/2/2021 9:00"),  # the purchase in the same minute is not earlier
        line(12, -1, "1/1/2021 9:00"), line(13, -1, "soon"), line(14, -1, "1/9/2021 9:00", customer=None), line(15, -1, "1/9/2021 9:00", code="B"),
    ]
    got = match_returns(spark.createDataFrame(rows, LINES)).orderBy("invoice_no").collect()
    assert [(x.invoice_no, x.units, x.purchase_invoice, x.purchase_price, x.days) for x in got] == [
        (10, 1, 3, 2.0, 1), (10, 1, 3, 2.0, 1), (11, 2, 1, 1.0, 1), *[(no, 1, None, None, None) for no in (12, 13, 14, 15)]
    ]
    assert [x.return_ts is None for x in got] == [False] * 4 + [True] + [False] * 2


def test_recommendations(spark):
    bought = {1: "ab", 2: "abc", 3: "bcd", 4: "", 5: "x"}
    rows = [(u, s) for u, items in bought.items() for s in items] * 2 + [(None, "a"), (1, None)]
    got = recommend_products(spark.createDataFrame(rows, "u long, s string"), "u", "s", 1).orderBy("customer").collect()
    # For 1: c shares one buyer of two with a, and both of its own with b, which has three.
    assert [(x.customer, x["product"]) for x in got] == [(1, "c"), (2, "d"), (3, "a")]
    assert got[0].score == pytest.approx(1 / 2 + 2 / 6**0.5, abs=1e-9)


def test_integrity_lists_the_offending_rows(spark, odd):
    tables = {name: read_table(spark, odd, name) for name in ("mkt_orders", "mkt_order_items", "mkt_payments", "mkt_products", "mkt_sellers", "zip_geolocation", "category_names")}
    at = lambda day: datetime.datetime(2020, 1, day)
    orders = [("good", "c", "delivered", at(1), None, at(2), at(2), at(9)), ("early", "c", "delivered", at(3), None, None, at(2), at(9)), ("lost", "c", "delivered", at(3), at(3), None, None, at(9))]
    tables["mkt_orders"] = spark.createDataFrame(orders, tables["mkt_orders"].schema)
    tables["mkt_payments"] = spark.createDataFrame([("good", 1, "voucher", 1, 1.0), ("good", 2, "voucher", 1, 1.0), ("gone", 1, "voucher", 1, 1.0)], tables["mkt_payments"].schema)
    for name in ("mkt_order_items", "mkt_products", "mkt_sellers"):
        tables[name] = tables[name].limit(0)
    path = os.path.join(checkpoint_root(spark), uuid.uuid4().hex)
    got = {x.rule: (x.checked, x.violations) for x in check_marketplace(tables, path).collect()}
    empty = dict.fromkeys(["item_order", "item_product", "item_seller", "product_category", "seller_zip"], (0, 0))
    assert got == empty | {"payment_order": (3, 1), "order_payment": (3, 2), "delivery_date": (3, 1), "time_order": (3, 1)}
    listed = {(x.rule, x.row_key) for x in spark.read.parquet(path).collect()}
    assert ("time_order", '{"order_id":"early"}') in listed and ("payment_order", '{"order_id":"gone","payment_sequential":1}') in listed


def test_churn_scores_tell_leavers_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = subscriber_churn_scores(spark, folder).join(read_table(spark, folder, "subscribers").select("customer_id", "tenure_months"), "customer_id").toPandas()
    test = scored[scored.split == "test"]
    assert len(test) == -(-len(scored) // 5)
    left = test.churn_value == 1

    def right_order(score):
        return (score.rank()[left].sum() - left.sum() * (left.sum() + 1) / 2) / left.sum() / (~left).sum()

    assert right_order(test.churn_score) > max(0.75, right_order(-test.tenure_months))
    assert abs(test.churn_score.mean() - 100 * left.mean()) < 5


def test_churn_scores_without_both_outcomes(spark, odd):
    table = read_table(spark, odd, "subscribers")
    assert churn_scores(table.limit(0)).count() == 0
    stayed = churn_scores(table.where("churn_value = 0")).select("churn_score").distinct().collect()
    assert len(stayed) == 1 and 0 < stayed[0][0] < 50
