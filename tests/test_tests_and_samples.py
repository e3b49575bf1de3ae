"""Jobs whose results SQL cannot state: p-values, seeded samples, splits, sketches."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import churn, experiments, items, marketplace
from tests.reference_stats import anova, pooled_t


def _pdf(path):
    return pd.read_parquet(path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tenure_ttest(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    s = _pdf(f"{d}/subscribers.parquet")
    x = s.loc[s.churn_value == 0, "tenure_months"].dropna().astype(float).tolist()
    y = s.loc[s.churn_value == 1, "tenure_months"].dropna().astype(float).tolist()
    t, df, p = pooled_t(x, y)
    r = churn.tenure_by_churn_ttest(spark, d).collect()[0]
    assert (r.n0, r.n1, r.df) == (len(x), len(y), df)
    assert math.isclose(r.t, t, rel_tol=1e-9) and math.isclose(r.p_value, p, rel_tol=1e-7, abs_tol=1e-300)
    assert r.reject == (p < 0.05)


def test_two_arm_tests(spark, sf001):
    t = _pdf(f"{sf001}/ab_trials.parquet")
    rows = {r.experiment: r for r in experiments.ab_two_arm_tests(spark, sf001).collect()}
    assert set(rows) == {"trx_amount", "payment_duration"}
    for exp, r in rows.items():
        sub = t[t.experiment == exp]
        tt, df, p = pooled_t(sub.variant1.dropna().tolist(), sub.control.dropna().tolist())
        assert r.df == df and math.isclose(r.t, tt, rel_tol=1e-9) and math.isclose(r.p_value, p, rel_tol=1e-7)


def test_three_arm_anova(spark, sf001):
    t = _pdf(f"{sf001}/ab_trials.parquet")
    sub = t[(t.experiment == "trx_abc") & ~(t.variant1 < 0)]
    groups = [sub[a].dropna().tolist() for a in ["control", "variant1", "variant2"]]
    ssb, ssw, d1, d2, f, p = anova(groups)
    rows = {r.source: r for r in experiments.ab_three_arm_anova(spark, sf001).collect()}
    b, w = rows["between"], rows["within"]
    assert (b.df, w.df) == (d1, d2)
    assert math.isclose(b.ss, ssb, rel_tol=1e-9) and math.isclose(w.ss, ssw, rel_tol=1e-9)
    assert math.isclose(b.f, f, rel_tol=1e-9) and math.isclose(b.p_value, p, rel_tol=1e-7, abs_tol=1e-300)
    # Closed form for three groups: p = (1 + 2F/d2)^(-d2/2).
    assert math.isclose(b.p_value, (1 + 2 * f / d2) ** (-d2 / 2), rel_tol=1e-7, abs_tol=1e-300)
    assert w.f is None and w.p_value is None and w.reject is None


def test_charges_anova_trims_by_global_fences(spark, sf001):
    s = _pdf(f"{sf001}/subscribers.parquet").dropna(subset=["monthly_charges", "internet_service"])
    q1, q3 = s.monthly_charges.quantile(0.25), s.monthly_charges.quantile(0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    s = s[(s.monthly_charges >= lo) & (s.monthly_charges <= hi)]
    groups = [g.monthly_charges.tolist() for _, g in s.groupby("internet_service")]
    ssb, ssw, d1, d2, f, p = anova(groups)
    b = [r for r in churn.charges_by_service_anova(spark, sf001).collect() if r.source == "between"][0]
    assert math.isclose(b.f, f, rel_tol=1e-9) and math.isclose(b.p_value, p, rel_tol=1e-6, abs_tol=1e-300)


def test_slovin_sample_exact_and_repeatable(spark, sf001):
    n = spark.read.parquet(f"{sf001}/mkt_orders.parquet").count()
    size = math.ceil(n / (1 + n * 0.05 ** 2))
    a = marketplace.orders_sample_slovin(spark, sf001)
    ids = sorted(r.order_id for r in a.collect())
    assert len(ids) == size == len(set(ids))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(r.order_id for r in marketplace.orders_sample_slovin(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert ids == again


def test_scatter_sample_bounded_per_type(spark, sf001):
    out = marketplace.freight_price_scatter_sample(spark, sf001, n=50)
    got = {r.payment_type: r["count"] for r in out.groupBy("payment_type").count().collect()}
    it = _pdf(f"{sf001}/mkt_order_items.parquet")
    pay = _pdf(f"{sf001}/mkt_payments.parquet")
    first = pay[pay.payment_sequential == 1].groupby("order_id").payment_type.min()
    types = it.order_id.map(first)
    want = {k: min(50, v) for k, v in types.value_counts(dropna=False).items()}
    want = {(None if (isinstance(k, float) and math.isnan(k)) else k): v for k, v in want.items()}
    assert got == want
    assert out.select("order_id", "order_item_id").distinct().count() == out.count()


def test_split_scaling_fits_on_train_only(spark, sf001):
    out = items.item_split_scaling(spark, sf001).toPandas()
    it = _pdf(f"{sf001}/mkt_order_items.parquet")
    assert len(out) == len(it)
    assert (out.split == "test").sum() == math.ceil(len(it) * 0.2)
    m = out.merge(it, on=["order_id", "order_item_id"])
    train = m[m.split == "train"]
    mu, sd = train.price.mean(), train.price.std(ddof=0)
    assert ((m.price - mu) / sd - m.price_std).abs().max() < 1e-9
    mn, mx = train.freight_value.min(), train.freight_value.max()
    assert ((m.freight_value - mn) / (mx - mn) - m.freight_mm).abs().max() < 1e-9


def test_approx_monthly_buyers_within_five_percent(spark, sf001):
    got = marketplace.approx_monthly_buyers(spark, sf001).toPandas()
    it = _pdf(f"{sf001}/mkt_order_items.parquet")
    o = _pdf(f"{sf001}/mkt_orders.parquet")
    j = it.merge(o, on="order_id")
    j["m"] = j.order_purchase_timestamp.dt.to_period("M").dt.start_time.dt.date
    exact = j.groupby("m").agg(buyers=("customer_id", "nunique"), sellers=("seller_id", "nunique"), items=("order_id", "size"))
    merged = got.merge(exact, left_on="order_month", right_index=True, suffixes=("", "_x"))
    assert len(merged) == len(exact) == len(got)
    assert (merged["items"] == merged["items_x"]).all()
    ok = ((merged.buyers - merged.buyers_x).abs() <= 0.05 * merged.buyers_x) & ((merged.sellers - merged.sellers_x).abs() <= 0.05 * merged.sellers_x)
    assert ok.mean() >= 0.95


def test_approx_quantiles_rank_error(spark, sf001):
    out = items.approx_price_quantiles(spark, sf001).toPandas()
    j = items.items_with_category(spark, sf001).select("category", "price").toPandas()
    for (cat, p), row in out.set_index(["category", "p"]).iterrows():
        vals = sorted(j[j.category.isna()].price if pd.isna(cat) else j[j.category == cat].price)
        n = len(vals)
        assert row.n == n and row.value in vals
        lo = sum(v < row.value for v in vals)
        hi = sum(v <= row.value for v in vals)
        assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
