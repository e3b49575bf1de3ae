"""Arithmetic with Python semantics, and special functions as JVM expressions.

Neither Spark nor DuckDB ships a normal or Student-t distribution function. The
tail probabilities of test statistics are evaluated through ``reflect`` on the
regularized incomplete beta function of the Commons Math library that Spark
bundles; they run once per result row (per test or per group), never per data
row. The normal quantile is a pure column expression (Wichura's AS241), so a
per-row use such as a Q-Q plot stays inside generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def floor_div(a: Column, b: Column) -> Column:
    """Python ``a // b`` for whole numbers: rounds toward negative infinity; NULL for b = 0."""
    return F.when(b != 0, F.call_function("div", a - floor_mod(a, b), b))


def floor_mod(a: Column, b: Column) -> Column:
    """Python ``a % b``: the result takes the sign of ``b``; NULL for b = 0."""
    r = F.when(b != 0, a % b)
    return F.when((r != 0) & ((r < 0) != (b < 0)), r + b).otherwise(r)


def is_even(a: Column) -> Column:
    return floor_mod(a, F.lit(2)) == 0


def clip(col: Column, lo=None, hi=None) -> Column:
    """Clamp to ``[lo, hi]``; NULL stays NULL (``least``/``greatest`` would not)."""
    out = col
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(col.isNull(), F.lit(None)).otherwise(out)


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b`` as DOUBLE, NULL when ``b`` is 0 or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), NULL when any argument is NULL or outside its domain."""
    valid = x.isNotNull() & a.isNotNull() & b.isNotNull() & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    val = F.call_function(
        "reflect", F.lit(_BETA), F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"),
    ).cast("double")
    return F.when(valid, val)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    t2 = t.cast("double") * t.cast("double")
    x = F.try_divide(df.cast("double"), df.cast("double") + t2)
    return F.when(t.isNotNull() & (df > 0) & ~F.isnan(t), regularized_beta(x, df / 2.0, F.lit(0.5)))


def t_critical(p: float, df: Column) -> Column:
    """The value that Student's t with ``df`` degrees of freedom exceeds with probability ``p`` < 0.5.

    Found by halving an interval of t / (1 + t), for one result row at a time.
    """
    value = lambda part: part / (1.0 - part)

    def halve(state: Column, _: Column) -> Column:
        middle = (state["low"] + state["high"]) / 2.0
        above = t_two_sided_p(value(middle), df) > 2 * p
        return F.struct(F.when(above, middle).otherwise(state["low"]).alias("low"), F.when(above, state["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    return F.when(df > 0, F.aggregate(F.sequence(F.lit(1), F.lit(52)), start, halve, lambda state: value(state["low"])))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail probability P(F > f) of Fisher's F with (d1, d2) degrees of freedom."""
    x = F.try_divide(d2.cast("double"), d2.cast("double") + d1.cast("double") * f.cast("double"))
    return F.when(f.isNotNull() & (d1 > 0) & (d2 > 0) & (f >= 0), regularized_beta(x, d2 / 2.0, d1 / 2.0))


def normal_cdf(x: Column, mean: Column | float = 0.0, std: Column | float = 1.0) -> Column:
    """Φ((x - mean) / std) through erfc, accurate in both tails."""
    mean = mean if isinstance(mean, Column) else F.lit(float(mean))
    std = std if isinstance(std, Column) else F.lit(float(std))
    z = F.try_divide(x.cast("double") - mean, std)
    arg = -z / math.sqrt(2.0)
    erfc = F.call_function("reflect", F.lit(_ERF), F.lit("erfc"), arg).cast("double")
    return F.when(z.isNotNull(), 0.5 * erfc)


def normal_pdf(x: Column, mean: Column | float = 0.0, std: Column | float = 1.0) -> Column:
    mean = mean if isinstance(mean, Column) else F.lit(float(mean))
    std = std if isinstance(std, Column) else F.lit(float(std))
    z = F.try_divide(x.cast("double") - mean, std)
    return F.exp(-0.5 * z * z) / (std * math.sqrt(2.0 * math.pi))


# Coefficients of Wichura's algorithm AS241 (PPND16) for the normal quantile,
# Applied Statistics 37 (1988): central region a/b, intermediate tail c/d, far tail e/f.
AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
            1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
            3.3430575583588128105e4, 2.5090809287301226727e3]
AS241_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
            5.2264952788528545610e3]
AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
            3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
            2.27238449892691845833e-2, 7.74545014278341407640e-4]
AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
            1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
            1.05075007164441684324e-9]
AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
            2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
            2.71155556874348757815e-5, 2.01033439929228813265e-7]
AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
            7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
            2.04426310338993978564e-15]


def _poly(coefs: list[float], r: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * r + F.lit(c)
    return out


def normal_ppf(p: Column) -> Column:
    """Standard normal quantile Φ⁻¹(p) for 0 < p < 1; NULL outside."""
    p = p.cast("double")
    q = p - 0.5
    r_c = F.lit(0.180625) - q * q
    central = q * _poly(AS241_A, r_c) / _poly(AS241_B, r_c)
    tail_p = F.when(q < 0, p).otherwise(1.0 - p)
    r = F.sqrt(-F.log(tail_p))
    mid = _poly(AS241_C, r - 1.6) / _poly(AS241_D, r - 1.6)
    far = _poly(AS241_E, r - 5.0) / _poly(AS241_F, r - 5.0)
    tail = F.when(r <= 5.0, mid).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    val = F.when(F.abs(q) <= 0.425, central).otherwise(tail)
    return F.when((p > 0) & (p < 1), val)


def normal_critical(alpha: float, sides: int = 2) -> float:
    """Critical value Φ⁻¹(1 - alpha / sides) as a plain number (a plan constant)."""
    from statistics import NormalDist

    return NormalDist().inv_cdf(1.0 - alpha / sides)
