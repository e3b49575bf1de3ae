"""Date and time expressions for naive (zone-less) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-day-year text with an hour and minute, e.g. "7/4/2021 9:05".
_MDY_HM = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
# Month-day-year text, e.g. "7/4/2021".
_MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def parse_mdy_hm(col: Column) -> Column:
    """``M/d/yyyy H:mm`` text to TIMESTAMP_NTZ; NULL when it does not parse.

    Built from the regex fields and ``try_make_timestamp_ntz`` so no session
    time zone is involved and a bad value never fails the job.
    """
    parts = [F.regexp_extract(col, _MDY_HM, i) for i in range(1, 6)]
    ok = col.rlike(_MDY_HM)
    ts = F.try_make_timestamp_ntz(
        parts[2].cast("int"), parts[0].cast("int"), parts[1].cast("int"),
        parts[3].cast("int"), parts[4].cast("int"), F.lit(0).cast("decimal(16,6)"),
    )
    return F.when(ok, ts)


def parse_mdy(col: Column) -> Column:
    """``M/d/yyyy`` text (unpadded or padded) to DATE; NULL when it does not parse."""
    parts = [F.regexp_extract(col, _MDY, i) for i in range(1, 4)]
    ok = col.rlike(_MDY)
    return F.when(ok, F.try_to_date(F.concat_ws("-", parts[2], F.lpad(parts[0], 2, "0"), F.lpad(parts[1], 2, "0")), "yyyy-MM-dd"))


def parse_datetime(col: Column, fmt: str) -> Column:
    """Text to timestamp with a Spark pattern (e.g. ``M/d/yyyy``); NULL on failure."""
    return F.try_to_timestamp(col, F.lit(fmt))


def parse_time(col: Column) -> Column:
    """``HH:MM`` text to seconds since midnight; NULL when malformed."""
    m = F.regexp_extract(col, r"^(\d{1,2}):(\d{2})$", 1)
    s = F.regexp_extract(col, r"^(\d{1,2}):(\d{2})$", 2)
    secs = m.cast("int") * 3600 + s.cast("int") * 60
    return F.when(col.rlike(r"^(\d{1,2}):(\d{2})$") & (m.cast("int") < 24) & (s.cast("int") < 60), secs)


def month_start(col: Column) -> Column:
    """First day of the month as a DATE."""
    return F.trunc(F.to_date(col), "month")


def year_start(col: Column) -> Column:
    return F.trunc(F.to_date(col), "year")


def date_truncate(col: Column, unit: str) -> Column:
    """Day, month or year start as a DATE (never a zoned timestamp)."""
    if unit == "day":
        return F.to_date(col)
    if unit in ("month", "year", "quarter", "week"):
        return F.trunc(F.to_date(col), unit)
    raise ValueError(f"unknown unit {unit!r}")


def elapsed_days(end: Column, start: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    Times without a zone are subtracted as they stand, whatever the session's zone.
    """
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def seconds_of_day(col: Column) -> Column:
    return F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)


def calendar_age(end: Column, start: Column) -> Column:
    """Database-style AGE(end, start) as ``struct(months, days, seconds)``.

    Fields are subtracted one by one: years and months into months, then days,
    then time of day. A negative time borrows a day; a negative day count borrows
    the length of the earlier date's month (2005-01-31 to 2005-03-01 is 1 month
    1 day). When ``end`` precedes ``start`` every field is the negation of the
    age from ``end`` to ``start``.
    """
    flipped = end < start
    late = F.when(flipped, start).otherwise(end)
    early = F.when(flipped, end).otherwise(start)
    months = (F.year(late) - F.year(early)) * 12 + (F.month(late) - F.month(early))
    days = F.dayofmonth(late) - F.dayofmonth(early)
    secs = (seconds_of_day(late) - seconds_of_day(early)).cast("bigint")
    borrow_day = secs < 0
    secs = F.when(borrow_day, secs + 86400).otherwise(secs)
    days = F.when(borrow_day, days - 1).otherwise(days)
    early_month_len = F.dayofmonth(F.last_day(F.to_date(early)))
    borrow_month = days < 0
    days = F.when(borrow_month, days + early_month_len).otherwise(days)
    months = F.when(borrow_month, months - 1).otherwise(months)
    sign = F.when(flipped, F.lit(-1)).otherwise(F.lit(1))
    return F.struct(
        (months * sign).cast("int").alias("months"),
        (days * sign).cast("int").alias("days"),
        (secs * sign).cast("bigint").alias("seconds"),
    )


def weekday_name(col: Column) -> Column:
    """Full English weekday name (Monday .. Sunday)."""
    return F.date_format(col, "EEEE")


def month_name(col: Column, names: list[str] | None = None) -> Column:
    """English month name, or a custom list of twelve names."""
    if names is None:
        return F.date_format(col, "MMMM")
    if len(names) != 12:
        raise ValueError("need twelve month names")
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(col))


def day_or_night(col: Column, day_start: int = 6, night_start: int = 18) -> Column:
    """'Day' when ``day_start <= hour < night_start``, else 'Night'."""
    h = F.hour(col)
    return F.when((h >= day_start) & (h < night_start), F.lit("Day")).otherwise(F.lit("Night"))


# Parts of the day by starting hour, with Indonesian labels: Pagi (morning) from
# 05, Siang (midday) from 12, Sore (afternoon) from 15, Malam (evening) from 18;
# the evening band wraps past midnight to 05.
DAY_PART_BANDS = [(5, "Pagi"), (12, "Siang"), (15, "Sore"), (18, "Malam")]


def day_part(col: Column, bands: list[tuple[int, str]] = DAY_PART_BANDS) -> Column:
    """Label by hour with ordered starting hours; the last band wraps midnight."""
    h = F.hour(col)
    starts = [b[0] for b in bands]
    expr = F.lit(bands[-1][1])
    for (start, label), end in reversed(list(zip(bands, starts[1:] + [None]))):
        if end is None:
            continue
        expr = F.when((h >= start) & (h < end), F.lit(label)).otherwise(expr)
    return expr


def filter_recent(col: Column, months: int, as_of: Column | None = None) -> Column:
    """Predicate: ``col`` is at most ``months`` months before ``as_of`` (default today), or later."""
    ref = as_of if as_of is not None else F.current_date()
    return col >= F.add_months(ref, -months)


def date_shift(col: Column, months: int = 0, days: int = 0) -> Column:
    out = col
    if months:
        out = F.add_months(out, months)
    if days:
        out = F.date_add(out, days)
    return out
