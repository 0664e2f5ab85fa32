"""Calendars, date text and time windows as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Step of each calendar frequency, in days or in months.
FREQUENCY_STEPS = {
    "day": ("days", 1),
    "week": ("days", 7),
    "month": ("months", 1),
    "quarter": ("months", 3),
    "year": ("months", 12),
}


def as_date_literal(value: str | dt.date | None) -> Column:
    """A date literal; text may use ``-`` or ``/`` between the parts."""
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(str(value).strip().replace("/", "-")))


def is_weekday(c: Column) -> Column:
    """Monday to Friday (Spark's ``weekday`` counts Monday as 0)."""
    return F.weekday(c) < 5


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant (the session runs in UTC)."""
    return F.to_date(ts)


def weekday_sequence(start: Column, end: Column) -> Column:
    """Array of the weekdays from ``start`` to ``end`` inclusive; empty when reversed."""
    days = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    return F.filter(days, lambda d: is_weekday(d))


def expand_calendar(ranges: DataFrame, start: str = "start", end: str = "end", frequency: str = "frequency") -> DataFrame:
    """Explode ranges into dates at their frequency, dropping weekend dates.

    Dates are ``start + k * step`` up to ``end`` inclusive (months are added
    to the start date, not chained).  Weekend dates are dropped, not rolled.
    A reversed range or an unknown frequency gives nothing.
    """
    s, e, f = F.col(start), F.col(end), F.lower(F.trim(F.col(frequency)))
    day_steps = F.coalesce(*[F.when(f == k, F.lit(n)) for k, (u, n) in FREQUENCY_STEPS.items() if u == "days"])
    month_steps = F.coalesce(*[F.when(f == k, F.lit(n)) for k, (u, n) in FREQUENCY_STEPS.items() if u == "months"])
    n_days = F.datediff(e, s)
    by_days = F.transform(F.sequence(F.lit(0), F.floor(n_days / day_steps).cast("int")), lambda k: F.date_add(s, k * day_steps))
    # A month end may be clipped (30 January to 28 February), so one more step is tried and the end decides.
    n_months = F.floor(F.months_between(e, s)).cast("int")
    by_months = F.filter(
        F.transform(F.sequence(F.lit(0), F.floor(n_months / month_steps).cast("int") + 1), lambda k: F.add_months(s, k * month_steps)),
        lambda d: d <= e,
    )
    dates = (
        F.when(s.isNull() | e.isNull() | (s > e), F.array().cast("array<date>"))
        .when(day_steps.isNotNull(), by_days)
        .when(month_steps.isNotNull(), by_months)
        .otherwise(F.array().cast("array<date>"))
    )
    return (
        ranges.select("*", F.explode(F.filter(dates, lambda d: is_weekday(d))).alias("date"))
    )


def normalize_date_text(raw: Column, layout: str, today: Column) -> tuple[Column, Column, Column]:
    """Read date text in ``layout``, else ISO; null or empty means ``today``.

    Returns (date, rendered text, error flag).
    """
    s = F.trim(raw)
    blank = s.isNull() | (s == "")
    parsed = F.coalesce(F.try_to_date(s, layout), F.try_to_date(s, "yyyy-MM-dd"))
    date = F.when(blank, today).otherwise(parsed)
    error = ~blank & parsed.isNull()
    return date, F.date_format(date, layout), error


def chunk_windows(start: Column, end: Column, days: int = 7) -> Column:
    """Array of (window_start, window_end) structs cutting a range into ``days``-day windows.

    Reversed bounds are swapped; windows run from 00:00:00 to 23:59:59.999
    and the last one is clipped to the range end.
    """
    lo, hi = F.least(start, end), F.greatest(start, end)
    n = F.floor(F.datediff(hi, lo) / days).cast("int")
    return F.transform(
        F.sequence(F.lit(0), n),
        lambda k: F.struct(
            F.to_timestamp(F.date_add(lo, k * days)).alias("window_start"),
            (
                F.to_timestamp(F.least(F.date_add(lo, k * days + (days - 1)), hi))
                + F.expr("INTERVAL '23:59:59.999' HOUR TO SECOND")
            ).alias("window_end"),
        ),
    )
