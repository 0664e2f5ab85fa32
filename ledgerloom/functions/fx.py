"""Exchange rates: quotes to rates, complete quote days, as-of rates, conversion.

A rate is units of a currency per 1 EUR, so converting to EUR divides.
The rate tables are sized by the calendar (days x currencies), never by the
statement volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import FX_PAIRS


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """Ticker closes to (rate_date, currency, rate); adds EUR = 1.0 on every quote day.

    Keeps tickers whose upper-cased text has 6 or more characters and starts
    with EUR; the currency is characters 4 to 6.  Null and NaN closes are
    dropped.
    """
    t = F.upper(F.col("ticker"))
    pairs = quotes.where(
        (F.length(t) >= 6) & t.startswith("EUR") & F.col("close").isNotNull() & ~F.isnan("close")
    ).select(
        F.col("quote_date").alias("rate_date"),
        F.substring(t, 4, 3).alias("currency"),
        F.col("close").alias("rate"),
    )
    eur = quotes.select(F.col("quote_date").alias("rate_date")).distinct().select(
        "rate_date", F.lit("EUR").alias("currency"), F.lit(1.0).alias("rate")
    )
    return pairs.unionByName(eur)


def snapshot_check(quotes: DataFrame, pairs: tuple[str, ...] = FX_PAIRS) -> DataFrame:
    """Per quote day: how many requested pairs have a valid close, and whether all do."""
    valid = F.col("ticker").isin(*pairs) & F.col("close").isNotNull() & ~F.isnan("close")
    return quotes.groupBy("quote_date").agg(
        F.count_distinct(F.when(valid, F.col("ticker"))).cast("int").alias("valid_pairs")
    ).withColumn("usable", F.col("valid_pairs") == len(pairs))


def pair_currencies(pairs: tuple[str, ...] = FX_PAIRS) -> list[str]:
    return [p.upper()[3:6] for p in pairs]


def rates_asof(rates: DataFrame, wanted: DataFrame, currencies: list[str] | None = None) -> DataFrame:
    """As-of rates: each wanted date and currency takes that date's rate, else the nearest one.

    ``rates`` has (rate_date, currency, rate); ``wanted`` has ``rate_date``.
    NaN and null rates are ignored.  When the nearest earlier and later
    dates are equally far, the later one wins.  The search is a window per
    currency over the union of wanted and quoted dates.
    Output: (rate_date, currency, rate, source_date).
    """
    have = rates.where(F.col("rate").isNotNull() & ~F.isnan("rate")).groupBy("currency", "rate_date").agg(
        F.max("rate").alias("rate")
    )
    if currencies is None:
        currencies = sorted(r[0] for r in have.select("currency").distinct().collect())
    want = (
        wanted.select("rate_date").where(F.col("rate_date").isNotNull()).distinct()
        .withColumn("currency", F.explode(F.array(*[F.lit(c) for c in currencies])))
    )
    quote = F.struct(F.col("rate_date").alias("d"), F.col("rate").alias("r"))
    events = have.select("currency", "rate_date", quote.alias("q"), F.lit(0).alias("is_want")).unionByName(
        want.select("currency", "rate_date", F.lit(None).cast("struct<d:date,r:double>").alias("q"), F.lit(1).alias("is_want"))
    )
    order = Window.partitionBy("currency").orderBy("rate_date", "is_want")
    prev = F.last("q", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = F.first("q", ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = events.select("currency", "rate_date", "is_want", prev.alias("p"), nxt.alias("n")).where("is_want = 1")
    d = F.col("rate_date")
    chosen = (
        F.when(F.col("p.d") == d, F.col("p"))
        .when(F.col("p").isNull(), F.col("n"))
        .when(F.col("n").isNull(), F.col("p"))
        .when(F.datediff(d, F.col("p.d")) < F.datediff(F.col("n.d"), d), F.col("p"))
        .otherwise(F.col("n"))
    )
    return found.select(
        "rate_date", "currency", chosen.alias("c")
    ).where(F.col("c").isNotNull()).select("rate_date", "currency", F.col("c.r").alias("rate"), F.col("c.d").alias("source_date"))


def daily_rates(quotes: DataFrame, wanted: DataFrame, pairs: tuple[str, ...] = FX_PAIRS) -> DataFrame:
    """A full set of EUR rates for each wanted date, from the nearest complete quote day.

    A day is complete when every requested pair has a valid close.  Each
    wanted date takes the complete day equal to it, else the nearest one
    (ties to the later day).  Dates with no complete day at all are absent.
    Output: (rate_date, currency, rate, source_date) for the pair currencies and EUR.
    """
    currencies = pair_currencies(pairs) + ["EUR"]
    complete = snapshot_check(quotes, pairs).where("usable").select(F.col("quote_date").alias("rate_date"))
    tickers = quotes.where(F.col("ticker").isin(*pairs)).join(
        complete, quotes["quote_date"] == complete["rate_date"], "left_semi"
    )
    day_rates = normalize_quotes(tickers).where(F.col("currency").isin(*currencies))
    return rates_asof(day_rates, wanted, currencies)


def rate_maps(rates: DataFrame) -> DataFrame:
    """One row per date with a map from currency code to rate."""
    one = rates.groupBy("rate_date", "currency").agg(F.max("rate").alias("rate"))
    return one.groupBy("rate_date").agg(
        F.map_from_entries(F.collect_list(F.struct("currency", "rate"))).alias("rates")
    )


def convert(amount: str, currency: str, rates_col: str = "rates") -> tuple[Column, Column]:
    """Expressions (amount_eur, fx_rate) given a per-row map of that date's rates.

    A null or empty currency is EUR; codes are upper-cased, not trimmed; EUR
    passes through.  A null amount, or a missing or zero rate, gives null.
    The reported rate is looked up on the raw code; a missing or zero rate
    reports 1.0.
    """
    cur = F.col(currency)
    amt = F.col(amount)
    m = F.col(rates_col)
    is_eur = cur.isNull() | (cur == "") | (F.upper(cur) == "EUR")
    rate_u = F.when(cur.isNotNull(), F.try_element_at(m, F.upper(cur)))
    amount_eur = F.when(is_eur, amt).otherwise(F.try_divide(amt, F.when(rate_u != 0, rate_u)))
    rate_raw = F.when(cur.isNotNull(), F.try_element_at(m, cur))
    fx_rate = F.coalesce(F.when(rate_raw != 0, rate_raw), F.lit(1.0))
    return amount_eur, fx_rate


def to_eur(value: Column | str, currency: str, rates_col: str = "rates") -> Column:
    """``fx(x)`` of the collateral layouts: value divided by the rate of ``currency``.

    EUR, null or empty currency leaves the value unchanged; a missing or
    zero rate gives null.
    """
    v = value if isinstance(value, Column) else F.col(value)
    cur = F.col(currency)
    m = F.col(rates_col)
    is_eur = cur.isNull() | (cur == "") | (F.upper(cur) == "EUR")
    rate_u = F.when(cur.isNotNull(), F.try_element_at(m, F.upper(cur)))
    return F.when(is_eur, v).otherwise(F.try_divide(v, F.when(rate_u != 0, rate_u)))


def convert_rows(rows: DataFrame, quotes: DataFrame, date: str = "date", currency: str = "currency",
                 amount: str = "amount_ccy") -> DataFrame:
    """Convert every row at the daily rates of its own date; adds amount_eur and fx_rate.

    The rate table holds one map per distinct date (calendar-sized), so the
    join to the rows is a broadcast hash join.
    """
    wanted = rows.select(F.col(date).alias("rate_date")).distinct()
    maps = F.broadcast(rate_maps(daily_rates(quotes, wanted)))
    joined = rows.join(maps, rows[date] == maps["rate_date"], "left").drop("rate_date")
    amount_eur, fx_rate = convert(amount, currency)
    return joined.withColumns({"amount_eur": amount_eur, "fx_rate": fx_rate}).drop("rates")
