"""Rates: quotes to rates, complete days, as-of lookup and conversion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions import fx

D = dt.date


def _maps(spark, rates):
    df = spark.createDataFrame(rates, "rate_date date, currency string, rate double")
    return fx.rate_maps(df)


def test_convert_cases(spark):
    maps = _maps(spark, [(D(2024, 1, 2), c, r) for c, r in [("EUR", 1.0), ("USD", 1.25), ("CHF", 0.5), ("JPY", 0.0)]])
    rows = spark.createDataFrame(
        [(1, "USD", 100.0), (2, "usd", 100.0), (3, "EUR", 100.0), (4, None, 100.0), (5, "SEK", 100.0),
         (6, "JPY", 100.0), (7, "USD", None), (8, "", 100.0), (9, " EUR", 100.0)],
        "row_id int, currency string, amount_ccy double",
    ).withColumn("date", F.lit(D(2024, 1, 2)))
    j = rows.join(maps, rows["date"] == maps["rate_date"], "left")
    eur, rate = fx.convert("amount_ccy", "currency")
    got = {r["row_id"]: (r["e"], r["r"]) for r in j.select("row_id", eur.alias("e"), rate.alias("r")).collect()}
    assert got == {
        1: (80.0, 1.25), 2: (80.0, 1.0), 3: (100.0, 1.0), 4: (100.0, 1.0), 5: (None, 1.0),
        6: (None, 1.0), 7: (None, 1.25), 8: (100.0, 1.0), 9: (None, 1.0),
    }


def test_normalize_quotes(spark):
    q = spark.createDataFrame(
        [(D(2024, 1, 2), "EURUSD=X", 1.1), (D(2024, 1, 2), "EURCHF=X", 0.95), (D(2024, 1, 2), "EUR=X", 0.9),
         (D(2024, 1, 2), "USDJPY=X", 150.0), (D(2024, 1, 2), "eurnok=x", 11.0), (D(2024, 1, 2), "EURGBP=X", float("nan"))],
        "quote_date date, ticker string, close double",
    )
    got = sorted((r["currency"], r["rate"]) for r in fx.normalize_quotes(q).collect())
    assert got == [("CHF", 0.95), ("EUR", 1.0), ("NOK", 11.0), ("USD", 1.1)]


def test_asof_exact_nearest_and_tie_to_later(spark):
    rates = spark.createDataFrame(
        [(D(2024, 1, 1), "USD", 1.0), (D(2024, 1, 5), "USD", 5.0), (D(2024, 1, 3), "USD", float("nan"))],
        "rate_date date, currency string, rate double",
    )
    wanted = spark.createDataFrame([(D(2024, 1, d),) for d in (1, 2, 3, 4, 9)], "rate_date date")
    got = {r["rate_date"].day: (r["rate"], r["source_date"].day) for r in fx.rates_asof(rates, wanted).collect()}
    assert got == {1: (1.0, 1), 2: (1.0, 1), 3: (5.0, 5), 4: (5.0, 5), 9: (5.0, 5)}


def test_daily_rates_use_complete_days_only(spark):
    pairs = ["EURUSD=X", "EURCHF=X", "EURGBP=X", "EURJPY=X", "EURAUD=X"]
    rows = [(D(2024, 1, 2), p, 1.0 + i) for i, p in enumerate(pairs)]
    rows += [(D(2024, 1, 3), p, 2.0) for p in pairs[:4]]  # one pair missing: incomplete day
    q = spark.createDataFrame(rows, "quote_date date, ticker string, close double")
    wanted = spark.createDataFrame([(D(2024, 1, 3),)], "rate_date date")
    got = {r["currency"]: (r["rate"], r["source_date"]) for r in fx.daily_rates(q, wanted).collect()}
    assert set(got) == {"USD", "CHF", "GBP", "JPY", "AUD", "EUR"}
    assert all(src == D(2024, 1, 2) for _, src in got.values())
    assert got["USD"][0] == 1.0 and got["EUR"][0] == 1.0


def test_snapshot_check(spark):
    q = spark.createDataFrame(
        [(D(2024, 1, 2), "EURUSD=X", 1.1), (D(2024, 1, 2), "EURCHF=X", None), (D(2024, 1, 2), "EURGBP=X", float("nan"))],
        "quote_date date, ticker string, close double",
    )
    r = fx.snapshot_check(q).collect()[0]
    assert (r["valid_pairs"], r["usable"]) == (1, False)
