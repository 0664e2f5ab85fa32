"""Reports over the ledgers, the statement files and the mail.

Every report is an aggregation keyed by its output key (partial
aggregation before the shuffle); rankings use windows partitioned by a
(date, fund) pair, whose groups hold one row per bank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.functions.dates import utc_day
from ledgerloom.functions.fx import to_eur


def covered_weeks(cash: DataFrame, collateral: DataFrame, funds: DataFrame) -> DataFrame:
    """Rows of both ledgers for each of the ``funds`` and week (from Monday) in which it has both kinds."""
    rows = cash.withColumn("kind", F.lit(config.CASH)).unionByName(
        collateral.withColumn("kind", F.lit(config.COLLATERAL)), allowMissingColumns=True)
    rows = rows.withColumn("week_start", F.date_trunc("week", "date").cast("date")).join(funds, "fund", "left_semi")
    both = rows.groupBy("fund", "week_start").agg((F.min("kind") < F.max("kind")).alias("both")).where("both")
    columns = [c for c in rows.columns if c not in ("week_start", "kind", "fund")]
    return rows.join(both, ["fund", "week_start"], "left_semi").select("week_start", "kind", "fund", *columns)


def reconcile(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows and EUR totals of two cash ledgers per (date, fund, bank), and new minus old.

    Amounts that are null or NaN are left out of the totals.
    """
    key = ["date", "fund", "bank"]
    total = F.sum(F.when(~F.isnan("amount_eur"), F.col("amount_eur")))
    side = lambda rows, name: rows.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias(f"{name}_rows"), total.alias(f"{name}_eur"))
    zero = F.lit(0.0)
    difference = F.when(F.coalesce("old_eur", "new_eur").isNotNull(), F.coalesce("new_eur", zero) - F.coalesce("old_eur", zero))
    return side(old, "old").join(side(new, "new"), key, "full").select(
        *key, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("old_rows", "new_rows")], "old_eur", "new_eur",
        difference.alias("difference"))


def collateral_by_currency(rows: DataFrame, measures: list[str]) -> DataFrame:
    """EUR sums of ``measures`` per (date, fund, bank, currency).

    Rows marked ``in_currency`` are converted at their ``rates``; the others are in EUR, whatever their currency says.
    """
    eur = rows.withColumns({m: F.when(F.col("in_currency"), to_eur(m, "currency")).otherwise(F.col(m)) for m in measures})
    return eur.groupBy("date", "fund", "bank", "currency").agg(
        *[F.sum(m).alias(m) for m in measures], F.count(F.lit(1)).alias("rows"), F.count_if(F.col("total").isNull()).alias("missing_eur"))


def cash_by_currency_daily(cash: DataFrame) -> DataFrame:
    """Per (date, fund, bank, currency): EUR total, rows and rows without an EUR amount."""
    return cash.groupBy("date", "fund", "bank", "currency").agg(
        F.sum("amount_eur").alias("amount_eur"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("amount_eur").isNull()).alias("missing_eur"),
    )


def margin_deficit_report(collateral: DataFrame) -> DataFrame:
    """Fund-bank-days with a net deficit, ranked within the date (1 = largest deficit)."""
    sums = collateral.groupBy("date", "fund", "bank").agg(F.sum("net_excess").alias("net_excess"))
    deficits = sums.where(F.col("net_excess") < 0)
    w = Window.partitionBy("date").orderBy(F.col("net_excess").asc())
    return deficits.withColumn("rank", F.dense_rank().over(w).cast("int"))


def collateral_day_change(collateral: DataFrame) -> DataFrame:
    """Each fund and bank's daily total and requirement against its previous ledger day."""
    daily = collateral.groupBy("fund", "bank", "date").agg(
        F.sum("total").alias("total"), F.sum("requirement").alias("requirement")
    )
    w = Window.partitionBy("fund", "bank").orderBy("date")
    prev = F.lag(F.struct("date", "total", "requirement")).over(w)
    return daily.withColumn("__p", prev).select(
        "fund", "bank", "date", "total", "requirement",
        F.col("__p.date").alias("prev_date"),
        (F.col("total") - F.col("__p.total")).alias("total_change"),
        (F.col("requirement") - F.col("__p.requirement")).alias("requirement_change"),
    )


def fund_bank_concentration(collateral: DataFrame, top: int = 3) -> DataFrame:
    """The three banks holding the most collateral per (date, fund), with their share."""
    sums = collateral.groupBy("date", "fund", "bank").agg(F.sum("total").alias("total"))
    group = Window.partitionBy("date", "fund")
    ranked = sums.withColumn("__all", F.sum("total").over(group)).withColumn(
        "rank", F.row_number().over(group.orderBy(F.col("total").desc_nulls_last(), F.col("bank").asc())).cast("int")
    )
    return ranked.where(F.col("rank") <= top).select(
        "date", "fund", "bank", "total",
        F.try_divide(F.col("total"), F.when(F.col("__all") != 0, F.col("__all"))).alias("share"), "rank",
    )


def requirement_quantiles(collateral: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of requirement per bank (rank error at most 1/accuracy), exact row count."""
    valid = collateral.where(F.col("requirement").isNotNull() & ~F.isnan("requirement"))
    q = F.percentile_approx("requirement", [0.25, 0.5, 0.75], accuracy)
    return valid.groupBy("bank").agg(q.alias("__q"), F.count(F.lit(1)).alias("rows")).select(
        "bank", F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"), "rows"
    )


def distinct_senders(normalized: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per (mailbox, UTC day): estimated distinct non-empty senders (HyperLogLog++), exact messages."""
    day = utc_day(F.col("received_at"))
    sender = F.when(F.col("sender_email") != "", F.col("sender_email"))
    return normalized.groupBy("mailbox", day.alias("day")).agg(
        F.approx_count_distinct(sender, rsd).alias("senders"), F.count(F.lit(1)).alias("messages")
    )


def unmatched_mail(routed: DataFrame) -> DataFrame:
    """Unmatched messages per (UTC day, sender domain), with the smallest subject as a sample."""
    one = routed.dropDuplicates(["mailbox", "message_id"]).where(F.col("counterparty") == config.UNMATCHED)
    return one.groupBy(utc_day(F.col("received_at")).alias("day"), "sender_domain").agg(
        F.count(F.lit(1)).alias("messages"), F.min("subject_norm").alias("sample_subject")
    )


def duplicate_payloads(extracted: DataFrame) -> DataFrame:
    """File attachment payloads held by two or more records, keyed by their SHA-256."""
    files = extracted.where((F.col("attachment_kind") == "file") & F.col("content").isNotNull())
    digest = F.sha2(F.col("content"), 256)
    return files.groupBy(digest.alias("content_sha256")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("mailbox", "message_id").alias("messages"),
        F.min("attachment_id").alias("first_attachment_id"),
    ).where(F.col("copies") >= 2)


def late_statements(resolved: DataFrame, files: DataFrame) -> DataFrame:
    """Chosen statement files received after the day following their statement date."""
    j = resolved.join(files.select("file_id", "received_at"), "file_id", "inner")
    cutoff = F.to_timestamp(F.date_add(F.col("date"), 2))
    return j.where(F.col("received_at") > cutoff).select(
        "date", "fund_code", "bank_code", "kind", "file_id", "received_at",
        F.datediff(utc_day(F.col("received_at")), F.col("date")).cast("int").alias("lag_days"),
    )


def content_digests(sheet_rows: DataFrame, csv_bodies: DataFrame, page_texts: DataFrame) -> DataFrame:
    """Per file: a digest of its whole ordered content (cells with positions, body, or page texts).

    Each row hashes together with its position, and the per-file sums of
    the hash halves combine without gathering the file's rows in one task.
    """
    def per_file(df: DataFrame, cols: list) -> DataFrame:
        h = F.xxhash64(*cols)
        lo = h.bitwiseAND(F.lit(0xFFFFFFFF))
        hi = F.shiftrightunsigned(h, 32)
        return df.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum(lo).alias("lo"), F.sum(hi).alias("hi")
        )

    sheets = per_file(sheet_rows, [F.coalesce("page_no", F.lit(-1)), F.coalesce("table_no", F.lit(-1)), F.col("row_no"),
                                   # Hashes skip nulls, so a null cell is marked to keep its place.
                                   F.transform("cells", lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("")))])
    bodies = per_file(csv_bodies, [F.col("body")])
    texts = per_file(page_texts.dropDuplicates(["file_id", "page_no"]), [F.col("page_no"), F.col("text")])
    return sheets.unionByName(bodies).unionByName(texts).groupBy("file_id").agg(
        F.sum("n").alias("n"), F.sum("lo").alias("lo"), F.sum("hi").alias("hi")
    ).select("file_id", F.concat_ws(":", "n", "lo", "hi").alias("digest"))


def restatements(files: DataFrame, digests: DataFrame) -> DataFrame:
    """(bank_code, filename) sent more than once, and whether the copies' contents differ."""
    j = files.join(digests, "file_id", "left").withColumn("digest", F.coalesce("digest", F.lit("")))
    return j.groupBy("bank_code", "filename").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        (F.count_distinct("digest") > 1).alias("restated"),
    ).where(F.col("copies") > 1)
