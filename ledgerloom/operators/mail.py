"""Mail: message pages to rows, attachments to payloads, and routing to banks.

Routing rules are configuration (one row per bank), so they are collected
to the driver and compiled into one ordered ``CASE`` chain that every
message row evaluates in place: no join or shuffle over the mail.  The one
per-message fact that needs the attachment table (does a rule's filename
appear among the message's attachments?) is a partial aggregation keyed by
message.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import config
from ledgerloom.functions.amounts import collapse_spaces, strip
from ledgerloom.functions.dates import utc_day

MESSAGE_COLUMNS = ["export_id", "page_no", "mailbox", "message_id", "subject", "sender", "received_at", "has_attachments"]
MESSAGE_KEY = ["mailbox", "message_id"]
ATTACHMENT_KEY = ["mailbox", "message_id", "attachment_id"]

# Text values of an attachment flag that count as true.
TRUE_FLAGS = ("true", "1", "yes", "y")

# Well-formed base64 text: whole 4-character groups, padding only at the end.
BASE64_TEXT = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

# Characters Python's ``re.escape`` escapes; the same escaping is valid in Java.
_ESCAPED = r"([()\[\]{}?*+\-|^$\\.&~# \t\n\r\x0B\f])"


# --------------------------------------------------------------------- scans

def scan_messages(pages: DataFrame, place: str | None = None) -> DataFrame:
    """One row per message element of every exported page (repeats kept), with its place in the page in the column ``place``."""
    m = F.col("m")
    return pages.select("export_id", "page_no", "mailbox", F.posexplode("value").alias("at", "m")).select(
        "export_id",
        "page_no",
        "mailbox",
        m["id"].alias("message_id"),
        m["subject"].alias("subject"),
        m["from"]["emailAddress"]["address"].alias("sender"),
        F.try_to_timestamp(m["receivedDateTime"]).alias("received_at"),
        m["hasAttachments"].alias("has_attachments"),
        *([F.col("at").alias(place)] if place else []),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (mailbox, message_id), taken from the earliest export; null ids dropped."""
    cols = [c for c in messages.columns if c not in MESSAGE_KEY]
    first = F.min_by(F.struct(*cols), F.struct("export_id", "page_no"))
    return (
        messages.where(F.col("message_id").isNotNull())
        .groupBy(*MESSAGE_KEY)
        .agg(first.alias("m"))
        .select(*MESSAGE_KEY, *[F.col("m")[c].alias(c) for c in cols])
        .select(*messages.columns)
    )


def attachment_kind(odata_type: Column) -> Column:
    """file, item, reference or unknown, from the suffix of the lower-cased type."""
    suffix = F.regexp_extract(F.lower(odata_type), r"([^.]*)$", 1)
    return (
        F.when(suffix == "fileattachment", "file")
        .when(suffix == "itemattachment", "item")
        .when(suffix == "referenceattachment", "reference")
        .otherwise("unknown")
    )


def extract_attachments(attachments: DataFrame) -> DataFrame:
    """Name and decode each distinct attachment record.

    file: first non-empty of name, content type, ``attachment-<id>``, with
    the base64 payload decoded (null when absent or invalid); item: name or
    ``embedded-<id>.json`` with the item JSON as UTF-8; reference:
    ``reference-<id>.txt`` with the source URL (else content location) as
    UTF-8; anything else: ``unknown-<id>.json`` and no payload.
    """
    a = attachments.dropDuplicates(ATTACHMENT_KEY)
    kind = attachment_kind(F.col("odata_type"))
    aid = F.col("attachment_id")
    name = F.nullif(F.col("name"), F.lit(""))
    ctype = F.nullif(F.col("content_type"), F.lit(""))
    filename = (
        F.when(kind == "file", F.coalesce(name, ctype, F.concat(F.lit("attachment-"), aid)))
        .when(kind == "item", F.coalesce(name, F.concat(F.lit("embedded-"), aid, F.lit(".json"))))
        .when(kind == "reference", F.concat(F.lit("reference-"), aid, F.lit(".txt")))
        .otherwise(F.concat(F.lit("unknown-"), aid, F.lit(".json")))
    )
    b64 = F.regexp_replace(F.col("content_bytes"), r"\s+", "")
    content = (
        F.when((kind == "file") & b64.rlike(BASE64_TEXT), F.try_to_binary(b64, F.lit("base64")))
        .when(kind == "item", F.encode(F.col("item_json"), "UTF-8"))
        .when(kind == "reference", F.encode(F.coalesce("source_url", "content_location"), "UTF-8"))
        .otherwise(F.lit(None).cast("binary"))
    )
    return a.select(*ATTACHMENT_KEY, kind.alias("attachment_kind"), filename.alias("filename"), content.alias("content"))


# ------------------------------------------------------------------- filters

def _as_days(days) -> list[dt.date]:
    out = []
    for d in days:
        if isinstance(d, dt.datetime):
            out.append(d.date())
        elif isinstance(d, dt.date):
            out.append(d)
        else:
            out.append(dt.date.fromisoformat(str(d).strip().replace("/", "-")))
    return out


def filter_days(messages: DataFrame, days=None) -> DataFrame:
    """Keep messages received on the given UTC days, oldest first.

    ``days`` is a list of ``yyyy-MM-dd`` or ``yyyy/MM/dd`` texts or dates, or
    a DataFrame with a ``day`` column; ``None`` keeps every day.  A received
    instant belongs to a day when ``day 00:00 <= received_at < next day
    00:00`` UTC.  Null receipt times are dropped.
    """
    kept = messages.where(F.col("received_at").isNotNull())
    if isinstance(days, DataFrame):
        kept = kept.join(
            days.select(F.col("day").alias("__day")).distinct(), utc_day(F.col("received_at")) == F.col("__day"), "left_semi"
        )
    elif days is not None:
        kept = kept.where(utc_day(F.col("received_at")).isin(*_as_days(days)))
    return kept.orderBy("received_at")


def filter_has_attachments(messages: DataFrame, column: str = "has_attachments") -> DataFrame:
    """Keep rows whose attachment flag is true; null is false; no column keeps nothing."""
    if column not in messages.columns:
        return messages.where(F.lit(False))
    dtype = messages.schema[column].dataType
    flag = F.col(column)
    if isinstance(dtype, T.StringType):
        cond = F.lower(strip(flag)).isin(*TRUE_FLAGS)
    elif isinstance(dtype, T.BooleanType):
        cond = flag
    else:
        cond = flag.try_cast("boolean")
    return messages.where(F.coalesce(cond, F.lit(False)))


def normalize_senders(messages: DataFrame) -> DataFrame:
    """Add sender_email, sender_domain and subject_norm (the routing inputs)."""
    lc = F.lower(F.coalesce(F.col("sender"), F.lit("")))
    email = F.regexp_extract(lc, config.EMAIL_PATTERN, 1)
    domain = F.when(email.contains("@"), F.regexp_extract(email, r"^[^@]*@(.*)$", 1)).otherwise(F.lit(""))
    subject = collapse_spaces(F.coalesce(F.col("subject"), F.lit("")))
    return messages.withColumns({"sender_email": email, "sender_domain": domain, "subject_norm": subject})


def attachment_names(messages: DataFrame, attachments: DataFrame) -> DataFrame:
    """Per message: sorted distinct lower-cased non-empty attachment names (empty list if none)."""
    names = (
        attachments.dropDuplicates(ATTACHMENT_KEY)
        .select(*MESSAGE_KEY, F.lower("name").alias("n"))
        .where(F.col("n").isNotNull() & (F.col("n") != ""))
        .groupBy(*MESSAGE_KEY)
        .agg(F.array_sort(F.collect_set("n")).alias("filenames"))
    )
    msgs = messages.select(*MESSAGE_KEY).distinct()
    return msgs.join(names, MESSAGE_KEY, "left").select(
        *MESSAGE_KEY, F.coalesce("filenames", F.array().cast("array<string>")).alias("filenames")
    )


# ------------------------------------------------------------------- routing

def _clean_set(c: Column) -> Column:
    cleaned = F.transform(F.coalesce(c, F.array().cast("array<string>")), lambda x: F.lower(strip(x)))
    return F.array_sort(F.array_distinct(F.filter(cleaned, lambda x: x.isNotNull() & (x != ""))))


def _word_pattern(words: Column) -> Column:
    cleaned = F.filter(F.transform(words, lambda w: strip(w)), lambda w: w.isNotNull() & (w != ""))
    escaped = F.transform(cleaned, lambda w: F.concat(F.lit(r"\b"), F.regexp_replace(w, _ESCAPED, r"\\$1"), F.lit(r"\b")))
    return F.array_join(escaped, "|")


def compiles(spark, pattern: str) -> bool:
    """True when Spark's regex engine accepts ``pattern`` (checked on a one-row literal)."""
    if not pattern:
        return False
    try:
        spark.range(1).select(F.lit("").rlike("(?iU)" + pattern)).collect()
    except SparkRuntimeException as e:
        if e.getCondition() != "INVALID_PARAMETER_VALUE.PATTERN":
            raise
        return False
    return True


def normalize_rules(rules: DataFrame) -> DataFrame:
    """Trimmed lower-case sets, derived domains, one subject pattern per rule.

    A subject holding a regex character is used whole; otherwise it is
    split on ``;`` (or ``subject_list`` is used) into escaped, word-bounded
    alternatives.  Matching is case-insensitive.  ``valid`` is false for an
    empty pattern or one Spark's regex engine rejects; such a rule matches
    nothing.
    """
    emails = _clean_set(F.col("emails"))
    domains_given = _clean_set(F.col("domains"))
    derived = F.array_sort(F.array_distinct(F.transform(
        F.filter(emails, lambda e: e.contains("@")), lambda e: F.regexp_extract(e, r"^[^@]*@(.*)$", 1)
    )))
    domains = F.when(F.size(domains_given) > 0, domains_given).otherwise(derived)
    s = strip(F.col("subject"))
    meta = "[" + re.escape(config.REGEX_META_CHARS) + "]"
    pattern = (
        F.when(F.col("subject").isNotNull() & s.rlike(meta), s)
        .when(F.col("subject").isNotNull(), _word_pattern(F.split(s, ";")))
        .when(F.col("subject_list").isNotNull(), _word_pattern(F.col("subject_list")))
        .otherwise(F.lit(""))
    )
    out = rules.select(
        "rule_order",
        "counterparty",
        emails.alias("emails"),
        domains.alias("domains"),
        _clean_set(F.col("filenames")).alias("filenames"),
        pattern.alias("subject_pattern"),
    )
    # Rules are configuration: their few distinct patterns are checked one by one.
    patterns = [r[0] for r in out.select("subject_pattern").distinct().collect()]
    valid = [p for p in patterns if compiles(rules.sparkSession, p)]
    return out.withColumn("valid", F.col("subject_pattern").isin(*valid) if valid else F.lit(False))


def _filename_hits(attachments: DataFrame, rules_norm: DataFrame) -> DataFrame:
    """Per message with named attachments: the rule_orders whose filenames it carries."""
    names = (
        attachments.dropDuplicates(ATTACHMENT_KEY)
        .select(*MESSAGE_KEY, F.lower("name").alias("n"))
        .where(F.col("n").isNotNull() & (F.col("n") != ""))
    )
    rule_files = rules_norm.select("rule_order", F.explode("filenames").alias("rf"))
    tagged = names.join(rule_files, names["n"] == rule_files["rf"], "left")
    return tagged.groupBy(*MESSAGE_KEY).agg(F.collect_set("rule_order").alias("__hit_rules"))


def _rules_by_sender(rules_norm: DataFrame, column: str, points: int) -> DataFrame:
    """(key, rules): for each address or domain of the rules' ``column``, the valid rules that name it.

    ``rank`` puts rules in their order, and the higher score of one rule first.
    """
    rule = F.struct(
        F.struct("rule_order", F.lit(-points).alias("minus_score"), "counterparty").alias("rank"),
        F.concat(F.lit("(?iU)"), "subject_pattern").alias("pattern"), (F.size("filenames") > 0).alias("names_files"))
    keys = rules_norm.where("valid").select(F.explode(column).alias("key"), rule.alias("rule"))
    return keys.groupBy("key").agg(F.collect_list("rule").alias("rules"))


def route(messages: DataFrame, attachments: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign each message with attachments to the first passing rule, in rule order.

    Within a rule the exact sender address (score 100) is tried before the
    sender domain (score 80, equality only).  The subject must match the
    rule's pattern; the filename test applies only when both the rule and
    the message have file names.  Without a passing rule the counterparty is
    UNMATCHED with score -1.  Adds sender_email, sender_domain,
    subject_norm, counterparty and score to the message columns.

    Rules are found through an index of the addresses and domains they name, so
    a message is compared only with the rules for its sender, however many there are.
    """
    rules_norm = normalize_rules(rules)
    work = normalize_senders(filter_has_attachments(messages))
    columns = work.columns
    if rules_norm.where("valid AND size(filenames) > 0").isEmpty():
        work = work.withColumn("__hit_rules", F.lit(None).cast("array<int>"))
    else:
        work = work.join(_filename_hits(attachments, rules_norm), MESSAGE_KEY, "left")
    candidates = []
    for names, column, points in (("emails", "sender_email", config.SCORE_EMAIL), ("domains", "sender_domain", config.SCORE_DOMAIN)):
        index = _rules_by_sender(rules_norm, names, points).toDF(f"__{names}", f"__{names}_rules")
        work = work.join(index, F.col(column) == F.col(f"__{names}"), "left")
        candidates.append(F.coalesce(f"__{names}_rules", F.array().cast(index.schema[1].dataType)))

    def passes(rule: Column) -> Column:
        file_ok = ~rule["names_files"] | F.col("__hit_rules").isNull() | F.array_contains("__hit_rules", rule["rank"]["rule_order"])
        return file_ok & F.regexp_like(F.col("subject_norm"), rule["pattern"])

    first = F.array_min(F.transform(F.filter(F.concat(*candidates), passes), lambda rule: rule["rank"]))
    return work.select(*columns, first.alias("__first")).select(
        *columns, F.when(F.col("__first").isNull(), config.UNMATCHED).otherwise(F.col("__first.counterparty")).alias("counterparty"),
        F.coalesce(-F.col("__first.minus_score"), F.lit(config.SCORE_NONE)).cast("int").alias("score"))


def buckets(routed: DataFrame, input_columns: list[str]) -> DataFrame:
    """The input columns in their order plus counterparty; helpers dropped.

    A bucket is ``where(counterparty == name)`` on the result: every message
    is in exactly one bucket.
    """
    return routed.select(*input_columns, "counterparty")
