"""Typing of statement text: accounting amounts and raw cell values.

All helpers return Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (what a Unicode-aware regex \s matches):
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE = "".join(
    chr(c) for c in (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                     0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)

# Values that mean "no value" in statements: empty text and lone dashes
# (hyphen, en dash, em dash).
NULL_MARKERS = ("", "-", "–", "—")

# The number inside an amount: optional sign, digits, optional decimals.
NUMBER_PATTERN = r"[-+]?\d+(?:\.\d+)?"

# Text layouts tried, in order, when a cell is typed as a date.
DATE_LAYOUTS = ("d-MMM-yyyy", "yyyy-M-d", "d/M/yyyy", "MMM d, yyyy")

# What every text of a layout contains.  Most cells hold none of these, and a
# failed attempt to parse a date costs far more than this look.
DATE_SHAPES = (r"-[A-Za-z]", r"\d-.*-", r"\d/.*/", r"^[A-Za-z]+ .*, ")

# Text accepted as true when a cell is typed as a boolean.
TRUE_WORDS = ("true", "yes", "1", "y", "t")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces included.

    A character-set trim (no regular expression), so it stays cheap on
    every cell of every row.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def collapse_spaces(c: Column | str) -> Column:
    """Strip and replace every run of whitespace (Unicode included) by one space."""
    return F.regexp_replace(strip(c), r"(?U)\s+", " ")


def is_null_marker(c: Column | str) -> Column:
    """True for null, empty or a lone dash after stripping."""
    s = strip(c)
    return s.isNull() | s.isin(*NULL_MARKERS)


def parse_amount(c: Column | str) -> Column:
    """Accounting text to double.

    Strip; empty or a lone dash is null; parentheses around the whole value
    negate it; commas are removed; the first signed decimal number found is
    the value, and text without one is null.  ``(2,045.53)`` gives -2045.53,
    ``12-`` gives 12.0, ``1.234,56`` gives 1.23456.
    """
    s = strip(c)
    neg = s.startswith("(") & s.endswith(")")
    inner = F.when(neg, strip(F.substring(s, F.lit(2), F.length(s) - 2))).otherwise(s)
    digits = F.regexp_extract(F.replace(inner, F.lit(","), F.lit("")), NUMBER_PATTERN, 0)
    value = F.when(digits != "", digits).try_cast("double")
    return F.when(s.isNull() | s.isin(*NULL_MARKERS), F.lit(None).cast("double")).when(neg, -value).otherwise(value)


# Digits with at most one point and an exponent; Spark's own cast also takes suffixes such as "12d".
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def as_double(c: Column | str) -> Column:
    """Plain numeric text to double; empty or unparseable text is null."""
    s = strip(c)
    return F.when(s.rlike(PLAIN_NUMBER), s).try_cast("double")


def cast_integer(c: Column | str) -> Column:
    """Amount text to a whole number, truncated toward zero."""
    return parse_amount(c).try_cast("bigint")


def cast_boolean(c: Column | str) -> Column:
    """true, yes, 1, y or t (any case) is true; other text false; dashes null."""
    s = strip(c)
    return F.when(is_null_marker(s), F.lit(None).cast("boolean")).otherwise(F.lower(s).isin(*TRUE_WORDS))


def cast_date(c: Column | str) -> Column:
    """First layout of ``DATE_LAYOUTS`` that parses; impossible dates are null."""
    s = strip(c)
    parsed = F.coalesce(*[F.when(s.rlike(shape), F.try_to_date(s, fmt)) for fmt, shape in zip(DATE_LAYOUTS, DATE_SHAPES)])
    return F.when(is_null_marker(s), F.lit(None).cast("date")).otherwise(parsed)


def cast_timestamp(c: Column | str) -> Column:
    """Date layouts followed by ``H:m:s``, else the date at midnight, else null."""
    s = strip(c)
    with_time = [F.when(s.contains(":") & s.rlike(shape), F.try_to_timestamp(s, F.lit(f"{fmt} H:m:s")))
                 for fmt, shape in zip(DATE_LAYOUTS, DATE_SHAPES)]
    midnight = cast_date(s).cast("timestamp")
    return F.when(is_null_marker(s), F.lit(None).cast("timestamp")).otherwise(F.coalesce(*with_time, midnight))


def cast_raw(c: Column | str, type_name: str) -> Column:
    """Type raw text by a target type name (double, bigint, boolean, date, timestamp, string)."""
    t = type_name.lower()
    if t in ("double", "float"):
        return parse_amount(c).cast(t)
    if t in ("bigint", "int", "integer", "long", "smallint", "tinyint"):
        return cast_integer(c).try_cast(t)
    if t == "boolean":
        return cast_boolean(c)
    if t == "date":
        return cast_date(c)
    if t == "timestamp":
        return cast_timestamp(c)
    return F.when(~is_null_marker(c), _col(c))
