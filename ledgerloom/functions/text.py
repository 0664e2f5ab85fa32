"""Page text to lines, and labelled values found in those lines.

A page is one row, so its lines live in one array column and every step is
an array expression: no shuffle and no window is needed, however long the
page.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.config import BOX_DRAWING_CHARS
from ledgerloom.functions.amounts import collapse_spaces, strip

LINE_BREAK = r"\r\n|\r|\n"
BORDER_LINE = "^[" + BOX_DRAWING_CHARS + "]+$"


def kept_lines(text: Column) -> Column:
    """Array of the stripped, non-empty, non-border lines of a text, in order."""
    lines = F.transform(F.split(text, LINE_BREAK), lambda x: strip(x))
    return F.filter(lines, lambda x: (x != "") & ~x.rlike(BORDER_LINE))


def label_value(lines: Column, label: str) -> Column:
    """The first value of ``label`` in an array of lines, or null.

    Lines are compared with whitespace runs collapsed.  A line that starts
    with the label (any case) yields the non-empty rest, after spaces and one
    optional colon; a line equal to the label yields the next line.  There is
    no word boundary, so ``Total Collateral Held 5`` yields ``Held 5`` and a
    bare ``Total Collateral:`` yields ``:``.
    """
    norm = F.transform(lines, lambda x: collapse_spaces(x))
    n = F.size(norm)

    def hit(x: Column, i: Column) -> Column:
        behind = F.trim(F.substr(x, F.lit(len(label) + 1)))
        value = F.when(behind.startswith(":"), F.trim(F.substr(behind, F.lit(2))))
        rest = F.when(F.lower(x).startswith(label.lower()), F.when(value != "", value).otherwise(behind)).otherwise("")
        return (
            F.when(rest != "", rest)
            .when((F.lower(x) == label.lower()) & (i + 1 < n), F.get(norm, i + 1))
        )

    hits = F.filter(F.transform(norm, hit), lambda v: v.isNotNull())
    return F.get(hits, 0)


def field_name(label: str) -> str:
    """Snake-case column name of a label."""
    return re.sub(r"[^0-9a-z]+", "_", label.lower()).strip("_")
