"""Document filtering by weakly supervised quality rules.

Each rule looks at counts of the whole text and votes "good" (1), "bad" (-1)
or abstains (0).  No rule decides alone: expectation-maximisation over the
vote patterns of the corpus estimates how often each rule votes either way on
good and on bad documents, and a document is kept when its posterior
probability of being good reaches ``KEEP_AT``.  Only two hard limits reject a
text outright: too few words, or too many words in repeated passages.

The corpus is reduced to counts of vote patterns (at most 3 to the power of
the number of rules, whatever the number of documents), so the estimation on
the driver has a fixed size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.llm import textscan as ts
from ledgerloom.operators.common import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
PASSAGE_WORDS = 8
KEEP_AT = 0.5

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = ts.byte_class((0x41, 0x5A))
_LOWER = ts.byte_class((0x61, 0x7A))
_STOPS = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower",
          "n_other_letters", "n_stops", "n_distinct_words"]


def _counted(positions: np.ndarray, texts: ts.Texts) -> np.ndarray:
    """How many of the sorted byte positions lie in each text."""
    return np.searchsorted(positions, texts.ends) - np.searchsorted(positions, texts.starts)


def _repeated_words(h: np.ndarray, bounds: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Words of each text inside passages that occur at least twice in that text."""
    out = np.zeros(len(bounds) - 1, np.int64)
    rolled = ts.windows(h, PASSAGE_WORDS)
    if not len(rolled):
        return out
    at = np.flatnonzero(ts.window_starts(bounds, PASSAGE_WORDS)[: len(rolled)])
    keys = ts.mix(rolled[at] + ts.mix(owner[at].astype(np.uint64)))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return out
    found = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    at = at[twice[found] == keys]
    step = np.zeros(len(h) + 1, np.int64)
    step[at] += 1
    step[at + PASSAGE_WORDS] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(step[:-1]) > 0)])
    return covered[bounds[1:]] - covered[bounds[:-1]]


def _distinct(keys: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Number of distinct keys of each owner."""
    mixed = ts.mix(keys + ts.mix(owner.astype(np.uint64)))
    order = np.argsort(mixed, kind="stable")
    ranked = mixed[order]
    first = order[np.append(True, ranked[1:] != ranked[:-1])] if len(order) else order
    return np.bincount(owner[first], minlength=size)


def count_texts(values: pa.Array) -> dict[str, np.ndarray]:
    """The counts in ``COUNTS`` for every text of an Arrow string column."""
    found: dict[str, list] = {c: [] for c in COUNTS}
    for t in ts.blocks(values):
        s, e = t.runs(ts.SPACED_WORDS)
        bounds = t.per_text(s)
        n = np.diff(bounds)
        owner = np.repeat(np.arange(t.size), n)
        h = t.hashes(s, e)
        body = t.buf[: t.used]
        total = np.concatenate([[0], np.cumsum(e - s)])
        inner = np.flatnonzero((body & 0xC0) == 0x80)
        breaks = np.flatnonzero(body == 10)
        ls, le = breaks[:-1] + 1, breaks[1:]
        worded = np.searchsorted(s, le) > np.searchsorted(s, ls)
        ls, le = ls[worded], le[worded]
        line_owner = np.searchsorted(t.starts, ls, side="right") - 1
        n_lines = np.bincount(line_owner, minlength=t.size)
        row = {
            "n_words": n,
            "word_chars": total[bounds[1:]] - total[bounds[:-1]] - _counted(inner, t),
            "n_symbols": _counted(np.flatnonzero(_SYMBOLS[body]), t),
            "n_dup_lines": n_lines - _distinct(t.hashes(ls, le), line_owner, t.size),
            "n_repeat_words": _repeated_words(h, bounds, owner),
            "n_lines": n_lines,
            "n_upper": _counted(np.flatnonzero(_UPPER[body]), t),
            "n_lower": _counted(np.flatnonzero(_LOWER[body]), t),
            "n_other_letters": _counted(np.flatnonzero(body >= 0xC0), t),
            "n_stops": _counted(np.flatnonzero(_STOPS[body]), t),
            "n_distinct_words": _distinct(h, owner, t.size),
        }
        for c in COUNTS:
            found[c].append(row[c])
    return {c: np.concatenate(v) if v else np.zeros(0, np.int64) for c, v in found.items()}


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(text: pa.Array) -> pa.Array:
    counts = count_texts(text)
    return pa.StructArray.from_arrays([pa.array(counts[c].astype(np.int64)) for c in COUNTS], COUNTS)


def _vote(value: Column, bad: Column, good: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def rule_votes(c: Column) -> dict[str, Column]:
    """Vote of every rule, from the struct of counts ``c``."""
    words = F.nullif(c["n_words"], F.lit(0)).cast("double")
    letters = F.nullif(c["n_upper"] + c["n_lower"], F.lit(0)).cast("double")
    length, symbols = c["word_chars"] / words, c["n_symbols"] / words
    upper, copies = c["n_upper"] / letters, c["n_dup_lines"] / F.nullif(c["n_lines"], F.lit(0)).cast("double")
    stops = c["n_stops"] / words
    spelled = (c["n_upper"] + c["n_lower"] + c["n_other_letters"]) / F.nullif(c["word_chars"], F.lit(0)).cast("double")
    # A long text repeats its common words, so variety is measured against the square root of the length.
    variety = c["n_distinct_words"] / F.sqrt(words)
    return {
        "word_length": _vote(length, (length < 2) | (length > 14), length.between(3, 10)),
        "symbols": _vote(symbols, symbols > 0.2, symbols < 0.05),
        "letter_share": _vote(spelled, spelled < 0.8, spelled > 0.94),
        "upper_case": _vote(upper, upper > 0.4, upper < 0.15),
        "copied_lines": _vote(copies, (copies > 0.5) & (c["n_dup_lines"] >= 3), copies < 0.1),
        "sentence_ends": _vote(stops, (stops > 0.5) | (stops < 0.002), stops.between(0.01, 0.34)),
        "word_variety": _vote(variety, variety < 2, variety > 3.5),
    }


@dataclass(frozen=True)
class RuleModel:
    """Log-odds of a good document: ``prior``, plus one weight for each rule and vote."""

    prior: float
    weights: dict[str, dict[int, float]]

    def posterior(self, votes: Column) -> Column:
        """Probability that a document is good, from its struct of votes."""
        odds = F.lit(self.prior)
        for rule, by_vote in self.weights.items():
            v = votes[rule]
            odds = odds + F.when(v == 1, by_vote[1]).when(v == -1, by_vote[-1]).otherwise(by_vote[0])
        return 1 / (1 + F.exp(-odds))


def fit_rules(votes: DataFrame, rules: list[str], rounds: int = 50) -> RuleModel:
    """Estimate the rules' behaviour on good and bad documents from all vote patterns.

    ``votes`` has one column for each rule and the documents within the hard
    limits; the others are decided, and would hide rarer kinds of bad text.  A small symmetric prior count
    keeps every rule better than chance, so that "good" keeps its meaning;
    an empty table gives the weights of that prior alone.
    """
    rows = votes.groupBy(*rules).count().collect()
    v = np.array([[r[c] for c in rules] for r in rows], dtype=np.int64).reshape(len(rows), len(rules))
    n = np.array([r["count"] for r in rows], dtype=np.float64)
    n = n / max(1.0, n.sum())
    # Rules vote "bad" only far outside the usual range, so one such vote is where the search starts.
    good = 1 / (1 + np.exp(4.0 * (v < 0).sum(axis=1) - 3.0))
    prior_counts = np.array([[0.0002, 0.002, 0.0178], [0.004, 0.002, 0.014]])  # votes -1, 0, 1 of good and of bad documents
    for _ in range(rounds):
        share = np.stack([good * n, (1 - good) * n])
        mass = share.sum(axis=1) + np.array([0.02, 0.01])
        table = np.empty((2, len(rules), 3))
        for k in (-1, 0, 1):
            table[:, :, k + 1] = share @ (v == k) + prior_counts[:, k + 1, None]
        table /= table.sum(axis=2, keepdims=True)
        weight = np.log(table[0] / table[1])
        prior = math.log(mass[0] / mass[1])
        odds = prior + weight[np.arange(len(rules)), v + 1].sum(axis=1)
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return RuleModel(prior, {r: {k: float(weight[i, k + 1]) for k in (-1, 0, 1)} for i, r in enumerate(rules)})


def base_failed(c: Column) -> Column:
    """The hard limits: too few words, or too large a share of words in repeated passages."""
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])


def score_documents(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Counts, votes and posterior of every document.

    Returns the columns ``keep`` (all but the text by default) inside a struct
    ``row``, and beside it ``counts``, ``votes``, ``posterior``,
    ``base_failed`` and ``kept``; extra columns can so bear any name.  A null
    or empty text has counts of 0 and fails the word limit.  Repeated rows are
    scored row by row.  An empty table gives an empty result.
    """
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    counted = materialize(docs.select(F.struct(*[docs[c] for c in keep]).alias("row"),
                                      text_counts(docs[text]).alias("counts")), "text-counts")
    votes = rule_votes(F.col("counts"))
    voted = counted.withColumn("votes", F.struct(*[v.alias(k) for k, v in votes.items()]))
    failed = base_failed(F.col("counts"))
    model = fit_rules(voted.filter(~failed).select("votes.*"), list(votes))
    return (voted.withColumn("posterior", model.posterior(F.col("votes"))).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("posterior") >= KEEP_AT)))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with all their columns.

    The votes of all documents are counted first; a second pass over the texts
    applies the fitted model, so no text is shuffled or stored.
    """
    counts = text_counts(docs[text])
    names = list(rule_votes(F.col("counts")))
    scanned = docs.select(counts.alias("counts")).filter(~base_failed(F.col("counts")))
    model = fit_rules(scanned.select(*[v.alias(k) for k, v in rule_votes(F.col("counts")).items()]), names)
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), counts.alias("counts"))
    votes = F.struct(*[v.alias(k) for k, v in rule_votes(F.col("counts")).items()])
    passed = ~base_failed(F.col("counts")) & (model.posterior(votes) >= KEEP_AT)
    return packed.filter(passed).select("row.*")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and the keep decision of every document in ``<root>/documents.parquet``."""
    scored = score_documents(spark.read.parquet(f"{root}/documents.parquet"), keep=["doc_id"])
    return scored.select("row.doc_id", *[f"counts.{c}" for c in COUNTS[:5]], "base_failed", "kept", "posterior", "votes")
