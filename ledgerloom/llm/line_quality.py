"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  The field weighs counts of the line and of its
neighbours, and how often the label changes from line to line.  Forward-backward
gives each line's probability of being good; their mean, weighted by line
length, is the document's quality, which a logistic curve turns into the
probability of label 1.

Labels exist for documents only, so all lines of a document are trained with its
label.  Repeated rows are scored alike, an empty table gives no scores, and no other
column of the table is read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerloom.llm import textscan as ts
from ledgerloom.operators.common import materialize

# The field is fitted on up to so many labelled documents, half of either label where there are enough.
SAMPLE_DOCUMENTS = 3000
# A labelled text in that sample has at most so many bytes and lines; all other texts are scored whole.
SAMPLE_BYTES = 50_000
SAMPLE_LINES = 1000
STEPS = 200
PREDICT_AT = 0.3

_CLASSES = {
    "upper": ts.byte_class((0x41, 0x5A)),
    "lower": ts.byte_class((0x61, 0x7A), (0xC0, 0xFF)),
    "digit": ts.byte_class((0x30, 0x39)),
    "mark": np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>!?=~^_{}[]\\", np.uint8)),
    "stop": np.isin(np.arange(256), np.frombuffer(b".,;:", np.uint8)),
}
_SHARED = 6  # the first features are also taken from the lines before and after


def line_features(t: ts.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines with a word, and the bounds of each text."""
    s, e = t.runs(ts.SPACED_WORDS)
    h = t.hashes(s, e)
    body = t.buf[: t.used]
    breaks = np.flatnonzero(body == 10)
    ls, le = breaks[:-1] + 1, breaks[1:]
    a, b = np.searchsorted(s, ls), np.searchsorted(s, le)
    worded = b > a
    ls, le, a, b = ls[worded], le[worded], a[worded], b[worded]
    words, size = (b - a).astype(float), (le - ls).astype(float)
    share = {}
    for name, member in _CLASSES.items():
        at = np.flatnonzero(member[body])
        share[name] = (np.searchsorted(at, le) - np.searchsorted(at, ls)) / size
    line = np.repeat(np.arange(len(ls)), b - a)
    mixed = np.sort(ts.mix(h + ts.mix(line.astype(np.uint64)))) if len(h) else h
    # A word is an echo if the line has it already; distinct words are counted through their first copies.
    order = np.argsort(ts.mix(h + ts.mix(line.astype(np.uint64))), kind="stable")
    first = order[np.append(True, mixed[1:] != mixed[:-1])[: len(order)]]
    distinct = np.bincount(line[first], minlength=len(ls))
    again = np.append(False, h[1:] == h[:-1])[: len(h)]
    base = np.column_stack([
        share["upper"] / (share["upper"] + share["lower"] + 1e-3), np.minimum(1, 5 * share["mark"]), 1 - distinct / words,
        np.bincount(line[again], minlength=len(ls)) / words, np.minimum(1, 5 * share["digit"]), distinct / np.sqrt(words) / 10,
        np.minimum(1, 5 * share["stop"]), np.minimum(2, size / words / 10), np.log1p(words) / 5])
    bounds = np.searchsorted(ls, np.append(t.starts, t.used + 1))
    near = base[:, :_SHARED]
    before, after = np.vstack([near[:1], near[:-1]]), np.vstack([near[1:], near[-1:]])
    opens, closes = bounds[:-1][np.diff(bounds) > 0], bounds[1:][np.diff(bounds) > 0] - 1
    before[opens], after[closes] = near[opens], near[closes]  # the first and last lines stand beside themselves
    return np.column_stack([np.ones(len(ls)), base, before, after]), size, bounds


def _log_odds(r: np.ndarray, stay: float) -> np.ndarray:
    """Log-odds after one step of the chain, in which an unchanged label has weight ``stay``."""
    return np.logaddexp(r + stay, 0) - np.logaddexp(r, stay)


def marginals(emit: np.ndarray, bounds: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of a good label for each line, and the chance that it equals the next line's label.

    ``emit`` are the lines' own log-odds.  Texts advance together, the longest
    first, so that those still running are always in front.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    counts, start = counts[order], bounds[:-1][order]
    forward, backward, same = emit.copy(), np.zeros(len(emit)), np.zeros(len(emit))
    steps = int(counts[0]) if len(counts) else 0
    running = np.searchsorted(-counts, -np.arange(steps + 1), side="left")
    for i in range(1, steps):
        at = start[: running[i]] + i
        forward[at] += _log_odds(forward[at - 1], stay)
    for i in range(steps - 1, 0, -1):
        at = start[: running[i]] + i
        ahead = emit[at] + backward[at]
        backward[at - 1] = _log_odds(ahead, stay)
        kept = np.logaddexp(forward[at - 1] + ahead, 0) + stay
        same[at - 1] = np.exp(kept - np.logaddexp(kept, np.logaddexp(forward[at - 1], ahead)))
    return forward + backward, same


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class LineField:
    weights: np.ndarray
    stay: float
    slope: float
    offset: float

    def quality(self, features: np.ndarray, size: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Length-weighted share of good lines in each text; 0 without lines."""
        odds, _ = marginals(features @ self.weights, bounds, self.stay)
        good = np.concatenate([[0], np.cumsum(_sigmoid(odds) * size)])
        total = np.concatenate([[0], np.cumsum(size)])
        return (good[bounds[1:]] - good[bounds[:-1]]) / np.maximum(1, total[bounds[1:]] - total[bounds[:-1]])

    def score(self, t: ts.Texts) -> np.ndarray:
        return _sigmoid(self.slope * self.quality(*line_features(t)) + self.offset)


def _climb(gradient, size: int, rate: float = 0.1) -> np.ndarray:
    """Maximise by Adam from 0."""
    x, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for i in range(1, STEPS + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x += rate * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    return x


def fit_field(texts: list[str], labels: list[int]) -> LineField:
    """Fit the field and the final curve on labelled texts; without any, every text scores one half."""
    parts = [line_features(t) for t in ts.blocks(pa.array(texts, pa.string()))]
    if not parts or not sum(len(p[0]) for p in parts):
        return LineField(np.zeros(1 + 9 + 2 * _SHARED), 0.0, 0.0, 0.0)
    features, size = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    counts = np.concatenate([np.diff(p[2]) for p in parts])
    bounds, label = np.concatenate([[0], np.cumsum(counts)]), np.array(labels, dtype=float)
    line_label = np.repeat(label, counts)
    weight = 1 / np.repeat(np.maximum(1, counts), counts)  # every document counts the same
    inner = np.ones(len(line_label))
    inner[bounds[1:][counts > 0] - 1] = 0

    def gradient(x: np.ndarray) -> np.ndarray:
        odds, same = marginals(features @ x[:-1], bounds, x[-1])
        steps = (weight * inner * (1 - same)).sum()
        return np.append(features.T @ (weight * (line_label - _sigmoid(odds))), steps) / len(label) - 1e-3 * x

    x = _climb(gradient, features.shape[1] + 1)
    field = LineField(x[:-1], float(x[-1]), 1.0, 0.0)
    quality = field.quality(features, size, bounds)
    curve = _climb(lambda c: np.array([(quality * (d := label - _sigmoid(c[0] * quality + c[1]))).mean(), d.mean()]) - 1e-4 * c, 2)
    return LineField(x[:-1], float(x[-1]), float(curve[0]), float(curve[1]))


def fit_documents(docs: DataFrame, labels: DataFrame, text: str, label: str, key: str) -> LineField:
    """Fit on a bounded sample: the labelled documents with the lowest hashes of ``key``, by label.

    Only texts of at most ``SAMPLE_BYTES`` and ``SAMPLE_LINES`` are taken.  The
    sample is chosen from keys alone, and then its texts are fetched.
    """
    fits = (F.octet_length(text) <= SAMPLE_BYTES) & (F.size(F.split(text, "\n")) <= SAMPLE_LINES)
    usable = docs.select(key, fits.alias("fits")).filter("fits").join(labels.select(key, label), key).select(key, label)
    usable, picked = materialize(usable.distinct(), "labelled"), []
    for value in (0, 1):
        picked += usable.filter(F.col(label) == value).orderBy(F.xxhash64(key), key).limit(SAMPLE_DOCUMENTS // 2).collect()
    # The table of picked keys has at most SAMPLE_DOCUMENTS rows.
    chosen = F.broadcast(docs.sparkSession.createDataFrame(picked, usable.schema))
    rows = docs.select(key, text).filter(fits).join(chosen, key).dropDuplicates([key]).collect() if picked else []
    return fit_field([r[text] for r in rows], [r[label] for r in rows])


def quality_column(session: SparkSession, field: LineField):
    """Function of a text column: the probability of label 1.  Null and empty texts have no good line."""
    shared = session.sparkContext.broadcast(field)

    @F.arrow_udf(DoubleType())
    def score(text: pa.Array) -> pa.Array:
        parts = [shared.value.score(t) for t in ts.blocks(text)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document in ``<root>/documents.parquet``, learnt from ``labels.parquet``.

    One document in five, by the checksum of its id, is held out of the fit.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = lambda d: F.coalesce(F.crc32(d["doc_id"].cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality").filter("quality is not null").dropDuplicates(["doc_id"])
    known = labels.filter(~held_out(labels))
    field = fit_documents(docs, known, "text", "quality", "doc_id")
    scored = docs.select("doc_id", held_out(docs).alias("held_out"), quality_column(spark, field)(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_AT).cast("int"))
