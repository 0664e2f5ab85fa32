"""Finding benchmark passages in a corpus by a prefix-filtered containment join.

A benchmark item is cut into windows of ``WINDOW`` words; an item of fewer
words is one window.  A document contains a window only if it holds all of its
shingles, so it is enough to look for one of them, and the rarest in the whole
corpus meets the fewest documents.  Where that shingle occurs, the window's
place in the document is known: it must lie within the text, and its words are
then compared one by one.

Words are lower-cased (A to Z) runs of digits, letters and non-ASCII characters,
compared by 64-bit hashes.  A null text has no words.  Items of equal
``item_id`` count as one item; a null ``item_id`` marks words but names no item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerloom.llm import textscan as ts

WINDOW = 10
SHINGLE = 3
# The benchmark is matched in parts of about this many bytes of text, which bounds what is broadcast.
PART_BYTES = 8 << 20

FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("passages", ArrayType(StructType([
        StructField("first", LongType()), StructField("past", LongType()), StructField("item", StringType())]))),
])


@dataclass
class Windows:
    """Distinct windows of a part of the benchmark, and the items that hold each."""

    words: np.ndarray    # (windows, WINDOW) word hashes, padded with 0
    lengths: np.ndarray
    items: list          # item name of each (window, item) pair
    item_from: np.ndarray  # first pair of each window, and the total at the end

    @classmethod
    def of(cls, names: list, values: pa.Array) -> Windows:
        found: dict[bytes, dict] = {}
        for t in ts.blocks(values, lower=True):
            s, e = t.runs(ts.ALNUM_WORDS)
            bounds, h = t.per_text(s), t.hashes(s, e)
            for i in range(t.size):
                own = h[bounds[i] : bounds[i + 1]]
                for k in range(max(1, len(own) - WINDOW + 1) if len(own) else 0):
                    found.setdefault(own[k : k + WINDOW].tobytes(), {})[names[t.first + i]] = True
        words = np.zeros((len(found), WINDOW), np.uint64)
        lengths = np.zeros(len(found), np.int64)
        for i, key in enumerate(found):
            own = np.frombuffer(key, np.uint64)
            words[i, : len(own)], lengths[i] = own, len(own)
        return cls(words, lengths, [x for v in found.values() for x in v],
                   np.concatenate([[0], np.cumsum([len(v) for v in found.values()])]).astype(np.int64))

    def shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every shingle of every window: hash, number of words, window and offset in it."""
        out = []
        for width in range(1, SHINGLE + 1):
            for k in range(WINDOW - width + 1):
                own = self.lengths - k >= width
                own &= (self.lengths >= SHINGLE) if width == SHINGLE else (self.lengths == width)
                at = np.flatnonzero(own)
                acc = np.array([ts.windows(self.words[i, k : k + width], width)[0] for i in at], dtype=np.uint64)
                out.append((acc, np.full(len(at), width), at, np.full(len(at), k)))
        return tuple(np.concatenate(x) for x in zip(*out))


def _lookup(keys: np.ndarray, wanted: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` that occur in the sorted ``wanted``, and where; ``seen`` marks low bits in use."""
    at = np.flatnonzero(seen[keys & np.uint64(len(seen) - 1)])
    place = np.minimum(np.searchsorted(wanted, keys[at]), len(wanted) - 1)
    hit = wanted[place] == keys[at]
    return at[hit], place[hit]


def _marks(wanted: np.ndarray) -> np.ndarray:
    seen = np.zeros(1 << 20, dtype=bool)
    seen[wanted & np.uint64(len(seen) - 1)] = True
    return seen


def _document_shingles(t: ts.Texts, widths: list[int]):
    s, e = t.runs(ts.ALNUM_WORDS)
    bounds, h = t.per_text(s), t.hashes(s, e)
    return bounds, h, [(w, ts.windows(h, w), ts.window_starts(bounds, w)) for w in widths]


def shingle_counts(docs: DataFrame, text: str, shared) -> np.ndarray:
    """Occurrences in all documents of each shingle in the broadcast table ``(hashes, widths)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, widths = shared.value
        total, seen = np.zeros(len(wanted), np.int64), _marks(wanted)
        for batch in batches:
            for t in ts.blocks(batch.column(0), lower=True):
                for _, keys, valid in _document_shingles(t, widths)[2]:
                    at, place = _lookup(keys, wanted, seen)
                    total += np.bincount(place[valid[at]], minlength=len(wanted))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["shingle", "n"])

    counts = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    out = np.zeros(len(shared.value[0]), np.int64)
    for r in counts.collect():  # one row for each shingle of this part of the benchmark at most
        out[r["shingle"]] = r["n"]
    return out


@dataclass
class Prefixes:
    """The windows of a part of the benchmark, found by their rarest shingle."""

    windows: Windows
    wanted: np.ndarray
    widths: list[int]
    window: np.ndarray
    offset: np.ndarray
    first: np.ndarray

    def passages(self, t: ts.Texts) -> tuple[np.ndarray, list[tuple[int, int, int, str]]]:
        """Word counts of a block, and its hit passages (text, first word, word past the end, item)."""
        bounds, h, grams = _document_shingles(t, self.widths)
        begin, seen = [], _marks(self.wanted)
        for _, keys, valid in grams:
            at, place = _lookup(keys, self.wanted, seen)
            at, place = at[valid[at]], place[valid[at]]
            n = self.first[place + 1] - self.first[place]
            pair = np.repeat(self.first[place] - np.cumsum(n) + n, n) + np.arange(n.sum())
            begin.append((np.repeat(at, n) - self.offset[pair], self.window[pair], np.repeat(at, n)))
        start, window, at = (np.concatenate(x) for x in zip(*begin)) if begin else (np.zeros(0, np.int64),) * 3
        text = np.searchsorted(bounds, at, side="right") - 1
        size = self.windows.lengths[window]
        keep = (start >= bounds[text]) & (start + size <= bounds[text + 1])
        start, window, text, size = start[keep], window[keep], text[keep], size[keep]
        for k in range(WINDOW):
            same = (k >= size) | (h[np.minimum(start + k, len(h) - 1)] == self.windows.words[window, k]) if len(h) else size > 0
            start, window, text, size = start[same], window[same], text[same], size[same]
        hits: dict[tuple, list] = {}
        for i in np.lexsort((start, text)).tolist():
            s, e, b = int(start[i]), int(start[i] + size[i]), int(bounds[text[i]])
            for name in self.windows.items[self.windows.item_from[window[i]] : self.windows.item_from[window[i] + 1]]:
                spans = hits.setdefault((int(text[i]), name), [])
                if spans and s - b <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], e - b)
                else:
                    spans.append([s - b, e - b])
        return np.diff(bounds), sorted(((i, s, e, name) for (i, name), spans in hits.items() for s, e in spans),
                                       key=lambda x: x[:3])


def _prefixes(docs: DataFrame, text: str, part: DataFrame) -> Prefixes:
    """Read one part of the benchmark and order its shingles by their number in the corpus."""
    rows = part.collect()
    windows = Windows.of([r["item"] for r in rows], pa.array([r["text"] for r in rows], pa.string()))
    keys, width, window, offset = windows.shingles()
    wanted, place = np.unique(keys, return_inverse=True)
    widths = sorted(set(width.tolist()))
    if not len(wanted):
        return Prefixes(windows, wanted, [], window, offset, np.zeros(1, np.int64))
    context = docs.sparkSession.sparkContext
    n = shingle_counts(docs, text, context.broadcast((wanted, widths)))[place]
    order = np.lexsort((offset, n, window))
    rarest = order[np.append(True, window[order][1:] != window[order][:-1])]
    rarest = rarest[n[rarest] > 0]  # a window whose rarest shingle is nowhere occurs nowhere
    rarest = rarest[np.argsort(keys[rarest], kind="stable")]
    used, first = np.unique(keys[rarest], return_index=True)
    return Prefixes(windows, used, sorted(set(width[rarest].tolist())), window[rarest], offset[rarest],
                    np.append(first, len(rarest)))


def _scanner(shared):
    @F.arrow_udf(FOUND)
    def scan(text: pa.Array) -> pa.Array:
        index, words, offsets, flat = shared.value, [], [0], []
        for t in ts.blocks(text, lower=True):
            n, hits = index.passages(t) if len(index.wanted) else (np.diff(t.per_text(t.runs(ts.ALNUM_WORDS)[0])), [])
            words.append(n)
            offsets += (offsets[-1] + np.cumsum(np.bincount([x[0] for x in hits], minlength=t.size))).tolist() if hits else [offsets[-1]] * t.size
            flat += hits
        passages = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array([x[i] for x in flat], kind) for i, kind in ((1, pa.int64()), (2, pa.int64()), (3, pa.string()))],
            ["first", "past", "item"]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(words) if words else [], pa.int64()), passages], ["n_words", "passages"])

    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark passages in every document.

    Returns the struct ``row`` with the columns of ``docs`` other than the
    text (so extra columns may bear any name), ``n_words`` and ``passages``:
    word ranges with the item found there, overlapping ranges of an item
    joined.  Documents without a passage have an empty list; repeated rows are
    kept.  Without benchmark items no document has passages.
    """
    items = benchmark.select(benchmark[item].cast("string").alias("item"), benchmark[item_text].alias("text")).filter(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    row = F.struct(*[docs[c] for c in docs.columns if c != text]).alias("row")
    context, results = docs.sparkSession.sparkContext, []
    for p in range(parts):
        index = _prefixes(docs, text, items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == p))
        found = _scanner(context.broadcast(index))(docs[text])
        results.append(docs.select(row, F.xxhash64(docs[text]).alias("same"), found.alias("found")))
    if parts == 1:
        return results[0].select("row", "found.*")
    # Every part gives one result for each row; equal rows have equal results and are counted.
    together = results[0]
    for more in results[1:]:
        together = together.unionAll(more)
    merged = together.groupBy("row", "same").agg(
        F.count(F.lit(1)).alias("n"), F.first("found.n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.passages")))).alias("passages"))
    return merged.select("row", "n_words", "passages", F.explode(F.sequence(F.lit(1), (F.col("n") / parts).cast("int"))).alias("copy")).drop("copy")


def hit_words(passages: Column) -> Column:
    """Number of words covered by at least one passage; ``passages`` is sorted by first word."""
    start = F.struct(F.lit(0).cast("long").alias("past"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(passages), start, lambda a, x: F.struct(
        F.greatest(a["past"], x["past"]).alias("past"),
        (a["n"] + F.greatest(F.lit(0), x["past"] - F.greatest(a["past"], x["first"]))).alias("n")), lambda a: a["n"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    named = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("whole"), docs[text].alias("text"))
    return find_passages(named, benchmark).filter(F.size("passages") == 0).select("row.whole.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items in every document of ``<root>/documents.parquet``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("passages", lambda p: p["item"]), lambda i: i.isNotNull())))
    n_hit = hit_words(F.col("passages"))
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "passages")
