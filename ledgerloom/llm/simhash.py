"""Near duplicates by SimHash fingerprints that differ in two bits at most.

Two bits can fall into two of a fingerprint's eight bytes, so linked fingerprints
share at least six bytes in place.  An inverted index finds them: an entry names
four byte positions (two of the pairs 0-1, 2-3, 4-5 and 6-7) and their values, and
any such pair of fingerprints has an entry in common.  Within an entry the bytes
that two fingerprints share are tallied, pairs below six are dropped, and the bits
of the rest are compared.

Entries of many fingerprints would give too many pairs.  Their fingerprints are
linked through all values one bit away instead: two fingerprints share such a
value, or one is the other's, exactly if they differ in at most two bits.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ledgerloom.llm import textscan as ts
from ledgerloom.llm.components import component_roots
from ledgerloom.operators.common import materialize

SHINGLE_WORDS = 3
SEED = 42
BITS_APART = 2
LEAST_BYTES = 8 - BITS_APART
# Pairs are formed within entries of up to so many fingerprints.
ENTRY_SIZE = 64
# Shingles whose bits are counted at once.
BLOCK_SHINGLES = 1 << 18


def shingle_ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of every shingle of consecutive texts with ``counts`` words, and the shingles of each text."""
    shingles = np.where(counts > 0, np.maximum(1, counts - SHINGLE_WORDS + 1), 0)
    place = np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    first = np.repeat(np.cumsum(counts) - counts, shingles) + place
    return first, first + np.repeat(np.minimum(counts, SHINGLE_WORDS), shingles) - 1, shingles


def text_fingerprints(texts: ts.Texts) -> np.ndarray:
    """Fingerprint of each text of a lower-cased block."""
    starts, ends = texts.runs(ts.SPACED_WORDS)
    size = ends - starts
    # All words in one buffer with one space behind each, so that every shingle is a stretch of it.
    begin = np.cumsum(size + 1) - size - 1
    inside = ts.SPACED_WORDS[texts.buf[: texts.used]]
    kept = inside | np.append(False, inside[:-1])
    body = np.where(inside, texts.buf[: texts.used], np.uint8(32))[kept].tobytes()
    words = np.diff(texts.per_text(starts))
    first, last, shingles = shingle_ranges(words)
    a, b = begin[first], begin[last] + size[last]
    owner, ones = np.repeat(np.arange(texts.size), shingles), np.zeros((texts.size, 64), np.int64)
    for k in range(0, len(a), BLOCK_SHINGLES):
        here = slice(k, k + BLOCK_SHINGLES)
        cut = map(body.__getitem__, map(slice, a[here].tolist(), b[here].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, cut, repeat(SEED)), np.uint64, len(a[here]))
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        edges = np.flatnonzero(np.append(True, owner[here][1:] != owner[here][:-1]))
        ones[owner[here][edges]] += np.add.reduceat(bits, edges, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > shingles[:, None], axis=1).view(">u8").reshape(-1).astype(np.uint64)


@F.arrow_udf(LongType())
def fingerprint(text: pa.Array) -> pa.Array:
    parts = [text_fingerprints(t) for t in ts.blocks(text, lower=True)]
    return pa.array((np.concatenate(parts) if parts else np.zeros(0, np.uint64)).view(np.int64))


def index_entries(value: Column) -> Column:
    """The six index entries of a fingerprint: which two pairs of byte positions, and the bytes there."""
    two = [F.shiftrightunsigned(value, 48 - 16 * p).bitwiseAND(0xFFFF) for p in range(4)]
    return F.array(*[F.lit(k << 32).cast("long") + F.shiftleft(two[p], 16) + two[q] for k, (p, q) in enumerate(combinations(range(4), 2))])


def listed_pairs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the two members of every pair within consecutive lists of the given sizes."""
    left = np.arange(sizes.sum())
    behind = np.repeat(np.cumsum(sizes), sizes) - left - 1
    first = np.repeat(left, behind)
    return first, first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(behind) - behind, behind)


@F.arrow_udf(ArrayType(StructType([StructField("a", LongType()), StructField("b", LongType())])))
def linked_pairs(entry: pa.Array) -> pa.Array:
    """Linked pairs of each entry's fingerprints."""
    values, sizes = entry.flatten().to_numpy(), np.diff(entry.offsets.to_numpy())
    a, b = listed_pairs(sizes)
    differing = values[a] ^ values[b]
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    a, b, differing = a[shared >= LEAST_BYTES], b[shared >= LEAST_BYTES], differing[shared >= LEAST_BYTES]
    near = np.bitwise_count(differing.view(np.uint64)) <= BITS_APART
    a, b = a[near], b[near]
    bounds = np.searchsorted(a, np.append(0, np.cumsum(sizes))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"]))


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints (``value``) that join all those two bits apart or less."""
    entries = distinct.select("value", F.explode(index_entries(F.col("value"))).alias("entry"))
    counts = materialize(entries.groupBy("entry").count().filter("count > 1"), "index-entries")
    shared = entries.join(counts, "entry")
    lists = shared.filter(F.col("count") <= ENTRY_SIZE).groupBy("entry").agg(F.collect_list("value").alias("values"))
    links = lists.select(F.explode(linked_pairs("values")).alias("link")).select("link.*")
    crowded = shared.filter(F.col("count") > ENTRY_SIZE).select("value").distinct()
    nearby = F.array("value", *[F.col("value").bitwiseXOR(F.lit((1 << k) - (1 << 64 if k == 63 else 0))) for k in range(64)])
    around = crowded.select("value", F.explode(nearby).alias("near"))
    # The value nearby stands for itself, whether or not a text has it: it is at most one bit from all it joins.
    lowest = around.groupBy("near").agg(F.min("value").alias("a"), F.max("value").alias("z")).filter("a < z")
    joined = around.join(lowest, "near").filter("value > a").select("a", F.col("value").alias("b"))
    return links.unionAll(joined)


def simhash_groups(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Fingerprint and group of every document: ``id``, ``fingerprint`` and ``first_id``.

    ``first_id`` is the smallest id that links reach, the document's own included;
    a null id is the smallest only in a group without others.  A text has its
    three-word shingles, repeats included; with fewer words, the whole sequence is
    one; a null text or one without words has fingerprint 0 and is linked like any
    other.  Repeated rows stay separate rows of one group.  An empty table gives an
    empty result.
    """
    marked = materialize(docs.select(docs[id_column].alias("id"), fingerprint(docs[text]).alias("fingerprint")), "fingerprints")
    distinct = materialize(marked.groupBy(F.col("fingerprint").alias("value")).agg(F.min("id").alias("id")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct))
    grouped = distinct.join(roots, F.col("value") == F.col("node"), "left").select("value", "id", F.coalesce("root", "value").alias("group"))
    first = grouped.groupBy("group").agg(F.min("id").alias("first_id"))
    named = materialize(grouped.join(first, "group").select("value", "first_id"), "fingerprint-groups")
    return marked.join(named, F.col("fingerprint") == F.col("value")).select("id", "fingerprint", "first_id")


def document_simhash(spark: SparkSession, root: str) -> DataFrame:
    """SimHash group of every document in ``<root>/documents.parquet``."""
    found = simhash_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("first_id").alias("component_id"))
