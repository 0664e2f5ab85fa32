"""Packing documents into training windows that keep a mixture of sources.

Every source is a queue of documents.  Deficit round-robin fills one window of
``WINDOW`` tokens after another: each window adds the source's share of it to
its deficit, and the source that lags most goes first.  What a source gets too
much or too little in one window is made up in the next ones.

Groups of documents are packed in parallel.  A group places all its documents,
so its sources' rates follow from what it holds of them: all sources then last
as long in the group as in the whole corpus, and no window makes up for another
group.  Long documents are dealt to groups in stretches, so none fills a group.
Only the last window of a group is padded.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ledgerloom.llm import tokens as tk

WINDOW = 2048
# A source places at least this many tokens at a time, or the rest of a document or window.
LEAST_PIECE = 256
# Longer documents are dealt to the groups in even stretches of at most this many tokens.
STRETCH = 4 * WINDOW


def round_robin(queues: dict[str, deque], shares: dict[str, float]) -> Iterator[tuple[int, int, int]]:
    """Pieces (document, first token, tokens) in the order of the stream.

    ``queues`` holds (document, tokens) by source.  An empty queue gives up its
    share to the others, so every token is placed.
    """
    deficit, done, room = dict.fromkeys(queues, 0.0), dict.fromkeys(queues, 0), WINDOW
    active = [s for s in sorted(queues) if queues[s]]
    while active:
        whole = sum(shares.get(s, 0.0) for s in active)
        # The deficits always add up to the window's free room, also after a source has ended.
        due = room - sum(deficit[s] for s in active)
        for s in active:
            deficit[s] += due * (shares.get(s, 0.0) / whole if whole > 0 else 1 / len(active))
        # Sources without a share wait for the others to end.
        lag = [(-deficit[s], s) for s in active if whole <= 0 or shares.get(s, 0.0) > 0]
        heapify(lag)
        while room and lag:
            s = lag[0][1]
            doc, size = queues[s][0]
            take = min(size - done[s], room, max(int(deficit[s]), LEAST_PIECE))
            yield doc, done[s], take
            room -= take
            deficit[s] -= take
            done[s] += take
            if done[s] == size:
                queues[s].popleft()
                done[s] = 0
            if queues[s]:
                heapreplace(lag, (-deficit[s], s))
            else:
                heappop(lag)
        room = room or WINDOW
        active = [s for s in active if queues[s]]


def pack_mixture(docs: DataFrame, text: str = "text", source: str | None = "source", shares: dict[str, float] | None = None,
                 tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents in windows of ``WINDOW`` tokens.

    ``shares`` gives each source's part of every window for as long as the
    sources last; without it the corpus' own proportions hold.

    One row for each piece: ``row`` (the document's other columns), ``start``
    (its document's tokens before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian
    32-bit integers.  Null texts and sources are an empty text and a source of
    their own.  An empty table gives no pieces.
    """
    path = tokenizer or tk.default_tokenizer()
    table, kind = tk.token_groups(docs, text, source, path, STRETCH)
    table = table.withColumn("source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    wanted = None if shares is None else {"" if s is None else f"={s}": float(v) for s, v in shares.items()}
    if wanted:
        # At most one row for each entry of ``shares``.
        held = table.filter(F.col("source").isin(list(wanted))).groupBy("source").agg(F.sum(F.octet_length("tokens"))).collect()
        wanted = {s: wanted[s] / n for s, n in held}
    out = StructType([table.schema["row"], *[StructField(c, LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")],
                      StructField("ids", BinaryType())])

    def pack(group: pa.Table) -> pa.Table:
        names, firsts, tokens = group["source"].to_pylist(), group["first"].to_numpy(), group["tokens"]
        sizes = pc.binary_length(tokens).to_numpy() // np.dtype(kind).itemsize
        queues, rates = {}, {}
        for i in np.lexsort((firsts, group["id"].to_numpy())).tolist():
            queues.setdefault(names[i], deque()).append((i, int(sizes[i])))
        for s, queue in queues.items():
            rates[s] = sum(n for _, n in queue) * (1.0 if wanted is None else wanted.get(s, 0.0))
        pieces = np.array(list(round_robin(queues, rates)), dtype=np.int64).reshape(-1, 3)
        doc, first, length = pieces.T
        stream = np.cumsum(length) - length
        part = group["part"][0].as_py()
        ids = [np.frombuffer(tokens[d].as_buffer(), kind)[s : s + n].astype("<u4") for d, s, n in pieces.tolist()]
        return pa.table([group["row"].take(pa.array(doc)), pa.array(firsts[doc] + first), pa.array(length), group["size"].take(pa.array(doc)),
                         pa.array((part << 32) + stream // WINDOW), pa.array(stream % WINDOW), tk.binary_array(ids)], names=out.names)

    return table.groupBy("part").applyInArrow(pack, out)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where every document of ``<root>/documents.parquet`` lies in the packed sequences."""
    return packed_pieces(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Places and checksums of the pieces of ``docs``, without their ids."""
    return pack_mixture(docs.select("doc_id", "source", "text")).select(
        "row.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "row.source")
