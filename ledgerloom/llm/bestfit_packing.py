"""Best-fit-decreasing packing of token ids into fixed-length rows.

Documents longer than a row are split without loss: full rows first, then the
rest as one more piece.  Pieces are placed from the longest to the shortest,
each into the row with the least free space that still holds it.  A segment
tree over the possible free spaces finds that row in a few steps.

Documents are packed in groups of bounded token counts, in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ledgerloom.llm import tokens as tk

ROW_TOKENS = 2048
PADDING = 0


class FreeSpace:
    """Rows by their free space, from 1 to ``largest``: finds the tightest that is large enough."""

    def __init__(self, largest: int):
        self.leaves = 1 << (largest + 1).bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(largest + 1)]

    def _change(self, free: int, by: int) -> None:
        node = self.leaves + free
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, row: int, free: int) -> None:
        if free:
            self.rows[free].append(row)
            self._change(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least free space of ``need`` or more, with that space."""
        node = self.leaves + need
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return self.rows[free].pop(), free


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Pieces (row, document, first token, tokens), by row and in the order of placement."""
    full = sizes // capacity
    doc = np.repeat(np.arange(len(sizes)), full)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
    whole = np.column_stack([np.arange(len(doc)), doc, nth * capacity, np.full(len(doc), capacity)])
    rest = sizes - full * capacity
    open_rows, rows, placed = FreeSpace(capacity), len(doc), []
    for d in np.argsort(-rest, kind="stable").tolist():
        need = int(rest[d])
        if not need:
            break
        found = open_rows.take(need)
        row, free = found or (rows, capacity)
        rows += found is None
        placed.append((row, d, int(full[d]) * capacity, need))
        open_rows.put(row, free - need)
    both = np.concatenate([whole, np.array(placed, dtype=np.int64).reshape(-1, 4)])
    return both[np.argsort(both[:, 0], kind="stable")]


def pack_best_fit(docs: DataFrame, text: str = "text", tokenizer: str | None = None, capacity: int = ROW_TOKENS) -> DataFrame:
    """Rows of ``capacity`` token ids that hold all documents.

    One row for each sequence: ``sequence_id``; ``input_ids``, padded with 0;
    ``cu_seqlens``, the cumulative lengths of its pieces from 0;
    ``position_ids``, which restart at 0 with every piece; and ``pieces``, the
    document (its other columns) and first token of each.  A null or empty
    text is its end-of-text id; an empty table gives no sequences.
    """
    path = tokenizer or tk.default_tokenizer()
    table, kind = tk.token_groups(docs, text, None, path)
    row = table.schema["row"]
    ints = ArrayType(IntegerType())
    piece = StructType([row, StructField("start", LongType())])
    out = StructType([StructField("sequence_id", LongType()), StructField("input_ids", ints), StructField("cu_seqlens", ints),
                      StructField("position_ids", ints), StructField("pieces", ArrayType(piece))])

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        pieces = best_fit(group["size"].to_numpy(), capacity)
        rows = int(pieces[-1, 0]) + 1
        ids, positions = np.full((rows, capacity), PADDING, np.int32), np.zeros((rows, capacity), np.int32)
        tokens, part = group["tokens"], group["part"][0].as_py()
        first = np.searchsorted(pieces[:, 0], np.arange(rows + 1))
        ends = np.cumsum(pieces[:, 3])
        offset = ends - pieces[:, 3] - np.repeat((ends - pieces[:, 3])[first[:-1]], np.diff(first))
        for (r, d, s, n), o in zip(pieces.tolist(), offset.tolist()):
            ids[r, o : o + n] = np.frombuffer(tokens[d].as_buffer(), kind)[s : s + n]
            positions[r, o : o + n] = np.arange(n)
        lengths = np.insert(offset + pieces[:, 3], first[:-1], 0).astype(np.int32)
        matrix = pa.array(np.arange(rows + 1, dtype=np.int32) * capacity)
        documents = group["row"].take(pa.array(pieces[:, 1])).combine_chunks()
        return pa.table([
            pa.array((part << 32) + np.arange(rows)), pa.ListArray.from_arrays(matrix, pa.array(ids.reshape(-1))),
            pa.ListArray.from_arrays(pa.array((first + np.arange(rows + 1)).astype(np.int32)), pa.array(lengths)),
            pa.ListArray.from_arrays(matrix, pa.array(positions.reshape(-1))),
            pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.StructArray.from_arrays(
                [documents, pa.array(pieces[:, 2])], names=["row", "start"]))], names=out.names)

    return table.select("part", "id", "row", "tokens", "size").groupBy("part").applyInArrow(pack, out)


def document_rows(spark: SparkSession, root: str) -> DataFrame:
    """All documents of ``<root>/documents.parquet`` as packed rows of token ids."""
    packed = pack_best_fit(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return packed.withColumn("pieces", F.transform("pieces", lambda p: F.struct(p["row"]["doc_id"].alias("doc_id"), p["start"].alias("start"))))
