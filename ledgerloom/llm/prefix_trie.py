"""Prefix trie of conversations: which of them begin with the same turns.

A turn is known by two hashes of its role and text, a conversation by the list
of its turns' hashes.  The lists are dealt to shards by range, so all that begin
alike are neighbours, also across shards.  A shard pads its lists to matrices of
turn ids and sorts them (lexsort).  Where two neighbours first differ, and in all
columns behind (accumulated by OR), new nodes start; a sum between the starts
(reduceat) gives every node's values, depth by depth.

Each shard also knows the list just before its first one.  So all values add up,
and the nodes on a shard's first and last list, which neighbouring shards may
hold as well, are combined by a plain aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.common import materialize

# A shard holds about this many turns.
SHARD_TURNS = 1_000_000
# Turns that are sorted at once; neighbours that agree in all of them are sorted by the next ones.
COLUMNS = 4
# Stands behind a list's last turn; smaller than any id.
END = np.iinfo(np.int64).min
# Conversations whose ids are joined into one row before the digests.
PIECE_IDS = 500

NODE = ("path binary, open boolean, depth int, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "parent_conv_id long, parent_path binary")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Stored table of each conversation's turns in order: ``conv_id``, ``ids`` (two for each turn) and ``words``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Null turns come first,
    equal ones in the order of their hashes; a null role or text is empty.  Rows
    without a ``conv_id`` belong to no conversation.  ``conversations`` names further
    ``conv_id`` that may have no turns.  A conversation's ids (24 bytes a turn)
    have to fit into a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    spoken = turns.filter("conv_id is not null").select("conv_id", F.struct(
        "turn", F.greatest(F.xxhash64(role, text), F.lit(int(END) + 1)).alias("a"), F.greatest(F.xxhash64(text, F.lit(1), role), F.lit(int(END) + 1)).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("t"))
    if conversations is not None:
        spoken = spoken.unionByName(conversations.filter("conv_id is not null").select("conv_id").distinct().withColumn(
            "t", F.lit(None).cast(spoken.schema["t"].dataType)))
    # Nulls are not collected, so a conversation without turns has an empty list.
    ordered = spoken.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return materialize(ordered.select("conv_id", F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"]))).alias("ids"),
                                      F.transform("t", lambda t: t["words"]).alias("words")), "conversation-paths")


def _padded(ids: np.ndarray, first: np.ndarray, length: np.ndarray, depth: int) -> np.ndarray:
    """The turns from ``depth`` on of some lists, two columns for each of ``COLUMNS`` turns."""
    at = 2 * depth + np.arange(2 * COLUMNS)
    inside = at < 2 * length[:, None]
    return np.where(inside, ids[np.where(inside, 2 * first[:, None] + at, 0)] if len(ids) else END, END)


def sorted_paths(ids: np.ndarray, first: np.ndarray, length: np.ndarray, conv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the lists, shorter ones first and equal ones by ``conv``, and the turns each shares with the one before."""
    order, shared = np.argsort(conv, kind="stable"), np.zeros(len(conv), np.int64)
    at, tie, depth = np.arange(len(conv)), np.zeros(len(conv), np.int64), 0
    while len(at):
        rows = order[at]
        matrix = _padded(ids, first[rows], length[rows], depth)
        by = np.lexsort((*matrix.T[::-1], tie))
        order[at], matrix = rows[by], matrix[by]
        change = (matrix[1:] != matrix[:-1]).reshape(-1, COLUMNS, 2).any(axis=2) | (tie[1:] != tie[:-1])[:, None]
        changed = np.logical_or.accumulate(change, axis=1)
        shared[at[1:]] += (~changed).sum(axis=1)
        # Lists that agree so far and go on stay for the next columns.
        tie = np.append(0, np.cumsum(changed[:, -1])) if len(at) else tie
        open_ = (np.bincount(tie)[tie] > 1) & (matrix[:, -1] != END)
        at, tie, depth = at[open_], tie[open_], depth + COLUMNS
    shared[1:] = np.minimum(shared[1:], length[order[1:]])
    return order, shared


def _path_name(ids: np.ndarray) -> bytes:
    return hashlib.blake2b(ids.astype(np.int64).tobytes(), digest_size=16).digest()


def _beginnings(ids: np.ndarray, depth: int) -> list[bytes]:
    """Path names of the list's beginnings of up to ``depth`` turns."""
    known, out = hashlib.blake2b(digest_size=16), []
    for d in range(depth + 1):
        out.append(known.digest())
        known.update(ids[2 * d : 2 * d + 2].tobytes())
    return out


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a column of lists, and the length of each list."""
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.diff(column.offsets.to_numpy()).astype(np.int64)


def shard_nodes(shard: pa.Table) -> pa.Table:
    """Nodes of one shard's lists; those that other shards may hold as well are ``open``, and their values add up.

    The row that is not ``inside`` is the list in front of the shard's first one.
    Open nodes and those at which a list ends have a ``path``, which names their turns.
    """
    inside = shard.filter(shard["inside"])
    ids, length = _lists(inside["ids"])
    length, words, conv = length // 2, _lists(inside["words"])[0], inside["conv_id"].to_numpy()
    start, n = np.cumsum(length) - length, len(conv)
    order, shared = sorted_paths(ids, start, length, conv)
    conv, start, length = conv[order], start[order], length[order]
    first, last = (ids[2 * start[k] : 2 * (start[k] + length[k])] for k in (0, -1))
    shared[0], ended = -1, np.append(-1, length[:-1])
    if n < len(shard):
        before, _ = _lists(shard.filter(pc.invert(shard["inside"]))["ids"])
        both = min(len(first), len(before)) // 2
        differs = (first[: 2 * both] != before[: 2 * both]).reshape(-1, 2).any(axis=1)
        shared[0], ended[0] = int(np.argmax(differs)) if differs.any() else both, len(before) // 2
    total = np.concatenate([[0], np.cumsum(words)])
    # Words that a list need not repeat, since the list before has them.
    spared = total[start + np.maximum(shared, 0)] - total[start]
    # A list that begins with the whole list before takes the place of that leaf.
    extends = (shared == ended) & (shared >= 0)
    # Beyond this depth, no other list of the shard shares the node.
    reach = np.maximum(shared, np.append(shared[1:], -1))
    parts, parent, active = [], np.zeros(n, np.int64), np.arange(n)
    for d in range(int(reach.max()) + 1):
        active = active[reach[active] >= d]
        follows = shared[active] >= d
        begins = np.flatnonzero(~follows | (active == 0))
        size = np.diff(np.append(begins, len(active)))
        lowest = np.minimum.reduceat(conv[active], begins)
        above = total[start[active] + max(d - 1, 0)] - total[start[active]]
        parts.append((active[begins], np.full(len(begins), d), lowest, size,
                      np.add.reduceat((length[active] > d) & (shared[active] <= d), begins, dtype=np.int64),
                      size - np.add.reduceat(extends[active] & follows, begins, dtype=np.int64),
                      np.add.reduceat(np.where(follows, spared[active] - above, 0), begins), parent[active[begins]]))
        parent[active] = np.repeat(lowest, size)
    alone = length - reach
    row = np.repeat(np.arange(n), alone)
    depth = reach[row] + 1 + np.arange(len(row)) - np.repeat(np.cumsum(alone) - alone, alone)
    one = np.ones(len(row), np.int64)
    parts.append((row, depth, conv[row], one, (depth < length[row]) * one, one, 0 * one, np.where(depth == reach[row] + 1, parent[row], conv[row])))
    row, depth, lowest, size, children, leaves, saved, parent = map(np.concatenate, zip(*parts))

    # Turns that each list shares with the last one and with the first one: these nodes may go on in other shards.
    with_last = np.minimum.accumulate(np.append(shared[1:], length[-1])[::-1])[::-1]
    with_first = np.minimum(np.minimum.accumulate(np.append(length[0], shared[1:])), shared[0])
    names = pa.array([*_beginnings(first, int(shared[0])), *_beginnings(last, int(length[-1]))], pa.binary())

    def open_path(depth: np.ndarray) -> pa.Array:
        by_last = with_last[row] >= depth
        shut = (depth < 0) | ~(by_last | (with_first[row] >= depth))
        return names.take(pa.array(np.where(by_last, shared[0] + 1 + depth, depth), mask=shut))

    path, above = open_path(depth), open_path(depth - 1)
    # The shortest list of a node comes first.
    ends = [_path_name(ids[2 * start[r] : 2 * (start[r] + length[r])]) if e else None for r, e in zip(row.tolist(), (depth == length[row]).tolist())]
    inner = above.is_null().to_numpy(zero_copy_only=False) & (depth > 0)
    return pa.table([pc.coalesce(path, pa.array(ends, pa.binary())), path.is_valid(), pa.array(depth.astype(np.int32)),
                     *map(pa.array, (lowest, size, children, leaves, saved)), pa.array(parent, mask=~inner), above],
                    names=["path", "open", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "parent_conv_id", "parent_path"])


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the stored ``paths``, the empty one (depth 0) included.

    ``conv_id`` is the smallest conversation that begins so, and with ``depth`` it
    identifies the node; ``parent_conv_id`` is that of the node one turn shorter.
    ``n_convs`` conversations begin so, ``n_children`` nodes are one turn longer, and
    ``n_leaves`` nodes from here on have no child.  ``saved_tokens`` are the words that
    storing each node from here on once saves.  ``path`` names the turns of a node at
    which a conversation ends (see ``ending_digests``).  Without conversations there are no nodes.
    """
    turns = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranged = paths.repartitionByRange(max(1, -(-turns // SHARD_TURNS)), "ids", "conv_id").withColumn("shard", F.spark_partition_id())
    shards = materialize(ranged, "conversation-shards").withColumn("inside", F.lit(True))
    ends = shards.groupBy("shard").agg(F.max(F.struct("ids", "conv_id")).alias("last"))
    # One row for each shard.
    before = ends.select("shard", F.lag("last").over(Window.orderBy("shard")).alias("last")).filter("last is not null").select(
        "last.conv_id", "last.ids", F.array().cast("array<int>").alias("words"), "shard", F.lit(False).alias("inside"))
    parts = materialize(shards.unionByName(before).groupBy("shard").applyInArrow(shard_nodes, NODE), "trie-parts")
    values = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    joined = materialize(parts.filter("open").groupBy("path", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in values], F.min("parent_path").alias("parent_path")), "trie-joined")
    nodes = parts.filter("not open").drop("open").unionByName(joined, allowMissingColumns=True)
    above = joined.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above"))
    return nodes.join(above, "parent_path", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *values, "path")


def ending_digests(paths: DataFrame) -> DataFrame:
    """For each distinct whole ``path``, the SHA-256 of the conversations that consist of it.

    ``digest`` is that of their decimal ids in ascending order, joined by commas.
    Tasks join neighbouring ids to rows first; the digest then reads these rows in
    order, one at a time.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for ids, conv in zip(batch["ids"], batch["conv_id"].to_pylist()):
                path = ids.values
                if out and out[-1][0].equals(path) and len(out[-1][1]) < PIECE_IDS:
                    out[-1][1].append(conv)
                else:
                    out.append((path, [conv]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_path_name(p.to_numpy(zero_copy_only=False)) for p, _ in out], pa.binary()), pa.array([c[0] for _, c in out], pa.int64()),
                 pa.array([",".join(map(str, c)) for _, c in out], pa.string())], ["path", "first", "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list = []

        def rows(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in done], pa.binary()), pa.array([h.hexdigest() for _, h in done], pa.string())], ["path", "digest"])

        for batch in batches:
            for path, piece in zip(batch["path"].to_pylist(), batch["piece"].to_pylist()):
                if found and found[-1][0] == path:
                    found[-1][1].update(f",{piece}".encode())
                else:
                    found.append((path, hashlib.sha256(piece.encode())))
            yield rows(found[:-1])
            found = found[-1:]
        yield rows(found)

    pieces = paths.select("ids", "conv_id").repartitionByRange("ids", "conv_id").sortWithinPartitions("ids", "conv_id").mapInArrow(
        join, "path binary, first long, piece string")
    return pieces.repartition("path").sortWithinPartitions("path", "first").mapInArrow(digest, "path binary, digest string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie with ``ends_sha256``, the digest of the conversations that end there (of nothing, if none does)."""
    paths = conversation_paths(turns, conversations)
    nodes, ends = prefix_trie(paths), ending_digests(paths)
    return nodes.join(ends, "path", "left").select(
        *[F.col(c).cast("long").alias(c) for c in nodes.columns if c != "path"], F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
