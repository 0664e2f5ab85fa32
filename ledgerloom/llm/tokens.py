"""Token ids of whole texts, stored once for the packing operators.

The tokenizer is a byte-level BPE file that splits text at white space before
it merges.  A long text can therefore be cut before any single space between two
visible characters without changing its ids.  A task reads the vocabulary once and
frees it at its end.  The file's vocabulary is applied by the faster of the two
public BPE libraries; the strings of special tokens are ordinary text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgerloom.llm.textscan import release_memory
from ledgerloom.operators.common import materialize

END_OF_TEXT = 1
# Texts of more characters are encoded in stretches of about this many.
STRETCH_CHARACTERS = 1 << 20
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Rows that are packed together hold about this many tokens.
GROUP_TOKENS = 4_000_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Bytes and id of every token of a byte-level BPE file whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    vocab, merges = model["vocab"], model["merges"]
    joined = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in merges]
    if any(vocab[m] != 256 + i for i, m in enumerate(joined)):
        raise ValueError(f"the ids in {path} do not follow the order of its merges")
    # The file writes a byte as itself if it is a visible Latin-1 character, and the others from U+0100 on.
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    return {bytes(letters[c] for c in t): i for t, i in vocab.items() if i < 256 + len(merges)}


class Encoder:
    """Ids of whole texts; long ones are encoded in stretches, so that the working memory stays bounded."""

    def __init__(self, path: str):
        self.tokenizer = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=read_vocabulary(path), special_tokens={})

    def encode(self, text: str, kind: str) -> np.ndarray:
        """Ids of the text and the end-of-text id."""
        parts, at = [], 0
        while at < len(text):
            cut = BETWEEN_WORDS.search(text, at + STRETCH_CHARACTERS)
            end = cut.start() if cut else len(text)
            parts.append(np.array(self.tokenizer.encode_ordinary(text[at:end]), kind))
            at = end
        return np.concatenate([*parts, np.array([END_OF_TEXT], kind)])


def id_type(path: str) -> str:
    """Smallest unsigned type for the ids of the tokenizer, as a NumPy type name."""
    return "<u2" if len(read_vocabulary(path)) <= 1 << 16 else "<u4"


def binary_array(parts: list[np.ndarray]) -> pa.Array:
    """Arrow column of the raw bytes of each array."""
    offsets = np.concatenate([[0], np.cumsum([p.nbytes for p in parts], dtype=np.int64)]).astype(np.int32)
    data = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def token_column(path: str, kind: str):
    """Function of a text column: its ids and the end-of-text id, as bytes of type ``kind``."""

    @F.arrow_udf(BinaryType())
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(path)
        for text in batches:
            yield binary_array([encoder.encode(x.as_py() or "", kind) for x in text])
        del encoder
        release_memory()

    return encode


def token_groups(docs: DataFrame, text: str, source: str | None, path: str, stretch: int | None = None) -> tuple[DataFrame, str]:
    """Stored table of every document's ids, dealt into groups of about ``GROUP_TOKENS`` tokens.

    Columns: ``row`` (all columns but the text), ``source``, ``tokens``,
    ``size`` (their number) and ``part`` (the group).  A null text is empty
    and has the end-of-text id alone.  With ``stretch``, longer documents are
    dealt in even stretches of at most so many tokens: ``tokens`` holds one of
    them, and ``first`` is the number of the document's tokens before it.
    """
    kind = id_type(path)
    width = np.dtype(kind).itemsize
    label = docs[source].cast("string") if source else F.lit(None).cast("string")
    encoded = docs.select(F.struct(*[docs[c] for c in docs.columns if c != text]).alias("row"), label.alias("source"),
                          token_column(path, kind)(docs[text]).alias("tokens"))
    table = materialize(encoded.withColumn("size", (F.octet_length("tokens") / width).cast("long"))
                        .withColumn("id", F.monotonically_increasing_id()), "tokens")
    total = table.agg(F.sum("size")).first()[0] or 0
    groups = max(1, -(-total // GROUP_TOKENS))
    if stretch is None:
        return table.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups))), kind
    step = F.ceil(F.col("size") / F.ceil(F.col("size") / stretch))
    cuts = F.transform(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, step), lambda first: F.struct(
        first.alias("first"), F.substring("tokens", (first * width + 1).cast("int"), (step * width).cast("int")).alias("tokens")))
    dealt = table.select("row", "source", "size", "id", F.inline(cuts))
    return dealt.withColumn("part", F.pmod(F.xxhash64("id", "first"), F.lit(groups))), kind
