"""Language identification by cross-parsing entropy.

For each language, a suffix automaton of labelled text recognises every string
that occurs in it.  A text is parsed greedily into the longest such strings.  Text
in the same language needs few, long phrases; the language with the fewest
phrases wins.

Texts are parsed whole, in stretches of ``STRETCH`` bytes that advance side by
side; a phrase ends with its stretch, for every language alike.  A character that
the labelled text lacks counts as one more phrase.

The labelled text is a sample: ``SAMPLE_BYTES`` for each language, in short
passages from all over ``SAMPLE_DOCUMENTS`` different texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerloom.llm import textscan as ts

STRETCH = 256
# The model is fitted on this much text of so many labelled documents for each language.
SAMPLE_BYTES = 24_000
SAMPLE_DOCUMENTS = 80
# Longer texts give passages of at most this many bytes.
PASSAGE_BYTES = 100
NO_LANGUAGE = "und"

# Letters count without case; all other ASCII characters are one space.
_CLASSES = np.zeros(256, np.uint8)
_CLASSES[0x61:0x7B] = _CLASSES[0x41:0x5B] = np.arange(1, 27)
_CLASSES[0x80:] = np.arange(27, 155)
_END = 155
_ALPHABET = 156
_LETTERS = ts.byte_class((0x41, 0x5A), (0x61, 0x7A))


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        state, p = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                twin = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
                link[q] = link[state] = twin
        last = state
    return moves


def parse_table(sample: bytes) -> np.ndarray:
    """Next state of every state and symbol, times two, plus one where a new phrase begins."""
    moves = suffix_automaton(_CLASSES[np.frombuffer(sample, np.uint8)].tolist())
    start = np.zeros(_ALPHABET, np.int64)
    for c, to in moves[0].items():
        start[c] = to
    table = np.tile(start * _ALPHABET * 2 + 1, (len(moves), 1))
    for s, row in enumerate(moves):
        for c, to in row.items():
            table[s, c] = to * _ALPHABET * 2
    table[:, _END] = 0
    return table.astype(np.int32).reshape(-1)


@dataclass
class Languages:
    names: list[str]
    tables: list[np.ndarray]

    def phrases(self, t: ts.Texts) -> np.ndarray:
        """Phrases of every text of a block in each language."""
        lengths = t.ends - t.starts
        lanes = -(-lengths // STRETCH)
        text = np.repeat(np.arange(t.size), lanes)
        begin = t.starts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * STRETCH
        codes = np.append(_CLASSES[t.buf], np.full(STRETCH, _END, np.uint8))
        at = begin[None, :] + np.arange(STRETCH)[:, None]
        steps = np.where(at < t.ends[text][None, :], codes[at], np.uint8(_END)).astype(np.int32)
        out = np.zeros((t.size, len(self.names)))
        for i, table in enumerate(self.tables):
            state, count = np.zeros(len(text), np.int32), np.ones(len(text), np.int32)
            for row in steps:
                value = table[state + row]
                count += value & 1
                state = value >> 1
            out[:, i] = np.bincount(text, weights=count, minlength=t.size)
        return out


def fit_languages(labelled: DataFrame, text: str, language: str) -> Languages:
    """Learn from a bounded sample: the texts of each language with the lowest hashes.

    Equal texts of a language count once.  Each text gives an equal part of
    ``SAMPLE_BYTES``: all of it if it is no longer than that, or else passages
    at hashed positions, one in each of as many even sections of the text.  The
    sample is chosen by hashes alone, so no other text is sorted or moved.
    """
    known = labelled.filter(labelled[language].isNotNull() & (F.length(labelled[text]) > 0)).select(
        labelled[language].alias("language"), labelled[text].cast("binary").alias("text"), F.xxhash64(labelled[text]).alias("rank"))
    ranks = known.groupBy("language", "rank").agg(F.lit(1).alias("one"))
    nth = F.row_number().over(Window.partitionBy("language").orderBy("rank"))
    first = ranks.withColumn("nth", nth).filter(F.col("nth") <= SAMPLE_DOCUMENTS)
    # At most SAMPLE_DOCUMENTS rows of three short values for each language of the model, so it is safe to broadcast.
    chosen = F.broadcast(first.select("language", "rank", F.count("*").over(Window.partitionBy("language")).alias("texts")))
    part = F.floor(F.lit(SAMPLE_BYTES) / F.col("texts"))
    passages = known.join(chosen, ["language", "rank"]).select("language", "rank", _passages(F.col("text"), F.col("rank"), part).alias("passages"))
    samples: dict[str, list[bytes]] = {}
    for r in passages.groupBy("language", "rank").agg(F.min("passages").alias("passages")).orderBy("language", "rank").collect():
        samples.setdefault(r["language"], []).extend(map(bytes, r["passages"]))
    names = sorted(samples)
    return Languages(names, [parse_table(b" ".join(samples[n])) for n in names])


def _passages(text: Column, seed: Column, part: Column) -> Column:
    """Passages from all over a binary text, ``part`` bytes together, or the whole text if it is no longer."""
    size, count = F.octet_length(text), F.ceil(part / PASSAGE_BYTES)
    length, section = F.floor(part / count), F.floor(size / count)

    def passage(i: Column) -> Column:
        start = F.floor(i * size / count) + F.pmod(F.xxhash64(seed, i), section - length + 1)
        return F.substring(text, (start + 1).cast("int"), length.cast("int"))

    return F.when(size <= part, F.array(text)).otherwise(F.transform(F.sequence(F.lit(0).cast("long"), count - 1), passage))


def language_column(session: SparkSession, model: Languages):
    """Function of a text column: ``language`` and a ``score`` from 0 to 1.

    The score is the runner-up's share of the phrases of the best two
    languages.  A null text, one without letters, or a model without languages
    gives "und" with score 0; a tie goes to the first name.
    """
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf(StructType([StructField("language", StringType()), StructField("score", DoubleType())]))
    def identify(text: pa.Array) -> pa.Array:
        known, names, scores = shared.value, [], []
        for t in ts.blocks(text, block_bytes=1 << 20):
            letters = np.flatnonzero(_LETTERS[t.buf[: t.used]])
            spoken = np.searchsorted(letters, t.ends) > np.searchsorted(letters, t.starts)
            for i in np.flatnonzero(~spoken & (t.ends > t.starts)).tolist():
                spoken[i] = any(map(str.isalpha, text[t.first + i].as_py()))
            if not known.names:
                spoken[:] = False
            phrases = np.column_stack([known.phrases(t), np.full(t.size, np.inf)])
            best = phrases.argmin(axis=1)
            two = np.sort(phrases, axis=1)[:, :2] if known.names else np.ones((t.size, 2))
            share = np.where(np.isinf(two[:, 1]), 1.0, two[:, 1] / np.maximum(1, two[:, 0] + np.where(np.isinf(two[:, 1]), 0, two[:, 1])))
            names += [known.names[b] if s else NO_LANGUAGE for b, s in zip(best.tolist(), spoken.tolist())]
            scores.append(np.where(spoken, share, 0.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                          ["language", "score"])

    return identify


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document in ``<root>/documents.parquet``.

    One document in five, by the checksum of its id, is held out of the fit.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_languages(docs.filter(~held_out), "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"), language_column(spark, model)(docs["text"]).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
