"""Token counts of texts under a unigram model, without tokenizing every word again.

A unigram tokenizer splits a word into the pieces with the highest total score.
The best score of a word's first letters is the same for all words that share
them.  The distinct words of a block are therefore taken in the order of a
trie: each word keeps the forward scores of the prefix that it shares with the
one before, and only the rest is computed.  The token count at a word's last
letter is stored and looked up for every occurrence.

The pieces come from a public vocabulary file that lists them by frequency.
Their log-probability is estimated from their rank by Zipf's law.  A word is a
white-space separated run with a word-start mark before it; a character that no
piece covers counts one token for each of its bytes.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm import textscan as ts

WORD_START = "▁"
REMEMBERED = 400_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_scores(path: str) -> dict[str, float]:
    """Log-probability of every ordinary piece of a vocabulary file, by its rank."""
    model = SentencePieceProcessor(model_file=path)
    ordinary = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = sorted(ordinary, key=lambda i: (-model.get_score(i), i))
    total = sum(1 / (r + 10) for r in range(len(ranked)))
    return {model.id_to_piece(i): -math.log((r + 10) * total) for r, i in enumerate(ranked)}


class TrieCounter:
    """Numbers of tokens of words, with forward scores shared along their prefixes."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10

    def counts(self, words: list[str]) -> list[int]:
        """Token count of each of the sorted distinct ``words``."""
        scores, longest, out = self.scores, self.longest, []
        best, tokens, before = [0.0], [0], ""
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, n = best[end - 1] + self.unknown, tokens[end - 1] + len(word[end - 1].encode())
                for start in range(max(0, end - longest), end):
                    score = scores.get(word[start:end])
                    if score is not None:
                        total = best[start] + score
                        if total > top or total == top and tokens[start] + 1 < n:
                            top, n = total, tokens[start] + 1
                best.append(top)
                tokens.append(n)
            out.append(tokens[-1])
            before = word
        return out


class Counter:
    """Counts the tokens of blocks of texts and remembers the words."""

    def __init__(self, path: str):
        self.trie = TrieCounter(piece_scores(path))
        self.known: dict[int, int] = {}

    def count(self, t: ts.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of every text of a block."""
        s, e = t.runs(ts.SPACED_WORDS)
        bounds = t.per_text(s)
        hashes = t.hashes(s, e)
        order = np.argsort(hashes)
        ranked = hashes[order]
        fresh = np.append(True, ranked[1:] != ranked[:-1])[: len(order)]
        keys, sample = ranked[fresh].tolist(), order[fresh]
        if len(self.known) + len(keys) > REMEMBERED:
            self.known.clear()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        some, raw = sample[new] if new else sample[:0], t.buf.tobytes()
        words = sorted((WORD_START + raw[a:b].decode(), keys[i]) for i, a, b in zip(new, s[some].tolist(), e[some].tolist()))
        self.known.update(zip([k for _, k in words], self.trie.counts([w for w, _ in words])))
        sizes = np.empty(len(order), np.int64)
        sizes[order] = np.array([self.known[k] for k in keys], dtype=np.int64)[np.cumsum(fresh) - 1]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return np.diff(bounds), total[bounds[1:]] - total[bounds[:-1]]


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    return Counter(path)


def token_counts(path: str | None = None):
    """Function of a text column: its words and tokens.  A null or empty text has none."""
    path = path or default_vocabulary()

    @F.arrow_udf(StructType([StructField("n_words", LongType()), StructField("n_tokens", LongType())]))
    def count(text: pa.Array) -> pa.Array:
        found = [counter(path).count(t) for t in ts.blocks(text)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([f[i] for f in found]) if found else [], pa.int64())
                                           for i in (0, 1)], ["n_words", "n_tokens"])

    return count


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document in ``<root>/documents.parquet``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", token_counts()("text").alias("n")).select("doc_id", "n.*")
