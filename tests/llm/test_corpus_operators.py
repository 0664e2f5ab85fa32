"""Corpus operators against plain versions of the same rules.  All texts, credentials among them, are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import (bestfit_packing, decontaminate, kd_shards, language_id, line_quality, mixture_packing,
                            quality_rules, secret_scan, tokens, unigram_counts)
from ledgerloom.llm import textscan as ts

SCHEMA = "doc_id long, text string, lang string, source string, row string"
RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choice("abcdeéñ") for _ in range(RANDOM.randint(1, 9))) for _ in range(300)]


def words(n: int) -> list[str]:
    return [RANDOM.choice(VOCABULARY) for _ in range(n)]


def odd_rows() -> list[tuple]:
    """Nulls, empty and long texts, repeated rows, copies, near copies, and an extra column named ``row``."""
    base = words(80)
    texts = [None, "", "  \n ", "one", "a b c", " ".join(base), " ".join(base), "  ".join(base).upper(), " ".join([*base[:70], *words(3), *base[70:]]),
             " ".join(base[:40] + words(40)), " ".join(words(9000)), "x" * 5000, "tab\tand wide　space don't stop!!  12 34", *(" ".join(words(n)) for n in range(1, 30))]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, texts[5], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


def lowered(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_passages_equal_a_plain_search(spark, docs, monkeypatch):
    rows = odd_rows()
    body = docs.filter("doc_id = 5").first()["text"].split(" ")
    items = [(1, " ".join(body[3:25])), (2, " ".join(body[20:31])), (3, "one"), (4, " ".join(words(15))), (None, " ".join(body[50:62])), (6, None), (7, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    windows = {tuple(w[k : k + 10]) for _, t in items if (w := find(t)) for k in range(max(1, len(w) - 9))}

    def hit(text):
        w, out = find(text), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    out |= set(range(k, k + size))
        return len(w), len(out)

    stored = [r["text"] for r in docs.select("text").collect()]
    assert len(stored) == len(rows)
    for size in (decontaminate.PART_BYTES, 100):  # in one part, and in several
        monkeypatch.setattr(decontaminate, "PART_BYTES", size)
        got = decontaminate.find_passages(docs, table).select("n_words", decontaminate.hit_words(F.col("passages")).alias("n")).collect()
        assert Counter(map(tuple, got)) == Counter(map(hit, stored))


def test_secrets_equal_plain_expressions():
    parts = ["password", "TOKEN", "api_key", "=", ":", " ", '"', "abc", "AKIA", "X9", "deadbeef" * 2, "0a", "\n", "é", "secret", "-", "ab" * 700]
    texts = [None, "", *("".join(RANDOM.choice(parts) for _ in range(RANDOM.randrange(300))) for _ in range(300))]
    plain = [r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "AKIA([A-Z0-9]+)", "([0-9a-f]+)"]
    for text, got in zip(texts, secret_scan.text_spans(pa.array(texts))):
        want = sorted((m.start(), k, m.end()) for k, (p, n) in enumerate(zip(plain, (6, 16, 24)))
                      for m in re.finditer(p, text or "", re.ASCII) if len(m[1]) >= n)
        assert [(s, e) for kind, s, e in got if kind in ("assign", "access", "hex")] == [(s, e) for s, _, e in want]


def test_nothing_of_a_private_key_is_left(spark):
    # A made-up key: whole, with written line breaks, encrypted, and cut short.
    lines = ["".join(RANDOM.choice("ABCxyz019+/") for _ in range(64)) for _ in range(9)] + ["Qk9=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    texts = ["before " + "\n".join([begin, *lines, end]) + "\nand the words after", "before " + "\\n".join([begin, *lines, end]) + " and the words after",
             "before " + "\r\n".join([begin, "Proc-Type: 4,ENCRYPTED", "", *lines, end]) + " and the words after",
             "before " + "\n".join([begin, *lines[:-1]]) + "\nand the words after"]
    masked = secret_scan.mask_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [" ".join(r["text"].split()) for r in masked] == ["before [private_key] and the words after"] * 4


def test_ids_and_packing_round_trip(docs):
    plain = Tokenizer.from_file(tokens.default_tokenizer())
    plain.encode_special_tokens = True
    want = Counter((r["doc_id"], tuple([*plain.encode(r["text"] or "", add_special_tokens=False).ids, 1])) for r in docs.collect())
    unique = {k for k, n in want.items() if n == 1 and k[0] is not None}
    pieces = mixture_packing.pack_mixture(docs).select("row.doc_id", "start", "ids", "sequence_id", "offset", "length").collect()
    whole, used = {}, {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        whole.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
        used.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert all(tuple(whole[i]) == ids for i, ids in unique)
    for spans in used.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048
    whole = {}
    for r in bestfit_packing.pack_best_fit(docs, capacity=512).collect():
        for k, p in enumerate(r["pieces"]):
            a, b = r["cu_seqlens"][k : k + 2]
            assert r["position_ids"][a:b] == list(range(b - a))
            whole.setdefault(p["row"]["doc_id"], {})[p["start"]] = r["input_ids"][a:b]
    assert all(tuple(x for s in sorted(whole[i]) for x in whole[i][s]) == ids for i, ids in unique)


def test_freed_memory_is_given_back():
    texts = pa.array(["memory " * 2000] * 2000)
    assert sum(t.size for t in ts.blocks(texts)) == 2000
    del texts
    ts.release_memory()
    assert pa.default_memory_pool().bytes_allocated() < 20_000_000


def test_single_windows_keep_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(tokens, "GROUP_TOKENS", 60_000)
    monkeypatch.setattr(mixture_packing, "STRETCH", 500)
    # One source holds half of all tokens, much of it in one long text; ten small ones hold the rest.
    texts = [("big", 150_000), *[("big", 100)] * 3500, *[(f"s{k % 10}", 100) for k in range(5000)]]
    table = spark.createDataFrame([(i, s, "7 " * n) for i, (s, n) in enumerate(texts)], "doc_id long, source string, text string")

    def windows(shares=None):
        pieces = mixture_packing.pack_mixture(table, shares=shares).select("row.doc_id", "row.source", "sequence_id", "length").collect()
        assert sum(p["length"] for p in pieces) > 500_000
        held = {}
        for p in pieces:
            held.setdefault(p["sequence_id"], Counter())[p["source"]] += p["length"]
        full = [w["big"] / 2048 for w in held.values() if w.total() == 2048]
        assert len({i >> 32 for i in held}) > 10 and len(held) - len(full) <= len({i >> 32 for i in held})
        return np.array(full)

    got = windows()
    assert got.min() > 0.25 and got.max() < 0.75
    # At a quarter of each window, the source outlasts the others: a third of all tokens remain for windows of its own.
    got = windows({"big": 0.25} | {f"s{k}": 0.075 for k in range(10)})
    assert got.min() > 0.05 and 0.55 < np.mean(got < 0.5) < 0.75


def test_best_fit_takes_the_tightest_row():
    free = bestfit_packing.FreeSpace(100)
    for row, space in enumerate((40, 7, 100, 12)):
        free.put(row, space)
    assert [free.take(n) for n in (8, 8, 41, 8, 7)] == [(3, 12), (0, 40), (2, 100), None, (1, 7)]


def test_shards_are_even_and_gapless(docs):
    got = kd_shards.kd_shards(docs, F.lit(1), {"lang": docs["lang"], "length": F.length(docs["text"])}, 5).collect()
    sizes = Counter(r["shard"] for r in got)
    assert len(got) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 2
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n)) for s, n in sizes.items())


def test_unigram_counts_equal_each_word_alone():
    trie = unigram_counts.TrieCounter({"a": -3.0, "b": -3.0, "ab": -4.0, "abc": -9.0, "c": -2.0})
    mixed = sorted({"".join(RANDOM.choice("abcé") for _ in range(RANDOM.randint(1, 12))) for _ in range(200)})
    assert trie.counts(mixed) == [trie.counts([w])[0] for w in mixed]
    assert trie.counts(["abc", "é"]) == [2, 2]


def test_quality_counts_equal_plain_counts():
    texts = [r[1] for r in odd_rows()] + ["a b c\na b c\n\n x", " ".join(["u v"] * 30), "## $$ no|pe"]
    got = quality_rules.count_texts(pa.array(texts))
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        eights = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        repeated = {j for k in range(len(w) - 7) if eights[tuple(w[k : k + 8])] > 1 for j in range(k, k + 8)}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(int(got[c][i]) for c in quality_rules.COUNTS[:5]) == want


def test_marginals_equal_all_labellings():
    emit, stay = np.array([0.7, -1.2, 0.4, 2.0]), 0.8
    weight = {y: np.exp(sum(e for e, v in zip(emit, y) if v) + stay * sum(a == b for a, b in zip(y, y[1:]))) for y in np.ndindex(2, 2, 2, 2)}
    odds, same = line_quality.marginals(emit, np.array([0, 4]), stay)
    for i in range(4):
        assert np.isclose(odds[i], np.log(sum(w for y, w in weight.items() if y[i]) / sum(w for y, w in weight.items() if not y[i])))
    assert np.allclose(same[:3], [sum(w for y, w in weight.items() if y[i] == y[i + 1]) / sum(weight.values()) for i in range(3)])


def test_phrases_equal_greedy_parsing():
    sample = b"the cat sat on the mat"
    model = language_id.Languages(["x"], [language_id.parse_table(sample)])
    for text in ("the mat sat", "then a neat hen", "on the cat the cat", ""):
        n, at = 1 if text else 0, 0
        for k in range(1, len(text) + 1):
            if text[at:k] not in sample.decode():
                n, at = n + 1, k - 1
        block = next(ts.blocks(pa.array([text])))
        assert model.phrases(block)[0, 0] == n


def test_languages_are_learnt_from_whole_texts(spark, monkeypatch):
    # Made-up languages: all texts open with one passage, and a third of the rows are copies of one text.
    opening, samples = "0 shared opening " * 60, []
    monkeypatch.setattr(language_id, "parse_table", lambda sample: samples.append(sample) or np.zeros(0))
    rows = [(name, opening + f"{name}{i:03d} " * 1000) for name in ("aa", "bb") for i in [*range(100), *[7] * 50]]
    table = spark.createDataFrame([*rows, ("cc", "short"), ("cc", "short"), ("cc", None), (None, "none")], "lang string, text string")
    assert language_id.fit_languages(table, "text", "lang").names == ["aa", "bb", "cc"]
    assert samples[2] == b"short"
    for name, sample in zip((b"aa", b"bb"), samples):
        found = Counter(re.findall(name + rb"\d{3}", sample))
        assert 0.9 * language_id.SAMPLE_BYTES < len(sample) < 1.1 * language_id.SAMPLE_BYTES
        assert len(found) == language_id.SAMPLE_DOCUMENTS and max(found.values()) < 60
        assert sample.count(b"shared") * 17 < len(sample) / 3


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = language_id.document_languages(spark, root).filter("held_out").join(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scored = line_quality.document_quality(spark, root).filter("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
