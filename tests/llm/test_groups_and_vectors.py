"""Prefix trie, whitening and SimHash groups against plain versions of the same rules.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerloom.llm import components, prefix_trie, simhash, whitening

RANDOM = random.Random(11)


def plain_trie(paths: dict[int, list[tuple[str, str]]]) -> Counter:
    """Every node by its definition."""
    members = defaultdict(list)
    for conv, turns in paths.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        out, todo = [], [node]
        while todo:
            out.append(todo.pop())
            todo += children[out[-1]]
        return out

    rows = Counter()
    for node, convs in members.items():
        tree = below(node)
        saved = sum((len(members[v]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", v[-1][1])) for v in tree if v)
        ends = ",".join(map(str, sorted(c for c in convs if len(paths[c]) == len(node))))
        rows[min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
             sum(not children[v] for v in tree), saved, hashlib.sha256(ends.encode()).hexdigest()] += 1
    return rows


@pytest.mark.parametrize("shard_turns", [10**6, 40, 7])
def test_trie_equals_plain_nodes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 3)
    paths = {c: [(RANDOM.choice(["user", "bot"]), RANDOM.choice(["", "a b", "c"])) for _ in range(RANDOM.randint(0, 6))] for c in range(-3, 60)}
    paths |= {c: [("user", "the same words")] * 9 for c in range(100, 130)} | {200: [("user", "the same words")] * 40}
    # A null turn comes first, a null role or text is empty, and rows without a conversation belong to none.
    rows = [(c, i or None, r or None, t or None, "clash") for c, turns in paths.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "clash")], "conv_id long, turn int, role string, text string, depth string")
    convs = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    got = prefix_trie.shared_beginnings(turns.repartition(5), convs)
    order = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert Counter(map(tuple, got.select(order).collect())) == plain_trie(paths)


def test_empty_tables(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.shared_beginnings(turns).count() == 0
    one = prefix_trie.shared_beginnings(turns, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [(r["conv_id"], r["depth"], r["n_leaves"]) for r in one] == [(4, 0, 1)]
    assert whitening.whiten(spark.createDataFrame([], "id int, v array<float>"), "v").count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, None)], "id int, v array<float>"), "v").count() == 0
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whitening_equals_plain_covariance(spark):
    rng = np.random.default_rng(2)
    mixing = rng.normal(size=(7, 7))
    vectors = [(i, (rng.normal(size=7) @ mixing + 30).tolist(), "x") for i in range(400)]
    vectors += [(1000 + i, vectors[0][1], "x") for i in range(200)]  # one vector holds a third of all rows
    odd = [(2000, None, None), (2001, [], None), (2002, [float("nan")] * 7, None), (2003, [1.0] * 6 + [None], None), (2004, [float("inf")] + [1.0] * 6, None)]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, e array<double>, x string").repartition(7)
    got = whitening.whiten(table, "e").select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error").collect()
    x = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in vectors}
    fit = np.unique(np.array(list(x.values())), axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert Counter(r["vec_id"] for r in got) == Counter({i: 4 for i in x})
    signs = {}
    for r in got:
        k = -r["component"]
        assert r["n"] == 400 and r["deviation"] == sum((400 * x[r["vec_id"]] - fit.sum(axis=0)) ** 2)
        want = (x[r["vec_id"]] - fit.mean(axis=0)) @ axes[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(want * r["whitened"]))
        assert np.isclose(sign * r["whitened"], want, atol=1e-8) and np.isclose(r["explained"], values[k] / values.sum()) and r["identity_error"] < 1e-9


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_SHINGLES", 100)
    base = [RANDOM.choice("ABcdeéÉñ") * RANDOM.randint(1, 9) for _ in range(400)]
    texts = [None, "", " \n\t ", "one", "One", "two words", "a b\x0bc  d", " ".join(base)]
    for _ in range(150):  # near copies of one long text
        copy = list(base)
        copy[RANDOM.randrange(400)] = "new"
        texts.append(" ".join(copy))
    rows = [(i, t) for i, t in enumerate(texts)] + [(8, texts[8]), (None, texts[7]), (None, "alone here now")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    low = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], p, low[g]) for r, p, g in zip(rows, prints, group))
    for size in (simhash.ENTRY_SIZE, 3):  # by pairs, and by values one bit away
        monkeypatch.setattr(simhash, "ENTRY_SIZE", size)
        got = simhash.simhash_groups(table).collect()
        assert Counter((r["id"], r["fingerprint"] % 2**64, r["first_id"]) for r in got) == want


def test_all_values_two_bits_apart_are_linked(spark):
    value = 0x0123456789ABCDEF
    near = [value ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(a)]
    signed = [(v - (v >> 63 << 64),) for v in [value, *near]]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "value long"))
    roots = simhash.component_roots(links)
    assert roots.count() == len(near) and roots.select("root").distinct().count() == 1
    few = spark.createDataFrame([signed[0], signed[700], (5,)], "value long")
    assert {frozenset(r) for r in simhash.fingerprint_links(few).collect()} == {frozenset((signed[0][0], signed[700][0]))}
    assert few.select(F.size(simhash.index_entries(F.col("value")))).first()[0] == 6


def test_joins_of_links_collect_nothing_on_the_driver(spark):
    links = spark.createDataFrame([(9, 8), (8, 3), (7, 3), (5, 4), (6, 5), (6, 4)], "a long, b long")
    for larger in (True, False):
        assert "Broadcast" not in components._star(links, larger)._jdf.queryExecution().executedPlan().toString()
    assert set(map(tuple, components.component_roots(links).collect())) == {(9, 3), (8, 3), (7, 3), (6, 4), (5, 4)}
    assert components._are_stars(spark.createDataFrame([(9, 3), (8, 3), (5, 4)], "a long, b long"))
    assert not components._are_stars(spark.createDataFrame([(9, 8), (8, 3)], "a long, b long"))
