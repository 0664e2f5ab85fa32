"""Finding and masking credentials with one combined automaton.

All rules are compiled into a single minimal deterministic automaton over
byte classes (subset construction, then partition refinement).  Its
transition array scans a batch of texts once, many stretches of text side by
side, and tells which rule may match in which text.  Only those texts are read
again, by that rule's own expression, to get the exact spans.

A null or empty text has no spans.  Offsets count code points, and the end is
exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerloom.llm import textscan as ts


@dataclass(frozen=True)
class Rule:
    """A credential: ``head``, then at least ``least`` characters of the class ``tail``, as many as follow.

    A shorter tail is a match as well, so the text is not searched again from
    inside it, but it is no credential.  What ``rest`` matches behind the tail
    belongs to the credential, too.
    """

    kind: str
    head: str
    tail: str
    least: int
    rest: str = ""


# The lines of a key, which may be cut short or have their line breaks written as \n, and its last line.
KEY_BODY = (r"(?:(?:\s|\\[rn])++(?:[A-Za-z0-9+/=]{16,}+|(?:Proc-Type|DEK-Info):[^\r\n]*+))*+"
            r"(?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]*+(?:\s|\\[rn])*+-----END [A-Z ]*PRIVATE KEY-----)?")

RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY", "-", 5, KEY_BODY),
    Rule("code_host", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    Rule("chat_bot", "xox[abprs]-", "[A-Za-z0-9-]", 10),
)

LANE = 1024
# Behind its head, a rule needs this many characters of its tail to be looked at again.  Counting the whole
# tail of every rule at once would multiply the automaton's states.
TAIL_SEEN = 3


class _Nfa:
    """Byte automaton of regular expressions, built from Python's own parse of them."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, parsed, at: int, fold: bool = False) -> int:
        """Append the parsed expression after state ``at``; returns the state behind it."""
        for op, arg in parsed:
            name = str(op)
            if name in ("LITERAL", "IN"):
                chars = {arg} if name == "LITERAL" else self._members(arg)
                if fold:
                    chars = {ord(y) for c in chars for y in (chr(c).lower(), chr(c).upper())}
                nxt = self.state()
                self.moves[at].append((frozenset(chars), nxt))
                at = nxt
            elif name == "MAX_REPEAT":
                low, high, inner = arg
                for _ in range(low):
                    at = self.add(inner, at, fold)
                if str(high) == "MAXREPEAT":
                    loop = self.state()
                    self.free[at].append(loop)
                    self.free[self.add(inner, loop, fold)].append(loop)
                    at = loop
                else:
                    end = self.state()
                    for _ in range(high - low):
                        self.free[at].append(end)
                        at = self.add(inner, at, fold)
                    self.free[at].append(end)
                    at = end
            elif name == "SUBPATTERN":
                at = self.add(arg[3], at, fold or bool(arg[1] & re.IGNORECASE))
            elif name == "BRANCH":
                end = self.state()
                for branch in arg[1]:
                    self.free[self.add(branch, at, fold)].append(end)
                at = end
            else:
                raise ValueError(f"a rule uses {name}, which the automaton does not support")
        return at

    @staticmethod
    def _members(items) -> set[int]:
        out: set[int] = set()
        for op, arg in items:
            if str(op) == "LITERAL":
                out.add(arg)
            elif str(op) == "RANGE":
                out |= set(range(arg[0], arg[1] + 1))
            else:
                raise ValueError(f"a rule uses {op} in a class, which the automaton does not support")
        return out

    def closure(self, states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """``table[state * classes + class of the byte]`` is the next state; state 0 is the start.

    ``accepts[state]`` has one bit for each rule that has just matched.
    """

    byte_class: np.ndarray
    classes: int
    table: np.ndarray
    accepts: np.ndarray


def compile_rules(rules: tuple[Rule, ...]) -> Automaton:
    """Minimal automaton that reports every rule at every position where a match has begun."""
    nfa = _Nfa()
    root = nfa.state()
    finals = {}
    for i, rule in enumerate(rules):
        begin = nfa.state()
        nfa.free[root].append(begin)
        seen = min(rule.least, TAIL_SEEN) if rule.head else rule.least
        parsed = re._parser.parse(f"{rule.head}{rule.tail}{{{seen}}}")
        finals[nfa.add(parsed, begin)] = 1 << i
    cuts: dict[tuple, int] = {}
    sets = sorted({chars for moves in nfa.moves for chars, _ in moves}, key=sorted)
    byte_class = np.array([cuts.setdefault(tuple(b in s for s in sets), len(cuts)) for b in range(256)], dtype=np.uint8)
    sample = [int(np.argmax(byte_class == c)) for c in range(len(cuts))]

    start = nfa.closure([root])
    ids, order, rows = {start: 0}, [start], []
    for states in order:  # grows while it is read: subset construction
        row = []
        for b in sample:
            reached = {to for s in states for chars, to in nfa.moves[s] if b in chars}
            nxt = nfa.closure(reached) | start
            if nxt not in ids:
                ids[nxt] = len(order)
                order.append(nxt)
            row.append(ids[nxt])
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([sum({finals[s] for s in states if s in finals}) for states in order])
    _, part = np.unique(accepts, return_inverse=True)
    while True:  # partition refinement: split states that lead to different parts
        _, finer = np.unique(np.column_stack([part, part[table]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == part.max():
            break
        part = finer
    relabel = np.full(part.max() + 1, -1)
    relabel[part[0]] = 0
    relabel[relabel < 0] = np.arange(1, len(relabel))
    part = relabel[part]
    first = np.unique(part, return_index=True)[1]
    return Automaton(byte_class, len(cuts), part[table[first]].astype(np.int32).reshape(-1), accepts[first].astype(np.int64))


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]) -> Automaton:
    return compile_rules(rules)


def matched_texts(auto: Automaton, texts: ts.Texts) -> np.ndarray:
    """Bits of the rules that match in each text of a block.

    The block is cut into stretches that advance together, each from the start
    state.  Where the stretch before ended in another state, its successor is
    run again from that state until both runs agree; the start state is part
    of every state, so the first run reports nothing false.
    """
    n = texts.used
    lanes = -(-n // LANE)
    codes = np.full(lanes * LANE, auto.byte_class[10], dtype=np.uint8)
    codes[:n] = auto.byte_class[texts.buf[:n]]
    steps = np.ascontiguousarray(codes.reshape(lanes, LANE).T)
    scaled = auto.table * auto.classes
    hot = np.repeat(auto.accepts != 0, auto.classes)
    found = np.zeros(texts.size, np.int64)

    def report(state: np.ndarray, lane: np.ndarray, t: int) -> None:
        at = lane * LANE + t
        text = np.searchsorted(texts.starts, at, side="right") - 1
        np.bitwise_or.at(found, text, auto.accepts[state // auto.classes])

    state = np.zeros(lanes, np.int32)
    for t in range(LANE):
        state = scaled[state + steps[t]]
        hits = hot[state]
        if hits.any():
            lane = np.flatnonzero(hits)
            report(state[lane], lane, t)
    ends = state.copy()
    behind = np.flatnonzero(ends[:-1] != 0) + 1
    begin = ends[behind - 1]
    while len(behind):
        lane, true, plain = behind, begin, np.zeros(len(behind), np.int32)
        moved = []
        for t in range(LANE):
            true, plain = scaled[true + steps[t][lane]], scaled[plain + steps[t][lane]]
            hits = hot[true]
            if hits.any():
                report(true[hits], lane[hits], t)
            apart = true != plain
            if not apart.all():
                lane, true, plain = lane[apart], true[apart], plain[apart]
                if not len(lane):
                    break
        if len(lane):
            changed = ends[lane] != true
            ends[lane] = true
            moved = lane[changed & (lane + 1 < lanes)]
        behind = np.asarray(moved, dtype=np.int64) + 1
        begin = ends[behind - 1] if len(behind) else begin
    return found


def text_spans(values: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[str, int, int]]]:
    """Spans (kind, start, end) of every text, by start and then in the order of the rules."""
    auto = _compiled(rules)
    finders = [re.compile(f"{r.head}({r.tail}+){r.rest}", re.ASCII) for r in rules]
    out: list[list] = [[] for _ in range(len(values))]
    for texts in ts.blocks(values):
        found = matched_texts(auto, texts)
        for i in np.flatnonzero(found).tolist():
            text = values[texts.first + i].as_py()
            spans = []
            for k, rule in enumerate(rules):
                if found[i] >> k & 1:
                    spans += [(m.start(), k, m.end()) for m in finders[k].finditer(text)
                              if m.end(1) - m.start(1) >= rule.least]
            out[texts.first + i] = [(rules[k].kind, s, e) for s, k, e in sorted(spans)]
    return out


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))


@F.arrow_udf(SPANS)
def secret_spans(text: pa.Array) -> pa.Array:
    found = text_spans(text)
    flat = [x for spans in found for x in spans]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
        [pa.array([x[0] for x in flat], pa.string()), pa.array([x[1] for x in flat], pa.int64()),
         pa.array([x[2] for x in flat], pa.int64())], ["kind", "start", "end"]))


@F.arrow_udf(StringType())
def masked_text(text: pa.Array) -> pa.Array:
    out = text.to_pylist()
    for i, spans in enumerate(text_spans(text)):
        parts, at = [], 0
        for kind, s, e in spans:
            if s >= at:
                parts += [out[i][at:s], f"[{kind}]"]
            at = max(at, e)
        if spans:
            out[i] = "".join(parts) + out[i][at:]
    return pa.array(out, pa.string())


def mask_secrets(docs: DataFrame, text: str = "text", length: str | None = None) -> DataFrame:
    """Replace every credential by its kind in brackets; all documents and columns stay.

    ``length`` names a column that holds the number of characters, which is
    then counted anew.  Null texts stay null, repeated rows are masked alike, and an
    empty table stays empty.
    """
    out = docs.withColumn(text, masked_text(docs[text]))
    return out.withColumn(length, F.length(text).cast(docs.schema[length].dataType)) if length else out


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of every document in ``<root>/documents.parquet``: counts and spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    spans = F.col("found")
    basic = [r.kind for r in RULES[:3]]
    return docs.select("doc_id", secret_spans("text").alias("found")).select(
        "doc_id", *[_number(spans, kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(_joined(F.filter(spans, lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        _joined(spans).alias("spans"))
