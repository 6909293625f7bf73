"""Secret scans with one minimal automaton for all rules.

The rules are compiled together: their regular expressions, reversed, become
one nondeterministic automaton, which subset construction and minimisation turn
into a single transition array. One pass from the end of a text marks every
place where a secret may start; short forward runs from there find where it ends.
"""

from __future__ import annotations

import hashlib
import re
from re import _constants as op
from re import _parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.common import read

KEYWORDS = "(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
#: Name, pattern, least length (of the assigned value, for assign). The first three are the base kinds.
RULES = [
    ("assign", KEYWORDS + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 12),
    ("access", r"AKIA[A-Z0-9]+", 18),
    ("hex", r"[0-9a-f]{16,}", 16),
    ("hub", r"gh[pousr]_[A-Za-z0-9]+", 24),
    ("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
]
BASE = 3
VALUE = re.compile(r"[:=]\x20*[\"']?")


class _Nfa:
    """States with byte-set edges and empty edges, built from a parsed pattern."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset, int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def add(self, items, start: int, backwards: bool) -> int:
        for kind, value in reversed(items) if backwards else items:
            if kind in (op.LITERAL, op.IN):
                chars = {value} if kind is op.LITERAL else {c for k, v in value for c in ([v] if k is op.LITERAL else range(v[0], v[1] + 1))}
                end = self.state()
                self.edges[start].append((frozenset(chars), end))
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.empty[self.add(list(branch), start, backwards)].append(end)
            elif kind is op.SUBPATTERN:
                end = self.add(list(value[-1]), start, backwards)
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    start = self.add(list(body), start, backwards)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.empty[start].append(loop)
                    self.empty[self.add(list(body), loop, backwards)].append(loop)
                    end = self.state()
                    self.empty[loop].append(end)
                else:
                    end = self.state()
                    self.empty[start].append(end)
                    for _ in range(most - least):
                        start = self.add(list(body), start, backwards)
                        self.empty[start].append(end)
            else:
                raise ValueError(f"unsupported pattern part: {kind}")
            start = end
        return start

    def closure(self, states) -> frozenset:
        seen, stack = set(states), list(states)
        while stack:
            for s in self.empty[stack.pop()]:
                if s not in seen:
                    seen.add(s)
                    stack.append(s)
        return frozenset(seen)


def compile_rules(patterns: list[str], backwards: bool, anywhere: bool):
    """(byte classes, transition rows, rules accepted per state) of the minimal automaton.

    With ``anywhere`` a match may begin at any byte. State 0 is the start.
    """
    nfa = _Nfa()
    start = nfa.state()
    final = {nfa.add(list(_parser.parse(p)), start, backwards): i for i, p in enumerate(patterns)}
    signature = [tuple(b in chars for edges in nfa.edges for chars, _ in edges) for b in range(256)]
    numbers = {s: i for i, s in enumerate(dict.fromkeys(signature))}
    classes = bytes(numbers[s] for s in signature)
    sample = [classes.index(c) for c in range(len(numbers))]
    first = nfa.closure([start])
    index, rows, queue = {first: 0}, [], [first]
    for states in queue:
        row = []
        for byte in sample:
            after = {to for s in states for chars, to in nfa.edges[s] if byte in chars}
            after = nfa.closure(after | {start} if anywhere else after)
            if after not in index:
                index[after] = len(queue)
                queue.append(after)
            row.append(index[after])
        rows.append(row)
    table = np.array(rows)
    accepts = [tuple(sorted(final[s] for s in states if s in final)) for states in queue]
    kinds = {a: i for i, a in enumerate(dict.fromkeys(accepts))}
    group = np.array([kinds[a] for a in accepts])
    while True:
        _, at, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == group.max():
            break
        group = finer
    _, at = np.unique(group, return_index=True)
    order = np.argsort(at)
    rank = np.argsort(order)
    return classes, rank[group[table[at[order]]]].tolist(), [accepts[i] for i in at[order]]


class Scanner:
    """Finds leftmost, longest, non-overlapping spans of each rule."""

    def __init__(self, rules=RULES):
        self.rules = rules
        patterns = [r[1] for r in rules]
        self.classes, table, self.starts = compile_rules(patterns, backwards=True, anywhere=True)
        # A row holds its successors themselves, then its own number if it accepts.
        self.rows = [[] for _ in table]
        for i, row in enumerate(table):
            self.rows[i].extend(self.rows[j] for j in row)
            self.rows[i].append(i if self.starts[i] else 0)
        self.forward = [compile_rules([p], backwards=False, anywhere=False) for p in patterns]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, rule, end) in code points, by start and rule; other than ASCII counts as one '?' each."""
        data = text.encode("ascii", "replace")
        row, marks, at = self.rows[0], [], len(data)
        for c in data[::-1].translate(self.classes):
            at -= 1
            row = row[c]
            if row[-1]:
                marks.append((at, row[-1]))
        free, found = [0] * len(self.rules), []
        for at, state in reversed(marks):
            for rule in self.starts[state]:
                if at >= free[rule]:
                    end = free[rule] = self._end(rule, data, at)
                    least = self.rules[rule][2]
                    value = at if self.rules[rule][0] != "assign" else at + VALUE.search(text[at:end]).end()
                    if end - value >= least:
                        found.append((at, rule, end))
        return sorted(found)

    def _end(self, rule: int, data: bytes, at: int) -> int:
        classes, rows, accepts = self.forward[rule]
        state, end = 0, at
        for i in range(at, len(data)):
            state = rows[state][classes[data[i]]]
            if accepts[state]:
                end = i + 1
            elif all(to == state for to in rows[state]):
                break
        return end


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every document.

    ``spans`` lists kind:start:end of all rules; the hash covers the first three
    kinds. A NULL or empty text has no spans.
    """

    def scanned(batches):
        scanner = Scanner()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = scanner.spans(text or "")
                show = lambda spans: ",".join(f"{RULES[r][0]}:{a}:{b}" for a, r, b in spans)
                base = [s for s in found if s[1] < BASE]
                counts = [sum(s[1] == r for s in base) for r in range(BASE)]
                out.append((doc_id, *counts, hashlib.sha256(show(base).encode()).hexdigest(), show(found)))
            yield pd.DataFrame(out, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInPandas(scanned, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read(spark, folder, "documents"))
