"""Finding credentials in texts through a trigram index.

From each rule's regular expression follows a Boolean query over three-letter
sequences that every match must contain: an AKIA key has ``aki`` and ``kia``,
an assignment has all trigrams of ``password`` or all of ``secret`` and so on.
Each slice of texts gets an inverted index of the trigrams that some rule asks
for; postings are intersected and united as the query says, and only the texts
that remain are searched with the expression.  A rule without mandatory
trigrams, such as a bare run of hex digits, is searched for in every text.

The index lives as long as its slice, so it takes no disk and no shuffle, and a
task that runs again builds it again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkcast.llm.batches import map_texts
from parkcast.llm.spans import FOUND
from parkcast.llm.words import LOWER, text_bytes

#: Alternatives of one stretch of an expression that are written out; beyond that it counts as unknown.
MOST_STRINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """A match counts if its ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds that are always reported, in the order in which equal starts are listed.
BASE_RULES = (
    SecretRule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
#: Formats of well-known issuers.
ISSUER_RULES = (
    SecretRule("github", r"(?<![A-Za-z0-9_])gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"(?<![A-Za-z0-9_-])AIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-])"),
    SecretRule("jwt", r"(?<![A-Za-z0-9_.-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("slack", r"(?<![A-Za-z0-9_-])xox[abeoprs]-[A-Za-z0-9-]{10,}"),
)

#: ("all", parts), ("any", parts), a trigram, or None: no condition.
Query = tuple | bytes | None


def _strings(node: tuple) -> set[str] | None:
    """Everything that a part of an expression can match, in lower case; None: too much to write out."""
    name, value = str(node[0]), node[1]
    if name == "LITERAL":
        return {chr(value).lower()}
    if name in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}
    if name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if name == "SUBPATTERN":
        return _product(value[-1])
    if name == "BRANCH":
        parts = [_product(part) for part in value[1]]
        return None if None in parts else set().union(*parts)
    if name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and value[1] <= 1:
        inner = _product(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _product(parts) -> set[str] | None:
    out = {""}
    for part in parts:
        more = _strings(part)
        if more is None or len(out) * len(more) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in more}
    return out


def _contains(strings: set[str]) -> Query:
    grams = [sorted({s.encode()[i:i + 3] for i in range(len(s.encode()) - 2)}) for s in strings]
    return ("any", [("all", g) for g in grams]) if all(grams) else None


def trigram_query(pattern: str) -> Query:
    """What trigrams a text must have, in lower case, to match ``pattern``."""
    def of(parts) -> list:
        found, run = [], {""}
        for part in parts:
            more = _strings(part)
            if more is not None and len(run) * len(more) <= MOST_STRINGS:
                run = {a + b for a in run for b in more}
                continue
            found.append(_contains(run))
            run = more if more is not None else {""}
            if more is None and str(part[0]) == "SUBPATTERN":
                found += of(part[1][-1])
            elif more is None and str(part[0]) in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and part[1][0]:
                found += of(part[1][2])
        return [q for q in [*found, _contains(run)] if q]

    queries = of(re._parser.parse(pattern))
    return ("all", queries) if queries else None


def _trigrams(query: Query) -> set[bytes]:
    return set() if query is None else {query} if isinstance(query, bytes) else set().union(*map(_trigrams, query[1]))


class TrigramIndex:
    """Postings of chosen trigrams over the lower-cased bytes of a slice of texts."""

    def __init__(self, texts: pa.Array, codes: np.ndarray):
        """``codes`` gives the number of each three-byte value that is indexed, else 0."""
        raw, starts = text_bytes(texts)
        low = LOWER[raw].astype(np.int32)
        found = codes[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]] if len(low) > 2 else np.zeros(0, codes.dtype)
        at = np.flatnonzero(found)
        text = np.searchsorted(starts, at, "right") - 1
        pairs = np.unique(found[at].astype(np.int64) * len(texts) + text)
        self.count, self.gram, self.text = len(texts), pairs // max(len(texts), 1), pairs % max(len(texts), 1)

    def postings(self, number: int) -> np.ndarray:
        return self.text[np.searchsorted(self.gram, number):np.searchsorted(self.gram, number, "right")]

    def search(self, query: Query, numbers: dict[bytes, int]) -> np.ndarray:
        """The texts that can match, ascending."""
        if query is None:
            return np.arange(self.count)
        if isinstance(query, bytes):
            return self.postings(numbers[query])
        parts = [self.search(part, numbers) for part in query[1]]
        out = parts[0]
        for part in parts[1:]:
            out = np.intersect1d(out, part, assume_unique=True) if query[0] == "all" else np.union1d(out, part)
        return out


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + ISSUER_RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of each text, ordered by start, then as ``rules`` are listed.

    Matches of one rule don't overlap; the leftmost counts.  A null or empty
    text has no spans; rows with a null or repeated ``doc_id`` are searched
    each; further columns are ignored."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    numbers = {gram: i + 1 for i, gram in enumerate(sorted(set().union(*map(_trigrams, queries))))}

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        codes = np.zeros(1 << 24, np.uint16)
        for gram, number in numbers.items():
            codes[int.from_bytes(gram, "big")] = number
        searches = [re.compile(rule.pattern) for rule in rules]
        for part in parts:
            column = part.column("text")
            index, texts = TrigramIndex(column, codes), column.to_pylist()
            found: list[list] = [[] for _ in texts]
            for order, (rule, query, search) in enumerate(zip(rules, queries, searches)):
                for i in index.search(query, numbers).tolist():
                    found[i] += [(m.start(), order, m.end()) for m in search.finditer(texts[i])
                                 if m.end(rule.group) - m.start(rule.group) >= rule.least]
            yield {"doc_id": part.column("doc_id"),
                   "spans": [[{"kind": rules[k].kind, "start": a, "end": b, "score": 1.0} for a, k, b in sorted(spans)] for spans in found]}

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), scan, FOUND)
