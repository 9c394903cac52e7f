"""Benchmark passages against a plain search of every window."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from parkcast.llm import contamination, queries
from tests.conftest import DATA_DIR, SF001
from tests.llm.samples import ODD, frame

UPPER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def plain_search(docs, items):
    windows = {}
    for item_id, text in items:
        own = words(text)
        for i in range(max(len(own) - 9, 1) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item_id)
    lengths, out = {len(w) for w in windows}, []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if (window := tuple(own[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[window]
        out.append((doc_id, len(own), len(hit), sorted(str(i) for i in found if i is not None)))
    return out


@pytest.mark.parametrize("root", [SF001, f"{DATA_DIR}/odd"])
def test_query_equals_plain_search(spark, root):
    docs, items = (queries.table(spark, root, name).collect() for name in ("documents", "benchmark"))
    expected = {(d, n, hit, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), hit > 0)
                for d, n, hit, i in plain_search([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items])}
    rows = queries.find_benchmark_items(spark, root).collect()
    assert len(rows) == len(docs) and {tuple(r) for r in rows} == expected
    assert 0 < sum(r.contaminated for r in rows) < len(rows)


@pytest.mark.parametrize("part_bytes", [64_000_000, 300])
def test_odd_rows_and_short_items(spark, part_bytes, monkeypatch):
    monkeypatch.setattr(contamination, "PART_BYTES", part_bytes)  # the smaller value makes many parts
    passage = "Die Größe ÉTÉ of it, all of these ten-odd WORDS matter here"
    docs = [r[:2] for r in ODD] + [(8, f"x {passage}! y"), (9, passage.lower()), (10, "one"), (11, "And one, two; words"), (12, f"{passage} {passage}")]
    items = [(1, passage), (2, "ONE"), (3, "two words"), (4, "two words"), (5, None), (6, "..."), (None, "long long long"), (7, "codes"), (7, "space end"), (8, "long " * 40)]
    found = contamination.find_items(frame(spark, [(*d, "a", 1) for d in docs], "doc_id long, text string, words string, at int"),
                                     frame(spark, items, "item_id long, text string"))
    assert Counter((r.doc_id, r.n_words, r.n_hit, *r["items"]) for r in found.collect()) == Counter((d, n, h, *i) for d, n, h, i in plain_search(docs, items))


def test_no_items_and_no_documents(spark):
    docs, items = frame(spark, ODD), frame(spark, [(1, "one")], "item_id long, text string")
    assert {(r.n_hit, len(r["items"])) for r in contamination.find_items(docs, items.limit(0)).collect()} == {(0, 0)}
    assert contamination.find_items(docs.limit(0), items).count() == 0
