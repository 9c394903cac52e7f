"""The manifest against a plain tree, built in memory."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from parkcast.llm import manifest, queries
from parkcast.session import fresh_path
from tests.conftest import DATA_DIR, SF001

UPPER = {i: i + 32 for i in range(65, 91)}


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The last digest over ``nodes``, and each one's siblings level by level as (before, after)."""
    level, at, found = nodes, list(range(len(nodes))), [[] for _ in nodes]
    while len(level) > 1:
        for i, place in enumerate(at):
            run = level[place // 8 * 8:place // 8 * 8 + 8]
            found[i].append((run[:place % 8], run[place % 8 + 1:]))
        level, at = [digest(level[i:i + 8]) for i in range(0, len(level), 8)], [place // 8 for place in at]
    return level[0], found


@pytest.mark.parametrize("root", [SF001, f"{DATA_DIR}/odd"])
def test_query_equals_plain_tree(spark, root):
    docs, groups, changed = queries.table(spark, root, "documents").collect(), defaultdict(list), {}
    for r in docs:
        def leaf(text):
            return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text))
        groups[r.lang].append((r.doc_id, leaf(r.text)))
        spoiled = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and r.text is not None
        changed[r.doc_id] = leaf(r.text.translate(UPPER) if spoiled else r.text)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    lower = {lang: tree([leaf for _, leaf in sorted(groups[lang])]) for lang in langs}
    top, above = tree([lower[lang][0] for lang in langs])
    expected = {}
    for lang, upper in zip(langs, above):
        for (doc_id, leaf), own in zip(sorted(groups[lang]), lower[lang][1]):
            folded = changed[doc_id]
            for before, after in own + upper:
                folded = digest([*before, folded, *after])
            proof = digest(x for before, after in own + upper for x in before + after)
            expected[doc_id] = (leaf, lower[lang][0], top, proof, folded, folded == top)
    rows = queries.prove_documents(spark, root).collect()
    assert len(rows) == len(docs) and {r.doc_id: tuple(r)[1:] for r in rows} == expected
    assert any(r.verified for r in rows) and not all(r.verified for r in rows)


def test_odd_rows_and_single_requests(spark):
    rows = [(None, None, "a"), (None, 1, "b"), ("", 1, "c"), ("x", 2, "d"), ("x", 2, "d"), ("x", None, "e")] + [("big", i % 70, f"{i}") for i in range(100)]
    table = spark.createDataFrame([(*r, "kept", 5) for r in rows], "tree string, key long, digest string, note string, rank int")
    path = fresh_path(spark, "manifest")
    manifest.write_manifest(table, path)
    proofs = manifest.prove(spark, path, manifest.read_leaves(spark, path)).collect()
    assert len(proofs) == len(rows) and {r.note for r in proofs} == {"kept"} and len({r.root for r in proofs}) == 1
    some = manifest.prove(spark, path, manifest.read_leaves(spark, path).where("key = 2"))
    some = some.withColumn("folded", manifest.fold(some.digest, some.siblings)).collect()
    assert len(some) == 2 + 2 and all(r.folded == r.root == proofs[0].root for r in some)


@pytest.mark.parametrize("count", [0, 1, 8, 9, 65])
def test_small_trees(spark, count):
    table = spark.createDataFrame([(None, i, digest([str(i)])) for i in range(count)], "tree string, key long, digest string")
    path = fresh_path(spark, "manifest")
    manifest.write_manifest(table, path)
    roots = {r.root for r in manifest.prove(spark, path, manifest.read_leaves(spark, path)).collect()}
    assert roots == ({tree([digest([str(i)]) for i in range(count)])[0]} if count else set())
