"""Exact and near copies, the source mix, url verdicts and quality scores."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parkcast.llm import exact, hosts, mixing, near, quality, queries
from tests.conftest import SF001
from tests.llm.samples import ODD, frame


def test_exact_copies(spark):
    texts, groups = {}, defaultdict(list)
    for r in queries.table(spark, SF001, "documents").collect():
        texts[r.doc_id] = hashlib.sha256((r.text or "").encode()).hexdigest()
        groups[texts[r.doc_id]].append(r.doc_id)
    rows = queries.mark_exact_copies(spark, SF001).collect()
    assert len(rows) == len(texts) > len(groups)
    for r in rows:
        same = groups[texts[r.doc_id]]
        assert (r.text_sha256, r.keep_id, r.group_size, r.kept) == (texts[r.doc_id], max(same), len(same), r.doc_id == max(same))


def test_filter_flags_every_repeated_text_and_few_others(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 200, F.col("id") % 100).otherwise(F.col("id")).cast("string").alias("text"))
    unique, maybe = exact._split(docs)
    assert unique.where("doc_id < 200").count() == 0
    assert maybe.where("doc_id >= 200").count() < 800
    assert exact.drop_copies(docs).count() == 19_900


def test_odd_copies(spark):
    docs = frame(spark, ODD).withColumn("group_size", F.lit("mine"))
    marked = exact.mark_copies(docs)
    assert marked.count() == len(ODD)
    assert marked.where("doc_id IN (1, 2)").select("keep_id", "group_size").distinct().collect() == [(2, 2)]
    left = exact.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len({t or "" for _, t, _ in ODD})
    assert exact.drop_copies(docs.limit(0)).count() == exact.mark_copies(docs.limit(0)).count() == 0


def shingles(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(sets, percent):
    """Component of each document by comparing all pairs that share a shingle."""
    root, seen = {d: d for d in sets}, defaultdict(list)

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for d in sorted(sets):
        common = defaultdict(int)
        for s in sets[d]:
            for other in seen[s]:
                common[other] += 1
            seen[s].append(d)
        for other, n in common.items():
            if 100 * n >= percent * (len(sets[d]) + len(sets[other]) - n):
                a, b = sorted((find(d), find(other)))
                root[b] = a
    return {d: find(d) for d in sets}


def test_near_copies(spark):
    sets = {r.doc_id: shingles(r.text) for r in queries.table(spark, SF001, "documents").collect()}
    expected = plain_groups(sets, 85)
    rows = queries.group_near_copies(spark, SF001).collect()
    assert len(rows) == len(sets) and len(set(expected.values())) < len(sets) - 50
    assert [r for r in rows if (r.n_shingles, r.component_id, r.kept) != (len(sets[r.doc_id]), expected[r.doc_id], r.doc_id == expected[r.doc_id])] == []


def test_chain_of_near_copies(spark):
    """Each text is like the next one only; their groups need more than one comparison a bucket."""
    words = [f"w{i}" for i in range(400)]
    made = [" ".join(words[4 * i:4 * i + 200]) for i in range(40)] + ["W0 w1", "w0\nw1", "w1 w0", None, "", None]
    sets = {i: shingles(t) for i, t in enumerate(made)}
    rows = near.near_groups(frame(spark, [(i, t, None) for i, t in enumerate(made)]), 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(sets, 85)


def test_odd_near_copies(spark):
    docs = frame(spark, ODD).withColumn("kept", F.lit(1))
    assert near.near_groups(docs).count() == len(ODD)
    left = near.drop_near_copies(docs)
    assert left.columns == docs.columns and left.where("text IS NULL OR trim(text) = ''").count() == 2
    assert near.near_groups(docs.limit(0)).count() == 0


def test_near_copies_with_repeated_ids(spark):
    """Of two texts with one id, the copied one goes and the other stays, whichever comes first."""
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(100)) for name in "abcd")
    rows = [(1, one, "first"), (5, one + " end", "copy"), (5, two, "own"), (6, three, "own"), (6, one + " more", "copy"),
            (7, two + " end", "copy"), (8, four, "alike"), (8, four + " end", "alike"), (9, "said twice", "same"), (9, "said twice", "same")]
    for made in (rows, rows[::-1]):
        docs = frame(spark, made)
        found = sorted((r.doc_id, r.component_id) for r in near.near_groups(docs).collect())
        assert found == [(1, 1), (5, 1), (5, 5), (6, 1), (6, 6), (7, 5), (8, 8), (8, 8), (9, 9), (9, 9)]
        left = sorted((r.doc_id, r.source) for r in near.drop_near_copies(docs).collect())
        assert left == [(1, "first"), (5, "own"), (6, "own"), (8, "alike"), (9, "same")]


def test_members_of_a_large_bucket_are_not_ranked_in_one_task(spark):
    """More turns than Spark's own limit for ranks before a shuffle (1,000)."""
    buckets = spark.range(200_000).select((F.col("id") % 1).alias("band"), F.col("id").alias("node"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        first = near.in_turn(buckets, 1_500)
        assert sorted(r.node for r in first.collect()) == list(range(1_500))
        plan = first._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    while "Exchange" not in plan.nodeName():
        plan = plan.children().head()
    assert plan.metrics().apply("shuffleRecordsWritten").value() <= 64 * 1_500


def test_signatures_estimate_similarity():
    import numpy as np
    rng = np.random.default_rng(5)
    for size in (3, 60, 3000):
        errors = []
        for _ in range(60):
            items = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
            one, two = items[:size + size // 3], items[size // 3:]
            signs = near.signatures([one, two])
            true = len(np.intersect1d(one, two)) / len(np.union1d(one, two))
            errors.append((signs[0] == signs[1]).mean() - true)
        assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.035


def test_mix_follows_its_weights(spark):
    rows = queries.mix_sources(spark, SF001).collect()
    sources = {r.doc_id: r.source for r in queries.table(spark, SF001, "documents").select("doc_id", "source").collect()}
    taken, target, size = defaultdict(int), {}, {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]], size[sources[r.doc_id]] = r.target, r.source_size
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weights, full = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, set()
    while True:  # pour out what is left by weight until no source is above its limit
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        want = {s: left * w / sum(weights[t] for t in weights if t not in full) for s, w in weights.items() if s not in full}
        over = {s for s, t in want.items() if t > 2 * size[s]}
        if not over:
            break
        full |= over
    assert full
    for s in order:
        assert target[s] == pytest.approx(want.get(s, 2 * size[s]))
    assert sum(taken.values()) == pytest.approx(sum(target.values()), rel=0.1)


def test_odd_mix(spark):
    docs = frame(spark, ODD).withColumn("size", F.lit(None))
    plan = mixing.mix_plan(docs, (3, 1, 2), 1.5)
    assert plan.count() == len(ODD) and plan.where("copies IS NULL OR copies > 2").count() == 0
    twice = mixing.mix(docs, (1,), 2.0)
    assert twice.columns == docs.columns and twice.count() == 2 * len(ODD) and twice.where("size IS NOT NULL").count() == 0
    assert mixing.mix(docs.limit(0), (1,)).count() == 0


URLS = [
    (1, "http://a.com/x"), (2, "https://EXAMPLE.com/en/1?q#f"), (3, "https://m.www.example.com/en/"), (4, "http://b.net/es/"), (5, "http://b.net/es"),
    (6, "http://notexample.org?x://y/z"), (7, None), (8, "no scheme"), (9, "x://"), (10, "http://b.net:80/fr/1"), (11, "http://bad.co.uk/1"), (12, "http://new.bad.co.uk/1"),
]


def test_url_rules_and_reputation(spark):
    pages = spark.createDataFrame(URLS + [(100 + i, f"http://bad.co.uk/{i}") for i in range(60)] + [(200 + i, f"http://good{i}.org/") for i in range(60)], "page_id long, url string")
    outcomes = spark.createDataFrame([(100 + i, 0) for i in range(60)] + [(200 + i, 1) for i in range(60)] + [(200, None), (7, 1)], "page_id long, good int")
    rows = {r.page_id: r for r in hosts.judge_urls(pages, outcomes, queries.URL_RULES).collect()}
    assert [tuple(rows[i][1:5]) for i in range(1, 13)] == [
        ("a.com", "/x", "com/", "allow"), ("example.com", "/en/1", "example.com/en/", "block"), ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("b.net", "/es/", "net/es/", "block"), ("b.net", "/es", None, "allow"), ("notexample.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("b.net:80", "/fr/1", None, "allow"), ("bad.co.uk", "/1", None, "block"), ("new.bad.co.uk", "/1", None, rows[12].verdict)]
    assert rows[12].rate < 0.3 < 0.8 < rows[200].rate
    assert hosts.judge_urls(pages.limit(0), outcomes.limit(0), queries.URL_RULES).count() == 0


def test_registered_domains(spark):
    expected = {"a.b.example.com": ("com", "example.com"), "shop.b.or.jp": ("or.jp", "b.or.jp"), "x.co.uk:80": ("co.uk", "x.co.uk"), "10.0.0.5": ("", "10.0.0.5"),
                "99.1.0.5:8080": ("", "99.1.0.5"), "[::1]:80": ("", "[::1]"), "me.github.io": ("github.io", "me.github.io"), "localhost": ("localhost", "localhost"),
                "com": ("com", "com"), "": ("", ""), "example.de": ("de", "example.de")}
    found = hosts.with_levels(spark.createDataFrame([(h,) for h in expected], "host string")).collect()
    assert {r.host: (r.suffix, r.domain) for r in found} == expected


def test_columns_of_any_name_stay_as_they_are(spark):
    """Names that the operators use themselves, with values made up for the test."""
    names = ["_hash", "_sha256", "_size", "_doc_id", "_text_hash", "_aside", "_copies", "_keep_id", "source size.x"]
    schema = "doc_id long, " + ", ".join(f"`{n}` string" for n in names[:5]) + ", text string, source string, " + ", ".join(f"`{n}` string" for n in names[5:])
    texts = ["same text", "same text", "another one altogether", None]
    docs = spark.createDataFrame([(i, *[f"{n}{i}" for n in names[:5]], t, "s", *[f"{n}{i}" for n in names[5:]]) for i, t in enumerate(texts)], schema)
    whole = {tuple(r) for r in docs.collect()}
    for kept, count in ((exact.drop_copies(docs), 3), (near.drop_near_copies(docs), 3), (mixing.mix(docs, (1,), 1.0), 4)):
        assert kept.columns == docs.columns and kept.count() == count and {tuple(r) for r in kept.collect()} <= whole


def test_quality_on_held_out_documents(spark):
    labels = {r.doc_id: r.quality for r in queries.table(spark, SF001, "labels").collect()}
    rows = queries.score_documents(spark, SF001).collect()
    assert len(rows) == 1000 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = [s for s, y in held if y], [s for s, y in held if not y]
    assert sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad)) > 0.9


def test_odd_quality(spark):
    docs = frame(spark, ODD).withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([(4, 1), (5, 0), (5, None), (None, 1)], "doc_id long, label int")
    weights = quality.learn_quality(docs, labels)
    assert quality.score_quality(docs, weights).where("score BETWEEN 0 AND 1").count() == len(ODD)
    assert not quality.learn_quality(docs, labels.limit(0)).any()
    assert quality.score_quality(docs.limit(0), weights).count() == 0
