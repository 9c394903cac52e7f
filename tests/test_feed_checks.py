"""Checks of the landed feed against brute force, and how their work is dealt out."""

import datetime as dt
import random

from parkcast.plans import feed_checks

T0 = dt.datetime(2024, 3, 5, 22)


def test_gaps_between_windows(spark, capsys):
    rnd = random.Random(4)
    times = {name: sorted({T0 + dt.timedelta(minutes=rnd.choice([0, 1, 59, 60, 61, 119, 120, 121, 180]) + 60 * rnd.randrange(40)) for _ in range(n)})
             for name, n in (("a", 25), ("b", 12), ("c", 1))}
    feed = spark.createDataFrame([(name, t) for name, own in times.items() for t in own * 2], "id string, fetched_at timestamp_ntz")
    expected = {(name, a, b, (b - a) // dt.timedelta(minutes=1)) for name, own in times.items() for a, b in zip(own, own[1:]) if b - a > dt.timedelta(hours=1)}
    gaps = feed_checks.find_gaps(feed, 60)
    assert {tuple(r) for r in gaps.collect()} == expected != set() and gaps.count() == len(expected)
    gaps.explain()
    assert "SortAggregate" not in capsys.readouterr().out  # it would sort every reading


def test_long_logs_are_deduplicated_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(feed_checks, "TASK_ROWS", 10)
    rows = [("e", T0 + dt.timedelta(minutes=i % 300), "a", "5", f"{i // 300}.json", T0 + dt.timedelta(days=1, minutes=i)) for i in range(600)]
    kept = feed_checks.dedupe_readings(spark.createDataFrame(
        rows, "entity_id string, fetched_at timestamp_ntz, name string, free_text string, source_file string, landed_at timestamp_ntz"))
    assert kept.rdd.getNumPartitions() == 60
    assert [r.source_file for r in kept.collect()] == ["0.json"] * 300
