"""Hourly table, unusual hours, ranked car parks and next-hour forecasts."""

import datetime as dt

import pytest

from parkcast.operators import model as m
from parkcast.plans import hours
from parkcast.plans.occupancy import load_features

DAY = dt.datetime(2024, 3, 5)


def at(hour, minute=0, days=0):
    return DAY + dt.timedelta(days=days, hours=hour, minutes=minute)


def landing(fetched, landed, name, free):
    return (fetched, landed, f"{landed:%H%M}.json", f"id-{name}", "parking", (name,), (free, None, None))


# Readings made up for the test: repeated, retried, late, rejected and without a name.
LANDINGS = {
    0: [landing(at(7, 50), at(7, 51), "a", "10"), landing(at(7, 50), at(9), "a", "10"), landing(at(7, 55), at(9), "a", " 20"),
        landing(at(8), at(9), "a", "-1"), landing(at(8), at(9), "b", "5"), landing(at(8), at(9), "nowhere", "5")],
    1: [landing(at(7, 59), at(1, days=1), "a", "40"), landing(at(7, 50), at(2, days=1), "a", "10"), landing(at(1, days=1), at(2, days=1), "b", None)],
    3: [landing(at(7, days=3), at(8, days=3), "b", "1"), landing(at(8, 1), at(8, days=3), "b", "7"), landing(at(8), at(9, days=3), None, "7")],
}


def test_a_day_is_compared_with_all_others_once(spark):
    rows = [("a", at(9, days=7 * week), 3, 9, c) for week, classes in enumerate([(3, 5, 4), (6,), (10, 10)]) for c in classes]
    rows.append(("a", at(10), 3, 10, 2))
    got = {(r.day, r.hour): tuple(r)[3:] for r in hours.compare_with_usual(
        spark.createDataFrame(rows, "name string, ts timestamp_ntz, weekday int, hour int, occupation int")).collect()}
    assert got[at(0, days=14).date(), 9] == (2, 10.0, 5.0, 2.0)
    assert got[DAY.date(), 9] == (3, 4.0, 8.0, 0.5)
    assert got[DAY.date(), 10] == (1, 2.0, None, None)
