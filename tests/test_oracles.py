"""Jobs against their reference SQL, run in DuckDB over the same tables:
the sf0.01 tables and a small copy with NULLs, repeated rows and keys."""

import os

import pytest

from parkcast.plans import feed_checks, model, occupancy
from .conftest import DATA_DIR, SF001

ODD = os.path.join(DATA_DIR, "odd")


def test_approximations_stay_within_bounds(spark):
    import duckdb
    from parkcast.tables import table_path
    q = {r.name: r for r in occupancy.approx_ratio_quantiles(spark, SF001).collect()}
    f = occupancy.load_features(spark, SF001).select("name", "ratio").toPandas()
    for name, g in f.groupby("name"):
        ratios = sorted(g["ratio"])
        n = len(ratios)
        assert q[name].readings == n
        for value, p in ((q[name].p50_ratio, 0.5), (q[name].p90_ratio, 0.9)):
            import math
            target = math.ceil(p * n)
            lo = sum(1 for r in ratios if r < value) + 1
            hi = sum(1 for r in ratios if r <= value)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
    exact = duckdb.sql(f"SELECT CAST(fetched_at AS DATE) d, COUNT(DISTINCT id), COUNT(DISTINCT name.value) "
                       f"FROM '{table_path(SF001, 'feed_snapshots')}' GROUP BY 1").fetchall()
    approx = {r.day: r for r in feed_checks.approx_distinct_per_day(spark, SF001).collect()}
    for d, ents, names in exact:
        for est, ex in ((approx[d].approx_entities, ents), (approx[d].approx_names, names)):
            assert est == ex if ex < 100 else abs(est - ex) <= 0.05 * ex
