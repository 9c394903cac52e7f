"""Spark session defaults and the shared work folder.

Jobs that keep artefacts (models, reading logs, stream checkpoints) write them
under the folder named by ``spark.checkpoint.dir``.  On a cluster this must
be shared storage, so it is read from the session and never invented there.
Only a local session without the setting gets a private folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", app: str = "parkcast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or get a session with adaptive execution and skew handling on."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models and written tables.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    context).  A local-mode session without one gets one private folder for
    the whole application; any other session must be configured with shared
    storage."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[sc.applicationId]
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="parkcast-")
    _LOCAL_ROOTS[sc.applicationId] = local
    sc.setCheckpointDir(os.path.join(local, "checkpoints"))
    return local


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`work_root`."""
    return "/".join([work_root(spark), *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path below :func:`work_root` that no other run uses."""
    return work_path(spark, name, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Operators that run pandas code on executors call this.  A local session
    gets a zip of the package through ``addPyFile`` once per application; on
    a cluster the package is deployed with the job (``--py-files`` or an
    installed wheel), so nothing is done there."""
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="parkcast-py-"), "parkcast.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)


def materialize(df):
    """Write ``df`` once to the checkpoint folder and read it from there.

    For an intermediate that several branches of a job read: it is computed
    once, and its lineage is cut, so a lost executor recomputes from the
    checkpoint instead of the whole chain."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
