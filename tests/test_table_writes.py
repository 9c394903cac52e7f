"""Jobs that append to a table or merge into one: a second batch adds to the first."""

from parkcast.plans import feed_checks, history, requests
from parkcast.sources.history import scan_history
from .conftest import SF0001


def test_history_grows_with_unique_ids(spark, tmp_path):
    path = str(tmp_path / "history")
    once = history.persist_response_history(spark, SF0001, path).count()
    assert history.persist_response_history(spark, SF0001, path).count() == 2 * once > 0
    assert scan_history(spark, path).select("doc_id").distinct().count() == 2 * once


def test_confirmed_requests_become_patches(spark, tmp_path):
    path = str(tmp_path / "log")
    for _ in range(2):
        answers = requests.submit_prediction_requests(spark, SF0001, path)
    confirmed = answers.where("status = 'CONFIRMATION'").count()
    log = spark.read.parquet(path)
    assert log.count() == 2 * 8 * confirmed > 0
    assert log.select("patch_seq").distinct().count() == 2 * confirmed


def test_bad_and_accepted_requests_lie_apart(spark, tmp_path):
    out = str(tmp_path / "requests")
    bad = requests.request_quarantine(spark, SF0001, out).count()
    accepted = spark.read.parquet(f"{out}/accepted").count()
    assert bad > 0 and accepted > 0
    assert requests.request_quarantine(spark, SF0001, out).count() == 2 * bad


def test_deduplicated_log_leaves_session_settings_alone(spark):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    assert feed_checks.dedupe_reading_log(spark, SF0001).count() > 0
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
