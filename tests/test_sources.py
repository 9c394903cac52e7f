import datetime as dt
import json

from parkcast.operators.entities import request_patches, submit_requests
from parkcast.operators.model import score_requests, train_forest

T = dt.datetime(2024, 3, 5, 7, 45)


def test_request_patches_append_confirmed_requests(spark):
    form = spark.createDataFrame([(T, "sock-abcdefgh-1", "p-1", "Norte", "3/5/2024", "7"),
                                  (T, "sock-2", "p-2", "", "3/5/2024", "7")],
                                 "sent_at timestamp_ntz, socket_id string, prediction_id string, name string, "
                                 "picked_date string, hour string")
    rows = request_patches(submit_requests(form), seq_base=100).collect()
    assert len(rows) == 8 and {r.patch_seq for r in rows} == {rows[0].patch_seq} and rows[0].patch_seq > 100
    tags = {r.attr_name: (r.attr_type, r.attr_value) for r in rows}
    assert tags["name"] == ("String", "Norte") and tags["time"] == ("Integer", "7")
    assert tags["weekday"] == ("Integer", "2") and rows[0].entity_id == "req-sock-abcdefgh-1"


def test_score_requests_rejects_unknown_names(spark):
    rows = [(n, wd, h, 3, float(1 + (h % 3))) for n in ("Norte", "Sur") for wd in range(1, 8) for h in range(24)]
    train = spark.createDataFrame(rows, "name string, weekday int, hour int, month int, occupation double")
    model = train_forest(train, trees=5, seed=1)
    req = spark.createDataFrame([("Norte", 2, 7, 3), ("Oeste", 2, 7, 3)], "name string, weekday int, hour int, "
                                                                          "month int")
    got = {r.name: (r.prediction_value, r.reject_reason) for r in score_requests(spark, model, req).collect()}
    assert got["Oeste"] == (None, "unknown_name")
    assert got["Norte"][1] is None and 1 <= got["Norte"][0] <= 3
