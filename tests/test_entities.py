import datetime as dt
import json

from parkcast.operators.entities import decode_requests, decode_responses, encode_responses, quarantine_requests, \
    submit_requests, valid

T = dt.datetime(2024, 3, 5, 7, 0)


def attr(v, t="String"):
    return {"type": t, "value": v}


def request(**over):
    e = {"id": "req-1", "type": "ReqTicketPrediction", "predictionId": attr("p-1"), "socketId": attr("s-1"),
         "name": attr("Norte"), "year": attr(2024, "Integer"), "month": attr("3", "Int"), "day": attr(5, "Integer"),
         "weekday": attr(0, "Integer"), "time": attr("7.0", "Integer")}
    e.update(over)
    return {k: v for k, v in e.items() if v is not None}


def notifications(spark, bodies):
    return spark.createDataFrame([(T, "sub", b) for b in bodies], "received_at timestamp_ntz, subscription_id string, "
                                                                    "body string")


def test_decode_requests(spark):
    bodies = [json.dumps({"data": [request(), request(weekday=attr(6, "Integer"))]}),
              json.dumps({"data": [request(time=attr("noon"))]}), json.dumps({"data": [request(name=None)]}),
              json.dumps({"data": [request(day=attr(30), month=attr(2))]}),
              "{}", json.dumps({"data": []}), json.dumps({"data": None}), '{"data": [', "{'data': []}"]
    rows = decode_requests(notifications(spark, bodies)).collect()
    assert [(r.weekday, r.hour, r.reject_reason) for r in rows] == [
        (1, 7, None), (7, 7, None), (1, None, "malformed"), (1, 7, "malformed"), (1, 7, "malformed")]
    assert rows[0].target_date == dt.date(2024, 3, 5) and rows[0].month == 3


def test_quarantine_reasons(spark):
    bodies = [json.dumps({"data": [request(), request(time=attr(24))]}), "{}", json.dumps({"data": None}),
              '{"data": [', json.dumps({"data": []})]
    got = sorted((r.reason, r.entity_index) for r in quarantine_requests(notifications(spark, bodies)).collect())
    assert got == [("empty", None), ("empty", None), ("empty", None), ("malformed", 1), ("unparseable", None)]


def test_encode_decode_round_trip(spark):
    # Made-up names with quotes, backslashes and accents.
    names = ['Pza. "Mayor"', "C\\ Álamos", "Plaza España ñ", "x" * 3000]
    rows = [(f"s{i}", f"p-{i}", i + 1, n, (i % 7) + 1, i) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "socket_id string, prediction_id string, prediction_value int, name string, "
                                     "weekday int, hour int")
    encoded = encode_responses(df).collect()
    for r in encoded:
        obj = json.loads(r.entity_json)
        assert set(obj) == {"socketId", "predictionId", "predictionValue", "name", "weekday", "time"}
        assert obj["predictionValue"]["type"] == "Integer" and obj["name"]["type"] == "String"
    bodies = [json.dumps({"data": [dict(json.loads(r.entity_json), id="res-1", type="ResTicketPrediction")]})
              for r in encoded]
    back = valid(decode_responses(notifications(spark, bodies))).select(*df.columns).collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_submit_requests(spark):
    rows = [(T, "s", "p-1", "Norte", "2/23/2024", "07"), (T, "s", "p-2", "Norte", None, "7"),
            (T, "s", "p-3", "", "2/23/2024", "7"), (T, "s", "p-4", "Norte", "13/45/2024", "7"),
            (T, "s", "p-5", "Norte", "2/23/2024", "noon"), (T, "s", "p-6", None, "", None)]
    df = spark.createDataFrame(rows, "sent_at timestamp_ntz, socket_id string, prediction_id string, name string, "
                                     "picked_date string, hour string")
    got = [(r.year, r.month, r.day, r.weekday, r.hour, r.status) for r in submit_requests(df).collect()]
    assert got == [(2024, 2, 23, 5, 7, "CONFIRMATION"), (2024, 3, 5, 2, 7, "CONFIRMATION"),
                   (2024, 2, 23, 5, 7, "ERROR"), (None, None, None, None, 7, "ERROR"),
                   (2024, 2, 23, 5, None, "ERROR"), (None, None, None, None, None, "ERROR")]


def test_extreme_wire_weekday_is_malformed(spark):
    body = json.dumps({"data": [request(weekday=attr(2147483647, "Integer"))]})
    row = decode_requests(notifications(spark, [body])).first()
    assert row.weekday is None and row.reject_reason == "malformed"
