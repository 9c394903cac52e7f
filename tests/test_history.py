import datetime as dt
import json

from pyspark.sql import functions as F

from parkcast.operators.history import history_report, pivot_history, record_quality, to_attribute_rows
from parkcast.operators.ranking import global_rank, top_k_per_group
from parkcast.sources.history import append_history, scan_history

T = dt.datetime(2024, 3, 5, 7, 45, 12, 345000)


def hist(spark, rows):
    return spark.createDataFrame(rows, "doc_id string, recv_time string, attr_name string, attr_value string")


def test_oldest_value_wins(spark):
    rec = pivot_history(hist(spark, [("1", "r", "name", "A"), ("3", "r", "name", "B"), ("2", "r", "time", None),
                                     ("4", "r", "time", "7")])).first()
    assert (rec.name, rec.time, rec.last_doc, rec.weekday) == ("A", None, "4", None)


def test_report_hides_blank_names_and_ranks_newest_first(spark):
    rows = [("1", "r1", "name", ""), ("2", "r2", "name", None), ("3", "r3", "name", "0"), ("4", "r3", "weekday", "0"),
            ("5", "r3", "time", "7"), ("6", "r4", "weekday", "6"), ("7", "r4", "name", "N")]
    rep = history_report(pivot_history(hist(spark, rows))).orderBy("rank").collect()
    assert [(r.rank, r.recv_time, r.weekday_name, r.hour_label) for r in rep] == [
        (1, "r4", "Saturday", None), (2, "r3", "Sunday", "7:00-7:59"), (3, "r2", None, None)]
    top = history_report(pivot_history(hist(spark, rows)), limit=2).collect()
    assert sorted(r.rank for r in top) == [1, 2]


def test_attribute_rows_pivot_back_and_store(spark, tmp_path):
    ent = {"id": "res-1", "type": "ResTicketPrediction", "predictionId": {"type": "String", "value": "p-1"},
           "socketId": {"type": "String", "value": "s"}, "predictionValue": {"type": "Integer", "value": 7},
           "name": {"type": "String", "value": "Norte"}, "weekday": {"type": "Integer", "value": "3"},
           "time": {"type": "Integer", "value": None}}
    df = spark.createDataFrame([(T, "x", json.dumps({"data": [ent]}))],
                               "received_at timestamp_ntz, subscription_id string, body string")
    rows = to_attribute_rows(df)
    assert {r.recv_time for r in rows.collect()} == {"2024-03-05T07:45:12.345Z"}
    path = str(tmp_path / "history")
    append_history(rows, path, append_millis=1)
    append_history(rows, path, append_millis=2)
    stored = scan_history(spark, path)
    assert stored.count() == 12 and stored.select("doc_id").distinct().count() == 12
    rec = pivot_history(stored).first()
    assert (rec.prediction_value, rec.name, rec.weekday, rec.time) == ("7", "Norte", "3", None)
    assert rec.last_doc.startswith("00000000002")
    assert record_quality(stored).first().repeated == ["name", "predictionId", "predictionValue", "socketId", "time",
                                                       "weekday"]


def test_global_rank_and_top_k(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v"), (F.col("id") % 3).alias("g"))
    ranked = global_rank(df, [F.col("v").desc()], partitions=7).collect()
    assert sorted((r.rank, r.v) for r in ranked) == [(i + 1, 499 - i) for i in range(500)]
    top = top_k_per_group(df, ["g"], [F.col("v").desc()], 3, buckets=5).collect()
    for g in range(3):
        expect = sorted((r.v for r in df.where(F.col("g") == g).collect()), reverse=True)[:3]
        assert sorted([r.v for r in top if r.g == g], reverse=True) == expect


def test_global_rank_on_shuffled_input(spark):
    # Round-robin input and adaptive coalescing must not shift the ranks.
    df = spark.range(0, 5000).repartition(8).select((F.col("id") * 37 % 5000).alias("v"))
    ranked = sorted((r.rank, r.v) for r in global_rank(df, [F.col("v").desc()]).collect())
    assert ranked == [(i + 1, 4999 - i) for i in range(5000)]
