import datetime as dt

from pyspark.sql import functions as F

from parkcast.functions import (
    format_stamp, half_hour, hour_label, occupancy_class, occupancy_decile, parse_int, parse_stamp,
    round_prediction, type_tag, weekday, weekday_name,
)
from parkcast.functions.scalar import round_half_away


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_parse_int(spark):
    vals = ["12", " 12 ", "12.7", "1e2", "-1", "n/d", "", None, "-12.7", "99999999999"]
    got = [r[0] for r in one_col(spark, vals).select(parse_int("v")).collect()]
    assert got == [12, 12, 12, 100, -1, None, None, None, -12, None]


def test_stamp_round_trip_and_parts(spark):
    df = one_col(spark, ["2021-09-05T0745", "bad", "2021-09-05T07:45:00Z", "2021-03-28T0230"])
    rows = df.select(parse_stamp("v").alias("t")).select(
        "t", weekday("t").alias("wd"), F.dayofmonth("t").alias("d"), F.month("t").alias("m"),
        F.hour("t").alias("h"), F.minute("t").alias("mi"), format_stamp("t").alias("back")).collect()
    assert (rows[0].wd, rows[0].d, rows[0].m, rows[0].h, rows[0].mi) == (1, 5, 9, 7, 45)
    assert rows[0].back == "2021-09-05T0745"
    assert rows[1].t is None and rows[2].t is None
    # Inside a daylight-saving gap of the session zone the wall clock stays.
    assert rows[3].h == 2 and rows[3].back == "2021-03-28T0230"


def test_occupancy_classes(spark):
    cases = [(350, 0, 10), (350, 17, 10), (350, 18, 9), (350, 175, 5), (350, 297, 2), (350, 298, 1),
             (350, 333, 1), (350, 350, 1), (350, 367, 1), (350, 368, -1), (350, -18, 11), (350, -2, 10),
             (624, 156, 7)]
    df = spark.createDataFrame([(c, f) for c, f, _ in cases], "capacity int, free int")
    got = [r[0] for r in df.select(occupancy_class(occupancy_decile(F.col("free") / F.col("capacity")))).collect()]
    assert got == [e for _, _, e in cases]


def test_half_hour_and_rounding(spark):
    got = [r[0] for r in one_col(spark, [14, 15, 44, 45, 0, 59], "int").select(half_hour("v")).collect()]
    assert got == [0, 30, 30, 60, 0, 60]
    got = [r[0] for r in one_col(spark, [2.5, -2.5, 2.49, 7.0], "double").select(round_prediction("v")).collect()]
    assert got == [3, -2, 2, 7]


def test_type_tag_and_labels(spark):
    got = [r[0] for r in one_col(spark, ["7", "1.5", "", "p-1", None]).select(type_tag("v")).collect()]
    assert got == ["Integer", "Integer", "Integer", "String", "Integer"]
    assert one_col(spark, ["7"]).select(hour_label("v")).first()[0] == "7:00-7:59"
    names = [r[0] for r in one_col(spark, [1, 7, 0, 8, None], "int").select(weekday_name("v")).collect()]
    assert names == ["Sunday", "Saturday", None, None, None]


def test_format_stamp_is_zone_free(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 2, 30),)], "t timestamp_ntz")
    assert df.select(format_stamp("t")).first()[0] == "2024-03-31T0230"


def test_extreme_values_give_null_not_errors(spark):
    df = spark.createDataFrame([(2147483647, 1)], "free int, capacity int")
    got = df.select(occupancy_class(occupancy_decile(F.col("free") / F.col("capacity")))).first()[0]
    assert got is None


def test_rounding_makes_no_decimals(spark, capsys):
    values = [0.5, -0.5, 1.5, 2.5, -2.5, 0.49999999999999994, 2.4999999999999996, -0.0, 7.2, 2147483646.5, 1e10, -1e300, float("nan"), None]
    df = one_col(spark, values, "double").select(round_half_away(F.col("v")).alias("got"), F.round("v").try_cast("int").alias("expected"))
    assert [r.got for r in df.collect()] == [r.expected for r in df.collect()]
    one_col(spark, values, "double").select(occupancy_decile("v"), half_hour("v")).explain()
    assert "round(" not in capsys.readouterr().out
