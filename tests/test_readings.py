import datetime as dt


from parkcast.operators.readings import clean_readings, occupancy_features


def test_clean_and_features(spark):
    lots = spark.createDataFrame([("Norte", 350), ("Sur", 624)], "name string, capacity int")
    t = dt.datetime(2021, 9, 5, 7, 45)
    readings = spark.createDataFrame(
        [(i, *r) for i, r in enumerate([("Norte", 175, t), ("Norte", -1, t), ("Norte", None, t), ("Oeste", 10, t),
                                        ("Norte", 368, t), ("Sur", 156, t), (None, 5, t), ("norte", 5, t)])],
        "i int, name string, free int, ts timestamp_ntz")
    rows = clean_readings(readings, lots).orderBy("i").collect()
    reasons = [r.reject_reason for r in rows]
    assert reasons == [None, "unavailable", "unavailable", "unknown_name", "out_of_range", None, "unknown_name",
                       "unknown_name"]
    feats = occupancy_features(clean_readings(readings.drop("i"), lots)).orderBy("name").collect()
    assert [(f.name, f.occupation, f.weekday, f.day, f.month, f.hour, f.minute, f.hour_interval) for f in feats] == [
        ("Norte", 5, 1, 5, 9, 7, 45, 60), ("Sur", 7, 1, 5, 9, 7, 45, 60)]


def test_extreme_count_is_out_of_range(spark):
    lots = spark.createDataFrame([("Norte", 1)], "name string, capacity int")
    readings = spark.createDataFrame([("Norte", 2147483647, dt.datetime(2024, 1, 1))],
                                     "name string, free int, ts timestamp_ntz")
    assert clean_readings(readings, lots).first().reject_reason == "out_of_range"
