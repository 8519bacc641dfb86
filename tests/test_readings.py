import math
import random

import pytest
from pyspark.sql import functions as F

from tideline.operators import readings as R
from tideline.schemas import TOPIC_RECORD

BASE = 1772323200


def records(spark, values, partition=0):
    """Topic records for the given values (text or None), offsets 0, 1, 2, ..."""
    import datetime
    rows = []
    for i, v in enumerate(values):
        rows.append((b"k", v.encode() if v is not None else None, "sensor-readings", partition,
                     i, datetime.datetime(2026, 3, 1, 0, 0, i)))
    return spark.createDataFrame(rows, TOPIC_RECORD)


# Made-up readings covering the dirty shapes a feed can carry.
ODD_VALUES = [
    "s1, 1772323200, 12.5",          # ok
    " s1 ,\t1772323201 , 30\t",       # ok, exactly 30, tab padding
    "s1,1772323202,NaN",              # ok, NaN
    "s1, 1772323203, 31.0, note",     # ok, fourth field ignored
    "s1, 1772323204",                 # fields
    "",                               # fields
    None,                             # null
    " , 1772323205, 1.0",             # id
    "s1, 99999999999999999999, 1.0",  # time: beyond 64 bits
    "s1, 17723.5, 1.0",               # time: not an integer
    "s1, 1772323206, n/a",            # temperature
    "s1, 1772323207, 1e5",            # temperature: not a plain decimal
    "s1, +1772323208, -.5",           # ok, signs
]


def test_parse_and_quarantine_split_every_record(spark):
    recs = records(spark, ODD_VALUES)
    good = {r["offset"]: r for r in R.parse_readings(recs).collect()}
    bad = {r["offset"]: r["reason"] for r in R.quarantine(recs).collect()}
    assert sorted(good) == [0, 1, 2, 3, 12]
    assert bad == {4: "fields", 5: "fields", 6: "null", 7: "id", 8: "time", 9: "time",
                   10: "temperature", 11: "temperature"}
    assert good[1]["id"] == "s1" and good[1]["temperature"] == 30.0
    assert math.isnan(good[2]["temperature"])
    assert good[12]["ts"] == 1772323208 and good[12]["temperature"] == -0.5


def test_copies_count_once(spark):
    recs = records(spark, ["a, 1, 2.0"])
    assert R.parse_readings(recs.unionByName(recs)).count() == 1


def test_threshold_tags_treat_30_and_nan_as_low(spark):
    df = spark.createDataFrame([(30.0,), (30.5,), (float("nan"),), (-1.0,)], "temperature double")
    tags = [r["tag"] for r in R.tag_by_threshold(df).orderBy("temperature").collect()]
    # Spark sorts NaN last.
    assert tags == ["low", "low", "high", "low"]
    assert R.select_tags(R.tag_by_threshold(df), "high", "low", "high").count() == 4


def test_sliding_min_propagates_nan_and_counts_windows(spark):
    rows = [("a", BASE, 5.0), ("a", BASE + 3, float("nan")), ("a", BASE + 20, 1.0)]
    df = spark.createDataFrame(rows, "id string, ts long, temperature double")
    out = R.sliding_min(df, "id", "temperature", R.reading_time("ts"), "10 seconds", "1 second")
    got = {r["window_start"].timestamp(): r["min_temperature"] for r in out.collect()}
    assert len(got) == 23
    assert got[BASE - 9] == 5.0
    assert math.isnan(got[BASE - 6]) and math.isnan(got[BASE])
    assert got[BASE + 20] == 1.0


def test_sliding_min_equals_brute_force_and_shuffles_panes_only(spark):
    rng = random.Random(5)
    # times around 1970 and around the end of a stretch of panes that one task folds
    times = [rng.choice([-8, 16384 * 3 - 20, BASE]) + rng.randrange(60) for _ in range(200)]
    rows = [(rng.choice(["a", "A", "b"]), t, rng.choice([float("nan"), 1.0, 2.0, -3.5, 7.25, 7.5, 8.0])) for t in times]
    df = spark.createDataFrame(rows, "id string, ts long, temperature double")
    for size, slide, length, step in (("10 seconds", "1 second", 10, 1), ("1 minute", "15 seconds", 60, 15), ("7 seconds", "3 seconds", 7, 3)):
        want = {}
        for key, t, value in rows:
            for start in range(t // step * step, t - length, -step):
                want.setdefault((key, start), []).append(value)
        want = {k: "nan" if any(map(math.isnan, v)) else min(v) for k, v in want.items()}
        out = R.sliding_min(df, "id", "temperature", R.reading_time("ts"), size, slide)
        got = [((r.id, r.s), r.e - r.s, "nan" if math.isnan(r.min_temperature) else r.min_temperature) for r in out.select(
            "id", F.unix_seconds("window_start").alias("s"), F.unix_seconds("window_end").alias("e"), "min_temperature").collect()]
        assert len(got) == len(want) and {k: v for k, _, v in got} == want and {n for _, n, _ in got} == {length}
    plan = R.sliding_min(df, "id", "temperature", R.reading_time("ts"), "10 seconds", "1 second")._jdf.queryExecution().executedPlan().toString()
    # the rows multiply after the last shuffle, which a plan lists below
    assert plan.index("Generate inline") < plan.index("Exchange hashpartitioning")


def test_first_time_last_value_by_arrival(spark):
    # Two readings share a time; arrival (offset) decides.
    rows = [("1", 0, 199, 12.0), ("1", 1, 200, 35.0), ("1", 2, 150, 12.0),
            ("2", 3, 191, 32.0)]
    df = spark.createDataFrame(rows, "id string, offset long, ts long, temperature double")
    got = {r["id"]: tuple(r)[1:] for r in R.first_time_last_value(df).collect()}
    assert got == {"1": (199, 12.0, 3), "2": (191, 32.0, 1)}


def test_rolling_per_record_matches_brute_force_with_hot_sensor(spark):
    rows = []
    for off in range(300):
        sensor = "hot" if off % 4 else "cold%d" % (off % 3)
        rows.append((0, off, sensor, 1000 - off, float(off)))
    df = spark.createDataFrame(rows, "partition int, offset long, id string, ts long, temperature double")
    got = {r["offset"]: (r["first_ts"], r["n"]) for r in
           R.rolling_per_record(df, bucket_span=16).collect()}
    first, count = {}, {}
    for _, off, sensor, ts, _ in rows:
        first.setdefault(sensor, ts)
        count[sensor] = count.get(sensor, 0) + 1
        assert got[off] == (first[sensor], count[sensor])


def test_daily_profile_counts_highs_without_nan(spark):
    rows = [("a", BASE, 31.0), ("a", BASE + 10, float("nan")), ("a", BASE + 86400, 10.0)]
    df = spark.createDataFrame(rows, "id string, ts long, temperature double")
    got = {str(r["day"]): r for r in R.daily_profile(df).collect()}
    assert got["2026-03-01"]["readings"] == 2 and got["2026-03-01"]["high"] == 1
    assert math.isnan(got["2026-03-01"]["min_temperature"])
    assert got["2026-03-02"]["min_temperature"] == 10.0


def test_late_readings_skip_millisecond_times(spark):
    import datetime
    rows = [(0, 1, "a", BASE - 601, datetime.datetime(2026, 3, 1)),
            (0, 2, "a", BASE - 600, datetime.datetime(2026, 3, 1)),
            (0, 3, "a", BASE * 1000, datetime.datetime(2026, 3, 1))]
    df = spark.createDataFrame(rows, "partition int, offset long, id string, ts long, record_ts timestamp")
    got = [(r["offset"], r["lag_seconds"]) for r in R.late_readings(df).collect()]
    assert got == [(1, 601)]


@pytest.mark.parametrize("value, text", [
    (12.0, "12.0"), (31.80018327300259, "31.80018327300259"), (float("nan"), "NaN"),
    (0.0005, "5.0E-4"), (1e7, "1.0E7"), (0.001, "0.001"), (-2.5, "-2.5")])
def test_reading_text_prints_java_doubles(spark, value, text):
    df = spark.createDataFrame([("1", 5, value)], "id string, ts long, temperature double")
    got = df.select(R.reading_text()).first()[0]
    assert got == f"SensorReading(1,5,{text})"


def test_parse_counts_malformed_rows(spark):
    from pyspark.sql import Observation
    obs = Observation("counts")
    R.parse_readings(records(spark, ODD_VALUES), observation=obs).count()
    assert obs.get == {"rows": len(ODD_VALUES), "malformed": 8}


def test_folded_runs_tell_the_same_of_every_window(spark):
    # made-up runs around the start of a stretch of time, around 1970 and far from all others
    rng = random.Random(3)
    rows = []
    for start in [*(rng.choice((-5, 16_380, 90_000)) + rng.randrange(25) for _ in range(150)), 500_000]:
        late = rng.random() < 0.2
        low = None if late else float("nan") if rng.random() < 0.05 else float(rng.randrange(40))
        rows.append((rng.choice("ab"), start, start + rng.randrange(10), low, int(not late), int(late)))
    want = {}
    for key, first, last, low, readings, late in rows:
        for second in range(first, last + 1):
            lows, counts = want.setdefault((key, second), ([], [0, 0]))
            lows += [] if low is None else [low]
            counts[0] += readings
            counts[1] += late
    runs = spark.createDataFrame(rows, "id string, first long, last long, min_temperature double, readings long, late long")
    got = {}
    for r in R.fold_runs(runs, ["id"], 10).collect():
        for second in range(r["first"], r["last"] + 1):
            assert (r["id"], second) not in got
            got[r["id"], second] = (str(r["min_temperature"]), r["readings"], r["late"])
    assert got == {k: (str(float("nan") if any(x != x for x in lows) else min(lows, default=None)), *counts) for k, (lows, counts) in want.items()}
