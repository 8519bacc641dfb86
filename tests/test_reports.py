"""Reports over the feeds, against plain Python models or the jobs they must agree with."""

import math
from collections import Counter, defaultdict

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from tideline import session
from tideline.operators import cdc as C
from tideline.operators import readings as R
from tideline.operators.ordered import next_value
from tideline.operators.tables import TableSpec, read_table
from tideline.plans import archive, cdc, members, sensors, stores, words


def test_threshold_crossings_across_buckets(spark):
    # Made-up temperatures; exactly 30 and NaN are low.
    temperatures = [31.0, 30.0, 29.0, 35.0, math.nan, 36.0, 37.0, 1.0]
    rows = [("a", i * 3, t) for i, t in enumerate(temperatures)] + [("A", 5, 99.0)]
    df = spark.createDataFrame(rows, "id string, offset long, temperature double")
    for span in (1, 4, 1000):
        got = {r["id"]: tuple(r)[1:] for r in R.threshold_crossings(df, bucket_span=span).collect()}
        assert got == {"a": (2, 3, 5), "A": (0, 0, 0)}


def test_threshold_crossings_of_the_feed(spark):
    root = data_dir("sf0.01")
    state, want = {}, defaultdict(lambda: [0, 0])
    for r in sorted(sensors.readings(spark, root).select("id", "offset", "temperature").collect()):
        high = r["temperature"] > 30
        want[r["id"]][not high] += state.get(r["id"], high) != high
        state[r["id"]] = high
    got = {r["id"]: [r["to_high"], r["to_low"]] for r in sensors.sensor_threshold_crossings(spark, root).collect()}
    assert got == dict(want)


def test_columns_gained(spark):
    rows = [("t", 0, 1, 0, {"a": "1"}), ("t", 0, 1, 1, {"a": "1", "b": None}), ("t", 0, 9, 0, {"B": "1", "b": "1"}),
            ("u", 1, 1, 0, {}), ("u", 1, 2, 0, {"x": "1"}), ("v", 1, 1, 0, {"x": "1"})]
    df = spark.createDataFrame(rows, "tbl string, partition int, offset long, pos int, row map<string,string>")
    got = sorted(map(tuple, C.columns_gained(df).collect()))
    assert got == [("t", "B", 0, 9, 0), ("t", "b", 0, 1, 1), ("u", "x", 1, 2, 0)]


def test_current_versions_are_the_replayed_rows(spark):
    root = data_dir("sf0.01")
    history = cdc.cdc_version_history(spark, root)
    rows = cdc.change_rows(spark, root)
    assert history.count() == rows.filter("op = 'upsert'").count()
    current = history.filter("ended_by is null").select("tbl", "key", F.to_json("row")).collect()
    replayed = C.replay(cdc.records(spark, root), cdc.DATABASE).select("tbl", "key", F.to_json("row")).collect()
    assert Counter(map(repr, current)) == Counter(map(repr, replayed))


def test_shipment_overview_keeps_every_shipment(spark):
    root = data_dir("sf0.01")
    tables = defaultdict(list)
    for r in C.replay(cdc.records(spark, root), cdc.DATABASE).collect():
        tables[r["tbl"]].append(r["row"])
    accounts = {a["account_id"]: (a["handle"], a["status"]) for a in tables["accounts"]}
    legs, done = Counter(), Counter()
    for leg in tables["shipment_legs"]:
        legs[leg["shipment_id"]] += 1
        done[leg["shipment_id"]] += leg["done"] == "1"
    want = [(s["shipment_id"], s["account_id"], s["state"], s["weight_kg"], *accounts.get(s["account_id"], (None, None)),
             legs[s["shipment_id"]], done[s["shipment_id"]]) for s in tables["shipments"]]
    assert Counter(map(tuple, cdc.shipment_overview(spark, root).collect())) == Counter(want)


def test_member_change_log_small(spark):
    written = spark.createDataFrame(
        [(0, 1, 7, "2026-01-01"), (0, 2, 7, "2026-01-01"), (0, 3, 7, "2026-01-02"), (1, 4, 7, "2026-01-01"), (3, 9, 7, "2026-01-01")],
        "write_no int, seq long, member_id long, ts string").withColumn("ts", F.to_date("ts"))
    removed = spark.createDataFrame(
        [(1, 7, None), (1, 7, "2026-01-01"), (2, 7, None), (2, 8, None)], "write_no int, member_id long, ts string"
    ).withColumn("ts", F.to_date("ts"))
    got = [(r["change_no"], r["write_no"], r["ts"].day, r["action"], r["seq"])
           for r in members.change_log(written, removed).orderBy("change_no").collect()]
    assert got == [(1, 0, 1, "insert", 1), (2, 0, 2, "insert", 3), (3, 1, 1, "replace", 4),
                   (4, 1, 1, "delete", 4), (5, 1, 2, "delete", 3), (6, 3, 1, "insert", 9)]


def test_member_change_log_and_erasure_agree_with_the_table(spark, work):
    root = data_dir("sf0.001")
    spec = members.maintain(spark, root, work)
    last = {}
    for r in members.member_change_log(spark, root).orderBy("member_id", "change_no").collect():
        last[(r["member_id"], r["ts"])] = (r["action"], r["seq"])
    stored = {(r["member_id"], r["ts"]): r["seq"] for r in read_table(spark, spec).collect()}
    assert {k: seq for k, (action, seq) in last.items() if action != "delete"} == stored

    ids = [*sorted({m for m, _ in stored})[:3], -1, -1]
    got = {r["member_id"]: (r["removed"], r["dates"]) for r in members.erase(spark, spec, ids, f"{work}/one").collect()}
    dates = {i: sorted(ts for m, ts in stored if m == i) for i in ids}
    assert got == {i: (len(d), d) for i, d in dates.items()}
    left = {(r["member_id"], r["ts"]): r["seq"] for r in read_table(spark, spec).collect()}
    assert left == {k: v for k, v in stored.items() if k[0] not in ids}
    assert {r["removed"] for r in members.erase(spark, spec, ids, f"{work}/two").collect()} == {0}


def test_text_files_word_report(spark, work, tmp_path):
    # Lines end at LF, CR LF and CR only; U+0085 and U+2028 stay inside words.
    (tmp_path / "a.txt").write_bytes("b a\r\nb\rc\u2028d\n".encode())
    (tmp_path / "b.txt").write_bytes("a  b\u0085\n\n".encode())
    for _ in range(2):
        lines = words.text_files_word_report(spark, str(tmp_path), f"{work}/archive")
    assert sorted(r["line"] for r in lines.collect()) == sorted(
        ["(a,2)", "(b,2)", "(c\u2028d,1)", "(,2)", "(b\u0085,1)"])


def test_import_report_tells_what_the_index_holds(spark):
    root = data_dir("sf0.01")
    report = stores.workbook_import_report(spark, root)
    assert report.count() == stores.workbook_import_to_index(spark, root).count()
    assert report.filter("indexed <> (size(refused_fields) = 0)").isEmpty()
    assert {r[0] for r in report.select("indexed").distinct().collect()} == {True, False}


def test_archive_of_two_topics_is_complete(spark):
    root = data_dir("sf0.001")
    got = archive.multi_topic_archive_audit(spark, root).collect()
    assert {r["topic"] for r in got} == {"sensor-readings", "binlog"}
    assert all(r["source_records"] == r["archived_rows"] and r["first_offset"] <= r["last_offset"] for r in got)


def test_three_stores_hold_the_same_readings(spark):
    root = data_dir("sf0.01")
    got = {r["id"]: tuple(r)[1:] for r in sensors.sensor_stores_fanout(spark, root).collect()}
    readings = sensors.readings(spark, root).withColumn("text", R.reading_text())
    want = {r["id"]: (None if math.isnan(r["t"]) else r["t"], r["text"], r["n"]) for r in readings.groupBy("id").agg(
        F.max_by("temperature", "offset").alias("t"), F.max_by("text", "offset").alias("text"), F.count("*").alias("n")).collect()}
    assert got == want


def test_replaying_old_readings_leaves_the_sql_table_unchanged(spark, work):
    rows = sensors.readings(spark, data_dir("sf0.001"))
    table = sensors.TemperatureTable(spark, sensors.derby_url(f"{work}-sql"), id_length=100)
    table.store(rows)
    before = sorted(map(tuple, table.read(spark).collect()), key=repr)
    middle = rows.approxQuantile("offset", [0.5], 0.1)[0]
    table.store(rows.filter(F.col("offset") < middle))
    assert sorted(map(tuple, table.read(spark).collect()), key=repr) == before
    newer = rows.limit(1).withColumn("offset", F.lit(1 << 40)).withColumn("temperature", F.lit(-1.5)).persist()
    table.store(newer)
    assert table.read(spark).filter("temp = -1.5").count() == 1


def test_audit_batch_run_twice_keeps_its_figures(spark, work):
    records = sensors.records(spark, data_dir("sf0.001"))
    ledger = TableSpec(path=f"{work}/ledger", name=session.table_name(work, "ledger"),
                       keys=("topic", "offset"), partition_by=("partition", "offset_block"))
    write = archive.audit_batches(ledger, f"{work}/audit", 64)

    def figures():
        return sorted(map(tuple, spark.read.parquet(f"{work}/audit").collect()), key=repr)

    write(records.filter("offset % 2 = 0"), 0)
    write(records, 1)
    once = figures()
    write(records, 1)
    assert figures() == once
    assert spark.read.parquet(f"{work}/audit").agg(F.sum("records")).first()[0] == records.select(*archive.RECORD_ID).distinct().count()


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_next_values_cross_buckets(spark, span):
    # one hot key, a rare one and a null one; some stretches hold nothing of a key
    rows = [("hot" if i % 9 else "rare" if i % 2 else None, i) for i in range(200) if not 50 < i < 80]
    df = spark.createDataFrame(rows, "k string, i long")
    got = {r["i"]: r["after"] for r in next_value(df, ["k"], ["i"], F.floor(F.col("i") / span), F.col("i"), "after").collect()}
    assert got == {i: next((j for m, j in rows if m == k and j > i), None) for k, i in rows}
