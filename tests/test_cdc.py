import datetime
import json
import os

from pyspark.sql import functions as F

from tideline.operators import cdc as C
from tideline.plans import cdc as plans
from tideline.schemas import TOPIC_RECORD


def message(db, table, kind, ts, pk, data):
    return json.dumps({"id": 0, "database": db, "table": table, "isDdl": kind in ("ALTER",),
                       "es": ts, "ts": ts, "sql": "", "pkNames": pk, "type": kind,
                       "data": data, "old": None})


# Made-up change log covering the awkward cases.
LOG = [
    message("app", "users", "INSERT", 5, ["id"], [{"id": "1", "name": "a"}, {"id": "2", "name": None}]),
    message("other", "users", "INSERT", 6, ["id"], [{"id": "3", "name": "x"}]),
    message("app", "users", "ALTER", 7, None, None),
    message("app", "users", "DELETE", 8, ["id"], [{"id": "1", "name": "a"}]),
    message("app", "users", "INSERT", 9, ["id"], [{"id": "1", "name": "again"}]),
    message("app", "users", "UPDATE", 3, ["id"], [{"id": "2", "name": "b1"}, {"id": "2", "name": "b2"}]),
    message("app", "legs", "INSERT", 10, ["sid", "leg"], [{"sid": "1", "leg": "1", "ts": "77"},
                                                          {"sid": "1", "leg": "2", "ts": "78"}]),
    message("app", "legs", "DELETE", 11, ["sid", "leg"], [{"sid": "1", "leg": "1"}]),
    message("app", "users", "UPDATE", 12, ["id"], [{"id": "2", "name": "b3", "tier": "gold"}]),
    message("App", "users", "DELETE", 13, ["id"], [{"id": "2"}]),
    '{"id": 1, "database": "app", "table": "users", "type": "DELE',
    message("app", "users", "QUERY", 14, None, None),
]


def records(spark, log, partition_of=lambda i, m: 0):
    rows = []
    for i, value in enumerate(log):
        rows.append((None, value.encode(), "binlog", partition_of(i, value), i,
                     datetime.datetime(2026, 3, 1, 0, 0, i)))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def model(log, database):
    """Sequential replay: the last operation per (table, key) wins."""
    state = {}
    for value in log:
        try:
            m = json.loads(value)
        except ValueError:
            continue
        if m["database"] != database or m["type"] not in ("INSERT", "UPDATE", "DELETE"):
            continue
        for e in m["data"]:
            key = (m["table"], tuple(e.get(k) for k in m["pkNames"]))
            if m["type"] == "DELETE":
                state.pop(key, None)
            else:
                row = dict(e)
                row.setdefault("ts", str(m["ts"]))
                state[key] = row
    return state


def as_state(df):
    return {(r["tbl"], tuple(r["key"])): dict(r["row"]) for r in df.collect()}


def test_batch_replay_matches_sequential_model(spark):
    got = as_state(C.replay(records(spark, LOG), "app"))
    assert got == model(LOG, "app")
    assert got[("users", ("1",))] == {"id": "1", "name": "again", "ts": "9"}
    assert got[("users", ("2",))]["name"] == "b3"
    assert got[("legs", ("1", "2"))]["ts"] == "78"


def test_decode_keeps_json_null_and_skips_bad_json(spark):
    msgs = C.for_database(C.decode_changes(records(spark, LOG)), "app")
    assert msgs.count() == 9
    first = msgs.filter(F.col("offset") == 0).first()
    assert first["data"][1] == {"id": "2", "name": None}
    ddl = msgs.filter(F.col("type") == "ALTER").first()
    assert ddl["data"] is None and ddl["pk_names"] is None


def test_audit_counts_invalid_json_and_copies(spark):
    recs = records(spark, LOG)
    recs = recs.unionByName(recs.filter(F.col("offset") < 2))
    got = {(r["database"], r["tbl"], r["type"]): (r["messages"], r["elements"], r["copies"])
           for r in C.log_audit(recs).collect()}
    assert got[(None, None, None)] == (1, 0, 0)
    assert got[("app", "users", "INSERT")] == (2, 3, 1)
    assert got[("app", "users", "ALTER")] == (1, 0, 0)


def test_schema_drift_and_key_history(spark):
    rows = C.change_rows(C.for_database(C.decode_changes(records(spark, LOG)), "app"))
    drift = {(r["tbl"], r["column_name"]): (r["present"], r["nulls"])
             for r in C.schema_drift(rows).collect()}
    assert drift[("users", "tier")] == (1, 0)
    assert drift[("users", "name")] == (7, 1)
    hist = {(r["tbl"], tuple(r["key"])): (r["upserts"], r["deletes"], r["alive"])
            for r in C.key_history(rows).collect()}
    assert hist[("users", ("1",))] == (2, 1, True)
    assert hist[("legs", ("1", "1"))] == (1, 1, False)


def test_streaming_replay_across_batches_and_restart(spark, work, tmp_path):
    # The log is cut into four files, consumed one per micro-batch, with a
    # stop and restart in the middle.
    src = str(tmp_path / "log")
    os.makedirs(src)
    recs = records(spark, LOG)
    for n, (lo, hi) in enumerate([(0, 3), (3, 6), (6, 9), (9, 12)]):
        recs.filter((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1) \
            .write.mode("overwrite").parquet(f"{src}/part{n}")
    import shutil
    feed = str(tmp_path / "feed")
    os.makedirs(f"{feed}/change_feed.parquet")

    def publish(n):
        for f in os.listdir(f"{src}/part{n}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{src}/part{n}/{f}", f"{feed}/change_feed.parquet/part-{n}.parquet")

    publish(0)
    publish(1)
    first = plans.replay_stream(spark, feed, work, database="app", max_files=1)
    publish(2)
    publish(3)
    second = plans.replay_stream(spark, feed, work, database="app", max_files=1)
    assert sum(second.skipped.values()) == 1
    got = as_state(plans.replayed_tables(spark, second))
    assert got == model(LOG, "app")
    users = spark.table(f"{first.prefix}_users")
    assert sorted(c for c in users.columns if not c.startswith("__tideline_")) == ["id", "name", "tier", "ts"]


def change(offset, table, kind, ident, **row):
    message = {"database": "app", "table": table, "type": kind, "ts": 1000 + offset, "isDdl": False,
               "pkNames": ["_id"], "data": [{"_id": ident, **row}]}
    return offset, json.dumps(message).encode()


def test_redelivered_changes_leave_later_rows(spark, work, tmp_path):
    # Old records come again in later micro-batches; names need quoting.
    log = [change(0, "Users", "INSERT", "1", **{"first-name": "a"}), change(1, "Users", "INSERT", "2", **{"first-name": "b"}),
           change(2, "Users", "UPDATE", "1", **{"first-name": "c"}), change(3, "Users", "DELETE", "2"),
           (4, b'{"database": "app", "table": "Us\xc3'), change(5, "users", "INSERT", "1", name="other")]
    feed = tmp_path / "feed"
    feed.mkdir()
    for n, offsets in enumerate([(0, 1), (2, 3), (0, 1, 4), (5, 2)]):
        rows = [(None, log[o][1], "binlog", 0, o, datetime.datetime(2026, 3, 1)) for o in offsets]
        part = str(tmp_path / f"part{n}")
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.parquet(part)
        (name,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        os.makedirs(feed / "change_feed.parquet", exist_ok=True)
        os.rename(f"{part}/{name}", feed / "change_feed.parquet" / f"part-{n}.parquet")
    applier = plans.replay_stream(spark, str(feed), work, database="app", max_files=1)
    assert sum(applier.skipped.values()) == 1
    got = sorted((r.tbl, r.key, r.row) for r in plans.replayed_tables(spark, applier).collect())
    assert got == [("Users", ["1"], {"_id": "1", "first-name": "c", "ts": "1002"}),
                   ("users", ["1"], {"_id": "1", "name": "other", "ts": "1005"})]
