"""Reports over the change log against sequential models, and payload columns that catalogs can't hold as they are."""

import datetime
import json
from collections import defaultdict

import pytest
from compare import data_dir

from tideline.plans import cdc
from tideline.schemas import TOPIC_RECORD


def quoted(v):
    return "NULL" if v is None else "'" + v.replace("\\", "\\\\").replace("'", "''") + "'"


def feed(spark, folder, messages):
    """A made-up binlog of table ``t`` in shopdb: (type, data) per message, one file each."""
    for offset, (kind, data) in enumerate(messages):
        message = {"database": "shopdb", "table": "accounts", "type": kind, "ts": 5, "isDdl": False, "pkNames": ["id"], "data": data}
        row = (None, json.dumps(message).encode(), "binlog", 0, offset, datetime.datetime(2026, 3, 1 + offset, 12))
        spark.createDataFrame([row], TOPIC_RECORD).coalesce(1).write.mode("append").parquet(f"{folder}/change_feed.parquet")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_mysql_script(spark, sf):
    rows = cdc.change_rows(spark, data_dir(sf)).collect()
    columns, last = defaultdict(set), {}
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"], r["pos"])):
        columns[r["tbl"]] |= set(r["row"])
        if r["key"] and None not in r["key"]:
            last[r["tbl"], tuple(r["key"])] = r
    want = set()
    for (tbl, key), r in last.items():
        if r["op"] == "upsert":
            names = sorted(columns[tbl])
            text = (f"INSERT INTO `{tbl}` ({', '.join(f'`{c}`' for c in names)}) VALUES ({', '.join(quoted(r['row'].get(c)) for c in names)}) "
                    f"ON DUPLICATE KEY UPDATE {', '.join(f'`{c}` = VALUES(`{c}`)' for c in names)}")
        else:
            text = f"DELETE FROM `{tbl}` WHERE {' AND '.join(f'`{c}` = {quoted(v)}' for c, v in zip(r['pk_names'], key))}"
        want.add((tbl, key, text))
    got = [(r["tbl"], tuple(r["key"]), r["statement"]) for r in cdc.cdc_mysql_script(spark, data_dir(sf)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_script_quotes_names_and_values(spark, tmp_path):
    feed(spark, tmp_path, [("INSERT", [{"id": "a'b\\", "x`y": None}]), ("DELETE", [{"id": "2"}])])
    assert {r["statement"] for r in cdc.cdc_mysql_script(spark, str(tmp_path)).collect()} == {
        "INSERT INTO `accounts` (`id`, `x``y`) VALUES ('a''b\\\\', NULL) ON DUPLICATE KEY UPDATE `id` = VALUES(`id`), `x``y` = VALUES(`x``y`)",
        "DELETE FROM `accounts` WHERE `id` = '2'"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_balance_by_day(spark, sf):
    root = data_dir(sf)
    dates = [r[0].date() for r in cdc.records(spark, root).select("timestamp").collect()]
    rows = sorted((r for r in cdc.change_rows(spark, root).collect() if r["tbl"] == "accounts"), key=lambda r: (r["partition"], r["offset"], r["pos"]))
    got = cdc.accounts_balance_by_day(spark, root).collect()
    assert [r["day"] for r in got] == [min(dates) + datetime.timedelta(d) for d in range((max(dates) - min(dates)).days + 1)]
    for r in got:
        state = {}
        for c in rows:
            if c["timestamp"].date() <= r["day"]:
                state[tuple(c["key"] or ())] = c["row"] if c["op"] == "upsert" else None
        alive = [row for row in state.values() if row is not None]
        total = sum(float(row.get("balance") or 0) for row in alive if (row.get("balance") or "").lstrip("+-").replace(".", "", 1).isdigit())
        assert r["accounts"] == len(alive) and abs(r["balance"] - total) < 1e-6 * max(1, total)


def test_columns_with_dots_and_other_case_survive(spark, tmp_path, work):
    feed(spark, tmp_path, [("INSERT", [{"id": "1", "a.b": "x", "Name": "upper"}]), ("INSERT", [{"id": "2", "name": "lower", "TS": "t"}]),
                           ("UPDATE", [{"id": "1", "a.b": "y", "name": "both", "Name": "cases"}])])
    applier = cdc.replay_stream(spark, str(tmp_path), work, max_files=1)
    rows = {r["key"][0]: r["row"] for r in cdc.replayed_tables(spark, applier).collect()}
    assert rows == {"1": {"id": "1", "a.b": "y", "name": "both", "Name": "cases", "ts": "5"}, "2": {"id": "2", "name": "lower", "TS": "t", "ts": "5"}}
    table = cdc.read_table(spark, applier.spec("accounts"))
    held = {cdc.payload_name(c): c for c in table.columns}
    assert {"a.b", "Name", "name", "ts", "TS"} <= set(held)
    first = next(r.asDict() for r in table.collect() if r["id"] == "1")
    assert [first[held[c]] for c in ("a.b", "Name", "name", "ts", "TS")] == ["y", "cases", "both", "5", None]
