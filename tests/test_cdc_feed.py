"""Change-log jobs on the real feeds against a sequential Python model."""

import datetime
import json

import pyarrow.parquet as pq
import pytest

from compare import data_dir
from tideline.plans import cdc as plans


def feed(sf):
    t = pq.read_table(f"{data_dir(sf)}/change_feed.parquet").to_pylist()
    seen, out = set(), []
    for r in t:
        ident = (r["topic"], r["partition"], r["offset"])
        if ident not in seen:
            seen.add(ident)
            out.append(r)
    return out


def messages(records, database="shopdb"):
    for r in records:
        try:
            m = json.loads(r["value"].decode("utf-8"))
        except (ValueError, AttributeError):
            continue
        if not isinstance(m, dict) or m.get("database") != database:
            continue
        yield r, m


def change_rows(records):
    for r, m in messages(records):
        op = {"INSERT": "upsert", "UPDATE": "upsert", "DELETE": "delete"}.get(m.get("type"))
        if op is None:
            continue
        for pos, e in enumerate(m.get("data") or []):
            key = tuple(e.get(k) for k in (m.get("pkNames") or []))
            yield (r["partition"], r["offset"], pos), m["table"], op, key, m.get("ts"), e


def replay(records):
    state = {}
    for order, tbl, op, key, ts, e in sorted(change_rows(records), key=lambda c: c[0]):
        if op == "delete":
            state.pop((tbl, key), None)
        else:
            row = {k: (None if v is None else str(v)) for k, v in e.items()}
            row.setdefault("ts", str(ts))
            state[(tbl, key)] = row
    return state


def spark_state(df):
    return {(r["tbl"], tuple(r["key"])): dict(r["row"]) for r in df.collect()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_replay_and_as_of_match_model(spark, sf):
    records = feed(sf)
    assert spark_state(plans.cdc_replay_to_tables(spark, data_dir(sf))) == replay(records)
    cut = plans.AS_OF
    early = [r for r in records if r["timestamp"] <= cut]
    assert spark_state(plans.cdc_tables_as_of(spark, data_dir(sf))) == replay(early)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rows_drift_and_history_match_model(spark, sf):
    records = feed(sf)
    rows = list(change_rows(records))
    got_rows = {(r["partition"], r["offset"], r["pos"]): (r["tbl"], r["op"], tuple(r["key"]))
                for r in plans.cdc_change_rows(spark, data_dir(sf)).collect()}
    assert got_rows == {o: (t, op, k) for o, t, op, k, _, _ in rows}

    drift = {}
    for _, tbl, _, _, _, e in rows:
        for k, v in e.items():
            p, n = drift.get((tbl, k), (0, 0))
            drift[(tbl, k)] = (p + 1, n + (v is None))
    got_drift = {(r["tbl"], r["column_name"]): (r["present"], r["nulls"])
                 for r in plans.cdc_schema_drift(spark, data_dir(sf)).collect()}
    assert got_drift == drift

    history = {}
    for order, tbl, op, key, _, _ in sorted(rows, key=lambda c: c[0]):
        u, d, _ = history.get((tbl, key), (0, 0, None))
        history[(tbl, key)] = (u + (op == "upsert"), d + (op == "delete"), op)
    got_history = {(r["tbl"], tuple(r["key"])): (r["upserts"], r["deletes"], r["last_op"])
                   for r in plans.cdc_key_history(spark, data_dir(sf)).collect()}
    assert got_history == history


def test_decoded_messages_match_model(spark):
    records = feed("sf0.01")
    want = {(r["partition"], r["offset"]): (m["table"], m["type"], m.get("ts"),
                                            len(m["data"]) if m.get("data") else None)
            for r, m in messages(records)}
    got = {(r["partition"], r["offset"]): (r["tbl"], r["type"], r["ts"],
                                           len(r["data"]) if r["data"] is not None else None)
           for r in plans.cdc_decode_messages(spark, data_dir("sf0.01")).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_table_summary_matches_model(spark, sf):
    state = replay(feed(sf))
    want = {}
    for (tbl, _), row in state.items():
        n, cols = want.get(tbl, (0, set()))
        want[tbl] = (n + 1, cols | set(row))
    got = {r["tbl"]: (r["rows"], r["columns"])
           for r in plans.cdc_table_summary(spark, data_dir(sf)).collect()}
    assert got == {t: (n, len(c)) for t, (n, c) in want.items()}
