import datetime

from pyspark.sql import functions as F

from tideline import session
from tideline.operators import tables
from tideline.operators.tables import TableSpec, delete, merge, overwrite, read_table, upsert

SCHEMA = "id int, name string, ts date, seq long"


def frame(spark, rows):
    return spark.createDataFrame(
        [(i, n, datetime.date.fromisoformat(d), s) for i, n, d, s in rows], SCHEMA)


def spec_for(work, name="people"):
    return TableSpec(path=f"{work}/{name}", name=session.table_name(work, name),
                     keys=("id",), partition_by=("ts",), order_by="ts")


def stored(spark, spec):
    return sorted((r["id"], r["name"], str(r["ts"])) for r in read_table(spark, spec).collect())


def partitions(spark, spec):
    return sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS `{spec.name}`").collect())


def test_overwrite_upsert_delete_steps(spark, work):
    spec = spec_for(work)
    overwrite(spark, frame(spark, [(1, "a1", "2010-01-01", 0), (1, "a2", "2010-01-01", 1),
                                   (1, "a3", "2010-01-01", 2), (2, "b", "2010-01-01", 3),
                                   (3, "c", "2010-02-01", 4)]), spec, seq="seq")
    assert stored(spark, spec) == [(1, "a1", "2010-01-01"), (2, "b", "2010-01-01"),
                                   (3, "c", "2010-02-01")]
    upsert(spark, frame(spark, [(4, "d", "2010-01-02", 5), (5, "e", "2010-02-01", 6),
                                (6, "f", "2010-02-01", 7)]), spec, seq="seq")
    assert len(stored(spark, spec)) == 6 and len(partitions(spark, spec)) == 3
    delete(spark, spark.createDataFrame([(5,)], "id int"), spec)
    assert [r[0] for r in stored(spark, spec)] == [1, 2, 3, 4, 6]


def test_incoming_row_replaces_newer_stored_row(spark, work):
    spec = TableSpec(path=f"{work}/flat", name=session.table_name(work, "flat"),
                     keys=("id",), order_by="ts")
    overwrite(spark, frame(spark, [(1, "new", "2010-05-01", 0)]), spec, seq="seq")
    upsert(spark, frame(spark, [(1, "old", "2010-01-01", 1)]), spec, seq="seq")
    assert stored(spark, spec) == [(1, "old", "2010-01-01")]


def test_one_key_in_two_partitions_and_deletes(spark, work):
    spec = spec_for(work)
    overwrite(spark, frame(spark, [(1, "x", "2010-01-01", 0), (1, "y", "2010-01-02", 1),
                                   (2, "z", "2010-01-02", 2)]), spec, seq="seq")
    assert len(stored(spark, spec)) == 2 + 1
    # With a date only that identity goes; the partition 2010-01-01 empties.
    merge(spark, spec, deletes=spark.createDataFrame(
        [(1, datetime.date(2010, 1, 1))], "id int, ts date"))
    assert stored(spark, spec) == [(1, "y", "2010-01-02"), (2, "z", "2010-01-02")]
    assert partitions(spark, spec) == ["ts=2010-01-02"]
    # Without a date the key goes everywhere; unknown keys change nothing.
    merge(spark, spec, deletes=spark.createDataFrame([(1, None), (9, None)], "id int, ts date"))
    assert stored(spark, spec) == [(2, "z", "2010-01-02")]
    # Emptying the table keeps its schema.
    delete(spark, spark.createDataFrame([(2,)], "id int"), spec)
    table = read_table(spark, spec)
    assert table.count() == 0 and table.columns == ["id", "name", "seq", "ts"]
    assert partitions(spark, spec) == []


def test_write_then_delete_in_one_merge_and_rerun_is_idempotent(spark, work):
    spec = spec_for(work)
    overwrite(spark, frame(spark, [(1, "a", "2010-01-01", 0)]), spec, seq="seq")
    ups = frame(spark, [(2, "b", "2010-01-01", 1), (3, "c", "2010-01-03", 2)])
    dels = spark.createDataFrame([(3, None)], "id int, ts date")
    merge(spark, spec, upserts=ups, deletes=dels, seq="seq", token="w1")
    first = stored(spark, spec)
    merge(spark, spec, upserts=ups, deletes=dels, seq="seq", token="w1")
    assert stored(spark, spec) == first == [(1, "a", "2010-01-01"), (2, "b", "2010-01-01")]
    assert "ts=2010-01-03" not in partitions(spark, spec)


def test_untouched_partitions_are_not_rewritten(spark, work):
    import glob
    import os
    spec = spec_for(work)
    overwrite(spark, frame(spark, [(1, "a", "2010-01-01", 0), (2, "b", "2010-01-02", 1)]),
              spec, seq="seq")
    path = spec.path.replace("file:", "")
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/ts=2010-01-01/*.parquet")}
    upsert(spark, frame(spark, [(2, "b2", "2010-01-02", 2)]), spec, seq="seq")
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/ts=2010-01-01/*.parquet")}
    assert before == after
    assert stored(spark, spec) == [(1, "a", "2010-01-01"), (2, "b2", "2010-01-02")]


def test_merge_reads_only_touched_partitions(spark, work):
    from tideline.operators.tables import _restrict
    spec = spec_for(work)
    overwrite(spark, frame(spark, [(1, "a", "2010-01-01", 0), (2, "b", "2010-01-02", 1)]),
              spec, seq="seq")
    scoped = _restrict(read_table(spark, spec), spec, [("2010-01-02",)])
    files = scoped.inputFiles()
    assert files and all("ts=2010-01-02" in f for f in files)
    assert "PartitionFilters: [isnotnull(ts" in scoped._jdf.queryExecution().executedPlan().toString()


def test_rows_laid_out_by_the_caller_are_not_moved_again(spark, work, monkeypatch):
    spec = spec_for(work)
    rows = frame(spark, [(1, "a", "2010-01-01", 0), (2, "b", "2010-01-02", 1)]).hint("rebalance", "ts")
    merged, publish = [], tables._publish
    monkeypatch.setattr(tables, "_publish", lambda spark, spec, df, *rest: (merged.append(df), publish(spark, spec, df, *rest)))
    rows = tables.persist_rebalanced(rows)
    upsert(spark, rows, spec, unique=True, laid_out=True)
    upsert(spark, frame(spark, [(2, "c", "2010-01-02", 2), (3, None, "2010-01-02", 3)]), spec, unique=True, laid_out=True)
    rows.unpersist()
    assert sorted(map(str, stored(spark, spec))) == sorted(map(str, [(1, "a", "2010-01-01"), (2, "c", "2010-01-02"), (3, None, "2010-01-02")]))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in merged]
    assert not any(p.startswith("RebalancePartitions") for p in plans)
    # Only dates that hold rows already are compared with the new ones.
    assert ["Join LeftAnti" in p for p in plans] == [False, True]
