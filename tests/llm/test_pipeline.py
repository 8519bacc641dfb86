"""Every stage of the corpus pipeline, on rows with odd values and column names of its own steps."""

import corpus_pipeline as pipeline
import pytest


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    item = " ".join(f"question{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    # invented texts: ordinary ones, near copies, one with the benchmark item, odd rows
    plain = [" ".join(f"{'bcdfg'[(i * k) % 5]}a{'lmnr'[(i + k) % 4]}o{i}" for k in range(40)) for i in range(12)]
    rows = [(i, t, "en" if i % 2 else None, "ab"[i % 2]) for i, t in enumerate(plain)]
    rows += [(20, plain[3], "en", "a"), (3, plain[3], "en", "b"), (21, f"well then {item} and so on", "en", None),
             (22, None, "en", "a"), (23, "", None, "a"), (24, "12 34", "en", "b"), (None, "a text of its own that has no id", "en", "a")]
    extra = "_id long, _copies string, _found string, copies int, row string, doc string, lang_pred string, component_id long"
    names = [c.split()[0] for c in extra.split(", ")]
    docs = spark.createDataFrame([(*r, *[None] * len(names)) for r in rows], f"doc_id long, text string, lang string, source string, {extra}")
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_take_effect_on_any_columns(spark, folder):
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == first.columns
        docs = spark.createDataFrame(docs.collect(), first.schema)
        kept[name] = [r.doc_id for r in docs.collect()]
    ordinary = {*range(12), None}
    assert set(kept["language"]) == ordinary | {20, 21}
    assert sorted(kept["near_duplicates"], key=str) == sorted(ordinary | {21}, key=str)
    assert set(kept["benchmarks"]) == ordinary
    assert set(kept["mixing"]) <= ordinary and kept["mixing"]
    assert all(r.lang == "en" for r in docs.collect())
    last = pipeline.STAGES[-1][1](spark, docs, folder)
    assert sorted((r.doc_id for r in last.collect()), key=str) == sorted(kept["mixing"], key=str)


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
