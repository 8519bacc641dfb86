"""Vector links against brute force, with odd vectors."""

import numpy as np

from tideline.llm import vector_join
from tideline.llm.components import connected_components
from tideline.llm.tables import keep
from tideline.llm.vector_join import linked_vectors


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    rows = [v.tolist() for v in np.concatenate([base, base[:20] + rng.normal(size=(20, 8)) * 0.15, base[:5], 3 * base[:2]])]
    rows += [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [1.0, 2.0]]
    usable = [i for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i in usable:
        for j in usable:
            if i != j and len(rows[i]) == len(rows[j]):
                a, b = np.array(rows[i]), np.array(rows[j])
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9:
                    links[i] += 1
                    group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(table).collect()}
    assert got == {i: (links[i], group[i], group[i] == i) for i in range(len(rows))}
    assert linked_vectors(table.limit(0)).count() == 0


def test_blocks_are_not_sent_to_each_partner(spark, monkeypatch):
    """Shuffled data must not grow with the number of block pairs."""
    kept = {}

    def watch(df, label):
        kept[label] = df._jdf.queryExecution().executedPlan().toString()
        return keep(df, label)

    monkeypatch.setattr(vector_join, "keep", watch)
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", 4)
    rows = [(i, [float(i % 7 + 1), float(i % 5), float(i % 3)]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: r.n_links for r in vector_join.linked_vectors(table).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    assert got == dict(enumerate(((x @ x.T >= 0.9).sum(1) - 1).tolist()))
    plan = kept["found"]
    assert "CartesianProduct" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "vectors" in line]


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1200)] + [(i, 7) for i in range(1000, 1010)]
    ring = [(-3, -2), (-2, -1), (-1, -3), (5, 5)]
    found = connected_components(spark.createDataFrame(chain + star + ring, "a long, b long")).collect()
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1200)]} | {-3: -3, -2: -3, -1: -3}
    assert len(found) == len(want) and dict(map(tuple, found)) == want
