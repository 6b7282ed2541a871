"""Vector operators against brute force, on made-up vectors with copies, nulls and odd values."""

import numpy as np
import pandas as pd
import pytest

from orderpulse.llm import neighbours, vectordups

SIZE = 16


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    base = random.normal(size=(40, SIZE))
    near = np.repeat(base[:10], 20, 0) + random.normal(scale=0.08, size=(200, SIZE))
    found = [v.astype(np.float32).tolist() for v in np.concatenate([base, near, random.normal(size=(260, SIZE))])]
    found += [found[0]] * 30 + [None, [0.0] * SIZE, [float("nan")] * SIZE, [float("inf")] + [1.0] * (SIZE - 1), [None] * SIZE, [1.0], []]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows.items()], "vec_id long, embedding array<float>, n_links int")


def usable(rows):
    good = {i: v for i, v in rows.items() if v and len(v) == SIZE and None not in v and np.isfinite(v).all() and any(v)}
    return np.array(list(good)), np.array(list(good.values()), np.float64)


def test_near_duplicate_vectors(vectors, rows):
    ids, matrix = usable(rows)
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(ids))
    for _ in ids:
        label = np.array([label[row].min() for row in linked])
    want = {i: (0, i) for i in rows} | {int(i): (int(n) - 1, int(ids[g])) for i, n, g in zip(ids, linked.sum(1), label)}
    got = vectordups.near_duplicate_vectors(vectors, recall=1).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert vectordups.near_duplicate_vectors(vectors.where("false")).count() == 0


@pytest.mark.parametrize("recall", [1, vectordups.RECALL])
def test_few_links_in_a_large_table(spark, recall):
    """Rare pairs at barely the least cosine are found, however far apart their places are."""
    random = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    some = unit(random.normal(size=(30_000, 32)))
    aside = random.normal(size=(200, 32))
    aside = unit(aside - (aside * some[:200]).sum(1)[:, None] * some[:200])
    found = np.concatenate([some, 0.951 * some[:200] + np.sqrt(1 - 0.951 ** 2) * aside]).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(found.tolist())), "vec_id long, embedding array<float>")
    got = vectordups.near_duplicate_vectors(table, recall=recall).where("n_links > 0").collect()
    want = {(i, 1, i % 30_000) for i in [*range(200), *range(30_000, 30_200)]}
    links = {(r["vec_id"], r["n_links"], r["component_id"]) for r in got}
    assert links <= want and len(links) >= 0.99 * len(want)
    assert recall < 1 or links == want


def test_nearest_vectors(vectors, rows):
    ids, matrix = usable(rows)
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 5 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    shared = []
    for q in np.flatnonzero(ids % 5 == 0):
        scores = matrix @ matrix[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        got = found[ids[q]]
        assert len(got) == 10 and got == sorted(got, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in got], [float(scores[np.flatnonzero(ids == i)[0]]) for i, _ in got])
        shared.append(len({i for i, _ in got} & set(ids[order].tolist())) / 10)
    assert set(found) == set(ids[ids % 5 == 0].tolist())
    assert np.mean(shared) >= 0.9
    assert neighbours.nearest(vectors.where("false"), vectors, 10).count() == 0


def test_search_follows_a_long_way(spark):
    """The best vector is six steps from the query, and each step brings a better one."""
    vectors = spark.createDataFrame([(i, [1.0 + i, 1.0]) for i in range(7)], "vec_id long, embedding array<float>")
    graph = spark.createDataFrame([(i, i + 1) for i in range(6)], "node long, vec_id long")
    found = neighbours.search(vectors.where("vec_id = 0"), graph, vectors).collect()
    assert {r["vec_id"]: r["score"] for r in found} == {i: 2.0 + i for i in range(7)}


def test_neighbours_in_a_table_of_several_regions(spark):
    """Vectors without any grouping, whose neighbours lie in all regions."""
    rows = np.random.default_rng(3).normal(size=(12_000, 64)).astype(np.float32)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(rows)), "embedding": rows.tolist()}), "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table.where("vec_id % 100 = 0")).toPandas().groupby("query_id")["vec_id"].agg(set)
    exact = rows.astype(np.float64) @ rows[::100].T.astype(np.float64)
    exact[np.arange(0, len(rows), 100), np.arange(len(got))] = -np.inf
    found = [len(got[100 * i] & set(np.argsort(-column)[:20].tolist())) / 20 for i, column in enumerate(exact.T)]
    assert np.mean(found) >= 0.99
