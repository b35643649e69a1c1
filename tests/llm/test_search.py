"""Neighbours found through learned partitions against a comparison with all vectors. All vectors are made up."""

import math

import numpy as np
import pytest

from pmforge.llm import search

SCHEMA = "vec_id long, embedding array<float>, score string, part string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "mine", "mine") for i, v in rows], SCHEMA)


def all_pairs(rows, query_id, k):
    """The ``k`` nearest by comparing the query with every other vector."""
    query = np.array(dict(rows)[query_id], np.float32).astype(float)
    others = [(float(np.sqrt(((np.array(v, np.float32).astype(float) - query) ** 2).sum())), i) for i, v in rows if i != query_id]
    return sorted(others)[:k]


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    return [(i, (centres[i % 40] + rng.normal(size=16) * 0.4).tolist()) for i in range(2_500)]


def test_most_true_neighbours_are_found(spark, clustered, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 100)  # full parts are compared in several blocks
    copies = [(5_000 + i, clustered[0][1]) for i in range(600)]  # one vector is very common
    rows = clustered + copies
    queries = [r for r in rows if r[0] % 25 == 0]
    found = search.nearest_neighbours(frame(spark, rows), frame(spark, queries + queries[:3])).collect()
    hits = 0
    for query_id, _ in queries:
        mine = sorted((r.rank, r.score, r.vec_id) for r in found if r.query_id == query_id)
        assert [rank for rank, *_ in mine] == list(range(1, 11))
        assert [m[1:] for m in mine] == sorted(m[1:] for m in mine)
        expected = all_pairs(rows, query_id, 10)
        near = [r for r in rows if r[0] in (query_id, mine[0][2])]
        assert mine[0][1] == pytest.approx(all_pairs(near, query_id, 1)[0][0])
        hits += len({i for _, i in expected} & {i for *_, i in mine})
    assert hits >= 0.9 * 10 * len(queries)
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == list(range(5_000, 5_010))


def test_full_parts_are_divided_again(spark, clustered, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 200)
    monkeypatch.setattr(search, "PART", 64)
    monkeypatch.setattr(search, "PARTS", 4)
    monkeypatch.setattr(search, "SAMPLE", 256)
    monkeypatch.setattr(search, "ROOM", 300)
    divided = []
    divide = search.divide_parts

    def watched(*args):
        divided.append(divide(*args))
        return divided[-1]

    monkeypatch.setattr(search, "divide_parts", watched)
    queries = [r for r in clustered if r[0] % 25 == 0]
    found = search.nearest_neighbours(frame(spark, clustered), frame(spark, queries)).collect()
    hits = 0
    for query_id, _ in queries:
        mine = sorted((r.rank, r.vec_id) for r in found if r.query_id == query_id)
        assert [rank for rank, _ in mine] == list(range(1, 11))
        hits += len({i for _, i in all_pairs(clustered, query_id, 10)} & {i for _, i in mine})
    assert hits >= 0.9 * 10 * len(queries)
    assert len(divided) == 2
    filed, routes = divided[-1]
    assert sorted(r.vec_id for r in filed.collect()) == [i for i, _ in clustered]
    sizes = {r["part"]: r["count"] for r in filed.groupBy("part").count().collect()}
    assert len(sizes) > 8 and max(sizes.values()) < len(clustered) / 4
    compared = sum(sizes.get(r.part, 0) for r in routes.collect())
    assert compared < 0.7 * len(clustered) * len(queries)


def test_routes_leave_parts_out_where_vectors_cluster(clustered):
    vectors = np.array([v for _, v in clustered])
    router = search.Router.fit(vectors, 10, 0.95)
    parts = len(vectors) // search.PART
    assert 1 <= router.probes < parts
    sizes = np.bincount(router.parts(vectors)[:, 0], minlength=parts)
    assert sizes.max() < 4 * len(vectors) / parts


def test_parts_are_balanced_and_keep_neighbours_together():
    rng = np.random.default_rng(1)
    vectors = np.repeat(np.eye(8) * 5, 50, 0) + rng.normal(size=(400, 8)) * 0.1
    near = search._nearest(vectors, vectors, 10)
    part = search.balanced_parts(vectors, near, 8, rng)
    assert np.bincount(part).tolist() == [50] * 8
    assert (part[near] == part[:, None]).mean() > 0.8


def test_odd_vectors_take_no_part(spark):
    odd = [None, [], [0.0] * 3, [math.nan] * 3, [math.inf, 1.0, 1.0], [None, 1.0, 1.0]]
    rows = [(i, [float(i), 1.0, 0.0]) for i in range(5)] + [(10 + i, v) for i, v in enumerate(odd)]
    rows += [(None, [1.0, 1.0, 0.0]), (20, [1.0, 1.0]), (21, [1.0, 2.0])]
    vectors = frame(spark, rows)
    found = search.nearest_neighbours(vectors, vectors).orderBy("query_id", "rank").collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got[1] == [(0, 1.0), (2, 1.0), (3, 2.0), (4, 3.0)] and got[20] == [(21, 1.0)]
    assert set(got) == {0, 1, 2, 3, 4, 20, 21}
    assert search.nearest_neighbours(vectors.limit(0), vectors).count() == 0
    assert search.nearest_neighbours(vectors, vectors.limit(0)).count() == 0
