"""Neighbour search against brute force: recall, exact scores, ties and odd vectors."""

import numpy as np
import pytest

from storemix.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("split", [False, True], ids=["one shard", "many shards"])
def test_recall_and_scores(spark, monkeypatch, split):
    if split:
        monkeypatch.setattr(neighbours, "SHARD_VECTORS", 150)
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(8, 24))[rng.integers(0, 8, 1200)] + rng.normal(size=(1200, 24))).astype(np.float32)
    points[100:400] = points[100]  # a fourth of all rows are equal
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], SCHEMA)
    rows = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    wide, hits = points.astype(float), 0
    for q in range(0, 1200, 20):
        got = sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, 21)) and q not in {r.vec_id for r in got}
        assert np.allclose([r.score for r in got], [wide[r.vec_id] @ wide[q] for r in got])
        order = np.lexsort((np.arange(1200), -np.round(wide @ wide[q], 9)))
        hits += len({r.vec_id for r in got} & set(order[order != q][:20].tolist()))
    assert hits >= 0.9 * 20 * 60


def test_recall_of_a_graph_built_in_groups():
    """One shard far larger than the groups in which links are chosen."""
    rng = np.random.default_rng(6)
    points = rng.normal(size=(50, 32))[rng.integers(0, 50, 12_000)] + rng.normal(size=(12_000, 32))
    points /= np.linalg.norm(points, axis=1)[:, None]
    found, _ = neighbours.SmallWorld.build(points).search(points[::60], neighbours.BREADTH)
    best = np.argsort(-(points[::60] @ points.T), axis=1)[:, :20]
    assert np.mean([np.isin(b, f).mean() for b, f in zip(best, found)]) >= 0.9


def test_recall_with_many_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 50)
    rng = np.random.default_rng(5)
    points = rng.normal(size=(2000, 24)) * rng.uniform(0.5, 2, size=(2000, 1))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    score = points[::20] @ points.T
    score[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    best = np.argsort(-score, axis=1)[:, :20]
    assert sum(r.vec_id in best[r.query_id // 20] for r in rows) >= 0.9 * 20 * 100


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 0.0]), (4, None),
            (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as cell")
    got = neighbours.nearest_neighbours(table, table.where("vec_id in (0, 4, 5)")).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == [(0, 1, 1, 1.0), (0, 2, 2, 0.5)]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
