import numpy as np

from runledger.llm.nearest import search


def test_finds_nearly_all_neighbours(spark):
    random = np.random.default_rng(3)
    spread = random.normal(size=(5000, 48))
    crowd = spread[0] + 0.1 * random.normal(size=(2500, 48))  # a third of all vectors lie close together
    vectors = np.concatenate([spread, crowd]) * random.uniform(0.5, 1.5, 7500)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = search(table.where("vec_id % 20 = 0"), table).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(375), np.arange(0, 7500, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    hits = [len(set(best[q // 20]) & set(rows.vec_id)) for q, rows in found.groupby("query_id")]
    assert len(hits) == 375 and np.mean(hits) >= 18
    assert np.allclose(found.score, scores[found.query_id // 20, found.vec_id], rtol=1e-12)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 1.0]), (4, [0.0, 0.0]), (5, None),
            (6, [1.0, None]), (7, [nan, 1.0]), (8, [inf, 1.0]), (9, []), (None, [1.0, 0.0]), (10, [1.0, 2.0, 3.0]), (11, [-1.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1, "q") for i, v in rows], "vec_id long, embedding array<double>, id int, score string")
    found = search(table.where("vec_id in (0, 4, 5)"), table, 3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 0.5)]
    assert search(table, table.limit(0)).count() == 0
