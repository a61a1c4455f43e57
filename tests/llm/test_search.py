import numpy as np
import pytest
from pyspark.sql import functions as F

from hopboard.llm import hamming, neighbours


@pytest.fixture()
def small_blocks(monkeypatch):
    """Several blocks even for few rows."""
    for module in (hamming, neighbours):
        monkeypatch.setattr(module, "ROW_BLOCK", 200)
        monkeypatch.setattr(module, "QUERY_BLOCK", 20)


def test_code_search_equals_brute_force(spark, small_blocks):
    codes = np.random.RandomState(2).randint(-2**63, 2**63 - 1, 500)
    codes[100:200] = codes[0]  # more copies than places
    rows = [(i, int(c)) for i, c in enumerate(codes)] + [(1000, None), (None, 5)]
    found = hamming.nearest_codes(spark.createDataFrame(rows, "id long, code long"), 50, 10).collect()
    for query in range(0, 500, 50):
        distance = np.bitwise_count((codes ^ codes[query]).view(np.uint64)).astype(int)
        distance[query] = 99
        want = [(i + 1, r, distance[r]) for i, r in enumerate(np.lexsort((np.arange(500), distance))[:10])]
        assert sorted((r.rank, r.id, r.distance) for r in found if r.query_id == query) == want
    assert hamming.nearest_codes(spark.createDataFrame([], "id long, code long"), 50, 10).count() == 0


def test_sign_code(spark):
    row = spark.range(1).select(hamming.sign_code(F.array(*[F.lit(x) for x in (0.5, -1.0, 0.0, 2.0)])).alias("code"))
    assert row.first().code == 0b1001


def test_vector_search_recall_and_scores(spark, small_blocks):
    rng = np.random.RandomState(4)
    vectors = rng.standard_normal((600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[50:120] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found, hits = neighbours.nearest_vectors(table, 20, 10).collect(), 0
    assert len(found) == 300
    for query in range(0, 600, 20):
        score = vectors @ vectors[query]
        mine = sorted((r.rank, r.id, r.score) for r in found if r.query_id == query)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert all(s == pytest.approx(score[i]) and i != query for _, i, s in mine)
        score[query] = -np.inf
        hits += len({i for _, i, _ in mine} & set(np.lexsort((np.arange(600), -score.round(9)))[:10].tolist()))
    assert hits >= 0.9 * 300
    assert neighbours.nearest_vectors(table.limit(0), 20, 10).count() == 0
