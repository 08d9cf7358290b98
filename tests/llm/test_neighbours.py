import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.neighbours import nearest


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(10, 32))[rng.integers(0, 10, 1500)] + 2 * rng.normal(size=(1500, 32))).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2050, [0.0] * 32, 0), (2100, [float("nan")] * 32, 0), (2150, [None] * 32, 0), (2200, [1.0], 0), (None, rows[0][1], 0)]
    table = spark.createDataFrame(rows + odd + rows[:2], "vec_id long, embedding array<float>, id int")
    found = nearest(table, F.col("vec_id") % 50 == 0).collect()
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    hits = 0
    assert len(found) == 30 * 5
    for q in range(0, 1500, 50):
        cosine = unit @ unit[q]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - cosine[r.vec_id]) < 1e-12 for r in own)
        assert [r.vec_id for r in own] == sorted((r.vec_id for r in own), key=lambda i: (-dict((r.vec_id, r.score) for r in own)[i], i))
        best = [i for i in np.lexsort((np.arange(1500), -np.round(cosine, 12))) if i != q][:5]
        hits += len(set(best) & {r.vec_id for r in own})
    assert hits >= 0.95 * 150


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    pair = nearest(spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], schema), F.col("vec_id") == 0).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in pair] == [(0, 1, 1)]
    assert nearest(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0
