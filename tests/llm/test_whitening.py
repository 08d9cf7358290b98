import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x long, n int"


def expected(vectors):
    """All eigenvectors by a direct method, over each distinct vector once."""
    distinct = np.unique(vectors, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    return distinct, values[::-1], directions[:, ::-1]


def test_equals_a_direct_eigensolver(spark):
    rng = np.random.default_rng(1)
    raw = (rng.normal(size=(900, 48)) * np.linspace(1, 2, 48) + 3).astype(np.float32)
    raw[:300] = raw[0]  # a large group of copies counts once
    odd = [None, [], [1.0], [float("nan")] * 48, [float("inf")] * 48, [None] * 48]
    rows = [(k, v.tolist(), 0, 0) for k, v in enumerate(raw)] + [(2000 + k, v, None, None) for k, v in enumerate(odd)] + [(None, raw[5].tolist(), 0, 0)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    x = np.floor(256 * raw.astype(np.float64)).astype(np.int64)
    distinct, values, directions = expected(x)
    n, sums = len(distinct), distinct.sum(axis=0)
    assert len(found) == 901 * 4 and set(found["n"]) == {601} == {n}
    assert found["identity_error"].iloc[0] < 1e-9
    for component in range(4):
        own = found[(found["component"] == component + 1) & found["vec_id"].notna()].sort_values("vec_id")
        want = (x - sums / n) @ directions[:, component] / np.sqrt(values[component])
        assert min(np.abs(own["whitened"] - sign * want).max() for sign in (1, -1)) < 1e-8
        assert own["explained"].iloc[0] == pytest.approx(values[component] / values.sum(), rel=1e-12)
        assert [int(d) for d in own["deviation"]] == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_equal_eigenvalues_and_wide_spectra():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(100, 100)))[0]
    for values in (np.r_[np.full(60, 5.0), np.ones(40)], np.r_[1e9, 1e5, 3.0, 2.9, np.linspace(2.8, 0.1, 96)], np.r_[7.0, np.zeros(99)]):
        matrix = (turn * values) @ turn.T
        found, directions = whitening._leading(lambda q: matrix @ q, 100, 4)
        assert np.allclose(found, values[:4], atol=1e-13 * values[0])
        assert np.abs(matrix @ directions - directions * found).max() < 1e-11 * values[0]


def test_large_numbers_stay_exact(spark):
    rows = [(k, [float(2 ** 40 + 2 ** 18 * k), float(k % 2)], 0, 0) for k in range(20)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).where("component = 1").collect()
    x = [[256 * int(c) for c in row[1]] for row in rows]
    sums = [sum(c) for c in zip(*x)]
    for r in found:
        assert int(r.deviation) == sum((20 * c - s) ** 2 for c, s in zip(x[r.vec_id], sums))


def test_nothing_to_whiten(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(k, [1.0, 2.0], 0, 0) for k in range(3)], SCHEMA)
    assert whitening.whiten(same).count() == 0


def test_query_columns(spark, scratch):
    rng = np.random.default_rng(3)
    spark.createDataFrame([(k, v.tolist(), 0, 0) for k, v in enumerate(rng.normal(size=(50, 6)))], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    found = queries.whitened_vectors(spark, scratch)
    assert [(f.name, f.dataType.simpleString()) for f in found.schema.fields] == [
        ("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"),
        ("explained", "double"), ("identity_error", "double")]
    assert found.count() == 200 and found.agg(F.max("identity_error")).first()[0] < 1e-9
