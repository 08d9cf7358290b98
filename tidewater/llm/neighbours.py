"""Nearest neighbours by cosine through multi-index hashing of learned binary codes.

Rotations learned from a sample turn vectors into binary codes whose Hamming distance
follows the angle.  A code is cut into bytes, and each byte has an index of its own.  Two codes
within the search radius are close in at least one byte, so probing each index finds every
code within the radius; those are ranked by the exact cosine of the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Vectors that the rotations and the radius are learned from, at most about this many.
MAX_SAMPLE = 10_000
CODE_BITS = 256
# Share of true neighbours in the sample that the radius must reach.
TARGET_RECALL = 0.98
# Rows of the index and queries that meet in one task.
SHARD_ROWS, BLOCK_QUERIES = 16_384, 2_048

_POPCOUNT = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Codes:
    """Rotations side by side, and the Hamming radius that reaches the wanted share of neighbours."""

    rotations: np.ndarray
    radius: int

    def of(self, units: np.ndarray) -> np.ndarray:
        return np.packbits(units @ self.rotations > 0, axis=1)


def _rotation(units: np.ndarray, seed: int, rounds: int = 20) -> np.ndarray:
    """Iterative quantisation: turn a random rotation until signs lose the least."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(units.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(units @ rotation).T @ units)
        rotation = (left @ right).T
    return rotation


def learn_codes(sample: np.ndarray, k: int) -> Codes:
    """Codes for unit vectors like ``sample``, with a radius from the neighbours inside it."""
    copies = -(-CODE_BITS // sample.shape[1])
    codes = Codes(np.hstack([_rotation(sample, seed) for seed in range(copies)])[:, :CODE_BITS], 0)
    asked = sample[:500]
    cosine = asked @ sample.T
    np.fill_diagonal(cosine, -2)
    near = np.argsort(-cosine, axis=1)[:, :min(k, len(sample) - 1)]
    bits = codes.of(sample)
    distance = np.bitwise_count(bits[near] ^ bits[:len(asked), None]).sum(axis=2, dtype=np.int64)
    codes.radius = int(np.quantile(distance, TARGET_RECALL)) if distance.size else CODE_BITS
    return codes


def _within(codes: np.ndarray, asked: np.ndarray, radius: int) -> np.ndarray:
    """Which index rows lie within ``radius`` of which queries: a matrix of queries by rows.

    If all bytes differ by more than radius // bytes bits, the codes differ by more than the radius.
    """
    limit = radius // codes.shape[1]
    probed = np.zeros((len(asked), len(codes)), bool)
    for table in range(codes.shape[1]):
        order = np.argsort(codes[:, table], kind="stable")
        ends = np.cumsum(np.bincount(codes[:, table], minlength=256))
        for value in np.unique(codes[:, table]):
            rows = order[ends[value - 1] if value else 0:ends[value]]
            queries = np.flatnonzero(_POPCOUNT[value, asked[:, table]] <= limit)
            probed[np.ix_(queries, rows)] = True
    wide, narrow = codes.view(np.uint64), asked.view(np.uint64)
    for q in range(len(asked)):
        rows = np.flatnonzero(probed[q])
        probed[q, rows] = np.bitwise_count(wide[rows] ^ narrow[q]).sum(axis=1, dtype=np.int64) <= radius
    return probed


def _search(index: pd.DataFrame, queries: pd.DataFrame, codes: Codes, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of ``index`` for each query, as far as this part of the index has them."""
    columns = {"query_id": [], "vec_id": [], "score": []}
    if len(index) and len(queries):
        rows, asked = (np.stack(side["vector"].to_numpy()).astype(np.float64) for side in (index, queries))
        row_ids, query_ids = index["id"].to_numpy(np.int64), queries["id"].to_numpy(np.int64)
        row_norms, query_norms = (np.sqrt(np.einsum("ij,ij->i", side, side)) for side in (rows, asked))
        row_codes, query_codes = codes.of(rows / row_norms[:, None]), codes.of(asked / query_norms[:, None])
        todo, radius = np.arange(len(asked)), codes.radius
        while len(todo):
            near = _within(row_codes, query_codes[todo], radius)
            near &= row_ids != query_ids[todo, None]
            enough = near.sum(axis=1) >= min(k, len(rows) - 1)
            for q, hits in zip(todo[enough], near[enough]):
                hits = np.flatnonzero(hits)
                score = np.einsum("ij,j->i", rows[hits], asked[q]) / (row_norms[hits] * query_norms[q])
                best = np.lexsort((row_ids[hits], -score))[:k]
                columns["query_id"].append(np.full(len(best), query_ids[q]))
                columns["vec_id"].append(row_ids[hits][best])
                columns["score"].append(score[best])
            todo, radius = todo[~enough], min(CODE_BITS, radius + CODE_BITS // 16)
    empty = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
    return pd.DataFrame({name: np.concatenate(parts) if parts else np.zeros(0, empty[name]) for name, parts in columns.items()})


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite component, and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds.

    Columns query_id, rank (from 1), vec_id and score, the cosine in double precision; ties go to
    the smaller id.  Rows without an id or a usable vector, or whose length is not the usual one,
    take no part.  Repeated rows count once.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    good = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    sizes = good.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    good = good.where(F.size("vector") == sizes["size"])
    share = int(1e6 * min(1.0, MAX_SAMPLE / sizes["n"])) + 1
    sample = good.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select("vector").toPandas()["vector"]
    if not len(sample):
        return spark.createDataFrame([], schema)
    codes = learn_codes(_unit(np.stack(sample.to_numpy()).astype(np.float64)), k)
    # Of equal vectors only the smallest ids can be among the nearest: k, and one for the query itself.
    copies = Window.partitionBy("vector").orderBy("id")
    index = good.dropDuplicates(["id"]).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    queries = good.where("asks").dropDuplicates(["id"])
    n_shards, n_blocks = -(-sizes["n"] // SHARD_ROWS), max(1, -(-queries.count() // BLOCK_QUERIES))
    shard = F.pmod(F.xxhash64("id"), F.lit(n_shards))
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_blocks))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    rows = index.select("id", "vector", shard.alias("shard"), each(n_blocks).alias("block"))
    asked = queries.select("id", "vector", block.alias("block"), each(n_shards).alias("shard"))
    found = (rows.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInPandas(lambda left, right: _search(left, right, codes, k), "query_id long, vec_id long, score double"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
