"""Intermediate tables in the shared work folder, and groups of linked rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_work_dir


# Rows that reach a Python function at once while a table is written; texts may be long.
BATCH_ROWS = 1000
# Largest set of hashes sent to tasks, and the part of it that one task builds.
MAX_SET_BITS, PART_BITS = 1 << 29, 1 << 19
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python functions in batches of at most ``BATCH_ROWS``, for what runs inside."""
    before = spark.conf.get(_BATCH_SETTING)
    if int(before) <= 0 or int(before) > BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    What follows then starts from files that every executor can reach, also after
    executors are lost, and nothing before them runs again.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bits_for(n: int) -> int:
    """Size of a bit set that ``n`` hashes fill thinly, a power of two and at most 64 MB."""
    return min(MAX_SET_BITS, 1 << (16 * n + (1 << 16)).bit_length())


def bit_set(hashes: DataFrame, n_bits: int) -> np.ndarray:
    """The column ``hash`` of ``hashes`` as a set of ``n_bits`` to send to tasks; they are built in parts, packed as bytes.

    Other hashes may share a bit with one of these, so a hit needs an exact check where that matters.
    """
    def pack(rows: pa.Table) -> pa.Table:
        bits = np.zeros(min(PART_BITS, n_bits), bool)
        bits[rows["at"].to_numpy()] = True
        return pa.table({"part": rows["part"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    place = F.col("hash").bitwiseAND(F.lit(n_bits - 1))
    places = hashes.select(F.floor(place / PART_BITS).alias("part"), (place % PART_BITS).alias("at")).distinct()
    out = np.zeros(n_bits // 8, np.uint8)
    for part, bits in places.groupBy("part").applyInArrow(pack, "part long, bits binary").collect():
        out[part * PART_BITS // 8:][:len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def in_bit_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` (unsigned) has its bit in ``bits``."""
    at = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def connected(links: DataFrame) -> DataFrame:
    """Component of each node that ``links`` (a, b) name: columns node and component, its smallest node.

    Alternates between tying the larger neighbours of every node to its smallest one and tying
    all smaller ones likewise, until nothing changes.  The number of passes grows with the
    logarithm of the largest component, and no pass gathers a component in one place.
    """
    ordered = lambda df: df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(ordered(links), "links")
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        spread = stored(ordered(larger), "links")
        least = spread.groupBy("a").agg(F.min("b").alias("least"))
        smaller = spread.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        tied = stored(ordered(smaller.union(own)), "links")
        # every node points straight at a root: no node is both tied and a target
        open_nodes = tied.join(tied.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        several = tied.groupBy("a").count().where("count > 1")
        if open_nodes.isEmpty() and several.isEmpty():
            break
        edges = tied
    roots = tied.select(F.col("b").alias("node")).distinct()
    return tied.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
