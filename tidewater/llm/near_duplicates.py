"""Groups of near-duplicate documents from DartMinHash signatures of word shingles.

Hashed darts hit the region of each shingle in the order of their rank, and the earliest
dart of each coordinate is the signature's value there.  One pass of darts fills all
coordinates, where classic MinHash hashes every shingle once for each.  Two texts agree in a
coordinate with the probability of their (weighted) Jaccard similarity.  Texts that
agree in a whole band are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.bytes import mix, run_hashes, slices, step, utf8
from tidewater.llm.tables import connected, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 32 bands of 6: two texts of similarity 0.8 share a band with probability 0.9999.
BANDS, ROWS = 32, 6
COORDINATES = BANDS * ROWS
# Nodes of a bucket that the rest of it meets at once, after the first one; twice as many in each later pass.
MORE_HEADS = 8
# Up to so many node ids (24 bytes each) are sent to every executor to pick their texts.
BROADCAST_NODES = 1_000_000

_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``texts``, and the bounds of each text's shingles.

    Words are runs of letters and digits in lower case.  A text of fewer words than a
    shingle has them all as its one shingle; a text without words has none.
    """
    data, bounds = utf8(pc.utf8_lower(texts.fill_null("").cast(pa.large_string())))
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _WORD_BYTE[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    # a word that runs up to the end of a text stops there
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]]) if len(cuts) else cuts
    starts = np.sort(np.concatenate([starts, cuts]))
    ends = np.sort(np.concatenate([np.flatnonzero(~inside[1:] & inside[:-1]), cuts]))
    words = run_hashes(data, starts, ends)
    first = np.searchsorted(starts, bounds)
    n_words = np.diff(first)
    n_shingles = np.where(n_words >= SHINGLE_WORDS, n_words - SHINGLE_WORDS + 1, np.minimum(n_words, 1))
    out = np.concatenate([[0], np.cumsum(n_shingles)])
    at = np.repeat(first[:-1] - out[:-1], n_shingles) + np.arange(out[-1])
    last = np.repeat(first[1:], n_shingles)
    value = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        here = at + k < last
        value = np.where(here, mix(value * np.uint64(31) + words[np.minimum(at + k, max(len(words) - 1, 0))] + np.uint64(k)), value)
    return value, out


def _copies(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Give the second, third ... copy of a shingle in a text a region of its own."""
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    fresh = np.ones(len(v), bool)
    fresh[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
    position = np.arange(len(v))
    copy = position - np.maximum.accumulate(np.where(fresh, position, 0))
    out = np.empty_like(values)
    out[order] = np.where(copy > 0, mix(v + copy.astype(np.uint64)), v)
    return out


def signatures(texts: pa.Array, weighted: bool = False, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` values per text; a text without words has only zeros.

    ``weighted`` counts a shingle as often as it occurs, else once.
    """
    values, bounds = shingles(texts)
    n = np.diff(bounds)
    owner = np.repeat(np.arange(len(n)), n)
    if weighted:
        values = _copies(values, owner)
    rank = np.full(len(n) * coordinates, np.inf)
    # Up to this rank a text gets about coordinates * (ln coordinates + 3) darts.
    bound = coordinates * (np.log(coordinates) + 3) / np.maximum(n, 1)
    todo = n > 0
    while todo.any():
        active = np.flatnonzero(todo[owner])
        last, thrown, width = np.zeros(len(active)), 0, 2
        while len(active):
            darts = step(values[active, None], np.arange(1, width + 1) + thrown)
            gaps = -np.log(((darts >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
            gaps[:, 0] += last
            ranks = np.cumsum(gaps, axis=1)
            hit = ranks <= bound[owner[active], None]
            target = (mix(darts)[hit] % np.uint64(coordinates)).astype(np.int64)
            np.minimum.at(rank, target + np.repeat(owner[active], hit.sum(axis=1)) * coordinates, ranks[hit])
            more = hit[:, -1]
            active, last, thrown = active[more], ranks[more, -1], thrown + width
            width = min(2 * width, 64)
        todo &= np.isinf(rank.reshape(len(n), coordinates)).any(axis=1)
        bound = np.where(todo, 2 * bound, bound)
    rank[np.isinf(rank)] = 0
    return rank.view(np.uint64).reshape(len(n), coordinates)


def _sketch(texts: pa.Array) -> pa.Array:
    """A hash of the whole signature and one hash per band; null for texts without words."""
    whole, bands = [], []
    for part in slices(texts):
        rows = signatures(part)
        band = np.full((len(rows), BANDS), np.uint64(0)) + np.arange(1, BANDS + 1, dtype=np.uint64)
        for k in range(ROWS):
            band = mix(band * np.uint64(31) + rows[:, k::ROWS])
        total = np.zeros(len(rows), np.uint64)
        for k in range(BANDS):
            total = mix(total * np.uint64(31) + band[:, k])
        whole.append(pa.array(total.view(np.int64), mask=~rows.any(axis=1)))
        bands.append(band.view(np.int64))
    flat = np.concatenate(bands).ravel() if bands else np.zeros(0, np.int64)
    lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), flat)
    return pa.StructArray.from_arrays([pa.chunked_array(whole or [pa.array([], pa.int64())]).combine_chunks(), lists],
                                      ["node", "bands"])


def _shingle_set(texts: pa.Array) -> pa.Array:
    """The distinct shingle hashes of each text in ascending order, end to end as 64-bit numbers."""
    out = []
    for part in slices(texts):
        values, bounds = shingles(part)
        out += [np.unique(values[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.array(out, pa.binary())


def _hashes(sets: pa.Array) -> pa.Array:
    """The numbers in each of ``sets``."""
    data, bounds = utf8(sets)
    return pa.ListArray.from_arrays((bounds // 8).astype(np.int32), data.view(np.int64))


def _jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of each pair of shingle sets."""
    out = np.zeros(len(left))
    for k, (a, b) in enumerate(zip(left, right)):
        both = np.concatenate([np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)])
        both.sort()
        shared = np.count_nonzero(both[1:] == both[:-1])
        out[k] = shared / max(len(both) - shared, 1)
    return pa.array(out)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates of each row of ``docs``: columns ``id_col`` and class_id.

    Rows are in one class if texts of at least ``similarity`` link them, also in several steps.
    ``class_id`` is the smallest id in the class.  A null text, or one without letters and digits, is
    alone in its class.  Repeated rows return as often as they are given.
    """
    sketch = F.arrow_udf(_sketch, "struct<node:bigint,bands:array<bigint>>")
    sketched = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .withColumn("sketch", sketch(F.coalesce("text", F.lit(""))))
        .select("id", F.xxhash64("text").alias("text_hash"), "sketch.node", "sketch.bands"), "sketches")
    # texts with one signature have the same shingles: one of them stands for all
    nodes = (sketched.where("node is not null").groupBy("node")
             .agg(F.min(F.struct("id", "text_hash")).alias("row"), F.any_value("bands").alias("bands")))
    waiting = stored(nodes.select("node", F.explode("bands").alias("bucket")), "buckets")
    shared = waiting.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    waiting = stored(waiting.join(shared, "bucket"), "buckets")
    sets = _node_shingles(docs, nodes, waiting, id_col, text_col)
    links = waiting.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    alike = F.arrow_udf(_jaccard, "double")
    # In each pass some nodes of a bucket, its heads, meet all others there and then leave it.  A pair is
    # passed over only if links already join both, or if they cannot have enough shingles in common, so a bucket
    # is done once all who are left belong together.
    waiting = waiting.withColumns({"part": F.col("node"), "n_links": F.lit(0).cast("long"), "size": F.lit(None).cast("long"), "common": F.lit(None).cast("long")})
    tested, n_heads = None, 1
    while not waiting.isEmpty():
        heads = stored(_heads(waiting, n_heads), "heads")
        side = lambda node, part: F.struct(F.col(node).alias("node"), F.col(part).alias("part"))
        most = F.least("common", "head_common")
        met = (waiting.join(heads.withColumnsRenamed({name: f"head_{name}" for name in ("part", "size", "common")} | {"node": "head"}), "bucket")
               .where((F.col("part") != F.col("head_part"))
                      & F.coalesce(most / (F.col("size") + F.col("head_size") - most) >= similarity, F.lit(True)))
               .select(F.greatest(side("node", "part"), side("head", "head_part")).alias("a"),
                       F.least(side("node", "part"), side("head", "head_part")).alias("b"))
               .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("a.part").alias("part_a"), F.col("b.part").alias("part_b")))
        pairs = met.distinct()
        new = pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti")
        compared = stored(
            new.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", "part_a", "part_b", (alike("of_a", "of_b") >= similarity).alias("linked")), "compared")
        tested = compared.select("a", "b") if tested is None else tested.union(compared.select("a", "b"))
        found = compared.where("linked")
        waiting = waiting.join(heads.select("bucket", "node"), ["bucket", "node"], "left_anti")
        if not found.isEmpty():
            links = links.union(found.select("a", "b"))
            joined = connected(found.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
            counts = found.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("more"))
            waiting = (waiting.join(joined.withColumnRenamed("node", "part"), "part", "left").join(counts, "node", "left")
                       .select("bucket", "node", F.coalesce("component", "part").alias("part"),
                               (F.col("n_links") + F.coalesce("more", F.lit(0))).alias("n_links")))
        mixed = waiting.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
        waiting = stored(waiting.join(mixed.select("bucket"), "bucket", "left_semi").select("bucket", "node", "part", "n_links"), "buckets")
        waiting = stored(_linkable(waiting, sets, similarity), "buckets")
        n_heads = max(MORE_HEADS, 2 * n_heads)
    component = connected(links)
    placed = sketched.join(component, "node", "left").select(
        "id", "node", F.coalesce("component", "node").alias("component"))
    classes = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("class_id"))
    return (placed.join(classes, "component", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id")))


def _linkable(waiting: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``waiting`` whose nodes may still have links to other parts, with ``size`` and ``common``.

    ``common`` counts the node's shingles that a waiting node of another part has too.  No text of another part shares
    more of them, which rules out most pairs of a large group of texts edited in different places.
    """
    hashes = F.arrow_udf(_hashes, "array<bigint>")
    nodes = waiting.select("node", "part").distinct().join(sets, "node")
    held = stored(nodes.select("node", "part", F.explode(hashes("shingles")).alias("shingle")), "held")
    several = held.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    sizes = held.groupBy("node").agg(F.count("*").alias("size"))
    common = held.join(several.select("shingle"), "shingle", "left_semi").groupBy("node").agg(F.count("*").alias("common"))
    return waiting.join(sizes.join(common, "node").where(F.col("common") / F.col("size") >= similarity), "node")


def _heads(waiting: DataFrame, n_heads: int) -> DataFrame:
    """Nodes that meet the rest of their bucket next: the ``n_heads`` with the fewest links, and some with the most.

    An original to which many copies are linked, but not those to each other, soon joins them all.
    Nodes without links come first because they differ from most others.
    """
    mixed_up = F.xxhash64("node", "bucket")

    def first(order: Column, n: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("bucket").orderBy(order, mixed_up, "node"))
        return waiting.withColumn("place", place).where(F.col("place") <= n).select("bucket", "node", "part", "size", "common")

    fewest = first(F.col("n_links").asc(), n_heads)
    return fewest if n_heads == 1 else fewest.union(first(F.col("n_links").desc(), n_heads // MORE_HEADS)).distinct()


def _node_shingles(docs: DataFrame, nodes: DataFrame, waiting: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The distinct shingles of each node that shares a bucket, so that no pair has to hash its texts again."""
    wanted = stored(nodes.join(waiting.select("node").distinct(), "node", "left_semi").select(
        "node", F.col("row.id").alias("wanted_id"), F.col("row.text_hash").alias("wanted_hash")), "wanted")
    if wanted.count() <= BROADCAST_NODES:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted_id")) & (F.xxhash64("text") == F.col("wanted_hash")))
    distinct = F.arrow_udf(_shingle_set, "binary")
    return stored(found.select("node", "text").dropDuplicates(["node"]).select("node", distinct("text").alias("shingles")), "shingles")
