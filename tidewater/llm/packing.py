"""Packing of tokenised documents into training sequences by a grouping genetic algorithm.

Islands of documents evolve apart.  An individual is a way to fill sequences; a crossover takes
whole well-filled sequences from one parent into the other, drops the sequences that now
repeat a document and best-fits the displaced documents.  After each era an island keeps
its full sequences, the elite, and the documents of the others migrate to new islands.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.boundaries import fragment_encoder
from tidewater.llm.tables import stored
from tidewater.llm.tokens import tokenizer_json

CAPACITY = 1024
END_ID = 2
ISLAND_PIECES = 4_000
POPULATION, GENERATIONS = 4, 8

_PIECES = "id long, piece int, start long, length long, ids_crc32 long"

Bins = list[list[int]]


def best_fit(order: list[int], lengths: list[int], capacity: int, bins: Bins) -> Bins:
    """Put each document where it leaves the least room; open a sequence only if none has room."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a sequence has room r
    for number, inside in enumerate(bins):
        room = capacity - sum(lengths[i] for i in inside)
        by_room.setdefault(room, []).append(number)
        rooms |= 1 << room
    for item in order:
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(item)
        by_room.setdefault(room - size, []).append(number)
        rooms |= 1 << room - size
    return bins


def _cross(left: Bins, right: Bins, lengths: list[int], capacity: int, rng: random.Random) -> Bins:
    fill = lambda inside: sum(lengths[i] for i in inside)
    full = [inside for inside in right if fill(inside) == capacity]
    chosen = [list(inside) for inside in rng.sample(full, len(full) // 4)]
    taken = {i for inside in chosen for i in inside}
    kept, displaced = chosen, []
    for inside in left:
        if taken.isdisjoint(inside) and fill(inside) > capacity - 8:
            kept.append(list(inside))
        else:
            displaced += [i for i in inside if i not in taken]
    rng.shuffle(displaced)
    displaced.sort(key=lambda i: -lengths[i])
    return best_fit(displaced, lengths, capacity, kept)


def evolve(lengths: list[int], capacity: int = CAPACITY, seed: int = 0) -> Bins:
    """Sequences of indices of ``lengths``; fewer sequences are better, then unequal ones."""
    rng = random.Random(seed)
    largest_first = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    needed = -(-sum(lengths) // capacity)
    badness = lambda bins: (len(bins), -sum(sum(lengths[i] for i in inside) ** 2 for inside in bins))
    population = [best_fit(largest_first, lengths, capacity, [])]
    while len(population) < POPULATION and len(population[0]) > needed:
        # near-sorted orders give other, equally good ways to fill
        order = sorted(largest_first, key=lambda i: -lengths[i] * rng.uniform(0.9, 1))
        population.append(best_fit(order, lengths, capacity, []))
    for _ in range(GENERATIONS):
        population.sort(key=badness)
        if len(population[0]) <= needed:
            break
        mother, father = population[0], population[rng.randrange(1, len(population))]
        population[-1] = min(_cross(mother, father, lengths, capacity, rng), population[-1], key=badness)
    return min(population, key=badness)


def _settler(capacity: int, era: int, alone: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Fills the sequences of an island; all of them are final if it stands ``alone``, else the full ones."""
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        lengths = rows["length"].tolist()
        number, offset, elite = (np.zeros(len(rows), kind) for kind in (np.int64, np.int64, bool))
        for k, inside in enumerate(evolve(lengths, capacity, era)):
            sizes = rows["length"].to_numpy()[inside]
            number[inside], offset[inside] = k, np.cumsum(sizes) - sizes
            # less and less full sequences count as full, so that lengths that never fill one end too
            elite[inside] = alone or sizes.sum() + 4 ** era > capacity
        return rows.assign(sequence_id=(era << 56) + (int(rows["island"].iloc[0]) << 24) + number, offset=offset, elite=elite)

    return settle


def pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each document's ids, closed by ``end_id``, in pieces of ``capacity``; only the first may be shorter."""
    json = tokenizer_json(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(json, special=False)
        for batch in batches:
            names, rows = iter(batch.column(0).to_pylist()), []
            for ids, bounds in encoder.batches(batch.column(1)):
                data = memoryview(ids.astype("<u4").tobytes())
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    name, total, start, number = next(names), b - a + 1, 0, 0
                    stop = total % capacity or capacity
                    while start < total:
                        check = zlib.crc32(data[4 * (a + start):4 * min(a + stop, b)])
                        rows.append((name, number, start, stop - start, zlib.crc32(end, check) if stop == total else check))
                        start, stop, number = stop, stop + capacity, number + 1
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(cut, _PIECES)


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = CAPACITY, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """Place every piece of ``docs`` in a sequence of at most ``capacity`` ids.

    Columns: ``id_col``, piece, start and length of the piece in its document, ids_crc32,
    sequence_id and offset in the sequence.  A null or empty text is a document of its end id
    alone; repeated rows are documents of their own.
    """
    cut = stored(pieces(docs, tokenizer_path, id_col, text_col, capacity).withColumn("row", F.monotonically_increasing_id()),
                 "pieces")
    full = cut.where(F.col("length") == capacity).withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")})
    waiting, done, era = cut.where(F.col("length") < capacity), [full], 0
    left = waiting.count()
    while left:
        islands = -(-left // island_pieces)

        schema = f"{_PIECES}, row long, island long, sequence_id long, offset long, elite boolean"
        placed = stored(waiting.withColumn("island", F.pmod(F.xxhash64("row", F.lit(era)), F.lit(islands)))
                        .groupBy("island").applyInPandas(_settler(capacity, era, islands == 1), schema), "islands")
        done.append(placed.where("elite").drop("island", "elite"))
        waiting = placed.where("not elite").drop("island", "elite", "sequence_id", "offset")
        era, left = era + 1, waiting.count()
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("row").withColumnRenamed("id", id_col)
