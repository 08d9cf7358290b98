"""Token ids of a corpus in grammar-compressed blocks that can be read at any document.

Re-Pair replaces frequent pairs of neighbouring symbols by new symbols, again and again, and
keeps the rules.  Each block holds the ids of consecutive documents with its own rules and the
length each symbol expands to, so a document's place follows without expanding those
before it.  No rule crosses the end of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.boundaries import fragment_encoder
from tidewater.llm.tables import small_batches
from tidewater.llm.tokens import tokenizer_json

END_ID = 2
# A pair becomes a rule if it occurs this often in what is left of the block.
MIN_PAIRS = 16

_BLOCK = pa.schema([
    ("shard", pa.int64()), ("block", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int32())), ("symbols", pa.binary()), ("rules", pa.binary()), ("first_rule", pa.int64()),
    ("rule_lengths", pa.list_(pa.int32()))])


def compress(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols, rules and the number of the first rule; a rule is the pair that it stands for."""
    symbols = ids.astype(np.uint64)
    first_rule = int(ids.max(initial=0)) + 1
    last = np.zeros(len(ids), bool)  # the last symbol of its document
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    rules = [np.zeros(0, np.uint64)]
    made = first_rule
    while True:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        distinct, counts = np.unique(pairs[~last[:-1]], return_counts=True)
        chosen = distinct[counts >= MIN_PAIRS]
        if not len(chosen):
            break
        # a small table of hashes sorts out most other pairs before the exact search
        low = lambda pair: (pair ^ (pair >> np.uint64(32)) * np.uint64(40503)) & np.uint64(0xFFFFF)
        likely = np.zeros(1 << 20, bool)
        likely[low(chosen)] = True
        where = np.flatnonzero(likely[low(pairs)] & ~last[:-1])
        at = np.minimum(np.searchsorted(chosen, pairs[where]), len(chosen) - 1)
        match = chosen[at] == pairs[where]
        where, at = where[match], at[match]
        # of matches in a row, every second one overlaps the one before it
        run_start = np.maximum.accumulate(np.where(np.diff(where, prepend=-2) > 1, where, 0))
        apart = (where - run_start) % 2 == 0
        where, at = where[apart], at[apart]
        symbols[where] = made + at.astype(np.uint64)
        last[where] = last[where + 1]
        keep = np.ones(len(symbols), bool)
        keep[where + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(chosen)
        made += len(chosen)
    return symbols.astype(np.uint32), np.concatenate(rules), first_rule


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule stands for."""
    left, right = (np.minimum(side.astype(np.int64) - first_rule, len(rules)) for side in (rules >> np.uint64(32), rules & np.uint64(0xFFFFFFFF)))
    left, right = np.where(left < 0, len(rules), left), np.where(right < 0, len(rules), right)
    sizes = np.ones(len(rules) + 1, np.int64)  # the last one stands for plain ids
    while True:
        longer = np.append(sizes[left] + sizes[right], 1)
        if (longer == sizes).all():
            return sizes[:-1]
        sizes = longer


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    left, right = (rules >> np.uint64(32)).astype(np.int64), (rules & np.uint64(0xFFFFFFFF)).astype(np.int64)
    out = symbols.astype(np.int64)
    while len(rules) and (out >= first_rule).any():
        made = out >= first_rule
        size = 1 + made
        ends = np.cumsum(size)
        following = np.repeat(out, size)
        following[ends[made] - 2], following[ends[made] - 1] = left[out[made] - first_rule], right[out[made] - first_rule]
        out = following
    return out.astype(np.uint32)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID) -> None:
    """Encode ``text_col`` and write the ids to ``folder`` in ascending order of ``id_col``.

    ``end_id`` closes each document.  A null or empty text has only that id.  A null ``id_col``
    comes first; repeated rows are documents of their own.
    """
    json = tokenizer_json(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = fragment_encoder(json, special=False), TaskContext.get().partitionId(), 0
        for batch in batches:
            row = 0
            for ids, bounds in encoder.batches(batch.column(1)):
                n = len(bounds) - 1
                with_end = np.insert(ids, bounds[1:], np.uint32(end_id))
                bounds = bounds + np.arange(n + 1)
                symbols, rules, first_rule = compress(with_end, bounds)
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard]), pa.array([block]), pa.array([len(with_end)]),
                    pa.array([batch.column(0).slice(row, n).to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(bounds).astype(np.int32)], pa.list_(pa.int32())),
                    pa.array([symbols.astype("<u4").tobytes()]), pa.array([rules.astype("<u8").tobytes()]),
                    pa.array([first_rule]), pa.array([expansion_lengths(rules, first_rule)], pa.list_(pa.int32()))], schema=_BLOCK)
                row, block = row + n, block + 1

    schema = ("shard long, block long, n_tokens long, ids array<long>, lengths array<int>, symbols binary, "
              "rules binary, first_rule long, rule_lengths array<int>")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    with small_batches(docs.sparkSession):
        texts.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(encode, schema).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """Documents of ``folder``: id, start (ids of all documents before it) and tokens, 32-bit little-endian ids.

    Starts follow from the blocks' sizes: sums within each shard, and over the shards.  With ``wanted``, only the
    documents with these ids are decoded: the lengths of symbols and rules tell where in its block each one lies.
    """
    blocks = spark.read.parquet(folder)
    sizes = blocks.select("shard", "block", "n_tokens")
    before = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shards = shards.select("shard", before(Window.orderBy("shard")).alias("shard_start"))
    starts = (sizes.withColumn("block_start", before(Window.partitionBy("shard").orderBy("block")))
              .join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("start")))

    chosen = set(wanted or ())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
                symbols, rules, first_rule = np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["rules"], "<u8"), row["first_rule"]
                bounds, names = np.concatenate([[0], np.cumsum(row["lengths"], dtype=np.int64)]), row["ids"]
                starts = bounds[:-1]
                if wanted is not None:
                    sizes = np.append(np.array(row["rule_lengths"], np.int64), 1)
                    ends = np.cumsum(sizes[np.where(symbols >= first_rule, symbols.astype(np.int64) - first_rule, -1)])
                    here = [k for k, name in enumerate(names) if name in chosen]
                    first, after = (np.searchsorted(ends, bounds[np.array(here, np.int64) + k], side="right") for k in (0, 1))
                    symbols = np.concatenate([symbols[a:b] for a, b in zip(first, after)])
                    names, starts, lengths = [names[k] for k in here], starts[here], np.diff(bounds)[here]
                    bounds = np.concatenate([[0], np.cumsum(lengths)])
                data = memoryview(expand(symbols, rules, first_rule).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([
                    pa.array(names, pa.int64()), pa.array(row["start"] + starts),
                    pa.array([data[4 * a:4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.binary())],
                    ["id", "start", "tokens"])

    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("ids", F.array(*map(F.lit, wanted)).cast("array<long>")))
    else:
        blocks = blocks.drop("rule_lengths")
    # A start is a few bytes and a block about a megabyte, so the starts go to the blocks.
    return blocks.join(F.broadcast(starts), ["shard", "block"]).drop("shard", "block", "n_tokens").mapInArrow(decode, "id long, start long, tokens binary")
