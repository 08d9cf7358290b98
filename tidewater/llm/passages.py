"""Removal of passages that repeat across documents, by global digests of word windows.

A passage repeats if at least ``MIN_WORDS`` words in a row stand in the same order somewhere
earlier, without regard to case and punctuation, wherever it begins and ends.  Every window of
so many words has an anchor, the smallest digest of the shorter word groups in it.  Equal windows
have equal anchors, so only windows whose anchor repeats are compared over all documents.  A part of them,
chosen by digest, comes first: between two that follow each other in an earlier text too, all words
are known to repeat, and only the windows elsewhere are compared then.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.bytes import run_hashes, slices, utf8
from tidewater.llm.tables import bit_set, bits_for, in_bit_set, stored

MIN_WORDS = 50
# One window in so many is compared first.
FIRST_SHARE = 8
_SPACE = 32


def _sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` values in a row."""
    done = 1
    while done < width:
        more = min(done, width - done)
        values, done = pick(values[:-more], values[more:]), done + more
    return values


class _Words:
    """The words of ``texts``, runs of letters and digits in lower case, with their windows of ``size`` words."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        # One character stays one character; the added space ends the last word of a text.
        lower = pc.utf8_lower(texts.fill_null("").cast(pa.large_string()))
        plain = pc.replace_substring_regex(lower, r"[^\p{L}\p{N}\s]", "\x01")
        empty, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
        self.data, self.bounds = utf8(pc.binary_join_element_wise(plain, empty, space))
        edges = np.diff(np.concatenate([[False], self.data > _SPACE, [False]]).astype(np.int8))
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.first = np.searchsorted(self.starts, self.bounds)
        self.size, self.group = size, (size + 1) // 2
        self.hashes = run_hashes(self.data, self.starts, self.ends)
        n = len(self.starts)
        if n < size:
            self.groups, self.anchors = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
            return
        self.groups = self._digests(np.arange(n - self.group + 1), self.group)
        self.anchors = _sliding(self.groups, size - self.group + 1, np.minimum)
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.arange(len(self.anchors))
        # no window crosses the end of its text
        self.anchors = np.where(at + size <= last[at], self.anchors, np.uint64(0))

    def _digests(self, at: np.ndarray, n_words: int) -> np.ndarray:
        return run_hashes(self.hashes, at, at + n_words)

    def anchor_lists(self) -> list[np.ndarray]:
        """The anchors of each text; one that stands at several places is listed twice."""
        if not len(self.anchors):
            return [np.zeros(0, np.int64)] * (len(self.bounds) - 1)
        width = self.size - self.group + 1
        around = np.zeros(width - 1, np.uint64)
        chosen = _sliding(np.concatenate([around, self.anchors, around]), width, np.maximum) == self.groups
        out = []
        for a, b in zip(self.first[:-1], self.first[1:]):
            values, counts = np.unique(self.groups[a:b][chosen[a:b]], return_counts=True)
            out.append(np.repeat(values, np.minimum(counts, 2)).view(np.int64))
        return out

    def _inside(self, known: list[list[dict] | None]) -> np.ndarray:
        """Whether each window begins between ``first`` and ``last`` of a stretch that is ``known`` for its text."""
        opened = np.zeros(len(self.starts) + 2, np.int32)
        for base, stretches in zip(self.first, known):
            for stretch in stretches or ():
                opened[base + stretch["first"] + 1] += 1
                opened[base + stretch["last"]] -= 1
        return np.cumsum(opened)[:len(self.anchors)] > 0

    def windows(self, repeated: np.ndarray, known: list[list[dict] | None] | None) -> tuple[np.ndarray, ...]:
        """Windows whose anchor is in the bit set ``repeated``: bounds by text, first word, digest, and the characters that go with them.

        Without ``known`` these are the windows to compare first, else the others outside of ``known`` stretches.
        """
        at = np.flatnonzero(in_bit_set(repeated, self.anchors) & (self.anchors > 0))
        if known is not None:
            at = at[~self._inside(known)[at]]
        digests = self._digests(at, self.size)
        wanted = (digests >> np.uint64(32)) % np.uint64(FIRST_SHARE) == 0
        at, digests = (values[wanted if known is None else ~wanted] for values in (at, digests))
        text = np.searchsorted(self.first, at, side="right") - 1
        low, high = self.bounds[text], self.bounds[text + 1] - 1
        final = at + self.size - 1
        gaps = np.concatenate([[0], np.flatnonzero((self.data[:-1] <= _SPACE) & (self.data[:-1] != 1) & ((self.data[1:] > _SPACE) | (self.data[1:] == 1))) + 1,
                               [len(self.data)]])
        # Punctuation goes with the word that it touches, and the space after a passage goes too.
        start, end = self.starts[at], self.ends[final]
        before = gaps[np.searchsorted(gaps, start, side="right") - 1]
        start = np.where(at == self.first[text], low, np.where(before >= self.ends[at - 1], before, start))
        after = gaps[np.minimum(np.searchsorted(gaps, end, side="right"), len(gaps) - 1)]
        following = self.starts[np.minimum(final + 1, len(self.starts) - 1)]
        end = np.where(final + 1 == self.first[text + 1], high, np.minimum(after, following))
        points = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        return (np.searchsorted(text, np.arange(len(self.bounds))), at - self.first[text], digests,
                points[start] - points[low], points[end] - points[low])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of at least ``min_words`` words that stand earlier too: id, text_hash, start, end (code points, end exclusive).

    Documents rank by id, a null id first, and words by their place.  Rows with equal id and
    text are one document.  A run that overlaps its own first occurrence does not count.
    """
    def anchors(texts: pa.Array) -> pa.Array:
        lists = [values for part in slices(texts) for values in _Words(part, min_words).anchor_lists()]
        offsets = np.concatenate([[0], np.cumsum([len(values) for values in lists])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *lists])))

    def windows(texts: pa.Array, known: pa.Array | None = None) -> pa.Array:
        columns, offsets, done, n_texts = [], [np.zeros(1, np.int64)], 0, 0
        for part in slices(texts):
            stretches = None if known is None else known.slice(n_texts, len(part)).to_pylist()
            bounds, *found = _Words(part, min_words).windows(sent.value, stretches)
            n_texts += len(part)
            columns.append(found)
            offsets.append(bounds[1:] + done)
            done += bounds[-1]
        types = {"word": np.int32, "digest": np.int64, "start": np.int32, "end": np.int32}
        fields = [pa.array(np.concatenate([np.zeros(0, kind), *(c[k].astype(kind) for c in columns)])) for k, kind in enumerate(types.values())]
        return pa.ListArray.from_arrays(np.concatenate(offsets).astype(np.int32), pa.StructArray.from_arrays(fields, list(types)))

    text = F.col(text_col).cast("string")
    texts = docs.where(text.isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    # An anchor that stands in one place alone has no window to look for.  Those of one document given twice are looked for in vain.
    listed = texts.select(F.explode(F.arrow_udf(anchors, "array<bigint>")("text")).alias("hash"))
    several = stored(listed.groupBy("hash").count().where("count > 1").select("hash"), "anchors")
    sent = docs.sparkSession.sparkContext.broadcast(bit_set(several, bits_for(several.count())))
    kind = "array<struct<word:int,digest:bigint,start:int,end:int>>"
    first = F.arrow_udf(lambda text: windows(text), kind)
    others = F.arrow_udf(lambda text, known: windows(text, known), kind)
    repeats = stored(_repeats(stored(texts.select("id", "text_hash", F.inline(first("text"))), "windows"), min_words), "repeats")
    known = _stretches(repeats, min_words).withColumnsRenamed({"id": "known_id", "text_hash": "known_hash"})
    with_known = texts.join(known, F.col("id").eqNullSafe(F.col("known_id")) & (F.col("text_hash") == F.col("known_hash")), "left")
    rest = stored(with_known.select("id", "text_hash", F.inline(others("text", "known"))), "windows")
    repeats = repeats.unionByName(_repeats(rest, min_words)).select("id", "text_hash", "word", "start", "end")
    by_word = Window.partitionBy("id", "text_hash").orderBy("word")
    apart = F.coalesce(F.col("word") - F.lag("word").over(by_word) > min_words, F.lit(False)).cast("int")
    return (repeats.withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_word))
            .groupBy("id", "text_hash", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run"))


def _repeats(windows: DataFrame, min_words: int) -> DataFrame:
    """Windows that stand earlier too, with the place of their first occurrence as ``original``."""
    originals = windows.groupBy("digest").agg(F.min(F.struct("id", "text_hash", "word")).alias("original"))
    same_text = F.col("id").eqNullSafe(F.col("original.id")) & (F.col("text_hash") == F.col("original.text_hash"))
    return windows.join(originals, "digest").drop("digest").where(
        ~same_text | (F.col("word") - F.col("original.word") >= min_words))


def _stretches(repeats: DataFrame, min_words: int) -> DataFrame:
    """Per text the stretches, as first and last window, between windows that follow each other likewise in one earlier text.

    Such windows touch, so all windows between them stand in that text too.
    """
    by_word = Window.partitionBy("id", "text_hash").orderBy("word")
    before = F.lag(F.struct("word", "original")).over(by_word)
    step = F.col("word") - F.col("before.word")
    origin = lambda row: F.struct(F.col(f"{row}.id"), F.col(f"{row}.text_hash"))
    follows = ((step <= min_words) & (step == F.col("original.word") - F.col("before.original.word"))
               & origin("original").eqNullSafe(origin("before.original")))
    return (repeats.withColumn("before", before).withColumn("breaks", (~F.coalesce(follows, F.lit(False))).cast("int"))
            .withColumn("chain", F.sum("breaks").over(by_word))
            .groupBy("id", "text_hash", "chain").agg(F.min("word").alias("first"), F.max("word").alias("last")).where("first < last")
            .groupBy("id", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("known")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = MIN_WORDS, spans_col: str = "removed") -> DataFrame:
    """Take repeated passages out of ``text_col`` and note them in ``spans_col``.

    ``spans_col`` lists start and end of each removed passage in code points of the original
    text, end exclusive.  The first occurrence of a passage stays.  A null text stays null and a
    document without repeated passages stays as it is, both with an empty list.  A document all of
    whose text was removed keeps an empty text.  An existing ``spans_col`` is replaced.
    """
    runs = (repeated_passages(docs, id_col, text_col, min_words).groupBy("id", "text_hash")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__runs"))
            .withColumnsRenamed({"id": "__id", "text_hash": "__text_hash"}))
    text = F.col(text_col)
    joined = docs.join(runs, F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text.cast("string")) == F.col("__text_hash")), "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    found = F.col(spans_col)

    def cut(state: Column, span: Column) -> Column:
        kept = F.substr(text, state["position"] + 1, span["start"] - state["position"])
        return F.struct(span["end"].alias("position"), F.concat(state["out"], kept).alias("out"))

    start = F.struct(F.lit(0).alias("position"), F.lit("").alias("out"))
    rest = F.aggregate(found, start, cut, lambda state: F.concat(state["out"], F.substr(text, state["position"] + 1)))
    return (joined.withColumn(spans_col, F.coalesce("__runs", none)).drop("__runs", "__id", "__text_hash")
            .withColumn(text_col, F.when(F.size(found) > 0, rest).otherwise(text)))
