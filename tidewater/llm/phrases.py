"""Phrases whose words belong together, by Toivonen's mining of frequent phrases.

A phrase can only be frequent if all shorter phrases in it are.  A sample of the texts proposes frequent
phrases.  One pass over all texts then counts them exactly, and with them the negative border: phrases
that the sample did not propose, though it did all of their parts.  Where a phrase of the border turns out to be frequent, longer
ones may have been missed, and another pass counts what it opens up, until the border holds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.bytes import mix, run_hashes, slices, utf8
from tidewater.llm.tables import bit_set, bits_for, in_bit_set, stored

MIN_COUNT = 10
MAX_WORDS = 3
UNDETERMINED = "und"
# Share of the texts that propose phrases, and how often a phrase must stand there.
SAMPLE, SAMPLE_COUNT = 0.1, 2
# Text handled at once; a longer text is taken whole.
BATCH_BYTES = 1 << 20
# The best phrases of a language are chosen from the best of so many parts.
PARTS = 64

_LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
_BLANK = np.isin(np.arange(256), [32, 9])
_STOP = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])


def _word_hashes(words: pa.Array, lang: str) -> np.ndarray:
    data, bounds = utf8(words)
    return mix(run_hashes(data, bounds[:-1], bounds[1:]) + np.uint64(zlib.crc32(lang.encode())))


def _longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word at their end."""
    return mix(hashes * np.uint64(31) + words)


def _counts(texts: pa.Array, lang: str, max_words: int, known: np.ndarray | None,
            before: np.ndarray | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of ``texts`` whose parts are all ``known`` and were not all known ``before``, and how often they occur.

    Without ``before`` single words and the empty phrase, which stands at every word, are counted too.
    """
    empty, stop = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    data, _ = utf8(pc.binary_join_element_wise(texts.fill_null("").cast(pa.large_string()), stop, empty))
    stops = _STOP[data]
    inside = ~(stops | _BLANK[data])
    edges = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
    starts = np.flatnonzero(edges == 1)
    if not len(starts):
        return
    lengths = np.flatnonzero(edges == -1) - starts
    piece = np.cumsum(stops, dtype=np.int64)[starts]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    coded = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])]).dictionary_encode()
    words, word = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    if before is None:
        yield pa.array([""], pa.large_string()), np.array([len(word)])
        yield words, np.bincount(word, minlength=len(words))
    single = _word_hashes(words, lang)[word]
    part = single
    for size in range(2, max_words + 1):
        # both parts that lack one word: without the last word, and without the first
        chosen = piece[size - 1:] == piece[:len(piece) - size + 1]
        for bits, wanted in ((known, True), (before, False)):
            if bits is not None:
                found = in_bit_set(bits, part)
                chosen &= (found[:-1] & found[1:]) == wanted
        at = np.flatnonzero(chosen)
        columns, code = [], word[at]
        for k in range(1, size):
            pairs, inverse, counts = np.unique(code << 32 | word[at + k], return_inverse=True, return_counts=True)
            columns = [column[pairs >> 32] for column in columns] or [pairs >> 32]
            columns.append(pairs & 0xFFFFFFFF)
            code = inverse
        if len(at):
            yield pc.binary_join_element_wise(*(words.take(pa.array(column)) for column in columns), pa.scalar(" ", pa.large_string())), counts
        part = _longer(part[:-1], single[size - 1:])


def _counted(texts: DataFrame, min_count: int, max_words: int, known: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """Phrases of ``texts`` (lang, text) that occur ``min_count`` times: lang, phrase, n.  See ``_counts`` for the others."""
    sent = texts.sparkSession.sparkContext.broadcast((known, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sent.value
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique():
                for part in slices(batch.column(1).filter(pc.equal(langs, lang)), BATCH_BYTES):
                    for phrases, n in _counts(part, lang.as_py(), max_words, *bits):
                        names = pa.DictionaryArray.from_arrays(np.zeros(len(n), np.int32), pa.array([lang.as_py()])).dictionary_decode()
                        yield pa.RecordBatch.from_arrays([names, phrases.cast(pa.string()), pa.array(n)], ["lang", "phrase", "n"])

    found = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(found.where(F.col("n") >= min_count), "phrases")


def _bit_set(phrases: DataFrame, n_bits: int) -> np.ndarray:
    """The hashes of ``phrases`` as a set of ``n_bits``, a power of two."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                split = pc.split_pattern(batch.column(1).filter(pc.equal(batch.column(0), lang)), " ")
                single = _word_hashes(split.flatten(), lang.as_py())
                first, size = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py(), pc.list_value_length(split).to_numpy()
                hashes = single[first]
                for k in range(1, size.max(initial=0)):
                    hashes = np.where(size > k, _longer(hashes, single[np.minimum(first + k, len(single) - 1)]), hashes)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["hash"])

    return bit_set(phrases.select("lang", "phrase").mapInArrow(hashed, "hash long"), n_bits)


def frequent_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT,
                     max_words: int = MAX_WORDS, sample: float = SAMPLE) -> DataFrame:
    """Every phrase that occurs at least ``min_count`` times in a language, with its exact count: lang, phrase, n.

    The empty phrase counts all words.  The result does not depend on the sample.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNDETERMINED)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    proposed = _counted(texts.sample(sample, seed=1), SAMPLE_COUNT, max_words - 1).where("phrase != ''")
    # phrases that share a bit cost needless counting, never a wrong count
    n_bits = bits_for(proposed.count())
    known, before, found = _bit_set(proposed, n_bits), None, None
    while True:
        counted = _counted(texts, min_count, max_words, known, before)
        found = counted if found is None else found.union(counted)
        opened = known | _bit_set(counted.where((F.col("phrase") != "") & (F.size(F.split("phrase", " ")) < max_words)), n_bits)
        if (opened == known).all():
            return found
        known, before = opened, known


def collocations(docs: DataFrame, top: int = 2000, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, covered_percent: int = 50, sample: float = SAMPLE) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more than their parts would let expect.

    Words are what white space parts, with A-Z in lower case; no phrase crosses one of ``.,;:!?`` or a line end.
    A phrase is cut in two where that gives the lowest score, a million times a squared over l times r, from the counts
    of the phrase and both parts.  Phrases found inside a longer one that makes up ``covered_percent``
    of their occurrences are left out.  Columns: lang, rank, phrase, a, l, r, n (words of the language), score.
    A null language is ``und`` and a null text empty; repeated rows count as often as they are given.
    """
    found = frequent_phrases(docs, lang_col, text_col, min_count, max_words, sample)
    words = F.split("phrase", " ")
    joined = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    candidates = found.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    size = F.size("words")
    cuts = (candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", joined(1, F.col("k")).alias("left"), joined(F.col("k") + 1, size - F.col("k")).alias("right")))
    counts = lambda phrase, n: found.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    cuts = cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
    big = lambda c: f"cast({c} as decimal(20, 0))"
    scored = (cuts.withColumn("score", F.expr(f"({big('a')} * {big('a')} * 1000000) div ({big('l')} * {big('r')})"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda first: joined(first, length))))
    longest = (candidates.where(size > 2).select("lang", F.col("a").alias("around"), F.explode(inner).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    kept = scored.join(longest, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    ranked = (kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top))
    return ranked.join(found.where("phrase = ''").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
