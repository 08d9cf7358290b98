"""Word operators over text lines.

Lines split on the single space with the rules of
:func:`tidewater.functions.strings.split_parts`; words compare exactly, so
case, white space and Unicode composition all matter.  Occurrences are
ordered by ``line_id`` and then by ``position`` within the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.strings import split_parts
from tidewater.operators.ordered import running_aggregates, running_count

# Text buckets are ranges of line ids.
DEFAULT_LINE_BUCKET = 1 << 18


def tokenize(lines: DataFrame, sep: str = " ", line: str = "line",
             keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per word: the ``keep`` columns, position (0-based), word and one."""
    return (lines.select(*keep, F.posexplode(split_parts(line, sep)).alias("position", "word"))
            .withColumn("one", F.lit(1)))


def spoken_words(line: Column) -> Column:
    """Array of the words of a text without regard to case, punctuation and the encoding of accents.

    Words are runs of letters, marks and decimal digits of the text in composed form (NFC) and lower case.
    """
    def composed(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, form="NFC")

    return F.regexp_extract_all(F.lower(F.arrow_udf(composed, "string")(line)), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def top_words_by_hour(lines: DataFrame, k: int = 10, line: str = "line", clock: str = "arrived_at") -> DataFrame:
    """The ``k`` most frequent spoken words of each hour: hour, rank, word, ct; ties in code point order."""
    counts = (lines.select(F.date_trunc("hour", clock).alias("hour"), F.explode(spoken_words(F.col(line))).alias("word"))
              .groupBy("hour", "word").agg(F.count("*").alias("ct")))
    place = F.row_number().over(Window.partitionBy("hour").orderBy(F.col("ct").desc(), "word"))
    return counts.withColumn("rank", place).where(F.col("rank") <= k).select("hour", "rank", "word", "ct")


def word_count(words: DataFrame, word: str = "word") -> DataFrame:
    """Final count per word (map-side partial counts, then one shuffle)."""
    return words.groupBy(word).agg(F.count(F.lit(1)).alias("ct"))


def running_word_count(words: DataFrame, name: str = "ct",
                       bucket_width: int = DEFAULT_LINE_BUCKET) -> DataFrame:
    """Add ``name``: how many times the word has occurred up to this occurrence."""
    return running_count(words, ["word"], ["line_id", "position"], name, bucket_width)


def running_aggregates_of_ones(pairs: DataFrame, bucket_width: int = DEFAULT_LINE_BUCKET) -> DataFrame:
    """Fold the (word, one) pairs per word: ``ct`` is the sum of ones so far."""
    return running_aggregates(pairs, ["word"], ["line_id", "position"],
                              {"ct": ("sum", F.col("one").cast("bigint"))}, bucket_width)


def first_occurrences(words: DataFrame) -> DataFrame:
    """Each distinct word with the line_id and position of its first occurrence."""
    first = F.min(F.struct("line_id", "position")).alias("_first")
    return (words.groupBy("word").agg(first)
            .select("word", F.col("_first.line_id").alias("line_id"),
                    F.col("_first.position").alias("position")))


def count_tumbling(words: DataFrame, n: int = 5,
                   bucket_width: int = DEFAULT_LINE_BUCKET) -> DataFrame:
    """Count window per word firing after every ``n`` occurrences.

    The k-th occurrence closes a window when k is a multiple of ``n``; an
    incomplete last group never fires.
    """
    k = running_word_count(words, "_k", bucket_width)
    return (k.where(F.col("_k") % n == 0)
            .select("word", (F.col("_k") / n).cast("bigint").alias("window_no"),
                    F.col("line_id").alias("last_line_id"),
                    F.col("position").alias("last_position"),
                    F.lit(n).cast("bigint").alias("ct")))


def count_sliding(words: DataFrame, size: int = 5, slide: int = 2,
                  bucket_width: int = DEFAULT_LINE_BUCKET) -> DataFrame:
    """Sliding count window per word: on every ``slide``-th occurrence, the last ``size``."""
    k = running_word_count(words, "_k", bucket_width)
    return (k.where(F.col("_k") % slide == 0)
            .select("word", "line_id", "position",
                    F.least(F.col("_k"), F.lit(size)).cast("bigint").alias("ct")))


def _misra_gries(counts: dict[str, int], capacity: int) -> dict[str, int]:
    """Shrink a counter set to ``capacity`` entries (Misra-Gries decrement)."""
    if len(counts) <= capacity:
        return counts
    ordered = sorted(counts.values(), reverse=True)
    cut = ordered[capacity]
    return {w: c - cut for w, c in counts.items() if c > cut}


def heavy_hitter_summaries(words: DataFrame, capacity: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of the ``word`` column.

    Each task keeps at most ``capacity`` counters and updates them a whole
    Arrow batch at a time.  A summary undercounts a word by at most the
    task's word count divided by ``capacity + 1``, and summaries merge by
    adding their counters.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        for batch in batches:
            for w, c in batch["word"].value_counts(dropna=False).items():
                counters[w] = counters.get(w, 0) + int(c)
            counters = _misra_gries(counters, capacity)
        yield pd.DataFrame({"word": list(counters.keys()),
                            "ct": pd.Series(list(counters.values()), dtype="int64")})

    return words.select("word").mapInPandas(summarize, "word string, ct long")


def heavy_words(words: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all words, with approximate counts.

    Misra-Gries summaries with ``1/error`` counters per task are merged by
    word; every estimate is at most ``error * N`` below the true count and
    never above it.  A word is reported when its estimate reaches
    ``(share - error) * N``, so every word with ``share * N`` occurrences
    is reported and none below ``(share - error) * N``.
    """
    capacity = int(1.0 / error) + 1
    total = words.agg(F.count(F.lit(1))).first()[0]
    merged = heavy_hitter_summaries(words, capacity).groupBy("word").agg(
        F.sum("ct").alias("ct_est"))
    return merged.where(F.col("ct_est") >= F.lit((share - error) * total))
