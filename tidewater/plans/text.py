"""Jobs over text lines: landing files (``landing/``) and the words topic (``topic:``).

Lines are taken once per ``line_id``; null lines are skipped.  Words come
from splitting on the single space and compare exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import windows, words
from tidewater.sinks.relational import merge_into
from tidewater.sinks.stores import Store, deliver
from tidewater.sources.tables import load, text_lines

LANDING = "landing/"
TOPIC = "topic:"


def _words(spark: SparkSession, base_dir: str, prefix: str | None,
           keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return words.tokenize(text_lines(spark, base_dir, prefix), keep=keep)


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line split into (word, 1) pairs with positions."""
    return _words(spark, base_dir, None).select("line_id", "position", "word", "one")


def word_count_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final count per word over the landing files."""
    return words.word_count(_words(spark, base_dir, LANDING))




def word_running_count_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per word over the landing files, one row per occurrence."""
    return words.running_word_count(_words(spark, base_dir, LANDING)).select(
        "line_id", "position", "word", "ct")


def word_running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded (word, count) pair after every occurrence in the topic lines."""
    pairs = _words(spark, base_dir, TOPIC)
    folded = words.running_aggregates_of_ones(pairs)
    return folded.select("line_id", "position", "word", "ct")


def state_word_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic word occurrence with how many times the word has occurred so far."""
    return words.running_word_count(_words(spark, base_dir, TOPIC), "n").select(
        "line_id", "position", "word", "n")


def first_seen_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct word at its first occurrence."""
    return words.first_occurrences(_words(spark, base_dir, None))


def count_tumble_words(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Count window per topic word after every ``n`` occurrences."""
    return words.count_tumbling(_words(spark, base_dir, TOPIC), n)


def count_slide_words(spark: SparkSession, base_dir: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Sliding count window per topic word."""
    return words.count_sliding(_words(spark, base_dir, TOPIC), size, slide)


def tumble_proc_word_count(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Topic words per processing-time tumbling window of the line's arrival."""
    w = _words(spark, base_dir, TOPIC, keep=("line_id", "arrived_at"))
    out = windows.processing_windows(w, size, keys=("word",))
    return out.select("window_start", "window_end", "word", "ct")


def tumble_offset_word_count(spark: SparkSession, base_dir: str, size: int = 5,
                             offset: int = 0) -> DataFrame:
    """Topic words per processing-time window whose bounds are shifted by ``offset``."""
    w = _words(spark, base_dir, TOPIC, keep=("line_id", "arrived_at"))
    out = windows.processing_windows(w, size, offset=offset, keys=("word",))
    return out.select("window_start", "window_end", "word", "ct")


def count_pairs(word: str, start: pd.Timestamp, end: pd.Timestamp, rows: dict[str, np.ndarray]) -> int:
    """User window function: the number of (word, 1) pairs in the window."""
    return int(rows["one"].sum())


def window_apply_words(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """A user function over each topic word's whole processing-time window."""
    w = _words(spark, base_dir, TOPIC, keep=("line_id", "arrived_at"))
    return windows.apply_per_window(w.select("word", "arrived_at", "one"), count_pairs, size)


def heavy_words_approx(spark: SparkSession, base_dir: str, share: float = 0.01,
                       error: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all words, with approximate counts."""
    return words.heavy_words(_words(spark, base_dir, None), share, error)


def topic_comma_word_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final documents of the count per comma-separated topic token."""
    tokens = words.tokenize(text_lines(spark, base_dir, TOPIC), sep=",")
    tokens.createOrReplaceTempView("topic_tokens")
    return spark.sql("SELECT word, count(word) AS ct FROM topic_tokens GROUP BY word")


def topic_word_count_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word store after upserting each topic word's count."""
    counts = words.word_count(_words(spark, base_dir, TOPIC))
    return merge_into(load(spark, base_dir, "word_store"), counts, ["word"])


def stream_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of every word over all lines (the result a continuous count converges to)."""
    return words.word_count(_words(spark, base_dir, None))


def kafka_lines_sink(spark: SparkSession, base_dir: str, store: Store | None = None) -> DataFrame:
    """Publish the landing lines as raw text messages without a key, and return the topic's messages."""
    lines = text_lines(spark, base_dir, LANDING).select("line_id", F.lit(None).cast("string").alias("key"), F.col("line").alias("value"))
    return deliver(lines, ["line_id"], "topic", store).select("value")


def hourly_top_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The most frequent words of each hour over all text, whatever their case, punctuation and encoding."""
    return words.top_words_by_hour(text_lines(spark, base_dir), k)
