"""Event-time watermarks, allowed lateness and late data, replayed over a table.

Rows are replayed in delivery order (``seq``).  The watermark before a row
is the largest ``ts`` among all earlier rows, of every key, minus the delay
``d``; there is none before the first row.  Windows are epoch-aligned and
half-open, ``[s, s + size)``.  A (row, window) pair is

* on time when there is no watermark yet or ``wm < end``;
* late but accepted when ``end <= wm < end + lateness`` (the window fires
  again with the new row);
* too late when ``wm >= end + lateness`` (the row goes to the side output).

The watermark is a global running maximum, computed by
:func:`tidewater.operators.ordered.global_running_max` over ranges of
``seq``, so no step needs the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ordered import GLOBAL_BUCKET_WIDTH, global_running_max
from tidewater.session import work_root


def with_watermark(df: DataFrame, delay: int, order: str = "seq", ts: str = "ts",
                   bucket_width: int = GLOBAL_BUCKET_WIDTH) -> DataFrame:
    """Add ``wm_before`` and ``wm_after``: the watermark before and after each row."""
    out = global_running_max(df, order, ts, "_max_before", include_current=False,
                             bucket_width=bucket_width)
    return (out.withColumn("wm_before", F.col("_max_before") - F.lit(delay))
            .withColumn("wm_after", F.greatest(F.col("_max_before"), F.col(ts)) - F.lit(delay))
            .drop("_max_before"))


def assign_windows(df: DataFrame, size: int, slide: int | None = None, ts: str = "ts") -> DataFrame:
    """One row per (row, window) pair with ``window_start`` and ``window_end`` in seconds."""
    slide = slide or size
    last = F.col(ts) - F.pmod(F.col(ts), F.lit(slide))
    copies = -(-size // slide)
    starts = F.sequence(last - F.lit((copies - 1) * slide), last, F.lit(slide))
    return (df.withColumn("window_start", F.explode(F.filter(starts, lambda s: s + size > F.col(ts))))
            .withColumn("window_end", F.col("window_start") + F.lit(size)))


def too_late(end: str = "window_end", lateness: int = 0) -> F.Column:
    """True when the pair's window had closed before the row arrived."""
    return F.coalesce(F.col("wm_before") >= F.col(end) + F.lit(lateness), F.lit(False))


def accepted_counts(pairs: DataFrame, lateness: int = 0, key: str = "id") -> DataFrame:
    """Count per key and window of the (row, window) pairs that were not too late."""
    kept = pairs.where(~too_late(lateness=lateness))
    return kept.groupBy(key, "window_start", "window_end").agg(F.count(F.lit(1)).alias("ct"))


def rejected_rows(marked: DataFrame, size: int, slide: int | None = None, lateness: int = 0) -> DataFrame:
    """Rows none of whose windows accepted them: seq, id, ts, tmp.

    Of a row's windows the last one closes last, so it decides.
    """
    end = F.col("ts") - F.pmod(F.col("ts"), F.lit(slide or size)) + F.lit(size)
    last = marked.withColumn("window_end", end).where(F.col("window_end") > F.col("ts"))
    return last.where(too_late(lateness=lateness)).select("seq", "id", "ts", "tmp")


def window_counts_with_watermark(df: DataFrame, size: int, delay: int, lateness: int = 0,
                                 slide: int | None = None, key: str = "id",
                                 bucket_width: int = GLOBAL_BUCKET_WIDTH) -> DataFrame:
    """Final counts per key and window of the pairs that were not too late.

    Every window fires at the end of input, so a window's last result is its
    number of accepted pairs.
    """
    return accepted_counts(assign_windows(with_watermark(df, delay, bucket_width=bucket_width), size, slide), lateness, key)


def late_rows(df: DataFrame, size: int, delay: int, lateness: int = 0,
              slide: int | None = None, bucket_width: int = GLOBAL_BUCKET_WIDTH) -> DataFrame:
    """Side output: rows none of whose windows accepted them.

    Output: seq, id, ts, tmp.
    """
    return rejected_rows(with_watermark(df, delay, bucket_width=bucket_width), size, slide, lateness)


def _first_to_reach(marks: DataFrame, ends: DataFrame, span: int = 3600) -> DataFrame:
    """For each window_end of ``ends`` the smallest seq whose ``mark`` is at least that: reach_seq, or null.

    Marks and ends meet within spans of event time; later spans count by their smallest seq.
    """
    both = (marks.select(F.col("mark").alias("at"), "seq", F.lit(False).alias("asks"))
            .unionByName(ends.select(F.col("window_end").alias("at"), F.lit(None).cast("bigint").alias("seq"), F.lit(True).alias("asks")))
            .withColumn("span", F.floor(F.col("at") / span)))
    within = Window.partitionBy("span").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = both.groupBy("span").agg(F.min("seq").alias("least")).select("span", F.min("least").over(later).alias("later"))
    return (both.withColumn("inside", F.min("seq").over(within)).where("asks").join(spans, "span")
            .select(F.col("at").alias("window_end"), F.least("inside", "later").alias("reach_seq")))


def firing_trace(df: DataFrame, size: int, delay: int, lateness: int, key: str = "id",
                 bucket_width: int = GLOBAL_BUCKET_WIDTH) -> DataFrame:
    """Every firing of tumbling event-time windows with allowed lateness.

    A window first fires after the first row (of any key) that lifts the
    watermark to its end, or at once when its first row arrives after that,
    or at the end of input.  Each later accepted row fires it again.  Output:
    key, window_start, window_end, ct (rows joined so far), firing_no and
    trigger_seq (null for the end-of-input firing).

    The first firing point of all windows with end ``E`` is the first row
    whose ``wm_after`` reaches ``E``.  Only window ends that occur are
    looked up, so time stamps far from the others cost no more.
    """
    # The watermarked rows feed three branches; writing them once to the
    # shared work folder keeps the global running maximum from being
    # recomputed by each branch.
    work_root(df.sparkSession)
    marked = with_watermark(df, delay, bucket_width=bucket_width).checkpoint()
    pairs = assign_windows(marked, size).where(~too_late(lateness=lateness))

    raises = marked.where(F.coalesce(F.col("wm_after") > F.col("wm_before"), F.lit(True)))
    reach = _first_to_reach(raises.select(F.col("wm_after").alias("mark"), "seq"), pairs.select("window_end").distinct())

    per_window = pairs.groupBy(key, "window_start", "window_end").agg(
        F.min("seq").alias("_first_seq"))
    per_window = per_window.join(reach, on="window_end", how="left").withColumn(
        "_fire_seq", F.when(F.col("reach_seq").isNotNull(),
                            F.greatest("reach_seq", "_first_seq")))

    ordered = Window.partitionBy(key, "window_start").orderBy("seq")
    joined = (pairs.select(key, "window_start", "window_end", "seq")
              .join(per_window.select(key, "window_start", "_fire_seq"),
                    on=[key, "window_start"], how="inner")
              .withColumn("_k", F.row_number().over(ordered)))
    before = F.col("_fire_seq").isNull() | (F.col("seq") <= F.col("_fire_seq"))
    first = joined.groupBy(key, "window_start", "window_end", "_fire_seq").agg(
        F.sum(before.cast("bigint")).alias("ct"))
    first = first.select(key, "window_start", "window_end", "ct",
                         F.lit(1).alias("firing_no"), F.col("_fire_seq").alias("trigger_seq"))
    first_ct = first.select(key, "window_start", F.col("ct").alias("_first_ct"))
    again = (joined.where(~before)
             .join(first_ct, on=[key, "window_start"], how="inner")
             .select(key, "window_start", "window_end", F.col("_k").cast("bigint").alias("ct"),
                     (F.col("_k") - F.col("_first_ct") + 1).cast("int").alias("firing_no"),
                     F.col("seq").alias("trigger_seq")))
    return first.unionByName(again)
