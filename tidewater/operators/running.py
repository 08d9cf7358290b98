"""Running aggregates and OVER windows per sensor.

Arrival order is the delivery position ``seq``; event-time order is ``ts``
with ``seq`` breaking ties.  Every operator emits one row per input row and
is built on the bucketed helpers of :mod:`tidewater.operators.ordered`, so a
hot sensor is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.strings import valid_double
from tidewater.operators.ordered import (DEFAULT_BUCKET_WIDTH, previous_rows,
                                         running_aggregates, running_count)

# Event-time buckets are ranges of epoch seconds.
DEFAULT_TIME_BUCKET = 3600


def running_max_first_fields(df: DataFrame, key: str = "id", order: str = "seq",
                             bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Running maximum of ``tmp``; the other fields stay those of the key's first row.

    Output: seq, id, ts (of the key's first reading), max_tmp (null and NaN
    ignored; null until a value is seen).
    """
    specs = {
        "_first": ("min", F.struct(F.col(order).alias("o"), F.col("ts").alias("ts"))),
        "max_tmp": ("max", valid_double("tmp")),
    }
    out = running_aggregates(df, [key], [order], specs, bucket_width)
    return out.select(order, key, F.col("_first.ts").alias("ts"), "max_tmp")


def running_max_by(df: DataFrame, key: str = "id", order: str = "seq",
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The whole reading holding the highest ``tmp`` so far; the earliest wins a tie.

    Output: seq, id, max_seq, ts, tmp, where the last three describe the
    holder and are null while no valid value has been seen.
    """
    holder = F.when(valid_double("tmp").isNotNull(),
                    F.struct(F.col("tmp").alias("tmp"), (-F.col(order)).alias("neg_order"),
                             F.col("ts").alias("ts")))
    out = running_aggregates(df, [key], [order], {"_holder": ("max", holder)}, bucket_width)
    return out.select(order, key, (-F.col("_holder.neg_order")).alias("max_seq"),
                      F.col("_holder.ts").alias("ts"), F.col("_holder.tmp").alias("tmp"))


def running_max_latest(df: DataFrame, key: str = "id", order: str = "seq",
                       bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Fold keeping the highest ``tmp`` so far with the time stamp of the latest row."""
    out = running_aggregates(df, [key], [order], {"max_tmp": ("max", valid_double("tmp"))},
                             bucket_width)
    return out.select(order, key, "ts", "max_tmp")


def cumulative_count(df: DataFrame, key: str = "id", order: str = "seq",
                     bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Cumulative count per key in arrival order: ``ct`` is the row's k."""
    return running_count(df, [key], [order], "ct", bucket_width).select(order, key, "ct")


def _valid_values(values):
    return F.filter(values, lambda v: v.isNotNull() & ~F.isnan(v))


def rows_frame(df: DataFrame, preceding: int, order: list[str], key: str = "id",
               bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``_frame_tmp``: the ``tmp`` values of the row and up to ``preceding`` earlier rows."""
    out = previous_rows(df, [key], order, ["tmp"], preceding, "_prev", bucket_width)
    return out.withColumn(
        "_frame_tmp", F.concat(F.transform("_prev", lambda p: p["tmp"]), F.array(F.col("tmp"))))


def count_sum_last_rows(df: DataFrame, preceding: int = 3, key: str = "id", order: str = "seq",
                        bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Row-bounded OVER window in arrival order: count and sum of ``tmp``.

    ``ct`` counts the row and up to ``preceding`` earlier rows of its key;
    ``sum_tmp`` adds their valid temperatures, null when there are none.
    """
    out = rows_frame(df, preceding, [order], key, bucket_width)
    valid = _valid_values(F.col("_frame_tmp"))
    total = F.when(F.size(valid) > 0, F.aggregate(valid, F.lit(0.0), lambda acc, v: acc + v))
    return out.select(order, key, F.size("_frame_tmp").cast("bigint").alias("ct"),
                      total.alias("sum_tmp"))


def event_time_count(df: DataFrame, key: str = "id", time: str = "ts",
                     bucket_width: int = DEFAULT_TIME_BUCKET) -> DataFrame:
    """Cumulative count in event-time order; rows with equal time are peers.

    The rows are first counted per (key, time), so a hot key shrinks to its
    number of distinct time stamps before the ordered pass; the running sum
    over those counts is joined back onto the rows.
    """
    per_time = df.groupBy(key, time).agg(F.count(F.lit(1)).alias("_n"))
    running = running_aggregates(per_time, [key], [time], {"ct": ("sum", F.col("_n"))},
                                 bucket_width)
    return (df.join(running.select(key, time, "ct"), on=[key, time], how="inner")
            .select("seq", key, time, "ct"))


def event_time_rows_max(df: DataFrame, preceding: int = 5, key: str = "id",
                        bucket_width: int = DEFAULT_TIME_BUCKET) -> DataFrame:
    """Row-bounded OVER window in event-time order (``ts``, then ``seq``).

    ``ct`` counts the row and up to ``preceding`` earlier rows; ``max_tmp``
    is the largest valid temperature among them, null if none.
    """
    out = rows_frame(df, preceding, ["ts", "seq"], key, bucket_width)
    return out.select("seq", key, "ts", F.size("_frame_tmp").cast("bigint").alias("ct"),
                      F.array_max(_valid_values(F.col("_frame_tmp"))).alias("max_tmp"))


def retract_changelog(df: DataFrame, key: str = "id", order: str = "seq",
                      bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Changelog of a grouped count as appended rows.

    The k-th row of a key changes its count from k-1 to k: the first row
    emits ``(true, 1)``, every later row ``(false, k-1)`` then ``(true, k)``.
    """
    counted = running_count(df, [key], [order], "_k", bucket_width)
    changes = F.when(
        F.col("_k") == 1,
        F.array(F.struct(F.lit(True).alias("is_add"), F.col("_k").alias("ct"))),
    ).otherwise(F.array(
        F.struct(F.lit(False).alias("is_add"), (F.col("_k") - 1).alias("ct")),
        F.struct(F.lit(True).alias("is_add"), F.col("_k").alias("ct"))))
    return (counted.select(order, key, F.explode(changes).alias("_c"))
            .select(order, F.col("_c.is_add").alias("is_add"), key, F.col("_c.ct").alias("ct")))


def top_n_per_key(df: DataFrame, n: int = 2, key: str = "id", value: str = "tmp") -> DataFrame:
    """The ``n`` highest values per key with ranks 1..n; equal values rank apart.

    Null and NaN are ignored.  Spark plans the rank filter as a group limit
    that also runs before the shuffle, so each task sends at most ``n`` rows
    per key.
    """
    kept = df.where(valid_double(value).isNotNull())
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    ranked = kept.withColumn("rnk", F.row_number().over(w))
    return ranked.where(F.col("rnk") <= n).select(key, value, "rnk")
