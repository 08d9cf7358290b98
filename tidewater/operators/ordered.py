"""Order-dependent aggregates that stay balanced when one key is hot.

A running aggregate "per key in arrival order" would put every row of a key
into one task.  With one sensor or word holding a third of all rows, that
task would hold a third of the data.  The helpers here split each key's rows
into ranges of the ordering column (buckets), so the work is partitioned by
(key, bucket):

1. the running aggregate inside each (key, bucket);
2. one summary row per (key, bucket), and over those summaries the total of
   all earlier buckets of the key (the summary table has one row per
   non-empty bucket, far fewer rows than the input);
3. a join of the earlier-bucket totals back onto the rows, then one
   combining expression.

The same scheme gives a row's few predecessors across bucket boundaries and
the global running maximum that event-time watermarks need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width in units of the ordering column.  Delivery positions
# grow by a fixed stride per row, so a bucket holds a bounded number of rows
# of any single key.
DEFAULT_BUCKET_WIDTH = 1 << 22

# Ranges without a key take the rows of all keys, as many as there are positions at most, so they are narrower.
GLOBAL_BUCKET_WIDTH = 1 << 18

_BUCKET = "_bucket"

_COMBINE = {
    "sum": lambda prev, local: F.when(prev.isNull() & local.isNull(), F.lit(None))
                                 .otherwise(F.coalesce(prev, F.lit(0)) + F.coalesce(local, F.lit(0))),
    "max": lambda prev, local: F.greatest(prev, local),
    "min": lambda prev, local: F.least(prev, local),
}

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def bucket_of(order_col: str, width: int) -> Column:
    """Bucket number of a row: its ordering value divided by ``width``."""
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       specs: dict[str, tuple[str, Column]],
                       bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add running aggregates per key in ``order`` (current row included).

    ``specs`` maps an output column to ``(kind, value)`` with kind ``sum``,
    ``max`` or ``min``; ``max`` and ``min`` also take structs, which compare
    field by field.  Null values are skipped.  The first ordering column
    defines the buckets; the others only break ties inside a bucket.
    """
    keys, order = list(keys), list(order)
    staged = df.withColumn(_BUCKET, bucket_of(order[0], bucket_width))
    for name, (kind, value) in specs.items():
        staged = staged.withColumn(f"_v_{name}", value)

    local_w = (Window.partitionBy(*keys, _BUCKET).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = staged
    for name, (kind, _) in specs.items():
        local = local.withColumn(f"_l_{name}", _AGG[kind](f"_v_{name}").over(local_w))

    totals = staged.groupBy(*keys, _BUCKET).agg(
        *[_AGG[kind](f"_v_{name}").alias(f"_t_{name}") for name, (kind, _) in specs.items()])
    earlier_w = (Window.partitionBy(*keys).orderBy(_BUCKET)
                 .rowsBetween(Window.unboundedPreceding, -1))
    earlier = totals.select(
        *keys, _BUCKET,
        *[_AGG[kind](f"_t_{name}").over(earlier_w).alias(f"_p_{name}")
          for name, (kind, _) in specs.items()])

    joined = local.join(earlier, on=[*keys, _BUCKET], how="left")
    for name, (kind, _) in specs.items():
        joined = joined.withColumn(name, _COMBINE[kind](F.col(f"_p_{name}"), F.col(f"_l_{name}")))
    helper = [_BUCKET] + [f"_{p}_{n}" for n in specs for p in ("v", "l", "p")]
    return joined.drop(*helper)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "ct",
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``name``: the k of each row, the number of its key's rows up to it."""
    return running_aggregates(df, keys, order, {name: ("sum", F.lit(1).cast("bigint"))},
                              bucket_width)


def previous_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  cols: Sequence[str], n: int, name: str = "prev",
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``name``: up to ``n`` earlier rows of the key, oldest first.

    Each element is a struct of ``cols``.  Inside a bucket the frame comes
    from a bounded window, one pass over the rows.  A row among the first
    ``n`` of its bucket also gets the last rows of the key's earlier buckets,
    taken from a summary with one row per bucket: the last ``n`` rows of
    every bucket are picked by a rank filter that Spark applies before the
    shuffle, and the summary is left-joined onto the rows.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    item = F.struct(*[F.struct(*[F.col(o) for o in order]).alias("_o"),
                      *[F.col(c) for c in cols]])
    staged = (df.withColumn(_BUCKET, bucket_of(order[0], bucket_width))
              .withColumn("_item", item))
    by_bucket = Window.partitionBy(*keys, _BUCKET)
    ordered = by_bucket.orderBy(*order)
    rows = staged.withColumn("_local", F.collect_list("_item").over(ordered.rowsBetween(-n, -1)))

    # Last n rows of each bucket, then the last n rows before each bucket.
    latest_first = by_bucket.orderBy(*[F.col(o).desc() for o in order])
    tails = (staged.withColumn("_r", F.row_number().over(latest_first))
             .where(F.col("_r") <= n)
             .groupBy(*keys, _BUCKET)
             .agg(F.array_sort(F.collect_list("_item")).alias("_tail")))
    before_w = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(-n, -1)
    before = tails.select(
        *keys, _BUCKET,
        F.array_sort(F.flatten(F.collect_list("_tail").over(before_w))).alias("_before"))

    out = rows.join(before, on=[*keys, _BUCKET], how="left")
    need = F.lit(n) - F.size("_local")
    have = F.coalesce(F.size("_before"), F.lit(0))
    take = F.least(need, have)
    carried = F.when(take > 0, F.slice(F.col("_before"), have - take + 1, take))
    out = out.withColumn(
        name, F.concat(F.coalesce(carried, F.array().cast(out.schema["_local"].dataType)),
                       F.col("_local")))
    strip = F.transform(F.col(name), lambda x: F.struct(*[x[c].alias(c) for c in cols]))
    return out.withColumn(name, strip).drop(_BUCKET, "_item", "_local", "_before")


def global_running_max(df: DataFrame, order: str, value: str | Column, name: str,
                       include_current: bool,
                       bucket_width: int = GLOBAL_BUCKET_WIDTH) -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows before (or up to) each row.

    ``order`` must be unique.  The rows are split into ranges of ``order``;
    the maximum inside a range comes from a window over that range only, and
    the maximum of all earlier ranges from a table with one row per range.
    """
    frame_end = Window.currentRow if include_current else -1
    staged = (df.withColumn(_BUCKET, bucket_of(order, bucket_width))
              .withColumn("_val", value if isinstance(value, Column) else F.col(value)))
    local_w = (Window.partitionBy(_BUCKET).orderBy(order)
               .rowsBetween(Window.unboundedPreceding, frame_end))
    staged = staged.withColumn("_lmax", F.max("_val").over(local_w))
    totals = staged.groupBy(_BUCKET).agg(F.max("_val").alias("_bmax"))
    # One row per bucket: a single ordered pass over this small table.
    earlier_w = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(_BUCKET, F.max("_bmax").over(earlier_w).alias("_pmax"))
    out = staged.join(earlier, on=_BUCKET, how="left")
    return (out.withColumn(name, F.greatest("_pmax", "_lmax"))
            .drop(_BUCKET, "_val", "_lmax", "_pmax"))
