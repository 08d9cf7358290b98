"""Filters, tags and routes over readings.

Temperatures compare strictly and NaN never passes: Spark orders NaN above
every number, so each comparison is guarded with ``isnan``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.strings import split_parts, text_length


def above(value: str | Column, threshold: float) -> Column:
    """True when the value is a number strictly above ``threshold``."""
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(~F.isnan(c) & (c > F.lit(threshold)), F.lit(False))


def high_readings(df: DataFrame, threshold: float = 30.0, value: str = "tmp") -> DataFrame:
    """Whole readings whose value is strictly above ``threshold``."""
    # Plain comparisons, which the scan can apply too.
    return df.where((F.col(value) > threshold) & ~F.isnan(value))


def select_sensor(df: DataFrame, sensor_id: str, cols: Sequence[str] = ("id", "tmp"),
                  filter_first: bool = True) -> DataFrame:
    """Project ``cols`` of one sensor's readings; the id compares exactly.

    The filter may come before or after the projection; on a plain table
    Catalyst pushes it to the scan either way.
    """
    cols = list(cols)
    keep = list(dict.fromkeys(["id", *cols]))
    if filter_first:
        return df.where(F.col("id") == sensor_id).select(*cols)
    return df.select(*keep).where(F.col("id") == sensor_id).select(*cols)


def tag_by_threshold(df: DataFrame, threshold: float = 30.0, value: str = "tmp",
                     name: str = "tag", high: str = "high", low: str = "low") -> DataFrame:
    """Add a tag column: ``high`` above the threshold, else ``low``."""
    return df.withColumn(name, F.when(above(value, threshold), F.lit(high)).otherwise(F.lit(low)))


def select_tags(df: DataFrame, tags: Sequence[str], name: str = "tag") -> DataFrame:
    """Keep rows whose tag is one of ``tags``."""
    return df.where(F.col(name).isin(list(tags)))


def main_and_side(df: DataFrame, threshold: float = 30.0) -> DataFrame:
    """One pass routing readings to a main and a side output.

    Readings above the threshold go to ``main`` with all fields; the rest go
    to ``side`` with only their id.  The ``output`` column names the route,
    so each sink filters one value of it from the same frame.
    """
    is_main = above("tmp", threshold)
    return df.select(
        "seq",
        F.when(is_main, F.lit("main")).otherwise(F.lit("side")).alias("output"),
        "id",
        F.when(is_main, F.col("ts")).alias("ts"),
        F.when(is_main, F.col("tmp")).alias("tmp"))


def connect_warn_healthy(high: DataFrame, low: DataFrame) -> DataFrame:
    """Join two differently shaped streams into one of warnings and statuses.

    High readings become ``(id, tmp, 'warn')``, low ones ``(id, 'healthy')``;
    the union fills the missing temperature with null.
    """
    warn = high.select("seq", "id", "tmp", F.lit("warn").alias("status"))
    healthy = low.select("seq", "id", F.lit("healthy").alias("status"))
    return warn.unionByName(healthy, allowMissingColumns=True).select("seq", "id", "tmp", "status")


def split_high_low(df: DataFrame, threshold: float = 30.0) -> tuple[DataFrame, DataFrame]:
    """The high and the low readings as two frames over one tagged input."""
    tagged = tag_by_threshold(df, threshold)
    return select_tags(tagged, ["high"]), select_tags(tagged, ["low"])


def union_same_type(frames: dict[str, DataFrame], id_cols: dict[str, str],
                    cols: Sequence[str] = ("id", "ts", "tmp")) -> DataFrame:
    """Union frames of the same row type, keeping duplicates.

    Each row carries ``origin`` (the frame's name) and ``row_id`` (its
    delivery id in that frame).
    """
    parts = [f.select(F.lit(origin).alias("origin"), F.col(id_cols[origin]).alias("row_id"),
                      *[F.col(c) for c in cols])
             for origin, f in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def id_parts(df: DataFrame, sep: str = "_") -> DataFrame:
    """Inner lateral join of each row with the parts of its id.

    Adds ``word`` (a part of ``id`` split on ``sep``) and ``length`` (its
    number of characters); a row whose id yields no part produces no row.
    """
    return (df.withColumn("word", F.explode(split_parts("id", sep)))
            .withColumn("length", text_length("word")))
