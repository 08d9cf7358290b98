"""User functions registered by name for table expressions and SQL.

* a scalar function: string to its number of characters;
* a table function: an id to its parts with their lengths (lateral join);
* an aggregate keeping a sum and a count of valid values, whose value is
  their average.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)



@pandas_udf(IntegerType())
def char_count(values: pd.Series) -> pd.Series:
    """Number of Unicode characters of each string (null stays null)."""
    return values.str.len().astype("Int32")


@udtf(returnType=StructType([StructField("word", StringType()),
                             StructField("length", IntegerType())]))
class IdParts:
    """Parts of an id split on underscores, each with its length.

    A leading or doubled underscore yields an empty part; trailing empty
    parts are dropped.
    """

    def eval(self, value: str | None):
        if value is None:
            return
        parts = value.split("_")
        while parts and parts[-1] == "" and len(parts) > 1:
            parts.pop()
        if value and all(p == "" for p in parts):
            return
        for part in parts:
            yield part, len(part)


@pandas_udf(DoubleType())
def valid_sum(values: pd.Series) -> float:
    """Accumulator part of the average: sum of non-null, non-NaN values."""
    kept = values.dropna()
    return float(kept.sum()) if len(kept) else float("nan")


@pandas_udf(LongType())
def valid_count(values: pd.Series) -> int:
    """Accumulator part of the average: number of non-null, non-NaN values."""
    return int(values.dropna().shape[0])


@pandas_udf(DoubleType())
def valid_average(values: pd.Series) -> float:
    """Average of non-null, non-NaN values; NaN when there are none."""
    kept = values.dropna()
    return float(kept.mean()) if len(kept) else float("nan")


def register(spark: SparkSession, prefix: str = "") -> None:
    """Register the functions: ``char_count``, ``id_parts``, ``valid_sum``,
    ``valid_count`` and ``valid_average`` (names optionally prefixed)."""
    spark.udf.register(f"{prefix}char_count", char_count)
    spark.udtf.register(f"{prefix}id_parts", IdParts)
    spark.udf.register(f"{prefix}valid_sum", valid_sum)
    spark.udf.register(f"{prefix}valid_count", valid_count)
    spark.udf.register(f"{prefix}valid_average", valid_average)


def _accumulate(key: str, value: str):
    """The aggregate's accumulate step over one task's rows: (sum, count) per key and batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = batch[batch[value].notna()]
            acc = kept.groupby(key, sort=False, dropna=False)[value].agg(["sum", "count"])
            yield pd.DataFrame({key: acc.index.to_numpy(), "_s": acc["sum"].to_numpy(),
                                "_n": acc["count"].to_numpy(dtype="int64")})
    return run


def average_by_key(df: DataFrame, key: str = "id", value: str = "tmp") -> DataFrame:
    """Average per key through the user aggregate's accumulators.

    The accumulate step runs on each task's rows before any shuffle, one
    vectorised pass per Arrow batch, so every task sends at most one
    (sum, count) per key and batch and a hot key costs no more to move than
    a rare one.  Accumulators of a key are merged by adding them, and the
    value is sum / count.  Null and NaN values are not accumulated; keys
    without a valid value give no row.  Output: key, avg_tmp.
    """
    key_type = df.schema[key].dataType.simpleString()
    parts = df.select(key, F.when(~F.isnan(value), F.col(value)).alias(value)).mapInPandas(
        _accumulate(key, value), f"{key} {key_type}, _s double, _n long")
    merged = parts.groupBy(key).agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    return merged.where(F.col("_n") > 0).select(key, (F.col("_s") / F.col("_n")).alias("avg_tmp"))


def length_column(c: str | Column) -> Column:
    """The registered scalar function applied to a column."""
    return char_count(F.col(c) if isinstance(c, str) else c)
