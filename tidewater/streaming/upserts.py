"""Upsert tables kept as logs of micro-batch changes.

Each micro-batch of an ``update``-mode query writes its changed rows to its
own folder ``batch=<id>``, replacing whatever a failed earlier attempt of
the same batch left there, so a retried batch changes nothing.  The
current table is the latest change per key, read back with one
aggregation; :func:`compact` rewrites it as a plain table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_batch"


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending a batch's changes to the log at ``path``."""
    def write(changes: DataFrame, batch_id: int) -> None:
        (changes.withColumn(VERSION, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{path}/{VERSION}={batch_id}"))
    return write


def current(spark: SparkSession, path: str, keys: Sequence[str], batches: Iterable[int] | None = None) -> DataFrame:
    """The table: for each key, its row from the latest batch that changed it, of all batches or of ``batches``."""
    paths = [f"{path}/{VERSION}=*"] if batches is None else [f"{path}/{VERSION}={number}" for number in batches]
    log = spark.read.option("basePath", path).parquet(*paths)
    values = [c for c in log.columns if c not in (*keys, VERSION)]
    # Column by column, as Spark aggregates numbers and times by hashing but has to sort for structs.
    latest = log.groupBy(*keys).agg(F.max(VERSION), *[F.max_by(v, VERSION).alias(v) for v in values])
    return latest.select(*keys, *values)


def compact(spark: SparkSession, path: str, keys: Sequence[str], out: str) -> DataFrame:
    """Write the current table to ``out`` and return it read back."""
    current(spark, path, keys).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
