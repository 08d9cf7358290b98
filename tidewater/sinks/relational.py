"""Upserts into relational tables.

The changed rows are reduced to the last row per key in Spark, written in
bulk to a staging table, then merged into the target with one ``MERGE``
statement, so a retried batch leaves the table unchanged.  Connection
options come from the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                   order: str) -> DataFrame:
    """Last row per key by ``order`` (map-side partial, one shuffle)."""
    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def merge_into(store: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The store after upserting ``updates``: their rows replace stored ones by key."""
    keys = list(keys)
    kept = store.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*store.columns))


def merge_statement(target: str, staging: str, keys: Sequence[str], values: Sequence[str]) -> str:
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    update = ", ".join(f"{v} = s.{v}" for v in values)
    cols = ", ".join([*keys, *values])
    src = ", ".join(f"s.{c}" for c in [*keys, *values])
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {update} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({src})")


def upsert_jdbc(rows: DataFrame, url: str, target: str, keys: Sequence[str],
                values: Sequence[str], staging: str, execute: Callable[[str], object],
                properties: dict[str, str] | None = None) -> None:
    """Upsert ``rows`` into ``target``: bulk write to ``staging``, then one MERGE.

    ``rows`` must hold one row per key.  Spark's JDBC writer fills the
    staging table from the executors; ``execute`` runs the single MERGE
    statement on the database, for example a DB-API cursor's ``execute``.
    The staging table is overwritten, so a retried batch merges the same
    rows again and changes nothing.
    """
    rows.write.mode("overwrite").jdbc(url, staging, properties=dict(properties or {}))
    execute(merge_statement(target, staging, keys, values))
