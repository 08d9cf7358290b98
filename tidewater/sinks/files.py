"""Headerless CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "false",
    "nullValue": "",
    "nanValue": "NaN",
    # Keep white space inside values exactly as it is.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append (or overwrite) headerless CSV files in ``path``; null is an empty field."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a headerless CSV folder written by :func:`write_csv`."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def stream_csv(df: DataFrame, path: str, checkpoint: str):
    """Start a stream appending headerless CSV files to ``path`` (exactly once)."""
    writer = df.writeStream.format("csv").options(**CSV_OPTIONS)
    return writer.option("checkpointLocation", checkpoint).outputMode("append").start(path)
