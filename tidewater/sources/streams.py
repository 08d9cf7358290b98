"""Streaming sources: landing folders read incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_landing(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files arriving under ``path`` (a folder or a glob of folders).

    The schema is fixed up front, as a stream must not infer it; each
    micro-batch takes at most ``max_files_per_trigger`` new files.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_text_landing(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream lines of the text files arriving under ``path`` (column ``value``)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)
