"""Text files as tables of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file, or of every file in a folder.

    Columns: source (the file), line.
    """
    return spark.read.text(path).select(F.input_file_name().alias("source"),
                                        F.col("value").alias("line"))
