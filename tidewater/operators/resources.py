"""User maps with per-task setup and teardown.

A resource (a client, a lookup, a compiled model) is opened once per task,
used for all of the task's Arrow batches, and closed when the task ends,
also when it fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame


def map_with_resource(df: DataFrame, open_resource: Callable[[], Any],
                      fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                      schema: str, close_resource: Callable[[Any], None] = lambda r: None) -> DataFrame:
    """Apply ``fn(resource, batch)`` to every batch of each task."""
    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            close_resource(resource)

    return df.mapInPandas(per_task, schema)


class SensorCatalog:
    """A per-task resource: the id pattern of well-formed sensor ids."""

    def __init__(self, pattern: str = r"th_[0-9]+"):
        self.pattern = pattern
        self.open = True

    def well_formed(self, ids: pd.Series) -> pd.Series:
        return ids.str.fullmatch(self.pattern, na=False).astype(bool)

    def close(self) -> None:
        self.open = False


def fahrenheit_with_id_check(catalog: SensorCatalog, batch: pd.DataFrame) -> pd.DataFrame:
    """Readings in degrees Fahrenheit with a flag for well-formed ids."""
    return pd.DataFrame({"seq": batch["seq"], "id": batch["id"],
                         "tmp_f": batch["tmp"] * 9.0 / 5.0 + 32.0,
                         "id_ok": catalog.well_formed(batch["id"])})
