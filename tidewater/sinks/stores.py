"""Stores that jobs deliver to: a topic, a document index or a hash.

A store takes batches of records and shows its content.  The default keeps them as a log in a
folder that all executors share; a deployment passes an object with the same two methods that
talks to its broker, index or server, for instance through ``sinks.clients``.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_work_dir
from tidewater.streaming import upserts


class Store(Protocol):
    def write(self, records: DataFrame, batch_id: int) -> None: ...
    def content(self) -> DataFrame: ...


class FolderStore:
    """Records under a folder, one per ``keys``: the latest batch that wrote a key wins.

    Writing a batch again replaces what it wrote before, so a retry changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.spark, self.folder, self.keys = spark, folder, list(keys)

    def write(self, records: DataFrame, batch_id: int) -> None:
        upserts.batch_writer(self.folder)(records, batch_id)

    def content(self) -> DataFrame:
        return upserts.current(self.spark, self.folder, self.keys)


def deliver(records: DataFrame, keys: Sequence[str], name: str, store: Store | None = None, batch_id: int | None = None) -> DataFrame:
    """Write ``records`` to ``store``, by default a new folder for ``name``, and return its content.

    Without a ``batch_id`` the records are a batch of their own, later than all before it, so that a store keeps what
    earlier runs wrote.  A run that may be tried again gives its number.
    """
    store = store or FolderStore(records.sparkSession, f"{new_work_dir(records.sparkSession, name)}/{name}", keys)
    store.write(records, time.time_ns() if batch_id is None else batch_id)
    return store.content()
