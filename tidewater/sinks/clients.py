"""Per-partition writers for external stores.

A writer gets an iterator of rows of one partition and a client made by a
factory on the executor, so connections are opened once per task and
closed after its rows, and writes go out in batches.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Protocol

from pyspark.sql import DataFrame


class DocumentClient(Protocol):
    def bulk_index(self, index: str, docs: list[tuple[str, dict]]) -> None: ...
    def close(self) -> None: ...


class HashClient(Protocol):
    def hset_many(self, name: str, items: list[tuple[str, str]]) -> None: ...
    def close(self) -> None: ...


def _batches(rows: Iterable[Any], size: int) -> Iterator[list[Any]]:
    batch: list[Any] = []
    for row in rows:
        batch.append(row)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def index_documents(docs: DataFrame, index: str, client_factory: Callable[[], DocumentClient],
                    id_col: str = "_id", body_col: str = "_doc", flush_size: int = 500) -> None:
    """Send ``(id, JSON body)`` rows to a document index in bulk requests per task."""
    def write(rows: Iterator[Any]) -> None:
        client = client_factory()
        try:
            for batch in _batches(rows, flush_size):
                client.bulk_index(index, [(r[id_col], json.loads(r[body_col])) for r in batch])
        finally:
            client.close()

    docs.select(id_col, body_col).foreachPartition(write)


def write_hash(pairs: DataFrame, name: str, client_factory: Callable[[], HashClient],
               field_col: str = "field", value_col: str = "value", flush_size: int = 500) -> None:
    """Write ``(field, value)`` rows into hash ``name``, pipelined per task."""
    def write(rows: Iterator[Any]) -> None:
        client = client_factory()
        try:
            for batch in _batches(rows, flush_size):
                client.hset_many(name, [(r[field_col], r[value_col]) for r in batch])
        finally:
            client.close()

    pairs.select(field_col, value_col).foreachPartition(write)
