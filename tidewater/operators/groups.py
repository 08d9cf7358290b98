"""Groups of rows within the sorted batches that a task reads."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[tuple[pd.DataFrame, list[int]]]:
    """Frames of whole groups, each with the positions where its groups begin and the last one ends.

    The batches are sorted by ``keys``.  A group may go on over many batches; of the others a task holds
    one batch at a time.
    """
    keys = list(keys)
    unfinished: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        columns = [batch[k].to_numpy() for k in keys]
        changed = np.zeros(len(batch) - 1, dtype=bool)
        for values in columns:
            changed |= values[1:] != values[:-1]
        edges = [0, *(np.flatnonzero(changed) + 1).tolist()]
        if unfinished:
            before = [unfinished[-1][k].to_numpy()[-1] for k in keys]
            if any(old != values[0] for old, values in zip(before, columns)):
                edges.insert(0, 0)
            if len(edges) > 1:
                first = pd.concat([*unfinished, batch.iloc[:edges[1]]], ignore_index=True)
                yield first, [0, len(first)]
                unfinished, edges = [], edges[1:]
        if len(edges) > 1:
            yield batch.iloc[edges[0]:edges[-1]], [e - edges[0] for e in edges]
        unfinished.append(batch.iloc[edges[-1]:])
    if unfinished:
        last = pd.concat(unfinished, ignore_index=True)
        yield last, [0, len(last)]
