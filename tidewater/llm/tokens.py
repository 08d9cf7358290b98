"""Token ids of whole texts: every distinct word of a batch is encoded once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewater.llm.bytes import slices

# Words kept per worker process, about 50 MB; beyond it the cache starts anew.
CACHED_WORDS = 200_000
LONGEST_CACHED = 64
BATCH_BYTES = 2 << 20


class WordEncoder(dict):
    """Ids of words that follow a space, as little-endian 32-bit numbers, by ``encode``.

    ``encode`` is a byte-level tokenizer that gives a space to the word after it and never
    joins words over a space, so a text may be cut before every single space.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.whole(" " + word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.encode(text)).tobytes()

    def batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of ``texts`` end to end with the bounds of each text, in several parts; null is empty."""
        for part in slices(texts, BATCH_BYTES):
            yield self._batch(part.fill_null("").cast(pa.large_string()))

    def _batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.split_pattern(texts, " ")
        starts = split.offsets.to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        starts -= starts[0]
        index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # White space beside the space that parts two words belongs with it: such texts are encoded whole.
        odd = np.array([not w or w[0].isspace() or w[-1].isspace() for w in words], bool)[index]
        inner = odd.copy()
        inner[starts[:-1]] = False
        alone = np.diff(starts) == 1
        lead = index[starts[:-1]]
        ends_in_space = np.array([w[-1:].isspace() for w in words], bool)[lead] & ~alone
        whole = (np.add.reduceat(inner, starts[:-1], dtype=np.int64) > 0) | ends_in_space
        used = np.ones(len(index), bool)
        used[np.repeat(whole, np.diff(starts))] = False
        used[starts[:-1]] = False
        needed = np.zeros(len(words), bool)
        needed[index[used]] = True
        pieces = [self[w] if n else b"" for w, n in zip(words, needed.tolist())]
        # the start of each text, or all of it, has an entry of its own
        for row, (everything, at) in enumerate(zip(whole.tolist(), lead.tolist())):
            pieces.append(self.whole(texts[row].as_py() if everything else words[at]))
        index[~used] = -1
        index[starts[:-1]] = len(words) + np.arange(len(texts))
        index = np.append(index, -1)
        lengths = np.array([len(p) // 4 for p in pieces] + [0], np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        counts = lengths[index]
        ends = np.cumsum(counts)
        flat = np.frombuffer(b"".join(pieces), np.uint32)
        ids = flat[np.repeat(offsets[index] - ends + counts, counts) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[starts]


def tokenizer_json(path: str) -> str:
    """A tokenizer file's content, read once where the job starts and sent to the workers."""
    return Path(path).read_text(encoding="utf-8")
