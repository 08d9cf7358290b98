"""Byte-level BPE of whole batches, cut where no token can reach across.

Two bytes that stand side by side in no token of the vocabulary always end up in different tokens.
Texts are cut at such pairs before white space, each distinct fragment is encoded once and alone, and the ids
are put together again.  All fragments of a batch are merged at the same time as arrays, so
nothing has to be remembered from one batch to the next.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.llm.bytes import slices, utf8, worker_value
from tidewater.llm.tokens import tokenizer_json

# How a text is cut before merging; merges never cross such a cut either.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text encoded at once; a longer text is taken whole.
BATCH_BYTES = 2 << 20

_SPACE = 32
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, _SPACE])
# Kinds of ASCII characters that the pattern keeps together: letters, digits, others; 0 is none of these.
_KIND = np.array([0 if b > 127 or _WHITE[b] else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)])
_NEVER = np.iinfo(np.int32).max


@dataclass
class Vocabulary:
    """Tables of a tokenizer; token ids fit in 31 bits."""

    tokens: list[bytes]
    special: dict[bytes, int]
    of_byte: np.ndarray  # the token of each single byte
    pairs: np.ndarray  # left id << 32 | right id of each merge, ascending
    ranks: np.ndarray
    merged: np.ndarray
    apart: np.ndarray  # [a, b] is true if no token holds byte b right after byte a

    def __post_init__(self) -> None:
        self.of_bytes = self.find(self.of_byte[:, None], self.of_byte)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of the merge of each two ids, or the number of merges if there is none."""
        pair = left.astype(np.int64) << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pair, found, len(self.pairs)).astype(np.int32)


def _bytes_by_character() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


def read_vocabulary(content: str) -> Vocabulary:
    """The tables of a byte-level BPE tokenizer file with ``content`` in the JSON format of the tokenizers library."""
    file = json.loads(content)
    to_byte = _bytes_by_character()
    as_bytes = lambda token: bytes(map(to_byte.__getitem__, token))
    special = {t["content"].encode(): t["id"] for t in file["added_tokens"]}
    ids = {as_bytes(token): i for token, i in file["model"]["vocab"].items() if token.encode() not in special}
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in [*ids.items(), *special.items()]:
        tokens[i] = token
    apart = np.ones((256, 256), bool)
    for token in ids:
        for a, b in zip(token, token[1:]):
            apart[a, b] = False
    merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
    sides = [(ids[as_bytes(a)], ids[as_bytes(b)]) for a, b in merges]
    pairs = np.array([a << 32 | b for a, b in sides], np.int64)
    merged = np.array([ids[tokens[a] + tokens[b]] for a, b in sides], np.int64)
    order = np.argsort(pairs)
    return Vocabulary(tokens, special, np.array([ids[bytes((b,))] for b in range(256)], np.int32), pairs[order],
                      order.astype(np.int32), merged[order].astype(np.int32), apart)


def _merge(data: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge within runs of bytes that start where ``first`` is true; ids, and the place of each one's first byte.

    Each step joins the pair of lowest rank of every run, wherever it stands in the run.
    """
    ranks = np.append(vocabulary.ranks, np.int32(_NEVER))
    symbols, out, at = vocabulary.of_byte[data], np.full(len(data), -1, np.int32), np.arange(len(data), dtype=np.int32)
    merge = np.full(len(data), len(ranks) - 1, np.int32)  # number of the merge of each symbol with the next one
    merge[:-1] = np.where(first[1:], merge[:-1], vocabulary.of_bytes[data[:-1], data[1:]])
    while len(symbols):
        rank = ranks[merge]
        starts = np.flatnonzero(first)
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
        done = lowest == _NEVER
        out[at[done]] = symbols[done]
        join = (rank == lowest) & ~done
        # in a row of overlapping matches every second one counts
        where = np.flatnonzero(join)
        new_row = np.diff(where, prepend=-2) > 1
        row = np.maximum.accumulate(np.where(new_row, where, 0))
        where = where[(where - row) % 2 == 0]
        symbols[where] = vocabulary.merged[merge[where]]
        keep = ~done
        keep[where + 1] = False
        new = (np.cumsum(keep) - 1)[where]
        symbols, first, at, merge = symbols[keep], first[keep], at[keep], merge[keep]
        new = np.concatenate([new, new[~first[new]] - 1])  # these have another neighbour now
        merge[new] = len(ranks) - 1
        new = new[new + 1 < len(first)]
        new = new[~first[new + 1]]
        merge[new] = vocabulary.find(symbols[new], symbols[new + 1])
    kept = np.flatnonzero(out >= 0)
    return out[kept], kept


class FragmentEncoder:
    """Encodes Arrow arrays of texts with ``vocabulary``.

    With ``special`` the strings of special tokens become these tokens, else they are ordinary text.
    """

    def __init__(self, vocabulary: Vocabulary, special: bool = True):
        import regex

        self.vocabulary, self.special = vocabulary, vocabulary.special if special else {}
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        # Pairs of bytes that tokens may hold, though the pattern may cut there.
        one_piece = ((_KIND[:, None] == _KIND) | (np.arange(256) == _SPACE)[:, None]) & (_KIND > 0)
        self.unsure = ~vocabulary.apart & ~one_piece
        self.any_special = re.compile(b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where fragments start.

        Before white space the split pattern cuts as it would in the whole text: what it takes together over
        such a cut is white space, whose tokens end at the cut anyway.
        """
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.vocabulary.apart[data[:-1], data[1:]] & _WHITE[data[1:]]
        if self.any_special:
            for found in self.any_special.finditer(data):
                if np.searchsorted(bounds, found.start(), side="right") == np.searchsorted(bounds, found.end(), side="left"):
                    cut[[found.start(), found.end()]] = True
        cut[bounds] = True
        return np.flatnonzero(cut[:-1])

    def _fragments(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``distinct`` fragments end to end, and their bounds."""
        _, offsets, buffer = distinct.buffers()
        offsets = np.frombuffer(offsets, np.int64)[distinct.offset:distinct.offset + len(distinct) + 1]
        data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]]
        starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
        first = np.ones(len(data), bool)
        first[1:] = self.vocabulary.apart[data[:-1], data[1:]]
        first[starts] = True
        unsure = np.zeros(len(data), bool)
        unsure[1:] = self.unsure[data[:-1], data[1:]]
        unsure[starts] = False
        alone = np.isin(ends - starts, [len(token) for token in self.special])
        specials = []
        for k in np.flatnonzero(np.logical_or.reduceat(unsure, starts) | alone).tolist():
            fragment, at = data[starts[k]:ends[k]].tobytes(), int(starts[k])
            if fragment in self.special:
                specials.append((k, self.special[fragment]))
                continue
            for piece in self.pieces(fragment.decode()):
                first[at] = True
                at += len(piece) if piece.isascii() else len(piece.encode())
        ids, places = _merge(data, first, self.vocabulary)
        for k, token in specials:
            inside = (places >= starts[k]) & (places < ends[k])
            inside[np.argmax(inside)] = False
            ids, places = ids[~inside], places[~inside]
            ids[np.searchsorted(places, starts[k])] = token
        return ids, np.searchsorted(places, np.append(starts, len(data)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` end to end, and the bounds of each text; a null text is empty."""
        data, bounds = utf8(texts)
        if not len(data):
            return np.zeros(0, np.int64), bounds
        starts = self._cuts(data, bounds)
        offsets = np.append(starts, len(data))
        fragments = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = fragments.dictionary_encode()
        ids, ends = self._fragments(coded.dictionary)
        index = coded.indices.to_numpy(zero_copy_only=False)
        counts = np.diff(ends)[index]
        after = np.concatenate([[0], np.cumsum(counts)])
        every = ids[np.repeat(ends[index] - after[:-1], counts) + np.arange(after[-1])]
        return every, after[np.searchsorted(starts, bounds)]

    def batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of ``texts`` as ``encode`` gives them, in several parts."""
        return map(self.encode, slices(texts, BATCH_BYTES))


def fragment_encoder(content: str, special: bool = True) -> FragmentEncoder:
    """Encoder of this worker process for the tokenizer file with ``content``."""
    return worker_value(f"fragments_{hash(content)}_{special}", lambda: FragmentEncoder(read_vocabulary(content), special))


def encode(text: Column, tokenizer: str, special: bool = True) -> Column:
    """Ids of each text as little-endian unsigned 32-bit integers, by the tokenizer file at path ``tokenizer``.

    A null or empty text has no ids.
    """
    content = tokenizer_json(tokenizer)

    @F.arrow_udf("binary")
    def to_ids(texts: pa.Array) -> pa.Array:
        rows = []
        for ids, bounds in fragment_encoder(content, special).batches(texts):
            data = ids.astype("<u4").tobytes()
            rows.append(pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(4 * bounds), pa.py_buffer(data)]).cast(pa.binary()))
        return pa.concat_arrays(rows) if rows else pa.array([], pa.binary())

    return to_ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, tokenizer: str) -> Column:
    """Text of ids as written by ``encode``; null becomes an empty text, bytes that are no UTF-8 become U+FFFD.

    Ids that the vocabulary lacks are left out.
    """
    content = tokenizer_json(tokenizer)

    def table() -> tuple[np.ndarray, np.ndarray]:
        tokens = read_vocabulary(content).tokens
        return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])

    @F.arrow_udf("string")
    def to_text(rows: pa.Array) -> pa.Array:
        letters, bounds = worker_value(f"letters_{hash(content)}", table)
        out = []
        for part in slices(rows, BATCH_BYTES):
            data, ends = utf8(part)
            found = data.view("<u4").astype(np.int64)
            known = found < len(bounds) - 1
            found = np.where(known, found, 0)
            sizes = np.where(known, bounds[found + 1] - bounds[found], 0)
            after = np.concatenate([[0], np.cumsum(sizes)])
            text = letters[np.repeat(bounds[found] - after[:-1], sizes) + np.arange(after[-1])]
            whole = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(after[ends // 4]), pa.py_buffer(text)])
            try:
                out.append(whole.cast(pa.string()))
            except pa.ArrowInvalid:
                out.append(pa.array([row.as_py().decode("utf-8", "replace") for row in whole], pa.string()))
        return pa.concat_arrays(out) if out else pa.array([], pa.string())

    return to_text(F.coalesce(ids, F.lit(b"")))
