"""Byte-level BPE by a finite-state transducer, and decoding as a stream.

A merge list fixes which tokens may stand next to each other, and the encoding of a text is the
only row of tokens whose neighbours all agree.  The transducer reads a byte at a time and
keeps each point where a token may still be open.  Tokens on which all these points agree
are emitted, so the longest token bounds the lookahead.  States and transitions are made
when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.llm.bytes import worker_value
from tidewater.llm.tokens import WordEncoder

# How texts are cut before merging; merges never cross a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes read before tokens are emitted inside a piece; longer than any token.
LOOKAHEAD = 1024
# Transitions kept per worker process, about 100 MB with their states; beyond it the automaton starts anew.
MAX_TRANSITIONS = 250_000
# A transition is one number: the state that it leads to, then the token that ends there.
TOKEN_BITS = 20
# Ids decoded at once.
DECODED_IDS = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank on each line."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Transducer:
    """Encode byte strings by ``ranks``, which must come from a merge list.

    A state is a row of open points, each with the bytes read since and the token before it.
    A move reads a byte and names the token that ends there.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.prefixes = {token[:n] for token in ranks for n in range(1, len(token))}
        self._reset()

    def _reset(self) -> None:
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self.agreed: dict[int, bool] = {}
        self.states = [((b"", -1),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, int] = {}

    def merge(self, piece: bytes, below: float = float("inf")) -> list[bytes]:
        """Join the neighbours of lowest rank again and again, as long as the rank is under ``below``."""
        parts = [piece[k:k + 1] for k in range(len(piece))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get(parts[k] + parts[k + 1], below), k) for k in range(len(parts) - 1))
            if rank >= below:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """Parts that stand at one side (0 left, -1 right) while ``token`` is merged, and the rank that ends each."""
        key = (token, side)
        if key not in self.edges:
            parts = self.merge(token, self.ranks[token]) if len(token) > 1 else []
            inner = self._edge(parts[side], side) if parts else []
            self.edges[key] = [*inner[:-1], *[(part, self.ranks[token]) for part, _ in inner[-1:]], (token, float("inf"))]
        return self.edges[key]

    def _agree(self, left: int, right: int) -> bool:
        """Whether no merge across the border comes before those inside both tokens; -1 is the start."""
        pair = left << TOKEN_BITS | right
        if pair not in self.agreed:
            a = self._edge(self.tokens[left], -1) if left >= 0 else [(b"", float("inf"))]
            b = self._edge(self.tokens[right], 0)
            i = j = 0
            apart = left < 0
            while not apart:
                (x, x_ends), (y, y_ends) = a[i], b[j]
                across = self.ranks.get(x + y)
                if across is not None and across < x_ends and across <= y_ends:
                    break
                apart = i == len(a) - 1 and j == len(b) - 1
                i, j = (i + 1, j) if x_ends <= y_ends else (i, j + 1)
            self.agreed[pair] = apart
        return self.agreed[pair]

    def _move(self, state: int, byte: int) -> int:
        points, here = [], -1
        for read, before in self.states[state]:
            read += bytes((byte,))
            token = self.ranks.get(read)
            if here < 0 and token is not None and self._agree(before, token):
                here = token
            if read in self.prefixes:
                points.append((read, before))
        if here < 0:
            raise ValueError("the ranks are not those of a merge list")
        following = (*points, (b"", here))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        move = self.moves[state << 8 | byte] = number << TOKEN_BITS | here
        return move

    def _path(self, ends: list[int], at: int) -> list[int]:
        """Tokens up to byte ``at``, found backwards from the token that ends there."""
        out = []
        while at > 0:
            out.append(ends[at - 1])
            at -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Tokens of one piece of the split pattern; a piece that is a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.moves) > MAX_TRANSITIONS:
            self._reset()
        out: list[int] = []
        ends: list[int] = []
        state, moves, token_bits, token = 0, self.moves, TOKEN_BITS, (1 << TOKEN_BITS) - 1
        for byte in piece:
            move = moves.get(state << 8 | byte) or self._move(state, byte)
            state = move >> token_bits
            ends.append(move & token)
            if len(ends) >= LOOKAHEAD:
                # what all open points have in common cannot change any more
                paths = [self._path(ends, len(ends) - len(read)) for read, _ in self.states[state]]
                n = 0
                while all(len(p) > n and p[n] == paths[0][n] for p in paths):
                    n += 1
                out += paths[0][:n]
                ends = ends[sum(len(self.tokens[t]) for t in paths[0][:n]):]
        return out + self._path(ends, len(ends))


def text_encoder(ranks: dict[bytes, int]) -> WordEncoder:
    """Encoder of this worker process for ``ranks``; each match of the split pattern is encoded alone."""
    def make() -> WordEncoder:
        import regex

        pieces, transducer = regex.compile(SPLIT_PATTERN).findall, Transducer(ranks)
        return WordEncoder(lambda text: [i for piece in pieces(text) for i in transducer.encode(piece.encode())])

    return worker_value(f"transducer_{len(ranks)}_{hash(frozenset(list(ranks.items())[-100:]))}", make)


def decode_stream(ids: Iterable[np.ndarray], tokens: list[bytes]) -> Iterator[str]:
    """Text of a stream of id arrays, as far as its characters are complete.

    The decoder keeps the state of a character whose bytes are spread over several tokens.
    Bytes that are no UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for part in ids:
        text = decoder.decode(b"".join(map(tokens.__getitem__, part.tolist())))
        if text:
            yield text
    rest = decoder.decode(b"", final=True)
    if rest:
        yield rest


def _encoded(texts: pa.Array, ranks: dict[bytes, int]) -> Iterator[memoryview]:
    """Ids of each text as little-endian unsigned 32-bit integers."""
    for ids, bounds in text_encoder(ranks).batches(texts):
        data = memoryview(ids.astype("<u4").tobytes())
        yield from (data[4 * a:4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))


def _decoded(rows: Iterable[bytes | memoryview], ranks: dict[bytes, int], chunk: int) -> Iterator[str]:
    """Text of each row of ids."""
    tokens = worker_value(f"tokens_{len(ranks)}", lambda: _by_rank(ranks))
    for row in rows:
        row = np.frombuffer(row, "<u4")
        yield "".join(decode_stream((row[k:k + chunk] for k in range(0, len(row), chunk)), tokens))


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
    @F.arrow_udf("binary")
    def to_ids(texts: pa.Array) -> pa.Array:
        return pa.array(list(_encoded(texts, ranks)), pa.binary())

    return to_ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks: dict[bytes, int], chunk: int = DECODED_IDS) -> Column:
    """Text of ids as written by ``encode``, decoded in chunks; null becomes an empty text."""
    @F.arrow_udf("string")
    def to_text(rows: pa.Array) -> pa.Array:
        return pa.array(list(_decoded((row.as_py() or b"" for row in rows), ranks, chunk)), pa.string())

    return to_text(F.coalesce(ids, F.lit(b"")))


def encode_and_decode(text: Column, ranks: dict[bytes, int], chunk: int = DECODED_IDS) -> Column:
    """What ``encode`` and then ``decode`` give, as a struct of ids and text.

    Both run in one Python worker, where two columns would take a worker each with tables of its own.
    """
    @F.arrow_udf("struct<ids:binary,text:string>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        ids = pa.array(list(_encoded(texts, ranks)), pa.binary())
        back = pa.array(list(_decoded((row.as_buffer() for row in ids), ranks, chunk)), pa.string())
        return pa.StructArray.from_arrays([ids, back], ["ids", "text"])

    return there_and_back(F.coalesce(text, F.lit("")))


def _by_rank(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens
