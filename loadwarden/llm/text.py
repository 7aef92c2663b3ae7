"""Words, lines and rolling hashes of whole Arrow text columns, computed on byte arrays.

A text column arrives in Arrow batches.  :func:`text_blocks` cuts a batch into
blocks of whole texts of about ``BLOCK_BYTES``, so that working memory follows
the block (or the longest single text) and not the batch.  Within a block every
step is an array operation over all its bytes or words at once.

Nulls count as empty texts.  Hashes are 64 bits wide and depend only on the
hashed bytes, so tasks and reruns agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def byte_table(*members) -> np.ndarray:
    """A 256-entry boolean table; each member is a byte or an inclusive (low, high) range."""
    table = np.zeros(256, dtype=bool)
    for m in members:
        low, high = m if isinstance(m, tuple) else (m, m)
        table[low : high + 1] = True
    return table


SPACES = byte_table(0x20, (0x09, 0x0D))
NOT_SPACE = ~SPACES
# ASCII letters and digits, and every byte of a character beyond ASCII.
WORD_BYTES = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
CONTINUATION = byte_table((0x80, 0xBF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_CODES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    up = np.ones(1, dtype=U64)
    down = np.ones(1, dtype=U64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), BLOCK_BYTES + 1)
            inverse = pow(_BASE, -1, 2**64)
            for name, base in (("up", _BASE), ("down", inverse)):
                steps = np.full(size, base, dtype=U64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))


class Block:
    """Whole texts side by side: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds
        self._prefix: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Block:
        """The same texts with ASCII capitals as small letters."""
        return Block(LOWER[self.data], self.bounds)

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of bytes of one kind, never across texts.

        ``member`` gives the kind of every byte value; kind 0 (false) is in no run.
        Returns starts and ends of the runs, and ``first``: the runs of text
        ``i`` are those numbered ``first[i]`` to ``first[i + 1]``.
        """
        kind = member[self.data]
        inside = kind != 0
        opens, closes = inside.copy(), inside.copy()
        changes = kind[1:] != kind[:-1]
        opens[1:] &= changes
        closes[:-1] &= changes
        heads = self.bounds[:-1][self.bounds[:-1] < self.bounds[1:]]
        tails = self.bounds[1:][self.bounds[:-1] < self.bounds[1:]] - 1
        opens[heads] = inside[heads]
        closes[tails] = inside[tails]
        starts = np.flatnonzero(opens)
        return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, self.bounds)

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span, in constant time per span."""
        if self._prefix is None:
            n = len(self.data)
            _Powers.reach(n + 1)
            self._prefix = np.zeros(n + 1, dtype=U64)
            np.cumsum(_CODES[self.data] * _Powers.up[:n], out=self._prefix[1:])
        raw = (self._prefix[ends] - self._prefix[starts]) * _Powers.down[starts]
        return mix(raw + (ends - starts).astype(U64))

    def count_per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of set bytes of ``flags`` in each text."""
        total = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def owners(first: np.ndarray) -> np.ndarray:
    """The text number of every run, from ``first`` as returned by :meth:`Block.runs`."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def ngram_hash(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` consecutive words within a text, and the index of their first words."""
    at = np.arange(max(0, len(words) - n + 1))
    if n > 1 and len(at):
        last = np.repeat(first[1:], np.diff(first))  # past the end of the word's text
        at = at[at + n <= last[: len(at)]]
    value = words[at]
    for k in range(1, n):
        value = mix(value * U64(_BASE) + words[at + k])
    return value, at


def sequence_hash(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:stop]``, in constant time per run."""
    n = len(values)
    _Powers.reach(n + 1)
    prefix = np.zeros(n + 1, dtype=U64)
    np.cumsum(mix(values) * _Powers.up[:n], out=prefix[1:])
    return mix((prefix[stops] - prefix[starts]) * _Powers.down[starts] + (stops - starts).astype(U64))


def sums_per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one for each run) in each text; 0 where a text has none."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def distinct_pairs(text: np.ndarray, value: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, value) pairs in order, for values under ``2**bits``."""
    key = np.sort((text.astype(U64) << U64(bits)) | value.astype(U64))
    if len(key):
        key = key[np.concatenate(([True], key[1:] != key[:-1]))]
    return (key >> U64(bits)).astype(np.int64), (key & U64((1 << bits) - 1)).astype(np.int64)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and does an equal one stand before it?"""
    many, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    if len(keys) > 1:
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        later[order[1:]] = same
        many[order[1:]] |= same
        many[order[:-1]] |= same
    return many, later


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string column in order, as blocks; nulls as empty texts."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at, n = 0, len(column)
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1
        to = min(n, max(to, at + 1))
        yield Block(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def struct_of(columns: dict[str, pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
