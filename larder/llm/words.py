"""Word hashing over whole Arrow batches of texts, for code inside tasks.

A word is a run of bytes other than ASCII white space. All words of a block
of texts are hashed at once with numpy: a prefix sum of ``value[byte] *
base**position`` gives the polynomial hash of any slice, and the same trick
over word hashes gives the hash of any run of words. Texts are taken in
blocks of a few megabytes, so memory follows the block (or the longest single
text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_LETTER = np.ones(256, dtype=bool)
_NOT_LETTER[np.r_[65:91, 97:123, 128:256]] = False
_NOT_LETTER_OR_DIGIT = _NOT_LETTER.copy()
_NOT_LETTER_OR_DIGIT[48:58] = False
_FOLD = np.arange(256)
_FOLD[65:91] += 32  # A-Z to a-z

_random = np.random.Generator(np.random.PCG64(20240613))
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_RUN_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, at least ``n`` of each."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        have = _powers[base] = (tables[0], tables[1])
    return have


def _slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of every slice [start, end) of ``values``."""
    up, down = _power_tables(base, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


@dataclass
class Words:
    """The words of a block of texts, in order.

    first, last: rows of the batch that the block holds, last excluded.
    row: the text of each word, counted from ``first``; hash: its 64-bit hash;
    bounds: where each text's words begin, with the total at the end;
    beginnings: for each asked length in bytes, the words longer than that and
    the hashes of their first bytes.
    """

    first: int
    last: int
    row: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray
    beginnings: list[tuple[np.ndarray, np.ndarray]]

    def runs(self, length: int, which: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all runs of ``length`` words inside one text."""
        starts = np.arange(max(0, len(self.row) - length + 1))
        starts = starts[self.row[starts] == self.row[starts + length - 1]] if len(starts) else starts
        return starts, self.spans(starts, starts + length, which)

    def spans(self, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
        """Hash of the words [start, end) for each pair; ``which`` picks one of two independent hashes."""
        return mix(_slices(self.hash, starts, ends, _RUN_BASES[which]) + (ends - starts).astype(np.uint64))


def words_of(
    texts: pa.Array, fold_case: bool = False, block_bytes: int = BLOCK_BYTES, letters: bool = False, digits: bool = False, beginnings: tuple[int, ...] = ()
) -> Iterator[Words]:
    """Hash the words of ``texts`` block by block; null texts have no words.

    With ``letters``, words are runs of letters (A-Z, a-z and all characters
    beyond ASCII), with ``digits`` of letters and 0-9. ``beginnings`` asks for hashes of word beginnings too.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if n and buffers[2] else np.zeros(0, dtype=np.uint8)
    value = _BYTE_VALUE[_FOLD] if fold_case else _BYTE_VALUE
    gaps = _NOT_LETTER_OR_DIGIT if digits else _NOT_LETTER if letters else _SPACE
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        last = min(last, n)
        yield _block(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first, last, value, gaps, beginnings)
        first = last


def _block(data: np.ndarray, offsets: np.ndarray, first: int, last: int, value: np.ndarray, gaps: np.ndarray, beginnings: tuple[int, ...]) -> Words:
    inner = ~gaps[data]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inner[:-1]
    before[edges] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inner[1:]
    after[edges - 1] = False
    starts = np.flatnonzero(inner & ~before)
    ends = np.flatnonzero(inner & ~after) + 1
    row = np.searchsorted(offsets, starts, side="right") - 1
    values = value[data]
    hashes = mix(_slices(values, starts, ends, _BYTE_BASE) + (ends - starts).astype(np.uint64))
    begun = []
    for length in beginnings:
        longer = np.flatnonzero(ends - starts > length)
        begun.append((longer, mix(_slices(values, starts[longer], starts[longer] + length, _BYTE_BASE) + np.uint64(1000 + length))))
    bounds = np.searchsorted(row, np.arange(last - first + 1))
    return Words(first, last, row, hashes, bounds, begun)
