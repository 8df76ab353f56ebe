"""Words and fingerprints of many texts at once, as numpy arrays.

The text operators run inside ``mapInArrow``. They view the UTF-8 bytes of an
Arrow column directly and work on blocks of a quarter megabyte, so that memory
is bounded by the block (or by one text, if that is longer).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of consecutive rows; null texts count as empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, index, payload = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(index, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(payload, np.uint8) if payload is not None else np.empty(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def byte_classes(*groups: bytes, rest: int = 0) -> np.ndarray:
    """Class of every byte: 1 for the first group, 2 for the second, ..., ``rest`` for all others."""
    classes = np.full(256, rest, np.uint8)
    for number, group in enumerate(groups, 1):
        classes[list(group)] = number
    return classes


#: ASCII white space separates words; every other byte belongs to one.
SPACED = 1 - byte_classes(b" \t\n\v\f\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def runs(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, rows)`` of the longest runs of one class other than 0, each within one text."""
    kinds = classes[data]
    edge = np.ones(len(kinds) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=edge[1:-1]) if len(kinds) else None
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    kept = kinds[starts] > 0
    starts, ends = starts[kept], ends[kept]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(size, BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; equal spans hash alike wherever they stand."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] ^ (ends - starts).astype(np.uint64) * _MIX1)


def shingles(words: np.ndarray, rows: np.ndarray, size: int, whole_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, rows)`` of every run of ``size`` words, in text order.

    With ``whole_short`` a text of fewer words gives one shingle of all its words.
    """
    def join(first: np.ndarray, count: int) -> np.ndarray:
        out = np.full(len(first), count, np.uint64)
        for step in range(count):
            out = mix(out * BASE + words[first + step])
        return out

    if not len(words):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    last = len(words) - size + 1
    first = np.flatnonzero(rows[: max(last, 0)] == rows[size - 1 :]) if last > 0 else np.empty(0, np.int64)
    hashes, owners = [join(first, size)], [rows[first]]
    if whole_short and size > 1:
        begin = np.flatnonzero(np.diff(rows, prepend=-1))
        length = np.diff(begin, append=len(rows))
        for count in range(1, size):
            some = begin[length == count]
            hashes.append(join(some, count))
            owners.append(rows[some])
    return np.concatenate(hashes), np.concatenate(owners)


def distinct_in_rows(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each row, sorted by row, then hash."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Arrow lists over consecutive ``values``, ``counts[i]`` of them in list i."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
