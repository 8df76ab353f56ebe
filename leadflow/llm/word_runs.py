"""Find stretches of a text that repeat themselves, and cut them to one period.

A run is a stretch of words in which words ``period`` apart are equal, that no
neighbouring word extends, and that holds its smallest period ``least_periods``
times and ``least_words`` words at least.

Spark deals the texts out; a task handles a block of them at once:

1. The words of a run equal those one period later for at least
   ``least_periods - 1`` periods. So a grid with that spacing meets the run. Over
   all periods such a harmonic grid has about n log n places, which are compared
   as whole arrays.
2. Texts with a candidate get a run-length grammar by recompression: blocks of
   equal symbols become one symbol, then pairs of neighbours do, by turns, until
   one symbol is left. Equal stretches get equal symbols whatever surrounds them.
3. The grammar tells how far the equality around a candidate reaches, to the
   right and, from the grammar of the reversed text, to the left. Symbols are
   numbered by sorting, so the answers are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.blocks import SPACED, mix, runs, text_blocks

LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Grid places looked at together; bounds the memory of very long texts.
PLACES = 1 << 21


def _numbered(codes: np.ndarray) -> np.ndarray:
    """Small numbers in place of codes; equal codes get equal numbers."""
    return np.unique(codes, return_inverse=True)[1].astype(np.int64)


class Grammar:
    """Levels of a run-length grammar; the last symbol of the sequence must be unique.

    A level is ``(symbols, first, parent, blocks)``: ``first`` says where the
    symbols of the next level begin, ``parent`` which of them holds each symbol.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels, seed = [], 0
        while len(symbols) > 1:
            starts = np.ones(len(symbols), bool)
            np.not_equal(symbols[1:], symbols[:-1], out=starts[1:])
            blocks = not starts.all()
            if not blocks:
                # A symbol's side depends on nothing but the symbol, so equal stretches are paired alike.
                seed += 1
                right = (mix(symbols.view(np.uint64) + np.uint64(seed << 40)) & np.uint64(1)).astype(bool)
                starts[1:] = ~right[1:] | right[:-1]
                if starts.all():
                    continue
            first = np.append(np.flatnonzero(starts), len(symbols))
            size, head = np.diff(first), symbols[first[:-1]]
            tail = size if blocks else np.where(size == 2, symbols[first[1:] - 1] + 1, 0)
            self.levels.append((symbols, first, np.cumsum(starts) - 1, blocks))
            symbols = _numbered(head * (tail.max() + 1) + tail)

    @staticmethod
    def _left(level: tuple, at: np.ndarray) -> np.ndarray:
        """How many symbols the block around ``at`` still has."""
        _, first, parent, _ = level
        return first[parent[at] + 1] - at

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many symbols from ``a`` on equal those from ``b`` on."""
        begin, a, b = a, a.copy(), b.copy()
        differ = np.full(len(a), len(self.levels))
        for height, level in enumerate(self.levels):
            symbols, first, parent, blocks = level
            live = np.flatnonzero(differ == len(self.levels))
            x, y = a[live], b[live]
            same = symbols[x] == symbols[y]
            if blocks:
                left, right = self._left(level, x), self._left(level, y)
                step, done = np.minimum(left, right) * same, ~same | (left != right)
            else:
                inside = (first[parent[x]] != x) | (first[parent[y]] != y)
                step, done = inside & same, inside & ~same
            x, y = x + step, y + step
            differ[live[done]] = height
            a[live], b[live] = np.where(done, x, parent[x]), np.where(done, y, parent[y])
        for height in range(len(self.levels) - 1, -1, -1):
            level = self.levels[height]
            symbols, first, _, blocks = level
            live = np.flatnonzero(differ > height)
            x, y = first[a[live]], first[b[live]]
            same = symbols[x] == symbols[y]
            step = np.minimum(self._left(level, x), self._left(level, y)) * same if blocks else same
            a[live], b[live] = x + step, y + step
        return a - begin


def _candidates(words: np.ndarray, begin: np.ndarray, count: np.ndarray, periods: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(place, period)`` on the grid where three neighbouring words equal those one period later."""
    most = count // periods
    owner = np.repeat(np.arange(len(count)), most)
    period = np.arange(len(owner)) - np.repeat(np.cumsum(most) - most, most) + 1
    places = -(-(count[owner] - period) // ((periods - 1) * period))
    total = np.cumsum(places)
    low = 0
    while low < len(owner):
        high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + PLACES, "right")))
        many, step = places[low:high], period[low:high]
        number = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        step = np.repeat(step, many)
        place = np.repeat(begin[owner[low:high]], many) + number * (periods - 1) * step
        equal = words[place] == words[place + step]
        place, step = place[equal], step[equal]
        near = [words[place + k] == words[np.minimum(place + k + step, len(words) - 1)] for k in (-2, -1, 1, 2)]
        kept = near[0] & near[1] | near[1] & near[2] | near[2] & near[3]
        yield place[kept], step[kept]
        low = high


def word_runs(words: np.ndarray, rows: np.ndarray, many: int, periods: int, least: int) -> np.ndarray:
    """``(row, start, length, period)`` of every run in ``many`` texts, sorted; ``rows`` says whose each word is."""
    count = np.bincount(rows, minlength=many)
    begin = np.cumsum(count) - count + np.arange(many) + 2
    # Two unique symbols lead, one ends each text and two close the sequence: no stretch passes them.
    symbols = np.arange(len(words) + many + 4) + (int(words.max()) + 1 if len(words) else 0)
    symbols[np.arange(len(words)) + rows + 2] = words
    found = []
    for place, period in _candidates(symbols, begin, np.where(count >= least, count, 0), periods):
        if not len(place):
            continue
        owner = np.searchsorted(begin, place, "right") - 1
        used = np.zeros(many, bool)
        used[owner] = True
        taken = np.ones(len(symbols), bool)
        taken[2:-2] = np.repeat(used, count + 1)
        part = _numbered(symbols[taken])
        at = (np.cumsum(taken) - 1)[place]
        right = Grammar(part).common(at, at + period)
        end = len(part) - 1
        left = Grammar(part[::-1].copy()).common(end - (at - 1), end - (at + period - 1))
        length = left + period + right
        long = length >= np.maximum(least, periods * period)
        found.append(np.stack([owner, place - left - begin[owner], length, period], 1)[long])
    if not found:
        return np.empty((0, 4), np.int64)
    found = np.unique(np.concatenate(found), axis=0)
    # The same stretch with a multiple of its period is the same run; the smallest period comes first.
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :3] != found[:-1, :3]).any(1)
    found = found[new]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    wide = len(data) > np.iinfo(np.int32).max
    kind, index = (pa.large_string(), np.int64) if wide else (pa.string(), np.int32)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(index)), pa.py_buffer(data)])


def collapse_runs(docs: DataFrame, least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Per document ``doc_id``, its ``runs`` and ``text``, the words outside repetitions joined by single spaces.

    ``runs`` is an array of ``(start, length, period)`` in words, numbered from 0,
    by start, then period. Of every run only the first period stays in the text.
    Words are split at ASCII white space. Null, empty and blank texts have no
    runs and give an empty text. Every row counts for itself, so repeated rows
    come back repeated; other columns are ignored; an empty table gives an
    empty result. A very long text is handled whole by one task.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column(1)):
                starts, ends, rows = runs(data, offsets, SPACED)
                kept = SPACED[data] == 1
                letters = data[kept]
                words = _strings(letters, np.append(0, np.cumsum(ends - starts))).dictionary_encode().indices
                words = words.to_numpy(zero_copy_only=False).astype(np.int64)
                found = word_runs(words, rows, high - low, least_periods, least_words)
                count = np.bincount(rows, minlength=high - low)
                first = (np.cumsum(count) - count)[found[:, 0]] + found[:, 1]
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, first + found[:, 3], 1)
                np.add.at(depth, first + found[:, 2], -1)
                stay = np.cumsum(depth)[:-1] == 0
                edges = np.flatnonzero(np.diff(stay, prepend=True, append=True))
                for word, end in edges.reshape(-1, 2).tolist():
                    kept[starts[word] : ends[end - 1]] = False
                # A word that another one of its text follows is followed by white space.
                here = np.flatnonzero(stay)
                gaps = ends[here[:-1][rows[here[1:]] == rows[here[:-1]]]]
                data = data.copy()
                data[gaps], kept[gaps] = 32, True
                sizes = np.append(0, np.cumsum(kept))[offsets]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(found[:, 0], np.arange(high - low + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], ["start", "length", "period"]),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), lists, _strings(data[kept], sizes)], ["doc_id", "runs", "text"]
                )

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    )
