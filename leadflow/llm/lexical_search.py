"""Rank documents for short texts by the words they share, with the NRA algorithm.

The score of a document sums an impact for each of the item's terms it holds.
The impact grows with the term's occurrences in the document and its rarity in
the corpus, and shrinks with the document's length.

1. One pass counts documents, terms and how many documents hold each term.
2. Each task builds impact-sorted posting lists of its own documents, a bounded
   number of postings at a time. It reads the lists of an item in step, best
   impacts first and never by document ("no random access"). What was read of
   a document bounds its score from below; the next impact of the lists it was
   not seen in bounds it from above. Reading ends when every document that may
   reach the last place has its exact score, so ties are settled too.
3. Spark merges the best documents of all tasks, first within lots, so that no
   task gets all rows of an item.

Only the terms of the items are sent to tasks. Items are taken in blocks, so the
size of what is sent has a bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.blocks import LOWER, byte_classes, distinct_in_rows, runs, span_hashes, text_blocks

TOP = 50
ITEM_BLOCK = 4096
#: Postings that a task sorts at once, and lots that an item's best documents are merged in.
POSTINGS, LOTS = 1 << 22, 256
#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
TERMS = byte_classes(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, hashes, rows)``: the terms of each text of a block, in text order."""
    for low, high, data, offsets in text_blocks(column):
        data = LOWER[data]
        starts, ends, rows = runs(data, offsets, TERMS)
        yield low, high, span_hashes(data, starts, ends), rows


def _frequencies(known: np.ndarray, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(term, row, occurrences)`` of the known terms; a term is its place in ``known``."""
    term = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    here = known[term] == hashes
    pairs, seen = np.unique(rows[here] * len(known) + term[here], return_counts=True)
    return pairs % len(known), pairs // len(known), seen


def corpus_counts(docs: DataFrame, known: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold each known term."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sent.value) + 2, np.int64)
        for batch in batches:
            for _, _, hashes, rows in _terms(batch.column(0)):
                term, _, _ = _frequencies(sent.value, hashes, rows)
                total[:-2] += np.bincount(term, minlength=len(sent.value))
                total[-2:] += len(np.unique(rows)), len(rows)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "seen"])

    total = np.zeros(len(known) + 2, np.int64)
    # One row per known term at most.
    found = docs.select("text").mapInArrow(count, "place long, seen long").groupBy("place").agg(F.sum("seen").alias("seen")).toArrow()
    total[found["place"].to_numpy()] = found["seen"].to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


def best_in_lists(
    docs: np.ndarray, impacts: np.ndarray, begin: np.ndarray, end: np.ndarray, many: int, top: int, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """``(documents, scores)``: all documents that score as much as place ``top``, and ``least`` at least.

    List i holds ``docs[begin[i]:end[i]]`` (numbers below ``many``) in descending order of ``impacts``.
    """
    lower, seen = np.zeros(many, np.int64), np.zeros((len(begin), many), bool)
    at, step = begin.copy(), 2 * top
    while True:
        for number in np.flatnonzero(at < end).tolist():
            part = slice(at[number], min(at[number] + step, end[number]))
            lower[docs[part]] += impacts[part]
            seen[number, docs[part]] = True
            at[number] = part.stop
        ahead = np.where(at < end, impacts[np.minimum(at, len(impacts) - 1)], 0)
        unread = ahead.sum()
        place = max(least, int(np.partition(lower, many - top)[many - top]) if many >= top else 0)
        # A document not seen at all scores ``unread`` at most.
        if unread < place or not unread:
            near = np.flatnonzero(lower + unread >= place)
            upper = lower[near] + unread - ahead @ seen[:, near]
            near, upper = near[upper >= place], upper[upper >= place]
            if (upper == lower[near]).all():
                return near, lower[near]
        step *= 2


class _Best:
    """The best documents of every item among those that one task has read."""

    def __init__(self, items: list[np.ndarray], top: int) -> None:
        self.items, self.top = items, top
        self.ids = [np.empty(0, np.int64)] * len(items)
        self.scores = [np.empty(0, np.int64)] * len(items)

    def read(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        order = np.lexsort((-impacts, terms))
        docs, terms, impacts = docs[order], terms[order], impacts[order]
        for number, wanted in enumerate(self.items):
            begin, end = (np.searchsorted(terms, wanted, side) for side in ("left", "right"))
            held = begin < end
            if not held.any():
                continue
            scores = self.scores[number]
            least = int(scores[-1]) if len(scores) == self.top else 1
            near, found = best_in_lists(docs, impacts, begin[held], end[held], len(ids), self.top, least)
            near, found = np.append(self.ids[number], ids[near]), np.append(scores, found)
            order = np.lexsort((near, -found))[: self.top]
            self.ids[number], self.scores[number] = near[order], found[order]


def _search_block(docs: DataFrame, items: dict[int, np.ndarray], top: int) -> DataFrame:
    """``item_id, doc_id, score``: for each item the best documents of every task."""
    context = docs.sparkSession.sparkContext
    known = np.unique(np.concatenate([np.empty(0, np.uint64), *items.values()]))
    names = ["item_id", "doc_id", "score"]
    if not len(known):
        return docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    held, length, holding = corpus_counts(docs, known)
    weight = np.array([math.floor(1000 * math.log((2 * held + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    sent = context.broadcast((known, weight, list(items), [np.searchsorted(known, x) for x in items.values()]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weight, item_ids, wanted = sent.value
        best, waiting, postings = _Best(wanted, top), [], 0

        def read() -> None:
            sizes = np.array([len(part[0]) for part in waiting])
            rows = [part[1] + shift for part, shift in zip(waiting, (np.cumsum(sizes) - sizes).tolist(), strict=True)]
            ids, terms, impacts = (np.concatenate([part[i] for part in waiting]) for i in (0, 2, 3))
            best.read(ids, np.concatenate(rows), terms, impacts)

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for low, high, hashes, rows in _terms(batch.column(1)):
                measure = 50 + 50 * np.bincount(rows, minlength=high - low) * held // max(length, 1)
                term, row, seen = _frequencies(known, hashes, rows)
                impact = weight[term] * (1_000_000_000 * seen // (1000 * seen + 20 * measure[row]))
                waiting.append((ids[low:high], row, term, impact))
                postings += len(term)
                if postings >= POSTINGS:
                    read()
                    waiting, postings = [], 0
        if waiting:
            read()
        for item, ids, scores in zip(item_ids, best.ids, best.scores, strict=True):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], names)

    return docs.select("doc_id", "text").mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents of each item, all if fewer share a term with it.

    Needs ``doc_id`` (not null) and ``text`` of documents, ``item_id`` and
    ``text`` of items; other columns are ignored. Equal scores rank by
    ascending ``doc_id``. Null and empty texts have no terms: such documents are
    never found and such items find nothing. Rows of one ``item_id`` are one item
    with the terms of all of them; items without an id are left out. Empty
    tables give an empty result. Very long texts are read whole.
    """
    items = items.select("item_id", "text").where("item_id is not null")
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    found = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow()
        terms: dict[int, np.ndarray] = {}
        ids = block["item_id"].to_pylist()
        for low, high, hashes, rows in _terms(pa.concat_arrays(block["text"].chunks or [pa.array([], pa.string())])):
            hashes, rows = distinct_in_rows(hashes, rows)
            for row, own in enumerate(np.split(hashes, np.searchsorted(rows, np.arange(1, high - low)))):
                item = ids[low + row]
                terms[item] = np.union1d(terms.get(item, np.empty(0, np.uint64)), own)
        found.append(_search_block(docs, terms, top))
    lot = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(LOTS))).orderBy(F.desc("score"), "doc_id")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        reduce(DataFrame.union, found)
        .withColumn("rank", F.row_number().over(lot)).where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .select("item_id", "rank", "doc_id", "score")
    )


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return ranked_search(
        spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet")
    )
