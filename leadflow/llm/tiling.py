"""Benchmark decontamination by greedy string tiling.

A document that holds most of a benchmark item spoils evaluation, also when
the item's parts stand in another order. Tiles are the longest common runs of
words that do not overlap, taken greedily; the share of the item's words
under tiles decides.

1. Seeds: runs of ``size`` words, hashed. A bitmap of the benchmark's seeds
   drops other seeds of the documents where they are read; a join on the seed
   finds the documents and items that share some.
2. Pairs whose shared seeds could not cover enough of the item are dropped.
3. Tiling runs for the remaining pairs on whole texts, all items of a document
   at once.

Words are runs of letters and digits in lower case; punctuation and line
breaks do not matter.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.blocks import byte_classes, distinct_in_rows, runs, shingles, span_hashes, text_blocks
from leadflow.llm.marks import hits, marked
from leadflow.sources.store import new_location, write_parquet

#: Bytes of words: ASCII letters and digits, and all bytes of other characters.
WORDY = 1 - byte_classes(bytes(x for x in range(128) if not chr(x).isalnum()))


def _words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, word hashes, rows)`` by block."""
    for low, high, data, offsets in text_blocks(column):
        starts, ends, rows = runs(data, offsets, WORDY)
        yield low, high, span_hashes(data, starts, ends), rows


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: ``(place in item, place in text, words)``, longest first.

    Common runs grow from shared hashes of ``least`` words (Karp-Rabin). The
    longest run is marked; what overlaps marked words is cut back to its free
    parts and waits for its turn.
    """
    grams = [shingles(x, np.zeros(len(x), np.int64), least, whole_short=False)[0] for x in (item, text)]
    order = np.argsort(grams[1], kind="stable")
    low, high = (np.searchsorted(grams[1][order], grams[0], side) for side in ("left", "right"))
    count = high - low
    at_item = np.repeat(np.arange(len(count)), count)
    at_text = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    # Seeds that follow each other on one diagonal make one run.
    line = np.lexsort((at_item, at_text - at_item))
    at_item, at_text = at_item[line], at_text[line]
    new = np.ones(len(line), bool)
    new[1:] = (np.diff(at_item) != 1) | (np.diff(at_text) != 1)
    begin = np.flatnonzero(new)
    length = np.diff(begin, append=len(line)) + least - 1
    waiting = [(-int(n), int(p), int(t)) for n, p, t in zip(length, at_item[begin], at_text[begin], strict=True)]
    heapq.heapify(waiting)
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    found = []
    while waiting:
        n, p, t = heapq.heappop(waiting)
        free = free_item[p : p - n] & free_text[t : t - n]
        if free.all():
            free_item[p : p - n] = free_text[t : t - n] = False
            found.append((p, t, -n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[0], free.view(np.int8), [0]])))
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= least:
                heapq.heappush(waiting, (start - end, p + start, t + start))
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, n_words, n_covered, n_tiles``: documents with at least ``percent`` of an item's words under tiles.

    Tiles have ``size`` words or more; an item of fewer words is one tile and must
    stand in the text whole. Null and empty texts and items hold nothing. Equal
    items and repeated documents are reported each. Very long texts are read whole.
    """
    spark = docs.sparkSession
    folder = new_location(spark, "contamination")
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    items = benchmark.select("item_id", F.lower("text").alias("item")).dropna()

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for low, high, words, rows in _words(batch.column(1)):
                seeds, owners = shingles(words, rows, size)
                total = np.bincount(rows, minlength=high - low)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds.view(np.int64)), pa.array(ids[low + owners]), pa.array(total[owners])],
                    ["seed", "item_id", "n_words"],
                )

    seeds = write_parquet(items.mapInArrow(item_seeds, "seed long, item_id long, n_words long"), f"{folder}/seeds")
    known = marked(seeds, F.col("seed"))
    # Seeds have fewer words only where an item has.
    sizes = [size, *(row.n_words for row in seeds.where(F.col("n_words") < size).select("n_words").distinct().collect())]

    def doc_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for low, _, words, rows in _words(batch.column(1)):
                found, owners = map(np.concatenate, zip(*(shingles(words, rows, n, whole_short=False) for n in sizes), strict=True))
                kept = hits(known.value, found)
                found, owners = distinct_in_rows(found[kept], owners[kept])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ids[low + owners])], ["seed", "doc_id"])

    pairs = (
        lowered.mapInArrow(doc_seeds, "seed long, doc_id long").join(seeds, "seed")
        .groupBy("doc_id", "item_id", "n_words").agg(F.count("*").alias("shared"))
        .where(F.col("shared") * size * 100 >= F.col("n_words") * percent)
    )
    pairs = write_parquet(pairs.select("doc_id", "item_id"), f"{folder}/pairs")
    wanted = marked(pairs, F.xxhash64("doc_id"))

    def only_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).filter(pa.array(hits(wanted.value, batch.column(2).to_numpy())))

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text = np.concatenate([words for _, _, words, _ in _words(batch.column(1).slice(row, 1))])
                found = batch.column(2)[row].values
                out = []
                for low, high, words, rows in _words(found.field("item")):
                    for number in range(high - low):
                        item = words[rows == number]
                        marks = tiles(item, text, min(size, len(item)))
                        covered = sum(n for _, _, n in marks)
                        if covered * 100 >= len(item) * percent:
                            out.append((batch.column(0)[row].as_py(), found.field("item_id")[low + number].as_py(), len(item), covered, len(marks)))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.int64()) for x in zip(*out, strict=True)],
                        ["doc_id", "item_id", "n_words", "n_covered", "n_tiles"],
                    )

    by_doc = pairs.join(items, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item")).alias("items"))
    texts = lowered.withColumn("lot", F.xxhash64("doc_id")).mapInArrow(only_wanted, "doc_id long, text string")
    return texts.join(by_doc, "doc_id").select("doc_id", "text", "items").mapInArrow(
        tile, "doc_id long, item_id long, n_words long, n_covered long, n_tiles long"
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or with its parts in another order."""
    return contamination(
        spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet")
    )
