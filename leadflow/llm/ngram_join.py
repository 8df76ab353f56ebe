"""Similarity join of documents on the Jaccard similarity of their word n-grams.

A document's set holds its distinct runs of ``size`` words (ASCII letters in
lower case, split at ASCII white space). A shorter text counts as one run.
Null, empty and blank texts have an empty set and are never linked. Two
documents are linked when ``100 * |A & B| >= percent * |A | B|``.

1. Documents with equal sets collapse to the one with the smallest id.
2. The n-grams of a set are put in one global order, rare ones first. Linked
   sets share one of the first ``n - ceil(t n) + 1`` n-grams (the prefix).
   Rarity comes from counters over all documents, a fixed number of them that
   n-grams share by hash; any order gives the right links, a better one gives
   fewer candidates.
3. Sets that share a prefix n-gram are candidates if their lengths, the places
   of the n-gram and a parity sketch of the whole sets allow a link. The
   sketch is the suffix filter: every n-gram in one set only flips one bit, so
   differing bits never exceed differing n-grams.
4. Each candidate pair is verified once on the whole sets.

Groups of near copies would give a pair for any two members. Every prefix
n-gram therefore first pairs its documents with a few leaders; components of
these links are built, and only documents outside an n-gram's largest
component are then compared with the others. Links inside one component
cannot change the result, so none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.blocks import LOWER, SPACED, distinct_in_rows, lists, mix, runs, shingles, span_hashes, text_blocks
from leadflow.llm.marks import hits, marked, without
from leadflow.operators.components import connected_components
from leadflow.sources.store import new_location, scratch_folder, write_parquet

COUNTER_BITS = 18
#: 64-bit words of the sketch that candidates are found with, and of the one that long texts need.
SKETCH_WORDS, WIDE_WORDS = 8, 128
#: An n-gram's leaders depend on one of LOTS lots it draws, so a document of many n-grams meets a bounded number.
LEADERS, MORE_LEADERS, LOTS = 2, 8, 16


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, hashes, rows)``: the distinct n-grams of each text of a block."""
    for low, high, data, offsets in text_blocks(column):
        data = LOWER[data]
        starts, ends, rows = runs(data, offsets, SPACED)
        yield low, high, *distinct_in_rows(*shingles(span_hashes(data, starts, ends), rows, size))


def ngram_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents hold the n-grams of each of the ``2 ** COUNTER_BITS`` shared counters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, _, hashes, _ in _sets(batch.column(0), size):
                total += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "seen"])

    counted = docs.select("text").mapInArrow(count, "counter long, seen long")
    frequencies = np.zeros(1 << COUNTER_BITS, np.int64)
    # One row per counter at most, whatever the size of the corpus.
    found = counted.groupBy("counter").agg(F.sum("seen").alias("seen")).toArrow()
    frequencies[found["counter"].to_numpy()] = found["seen"].to_numpy()
    return frequencies


def _sketches(hashes: np.ndarray, rows: np.ndarray, many: int, words: int) -> pa.ListArray:
    """Parity sketch of each set: every n-gram flips one of ``64 * words`` bits."""
    bit = (mix(hashes) >> np.uint64(32)) % np.uint64(64 * words)
    sketch = np.zeros(many * words, np.uint64)
    np.bitwise_xor.at(sketch, rows * words + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return lists(sketch.view(np.int64), np.full(many, words))


def ngram_signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: the size of its set, two hashes and a parity sketch of the set, and its prefix.

    Columns: ``doc_id, n, set_a, set_b, sketch array<long>, prefix array<long>``.
    """
    order = docs.sparkSession.sparkContext.broadcast(ngram_frequencies(docs, size).astype(np.uint64))
    names = ["doc_id", "n", "set_a", "set_b", "sketch", "prefix"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, hashes, rows in _sets(batch.column(1), size):
                many = high - low
                n = np.bincount(rows, minlength=many)
                sums = [np.zeros(many, np.uint64), np.zeros(many, np.uint64)]
                for total, part in zip(sums, (hashes, mix(hashes * np.uint64(3))), strict=True):
                    np.add.at(total, rows, part)
                seen = order.value[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                rare_first = np.lexsort((hashes, seen, rows))
                place = np.arange(len(rows)) - (np.cumsum(n) - n)[rows]
                kept = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
                prefix = hashes[rare_first][place < kept[rows]]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, many), pa.array(n),
                    *(pa.array(x.view(np.int64)) for x in sums),
                    _sketches(hashes, rows, many, SKETCH_WORDS), lists(prefix.view(np.int64), kept),
                ], names)

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n long, set_a long, set_b long, sketch array<long>, prefix array<long>"
    )


def _least_shared(percent: int) -> Column:
    """How many n-grams linked sets of ``a.n`` and ``b.n`` share at least."""
    return F.expr(f"({percent} * (a.n + b.n) + {99 + percent}) div {100 + percent}")


def _folded(part: int) -> Column:
    """Half ``part`` of the sketch folded to 128 bits, which is a parity sketch too."""
    return reduce(Column.bitwiseXOR, [F.col("sketch")[i] for i in range(part, SKETCH_WORDS, 2)])


def _may_link(percent: int) -> Column:
    """Length, positional and folded sketch filter of a candidate pair with columns ``a`` and ``b``."""
    n_a, n_b = F.col("a.n"), F.col("b.n")
    around = F.least("a.place", "b.place") + 1 + F.least(n_a - F.col("a.place"), n_b - F.col("b.place")) - 1
    shared = _least_shared(percent)
    differing = F.expr("bit_count(a.even ^ b.even) + bit_count(a.odd ^ b.odd)")
    return (
        (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent) & (around >= shared) & (differing <= n_a + n_b - 2 * shared)
    )


def _pairs(left: DataFrame, right: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Distinct ``(low, high)`` ids of rows that share a prefix n-gram, differ in component and may link.

    The folded sketches keep documents that share no more than a common phrase
    from becoming pairs. The full ones are looked up once for each pair.
    """
    met = (
        left.alias("a").join(right.alias("b"), F.expr("a.gram = b.gram and a.component <> b.component") & _may_link(percent))
        .select(F.least("a.id", "b.id").alias("low"), F.greatest("a.id", "b.id").alias("high")).distinct()
    )
    sets = {
        side: signed.select(F.col("doc_id").alias(side), F.struct("n", "sketch").alias(name))
        for side, name in (("low", "a"), ("high", "b"))
    }
    differing = sum((
        F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_WORDS)
    ), F.lit(0))
    return (
        met.join(sets["low"], "low").join(sets["high"], "high")
        .where(differing <= F.expr("a.n + b.n") - 2 * _least_shared(percent)).select("low", "high")
    )


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """The pairs whose whole sets are similar enough.

    A wide sketch of both sets first drops the pairs of long texts that the
    small one let pass, so that texts are sent for little but true links.
    """
    paired = marked(pairs.select(F.explode(F.array("low", "high")).alias("id")), F.xxhash64("id"))

    def only_paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.select([0, 1]).filter(pa.array(hits(paired.value, batch.column(2).to_numpy())))
            for low, high, hashes, rows in _sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays([
                    *(x.slice(low, high - low) for x in batch.columns), pa.array(np.bincount(rows, minlength=high - low)),
                    _sketches(hashes, rows, high - low, WIDE_WORDS),
                ], ["id", "text", "n", "wide"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            left, right = (
                ((low + row, part) for low, high, hashes, rows in _sets(batch.column(side), size)
                 for row, part in enumerate(np.split(hashes, np.searchsorted(rows, np.arange(1, high - low)))))
                for side in (2, 3)
            )
            for (row, x), (_, y) in zip(left, right, strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked[row] = shared * 100 >= (len(x) + len(y) - shared) * percent
            yield batch.select([0, 1]).filter(pa.array(linked))

    texts = write_parquet(
        docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("doc_id")).mapInArrow(
            only_paired, "id long, text string, n long, wide array<long>"
        ),
        f"{folder}-texts",
    )
    differing = F.aggregate(
        F.zip_with("a.wide", "b.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x
    )
    likely = write_parquet(
        pairs.join(texts.select(F.col("id").alias("low"), F.struct("n", "wide").alias("a")), "low")
        .join(texts.select(F.col("id").alias("high"), F.struct("n", "wide").alias("b")), "high")
        .where(differing <= F.expr("a.n + b.n") - 2 * _least_shared(percent)).select("low", "high"),
        f"{folder}-likely",
    )
    return (
        likely.join(texts.select(F.col("id").alias("low"), F.col("text").alias("x")), "low")
        .join(texts.select(F.col("id").alias("high"), F.col("text").alias("y")), "high")
        .select("low", "high", "x", "y").mapInArrow(similar, "low long, high long")
    )


def _leaders(rows: DataFrame, seeds: range) -> DataFrame:
    """A few rows of each n-gram, one drawn for each seed."""
    # Each n-gram has its own leaders, so that a document meets many of them.
    fields = F.struct("id", "component", "n", "place", "even", "odd")
    drawn = rows.groupBy("gram").agg(*[
        F.min(F.struct(F.xxhash64(F.pmod("gram", F.lit(LOTS)), "id", F.lit(seed)).alias("lot"), fields.alias("row"))).alias(f"l{seed}")
        for seed in seeds
    ])
    return drawn.select("gram", F.explode(F.array_distinct(F.array(*[f"l{seed}.row" for seed in seeds]))).alias("row")).select("gram", "row.*")


def _divided(postings: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """Rows of the n-grams whose documents ``links`` leave in several components; ``major`` is the largest one."""
    grown = connected_components(links, "low", "high").withColumnRenamed("node", "id")
    labelled = postings.drop("component").join(grown, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = write_parquet(
        labelled.groupBy("gram", "component").agg(F.count("*").alias("docs"))
        .groupBy("gram").agg(F.count("*").alias("parts"), F.max(F.struct("docs", "component")).alias("top"))
        .where("parts > 1").select("gram", F.col("top.component").alias("major")),
        path,
    )
    return labelled.join(split, "gram")


def ngram_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included. ``doc_id`` must be unique and not null. Other
    columns are ignored; an empty table gives an empty result. Intermediate
    tables are deleted once the result is written.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "ngram-join") as folder:
        signed = write_parquet(ngram_signatures(docs, size, percent), f"{folder}/signed")

        equal = write_parquet(
            signed.where("n > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
            .where("copies > 1").drop("copies"),
            f"{folder}/equal",
        )
        owned = signed.select("doc_id", "n", "set_a", "set_b").join(equal, ["set_a", "set_b"], "left").select(
            "doc_id", "n", F.when(F.col("n") > 0, F.col("first")).alias("first")
        )
        owned = write_parquet(owned.withColumn("first", F.coalesce("first", "doc_id")), f"{folder}/owned")

        one_each = without(signed, owned.where("first <> doc_id"))
        postings = one_each.select(
            F.col("doc_id").alias("id"), F.col("n").cast("int").alias("n"), F.posexplode("prefix").alias("place", "gram")
        )
        shared = write_parquet(
            postings.groupBy("gram").agg(F.count("*").alias("docs")).where("docs > 1").select("gram"), f"{folder}/shared"
        )
        folded = signed.select(F.col("doc_id").alias("id"), _folded(0).alias("even"), _folded(1).alias("odd"))
        postings = write_parquet(
            postings.join(shared, "gram").join(folded, "id"), f"{folder}/postings"
        ).withColumn("component", F.col("id"))

        def compared(pairs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
            pairs = write_parquet(pairs, f"{folder}/{name}-pairs")
            return pairs, write_parquet(_verified(pairs, docs, size, percent, f"{folder}/{name}"), f"{folder}/{name}-links")

        tried, links = compared(_pairs(postings, _leaders(postings, range(LEADERS)), signed, percent), "first")

        rows = _divided(postings, links, f"{folder}/divided")
        leaders = _leaders(rows.where("component = major"), range(LEADERS, LEADERS + MORE_LEADERS))
        met = _pairs(rows.where("component <> major"), leaders, signed, percent).join(tried, ["low", "high"], "left_anti")
        met, more = compared(met, "second")
        tried, links = tried.union(met), links.union(more)

        rows = _divided(postings, links, f"{folder}/still-divided")
        rest = _pairs(rows.where("component <> major"), rows, signed, percent).join(tried, ["low", "high"], "left_anti")
        _, more = compared(rest, "last")

        final = connected_components(links.union(more), "low", "high")
        return write_parquet(
            owned.join(final.withColumnRenamed("node", "first"), "first", "left").select(
                "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
            ),
            new_location(spark, "near-copies"),
        )


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs, directly or through others."""
    return ngram_components(spark.read.parquet(f"{base_dir}/documents.parquet"), size=3, percent=90)
