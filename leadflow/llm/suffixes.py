"""Remove text that was already seen: every byte covered by a string of ``WINDOW`` bytes that starts earlier.

A suffix array of all bytes would be many times the corpus. Equal strings,
however, pick equal anchors: the leftmost smallest fingerprint of ``TOKEN``
bytes inside them. Only the suffixes that start at an anchor are sorted, about
one in 35, and each stands for the run of strings that picked it.

1. The anchored suffixes are range-partitioned by the fingerprint of their
   leading token, with splitters that Spark samples. Each bucket is sorted by
   leading token, then by the rest of the run, then by place. The place is part
   of the range key, so a passage that fills a third of the corpus is spread
   over many buckets. Equal neighbours are copies.
2. Where suffixes share the leading token but not the whole run, some strings
   of the run may still be equal: these are the borders of copies, such as
   edits. Their runs are cut into cells of ``CELL`` strings at fixed distances
   from the anchor, and the cells are sorted in the same way by the bytes that
   all their strings share.
3. Only cells that share these bytes but differ around them are left. Their
   strings are sorted one by one, and compared with their neighbours and across
   the borders of buckets.

Runs are compared by 128 bits of hash, single strings by 64 bits and their outer bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.blocks import BASE, mix, text_blocks
from leadflow.llm.marks import hits, marked
from leadflow.sources.store import new_location, write_parquet

WINDOW, TOKEN, CELL = 100, 32, 8
SEGMENT = 1 << 19
RUN = "doc_id long, start long, count int, ahead int"
EDGES = "place int, before long, after long"
_PLACE = np.uint64((1 << 24) - 1)
_AROUND = np.uint64((1 << 8 * (CELL - 1)) - 1)
_ODD = np.cumprod(np.full(32, BASE)) | np.uint64(1)


def _packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number (zeros follow the end)."""
    x = np.zeros(len(data) + 8, np.uint64)
    x[: len(data)] = data
    for step in (1, 2, 4):
        x = x[:-step] | (x[step:] << np.uint64(8 * step))
    return x[: len(data)]


def _spans(eights: np.ndarray, at: np.ndarray, seed: int = 0, size: int = WINDOW) -> np.ndarray:
    """Hash of the ``size`` bytes from each of the positions ``at``."""
    total = np.zeros(len(at), np.uint64)
    for number, step in enumerate([*range(0, size - 8, 8), size - 8]):
        total += eights[at + step] * _ODD[number + 14 * seed]
    return mix(total)


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(row, start, count, ahead, token, rest)`` of all runs.

    A run holds the ``count`` strings from ``start`` on that picked one anchor, ``ahead`` bytes after ``start``.
    """
    for low in range(0, max(0, len(data) - WINDOW + 1), SEGMENT):
        part = data[low : low + SEGMENT + WINDOW - 1]
        starts = len(part) - WINDOW + 1
        eights = mix(_packed(part))
        token = sum((eights[step : len(part) - TOKEN + 1 + step] * _ODD[20 + step // 8] for step in range(0, TOKEN, 8)), np.uint64(0))
        least = (token & ~_PLACE) | np.arange(len(token), dtype=np.uint64)
        span, wanted = 1, WINDOW - TOKEN + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        anchor = (least[:starts] & _PLACE).astype(np.int64)
        # Strings that would cross the end of a text have no anchor.
        ends = offsets[1:] - low
        crossing = np.zeros(starts + 1, np.int64)
        np.add.at(crossing, np.clip(np.maximum(ends - WINDOW + 1, offsets[:-1] - low), 0, starts), 1)
        np.add.at(crossing, np.clip(ends, 0, starts), -1)
        anchor[np.cumsum(crossing[:-1]) > 0] = -1
        first = np.flatnonzero(np.diff(anchor, prepend=-2))
        count = np.diff(first, append=starts)
        real = anchor[first] >= 0
        first, count = first[real], count[real]
        row = np.searchsorted(offsets, first + low, "right") - 1
        rest = mix(_spans(eights, first, 0) * BASE + _spans(eights, first + count - 1, 1) + count.astype(np.uint64))
        yield row, first + low - offsets[row], count, anchor[first] - first, token[anchor[first]], rest


def _suffixes(docs: DataFrame) -> DataFrame:
    names = ["token", "rest", "doc_id", "start", "count", "ahead"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for low, _, data, offsets in text_blocks(batch.column(1)):
                for row, start, count, ahead, token, rest in anchored_runs(data, offsets):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(token.view(np.int64)), pa.array(rest.view(np.int64)), pa.array(ids[low + row]),
                        pa.array(start), pa.array(count.astype(np.int32)), pa.array(ahead.astype(np.int32)),
                    ], names)

    return docs.select("doc_id", "text").mapInArrow(find, f"token long, rest long, {RUN}")


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by token and rest: copies of the row before (``copy``), and first rows that share only their token."""
    before = None
    for batch in batches:
        if not len(batch):
            continue
        token, rest = (batch.column(i).to_numpy() for i in (0, 1))
        new_token, new_rest = np.ones(len(token), bool), np.ones(len(token), bool)
        new_token[1:] = token[1:] != token[:-1]
        new_rest[1:] = new_token[1:] | (rest[1:] != rest[:-1])
        copy = ~new_rest
        copy[0] = before == (token[0], rest[0])
        group = np.cumsum(new_token) - 1
        mixed = np.bincount(group, new_rest) > 1
        # Groups that may go on in another batch or bucket are looked at in full.
        mixed[[0, -1]] = True
        before = token[-1], rest[-1]
        kept = copy | mixed[group]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *batch.columns[2:], pa.array(copy)], ["token", *batch.schema.names[2:], "copy"]
        ).filter(pa.array(kept))


def _compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted strings: copies of the one before; besides, the first and the last string of the bucket."""
    names, bucket, before = ["kind", "bucket", "a", "b", "doc_id", "start"], TaskContext.get().partitionId(), None

    def rows(kind: str, batch: pa.RecordBatch) -> pa.RecordBatch:
        fixed = [pa.array([kind] * len(batch), pa.string()), pa.array([bucket] * len(batch), pa.int32())]
        return pa.RecordBatch.from_arrays([*fixed, *batch.columns], names)

    for batch in batches:
        if not len(batch):
            continue
        a, b = (batch.column(i).to_numpy() for i in (0, 1))
        copy = np.zeros(len(a), bool)
        copy[1:] = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
        if before is None:
            yield rows("first", batch.slice(0, 1))
        else:
            copy[0] = (before.column(0)[0].as_py(), before.column(1)[0].as_py()) == (a[0], b[0])
        yield rows("copy", batch.filter(pa.array(copy)))
        before = batch.slice(len(batch) - 1)
    if before is not None:
        yield rows("last", before)


def _border_cells(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The given runs in cells: the hash of the bytes that a cell's strings share, its place and the bytes around."""
    wanted = marked(runs, F.xxhash64("doc_id"))
    names = ["token", "rest", "doc_id", "start", "count", "place", "before", "after"]

    def only_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).filter(pa.array(hits(wanted.value, batch.column(2).to_numpy())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = batch.column(0).to_numpy(), batch.column(2).offsets.to_numpy()
            for low, high, data, offsets in text_blocks(batch.column(1)):
                runs = batch.column(2).values.slice(bounds[low], bounds[high] - bounds[low])
                row = np.repeat(np.arange(high - low), np.diff(bounds[low : high + 1]))
                start, count, ahead = (runs.field(x).to_numpy().astype(np.int64) for x in ("start", "count", "ahead"))
                start += offsets[row]
                cells = ahead // CELL - (ahead - count + 1) // CELL + 1
                own = np.repeat(np.arange(len(start)), cells)
                number = (ahead // CELL)[own] - np.arange(len(own)) + np.repeat(np.cumsum(cells) - cells, cells)
                # All strings of a cell hold the bytes from core on.
                core = (start + ahead)[own] - CELL * number
                first = np.maximum(start[own], core - CELL + 1)
                last = np.minimum((start + count)[own] - 1, core)
                for begin in range(0, len(data), SEGMENT):
                    some = np.flatnonzero((core >= begin) & (core < begin + SEGMENT))
                    if not len(some):
                        continue
                    edge = max(0, begin - CELL)
                    packed = _packed(np.pad(data[edge : begin + SEGMENT + 2 * WINDOW], (CELL, WINDOW)))
                    at = core[some] - edge + CELL
                    shared = _spans(mix(packed), at, 0, WINDOW - CELL + 1)
                    place, size = first[some] - core[some] + CELL - 1, last[some] - first[some] + 1
                    # Of the bytes around, only those that belong to a string of the cell count.
                    skipped, used = np.uint64(8) * place.astype(np.uint64), np.uint64(8) * (place + size - 1).astype(np.uint64)
                    before = (packed[at - CELL + 1] & _AROUND) >> skipped << skipped
                    after = packed[at + WINDOW - CELL + 1] & ((np.uint64(1) << used) - np.uint64(1))
                    rest = mix(mix(before * BASE + after) + (place * 16 + size).astype(np.uint64))
                    owner = row[own[some]]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(shared.view(np.int64)), pa.array(rest.view(np.int64)), pa.array(ids[low + owner]),
                        pa.array(first[some] - offsets[owner]), pa.array(size.astype(np.int32)), pa.array(place.astype(np.int32)),
                        pa.array(before.view(np.int64)), pa.array(after.view(np.int64)),
                    ], names)

    grouped = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "ahead")).alias("runs"))
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id")).mapInArrow(only_wanted, "doc_id long, text string")
    return texts.join(grouped, "doc_id").select("doc_id", "text", "runs").mapInArrow(
        cut, f"token long, rest long, doc_id long, start long, count int, {EDGES}"
    )


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(a, b, doc_id, start)`` of each string of a cell: the hash of the shared bytes, and the others as they are."""
    for batch in batches:
        token, doc, start, count, place, before, after = (x.to_numpy() for x in batch.columns)
        own = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
        at = (place[own] + step).astype(np.uint64)
        left = before.view(np.uint64)[own] >> (np.uint64(8) * at)
        right = after.view(np.uint64)[own] & ((np.uint64(1) << (np.uint64(8) * at)) - np.uint64(1))
        outer = left | right << (np.uint64(8) * (np.uint64(CELL - 1) - at)) | at << np.uint64(56)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (token[own], outer.view(np.int64), doc[own], start[own] + step)], ["a", "b", "doc_id", "start"]
        )


def _sorted(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition by splitters that Spark samples, and sort each bucket."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, count)``: runs of ``count`` strings, from byte ``start`` on, that all start earlier too."""
    folder = new_location(docs.sparkSession, "repeated-spans")
    order = ["token", "rest", "doc_id", "start"]
    runs = write_parquet(
        _sorted(_suffixes(docs), *order).mapInArrow(_compare_runs, f"token long, {RUN}, copy boolean").drop("token"),
        f"{folder}/runs",
    )
    # Range partitioning reads its rows twice, to sample and to move them; cutting texts twice would cost more than a table.
    cut = write_parquet(_border_cells(docs, runs.where("not copy")), f"{folder}/cut")
    cells = write_parquet(
        _sorted(cut, *order)
        .mapInArrow(_compare_runs, f"token long, doc_id long, start long, count int, {EDGES}, copy boolean"),
        f"{folder}/cells",
    )
    strings = cells.where("not copy").drop("copy").mapInArrow(_single_strings, "a long, b long, doc_id long, start long")
    singles = write_parquet(
        _sorted(strings, "a", "b", "doc_id", "start")
        .mapInArrow(_compare_strings, "kind string, bucket int, a long, b long, doc_id long, start long"),
        f"{folder}/singles",
    )
    # One row per bucket: the first string is a copy if an earlier bucket ended with it.
    ends = singles.where("kind = 'last'").groupBy("a", "b").agg(F.min("bucket").alias("earlier"))
    across = singles.where("kind = 'first'").join(ends, ["a", "b"]).where("earlier < bucket")
    copies = singles.where("kind = 'copy'").select("doc_id", "start").union(across.select("doc_id", "start"))
    whole = [x.where("copy").select("doc_id", "start", "count") for x in (runs, cells)]
    return whole[0].union(whole[1]).union(copies.withColumn("count", F.lit(1)))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_removed, n_spans, kept binary``.

    A string of ``WINDOW`` bytes starts earlier if it stands in a document of
    smaller ``doc_id``, or before in the same one. All strings are judged on
    the given texts, not on what is left of them. Null texts count as empty;
    shorter texts stay whole. ``doc_id`` must be unique and not null.
    """
    spans = write_parquet(
        repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans")),
        new_location(docs.sparkSession, "spans-by-document"),
    )
    repeating = marked(spans, F.xxhash64("doc_id"))

    def only(wanted: bool) -> DataFrame:
        """Documents that may have spans, or those that have none; only the former need a join."""
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.select([0, 1]).filter(pa.array(hits(repeating.value, batch.column(2).to_numpy()) == wanted))

        return docs.select("doc_id", "text", F.xxhash64("doc_id")).mapInArrow(keep, "doc_id long, text string")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int, bytes]] = []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                if not found.is_valid:
                    out.append((len(data), 0, 0, data))
                    continue
                start, count = (found.values.field(x).to_numpy() for x in ("start", "count"))
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + count + WINDOW - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    none = only(False).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return only(True).join(spans, "doc_id", "left").select("doc_id", "text", "spans").union(none).mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_text_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without its repeated strings, as a digest."""
    kept = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
