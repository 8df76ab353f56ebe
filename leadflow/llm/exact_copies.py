"""Exact copies of texts, found with an extendible-hash index on shared files.

1. Every text gets a hash key. Keys that occur once need no further look, so only
   texts with a repeated key enter the index. Equal texts of one batch enter it
   as one, with their number, so a text that fills a third of the corpus is a few
   rows.
2. The index has a directory of slots, the leading bits of the key. It starts with
   a bucket for each task and doubles as long as a bucket is overfull; only
   overfull buckets are split. The directory has a bounded number of slots, and
   the bytes of each are all that the driver sees.
3. A bucket has one owner task. It reads its key range in order and chains the
   different texts of one key: each text is compared byte by byte with those on
   the chain, and joins the one it equals or becomes a new link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.marks import hits, marked
from leadflow.sources.store import new_location, scratch_folder, write_parquet

#: The directory never has more than ``2 ** MOST_BITS`` slots.
MOST_BITS = 16
BUCKET_BYTES = 32 << 20


def split_buckets(loads: np.ndarray, least: int, capacity: int) -> np.ndarray:
    """Bucket number of each slot, in key order.

    ``loads`` are the bytes of the slots of the largest directory. The smallest
    one has ``least`` buckets or more. Whenever it doubles, every bucket above
    ``capacity`` is split in two; the others keep both new slots.
    """
    depth = min(max(least - 1, 0).bit_length(), MOST_BITS)
    starts = np.zeros(len(loads), bool)
    starts[:: len(loads) >> depth] = True
    totals = np.append(0, np.cumsum(loads))
    while depth < MOST_BITS:
        begin = np.flatnonzero(starts)
        end = np.append(begin[1:], len(loads))
        overfull = (totals[end] - totals[begin] > capacity) & (end - begin > 1)
        if not overfull.any():
            break
        starts[(begin + end)[overfull] // 2] = True
        depth += 1
    return np.cumsum(starts) - 1


def _index_rows(keyed: DataFrame, repeated: DataFrame) -> DataFrame:
    """All rows with ``owner``, the row that speaks for the equal texts of a batch, and the text on that row alone.

    Rows whose key occurs once speak for themselves and carry no text.
    """
    known = marked(repeated, F.col("key"))
    names = ["doc_id", "place", "sha", "key", "owner", "copies", "text"]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(1).to_numpy()
            open_rows = np.flatnonzero(hits(known.value, batch.column(3).to_numpy()))
            texts = batch.column(4).take(pa.array(open_rows))
            code = texts.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            # The last row of each text in this order has its largest doc_id; null ids are lowest.
            ids = batch.column(0).take(pa.array(open_rows))
            order = np.lexsort((ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), code))
            last = np.flatnonzero(np.diff(code[order], append=-1))
            speaker = open_rows[order[last]]
            owner, copies = place.copy(), np.ones(len(place), np.int64)
            owner[open_rows] = place[speaker[code]]
            copies[speaker] = np.diff(last, prepend=-1)
            kept = np.full(len(place), -1)
            kept[speaker] = order[last]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(owner), pa.array(copies), texts.take(pa.array(kept, mask=kept < 0))], names
            )

    return keyed.select("doc_id", "place", "sha", "key", "text").mapInArrow(
        collapse, "doc_id long, place long, sha string, key long, owner long, copies long, text string"
    )


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(owner, link)`` of rows in key order; rows with the same link have the same bytes."""
    current, chain = None, []
    for batch in batches:
        links = []
        for key, owner, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            if key != current:
                current, chain = key, []
            data = text.as_buffer()
            link = next((link for link, known in chain if known.equals(data)), None)
            if link is None:
                link = owner
                chain.append((owner, data))
            links.append(link)
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(links, pa.int64())], ["owner", "link"])


def copy_groups(
    docs: DataFrame, key: Callable[[Column], Column] = F.xxhash64, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Per document ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents with the same text, byte by byte, form a group; ``keep_id`` is the
    largest ``doc_id`` of the group, whose row stays. Null texts count as empty
    ones. Every row counts, repeated rows too: of several rows with the largest
    id one is ``kept``. Null ids are lower than all others. Other columns are
    ignored; an empty table gives an empty result; very long texts are compared
    whole. ``key`` gives the 64-bit hash of a text.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    with scratch_folder(spark, "copy-index") as folder:
        keyed = docs.select("doc_id", text.alias("text")).select(
            "doc_id", "text", key(F.col("text")).alias("key"), F.sha2("text", 256).alias("sha"),
            F.monotonically_increasing_id().alias("place"),
        )
        repeated = write_parquet(
            keyed.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1").select("key"), f"{folder}/repeated"
        )
        rows = write_parquet(_index_rows(keyed, repeated), f"{folder}/rows")

        entries = rows.where("text is not null").select("owner", "key", "text", "doc_id", "copies").withColumn(
            "slot", F.shiftrightunsigned("key", 64 - MOST_BITS).cast("int")
        )
        loads = np.zeros(1 << MOST_BITS, np.int64)
        # One row per slot at most.
        sizes = entries.groupBy("slot").agg(F.sum(F.octet_length("text") + 1).alias("bytes")).toArrow()
        loads[sizes["slot"].to_numpy()] = sizes["bytes"].to_numpy()
        bucket = split_buckets(loads, int(spark.conf.get("spark.sql.shuffle.partitions")), bucket_bytes)
        directory = spark.createDataFrame(
            pa.table({"slot": pa.array(np.arange(len(bucket)), pa.int32()), "bucket": pa.array(bucket, pa.int32())})
        )
        links = write_parquet(
            entries.join(F.broadcast(directory), "slot").repartitionById(int(bucket[-1]) + 1, F.col("bucket"))
            .select("key", "owner", "text").sortWithinPartitions("key").mapInArrow(_chains, "owner long, link long"),
            f"{folder}/links",
        )
        linked = entries.select("owner", "doc_id", "copies").join(links, "owner")
        groups = linked.groupBy("link").agg(
            F.max(F.struct("doc_id", "owner")).alias("top"), F.sum("copies").alias("group_size")
        )
        groups = links.join(groups, "link").select(
            "owner", "group_size", F.col("top.doc_id").alias("keep_id"), F.col("top.owner").alias("stays")
        )
        found = rows.select("doc_id", "place", "sha", "owner").join(groups, "owner", "left").select(
            "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (F.col("place") == F.coalesce("stays", "place")).alias("kept"), F.col("sha").alias("text_sha256"),
        )
        return write_parquet(found, new_location(spark, "copies"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of each group stays."""
    return copy_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
