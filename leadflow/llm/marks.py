"""A bitmap of hashed keys, to drop most rows without a partner before a shuffle.

The bitmap has about sixteen bits a key, within a bound that lets it be broadcast.
It may let rows pass that have no partner, never the reverse: the join that
follows decides. Beyond the bound it lets more rows pass and the join does more
of the work.
"""

from __future__ import annotations

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: From 8 KB to 32 MB.
LEAST_BITS, MOST_BITS = 16, 28
#: So many ids take about 50 MB in every executor.
FEW_IDS = 2_000_000


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without those whose ``doc_id`` is in ``ids``, a written table.

    Up to ``FEW_IDS`` ids are sent to the rows, which then stay where they are. More ids meet them in a shuffle.
    """
    ids = ids.select("doc_id")
    return rows.join(F.broadcast(ids) if ids.count() <= FEW_IDS else ids, "doc_id", "left_anti").select(*rows.columns)


def marked(keys: DataFrame, key_hash: Column) -> Broadcast:
    """Broadcast bitmap with a bit set for the leading bits of every ``key_hash`` (bigint).

    ``keys`` is read twice, so it should be a written table.
    """
    size = min(max((16 * keys.count()).bit_length(), LEAST_BITS), MOST_BITS)
    bit = F.shiftrightunsigned(key_hash, 64 - size)
    words = (
        keys.select(F.shiftright(bit, 6).cast("int").alias("word"), bit.bitwiseAND(63).cast("int").alias("bit"))
        .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << size - 6, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def hits(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash has its bit set."""
    bit = hashes.view(np.uint64) >> np.uint64(64 - (len(bitmap).bit_length() + 5))
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
