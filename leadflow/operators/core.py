"""Reusable DataFrame building blocks with explicit null, order and skew rules.

Spark has no file order, so every "first", "last" or sequence here takes
an explicit total ordering. Per-key reductions are written as aggregates
(``max``/``min`` of a struct) rather than windows: aggregates combine
map-side before the shuffle, so a key holding a third of all rows is
reduced in every input partition instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.sources.store import new_location, write_parquet

Cols = Sequence[str]


def _names(cols: Cols | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def top_per_key(
    df: DataFrame,
    keys: Cols | str,
    order: Sequence[Column | str],
    payload: Cols | None = None,
    largest: bool = True,
) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order`` tuple.

    ``order`` is compared left to right with NULL lowest, so with
    ``largest=True`` a NULL date loses to any date. ``payload`` columns
    (default: every non-key column) come from the chosen row. Written as a
    partially aggregated ``max(struct)``, which reduces hot keys map-side.
    """
    keys = _names(keys)
    payload = [c for c in (payload or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        *[F.col(f"`{c}`").alias(c) for c in payload],
    )
    agg = F.max(packed) if largest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_top"))
    return out.select(*keys, *[F.col(f"_top.`{c}`").alias(c) for c in payload])


def current_rows(df: DataFrame, key: str, version: str) -> DataFrame:
    """Each ``key``'s row with the latest ``version`` (re-exports and copies collapse)."""
    return top_per_key(df, key, [version])


def sequence_within_key(
    df: DataFrame, key: str, bucket: Column | str, order: Sequence[Column | str]
) -> DataFrame:
    """Number rows within ``key`` by ``(bucket, *order)`` without one task per key.

    ``bucket`` is a coarse, non-null prefix of the ordering (the day of a
    timestamp). Rows are numbered inside each ``(key, bucket)`` slice by a
    window, and each slice's offset is a running sum over the small table of
    slice sizes, so a hot key is spread over as many tasks as it has days.
    The input is needed twice, for the rows and for the sizes, so it is
    committed once and read back.

    Adds ``_bucket``, ``_local`` (position in the slice), ``_pos``
    (1-based position within key), ``_n`` (rows of the key) and
    ``_prev_bucket`` (the key's previous non-empty bucket, NULL for the first).
    """
    bcol = F.col(bucket) if isinstance(bucket, str) else bucket
    framed = write_parquet(df.withColumn("_bucket", bcol), new_location(df.sparkSession, "sequence"))
    w_local = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = framed.withColumn("_local", F.row_number().over(w_local))
    sizes = framed.groupBy(key, "_bucket").agg(F.count("*").alias("_size"))
    w_key = Window.partitionBy(key).orderBy("_bucket")
    offsets = sizes.select(
        key,
        "_bucket",
        (F.sum("_size").over(w_key) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(key)).alias("_n"),
        F.lag("_bucket").over(w_key).alias("_prev_bucket"),
    )
    return (
        local.join(offsets, [key, "_bucket"])
        .withColumn("_pos", (F.col("_offset") + F.col("_local")).cast("int"))
        .withColumn("_n", F.col("_n").cast("int"))
        .drop("_offset")
    )


def insert_new(existing: DataFrame, batch: DataFrame, keys: Cols | str) -> DataFrame:
    """Keyed insert: batch rows whose key is unseen are added; existing rows never change.

    The batch is reduced to one row per key first. Re-applying a batch
    therefore changes nothing.
    """
    keys = _names(keys)
    batch = batch.select(*existing.columns).dropDuplicates(keys)
    fresh = batch.join(existing.select(*keys), keys, "left_anti")
    return existing.unionByName(fresh)


def upsert_latest(existing: DataFrame, batch: DataFrame, keys: Cols | str, version: str) -> DataFrame:
    """Keyed upsert: per key, the row with the latest ``version`` wins.

    Applying batches in version order in any split, or re-applying any
    batch, gives the same table.
    """
    keys = _names(keys)
    both = existing.unionByName(batch.select(*existing.columns))
    return top_per_key(both, keys, [version], payload=[c for c in existing.columns if c not in keys])


def empty_like(df: DataFrame) -> DataFrame:
    """An empty table with the schema of ``df``."""
    return df.sparkSession.createDataFrame([], df.schema)


def step_counts(df: DataFrame, steps: Sequence[tuple[str, Column]], first_step: int = 1) -> DataFrame:
    """Rows surviving each successive filter, in one aggregate pass.

    ``steps`` is an ordered list of ``(name, condition)``; step *i* counts
    rows passing conditions 1..i. Returns ``(step int, name string, rows bigint)``.
    """
    running = F.lit(True)
    counts = []
    for i, (name, cond) in enumerate(steps):
        running = running & F.coalesce(cond, F.lit(False))
        counts.append(
            F.struct(
                F.lit(first_step + i).alias("step"),
                F.lit(name).alias("name"),
                F.count_if(running).alias("rows"),
            )
        )
    return df.agg(F.array(*counts).alias("_s")).select(F.inline("_s"))


def null_if_zero(c: Column) -> Column:
    return F.when(c != 0, c)
