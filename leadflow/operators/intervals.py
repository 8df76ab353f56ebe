"""Questions about time windows that do not pair all rows of a key with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_within(spans: DataFrame, events: DataFrame, key: str, first: str, last: str, day: str, length: int) -> DataFrame:
    """Rows of ``spans`` with the ``events`` of the same ``key`` whose ``day`` lies from ``first`` to ``last``, both included.

    Both sides meet in buckets of ``length`` days. No span may hold more days than
    that, so each looks into two buckets at most, however long the window is. Rows
    without a key or a date match nothing.
    """

    def bucket(date: str):
        return F.floor(F.unix_date(date) / length)

    probes = spans.withColumn("_bucket", F.explode(F.array_distinct(F.array(bucket(first), bucket(last)))))
    pairs = probes.join(events.withColumn("_bucket", bucket(day)), [key, "_bucket"])
    return pairs.where(F.col(day).between(F.col(first), F.col(last))).drop("_bucket")


def total_before(moments: DataFrame, key: str, at: str, amount: str) -> DataFrame:
    """Per row of ``moments``, the sum of ``amount`` over the key's earlier ones, as ``before``.

    ``moments`` has one row per ``key`` and ``at``, and is read twice. Sums run
    within the days of a key and over its days, so that a key with very many
    moments is spread over its days.
    """
    dated = moments.withColumn("_day", F.to_date(at))
    days = dated.groupBy(key, "_day").agg(F.sum(amount).alias("_total"))

    def earlier(total: str, order: str, *keys: str):
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(total).over(window), F.lit(0))

    offsets = days.select(key, "_day", earlier("_total", "_day", key).alias("_offset"))
    today = dated.withColumn("_today", earlier(amount, at, key, "_day"))
    return today.join(offsets, [key, "_day"]).select(key, at, (F.col("_offset") + F.col("_today")).alias("before"))
