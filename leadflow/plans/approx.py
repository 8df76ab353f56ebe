"""Approximate aggregates for dashboards at any scale.

Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``):
its state is bounded by the sketch size and merged map-side, so a
campaign or a day holding a third of all rows costs no more memory than a
small one. At small cardinalities the sketch keeps exact hash coupons, so
small groups are counted exactly, which HyperLogLog++ does not guarantee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.clean import parse_ymd
from leadflow.plans.graph import TOUCH_TABLE_BUILD_SQL, touch_table
from leadflow.sources.tables import Tables

# log2 of the sketch's bucket count: 2^14 buckets give a relative standard
# error of about 0.8 %, so the 5 % tolerance of the reports is six errors.
SKETCH_LG_K = 14


def approx_distinct(c: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Distinct count of ``c`` estimated from a DataSketches HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


TOP_LABELS = 10


def approx_campaign_reach(touches: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    return touches.groupBy("campaign_key").agg(
        F.max("type").alias("type"),
        F.count("*").alias("touches"),
        approx_distinct("dealid", lg_k).alias("reach"),
    )


def approx_top_dispos(dispos: DataFrame, k: int = TOP_LABELS) -> DataFrame:
    """The ``k`` most frequent lower-cased labels (counts here are exact, which the report allows)."""
    labels = dispos.select(F.lower("dispo").alias("label")).where(F.col("label").isNotNull())
    counts = labels.groupBy("label").agg(F.count("*").alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), "label").limit(k)


def approx_daily_active_deals(dispos: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    days = dispos.select(parse_ymd("date").alias("day"), "dealid").where(F.col("day").isNotNull())
    return days.groupBy("day").agg(
        F.count("*").alias("rows"), approx_distinct("dealid", lg_k).alias("active_deals")
    )


def run_approx_campaign_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_campaign_reach(touch_table(Tables(spark, base_dir)))


def run_approx_top_dispos(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_top_dispos(Tables(spark, base_dir).dispos)


def run_approx_daily_active_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_daily_active_deals(Tables(spark, base_dir).dispos)


# Exact answers (DuckDB) that the approximate reports are tested against.
CAMPAIGN_REACH_EXACT_SQL = f"""
SELECT campaign_key, max(type) AS type, count(*) AS touches, count(DISTINCT dealid) AS reach
FROM ({TOUCH_TABLE_BUILD_SQL}) GROUP BY campaign_key
"""

DAILY_ACTIVE_DEALS_EXACT_SQL = """
SELECT try_strptime(substr(date, 1, 8), '%Y%m%d')::DATE AS day, count(*) AS rows, count(DISTINCT dealid) AS active_deals
FROM dispos WHERE regexp_full_match(substr(date, 1, 8), '[0-9]{8}') AND try_strptime(substr(date, 1, 8), '%Y%m%d') IS NOT NULL
GROUP BY 1
"""

LABEL_COUNTS_EXACT_SQL = """
SELECT lower(dispo) AS label, count(*) AS approx_count FROM dispos WHERE dispo IS NOT NULL GROUP BY 1
"""
