"""Match contacts from outside feeds to the deals of their senders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions import sqltext as S
from leadflow.functions.clean import clean_email, clean_phone, parse_ymd
from leadflow.sources.store import new_location, scratch_folder, write_parquet
from leadflow.sources.tables import Tables

#: Keys in the order in which an entry tries them.
KEYS = ("dealid", "email", "phone")


def _points(dealid: str, email: str, *phones: str) -> Column:
    """Array of ``(rank, value)``, one for each key a row can be found by; values without a key are null."""
    values = [F.col(dealid).cast("string"), clean_email(email), *map(clean_phone, phones)]
    return F.array(*[
        F.struct(F.lit(min(rank, len(KEYS) - 1)).alias("rank"), value.alias("value")) for rank, value in enumerate(values)
    ])


def inbound_match(inbound: DataFrame, deals: DataFrame) -> DataFrame:
    """Per entry: the first key that finds deals, how many, and the leads and sales since the entry came in.

    Entries and deals that share a phone or email are never paired. Deals are
    counted per key and day, and a running sum over the days of a key answers
    all entries that ask for it.
    """
    with scratch_folder(inbound.sparkSession, "inbound-match") as folder:
        asked = write_parquet(
            inbound.select(
                "entry_id", F.to_date("received_at").alias("day"), F.explode(_points("dealid", "email", "phone_number")).alias("point")
            ).where("point.value is not null").select("entry_id", "day", "point.*"),
            f"{folder}/asked",
        )
        held = deals.select(
            "dealid", parse_ymd("datecr").alias("created"), parse_ymd("salesdate").alias("sold"),
            F.explode(F.array_distinct(_points("dealid", "EmailAddress", "HomePhone", "SecondaryPhone"))).alias("point"),
        ).select("dealid", "created", "sold", "point.*")
        held = write_parquet(held.join(asked.select("rank", "value").distinct(), ["rank", "value"], "left_semi"), f"{folder}/held")

        totals = held.groupBy("rank", "value").agg(F.count("*").alias("deals"), F.min("dealid").alias("first_dealid"))
        dated = held.select("rank", "value", F.explode(F.array(
            F.struct(F.col("created").alias("day"), F.lit(1).alias("lead"), F.lit(0).alias("sale")),
            F.struct(F.col("sold").alias("day"), F.lit(0).alias("lead"), F.lit(1).alias("sale")),
        )).alias("event")).select("rank", "value", "event.*").where("day is not null")
        days = dated.union(asked.select("rank", "value", "day", F.lit(0), F.lit(0))).groupBy("rank", "value", "day").agg(
            F.sum("lead").alias("lead"), F.sum("sale").alias("sale")
        )
        since = Window.partitionBy("rank", "value").orderBy(F.desc("day"))
        days = days.select(
            "rank", "value", "day", F.sum("lead").over(since).alias("new_leads"), F.sum("sale").over(since).alias("sales")
        )
        found = asked.join(totals, ["rank", "value"]).join(days, ["rank", "value", "day"])
        best = found.groupBy("entry_id").agg(F.min(F.struct("rank", "deals", "first_dealid", "new_leads", "sales")).alias("best"))
        matched = inbound.select("entry_id", "feed").join(best, "entry_id", "left").select(
            "entry_id", "feed", F.get(F.array(*map(F.lit, KEYS)), F.col("best.rank")).alias("matched_by"),
            F.coalesce("best.deals", F.lit(0)).alias("deals"), "best.first_dealid",
            F.coalesce("best.new_leads", F.lit(0)).alias("new_leads"), F.coalesce("best.sales", F.lit(0)).alias("sales"),
        )
        return write_parquet(matched, new_location(inbound.sparkSession, "inbound-matches"))


def inbound_deals(inbound: DataFrame, deals: DataFrame) -> DataFrame:
    """One row per entry and deal that the first of its keys with any deal finds."""
    asked = inbound.select(
        "entry_id", "feed", "received_at", F.explode(_points("dealid", "email", "phone_number")).alias("point")
    ).where("point.value is not null")
    held = deals.select(
        "dealid", F.explode(F.array_distinct(_points("dealid", "EmailAddress", "HomePhone", "SecondaryPhone"))).alias("point")
    )
    found = asked.join(held.select("point").distinct(), "point", "left_semi")
    first = found.groupBy("entry_id", "feed", "received_at").agg(F.min("point").alias("point"))
    return first.join(held, "point").select("entry_id", "feed", "received_at", "dealid")


def run_inbound_match(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return inbound_match(t.inbound_contacts, t.deals)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

INBOUND_MATCH_SQL = f"""
WITH d AS (
  SELECT dealid, {S.email('EmailAddress')} AS email, {S.phone('HomePhone')} AS p1, {S.phone('SecondaryPhone')} AS p2,
    {S.ymd('datecr')} AS created, {S.ymd('salesdate')} AS sold
  FROM deals
), i AS (
  SELECT entry_id, feed, received_at::DATE AS day, dealid, {S.email('email')} AS email, {S.phone('phone_number')} AS phone
  FROM inbound_contacts
), m AS (
  SELECT entry_id, 1 AS r, d.dealid FROM i JOIN d ON d.dealid = i.dealid
  UNION SELECT entry_id, 2, d.dealid FROM i JOIN d ON d.email = i.email
  UNION SELECT entry_id, 3, d.dealid FROM i JOIN d ON d.p1 = i.phone
  UNION SELECT entry_id, 3, d.dealid FROM i JOIN d ON d.p2 = i.phone
), b AS (SELECT *, min(r) OVER (PARTITION BY entry_id) AS best FROM m)
SELECT i.entry_id, any_value(i.feed) AS feed, CASE any_value(b.best) WHEN 1 THEN 'dealid' WHEN 2 THEN 'email' WHEN 3 THEN 'phone' END AS matched_by,
  count(b.dealid) AS deals, min(b.dealid) AS first_dealid, count(*) FILTER (d.created >= i.day) AS new_leads,
  count(*) FILTER (d.sold >= i.day) AS sales
FROM i LEFT JOIN b ON b.entry_id = i.entry_id AND b.r = b.best LEFT JOIN d ON d.dealid = b.dealid GROUP BY i.entry_id
"""
