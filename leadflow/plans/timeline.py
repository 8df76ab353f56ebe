"""The whole history of every lead in one ordered table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import sqltext as S
from leadflow.operators.core import sequence_within_key
from leadflow.plans.graph import CONTACT_MERGE_SQL, DISPO_UPSERT_SQL, TOUCH_TABLE_BUILD_SQL, contact_merge, dispo_edges, touch_table
from leadflow.plans.inbound import inbound_deals
from leadflow.sources.store import new_location, write_parquet
from leadflow.sources.tables import Tables

#: Order of events of the same instant.
KINDS = ("created", "inbound", "message", "dispo", "sold")


def contact_timeline(contacts: DataFrame, edges: DataFrame, touches: DataFrame, inbound: DataFrame) -> DataFrame:
    """Events of every contact, numbered from 1 in time; events without a time or of unknown deals are left out.

    ``inbound`` has a row per entry and deal. Events are numbered within the days
    of a contact, so that one with a very long history is spread over its days.
    """
    none = F.lit(None)

    def events(rows: DataFrame, kind: str, at: str, label: Column = none, key: Column = none, userid: Column = none) -> DataFrame:
        return rows.select(
            "dealid", F.col(at).cast("timestamp_ntz").alias("happened_at"), F.lit(kind).alias("kind"),
            label.cast("string").alias("label"), key.cast("string").alias("event_key"), userid.cast("bigint").alias("userid"),
        )

    logged = (
        events(edges, "dispo", "date", F.col("type"), F.col("dispid"), F.col("userid"))
        .union(events(touches, "message", "date_sent", F.col("campaign_key"), F.col("touch_key")))
        .union(events(inbound, "inbound", "received_at", F.col("feed"), F.col("entry_id")))
        .join(contacts.select("dealid"), "dealid", "left_semi")
    )
    everything = logged.union(events(contacts, "created", "datecr")).union(events(contacts, "sold", "salesdate"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    numbered = sequence_within_key(
        everything.where("happened_at is not null"), "dealid", F.to_date("happened_at"), ["happened_at", rank, "event_key", "label"]
    )
    return numbered.select("dealid", F.col("_pos").alias("seq"), "happened_at", "kind", "label", "event_key", "userid")


def run_contact_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the timeline and return it."""
    t = Tables(spark, base_dir)
    events = contact_timeline(
        contact_merge(t.deals), dispo_edges(t.dispos), touch_table(t), inbound_deals(t.inbound_contacts, t.deals)
    )
    return write_parquet(events, new_location(spark, "contact_timeline"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

CONTACT_TIMELINE_SQL = f"""
WITH c AS ({CONTACT_MERGE_SQL}), m AS (
  SELECT entry_id, feed, received_at, 1 AS r, d.dealid FROM inbound_contacts i JOIN deals d ON d.dealid = i.dealid
  UNION SELECT entry_id, feed, received_at, 2, d.dealid FROM inbound_contacts i JOIN deals d ON {S.email('d.EmailAddress')} = {S.email('i.email')}
  UNION SELECT entry_id, feed, received_at, 3, d.dealid FROM inbound_contacts i JOIN deals d ON {S.phone('d.HomePhone')} = {S.phone('i.phone_number')}
  UNION SELECT entry_id, feed, received_at, 3, d.dealid FROM inbound_contacts i JOIN deals d ON {S.phone('d.SecondaryPhone')} = {S.phone('i.phone_number')}
), e AS (
  SELECT dealid, datecr::TIMESTAMP AS happened_at, 'created' AS kind, NULL::VARCHAR AS label, NULL::VARCHAR AS event_key, NULL::BIGINT AS userid FROM c
  UNION ALL SELECT dealid, salesdate, 'sold', NULL, NULL, NULL FROM c
  UNION ALL SELECT dealid, date, 'dispo', type, dispid::VARCHAR, userid FROM ({DISPO_UPSERT_SQL})
  UNION ALL SELECT dealid, date_sent, 'message', campaign_key, touch_key, NULL FROM ({TOUCH_TABLE_BUILD_SQL})
  UNION ALL SELECT dealid, received_at, 'inbound', feed, entry_id::VARCHAR, NULL
    FROM (SELECT * FROM m QUALIFY r = min(r) OVER (PARTITION BY entry_id))
)
SELECT dealid, row_number() OVER (
    PARTITION BY dealid ORDER BY happened_at, list_position({list(KINDS)}, kind), event_key, label
  )::INT AS seq, happened_at, kind, label, event_key, userid
FROM e WHERE happened_at IS NOT NULL AND dealid IN (SELECT dealid FROM c)
"""
