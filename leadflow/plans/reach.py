"""How many contacts the messages reach, and how many messages are too many."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.intervals import total_before
from leadflow.plans.approx import SKETCH_LG_K
from leadflow.plans.graph import ENGAGEMENT_UPDATE_SQL, TOUCH_TABLE_BUILD_SQL, drop_touches, engagement_update, touch_table
from leadflow.sources.keyed_store import KeyedStore
from leadflow.sources.store import lasting_location, new_location, scratch_folder, write_parquet
from leadflow.sources.tables import Tables

PERIODS = ("week", "month", "quarter", "year")
RECENT_DAYS = 365
OPT_OUTS = ("unsubscribed", "complained")


# ---------------------------------------------------------------------------
# Reach of any period from stored days


def daily_store(spark: SparkSession, folder: str) -> KeyedStore:
    """The summaries of days and channels: messages, a mark of which ones, and a sketch of the contacts."""
    return KeyedStore(spark, folder, ["day", "channel"], "version")


def renew_days(touches: DataFrame, folder: str) -> DataFrame:
    """Bring the stored days up to date with ``touches``; returns the ledger of all runs.

    A day and channel is renewed only where the number of its messages or the mark
    of their keys differs from what is stored. Days that lost all messages stay
    with a count of zero.
    """
    spark = touches.sparkSession
    store = daily_store(spark, folder)
    with scratch_folder(spark, "daily-reach") as scratch:
        sent = write_parquet(
            touches.where("date_sent is not null").select(
                F.to_date("date_sent").alias("day"), F.col("type").alias("channel"), "dealid", F.xxhash64("touch_key").alias("mark")
            ),
            f"{scratch}/sent",
        )
        now = sent.groupBy("day", "channel").agg(F.count("*").alias("messages"), F.bit_xor("mark").alias("mark"))
        stored = store.rows(["messages", "mark"])
        if stored is not None:
            old = stored.select("day", "channel", F.col("messages").alias("_messages"), F.col("mark").alias("_mark"))
            now = now.join(old, ["day", "channel"], "full").where(
                "not (messages <=> _messages and mark <=> _mark) and not (messages is null and _messages = 0)"
            ).select("day", "channel", F.coalesce("messages", F.lit(0)).alias("messages"), "mark")
        changed = write_parquet(now, f"{scratch}/changed")
        sketches = sent.join(changed.select("day", "channel"), ["day", "channel"], "left_semi").groupBy("day", "channel").agg(
            F.hll_sketch_agg("dealid", SKETCH_LG_K).alias("contacts")
        )
        version = len(store.merges())
        store.merge(
            changed.join(sketches, ["day", "channel"], "left").withColumn("version", F.lit(version)),
            lambda rows: rows.agg(F.lit(version).alias("version"), F.count("*").alias("renewed"), F.sum("messages").alias("messages")),
        )
    return store.ledger()


def period_reach(days: DataFrame) -> DataFrame:
    """Messages and distinct contacts per calendar period and channel, from stored days alone."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start")) for p in PERIODS])
    rows = days.where("messages > 0").select(
        F.explode(starts).alias("in"), F.array("channel", F.lit("all")).alias("channels"), "messages", "contacts"
    )
    return rows.select("in.*", F.explode("channels").alias("channel"), "messages", "contacts").groupBy(
        "period", "start", "channel"
    ).agg(F.sum("messages").alias("messages"), F.hll_sketch_estimate(F.hll_union_agg("contacts")).alias("reach"))


def run_period_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = lasting_location(spark, "period_reach", base_dir)
    renew_days(touch_table(Tables(spark, base_dir)), folder)
    return period_reach(daily_store(spark, folder).rows(["messages", "contacts"]))


# ---------------------------------------------------------------------------
# Reading and opting out by the number of recent messages


def message_pressure(emails: DataFrame, drops: DataFrame, feedback: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Per number of messages that a contact got in the ``days`` before an email: emails, those read, and opt-outs.

    A contact's messages are not compared with each other: the messages before an
    email less those before the start of its window are the ones within it.
    """
    window = F.expr(f"INTERVAL {days} DAYS")
    left = feedback.where(F.col("status").isin(*OPT_OUTS)).select("send_id").distinct().withColumn("left", F.lit(True))
    with scratch_folder(emails.sparkSession, "message-pressure") as folder:
        sent = write_parquet(
            emails.where("date_sent is not null").join(left, "send_id", "left").select(
                "dealid", F.col("date_sent").alias("at"), (F.col("date_sent") - window).alias("since"), "is_read", "left"
            ),
            f"{folder}/emails",
        )
        others = drops.where("date_sent is not null").select("dealid", F.col("date_sent").alias("at"), F.lit(1).alias("n"))
        moments = others.union(sent.select("dealid", "at", F.lit(1))).union(sent.select("dealid", "since", F.lit(0)))
        moments = write_parquet(moments.groupBy("dealid", "at").agg(F.sum("n").alias("n")), f"{folder}/moments")
        before = write_parquet(total_before(moments, "dealid", "at", "n"), f"{folder}/before")
        recent = sent.join(before, ["dealid", "at"]).join(
            before.select("dealid", F.col("at").alias("since"), F.col("before").alias("_older")), ["dealid", "since"]
        )
        result = recent.groupBy((F.col("before") - F.col("_older")).alias("recent")).agg(
            F.count("*").alias("emails"), F.count_if("is_read").alias("read_emails"), F.count_if("left").alias("opt_outs")
        )
        return write_parquet(
            result.select(
                "*", (F.col("read_emails") / F.col("emails")).alias("read_rate"), (F.col("opt_outs") / F.col("emails")).alias("opt_out_rate")
            ),
            new_location(emails.sparkSession, "message-pressure-report"),
        )


def run_message_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return message_pressure(
        engagement_update(t.email_sends, t.email_campaigns, t.deals),
        drop_touches(t.drop_manifest, t.drop_recipients, t.deals),
        t.email_feedback,
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

#: The exact numbers that the estimates of ``period_reach`` are tested against.
PERIOD_REACH_EXACT_SQL = f"""
WITH m AS (SELECT dealid, type, date_sent::DATE AS day FROM ({TOUCH_TABLE_BUILD_SQL}) WHERE date_sent IS NOT NULL),
c AS (SELECT dealid, day, unnest([type, 'all']) AS channel FROM m),
p AS (SELECT dealid, day, channel, unnest({list(PERIODS)}) AS period FROM c)
SELECT period, date_trunc(period, day)::DATE AS start, channel, count(*) AS messages, count(DISTINCT dealid) AS reach
FROM p GROUP BY 1, 2, 3
"""

MESSAGE_PRESSURE_SQL = f"""
WITH m AS (
  SELECT dealid, type, send_id, count(*) OVER (
      PARTITION BY dealid ORDER BY date_sent RANGE BETWEEN INTERVAL {RECENT_DAYS} DAY PRECEDING AND CURRENT ROW
    ) - count(*) OVER (PARTITION BY dealid, date_sent) AS recent
  FROM ({TOUCH_TABLE_BUILD_SQL}) WHERE date_sent IS NOT NULL
), r AS (SELECT DISTINCT send_id, is_read FROM ({ENGAGEMENT_UPDATE_SQL})),
o AS (SELECT DISTINCT send_id AS gone FROM email_feedback WHERE status IN {OPT_OUTS})
SELECT recent, count(*) AS emails, count(*) FILTER (is_read) AS read_emails, count(gone) AS opt_outs,
  read_emails / emails AS read_rate, opt_outs / emails AS opt_out_rate
FROM m LEFT JOIN r USING (send_id) LEFT JOIN o ON o.gone = m.send_id WHERE type = 'email' GROUP BY recent
"""
