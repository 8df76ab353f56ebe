"""Campaign and sales reports over the contact graph tables.

Edge tables are aggregated per deal (or per deal and day) before they meet
another edge table, so a contact with thousands of dispos or touches never
multiplies rows. The conversion window is counted without pairing every
touch with every sale: sales are counted per (deal, day), and each touch
looks into the two time buckets that its window can cover.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import sqltext as S
from leadflow.functions.classify import SALE_LABEL
from leadflow.plans.graph import (
    CONTACT_MERGE_SQL,
    DISPO_UPSERT_SQL,
    SMS_TOUCHES_SQL,
    TOUCH_TABLE_BUILD_SQL,
    contact_merge,
    dispo_edges,
    sms_campaign_load,
    touch_table,
)
from leadflow.operators.core import top_per_key
from leadflow.operators.intervals import join_within
from leadflow.sources.tables import Tables

WON_STATUSES = ("6", "7")
PERIOD = (dt.date(2019, 1, 1), dt.date(2019, 1, 24))
CAMPAIGN_PERIOD = (dt.date(2019, 1, 1), dt.date(2019, 1, 26))
CONVERSION_DAYS = 7
CLOSE_DAYS = 2


def in_period(c: str, period: tuple[dt.date, dt.date]):
    """Strictly between the two bounds (both ends open)."""
    return (F.col(c) > F.lit(period[0])) & (F.col(c) < F.lit(period[1]))


def won(contacts: DataFrame) -> DataFrame:
    return contacts.where(F.col("status").isin(*WON_STATUSES))


def sold_email_touches(contacts, edges, touches, period=PERIOD) -> DataFrame:
    """Period sales with a completed-sale edge and email touches: campaign names in order."""
    sold = contacts.where(in_period("salesdate", period)).join(
        edges.where(F.col("type") == SALE_LABEL).select("dealid"), "dealid", "left_semi"
    )
    email = touches.where(F.col("type") == "email").join(sold.select("dealid"), "dealid", "left_semi")
    per_deal = email.groupBy("dealid").agg(
        F.count("*").alias("touches"),
        F.array_sort(
            F.collect_list(F.struct(F.col("date_sent").isNull().alias("k0"), "date_sent", "touch_key", "name"))
        ).alias("_seq"),
    )
    names = F.filter(F.transform("_seq", lambda x: x["name"]), lambda n: n.isNotNull())
    return sold.join(per_deal, "dealid").select(
        "dealid", "datecr", "salesdate", "email", names.alias("messages"), "touches"
    )


def sales_activity(contacts, edges, period=PERIOD) -> DataFrame:
    sold = won(contacts).where(in_period("salesdate", period)).select("dealid", "datecr", "salesdate", "email")
    mine = edges.join(sold.select("dealid"), "dealid", "left_semi")
    return sold.join(mine.groupBy("dealid").agg(F.count("*").alias("dispos")), "dealid")


def new_lead_activity(contacts, edges, period=PERIOD) -> DataFrame:
    created = contacts.where(in_period("datecr", period)).select("dealid", "datecr", "sold", "cancel")
    mine = edges.join(created.select("dealid"), "dealid", "left_semi")
    per_deal = mine.groupBy("dealid").agg(
        F.count("*").alias("dispos"),
        F.array_sort(F.collect_list(F.struct(F.col("date").isNull().alias("k0"), "date", "dispid", "type"))).alias(
            "_seq"
        ),
    )
    return created.join(per_deal, "dealid").select(
        "dealid", "datecr", "dispos", "sold", "cancel", F.transform("_seq", lambda x: x["type"]).alias("types")
    )


def post_campaign_closes(contacts, edges, sms_touches, days: int = CLOSE_DAYS) -> DataFrame:
    """SMS recipients who bought within ``days`` after the drop, with dispo counts."""
    t = sms_touches.select("dealid", "campaign_key", "name", "version", F.to_date("date_sent").alias("d"))
    c = contacts.select("dealid", "status", "salesdate", "datecr", "dateASAP", "days")
    closes = t.join(c, "dealid").where(
        (F.col("salesdate") > F.col("d")) & (F.col("salesdate") < F.date_add("d", days))
    )
    per_day = edges.join(closes.select("dealid"), "dealid", "left_semi").groupBy("dealid", "date").agg(
        F.count("*").alias("n")
    )
    joined = closes.join(per_day, "dealid", "left")
    return joined.groupBy(
        "dealid", "campaign_key", "name", "version", "status", "salesdate", "datecr", "dateASAP", "days"
    ).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("all_dispos"),
        F.coalesce(F.sum(F.when(F.col("date") > F.col("d"), F.col("n"))), F.lit(0)).alias("after"),
    )


def last_message(contacts, touches) -> DataFrame:
    mine = touches.join(won(contacts).select("dealid"), "dealid", "left_semi")
    per_deal = mine.groupBy("dealid").agg(
        F.count("*").alias("messages"),
        F.max(F.when(F.col("date_sent").isNotNull(), F.struct("date_sent", "touch_key", "name", "type"))).alias(
            "_last"
        ),
    )
    return (
        won(contacts)
        .join(per_deal, "dealid", "left")
        .select(
            "dealid",
            "datecr",
            "dateASAP",
            "salesdate",
            "email",
            F.coalesce("messages", F.lit(0)).alias("messages"),
            F.col("_last.name").alias("last_name"),
            F.col("_last.type").alias("last_type"),
        )
    )


def period_campaigns(contacts, touches, period=CAMPAIGN_PERIOD) -> DataFrame:
    sold = won(contacts).where(in_period("salesdate", period)).select("dealid", "salesdate", "email")
    camps = (
        touches.join(sold.select("dealid"), "dealid", "left_semi")
        .groupBy("dealid", "campaign_key")
        .agg(F.max("name").alias("name"))
    )
    return sold.join(camps, "dealid", "left").select("dealid", "salesdate", "email", "campaign_key", "name")


def conversion_window(touches, edges, email_campaigns, days: int = CONVERSION_DAYS) -> DataFrame:
    """Per campaign: (touch, completed sale) pairs with the sale strictly inside (sent, sent + days)."""
    sales = (
        edges.where((F.col("type") == SALE_LABEL) & F.col("date").isNotNull())
        .groupBy("dealid", F.col("date").alias("day"))
        .agg(F.count("*").alias("sales"))
    )
    dated = (
        touches.where(F.col("date_sent").isNotNull()).select("dealid", "campaign_key", "name", "date_sent")
        .join(sales.select("dealid"), "dealid", "left_semi")
    )
    # A sale counts from its midnight on, so the first day that may follow a message is the next one.
    sent_day = F.to_date("date_sent")
    spans = dated.select("*", F.date_add(sent_day, 1).alias("first"), F.date_add(sent_day, days).alias("last"))
    pairs = join_within(spans, sales, "dealid", "first", "last", "day", days)
    pairs = pairs.where(F.col("day").cast("timestamp_ntz") < F.col("date_sent") + F.expr(f"INTERVAL {days} DAYS"))
    per_campaign = pairs.groupBy("campaign_key").agg(
        F.max("name").alias("name"), F.sum("sales").alias("conversions")
    )
    sent = email_campaigns.select(
        F.concat(F.lit("email|"), F.col("id").cast("string")).alias("campaign_key"), F.col("sent_count").alias("sent")
    )
    return per_campaign.join(sent, "campaign_key", "left").select("campaign_key", "name", "sent", "conversions")


def touch_to_sale_gap(contacts, touches) -> DataFrame:
    sold = contacts.where(F.col("salesdate").isNotNull()).select("dealid", "salesdate")
    before = touches.where(F.col("date_sent").isNotNull()).join(sold, "dealid").where(
        F.to_date("date_sent") <= F.col("salesdate")
    )
    per_deal = before.groupBy("dealid", "salesdate").agg(
        F.count("*").alias("touches_before"), F.max(F.struct("date_sent", "touch_key", "type")).alias("_last")
    )
    return per_deal.select(
        "dealid",
        "salesdate",
        "touches_before",
        F.col("_last.date_sent").alias("last_touch"),
        F.datediff("salesdate", F.to_date("_last.date_sent")).alias("gap_days"),
        F.col("_last.type").alias("last_type"),
    )


def campaign_reach_summary(contacts, touches) -> DataFrame:
    per_pair = touches.groupBy("campaign_key", "dealid").agg(
        F.count("*").alias("n"),
        F.min("date_sent").alias("first_sent"),
        F.max("type").alias("type"),
        F.max("name").alias("name"),
    )
    joined = per_pair.join(contacts.select("dealid", "salesdate"), "dealid", "left")
    out = joined.groupBy("campaign_key").agg(
        F.max("type").alias("type"),
        F.max("name").alias("name"),
        F.sum("n").alias("touches"),
        F.count("*").alias("contacts"),
        F.count_if(F.col("salesdate") >= F.to_date("first_sent")).alias("sold_after"),
    )
    return out.withColumn("sale_share", F.col("sold_after") / F.col("contacts"))


def email_engagement_reconciliation(email_campaigns, sends) -> DataFrame:
    """Reported sent/read counters of each campaign against the synced sends and reads."""
    latest = top_per_key(sends, "id", ["synced_at"], payload=["email_id", "is_read", "open_count"])
    per_campaign = latest.groupBy("email_id").agg(
        F.count("*").alias("sends"),
        F.count_if(F.col("is_read").isin("1", "true")).alias("reads"),
        F.sum("open_count").alias("opens"),
    )
    c = email_campaigns.select("id", "name", F.col("sent_count").alias("reported_sent"),
                               F.col("read_count").alias("reported_read"))
    joined = c.join(per_campaign, c["id"] == per_campaign["email_id"], "left")
    return joined.select(
        "id",
        "name",
        "reported_sent",
        F.coalesce("sends", F.lit(0)).alias("sends"),
        "reported_read",
        F.coalesce("reads", F.lit(0)).alias("reads"),
        F.coalesce("opens", F.lit(0)).cast("bigint").alias("opens"),
        (F.col("reported_sent") - F.coalesce("sends", F.lit(0))).alias("sent_gap"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of dumps


def _graph(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return t, contact_merge(t.deals), dispo_edges(t.dispos)


def run_sold_email_touches(spark: SparkSession, base_dir: str) -> DataFrame:
    t, contacts, edges = _graph(spark, base_dir)
    return sold_email_touches(contacts, edges, touch_table(t))


def run_sales_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    _, contacts, edges = _graph(spark, base_dir)
    return sales_activity(contacts, edges)


def run_new_lead_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    _, contacts, edges = _graph(spark, base_dir)
    return new_lead_activity(contacts, edges)


def run_post_campaign_closes(spark: SparkSession, base_dir: str) -> DataFrame:
    t, contacts, edges = _graph(spark, base_dir)
    _, sms = sms_campaign_load(t.drop_manifest, t.drop_recipients, t.deals)
    return post_campaign_closes(contacts, edges, sms)


def run_last_message(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return last_message(contact_merge(t.deals), touch_table(t))


def run_period_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return period_campaigns(contact_merge(t.deals), touch_table(t))


def run_conversion_window(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return conversion_window(touch_table(t), dispo_edges(t.dispos), t.email_campaigns)


def run_touch_to_sale_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return touch_to_sale_gap(contact_merge(t.deals), touch_table(t))


def run_campaign_reach_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return campaign_reach_summary(contact_merge(t.deals), touch_table(t))


def run_email_engagement_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return email_engagement_reconciliation(t.email_campaigns, t.email_sends)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_C = f"({CONTACT_MERGE_SQL})"
_E = f"({DISPO_UPSERT_SQL})"
_T = f"({TOUCH_TABLE_BUILD_SQL})"
_P = "salesdate > DATE '2019-01-01' AND salesdate < DATE '2019-01-24'"

SOLD_EMAIL_TOUCHES_SQL = f"""
WITH c AS (SELECT * FROM {_C} WHERE {_P} AND dealid IN (SELECT dealid FROM {_E} WHERE type = {S.q(SALE_LABEL)})),
t AS (SELECT * FROM {_T} WHERE type = 'email')
SELECT c.dealid, c.datecr, c.salesdate, c.email,
  coalesce(list(t.name ORDER BY t.date_sent NULLS LAST, t.touch_key) FILTER (WHERE t.name IS NOT NULL), []) AS messages,
  count(*) AS touches
FROM c JOIN t ON t.dealid = c.dealid GROUP BY c.dealid, c.datecr, c.salesdate, c.email
"""

SALES_ACTIVITY_SQL = f"""
SELECT c.dealid, c.datecr, c.salesdate, c.email, count(*) AS dispos
FROM {_C} c JOIN {_E} e ON e.dealid = c.dealid
WHERE c.status IN ('6', '7') AND c.{_P} GROUP BY 1, 2, 3, 4
"""

NEW_LEAD_ACTIVITY_SQL = f"""
SELECT c.dealid, c.datecr, count(*) AS dispos, c.sold, c.cancel,
  list(e.type ORDER BY e.date NULLS LAST, e.dispid) AS types
FROM {_C} c JOIN {_E} e ON e.dealid = c.dealid
WHERE c.datecr > DATE '2019-01-01' AND c.datecr < DATE '2019-01-24' GROUP BY 1, 2, 4, 5
"""

POST_CAMPAIGN_CLOSES_SQL = f"""
WITH t AS (SELECT dealid, campaign_key, name, version, date_sent::DATE AS d FROM ({SMS_TOUCHES_SQL})),
x AS (SELECT t.*, c.status, c.salesdate, c.datecr, c.dateASAP, c.days FROM t JOIN {_C} c USING (dealid)
      WHERE c.salesdate > t.d AND c.salesdate < t.d + 2)
SELECT x.dealid, campaign_key, name, version, status, salesdate, datecr, dateASAP, days,
  count(e.dealid) AS all_dispos, count(e.dealid) FILTER (WHERE e.date > x.d) AS after
FROM x LEFT JOIN {_E} e ON e.dealid = x.dealid
GROUP BY x.dealid, campaign_key, name, version, status, salesdate, datecr, dateASAP, days
"""

LAST_MESSAGE_SQL = f"""
WITH n AS (SELECT dealid, count(*) AS messages FROM {_T} GROUP BY dealid),
l AS (SELECT dealid, name AS last_name, type AS last_type FROM {_T} WHERE date_sent IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY dealid ORDER BY date_sent DESC, touch_key DESC) = 1)
SELECT c.dealid, c.datecr, c.dateASAP, c.salesdate, c.email, coalesce(n.messages, 0) AS messages, l.last_name, l.last_type
FROM {_C} c LEFT JOIN n ON n.dealid = c.dealid LEFT JOIN l ON l.dealid = c.dealid WHERE c.status IN ('6', '7')
"""

PERIOD_CAMPAIGNS_SQL = f"""
WITH c AS (SELECT * FROM {_C} WHERE status IN ('6', '7') AND salesdate > DATE '2019-01-01' AND salesdate < DATE '2019-01-26'),
t AS (SELECT DISTINCT dealid, campaign_key, name FROM {_T})
SELECT c.dealid, c.salesdate, c.email, t.campaign_key, t.name FROM c LEFT JOIN t ON t.dealid = c.dealid
"""

CONVERSION_WINDOW_SQL = f"""
WITH s AS (SELECT dealid, date::TIMESTAMP AS ts FROM {_E} WHERE type = {S.q(SALE_LABEL)} AND date IS NOT NULL),
p AS (SELECT t.campaign_key, t.name FROM {_T} t JOIN s ON s.dealid = t.dealid
      WHERE t.date_sent IS NOT NULL AND s.ts > t.date_sent AND s.ts < t.date_sent + INTERVAL 7 DAY)
SELECT campaign_key, max(p.name) AS name, max(c.sent_count) AS sent, count(*) AS conversions
FROM p LEFT JOIN email_campaigns c ON 'email|' || c.id = p.campaign_key GROUP BY campaign_key
"""

TOUCH_TO_SALE_GAP_SQL = f"""
SELECT c.dealid, c.salesdate, count(*) AS touches_before, max(t.date_sent) AS last_touch,
  datediff('day', max(t.date_sent)::DATE, c.salesdate)::INT AS gap_days,
  arg_max(t.type, (t.date_sent, t.touch_key)) AS last_type
FROM {_C} c JOIN {_T} t ON t.dealid = c.dealid
WHERE c.salesdate IS NOT NULL AND t.date_sent IS NOT NULL AND t.date_sent::DATE <= c.salesdate
GROUP BY c.dealid, c.salesdate
"""

CAMPAIGN_REACH_SUMMARY_SQL = f"""
WITH p AS (SELECT campaign_key, dealid, count(*) AS n, min(date_sent) AS first_sent, max(type) AS type, max(name) AS name
           FROM {_T} GROUP BY 1, 2)
SELECT campaign_key, max(type) AS type, max(name) AS name, sum(n)::BIGINT AS touches, count(*) AS contacts,
  count(*) FILTER (WHERE c.salesdate >= p.first_sent::DATE) AS sold_after,
  count(*) FILTER (WHERE c.salesdate >= p.first_sent::DATE) / count(*) AS sale_share
FROM p LEFT JOIN {_C} c USING (dealid) GROUP BY campaign_key
"""

EMAIL_ENGAGEMENT_RECONCILIATION_SQL = """
WITH l AS (SELECT * FROM email_sends QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1),
a AS (SELECT email_id, count(DISTINCT id) AS sends, count(*) FILTER (WHERE is_read IN ('1', 'true')) AS reads,
      sum(open_count) AS opens FROM l GROUP BY email_id)
SELECT c.id, c.name, c.sent_count AS reported_sent, coalesce(a.sends, 0) AS sends, c.read_count AS reported_read,
  coalesce(a.reads, 0) AS reads, coalesce(a.opens, 0)::BIGINT AS opens, c.sent_count - coalesce(a.sends, 0) AS sent_gap
FROM email_campaigns c LEFT JOIN a ON a.email_id = c.id
"""


# ---------------------------------------------------------------------------
# SMS drop performance

SMS_WINDOW_DAYS = 7


def sms_drop_performance(contacts, edges, sms_touches, days: int = SMS_WINDOW_DAYS, close_days: int = CLOSE_DAYS):
    """Per SMS drop (campaign and date): recipients, recipients reached by a contacted dispo within
    ``days`` of the drop, and recipients who bought within ``close_days`` and within ``days``.

    "Within n days" is after the drop's day and before the n-th day after it, for dispos and sales.
    Dispos are reduced to distinct (deal, day) first; each recipient probes the days after its
    drop with an equi-join, so no recipient x dispo pairs are formed.
    """
    from leadflow.functions.classify import dispo_contact_type

    drops = sms_touches.select("dealid", "campaign_key", "name", F.to_date("date_sent").alias("d")).distinct()
    contacted_days = (
        edges.where((dispo_contact_type("type") == "Contacted") & F.col("date").isNotNull())
        .select("dealid", F.col("date").alias("day"))
        .distinct()
    )
    probes = drops.select("dealid", "campaign_key", "d", F.explode(F.sequence(F.lit(1), F.lit(days - 1))).alias("k"))
    probes = probes.withColumn("day", F.date_add("d", F.col("k")))
    reached = (
        probes.join(contacted_days, ["dealid", "day"], "left_semi")
        .select("dealid", "campaign_key", "d")
        .distinct()
        .withColumn("reached", F.lit(True))
    )
    sold = contacts.select("dealid", "salesdate")
    per_recipient = drops.join(sold, "dealid", "left").join(reached, ["dealid", "campaign_key", "d"], "left")
    after = F.col("salesdate") > F.col("d")
    return per_recipient.groupBy("campaign_key", F.col("d").alias("drop_date")).agg(
        F.max("name").alias("name"),
        F.count("*").alias("recipients"),
        F.count_if(F.coalesce(F.col("reached"), F.lit(False))).alias("contacted"),
        F.count_if(after & (F.col("salesdate") < F.date_add("d", close_days))).alias("sold_2d"),
        F.count_if(after & (F.col("salesdate") < F.date_add("d", days))).alias("sold_7d"),
    )


def run_sms_drop_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    t, contacts, edges = _graph(spark, base_dir)
    _, sms = sms_campaign_load(t.drop_manifest, t.drop_recipients, t.deals)
    return sms_drop_performance(contacts, edges, sms)


def _sms_perf_sql() -> str:
    from leadflow.functions.classify import CONTACT_TYPE_DEFAULT, CONTACT_TYPE_RULES

    ct = S.classify("type", CONTACT_TYPE_RULES, CONTACT_TYPE_DEFAULT)
    return f"""
WITH t AS (SELECT DISTINCT dealid, campaign_key, name, date_sent::DATE AS d FROM ({SMS_TOUCHES_SQL})),
e AS (SELECT DISTINCT dealid, date FROM {_E} WHERE {ct} = 'Contacted' AND date IS NOT NULL),
r AS (SELECT DISTINCT t.dealid, t.campaign_key, t.d FROM t JOIN e ON e.dealid = t.dealid AND e.date > t.d AND e.date < t.d + 7)
SELECT t.campaign_key, max(t.name) AS name, t.d AS drop_date, count(*) AS recipients,
  count(r.dealid) AS contacted,
  count(*) FILTER (WHERE c.salesdate > t.d AND c.salesdate < t.d + 2) AS sold_2d,
  count(*) FILTER (WHERE c.salesdate > t.d AND c.salesdate < t.d + 7) AS sold_7d
FROM t LEFT JOIN {_C} c ON c.dealid = t.dealid
LEFT JOIN r ON r.dealid = t.dealid AND r.campaign_key = t.campaign_key AND r.d = t.d
GROUP BY t.campaign_key, t.d
"""


SMS_DROP_PERFORMANCE_SQL = _sms_perf_sql()
