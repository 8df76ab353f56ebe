"""What followed: sales after an agent's last contact, time to sale, overdue files, mail to hold back.

Large tables are reduced by partially aggregated groupings first. Windows run
only over the small tables of counts that remain (per source or stage and
number of days), so no window sees the rows of a hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions import sqltext as S
from leadflow.functions.classify import MILESTONES, SALE_LABEL
from leadflow.functions.clean import clean_email, parse_ymd
from leadflow.operators.core import null_if_zero
from leadflow.plans.audiences import is_do_not_contact
from leadflow.plans.dispos import LAST_AGENT_SQL, last_agent
from leadflow.plans.graph import CONTACT_MERGE_SQL, DISPO_UPSERT_SQL, TOUCH_TABLE_BUILD_SQL, contact_merge, dispo_upsert, touch_table
from leadflow.plans.leads import LEAD_SOURCE_TIERS_SQL, with_source
from leadflow.plans.reports import WON_STATUSES
from leadflow.plans.stages import AS_OF, SOLD_STATUS, STAGE_EVENTS_SQL, stage_events, stage_stays, stays_sql
from leadflow.sources.store import new_location, write_parquet
from leadflow.sources.tables import Tables

CLOSED_STAGE = "Closed"
AUTOMATED_USER = 1


def _unsold(salesdate: str) -> Column:
    """No sales date was entered: null, empty or only spaces."""
    return F.col(salesdate).isNull() | (F.trim(salesdate) == "")


def agent_conversion_after_contact(dispos: DataFrame, agents: DataFrame, deals: DataFrame) -> DataFrame:
    """Per last agent and month of creation: deals that sold after, on and before the agent's last contact.

    Deals sold by the day of the contact had no sale left to win, so ``rate``
    leaves them out. Deals with an unreadable date are not counted, nor are
    contacts by the automated user or by nobody known.
    """
    contact = last_agent(dispos, agents).select("dealid", "userid", "date").where(
        (F.col("userid") != AUTOMATED_USER) & F.col("date").isNotNull()
    )
    dated = deals.select(
        "dealid", F.trunc(parse_ymd("datecr"), "month").alias("month"), parse_ymd("salesdate").alias("sold_on"),
        _unsold("salesdate").alias("unsold"),
    ).where(F.col("month").isNotNull() & (F.col("unsold") | F.col("sold_on").isNotNull()))
    counts = contact.join(dated, "dealid").groupBy("userid", "month").agg(
        F.count("*").alias("deals"),
        F.count_if(F.col("sold_on") > F.col("date")).alias("sold_after"),
        F.count_if(F.col("sold_on") == F.col("date")).alias("sold_same_day"),
        F.count_if(F.col("sold_on") < F.col("date")).alias("sold_before"),
    )
    open_deals = F.col("deals") - F.col("sold_same_day") - F.col("sold_before")
    return counts.withColumn("rate", F.col("sold_after") / null_if_zero(open_deals))


def time_to_sale_curve(deals: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per lead source, the share of leads still unsold after each number of days (Kaplan-Meier).

    An unsold lead counts as at risk only for the days it was watched.
    """
    created, sold_on, end = parse_ymd("datecr"), parse_ymd("salesdate"), F.lit(as_of)
    leads = with_source(deals).select(
        "source", created.alias("created"), sold_on.alias("sold_on"), _unsold("salesdate").alias("unsold")
    ).where(F.col("created") < end)
    sale = (F.col("sold_on") >= F.col("created")) & (F.col("sold_on") < end)
    watched = F.col("unsold") | (F.col("sold_on") >= end)
    days = F.when(sale, F.datediff("sold_on", "created")).when(watched, F.datediff(end, "created"))
    counts = leads.select("source", days.alias("days"), sale.alias("sale")).where("days is not null").groupBy("source", "days").agg(
        F.count("*").alias("leads"), F.count_if("sale").alias("sold")
    )
    by_source = Window.partitionBy("source")
    at_risk = F.sum("leads").over(by_source.orderBy(F.desc("days")))
    return (
        counts.withColumn("at_risk", at_risk).where("sold > 0")
        .withColumn("unsold_share", F.product(1 - F.col("sold") / F.col("at_risk")).over(by_source.orderBy("days")))
        .select("source", "days", "at_risk", "sold", "unsold_share")
    )


def overdue_files(events: DataFrame, property_files: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Open files that have been in their stage longer than nine in ten completed stays in it."""
    stays = stage_stays(events.where(~F.col("stage").isin(*MILESTONES)))
    complete = stays.where("left_on is not null").groupBy("stage", F.datediff("left_on", "entered").alias("days")).agg(
        F.count("*").alias("stays")
    )
    by_stage = Window.partitionBy("stage")
    limits = (
        complete.withColumn("within", F.sum("stays").over(by_stage.orderBy("days")))
        .withColumn("all", F.sum("stays").over(by_stage)).where(F.col("within") * 10 >= F.col("all") * 9)
        .groupBy("stage").agg(F.min("days").alias("limit_days"))
    )
    waiting = stays.where(F.col("left_on").isNull() & (F.col("stage") != CLOSED_STAGE)).select(
        "propertyid", "stage", "entered", F.datediff(F.lit(as_of), "entered").alias("days")
    )
    still_open = property_files.select("propertyid", "status").where(F.col("status").isNull() | (F.col("status") != SOLD_STATUS))
    return waiting.join(limits, "stage").where("days > limit_days").join(still_open, "propertyid").select(
        "propertyid", "status", "stage", "entered", "days", "limit_days"
    )


def outbound_suppression(deals: DataFrame, feedback: DataFrame) -> DataFrame:
    """Every address that outbound mail must skip, with the reasons and the number of deals that carry it.

    Resubscribing lifts an unsubscription, nothing else. Deals and feedback
    meet in one aggregate per address, so a shared address is no hot join key.
    """
    no = F.lit(False)
    carried = deals.select(
        clean_email(F.trim("EmailAddress")).alias("email"), is_do_not_contact().alias("dnc"), F.lit(1).alias("deal")
    )
    reported = feedback.select(
        clean_email(F.trim("email_address")).alias("email"), "status",
        F.when(F.col("status").isin("unsubscribed", "resubscribed"), F.struct("status_at", "rowid", "status")).alias("choice"),
    )
    flags = carried.unionByName(reported, allowMissingColumns=True).where("email is not null").groupBy("email").agg(
        F.coalesce(F.max("dnc"), no).alias("dnc"),
        F.coalesce(F.max(F.col("status") == "bounced"), no).alias("bounced"),
        F.coalesce(F.max(F.col("status") == "complained"), no).alias("complained"),
        F.coalesce(F.max("choice")["status"] == "unsubscribed", no).alias("unsubscribed"),
        F.count("deal").alias("deals"),
    )
    return flags.where("dnc or bounced or complained or unsubscribed")


REVIEW_COUNTS = (
    "leads", "leads_worked", "won", "won_cancelled", "won_touched", "won_dispos", "dispos", "completed_sales", "messages",
)


def monthly_business_review(contacts: DataFrame, edges: DataFrame, touches: DataFrame) -> DataFrame:
    """Leads, won sales, calls and messages of every month in one table.

    Calls and messages are reduced to one row per contact before they meet the
    contacts, and each table to one row per month before the months are put together.
    """
    worked = edges.groupBy("dealid").agg(F.count("*").alias("edges"))
    touched = touches.select("dealid").distinct().withColumn("touched", F.lit(True))
    known = contacts.join(worked, "dealid", "left").join(touched, "dealid", "left")

    def month(day: str) -> Column:
        return F.trunc(F.to_date(day), "month").alias("month")

    parts = [
        known.groupBy(month("datecr")).agg(
            F.count("*").alias("leads"), F.count("edges").alias("leads_worked")
        ),
        known.where(F.col("status").isin(*WON_STATUSES)).groupBy(month("salesdate")).agg(
            F.count("*").alias("won"), F.count_if(F.col("cancel") == "1").alias("won_cancelled"),
            F.count("touched").alias("won_touched"), F.sum("edges").alias("won_dispos"),
        ),
        edges.groupBy(month("date")).agg(
            F.count("*").alias("dispos"), F.count_if(F.col("type") == SALE_LABEL).alias("completed_sales")
        ),
        touches.groupBy(month("date_sent")).agg(F.count("*").alias("messages")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.where("month is not null").groupBy("month").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in REVIEW_COUNTS]
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of dumps


def run_agent_conversion_after_contact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return agent_conversion_after_contact(t.dispos, t.agents, t.deals)


def run_time_to_sale_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_to_sale_curve(Tables(spark, base_dir).deals)


def run_overdue_files(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return overdue_files(stage_events(t.property_files, t.admin_log, t.stage_log), t.property_files)


def run_outbound_suppression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the suppression list."""
    t = Tables(spark, base_dir)
    return write_parquet(outbound_suppression(t.deals, t.email_feedback), new_location(spark, "outbound_suppression"))


def run_monthly_business_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the monthly report. Calls and messages are read more than once, so they are written first."""
    t = Tables(spark, base_dir)
    root = new_location(spark, "monthly_review")
    edges = write_parquet(dispo_upsert(t.dispos), f"{root}/edges")
    touches = write_parquet(touch_table(t).select("dealid", "date_sent"), f"{root}/touches")
    return write_parquet(monthly_business_review(contact_merge(t.deals), edges, touches), f"{root}/report")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_UNSOLD = "(salesdate IS NULL OR trim(salesdate) = '')"
_END = f"DATE '{AS_OF.isoformat()}'"

AGENT_CONVERSION_AFTER_CONTACT_SQL = f"""
WITH d AS (
  SELECT dealid, date_trunc('month', {S.ymd('datecr')})::DATE AS month, {S.ymd('salesdate')} AS s FROM deals
  WHERE {S.ymd('datecr')} IS NOT NULL AND ({_UNSOLD} OR {S.ymd('salesdate')} IS NOT NULL)
), j AS (SELECT * FROM ({LAST_AGENT_SQL}) JOIN d USING (dealid) WHERE userid <> {AUTOMATED_USER} AND date IS NOT NULL)
SELECT userid, month, count(*) AS deals, count(*) FILTER (WHERE s > date) AS sold_after,
  count(*) FILTER (WHERE s = date) AS sold_same_day, count(*) FILTER (WHERE s < date) AS sold_before,
  count(*) FILTER (WHERE s > date) / nullif(count(*) FILTER (WHERE s IS NULL OR s > date), 0) AS rate
FROM j GROUP BY userid, month
"""

TIME_TO_SALE_CURVE_SQL = f"""
WITH l AS (
  SELECT source, {S.ymd('datecr')} AS c, {S.ymd('salesdate')} AS s, {_UNSOLD} AS unsold
  FROM deals JOIN ({LEAD_SOURCE_TIERS_SQL}) USING (dealid)
), t AS (
  SELECT source, s - c AS days, true AS sale FROM l WHERE c < {_END} AND s >= c AND s < {_END}
  UNION ALL SELECT source, {_END} - c, false FROM l WHERE c < {_END} AND (unsold OR s >= {_END})
), e AS (SELECT source, days, count(*) AS sold FROM t WHERE sale GROUP BY ALL),
r AS (
  SELECT e.source, e.days, e.sold, count(*) AS at_risk
  FROM e JOIN t ON t.source IS NOT DISTINCT FROM e.source AND t.days >= e.days GROUP BY ALL
)
SELECT source, days::INT AS days, at_risk, sold,
  product(1 - sold / at_risk) OVER (PARTITION BY source ORDER BY days) AS unsold_share
FROM r
"""

OVERDUE_FILES_SQL = f"""
WITH s AS ({stays_sql(STAGE_EVENTS_SQL, MILESTONES)}),
l AS (SELECT stage, quantile_disc(left_on - entered, 0.9) AS limit_days FROM s WHERE left_on IS NOT NULL GROUP BY stage)
SELECT s.propertyid, p.status, s.stage, s.entered, ({_END} - s.entered)::INT AS days, l.limit_days::INT AS limit_days
FROM s JOIN l USING (stage) JOIN property_files p USING (propertyid)
WHERE s.left_on IS NULL AND {_END} - s.entered > l.limit_days AND p.status IS DISTINCT FROM {S.q(SOLD_STATUS)}
  AND s.stage <> {S.q(CLOSED_STAGE)}
"""

OUTBOUND_SUPPRESSION_SQL = f"""
WITH d AS (
  SELECT {S.email('trim(EmailAddress)')} AS email, count(*) AS deals,
    bool_or(coalesce(contains(dnc, '1'), false) OR coalesce(contains({S.code('lastdispo')}, 'DNC'), false)) AS dnc
  FROM deals GROUP BY 1
), f AS (SELECT *, {S.email('trim(email_address)')} AS email FROM email_feedback),
b AS (
  SELECT email, coalesce(bool_or(status = 'bounced'), false) AS bounced, coalesce(bool_or(status = 'complained'), false) AS complained
  FROM f GROUP BY email
), u AS (
  SELECT email, status = 'unsubscribed' AS unsubscribed FROM f WHERE status IN ('unsubscribed', 'resubscribed')
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY status_at DESC, rowid DESC) = 1
), a AS (
  SELECT email, coalesce(dnc, false) AS dnc, coalesce(bounced, false) AS bounced, coalesce(complained, false) AS complained,
    coalesce(unsubscribed, false) AS unsubscribed, coalesce(deals, 0) AS deals
  FROM d FULL JOIN b USING (email) LEFT JOIN u USING (email)
)
SELECT * FROM a WHERE email IS NOT NULL AND (dnc OR bounced OR complained OR unsubscribed)
"""

MONTHLY_BUSINESS_REVIEW_SQL = f"""
WITH c AS ({CONTACT_MERGE_SQL}), e AS ({DISPO_UPSERT_SQL}), t AS ({TOUCH_TABLE_BUILD_SQL}),
n AS (SELECT dealid, count(*) AS n FROM e GROUP BY dealid),
k AS (SELECT c.*, n.n, c.dealid IN (SELECT dealid FROM t) AS touched FROM c LEFT JOIN n ON n.dealid = c.dealid),
p AS (
  SELECT datecr AS day, 'leads' AS what, 1 AS n FROM k
  UNION ALL SELECT datecr, 'leads_worked', 1 FROM k WHERE n > 0
  UNION ALL SELECT salesdate, 'won', 1 FROM k WHERE status IN ('6', '7')
  UNION ALL SELECT salesdate, 'won_cancelled', 1 FROM k WHERE status IN ('6', '7') AND cancel = '1'
  UNION ALL SELECT salesdate, 'won_touched', 1 FROM k WHERE status IN ('6', '7') AND touched
  UNION ALL SELECT salesdate, 'won_dispos', n FROM k WHERE status IN ('6', '7') AND n > 0
  UNION ALL SELECT date, 'dispos', 1 FROM e
  UNION ALL SELECT date, 'completed_sales', 1 FROM e WHERE type = {S.q(SALE_LABEL)}
  UNION ALL SELECT date_sent::DATE, 'messages', 1 FROM t
)
SELECT date_trunc('month', day)::DATE AS month,
  {', '.join(f"coalesce(sum(n) FILTER (WHERE what = '{name}'), 0)::BIGINT AS {name}" for name in REVIEW_COUNTS)}
FROM p WHERE day IS NOT NULL GROUP BY 1
"""
