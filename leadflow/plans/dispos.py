"""Call-outcome (dispo) jobs: taxonomy, enrichment, counts, last agent, scorecard.

The dispo log is the largest table. Every job first reduces it to each
dispid's current row (latest ``exported_at``) with a partially aggregated
top-per-key, so re-exports and verbatim repeats count once and a deal with
thousands of rows is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import sqltext as S
from leadflow.functions.classify import (
    ADMIN_DISPO_PATTERNS,
    CONTACT_TYPE_DEFAULT,
    CONTACT_TYPE_RULES,
    ROLE_DEFAULT,
    ROLE_RULES,
    SALE_LABEL,
    SENTIMENT_DEFAULT,
    SENTIMENT_RULES,
    dispo_contact_type,
    dispo_role,
    dispo_sentiment,
    is_admin_dispo,
)
from leadflow.functions.clean import PLACEHOLDER_NAME, agent_display_name, parse_ymd
from leadflow.operators.core import current_rows, top_per_key
from leadflow.operators.relational import count_pivot
from leadflow.sources.store import new_location, write_parquet
from leadflow.sources.tables import Tables

CONTACT_TYPES = ("Admin", "Contacted", "Not Contacted")
DROPPED_DISPO_COLUMNS = ("description", "qareport2", "fronter", "status", "timezone", "timeEST")


def current_dispos(dispos: DataFrame, columns=("dealid", "userid", "dispo", "date")) -> DataFrame:
    """Each dispid's row with the latest ``exported_at``, keeping ``columns``."""
    slim = dispos.select("dispid", "exported_at", *columns)
    return current_rows(slim, "dispid", "exported_at")


def dispo_taxonomy(dispos: DataFrame) -> DataFrame:
    """Role, sentiment and contact type of every distinct lower-cased label."""
    labels = dispos.select(F.lower("dispo").alias("label")).where(F.col("label").isNotNull()).distinct()
    return labels.select(
        "label",
        dispo_role("label").alias("role"),
        dispo_sentiment("label").alias("sentiment"),
        dispo_contact_type("label").alias("contact_type"),
    )


def dispo_enrichment(dispos: DataFrame) -> DataFrame:
    """Typed, classified dispo rows: one output row per input row."""
    label = F.lower("dispo")
    return dispos.drop(*DROPPED_DISPO_COLUMNS).select(
        "dispid",
        "dealid",
        "userid",
        label.alias("dispo"),
        parse_ymd("date").alias("date"),
        "exported_at",
        dispo_role(label).alias("role"),
        dispo_sentiment(label).alias("sentiment"),
        dispo_contact_type(label).alias("contact_type"),
    )


def dispo_type_counts(dispos: DataFrame) -> DataFrame:
    """Per deal: current dispids by contact type; a type with none is NULL."""
    cur = current_dispos(dispos, ("dealid", "dispo")).where(F.col("dispo").isNotNull())
    typed = cur.select("dealid", dispo_contact_type(F.lower("dispo")).alias("t"))
    return count_pivot(typed, "dealid", "t", CONTACT_TYPES, ["admin", "contacted", "not_contacted"])


def last_agent(dispos: DataFrame, agents: DataFrame) -> DataFrame:
    """Per deal: newest non-admin dispo (NULL dates lose, ties to highest dispid) and its agent."""
    return last_agent_of_current(current_dispos(dispos, ("dealid", "userid", "dispo", "date")), agents)


def last_outcomes(cur: DataFrame, payload=("date", "userid", "dispid")) -> DataFrame:
    """Per deal, its newest non-admin dispo of rows reduced to one current version per dispid."""
    label = F.lower("dispo")
    kept = cur.where(label.isNotNull() & ~is_admin_dispo(label)).select(
        "dealid", "dispid", "userid", parse_ymd("date").alias("date"), label.alias("label")
    )
    return top_per_key(kept, "dealid", ["date", "dispid"], payload=payload)


def with_agent_names(outcomes: DataFrame, agents: DataFrame) -> DataFrame:
    """Adds ``agent_first`` and ``agent_last``, or the placeholder where the agent has no name."""
    return outcomes.join(agents.select("userid", "fname", "lname"), "userid", "left").select(
        *outcomes.columns,
        F.coalesce("fname", F.lit(PLACEHOLDER_NAME)).alias("agent_first"),
        F.coalesce("lname", F.lit(PLACEHOLDER_NAME)).alias("agent_last"),
    )


def last_agent_of_current(cur: DataFrame, agents: DataFrame) -> DataFrame:
    """``last_agent`` over rows already reduced to one current version per dispid."""
    return with_agent_names(last_outcomes(cur), agents)


def agent_display_names(agents: DataFrame) -> DataFrame:
    return agents.select("userid", "username", agent_display_name("username").alias("display_name"))


def agent_dispo_scorecard(dispos: DataFrame, agents: DataFrame) -> DataFrame:
    """Per agent: dispos logged, split by contact type and sentiment, sales, date span."""
    cur = current_dispos(dispos, ("userid", "dispo", "date")).where(
        F.col("dispo").isNotNull() & F.col("userid").isNotNull()
    )
    label = F.lower("dispo")
    typed = cur.select(
        "userid",
        dispo_contact_type(label).alias("t"),
        dispo_sentiment(label).alias("s"),
        (label == SALE_LABEL).alias("is_sale"),
        parse_ymd("date").alias("d"),
    )
    per_agent = typed.groupBy("userid").agg(
        F.count("*").alias("dispos"),
        F.count_if(F.col("t") == "Contacted").alias("contacted"),
        F.count_if(F.col("t") == "Not Contacted").alias("not_contacted"),
        F.count_if(F.col("t") == "Admin").alias("admin"),
        F.count_if(F.col("s") == "Positive").alias("positive"),
        F.count_if(F.col("s") == "Negative").alias("negative"),
        F.count_if("is_sale").alias("sales"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )
    return per_agent.join(agents.select("userid", "username"), "userid", "left").select(
        "userid", "username", "dispos", "contacted", "not_contacted", "admin", "positive",
        "negative", "sales", "first_date", "last_date",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of dumps


def run_dispo_taxonomy(spark: SparkSession, base_dir: str) -> DataFrame:
    return dispo_taxonomy(Tables(spark, base_dir).dispos)


def run_dispo_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrich the dispo dump and write the enriched table to a new location."""
    out = dispo_enrichment(Tables(spark, base_dir).dispos)
    return write_parquet(out, new_location(spark, "dispo_enrichment"))


def run_dispo_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the per-deal count table keyed by dealid."""
    out = dispo_type_counts(Tables(spark, base_dir).dispos)
    return write_parquet(out, new_location(spark, "dispo_type_counts"))


def run_last_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the last-agent table that the audience jobs read."""
    t = Tables(spark, base_dir)
    return write_parquet(last_agent(t.dispos, t.agents), new_location(spark, "last_agent"))


def run_agent_display_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return agent_display_names(Tables(spark, base_dir).agents)


def run_agent_dispo_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return agent_dispo_scorecard(t.dispos, t.agents)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to cross-check the jobs

_CURRENT = "(SELECT * FROM dispos QUALIFY row_number() OVER (PARTITION BY dispid ORDER BY exported_at DESC) = 1)"
_ROLE = S.classify("l", ROLE_RULES, ROLE_DEFAULT)
_SENT = S.classify("l", SENTIMENT_RULES, SENTIMENT_DEFAULT)
_TYPE = S.classify("l", CONTACT_TYPE_RULES, CONTACT_TYPE_DEFAULT)

DISPO_TAXONOMY_SQL = f"""
SELECT l AS label, {_ROLE} AS role, {_SENT} AS sentiment, {_TYPE} AS contact_type
FROM (SELECT DISTINCT lower(dispo) AS l FROM dispos WHERE dispo IS NOT NULL)
"""

DISPO_ENRICHMENT_SQL = f"""
SELECT dispid, dealid, userid, l AS dispo, {S.ymd('date')} AS date, exported_at,
       {_ROLE} AS role, {_SENT} AS sentiment, {_TYPE} AS contact_type
FROM (SELECT *, lower(dispo) AS l FROM dispos)
"""

DISPO_TYPE_COUNTS_SQL = f"""
SELECT dealid,
       nullif(count(*) FILTER (WHERE t = 'Admin'), 0) AS admin,
       nullif(count(*) FILTER (WHERE t = 'Contacted'), 0) AS contacted,
       nullif(count(*) FILTER (WHERE t = 'Not Contacted'), 0) AS not_contacted
FROM (SELECT dealid, {_TYPE} AS t FROM (SELECT dealid, lower(dispo) AS l FROM {_CURRENT} WHERE dispo IS NOT NULL))
GROUP BY dealid
"""

LAST_AGENT_SQL = f"""
WITH k AS (
  SELECT dealid, dispid, userid, {S.ymd('date')} AS date
  FROM (SELECT *, lower(dispo) AS l FROM {_CURRENT})
  WHERE l IS NOT NULL AND NOT {S.contains_any('l', ADMIN_DISPO_PATTERNS)}
), top AS (
  SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY dealid ORDER BY date DESC NULLS LAST, dispid DESC) = 1
)
SELECT top.dealid, top.date, top.userid, top.dispid,
       coalesce(a.fname, 'Taylor') AS agent_first, coalesce(a.lname, 'Taylor') AS agent_last
FROM top LEFT JOIN agents a ON a.userid = top.userid
"""

AGENT_DISPLAY_NAMES_SQL = """
SELECT userid, username,
  CASE WHEN username IS NULL OR username = 'SYSTEM' THEN 'Taylor M.'
       WHEN length(username) = 1 THEN upper(username) || '.'
       ELSE upper(substr(username, 1, 1)) || lower(substr(username, 2, length(username) - 2))
            || ' ' || upper(substr(username, length(username), 1)) || '.' END AS display_name
FROM agents
"""

AGENT_DISPO_SCORECARD_SQL = f"""
WITH c AS (
  SELECT userid, {_TYPE} AS t, {_SENT} AS s, l = {S.q(SALE_LABEL)} AS is_sale, {S.ymd('date')} AS d
  FROM (SELECT *, lower(dispo) AS l FROM {_CURRENT}) WHERE dispo IS NOT NULL AND userid IS NOT NULL
)
SELECT c.userid, a.username, count(*) AS dispos,
  count(*) FILTER (WHERE t = 'Contacted') AS contacted,
  count(*) FILTER (WHERE t = 'Not Contacted') AS not_contacted,
  count(*) FILTER (WHERE t = 'Admin') AS admin,
  count(*) FILTER (WHERE s = 'Positive') AS positive,
  count(*) FILTER (WHERE s = 'Negative') AS negative,
  count(*) FILTER (WHERE is_sale) AS sales,
  min(d) AS first_date, max(d) AS last_date
FROM c LEFT JOIN agents a ON a.userid = c.userid
GROUP BY c.userid, a.username
"""


# ---------------------------------------------------------------------------
# Agent conversion (outcomes of the deals an agent worked last)


def agent_conversion_rate(dispos: DataFrame, agents: DataFrame, deals: DataFrame) -> DataFrame:
    """Per last agent and deal creation month: deals they worked last, how many sold, and the rate.

    Ranks agents by the outcomes of the deals they hold rather than by dispo volume. Deals
    whose creation date does not parse are left out, and so are those last worked by the
    automated user or by nobody known.
    """
    from leadflow.functions.clean import is_present

    last = last_agent(dispos, agents).select("dealid", "userid", "agent_first", "agent_last").where("userid <> 1")
    d = deals.select(
        "dealid", F.trunc(parse_ymd("datecr"), "month").alias("month"), is_present("salesdate").alias("sold")
    ).where(F.col("month").isNotNull())
    per = last.join(d, "dealid").groupBy("userid", "agent_first", "agent_last", "month").agg(
        F.count("*").alias("deals"), F.count_if("sold").alias("sold")
    )
    return per.withColumn("sale_rate", F.col("sold") / F.col("deals"))


def run_agent_conversion_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return agent_conversion_rate(t.dispos, t.agents, t.deals)


AGENT_CONVERSION_RATE_SQL = f"""
WITH la AS ({LAST_AGENT_SQL})
SELECT la.userid, la.agent_first, la.agent_last, date_trunc('month', {S.ymd('d.datecr')})::DATE AS month,
  count(*) AS deals, count(*) FILTER (WHERE {S.present('d.salesdate')}) AS sold,
  count(*) FILTER (WHERE {S.present('d.salesdate')}) / count(*) AS sale_rate
FROM la JOIN deals d ON d.dealid = la.dealid
WHERE {S.ymd('d.datecr')} IS NOT NULL AND la.userid <> 1
GROUP BY 1, 2, 3, 4
"""
