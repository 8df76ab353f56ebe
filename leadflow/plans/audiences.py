"""Outbound audiences: email, SMS and postal lists, suppression and funnels.

Deals are grouped by cleaned contact point (email or phone) in one
aggregate. Every group-level decision (any eligible deal, any DNC deal,
any open status) is a ``bool_or`` inside that aggregate, so the DNC veto
sees every deal of the address, not only the ones that survive the other
filters. Suppression against the vendor list is a set of anti joins, one
per key; an ``OR`` of keys in a single join would force a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import sqltext as S
from leadflow.functions.classify import TERMINAL_CODES
from leadflow.functions.clean import (
    PLACEHOLDER_GREETING,
    clean_email,
    clean_person_name,
    clean_phone,
    contains_any,
    first_token,
    is_blank,
    parse_ymd,
    status_code,
    title_case,
)
from leadflow.operators.core import step_counts
from leadflow.plans.dispos import last_agent
from leadflow.plans.leads import person_names
from leadflow.sources.store import new_location, write_parquet
from leadflow.sources.tables import Tables

TARGET_GROUPS = ("47", "55")
OPEN_STATUSES = ("1", "2")
POSTAL_STATUSES = ("1", "2", "5a")
JUNK_STREETS = ("will provide", "refused")
CANADA_SPELLINGS = ("Canada", "CANADA", "canada")


def _flags(deals: DataFrame, require_unsold: bool) -> DataFrame:
    """Per-deal audience flags shared by the email and SMS lists."""
    code = status_code("lastdispo")
    workable = code.isNotNull() & ~contains_any(code, TERMINAL_CODES)
    in_group = F.coalesce(contains_any("Group", TARGET_GROUPS), F.lit(False))
    eligible = F.coalesce(workable, F.lit(False)) & in_group
    if require_unsold:
        eligible = is_blank("salesdate") & eligible
    return deals.select(
        "*",
        code.alias("code"),
        eligible.alias("eligible"),
        F.coalesce(F.col("dnc").contains("1"), F.lit(False)).alias("dnc_flag"),
        F.coalesce(contains_any("status", OPEN_STATUSES), F.lit(False)).alias("open_status"),
    )


def _first(col: str, name: str) -> Column:
    """First non-null ``col`` in dealid order."""
    return F.min_by(col, F.when(F.col(col).isNotNull(), F.col("dealid"))).alias(name)


def _joined(col: str, name: str) -> Column:
    return F.expr(f"listagg(`{col}`, ', ') WITHIN GROUP (ORDER BY dealid)").alias(name)


def _audience_groups(flagged: DataFrame, key: str, extra: list[Column]) -> DataFrame:
    """One row per contact point that may be written to, with the first values of its eligible deals.

    All deals of a contact point decide whether it stays. Only then are the values
    of those that stay cleaned and collected, so a vetoed one builds no lists.
    """
    stays = F.bool_or("eligible") & ~F.bool_or("dnc_flag") & F.bool_or(F.col("eligible") & F.col("open_status"))
    kept = flagged.groupBy(key).agg(stays.alias("_stays")).where("_stays").select(key)
    prepared = flagged.where("eligible").join(kept, key, "left_semi").select(
        key, "dealid", "status", "Group",
        parse_ymd("datecr").alias("_datecr"),
        parse_ymd("dateASAP").alias("_asap"),
        first_token(clean_person_name("ClientName")).alias("_first"),
        clean_phone("HomePhone").alias("_phone"),
    )
    return prepared.groupBy(key).agg(
        F.min("dealid").alias("dealid"),
        _first("_datecr", "datecr"),
        _first("_asap", "dateASAP"),
        _first("_first", "first_name"),
        *extra,
    )


def email_audience(deals: DataFrame, agents_last: DataFrame) -> DataFrame:
    """Deduplicated, DNC-suppressed email list of unsold workable leads, with last agent."""
    flagged = _flags(deals.withColumn("email", clean_email("EmailAddress")), require_unsold=True)
    flagged = flagged.where(F.col("email").isNotNull())
    groups = _audience_groups(
        flagged,
        "email",
        [
            _first("_phone", "phone"),
            _joined("status", "statuses"),
            _joined("Group", "groups"),
        ],
    )
    joined = groups.join(agents_last.select("dealid", "agent_first", "agent_last"), "dealid")
    return joined.select(
        "dealid",
        "email",
        "phone",
        "datecr",
        "dateASAP",
        F.concat_ws(" ", "agent_first", "agent_last").alias("agent_full"),
        "agent_first",
        "agent_last",
        "first_name",
        "statuses",
        "groups",
    )


def sms_audience(deals: DataFrame, agents_last: DataFrame) -> DataFrame:
    """Deduplicated, DNC-suppressed SMS list keyed on cleaned home phone, with last agent."""
    flagged = _flags(deals.withColumn("phone", clean_phone("HomePhone")), require_unsold=False)
    flagged = flagged.where(F.col("phone").isNotNull())
    groups = _audience_groups(flagged, "phone", [_joined("status", "statuses")])
    joined = groups.join(agents_last.select("dealid", "agent_first", "agent_last"), "dealid")
    return joined.select(
        "dealid",
        "phone",
        "datecr",
        "dateASAP",
        "agent_first",
        "agent_last",
        F.coalesce("first_name", F.lit(PLACEHOLDER_GREETING)).alias("first_name"),
        "statuses",
    )


def lead_segment(deals: DataFrame) -> DataFrame:
    """Row-level segment: not DNC, unsold, workable, open status, target group; no merging."""
    f = _flags(deals, require_unsold=True)
    return f.where(F.col("eligible") & ~F.col("dnc_flag") & F.col("open_status")).select(
        "dealid", "status", "Group", "code"
    )


def email_audience_funnel(deals: DataFrame, agents_last: DataFrame) -> DataFrame:
    """Rows surviving each step of the email list build; never grows."""
    code = status_code("lastdispo")
    d = deals.select(
        "dealid",
        clean_email("EmailAddress").alias("email"),
        is_blank("salesdate").alias("unsold"),
        (code.isNotNull() & ~contains_any(code, TERMINAL_CODES)).alias("workable"),
        contains_any("Group", TARGET_GROUPS).alias("in_group"),
        F.coalesce(F.col("dnc").contains("1"), F.lit(False)).alias("dnc_flag"),
        F.coalesce(contains_any("status", OPEN_STATUSES), F.lit(False)).alias("open_status"),
    )
    valid = F.col("email").isNotNull()
    step5 = valid & F.col("unsold") & F.col("workable") & F.col("in_group")
    deal_steps = step_counts(
        d,
        [
            ("initial", F.lit(True)),
            ("valid_email", valid),
            ("unsold", F.col("unsold")),
            ("not_terminal", F.col("workable")),
            ("in_group", F.col("in_group")),
        ],
    )
    per_email = (
        d.where(valid)
        .groupBy("email")
        .agg(
            F.bool_or(step5).alias("s5"),
            F.bool_or("dnc_flag").alias("dnc"),
            F.bool_or(step5 & F.col("open_status")).alias("open"),
        )
    )
    email_steps = step_counts(
        per_email,
        [("addresses", F.col("s5")), ("no_dnc", ~F.col("dnc")), ("open_status", F.col("open"))],
        first_step=6,
    )
    final = email_audience(deals, agents_last).agg(
        F.lit(9).alias("step"), F.lit("with_agent").alias("name"), F.count("*").alias("rows")
    )
    return deal_steps.unionByName(email_steps).unionByName(final)


def _contact_points(deals: DataFrame, include_secondary: bool) -> DataFrame:
    points = [
        F.struct(F.lit("email").alias("channel"), clean_email("EmailAddress").alias("value")),
        F.struct(F.lit("phone").alias("channel"), clean_phone("HomePhone").alias("value")),
    ]
    if include_secondary:
        points.append(F.struct(F.lit("phone").alias("channel"), clean_phone("SecondaryPhone").alias("value")))
    return deals.select("*", F.inline(F.array(*points))).where(F.col("value").isNotNull())


def is_do_not_contact() -> Column:
    """Whether a deal's flag or last dispo forbids contact."""
    return F.coalesce(F.col("dnc").contains("1"), F.lit(False)) | F.coalesce(
        status_code("lastdispo").contains("DNC"), F.lit(False)
    )


def dnc_suppression_list(deals: DataFrame) -> DataFrame:
    """Every cleaned email and phone of a do-not-contact deal."""
    flagged = deals.where(is_do_not_contact())
    pts = _contact_points(flagged.select("dealid", "EmailAddress", "HomePhone", "SecondaryPhone"), True)
    # Distinct (value, deal) pairs first, so a value shared by a huge number of deals is spread
    # over many tasks; then a partially aggregated count.
    pairs = pts.select("channel", "value", "dealid").distinct()
    return pairs.groupBy("channel", "value").agg(F.count("*").alias("deals"))


def contact_point_reuse(deals: DataFrame) -> DataFrame:
    """Emails and home phones carried by two or more deals."""
    slim = deals.select(
        "dealid", "EmailAddress", "HomePhone", (~is_blank("salesdate")).alias("sold_flag")
    )
    pts = _contact_points(slim, include_secondary=False)
    pairs = pts.select("channel", "value", "dealid", "sold_flag").dropDuplicates(["channel", "value", "dealid"])
    agg = pairs.groupBy("channel", "value").agg(
        F.count("*").alias("deals"),
        F.min("dealid").alias("first_dealid"),
        F.max("dealid").alias("last_dealid"),
        F.count_if("sold_flag").alias("sold"),
    )
    return agg.where(F.col("deals") >= 2)


# ---------------------------------------------------------------------------
# Postal lists


def postal_leads(deals: DataFrame) -> DataFrame:
    return deals.where(F.coalesce(contains_any("status", POSTAL_STATUSES), F.lit(False)))


def appended_vendor_rows(deals: DataFrame, vendor: DataFrame) -> DataFrame:
    """Vendor rows of open leads that carry an address line and an email."""
    leads = postal_leads(deals).select("dealid")
    return vendor.where(
        F.col("RA_RETURNED_A1").isNotNull() & F.col("EMAILADDRESS").isNotNull()
    ).join(leads, "dealid", "left_semi")


def postal_appended(deals: DataFrame, vendor: DataFrame) -> DataFrame:
    """Vendor-appended addresses for open leads, with vendor and CRM names."""
    v = appended_vendor_rows(deals, vendor)
    leads = postal_leads(deals).select("dealid", "status", "ClientName", *person_names("ClientName"))
    return v.join(leads, "dealid").select(
        "dealid",
        "status",
        "full_name",
        "first_name",
        "last_name",
        title_case("RA_RETURNED_A1").alias("address"),
        title_case("RA_RETURNED_CITY").alias("city"),
        F.col("RA_RETURNED_STATE").alias("state"),
        F.col("RA_RETURNED_ZIP").alias("zip"),
        title_case("RA_RETURNED_FIRST_NAME").alias("vendor_first"),
        title_case("RA_RETURNED_LAST_NAME").alias("vendor_last"),
        "ClientName",
    )


def _postal_flags(deals: DataFrame, vendor: DataFrame) -> DataFrame:
    """Open leads with one flag per postal filter (True = the lead survives it)."""
    v = appended_vendor_rows(deals, vendor)

    def values(expr: Column, name: str) -> DataFrame:
        return v.select(expr.alias(name)).where(F.col(name).isNotNull()).distinct().withColumn(
            f"{name}_hit", F.lit(True)
        )

    leads = postal_leads(deals).select(
        "dealid",
        "status",
        "ClientName",
        "StreetAddress",
        "City",
        "State",
        "ZipCode",
        clean_phone("HomePhone").alias("_home"),
        clean_phone("SecondaryPhone").alias("_second"),
        F.lower("EmailAddress").alias("_email"),
        F.lower("StreetAddress").alias("_street"),
    )
    def matches(key: str, name: str) -> Column:
        """Equal values; a lead without one gets a key of its own, so that missing values do not pile up in one task."""
        return F.coalesce(key, F.concat(F.lit("none "), F.col("dealid"))) == F.col(name)

    phones = values(clean_phone("PHONE"), "_vphone")
    flagged = (
        leads.join(v.select("dealid").distinct().withColumn("_appended", F.lit(True)), "dealid", "left")
        .join(phones, matches("_home", "_vphone"), "left")
        .drop("_vphone")
        .withColumnRenamed("_vphone_hit", "_home_hit")
        .join(phones, matches("_second", "_vphone"), "left")
        .drop("_vphone")
        .withColumnRenamed("_vphone_hit", "_second_hit")
        .join(values(F.lower("EMAILADDRESS"), "_vemail"), matches("_email", "_vemail"), "left")
        .join(values(F.lower("RA_RETURNED_A1"), "_vstreet"), matches("_street", "_vstreet"), "left")
    )
    canadian = contains_any("City", CANADA_SPELLINGS) | contains_any("State", CANADA_SPELLINGS)
    return flagged.select(
        "*",
        F.col("_appended").isNull().alias("f_not_appended"),
        F.col("StreetAddress").isNotNull().alias("f_has_street"),
        F.coalesce(~contains_any(F.lower("StreetAddress"), JUNK_STREETS), F.lit(False)).alias("f_no_junk"),
        (F.col("City").isNotNull() & F.col("State").isNotNull() & ~F.coalesce(canadian, F.lit(False))).alias(
            "f_no_canada"
        ),
        (F.col("_home").isNull() | F.col("_home_hit").isNull()).alias("f_home_phone"),
        (F.col("_second").isNull() | F.col("_second_hit").isNull()).alias("f_secondary_phone"),
        (F.col("_email").isNull() | F.col("_vemail_hit").isNull()).alias("f_email"),
        (F.col("_street").isNull() | F.col("_vstreet_hit").isNull()).alias("f_address"),
    )


POSTAL_STEPS = (
    ("not_appended", "f_not_appended"),
    ("has_street", "f_has_street"),
    ("no_junk", "f_no_junk"),
    ("no_canada", "f_no_canada"),
    ("home_phone", "f_home_phone"),
    ("secondary_phone", "f_secondary_phone"),
    ("email", "f_email"),
    ("address", "f_address"),
)


def _all_postal_filters() -> Column:
    cond = F.lit(True)
    for _, flag in POSTAL_STEPS:
        cond = cond & F.col(flag)
    return cond


def postal_crm(deals: DataFrame, vendor: DataFrame) -> DataFrame:
    """CRM postal list of open leads not covered by, or overlapping, the vendor list."""
    flagged = _postal_flags(deals, vendor).where(_all_postal_filters())
    names = person_names("ClientName")
    return flagged.select(
        "dealid",
        "status",
        "ClientName",
        *names,
        title_case("StreetAddress").alias("StreetAddress"),
        "City",
        "State",
        "ZipCode",
    )


def postal_funnel(deals: DataFrame, vendor: DataFrame) -> DataFrame:
    """Deals left after each postal filter, then distinct streets, phones and emails."""
    flagged = _postal_flags(deals, vendor)
    steps = step_counts(flagged, [("leads", F.lit(True))] + [(n, F.col(f)) for n, f in POSTAL_STEPS])
    final = flagged.where(_all_postal_filters()).agg(
        F.array(
            F.struct(F.lit(10).alias("step"), F.lit("distinct_streets").alias("name"),
                     F.count_distinct(F.struct(title_case("StreetAddress"))).alias("rows")),
            F.struct(F.lit(11).alias("step"), F.lit("distinct_home_phones").alias("name"),
                     F.count_distinct(F.struct("_home")).alias("rows")),
            F.struct(F.lit(12).alias("step"), F.lit("distinct_emails").alias("name"),
                     F.count_distinct(F.struct("_email")).alias("rows")),
        ).alias("_s")
    ).select(F.inline("_s"))
    return steps.unionByName(final)


# ---------------------------------------------------------------------------
# Jobs over a folder of dumps


def run_email_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the email list."""
    t = Tables(spark, base_dir)
    out = email_audience(t.deals, last_agent(t.dispos, t.agents))
    return write_parquet(out, new_location(spark, "email_audience"))


def run_sms_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the phone list."""
    t = Tables(spark, base_dir)
    out = sms_audience(t.deals, last_agent(t.dispos, t.agents))
    return write_parquet(out, new_location(spark, "sms_audience"))


def run_lead_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return lead_segment(Tables(spark, base_dir).deals)


def run_email_audience_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return email_audience_funnel(t.deals, last_agent(t.dispos, t.agents))


def run_dnc_suppression_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return dnc_suppression_list(Tables(spark, base_dir).deals)


def run_contact_point_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    return contact_point_reuse(Tables(spark, base_dir).deals)


def run_postal_appended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the appended address file."""
    t = Tables(spark, base_dir)
    return write_parquet(postal_appended(t.deals, t.vendor_addresses), new_location(spark, "postal_appended"))


def run_postal_crm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the CRM address file."""
    t = Tables(spark, base_dir)
    return write_parquet(postal_crm(t.deals, t.vendor_addresses), new_location(spark, "postal_crm"))


def run_postal_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return postal_funnel(t.deals, t.vendor_addresses)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_CODE = S.code("lastdispo")
_WORKABLE = f"({_CODE} IS NOT NULL AND NOT {S.contains_any(_CODE, TERMINAL_CODES)})"
_INGROUP = f"coalesce({S.contains_any('\"Group\"', TARGET_GROUPS)}, false)"
_DNC = "coalesce(contains(dnc, '1'), false)"
_OPEN = f"coalesce({S.contains_any('status', OPEN_STATUSES)}, false)"

_LAST_AGENT = f"""
(SELECT dealid, coalesce(a.fname, 'Taylor') AS agent_first, coalesce(a.lname, 'Taylor') AS agent_last
 FROM (SELECT dealid, userid FROM (
   SELECT dealid, dispid, userid, {S.ymd('date')} AS date, lower(dispo) AS l
   FROM (SELECT * FROM dispos QUALIFY row_number() OVER (PARTITION BY dispid ORDER BY exported_at DESC) = 1))
   WHERE l IS NOT NULL AND NOT (__ADMIN__)
   QUALIFY row_number() OVER (PARTITION BY dealid ORDER BY date DESC NULLS LAST, dispid DESC) = 1) t
 LEFT JOIN agents a USING (userid))
"""


def _last_agent_sql() -> str:
    from leadflow.functions.classify import ADMIN_DISPO_PATTERNS

    return _LAST_AGENT.replace("(__ADMIN__)", S.contains_any("l", ADMIN_DISPO_PATTERNS))


_FIRSTNAME = S.first_tok(S.person_name("ClientName"))

EMAIL_AUDIENCE_SQL = f"""
WITH d AS (
  SELECT *, {S.email('EmailAddress')} AS email,
    ({S.blank('salesdate')} AND coalesce({_WORKABLE}, false) AND {_INGROUP}) AS eligible,
    {_DNC} AS dnc_flag, {_OPEN} AS open_status
  FROM deals
), g AS (
  SELECT email, min(dealid) FILTER (WHERE eligible) AS dealid,
    arg_min({S.phone('HomePhone')}, dealid) FILTER (WHERE eligible AND {S.phone('HomePhone')} IS NOT NULL) AS phone,
    arg_min({S.ymd('datecr')}, dealid) FILTER (WHERE eligible AND {S.ymd('datecr')} IS NOT NULL) AS datecr,
    arg_min({S.ymd('dateASAP')}, dealid) FILTER (WHERE eligible AND {S.ymd('dateASAP')} IS NOT NULL) AS dateASAP,
    arg_min({_FIRSTNAME}, dealid) FILTER (WHERE eligible) AS first_name,
    string_agg(status, ', ' ORDER BY dealid) FILTER (WHERE eligible) AS statuses,
    string_agg("Group", ', ' ORDER BY dealid) FILTER (WHERE eligible) AS groups
  FROM d WHERE email IS NOT NULL GROUP BY email
  HAVING bool_or(eligible) AND NOT bool_or(dnc_flag) AND bool_or(eligible AND open_status)
)
SELECT g.dealid, email, phone, datecr, dateASAP, agent_first || ' ' || agent_last AS agent_full,
  agent_first, agent_last, first_name, statuses, groups
FROM g JOIN {_last_agent_sql()} la ON la.dealid = g.dealid
"""

SMS_AUDIENCE_SQL = f"""
WITH d AS (
  SELECT *, {S.phone('HomePhone')} AS phone,
    (coalesce({_WORKABLE}, false) AND {_INGROUP}) AS eligible, {_DNC} AS dnc_flag, {_OPEN} AS open_status
  FROM deals
), g AS (
  SELECT phone, min(dealid) FILTER (WHERE eligible) AS dealid,
    arg_min({S.ymd('datecr')}, dealid) FILTER (WHERE eligible AND {S.ymd('datecr')} IS NOT NULL) AS datecr,
    arg_min({S.ymd('dateASAP')}, dealid) FILTER (WHERE eligible AND {S.ymd('dateASAP')} IS NOT NULL) AS dateASAP,
    arg_min({_FIRSTNAME}, dealid) FILTER (WHERE eligible) AS first_name,
    string_agg(status, ', ' ORDER BY dealid) FILTER (WHERE eligible) AS statuses
  FROM d WHERE phone IS NOT NULL GROUP BY phone
  HAVING bool_or(eligible) AND NOT bool_or(dnc_flag) AND bool_or(eligible AND open_status)
)
SELECT g.dealid, phone, datecr, dateASAP, agent_first, agent_last, coalesce(first_name, 'there') AS first_name, statuses
FROM g JOIN {_last_agent_sql()} la ON la.dealid = g.dealid
"""

LEAD_SEGMENT_SQL = f"""
SELECT dealid, status, "Group", {_CODE} AS code FROM deals
WHERE NOT {_DNC} AND {S.blank('salesdate')} AND coalesce({_WORKABLE}, false) AND {_OPEN} AND {_INGROUP}
"""

EMAIL_AUDIENCE_FUNNEL_SQL = f"""
WITH d AS (
  SELECT {S.email('EmailAddress')} AS email, {S.blank('salesdate')} AS unsold,
    coalesce({_WORKABLE}, false) AS workable, {_INGROUP} AS in_group, {_DNC} AS dnc_flag, {_OPEN} AS open_status
  FROM deals
), e AS (
  SELECT email, bool_or(unsold AND workable AND in_group) AS s5, bool_or(dnc_flag) AS dnc,
    bool_or(unsold AND workable AND in_group AND open_status) AS op
  FROM d WHERE email IS NOT NULL GROUP BY email
)
SELECT 1 AS step, 'initial' AS name, (SELECT count(*) FROM d) AS rows
UNION ALL SELECT 2, 'valid_email', (SELECT count(*) FROM d WHERE email IS NOT NULL)
UNION ALL SELECT 3, 'unsold', (SELECT count(*) FROM d WHERE email IS NOT NULL AND unsold)
UNION ALL SELECT 4, 'not_terminal', (SELECT count(*) FROM d WHERE email IS NOT NULL AND unsold AND workable)
UNION ALL SELECT 5, 'in_group', (SELECT count(*) FROM d WHERE email IS NOT NULL AND unsold AND workable AND in_group)
UNION ALL SELECT 6, 'addresses', (SELECT count(*) FROM e WHERE s5)
UNION ALL SELECT 7, 'no_dnc', (SELECT count(*) FROM e WHERE s5 AND NOT dnc)
UNION ALL SELECT 8, 'open_status', (SELECT count(*) FROM e WHERE s5 AND NOT dnc AND op)
UNION ALL SELECT 9, 'with_agent', (SELECT count(*) FROM ({EMAIL_AUDIENCE_SQL}))
"""

DO_NOT_CONTACT_SQL = f"{_DNC} OR coalesce(contains({_CODE}, 'DNC'), false)"

DNC_SUPPRESSION_LIST_SQL = f"""
WITH f AS (SELECT * FROM deals WHERE {DO_NOT_CONTACT_SQL}),
p AS (
  SELECT 'email' AS channel, {S.email('EmailAddress')} AS value, dealid FROM f
  UNION ALL SELECT 'phone', {S.phone('HomePhone')}, dealid FROM f
  UNION ALL SELECT 'phone', {S.phone('SecondaryPhone')}, dealid FROM f
)
SELECT channel, value, count(DISTINCT dealid) AS deals FROM p WHERE value IS NOT NULL GROUP BY 1, 2
"""

CONTACT_POINT_REUSE_SQL = f"""
WITH p AS (
  SELECT 'email' AS channel, {S.email('EmailAddress')} AS value, dealid, {S.present('salesdate')} AS sold FROM deals
  UNION ALL SELECT 'phone', {S.phone('HomePhone')}, dealid, {S.present('salesdate')} FROM deals
)
SELECT channel, value, count(DISTINCT dealid) AS deals, min(dealid) AS first_dealid, max(dealid) AS last_dealid,
  count(DISTINCT dealid) FILTER (WHERE sold) AS sold
FROM p WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT dealid) >= 2
"""

_LEADS = f"(SELECT * FROM deals WHERE coalesce({S.contains_any('status', POSTAL_STATUSES)}, false))"
_V = f"(SELECT * FROM vendor_addresses WHERE RA_RETURNED_A1 IS NOT NULL AND EMAILADDRESS IS NOT NULL AND dealid IN (SELECT dealid FROM {_LEADS}))"
_NAMES = f"{S.person_name('ClientName')}"

POSTAL_APPENDED_SQL = f"""
SELECT v.dealid, l.status, {_NAMES} AS full_name, {S.first_tok(_NAMES)} AS first_name, {S.rest_tok(_NAMES)} AS last_name,
  {S.title('RA_RETURNED_A1')} AS address, {S.title('RA_RETURNED_CITY')} AS city, RA_RETURNED_STATE AS state,
  RA_RETURNED_ZIP AS zip, {S.title('RA_RETURNED_FIRST_NAME')} AS vendor_first, {S.title('RA_RETURNED_LAST_NAME')} AS vendor_last,
  l.ClientName
FROM {_V} v JOIN {_LEADS} l ON l.dealid = v.dealid
"""

_POSTAL_FLAGS = f"""
(SELECT l.*,
  l.dealid NOT IN (SELECT dealid FROM {_V}) AS f1,
  StreetAddress IS NOT NULL AS f2,
  coalesce(NOT {S.contains_any('lower(StreetAddress)', JUNK_STREETS)}, false) AS f3,
  (City IS NOT NULL AND State IS NOT NULL AND NOT coalesce({S.contains_any('City', CANADA_SPELLINGS)} OR {S.contains_any('State', CANADA_SPELLINGS)}, false)) AS f4,
  NOT coalesce({S.phone('HomePhone')} IN (SELECT {S.phone('PHONE')} FROM {_V} WHERE {S.phone('PHONE')} IS NOT NULL), false) AS f5,
  NOT coalesce({S.phone('SecondaryPhone')} IN (SELECT {S.phone('PHONE')} FROM {_V} WHERE {S.phone('PHONE')} IS NOT NULL), false) AS f6,
  NOT coalesce(lower(EmailAddress) IN (SELECT lower(EMAILADDRESS) FROM {_V}), false) AS f7,
  NOT coalesce(lower(StreetAddress) IN (SELECT lower(RA_RETURNED_A1) FROM {_V}), false) AS f8
 FROM {_LEADS} l)
"""

POSTAL_CRM_SQL = f"""
SELECT dealid, status, ClientName, {_NAMES} AS full_name, {S.first_tok(_NAMES)} AS first_name,
  {S.rest_tok(_NAMES)} AS last_name, {S.title('StreetAddress')} AS StreetAddress, City, State, ZipCode
FROM {_POSTAL_FLAGS} WHERE f1 AND f2 AND f3 AND f4 AND f5 AND f6 AND f7 AND f8
"""

POSTAL_FUNNEL_SQL = f"""
WITH f AS {_POSTAL_FLAGS}, r AS (SELECT * FROM f WHERE f1 AND f2 AND f3 AND f4 AND f5 AND f6 AND f7 AND f8)
SELECT 1 AS step, 'leads' AS name, (SELECT count(*) FROM f) AS rows
UNION ALL SELECT 2, 'not_appended', (SELECT count(*) FROM f WHERE f1)
UNION ALL SELECT 3, 'has_street', (SELECT count(*) FROM f WHERE f1 AND f2)
UNION ALL SELECT 4, 'no_junk', (SELECT count(*) FROM f WHERE f1 AND f2 AND f3)
UNION ALL SELECT 5, 'no_canada', (SELECT count(*) FROM f WHERE f1 AND f2 AND f3 AND f4)
UNION ALL SELECT 6, 'home_phone', (SELECT count(*) FROM f WHERE f1 AND f2 AND f3 AND f4 AND f5)
UNION ALL SELECT 7, 'secondary_phone', (SELECT count(*) FROM f WHERE f1 AND f2 AND f3 AND f4 AND f5 AND f6)
UNION ALL SELECT 8, 'email', (SELECT count(*) FROM f WHERE f1 AND f2 AND f3 AND f4 AND f5 AND f6 AND f7)
UNION ALL SELECT 9, 'address', (SELECT count(*) FROM r)
UNION ALL SELECT 10, 'distinct_streets', (SELECT count(DISTINCT {{'s': {S.title('StreetAddress')}}}) FROM r)
UNION ALL SELECT 11, 'distinct_home_phones', (SELECT count(DISTINCT {{'s': {S.phone('HomePhone')}}}) FROM r)
UNION ALL SELECT 12, 'distinct_emails', (SELECT count(DISTINCT {{'s': lower(EmailAddress)}}) FROM r)
"""
