"""Lead cleaning and lead-level reports.

Names, phones and emails are cleaned with native column expressions; the
marketing lead table adds brand, decided source, typed dates and sale
measures and is the contact batch of the contact graph.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import sqltext as S
from leadflow.functions.classify import (
    HEARD_RULES,
    SUBSOURCE_RULES,
    UTM_SOURCE_RULES,
    brand,
    lead_medium,
    lead_source,
)
from leadflow.functions.clean import (
    clean_campaign,
    clean_email,
    clean_person_name,
    clean_phone,
    empty_to_null,
    encode_id,
    first_token,
    flag_int,
    is_present,
    parse_fee,
    parse_ymd,
    rest_after_first_token,
)
from leadflow.operators.relational import activity_count
from leadflow.sources.files import read_csv, write_csv
from leadflow.sources.store import new_location, write_parquet
from leadflow.sources.tables import Tables


def person_names(name_col) -> list:
    """``full_name``, ``first_name``, ``last_name`` columns from a raw client name."""
    full = clean_person_name(name_col)
    return [
        full.alias("full_name"),
        first_token(full).alias("first_name"),
        rest_after_first_token(full).alias("last_name"),
    ]


def name_export(deals: DataFrame) -> DataFrame:
    return deals.select("dealid", *person_names("ClientName"))


def form_leads(inbound: DataFrame) -> DataFrame:
    """Cleaned web-form leads; only submissions without a valid email are dropped."""
    forms = inbound.where(F.col("feed") == "webform")
    cleaned = forms.select(
        "entry_id",
        *person_names("full_name"),
        clean_phone("phone_number").alias("phone"),
        clean_email("email").alias("email"),
    )
    return cleaned.where(F.col("email").isNotNull())


def with_source(deals: DataFrame) -> DataFrame:
    """Adds ``medium`` and the tiered ``source`` decision."""
    medium = lead_medium("LeadSource")
    return deals.withColumn("medium", medium).withColumn(
        "source", lead_source("hearduson", "utm_campaign", "utm_source", "SubSource", F.col("medium"))
    )


def lead_source_tiers(deals: DataFrame) -> DataFrame:
    return with_source(deals).select("dealid", "medium", "source")


def lead_columns(deals: DataFrame, brand_map: Mapping[str, str] | None = None) -> DataFrame:
    """The marketing lead table without the dispo count (one row per deal)."""
    d = with_source(deals)
    datecr, asap, sold_on = parse_ymd("datecr"), parse_ymd("dateASAP"), parse_ymd("salesdate")
    return d.select(
        "dealid",
        "status",
        clean_email("EmailAddress").alias("EmailAddress"),
        clean_phone("HomePhone").alias("HomePhone"),
        clean_phone("SecondaryPhone").alias("SecondaryPhone"),
        brand("LeadSource", brand_map).alias("Brand"),
        "source",
        empty_to_null(F.lower("SubSource")).alias("SubSource"),
        datecr.alias("datecr"),
        asap.alias("dateASAP"),
        sold_on.alias("salesdate"),
        "cancelsale",
        "utm_term",
        clean_campaign("utm_campaign").alias("utm_campaign"),
        clean_campaign("utm_source").alias("utm_source"),
        clean_campaign("utm_medium").alias("utm_medium"),
        "utm_content",
        empty_to_null("hearduson").alias("hearduson"),
        (F.col("sold_tr") + F.col("sold_mt")).alias("total_sold"),
        F.abs(F.datediff(asap, sold_on)).alias("days"),
        is_present("salesdate").cast("int").alias("was_sold"),
        "hasform",
        "hasapp",
        "State",
        F.datediff(datecr, asap).alias("webhook"),
        encode_id("dealid").alias("encoded_id"),
    )


def marketing_leads(
    deals: DataFrame, dispos: DataFrame, brand_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Lead table with brand, source, clean tags and contacts, dates, sale measures, dispo count."""
    return activity_count(lead_columns(deals, brand_map), dispos)


DEAL_DATE_COLUMNS = ("datecr", "dateASAP", "salesdate")
DEAL_FLAG_COLUMNS = ("dnc", "hasform", "cancelsale", "hasapp")


def deal_dump_typing(deals: DataFrame) -> DataFrame:
    """Typed deal table; ``bad_fields`` names date and flag cells that did not parse."""
    typed = [parse_ymd(c).alias(c) for c in DEAL_DATE_COLUMNS]
    typed += [flag_int(c).alias(c) for c in DEAL_FLAG_COLUMNS]
    checks = [
        F.when(is_present(c) & parse_ymd(c).isNull(), F.lit(c)) for c in DEAL_DATE_COLUMNS
    ] + [F.when(is_present(c) & flag_int(c).isNull(), F.lit(c)) for c in DEAL_FLAG_COLUMNS]
    return deals.select(
        "dealid",
        *typed,
        empty_to_null("status").alias("status"),
        empty_to_null("Group").alias("Group"),
        F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("bad_fields"),
    )


def fee_parse(inbound: DataFrame) -> DataFrame:
    return inbound.where(F.col("mfee").isNotNull()).select(
        "entry_id", "dealid", "mfee", parse_fee("mfee").alias("fee")
    )


def ad_group_values(inbound: DataFrame) -> DataFrame:
    return inbound.where(F.col("feed") == "webform").select("utm_adgroup").distinct()


def broadcast_callers(deals: DataFrame, inbound: DataFrame) -> DataFrame:
    """Deals whose cleaned home phone called the TV line; calls pre-aggregated per number."""
    calls = (
        inbound.where(F.col("feed") == "tv_call")
        .select(clean_phone("phone_number").alias("phone"), "received_at")
        .where(F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(F.count("*").alias("calls"), F.min("received_at").alias("first_call"))
    )
    homes = deals.select("dealid", clean_phone("HomePhone").alias("phone")).where(
        F.col("phone").isNotNull()
    )
    return homes.join(calls, "phone").select("dealid", "phone", "calls", "first_call")


def incident_contacts(property_files: DataFrame, inbound: DataFrame) -> DataFrame:
    """Property files whose email is exactly on the incident list, with the distinct count."""
    incidents = (
        inbound.where((F.col("feed") == "incident") & F.col("email").isNotNull())
        .select("email")
        .distinct()
    )
    hits = property_files.join(incidents, "email", "left_semi").select(
        "propertyid", "email", "client", "status"
    )
    # Committed, so that the join runs once for both the rows and their count.
    hits = write_parquet(hits, new_location(property_files.sparkSession, "incident_contacts"))
    matched = hits.agg(F.count_distinct("email")).first()[0]
    return hits.withColumn("matched_emails", F.lit(matched).cast("bigint"))


def zip5(c) -> F.Column:
    head = F.substring(c if not isinstance(c, str) else F.col(c), 1, 5)
    return F.when(head.rlike(r"^[0-9]{5}\z"), head)


def standin_zip_table(deals: DataFrame) -> DataFrame:
    """ZIP-to-county table built from the deals' own ZIPs (no ZIP table ships).

    For each five-digit prefix ``p``: first ``County <p[:3]>``, then
    ``County <p[3:]>``. Keys are five digits, so the table never exceeds
    100,000 x 2 rows whatever the data volume.
    """
    z = deals.select(zip5("ZipCode").alias("zip")).where(F.col("zip").isNotNull()).distinct()
    return z.select(
        "zip",
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("listed"), F.concat(F.lit("County "), F.substring("zip", 1, 3)).alias("county")),
                F.struct(F.lit(2).alias("listed"), F.concat(F.lit("County "), F.substring("zip", 4, 2)).alias("county")),
            )
        ),
    )


def main_counties(zips: DataFrame) -> DataFrame:
    """The first listed ``county`` of each five-digit ``zip``; other keys are left out, so there are at most 100,000 rows."""
    return zips.where(F.col("zip") == zip5("zip")).groupBy("zip").agg(F.min_by("county", "listed").alias("county"))


def zip_county(df: DataFrame, zips: DataFrame, zip_col: str = "ZipCode") -> DataFrame:
    """Adds ``zip5`` and the first listed county of that ZIP (NULL if malformed or unknown).

    ``zips`` has ``zip``, ``listed`` (order) and ``county``; it is reduced
    to one row per five-digit ZIP and, being bounded by their number,
    broadcast.
    """
    first = main_counties(zips)
    keyed = df.withColumn("zip5", zip5(zip_col))
    return keyed.join(F.broadcast(first), keyed["zip5"] == first["zip"], "left").drop("zip")


def zip_county_lookup(deals: DataFrame) -> DataFrame:
    return zip_county(deals.select("dealid", "ZipCode"), standin_zip_table(deals)).select(
        "dealid", "zip5", "county"
    )


def lead_source_mix(deals: DataFrame, brand_map: Mapping[str, str] | None = None) -> DataFrame:
    """Monthly leads, sales and cancellations by brand and decided source."""
    d = with_source(deals).select(
        F.trunc(parse_ymd("datecr"), "month").alias("month"),
        brand("LeadSource", brand_map).alias("Brand"),
        "source",
        is_present("salesdate").alias("sold"),
        (F.col("cancelsale") == "1").alias("cancelled"),
    )
    return (
        d.where(F.col("month").isNotNull())
        .groupBy("month", "Brand", "source")
        .agg(
            F.count("*").alias("leads"),
            F.count_if("sold").alias("sold"),
            F.count_if("cancelled").alias("cancelled"),
        )
        .withColumn("sale_rate", F.col("sold") / F.col("leads"))
    )


def lead_reapplications(deals: DataFrame) -> DataFrame:
    d = with_source(deals).select(
        "dealid",
        parse_ymd("datecr").alias("datecr"),
        parse_ymd("dateASAP").alias("dateASAP"),
        is_present("salesdate").alias("sold"),
        "source",
    )
    return d.where(F.col("datecr") > F.col("dateASAP")).select(
        "dealid",
        "datecr",
        "dateASAP",
        F.datediff("datecr", "dateASAP").alias("gap_days"),
        "sold",
        "source",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of dumps


def run_name_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the name table."""
    out = name_export(Tables(spark, base_dir).deals)
    return write_parquet(out, new_location(spark, "name_export"))


def run_form_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned lead file."""
    out = form_leads(Tables(spark, base_dir).inbound_contacts)
    return write_parquet(out, new_location(spark, "form_leads"))


def run_lead_source_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return lead_source_tiers(Tables(spark, base_dir).deals)


def write_csv_table(df: DataFrame, path: str) -> DataFrame:
    """Write a headered CSV folder (overwriting) and read it back with the same schema.

    NULL is written as an empty field and the empty string as ``""``, so
    both survive the round trip.
    """
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def run_marketing_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the lead table as headered CSV (overwriting); it is the contact batch."""
    t = Tables(spark, base_dir)
    return write_csv_table(marketing_leads(t.deals, t.dispos), new_location(spark, "marketing_leads"))


def run_deal_dump_typing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed deal table and quarantine rows with unreadable cells."""
    typed = deal_dump_typing(Tables(spark, base_dir).deals)
    root = new_location(spark, "deal_dump_typing")
    stored = write_parquet(typed, f"{root}/typed")
    stored.where(F.size("bad_fields") > 0).write.mode("overwrite").parquet(f"{root}/quarantine")
    return stored


def run_fee_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return fee_parse(Tables(spark, base_dir).inbound_contacts)


def run_ad_group_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return ad_group_values(Tables(spark, base_dir).inbound_contacts)


def run_broadcast_callers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return broadcast_callers(t.deals, t.inbound_contacts)


def run_incident_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return incident_contacts(t.property_files, t.inbound_contacts)


def run_zip_county_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return zip_county_lookup(Tables(spark, base_dir).deals)


def run_lead_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return lead_source_mix(Tables(spark, base_dir).deals)


def run_lead_reapplications(spark: SparkSession, base_dir: str) -> DataFrame:
    return lead_reapplications(Tables(spark, base_dir).deals)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

NAME_EXPORT_SQL = f"""
SELECT dealid, n AS full_name, {S.first_tok('n')} AS first_name, {S.rest_tok('n')} AS last_name
FROM (SELECT dealid, {S.person_name('ClientName')} AS n FROM deals)
"""

FORM_LEADS_SQL = f"""
SELECT entry_id, n AS full_name, {S.first_tok('n')} AS first_name, {S.rest_tok('n')} AS last_name,
       {S.phone('phone_number')} AS phone, {S.email('email')} AS email
FROM (SELECT *, {S.person_name('full_name')} AS n FROM inbound_contacts WHERE feed = 'webform')
WHERE {S.email('email')} IS NOT NULL
"""


def _hit(c: str, rules, otherwise: str) -> str:
    parts = [f"WHEN {S.contains_any(c, words)} THEN {S.q(label)}" for label, words in rules]
    return "(CASE " + " ".join(parts) + f" ELSE {otherwise} END)"


_MEDIUM = (
    "(CASE WHEN contains(lower(LeadSource), 'facebook') THEN 'Facebook' "
    "WHEN contains(lower(LeadSource), 'call') THEN 'Inbound Call' ELSE 'Organic / Untracked' END)"
)
_USRC = S.campaign_tag("utm_source")
_SOURCE = f"""(CASE
  WHEN hearduson IS NOT NULL AND hearduson <> '' THEN {_hit('hearduson', HEARD_RULES, "'Other'")}
  WHEN contains(lower(utm_campaign), 'chatbot') THEN 'Facebook Messenger'
  WHEN {_USRC} IS NOT NULL THEN {_hit(_USRC, UTM_SOURCE_RULES, "'Other'")}
  WHEN SubSource IS NOT NULL AND SubSource <> '' THEN {_hit('lower(SubSource)', SUBSOURCE_RULES, _MEDIUM)}
  ELSE {_MEDIUM} END)"""

LEAD_SOURCE_TIERS_SQL = f"SELECT dealid, {_MEDIUM} AS medium, {_SOURCE} AS source FROM deals"

MARKETING_LEADS_SQL = f"""
WITH c AS (SELECT dealid, count(DISTINCT dispid) AS dispo_count FROM dispos GROUP BY dealid)
SELECT d.dealid, status, {S.email('EmailAddress')} AS EmailAddress, {S.phone('HomePhone')} AS HomePhone,
  {S.phone('SecondaryPhone')} AS SecondaryPhone, LeadSource AS Brand, {_SOURCE} AS source,
  nullif(lower(SubSource), '') AS SubSource, {S.ymd('datecr')} AS datecr, {S.ymd('dateASAP')} AS dateASAP,
  {S.ymd('salesdate')} AS salesdate, cancelsale, utm_term, {S.campaign_tag('utm_campaign')} AS utm_campaign,
  {S.campaign_tag('utm_source')} AS utm_source, {S.campaign_tag('utm_medium')} AS utm_medium, utm_content,
  nullif(hearduson, '') AS hearduson, sold_tr + sold_mt AS total_sold,
  abs(datediff('day', {S.ymd('salesdate')}, {S.ymd('dateASAP')}))::INT AS days,
  (CASE WHEN {S.present('salesdate')} THEN 1 ELSE 0 END) AS was_sold, hasform, hasapp, State,
  datediff('day', {S.ymd('dateASAP')}, {S.ymd('datecr')})::INT AS webhook,
  to_base64(encode(d.dealid::VARCHAR)) AS encoded_id, c.dispo_count
FROM deals d LEFT JOIN c ON c.dealid = d.dealid
"""


def _bad(c: str, parsed: str) -> str:
    return f"CASE WHEN {S.present(c)} AND {parsed} IS NULL THEN {S.q(c)} END"


DEAL_DUMP_TYPING_SQL = f"""
SELECT dealid, {S.ymd('datecr')} AS datecr, {S.ymd('dateASAP')} AS dateASAP, {S.ymd('salesdate')} AS salesdate,
  {S.flag('dnc')} AS dnc, {S.flag('hasform')} AS hasform, {S.flag('cancelsale')} AS cancelsale,
  {S.flag('hasapp')} AS hasapp, nullif(status, '') AS status, nullif("Group", '') AS "Group",
  list_filter([{', '.join([_bad(c, S.ymd(c)) for c in DEAL_DATE_COLUMNS] + [_bad(c, S.flag(c)) for c in DEAL_FLAG_COLUMNS])}], lambda x: x IS NOT NULL) AS bad_fields
FROM deals
"""

FEE_PARSE_SQL = """
SELECT entry_id, dealid, mfee,
  TRY_CAST(nullif(split_part(regexp_replace(split_part(mfee, '-', 1), '[^0-9.]', '', 'g'), '.', 1), '') AS BIGINT) AS fee
FROM inbound_contacts WHERE mfee IS NOT NULL
"""

AD_GROUP_VALUES_SQL = "SELECT DISTINCT utm_adgroup FROM inbound_contacts WHERE feed = 'webform'"

BROADCAST_CALLERS_SQL = f"""
WITH c AS (
  SELECT {S.phone('phone_number')} AS phone, count(*) AS calls, min(received_at) AS first_call
  FROM inbound_contacts WHERE feed = 'tv_call' AND {S.phone('phone_number')} IS NOT NULL GROUP BY 1
)
SELECT d.dealid, c.phone, c.calls, c.first_call FROM deals d JOIN c ON {S.phone('d.HomePhone')} = c.phone
"""

INCIDENT_CONTACTS_SQL = """
WITH i AS (SELECT DISTINCT email FROM inbound_contacts WHERE feed = 'incident' AND email IS NOT NULL),
h AS (SELECT propertyid, email, client, status FROM property_files WHERE email IN (SELECT email FROM i))
SELECT *, (SELECT count(DISTINCT email) FROM h) AS matched_emails FROM h
"""

_Z5 = "(CASE WHEN regexp_full_match(substr(ZipCode, 1, 5), '[0-9]{5}') THEN substr(ZipCode, 1, 5) END)"
ZIP_COUNTY_LOOKUP_SQL = f"""
SELECT dealid, {_Z5} AS zip5, CASE WHEN {_Z5} IS NOT NULL THEN 'County ' || substr({_Z5}, 1, 3) END AS county
FROM deals
"""

LEAD_SOURCE_MIX_SQL = f"""
SELECT date_trunc('month', {S.ymd('datecr')})::DATE AS month, LeadSource AS Brand, {_SOURCE} AS source,
  count(*) AS leads, count(*) FILTER (WHERE {S.present('salesdate')}) AS sold,
  count(*) FILTER (WHERE cancelsale = '1') AS cancelled,
  count(*) FILTER (WHERE {S.present('salesdate')}) / count(*) AS sale_rate
FROM deals WHERE {S.ymd('datecr')} IS NOT NULL GROUP BY 1, 2, 3
"""

LEAD_REAPPLICATIONS_SQL = f"""
SELECT dealid, {S.ymd('datecr')} AS datecr, {S.ymd('dateASAP')} AS dateASAP,
  datediff('day', {S.ymd('dateASAP')}, {S.ymd('datecr')})::INT AS gap_days,
  {S.present('salesdate')} AS sold, {_SOURCE} AS source
FROM deals WHERE {S.ymd('datecr')} > {S.ymd('dateASAP')}
"""


# ---------------------------------------------------------------------------
# Lead response time (how fast each channel's leads are first reached)


def lead_response_time(deals: DataFrame, dispos: DataFrame) -> DataFrame:
    """Per creation month and decided source: leads, leads reached, days to first contact.

    A lead is reached by its earliest dispo (current rows only) on or after its
    creation day whose contact type is Contacted; ``avg_days`` and ``max_days``
    measure the days from creation to that dispo over reached leads.
    """
    from leadflow.functions.classify import dispo_contact_type
    from leadflow.plans.dispos import current_dispos

    cur = current_dispos(dispos, ("dealid", "dispo", "date"))
    contacts = (
        cur.where(dispo_contact_type(F.lower("dispo")) == "Contacted")
        .select("dealid", parse_ymd("date").alias("d")).where(F.col("d").isNotNull()).distinct()
    )
    d = with_source(deals).select(
        "dealid", "source", parse_ymd("datecr").alias("datecr")
    ).where(F.col("datecr").isNotNull())
    reached = (
        contacts.join(d.select("dealid", "datecr"), "dealid").where(F.col("d") >= F.col("datecr"))
        .groupBy("dealid").agg(F.min("d").alias("first_contact"))
    )
    j = d.join(reached, "dealid", "left").withColumn("days", F.datediff("first_contact", "datecr"))
    return j.groupBy(F.trunc("datecr", "month").alias("month"), "source").agg(
        F.count("*").alias("leads"),
        F.count("first_contact").alias("reached"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def run_lead_response_time(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lead_response_time(t.deals, t.dispos)


def _response_sql() -> str:
    from leadflow.functions.classify import CONTACT_TYPE_DEFAULT, CONTACT_TYPE_RULES

    t = S.classify("lower(dispo)", CONTACT_TYPE_RULES, CONTACT_TYPE_DEFAULT)
    return f"""
WITH c AS (SELECT * FROM dispos QUALIFY row_number() OVER (PARTITION BY dispid ORDER BY exported_at DESC) = 1),
d AS (SELECT dealid, {_SOURCE} AS source, {S.ymd('datecr')} AS datecr FROM deals WHERE {S.ymd('datecr')} IS NOT NULL),
r AS (SELECT c.dealid, min({S.ymd('c.date')}) AS first_contact FROM c JOIN d USING (dealid)
      WHERE {t} = 'Contacted' AND {S.ymd('c.date')} >= d.datecr GROUP BY c.dealid)
SELECT date_trunc('month', d.datecr)::DATE AS month, source, count(*) AS leads, count(r.first_contact) AS reached,
  avg(datediff('day', d.datecr, r.first_contact)) AS avg_days, max(datediff('day', d.datecr, r.first_contact))::INT AS max_days
FROM d LEFT JOIN r USING (dealid) GROUP BY 1, 2
"""


LEAD_RESPONSE_TIME_SQL = _response_sql()
