"""Contact graph as keyed tables: contacts, dispo types and edges, campaigns, touches.

Each load is a keyed merge that returns the new table state:

* insert-only merges (contacts, dispo types, dispo links, campaigns) add
  unseen keys and never touch existing rows;
* upserts (dispo edges, engagement) keep, per key, the row with the latest
  version column, so batches applied in version order in any split, or
  re-applied, give the same table.

Every graph pattern has a fixed length, so plain equi-joins replace graph
matching. The touch table is built in committed steps (contacts, then
campaigns, then touches) so a stopped build restarts without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import sqltext as S
from leadflow.functions.clean import clean_email, parse_ymd, ymd_midnight
from leadflow.operators.core import empty_like, insert_new, top_per_key, upsert_latest
from leadflow.plans.leads import MARKETING_LEADS_SQL, lead_columns
from leadflow.sources.store import committed_step, new_location, run_location, write_parquet
from leadflow.sources.tables import Tables

EDGE_KEY = ["dealid", "type", "dispid"]


# ---------------------------------------------------------------------------
# Contacts and dispo edges


def contact_batch(leads: DataFrame) -> DataFrame:
    """Contact rows from the marketing lead table."""
    return leads.select(
        "dealid",
        "salesdate",
        "datecr",
        "dateASAP",
        F.col("days").cast("int").alias("days"),
        "status",
        F.col("EmailAddress").alias("email"),
        F.col("Brand").alias("brand"),
        "source",
        F.col("was_sold").alias("sold"),
        F.col("cancelsale").alias("cancel"),
    )


def merge_contacts(contacts: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert unseen dealids; existing contacts are never updated."""
    return insert_new(contacts, batch, "dealid")


def contact_merge(deals: DataFrame) -> DataFrame:
    """Contact table from one lead batch applied to an empty table."""
    batch = contact_batch(lead_columns(deals))
    return merge_contacts(empty_like(batch), batch)


def dispo_type_batch(dispos: DataFrame) -> DataFrame:
    return dispos.select(F.lower("dispo").alias("type")).where(F.col("type").isNotNull())


def merge_dispo_types(types: DataFrame, batch: DataFrame) -> DataFrame:
    return insert_new(types, batch.distinct(), "type")


def dispo_type_merge(dispos: DataFrame) -> DataFrame:
    batch = dispo_type_batch(dispos)
    return merge_dispo_types(empty_like(batch), batch)


def dispo_edge_batch(dispos: DataFrame) -> DataFrame:
    """Edge rows keyed by (dealid, lower-cased label, dispid), with their export time."""
    return dispos.where(F.col("dispo").isNotNull()).select(
        "dealid",
        F.lower("dispo").alias("type"),
        "dispid",
        parse_ymd("date").alias("date"),
        "userid",
        "exported_at",
    )


def link_dispos(edges: DataFrame, batch: DataFrame, contacts: DataFrame) -> DataFrame:
    """Create edges for known deals; date and agent are kept as first created."""
    known = batch.join(contacts.select("dealid"), "dealid", "left_semi")
    first = top_per_key(known, EDGE_KEY, ["exported_at"], largest=False)
    return insert_new(edges, first, EDGE_KEY)


def upsert_dispos(edges: DataFrame, batch: DataFrame) -> DataFrame:
    """Later exports overwrite date and agent of existing edges; unseen keys are inserted."""
    return upsert_latest(edges, batch, EDGE_KEY, "exported_at")


def dispo_links(deals: DataFrame, dispos: DataFrame) -> DataFrame:
    batch = dispo_edge_batch(dispos)
    return link_dispos(empty_like(batch), batch, deals).select(*EDGE_KEY, "date", "userid")


def dispo_edges(dispos: DataFrame) -> DataFrame:
    """The upserted edge table (with ``exported_at``) from one batch."""
    batch = dispo_edge_batch(dispos)
    return upsert_dispos(empty_like(batch), batch)


def dispo_upsert(dispos: DataFrame) -> DataFrame:
    return dispo_edges(dispos).select(*EDGE_KEY, "date", "userid")


# ---------------------------------------------------------------------------
# Campaigns and touches


def sms_drops(manifest: DataFrame) -> DataFrame:
    """SMS manifest rows (exact repeats once) with their campaign key and send time."""
    sms = manifest.where(F.col("channel") == "sms").drop("list_group", "channel").distinct()
    return sms.select(
        F.concat(F.lit("sms|"), "Name", F.lit("|"), F.coalesce("Version", F.lit(""))).alias("campaign_key"),
        F.lit("sms").alias("type"),
        F.col("Name").alias("name"),
        F.col("Version").alias("version"),
        F.col("Text").alias("text"),
        F.col("Image").alias("image"),
        F.col("Date").alias("date"),
        ymd_midnight("Date").alias("date_sent"),
        "Filename",
    )


def tag_recipients(drops: DataFrame, recipients: DataFrame, contacts: DataFrame) -> DataFrame:
    """Recipient rows tagged with the manifest row of their file; unknown files and deals dropped.

    The manifest is a fixed-size reference table, so the planner broadcasts it.
    """
    tagged = recipients.join(drops, "Filename")
    return tagged.join(contacts.select("dealid"), "dealid", "left_semi")


def sms_campaign_load(manifest: DataFrame, recipients: DataFrame, contacts: DataFrame):
    """(campaigns, touches) of the SMS drops.

    Campaigns are the distinct manifest rows, whatever their files. Where rows of
    one campaign and date differ in their text, a recipient still has one touch,
    with the first text in order.
    """
    drops = sms_drops(manifest)
    campaigns = drops.drop("Filename", "date_sent").distinct()
    touches = (
        tag_recipients(drops, recipients, contacts)
        .groupBy("dealid", "campaign_key", "date_sent").agg(F.min(F.struct("text", "version", "name")).alias("drop"))
        .select("dealid", "campaign_key", "drop.name", "drop.version", "drop.text", "date_sent")
    )
    return campaigns, touches


def mail_drops(manifest: DataFrame) -> DataFrame:
    mail = manifest.where(F.col("channel") == "mail").distinct()
    return mail.select(
        F.concat(F.lit("mail|"), "Name").alias("campaign_key"),
        F.lit("mail").alias("type"),
        F.col("Name").alias("name"),
        "list_group",
        ymd_midnight("Date").alias("date_sent"),
        "Filename",
    )


def mailer_load(manifest: DataFrame, recipients: DataFrame, contacts: DataFrame):
    """(campaigns, touches) of the postal drops: one campaign per drop name."""
    drops = mail_drops(manifest)
    campaigns = drops.select("campaign_key", "type", "name").distinct()
    touches = (
        tag_recipients(drops, recipients, contacts)
        .select("dealid", "campaign_key", "name", "list_group", "date_sent")
        .distinct()
    )
    return campaigns, touches


def email_campaign_batch(email_campaigns: DataFrame) -> DataFrame:
    return email_campaigns.select(
        F.concat(F.lit("email|"), F.col("id").cast("string")).alias("campaign_key"),
        "id",
        F.lit("email").alias("type"),
        "category_id",
        "subject",
        "name",
        "read_count",
        "sent_count",
    )


def merge_email_campaigns(campaigns: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert unseen campaign ids; known campaigns keep their first values."""
    return insert_new(campaigns, batch, "campaign_key")


def email_campaign_merge(email_campaigns: DataFrame) -> DataFrame:
    batch = email_campaign_batch(email_campaigns)
    return merge_email_campaigns(empty_like(batch), batch)


def email_send_links(sends: DataFrame, email_campaigns: DataFrame, deals: DataFrame) -> DataFrame:
    """Send -> campaign by id, send -> every deal sharing its cleaned address.

    Sync rows are reduced to distinct (address, campaign, send) before the
    address join, so re-syncs never multiply the fan-out.
    """
    s = (
        sends.select(clean_email("email_address").alias("address"), "email_id", F.col("id").alias("send_id"))
        .where(F.col("address").isNotNull())
        .join(email_campaigns.select(F.col("id").alias("email_id")), "email_id", "left_semi")
        .distinct()
    )
    d = deals.select(clean_email("EmailAddress").alias("address"), "dealid").where(
        F.col("address").isNotNull()
    )
    links = s.join(d, "address").select(
        "dealid",
        F.concat(F.lit("email|"), F.col("email_id").cast("string")).alias("campaign_key"),
        "send_id",
    )
    return links.distinct()


def is_read_flag(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin("1", "true"), F.lit(True)).when(c.isin("0", "false"), F.lit(False))


ENGAGEMENT_FIELDS = ["date_sent", "is_read", "date_read", "source", "open_count", "last_opened", "copy_id"]


def latest_syncs(sends: DataFrame) -> DataFrame:
    """Each send's row with the latest ``synced_at``."""
    return top_per_key(
        sends.select("id", "synced_at", *[c for c in ENGAGEMENT_FIELDS]), "id", ["synced_at"]
    )


def update_engagement(touches: DataFrame, sends: DataFrame) -> DataFrame:
    """Overwrite the seven engagement fields from each send's latest sync; inserts nothing."""
    latest = latest_syncs(sends).select(
        F.col("id").alias("send_id"),
        "date_sent",
        is_read_flag("is_read").alias("is_read"),
        "date_read",
        "source",
        "open_count",
        "last_opened",
        "copy_id",
    )
    base = touches.select("dealid", "campaign_key", "send_id")
    return base.join(latest, "send_id", "left").select("dealid", "campaign_key", "send_id", *ENGAGEMENT_FIELDS)


def engagement_update(sends: DataFrame, email_campaigns: DataFrame, deals: DataFrame) -> DataFrame:
    return update_engagement(email_send_links(sends, email_campaigns, deals), sends)


def _touch_key(extra) -> F.Column:
    return F.concat_ws(
        "|",
        "campaign_key",
        F.col("dealid").cast("string"),
        F.coalesce(extra, F.lit("")),
        F.coalesce(F.date_format("date_sent", "yyyy-MM-dd HH:mm:ss"), F.lit("")),
    )


def drop_touches(manifest: DataFrame, recipients: DataFrame, contacts: DataFrame) -> DataFrame:
    """SMS and postal touches from one pass over the recipient files.

    Both channels' drops are tagged onto the recipient rows in a single join
    (the manifest is small and broadcast), so the recipient table, which
    grows with every drop, is read and shuffled once.
    """
    sms = sms_drops(manifest).select(
        "campaign_key", "type", "name", F.lit(None).cast("string").alias("list_group"), "date_sent", "Filename"
    )
    mail = mail_drops(manifest).select("campaign_key", "type", "name", "list_group", "date_sent", "Filename")
    tagged = tag_recipients(sms.unionByName(mail), recipients, contacts)
    return tagged.select("dealid", "campaign_key", "type", "name", "list_group", "date_sent").distinct()


def combine_touches(drops: DataFrame, email: DataFrame, email_campaigns: DataFrame) -> DataFrame:
    """One touch table from the drop touches and the email touches, keyed by ``touch_key``."""
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    d = drops.select(
        _touch_key(F.col("list_group")).alias("touch_key"), "dealid", "campaign_key", "type", "name",
        null_l.alias("send_id"), "list_group", "date_sent", null_l.alias("open_count"),
    )
    names = email_campaigns.select(
        F.concat(F.lit("email|"), F.col("id").cast("string")).alias("campaign_key"), "name"
    )
    e = email.join(names, "campaign_key", "left").select(
        _touch_key(F.col("send_id").cast("string")).alias("touch_key"), "dealid", "campaign_key",
        F.lit("email").alias("type"), "name", "send_id", null_s.alias("list_group"), "date_sent",
        "open_count",
    )
    return d.unionByName(e)


def touch_table(t: Tables) -> DataFrame:
    """The full touch table as one lazy plan (no intermediate commits)."""
    drops = drop_touches(t.drop_manifest, t.drop_recipients, t.deals.select("dealid"))
    email = engagement_update(t.email_sends, t.email_campaigns, t.deals)
    return combine_touches(drops, email, t.email_campaigns)


def campaign_table(t: Tables) -> DataFrame:
    """All campaigns: SMS, postal and email, aligned by column name."""
    contacts = t.deals.select("dealid")
    sms, _ = sms_campaign_load(t.drop_manifest, t.drop_recipients, contacts)
    mail, _ = mailer_load(t.drop_manifest, t.drop_recipients, contacts)
    email = email_campaign_merge(t.email_campaigns)
    return sms.unionByName(mail, allowMissingColumns=True).unionByName(email, allowMissingColumns=True)


def build_touch_table(spark: SparkSession, t: Tables, run_dir: str) -> DataFrame:
    """Restartable build: contacts, campaigns, touches, each committed atomically.

    Each step is written under ``run_dir`` and counts as done once Spark's
    job commit marks it. Running again with the same ``run_dir`` after a
    stop skips committed steps, rebuilds the rest from committed inputs and
    gives the same table.
    """
    contacts = committed_step(spark, f"{run_dir}/contacts", lambda: contact_merge(t.deals))
    committed_step(spark, f"{run_dir}/campaigns", lambda: campaign_table(t))

    def touches() -> DataFrame:
        drops = drop_touches(t.drop_manifest, t.drop_recipients, contacts.select("dealid"))
        email = engagement_update(t.email_sends, t.email_campaigns, t.deals)
        return combine_touches(drops, email, t.email_campaigns)

    return committed_step(spark, f"{run_dir}/touches", touches)


def delete_campaign(campaigns: DataFrame, touches: DataFrame, name: str):
    """Remove every campaign named ``name`` and all its touches."""
    keep = ~F.coalesce(F.col("name") == name, F.lit(False))
    return campaigns.where(keep), touches.where(keep)


def missing_attribute_audit(contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per node table and non-key attribute: rows, missing rows and their share."""

    def audit(node: str, df: DataFrame, key: str) -> DataFrame:
        attrs = [c for c in df.columns if c != key]
        counts = df.agg(
            F.count("*").alias("_rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}") for i, c in enumerate(attrs)],
        )
        pairs = F.array(
            *[F.struct(F.lit(c).alias("attribute"), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(attrs)]
        )
        return counts.select(F.lit(node).alias("node"), "_rows", F.inline(pairs)).select(
            "node",
            "attribute",
            F.col("_rows").alias("rows"),
            "missing",
            (F.col("missing") / F.col("_rows")).alias("share"),
        )

    return audit("contacts", contacts, "dealid").unionByName(audit("campaigns", campaigns, "campaign_key"))


# ---------------------------------------------------------------------------
# Jobs over a folder of dumps

CAMPAIGN_TO_DELETE = "Autumn Certificate"


def run_contact_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the contact table (one row per dealid) to a new location."""
    return write_parquet(contact_merge(Tables(spark, base_dir).deals), new_location(spark, "contacts"))


def run_dispo_type_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_parquet(dispo_type_merge(Tables(spark, base_dir).dispos), new_location(spark, "dispo_types"))


def run_dispo_links(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return write_parquet(dispo_links(t.deals, t.dispos), new_location(spark, "dispo_links"))


def run_dispo_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_parquet(dispo_upsert(Tables(spark, base_dir).dispos), new_location(spark, "dispo_edges"))


def run_sms_campaign_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the SMS campaign and touch tables; return the touches."""
    t = Tables(spark, base_dir)
    campaigns, touches = sms_campaign_load(t.drop_manifest, t.drop_recipients, t.deals)
    root = new_location(spark, "sms_campaign_load")
    write_parquet(campaigns, f"{root}/campaigns")
    return write_parquet(touches, f"{root}/touches")


def run_mailer_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the postal campaign and touch tables; return the touches."""
    t = Tables(spark, base_dir)
    campaigns, touches = mailer_load(t.drop_manifest, t.drop_recipients, t.deals)
    root = new_location(spark, "mailer_load")
    write_parquet(campaigns, f"{root}/campaigns")
    return write_parquet(touches, f"{root}/touches")


def run_email_campaign_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    out = email_campaign_merge(Tables(spark, base_dir).email_campaigns)
    return write_parquet(out, new_location(spark, "email_campaigns"))


def run_email_send_links(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = email_send_links(t.email_sends, t.email_campaigns, t.deals)
    return write_parquet(out, new_location(spark, "email_send_links"))


def run_engagement_update(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = engagement_update(t.email_sends, t.email_campaigns, t.deals)
    return write_parquet(out, new_location(spark, "email_touches"))


def run_touch_table_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_touch_table(spark, Tables(spark, base_dir), run_location(spark, "touch_table_build", base_dir))


def run_campaign_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove one campaign from the campaign table and write the touch table without it."""
    t = Tables(spark, base_dir)
    campaigns, touches = delete_campaign(campaign_table(t), touch_table(t), CAMPAIGN_TO_DELETE)
    root = new_location(spark, "campaign_delete")
    write_parquet(campaigns, f"{root}/campaigns")
    return write_parquet(touches, f"{root}/touches")


def run_missing_attribute_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return missing_attribute_audit(contact_merge(t.deals), campaign_table(t))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

CONTACT_MERGE_SQL = f"""
SELECT dealid, salesdate, datecr, dateASAP, days, status, EmailAddress AS email, Brand AS brand, source,
  was_sold AS sold, cancelsale AS cancel
FROM ({MARKETING_LEADS_SQL})
"""

DISPO_TYPE_MERGE_SQL = "SELECT DISTINCT lower(dispo) AS type FROM dispos WHERE dispo IS NOT NULL"

_EDGES = f"(SELECT dealid, lower(dispo) AS type, dispid, {S.ymd('date')} AS date, userid, exported_at FROM dispos WHERE dispo IS NOT NULL)"

DISPO_LINKS_SQL = f"""
SELECT dealid, type, dispid, date, userid FROM {_EDGES} e
WHERE dealid IN (SELECT dealid FROM deals)
QUALIFY row_number() OVER (PARTITION BY dealid, type, dispid ORDER BY exported_at) = 1
"""

DISPO_UPSERT_SQL = f"""
SELECT dealid, type, dispid, date, userid FROM {_EDGES} e
QUALIFY row_number() OVER (PARTITION BY dealid, type, dispid ORDER BY exported_at DESC) = 1
"""

SMS_TOUCHES_SQL = f"""
SELECT r.dealid, 'sms|' || m.Name || '|' || coalesce(m.Version, '') AS campaign_key, m.Name AS name,
  m.Version AS version, m.Text AS text, {S.ymd('m.Date')}::TIMESTAMP AS date_sent
FROM drop_recipients r JOIN (SELECT DISTINCT * FROM drop_manifest WHERE channel = 'sms') m ON m.Filename = r.Filename
WHERE r.dealid IN (SELECT dealid FROM deals)
QUALIFY row_number() OVER (
  PARTITION BY r.dealid, campaign_key, date_sent ORDER BY m.Text NULLS FIRST, m.Version NULLS FIRST
) = 1
"""

MAIL_TOUCHES_SQL = f"""
SELECT DISTINCT r.dealid, 'mail|' || m.Name AS campaign_key, m.Name AS name, m.list_group,
  {S.ymd('m.Date')}::TIMESTAMP AS date_sent
FROM drop_recipients r JOIN drop_manifest m ON m.Filename = r.Filename AND m.channel = 'mail'
WHERE r.dealid IN (SELECT dealid FROM deals)
"""

EMAIL_CAMPAIGN_MERGE_SQL = """
SELECT 'email|' || id AS campaign_key, id, 'email' AS type, category_id, subject, name, read_count, sent_count
FROM email_campaigns
"""

EMAIL_SEND_LINKS_SQL = f"""
SELECT DISTINCT d.dealid, 'email|' || s.email_id AS campaign_key, s.id AS send_id
FROM email_sends s JOIN deals d ON {S.email('s.email_address')} = {S.email('d.EmailAddress')}
WHERE s.email_id IN (SELECT id FROM email_campaigns)
"""

ENGAGEMENT_UPDATE_SQL = f"""
WITH l AS ({EMAIL_SEND_LINKS_SQL}),
s AS (SELECT * FROM email_sends QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1)
SELECT l.dealid, l.campaign_key, l.send_id, s.date_sent,
  CASE WHEN s.is_read IN ('1', 'true') THEN true WHEN s.is_read IN ('0', 'false') THEN false END AS is_read,
  s.date_read, s.source, s.open_count, s.last_opened, s.copy_id
FROM l LEFT JOIN s ON s.id = l.send_id
"""

_TS = "coalesce(strftime(date_sent, '%Y-%m-%d %H:%M:%S'), '')"

TOUCH_TABLE_BUILD_SQL = f"""
SELECT campaign_key || '|' || dealid || '||' || {_TS} AS touch_key, dealid, campaign_key, 'sms' AS type, name,
  NULL::BIGINT AS send_id, NULL::VARCHAR AS list_group, date_sent, NULL::BIGINT AS open_count
FROM ({SMS_TOUCHES_SQL})
UNION ALL
SELECT campaign_key || '|' || dealid || '|' || coalesce(list_group, '') || '|' || {_TS}, dealid, campaign_key, 'mail',
  name, NULL, list_group, date_sent, NULL
FROM ({MAIL_TOUCHES_SQL})
UNION ALL
SELECT e.campaign_key || '|' || e.dealid || '|' || e.send_id || '|' || {_TS}, e.dealid, e.campaign_key, 'email',
  c.name, e.send_id, NULL, e.date_sent, e.open_count
FROM ({ENGAGEMENT_UPDATE_SQL}) e LEFT JOIN email_campaigns c ON 'email|' || c.id = e.campaign_key
"""

CAMPAIGN_DELETE_SQL = f"""
SELECT * FROM ({TOUCH_TABLE_BUILD_SQL}) WHERE name IS NULL OR name <> {S.q(CAMPAIGN_TO_DELETE)}
"""

_SMS_CAMPAIGNS_SQL = f"""
SELECT DISTINCT 'sms|' || Name || '|' || coalesce(Version, '') AS campaign_key, 'sms' AS type, Name AS name,
  Version AS version, Text AS text, Image AS image, Date AS date
FROM drop_manifest WHERE channel = 'sms'
"""
_MAIL_CAMPAIGNS_SQL = "SELECT DISTINCT 'mail|' || Name AS campaign_key, 'mail' AS type, Name AS name FROM drop_manifest WHERE channel = 'mail'"


def _audit_sql(node: str, table_sql: str, key: str) -> str:
    return f"""
SELECT * FROM (
  WITH t AS (SELECT coalesce(COLUMNS(* EXCLUDE ({key}))::VARCHAR, '<null>') FROM ({table_sql}))
  SELECT {S.q(node)} AS node, attribute, count(*) AS rows, count(*) FILTER (WHERE v = '<null>') AS missing,
    count(*) FILTER (WHERE v = '<null>') / count(*) AS share
  FROM (UNPIVOT t ON COLUMNS(*) INTO NAME attribute VALUE v)
  GROUP BY attribute
)
"""


MISSING_ATTRIBUTE_AUDIT_SQL = (
    _audit_sql("contacts", CONTACT_MERGE_SQL, "dealid")
    + " UNION ALL "
    + _audit_sql(
        "campaigns",
        f"SELECT * FROM ({_SMS_CAMPAIGNS_SQL}) UNION ALL BY NAME SELECT * FROM ({_MAIL_CAMPAIGNS_SQL}) "
        f"UNION ALL BY NAME SELECT * FROM ({EMAIL_CAMPAIGN_MERGE_SQL})",
        "campaign_key",
    )
)
