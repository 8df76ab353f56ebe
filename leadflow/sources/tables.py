"""Declared schemas of the CRM dumps and readers that apply them.

Tables are read by column name with a declared schema, so a dump whose
columns come in another order, or carry extra columns, still loads the same
way, and column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from leadflow.sources.files import CSV_READ_OPTIONS

_S = "string"
_L = "bigint"
_TS = "timestamp_ntz"

SCHEMAS: dict[str, str] = {
    "deals": ", ".join(
        ["dealid bigint"]
        + [f"`{c}` string" for c in (
            "ClientName", "EmailAddress", "HomePhone", "SecondaryPhone", "StreetAddress", "City",
            "State", "ZipCode", "status", "datecr", "dateASAP", "salesdate", "lastdispo",
            "NameofResort", "hasform", "dnc", "Group", "reserveuser", "LeadSource", "SubSource",
            "hearduson", "utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content")]
        + ["sold_tr bigint", "sold_mt bigint", "cancelsale string", "hasapp string"]
    ),
    "dispos": (
        "dispid bigint, dealid bigint, userid bigint, dispo string, date string, description string, "
        "qareport2 string, fronter string, status string, timezone string, timeEST string, "
        "exported_at timestamp_ntz"
    ),
    "agents": "userid bigint, username string, fname string, lname string, active boolean",
    "property_files": (
        "propertyid bigint, status string, statusarray string, startdate string, doc_date string, "
        "mt_tr string, resortfamily string, email string, phone1 string, phone2 string, "
        "client string, lastdispo string"
    ),
    "admin_log": (
        "rowid bigint, propertyid bigint, dispo string, date string, userid bigint, hour string, "
        "status string, description string, timezone string, timeEST string"
    ),
    "stage_log": (
        "rowid bigint, pid bigint, sdate string, stage string, userid bigint, status string, "
        "spdate string, logged_at timestamp_ntz"
    ),
    "email_campaigns": (
        "id bigint, category_id bigint, subject string, name string, read_count bigint, "
        "sent_count bigint"
    ),
    "email_sends": (
        "id bigint, email_id bigint, email_address string, date_sent timestamp_ntz, is_read string, "
        "date_read timestamp_ntz, source string, open_count bigint, last_opened timestamp_ntz, "
        "copy_id string, synced_at timestamp_ntz"
    ),
    "drop_manifest": (
        "Name string, Date string, Version string, Image string, Text string, Filename string, "
        "channel string, list_group string"
    ),
    "drop_recipients": "Filename string, dealid bigint",
    "vendor_addresses": (
        "dealid bigint, EMAILADDRESS string, PHONE string, RA_RETURNED_A1 string, "
        "RA_RETURNED_A2 string, RA_RETURNED_CITY string, RA_RETURNED_STATE string, "
        "RA_RETURNED_ZIP string, RA_RETURNED_FIRST_NAME string, RA_RETURNED_LAST_NAME string"
    ),
    "inbound_contacts": (
        "entry_id bigint, feed string, received_at timestamp_ntz, full_name string, "
        "phone_number string, email string, dealid bigint, mfee string, utm_adgroup string"
    ),
    "email_feedback": (
        "rowid bigint, send_id bigint, email_address string, status string, reason string, "
        "status_at timestamp_ntz"
    ),
    "zip_counties": "listing bigint, zip string, county string, state string",
}


def schema_of(name: str) -> StructType:
    """Declared schema of a dump as a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one dump from ``base_dir`` by column name with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))


def read_csv_dump(
    spark: SparkSession, path: str, name: str, encoding: str = "UTF-8", multiline: bool = False
) -> DataFrame:
    """Read a headered CSV dump by header name and cast to the declared schema.

    Texts come back as they are: padding, quotes and backslashes are kept, an
    unquoted empty field is NULL and a quoted one is an empty text. Other values
    are cast with ``try_cast``, so one malformed cell becomes NULL instead of
    failing the job. ``multiline`` handles quoted line breaks but makes each
    file a single split, so it is off unless needed.
    """
    schema = schema_of(name)
    raw = spark.read.options(header=True, encoding=encoding, multiLine=multiline, **CSV_READ_OPTIONS).csv(path)
    cols = []
    for f in schema.fields:
        if f.name in raw.columns:
            value = F.col(f"`{f.name}`")
            if isinstance(f.dataType, LongType):
                # Some dumps write ids as floats: 7.0 is 7, but 7.5 is no id.
                value = F.regexp_replace(value, r"\.0*\s*$", "")
            cols.append(value.try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


class Tables:
    """Lazy accessor for the dumps under one folder: ``Tables(spark, d).deals``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
