"""Where leads live, and how they answer regional advertising."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import sqltext as S
from leadflow.functions.clean import is_present, parse_ymd
from leadflow.plans.graph import MAIL_TOUCHES_SQL, mailer_load
from leadflow.plans.leads import BROADCAST_CALLERS_SQL, broadcast_callers, main_counties, zip5
from leadflow.sources.tables import Tables


def regional_response(deals: DataFrame, zip_counties: DataFrame, callers: DataFrame, mailed: DataFrame) -> DataFrame:
    """Per county: leads and sales, callers of the TV line and receivers of mail, and those who bought since.

    Leads whose ZIP code has no county form one row without county and state.
    """
    places = main_counties(zip_counties.select("zip", F.col("listing").alias("listed"), F.struct("state", "county").alias("county")))
    first_calls = callers.groupBy("dealid").agg(F.to_date(F.min("first_call")).alias("call"))
    first_mail = mailed.groupBy("dealid").agg(F.to_date(F.min("date_sent")).alias("mail"), F.lit(True).alias("mailed"))
    leads = (
        deals.select(
            "dealid", zip5("ZipCode").alias("zip"), is_present("salesdate").alias("is_sold"), parse_ymd("salesdate").alias("day")
        )
        .join(F.broadcast(places), "zip", "left")
        .join(first_calls, "dealid", "left")
        .join(first_mail, "dealid", "left")
    )
    place = F.when(F.col("county.county").isNotNull(), F.col("county"))
    return leads.groupBy(place.getField("state").alias("state"), place.getField("county").alias("county")).agg(
        F.count("*").alias("leads"),
        F.count_if("is_sold").alias("sold"),
        F.count("call").alias("callers"),
        F.count_if(F.col("day") >= F.col("call")).alias("sold_after_call"),
        F.count("mailed").alias("mailed"),
        F.count_if(F.col("day") >= F.col("mail")).alias("sold_after_mail"),
    )


def run_regional_response(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    _, mailed = mailer_load(t.drop_manifest, t.drop_recipients, t.deals)
    return regional_response(t.deals, t.zip_counties, broadcast_callers(t.deals, t.inbound_contacts), mailed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

REGIONAL_RESPONSE_SQL = f"""
WITH z AS (SELECT zip, county, CASE WHEN county IS NOT NULL THEN state END AS state FROM zip_counties
           QUALIFY row_number() OVER (PARTITION BY zip ORDER BY listing) = 1),
c AS (SELECT dealid, min(first_call)::DATE AS call FROM ({BROADCAST_CALLERS_SQL}) GROUP BY dealid),
m AS (SELECT dealid, min(date_sent)::DATE AS mail, true AS mailed FROM ({MAIL_TOUCHES_SQL}) GROUP BY dealid),
d AS (SELECT dealid, substr(ZipCode, 1, 5) AS zip, {S.present('salesdate')} AS is_sold, {S.ymd('salesdate')} AS day FROM deals)
SELECT z.state, z.county, count(*) AS leads, count(*) FILTER (is_sold) AS sold, count(call) AS callers,
  count(*) FILTER (day >= call) AS sold_after_call, count(mailed) AS mailed, count(*) FILTER (day >= mail) AS sold_after_mail
FROM d LEFT JOIN z ON z.zip = d.zip LEFT JOIN c ON c.dealid = d.dealid LEFT JOIN m ON m.dealid = d.dealid GROUP BY 1, 2
"""
