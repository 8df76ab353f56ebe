"""Identity clusters: deals that belong to one person.

Two deals are linked when they share a cleaned email or phone; clusters
are the connected components of that relation. Each contact point links its
deals to the smallest of them, so a shared point gives as many links as it
has deals, not one for every two. ``operators.components`` then joins the
links up in a logarithmic number of rounds, however long the chains are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import sqltext as S
from leadflow.functions.clean import PLACEHOLDER_GREETING, clean_email, clean_person_name, clean_phone, is_present, parse_ymd
from leadflow.operators.components import connected_components
from leadflow.plans.audiences import is_do_not_contact
from leadflow.sources.store import new_location, write_parquet
from leadflow.sources.tables import Tables


def contact_point_edges(deals: DataFrame) -> DataFrame:
    """(dealid, point) pairs; emails and phones live in separate namespaces."""
    points = F.array(
        F.concat(F.lit("e:"), clean_email("EmailAddress")),
        F.concat(F.lit("p:"), clean_phone("HomePhone")),
        F.concat(F.lit("p:"), clean_phone("SecondaryPhone")),
    )
    return (
        deals.select("dealid", F.explode(points).alias("point"))
        .where(F.col("point").isNotNull())
        .distinct()
    )


def contact_identity_clusters(deals: DataFrame) -> DataFrame:
    """Per deal: its cluster (smallest dealid), the cluster's size and its sold deals."""
    folder = new_location(deals.sparkSession, "identity")
    points = write_parquet(contact_point_edges(deals), f"{folder}/points")
    shared = write_parquet(
        points.groupBy("point").agg(F.min("dealid").alias("first"), F.count("*").alias("deals"))
        .where("deals > 1").select("point", "first"),
        f"{folder}/shared",
    )
    labels = connected_components(points.join(shared, "point"), "dealid", "first")
    tagged = deals.select("dealid", is_present("salesdate").alias("sold")).join(
        labels.withColumnRenamed("node", "dealid"), "dealid", "left"
    ).withColumn("cluster_id", F.coalesce("component", "dealid"))
    tagged = write_parquet(tagged, f"{folder}/tagged")
    sizes = tagged.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), F.count_if("sold").alias("sold_in_cluster")
    )
    return tagged.join(sizes, "cluster_id").select("dealid", "cluster_id", "cluster_size", "sold_in_cluster")


def person_master(deals: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per cluster, each field from the newest deal that has it.

    Newest is the latest creation date, then the highest id. All fields are
    maxima over the cluster's deals, so a person with very many of them is
    reduced before the shuffle. The address comes from one deal as a whole.
    """
    name, street = clean_person_name("ClientName"), F.col("StreetAddress")
    created, sold = parse_ymd("datecr"), parse_ymd("salesdate")

    def filled(text: str) -> Column:
        return F.coalesce(F.trim(text) != "", F.lit(False))

    def newest(value: Column, there: Column) -> Column:
        return F.max(F.when(there, F.struct(created.alias("created"), "dealid", value.alias("value"))))["value"]

    email, phone = clean_email("EmailAddress"), clean_phone("HomePhone")
    address = F.struct(street.alias("street"), F.col("City").alias("city"), F.col("State").alias("state"), F.col("ZipCode").alias("zip"))
    merged = deals.join(clusters.select("dealid", "cluster_id"), "dealid").groupBy("cluster_id").agg(
        newest(F.col("dealid"), F.lit(True)).alias("current_dealid"),
        newest(name, name != PLACEHOLDER_GREETING).alias("full_name"),
        newest(email, email.isNotNull()).alias("email"), newest(phone, phone.isNotNull()).alias("phone"),
        newest(address, filled("StreetAddress")).alias("address"),
        F.count("*").alias("deals"), F.count_if(filled("salesdate")).alias("sales"),
        F.min(created).alias("first_created"), F.max(sold).alias("last_sale"), F.bool_or(is_do_not_contact()).alias("dnc"),
    )
    return merged.select(
        "cluster_id", "current_dealid", "full_name", "email", "phone", "address.*", "deals", "sales", "first_created", "last_sale", "dnc"
    )


def run_person_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the person table and return it."""
    deals = Tables(spark, base_dir).deals
    return write_parquet(person_master(deals, contact_identity_clusters(deals)), new_location(spark, "persons"))


def run_contact_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return contact_identity_clusters(Tables(spark, base_dir).deals)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB); table ``clusters`` holds the identity clusters

PERSON_MASTER_SQL = f"""
WITH d AS (
  SELECT c.cluster_id, d.*, nullif({S.person_name('ClientName')}, 'there') AS full_name, {S.email('EmailAddress')} AS email,
    {S.phone('HomePhone')} AS phone, {S.ymd('datecr')} AS created, {S.ymd('salesdate')} AS sold,
    coalesce(trim(StreetAddress, ' ') <> '', false) AS housed,
    coalesce(contains(dnc, '1'), false) OR coalesce(contains({S.code('lastdispo')}, 'DNC'), false) AS stop
  FROM deals d JOIN clusters c ON c.dealid = d.dealid
)
SELECT cluster_id, first(dealid ORDER BY created DESC NULLS LAST, dealid DESC) AS current_dealid,
  first(full_name ORDER BY created DESC NULLS LAST, dealid DESC) FILTER (full_name IS NOT NULL) AS full_name,
  first(email ORDER BY created DESC NULLS LAST, dealid DESC) FILTER (email IS NOT NULL) AS email,
  first(phone ORDER BY created DESC NULLS LAST, dealid DESC) FILTER (phone IS NOT NULL) AS phone,
  first(StreetAddress ORDER BY created DESC NULLS LAST, dealid DESC) FILTER (housed) AS street,
  first(City ORDER BY created DESC NULLS LAST, dealid DESC) FILTER (housed) AS city,
  first(State ORDER BY created DESC NULLS LAST, dealid DESC) FILTER (housed) AS state,
  first(ZipCode ORDER BY created DESC NULLS LAST, dealid DESC) FILTER (housed) AS zip,
  count(*) AS deals, count(*) FILTER (trim(salesdate, ' ') <> '') AS sales, min(created) AS first_created, max(sold) AS last_sale,
  bool_or(stop) AS dnc
FROM d GROUP BY cluster_id
"""
