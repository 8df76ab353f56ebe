"""Lead sale propensity: score open leads by their likelihood to buy.

A logistic regression (Spark ML, trained with distributed aggregation) is
learned from past leads' outcomes. Features are what is known about a
lead in its first ``FEATURE_DAYS`` days: its decided source and medium,
whether it is in a target group, which contact points it left, and the
dispos of those days by contact type and sentiment. Later dispos do not
count, for any lead, since many of them follow from the outcome.

Past leads are those created at least ``horizon_days`` before the newest
lead, so every training lead had time to buy. Leads that bought within their
first days are left out of training: their outcome was already known. Open leads (unsold, not
do-not-contact) are scored with the probability of a sale.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.classify import SALE_LABEL, dispo_contact_type, dispo_sentiment
from leadflow.functions.clean import clean_email, clean_phone, contains_any, is_present, parse_ymd
from leadflow.plans.dispos import current_dispos
from leadflow.plans.leads import with_source
from leadflow.sources.store import new_location, write_parquet
from leadflow.sources.tables import Tables

HORIZON_DAYS, FEATURE_DAYS = 90, 14
CATEGORICAL = ["source", "medium"]
NUMERIC = [
    "in_group", "has_email", "has_phone", "contacted", "not_contacted", "admin", "positive", "negative",
]


def lead_features(deals: DataFrame, dispos: DataFrame) -> DataFrame:
    """One row per deal: outcome, dates and model features."""
    cur = current_dispos(dispos, ("dealid", "dispo", "date")).where(F.col("dispo").isNotNull())
    label = F.lower("dispo")
    hist = cur.where(label != SALE_LABEL).select(
        "dealid", parse_ymd("date").alias("day"), dispo_contact_type(label).alias("t"), dispo_sentiment(label).alias("s")
    )
    # Per day first, so that a deal with very many dispos is small before it meets its creation date.
    daily = hist.where(F.col("day").isNotNull()).groupBy("dealid", "day").agg(
        F.count_if(F.col("t") == "Contacted").alias("contacted"),
        F.count_if(F.col("t") == "Not Contacted").alias("not_contacted"),
        F.count_if(F.col("t") == "Admin").alias("admin"),
        F.count_if(F.col("s") == "Positive").alias("positive"),
        F.count_if(F.col("s") == "Negative").alias("negative"),
    )
    created = deals.groupBy("dealid").agg(F.min(parse_ymd("datecr")).alias("created"))
    early = daily.join(created, "dealid").where(F.col("day") <= F.date_add("created", FEATURE_DAYS))
    counts = early.groupBy("dealid").agg(
        *[F.sum(c).alias(c) for c in ("contacted", "not_contacted", "admin", "positive", "negative")]
    )
    d = with_source(deals).select(
        "dealid",
        "source",
        "medium",
        parse_ymd("datecr").alias("datecr"),
        is_present("salesdate").cast("double").alias("sold"),
        F.coalesce(parse_ymd("salesdate") <= F.date_add(parse_ymd("datecr"), FEATURE_DAYS), F.lit(False)).alias("sold_early"),
        F.coalesce(F.col("dnc").contains("1"), F.lit(False)).alias("dnc_flag"),
        F.coalesce(contains_any("Group", ("47", "55")), F.lit(False)).cast("double").alias("in_group"),
        clean_email("EmailAddress").isNotNull().cast("double").alias("has_email"),
        clean_phone("HomePhone").isNotNull().cast("double").alias("has_phone"),
    )
    out = d.join(counts, "dealid", "left").na.fill(0, [c for c in NUMERIC if c not in ("in_group", "has_email", "has_phone")])
    for c in ("contacted", "not_contacted", "admin", "positive", "negative"):
        out = out.withColumn(c, F.log1p(F.col(c).cast("double")))
    return out


def propensity_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL])
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="sold", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, vec, lr])


def training_set(features: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Leads created at least ``horizon_days`` before the newest lead and still open after their first days."""
    newest = features.agg(F.max("datecr")).first()[0]
    if newest is None:
        return features.limit(0)
    return features.where((F.col("datecr") <= F.date_sub(F.lit(newest), horizon_days)) & ~F.col("sold_early"))


def fit_propensity(features: DataFrame, horizon_days: int = HORIZON_DAYS) -> PipelineModel:
    return propensity_pipeline().fit(training_set(features, horizon_days))


def score_open_leads(model: PipelineModel, features: DataFrame) -> DataFrame:
    open_leads = features.where((F.col("sold") == 0) & ~F.col("dnc_flag"))
    scored = model.transform(open_leads)
    return scored.select(
        "dealid",
        "source",
        "medium",
        "datecr",
        vector_to_array("probability").getItem(1).alias("score"),
    )


def lead_sale_propensity(deals: DataFrame, dispos: DataFrame) -> DataFrame:
    features = write_parquet(lead_features(deals, dispos), new_location(deals.sparkSession, "lead_features"))
    return score_open_leads(fit_propensity(features), features)


def run_lead_sale_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lead_sale_propensity(t.deals, t.dispos)
