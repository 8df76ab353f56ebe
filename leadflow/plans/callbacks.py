"""Callbacks that agents promised and that are due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import sqltext as S
from leadflow.functions.clean import clean_phone, is_blank
from leadflow.plans.audiences import DO_NOT_CONTACT_SQL, is_do_not_contact
from leadflow.plans.dispos import LAST_AGENT_SQL, current_dispos, last_outcomes, with_agent_names
from leadflow.plans.leads import person_names
from leadflow.sources.store import new_location, write_parquet
from leadflow.sources.tables import Tables

AS_OF = dt.date(2019, 4, 1)
#: Outcomes that promise a callback after so many days.
PROMISES = {"30 days cbk": 30, "60 days cbk": 60, "90 days cbk": 90}


def callbacks_due(deals: DataFrame, dispos: DataFrame, agents: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Open deals whose last outcome promised a callback for ``as_of`` or earlier, with the agent who promised it.

    Sold and do-not-contact deals are left out; deals without a usable phone stay.
    """
    last = last_outcomes(current_dispos(dispos), ["date", "userid", "label"])
    days = F.lit(None).cast("int")
    for label, number in PROMISES.items():
        days = F.when(F.trim("label") == label, number).otherwise(days)
    promised = last.select("dealid", "userid", F.date_add("date", days).alias("due")).where(F.col("due") <= F.lit(as_of))
    open_deals = deals.where(is_blank("salesdate") & ~is_do_not_contact()).select(
        "dealid", person_names("ClientName")[0], F.coalesce(clean_phone("HomePhone"), clean_phone("SecondaryPhone")).alias("phone")
    )
    return with_agent_names(promised.join(open_deals, "dealid"), agents).select(
        "dealid", "userid", "agent_first", "agent_last", "full_name", "phone", "due",
        F.datediff(F.lit(as_of), "due").alias("days_late"),
    )


def run_callbacks_due(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the call list and return it."""
    t = Tables(spark, base_dir)
    return write_parquet(callbacks_due(t.deals, t.dispos, t.agents), new_location(spark, "callbacks_due"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

CALLBACKS_DUE_SQL = f"""
WITH c AS (SELECT dispid, trim(lower(dispo)) AS label FROM dispos
           QUALIFY row_number() OVER (PARTITION BY dispid ORDER BY exported_at DESC) = 1),
p AS (SELECT l.*, (l.date + CASE c.label {' '.join(f"WHEN {S.q(k)} THEN {v}" for k, v in PROMISES.items())} END)::DATE AS due
      FROM ({LAST_AGENT_SQL}) l JOIN c ON c.dispid = l.dispid)
SELECT p.dealid, p.userid, agent_first, agent_last, {S.person_name('d.ClientName')} AS full_name,
  coalesce({S.phone('d.HomePhone')}, {S.phone('d.SecondaryPhone')}) AS phone, due, (DATE '{AS_OF}' - due)::INT AS days_late
FROM p JOIN deals d ON d.dealid = p.dealid
WHERE due <= DATE '{AS_OF}' AND {S.blank('d.salesdate')} AND NOT ({DO_NOT_CONTACT_SQL})
"""
