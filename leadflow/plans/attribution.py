"""Attribution models over the touch table.

``touch_sequence`` numbers each contact's dated touches oldest-first. It
is computed per (contact, day) slice plus a running offset, so a contact
that received a third of all touches is still spread over many tasks. The
four models are projections of that sequence; the per-campaign summaries
aggregate per (campaign, contact) first and then per campaign.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.core import sequence_within_key
from leadflow.plans.graph import CONTACT_MERGE_SQL, TOUCH_TABLE_BUILD_SQL, contact_merge, touch_table
from leadflow.sources.store import new_location, write_parquet
from leadflow.sources.tables import Tables

DECAY_RATE = 0.7
MODELS = ("firstTouch", "lastTouch", "linearTouch", "expDecay")


def touch_sequence(touches: DataFrame) -> DataFrame:
    """Dated touches numbered per contact by (date_sent, touch_key): position, n, recency."""
    dated = touches.where(F.col("date_sent").isNotNull()).select("touch_key", "dealid", "campaign_key", "date_sent")
    seq = sequence_within_key(dated, "dealid", F.to_date("date_sent"), ["date_sent", "touch_key"])
    return seq.select(
        "touch_key",
        "dealid",
        "campaign_key",
        F.col("date_sent").alias("touch_time"),
        F.col("_pos").alias("position"),
        (F.col("_n") - F.col("_pos") + 1).cast("int").alias("recency"),
        F.col("_n").alias("n"),
    )


def decay_weight(rate: float = DECAY_RATE) -> F.Column:
    """1.0 for a lone touch, else exp(-rate * recency): by rank, not time, not normalised."""
    return F.when(F.col("n") == 1, F.lit(1.0)).otherwise(F.exp(-rate * F.col("recency")))


def credits(sequence: DataFrame, model: str, rate: float = DECAY_RATE) -> DataFrame:
    """Credit rows of one model."""
    if model == "firstTouch":
        rows, weight = sequence.where(F.col("position") == 1), F.lit(1.0)
    elif model == "lastTouch":
        rows, weight = sequence.where(F.col("recency") == 1), F.lit(1.0)
    elif model == "linearTouch":
        rows, weight = sequence, F.lit(1.0) / F.col("n")
    elif model == "expDecay":
        rows, weight = sequence, decay_weight(rate)
    else:
        raise ValueError(f"unknown attribution model {model!r}")
    return rows.select(
        "touch_key",
        "dealid",
        "campaign_key",
        F.lit(model).alias("model"),
        "touch_time",
        "position",
        "recency",
        weight.cast("double").alias("weight"),
        "n",
    )


def attribution_model_comparison(sequence: DataFrame, rate: float = DECAY_RATE) -> DataFrame:
    """Per campaign: total weight under each model, side by side, and contacts reached."""
    per_pair = sequence.groupBy("campaign_key", "dealid").agg(
        F.sum(F.when(F.col("position") == 1, 1.0).otherwise(0.0)).alias("first_touch"),
        F.sum(F.when(F.col("recency") == 1, 1.0).otherwise(0.0)).alias("last_touch"),
        F.sum(F.lit(1.0) / F.col("n")).alias("linear"),
        F.sum(decay_weight(rate)).alias("decay"),
    )
    return per_pair.groupBy("campaign_key").agg(
        F.sum("first_touch").alias("first_touch"),
        F.sum("last_touch").alias("last_touch"),
        F.sum("linear").alias("linear"),
        F.sum("decay").alias("decay"),
        F.count("*").alias("contacts"),
    )


def sold_contact_attribution(contacts: DataFrame, touches: DataFrame) -> DataFrame:
    """Linear and last-touch credit counting only touches on or before the contact's sale."""
    sold = contacts.where(F.col("salesdate").isNotNull()).select("dealid", "salesdate")
    before = (
        touches.where(F.col("date_sent").isNotNull())
        .join(sold, "dealid")
        .where(F.to_date("date_sent") <= F.col("salesdate"))
        .select("dealid", "campaign_key", "date_sent", "touch_key")
    )
    per_contact = before.groupBy("dealid").agg(
        F.count("*").alias("n"), F.max(F.struct("date_sent", "touch_key", "campaign_key")).alias("_last")
    )
    per_pair = before.groupBy("dealid", "campaign_key").agg(F.count("*").alias("c"))
    joined = per_pair.join(per_contact, "dealid")
    return joined.groupBy("campaign_key").agg(
        F.sum(F.col("c") / F.col("n")).alias("linear"),
        F.count_if(F.col("_last.campaign_key") == F.col("campaign_key")).alias("last_touch"),
        F.count("*").alias("sold_contacts"),
    )


START, SALE, LOST = "(start)", "(sale)", "(lost)"


def path_steps(contacts: DataFrame, touches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Steps of all message paths, as ``origin, target, steps``, and ``campaign_key, contacts``.

    A path leads from the start over a contact's dated touches to a sale or a
    loss. Of buyers only touches up to the day of the sale count. Neighbouring
    touches meet by their position, so a contact with very many touches is
    spread over all tasks.
    """
    outcome = contacts.select("dealid", "salesdate")
    counted = touches.join(outcome, "dealid").where("salesdate is null or to_date(date_sent) <= salesdate")
    sequence = write_parquet(
        touch_sequence(counted).join(outcome, "dealid").withColumn("sold", F.col("salesdate").isNotNull()),
        new_location(contacts.sparkSession, "message-paths"),
    )
    here = sequence.select("dealid", "position", F.col("campaign_key").alias("target"))
    before = sequence.select("dealid", (F.col("position") + 1).alias("position"), F.col("campaign_key").alias("origin"))
    steps = here.join(before, ["dealid", "position"], "left").select(F.coalesce("origin", F.lit(START)).alias("origin"), "target")
    ends = sequence.where("recency = 1").select(
        F.col("campaign_key").alias("origin"), F.when(F.col("sold"), SALE).otherwise(LOST).alias("target")
    )
    reached = sequence.groupBy("campaign_key", "dealid").agg(F.lit(1)).groupBy("campaign_key").agg(F.count("*").alias("contacts"))
    return steps.union(ends).groupBy("origin", "target").agg(F.count("*").alias("steps")), reached


def _visits(chances: np.ndarray) -> np.ndarray:
    """How often a walk from each state comes to each other one, itself included, before it ends.

    This inverts ``1 - chances`` by elimination. Such a matrix needs no pivots.
    ``numpy.linalg`` is avoided, as its threads can hang once the process has started a JVM.
    """
    size = len(chances)
    table = np.hstack([np.eye(size) - chances, np.eye(size)])
    for row in range(size):
        table[row] /= table[row, row]
        factors = table[:, row].copy()
        factors[row] = 0
        table -= factors[:, None] * table[row]
    return table[:, size:]


def removal_effects(steps: list[tuple[str, str, int]]) -> dict[str, float | None]:
    """For each campaign, the share of sales lost if every step into it led to a loss; None if nothing sold.

    ``steps`` are counted steps of an absorbing Markov chain. A walk loses its
    sale by a removal exactly if it would have come to the campaign and gone on
    to a sale, so one inverse matrix answers for all campaigns.
    """
    places = {name: i for i, name in enumerate(sorted({origin for origin, _, _ in steps}))}
    chances, sale = np.zeros((len(places), len(places))), np.zeros(len(places))
    for origin, target, n in steps:
        if target in places:
            chances[places[origin], places[target]] = n
        elif target == SALE:
            sale[places[origin]] = n
    leaving = np.zeros(len(places))
    np.add.at(leaving, [places[origin] for origin, _, _ in steps], [n for _, _, n in steps])
    campaigns = [name for name in places if name != START]
    if not sale.any():
        return dict.fromkeys(campaigns)
    visits = _visits(chances / leaving[:, None])
    to_sale = (visits * (sale / leaving)).sum(1)
    first = places[START]
    effects = visits[first] / np.diag(visits) * to_sale / to_sale[first]
    return {name: float(x) if (x := effects[places[name]]) >= 1e-12 else 0.0 for name in campaigns}


def attribution_markov(contacts: DataFrame, touches: DataFrame) -> DataFrame:
    """Per campaign on a message path: contacts, removal effect and its share of all sold paths.

    Campaigns come from small reference tables. Only the counted steps between
    them reach the Spark driver.
    """
    steps, reached = path_steps(contacts, touches)
    rows = [tuple(row) for row in steps.collect()]
    effects = removal_effects(rows)
    sold, total = sum(n for _, target, n in rows if target == SALE), sum(x or 0.0 for x in effects.values())
    credit = [(name, x, sold * x / total if x is not None and total else None) for name, x in effects.items()]
    found = contacts.sparkSession.createDataFrame(credit, "campaign_key string, removal_effect double, credit double")
    return reached.join(found, "campaign_key").select("campaign_key", "contacts", "removal_effect", "credit")


# ---------------------------------------------------------------------------
# Jobs over a folder of dumps


def _sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    return touch_sequence(touch_table(Tables(spark, base_dir)))


def run_touch_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sequence(spark, base_dir)


def _run_model(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    """Write the model's credit rows to a new location and return them."""
    out = credits(_sequence(spark, base_dir), model)
    return write_parquet(out, new_location(spark, f"credits_{model}"))


def run_attribution_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_model(spark, base_dir, "firstTouch")


def run_attribution_last(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_model(spark, base_dir, "lastTouch")


def run_attribution_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_model(spark, base_dir, "linearTouch")


def run_attribution_decay(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_model(spark, base_dir, "expDecay")


def run_attribution_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return attribution_model_comparison(_sequence(spark, base_dir))


def run_sold_contact_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    touches = write_parquet(touch_table(t), new_location(spark, "touches"))
    return sold_contact_attribution(contact_merge(t.deals), touches)


def run_attribution_markov(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return attribution_markov(contact_merge(t.deals), touch_table(t))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

TOUCH_SEQUENCE_SQL = f"""
SELECT touch_key, dealid, campaign_key, date_sent AS touch_time,
  row_number() OVER (PARTITION BY dealid ORDER BY date_sent, touch_key)::INT AS position,
  (count(*) OVER (PARTITION BY dealid) - row_number() OVER (PARTITION BY dealid ORDER BY date_sent, touch_key) + 1)::INT AS recency,
  count(*) OVER (PARTITION BY dealid)::INT AS n
FROM ({TOUCH_TABLE_BUILD_SQL}) WHERE date_sent IS NOT NULL
"""

_SEQ = f"({TOUCH_SEQUENCE_SQL})"
_COLS = "touch_key, dealid, campaign_key, {m} AS model, touch_time, position, recency, {w} AS weight, n"

ATTRIBUTION_FIRST_SQL = f"SELECT {_COLS.format(m=repr('firstTouch'), w='1.0::DOUBLE')} FROM {_SEQ} WHERE position = 1"
ATTRIBUTION_LAST_SQL = f"SELECT {_COLS.format(m=repr('lastTouch'), w='1.0::DOUBLE')} FROM {_SEQ} WHERE recency = 1"
ATTRIBUTION_LINEAR_SQL = f"SELECT {_COLS.format(m=repr('linearTouch'), w='1.0 / n')} FROM {_SEQ}"
ATTRIBUTION_DECAY_SQL = (
    f"SELECT {_COLS.format(m=repr('expDecay'), w='CASE WHEN n = 1 THEN 1.0 ELSE exp(-0.7 * recency) END')} FROM {_SEQ}"
)

ATTRIBUTION_MODEL_COMPARISON_SQL = f"""
SELECT campaign_key,
  sum(CASE WHEN position = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS first_touch,
  sum(CASE WHEN recency = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS last_touch,
  sum(1.0 / n)::DOUBLE AS linear,
  sum(CASE WHEN n = 1 THEN 1.0 ELSE exp(-0.7 * recency) END)::DOUBLE AS decay,
  count(DISTINCT dealid) AS contacts
FROM {_SEQ} GROUP BY campaign_key
"""

SOLD_CONTACT_ATTRIBUTION_SQL = f"""
WITH b AS (
  SELECT t.dealid, t.campaign_key, t.date_sent, t.touch_key
  FROM ({TOUCH_TABLE_BUILD_SQL}) t JOIN ({CONTACT_MERGE_SQL}) c ON c.dealid = t.dealid
  WHERE c.salesdate IS NOT NULL AND t.date_sent IS NOT NULL AND t.date_sent::DATE <= c.salesdate
), s AS (
  SELECT *, count(*) OVER (PARTITION BY dealid) AS n,
    row_number() OVER (PARTITION BY dealid ORDER BY date_sent DESC, touch_key DESC) AS r
  FROM b
)
SELECT campaign_key, sum(1.0 / n)::DOUBLE AS linear, count(DISTINCT dealid) FILTER (WHERE r = 1) AS last_touch,
  count(DISTINCT dealid) AS sold_contacts
FROM s GROUP BY campaign_key
"""
