"""Taking in the CRM's dumps: typed landing of CSV files and daily merges into a stored table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leadflow.sources.keyed_store import KeyedStore
from leadflow.sources.store import lasting_location, write_parquet
from leadflow.sources.tables import Tables, read_csv_dump

#: Tables that the CRM dumps as CSV files.
DUMPED = ("deals", "dispos", "agents", "property_files", "admin_log", "stage_log")


# ---------------------------------------------------------------------------
# CSV dumps


def land_dumps(spark: SparkSession, dumps: str, target: str, names: Sequence[str] = DUMPED) -> dict[str, DataFrame]:
    """Write each CSV dump ``dumps/<name>.csv`` as a typed table ``target/<name>.parquet``; returns the tables."""
    return {
        name: write_parquet(read_csv_dump(spark, f"{dumps}/{name}.csv", name, multiline=True), f"{target}/{name}.parquet")
        for name in names
    }


def _profile(name: str, table: DataFrame) -> DataFrame:
    texts = [field.name for field in table.schema.fields if isinstance(field.dataType, StringType)]
    # Every cell becomes a (column, value) row; equal ones are counted before they are shuffled.
    cells = table.select(F.explode(F.array(*[
        F.struct(F.lit(number).alias("number"), F.col(f"`{column}`").cast("string").alias("value"))
        for number, column in enumerate(table.columns)
    ])).alias("cell")).select("cell.*").groupBy("number", "value").agg(F.count("*").alias("n"))
    columns = table.sparkSession.createDataFrame(
        [(name, column, number, column in texts) for number, column in enumerate(table.columns)],
        "table_name string, column_name string, number int, is_text boolean",
    )
    measured = cells.groupBy("number").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"), F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empties"),
        F.sum(F.length("value") * F.col("n")).alias("characters"),
    )
    return columns.join(measured, "number", "left").select(
        "table_name", "column_name",
        *[F.coalesce(x, F.lit(0)).alias(x) for x in ("rows", "nulls", "distinct_values")],
        *[F.when(F.col("is_text"), F.coalesce(x, F.lit(0))).alias(x) for x in ("empties", "characters")],
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, distinct values, and for texts empty ones and characters in all."""
    return reduce(DataFrame.union, [_profile(name, table) for name, table in tables.items()])


# ---------------------------------------------------------------------------
# Daily merges


def merge_dispo_dumps(spark: SparkSession, dispos: DataFrame, folder: str) -> DataFrame:
    """Merge the dumps of all days that the store at ``folder`` lacks; returns the ledger of all days.

    A dump is the rows exported on one day. All new days are merged in one pass:
    each day's last row of a dispo is compared with the one before it, which is
    that of an earlier new day or else the stored one. A row exported before the
    stored one changes nothing and counts as unchanged.
    """
    store = KeyedStore(spark, folder, "dispid", "exported_at")
    content = [name for name in dispos.columns if name not in ("dispid", "exported_at")]
    dated = dispos.withColumn("day", F.to_date("exported_at")).where("day is not null")
    done, stored = store.ledger(), 0
    if done is not None:
        dated = dated.join(done.select("day"), "day", "left_anti")
        stored = done.agg(F.max("stored")).first()[0]
    if dated.isEmpty():
        return _ledger(spark, done)
    daily = dated.groupBy("dispid", "day").agg(
        F.max(F.struct("exported_at", F.struct(*content).alias("now"))).alias("last"), F.count("*").alias("dump_rows")
    ).select("dispid", "day", "dump_rows", "last.*")
    daily = daily.withColumn("before", F.lag("now").over(Window.partitionBy("dispid").orderBy("day")))
    if done is not None:
        known = store.rows(content).select("dispid", F.struct(*content).alias("known"))
        versions = store.rows(["exported_at"]).withColumnRenamed("exported_at", "known_at")
        daily = daily.join(known.join(versions, "dispid"), "dispid", "left")
        late = F.coalesce(F.col("known_at") > F.col("exported_at"), F.lit(False))
        daily = daily.withColumn("before", F.when(late, F.col("now")).otherwise(F.coalesce("before", "known")))
    change = (
        F.when(F.col("before").isNull(), "inserted").when(F.equal_null("before", "now"), "unchanged").otherwise("corrected")
    )

    def counted(rows: DataFrame) -> DataFrame:
        days = rows.groupBy("day").agg(
            F.sum("dump_rows").alias("rows"),
            *[F.count_if(F.col("change") == kind).alias(kind) for kind in ("inserted", "corrected", "unchanged")],
        )
        # One row per day, so a single ordered window is small.
        return days.withColumn("stored", F.sum("inserted").over(Window.orderBy("day")) + stored)

    store.merge(daily.select("dispid", "exported_at", "now.*", "day", "dump_rows", change.alias("change")), counted)
    return _ledger(spark, store.ledger())


def _ledger(spark: SparkSession, ledger: DataFrame | None) -> DataFrame:
    schema = "day date, rows bigint, inserted bigint, corrected bigint, unchanged bigint, stored bigint"
    return spark.createDataFrame([], schema) if ledger is None else ledger


def stored_dispos(spark: SparkSession, folder: str) -> DataFrame | None:
    """The stored dispo table: each dispo's row with the latest ``exported_at``."""
    rows = KeyedStore(spark, folder, "dispid", "exported_at").rows()
    return None if rows is None else rows.drop("day", "dump_rows", "change")


def run_dispo_dump_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running again merges only the days that came since; a stopped run is taken up where it was."""
    return merge_dispo_dumps(spark, Tables(spark, base_dir).dispos, lasting_location(spark, "dispo-dumps", base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_CONTENT = "dealid, userid, dispo, date, description, qareport2, fronter, status, timezone, timeEST"
DISPO_DUMP_MERGE_SQL = f"""
WITH latest AS (
  SELECT *, exported_at::DATE AS day, row({_CONTENT}) AS content,
    row_number() OVER (PARTITION BY dispid, exported_at::DATE ORDER BY exported_at DESC) AS r,
    count(*) OVER (PARTITION BY dispid, exported_at::DATE) AS n
  FROM dispos
), steps AS (
  SELECT day, n, lag(dispid) OVER w IS NULL AS fresh, lag(content) OVER w IS NOT DISTINCT FROM content AS same
  FROM latest WHERE r = 1 WINDOW w AS (PARTITION BY dispid ORDER BY day)
), days AS (
  SELECT day, sum(n)::BIGINT AS rows, count(*) FILTER (fresh) AS inserted, count(*) FILTER (NOT fresh AND NOT same) AS corrected,
    count(*) FILTER (NOT fresh AND same) AS unchanged
  FROM steps GROUP BY day
)
SELECT *, (sum(inserted) OVER (ORDER BY day))::BIGINT AS stored FROM days
"""
