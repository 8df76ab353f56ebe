"""Incremental versions of the dispo, stage and engagement jobs (Structured Streaming).

Sources are the dumps read as file streams, one or more files per
micro-batch, in arrival order. State lives in Spark's checkpointed state
store, so a stopped query resumes from its last committed offset.

Sinks are written with ``foreachBatch`` into one folder per micro-batch
(``epoch=<id>``); a replayed batch overwrites its own folder, which makes
the sink idempotent without a transactional table format. A table's
current content is the newest epoch's row per key.

State is kept as per-key maxima in JVM streaming aggregates (current
stage of a file, latest export of an edge or of a dispid, latest sync of a
send); each micro-batch appends only the keys whose value changed. Per-deal
and per-day results are read off the per-dispid table, so a re-export that
moves a dispid to another label, day or date moves its count or its deal's
latest dispo exactly, and no Python runs on the data path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.functions.classify import MILESTONES, dispo_contact_type, map_stage, stage_label_map
from leadflow.functions.clean import parse_ymd
from leadflow.operators.core import top_per_key
from leadflow.operators.relational import count_pivot
from leadflow.plans.graph import EDGE_KEY, dispo_edge_batch, is_read_flag
from leadflow.sources.store import _fs, committed_step, is_committed, lasting_location, path_exists
from leadflow.sources.tables import Tables, schema_of, table_path

EPOCH = "epoch"


# ---------------------------------------------------------------------------
# Sources and sinks


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A dump as a file stream with its declared schema.

    ``base_dir/name.parquet`` may be a single file or a folder of part
    files; new part files arriving in the folder are picked up in order.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    # A single file: a one-character class makes the path a glob that matches only it.
    return reader.option("basePath", base_dir).parquet(path[:-1] + f"[{path[-1]}]")


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Write one micro-batch's output to its own folder (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{root}/{EPOCH}={epoch_id}")


BASE_SUFFIX = ".base"


def committed_bases(spark: SparkSession, root: str) -> list[int]:
    """Epochs up to which the log under ``root`` has committed compactions, ascending."""
    base_root = root + BASE_SUFFIX
    if not path_exists(spark, base_root):
        return []
    fs, p = _fs(spark, base_root)
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("upto=") and is_committed(spark, str(status.getPath())):
            found.append(int(name[len("upto="):]))
    return sorted(found)


def read_log(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows of the epoch log under ``root`` (empty when no batch has run).

    When the log has been compacted, the newest committed base is read and
    only the epochs after it, which partition pruning skips on the
    ``epoch`` folders.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema).withColumn(EPOCH, F.lit(0).cast("bigint"))
    log = spark.read.parquet(root)
    bases = committed_bases(spark, root)
    if bases:
        upto = bases[-1]
        base = spark.read.parquet(f"{root}{BASE_SUFFIX}/upto={upto}")
        log = log.where(F.col(EPOCH) > upto).unionByName(base)
    return log


def latest_view(spark: SparkSession, root: str, keys, schema) -> DataFrame:
    """Current table of an epoch log: each key's row from the newest epoch."""
    log = read_log(spark, root, schema)
    payload = [f.name for f in schema.fields if f.name not in keys]
    return top_per_key(log, keys, [EPOCH], payload=payload).select(*[f.name for f in schema.fields])


def last_committed_epoch(spark: SparkSession, root: str) -> int | None:
    """The newest epoch of the log with no uncommitted epoch before it, or None."""
    if not path_exists(spark, root):
        return None
    fs, p = _fs(spark, root)
    found = {
        int(status.getPath().getName()[len(EPOCH) + 1:]): str(status.getPath())
        for status in fs.listStatus(p) if status.getPath().getName().startswith(f"{EPOCH}=")
    }
    last = None
    for epoch in sorted(found):
        if not is_committed(spark, found[epoch]):
            break
        last = epoch
    return last


def compact_log(spark: SparkSession, root: str, keys, schema) -> int | None:
    """Fold the log under ``root`` into a committed base so later reads skip old epochs.

    The base keeps each key's newest row. It covers the epochs up to the
    first one that is not committed yet; a stream may keep appending while
    it runs.
    Nothing is deleted. Returns the epoch covered, or None for an empty log.
    """
    upto = last_committed_epoch(spark, root)
    if upto is None:
        return None
    src = read_log(spark, root, schema).where(F.col(EPOCH) <= upto)
    rows = top_per_key(src, keys, [EPOCH])
    committed_step(spark, f"{root}{BASE_SUFFIX}/upto={upto}", lambda: rows)
    return upto


def run_to_end(
    frame: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Process everything available now in micro-batches, then stop.

    Re-running with the same ``checkpoint`` resumes after the last
    committed batch.
    """
    query = (
        frame.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Current stage of each property file


CURRENT_STAGE_SCHEMA = "pid bigint, stage string, logged_at timestamp_ntz, rowid bigint, rows bigint"


def current_stage_updates(stage_rows: DataFrame) -> DataFrame:
    """Streaming aggregate: per file, the mapped row with the latest (logged_at, rowid)."""
    stage = map_stage("stage", stage_label_map())
    mapped = stage_rows.select("pid", "rowid", "logged_at", stage.alias("mapped")).where(
        F.col("mapped").isNotNull() & ~F.col("mapped").isin(*MILESTONES)
    )
    agg = mapped.groupBy("pid").agg(
        F.max(F.struct("logged_at", "rowid", "mapped")).alias("_c"), F.count("*").alias("rows")
    )
    return agg.select(
        "pid", F.col("_c.mapped").alias("stage"), F.col("_c.logged_at").alias("logged_at"),
        F.col("_c.rowid").alias("rowid"), "rows",
    )


def current_stage_stream(spark: SparkSession, base_dir: str, root: str, max_files_per_trigger=None) -> DataFrame:
    """Run the stage-log stream to the end of what has arrived; return the current table."""
    updates = current_stage_updates(read_stream(spark, base_dir, "stage_log", max_files_per_trigger))
    run_to_end(updates, f"{root}/checkpoint", lambda df, e: write_epoch(df, f"{root}/table", e))
    return latest_view(spark, f"{root}/table", ["pid"], StructType.fromDDL(CURRENT_STAGE_SCHEMA))


# ---------------------------------------------------------------------------
# Dispo edges upserted from the stream


EDGE_SCHEMA = "dealid bigint, type string, dispid bigint, date date, userid bigint"


def edge_updates(dispo_rows: DataFrame) -> DataFrame:
    """Streaming aggregate: per edge key, the row with the latest export."""
    edges = dispo_edge_batch(dispo_rows)
    agg = edges.groupBy(*EDGE_KEY).agg(F.max(F.struct("exported_at", "date", "userid")).alias("_l"))
    return agg.select(*EDGE_KEY, F.col("_l.date").alias("date"), F.col("_l.userid").alias("userid"))


def dispo_update_stream(spark: SparkSession, base_dir: str, root: str, max_files_per_trigger=None) -> DataFrame:
    updates = edge_updates(read_stream(spark, base_dir, "dispos", max_files_per_trigger))
    run_to_end(updates, f"{root}/checkpoint", lambda df, e: write_epoch(df, f"{root}/table", e))
    return latest_view(spark, f"{root}/table", EDGE_KEY, StructType.fromDDL(EDGE_SCHEMA))


# ---------------------------------------------------------------------------
# Engagement state of each email send


ENGAGEMENT_SCHEMA = (
    "id bigint, email_id bigint, email_address string, date_sent timestamp_ntz, is_read boolean, "
    "open_count bigint, last_opened timestamp_ntz, synced_at timestamp_ntz, syncs bigint"
)


def engagement_updates(sync_rows: DataFrame) -> DataFrame:
    """Streaming aggregate: per send, its latest sync and the number of distinct syncs."""
    agg = sync_rows.groupBy("id").agg(
        F.max(F.struct("synced_at", "email_id", "email_address", "date_sent", "is_read", "open_count",
                       "last_opened")).alias("_l"),
        F.collect_set("synced_at").alias("_syncs"),
    )
    return agg.select(
        "id",
        F.col("_l.email_id").alias("email_id"),
        F.col("_l.email_address").alias("email_address"),
        F.col("_l.date_sent").alias("date_sent"),
        is_read_flag(F.col("_l.is_read")).alias("is_read"),
        F.col("_l.open_count").alias("open_count"),
        F.col("_l.last_opened").alias("last_opened"),
        F.col("_l.synced_at").alias("synced_at"),
        F.size("_syncs").cast("bigint").alias("syncs"),
    )


def engagement_stream_state(spark: SparkSession, base_dir: str, root: str, max_files_per_trigger=None) -> DataFrame:
    updates = engagement_updates(read_stream(spark, base_dir, "email_sends", max_files_per_trigger))
    run_to_end(updates, f"{root}/checkpoint", lambda df, e: write_epoch(df, f"{root}/table", e))
    return latest_view(spark, f"{root}/table", ["id"], StructType.fromDDL(ENGAGEMENT_SCHEMA))


# ---------------------------------------------------------------------------
# Per-dispid current versions

DISPID_SCHEMA = (
    "dispid bigint, exported_at timestamp_ntz, dealid bigint, userid bigint, dispo string, date string"
)
SYSTEM_USER = 1


def dispid_updates(dispo_rows: DataFrame) -> DataFrame:
    """Streaming aggregate: per dispid, its current version (latest export) so far."""
    agg = dispo_rows.groupBy("dispid").agg(
        F.max(F.struct("exported_at", "dealid", "userid", "dispo", "date")).alias("_c")
    )
    return agg.select("dispid", "_c.exported_at", "_c.dealid", "_c.userid", "_c.dispo", "_c.date")


def current_dispid_table(spark: SparkSession, base_dir: str, root: str, max_files_per_trigger=None) -> DataFrame:
    """Run the dispo stream into the per-dispid table; return each dispid's current version.

    Spark's state store keeps the per-dispid maximum (so every dispid is
    seen once however often it is re-exported); each micro-batch appends
    only the dispids whose current version changed.
    """
    updates = dispid_updates(read_stream(spark, base_dir, "dispos", max_files_per_trigger))
    run_to_end(updates, f"{root}/checkpoint", lambda df, e: write_epoch(df, f"{root}/dispids", e))
    return latest_view(spark, f"{root}/dispids", ["dispid"], StructType.fromDDL(DISPID_SCHEMA))


def dispo_stream_counts(spark: SparkSession, base_dir: str, root: str, max_files_per_trigger=None) -> DataFrame:
    """Per-deal dispo counts by contact type, each dispid counted once at its current label."""
    current = current_dispid_table(spark, base_dir, root, max_files_per_trigger)
    typed = current.where(F.col("dispo").isNotNull()).select(
        "dealid", dispo_contact_type(F.lower("dispo")).alias("t")
    )
    return count_pivot(typed, "dealid", "t", ("Admin", "Contacted", "Not Contacted"),
                       ["admin", "contacted", "not_contacted"])


def daily_dispo_volume(spark: SparkSession, base_dir: str, root: str, max_files_per_trigger=None) -> DataFrame:
    """Daily dispo volume by contact type; late and re-exported rows correct past days."""
    current = current_dispid_table(spark, base_dir, root, max_files_per_trigger)
    typed = current.select(
        parse_ymd("date").alias("day"),
        dispo_contact_type(F.lower("dispo")).alias("contact_type"),
        "dealid",
        (F.col("userid") == SYSTEM_USER).alias("sys"),
    ).where(F.col("day").isNotNull() & F.col("contact_type").isNotNull())
    # Per (day, type, deal) first, so a hot deal is reduced before the per-day count.
    per_deal = typed.groupBy("day", "contact_type", "dealid").agg(
        F.count("*").alias("n"), F.count_if("sys").alias("s")
    )
    return per_deal.groupBy("day", "contact_type").agg(
        F.sum("n").alias("dispos"), F.count("*").alias("deals"), F.sum("s").alias("system")
    )


# ---------------------------------------------------------------------------
# Last non-admin dispo of each deal


def last_dispo_stream(spark: SparkSession, base_dir: str, root: str, max_files_per_trigger=None) -> DataFrame:
    """Keep each deal's latest non-admin dispo and agent current as dispos arrive.

    The stream keeps each dispid's current version in Spark's state store
    and appends the changed ones per micro-batch. The deal's latest dispo is
    taken over the current versions when the table is read, with the rules
    of the batch job (admin labels out, NULL dates lose, ties to the highest
    dispid), so a re-export that corrects a date to an older day, or turns
    a dispo into an admin one, moves the answer exactly.
    """
    from leadflow.plans.dispos import last_agent_of_current

    current = current_dispid_table(spark, base_dir, root, max_files_per_trigger)
    return last_agent_of_current(current, Tables(spark, base_dir).agents)


# ---------------------------------------------------------------------------
# Compaction of each stream's table log


def compact_stream(spark: SparkSession, root: str, name: str) -> int | None:
    """Compact the table log of the stream ``name`` kept under ``root``."""
    logs = {
        "current_stage_stream": ("table", ["pid"], CURRENT_STAGE_SCHEMA),
        "dispo_update_stream": ("table", EDGE_KEY, EDGE_SCHEMA),
        "engagement_stream_state": ("table", ["id"], ENGAGEMENT_SCHEMA),
        "dispo_stream_counts": ("dispids", ["dispid"], DISPID_SCHEMA),
        "daily_dispo_volume": ("dispids", ["dispid"], DISPID_SCHEMA),
        "last_dispo_stream": ("dispids", ["dispid"], DISPID_SCHEMA),
    }
    folder, keys, ddl = logs[name]
    return compact_log(spark, f"{root}/{folder}", keys, StructType.fromDDL(ddl))


# ---------------------------------------------------------------------------
# Jobs over a folder of dumps: each goes on from the last micro-batch it committed for that folder


def run_current_stage_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_stage_stream(spark, base_dir, lasting_location(spark, "current_stage_stream", base_dir))


def run_dispo_stream_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dispo_stream_counts(spark, base_dir, lasting_location(spark, "dispo_stream_counts", base_dir))


def run_dispo_update_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return dispo_update_stream(spark, base_dir, lasting_location(spark, "dispo_update_stream", base_dir))


def run_engagement_stream_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement_stream_state(spark, base_dir, lasting_location(spark, "engagement_stream_state", base_dir))


def run_last_dispo_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_dispo_stream(spark, base_dir, lasting_location(spark, "last_dispo_stream", base_dir))


def run_daily_dispo_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_dispo_volume(spark, base_dir, lasting_location(spark, "daily_dispo_volume", base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the batch answers the streams must converge to

CURRENT_STAGE_SQL = """
WITH m AS (
  SELECT pid, rowid, logged_at, CASE stage __MAP__ END AS mapped FROM stage_log
)
SELECT pid, arg_max(mapped, (logged_at, rowid)) AS stage, max(logged_at) AS logged_at,
  arg_max(rowid, (logged_at, rowid)) AS rowid, count(*) AS rows
FROM m WHERE mapped IS NOT NULL AND mapped NOT IN ('Sale Date', 'Doc Date', 'Today') GROUP BY pid
""".replace(
    "__MAP__", " ".join(f"WHEN '{k.replace(chr(39), chr(39) * 2)}' THEN '{v}'" for k, v in stage_label_map().items())
)

ENGAGEMENT_STATE_SQL = """
SELECT id, email_id, email_address, date_sent,
  CASE WHEN is_read IN ('1', 'true') THEN true WHEN is_read IN ('0', 'false') THEN false END AS is_read,
  open_count, last_opened, synced_at, syncs
FROM (SELECT *, count(DISTINCT synced_at) OVER (PARTITION BY id) AS syncs FROM email_sends)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1
"""


def _daily_sql() -> str:
    from leadflow.functions import sqltext as S
    from leadflow.functions.classify import CONTACT_TYPE_DEFAULT, CONTACT_TYPE_RULES

    t = S.classify("lower(dispo)", CONTACT_TYPE_RULES, CONTACT_TYPE_DEFAULT)
    return f"""
WITH c AS (SELECT * FROM dispos QUALIFY row_number() OVER (PARTITION BY dispid ORDER BY exported_at DESC) = 1)
SELECT {S.ymd('date')} AS day, {t} AS contact_type, count(*) AS dispos, count(DISTINCT dealid) AS deals,
  count(*) FILTER (WHERE userid = 1) AS system
FROM c WHERE {S.ymd('date')} IS NOT NULL AND dispo IS NOT NULL GROUP BY 1, 2
"""


DAILY_DISPO_VOLUME_SQL = _daily_sql()
