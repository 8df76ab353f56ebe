"""Days post-sale property files spend in each workflow stage.

Three feeds describe a file's progress: the admin log, a packed status
history on the file itself, and the stage log. They are unioned into one
event log, labels are mapped to stages with a literal map (no join), and
each event is credited with the days since the file's previous event. The
gap goes to the stage being entered. Events are numbered per (file, day)
slice with a running offset, so a file with a huge log does not become a
single task, and the pivot into report columns is a conditional sum in
one aggregate keyed by ``propertyid``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from leadflow.functions import sqltext as S
from leadflow.functions.classify import MILESTONES, STAGES, TRANSFER_STAGE, map_stage, stage_label_map
from leadflow.functions.clean import parse_ymd, title_case
from leadflow.operators.core import sequence_within_key
from leadflow.operators.relational import row_total, sum_pivot
from leadflow.sources.files import read_csv, write_csv
from leadflow.sources.store import new_location, write_parquet
from leadflow.sources.tables import Tables

AS_OF = dt.date(2019, 4, 1)
# File status codes of dead (cancelled or lost) property files.
DEAD_STATUSES = ("0", "1d", "1e", "1f", "1g", "1h", "1i", "1l", "1m", "1n")
SOLD_STATUS = "10"
TRANSFER_TYPE = "TRANSFER"
FEEDS = ("admin", "generated", "stage")
DURATION_STAGES = [c for _, c in STAGES]


def live_files(property_files: DataFrame) -> DataFrame:
    """Files whose status is not a dead status (NULL status is live)."""
    return property_files.where(F.col("status").isNull() | ~F.col("status").isin(*DEAD_STATUSES))


def history_segments(property_files: DataFrame) -> DataFrame:
    """Status history segments after the leading header: (propertyid, pos, code, raw date)."""
    parts = property_files.select("propertyid", F.posexplode(F.split("statusarray", r"\|")).alias("pos", "seg"))
    fields = F.split("seg", ",")
    return parts.where(F.col("pos") > 0).select(
        "propertyid", "pos", F.get(fields, 0).alias("code"), F.get(fields, 1).alias("raw_date")
    )


def logged_events(admin_log: DataFrame, stage_log: DataFrame) -> DataFrame:
    """Rows of both activity logs: (propertyid, label, date, feed_rank, pos)."""
    admin = admin_log.select(
        "propertyid",
        F.col("dispo").alias("label"),
        parse_ymd("date").alias("date"),
        F.lit(0).alias("feed_rank"),
        F.col("rowid").alias("pos"),
    )
    stages = stage_log.select(
        F.col("pid").alias("propertyid"),
        F.col("stage").alias("label"),
        parse_ymd("sdate").alias("date"),
        F.lit(2).alias("feed_rank"),
        F.col("rowid").alias("pos"),
    )
    return admin.unionByName(stages)


def generated_events(property_files: DataFrame, as_of: dt.date) -> DataFrame:
    """Milestones and packed status history of each file, read off the file table in one pass."""

    def event(label: Column, date: Column, pos: Column) -> Column:
        return F.struct(label.alias("label"), date.alias("raw_date"), pos.cast("bigint").alias("pos"))

    milestones = F.array(
        event(F.lit("Sale Date"), F.col("startdate"), F.lit(0)),
        event(F.lit("Doc Date"), F.col("doc_date"), F.lit(1)),
        event(F.lit("Today"), F.lit(as_of.strftime("%Y%m%d")), F.lit(2)),
    )
    # The first segment is a stray header; a missing history leaves the milestones alone.
    parts = F.split(F.coalesce("statusarray", F.lit("")), r"\|")
    history = F.transform(
        F.slice(parts, 2, F.size(parts)),
        lambda seg, i: event(F.get(F.split(seg, ","), 0), F.get(F.split(seg, ","), 1), i + 3),
    )
    files = property_files.where(F.col("statusarray").isNull() | (F.length("statusarray") > 1))
    return files.select("propertyid", F.inline(F.concat(milestones, history))).select(
        "propertyid", "label", parse_ymd("raw_date").alias("date"), F.lit(1).alias("feed_rank"), "pos"
    )


def stage_events(
    property_files: DataFrame,
    admin_log: DataFrame,
    stage_log: DataFrame,
    as_of: dt.date = AS_OF,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Mapped, ordered stage events of live files with the day gap credited to each."""
    mapping = stage_label_map() if mapping is None else mapping
    live = live_files(property_files)
    logged = logged_events(admin_log, stage_log).join(live.select("propertyid"), "propertyid", "left_semi")
    events = logged.unionByName(generated_events(live, as_of))
    stage = F.when(F.col("label").isin(*MILESTONES), F.col("label")).otherwise(map_stage("label", mapping))
    kept = events.withColumn("stage", stage).where(F.col("stage").isNotNull() & F.col("date").isNotNull())
    seq = sequence_within_key(kept, "propertyid", "date", ["feed_rank", "pos"])
    gap = F.when(F.col("_local") == 1, F.coalesce(F.datediff("_bucket", "_prev_bucket"), F.lit(0))).otherwise(0)
    feed = F.element_at(F.array(*[F.lit(f) for f in FEEDS]), F.col("feed_rank") + 1)
    return seq.select(
        "propertyid",
        F.col("_pos").alias("seq"),
        "stage",
        "date",
        feed.alias("feed"),
        gap.cast("int").alias("gap_days"),
    )


def stage_days(
    events: DataFrame,
    property_files: DataFrame,
    stages=STAGES,
    with_type: bool = True,
) -> DataFrame:
    """Per file: summed gap days per stage column, status, sold flag, type, since-update and total."""
    names = [n for n, _ in stages] + ["Today"]
    cols = [c for _, c in stages] + ["_today"]
    gaps = events.withColumn("gap_days", F.col("gap_days").cast("bigint"))
    per_file = sum_pivot(gaps, "propertyid", "stage", "gap_days", names, cols)
    attrs = property_files.select("propertyid", "status", "mt_tr", "resortfamily", "startdate")
    j = per_file.join(attrs, "propertyid")
    sold = F.col("status") == SOLD_STATUS
    since = F.when(sold, F.lit(0).cast("bigint")).otherwise(F.col("_today"))
    stage_cols = [c for _, c in stages]
    total = row_total(stage_cols)
    out = [
        "propertyid",
        *stage_cols,
        "status",
        sold.alias("sold"),
    ]
    if with_type:
        out.append(F.when(F.col("mt_tr") == TRANSFER_TYPE, "Transfer").otherwise("Mortgage").alias("property_type"))
    out += [
        since.alias("since_update"),
        F.trim(title_case("resortfamily")).alias("resort_family"),
        (total + F.coalesce(since, F.lit(0))).alias("total_days"),
        parse_ymd("startdate").alias("start_date"),
    ]
    return j.select(*out)


def stage_days_all(property_files, admin_log, stage_log, as_of: dt.date = AS_OF) -> DataFrame:
    events = stage_events(property_files, admin_log, stage_log, as_of)
    return stage_days(events, property_files)


def stage_days_transfer(property_files, admin_log, stage_log, as_of: dt.date = AS_OF) -> DataFrame:
    """Stage report of transfer files only, with the extra Transfer Days stage."""
    transfer = property_files.where(F.col("mt_tr") == TRANSFER_TYPE)
    events = stage_events(transfer, admin_log, stage_log, as_of, stage_label_map(include_transfer=True))
    return stage_days(events, transfer, [TRANSFER_STAGE, *STAGES], with_type=False)


# The published column contract of the stage report: names, order and types.
REPORT_CONTRACT = StructType(
    [StructField("propertyid", LongType())]
    + [StructField(c, LongType()) for c in DURATION_STAGES]
    + [
        StructField("status", StringType()),
        StructField("sold", BooleanType()),
        StructField("property_type", StringType()),
        StructField("since_update", LongType()),
        StructField("resort_family", StringType()),
        StructField("total_days", LongType()),
        StructField("start_date", DateType()),
    ]
)


def check_contract(df: DataFrame, contract: StructType = REPORT_CONTRACT) -> None:
    """Raise when names, order or types differ from the published contract."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in contract.fields]
    if got != want:
        raise ValueError(f"stage report columns drifted from the contract: {got} != {want}")


def export_report(df: DataFrame, path: str, contract: StructType = REPORT_CONTRACT) -> DataFrame:
    """Publish a headerless CSV in the contract's column order; refuse on drift.

    Text with commas, quotes or line breaks is quoted with doubled quotes,
    NULL is an empty field, dates are ``yyyy-MM-dd``. Returns the file read
    back with the contract schema.
    """
    check_contract(df, contract)
    write_csv(df, path, header=False)
    return read_csv(df.sparkSession, path, contract, header=False)


def stage_value_rows(report: DataFrame) -> DataFrame:
    """Long form of a stage report: one row per non-null stage value (since_update included)."""
    cols = DURATION_STAGES + ["since_update"]
    pairs = F.array(*[F.struct(F.lit(c).alias("stage"), F.col(c).alias("days")) for c in cols])
    return report.select("propertyid", "resort_family", "sold", F.inline(pairs)).where(F.col("days").isNotNull())


def stage_backlog(events: DataFrame, property_files: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Live unsold files per current stage, with mean and max days since entering it."""
    unsold = property_files.where(F.col("status").isNull() | (F.col("status") != SOLD_STATUS)).select("propertyid")
    real = events.where(~F.col("stage").isin(*MILESTONES)).join(unsold, "propertyid", "left_semi")
    current = real.groupBy("propertyid").agg(F.max(F.struct("seq", "stage", "date")).alias("_c"))
    waited = current.select(F.col("_c.stage").alias("stage"), F.datediff(F.lit(as_of), "_c.date").alias("d"))
    return waited.groupBy("stage").agg(
        F.count("*").alias("files"),
        F.avg("d").alias("avg_days_in_stage"),
        F.max("d").cast("bigint").alias("max_days_in_stage"),
    )


def stage_days_by_family(report: DataFrame) -> DataFrame:
    rows = stage_value_rows(report)
    return rows.groupBy("resort_family", "stage").agg(
        F.count("*").alias("files"),
        F.sum("days").alias("total_days"),
        (F.sum("days") / F.count("*")).alias("avg_days"),
        F.count_if("sold").alias("sold_files"),
    )


def approx_stage_days_quantiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per stage (relative rank error 1/accuracy)."""
    rows = stage_value_rows(report)
    return rows.groupBy("stage").agg(
        F.count("*").alias("files"),
        F.percentile_approx("days", 0.5, accuracy).cast("bigint").alias("p50_days"),
        F.percentile_approx("days", 0.9, accuracy).cast("bigint").alias("p90_days"),
    )


def stage_label_audit(property_files, admin_log, stage_log, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Every raw label of the three feeds, its mapped stage and its row count per feed."""
    mapping = stage_label_map() if mapping is None else mapping
    labels = (
        admin_log.select(F.col("dispo").alias("label"), F.lit(0).alias("f"))
        .unionByName(history_segments(property_files).select(F.col("code").alias("label"), F.lit(1).alias("f")))
        .unionByName(stage_log.select(F.col("stage").alias("label"), F.lit(2).alias("f")))
        .where(F.col("label").isNotNull())
    )
    counts = labels.groupBy("label").agg(
        F.count_if(F.col("f") == 0).alias("admin_rows"),
        F.count_if(F.col("f") == 1).alias("history_rows"),
        F.count_if(F.col("f") == 2).alias("stage_rows"),
    )
    return counts.select("label", map_stage("label", mapping).alias("stage"), "admin_rows", "history_rows", "stage_rows")


# ---------------------------------------------------------------------------
# Jobs over a folder of dumps


def _feeds(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return t.property_files, t.admin_log, t.stage_log


def run_stage_label_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_label_audit(*_feeds(spark, base_dir))


def run_stage_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_events(*_feeds(spark, base_dir))


def run_stage_days_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the stage report table."""
    return write_parquet(stage_days_all(*_feeds(spark, base_dir)), new_location(spark, "stage_days_all"))


def run_stage_days_transfer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the transfer stage report table."""
    out = stage_days_transfer(*_feeds(spark, base_dir))
    return write_parquet(out, new_location(spark, "stage_days_transfer"))


def run_stage_report_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the stage report as a headerless CSV and return it as read back."""
    return export_report(stage_days_all(*_feeds(spark, base_dir)), new_location(spark, "stage_report_export"))


def run_stage_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    pf, admin, stage = _feeds(spark, base_dir)
    return stage_backlog(stage_events(pf, admin, stage), pf)


def run_stage_days_by_family(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_days_by_family(stage_days_all(*_feeds(spark, base_dir)))


def run_approx_stage_days_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_stage_days_quantiles(stage_days_all(*_feeds(spark, base_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)


def _map_sql(col: str, mapping: Mapping[str, str]) -> str:
    whens = " ".join(f"WHEN {S.q(k)} THEN {S.q(v)}" for k, v in mapping.items())
    return f"(CASE {col} {whens} END)"


def _events_sql(live_where: str, mapping: Mapping[str, str]) -> str:
    dead = ", ".join(S.q(s) for s in DEAD_STATUSES)
    ms = ", ".join(S.q(m) for m in MILESTONES)
    return f"""
WITH live AS (SELECT * FROM property_files WHERE (status IS NULL OR status NOT IN ({dead})) {live_where}),
gen AS (SELECT * FROM live WHERE statusarray IS NULL OR length(statusarray) > 1),
seg AS (SELECT propertyid, unnest(string_split(statusarray, '|')) AS s,
               unnest(generate_series(0, len(string_split(statusarray, '|')) - 1)) AS i FROM gen),
ev AS (
  SELECT propertyid, dispo AS label, {S.ymd('date')} AS date, 'admin' AS feed, 0 AS fr, rowid AS pos
    FROM admin_log WHERE propertyid IN (SELECT propertyid FROM live)
  UNION ALL SELECT propertyid, 'Sale Date', {S.ymd('startdate')}, 'generated', 1, 0 FROM gen
  UNION ALL SELECT propertyid, 'Doc Date', {S.ymd('doc_date')}, 'generated', 1, 1 FROM gen
  UNION ALL SELECT propertyid, 'Today', DATE '{AS_OF.isoformat()}', 'generated', 1, 2 FROM gen
  UNION ALL SELECT propertyid, split_part(s, ',', 1), {S.ymd("split_part(s, ',', 2)")}, 'generated', 1, 2 + i FROM seg WHERE i > 0
  UNION ALL SELECT pid, stage, {S.ymd('sdate')}, 'stage', 2, rowid FROM stage_log WHERE pid IN (SELECT propertyid FROM live)
), m AS (
  SELECT *, CASE WHEN label IN ({ms}) THEN label ELSE {_map_sql('label', mapping)} END AS stage FROM ev
)
SELECT propertyid, row_number() OVER w::INT AS seq, stage, date, feed,
  coalesce(datediff('day', lag(date) OVER w, date), 0)::INT AS gap_days
FROM m WHERE stage IS NOT NULL AND date IS NOT NULL
WINDOW w AS (PARTITION BY propertyid ORDER BY date, fr, pos)
"""


STAGE_EVENTS_SQL = _events_sql("", stage_label_map())


def _days_sql(events_sql: str, stages, with_type: bool, live_where: str) -> str:
    sums = ", ".join(f"sum(CASE WHEN stage = {S.q(n)} THEN gap_days END)::BIGINT AS {c}" for n, c in stages)
    cols = ", ".join(f"e.{c}" for _, c in stages)
    total = " + ".join(f"coalesce(e.{c}, 0)" for _, c in stages)
    ptype = "CASE WHEN p.mt_tr = 'TRANSFER' THEN 'Transfer' ELSE 'Mortgage' END AS property_type, " if with_type else ""
    since = "CASE WHEN p.status = '10' THEN 0 ELSE e._today END"
    return f"""
WITH e AS (SELECT propertyid, {sums}, sum(CASE WHEN stage = 'Today' THEN gap_days END)::BIGINT AS _today
           FROM ({events_sql}) GROUP BY propertyid)
SELECT e.propertyid, {cols}, p.status, p.status = '10' AS sold, {ptype}
  ({since})::BIGINT AS since_update, trim({S.title('p.resortfamily')}) AS resort_family,
  ({total} + coalesce({since}, 0))::BIGINT AS total_days, {S.ymd('p.startdate')} AS start_date
FROM e JOIN property_files p ON p.propertyid = e.propertyid {live_where}
"""


STAGE_DAYS_ALL_SQL = _days_sql(STAGE_EVENTS_SQL, STAGES, True, "")
_TRANSFER_WHERE = "AND mt_tr = 'TRANSFER'"
STAGE_DAYS_TRANSFER_SQL = _days_sql(
    _events_sql(_TRANSFER_WHERE, stage_label_map(include_transfer=True)),
    [TRANSFER_STAGE, *STAGES],
    False,
    "",
)
STAGE_REPORT_EXPORT_SQL = STAGE_DAYS_ALL_SQL

_LONG = (
    f"(SELECT propertyid, resort_family, sold, stage, days FROM ({STAGE_DAYS_ALL_SQL}) "
    f"UNPIVOT (days FOR stage IN ({', '.join(DURATION_STAGES + ['since_update'])})))"
)

STAGE_DAYS_BY_FAMILY_SQL = f"""
SELECT resort_family, stage, count(*) AS files, sum(days)::BIGINT AS total_days, sum(days) / count(*) AS avg_days,
  count(*) FILTER (WHERE sold) AS sold_files
FROM {_LONG} WHERE days IS NOT NULL GROUP BY resort_family, stage
"""

STAGE_BACKLOG_SQL = f"""
WITH e AS (SELECT * FROM ({STAGE_EVENTS_SQL}) WHERE stage NOT IN ('Sale Date', 'Doc Date', 'Today')
           AND propertyid IN (SELECT propertyid FROM property_files WHERE status IS NULL OR status <> '10')),
c AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY propertyid ORDER BY seq DESC) = 1)
SELECT stage, count(*) AS files, avg(datediff('day', date, DATE '{AS_OF.isoformat()}')) AS avg_days_in_stage,
  max(datediff('day', date, DATE '{AS_OF.isoformat()}'))::BIGINT AS max_days_in_stage
FROM c GROUP BY stage
"""

STAGE_LABEL_AUDIT_SQL = f"""
WITH seg AS (SELECT unnest(string_split(statusarray, '|')) AS s,
                    unnest(generate_series(0, len(string_split(statusarray, '|')) - 1)) AS i FROM property_files),
l AS (
  SELECT dispo AS label, 0 AS f FROM admin_log
  UNION ALL SELECT split_part(s, ',', 1), 1 FROM seg WHERE i > 0
  UNION ALL SELECT stage, 2 FROM stage_log
)
SELECT label, {_map_sql('label', stage_label_map())} AS stage, count(*) FILTER (WHERE f = 0) AS admin_rows,
  count(*) FILTER (WHERE f = 1) AS history_rows, count(*) FILTER (WHERE f = 2) AS stage_rows
FROM l WHERE label IS NOT NULL GROUP BY label
"""


# ---------------------------------------------------------------------------
# Stays in a stage, and the moves between them


def stage_stays(events: DataFrame) -> DataFrame:
    """Stays of each file in a stage: ``propertyid, stage, entered, next_stage, left_on``.

    Consecutive events of one stage make one stay. The current stay has no
    ``next_stage`` and ``left_on``. Neighbours meet in equi-joins on their
    places within the file, so a file with a huge log is not one task; the
    numbered events are written once and read by both sides.
    """
    spark = events.sparkSession
    folder = new_location(spark, "stage_stays")

    def numbered(rows: DataFrame, name: str) -> DataFrame:
        placed = sequence_within_key(rows, "propertyid", "date", ["seq"])
        return write_parquet(placed.select("propertyid", F.col("_pos").alias("seq"), "stage", "date"), f"{folder}/{name}")

    places = numbered(events.select("propertyid", "seq", "stage", "date"), "events")
    repeats = places.select("propertyid", (F.col("seq") + 1).alias("seq"), "stage")
    entries = numbered(places.join(repeats, ["propertyid", "seq", "stage"], "left_anti"), "entries")
    following = entries.select(
        "propertyid", (F.col("seq") - 1).alias("seq"), F.col("stage").alias("next_stage"), F.col("date").alias("left_on")
    )
    return entries.join(following, ["propertyid", "seq"], "left").select(
        "propertyid", "stage", F.col("date").alias("entered"), "next_stage", "left_on"
    )


def stage_transition_counts(events: DataFrame) -> DataFrame:
    """Per (from stage, to stage): moves of files, and how long they had stayed before.

    The as-of marker (Today) is no stage. A stage that is logged several times
    in a row is one stay, and its days run from the first of these events.
    """
    moves = stage_stays(events.where("stage <> 'Today'")).where("next_stage is not null").select(
        "propertyid", F.col("stage").alias("from_stage"), F.col("next_stage").alias("to_stage"),
        F.datediff("left_on", "entered").alias("days"),
    )
    per_file = moves.groupBy("from_stage", "to_stage", "propertyid").agg(
        F.count("*").alias("n"), F.sum("days").alias("days"), F.max("days").alias("max_days")
    )
    return per_file.groupBy("from_stage", "to_stage").agg(
        F.sum("n").alias("moves"),
        F.count("*").alias("files"),
        (F.sum("days") / F.sum("n")).alias("avg_days"),
        F.max("max_days").cast("bigint").alias("max_days"),
    )


def run_stage_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_transition_counts(stage_events(*_feeds(spark, base_dir)))


def stays_sql(events_sql: str, left_out: Sequence[str]) -> str:
    """Stays in a stage, without the events of some stages."""
    return f"""
SELECT propertyid, stage, date AS entered, lead(stage) OVER w AS next_stage, lead(date) OVER w AS left_on
FROM (SELECT *, lag(stage) OVER (PARTITION BY propertyid ORDER BY seq) AS before FROM ({events_sql})
      WHERE stage NOT IN ({', '.join(S.q(x) for x in left_out)}))
WHERE before IS DISTINCT FROM stage WINDOW w AS (PARTITION BY propertyid ORDER BY seq)
"""


STAGE_TRANSITION_COUNTS_SQL = f"""
SELECT stage AS from_stage, next_stage AS to_stage, count(*) AS moves, count(DISTINCT propertyid) AS files,
  sum(left_on - entered) / count(*) AS avg_days, max(left_on - entered)::BIGINT AS max_days
FROM ({stays_sql(STAGE_EVENTS_SQL, ['Today'])}) WHERE next_stage IS NOT NULL GROUP BY 1, 2
"""
