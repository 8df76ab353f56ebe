"""Streams fed in several files, stopped and resumed, converge to the batch answers."""

import os
import shutil

from pyspark.sql import functions as F

from leadflow.plans import dispos, graph
from leadflow.sources.tables import Tables
from leadflow.streaming import streams
from oracle import diff


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def split_table(spark, src_dir, name, dst_dir, parts):
    """Write ``name`` as ``parts`` files cut by a hash, so arrival order differs from time order."""
    df = Tables(spark, src_dir).__getattr__(name)
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(dst_dir, f"_{name}_{p}"))
    return [os.path.join(dst_dir, f"_{name}_{p}") for p in range(parts)]


def arrive(folder, part_dir, index):
    os.makedirs(folder, exist_ok=True)
    for f in sorted(os.listdir(part_dir)):
        if f.endswith(".parquet"):
            shutil.copyfile(os.path.join(part_dir, f), os.path.join(folder, f"{index:03d}-{f}"))


def run_in_two_sessions(spark, tmp_path, name, job, agents=False):
    """First half of the files, stop, the rest, resume with the same checkpoint."""
    src = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    if agents:
        shutil.copyfile(os.path.join(src, "agents.parquet"), os.path.join(feed, "agents.parquet"))
    parts = split_table(spark, src, name, str(tmp_path / "parts"), 4)
    folder = os.path.join(feed, f"{name}.parquet")
    root = str(tmp_path / "state")
    for i in range(2):
        arrive(folder, parts[i], i)
    job(spark, feed, root, max_files_per_trigger=1)
    for i in range(2, 4):
        arrive(folder, parts[i], i)
    return src, job(spark, feed, root, max_files_per_trigger=1)


def test_dispo_counts_resume(spark, tmp_path):
    src, got = run_in_two_sessions(spark, tmp_path, "dispos", streams.dispo_stream_counts)
    assert rows(got) == rows(dispos.dispo_type_counts(Tables(spark, src).dispos))


def test_edge_upserts_resume(spark, tmp_path):
    src, got = run_in_two_sessions(spark, tmp_path, "dispos", streams.dispo_update_stream)
    assert rows(got) == rows(graph.dispo_upsert(Tables(spark, src).dispos))


def test_last_dispo_resume(spark, tmp_path):
    src, got = run_in_two_sessions(spark, tmp_path, "dispos", streams.last_dispo_stream, agents=True)
    t = Tables(spark, src)
    assert rows(got) == rows(dispos.last_agent(t.dispos, t.agents))


def test_engagement_resume(spark, tmp_path):
    src, got = run_in_two_sessions(spark, tmp_path, "email_sends", streams.engagement_stream_state)
    sends = Tables(spark, src).email_sends
    assert got.count() == sends.select("id").distinct().count()
    latest = graph.latest_syncs(sends).select("id", "synced_at")
    assert rows(got.select("id", "synced_at")) == rows(latest)


def test_daily_volume_resume(spark, tmp_path):
    src, got = run_in_two_sessions(spark, tmp_path, "dispos", streams.daily_dispo_volume)
    assert diff(got, streams.DAILY_DISPO_VOLUME_SQL, src) == ""


def test_current_stage_resume(spark, tmp_path):
    src, got = run_in_two_sessions(spark, tmp_path, "stage_log", streams.current_stage_stream)
    assert diff(got, streams.CURRENT_STAGE_SQL, src) == ""


def test_compacted_logs_give_the_same_tables(spark, tmp_path):
    """Compact after the first session: reads skip old epochs and the results do not change."""
    src = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    for name, job, batch in (
        ("dispo_update_stream", streams.dispo_update_stream, lambda t: graph.dispo_upsert(t.dispos)),
        ("last_dispo_stream", streams.last_dispo_stream, lambda t: dispos.last_agent(t.dispos, t.agents)),
        ("dispo_stream_counts", streams.dispo_stream_counts, lambda t: dispos.dispo_type_counts(t.dispos)),
    ):
        case = tmp_path / name
        feed = str(case / "feed")
        os.makedirs(feed)
        shutil.copyfile(os.path.join(src, "agents.parquet"), os.path.join(feed, "agents.parquet"))
        parts = split_table(spark, src, "dispos", str(case / "parts"), 4)
        folder = os.path.join(feed, "dispos.parquet")
        root = str(case / "state")
        for i in range(2):
            arrive(folder, parts[i], i)
        job(spark, feed, root, max_files_per_trigger=1)
        upto = streams.compact_stream(spark, root, name)
        assert upto is not None
        for i in range(2, 4):
            arrive(folder, parts[i], i)
        got = job(spark, feed, root, max_files_per_trigger=1)
        assert rows(got) == rows(batch(Tables(spark, src)))
        assert f"> {upto}" in got._jdf.queryExecution().executedPlan().toString()


def test_compaction_stops_before_an_uncommitted_epoch(spark, tmp_path):
    root = str(tmp_path / "log")
    for epoch in range(3):
        streams.write_epoch(spark.createDataFrame([(1, epoch)], "id long, value int"), root, epoch)
    os.remove(f"{root}/epoch=1/_SUCCESS")
    assert streams.last_committed_epoch(spark, root) == 0
    assert streams.last_committed_epoch(spark, str(tmp_path / "none")) is None
