"""Daily merges that stop and resume, typed landing of awkward CSV files, and checked recipient files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadflow.plans import attribution, dumps, graph, identity, reports
from leadflow.plans.graph import contact_merge
from leadflow.sources import keyed_store
from leadflow.sources.store import new_location, run_location
from oracle import duck, rows_of_spark, rows_of_sql
from tables import make


def exported(day, hour=8):
    return dt.datetime(2019, 1, day, hour)


@pytest.fixture(scope="module")
def dispos(spark):
    rows = [
        {"dispid": 1, "dealid": 5, "dispo": "lms", "exported_at": exported(1)},
        {"dispid": 1, "dealid": 5, "dispo": "lms", "exported_at": exported(1)},
        {"dispid": 2, "dealid": 5, "exported_at": exported(1)},
        {"dispid": 2, "dealid": 5, "exported_at": exported(2)},
        {"dispid": 1, "dealid": 5, "dispo": "LMS", "exported_at": exported(2, 7)},
        {"dispid": 1, "dealid": 5, "dispo": "lms", "exported_at": exported(2, 9)},
        {"dispid": 1, "dealid": 6, "dispo": "lms", "exported_at": exported(4)},
        {"dispid": 3, "dealid": 7, "exported_at": exported(4)},
    ]
    return make(spark, "dispos", rows).cache()


LEDGER = [(dt.date(2019, 1, 1), 3, 2, 0, 0, 2), (dt.date(2019, 1, 2), 3, 0, 0, 2, 2), (dt.date(2019, 1, 4), 2, 1, 1, 0, 3)]


def days(ledger):
    return sorted((r.day, r.rows, r.inserted, r.corrected, r.unchanged, r.stored) for r in ledger.collect())


@pytest.mark.parametrize("splits", [[9], [1, 9], [1, 2, 4, 9], [2, 2, 9]])
def test_days_are_merged_once_however_they_arrive(spark, dispos, splits):
    folder = new_location(spark, "merge-test")
    for last in splits:
        ledger = dumps.merge_dispo_dumps(spark, dispos.where(F.dayofmonth("exported_at") <= last), folder)
    assert days(ledger) == LEDGER
    assert {r.dispid: (r.dealid, r.dispo, r.exported_at) for r in dumps.stored_dispos(spark, folder).collect()} == {
        1: (6, "lms", exported(4)), 2: (5, None, exported(2)), 3: (7, None, exported(4)),
    }


def test_a_merge_stopped_before_its_ledger_is_repeated(spark, dispos, monkeypatch):
    folder = new_location(spark, "merge-test")
    dumps.merge_dispo_dumps(spark, dispos.where(F.dayofmonth("exported_at") <= 1), folder)

    def stop(self, rows, ledger):
        rows.write.parquet(f"{self.folder}/merge-000001-stopped/rows")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(keyed_store.KeyedStore, "merge", stop)
        dumps.merge_dispo_dumps(spark, dispos, folder)
    assert dumps.stored_dispos(spark, folder).count() == 2
    assert days(dumps.merge_dispo_dumps(spark, dispos, folder)) == LEDGER


def test_a_day_that_comes_late_changes_no_newer_row(spark, dispos):
    folder = new_location(spark, "merge-test")
    dumps.merge_dispo_dumps(spark, dispos.where(F.dayofmonth("exported_at") != 2), folder)
    dumps.merge_dispo_dumps(spark, dispos, folder)
    assert dumps.stored_dispos(spark, folder).where("dispid = 1").first().dealid == 6
    assert dumps.merge_dispo_dumps(spark, dispos.limit(0), new_location(spark, "merge-test")).count() == 0


def test_drops_that_share_a_key_give_one_touch_and_count_dispos_once(spark):
    manifest = make(spark, "drop_manifest", [
        {"Name": "n", "Version": "v", "Date": "20190101", "Text": "one", "Image": "i", "Filename": "a", "channel": "sms"},
        {"Name": "n", "Version": "v", "Date": "20190101", "Text": "two", "Image": "i", "Filename": "b", "channel": "sms"},
        {"Name": "n", "Version": "v", "Date": "soon", "Text": "two", "Image": "j", "Filename": "c", "channel": "sms"},
    ])
    recipients = make(spark, "drop_recipients", [{"Filename": x, "dealid": 1} for x in "ab"])
    deals = make(spark, "deals", [{"dealid": 1, "datecr": "20181201", "salesdate": "20190102"}])
    campaigns, touches = graph.sms_campaign_load(manifest, recipients, deals)
    assert campaigns.count() == 3 and campaigns.where("date is null").count() == 0
    assert [(r.dealid, r.text) for r in touches.collect()] == [(1, "one")]
    edges = spark.createDataFrame([(1, "lms", 4, dt.date(2019, 1, 3), 2)], "dealid long, type string, dispid long, date date, userid long")
    assert [(r.all_dispos, r.after) for r in reports.post_campaign_closes(contact_merge(deals), edges, touches).collect()] == [(1, 1)]


def test_removal_effects_of_a_small_chain():
    """Two of three paths over a sell, b sells only after a, and c never does."""
    steps = [
        ("(start)", "a", 3), ("(start)", "c", 1), ("a", "(sale)", 1), ("a", "b", 1), ("a", "(lost)", 1), ("b", "(sale)", 1), ("c", "(lost)", 1),
    ]
    assert attribution.removal_effects(steps) == pytest.approx({"a": 1.0, "b": 0.5, "c": 0.0})
    assert attribution.removal_effects([("(start)", "a", 1), ("a", "(lost)", 1)]) == {"a": None}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_person_master_equals_reference_sql(spark, folder, small_dir):
    base = small_dir.replace("sf0.001", folder)
    deals = spark.read.parquet(f"{base}/deals.parquet")
    clusters = identity.contact_identity_clusters(deals)
    con = duck(base)
    con.register("clusters", clusters.select("dealid", "cluster_id").toArrow())
    columns, got = rows_of_spark(identity.person_master(deals, clusters))
    assert set(got) == set(rows_of_sql(con, identity.PERSON_MASTER_SQL, columns)) and len(set(got)) == len(got)


def test_a_run_is_found_again_until_its_dumps_change(spark, tmp_path):
    (tmp_path / "deals.parquet").write_bytes(b"1")
    first = run_location(spark, "job", str(tmp_path))
    assert run_location(spark, "job", str(tmp_path)) == first
    (tmp_path / "deals.parquet").write_bytes(b"12")
    assert run_location(spark, "job", str(tmp_path)) != first
