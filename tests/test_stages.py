"""Stage durations on a hand-built property file."""

import datetime as dt

from pyspark.sql import functions as F

from leadflow.plans import stages
from tables import make


def report(spark, status, extra_admin=()):
    files = make(spark, "property_files", [
        {"propertyid": 1, "status": status, "startdate": "20180101", "doc_date": "20180105",
         "statusarray": "x|2,20180110|zz,20180115|3,20180201", "mt_tr": "MORTGAGE", "resortfamily": " palm cove "},
        # A dead file and a file whose history is one character: no generated events.
        {"propertyid": 2, "status": "1d", "startdate": "20180101", "statusarray": "x|2,20180110"},
        {"propertyid": 3, "status": "2", "startdate": "20180101", "statusarray": "x"},
    ])
    admin = make(spark, "admin_log", list(extra_admin))
    stage_log = make(spark, "stage_log", [])
    return stages.stage_days_all(files, admin, stage_log, as_of=dt.date(2018, 3, 1))


def test_gaps_credit_the_stage_entered(spark):
    (row,) = report(spark, "3").collect()
    assert (row.sale_date, row.doc_date, row.welcome, row.estoppel) == (0, 4, 5, 22)
    assert row.since_update == 28 and row.total_days == 59
    assert row.inventory is None and row.closed is None
    assert row.sold is False and row.property_type == "Mortgage" and row.resort_family == "Palm Cove"


def test_sold_file_has_no_time_since_update(spark):
    (row,) = report(spark, "10").collect()
    assert row.since_update == 0 and row.total_days == 31 and row.sold is True


def test_same_day_events_order_by_feed(spark):
    # An admin event on the doc date takes the whole gap; the generated Doc Date event gets 0.
    extra = [{"rowid": 9, "propertyid": 1, "dispo": "Listings", "date": "20180105"}]
    files = make(spark, "property_files", [
        {"propertyid": 1, "status": "3", "startdate": "20180101", "doc_date": "20180105",
         "statusarray": "x|2,20180110|zz,20180115|3,20180201"},
    ])
    ev = stages.stage_events(files, make(spark, "admin_log", extra), make(spark, "stage_log", []),
                             as_of=dt.date(2018, 3, 1))
    rows = {(r.stage, r.feed): (r.seq, r.gap_days) for r in ev.collect()}
    assert rows[("Inventory", "admin")] == (2, 4)
    assert rows[("Doc Date", "generated")] == (3, 0)


def test_gap_days_sum_to_span(spark):
    ev = report(spark, "3")
    (row,) = ev.select(F.col("total_days")).collect()
    assert row.total_days == (dt.date(2018, 3, 1) - dt.date(2018, 1, 1)).days


def test_export_refuses_drift(spark, tmp_path):
    good = report(spark, "3")
    bad = good.drop("hold")
    try:
        stages.export_report(bad, str(tmp_path / "x"))
    except ValueError:
        pass
    else:
        raise AssertionError("drifted columns were published")
    assert not (tmp_path / "x").exists()


def test_export_round_trip_with_awkward_text(spark, tmp_path):
    base = report(spark, "3")
    # Made-up resort names with a comma, quotes and a line break.
    tricky = base.withColumn("resort_family", F.lit('Palm, "Cove"\nWest'))
    back = stages.export_report(tricky, str(tmp_path / "out"))
    assert back.collect() == tricky.collect()
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert '"Palm, ""Cove""\nWest"' in text
