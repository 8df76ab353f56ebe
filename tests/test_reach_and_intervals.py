"""Window joins of any length, and the reach of periods from stored days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadflow.operators.intervals import join_within, total_before
from leadflow.plans import reach
from leadflow.plans.graph import touch_table
from leadflow.sources.store import new_location
from leadflow.sources.tables import Tables
from oracle import duck


def day(n):
    return dt.date(2018, 1, 1) + dt.timedelta(days=n)


@pytest.mark.parametrize("length", [1, 7, 365])
def test_join_within_equals_all_pairs(spark, length):
    spans = [(i % 3, i, day(i * 17 % 500), day(i * 17 % 500 + i % length)) for i in range(40)] + [(None, 98, day(0), day(0)), (1, 99, None, None)]
    events = [(i % 4, day(i * 23 % 700)) for i in range(120)] + [(None, day(0)), (1, None)]
    got = join_within(
        spark.createDataFrame(spans, "k int, id int, lo date, hi date"), spark.createDataFrame(events, "k int, day date"),
        "k", "lo", "hi", "day", length,
    )
    want = sorted(
        (i, d) for k, i, lo, hi in spans for e, d in events if k is not None and k == e and lo and d and lo <= d <= hi
    )
    assert sorted((r.id, r.day) for r in got.collect()) == want


def test_total_before_equals_a_plain_sum(spark):
    moments = [(k, dt.datetime(2018, 1, 1) + dt.timedelta(hours=h * 5 * (k + 1)), h % 3) for k in range(2) for h in range(50)]
    got = total_before(spark.createDataFrame(moments, "k int, at timestamp_ntz, n int"), "k", "at", "n")
    want = {(k, at): sum(n for k2, at2, n in moments if k2 == k and at2 < at) for k, at, _ in moments}
    assert {(r.k, r.at): r.before for r in got.collect()} == want


def found(spark, folder):
    rows = reach.period_reach(reach.daily_store(spark, folder).rows(["messages", "contacts"])).collect()
    return {(r.period, r.start, r.channel): (r.messages, r.reach) for r in rows}


def check_bounds(got, exact):
    assert got.keys() == exact.keys()
    for key, (messages, contacts) in exact.items():
        assert got[key][0] == messages
        assert abs(got[key][1] - contacts) <= (0.05 * contacts if contacts >= 20 else 0), key


def test_period_reach_in_one_run_and_in_several(spark, mid_dir):
    exact = {tuple(r[:3]): tuple(r[3:]) for r in duck(mid_dir).execute(reach.PERIOD_REACH_EXACT_SQL).fetchall()}
    touches = touch_table(Tables(spark, mid_dir)).cache()
    folder = new_location(spark, "reach-test")
    # First only later months, then only emails, then everything: days are added, lost and changed.
    reach.renew_days(touches.where("date_sent > '2018-07-10'"), folder)
    reach.renew_days(touches.where("type = 'email'"), folder)
    reach.renew_days(touches, folder)
    check_bounds(found(spark, folder), exact)
    ledger = reach.renew_days(touches, folder)
    assert [r.renewed for r in ledger.orderBy("version").collect()][-1] == 0
    check_bounds(found(spark, folder), exact)


def test_only_changed_days_are_renewed(spark):
    rows = [("a", 1, "sms", dt.datetime(2018, 1, 1)), ("b", 2, "sms", dt.datetime(2018, 1, 2)), ("c", 3, "sms", None)]
    touches = spark.createDataFrame(rows, "touch_key string, dealid long, type string, date_sent timestamp_ntz")
    folder = new_location(spark, "reach-test")
    for table in (touches.where("false"), touches, touches.withColumn("touch_key", F.regexp_replace("touch_key", "b", "d")), touches.where("dealid = 1")):
        ledger = reach.renew_days(table, folder)
    assert [r.renewed for r in ledger.orderBy("version").collect()] == [0, 2, 1, 1]
    assert found(spark, folder)["year", dt.date(2018, 1, 1), "all"] == (1, 1)
