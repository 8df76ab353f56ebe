"""Attribution weights, touch sequencing and the conversion window on literal touches."""

import datetime as dt
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from leadflow.operators.core import sequence_within_key
from leadflow.plans import attribution, reports

TOUCH = "touch_key string, dealid bigint, campaign_key string, type string, name string, date_sent timestamp_ntz"


def touches(spark, rows):
    return spark.createDataFrame(rows, TOUCH)


def three_and_one(spark):
    t0 = dt.datetime(2019, 1, 1)
    return touches(spark, [
        ("a", 1, "c1", "sms", "A", t0),
        ("b", 1, "c2", "sms", "B", t0 + dt.timedelta(days=3)),
        ("c", 1, "c1", "sms", "A", t0 + dt.timedelta(days=9)),
        ("d", 2, "c2", "sms", "B", t0),
        # Undated touches take no part in attribution.
        ("e", 2, "c3", "sms", "C", None),
    ])


def weights(spark, model):
    seq = attribution.touch_sequence(three_and_one(spark))
    return {r.touch_key: round(r.weight, 6) for r in attribution.credits(seq, model).collect()}


def test_first_last_linear_decay(spark):
    assert weights(spark, "firstTouch") == {"a": 1.0, "d": 1.0}
    assert weights(spark, "lastTouch") == {"c": 1.0, "d": 1.0}
    assert weights(spark, "linearTouch") == {"a": round(1 / 3, 6), "b": round(1 / 3, 6), "c": round(1 / 3, 6), "d": 1.0}
    assert weights(spark, "expDecay") == {"a": 0.122456, "b": 0.246597, "c": 0.496585, "d": 1.0}


def test_linear_sums_to_contacts(spark):
    seq = attribution.touch_sequence(three_and_one(spark))
    cmp = attribution.attribution_model_comparison(seq)
    assert math.isclose(sum(r.linear for r in cmp.collect()), 2.0)


def test_sequence_matches_a_single_window_on_a_hot_key(spark):
    # One contact holds most rows, spread over many days with same-day ties.
    rows = [(i % 7 + (0 if i % 3 else 100), dt.datetime(2019, 1, 1) + dt.timedelta(hours=5 * (i // 4)), f"k{i:04d}")
            for i in range(600)]
    df = spark.createDataFrame(rows, "dealid bigint, ts timestamp_ntz, key string")
    got = sequence_within_key(df, "dealid", F.to_date("ts"), ["ts", "key"]).select("key", "_pos", "_n")
    w = Window.partitionBy("dealid").orderBy("ts", "key")
    want = df.select("key", F.row_number().over(w).alias("_pos"),
                     F.count("*").over(Window.partitionBy("dealid")).cast("int").alias("_n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_conversion_window_is_open_at_both_ends(spark):
    t = touches(spark, [("a", 1, "c1", "sms", "A", dt.datetime(2019, 1, 1))])
    edges = spark.createDataFrame(
        [(1, "sale-sales completed", i, dt.date(2019, 1, d)) for i, d in enumerate([1, 2, 7, 8])],
        "dealid bigint, type string, dispid bigint, date date",
    )
    campaigns = spark.createDataFrame([], "id bigint, sent_count bigint")
    (row,) = reports.conversion_window(t, edges, campaigns).collect()
    assert row.conversions == 2 and row.sent is None


def test_conversion_window_counts_pairs_like_brute_force(spark):
    t = touches(spark, [
        ("a", 1, "c1", "sms", "A", dt.datetime(2019, 1, 1, 13, 30)),
        ("b", 1, "c2", "sms", "B", dt.datetime(2019, 1, 3)),
        ("c", 2, "c1", "sms", "A", dt.datetime(2019, 1, 5, 23, 59)),
    ])
    sale_days = [(1, dt.date(2019, 1, d)) for d in (1, 2, 2, 8, 9, 10)] + [(2, dt.date(2019, 1, 12))]
    edges = spark.createDataFrame(
        [(d, "sale-sales completed", i, day) for i, (d, day) in enumerate(sale_days)],
        "dealid bigint, type string, dispid bigint, date date",
    )
    got = {r.campaign_key: r.conversions for r in reports.conversion_window(
        t, edges, spark.createDataFrame([], "id bigint, sent_count bigint")).collect()}
    want = {}
    for key, deal, camp, *_rest, sent in [tuple(r) for r in t.collect()]:
        for d, day in sale_days:
            s = dt.datetime.combine(day, dt.time())
            if d == deal and sent < s < sent + dt.timedelta(days=7):
                want[camp] = want.get(camp, 0) + 1
    assert got == want
