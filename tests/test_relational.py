"""General operators: null rules of filters, suppression, pivots, merges; manifest-driven reads."""

import datetime as dt

from leadflow.operators import relational as R
from leadflow.sources.tables import read_csv_dump


def test_value_and_pattern_filters_null_rules(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "s string")
    assert sorted(r.s or "" for r in R.filter_values(df, "s", ["a"], keep=False).collect()) == ["", "b"]
    assert [r.s for r in R.filter_values(df, "s", ["a"]).collect()] == ["a"]
    assert [r.s for r in R.filter_regex(df, "s", "b", keep=False).collect()] == ["a"]
    assert [r.s for r in R.filter_regex(df, "s", "b").collect()] == ["b"]


def test_require_present_and_period(spark):
    df = spark.createDataFrame(
        [(1, "x", dt.date(2019, 1, 1), "6"), (2, " ", dt.date(2019, 1, 2), "6"), (3, "y", dt.date(2019, 1, 2), "5"),
         (4, None, dt.date(2019, 1, 3), "7")],
        "id int, s string, d date, status string",
    )
    assert [r.id for r in R.require_present(df, ["s"]).collect()] == [1, 3]
    got = R.filter_period(df, "d", dt.date(2019, 1, 1), dt.date(2019, 1, 3), statuses=["6", "7"])
    assert [r.id for r in got.collect()] == [2]


def test_suppress_any_uses_each_key_and_ignores_nulls(spark):
    leads = spark.createDataFrame(
        [(1, "p1", None, "a@x"), (2, None, "p2", None), (3, "p9", None, "c@x"), (4, None, None, None)],
        "id int, home string, second string, email string",
    )
    vendor = spark.createDataFrame([("p1", None), ("p2", "c@x"), (None, None)], "phone string, email string")
    kept = R.suppress_any(leads, vendor, [("home", "phone"), ("second", "phone"), ("email", "email")])
    assert sorted(r.id for r in kept.collect()) == [4]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_pivots_declare_columns_and_leave_absent_cells_null(spark):
    df = spark.createDataFrame([(1, "a", 2), (1, "a", 3), (2, "b", 5)], "k int, c string, v int")
    counts = {r.k: (r.a, r.b, r.z) for r in R.count_pivot(df, "k", "c", ["a", "b", "z"]).collect()}
    assert counts == {1: (2, None, None), 2: (None, 1, None)}
    sums = {r.k: (r.a, r.b) for r in R.sum_pivot(df, "k", "c", "v", ["a", "b"]).collect()}
    assert sums == {1: (5, None), 2: (None, 5)}


def test_merge_duplicates_first_any_concat(spark):
    df = spark.createDataFrame(
        [("e", 3, "late", False, "1"), ("e", 1, None, True, None), ("e", 2, "mid", False, "2"), ("f", 9, None, None, None)],
        "k string, id int, phone string, dnc boolean, status string",
    )
    got = {r.k: tuple(r)[1:] for r in R.merge_duplicates(
        df, "k", {"phone": "first", "dnc": "any", "status": "concat"}, "id").collect()}
    assert got["e"] == ("mid", True, "2, 1")
    assert got["f"][0] is None


def test_distinct_counts_count_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "s string")
    assert R.distinct_counts(df, ["s"]).first().s == 2


def test_collect_count_orders_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [(1, "x", dt.date(2019, 1, 2), 5), (1, None, dt.date(2019, 1, 1), 4), (1, "y", None, 1), (1, "z", dt.date(2019, 1, 1), 7)],
        "k int, t string, d date, id int",
    )
    row = R.collect_count(df, ["k"], "t", ["d", "id"]).first()
    assert row["count"] == 4 and row["t_list"] == ["z", "x", "y"]
    # Nulls sort last per ordering column, not across all of them.
    two = spark.createDataFrame([(1, "b", 2, 5), (1, "a", 1, None)], "k int, t string, d int, id int")
    assert R.collect_count(two, ["k"], "t", ["d", "id"]).first()["t_list"] == ["a", "b"]


def test_union_events_and_row_total(spark):
    a = spark.createDataFrame([(1, "x")], "id int, label string")
    b = spark.createDataFrame([(2, 5)], "id int, extra int")
    u = R.union_events(a, b)
    assert sorted((r.id, r.feed_rank, r.label, r.extra) for r in u.collect()) == [(1, 0, "x", None), (2, 1, None, 5)]
    t = spark.createDataFrame([(None, 2, None)], "a int, b int, c int").select(R.row_total(["a", "b", "c"]).alias("t"))
    assert t.first().t == 2


def test_csv_dump_reads_by_header_name_with_declared_types(spark, tmp_path):
    # A made-up dump with shuffled columns, an extra column and a malformed id.
    (tmp_path / "d.csv").write_text(
        'userid,dispo,dispid,extra,dealid,exported_at\n7,"apset, ""quoted""",11,z,5,2019-01-01 10:00:00\nx,lms,12,z,6,\n'
    )
    df = read_csv_dump(spark, str(tmp_path / "d.csv"), "dispos")
    rows = sorted((r.dispid, r.dealid, r.userid, r.dispo) for r in df.collect())
    assert rows == [(11, 5, 7, 'apset, "quoted"'), (12, 6, None, "lms")]
    assert df.schema["exported_at"].dataType.simpleString() == "timestamp_ntz"
