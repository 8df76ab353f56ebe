"""A deal holding a third of all dispos gives the same answers as a brute-force computation."""

import datetime as dt
import random

import pandas as pd

from leadflow.functions.classify import dispo_contact_type
from leadflow.plans import dispos
from tables import make

LABELS = ["apset", "LMS", " cbk ", "nosale", "dupe", "sale-sales completed", None, "taskdone", "wrong"]


def skewed_dispos(spark, n=3000, seed=3):
    # Made-up dispo log: deal 1 carries a third of the rows; some dispids are re-exported.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        deal = 1 if i % 3 == 0 else 100 + rng.randrange(400)
        day = dt.date(2018, 1, 1) + dt.timedelta(days=rng.randrange(300))
        date = day.strftime("%Y%m%d") if rng.random() > 0.05 else "TBD"
        exported = dt.datetime(2019, 1, 1) + dt.timedelta(minutes=rng.randrange(10000))
        rows.append({"dispid": i, "dealid": deal, "userid": rng.choice([1, 7, 9, None]),
                     "dispo": rng.choice(LABELS), "date": date, "exported_at": exported})
        if rng.random() < 0.1:
            again = dict(rows[-1], dispo=rng.choice(LABELS), exported_at=exported + dt.timedelta(days=3))
            rows.append(again)
    return rows


def current(rows):
    df = pd.DataFrame(rows).sort_values(["dispid", "exported_at"])
    return df.groupby("dispid").tail(1)


def test_type_counts_with_a_hot_deal(spark):
    rows = skewed_dispos(spark)
    got = {r.dealid: (r.admin, r.contacted, r.not_contacted)
           for r in dispos.dispo_type_counts(make(spark, "dispos", rows)).collect()}
    cur = current(rows)
    cur = cur[cur["dispo"].notna()]
    labels = spark.createDataFrame([(x,) for x in sorted(set(cur["dispo"].str.lower()))], "l string")
    kinds = {r.l: r.k for r in labels.select("l", dispo_contact_type("l").alias("k")).collect()}
    want = {}
    for rec in cur.itertuples():
        a, c, n = want.get(rec.dealid, (0, 0, 0))
        k = kinds[rec.dispo.lower()]
        want[rec.dealid] = (a + (k == "Admin"), c + (k == "Contacted"), n + (k == "Not Contacted"))
    want = {d: tuple(v or None for v in t) for d, t in want.items()}
    assert got == want
    assert sum(x or 0 for x in got[1]) > 800


def test_last_agent_with_a_hot_deal(spark):
    rows = skewed_dispos(spark)
    agents = make(spark, "agents", [{"userid": 7, "fname": "Zed", "lname": "Vale", "active": True}])
    got = {r.dealid: (r.dispid, r.userid, r.agent_first) for r in dispos.last_agent(make(spark, "dispos", rows), agents).collect()}
    cur = current(rows)
    admin = ("taskdone", "dupe")
    cur = cur[cur["dispo"].notna()]
    cur = cur[~cur["dispo"].str.lower().isin(admin)]
    cur = cur.assign(d=pd.to_datetime(cur["date"], format="%Y%m%d", errors="coerce"))
    cur = cur.assign(has=cur["d"].notna()).sort_values(["dealid", "has", "d", "dispid"])
    last = cur.groupby("dealid").tail(1)
    want = {}
    for rec in last.itertuples():
        uid = None if pd.isna(rec.userid) else int(rec.userid)
        want[rec.dealid] = (rec.dispid, uid, "Zed" if uid == 7 else "Taylor")
    assert got == want
