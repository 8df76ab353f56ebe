"""Identity clusters against union-find; sketches within bounds; the model beats chance."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from leadflow.plans import approx, identity, propensity
from leadflow.sources.tables import Tables
from oracle import duck
from tables import make


def test_chain_of_shared_points_is_one_cluster(spark):
    # Made-up contact points: 1-2 share an email, 2-3 a home phone, 3-4 a secondary phone; 5 is alone.
    deals = make(spark, "deals", [
        {"dealid": 4, "SecondaryPhone": "3335550000", "salesdate": "20190101"},
        {"dealid": 3, "HomePhone": "2225550000", "SecondaryPhone": "(333) 555-0000"},
        {"dealid": 2, "EmailAddress": "X@EXAMPLE.COM", "HomePhone": "222.555.0000"},
        {"dealid": 1, "EmailAddress": "x@example.com", "salesdate": " "},
        {"dealid": 5, "EmailAddress": "none", "HomePhone": "000"},
    ])
    got = {r.dealid: (r.cluster_id, r.cluster_size, r.sold_in_cluster)
           for r in identity.contact_identity_clusters(deals).collect()}
    assert got == {1: (1, 4, 1), 2: (1, 4, 1), 3: (1, 4, 1), 4: (1, 4, 1), 5: (5, 1, 0)}


def test_clusters_match_union_find(spark, small_dir):
    from leadflow.functions import sqltext as S

    rows = duck(small_dir).execute(
        f"SELECT dealid, {S.email('EmailAddress')}, {S.phone('HomePhone')}, {S.phone('SecondaryPhone')} FROM deals"
    ).fetchall()
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for d, e, h, s in rows:
        for p in (("e", e), ("p", h), ("p", s)):
            if p[1] is None:
                continue
            if p in owner:
                a, b = find(d), find(owner[p])
                parent[max(a, b)] = min(a, b)
            else:
                owner[p] = d
    got = {r.dealid: r.cluster_id for r in identity.run_contact_identity_clusters(spark, small_dir).collect()}
    assert got == {d: find(d) for d, *_ in rows}


def test_sketches_within_bounds(spark, mid_dir):
    con = duck(mid_dir)
    exact = {r[0]: r for r in con.execute(approx.CAMPAIGN_REACH_EXACT_SQL).fetchall()}
    for r in approx.run_approx_campaign_reach(spark, mid_dir).collect():
        e = exact[r.campaign_key]
        assert r.touches == e[2] and abs(r.reach - e[3]) <= 0.05 * e[3]
    days = {r[0]: r for r in con.execute(approx.DAILY_ACTIVE_DEALS_EXACT_SQL).fetchall()}
    got = approx.run_approx_daily_active_deals(spark, mid_dir).collect()
    assert len(got) == len(days)
    for r in got:
        e = days[r.day]
        assert r.rows == e[1] and abs(r.active_deals - e[2]) <= 0.05 * e[2]
        if e[2] < 20:
            assert r.active_deals == e[2]


def test_top_labels_are_the_most_frequent(spark, mid_dir):
    counts = dict(duck(mid_dir).execute(approx.LABEL_COUNTS_EXACT_SQL).fetchall())
    n = sum(counts.values())
    top = approx.run_approx_top_dispos(spark, mid_dir).collect()
    assert len(top) == 10
    tenth = sorted(counts.values(), reverse=True)[9]
    must = {k for k, v in counts.items() if v > tenth + 0.002 * n}
    assert must <= {r.label for r in top}
    assert all(abs(r.approx_count - counts[r.label]) <= 0.001 * n for r in top)


def test_quantiles_within_rank_band(spark, small_dir):
    from leadflow.plans import stages

    report = stages.run_stage_days_all(spark, small_dir)
    values = {}
    for r in stages.stage_value_rows(report).collect():
        values.setdefault(r.stage, []).append(r.days)
    for r in stages.approx_stage_days_quantiles(report).collect():
        v = sorted(values[r.stage])
        assert r.files == len(v)
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            lo = [i for i, x in enumerate(v, 1) if x == got]
            assert lo and min(abs(i - q * len(v)) for i in lo) <= max(1, 0.01 * len(v)) + 1


def test_propensity_beats_chance_on_held_out_leads(spark, mid_dir):
    t = Tables(spark, mid_dir)
    train = propensity.training_set(propensity.lead_features(t.deals, t.dispos))
    fit_part, test_part = train.randomSplit([0.7, 0.3], seed=7)
    model = propensity.propensity_pipeline().fit(fit_part)
    auc = BinaryClassificationEvaluator(labelCol="sold").evaluate(model.transform(test_part))
    assert auc > 0.5
    scored = propensity.run_lead_sale_propensity(spark, mid_dir)
    assert scored.where("score < 0 or score > 1").count() == 0 and scored.count() > 0


def test_features_hold_no_dispo_after_the_first_days(spark):
    # Made-up leads: 1 is contacted early and again much later, 2 buys within its first days.
    deals = make(spark, "deals", [
        {"dealid": 1, "datecr": "20180101"}, {"dealid": 2, "datecr": "20180101", "salesdate": "20180105"},
    ])
    log = [
        {"dispid": 1, "dealid": 1, "dispo": "apset", "date": "20180103"},
        {"dispid": 2, "dealid": 1, "dispo": "apset", "date": "20180601"},
    ]
    features = {r.dealid: r for r in propensity.lead_features(deals, make(spark, "dispos", log)).collect()}
    early = {r.dealid: r for r in propensity.lead_features(deals, make(spark, "dispos", log[:1])).collect()}
    assert features == early
    assert features[1].contacted + features[1].not_contacted + features[1].admin > 0
    assert (features[1].sold_early, features[2].sold_early) == (False, True)
