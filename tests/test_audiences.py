"""Audience merging and suppression on hand-built deals."""

import datetime as dt

from leadflow.plans import audiences
from tables import make


def agents_last(spark, ids):
    return spark.createDataFrame(
        [(i, dt.date(2019, 1, 1), 7, 100 + i, "Zed", "Vale") for i in ids],
        "dealid bigint, date date, userid bigint, dispid bigint, agent_first string, agent_last string",
    )


def deal(dealid, **kw):
    base = {"dealid": dealid, "EmailAddress": "ann@example.com", "lastdispo": "APSET-Set", "Group": "47",
            "status": "1", "ClientName": "ann lee", "HomePhone": "(202) 555-0143"}
    base.update(kw)
    return base


def test_shared_address_merges_to_lowest_deal(spark):
    deals = make(spark, "deals", [
        deal(5, HomePhone=None, datecr="20180102"),
        deal(9, datecr="20180101", status="2"),
    ])
    (row,) = audiences.email_audience(deals, agents_last(spark, [5, 9])).collect()
    assert row.dealid == 5 and row.phone == "2025550143" and row.datecr == dt.date(2018, 1, 2)
    assert row.statuses == "1, 2" and row.agent_full == "Zed Vale"


def test_any_dnc_deal_vetoes_the_address(spark):
    # The flagged deal is also sold, so it is not eligible, yet it still vetoes.
    deals = make(spark, "deals", [deal(5), deal(9, dnc="1.0", salesdate="20180301")])
    assert audiences.email_audience(deals, agents_last(spark, [5, 9])).count() == 0
    supp = {(r.channel, r.value) for r in audiences.dnc_suppression_list(deals).collect()}
    assert ("email", "ann@example.com") in supp


def test_terminal_and_group_rules(spark):
    deals = make(spark, "deals", [
        deal(1, lastdispo="DNC-Do not call", EmailAddress="a@example.com"),
        deal(2, Group="147", EmailAddress="b@example.com"),
        deal(3, Group="12", EmailAddress="c@example.com"),
        deal(4, status="5", EmailAddress="d@example.com"),
        deal(5, lastdispo=None, EmailAddress="e@example.com"),
    ])
    ids = [r.dealid for r in audiences.email_audience(deals, agents_last(spark, range(1, 6))).collect()]
    assert ids == [2]
    assert [r.dealid for r in audiences.lead_segment(deals).collect()] == [2]


def test_funnel_never_grows(spark, small_dir):
    from leadflow.plans.audiences import run_email_audience_funnel, run_postal_funnel

    for job in (run_email_audience_funnel, run_postal_funnel):
        rows = sorted((r.step, r.rows) for r in job(spark, small_dir).collect())
        head = [n for s, n in rows if s <= (9 if job is run_postal_funnel else 5)]
        assert head == sorted(head, reverse=True)


def test_postal_lists_share_no_deal(spark, small_dir):
    from leadflow.sources.tables import Tables

    t = Tables(spark, small_dir)
    appended = {r.dealid for r in audiences.postal_appended(t.deals, t.vendor_addresses).collect()}
    crm = {r.dealid for r in audiences.postal_crm(t.deals, t.vendor_addresses).collect()}
    assert appended and crm and not appended & crm
