"""CSV files give back every value; reports follow their rules on literal rows."""

import pytest

from leadflow.plans import dispos, leads
from leadflow.sources.tables import read_csv_dump
from tables import make


def test_float_formatted_ids_are_read(spark, tmp_path):
    (tmp_path / "sends.csv").write_text("dealid,ClientName\n7.0,A\n8,B\n9.5,C\n,D\n")
    got = {r.ClientName: r.dealid for r in read_csv_dump(spark, str(tmp_path / "sends.csv"), "deals").collect()}
    assert got == {"A": 7, "B": 8, "C": None, "D": None}


def test_response_time_starts_at_creation(spark):
    deals = make(spark, "deals", [{"dealid": 1, "datecr": "20180110"}, {"dealid": 2, "datecr": "20180110"}])
    calls = make(spark, "dispos", [
        {"dispid": 1, "dealid": 1, "dispo": "nosale", "date": "20180101"},
        {"dispid": 2, "dealid": 1, "dispo": "nosale", "date": "20180113"},
        {"dispid": 3, "dealid": 2, "dispo": "nosale", "date": "20180105"},
    ])
    (row,) = leads.lead_response_time(deals, calls).collect()
    assert (row.leads, row.reached, row.avg_days, row.max_days) == (2, 1, 3.0, 3)


def test_automated_user_is_not_ranked(spark):
    deals = make(spark, "deals", [{"dealid": i, "datecr": "20180110"} for i in (1, 2, 3)])
    agents = make(spark, "agents", [{"userid": 1, "username": "SYSTEM"}, {"userid": 5, "username": "annb", "fname": "Ann"}])
    calls = make(spark, "dispos", [
        {"dispid": i, "dealid": i, "dispo": "nosale", "date": "20180111", "userid": user} for i, user in ((1, 1), (2, 5), (3, None))
    ])
    assert [(r.userid, r.deals) for r in dispos.agent_conversion_rate(calls, agents, deals).collect()] == [(5, 1)]
