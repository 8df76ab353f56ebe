"""Column cleaners and classifiers on literal cases, including odd inputs."""

from pyspark.sql import functions as F

from leadflow.functions.classify import (
    dispo_contact_type,
    dispo_role,
    dispo_sentiment,
    lead_medium,
    lead_source,
    map_stage,
    stage_label_map,
)
from leadflow.functions.clean import (
    agent_display_name,
    clean_campaign,
    clean_email,
    clean_person_name,
    clean_phone,
    encode_id,
    flag_int,
    parse_fee,
    parse_ymd,
    status_code,
    title_case,
)


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_person_name(spark):
    got = one(spark, clean_person_name, [
        "ann b. lee", "mary-jane o'neil", "Ann & Bo Lee", "Ann Lee (Jr)", None, "José vale", "  (x) ", "cher",
    ])
    assert got == ["Ann Lee", "Mary-Jane Oneil", "Ann Lee", "Ann Lee", "there", "Jos Vale", "there", "Cher"]


def test_title_case_after_any_non_letter(spark):
    assert one(spark, title_case, ["mary-jane o'neil", "MÜLLER 3rd", "", None]) == [
        "Mary-Jane O'Neil", "Müller 3Rd", "", None,
    ]


def test_phone(spark):
    got = one(spark, clean_phone, [
        "(202) 555-0143", "+1 202.555.0143", "1-202-555-0143", "2025550143", "none", "000", None,
        "+44 202 555 0143", "202-555-0143\n",
    ])
    assert got == ["2025550143", "12025550143", None, "2025550143", None, None, None, "442025550143", None]


def test_email(spark):
    got = one(spark, clean_email, [
        "Ann.Lee@Example.COM", "a@example", " ann@example.com", "none", None, "x+y@a-b.co.uk",
    ])
    assert got == ["ann.lee@example.com", None, None, None, None, "x+y@a-b.co.uk"]


def test_status_code(spark):
    assert one(spark, status_code, ["DNC-Do not call", "30 DAYS CBK", "-x", " APSET -Set", None, "TEMP DNC"]) == [
        "DNC", "30 DAYS CBK", None, "APSET", None, "TEMP DNC",
    ]


def test_campaign_tag(spark):
    assert one(spark, clean_campaign, ["12345", "Fall_Promo", "", None]) == [None, "fall_promo", None, None]


def test_ymd(spark):
    import datetime as dt

    got = one(spark, parse_ymd, ["20180822.0", "20180231", "07/04/2018", "TBD", "", None, "20180822"])
    assert got == [dt.date(2018, 8, 22), None, None, None, None, None, dt.date(2018, 8, 22)]


def test_encode_id_and_fee(spark):
    assert one(spark, encode_id, [12345], "bigint") == ["MTIzNDU="]
    assert one(spark, parse_fee, ["$1,200.50-$1,500", "$850 - $1,000", "unknown", "-", None]) == [
        1200, 850, None, None, None,
    ]


def test_agent_display_name(spark):
    assert one(spark, agent_display_name, ["annl", "SYSTEM", None, "b", "ZEDV"]) == [
        "Ann L.", "Taylor M.", "Taylor M.", "B.", "Zed V.",
    ]


def test_flags(spark):
    assert one(spark, flag_int, ["0", "1.0", "0.0", "1", "", "yes", None]) == [0, 1, 0, 1, None, None, None]


def test_dispo_taxonomy_order(spark):
    labels = ["apset", "nosale", "ccbk", "dupe", None, "holdsale", "sentvo-sent to vo"]
    assert one(spark, dispo_role, labels) == ["Fronter", "Closer", "Fronter", "Other", None, "Closer", "Closer"]
    assert one(spark, dispo_sentiment, labels) == [
        "Positive", "Negative", "Neutral", "Neutral", None, "Positive", "Positive",
    ]
    assert one(spark, dispo_contact_type, labels) == [
        "Contacted", "Contacted", "Not Contacted", "Admin", None, "Contacted", "Contacted",
    ]


def test_medium(spark):
    assert one(spark, lead_medium, ["FACEBOOK INBOUND CALL", "Inbound call", "Website", None]) == [
        "Facebook", "Inbound Call", "Organic / Untracked", "Organic / Untracked",
    ]


def test_source_tiers(spark):
    rows = [
        ("friend", None, "google", None, None),
        (None, None, "facebookmsg", None, None),
        ("", "Chatbot_x", "google", None, None),
        (None, None, "12345", "Facebook Inbound Call", None),
        (None, None, None, "zzz", "Website call"),
        ("heard on Radio", None, None, None, None),
        (None, None, None, None, "facebook ad"),
    ]
    df = spark.createDataFrame(rows, "h string, c string, s string, sub string, ls string")
    got = [r[0] for r in df.select(lead_source("h", "c", "s", "sub", lead_medium("ls"))).collect()]
    assert got == ["Other", "Facebook", "Facebook Messenger", "FB Call", "Inbound Call", "Radio", "Facebook"]


def test_stage_map(spark):
    m = stage_label_map()
    assert m["3b"] == "Estoppel" and m["CHECK-Check Request"] == "Check Requested" and "1b" not in m
    assert stage_label_map(include_transfer=True)["1b"] == "Transfer Days"
    got = one(spark, lambda c: map_stage(c, m), ["10", "zz", None, "Hold", "STATUS CHANGED TO Welcome"])
    assert got == ["Closed", None, None, "Hold", "Welcome"]
