"""Laws that hold on whole tables, whatever the data."""

from pyspark.sql import functions as F

from leadflow.functions.clean import clean_email, clean_phone
from leadflow.plans import attribution, audiences, dispos, graph, stages
from leadflow.sources.tables import Tables, read_csv_dump


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_gaps_sum_to_each_files_span(spark, mid_dir):
    t = Tables(spark, mid_dir)
    ev = stages.stage_events(t.property_files, t.admin_log, t.stage_log)
    per = ev.groupBy("propertyid").agg(
        F.sum("gap_days").alias("g"), F.datediff(F.max("date"), F.min("date")).alias("span"),
        F.max("seq").alias("n"), F.count("*").alias("c"),
    )
    assert per.where((F.col("g") != F.col("span")) | (F.col("n") != F.col("c"))).count() == 0


def test_linear_weights_sum_to_one_per_contact(spark, mid_dir):
    seq = attribution.touch_sequence(graph.touch_table(Tables(spark, mid_dir)))
    sums = attribution.credits(seq, "linearTouch").groupBy("dealid").agg(F.sum("weight").alias("w"))
    assert sums.where(F.abs(F.col("w") - 1.0) > 1e-9).count() == 0
    firsts = attribution.credits(seq, "firstTouch")
    assert firsts.count() == firsts.select("dealid").distinct().count() == sums.count()


def test_no_dnc_contact_point_is_exported(spark, mid_dir):
    t = Tables(spark, mid_dir)
    dnc = t.deals.where(F.col("dnc").contains("1"))
    bad_emails = dnc.select(clean_email("EmailAddress").alias("email")).where("email is not null")
    bad_phones = dnc.select(clean_phone("HomePhone").alias("phone")).where("phone is not null")
    agents_last = dispos.last_agent(t.dispos, t.agents)
    assert audiences.email_audience(t.deals, agents_last).join(bad_emails, "email").count() == 0
    assert audiences.sms_audience(t.deals, agents_last).join(bad_phones, "phone").count() == 0
    listed = audiences.dnc_suppression_list(t.deals)
    assert bad_emails.join(listed.where("channel = 'email'").select(F.col("value").alias("email")), "email",
                           "left_anti").count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    t = Tables(spark, small_dir)
    scrambled = t.dispos.repartition(7, "dispo")
    assert rows(dispos.dispo_type_counts(scrambled)) == rows(dispos.dispo_type_counts(t.dispos))
    assert rows(dispos.last_agent(scrambled, t.agents)) == rows(dispos.last_agent(t.dispos, t.agents))
    deals2 = t.deals.repartition(5)
    la = dispos.last_agent(t.dispos, t.agents)
    assert rows(audiences.email_audience(deals2, la)) == rows(audiences.email_audience(t.deals, la))
    pf = t.property_files.repartition(3)
    assert rows(stages.stage_days_all(pf, t.admin_log.repartition(4), t.stage_log)) == rows(
        stages.stage_days_all(t.property_files, t.admin_log, t.stage_log))


def test_latin1_dump_round_trip(spark, tmp_path):
    # A made-up dump written in Latin-1 with an accented name and an embedded quote.
    path = tmp_path / "deals.csv"
    path.write_bytes('dealid,ClientName,status\n7,"José ""Pepe"" Müller",1\n'.encode("latin-1"))
    df = read_csv_dump(spark, str(path), "deals", encoding="ISO-8859-1")
    row = df.select("dealid", "ClientName", "status").first()
    assert (row.dealid, row.ClientName, row.status) == (7, 'José "Pepe" Müller', "1")
