"""Keyed merges are idempotent and order-independent; committed builds restart cleanly."""

import pytest
from pyspark.sql import functions as F

from leadflow.operators.core import empty_like
from leadflow.plans import graph
from leadflow.sources.store import committed_step
from leadflow.sources.tables import Tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_contact_merge_is_idempotent_and_insert_only(spark, small_dir):
    t = Tables(spark, small_dir)
    once = graph.contact_merge(t.deals)
    batch = graph.contact_batch(graph.lead_columns(t.deals))
    assert rows(graph.merge_contacts(once, batch)) == rows(once)
    # A later batch never updates an existing contact.
    changed = batch.withColumn("status", F.lit("changed"))
    assert rows(graph.merge_contacts(once, changed)) == rows(once)
    assert once.select("dealid").distinct().count() == once.count()


def test_upsert_in_any_split_applied_in_export_order(spark, small_dir):
    t = Tables(spark, small_dir)
    batch = graph.dispo_edge_batch(t.dispos)
    whole = graph.upsert_dispos(empty_like(batch), batch)
    cut = batch.agg(F.percentile_approx("exported_at".replace("exported_at", "exported_at"), 0.5)).first()
    early = batch.where(F.col("exported_at") <= F.lit(cut[0]))
    late = batch.where(F.col("exported_at") > F.lit(cut[0]))
    parts = graph.upsert_dispos(graph.upsert_dispos(empty_like(batch), early), late)
    assert rows(parts) == rows(whole)
    assert rows(graph.upsert_dispos(whole, early)) == rows(whole)


def test_links_keep_first_creation(spark, small_dir):
    t = Tables(spark, small_dir)
    batch = graph.dispo_edge_batch(t.dispos)
    once = graph.link_dispos(empty_like(batch), batch, t.deals)
    assert rows(graph.link_dispos(once, batch, t.deals)) == rows(once)


def test_dispo_type_and_campaign_merges_are_idempotent(spark, small_dir):
    t = Tables(spark, small_dir)
    types = graph.dispo_type_merge(t.dispos)
    assert rows(graph.merge_dispo_types(types, graph.dispo_type_batch(t.dispos))) == rows(types)
    camps = graph.email_campaign_merge(t.email_campaigns)
    assert rows(graph.merge_email_campaigns(camps, graph.email_campaign_batch(t.email_campaigns))) == rows(camps)


def test_touch_build_restarts_after_a_partial_run(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    full = graph.build_touch_table(spark, t, str(tmp_path / "a"))
    # Simulate a stop after the contact load committed: only that step exists.
    run = str(tmp_path / "b")
    committed_step(spark, f"{run}/contacts", lambda: graph.contact_merge(t.deals))
    resumed = graph.build_touch_table(spark, t, run)
    assert rows(resumed) == rows(full)
    assert rows(graph.build_touch_table(spark, t, run)) == rows(full)
    assert full.select("touch_key").distinct().count() == full.count()


def test_campaign_delete_is_idempotent(spark, small_dir):
    t = Tables(spark, small_dir)
    camps, touches = graph.campaign_table(t), graph.touch_table(t)
    c1, t1 = graph.delete_campaign(camps, touches, "Autumn Certificate")
    c2, t2 = graph.delete_campaign(c1, t1, "Autumn Certificate")
    assert rows(t2) == rows(t1) and rows(c2) == rows(c1)
    _, same = graph.delete_campaign(camps, touches, "No Such Campaign")
    assert same.count() == touches.count()


def test_nightly_refresh_resumes_without_redoing_committed_steps(spark, small_dir, tmp_path):
    import os

    from leadflow.plans.refresh import nightly_refresh

    run = str(tmp_path / "refresh")
    first = {r.name: r.rows for r in nightly_refresh(spark, small_dir, run).collect()}
    assert first["contacts"] > 0 and first["touches"] > 0 and first["stage_report_export"] == first["stage_days_all"]
    marker = os.path.join(run, "touches", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    again = {r.name: r.rows for r in nightly_refresh(spark, small_dir, run).collect()}
    assert again == first and os.path.getmtime(marker) == stamp


def test_nightly_refresh_runs_independent_steps_side_by_side(spark, small_dir, tmp_path, monkeypatch):
    """Two steps wait for each other, then fail; the refresh reports that failure."""
    from threading import Barrier

    from leadflow.plans import dispos, leads
    from leadflow.plans.refresh import nightly_refresh

    both = Barrier(2, timeout=60)

    def meet(*_):
        both.wait()
        raise LookupError("met")

    monkeypatch.setattr(leads, "deal_dump_typing", meet)
    monkeypatch.setattr(dispos, "dispo_enrichment", meet)
    with pytest.raises(LookupError, match="met"):
        nightly_refresh(spark, small_dir, str(tmp_path / "refresh"))
