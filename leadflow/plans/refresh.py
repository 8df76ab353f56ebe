"""The nightly refresh: every table and report in dependency order.

Each output is a committed step under one run folder in the shared
folder. Steps read the committed outputs of earlier steps, so a refresh
stopped at any point (a lost driver, a failed stage) is restarted with
the same run folder and redoes only the steps that had not committed.

Most steps leave part of the cluster idle: they plan, commit, or wait for a last
task. So a few run side by side, each as soon as the steps it reads have committed.

Order: type the deal dump, enrich dispos, build the lead table, load
contacts, dispo types and edges, campaigns, persons, inbound contacts and
touches, then the audiences and suppression lists, the stage reports (and the published headerless
export), the campaign reports, the attribution credits and the propensity
scores of open leads.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.plans import (
    attribution, audiences, dispos, drops, graph, identity, inbound, leads, outcomes, propensity, reports, stages,
)
from leadflow.sources.files import read_csv
from leadflow.sources.store import committed_step, is_committed, run_location
from leadflow.sources.tables import Tables


#: More steps at once would only share the same cores.
SIDE_BY_SIDE = 4


def _run_steps(spark: SparkSession, t: Tables, run_dir: str, export_path: str, pool: ThreadPoolExecutor) -> list[tuple[str, str]]:
    """Run all steps in ``pool``; returns the name and path of each in order.

    A step waits for the tables that it reads. Those were submitted before it, so they always have a thread.
    """
    done: list[tuple[str, str]] = []
    running: list[Future] = []

    def start(work: Callable[[], DataFrame | None]) -> Future:
        running.append(pool.submit(inheritable_thread_target(spark)(work)))
        return running[-1]

    def step(name: str, build: Callable[[], DataFrame]) -> Future:
        path = f"{run_dir}/{name}"
        done.append((name, path))
        return start(lambda: committed_step(spark, path, build))

    typed = step("typed_deals", lambda: leads.deal_dump_typing(t.deals))
    step("quarantined_deals", lambda: typed.result().where(F.size("bad_fields") > 0))
    step("enriched_dispos", lambda: dispos.dispo_enrichment(t.dispos))
    lead_table = step("marketing_leads", lambda: leads.marketing_leads(t.deals, t.dispos))
    contacts = step("contacts", lambda: graph.merge_contacts(
        graph.empty_like(graph.contact_batch(lead_table.result())), graph.contact_batch(lead_table.result())))
    step("dispo_types", lambda: graph.dispo_type_merge(t.dispos))
    edges = step("dispo_edges", lambda: graph.dispo_edges(t.dispos))
    step("campaigns", lambda: graph.campaign_table(t))
    step("persons", lambda: identity.person_master(t.deals, identity.contact_identity_clusters(t.deals)))
    step("form_leads", lambda: leads.form_leads(t.inbound_contacts))
    step("inbound_matches", lambda: inbound.inbound_match(t.inbound_contacts, t.deals))

    def build_touches() -> DataFrame:
        drops = graph.drop_touches(t.drop_manifest, t.drop_recipients, contacts.result().select("dealid"))
        email = graph.engagement_update(t.email_sends, t.email_campaigns, t.deals)
        return graph.combine_touches(drops, email, t.email_campaigns)

    touches = step("touches", build_touches)
    agents_last = step("last_agent", lambda: dispos.last_agent(t.dispos, t.agents))
    step("email_audience", lambda: audiences.email_audience(t.deals, agents_last.result()))
    step("sms_audience", lambda: audiences.sms_audience(t.deals, agents_last.result()))
    step("dnc_suppression_list", lambda: audiences.dnc_suppression_list(t.deals))
    step("postal_appended", lambda: audiences.postal_appended(t.deals, t.vendor_addresses))
    step("postal_crm", lambda: audiences.postal_crm(t.deals, t.vendor_addresses))
    report = step("stage_days_all", lambda: stages.stage_days_all(t.property_files, t.admin_log, t.stage_log))
    step("stage_days_transfer", lambda: stages.stage_days_transfer(t.property_files, t.admin_log, t.stage_log))

    def export() -> None:
        if not is_committed(spark, export_path):
            stages.export_report(report.result().select(*stages.REPORT_CONTRACT.fieldNames()), export_path)

    start(export)
    step("conversion_window", lambda: reports.conversion_window(touches.result(), edges.result(), t.email_campaigns))
    step("last_message", lambda: reports.last_message(contacts.result(), touches.result()))
    step("campaign_reach_summary", lambda: reports.campaign_reach_summary(contacts.result(), touches.result()))
    step("sold_contact_attribution", lambda: attribution.sold_contact_attribution(contacts.result(), touches.result()))
    step("sold_email_touches", lambda: reports.sold_email_touches(contacts.result(), edges.result(), touches.result()))
    step("sales_activity", lambda: reports.sales_activity(contacts.result(), edges.result()))
    step("new_lead_activity", lambda: reports.new_lead_activity(contacts.result(), edges.result()))
    step("period_campaigns", lambda: reports.period_campaigns(contacts.result(), touches.result()))
    sms = step("sms_touches", lambda: graph.sms_campaign_load(t.drop_manifest, t.drop_recipients, contacts.result())[1])
    step("post_campaign_closes", lambda: reports.post_campaign_closes(contacts.result(), edges.result(), sms.result()))
    step("drop_lift", lambda: drops.drop_lift(contacts.result(), touches.result().where("type in ('sms', 'mail')")))
    step("agent_conversion_after_contact", lambda: outcomes.agent_conversion_after_contact(t.dispos, t.agents, t.deals))
    step("time_to_sale_curve", lambda: outcomes.time_to_sale_curve(t.deals))
    step("monthly_business_review", lambda: outcomes.monthly_business_review(contacts.result(), edges.result(), touches.result()))
    step("attribution_markov", lambda: attribution.attribution_markov(contacts.result(), touches.result()))
    sequence = step("touch_sequence", lambda: attribution.touch_sequence(touches.result()))

    def all_credits() -> DataFrame:
        parts = [attribution.credits(sequence.result(), m) for m in attribution.MODELS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    step("credits", all_credits)
    step("attribution_model_comparison", lambda: attribution.attribution_model_comparison(sequence.result()))
    step("lead_sale_propensity", lambda: propensity.lead_sale_propensity(t.deals, t.dispos))
    for future in running:
        future.result()
    return done


def nightly_refresh(spark: SparkSession, base_dir: str, run_dir: str) -> DataFrame:
    """Run (or resume) the refresh under ``run_dir``; returns (step, name, path, rows) per output."""
    export_path = f"{run_dir}/stage_report_export"
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        try:
            done = _run_steps(spark, Tables(spark, base_dir), run_dir, export_path, pool)
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise

    tables = [(name, spark.read.parquet(path), path) for name, path in done]
    tables.append(("stage_report_export", read_csv(spark, export_path, stages.REPORT_CONTRACT, header=False), export_path))
    summary = None
    for i, (name, df, path) in enumerate(tables, start=1):
        rows = df.agg(
            F.lit(i).alias("step"), F.lit(name).alias("name"), F.lit(path).alias("path"), F.count("*").alias("rows")
        )
        summary = rows if summary is None else summary.unionByName(rows)
    return summary


def run_nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return nightly_refresh(spark, base_dir, run_location(spark, "nightly_refresh", base_dir))
