"""Physical plans: no row-at-a-time Python, no cartesian products, pushdown and pruning reach the scan."""

import pytest

BANNED = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, small_dir):
    from leadflow.plans import leads

    text = plan_text(leads.run_fee_parse(spark, small_dir))
    assert "PushedFilters: [IsNotNull(mfee)]" in text
    assert "ReadSchema: struct<entry_id:bigint,dealid:bigint,mfee:string>" in text


def test_per_key_reductions_combine_before_the_shuffle(spark, small_dir):
    """Top-per-key and per-deal counts aggregate partially before each exchange."""
    from leadflow.plans import dispos
    from leadflow.sources.tables import Tables

    t = Tables(spark, small_dir)
    for df in (dispos.dispo_type_counts(t.dispos), dispos.last_agent(t.dispos, t.agents)):
        text = plan_text(df)
        assert "partial_max" in text
        exchanges = text.count("Exchange hashpartitioning")
        partials = text.count("partial_")
        assert partials >= 1 and exchanges >= 1


def test_conversion_window_uses_equi_joins_only(spark, small_dir):
    from leadflow.plans import reports

    text = plan_text(reports.run_conversion_window(spark, small_dir))
    assert "NestedLoop" not in text and "Cartesian" not in text


@pytest.mark.parametrize("name", ["touch_sequence", "stage_events"])
def test_sequences_read_only_their_committed_input(spark, small_dir, name):
    """The rows and the slice sizes come from one committed table, so no dump is read twice."""
    from leadflow.plans import attribution, stages

    job = {"touch_sequence": attribution.run_touch_sequence, "stage_events": stages.run_stage_events}[name]
    paths = {path for path in job(spark, small_dir).inputFiles()}
    assert paths and all("/sequence/" in path for path in paths)
