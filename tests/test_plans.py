"""Physical plans: no Python UDF in the feature build, pruned scans, no event-sized single-partition window."""

from __future__ import annotations

from readerscope import schemas
from readerscope.operators import features as fe
from readerscope.operators import reports as rp
from readerscope.plans import jobs
from readerscope.sources import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_build_stays_in_the_jvm(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    built = fe.build_feature_store(t.users, t.web_events, t.subscriptions, t.newsletter, t.social_events,
                                   t.affiliate_clicks, t.demographics)
    plan = _plan(built)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_web_scan_prunes_columns_and_pushes_filters(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    plan = _plan(fe.web_activity_counts(t.web_events))
    scan = [line for line in plan.splitlines() if "web_events" in line and "ReadSchema" in line]
    assert scan, plan
    assert "page_path" not in scan[0] and "user_pseudo_id" not in scan[0]
    assert "IsNotNull(user_id)" in scan[0]


def test_share_window_runs_on_grouped_rows_only(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    plan = _plan(rp.device_split(t.web_events))
    window_at = plan.find("Window")
    assert window_at >= 0
    assert "HashAggregate" in plan[window_at:]


def test_checks_read_each_table_once(spark, data_root):
    """However many columns are checked, a table is scanned once; sessions need a pass of their own."""
    root = f"{data_root}/sf0.001"
    for report, scans in ((jobs.check_domains(spark, root), len({table for table, _ in schemas.DOMAINS})),
                          (jobs.check_invariants(spark, root), 5)):
        assert report._jdf.queryExecution().optimizedPlan().collectLeaves().size() == scans
