"""Physical plans: pushed filters, pruned columns, one scan, no Python in the hot path."""

import contextlib
import io

from dialwise.operators.metrics import phone_metrics
from dialwise.operators.scope import label_calls, scope_calls
from dialwise.plans import jobs
from dialwise.sources.tables import Tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_pair_metrics_scan_the_log_once_with_pushed_bounds(spark, sf001):
    t = Tables(spark, sf001)
    pairs = phone_metrics(label_calls(scope_calls(t.calls(), "2026-04-21 12:00:00"), t.outcome_flags()), "2026-04-21 12:00:00")
    plan = _plan(pairs)
    scans = [line for line in plan.splitlines() if line.startswith("Location:") and "call_attempts" in line]
    assert len(scans) == 1
    assert "GreaterThanOrEqual(called_at,2026-01-01T00:00)" in plan
    assert "LessThanOrEqual(called_at,2026-04-21T12:00)" in plan
    assert "IsNotNull(client_id)" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "called_at" in line][0]
    assert "call_id" not in read
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan


def test_scoring_and_queue_plans_stay_in_the_jvm(spark, sf001):
    for name in ("contact_scores", "best_phones", "hit_rate_by_grade", "call_log_quality", "dialer_export_validation"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name


def test_score_table_reads_the_pair_table_not_the_log(spark, sf001):
    plan = _plan(jobs.contact_scores(spark, sf001))
    assert "call_attempts" not in plan
    assert "pair_metrics" in plan
