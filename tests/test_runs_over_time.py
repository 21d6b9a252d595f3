"""Jobs that score at several instants, write tables, or resume after a stop."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from dialwise.plans import jobs, jobs_sql
from dialwise.sources.tables import Tables
from dialwise.sources.workspace import new_run_dir
from tests.compare import assert_same, duck, duck_rows

T0 = "2026-03-21 12:00:00"
T1 = "2026-04-21 12:00:00"


def _grades(con, as_of):
    sql = jobs_sql.score_ctes(as_of=as_of) + "SELECT client_id, phone, phone_rank, grade FROM contact_scores"
    return {(r[0], r[1]): (r[2], r[3]) for r in duck_rows(con, sql)}


def test_transitions_drift_and_changes(spark, sf001):
    con = duck(sf001)
    before, after = _grades(con, T0), _grades(con, T1)
    # grade_transitions
    best_b = {k[0]: g for k, (rank, g) in before.items() if rank == 1}
    best_a = {k[0]: g for k, (rank, g) in after.items() if rank == 1}
    want = {}
    for c in set(best_b) | set(best_a):
        key = (best_b.get(c, "none"), best_a.get(c, "none"))
        want[key] = want.get(key, 0) + 1
    got = {(r[0], r[1]): r[2] for r in jobs.grade_transitions(spark, sf001).collect()}
    assert got == want
    # grade_drift
    from dialwise.operators.kpis import psi

    def shares(g):
        n = len(g)
        return {x: sum(1 for _, gg in g.values() if gg == x) / n for x in "ABCDE"}

    drift = jobs.grade_drift(spark, sf001).collect()
    assert len(drift) == 5
    assert drift[0]["psi"] == pytest.approx(psi(shares(before), shares(after)), abs=1e-12)
    assert all(r["psi_term"] >= 0 for r in drift)
    # snapshot_changes
    changes = {(r[0], r[1]): (r[2], r[3], r[4]) for r in jobs.snapshot_changes(spark, sf001).collect()}
    assert set(changes) == set(before) | set(after)
    for key, (gb, ga, change) in changes.items():
        assert gb == (before[key][1] if key in before else None)
        assert ga == (after[key][1] if key in after else None)
        if gb is None:
            assert change == "new"
        elif ga is None:
            assert change == "dropped"
        else:
            assert change == ("upgraded" if ga < gb else "downgraded" if ga > gb else "same")


def test_backtest_rows_equal_single_runs(spark, sf001):
    instants = ("2026-03-01 12:00:00", "2026-04-01 12:00:00")
    rows = {r["as_of"]: r for r in jobs.kpi_backtest(spark, sf001, instants).collect()}
    for instant in instants:
        r = rows[dt.datetime.fromisoformat(instant)]
        lift = jobs.grade_lift(spark, sf001, instant).first()
        ratio = jobs.attempt_reduction(spark, sf001, instant).first()
        acc = jobs.best_phone_accuracy(spark, sf001, instant).first()
        assert r["scored_pairs"] == jobs.layer_scores(spark, sf001, instant).count()
        assert (r["hit_rate_a"], r["hit_rate_e"], r["lift"]) == (lift["hit_rate_a"], lift["hit_rate_e"], lift["lift"])
        assert r["attempt_ratio"] == ratio["attempt_ratio"]
        assert r["best_phone_accuracy"] == acc["accuracy"]


def test_backfill_days_equal_single_snapshots_and_resume(spark, sf001):
    target = new_run_dir(spark, "backfill-test")
    first, last = dt.date(2026, 4, 19), dt.date(2026, 4, 21)
    out = jobs.score_backfill(spark, sf001, first_day=dt.date(2026, 4, 20), last_day=last, target=target)
    stamp = {r[0]: r[1] for r in spark.read.parquet(target).groupBy("as_of_date").agg(F.max("as_of")).collect()}
    out = jobs.score_backfill(spark, sf001, first_day=first, last_day=last, target=target)
    assert sorted({r[0] for r in out.select("as_of_date").distinct().collect()}) == [first, dt.date(2026, 4, 20), last]
    again = {r[0]: r[1] for r in spark.read.parquet(target).groupBy("as_of_date").agg(F.max("as_of")).collect()}
    assert all(again[d] == stamp[d] for d in stamp)
    con = duck(sf001)
    for day in (first, last):
        as_of = f"{day.isoformat()} 12:00:00"
        sql = jobs_sql.score_ctes(as_of=as_of) + "SELECT * FROM contact_scores"
        assert_same(out.where(F.col("as_of_date") == F.lit(day)).drop("as_of_date", "as_of"), con, sql)


def test_queue_export_and_log_load_rerun(spark, sf001):
    target = new_run_dir(spark, "queue-test")
    first = jobs.dialer_queue_export(spark, sf001, target=target).count()
    assert jobs.dialer_queue_export(spark, sf001, target=target).count() == first
    load = new_run_dir(spark, "load-test")
    n = jobs.call_log_load(spark, sf001, target=load).count()
    assert jobs.call_log_load(spark, sf001, target=load).count() == n == Tables(spark, sf001).calls().count()


def test_declared_types_are_enforced(spark, tmp_path):
    from dialwise.sources.tables import SchemaMismatch, load_calls

    bad = Tables(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001").calls().withColumn("talk_seconds", F.col("talk_seconds").cast("string"))
    path = str(tmp_path / f"calls-{uuid.uuid4().hex}")
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_calls(spark, path)


def test_daily_run_scores_the_merged_log_and_resumes(spark, sf001):
    root = new_run_dir(spark, "daily-test")
    as_of = "2026-07-01 06:00:00"
    first = jobs.daily_contact_run(spark, sf001, as_of, run_root=root)
    con = duck(sf001)
    con.execute(f"CREATE VIEW merged_calls AS {jobs_sql.DIALER_EXPORT_UPSERT_SQL}")
    sql = jobs_sql.score_ctes(as_of=as_of, source="merged_calls") + "SELECT * FROM contact_scores"
    assert_same(first.drop("as_of_date", "as_of"), con, sql)
    n_versions = spark.read.parquet(os.path.join(root, "call_log", "_commits")).count()
    second = jobs.daily_contact_run(spark, sf001, as_of, run_root=root)
    assert spark.read.parquet(os.path.join(root, "call_log", "_commits")).count() == n_versions
    assert second.exceptAll(first).count() == 0 and first.count() == second.count()
    best = spark.read.parquet(os.path.join(root, "queues", "best_phones"))
    assert best.count() == first.where("phone_rank = 1").count()


def test_rows_of_several_instants_are_not_shuffled(spark):
    """Calls are shuffled before they are expanded to the instants that see them."""
    from dialwise.functions.columns import ntz
    from dialwise.operators.metrics import phone_metrics_at
    from dialwise.sources.schemas import CALLS_SCHEMA

    rows = [(1, 1, "6", dt.datetime(2026, 3, 1), True, 1, 1, 1, 1)]
    calls = spark.createDataFrame(rows, CALLS_SCHEMA).withColumn("is_right_party", F.lit(True))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = phone_metrics_at(calls, [ntz(T0), ntz(T1)])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    expanded, shuffled = plan.split("Generate explode", 1)
    assert "Exchange" not in expanded and "Exchange" in shuffled


def test_incremental_state_has_few_files_a_day(spark):
    """However many tasks write a batch, a day is split only where two tasks' runs of days meet."""
    from dialwise.plans import incremental
    from dialwise.sources.schemas import CALLS_SCHEMA

    days, tasks = 20, int(spark.conf.get("spark.sql.shuffle.partitions"))
    start = dt.datetime(2026, 3, 1, 9)
    rows = [(i, i % 97, f"6{i % 89}", start + dt.timedelta(days=i % days), i % 3 == 0, 10, 1, i % 5, i % 7) for i in range(2000)]
    calls = spark.createDataFrame(rows, CALLS_SCHEMA)
    root = new_run_dir(spark, "state-files-test")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for upto in (999, 1999):
            assert incremental.apply_batch(calls, root, upto)
            state = incremental.read_state(spark, root)
            assert days <= len(state.inputFiles()) < days + tasks
            assert state.agg(F.sum("attempts")).first()[0] == upto + 1
        assert state.count() == state.select(incremental.STATE_KEY).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_incremental_state_ignores_reapplied_batches(spark, sf001):
    from dialwise.plans import incremental

    t = Tables(spark, sf001)
    root = new_run_dir(spark, "state-test")
    top = t.calls().agg(F.max("call_id")).first()[0]
    mid = t.calls().approxQuantile("call_id", [0.5], 0.0)[0]
    assert incremental.apply_batch(t.calls(), root, int(mid))
    assert not incremental.apply_batch(t.calls(), root, int(mid))
    assert incremental.apply_batch(t.calls(), root, int(top))
    got = incremental.metrics_at(incremental.read_state(spark, root), t.outcome_flags(), T1)
    assert_same(got, duck(sf001), jobs_sql.PHONE_METRICS_SQL)
    with pytest.raises(ValueError):
        incremental.metrics_at(incremental.read_state(spark, root), t.outcome_flags(), "2026-04-21 12:30:00")


def test_metrics_at_several_instants_equal_single_instants(spark):
    from dialwise.functions.columns import ntz
    from dialwise.operators.metrics import phone_metrics, phone_metrics_at
    from dialwise.operators.scope import label_calls, scope_between
    from dialwise.sources.schemas import CALLS_SCHEMA, OUTCOME_FLAGS_SCHEMA

    ts = dt.datetime.fromisoformat
    instants = ["2026-04-10 12:00:00", "2026-04-20 12:00:00", "2026-05-12 12:00:00"]
    rows = [
        (1, 10, "111", ts("2026-03-11 12:00:00"), True, 30, 5, 1, 1),  # on the first window start
        (2, 10, "111", ts("2026-03-11 11:59:59"), False, 0, 6, 2, None),  # just before it
        (3, 10, "111", ts("2026-04-10 12:00:00"), True, 11, 5, 1, 1),  # on the first instant
        (4, 10, None, ts("2026-04-12 08:00:00"), None, 5, None, None, None),
        (5, 11, "222", ts("2026-04-20 12:00:01"), True, 7, 6, 3, 2),  # just after the second
        (6, 11, "222", ts("2026-01-02 00:00:00"), True, 9, 5, 3, 3),
        (7, 12, "333", ts("2026-05-12 12:00:00"), False, None, 6, None, 1),  # on the last
        (8, 12, "333", ts("2026-05-12 12:00:01"), True, 9, 5, 1, 1),  # after every instant
    ]
    calls = spark.createDataFrame(rows, CALLS_SCHEMA)
    flags = spark.createDataFrame([(5, 2126)], OUTCOME_FLAGS_SCHEMA)
    stamps = [ntz(t) for t in instants]
    scoped = scope_between(calls, ntz("2026-01-01 00:00:00"), stamps[-1])
    got = phone_metrics_at(label_calls(scoped, flags), stamps)
    for t in instants:
        one = phone_metrics(label_calls(scope_between(calls, ntz("2026-01-01 00:00:00"), ntz(t)), flags), t)
        at_t = got.where(F.col("as_of") == ntz(t)).drop("as_of")
        assert sorted(at_t.collect(), key=repr) == sorted(one.select(*at_t.columns).collect(), key=repr)
