"""Incremental metrics at any instant, and jobs over a call log without rows."""

import datetime as dt
import os
import shutil

import pytest

from dialwise.plans import jobs
from dialwise.sources.tables import Tables
from tests.compare import normalised_rows


def test_metrics_between_hours_equal_those_from_scratch(spark, sf0001):
    as_of = "2026-04-21 12:30:15"
    got = jobs.incremental_phone_metrics(spark, sf0001, as_of, batches=2)
    assert normalised_rows(got) == normalised_rows(jobs.phone_metrics(spark, sf0001, as_of))


@pytest.fixture(scope="module")
def no_calls(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("outcome_flags", "client_directory"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder)
    Tables(spark, sf0001).calls().where("false").write.parquet(f"{folder}/call_attempts.parquet")
    return folder


@pytest.mark.parametrize(
    "name",
    ["call_log_load", "incremental_phone_metrics", "learned_hit_probability", "campaign_answer_drops", "time_to_next_answer",
     "campaign_overlap", "exploration_ranking", "answer_probabilities", "hourly_call_plan"],
)
def test_no_calls_give_no_rows(spark, no_calls, name):
    assert getattr(jobs, name)(spark, no_calls).isEmpty()


def test_no_calls_leave_weights_and_kpis_open(spark, no_calls):
    assert {r.weight for r in jobs.weight_calibration(spark, no_calls).collect()} == {None}
    assert {(r.value, r.verdict) for r in jobs.kpi_intervals(spark, no_calls).collect()} == {(None, "open")}
    assert {(r.weight_fitted, r.released) for r in jobs.weight_release(spark, no_calls).collect()} == {(None, False)}
    day = dt.date(2026, 4, 1)
    assert jobs.score_backfill(spark, no_calls, day, day).isEmpty()
