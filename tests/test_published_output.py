"""Published output is repeatable, also for empty results, late reruns and half-written steps."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dialwise.operators import metrics, rates
from dialwise.config import DEFAULT_CONFIG
from dialwise.plans import jobs, publishing
from dialwise.operators.queues import priority_queue
from dialwise.sources.tables import Tables
from tests.compare import normalised_rows


def test_empty_queue_replaces_its_date_only(spark, sf0001, tmp_path):
    target = str(tmp_path / "queue")
    queue = priority_queue(jobs.contact_scores(spark, sf0001))
    nothing = queue.where("false")
    assert publishing.export_queue(nothing, "2026-04-20", target).count() == 0
    rows = publishing.export_queue(queue, "2026-04-21", target).count()
    assert rows == queue.count() > 0
    publishing.export_queue(queue, "2026-04-20", target)
    assert publishing.export_queue(nothing, "2026-04-20", target).count() == 0
    assert publishing.read_queue(spark, target, "2026-04-20").isEmpty()
    left = publishing.read_queue(spark, target, "2026-04-21")
    assert [tuple(r) for r in left.groupBy("as_of_date").count().collect()] == [(dt.date(2026, 4, 21), rows)]


def test_failed_rerun_keeps_the_published_rows(spark, sf0001, tmp_path):
    target = str(tmp_path / "queue")
    queue = priority_queue(jobs.contact_scores(spark, sf0001))
    before = normalised_rows(publishing.export_queue(queue, "2026-04-21", target))
    position = F.col("queue_position")
    failing = queue.withColumn("queue_position", F.when(position < 3, position).otherwise(F.raise_error(F.lit("stop")).cast("bigint")))
    with pytest.raises(Exception, match="stop"):
        publishing.export_queue(failing, "2026-04-21", target)
    assert normalised_rows(publishing.read_queue(spark, target, "2026-04-21")) == before != []


def test_half_written_days_are_scored_again(spark, sf0001, tmp_path):
    target = str(tmp_path / "snapshots")
    first, last = dt.date(2026, 4, 20), dt.date(2026, 4, 21)
    # Made-up remains of a backfill that stopped before it committed its first day.
    scores = jobs.contact_scores(spark, sf0001, "2026-04-20 12:00:00")
    publishing.with_as_of(scores, "2026-04-20 12:00:00").limit(3).write.partitionBy("as_of_date").parquet(f"{target}/run=stopped")
    rows = jobs.score_backfill(spark, sf0001, first, last, target=target)
    assert {r[0]: r[1] for r in rows.groupBy("as_of_date").count().collect()}[first] == scores.count() > 3
    runs = len(os.listdir(target))
    jobs.score_backfill(spark, sf0001, first, last, target=target)
    assert len(os.listdir(target)) == runs


def test_same_export_twice_is_one_version(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    root = str(tmp_path / "log")
    first = publishing.publish_merged_log(t.calls(), t.dialer_export(), root).count()
    again = publishing.publish_merged_log(t.calls(), t.dialer_export().repartition(3), root)
    assert again.count() == first
    assert spark.read.parquet(os.path.join(root, "_commits")).count() == 1


def test_earlier_day_reruns_after_a_later_one(spark, sf0001, tmp_path):
    root = str(tmp_path / "run")
    first = jobs.daily_contact_run(spark, sf0001, "2026-07-01 06:00:00", root).count()
    jobs.daily_contact_run(spark, sf0001, "2026-07-02 06:00:00", root)
    assert jobs.daily_contact_run(spark, sf0001, "2026-07-01 06:00:00", root).count() == first


def test_half_written_validation_is_written_again(spark, sf0001, tmp_path):
    export = Tables(spark, sf0001).dialer_export()
    whole = publishing.publish_validation(export, str(tmp_path / "whole"))
    # Made-up remains of a run that stopped after some lines.
    whole.limit(5).write.parquet(str(tmp_path / "stopped" / "lines"))
    assert publishing.publish_validation(export, str(tmp_path / "stopped")).count() == whole.count() > 5


def test_hot_client_keeps_its_pairs_spread(spark, sf0001):
    pairs = jobs.phone_metrics(spark, sf0001).cache()
    plain = metrics.with_client_metrics(pairs)
    split = metrics.with_client_metrics(pairs, cfg=DEFAULT_CONFIG.replace(hot_group_rows=20))
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=broadcast") >= 2
    assert sorted(map(str, plain.collect())) == sorted(map(str, split.select(plain.columns).collect()))


def test_wilson_interval_holds_the_rate(spark, sf001):
    rows = rates.wilson_bounds(jobs.phone_metrics(spark, sf001))
    p = F.col("phone_answered") / F.col("phone_attempts")
    assert rows.where((F.col("wilson_lower") > p) | (F.col("wilson_upper") < p)).isEmpty()


def test_decayed_rates_ignore_the_session_zone(spark, sf0001):
    def run():
        rows = jobs.decayed_answer_rates(spark, sf0001).select("client_id", "phone", F.round("decayed_attempts", 9))
        return sorted(map(str, rows.collect()))

    expected = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert run() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_best_hour_queue_orders_by_hour_first(spark, sf0001):
    plain = jobs.best_phones(spark, sf0001)
    without = jobs.best_hour_queue(spark, sf0001, hour=None)
    assert sorted(map(tuple, plain.select("queue_position", "client_id").collect())) == sorted(
        map(tuple, without.select("queue_position", "client_id").collect())
    )
    rows = jobs.best_hour_queue(spark, sf0001, hour=10).orderBy("queue_position").collect()
    assert [r.is_best_hour for r in rows] == sorted((r.is_best_hour for r in rows), reverse=True)
    assert all(r.is_best_hour == (r.best_hour == 10) for r in rows)
