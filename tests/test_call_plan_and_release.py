"""The hourly call plan is close to the best one; weight releases are kept and repeatable."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialwise.operators import call_hours
from dialwise.plans import jobs, releases
from dialwise.sources.tables import Tables
from tests.compare import normalised_rows


def most_possible(chances, seats):
    """An upper bound on any plan's total: seats at their prices plus what every client gains beyond them."""
    prices = call_hours.auction_prices(chances, seats)
    return seats * prices.sum() + np.maximum(0, (chances - prices).max(axis=1)).sum()


def test_chances_follow_the_records(spark, sf0001):
    scores, scoped = jobs.contact_scores(spark, sf0001), jobs.scoped_calls(spark, sf0001)
    calls = [(r.client_id, r.called_at.hour, bool(r.connected)) for r in scoped.collect()]
    prior = sum(c[2] for c in calls) / len(calls)
    rows = {r.client_id: r.chances for r in call_hours.hourly_chances(scores, scoped).collect()}
    assert set(rows) == {c[0] for c in calls}
    for client in sorted(rows)[:20]:
        mine = [c for c in calls if c[0] == client]
        rate = (sum(c[2] for c in mine) + 10 * prior) / (len(mine) + 10)
        for i, hour in enumerate(call_hours.HOURS):
            then, own = [c[2] for c in calls if c[1] == hour], [c[2] for c in mine if c[1] == hour]
            expected = min(1, rate * (sum(then) / len(then) / prior if then else 1))
            assert rows[client][i] == pytest.approx((sum(own) + 10 * expected) / (len(own) + 10))


def test_plan_is_near_the_best(spark, sf0001, tmp_path):
    target = str(tmp_path / "plan")
    rows = jobs.hourly_call_plan(spark, sf0001, target=target).collect()
    seats = math.ceil(len(rows) / 20)
    taken = [r for r in rows if r.call_hour is not None]
    per_hour = {h: sum(r.call_hour == h for r in taken) for h in call_hours.HOURS}
    assert set(per_hour.values()) == {seats}
    assert all((r.call_hour is None) == (r.answer_chance is None) for r in rows)
    assert spark.read.parquet(f"{target}/call_hour=10").count() == seats
    chances = call_hours.hourly_chances(jobs.contact_scores(spark, sf0001), jobs.scoped_calls(spark, sf0001))
    bound = most_possible(np.array([r.chances for r in chances.collect()]), seats)
    assert sum(r.answer_chance for r in taken) >= 0.99 * bound


def test_few_clients_and_no_seats(spark):
    chances = spark.createDataFrame([(i, [0.5, 0.4 if i else 0.1]) for i in range(3)], "client_id bigint, chances array<double>")
    rows = {r.client_id: r.call_hour for r in call_hours.assign_hours(chances, (9, 10), seats=1).collect()}
    assert rows[0] == 9 and sorted(rows.values()) == [9, 10]
    assert len(call_hours.assign_hours(chances, (9, 10), seats=5).collect()) == 3
    assert call_hours.assign_hours(chances, (9, 10), seats=0).isEmpty()
    assert call_hours.assign_hours(chances.where("false"), (9, 10)).isEmpty()


def test_releases_build_on_each_other(spark, sf0001, tmp_path):
    root = str(tmp_path / "weights")
    t = Tables(spark, sf0001)
    # Made-up earlier release, which the next one has to start from.
    kept = dict.fromkeys(releases.CALIBRATION_FEATURES, 1 / 6)
    day = dt.datetime(2026, 4, 1, 12)
    rows = [(day.date(), day, name, w, w, w, 0.5, 0.6, True) for name, w in kept.items()]
    releases.publish_dates(spark.createDataFrame(rows, releases.RELEASE_SCHEMA), root, "as_of_date", [day.date()])
    first = jobs.weight_release(spark, sf0001, target=root)
    for r in first.collect():
        assert r.weight_before == pytest.approx(1 / 6)
        assert r.weight_after == (r.weight_fitted if r.released else r.weight_before)
        assert r.released == (r.auc_fitted > r.auc_before)
    past = t.calls().where(F.col("called_at") <= F.lit("2026-04-21 12:00:00").cast("timestamp_ntz"))
    again = releases.release_weights(past, t.outcome_flags(), "2026-04-21 12:00:00", str(tmp_path / "other"))
    assert {r.feature: r.weight_fitted for r in again.collect()} == pytest.approx({r.feature: r.weight_fitted for r in first.collect()}, rel=1e-6)
    assert normalised_rows(jobs.weight_release(spark, sf0001, target=root)) == normalised_rows(first)
    assert releases.read_dates(spark, root, "as_of_date", releases.RELEASE_SCHEMA).count() == 12


def test_no_unique_fit_releases_nothing(spark):
    same = spark.createDataFrame([(0.5,) * 6 + (1.0,)] * 4, ", ".join(f"{c} double" for c in [*releases.CALIBRATION_FEATURES, "label"]))
    assert releases.unique_weights(same) is None
