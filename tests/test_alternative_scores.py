"""Alternative scores, their comparison, drift alerts and message channels."""

import datetime as dt

import pytest

from dialwise.operators import alternatives, channels, kpis
from dialwise.plans import jobs
from tests.compare import normalised_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_without_pseudo_attempts_smoothed_scores_are_todays(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    columns = ["client_id", "phone", "phone_rank", "phone_score", "client_score", "final_score", "grade"]
    assert normalised_rows(jobs.smoothed_scores(spark, tables, m=0).select(columns)) == normalised_rows(
        jobs.contact_scores(spark, tables).select(columns)
    )


def test_one_answered_call_no_longer_gives_a_full_rate(spark):
    one = spark.createDataFrame([(1, 1)], "answered int, attempts int")
    assert one.select(alternatives.smoothed_rate("answered", "attempts", 0.12, 10)).first()[0] == pytest.approx(0.2)


def test_hand_weights_give_todays_score(spark, sf0001):
    scored = jobs.scored_pairs(spark, sf0001)
    rows = alternatives.calibrated_scores(scored, alternatives.hand_weights()).collect()
    assert rows and all(r.calibrated_score == pytest.approx(r.final_score, abs=1e-9) for r in rows)


def test_training_rows_without_both_labels_keep_the_hand_weights(spark):
    schema = ", ".join(f"{c} double" for c in [*alternatives.CALIBRATION_FEATURES, "label"])
    for rows in ([], [(0.5,) * 6 + (1.0,)]):
        weights = alternatives.calibrated_weights(spark.createDataFrame(rows, schema))
        assert list(weights.values()) == pytest.approx([0.42, 0.14, 0.14, 0.18, 0.06, 0.06])


def test_comparison_equals_counting_all_pairs_of_calls(spark):
    pairs = [(i, None if i == 3 else f"{i}", float(i % 4), float(-i)) for i in range(9)]
    calls = [(i, None if i == 3 else f"{i}", 1 + i % 3, (i * 2) % (2 + i % 3)) for i in range(8)]
    scored = spark.createDataFrame(pairs, "client_id long, phone string, a double, b double")
    outcomes = spark.createDataFrame(calls, "client_id long, phone string, later_attempts long, later_hits long")
    found = {r.model: r for r in alternatives.score_comparison(scored, outcomes, ["a", "b"]).collect()}
    for model, place in (("a", 2), ("b", 3)):
        hits = [pairs[i][place] for i, _, _, h in calls for _ in range(h)]
        misses = [pairs[i][place] for i, _, n, h in calls for _ in range(n - h)]
        won = sum((h > m) + (h == m) / 2 for h in hits for m in misses)
        assert (found[model].later_calls, found[model].answered_calls) == (len(hits) + len(misses), len(hits))
        assert found[model].auc == pytest.approx(won / len(hits) / len(misses))
    nothing = alternatives.score_comparison(scored, outcomes.limit(0), ["a", "b"]).collect()
    assert [(r.later_calls, r.auc, r.auc_gain) for r in nothing] == [(0, None, None)] * 2


def test_all_alternatives_are_compared_on_the_same_calls(spark, sf001):
    rows = jobs.score_comparison(spark, sf001).collect()
    assert [r.model for r in rows] == ["current", "v3_0", "smoothed", "calibrated", "extended", "learned"]
    assert len({(r.later_calls, r.answered_calls) for r in rows}) == 1 and rows[0].auc_gain == 0


def test_only_drops_above_the_limit_raise_an_alert(spark):
    schema = "client_id long, client_code string, phone string, final_score double, grade string"
    before = spark.createDataFrame([(1, "a", "1", 80.0, "A"), (2, "b", "2", 80.0, "A"), (3, "c", "3", 99.0, "A")], schema)
    after = spark.createDataFrame([(1, "a", "1", 60.0, "B"), (2, "b", "9", 59.0, "C")], schema)
    assert [tuple(r) for r in kpis.score_drift_alerts(before, after).collect()] == [
        (2, "b", "2", "9", 80.0, 59.0, 21.0, "A", "C")
    ]


def test_fallback_prefers_the_better_channel_then_chat(spark):
    scores = spark.createDataFrame(
        [(1, "a", "1", 1, 45.0, "C"), (2, "b", None, 1, 50.0, "C"), (3, None, "3", 1, 41.0, "C"), (4, "d", "4", 1, 90.0, "A")],
        "client_id long, client_code string, phone string, phone_rank int, final_score double, grade string",
    )
    by_channel = spark.createDataFrame(
        [(1, "chat", 30.0), (1, "text", 30.0), (1, "voice", 99.0), (3, "text", 70.0), (3, "chat", 10.0), (4, "chat", 5.0)],
        "client_id long, channel string, final_score double",
    )
    queue = channels.message_fallback_queue(scores, by_channel).orderBy("queue_position")
    assert [(r.queue_position, r.client_id, r.channel, r.channel_score) for r in queue.collect()] == [
        (1, 3, "text", 70.0), (2, 1, "chat", 30.0), (3, 2, None, None)
    ]


def test_replies_after_the_scoring_instant_do_not_count(spark):
    at = dt.datetime(2026, 4, 1)
    calls = spark.createDataFrame([(1, at, None)], "client_id long, called_at timestamp_ntz, connected boolean")
    messages = spark.createDataFrame(
        [(1, " Chat", at, at + dt.timedelta(hours=1)), (1, "chat", at, dt.datetime(2026, 5, 1)), (1, "email", at, at), (None, "text", at, at)],
        "client_id long, channel string, sent_at timestamp_ntz, replied_at timestamp_ntz",
    )
    as_of = "2026-04-21 12:00:00"
    rows = channels.channel_scores(channels.channel_attempts(calls, messages, as_of), as_of).collect()
    assert sorted((r.channel, r.attempts, r.answered) for r in rows) == [("chat", 2, 1), ("voice", 1, 0)]


def test_fallback_queue_holds_every_grade_c_best_phone(spark, sf0001):
    best = jobs.contact_scores(spark, sf0001).where("phone_rank = 1 AND grade = 'C'").count()
    assert jobs.message_fallback_queue(spark, sf0001).count() == best > 0
