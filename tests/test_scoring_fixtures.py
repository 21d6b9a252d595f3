"""Scoring formulas and the pipeline on small hand-built inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dialwise.config import V3_0_CONFIG
from dialwise.operators import queues
from dialwise.operators.scoring import with_factors, with_scores
from dialwise.plans.scoring import contact_scores

AS_OF = "2026-04-21 12:00:00"

# (phone rate, days idle, recent attempts), (client rate, days, recent) -> phone, client, final, grade
FORMULA_CASES = [
    ((0.50, 45, 1), (0.42, 45, 3), 0.64, 0.592, 62.56, "B"),
    ((0.03, 5, 7), (0.08, 2, 14), 0.078, 0.108, 8.7, "E"),
    ((0.0, 5, 1), (0.45, 5, 1), 0.26, 0.53, 34.1, "D"),
    ((0.40, 35, 1), (0.30, 10, 4), 0.58, 0.36, 51.4, "C"),
    ((0.05, 10, 3), (0.30, 10, 4), 0.21, 0.36, 25.5, "D"),
    ((0.30, 40, 0), (0.30, 65, 0), 0.52, 0.58, 53.8, "C"),
    ((0.30, 40, 0), (0.30, 5, 0), 0.52, 0.44, 49.6, "C"),
    ((0.0, 1, 6), (0.0, 1, 12), 0.06, 0.06, 6.0, "E"),
    ((1.0, 9, 1), (2 / 3, 9, 1), 0.86, 0.66, 80.0, "A"),
]


def _profile_frame(spark, rows):
    schema = (
        "phone_answer_rate double, phone_days_idle int, phone_recent_attempts bigint, "
        "client_answer_rate double, client_days_idle int, client_recent_attempts bigint"
    )
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("phone,client,p_score,c_score,final,grade", FORMULA_CASES)
def test_worked_examples(spark, phone, client, p_score, c_score, final, grade):
    df = with_scores(with_factors(_profile_frame(spark, [phone + client])))
    row = df.first()
    assert row["phone_score"] == pytest.approx(p_score, abs=1e-9)
    assert row["client_score"] == pytest.approx(c_score, abs=1e-9)
    assert row["final_score"] == pytest.approx(final, abs=1e-9)
    assert row["grade"] == grade


def test_phone_score_scenarios(spark):
    cases = [((0.5, 60, 0), 0.70), ((0.5, 13, 6), 0.36), ((0.3, 30, 3), 0.44), ((0.1, 60, 0), 0.46), ((0.0, 13, 6), 0.06), ((1.0, 60, 0), 1.0)]
    rows = [p + (0.0, 0, 0) for p, _ in cases]
    got = with_scores(with_factors(_profile_frame(spark, rows))).select("phone_score").collect()
    for (_, want), r in zip(cases, got):
        assert r[0] == pytest.approx(want, abs=1e-9)


def test_ladders_on_both_sides_of_every_step(spark):
    days = [13, 14, 29, 30, 59, 60]
    recency = [0.3, 0.5, 0.5, 0.7, 0.7, 1.0]
    phone_n = [1, 2, 3, 4, 5, 6]
    phone_fat = [0.0, 0.4, 0.4, 0.7, 0.7, 1.0]
    client_n = [3, 4, 7, 8, 11, 12]
    client_fat = [0.0, 0.4, 0.4, 0.7, 0.7, 1.0]
    rows = [(0.0, d, n, 0.0, d, c) for d, n, c in zip(days, phone_n, client_n)]
    got = with_factors(_profile_frame(spark, rows)).collect()
    for r, rec, pf, cf in zip(got, recency, phone_fat, client_fat):
        assert (r["phone_recency"], r["client_recency"], r["phone_fatigue"], r["client_fatigue"]) == (rec, rec, pf, cf)


def test_earlier_model_has_no_client_recency(spark):
    df = with_scores(with_factors(_profile_frame(spark, [(0.5, 45, 1, 0.4, 1, 4)]), V3_0_CONFIG), V3_0_CONFIG)
    assert df.first()["client_score"] == pytest.approx(0.7 * 0.4 + 0.3 * 0.6, abs=1e-12)


# Ten hand-made calls covering the edge cases: cutoff, window edge, NULLs,
# shared numbers, duplicate flag rows and a five-key tie.  Made up for the test.
CALLS = [
    (1, 1, "p1", "2025-12-31 23:59:59", True, 99, 3, 1, 1),
    (2, 1, "p1", "2026-01-01 00:00:00", True, 10, 3, 1, 1),
    (3, 1, "p1", "2026-02-20 23:59:00", True, 11, 2, 2, 1),
    (4, 1, "p2", "2026-03-22 11:59:59", False, 0, 3, 1, 1),
    (5, 1, "p2 ", "2026-03-22 12:00:00", True, None, None, 1, 2),
    (6, 2, "p1", "2026-01-10 09:00:00", False, None, None, None, None),
    (7, 3, "p3", "2026-04-20 23:59:00", None, None, None, 1, 1),
    (8, 3, "p4", "2026-04-20 08:00:00", False, None, None, 1, 1),
    (9, None, "p5", "2026-04-01 10:00:00", True, 5, 3, 1, 1),
    (10, 4, None, "2026-04-07 10:00:00", True, 30, 3, 1, 1),
]


@pytest.fixture(scope="module")
def hand_tables(spark):
    calls = spark.createDataFrame(
        [c[:3] + (dt.datetime.fromisoformat(c[3]),) + c[4:] for c in CALLS],
        "call_id bigint, client_id bigint, phone string, called_at timestamp_ntz, connected boolean, "
        "talk_seconds int, outcome_id bigint, campaign_id bigint, mailing_id bigint",
    )
    flags = spark.createDataFrame([(3, 2126), (3, 2126), (2, 999)], "outcome_id bigint, flag_id bigint")
    clients = spark.createDataFrame([(1, "C1"), (2, "C2"), (3, "C3"), (9, "C9")], "client_id bigint, client_code string")
    return calls, flags, clients


def test_hand_made_call_log(hand_tables):
    calls, flags, clients = hand_tables
    rows = {(r["client_id"], r["phone"]): r for r in contact_scores(calls, flags, clients, AS_OF).collect()}
    expected = {
        (1, "p1"): (2, 2, 1, 60, 0, 2, 10, 1.00, 0.79, 93.7, "A", 1),
        (1, "p2"): (2, 1, 0, 30, 1, 1, 0, 0.64, 0.79, 68.5, "B", 2),
        (2, "p1"): (1, 0, 0, 101, 0, 0, 0, 0.40, 0.40, 40.0, "C", 1),
        (3, "p3"): (1, 0, 0, 1, 1, 1, 0, 0.26, 0.26, 26.0, "D", 1),
        (3, "p4"): (1, 0, 0, 1, 1, 1, 0, 0.26, 0.26, 26.0, "D", 2),
        (4, None): (1, 1, 1, 14, 1, 1, 30, 0.90, 0.90, 90.0, "A", 1),
    }
    assert set(rows) == set(expected)
    for key, want in expected.items():
        r = rows[key]
        got = (
            r["phone_attempts"], r["phone_answered"], r["phone_right_party"], r["phone_days_idle"],
            r["phone_recent_attempts"], r["phone_campaigns"], r["phone_avg_talk_seconds"],
        )
        assert got == want[:7], key
        assert r["phone_score"] == pytest.approx(want[7], abs=1e-9)
        assert r["client_score"] == pytest.approx(want[8], abs=1e-9)
        assert r["final_score"] == pytest.approx(want[9], abs=1e-9)
        assert (r["grade"], r["phone_rank"]) == want[10:]
    assert rows[(4, None)]["client_code"] is None
    assert rows[(1, "p1")]["client_code"] == "C1"


def test_hand_made_queues(hand_tables):
    calls, flags, clients = hand_tables
    scores = contact_scores(calls, flags, clients, AS_OF)
    assert queues.best_phones(scores).count() == 4
    assert {r["client_id"] for r in queues.priority_queue(scores).collect()} == {1, 4}
    dom = queues.dominant_phones(scores).collect()
    assert [(r["client_id"], r["gap"]) for r in dom] == [(1, 0.36)]


def test_future_calls_are_invisible(hand_tables):
    calls, flags, clients = hand_tables
    clients_seen = {r["client_id"] for r in contact_scores(calls, flags, clients, "2026-04-10 12:00:00").collect()}
    assert 3 not in clients_seen


def test_laws_on_real_tables(spark, sf001):
    from dialwise.plans import jobs

    scores = jobs.contact_scores(spark, sf001).cache()
    assert scores.where("phone_attempts < phone_answered or phone_answered < phone_right_party").count() == 0
    assert scores.where("final_score < 6 - 1e-9 or final_score > 100 + 1e-9 or final_score is null").count() == 0
    per_client = scores.groupBy("client_id").agg(
        F.sum("is_best_phone").alias("best"), F.max("phone_rank").alias("top"),
        F.first("client_phones").alias("phones"), F.count_distinct("phone_rank").alias("ranks"),
        F.count_distinct("client_score").alias("client_scores"),
    )
    bad = per_client.where("best != 1 or top != phones or ranks != phones or client_scores != 1")
    assert bad.count() == 0
    scores.unpersist()


def test_result_ignores_partitioning(spark, sf001):
    from dialwise.plans.scoring import contact_scores as score
    from dialwise.sources.tables import Tables

    t = Tables(spark, sf001)
    a = score(t.calls(), t.outcome_flags(), t.clients(), AS_OF)
    b = score(t.calls().repartition(13).sortWithinPartitions(F.rand(3)), t.outcome_flags(), t.clients(), AS_OF)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
