"""A folded changelog reads like one that was never folded."""

from pyspark.sql import functions as F

from dialwise.sources.schemas import CALLS_SCHEMA
from dialwise.streaming.calls import call_stream, first_full_window, judge_fatigue, read_pair_totals, start_pair_totals
from dialwise.streaming.changelog import earlier_rows, latest_by_key, read_log, write_epoch


def test_folding_keeps_the_newest_rows(spark, tmp_path):
    plain, folded = str(tmp_path / "plain"), str(tmp_path / "folded")
    for epoch in range(5):
        rows = spark.range(epoch, epoch + 4).select(F.when(F.col("id") != 3, F.col("id")).alias("k"), F.lit(epoch).alias("v"))
        for _ in range(1 + epoch % 2):
            write_epoch(rows, epoch, plain)
            write_epoch(rows, epoch, folded, ["k"], fold_every=2)
    newest = [sorted(map(str, latest_by_key(read_log(spark, p), ["k"]).select("k", "v").collect())) for p in (plain, folded)]
    assert newest[0] == newest[1] and len(newest[0]) == 8
    assert read_log(spark, folded).count() < read_log(spark, plain).count()


def test_first_full_window():
    import numpy as np

    assert first_full_window(np.array([1, 2, 11, 12, 12]), threshold=3, span=10) == (11, 3)
    assert first_full_window(np.array([1, 5, 16, 27]), threshold=3, span=10) is None
    assert first_full_window(np.array([], np.int64), threshold=1, span=10) is None


def test_a_replayed_batch_starts_from_the_rows_before_it(spark, tmp_path):
    path = str(tmp_path / "log")
    part = spark.createDataFrame([(1, None), (2, "a")], "k long, p string")
    assert earlier_rows(part, 0, path, ["k", "p"]) is None
    for epoch in range(5):
        for _ in range(2):
            earlier = earlier_rows(part, epoch, path, ["k", "p"])
            if epoch:
                assert sorted(r["v"] for r in earlier.collect()) == [epoch - 1] * 2
            rows = part.union(spark.createDataFrame([(3, "b")], part.schema)).withColumn("v", F.lit(epoch))
            write_epoch(rows, epoch, path, ["k", "p"], fold_every=2)


def test_fatigue_is_judged_for_all_pairs_at_once(spark):
    # Made-up attempts: the first pair is full at its third one, the second never.
    day = 86_400_000_000
    pairs = [(1, "5550100", [9 * day, 0, day, 2 * day]), (2, None, [0, 40 * day, 80 * day])]
    judged = judge_fatigue(spark.createDataFrame(pairs, "client_id long, phone string, times array<bigint>"), threshold=3)
    rows = {r.client_id: (sorted(r.times), r.alert_micros, r.attempts_in_window) for r in judged.collect()}
    assert rows == {1: ([0, day, 2 * day], 2 * day, 3), 2: ([0, 40 * day, 80 * day], None, None)}


def test_totals_are_kept_in_the_changelog_alone(spark, tmp_path):
    # Made-up calls: every file has two calls of one pair and one of a pair of its own.
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for i in range(3):
        calls = [(10 * i + j, client, "5550100 ", None, True, 5, None, None, None) for j, client in enumerate((1, 1, 2 + i))]
        spark.createDataFrame(calls, CALLS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_pair_totals(call_stream(spark, landing), out, checkpoint).awaitTermination()
    totals = {r.client_id: (r.phone, r.attempts, r.talk_seconds_total) for r in read_pair_totals(spark, out).collect()}
    assert totals == {1: ("5550100", 6, 30)} | {2 + i: ("5550100", 1, 5) for i in range(3)}
    assert not (tmp_path / "checkpoint" / "state").exists()
