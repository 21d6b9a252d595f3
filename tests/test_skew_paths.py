"""Hot groups and whole-table orderings give the same numbers as plain windows."""

import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG
from dialwise.operators.ranking import global_positions, phone_order, rank_phones
from dialwise.plans import jobs
from dialwise.sources.schemas import CALLS_SCHEMA


def test_hot_clients_rank_like_a_window(spark, sf001):
    scored = jobs.scored_pairs(spark, sf001)
    hot_cfg = DEFAULT_CONFIG.replace(hot_group_rows=40)
    assert scored.where(F.col("client_phones") > 40).count() > 0
    split = rank_phones(scored, hot_cfg).select("client_id", "phone", "phone_rank")
    plain = scored.withColumn(
        "phone_rank", F.row_number().over(Window.partitionBy("client_id").orderBy(*phone_order()))
    ).select("client_id", "phone", "phone_rank")
    assert split.count() == plain.count()
    assert split.exceptAll(plain).count() == 0


def test_global_positions_match_row_number(spark, sf001):
    scored = jobs.scored_pairs(spark, sf001)
    order = [F.round("final_score", 9).desc(), F.col("client_id").asc(), F.col("phone").asc_nulls_first()]
    got = global_positions(scored.select("client_id", "phone", "final_score"), order, "pos")
    want = scored.select("client_id", "phone", "final_score").withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert got.select("client_id", "phone", "pos").exceptAll(want.select("client_id", "phone", "pos")).count() == 0
    assert got.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos")).first() == (1, scored.count(), scored.count())


def test_a_busy_client_is_judged_in_one_pass(spark, tmp_path):
    # Made-up calls of one client, one every 10 seconds for 40 days, every fourth answered.
    n = 345_600
    start = F.lit("2026-02-01 00:00:00").cast("timestamp_ntz")
    values = {
        "client_id": F.lit(1),
        "phone": F.lit("5550100"),
        "called_at": F.timestamp_add("SECOND", (F.col("id") * 10).cast("int"), start),
        "connected": F.col("id") % 4 == 0,
    }
    columns = [values.get(f.name, F.col("id")).cast(f.dataType).alias(f.name) for f in CALLS_SCHEMA]
    spark.range(n).select(columns).write.parquet(str(tmp_path / "call_attempts.parquet"))
    began = time.monotonic()
    rows = jobs.factor_answer_rates(spark, str(tmp_path)).collect()
    assert time.monotonic() - began < 60
    calls = {(r.factor, r.step): (r.calls, r.answered) for r in rows}
    # The first call has none before it; the five after it have fewer than six.
    assert sum(c for (factor, _), (c, _) in calls.items() if factor == "phone_fatigue") == n - 1
    assert calls["phone_fatigue", 1.0] == (n - 6, n // 4 - 2)
    assert calls["phone_recency", 0.3] == (n - 1, n // 4 - 1)
