"""How often past calls were answered at each recency and fatigue step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig
from dialwise.functions.columns import clock_micros
from dialwise.operators.scoring import client_fatigue, phone_fatigue, recency

DAY_MICROS = 86_400_000_000


def earlier_calls(calls: DataFrame, keys: Sequence[str], window_days: int) -> DataFrame:
    """Per call: whether it was answered, days since the key's latest earlier call, recent earlier calls.

    Calls without an earlier one are left out.  A call joins its key's running
    count when it is made and leaves it ``window_days`` later, so one growing sum
    gives the recent calls in a single pass, however many there are.  A key's
    calls are cut into periods of ``window_days``; each period starts with what the
    ones before it leave to it, so a busy key is spread over many tasks.
    """
    micros = clock_micros(F.col("called_at"))
    day = F.datediff(F.to_date("called_at"), F.lit("1970-01-01").cast("date"))
    timed = calls.select(
        *keys,
        F.floor(day / F.lit(window_days)).alias("period"),
        micros.alias("at"),
        F.coalesce("connected", F.lit(False)).alias("answered"),
    )
    joins = F.struct("period", "at", F.col("at").alias("call"), F.lit(1).alias("change"), "answered")
    leaves = F.struct(
        (F.col("period") + 1).alias("period"),
        (F.col("at") + F.lit(window_days * DAY_MICROS)).alias("at"),
        F.lit(None).cast("bigint").alias("call"),
        F.lit(-1).alias("change"),
        F.lit(None).cast("boolean").alias("answered"),
    )
    changes = timed.select(*keys, F.inline(F.array(joins, leaves)))
    periods = timed.groupBy(*keys, "period").agg(F.max("at").alias("call"), F.count(F.lit(1)).alias("change"))
    order = Window.partitionBy(*keys).orderBy("period")
    counted = F.when(F.lag("period").over(order) == F.col("period") - 1, F.lag("change").over(order))
    carried = periods.select(
        *keys,
        "period",
        (F.col("period") * F.lit(window_days * DAY_MICROS) - 1).alias("at"),
        F.max("call").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("call"),
        F.coalesce(counted, F.lit(0)).alias("change"),
        F.lit(None).cast("boolean").alias("answered"),
    ).where(F.col("call").isNotNull())
    before = Window.partitionBy(*keys, "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    judged = changes.unionByName(carried).withColumns(
        {"latest": F.max("call").over(before), "recent": F.sum("change").over(before)}
    )

    def day_of(at: str) -> Column:
        return F.floor(F.col(at) / F.lit(DAY_MICROS))

    return judged.where(F.col("answered").isNotNull() & F.col("latest").isNotNull()).select(
        "answered", (day_of("at") - day_of("latest")).alias("idle"), "recent"
    )


def factor_answer_rates(scoped: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """(factor, step, calls, answered, answer_rate): scoped calls by the step they were made at."""
    sides = {"phone": (["client_id", "phone"], phone_fatigue), "client": (["client_id"], client_fatigue)}
    parts = []
    for side, (keys, fatigue) in sides.items():
        steps = F.array(
            F.struct(F.lit(f"{side}_recency").alias("factor"), recency(F.col("idle"), cfg).alias("step")),
            F.struct(F.lit(f"{side}_fatigue").alias("factor"), fatigue(F.col("recent"), cfg).alias("step")),
        )
        judged = earlier_calls(scoped, keys, cfg.window_days)
        parts.append(judged.select("answered", F.explode(steps).alias("s")))
    return (
        parts[0]
        .unionByName(parts[1])
        .groupBy("s.factor", "s.step")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if("answered").alias("answered"))
        .withColumn("answer_rate", F.col("answered") / F.col("calls"))
    )
