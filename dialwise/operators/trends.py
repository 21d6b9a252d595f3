"""How answering develops over time: campaigns that wear out, and the wait for the next answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialwise.functions.columns import midnights_between, ntz

# A steady campaign exceeds this strength by chance in about 5% of cases.
DROP_STRENGTH = 1.224


def campaign_answer_drops(scoped: DataFrame, least_strength: float = DROP_STRENGTH) -> DataFrame:
    """Per campaign, the day after which its answer rate fell, and how strong the sign of a fall is.

    Calls are first counted per campaign and day, so the running sums see one
    row per day however many calls a campaign makes.  The answers above the campaign's
    own rate are compared as whole numbers, so ties stay ties.
    """
    connected = F.coalesce(F.col("connected"), F.lit(False))
    days = (
        scoped.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", F.to_date("called_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(connected).alias("k"))
    )
    campaign = Window.partitionBy("campaign_id")
    so_far = campaign.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    summed = days.select(
        "campaign_id",
        "day",
        F.sum("n").over(so_far).alias("n_before"),
        F.sum("k").over(so_far).alias("k_before"),
        F.sum("n").over(campaign).alias("calls"),
        F.sum("k").over(campaign).alias("answers"),
    )

    def product(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")

    excess = product("calls", "k_before") - product("answers", "n_before")
    # The last day has all calls before it; of equal days the earliest counts.
    open_days = summed.where((F.col("n_before") < F.col("calls")) & F.col("answers").between(1, F.col("calls") - 1))
    order = F.struct(excess.alias("excess"), (-F.unix_date("day")).alias("earliest"))
    best = open_days.groupBy("campaign_id", "calls", "answers").agg(
        F.max(order).alias("top"), *[F.max_by(c, order).alias(c) for c in ("day", "n_before", "k_before")]
    )
    calls, answers = F.col("calls").cast("double"), F.col("answers").cast("double")
    strength = F.col("top.excess").cast("double") / calls / F.sqrt(answers * (calls - answers) / calls)
    return best.withColumn("strength", strength).select(
        "campaign_id",
        "calls",
        F.col("day").alias("last_good_day"),
        (F.col("k_before") / F.col("n_before")).alias("rate_before"),
        ((F.col("answers") - F.col("k_before")) / (F.col("calls") - F.col("n_before"))).alias("rate_after"),
        "strength",
        (F.col("strength") > least_strength).alias("is_drop"),
    )


def answer_spells(labelled: DataFrame, as_of) -> DataFrame:
    """(first_kind, days, answered): one row per answered instant of a pair, up to its next one or ``as_of``.

    A pair's answers are put in order month by month, so a number that answers
    very often does not sit in one task; only each month's first and last answer meet
    those of the pair's other months.
    """
    answers = (
        labelled.where(F.coalesce(F.col("connected"), F.lit(False)))
        .groupBy("client_id", "phone", "called_at")
        .agg(F.max("is_right_party").alias("right_party"))
        .withColumn("month", F.trunc("called_at", "month"))
    )
    pair = ["client_id", "phone"]
    within = Window.partitionBy(*pair, "month").orderBy("called_at")
    inner = answers.withColumn("next_at", F.lead("called_at").over(within)).where(F.col("next_at").isNotNull())
    months = answers.groupBy(*pair, "month").agg(
        F.min("called_at").alias("first_at"), F.max(F.struct("called_at", "right_party")).alias("last")
    )
    across = Window.partitionBy(*pair).orderBy("month")
    outer = months.select("last.called_at", "last.right_party", F.lead("first_at").over(across).alias("next_at"))
    spells = inner.select("called_at", "right_party", "next_at").unionByName(outer)
    return spells.select(
        F.when(F.col("right_party"), "right_party").otherwise("third_party").alias("first_kind"),
        midnights_between(F.coalesce("next_at", ntz(as_of)), F.col("called_at")).cast("int").alias("days"),
        F.col("next_at").isNotNull().alias("answered"),
    )


def time_to_next_answer(labelled: DataFrame, as_of) -> DataFrame:
    """Share of answered numbers that still wait for their next answer after each number of days.

    Numbers that have not answered again by ``as_of`` count as waiting for as
    long as they were seen (Kaplan-Meier).
    """
    lengths = answer_spells(labelled, as_of).groupBy("first_kind", "days").agg(
        F.count(F.lit(1)).alias("spells"), F.count_if("answered").alias("answered_again")
    )
    # One row per kind and number of days: a few hundred rows for each year of history.
    by_days = Window.partitionBy("first_kind").orderBy("days")
    at_risk = F.sum("spells").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    still = F.lit(1.0) - F.col("answered_again") / F.col("at_risk")
    waiting = F.product(still).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return lengths.withColumn("at_risk", at_risk).select(
        "first_kind", "days", "at_risk", "answered_again", waiting.alias("share_waiting")
    )


CAMPAIGN_ANSWER_DROPS_SQL = """
WITH s AS (
  SELECT campaign_id, called_at::DATE AS day, coalesce(connected, false) AS c FROM call_attempts
  WHERE client_id IS NOT NULL AND campaign_id IS NOT NULL
    AND called_at BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-04-21 12:00:00'
),
t AS (SELECT campaign_id, count(*) AS n, count(*) FILTER (WHERE c) AS k, max(day) AS last_day FROM s GROUP BY ALL),
d AS (
  SELECT t.campaign_id, t.n, t.k, x.day,
    (SELECT count(*) FROM s WHERE s.campaign_id = t.campaign_id AND s.day <= x.day) AS nd,
    (SELECT count(*) FROM s WHERE s.campaign_id = t.campaign_id AND s.day <= x.day AND c) AS kd
  FROM t JOIN (SELECT DISTINCT campaign_id, day FROM s) x USING (campaign_id) WHERE x.day < t.last_day AND k > 0 AND k < n
),
b AS (SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY n * kd - k * nd DESC, day) AS place FROM d)
SELECT campaign_id, n AS calls, day AS last_good_day, kd / nd AS rate_before, (k - kd) / (n - nd) AS rate_after,
  (kd - k / n * nd) / sqrt(n * (k / n) * (1 - k / n)) AS strength, strength > 1.224 AS is_drop
FROM b WHERE place = 1"""

TIME_TO_NEXT_ANSWER_SQL = """
WITH a AS (
  SELECT client_id, rtrim(phone, ' ') AS phone, called_at,
    bool_or(coalesce(outcome_id IN (SELECT outcome_id FROM outcome_flags WHERE flag_id = 2126 AND outcome_id IS NOT NULL), false)) AS rp
  FROM call_attempts WHERE client_id IS NOT NULL AND connected
    AND called_at BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-04-21 12:00:00'
  GROUP BY ALL
),
s AS (
  SELECT CASE WHEN rp THEN 'right_party' ELSE 'third_party' END AS first_kind, called_at,
    lead(called_at) OVER (PARTITION BY client_id, phone ORDER BY called_at) AS next_at FROM a
),
l AS (SELECT first_kind, date_diff('day', called_at::DATE, coalesce(next_at::DATE, DATE '2026-04-21')) AS days, next_at FROM s),
g AS (SELECT first_kind, days, count(*) AS n, count(next_at) AS again FROM l GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY first_kind ORDER BY days DESC) AS at_risk FROM g)
SELECT first_kind, days::INT AS days, at_risk::BIGINT AS at_risk, again AS answered_again,
  (SELECT product(1 - q.again / q.at_risk) FROM r q WHERE q.first_kind = r.first_kind AND q.days <= r.days) AS share_waiting
FROM r"""
