"""Whom to call at which hour, when every hour has a limited number of seats.

Hours are sold by auction: a client bids for the hour where its chance of an answer
exceeds the hour's price the most, and an hour's price is the lowest bid that still gets a
seat.  Each bid raises the price by a small step, so the plan misses the best total by at
most that step per client.  The prices are found on a bounded sample of clients with seats
in proportion; all clients then choose by those prices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialwise.operators.ranking import sorted_positions
from dialwise.operators.rates import smoothed_rate
from dialwise.sources.workspace import materialize

HOURS = tuple(range(9, 19))
# Clients whose bids set the prices (80 bytes each on Spark's driver).
AUCTION_CLIENTS = 50_000
STEPS = (0.02, 0.004, 0.0008, 0.0002)


def hourly_chances(scored: DataFrame, scoped: DataFrame, hours: Sequence[int] = HOURS, m: float = 10.0) -> DataFrame:
    """(client_id, chances): each scored client's chance of an answer at each of ``hours``.

    ``m`` further calls at the client's smoothed rate, adjusted for the hour, steady
    the rates of hours with few calls.
    """
    connected = F.coalesce(F.col("connected"), F.lit(False))
    calls = materialize(
        scoped.groupBy("client_id", F.hour("called_at").alias("hour")).agg(F.count(F.lit(1)).alias("n"), F.count_if(connected).alias("k")),
        "client_hours",
    )
    # At most 24 rows.
    by_hour = {r["hour"]: (r["n"], r["k"]) for r in calls.groupBy("hour").agg(F.sum("n").alias("n"), F.sum("k").alias("k")).collect()}
    total = [sum(x) for x in zip(*by_hour.values())] or [0, 0]
    prior = total[1] / total[0] if total[0] else 0.0
    n = F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("n")
    k = F.map_from_entries(F.collect_list(F.struct("hour", "k"))).alias("k")
    own = calls.where(F.col("hour").isin(list(hours))).groupBy("client_id").agg(n, k)
    clients = scored.groupBy("client_id").agg(F.max("client_attempts").alias("client_attempts"), F.max("client_answered").alias("client_answered"))
    rate = smoothed_rate("client_answered", "client_attempts", prior, m)

    def chance(hour: int) -> Column:
        calls_then, answers_then = by_hour.get(hour, (0, 0))
        factor = answers_then / calls_then / prior if calls_then and prior else 1.0
        expected = F.least(F.lit(1.0), rate * F.lit(factor))
        tried, answered = (F.coalesce(F.element_at(c, F.lit(hour)), F.lit(0)) for c in ("n", "k"))
        return F.try_divide(answered + F.lit(float(m)) * expected, tried + F.lit(float(m)))

    chances = F.array(*[F.coalesce(chance(h), F.lit(0.0)) for h in hours]).alias("chances")
    return clients.join(own, "client_id", "left").select("client_id", chances)


def auction_prices(chances: np.ndarray, seats: int) -> np.ndarray:
    """Price of each hour at which about ``seats`` clients want it, from (clients, hours) chances."""
    clients, hours = chances.shape
    prices = np.zeros(hours)
    for step in STEPS:
        # Prices of the coarser auction, lowered a little, start the finer one.
        prices = np.maximum(prices - 4 * step, 0)
        held, bids = np.full(clients, -1), np.zeros(clients)
        while True:
            free = np.flatnonzero(held < 0)
            gain = chances[free] - prices
            free, gain = free[gain.max(axis=1) > 0], gain[gain.max(axis=1) > 0]
            if not len(free):
                break
            wanted = gain.argmax(axis=1)
            best = gain[np.arange(len(free)), wanted]
            gain[np.arange(len(free)), wanted] = 0
            second = np.maximum(gain.max(axis=1), 0)
            held[free], bids[free] = wanted, prices[wanted] + best - second + step
            for hour in np.unique(wanted):
                mine = np.flatnonzero(held == hour)
                if len(mine) >= seats:
                    order = np.argsort(-bids[mine], kind="stable")
                    held[mine[order[seats:]]] = -1
                    prices[hour] = bids[mine[order[seats - 1]]]
    return prices


def assign_hours(chances: DataFrame, hours: Sequence[int] = HOURS, seats: int | None = None) -> DataFrame:
    """(client_id, call_hour, answer_chance) for every client that gets a seat.

    All clients choose the hour that exceeds its price the most.  An hour keeps those
    that gain most and sends the others on to hours with seats left.
    """
    clients = materialize(chances, "hourly_chances")
    count = clients.count()
    seats = math.ceil(count / 20) if seats is None else seats
    if not count or not seats:
        return clients.sparkSession.createDataFrame([], "client_id bigint, call_hour int, answer_chance double")
    sample = clients.orderBy(F.xxhash64("client_id"), "client_id").limit(AUCTION_CLIENTS).select("chances").toPandas()
    share = len(sample) / count
    prices = auction_prices(np.array(sample["chances"].tolist()), max(1, round(seats * share)))

    left = dict.fromkeys(range(len(hours)), seats)
    waiting, seated = clients, None
    while left:
        gains = F.array(*[F.struct((F.get("chances", F.lit(i)) - F.lit(float(prices[i]))).alias("gain"), F.lit(i).alias("hour")) for i in left])
        choice = waiting.withColumn("choice", F.array_max(gains)).select("client_id", "chances", "choice.gain", "choice.hour")
        placed = sorted_positions(choice, ["hour"], [F.col("gain").desc(), F.col("client_id")], "place")
        free = F.get(F.array(*[F.lit(left.get(i, 0)) for i in range(len(hours))]), F.col("hour"))
        placed = materialize(placed.withColumn("seated", F.col("place") <= free), "seat_round")
        taken = {r["hour"]: r["n"] for r in placed.where("seated").groupBy("hour").agg(F.count(F.lit(1)).alias("n")).collect()}
        got = placed.where("seated").select(
            "client_id",
            F.get(F.array(*[F.lit(h) for h in hours]), F.col("hour")).alias("call_hour"),
            F.get("chances", F.col("hour")).alias("answer_chance"),
        )
        seated = got if seated is None else seated.unionByName(got)
        waiting = placed.where(~F.col("seated")).select("client_id", "chances")
        left = {i: n - taken.get(i, 0) for i, n in left.items() if n > taken.get(i, 0)}
        if waiting.isEmpty():
            break
    return seated
