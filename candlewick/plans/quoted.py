"""Hourly crypto alerts, and the prices at which they could be traded.

An hour's bar is complete ten minutes after the hour, which leaves late trades
time to arrive; that is when its alerts go out.  All alerts therefore fall on
one grid of times.  Trades are first reduced to the last one that each point of
the grid came to know per venue, wherever they lie, so a hot coin's trades are
never brought together; what was known before is then carried forward over a
series that the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import rules
from candlewick.plans import crypto

#: From the start of an hour to the moment its alerts are sent.
SENT_AFTER = "INTERVAL 70 MINUTES"
GRID_OFFSET = "INTERVAL 10 MINUTES"
SERIES = ["exchange", "symbol"]


def hourly_alerts(trades: DataFrame, universe: DataFrame, currency: str = "USD") -> DataFrame:
    """Matches of the crypto rules on every complete hour of each watched coin and exchange.

    (exchange, symbol, ts, rule, sent_at, price); trades that arrive after an
    hour's alerts went out don't count.  Repeated deliveries change nothing.
    """
    hour = F.window("ts", "1 hour").start
    timely = trades.where((F.col("price") > 0) & (F.col("currency") == currency)).withColumn("hour", hour)
    timely = timely.where(F.col("received_at") <= F.col("hour") + F.expr(SENT_AFTER)).join(universe.select("symbol"), "symbol", "left_semi")
    bars = timely.groupBy(*SERIES, F.col("hour").alias("ts")).agg(F.max_by("price", F.struct("ts", "tick_id")).alias("close"))
    hits = rules.matches(crypto.flagged_bars(bars, SERIES), [*SERIES, "ts", "price"], rules.CRYPTO)
    return hits.select(*SERIES, "ts", "rule", (F.col("ts") + F.expr(SENT_AFTER)).alias("sent_at"), "price")


def first_sending(known: Column) -> Column:
    """The first time on the grid of alerts that is not before ``known``."""
    before = known - F.expr(GRID_OFFSET) - F.expr("INTERVAL 1 MICROSECOND")
    return F.date_trunc("hour", before) + F.expr(SENT_AFTER)


def prices_when_sent(alerts: DataFrame, trades: DataFrame, currency: str = "USD") -> DataFrame:
    """For each alert and venue, the last trade that was known when the alert went out.

    A venue is any exchange that had traded the coin by then, however long ago.
    """
    venue = ["symbol", "venue", "sent_at"]
    last = F.max(F.struct("ts", "tick_id", "price")).alias("trade")
    counted = trades.where((F.col("price") > 0) & (F.col("currency") == currency))
    heard = counted.groupBy("symbol", F.col("exchange").alias("venue"), first_sending(F.greatest("ts", "received_at")).alias("sent_at")).agg(last)
    # An alert asks every venue of its coin; several rules and exchanges share the question.
    asked = alerts.select("symbol", "sent_at").distinct().join(heard.select("symbol", "venue").distinct(), "symbol")
    both = asked.select(*venue, F.lit(True).alias("asked")).join(heard, venue, "full")
    so_far = Window.partitionBy("symbol", "venue").orderBy("sent_at").rowsBetween(Window.unboundedPreceding, 0)
    known = both.withColumn("trade", F.max("trade").over(so_far)).where("asked and trade is not null")
    answered = alerts.withColumnRenamed("price", "own_price").join(known, ["symbol", "sent_at"])
    age = (F.unix_micros("sent_at") - F.unix_micros("trade.ts")) / 1e6
    return answered.select(
        *SERIES, "ts", "rule", "venue", F.col("trade.price").alias("price"), F.col("trade.ts").alias("traded_at"),
        age.alias("age_seconds"), (F.col("trade.price") / F.col("own_price") - 1).alias("change"),
    )
