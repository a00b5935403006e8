"""Hourly crypto alerts around the clock.

An hour's bar is complete once the feed has passed the time until which late
trades still count.  Spark's watermark on the time of receipt tells how far the
feed has come, and a timer per open hour tests the bar at that moment, once.

Tasks first reduce what they read to the last trade per series and hour, so a
hot coin sends a few rows to its state, however much it trades.  The state of a
series is its running indicators and the last trades of its open hours.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from candlewick import schemas
from candlewick.operators import rules
from candlewick.plans.quoted import SENT_AFTER, SERIES
from candlewick.streaming.common import keyed_state, read_stream, run_available
from candlewick.streaming.series import Series

#: How far files of the feed may be out of order.
DISORDER = "1 minute"
LAST_TRADES = "exchange string, symbol string, hour long, deadline long, traded long, tick_id long, price double, received_at timestamp"
FOUND = "exchange string, symbol string, hour long, rule string, price double"
ALERTS = "exchange string, symbol string, ts timestamp, rule string, sent_at timestamp, price double"


def last_trades(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The last trade of each series and hour, with the time up to which the batch was received."""
    for trades in batches:
        last = trades.sort_values(["traded", "tick_id"]).drop_duplicates([*SERIES, "hour"], keep="last")
        yield last.assign(received_at=trades["received_at"].max())


class HourAlerts(StatefulProcessor):
    """Tests the rules on each hour of a series when no trade can change it any more."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("series", "open string, series string")

    def _load(self) -> tuple[dict[str, list], str | None]:
        """Open hours, each with its deadline and last trade, and the running indicators."""
        opened, series = self.state.get() if self.state.exists() else ("{}", None)
        return json.loads(opened), series

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        opened, series = self._load()
        for r in rows:
            if r.hour is None:
                continue
            hour, trade = str(r.hour), [r.deadline, r.traded, r.tick_id, r.price]
            if hour not in opened:
                self.handle.registerTimer(r.deadline)
            opened[hour] = max(opened.get(hour, trade), trade)
        self.state.update((json.dumps(opened), series))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        opened, state = self._load()
        series, now = Series(rules.CRYPTO, state), timerValues.getCurrentWatermarkInMs()
        for hour in sorted((h for h, trade in opened.items() if trade[0] <= now), key=int):
            price = opened.pop(hour)[-1]
            for rule in series.push(price):
                yield Row(exchange=key[0], symbol=key[1], hour=int(hour), rule=rule, price=price)
        self.state.update((json.dumps(opened), series.dump()))

    def close(self) -> None:
        pass


def pass_time(spark: SparkSession, clock: str, now: dt.datetime) -> None:
    """Tell the stream that all trades received before ``now`` are in the feed, so that quiet hours end too."""
    spark.createDataFrame([(now,)], "received_at timestamp").coalesce(1).write.mode("append").parquet(clock)


def stream_hourly_alerts(
    spark: SparkSession, source: str, clock: str, universe: DataFrame, alerts_path: str, checkpoint: str,
    currency: str = "USD", files_per_batch: int | None = None,
) -> None:
    """Append the alerts of all hours completed by the trades at ``source`` to ``alerts_path``.

    The trades come in order of receipt.  ``clock`` is the folder that
    :func:`pass_time` writes to.  Trades received after their hour's alerts
    were due don't count, and repeated deliveries change nothing.
    """
    hour = F.window("ts", "1 hour").start
    trades = read_stream(spark, source, schemas.TRADE_TICKS, files_per_batch).where((F.col("price") > 0) & (F.col("currency") == currency))
    timely = trades.withColumn("due", hour + F.expr(SENT_AFTER)).where("received_at <= due").join(universe.select("symbol").distinct(), "symbol", "left_semi")
    narrow = timely.select(
        *SERIES, F.unix_millis(hour).alias("hour"), F.unix_millis("due").alias("deadline"), F.unix_micros("ts").alias("traded"),
        "tick_id", "price", "received_at",
    )
    ticking = read_stream(spark, clock, "received_at timestamp")
    feed = narrow.mapInPandas(last_trades, LAST_TRADES).unionByName(ticking, allowMissingColumns=True).withWatermark("received_at", DISORDER)
    found = feed.groupBy(*SERIES).transformWithState(HourAlerts(), FOUND, "Append", "EventTime")
    ts = F.timestamp_millis("hour")
    sent = found.select(*SERIES, ts.alias("ts"), "rule", (ts + F.expr(SENT_AFTER)).alias("sent_at"), "price")
    with keyed_state(spark):
        run_available(sent.writeStream.outputMode("append").format("parquet").option("path", alerts_path), checkpoint, "hourly_alerts")


def sent_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Every alert sent so far."""
    return spark.read.schema(ALERTS).parquet(alerts_path)
