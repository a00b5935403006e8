"""The incremental equity screen: rules evaluated on each new bar as it arrives.

Bars stream in arrival order (fetched_at, then ts).  A version is accepted
when its symbol is listed, it passes validation, no version of its
(symbol, ts) arrived before, and its ts is later than every accepted ts of the
symbol; restatements and out-of-order late bars are ignored, because an alert
once sent cannot be taken back.

Spark keeps each symbol's running indicators as keyed state in the stream's
checkpoint, so a micro-batch reads its own bars and nothing older.  Offsets,
state and the sink's log advance together: a restart continues where the last
complete micro-batch ended, without loss or duplicates, and the result does not
depend on where the stream was cut.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from candlewick import schemas
from candlewick.functions import week_end
from candlewick.operators import rules
from candlewick.sources import equity
from candlewick.streaming.common import keyed_state, read_stream, run_available
from candlewick.streaming.series import Series

SIGNALS = "screen string, rule string, symbol string, ts timestamp"


class NewBarAlerts(StatefulProcessor):
    """Accepts a symbol's bar versions in order of arrival and tests the rules on each accepted bar."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("series", "arrivals string, series string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        arrivals, text = self.state.get() if self.state.exists() else ("[null, []]", None)
        last, refused = json.loads(arrivals)
        series = Series(rules.EQUITY, text)
        for r in sorted(rows, key=lambda r: (r.fetched_at, r.ts)):
            # Days up to the last accepted one are closed; of later ones, only refused first versions need remembering.
            if (last is not None and r.micros <= last) or r.micros in refused:
                continue
            if r.rejected:
                refused.append(r.micros)
                continue
            last, refused = r.micros, [ts for ts in refused if ts > r.micros]
            for rule in series.push(r.price, r.week):
                yield Row(screen=rules.EQUITY.screen, rule=rule, symbol=key[0], ts=r.ts)
        self.state.update((json.dumps([last, refused]), series.dump()))

    def close(self) -> None:
        pass


def stream_incremental_screen(
    spark: SparkSession, source: str, universe: DataFrame, signals_path: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Run the incremental screen over the bar stream at ``source``; matches are appended to ``signals_path``."""
    stream = read_stream(spark, source, schemas.EQUITY_BARS, files_per_batch)
    listed = stream.join(universe.select("symbol").distinct(), "symbol", "left_semi")
    week = F.floor(F.datediff(week_end("ts"), F.lit("1970-01-04").cast("date")) / 7).cast("long")
    versions = equity.validate(equity.clean_values(listed)).select(
        "symbol", "ts", "fetched_at", F.unix_micros("ts").alias("micros"), F.col("adj_close").alias("price"),
        week.alias("week"), F.col("reason").isNotNull().alias("rejected"),
    )
    signals = versions.groupBy("symbol").transformWithState(NewBarAlerts(), SIGNALS, "Append", "None")
    with keyed_state(spark):
        run_available(signals.writeStream.outputMode("append").format("parquet").option("path", signals_path), checkpoint, "incremental_screen")


def read_signals(spark: SparkSession, signals_path: str) -> DataFrame:
    """Every signal appended so far."""
    return spark.read.schema(SIGNALS).parquet(signals_path)
