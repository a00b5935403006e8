"""The daily screens: rules on each watched symbol's latest bar, published.

A screen run for a day ``as_of`` cuts the history at that day before any
indicator is computed, judges each watchlist symbol on its own latest bar
(however old), and yields a long signal table, the alert digest and the
symbols it could not judge.  Backfills replay many days in one pass: the
indicators are causal, so a bar's flags are the same for every later day
on which it is still the symbol's latest bar.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import rules
from candlewick.plans import alerts, crypto
from candlewick.plans import equity as eqp
from candlewick.sources import pairs as pair_source


@dataclass
class ScreenRun:
    """The outputs of one screen run: signals, digest, rejects, the universe used and the day."""

    signals: DataFrame
    digest: DataFrame
    rejected: DataFrame
    universe: DataFrame
    as_of: dt.date


def latest_date(df: DataFrame, column: str = "ts") -> dt.date | None:
    """Greatest date of a timestamp column (one scalar to the driver)."""
    return df.select(F.max(F.to_date(column)).alias("d")).first()["d"]


def as_date(value) -> dt.date | None:
    """A date from a date, a datetime or an ISO string; None, the latest date of an empty table, stays."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def _rejected(universe: DataFrame, history: DataFrame, screen: str, as_of, min_bars: int = rules.MIN_BARS) -> DataFrame:
    counts = history.groupBy("symbol").agg(F.count("*").alias("n_bars"))
    joined = universe.join(counts, "symbol", "left").withColumn("n_bars", F.coalesce("n_bars", F.lit(0)).cast("long"))
    return joined.where(F.col("n_bars") < min_bars).select(
        F.lit(screen).alias("screen"),
        F.lit(as_of).cast("date").alias("as_of"),
        "symbol",
        F.when(F.col("n_bars") == 0, F.lit("no_data")).otherwise(F.lit("short_history")).alias("reason"),
        "n_bars",
    )


def _signals_at_latest(flagged: DataFrame, preset: rules.Preset, as_of) -> DataFrame:
    latest = eqp.latest_rows(flagged)
    return rules.matches(latest, ["symbol", "ts"], preset).select(
        F.lit(preset.screen).alias("screen"), F.lit(as_of).cast("date").alias("as_of"), "rule", "symbol", "ts"
    )


def equity_screen(bars: DataFrame, universe: DataFrame, as_of, start: str = eqp.HISTORY_START) -> ScreenRun:
    """Five equity rules on each watchlist symbol's latest bar up to ``as_of``.

    ``bars`` are clean bars; ``universe`` is (symbol, position).  Only listed
    symbols are computed (a semi-join before the windows).
    """
    as_of = as_date(as_of)
    hist = eqp.history(bars, as_of, start).join(universe.select("symbol"), "symbol", "left_semi")
    flagged = eqp.flagged_bars(hist, rules.EQUITY)
    signals = _signals_at_latest(flagged, rules.EQUITY, as_of)
    digest = alerts.digests(signals, universe, rules.EQUITY, ["as_of"])
    rejected = _rejected(universe, hist, "equity", as_of)
    return ScreenRun(signals, digest, rejected, universe, as_of)


def crypto_history(crypto_bars: DataFrame, universe: DataFrame, as_of, cap: int = crypto.HISTORY_CAP) -> DataFrame:
    """Each watched coin's USD index bars, capped to the latest ``cap`` on or before as_of."""
    market = crypto.index_market(crypto_bars).join(universe.select("symbol"), "symbol", "left_semi")
    return pair_source.last_n_bars(market, ["symbol"], cap, as_of)


def crypto_screen(
    crypto_bars: DataFrame, universe: DataFrame, as_of, quarantine: DataFrame | None = None, cap: int = crypto.HISTORY_CAP
) -> ScreenRun:
    """Four crypto rules on each watched coin's latest USD index bar, on a capped history."""
    as_of = as_date(as_of)
    hist = crypto_history(crypto_bars, universe, as_of, cap)
    flagged = crypto.flagged_bars(hist)
    signals = _signals_at_latest(flagged, rules.CRYPTO, as_of)
    digest = alerts.digests(signals, universe, rules.CRYPTO, ["as_of"])
    rejected = _rejected(universe, hist, "crypto", as_of)
    if quarantine is not None:
        bad = (
            crypto.index_market(quarantine)
            .groupBy("symbol")
            .agg(F.count("*").alias("n_bad_payloads"))
        )
        rejected = rejected.join(bad, "symbol", "left").withColumn(
            "n_bad_payloads", F.coalesce("n_bad_payloads", F.lit(0)).cast("long")
        )
    return ScreenRun(signals, digest, rejected, universe, as_of)


def exchange_screen(
    crypto_bars: DataFrame, universe: DataFrame, as_of, exchange: str | None = None, currency: str = "USD",
    cap: int = crypto.HISTORY_CAP,
) -> DataFrame:
    """The crypto rules on each watched coin's own bars at one exchange, or at every named one.

    Prices can differ between exchanges; a coin that an exchange doesn't list
    gives no rows there, and the cross-exchange index never stands in for it.
    """
    chosen = F.col("exchange").isNotNull() if exchange is None else F.col("exchange") == exchange
    market = crypto_bars.where((F.col("currency") == currency) & chosen)
    keys = ["exchange", "symbol"]
    listed = market.join(universe.select("symbol"), "symbol", "left_semi")
    flagged = crypto.flagged_bars(pair_source.last_n_bars(listed, keys, cap, as_of), keys)
    return rules.matches(eqp.latest_rows(flagged, keys), [*keys, "ts"], rules.CRYPTO).select(
        F.lit(as_of).cast("date").alias("as_of"), "exchange", "rule", "symbol", "ts"
    )


#: Days up to which a calendar is sent to every task (about three centuries).
BROADCAST_DAYS = 100_000


def trading_days(bars: DataFrame, date_from: dt.date | None, date_to: dt.date | None) -> DataFrame:
    """Distinct days (as_of) in range on which any series has a bar; none without a range."""
    if date_from is None or date_to is None:
        return bars.where(F.lit(False)).select(F.to_date("ts").alias("as_of"))
    days = bars.where(eqp.day_range(date_from, date_to)).select(F.to_date("ts").alias("as_of")).distinct()
    return F.broadcast(days) if (date_to - date_from).days < BROADCAST_DAYS else days


def spread_over_days(
    flag_rows: DataFrame, calendar: DataFrame, date_from: dt.date | None, date_to: dt.date | None,
    shown: F.Column | None = None, until: F.Column | None = None,
) -> DataFrame:
    """Each row once for every calendar day from ``shown`` to before ``until``.

    By default, a bar's rows hold from its date until the symbol's next bar.
    """
    start, end = (F.lit(day).cast("date") for day in (date_from, date_to))
    first = F.greatest(F.to_date("ts") if shown is None else shown, start)
    last = F.least(F.date_sub(F.to_date("_next_ts") if until is None else until, 1), end)
    days = F.when(first <= last, F.sequence(first, last))
    spread = flag_rows.withColumn("as_of", F.explode(days))
    return spread.join(calendar, "as_of", "left_semi")


def equity_backfill(
    bars: DataFrame, universe: DataFrame, date_from, date_to, start: str = eqp.HISTORY_START
) -> DataFrame:
    """The equity screen of every trading day in [date_from, date_to], no look-ahead."""
    date_from, date_to = as_date(date_from), as_date(date_to)
    hist = eqp.history(bars, date_to, start)
    calendar = trading_days(hist, date_from, date_to)
    listed = hist.join(universe.select("symbol"), "symbol", "left_semi")
    flagged = eqp.flagged_bars(listed, rules.EQUITY)
    flagged = flagged.withColumn("_next_ts", F.lead("ts").over(Window.partitionBy("symbol").orderBy("ts")))
    rows = rules.matches(flagged, ["symbol", "ts", "_next_ts"], rules.EQUITY)
    spread = spread_over_days(rows, calendar, date_from, date_to)
    return spread.select(F.lit("equity").alias("screen"), "as_of", "rule", "symbol", "ts")


def crypto_backfill(
    crypto_bars: DataFrame, universe: DataFrame, date_from, date_to, cap: int = crypto.HISTORY_CAP
) -> DataFrame:
    """The crypto screen of every day in range, each day on its own capped history."""
    date_from, date_to = as_date(date_from), as_date(date_to)
    usd = crypto.index_market(crypto_bars).where(eqp.day_range(end=date_to))
    calendar = trading_days(usd, date_from, date_to)
    listed = usd.join(universe.select("symbol"), "symbol", "left_semi")
    flagged = crypto.capped_flags(listed, ["symbol"], cap)
    flagged = flagged.withColumn("_next_ts", F.lead("ts").over(Window.partitionBy("symbol").orderBy("ts")))
    rows = rules.matches(flagged, ["symbol", "ts", "_next_ts"], rules.CRYPTO)
    spread = spread_over_days(rows, calendar, date_from, date_to)
    return spread.select(F.lit("crypto").alias("screen"), "as_of", "rule", "symbol", "ts")


def hourly_crypto_screen(hour_bars: DataFrame, universe: DataFrame, as_of, cap: int = crypto.HISTORY_CAP) -> DataFrame:
    """The crypto rules on hourly bars (one market per coin), each coin's latest bar up to as_of."""
    listed = hour_bars.join(universe.select("symbol"), "symbol", "left_semi").where(F.col("ts") <= F.lit(as_of))
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    capped = listed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap).drop("_rn")
    flagged = crypto.flagged_bars(capped)
    latest = eqp.latest_rows(flagged)
    return rules.matches(latest, ["symbol", "ts"], rules.CRYPTO).select(
        F.lit("crypto_hourly").alias("screen"),
        F.to_date(F.lit(as_of)).alias("as_of"),
        "rule",
        "symbol",
        "ts",
    )


def screen_board(bars: DataFrame, universe: DataFrame, as_of, start: str = eqp.HISTORY_START) -> DataFrame:
    """Each listed symbol's latest bar up to as_of with every equity rule's flag and the values behind it.

    The screen publishes only matches; the board shows why a symbol did or did
    not alert: its price, EMAs, RSI, weekly K and D, bar count and each flag.
    """
    as_of = as_date(as_of)
    hist = eqp.history(bars, as_of, start).join(universe.select("symbol"), "symbol", "left_semi")
    latest = eqp.latest_rows(eqp.flagged_bars(hist, rules.EQUITY))
    return latest.join(universe, "symbol").select(
        F.lit(as_of).cast("date").alias("as_of"),
        "symbol",
        "position",
        "ts",
        "bar_no",
        "price",
        "ema_50",
        "ema_200",
        "rsi",
        F.col("week_k").alias("weekly_k"),
        F.col("week_d").alias("weekly_d"),
        *map(rules.flag, rules.EQUITY.rules),
    )
