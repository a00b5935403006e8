"""Runnable jobs: each reads the stored inputs under ``root`` and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is a folder of Parquet
tables (``equity_bars.parquet``, ``watchlist_lines.parquet``, ...), plus
keyword parameters with defaults.  Jobs that publish tables write them under
the session's tables folder (see :mod:`candlewick.session`) and return a scan
of what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import indicators as ind
from candlewick.operators import rules
from candlewick.operators.resample import rebucket_days, weekly_bars
from candlewick.operators.resume import in_slices
from candlewick.plans import alerts, audits, crypto, quoted, repair, research, screens, vintages
from candlewick.plans import equity as eqp
from candlewick.session import input_path, run_folder, table_path
from candlewick.sources import equity, pairs, quotes, ticks, watchlist
from candlewick.sources.store import BarStore
from candlewick.sources.tables import read_input, replace_days, replace_partition, write_table
from candlewick.streaming.hourly import pass_time, sent_alerts, stream_hourly_alerts
from candlewick.streaming.loaders import stream_equity_bars, stream_pair_history
from candlewick.streaming.screen import read_signals, stream_incremental_screen
from candlewick.streaming.ticks import drain_open_bars, finished_bars, stream_latest_prices, stream_minute_bars


# ---------------------------------------------------------------- inputs

def raw_equity_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, input_path(root, "equity_bars"), schemas.EQUITY_BARS)


def watchlist_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, input_path(root, "watchlist_lines"), schemas.WATCHLIST_LINES)


def pair_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored history responses."""
    return read_input(spark, input_path(root, "pair_history"), schemas.PAIR_HISTORY)


def spot_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, input_path(root, "spot_quotes"), schemas.SPOT_QUOTES)


def trade_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, input_path(root, "trade_ticks"), schemas.TRADE_TICKS)


def clean_equity_bars(spark: SparkSession, root: str) -> DataFrame:
    return equity.clean_bars(raw_equity_bars(spark, root))


def equity_universe(spark: SparkSession, root: str, list_name: str = "equity") -> DataFrame:
    return watchlist.universe_from_lines(watchlist_lines(spark, root), list_name)


def crypto_bar_table(spark: SparkSession, root: str) -> DataFrame:
    return pairs.crypto_bars(pair_history(spark, root))


def _equity_as_of(spark: SparkSession, root: str, as_of):
    return screens.as_date(as_of) if as_of is not None else screens.latest_date(raw_equity_bars(spark, root))


def _crypto_as_of(crypto_bars: DataFrame, as_of):
    return screens.as_date(as_of) if as_of is not None else screens.latest_date(crypto_bars)


# ---------------------------------------------------------------- equity bars

def equity_bars_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean bar table (latest valid version per symbol and day); quarantine written beside it."""
    checked = equity.validate(equity.current_versions(raw_equity_bars(spark, root))).persist()
    bars = checked.where(F.col("reason").isNull()).drop("reason")
    quarantine = checked.where(F.col("reason").isNotNull())
    written = write_table(bars, table_path(spark, "equity_bars_clean"))
    write_table(quarantine, table_path(spark, "equity_bars_quarantine"))
    checked.unpersist()
    return written


def equity_bars_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return equity.quarantined_bars(raw_equity_bars(spark, root))


def equity_bars_merge(spark: SparkSession, root: str, cutoff="2025-01-01 00:00:00") -> DataFrame:
    """Build the stored table from rows fetched before ``cutoff``, then upsert the rest."""
    raw = raw_equity_bars(spark, root)
    cut = F.lit(cutoff).cast("timestamp")
    store = BarStore(spark, table_path(spark, "equity_bars_store"))
    store.replace_bars(*equity.split_current(raw.where(F.col("fetched_at") < cut)))
    batch = raw.where(F.col("fetched_at") >= cut)
    store.merge(batch)
    return store.bars()


# ---------------------------------------------------------------- indicators

def price_change(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_equity_bars(spark, root)
    return ind.price_change(bars, ["symbol"], "ts", "adj_close").select("symbol", "ts", "change")


def sma(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return ind.sma(clean_equity_bars(spark, root), ["symbol"], "ts", "adj_close", n).select("symbol", "ts", "sma")


def ema(spark: SparkSession, root: str, span: int = 200) -> DataFrame:
    return ind.ema(clean_equity_bars(spark, root), ["symbol"], "ts", "adj_close", span).select("symbol", "ts", "ema")


def ewm_mean(spark: SparkSession, root: str, n: int = 14, min_periods: int | None = None) -> DataFrame:
    bars = clean_equity_bars(spark, root)
    return ind.ewm_mean(bars, ["symbol"], "ts", "adj_close", n, min_periods).select("symbol", "ts", "ewm")


def rsi(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    return ind.rsi(clean_equity_bars(spark, root), ["symbol"], "ts", "adj_close", n).select("symbol", "ts", "rsi")


def rolling_min_max(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    bars = clean_equity_bars(spark, root)
    return ind.rolling_min_max(bars, ["symbol"], "ts", "adj_close", n).select("symbol", "ts", "low_n", "high_n")


def stochastic(spark: SparkSession, root: str, window: int = 14, k_window: int = 3, d_window: int = 3) -> DataFrame:
    bars = clean_equity_bars(spark, root)
    out = ind.stochastic(bars, ["symbol"], "ts", "adj_close", window, k_window, d_window)
    return out.select("symbol", "ts", "k", "d")


DAILY_COLUMNS = ["symbol", "ts", "price"] + [f"sma_{n}" for n in eqp.SPANS] + [f"ema_{n}" for n in eqp.SPANS] + ["rsi"]


def daily_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The daily indicator table over every symbol's whole history, written and returned."""
    table = eqp.daily_indicators(clean_equity_bars(spark, root)).select(*DAILY_COLUMNS)
    return write_table(table, table_path(spark, "daily_indicators"))


def indicator_repair(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """The stored indicator table of the bars fetched before ``cutoff``, repaired with those fetched since.

    ``cutoff`` defaults to the start of the latest bar's month.
    """
    raw = raw_equity_bars(spark, root)
    if cutoff is None:
        cutoff = raw.select(F.date_trunc("month", F.max("ts")).alias("m")).first()["m"]
    new = F.col("fetched_at") >= F.lit(cutoff).cast("timestamp")
    folder = run_folder(spark, "indicator_repair")
    bars, table = BarStore(spark, f"{folder}/bars"), repair.IndicatorStore(spark, f"{folder}/indicators")
    bars.replace_bars(*equity.split_current(raw.where(~new)))
    table.build(bars.bars())
    changes = repair.merge_changes(bars, raw.where(new))
    table.repair(changes, bars.bars())
    return repair.with_status(table.rows(), changes)


def minute_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages and RSI of every crypto market on one-minute bars, whose series outgrow a task."""
    bars = ticks.tick_bars(trade_ticks(spark, root), "1 minute").withColumn("price", F.col("close"))
    return in_slices(bars, crypto.MARKET, "bucket_start")


def crypto_daily_indicators(spark: SparkSession, root: str) -> DataFrame:
    table = crypto.market_indicators(crypto_bar_table(spark, root))
    return table.select(*crypto.MARKET, *DAILY_COLUMNS[1:])


def weekly_bars_job(spark: SparkSession, root: str) -> DataFrame:
    out = weekly_bars(clean_equity_bars(spark, root))
    return out.select("symbol", "week_end", "open", "high", "low", "close", "adj_close", "volume", "n_bars")


def weekly_stoch_rsi(spark: SparkSession, root: str) -> DataFrame:
    """Weekly RSI(14) and stochastic K/D per symbol and week, written and returned."""
    table = eqp.weekly_indicators(clean_equity_bars(spark, root)).select("symbol", "week_end", "adj_close", "rsi", "k", "d")
    return write_table(table, table_path(spark, "weekly_indicators"))


def weekly_stoch_rsi_oversold_weeks(spark: SparkSession, root: str) -> DataFrame:
    weeks = eqp.weekly_indicators(clean_equity_bars(spark, root))
    return weeks.where(rules.weekly_stoch_oversold("k", "d")).select("symbol", "week_end", "k", "d")


def weekly_rule_history(
    spark: SparkSession, root: str, threshold: float = 20.0, lo: float = 0.80, hi: float = 1.20
) -> DataFrame:
    """Every week whose closing K and D meet the weekly rule, for tuning its thresholds."""
    weeks = eqp.weekly_indicators(clean_equity_bars(spark, root))
    hits = weeks.where(rules.weekly_stoch_oversold("k", "d", threshold, lo, hi))
    return hits.select("symbol", "week_end", F.col("last_ts").alias("ts"), "rsi", "k", "d")


# ---------------------------------------------------------------- every-bar rules

def _equity_flags(spark: SparkSession, root: str) -> DataFrame:
    return eqp.flagged_bars(clean_equity_bars(spark, root), rules.EQUITY)


def _daily_rule_frame(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_equity_bars(spark, root)
    daily = eqp.daily_indicators(bars, sma_spans=(), ema_spans=(50, 200))
    return rules.with_bar_no(daily, ["symbol"])


def rsi_oversold_bars(spark: SparkSession, root: str, threshold: float = 30.0) -> DataFrame:
    df = _daily_rule_frame(spark, root)
    hit = (F.col("bar_no") >= rules.MIN_BARS) & rules.rsi_oversold(threshold)
    return df.where(hit).select("symbol", "ts", "rsi")


def ema_cross_up_bars(spark: SparkSession, root: str) -> DataFrame:
    df = _daily_rule_frame(spark, root)
    w = Window.partitionBy("symbol").orderBy("ts")
    hit = (F.col("bar_no") >= rules.MIN_BARS) & rules.ema_cross_up(w)
    return df.withColumn("_hit", hit).where("_hit").select("symbol", "ts")


def near_ema_bars(spark: SparkSession, root: str, span: int = 50, lo: float = 0.98, hi: float = 1.02) -> DataFrame:
    df = _daily_rule_frame(spark, root)
    r = F.try_divide(F.col(f"ema_{span}"), F.col("price"))
    hit = (F.col("bar_no") >= rules.MIN_BARS) & rules.near_ema(f"ema_{span}", lo, hi)
    return df.where(hit).select("symbol", "ts", r.alias("ratio"))


def support_forming_bars(spark: SparkSession, root: str, mode: str = "default") -> DataFrame:
    df = _daily_rule_frame(spark, root)
    w = Window.partitionBy("symbol").orderBy("ts")
    hit = (F.col("bar_no") >= rules.MIN_BARS) & rules.support_forming(w, mode)
    return df.withColumn("_hit", hit).where("_hit").select("symbol", "ts")


def ema_200_support_bars(spark: SparkSession, root: str) -> DataFrame:
    return _equity_flags(spark, root).where(rules.flag("EMA_200_vicinity")).select("symbol", "ts")


def rsi_recovery_bars(spark: SparkSession, root: str) -> DataFrame:
    df = _daily_rule_frame(spark, root)
    w = Window.partitionBy("symbol").orderBy("ts")
    hit = (F.col("bar_no") >= rules.MIN_BARS) & rules.rsi_recovery(w)
    return df.withColumn("_hit", hit).where("_hit").select("symbol", "ts", "rsi")


def crypto_index_bars(spark: SparkSession, root: str) -> DataFrame:
    return crypto.index_market(crypto_bar_table(spark, root))


def rule_signal_history(spark: SparkSession, root: str, screen: str = "equity") -> DataFrame:
    """Every rule match of a preset on every bar of history."""
    if screen == "equity":
        return eqp.rule_signal_history(clean_equity_bars(spark, root), rules.EQUITY)
    flagged = crypto.flagged_bars(crypto_index_bars(spark, root))
    return rules.matches(flagged, ["symbol", "ts"], rules.CRYPTO).select(
        F.lit("crypto").alias("screen"), "rule", "symbol", "ts"
    )


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that repeat bar after bar as one episode each: when it began, how long it stood, whether it still stands."""
    equity_runs = research.alert_episodes(_equity_flags(spark, root), rules.EQUITY)
    coins = crypto.flagged_bars(crypto_index_bars(spark, root))
    return equity_runs.unionByName(research.alert_episodes(coins, rules.CRYPTO))


def rule_signal_history_crypto(spark: SparkSession, root: str) -> DataFrame:
    return rule_signal_history(spark, root, "crypto")


# ---------------------------------------------------------------- series views

def latest_bars(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    bars = clean_equity_bars(spark, root)
    if as_of is not None:
        bars = bars.where(F.to_date("ts") <= F.lit(as_of).cast("date"))
    daily = eqp.daily_indicators(bars, sma_spans=(50, 200), ema_spans=(50, 200))
    return eqp.latest_rows(daily).select("symbol", "ts", "price", "sma_50", "sma_200", "ema_50", "ema_200", "rsi")


def last_n_bars(spark: SparkSession, root: str, n: int = 1000, as_of=None) -> DataFrame:
    capped = pairs.last_n_bars(crypto_bar_table(spark, root), crypto.MARKET, n, as_of)
    return capped.select(*crypto.MARKET, "ts", *pairs.BAR_VALUES)


def series_preview(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return audits.series_preview(clean_equity_bars(spark, root), k)


def universe_from_text(spark: SparkSession, root: str, list_name: str = "equity") -> DataFrame:
    return equity_universe(spark, root, list_name)


def universe_bars(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_equity_bars(spark, root)
    joined = bars.join(equity_universe(spark, root), "symbol")
    return joined.select("symbol", "position", "ts", "open", "high", "low", "close", "adj_close", "volume")


def daily_weekly_latest(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each symbol's latest daily indicators with the weekly values of the week holding that bar."""
    as_of = _equity_as_of(spark, root, as_of)
    hist = eqp.history(clean_equity_bars(spark, root), as_of)
    daily = eqp.daily_indicators(hist, sma_spans=(), ema_spans=(50, 200))
    latest = eqp.latest_rows(eqp.weekly_as_of_bar(daily))
    return latest.select(
        "symbol", "ts", "price", "ema_50", "ema_200", "rsi", "week_end", "weekly_rsi", F.col("week_k").alias("k"),
        F.col("week_d").alias("d"),
    )


# ---------------------------------------------------------------- screens

def _publish_screen(spark: SparkSession, run: screens.ScreenRun, preset: rules.Preset) -> dict:
    if run.as_of is None:  # no bar was ever loaded: there is no day to publish
        nothing = {"signals": run.signals, "digest": run.digest, "rejected": run.rejected}
        return {name: rows.where(F.lit(False)) for name, rows in nothing.items()}
    part = {"screen": preset.screen, "as_of": run.as_of}
    signals = replace_partition(run.signals, table_path(spark, "signals"), **part)
    digest = alerts.digests(signals, run.universe, preset, ["as_of"])
    digest = replace_partition(digest, table_path(spark, "digests"), **part)
    rejected = replace_partition(run.rejected, table_path(spark, f"rejected_{preset.screen}"), **part)
    return {
        "signals": signals.select("screen", "as_of", "rule", "symbol", "ts"),
        "digest": digest.select("screen", "as_of", "subject", "body"),
        "rejected": rejected,
    }


def run_equity_screen(spark: SparkSession, root: str, as_of=None) -> dict:
    as_of = _equity_as_of(spark, root, as_of)
    run = screens.equity_screen(clean_equity_bars(spark, root), equity_universe(spark, root), as_of)
    return _publish_screen(spark, run, rules.EQUITY)


def equity_screen(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The daily equity screen; signals, digest and rejects are published for the day."""
    return run_equity_screen(spark, root, as_of)["signals"]


def equity_alert_digest(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return run_equity_screen(spark, root, as_of)["digest"]


def equity_rejected_symbols(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    out = run_equity_screen(spark, root, as_of)["rejected"]
    return out.select("screen", "as_of", "symbol", "reason", "n_bars")


def screen_board(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every watchlist symbol's latest bar with each equity rule's flag and the values behind it."""
    as_of = _equity_as_of(spark, root, as_of)
    return screens.screen_board(clean_equity_bars(spark, root), equity_universe(spark, root), as_of)


def run_crypto_screen(spark: SparkSession, root: str, as_of=None) -> dict:
    parsed = pairs.parse_responses(pair_history(spark, root)).drop("payload").persist()
    bars = pairs.latest_fetch(pairs.parsed_bars(parsed)).persist()
    as_of = _crypto_as_of(bars, as_of)
    universe = equity_universe(spark, root, "crypto")
    run = screens.crypto_screen(bars, universe, as_of, quarantine=pairs.unusable(parsed))
    published = _publish_screen(spark, run, rules.CRYPTO)
    bars.unpersist()
    parsed.unpersist()
    return published


def crypto_exchange_screen(
    spark: SparkSession, root: str, exchange: str | None = None, currency: str = "USD", as_of=None
) -> DataFrame:
    """The daily crypto screen on the prices of one exchange, or of each, in place of the cross-exchange index."""
    bars = crypto_bar_table(spark, root)
    universe = equity_universe(spark, root, "crypto")
    return screens.exchange_screen(bars, universe, _crypto_as_of(bars, as_of), exchange, currency)


def crypto_screen(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return run_crypto_screen(spark, root, as_of)["signals"]


def crypto_alert_digest(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return run_crypto_screen(spark, root, as_of)["digest"]


def crypto_rejected_pairs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    out = run_crypto_screen(spark, root, as_of)["rejected"]
    return out.select("screen", "as_of", "symbol", "reason", "n_bars", "n_bad_payloads")


def signal_lists(spark: SparkSession, root: str, screen: str = "equity", as_of=None) -> DataFrame:
    run = run_equity_screen(spark, root, as_of) if screen == "equity" else run_crypto_screen(spark, root, as_of)
    preset = rules.PRESETS[screen]
    signals = run["signals"]
    day = signals.select("as_of").first()
    if as_of is None:
        as_of = day["as_of"] if day else (
            _equity_as_of(spark, root, None) if screen == "equity" else _crypto_as_of(crypto_bar_table(spark, root), None)
        )
    universe = equity_universe(spark, root, "equity" if screen == "equity" else "crypto")
    return alerts.signal_lists(signals, universe, preset, as_of)


def signal_lists_crypto(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return signal_lists(spark, root, "crypto", as_of)


def _equity_range(spark: SparkSession, root: str, date_from, date_to):
    """The given range, or all days that any fetched bar is dated."""
    if date_from is None or date_to is None:
        span = raw_equity_bars(spark, root).select(F.min("ts").alias("a"), F.max("ts").alias("b")).first()
        date_from = date_from or span["a"]
        date_to = date_to or span["b"]
    return screens.as_date(date_from), screens.as_date(date_to)


def screen_backfill(spark: SparkSession, root: str, date_from=None, date_to=None) -> DataFrame:
    """The equity screen replayed for every trading day of a range, written by screen and day.

    Days of the range that no longer match anything are emptied, so a replay
    on restated bars withdraws what an earlier one had published.
    """
    date_from, date_to = _equity_range(spark, root, date_from, date_to)
    bars = clean_equity_bars(spark, root).persist()
    out = screens.equity_backfill(bars, equity_universe(spark, root), date_from, date_to)
    written = replace_days(out, table_path(spark, "signals_backfill"), date_from, date_to, screen="equity")
    bars.unpersist()
    return written.select("screen", "as_of", "rule", "symbol", "ts")


def alert_audit(spark: SparkSession, root: str, date_from=None, date_to=None) -> DataFrame:
    """Which equity alerts the data known on each day gave, and which of them today's data supports."""
    date_from, date_to = _equity_range(spark, root, date_from, date_to)
    raw = raw_equity_bars(spark, root)
    return vintages.alert_audit(raw, equity.clean_bars(raw), equity_universe(spark, root), date_from, date_to)


def alert_digest_history(spark: SparkSession, root: str, date_from=None, date_to=None) -> DataFrame:
    signals = screen_backfill(spark, root, date_from, date_to)
    return alerts.digests(signals, equity_universe(spark, root), rules.EQUITY, ["as_of"])


def crypto_screen_backfill(spark: SparkSession, root: str, date_from=None, date_to=None) -> DataFrame:
    bars = crypto_bar_table(spark, root)
    if date_from is None or date_to is None:
        usd = crypto.index_market(bars)
        span = usd.select(F.min(F.to_date("ts")).alias("a"), F.max(F.to_date("ts")).alias("b")).first()
        date_from = date_from or span["a"]
        date_to = date_to or span["b"]
    return screens.crypto_backfill(bars, equity_universe(spark, root, "crypto"), date_from, date_to)


def hourly_crypto_screen(
    spark: SparkSession, root: str, exchange: str = "Kestrelex", currency: str = "USD", as_of=None
) -> DataFrame:
    trades = ticks.counted_trades(trade_ticks(spark, root)).where(
        (F.col("exchange") == exchange) & (F.col("currency") == currency)
    )
    hourly = ticks.bars_from_trades(trades, "1 hour").withColumnRenamed("bucket_start", "ts")
    universe = equity_universe(spark, root, "crypto")
    listed = hourly.join(universe.select("symbol"), "symbol", "left_semi")
    if as_of is None:
        as_of = listed.select(F.max("ts").alias("m")).first()["m"]
    out = screens.hourly_crypto_screen(listed, universe, as_of)
    return out


# ---------------------------------------------------------------- crypto sources

def crypto_bars_from_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Decoded daily crypto bars (latest fetch wins), written with the payload quarantine."""
    parsed = pairs.parse_responses(pair_history(spark, root)).drop("payload").persist()
    bars = write_table(pairs.latest_fetch(pairs.parsed_bars(parsed)), table_path(spark, "crypto_bars"))
    write_table(pairs.unusable(parsed), table_path(spark, "crypto_payload_quarantine"))
    parsed.unpersist()
    return bars


def crypto_payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return pairs.payload_quarantine(pair_history(spark, root))


def pair_bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    return pairs.bar_revisions(pair_history(spark, root))


def rebucket_bars(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    out = rebucket_days(crypto_bar_table(spark, root), crypto.MARKET, k)
    return out.select(*crypto.MARKET, "bucket_start", "open", "high", "low", "close", "volume_from", "volume_to", "n_bars")


def spot_quote_prices(spark: SparkSession, root: str) -> DataFrame:
    return quotes.spot_prices(spot_quotes(spark, root))


def spot_quote_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quotes.quote_quarantine(spot_quotes(spark, root))


def latest_spot_quotes(spark: SparkSession, root: str) -> DataFrame:
    return quotes.latest_quotes(quotes.spot_prices(spot_quotes(spark, root)))


def tick_bars(spark: SparkSession, root: str, width: str = "1 hour") -> DataFrame:
    return ticks.tick_bars(trade_ticks(spark, root), width)


def latest_tick_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Last counted trade per market; repeats are identical, so no deduplication is needed."""
    return ticks.latest_trades(trade_ticks(spark, root).where(F.col("price") > 0))


def late_tick_quarantine(spark: SparkSession, root: str) -> DataFrame:
    positive = trade_ticks(spark, root).where(F.col("price") > 0)
    return ticks.late_trades(positive).dropDuplicates(["tick_id"])


def history_fetch_plan(spark: SparkSession, root: str, days: int = 2000, limit: int = 1000) -> DataFrame:
    """The vendor requests that fill the holes in each market's stored daily history."""
    return pairs.fetch_plan(pair_history(spark, root), days, limit)


def alert_trade_prices(spark: SparkSession, root: str, currency: str = "USD") -> DataFrame:
    """The last known trade on every exchange at the moment each hourly crypto alert went out."""
    trades = trade_ticks(spark, root)
    alerts_sent = quoted.hourly_alerts(trades, equity_universe(spark, root, "crypto"), currency)
    return quoted.prices_when_sent(alerts_sent, trades, currency)


# ---------------------------------------------------------------- audits and research

def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.bar_quality_report(raw_equity_bars(spark, root))


def restated_bars(spark: SparkSession, root: str) -> DataFrame:
    return audits.restated_bars(raw_equity_bars(spark, root))


def stale_adjustments(spark: SparkSession, root: str, min_change: float = 0.001) -> DataFrame:
    """Symbols whose stored prices mix old and new split and dividend adjustments."""
    raw = raw_equity_bars(spark, root)
    return audits.stale_adjustments(raw, equity.clean_bars(raw), min_change)


def missing_bar_days(spark: SparkSession, root: str) -> DataFrame:
    return audits.missing_bar_days(raw_equity_bars(spark, root))


def stale_symbols(spark: SparkSession, root: str, as_of=None, max_age_days: int = 7) -> DataFrame:
    as_of = _equity_as_of(spark, root, as_of)
    out = audits.stale_symbols(clean_equity_bars(spark, root), equity_universe(spark, root), as_of, max_age_days)
    return out.select("symbol", "last_ts", "age_days")


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    daily = eqp.daily_indicators(clean_equity_bars(spark, root), sma_spans=(), ema_spans=(200,))
    return research.market_breadth(daily)


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    both = rule_signal_history(spark, root, "equity").unionByName(rule_signal_history(spark, root, "crypto"))
    return research.rule_hit_counts(both)


def daily_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return research.daily_return_quantiles(clean_equity_bars(spark, root))


def universe_rsi_quantiles(spark: SparkSession, root: str) -> DataFrame:
    daily = eqp.daily_indicators(clean_equity_bars(spark, root), sma_spans=(), ema_spans=())
    return research.universe_rsi_quantiles(daily)


def signal_forward_returns(spark: SparkSession, root: str) -> DataFrame:
    return research.signal_forward_returns(clean_equity_bars(spark, root))


def rule_threshold_sweep(spark: SparkSession, root: str, thresholds=research.THRESHOLDS) -> DataFrame:
    """How often each rule fires at a range of thresholds, and how prices moved afterwards."""
    return research.threshold_sweep(clean_equity_bars(spark, root), thresholds)


def alert_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """What buying on every equity alert is worth on each later day, per rule."""
    return research.alert_portfolio(clean_equity_bars(spark, root), equity_universe(spark, root))


def alert_edge(spark: SparkSession, root: str, horizons=research.EDGE_HORIZONS) -> DataFrame:
    """Later returns of alerted symbols against the whole watchlist's from the same day."""
    return research.alert_edge(clean_equity_bars(spark, root), equity_universe(spark, root), horizons)


# ---------------------------------------------------------------- streams

def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return work.rstrip("/") if work else run_folder(spark, name)


def equity_bars_stream_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the raw bars into the stored bar table with upserts; returns the valid bars.

    ``work`` holds the table and the stream checkpoint; rerunning with the same
    folder resumes after the last committed micro-batch.
    """
    folder = _work(spark, "equity_bars_stream", work)
    store = stream_equity_bars(spark, input_path(root, "equity_bars"), f"{folder}/bars", f"{folder}/checkpoint")
    return store.bars()


def stream_pair_history_decode(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream stored history responses into the crypto bar table with upserts."""
    folder = _work(spark, "pair_history_stream", work)
    store = stream_pair_history(
        spark, input_path(root, "pair_history"), f"{folder}/bars", f"{folder}/quarantine", f"{folder}/checkpoint"
    )
    return store.rows().drop("fetched_at")


def stream_tick_bars(spark: SparkSession, root: str, work: str | None = None, ended: bool = True) -> DataFrame:
    """One-minute bars from the trade stream, late trades diverted.

    ``ended`` says that no more trades will come, so that bars still open are
    final too.  Runs that a later one with the same ``work`` folder continues
    pass False and return only the bars that no trade can change any more.
    """
    folder = _work(spark, "tick_bars_stream", work)
    source = input_path(root, "trade_ticks")
    stream_minute_bars(spark, source, f"{folder}/bars", f"{folder}/late", f"{folder}/checkpoint")
    if not ended:
        return finished_bars(spark, f"{folder}/bars")
    return drain_open_bars(spark, trade_ticks(spark, root), f"{folder}/bars")


def stream_latest_quotes(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    folder = _work(spark, "latest_quotes_stream", work)
    stream_latest_prices(spark, input_path(root, "trade_ticks"), f"{folder}/latest", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/latest")


def incremental_screen(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The streaming equity screen; returns every signal appended so far."""
    folder = _work(spark, "incremental_screen", work)
    stream_incremental_screen(
        spark, input_path(root, "equity_bars"), equity_universe(spark, root), f"{folder}/signals", f"{folder}/checkpoint"
    )
    return read_signals(spark, f"{folder}/signals")


def live_crypto_alerts(spark: SparkSession, root: str, currency: str = "USD", work: str | None = None, ended: bool = True) -> DataFrame:
    """The crypto rules on every hour of the trade stream; returns every alert sent so far.

    ``ended`` says that no more trades will come, so that the last hours are
    complete too.  Runs that a later one with the same ``work`` folder
    continues pass False.
    """
    folder = _work(spark, "hourly_alerts", work)
    source, clock = input_path(root, "trade_ticks"), f"{folder}/clock"
    universe = equity_universe(spark, root, "crypto")

    def run() -> None:
        stream_hourly_alerts(spark, source, clock, universe, f"{folder}/alerts", f"{folder}/checkpoint", currency)

    pass_time(spark, clock, dt.datetime(1970, 1, 1))
    run()
    if ended:
        last = trade_ticks(spark, root).agg(F.max(F.greatest("ts", "received_at")).alias("t")).first()["t"]
        if last is not None:
            pass_time(spark, clock, last + dt.timedelta(hours=2))
            run()
    return sent_alerts(spark, f"{folder}/alerts")
