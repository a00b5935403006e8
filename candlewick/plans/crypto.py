"""Crypto plans: indicators and rules on each market's daily close.

A market is (symbol, currency, exchange) with a NULL exchange (the vendor's
cross-exchange index) as a market of its own.  The screen judges each watched
coin's USD index market on a history capped to its latest bars, as the
vendor's ``limit`` does, so the EMA seed moves with the day being judged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import indicators as ind
from candlewick.operators import rules
from candlewick.operators.recurrence import Recurrence, linear_recurrences
from candlewick.plans import equity as eqp

MARKET = ["symbol", "currency", "exchange"]
HISTORY_CAP = 1000


def index_market(bars: DataFrame, currency: str = "USD") -> DataFrame:
    """Bars of each coin's index market (NULL exchange) in one quote currency."""
    return bars.where((F.col("currency") == currency) & F.col("exchange").isNull())


def market_indicators(bars: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Daily indicator table of every market: SMA/EMA 50..200 and RSI(14) on close."""
    return eqp.daily_indicators(bars, price="close", keys=keys)


def flagged_bars(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Every bar of an (uncapped) series with the crypto rule flags."""
    keys = list(keys)
    daily = eqp.daily_indicators(bars, price="close", keys=keys, sma_spans=(), ema_spans=(50, 200))
    return rules.rule_flags(rules.with_bar_no(daily, keys), keys, rules.CRYPTO)


def capped_flags(bars: DataFrame, keys: Sequence[str] = ("symbol",), cap: int = HISTORY_CAP) -> DataFrame:
    """Crypto rule flags at every bar t, each judged on its own latest ``cap`` bars.

    Equivalent to cutting the history at t, keeping the last ``cap`` bars and
    recomputing, but done once for all t: the EMA gap and RSI sums of the
    whole series are restarted at the window's first bar by subtracting the
    state at that bar, decayed by the log-coefficient sums in between.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("ts")
    back = Window.partitionBy(*keys).orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, 0)
    df = bars.select(*keys, "ts", F.col("close").alias("price"))
    pre = "_cx"
    df = ind.ema_inputs(df, keys, "ts", "price", pre)
    df = df.withColumn("_chg", F.col("price") - F.lag("price").over(w))
    df = df.withColumn("_m", F.count("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    b = 1.0 - 1.0 / eqp.RSI_N
    d = F.col("_chg")
    recs = [
        ind.ema_recurrence("price", 50, pre, "e50", log_decay="_L50"),
        ind.ema_recurrence("price", 200, pre, "e200", log_decay="_L200"),
        Recurrence(
            "rs", F.when(d.isNotNull(), F.lit(b)),
            {"_g": F.greatest(d, F.lit(0.0)), "_l": F.greatest(-d, F.lit(0.0))}, log_decay="_Lr",
        ),
    ]
    df = linear_recurrences(df, keys, "ts", recs)
    idx = F.col(f"{pre}_i")
    # The first bar with a price at or after each bar, found scanning backwards.
    seed = F.struct(idx.alias("i"), F.col("_L50").alias("l50"), F.col("_e50_gap").alias("g50"),
                    F.col("_L200").alias("l200"), F.col("_e200_gap").alias("g200"))
    df = df.withColumn("_next_priced", F.last(F.when(F.col("price").isNotNull(), seed), ignorenulls=True).over(back))
    df = df.withColumns(
        {
            "_seed": F.lag("_next_priced", cap - 1).over(w),
            "_first": F.first("_next_priced").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "_g0": F.lag("_g", cap - 1).over(w),
            "_l0": F.lag("_l", cap - 1).over(w),
            "_Lr0": F.lag("_Lr", cap - 1).over(w),
            "_m0": F.lag("_m", cap - 1).over(w),
        }
    )
    df = df.withColumn("_seed", F.coalesce("_seed", "_first"))

    def capped_ema(lag_n: int, span: str):
        lx = F.lag(f"{pre}_lx", lag_n).over(w) if lag_n else F.col(f"{pre}_lx")
        gap = F.lag(f"_e{span}_gap", lag_n).over(w) if lag_n else F.col(f"_e{span}_gap")
        cum = F.lag(f"_L{span}", lag_n).over(w) if lag_n else F.col(f"_L{span}")
        at = idx - lag_n
        restarted = gap - F.exp(cum - F.col(f"_seed.l{span}")) * F.col(f"_seed.g{span}")
        return F.when(F.col("_seed.i") <= at, lx - restarted)

    decay = F.coalesce(F.exp(F.col("_Lr") - F.col("_Lr0")), F.lit(0.0))
    g = F.col("_g") - decay * F.coalesce(F.col("_g0"), F.lit(0.0))
    loss = F.col("_l") - decay * F.coalesce(F.col("_l0"), F.lit(0.0))
    m = F.col("_m") - F.coalesce(F.col("_m0"), F.lit(0))
    moves = F.count(F.when(d != 0, True)).over(w.rowsBetween(2 - cap, 0))
    df = df.withColumns(
        {
            "ema_50": capped_ema(0, "50"),
            "ema_200": capped_ema(0, "200"),
            "_ema_200_4": capped_ema(4, "200"),
            "_price_4": F.lag("price", 4).over(w),
            # Without a move in the capped window the sums hold rounding noise only.
            "rsi": F.when(moves > 0, ind.rsi_from_sums(d, m, g, loss, eqp.RSI_N)),
            "bar_no": F.least(idx, F.lit(cap)),
        }
    )
    lo50, hi50 = rules.CRYPTO.ema_50_band
    lo200, hi200 = rules.CRYPTO.ema_200_band
    cross = F.coalesce(F.col("_ema_200_4") > F.col("_price_4"), F.lit(False)) & F.coalesce(
        F.col("ema_200") < F.col("price"), F.lit(False)
    )
    enough = F.col("bar_no") >= rules.MIN_BARS
    df = df.withColumns(
        {
            rules.flag("RSI"): enough & rules.rsi_oversold(),
            rules.flag("EMA_200"): enough & cross,
            rules.flag("EMA_50"): enough & rules.near_ema("ema_50", lo50, hi50),
            rules.flag("EMA_200_vicinity"): enough & rules.near_ema("ema_200", lo200, hi200),
        }
    )
    keep = [*keys, "ts", "price", "ema_50", "ema_200", "rsi", "bar_no", *map(rules.flag, rules.CRYPTO.rules)]
    return df.select(*keep)
