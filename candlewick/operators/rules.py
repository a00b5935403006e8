"""Screening rules: boolean columns on each bar, NULL read as false.

Rules read the indicator columns ``price``, ``ema_50``, ``ema_200`` and
``rsi`` plus the bar index ``bar_no`` (1 for a series' first bar).  No rule
matches before bar 5.  Presets pick the rules and bands of each screen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import band, ratio

MIN_BARS = 5
SUPPORT_SAMPLES = 14
SUPPORT_PASSES = 10  # 70% of 14 samples, rounded up


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def rsi_oversold(threshold: float = 30.0) -> Column:
    return _false_if_null(F.col("rsi") <= threshold)


def rsi_recovery(w: Window, threshold: float = 30.0) -> Column:
    prev = F.lag("rsi").over(w)
    return _false_if_null((prev < threshold) & (F.col("rsi") >= threshold))


def ema_cross_up(w: Window, ema: str = "ema_200", lookback: int = 4) -> Column:
    """Strictly below the EMA ``lookback`` bars ago, strictly above it now."""
    was_below = F.lag(F.col(ema) > F.col("price"), lookback).over(w)
    return _false_if_null(was_below) & _false_if_null(F.col(ema) < F.col("price"))


def near_ema(ema: str, lo: float, hi: float) -> Column:
    """EMA divided by price inside [lo, hi]; a NULL or zero price is no match."""
    return band(ratio(F.col(ema), F.col("price")), lo, hi)


def support_forming(w: Window, mode: str = "default", ema: str = "ema_200") -> Column:
    """Most sampled bars, and this one, are at or above the EMA.

    'default' samples the series' first bar plus the 13 bars ending here
    (needs 13 bars); 'trailing' samples the 14 bars ending here (needs 14).
    """
    passes = _false_if_null(F.col("price") >= F.col(ema))
    as_int = passes.cast("int")
    if mode == "default":
        recent = F.sum(as_int).over(w.rowsBetween(-(SUPPORT_SAMPLES - 2), Window.currentRow))
        first = F.first(as_int).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        count, needed = recent + first, SUPPORT_SAMPLES - 1
    elif mode == "trailing":
        count = F.sum(as_int).over(w.rowsBetween(-(SUPPORT_SAMPLES - 1), Window.currentRow))
        needed = SUPPORT_SAMPLES
    else:
        raise ValueError(f"unknown support mode {mode!r}")
    return (F.col("bar_no") >= needed) & (count >= SUPPORT_PASSES) & passes


def weekly_stoch_oversold(
    k: str = "k", d: str = "d", threshold: float = 20.0, lo: float = 0.80, hi: float = 1.20
) -> Column:
    """K and D at most ``threshold`` with K/D from ``lo`` to ``hi``, or either exactly 0."""
    kk, dd = F.col(k), F.col(d)
    close = band(ratio(kk, dd), lo, hi)
    low = _false_if_null((kk <= threshold) & (dd <= threshold))
    return (low & close) | _false_if_null(kk == 0) | _false_if_null(dd == 0)


@dataclass(frozen=True)
class Preset:
    """A screen: its rule names in digest order, bands and digest wording."""

    screen: str
    rules: Sequence[str]
    ema_50_band: tuple[float, float]
    ema_200_band: tuple[float, float]
    support_test: bool
    subject: str
    sections: dict = field(default_factory=dict)


# Digest wording per rule: section title and advice line, as the alerts read.
EQUITY = Preset(
    screen="equity",
    rules=("RSI", "EMA_200", "EMA_50", "EMA_200_vicinity", "weekly_stochRSI"),
    ema_50_band=(0.98, 1.02),
    ema_200_band=(0.98, 1.02),
    support_test=True,
    subject="stock event",
    sections={
        "RSI": ("stock ticker RSI around 30", "possible long entry"),
        "EMA_200": ("went above 200 EMA recently", "possible long entry"),
        "EMA_50": ("in vicinity of 50 EMA", "alerting"),
        "EMA_200_vicinity": ("in vicinity of 200 EMA", "strong alert - current/upcoming support (x resistance)"),
        "weekly_stochRSI": ("weekly_stochRSI long", "rather strong alert"),
    },
)

CRYPTO = Preset(
    screen="crypto",
    rules=("RSI", "EMA_200", "EMA_50", "EMA_200_vicinity"),
    ema_50_band=(0.97, 1.03),
    ema_200_band=(0.97, 1.03),
    support_test=False,
    subject="crypto event",
    sections={
        "RSI": ("stock ticker RSI around 30", "possible long entry"),
        "EMA_200": ("went above 200 EMA recently", "possible long entry"),
        "EMA_50": ("in vicinity of 50 EMA", "alerting"),
        "EMA_200_vicinity": ("in vicinity of 200 EMA", "strong alert - support/resistance"),
    },
)

PRESETS = {p.screen: p for p in (EQUITY, CRYPTO)}


def with_bar_no(df: DataFrame, keys: Sequence[str], order: str = "ts") -> DataFrame:
    return df.withColumn("bar_no", F.row_number().over(Window.partitionBy(*keys).orderBy(order)))


def flag(rule: str) -> str:
    """Column that holds a rule's flag; rule names alone would clash with indicator columns, as case is ignored."""
    return f"hit_{rule.lower()}"


def rule_flags(df: DataFrame, keys: Sequence[str], preset: Preset, order: str = "ts") -> DataFrame:
    """Add one boolean column, named by ``flag``, per rule of the preset (needs ``bar_no``; weekly K/D for equity)."""
    w = Window.partitionBy(*keys).orderBy(order)
    enough = F.col("bar_no") >= MIN_BARS
    flags = {
        "RSI": rsi_oversold(),
        "EMA_200": ema_cross_up(w),
        "EMA_50": near_ema("ema_50", *preset.ema_50_band),
    }
    vicinity = near_ema("ema_200", *preset.ema_200_band)
    if preset.support_test:
        vicinity = vicinity & support_forming(w, "default")
    flags["EMA_200_vicinity"] = vicinity
    if "weekly_stochRSI" in preset.rules:
        flags["weekly_stochRSI"] = weekly_stoch_oversold("week_k", "week_d")
    return df.withColumns({flag(name): enough & flags[name] for name in preset.rules})


def matches(flagged: DataFrame, ids: Sequence[str], preset: Preset) -> DataFrame:
    """Long table of the true flags: one row per id and matching rule."""
    named = flagged.select(*ids, *[F.col(flag(rule)).alias(rule) for rule in preset.rules])
    long = named.unpivot(list(ids), list(preset.rules), "rule", "hit")
    return long.where(F.col("hit")).drop("hit")
