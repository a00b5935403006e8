"""Plain pandas versions of the indicators, written from their definitions.

Used only by the tests as an independent model: plain loops over each series, no Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

FLAT = 1e-9


def ema(x: pd.Series, span: int) -> pd.Series:
    return x.ewm(span=span, adjust=False).mean()


def rsi(x: pd.Series, n: int = 14) -> pd.Series:
    """Share of decayed gains in all decayed moves, change by change, from the n-th change on."""
    out, gains, losses, seen, before = [], 0.0, 0.0, 0, None
    for value in x:
        known = before is not None and before == before and value == value
        if known:
            seen += 1
            gains = gains * (n - 1) / n + max(value - before, 0.0)
            losses = losses * (n - 1) / n + max(before - value, 0.0)
        out.append(100 * gains / (gains + losses) if known and seen >= n and gains + losses > 0 else np.nan)
        before = value
    return pd.Series(out, index=x.index)


def sma(x: pd.Series, n: int) -> pd.Series:
    return x.rolling(n).mean()


def full_means(values: list[float], n: int) -> list[float]:
    return [sum(values[k - n + 1 : k + 1]) / n if k >= n - 1 else np.nan for k in range(len(values))]


def stochastic(x: pd.Series, window: int = 14, k_window: int = 3, d_window: int = 3):
    """Place of each value among the last ones, from 0 at their lowest to 100 at their highest, averaged twice."""
    values, places = list(x), []
    for end in range(1, len(values) + 1):
        seen = values[max(0, end - window) : end]
        flat = len(seen) < window or any(v != v for v in seen) or max(seen) - min(seen) < FLAT
        places.append(np.nan if flat else 100 * (seen[-1] - min(seen)) / (max(seen) - min(seen)))
    k = full_means(places, k_window)
    return pd.Series(k, index=x.index), pd.Series(full_means(k, d_window), index=x.index)


def weekly(df: pd.DataFrame) -> pd.DataFrame:
    """Bars indexed by ts as weeks that close on Sunday; a week without bars has a row without values."""
    weeks: dict[pd.Timestamp, list] = {}
    for bar in df.sort_index().itertuples():
        sunday = bar.Index.normalize() + pd.Timedelta(days=6 - bar.Index.weekday())
        weeks.setdefault(sunday, []).append(bar)
    rows = {}
    for sunday in pd.date_range(min(weeks), max(weeks), freq="7D"):
        bars = weeks.get(sunday, [])
        own = {name: [v for v in (getattr(bar, name) for bar in bars) if v == v and v is not None] or [np.nan] for name in ("open", "high", "low", "close", "adj_close", "volume")}
        rows[sunday] = {
            "open": own["open"][0], "high": max(own["high"]), "low": min(own["low"]), "close": own["close"][-1],
            "adj_close": own["adj_close"][-1], "volume": sum(own["volume"]) / len(own["volume"]), "n_bars": len(bars),
        }
    return pd.DataFrame.from_dict(rows, orient="index")


def weekly_stoch(adj: pd.Series):
    r = rsi(adj, 14)
    k, d = stochastic(r, 14, 3, 3)
    return r, k, d


def weekly_as_of_each_bar(prices: pd.Series) -> pd.DataFrame:
    """For every bar t: weekly RSI, K, D of the week holding t, from bars up to t only."""
    rows = []
    ts = prices.index
    final = prices.resample("W").last()
    for i, t in enumerate(ts):
        wk = t.normalize() + pd.offsets.Week(weekday=6) if t.weekday() != 6 else t.normalize()
        upto = prices.iloc[: i + 1]
        week_vals = upto[(upto.index > wk - pd.Timedelta(days=7)) & (upto.index <= wk + pd.Timedelta(hours=23, minutes=59))]
        partial = week_vals.dropna()
        series = final[final.index < wk].copy()
        series.loc[wk] = partial.iloc[-1] if len(partial) else np.nan
        series = series.asfreq("W")
        r, k, d = weekly_stoch(series)
        rows.append((t, wk, r.iloc[-1], k.iloc[-1], d.iloc[-1]))
    return pd.DataFrame(rows, columns=["ts", "week_end", "weekly_rsi", "k", "d"]).set_index("ts")
