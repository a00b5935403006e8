"""Running indicators of one series, for streams that keep state per key.

A stream cannot reread a series for each new bar.  :class:`Series` holds what
the next bar needs: the latest averages, RSI sums and rule tests, and the last
weeks' values.  It gives the same flags as the batch operators in
``candlewick.operators`` do on the whole series, one bar at a time.
"""

from __future__ import annotations

import json

from candlewick.operators.indicators import FLAT_RANGE
from candlewick.operators.rules import MIN_BARS, SUPPORT_PASSES, SUPPORT_SAMPLES, Preset
from candlewick.plans.equity import RSI_N, WEEKLY_STOCH

RSI_OVERSOLD, WEEKLY_OVERSOLD, WEEKLY_BAND, CROSS_BARS = 30.0, 20.0, (0.80, 1.20), 4


def _position(x: float, others: list[float]) -> float | None:
    """Place of x in the range of itself and others, 0 to 100; None for a flat range."""
    low, high = min(x, *others), max(x, *others)
    if high - low < FLAT_RANGE:
        return None
    return 0.0 if x - low < FLAT_RANGE else 100.0 if high - x < FLAT_RANGE else 100.0 * (x - low) / (high - low)


def _mean(x: float | None, others: list[float | None]) -> float | None:
    """Mean of x and the values before it, latest first; added in order of time, so that ties fall as in a window."""
    return None if x is None or None in others else (sum(others[::-1]) + x) / (len(others) + 1)


def _in_band(ema: float | None, price: float | None, band: tuple[float, float]) -> bool:
    return ema is not None and bool(price) and band[0] <= ema / price <= band[1]


class Series:
    """State of one series; ``push`` takes its next bar and returns the rules of the preset that match."""

    def __init__(self, preset: Preset, state: str | None = None):
        self.preset = preset
        self.s = json.loads(state) if state else {
            "bars": 0, "price": None, "ema": {"50": None, "200": None}, "gap": 0, "changes": 0, "gain": 0.0, "loss": 0.0, "rsi": None,
            "above": [], "passes": [], "first_pass": False, "week": None, "weeks": [], "steps": 0, "week_gain": 0.0, "week_loss": 0.0,
        }

    def dump(self) -> str:
        """The state as text; numbers keep all their digits."""
        return json.dumps(self.s)

    def push(self, price: float | None, week: int | None = None) -> list[str]:
        """Rules that match on the next bar.  ``week`` numbers its calendar week, for presets with a weekly rule."""
        s = self.s
        s["bars"] += 1
        self._averages(price)
        rsi = self._rsi(price)
        fast, slow = s["ema"]["50"], s["ema"]["200"]
        known = price is not None and slow is not None
        hits = {
            "RSI": rsi is not None and rsi <= RSI_OVERSOLD,
            "EMA_200": known and slow < price and len(s["above"]) == CROSS_BARS and s["above"][0],
            "EMA_50": _in_band(fast, price, self.preset.ema_50_band),
            "EMA_200_vicinity": _in_band(slow, price, self.preset.ema_200_band),
        }
        s["above"] = [*s["above"], known and slow > price][-CROSS_BARS:]
        if self.preset.support_test:
            hits["EMA_200_vicinity"] &= self._support(known and price >= slow)
        if "weekly_stochRSI" in self.preset.rules:
            hits["weekly_stochRSI"] = self._weekly(price, week)
        s["price"] = price
        return [rule for rule in self.preset.rules if hits[rule] and s["bars"] >= MIN_BARS]

    def _averages(self, price: float | None) -> None:
        """EMAs as price minus gap; bars without a price let the old average fade."""
        s = self.s
        if price is None:
            s["gap"] += 1
            return
        for span, ema in s["ema"].items():
            a = 2.0 / (int(span) + 1.0)
            old = (1.0 - a) ** (s["gap"] + 1)
            s["ema"][span] = price if ema is None else price - old / (old + a) * (price - ema)
        s["gap"] = 0

    def _rsi(self, price: float | None) -> float | None:
        s = self.s
        if price is None or s["price"] is None:
            return None
        change, keep = price - s["price"], 1.0 - 1.0 / RSI_N
        s["changes"] += 1
        s["gain"] = keep * s["gain"] + max(change, 0.0)
        s["loss"] = keep * s["loss"] + max(-change, 0.0)
        if change:
            s["rsi"] = 100.0 * s["gain"] / (s["gain"] + s["loss"])
        return s["rsi"] if s["changes"] >= RSI_N else None

    def _support(self, passes: bool) -> bool:
        """Most of the first bar and the last 13, this one included, closed at or above the average."""
        s = self.s
        if s["bars"] == 1:
            s["first_pass"] = passes
        s["passes"] = [*s["passes"], passes][-(SUPPORT_SAMPLES - 1):]
        return passes and s["bars"] >= SUPPORT_SAMPLES - 1 and sum(s["passes"]) + s["first_pass"] >= SUPPORT_PASSES

    def _weekly(self, price: float | None, week: int) -> bool:
        """The weekly rule on the week so far, which closes at this bar."""
        s, (window, k_window, d_window) = self.s, WEEKLY_STOCH
        current = s["week"]
        if current is None or current["week"] != week:
            if current is not None:
                self._finish(current)
            current = s["week"] = {"week": week, "close": None}
        if price is not None:
            current["close"] = price
        done = {own["week"]: own for own in s["weeks"]}

        def before(name: str, n: int) -> list[float | None]:
            return [done.get(week - k, {}).get(name) for k in range(1, n)]

        close, last = current["close"], done.get(week - 1, {}).get("close")
        current["change"] = change = None if close is None or last is None else close - last
        rsi = None
        if change is not None and s["steps"] + 1 >= RSI_N:
            keep = 1.0 - 1.0 / RSI_N
            gain, loss = keep * s["week_gain"] + max(change, 0.0), keep * s["week_loss"] + max(-change, 0.0)
            rsi = 100.0 * gain / (gain + loss) if gain + loss > 0 else None
        others = before("rsi", window)
        raw = None if rsi is None or None in others else _position(rsi, others)
        k = _mean(raw, before("raw", k_window))
        d = _mean(k, before("k", d_window))
        current |= {"rsi": rsi, "raw": raw, "k": k}
        low = k is not None and d is not None and k <= WEEKLY_OVERSOLD and d <= WEEKLY_OVERSOLD
        return k == 0 or d == 0 or (low and bool(d) and WEEKLY_BAND[0] <= k / d <= WEEKLY_BAND[1])

    def _finish(self, week: dict) -> None:
        s, keep = self.s, 1.0 - 1.0 / RSI_N
        if week["change"] is not None:
            s["steps"] += 1
            s["week_gain"] = keep * s["week_gain"] + max(week["change"], 0.0)
            s["week_loss"] = keep * s["week_loss"] + max(-week["change"], 0.0)
        s["weeks"] = [*s["weeks"], week][-WEEKLY_STOCH[0]:]
