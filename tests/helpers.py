"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

import pandas as pd

BAR_SCHEMA = (
    "symbol string, ts timestamp, open double, high double, low double, close double, "
    "adj_close double, volume double, fetched_at timestamp"
)


def series(spark, values, symbol="A", column="x"):
    rows = [(symbol, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"symbol string, t long, {column} double")


def values(df, column, order="t", digits=6):
    return [None if r[column] is None else round(r[column], digits) for r in df.orderBy(order).collect()]


def trading_days(n, start=dt.date(2020, 1, 6)):
    """n weekdays from a Monday."""
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def bars_frame(spark, prices, symbol="A", start=dt.date(2020, 1, 6), days=None):
    days = days or trading_days(len(prices), start)
    fetched = dt.datetime(2030, 1, 1)
    rows = []
    for d, p in zip(days, prices):
        ts = dt.datetime(d.year, d.month, d.day)
        v = None if p is None else float(p)
        rows.append((symbol, ts, v, v, v, v, v, 1000.0, fetched))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def to_naive(s: pd.Series) -> pd.Series:
    s = pd.to_datetime(s)
    return s.dt.tz_convert(None) if s.dt.tz is not None else s
