"""Indicators over each series: windows that count bars, never calendar days.

Every function takes the bars DataFrame, the series key columns, the order
column and the value column, and returns the DataFrame with one or more
columns added.  Missing values are NULL; a rolling window needs a full frame
of non-NULL values, which the count guard enforces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.recurrence import Recurrence, linear_recurrence, linear_recurrences

# Ranges narrower than this count as flat in the stochastic oscillator, and a
# value this close to either end of its range sits on that end: differences
# below it on a 0-100 scale are rounding noise (an unchanged price leaves the
# RSI unchanged in exact arithmetic, but not always in the last digit).
FLAT_RANGE = 1e-9


def range_position(x: Column, lo: Column, hi: Column) -> Column:
    """``100 (x - lo) / (hi - lo)``, snapped to 0 or 100 within FLAT_RANGE of an end; NULL for a flat range."""
    span = hi - lo
    pos = F.when(x - lo < F.lit(FLAT_RANGE), F.lit(0.0)).when(hi - x < F.lit(FLAT_RANGE), span).otherwise(x - lo)
    return F.when(span >= F.lit(FLAT_RANGE), F.lit(100.0) * pos / span)


def _series(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def _last(keys: Sequence[str], order: str, n: int):
    return _series(keys, order).rowsBetween(-(n - 1), Window.currentRow)


def _running(keys: Sequence[str], order: str):
    return _series(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(keys: Sequence[str], order: str):
    return _series(keys, order).rowsBetween(Window.unboundedPreceding, -1)


def full_frame_mean(value: Column, keys: Sequence[str], order: str, n: int) -> Column:
    """Mean of the last n values, NULL unless all n exist and are non-NULL."""
    w = _last(keys, order, n)
    return F.when(F.count(value).over(w) == n, F.avg(value).over(w))


def price_change(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str = "change") -> DataFrame:
    """Difference from the previous bar; NULL on the first bar or next to a NULL price."""
    return df.withColumn(out, F.col(value) - F.lag(value).over(_series(keys, order)))


def sma(df: DataFrame, keys: Sequence[str], order: str, value: str, n: int, out: str = "sma") -> DataFrame:
    """Simple moving average of the last n bars with a full-frame guard."""
    return df.withColumn(out, full_frame_mean(F.col(value), keys, order, n))


def rolling_min_max(
    df: DataFrame, keys: Sequence[str], order: str, value: str, n: int, low: str = "low_n", high: str = "high_n"
) -> DataFrame:
    """Least and greatest of the last n values, NULL unless the frame is full."""
    w = _last(keys, order, n)
    full = F.count(value).over(w) == n
    return df.withColumn(low, F.when(full, F.min(value).over(w))).withColumn(high, F.when(full, F.max(value).over(w)))


def ema_inputs(df: DataFrame, keys: Sequence[str], order: str, value: str, prefix: str) -> DataFrame:
    """Per-bar inputs shared by every EMA of one value column.

    ``{prefix}_i`` bar number, ``{prefix}_pi`` bar number and ``{prefix}_px``
    value of the previous non-NULL bar, ``{prefix}_lx`` the latest non-NULL value.
    """
    w = _series(keys, order)
    x = F.col(value)
    idx = f"{prefix}_i"
    out = df.withColumn(idx, F.row_number().over(w))
    return out.withColumns(
        {
            f"{prefix}_pi": F.last(F.when(x.isNotNull(), F.col(idx)), ignorenulls=True).over(_before(keys, order)),
            f"{prefix}_px": F.last(x, ignorenulls=True).over(_before(keys, order)),
            f"{prefix}_lx": F.last(x, ignorenulls=True).over(_running(keys, order)),
        }
    )


def ema_recurrence(value: str, span: int, prefix: str, out: str, log_decay: str | None = None) -> Recurrence:
    """The recurrence of the price-to-EMA gap for one span (inputs from :func:`ema_inputs`).

    ``a = 2 / (span + 1)``; after g NULL prices the step coefficient is
    ``b^(g+1) / (b^(g+1) + a)``, which reduces to ``b`` without a gap.
    """
    a = 2.0 / (span + 1.0)
    b = 1.0 - a
    x, px = F.col(value), F.col(f"{prefix}_px")
    decay = F.pow(F.lit(b), (F.col(f"{prefix}_i") - F.col(f"{prefix}_pi")).cast("double"))
    coef = F.when(x.isNotNull() & px.isNotNull(), decay / (decay + F.lit(a)))
    return Recurrence(f"{out}r", coef, {f"_{out}_gap": coef * (x - px)}, log_decay)


def ema_many(df: DataFrame, keys: Sequence[str], order: str, value: str, spans: Mapping[str, int]) -> DataFrame:
    """Several recursive EMAs of one column, seeded with the first value, no warm-up.

    Computed on the gap between value and average, which is exactly 0 for a
    constant series.  A NULL value repeats the previous average; leading NULLs
    give NULL.
    """
    prefix = f"_{value}_ema"
    out = ema_inputs(df, keys, order, value, prefix)
    recs = [ema_recurrence(value, span, prefix, name) for name, span in spans.items()]
    out = linear_recurrences(out, keys, order, recs)
    out = out.withColumns({name: F.col(f"{prefix}_lx") - F.col(f"_{name}_gap") for name in spans})
    return out.drop(*[f"{prefix}_{s}" for s in ("i", "pi", "px", "lx")], *[f"_{name}_gap" for name in spans])


def ema(df: DataFrame, keys: Sequence[str], order: str, value: str, span: int, out: str = "ema") -> DataFrame:
    """Recursive EMA seeded with the first price, ``a = 2 / (span + 1)`` (see :func:`ema_many`)."""
    return ema_many(df, keys, order, value, {out: span})


def ewm_mean(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    n: int = 14,
    min_periods: int | None = None,
    out: str = "ewm",
) -> DataFrame:
    """Weight-normalised exponential mean with ``b = 1 - 1/n``, k counting every bar."""
    min_periods = n if min_periods is None else min_periods
    b = 1.0 - 1.0 / n
    x = F.col(value)
    num, den = f"_{out}_num", f"_{out}_den"
    out_df = linear_recurrence(
        df,
        keys,
        order,
        F.lit(b),
        {num: F.coalesce(x, F.lit(0.0)), den: F.when(x.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))},
        tag=f"{out}r",
    )
    running = _running(keys, order)
    # A bar without a value repeats the last mean, however long the gap.
    mean = F.last(F.when(x.isNotNull(), F.col(num) / F.col(den)), ignorenulls=True).over(running)
    return out_df.withColumn(out, F.when(F.count(x).over(running) >= min_periods, mean)).drop(num, den)


def rsi_sums(df: DataFrame, keys: Sequence[str], order: str, value: str, n: int = 14, prefix: str = "rsi") -> DataFrame:
    """Add the RSI state: valid-change count ``{prefix}_m`` and decayed sums ``{prefix}_g``, ``{prefix}_l``.

    A valid change exists where this and the previous bar both have a value;
    the sums use ``b = 1 - 1/n`` per valid change, and other bars add no decay,
    so the state carries unchanged across them.  ``{prefix}_chg`` is the change.
    """
    b = 1.0 - 1.0 / n
    chg, m, g, loss = f"{prefix}_chg", f"{prefix}_m", f"{prefix}_g", f"{prefix}_l"
    change = F.col(value) - F.lag(value).over(_series(keys, order))
    out = df.withColumn(chg, change).withColumn(m, F.count(chg).over(_running(keys, order)))
    d = F.col(chg)
    return linear_recurrence(
        out,
        keys,
        order,
        F.when(d.isNotNull(), F.lit(b)),
        {g: F.greatest(d, F.lit(0.0)), loss: F.greatest(-d, F.lit(0.0))},
        tag=f"{prefix}r",
    )


def rsi_from_sums(change: Column, m: Column, g: Column, loss: Column, n: int) -> Column:
    """``100 G / (G + L)`` from the n-th valid change on; NULL when nothing moved."""
    total = g + loss
    return F.when(change.isNotNull() & (m >= n) & (total > 0), F.lit(100.0) * g / total)


def rsi(df: DataFrame, keys: Sequence[str], order: str, value: str, n: int = 14, out: str = "rsi") -> DataFrame:
    """Relative strength index in the decayed-sum form, 0 to 100.

    Valid changes (both prices present) are numbered 1, 2, ...; G and L are
    their decayed sums of gains and losses with ``b = 1 - 1/n``; bars without
    a valid change add no decay.  ``rsi = 100 G / (G + L)`` from the n-th
    valid change on, NULL when nothing moved.  An unchanged price leaves
    G / (G + L) as it was, so the ratio is carried from the last bar that moved.
    """
    p = f"_{out}"
    state = rsi_sums(df, keys, order, value, n, prefix=p)
    change, gain = F.col(f"{p}_chg"), F.col(f"{p}_g")
    moved = F.when(change != 0, F.lit(100.0) * gain / (gain + F.col(f"{p}_l")))
    ratio = F.last(moved, ignorenulls=True).over(_running(keys, order))
    value_col = F.when(change.isNotNull() & (F.col(f"{p}_m") >= n), ratio)
    return state.withColumn(out, value_col).drop(f"{p}_chg", f"{p}_m", f"{p}_g", f"{p}_l")


def stochastic(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    window: int = 14,
    k_window: int = 3,
    d_window: int = 3,
    k: str = "k",
    d: str = "d",
    raw: str | None = None,
) -> DataFrame:
    """Stochastic oscillator of one column in its rolling range, smoothed to K and D.

    ``raw = 100 (x - lo) / (hi - lo)`` over the last ``window`` values, NULL
    when the range is flat and snapped to 0 or 100 within ``FLAT_RANGE`` of
    an end; K and D are full-frame means of raw and of K.
    """
    keep_raw = raw is not None
    raw = raw or f"_{k}_raw"
    w = _last(keys, order, window)
    x = F.col(value)
    full = F.count(x).over(w) == window
    lo, hi = F.min(x).over(w), F.max(x).over(w)
    out = df.withColumn(raw, F.when(full, range_position(x, lo, hi)))
    out = out.withColumn(k, full_frame_mean(F.col(raw), keys, order, k_window))
    out = out.withColumn(d, full_frame_mean(F.col(k), keys, order, d_window))
    return out if keep_raw else out.drop(raw)
