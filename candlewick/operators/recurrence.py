"""First-order linear recurrences per series, with window functions only.

Exponential averages (EMA, the RSI sums, the weighted EWM mean) all have the
form ``y[t] = c[t] * y[t-1] + d[t]`` with ``0 < c <= 1``.  Spark has no
recursive window function, but the recurrence has a closed form

    y[t] = sum_{i <= t} d[i] * exp(L[t] - L[i]),   L[t] = sum_{j <= t} ln c[j]

which is a running sum.  ``exp(-L)`` overflows on long series, so rows are
cut into blocks where ``-L`` spans at most ``BLOCK_DECAY``; inside a block the
sum is taken relative to the block's own base, and each block receives the
total of the block before it.  Anything older has decayed by more than
``exp(-BLOCK_DECAY)`` (about 1e-130) and is below double precision.

Rows whose coefficient is NULL do not take part: they add no decay and their
``y`` repeats the previous value.

Every window is partitioned by the series key, so one shuffle by key serves
the whole computation.  Several recurrences over the same rows are evaluated
together: their running log sums share one window pass, and each then needs
one sort by (key, block, order) for its block windows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_DECAY = 300.0
# Smallest coefficient used; a smaller one means the history is forgotten anyway.
MIN_COEF = 1e-300


@dataclass
class Recurrence:
    """``y = coef * y_prev + term`` for each output name in ``terms``; all share ``coef``.

    ``log_decay`` optionally keeps the running sum of ``ln coef`` under that
    name, so callers can restart the recurrence at a later row: state carried
    from row r to row t is scaled by ``exp(log_decay[t] - log_decay[r])``.
    """

    tag: str
    coef: Column
    terms: Mapping[str, Column]
    log_decay: str | None = None
    _cols: dict = field(default_factory=dict)


def linear_recurrences(
    df: DataFrame, keys: Sequence[str], order: str, recurrences: Sequence[Recurrence]
) -> DataFrame:
    """Evaluate several recurrences over the same series and add their outputs."""
    keys = list(keys)
    w_series = Window.partitionBy(*keys).orderBy(order)
    run = w_series.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    lncs = {}
    for r in recurrences:
        lnc = f"_{r.tag}_lnc"
        lncs[lnc] = F.when(r.coef.isNull(), F.lit(0.0)).otherwise(F.log(F.greatest(r.coef, F.lit(MIN_COEF))))
    out = df.withColumns(lncs)
    out = out.withColumns({f"_{r.tag}_L": F.sum(f"_{r.tag}_lnc").over(run) for r in recurrences})
    out = out.withColumns(
        {f"_{r.tag}_blk": F.floor(-F.col(f"_{r.tag}_L") / F.lit(BLOCK_DECAY)).cast("long") for r in recurrences}
    )
    for r in recurrences:
        out = _blocked_sums(out, keys, order, r)
    return out


def _blocked_sums(out: DataFrame, keys: list[str], order: str, r: Recurrence) -> DataFrame:
    lnc, cum, blk = f"_{r.tag}_lnc", f"_{r.tag}_L", f"_{r.tag}_blk"
    w_block = Window.partitionBy(*keys, blk).orderBy(order)
    block_run = w_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_by_block = Window.partitionBy(*keys).orderBy(blk, order)

    base = -F.lit(BLOCK_DECAY) * F.col(blk)
    scaled = {name: f"_{r.tag}_{name}_s" for name in r.terms}
    out = out.withColumns(
        {
            s: F.sum(
                F.when(r.coef.isNull(), F.lit(0.0)).otherwise(
                    F.coalesce(r.terms[name], F.lit(0.0)) * F.exp(base - F.col(cum))
                )
            ).over(block_run)
            for name, s in scaled.items()
        }
    )
    prev_blk = F.lag(blk).over(w_by_block)
    first_in_block = prev_blk.isNull() | (prev_blk != F.col(blk))
    out = out.withColumns(
        {
            f"{s}_c": F.when(
                first_in_block,
                F.when(prev_blk == F.col(blk) - 1, F.lag(s).over(w_by_block)).otherwise(F.lit(0.0)),
            )
            for s in scaled.values()
        }
    )
    out = out.withColumns(
        {f"{s}_c": F.first(f"{s}_c", ignorenulls=True).over(block_run) for s in scaled.values()}
    )
    here = F.exp(F.col(cum) + F.lit(BLOCK_DECAY) * F.col(blk))
    before = F.exp(F.col(cum) + F.lit(BLOCK_DECAY) * (F.col(blk) - 1))
    out = out.withColumns({name: here * F.col(s) + before * F.col(f"{s}_c") for name, s in scaled.items()})
    helpers = [lnc, blk] + [c for s in scaled.values() for c in (s, f"{s}_c")]
    if r.log_decay:
        out = out.withColumnRenamed(cum, r.log_decay)
    else:
        helpers.append(cum)
    return out.drop(*helpers)


def linear_recurrence(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    coef: Column,
    terms: Mapping[str, Column],
    tag: str,
    log_decay: str | None = None,
) -> DataFrame:
    """One recurrence; see :class:`Recurrence`."""
    return linear_recurrences(df, keys, order, [Recurrence(tag, coef, terms, log_decay)])
