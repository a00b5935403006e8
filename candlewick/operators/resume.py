"""Moving averages and RSI that continue from an earlier bar instead of the first one.

The state of a series after any bar is a handful of numbers (:data:`STATE`).  A
stored indicator table that keeps them can be extended or repaired from the bar
before a change.  A series too long for one task is cut into slices: each is
summed up on its own, the slices' totals are combined in order, and every slice
is then finished from the state that the ones before it left behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.dealing import dealt
from candlewick.operators.recurrence import Recurrence, linear_recurrences
from candlewick.session import checkpoint_dir

SPANS = (50, 100, 150, 200)
RSI_N = 14
#: Bars before the first new one that the moving averages look back on.
LOOKBACK = max(SPANS) - 1
#: Number of the bar, latest price and its bar, price changes so far, decayed gains and losses, RSI of the last move.
STATE = {"no": "long", "paid": "double", "paid_no": "long", "changes": "long", "gain": "double", "loss": "double", "ratio": "double"}
INDICATORS = [f"{kind}_{n}" for kind in ("sma", "ema") for n in SPANS] + ["rsi"]
#: Bars of a slice.
SLICE = 20_000


def summed(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Moving averages, and the recurrences of EMA and RSI as if nothing had come before.

    ``rows`` holds ``price``, the bar number ``no``, and ``own``, which is false
    for bars that only serve to look back on; ``start`` is the state before
    them, with fields as in STATE, NULL for a new series.
    """
    keys = list(keys)
    series = Window.partitionBy(*keys).orderBy(order)
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    price, own = F.col("price"), F.col("own")
    looked = {"change": F.when(own, price - F.lag("price").over(series))}
    looked["paid_before"] = F.coalesce(F.last("price", ignorenulls=True).over(earlier), F.col("start.paid"))
    looked["paid_no_before"] = F.coalesce(F.last(F.when(price.isNotNull(), F.col("no")), ignorenulls=True).over(earlier), F.col("start.paid_no"))
    for n in SPANS:
        last = series.rowsBetween(1 - n, 0)
        looked[f"sma_{n}"] = F.when(F.count("price").over(last) == n, F.avg("price").over(last))
    rows = rows.withColumns(looked)
    steps = []
    for n in SPANS:
        a = 2.0 / (n + 1.0)
        decay = F.pow(F.lit(1.0 - a), (F.col("no") - F.col("paid_no_before")).cast("double"))
        coef = F.when(own & price.isNotNull() & F.col("paid_before").isNotNull(), decay / (decay + a))
        steps.append(Recurrence(f"e{n}", coef, {f"gap_{n}": coef * (price - F.col("paid_before"))}, f"fade_{n}"))
    moves = {"gain": F.greatest("change", F.lit(0.0)), "loss": F.greatest(-F.col("change"), F.lit(0.0))}
    steps.append(Recurrence("r", F.when(F.col("change").isNotNull(), F.lit(1.0 - 1.0 / RSI_N)), moves, "fade_rsi"))
    return linear_recurrences(rows, keys, order, steps)


def finished(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Indicators and state of the own bars of ``summed`` rows, given the state ``start`` before them.

    ``start`` also holds the EMAs' distances from the price, ``gap_N``.
    """
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0.0)

    def carried(name: str, fade: str) -> F.Column:
        return F.col(name) + F.exp(fade) * F.coalesce(F.col(f"start.{name}"), zero)

    rows = rows.where("own").withColumns({name: carried(name, "fade_rsi") for name in ("gain", "loss")})
    priced = F.col("price").isNotNull()
    rows = rows.withColumns({
        "paid": F.coalesce("price", "paid_before"),
        "paid_no": F.when(priced, F.col("no")).otherwise(F.col("paid_no_before")),
        "changes": F.coalesce(F.col("start.changes"), F.lit(0)) + F.count("change").over(so_far),
        # An unchanged price leaves the ratio as it was, however small both sums have become.
        "ratio": F.coalesce(F.last(F.when(F.col("change") != 0, 100.0 * F.col("gain") / (F.col("gain") + F.col("loss"))), ignorenulls=True).over(so_far), F.col("start.ratio")),
    })
    emas = [(F.col("paid") - carried(f"gap_{n}", f"fade_{n}")).alias(f"ema_{n}") for n in SPANS]
    rsi = F.when(F.col("change").isNotNull() & (F.col("changes") >= RSI_N), F.col("ratio")).alias("rsi")
    return rows.select(*keys, order, "price", *(f"sma_{n}" for n in SPANS), *emas, rsi, *STATE)


def state_of(row: str = "") -> F.Column:
    """The state that a finished row leaves to the next bar."""
    own = f"{row}." if row else ""
    return F.struct(*(F.col(own + name).alias(name) for name in STATE), *((F.col(f"{own}paid") - F.col(f"{own}ema_{n}")).alias(f"gap_{n}") for n in SPANS))


def start_type() -> str:
    return "struct<" + ",".join(f"{name}:{kind}" for name, kind in (STATE | {f"gap_{n}": "double" for n in SPANS}).items()) + ">"


def whole_series(bars: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Indicators and state of every bar of (keys, order, price), one task per series."""
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(order)).cast("long")
    rows = bars.select(*keys, order, "price", number.alias("no"), F.lit(True).alias("own"), F.lit(None).cast(start_type()).alias("start"))
    return finished(summed(rows, keys, order), keys, order)


def in_slices(bars: DataFrame, keys: Sequence[str], order: str, size: int = SLICE) -> DataFrame:
    """Indicators of every bar of (keys, order, price), with no more than ``size`` bars of a series in a task.

    ``order`` is a timestamp.  Every bar has a price, and keys are never NULL.
    """
    if size <= LOOKBACK:
        raise ValueError(f"a slice must hold more than {LOOKBACK} bars")
    keys, cell = list(keys), [*keys, "slice"]
    checkpoint_dir(bars.sparkSession)
    bars = bars.select(*keys, order, "price", F.to_date(order).alias("day")).checkpoint()
    total = bars.count()
    days = bars.groupBy(*keys, "day").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    offsets = days.select(*keys, "day", F.coalesce(earlier, F.lit(0)).alias("offset"))
    number = F.col("offset") + F.row_number().over(Window.partitionBy(*keys, "day").orderBy(order))
    numbered = dealt(bars, [*keys, "day"], total).join(offsets, [*keys, "day"]).select(*keys, order, "price", number.alias("no"))
    home = F.floor((F.col("no") - 1) / size)
    # The last bars of a slice also open the next one, to look back on.
    slices = F.when(F.pmod(F.col("no") - 1, F.lit(size)) >= size - LOOKBACK, F.array(home, home + 1)).otherwise(F.array(home))
    rows = numbered.withColumn("slice", F.explode(slices)).withColumns({"own": F.col("slice") == home, "start": F.lit(None).cast(start_type())})
    sums = summed(dealt(rows, cell, total), cell, order).where("own").drop("start").checkpoint()

    fades = {f"gap_{n}": f"fade_{n}" for n in SPANS} | {"gain": "fade_rsi", "loss": "fade_rsi"}
    ended = F.max_by(F.struct(*fades, *dict.fromkeys(fades.values())), "no").alias("end")
    moved = F.max_by(F.struct("gain", "loss", "fade_rsi"), F.when(F.col("change") != 0, F.col("no"))).alias("moved")
    totals = sums.groupBy(*cell).agg(ended, moved, F.count("change").alias("n_changes")).select(*cell, "n_changes", "moved", "end.*")
    totals = totals.withColumnsRenamed({name: f"own_{name}" for name in fades})
    combined = linear_recurrences(totals, keys, "slice", [
        *(Recurrence(f"s{n}", F.exp(f"fade_{n}"), {f"gap_{n}": F.col(f"own_gap_{n}")}) for n in SPANS),
        Recurrence("sr", F.exp("fade_rsi"), {name: F.col(f"own_{name}") for name in ("gain", "loss")}),
    ])
    in_order = Window.partitionBy(*keys).orderBy("slice")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    starts = combined.withColumns({f"{name}_in": F.coalesce(F.lag(name).over(in_order), F.lit(0.0)) for name in fades})
    gain, loss = (F.col(f"moved.{name}") + F.exp("moved.fade_rsi") * F.col(f"{name}_in") for name in ("gain", "loss"))
    starts = starts.withColumn("ratio", F.when(F.col("moved").isNotNull(), 100.0 * gain / (gain + loss)))
    known = {"changes": F.coalesce(F.sum("n_changes").over(before), F.lit(0)), "ratio": F.last("ratio", ignorenulls=True).over(before)}
    known |= {name: F.col(f"{name}_in") for name in fades}
    starts = starts.select(*cell, F.struct(*(value.alias(name) for name, value in known.items())).alias("start"))
    return finished(dealt(sums, cell, total).join(starts, cell), cell, order).select(*keys, order, "price", *INDICATORS)
