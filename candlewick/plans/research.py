"""Market-wide views for tuning and back-testing the rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import ratio
from candlewick.operators import rules
from candlewick.plans import equity as eqp

# Thresholds to try for each rule: highest RSI, widest distance from the EMA, highest weekly K and D.
THRESHOLDS = {
    "RSI": (20.0, 25.0, 30.0, 35.0, 40.0, 100.0),
    "EMA_50": (0.01, 0.02, 0.03, 0.05),
    "weekly_stochRSI": (10.0, 15.0, 20.0, 25.0, 30.0, 100.0),
}
EDGE_HORIZONS = (5, 20, 250)

# percentile_approx accuracy: rank error at most n / ACCURACY, well inside 1% of n.
ACCURACY = 10_000


def market_breadth(indicators: DataFrame) -> DataFrame:
    """Per day: symbols with a bar, priced, above EMA(200), oversold, and the share above."""
    day = indicators.groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_bars"),
        F.count("price").alias("n_priced"),
        F.count_if(F.col("price") > F.col("ema_200")).alias("n_above_ema_200"),
        F.count_if(F.col("rsi") <= 30).alias("n_oversold"),
    )
    return day.withColumn("share_above", ratio(F.col("n_above_ema_200").cast("double"), F.col("n_priced")))


def rule_hit_counts(signal_history: DataFrame) -> DataFrame:
    """Distinct symbols flagged per (screen, rule, day)."""
    return signal_history.groupBy("screen", "rule", F.to_date("ts").alias("day")).agg(
        F.count_distinct("symbol").alias("n_symbols")
    )


def alert_episodes(flagged: DataFrame, preset: rules.Preset) -> DataFrame:
    """Runs of consecutive bars on which a rule matched, from every bar's flags.

    Within a run, a bar's number in its series and its number among the rule's
    matches grow together, so their difference names the run.
    """
    series = Window.partitionBy("symbol").orderBy("ts")
    bars = flagged.withColumn("latest", F.lead("ts").over(series).isNull())
    hits = rules.matches(bars, ["symbol", "ts", "price", "bar_no", "latest"], preset)
    nth = F.row_number().over(Window.partitionBy("symbol", "rule").orderBy("ts"))
    return (
        hits.withColumn("run", F.col("bar_no") - nth)
        .groupBy(F.lit(preset.screen).alias("screen"), "rule", "symbol", "run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_bars"),
            F.min_by("price", "ts").alias("start_price"),
            F.max_by("price", "ts").alias("end_price"),
            F.bool_or("latest").alias("is_open"),
        )
        .drop("run")
    )


def daily_return_quantiles(bars: DataFrame, price: str = "adj_close") -> DataFrame:
    """Exact return counts and approximate 1/5/50/95/99th percentiles per symbol.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregation is partial before the shuffle and a symbol's returns are never
    gathered into one list.
    """
    w = Window.partitionBy("symbol").orderBy("ts")
    prev = F.lag(price).over(w)
    rets = bars.select("symbol", (ratio(F.col(price), prev) - 1).alias("ret")).where(F.col("ret").isNotNull())
    qs = F.percentile_approx("ret", [0.01, 0.05, 0.5, 0.95, 0.99], ACCURACY)
    agg = rets.groupBy("symbol").agg(F.count("*").alias("n_returns"), qs.alias("_q"))
    names = ["q01", "q05", "q50", "q95", "q99"]
    return agg.select("symbol", "n_returns", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def universe_rsi_quantiles(indicators: DataFrame) -> DataFrame:
    """Per day: symbols with an RSI and the approximate 10/25/50/75/90th RSI percentiles."""
    with_rsi = indicators.where(F.col("rsi").isNotNull())
    qs = F.percentile_approx("rsi", [0.10, 0.25, 0.50, 0.75, 0.90], ACCURACY)
    agg = with_rsi.groupBy(F.to_date("ts").alias("day")).agg(F.count("*").alias("n_symbols"), qs.alias("_q"))
    names = ["rsi_p10", "rsi_p25", "rsi_p50", "rsi_p75", "rsi_p90"]
    return agg.select("day", "n_symbols", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def signal_forward_returns(bars: DataFrame, horizons=(5, 20)) -> DataFrame:
    """Each equity rule match with the return to the bar ``h`` bars later (bars counted)."""
    flagged = eqp.flagged_bars(bars, rules.EQUITY)
    w = Window.partitionBy("symbol").orderBy("ts")
    fwd = {f"fwd_{h}": ratio(F.lead("price", h).over(w), F.col("price")) - 1 for h in horizons}
    flagged = flagged.withColumns(fwd)
    long = rules.matches(flagged, ["symbol", "ts", *fwd], rules.EQUITY)
    return long.select("symbol", "ts", "rule", *fwd)


def _at_threshold(rule: str, x: float) -> Column:
    """A rule's test with ``x`` in place of its usual threshold."""
    if rule == "RSI":
        return rules.rsi_oversold(x)
    if rule == "EMA_50":
        return rules.near_ema("ema_50", 1 - x, 1 + x)
    if rule == "weekly_stochRSI":
        return rules.weekly_stoch_oversold("week_k", "week_d", x)
    raise ValueError(f"rule {rule!r} has no threshold to vary")


def threshold_sweep(bars: DataFrame, thresholds: Mapping[str, Sequence[float]] = THRESHOLDS) -> DataFrame:
    """Matches, symbols and later returns of each rule at each of its thresholds.

    A rule that matches at one threshold matches at every higher one, so a bar
    is counted once, at the lowest that it meets, and the counts are then added
    up over rising thresholds.  A symbol likewise counts at its lowest.
    """
    steps = {rule: sorted(set(map(float, levels))) for rule, levels in thresholds.items()}
    flagged = eqp.flagged_bars(bars, rules.EQUITY)
    series = Window.partitionBy("symbol").orderBy("ts")
    forward = {f"fwd_{h}": ratio(F.lead("price", h).over(series), F.col("price")) - 1 for h in (5, 20)}
    lowest = {
        rule: F.when(F.col("bar_no") >= rules.MIN_BARS, F.coalesce(*(F.when(_at_threshold(rule, x), k) for k, x in enumerate(levels))))
        for rule, levels in steps.items() if levels
    }
    wide = flagged.withColumns(forward).select("symbol", *forward, *(step.alias(rule) for rule, step in lowest.items()))
    hits = wide.unpivot(["symbol", *forward], list(lowest), "rule", "step").where("step is not null")
    sums = {
        "n_signals": F.count("*"), "n_5": F.count("fwd_5"), "sum_5": F.sum("fwd_5"),
        "n_20": F.count("fwd_20"), "sum_20": F.sum("fwd_20"), "n_up": F.count_if(F.col("fwd_20") > 0),
    }
    by_symbol = hits.groupBy("rule", "symbol", "step").agg(*(total.alias(name) for name, total in sums.items()))
    first = F.min("step").over(Window.partitionBy("rule", "symbol")) == F.col("step")
    by_step = by_symbol.withColumn("n_symbols", first.cast("long")).groupBy("rule", "step").agg(*(F.sum(name).alias(name) for name in [*sums, "n_symbols"]))
    grid = bars.sparkSession.createDataFrame(
        [(rule, k, x) for rule, levels in steps.items() for k, x in enumerate(levels)], "rule string, step int, threshold double"
    )
    up_to = Window.partitionBy("rule").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    totals = grid.join(by_step, ["rule", "step"], "left").withColumns({name: F.coalesce(F.sum(name).over(up_to), F.lit(0)) for name in [*sums, "n_symbols"]})
    return totals.select(
        "rule", "threshold", F.col("n_signals").cast("long").alias("n_signals"), F.col("n_symbols").cast("long").alias("n_symbols"),
        ratio("sum_5", "n_5").alias("mean_fwd_5"), ratio("sum_20", "n_20").alias("mean_fwd_20"),
        ratio(F.col("n_up").cast("double"), "n_20").alias("share_up"),
    )


def alert_portfolio(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Worth of one portfolio per rule that buys a symbol for one unit of money on each of its alerts.

    A symbol's holding changes its worth only on its own bars.  These changes
    are added up by day, then over the days, so no purchase is paired with the
    days after it, and a delisted symbol keeps its last price.
    """
    flagged = eqp.flagged_bars(bars.join(universe.select("symbol"), "symbol", "left_semi"), rules.EQUITY)
    series = Window.partitionBy("symbol").orderBy("ts")
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    priced = flagged.withColumn("paid", F.when(F.col("price") > 0, F.col("price")))
    priced = priced.withColumn("latest", F.last("paid", ignorenulls=True).over(so_far))
    bought = {rule: F.col(rules.flag(rule)) & F.col("paid").isNotNull() for rule in rules.EQUITY.rules}
    held = priced.withColumns({f"worth_{rule}": F.coalesce(F.sum(F.when(buy, 1 / F.col("paid"))).over(so_far) * F.col("latest"), F.lit(0.0)) for rule, buy in bought.items()})
    changes = F.array(*(
        F.struct(F.lit(rule).alias("rule"), buy.cast("long").alias("n_buys"), (F.col(f"worth_{rule}") - F.lag(f"worth_{rule}", 1, 0.0).over(series)).alias("change"))
        for rule, buy in bought.items()
    ))
    moved = held.select(F.to_date("ts").alias("day"), changes.alias("changes")).select("day", F.inline("changes")).where("n_buys > 0 or change <> 0")
    by_day = moved.groupBy("rule", "day").agg(F.sum("n_buys").alias("n_buys"), F.sum("change").alias("change"))
    days = bars.select(F.to_date("ts").alias("day")).distinct().select(F.explode(F.array(*map(F.lit, rules.EQUITY.rules))).alias("rule"), "day")
    running = Window.partitionBy("rule").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(by_day, ["rule", "day"], "left")
        .select("rule", "day", F.coalesce("n_buys", F.lit(0)).alias("n_buys"), F.sum("n_buys").over(running).alias("invested"), F.sum("change").over(running).alias("value"))
        .where("invested > 0")
    )


def alert_edge(bars: DataFrame, universe: DataFrame, horizons: Sequence[int] = EDGE_HORIZONS) -> DataFrame:
    """Returns after each rule's alerts, and how far they exceed the mean of all watched symbols from the same day."""
    listed = bars.join(universe.select("symbol"), "symbol", "left_semi")
    series = Window.partitionBy("symbol").orderBy("ts")

    def returns(df: DataFrame, price: str) -> DataFrame:
        own = F.when(F.col(price) > 0, F.col(price))
        return df.withColumns({f"after_{h}": F.lead(price, h).over(series) / own - 1 for h in horizons}).withColumn("day", F.to_date("ts"))

    market = returns(listed, "adj_close").groupBy("day").agg(*(F.avg(f"after_{h}").alias(f"market_{h}") for h in horizons))
    alerted = rules.matches(returns(eqp.flagged_bars(listed, rules.EQUITY), "price"), ["day", *(f"after_{h}" for h in horizons)], rules.EQUITY)
    both = F.array(*(F.struct(F.lit(h).cast("long").alias("horizon"), F.col(f"after_{h}").alias("later"), (F.col(f"after_{h}") - F.col(f"market_{h}")).alias("excess")) for h in horizons))
    found = alerted.join(market, "day").select("rule", F.inline(both)).where("later is not null").groupBy("rule", "horizon").agg(
        F.count("*").alias("n_alerts"), F.avg("later").alias("mean_return"), F.avg("excess").alias("mean_excess"),
        F.avg((F.col("excess") > 1e-9).cast("double")).alias("share_ahead"),
    )
    grid = bars.sparkSession.createDataFrame([(rule, h) for rule in rules.EQUITY.rules for h in horizons], "rule string, horizon long")
    return grid.join(found, ["rule", "horizon"], "left").withColumn("n_alerts", F.coalesce("n_alerts", F.lit(0)))
