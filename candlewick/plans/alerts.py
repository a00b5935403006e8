"""Alert text: per-rule symbol lists and the digest message of a screen.

Symbols are listed in watchlist position order.  A digest has one section per
rule of the preset, empty rules included, and exists only when some rule
matched.  One digest is one row by nature; its size is bounded by the
watchlist, while the long signal table is what grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.rules import Preset


def _ordered_symbols() -> Column:
    ordered = F.array_sort(F.collect_list(F.struct("position", "symbol")))
    return F.array_join(F.transform(ordered, lambda x: x["symbol"]), " ")


def rule_lists(signals: DataFrame, universe: DataFrame, by: list[str]) -> DataFrame:
    """(by..., rule, symbols, n_symbols) for rules with at least one match."""
    positioned = signals.select(*by, "rule", "symbol").distinct().join(universe, "symbol")
    return positioned.groupBy(*by, "rule").agg(
        _ordered_symbols().alias("symbols"), F.count("*").alias("n_symbols")
    )


def _section(preset: Preset, rule: str, symbols: Column) -> Column:
    title, advice = preset.sections[rule]
    return F.concat(F.lit(f"{title} \n{advice} \nticker/s: \n"), F.coalesce(symbols, F.lit("")), F.lit("\n\n"))


def digests(signals: DataFrame, universe: DataFrame, preset: Preset, by: list[str]) -> DataFrame:
    """One digest row per group of ``by`` (e.g. as_of) that has a match.

    The per-rule lists are pivoted on the preset's rule names, so every section
    is present even when its rule matched nothing.
    """
    lists = rule_lists(signals, universe, by)
    wide = lists.groupBy(*by).pivot("rule", list(preset.rules)).agg(F.first("symbols"))
    body = F.concat(*[_section(preset, r, F.col(f"`{r}`")) for r in preset.rules])
    return wide.select(
        F.lit(preset.screen).alias("screen"), *by, F.lit(preset.subject).alias("subject"), body.alias("body")
    )


def signal_lists(signals: DataFrame, universe: DataFrame, preset: Preset, as_of) -> DataFrame:
    """One row per rule of the preset for one screen run, '' for rules without a match."""
    spark = signals.sparkSession
    rule_table = spark.createDataFrame([(r, i) for i, r in enumerate(preset.rules)], "rule string, _pos int")
    lists = rule_lists(signals, universe, [])
    return (
        rule_table.join(lists, "rule", "left")
        .select(
            F.lit(preset.screen).alias("screen"),
            F.lit(as_of).cast("date").alias("as_of"),
            "rule",
            F.coalesce("symbols", F.lit("")).alias("symbols"),
            F.coalesce("n_symbols", F.lit(0)).cast("long").alias("n_symbols"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )
