"""Exchange screens, weekly rule history and alert episodes."""

import datetime as dt

from candlewick import jobs
from candlewick.operators import rules
from candlewick.plans import research, screens


def test_episodes_split_at_bars_without_a_match(spark):
    # Bars 1 to 6 of a made-up series; RSI matches on 1, 2, 4 and 6, and there are days without a bar after 4.
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4, 9, 10)]
    hits = [True, True, False, True, False, True]
    prices = [1.0, None, 3.0, 4.0, 5.0, 6.0]
    rows = [("A", day, price, n + 1, hit, False, False, False) for n, (day, price, hit) in enumerate(zip(days, prices, hits))]
    flags = ", ".join(f"{rules.flag(rule)} boolean" for rule in rules.CRYPTO.rules)
    flagged = spark.createDataFrame(rows, f"symbol string, ts timestamp, price double, bar_no int, {flags}")
    found = research.alert_episodes(flagged, rules.CRYPTO).orderBy("start_ts").collect()
    assert [(r["n_bars"], r["start_price"], r["end_price"], r["is_open"]) for r in found] == [
        (2, 1.0, None, False), (1, 4.0, 4.0, False), (1, 6.0, 6.0, True)
    ]


def test_episodes_hold_every_match(spark, small_root):
    total = jobs.alert_episodes(spark, small_root).groupBy("screen").sum("n_bars").collect()
    for screen, n in total:
        assert n == jobs.rule_signal_history(spark, small_root, screen).count()


def test_one_exchange_gives_its_rows_of_all(spark, mid_root):
    everywhere = {tuple(r) for r in jobs.crypto_exchange_screen(spark, mid_root).collect()}
    assert everywhere and all(r[1] is not None for r in everywhere)
    one = sorted(r[1] for r in everywhere)[0]
    assert {tuple(r) for r in jobs.crypto_exchange_screen(spark, mid_root, one).collect()} == {r for r in everywhere if r[1] == one}


def test_exchange_screen_judges_each_market_by_itself(spark):
    # Made-up prices: the coin falls at one exchange and rises at the other; the index must not count.
    rows = [
        ("AAA", "USD", exchange, dt.datetime(2024, 1, 1) + dt.timedelta(days=d), 100.0 + step * d)
        for exchange, step in (("Down", -1.0), ("Up", 1.0), (None, -1.0)) for d in range(30)
    ]
    bars = spark.createDataFrame(rows, "symbol string, currency string, exchange string, ts timestamp, close double")
    universe = spark.createDataFrame([("AAA", 1)], "symbol string, position long")
    found = screens.exchange_screen(bars, universe, dt.date(2024, 2, 1)).where("rule = 'RSI'").collect()
    assert [(r["exchange"], r["ts"]) for r in found] == [("Down", dt.datetime(2024, 1, 30))]


def test_weekly_history_equals_rule_on_last_bars_of_weeks(spark, small_root):
    weeks = jobs.weekly_rule_history(spark, small_root)
    last = jobs.clean_equity_bars(spark, small_root).selectExpr("symbol", "ts", "date_trunc('week', ts) week").groupBy("symbol", "week").agg({"ts": "max"}).toDF("symbol", "week", "ts")
    daily = jobs.rule_signal_history(spark, small_root).where("rule = 'weekly_stochRSI'").join(last, ["symbol", "ts"])
    got = {(r["symbol"], r["ts"]) for r in weeks.collect()}
    assert got == {(r["symbol"], r["ts"]) for r in daily.collect()}
    assert weeks.count() <= jobs.weekly_rule_history(spark, small_root, threshold=30.0).count()


def test_bars_of_an_unfinished_feed_stay_as_they_are(spark, small_root, tmp_path):
    early = {tuple(r) for r in jobs.stream_tick_bars(spark, small_root, str(tmp_path), ended=False).collect()}
    final = {tuple(r) for r in jobs.stream_tick_bars(spark, small_root, str(tmp_path)).collect()}
    assert early and early < final
