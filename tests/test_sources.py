"""Loading the stored inputs: versions, NaN, validation, watchlists, payloads, quotes, trades."""

import datetime as dt
import json

from helpers import BAR_SCHEMA

from candlewick import schemas
from candlewick.sources import equity, pairs, tables, watchlist

NAN = float("nan")
T0 = dt.datetime(2024, 1, 2)
F1 = dt.datetime(2024, 1, 3, 1)
F2 = dt.datetime(2024, 2, 1, 1)


def raw_bars(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_latest_version_wins_and_nan_becomes_null(spark):
    # Bar versions made up for the test.
    rows = [
        ("A", T0, 10.0, 11.0, 9.0, 10.5, 10.5, 100.0, F1),
        ("A", T0, 10.0, 11.0, 9.0, 10.5, 10.4, 100.0, F2),
        ("A", T0, 10.0, 11.0, 9.0, 10.5, 10.4, 100.0, F2),
        ("A", T0 + dt.timedelta(days=1), NAN, 12.0, 9.0, 11.0, NAN, NAN, F1),
    ]
    bars = equity.clean_bars(raw_bars(spark, rows)).orderBy("ts").collect()
    assert len(bars) == 2
    assert bars[0]["adj_close"] == 10.4 and bars[0]["fetched_at"] == F2
    assert bars[1]["open"] is None and bars[1]["adj_close"] is None and bars[1]["volume"] is None


def test_invalid_current_versions_go_to_quarantine(spark):
    rows = [
        ("A", T0, 10.0, 11.0, 9.0, 10.5, 10.5, 100.0, F1),
        ("A", T0, 10.0, 8.0, 9.0, 10.5, 10.5, 100.0, F2),
        ("B", T0, -1.0, 11.0, 9.0, 10.5, 10.5, 100.0, F1),
        ("C", T0, 10.0, 8.0, 9.0, 10.5, 10.5, 100.0, F1),
        ("C", T0, 10.0, 11.0, 9.0, 10.5, 10.5, 100.0, F2),
        ("D", T0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, F1),
        ("E", T0, 10.0, NAN, 9.0, 10.5, 10.5, 100.0, F1),
    ]
    raw = raw_bars(spark, rows)
    bars = {r["symbol"] for r in equity.clean_bars(raw).collect()}
    bad = {r["symbol"]: r["reason"] for r in equity.quarantined_bars(raw).collect()}
    assert bars == {"C", "D", "E"}
    assert bad == {"A": "high_below_low", "B": "negative_price"}


def test_merge_equals_loading_everything_and_is_idempotent(spark):
    rows = [
        ("A", T0, 10.0, 11.0, 9.0, 10.5, 10.5, 100.0, F1),
        ("A", T0, 10.0, 8.0, 9.0, 10.5, 10.5, 100.0, F2),
        ("B", T0, 10.0, 8.0, 9.0, 10.5, 10.5, 100.0, F1),
        ("B", T0, 10.0, 11.0, 9.0, 10.5, 10.0, 100.0, F2),
        ("C", T0, 10.0, 11.0, 9.0, 10.5, 10.5, 100.0, F2),
    ]
    raw = raw_bars(spark, rows)
    old = raw.where(raw.fetched_at < F2)
    new = raw.where(raw.fetched_at >= F2)
    bars, quarantine = equity.split_current(old)
    merged, merged_q = equity.merge_bars(bars, quarantine, new)
    again, again_q = equity.merge_bars(merged, merged_q, new)
    want = sorted(map(tuple, equity.clean_bars(raw).collect()))
    assert sorted(map(tuple, merged.collect())) == want
    assert sorted(map(tuple, again.collect())) == want
    assert {r["symbol"] for r in again_q.collect()} == {"A"}


def lines(spark, rows):
    return spark.createDataFrame(rows, schemas.WATCHLIST_LINES)


def test_watchlist_first_token_and_first_position(spark):
    # Watchlist lines made up for the test, with odd spacing, blanks and a repeat.
    rows = [
        (1, "equity", 1, "  ABC Alpha Corp\tTech"),
        (2, "equity", 2, ""),
        (3, "equity", 3, "   \t "),
        (4, "equity", 5, "XY.B Holdings"),
        (5, "equity", 7, "ABC Alpha Corporation"),
        (6, "equity", 8, "Q\r"),
        (7, "equity", 9, "abc lower case is another symbol"),
        (8, "crypto", 1, "ZZZ"),
    ]
    got = {r["symbol"]: r["position"] for r in watchlist.universe_from_lines(lines(spark, rows)).collect()}
    assert got == {"ABC": 1, "XY.B": 5, "Q": 8, "abc": 9}


def history_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.PAIR_HISTORY)


def payload(bars, response="Success"):
    return json.dumps({"Response": response, "Message": "", "Data": {"Aggregated": False, "Data": bars}})


def bar(day, close, zero=False):
    t = int(dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc).timestamp())
    if zero:
        return {"time": t, "high": 0, "low": 0, "open": 0, "volumefrom": 0, "volumeto": 0, "close": 0}
    return {"time": t, "high": close + 1, "low": close - 1, "open": close, "volumefrom": 5, "volumeto": 50, "close": close}


def test_payload_decode_latest_fetch_wins_and_bad_payloads_quarantined(spark):
    # Vendor responses made up for the test; ``cut`` is deliberately truncated.
    good1 = payload([bar(1, 0, zero=True), bar(2, 10.0), bar(3, 11.0)])
    good2 = payload([bar(3, 11.5), bar(4, 12)])
    error = json.dumps({"Response": "Error", "Message": "no data", "Data": {}})
    cut = good1[: len(good1) // 2]
    rows = [
        (1, "X", "USD", None, dt.datetime(2024, 1, 3, 12), 1000, good1),
        (2, "X", "USD", None, dt.datetime(2024, 1, 4, 12), 1000, good2),
        (3, "X", "USD", None, dt.datetime(2024, 1, 5, 12), 1000, error),
        (4, "X", "USD", None, dt.datetime(2024, 1, 6, 12), 1000, cut),
        (5, "X", "USD", "Ex", dt.datetime(2024, 1, 6, 12), 1000, good1),
    ]
    hist = history_rows(spark, rows)
    got = {(r["exchange"], r["ts"].day): (r["close"], r["fetch_id"]) for r in pairs.crypto_bars(hist).collect()}
    assert got == {
        (None, 2): (10.0, 1), (None, 3): (11.5, 2), (None, 4): (12.0, 2),
        ("Ex", 2): (10.0, 5), ("Ex", 3): (11.0, 5),
    }
    bad = {r["fetch_id"]: (r["reason"], r["message"]) for r in pairs.payload_quarantine(hist).collect()}
    assert bad == {3: ("error_response", "no data"), 4: ("unparseable", None)}
    revisions = pairs.bar_revisions(hist).collect()
    assert [(r["ts"].day, r["n_payloads"], r["final_close"]) for r in revisions] == [(3, 2, 11.5)]


def test_payloads_with_text_behind_their_object_are_unparseable(spark):
    """Stored bodies that were glued together or cut off; made up for the test."""
    good = payload([bar(1, 5.0)])
    bodies = [good, f" {good}\n", good + " x", good + good, good + "}", good[:-3], "", "[]", '{"Response": "Error", "Message": "m", "Data": "none"}']
    hist = spark.createDataFrame([(k, body) for k, body in enumerate(bodies)], "fetch_id long, payload string")
    found = pairs.parse_responses(hist).orderBy("fetch_id").collect()
    assert [r.reason for r in found] == [None, None, *["unparseable"] * 5, "error_response", "error_response"]
    assert [len(r.bars or []) for r in found[:3]] == [1, 1, 0] and found[-1].message == "m"


def test_universe_from_a_plain_text_file(spark, tmp_path):
    # A made-up watchlist file: odd spacing, a blank line, a repeat and a non-ASCII name.
    text = "AAA  Alpha Inc\tTech\n\nB.C Beta Corp\n  DDD Łódź Works\nAAA Alpha again\n"
    path = tmp_path / "list.txt"
    path.write_text(text, encoding="utf-8")
    got = watchlist.universe_from_text(spark.read.text(str(path))).orderBy("position").collect()
    assert [r["symbol"] for r in got] == ["AAA", "B.C", "DDD"]


def test_an_empty_rerun_withdraws_its_partition_only(spark, tmp_path):
    path = str(tmp_path / "signals")
    rows = spark.createDataFrame([("equity", "A"), ("equity", "B")], "screen string, symbol string")
    tables.replace_partition(rows, path, screen="equity")
    tables.replace_partition(spark.createDataFrame([("crypto", "C")], rows.schema), path, screen="crypto")
    assert tables.replace_partition(rows.where("false"), path, screen="equity").count() == 0
    assert [tuple(r) for r in spark.read.parquet(path).select("screen", "symbol").collect()] == [("crypto", "C")]
