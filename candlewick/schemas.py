"""Declared schemas of the stored inputs and of the published tables."""

EQUITY_BARS = (
    "symbol string, ts timestamp, open double, high double, low double, close double, "
    "adj_close double, volume double, fetched_at timestamp"
)

WATCHLIST_LINES = "line_id bigint, list_name string, line_no bigint, line string"

PAIR_HISTORY = (
    "fetch_id bigint, symbol string, currency string, exchange string, fetched_at timestamp, "
    "requested_limit int, payload string"
)

SPOT_QUOTES = "quote_id bigint, symbol string, exchange string, ts timestamp, payload string"

TRADE_TICKS = (
    "tick_id bigint, symbol string, currency string, exchange string, ts timestamp, "
    "price double, size double, side string, received_at timestamp"
)

# One element of the Data.Data array of a stored history response.
HISTORY_BAR = (
    "struct<time: bigint, open: double, high: double, low: double, close: double, "
    "volumefrom: double, volumeto: double>"
)

BAR_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]

CRYPTO_BAR_COLUMNS = ["open", "high", "low", "close", "volume_from", "volume_to"]
MARKET = ["symbol", "currency", "exchange"]

SIGNALS = "screen string, as_of date, rule string, symbol string, ts timestamp"
DIGEST = "screen string, as_of date, subject string, body string"
