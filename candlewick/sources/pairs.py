"""Stored crypto history responses: decode, quarantine and merge into daily bars.

A response is good when it parses as JSON, ``Response`` is ``Success`` and
``Data.Data`` is an array.  Bodies are read with ``from_json`` against a
declared schema (a cut-off body gives NULL fields instead of an error), as one
field of an object that a mark closes: ``from_json`` stops reading after the
object, so only the mark tells a whole body from one with text behind it.  Each
element is a bar at its epoch second; elements with every number 0 are
pre-listing placeholders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import schemas

BAR_VALUES = ["open", "high", "low", "close", "volume_from", "volume_to"]


RESPONSE = f"struct<Response: string, Message: string, Data: struct<Data: array<{schemas.HISTORY_BAR}>>>"
CLOSED = "end of response"


def parse_responses(history: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a good payload), ``message`` and the decoded ``bars`` array.

    ``from_json`` reads the body against the declared response schema; a
    payload is good when ``Response`` is 'Success' and ``Data.Data`` came out
    as an array.  A body that is not one JSON value, because it is cut off or
    goes on behind it, is 'unparseable'.
    """
    doc, whole = F.col("_doc.body"), F.coalesce(F.col(f"_doc.`{CLOSED}`"), F.lit(False))
    good = whole & F.coalesce(doc["Response"] == "Success", F.lit(False)) & doc["Data"]["Data"].isNotNull()
    reason = F.when(~whole, F.lit("unparseable")).when(~good, F.lit("error_response"))
    closed = F.concat(F.lit('{"body":'), "payload", F.lit(f',"{CLOSED}":true}}'))
    return (
        history.withColumn("_doc", F.from_json(closed, f"struct<body: {RESPONSE}, `{CLOSED}`: boolean>"))
        .withColumn("reason", reason)
        .withColumn("message", F.when(F.col("reason") == "error_response", doc["Message"]))
        .withColumn("bars", F.when(good, doc["Data"]["Data"]))
        .drop("_doc")
    )


def payload_quarantine(history: DataFrame) -> DataFrame:
    """Stored responses that cannot be used, with the reason and the vendor message."""
    return unusable(parse_responses(history))


def unusable(parsed: DataFrame) -> DataFrame:
    """The quarantine of responses that are parsed already."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "fetch_id", "symbol", "currency", "exchange", "fetched_at", "reason", "message"
    )


def response_bars(history: DataFrame) -> DataFrame:
    """Every bar element of every good response, placeholders dropped."""
    return parsed_bars(parse_responses(history))


def parsed_bars(parsed: DataFrame) -> DataFrame:
    """The bar elements of responses that are parsed already."""
    elements = parsed.where(F.col("reason").isNull()).select(
        "fetch_id", "symbol", "currency", "exchange", "fetched_at", F.explode("bars").alias("b")
    )
    bars = elements.select(
        "symbol",
        "currency",
        "exchange",
        F.timestamp_seconds(F.col("b.time")).alias("ts"),
        F.col("b.open").alias("open"),
        F.col("b.high").alias("high"),
        F.col("b.low").alias("low"),
        F.col("b.close").alias("close"),
        F.col("b.volumefrom").alias("volume_from"),
        F.col("b.volumeto").alias("volume_to"),
        "fetched_at",
        "fetch_id",
    ).where(F.col("ts").isNotNull())
    placeholder = F.lit(True)
    for c in BAR_VALUES:
        placeholder = placeholder & F.coalesce(F.col(c) == 0, F.lit(False))
    return bars.where(~placeholder)


def crypto_bars(history: DataFrame) -> DataFrame:
    """One daily bar per market and ts; the latest fetch (then greatest fetch_id) wins."""
    return latest_fetch(response_bars(history))


def latest_fetch(keyed: DataFrame) -> DataFrame:
    """The bar of the latest fetch for each market and ts."""
    winner = F.max_by(F.struct(*BAR_VALUES, "fetch_id"), F.struct("fetched_at", "fetch_id")).alias("v")
    return keyed.groupBy("symbol", "currency", "exchange", "ts").agg(winner).select(
        "symbol", "currency", "exchange", "ts", *[f"v.{c}" for c in BAR_VALUES], "v.fetch_id"
    )


def bar_revisions(history: DataFrame) -> DataFrame:
    """Market days whose close differs between the responses that hold them."""
    keyed = response_bars(history)
    return (
        keyed.groupBy("symbol", "currency", "exchange", "ts")
        .agg(
            F.count("*").alias("n_payloads"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.count_distinct("close").alias("_n_close"),
            F.max_by("close", F.struct("fetched_at", "fetch_id")).alias("final_close"),
        )
        .where(F.col("_n_close") >= 2)
        .drop("_n_close")
    )


def last_n_bars(bars: DataFrame, keys: list[str], n: int, as_of=None, order: str = "ts") -> DataFrame:
    """Keep each series' latest n bars on or before ``as_of`` (a date, or None for all)."""
    if as_of is not None:
        bars = bars.where(F.col(order) < F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp"))
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return bars.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def fetch_plan(history: DataFrame, days: int = 2000, limit: int = 1000) -> DataFrame:
    """The fewest requests of up to ``limit`` days that fill each market's holes in the last ``days`` full days.

    A day is covered when a usable response fetched later holds an element for
    it, placeholders included.  Each request starts on the first day still
    missing, so none can be saved.  A market's list of days is bounded by ``days``.
    """
    market = ["symbol", "currency", "exchange"]
    end = F.lit(history.select(F.to_date(F.max("fetched_at")).alias("d")).first()["d"]).cast("date")
    parsed = parse_responses(history).select(*market, "fetched_at", F.explode_outer("bars.time").alias("time"))
    day = F.to_date(F.timestamp_seconds("time"))
    held = F.when((day < F.to_date("fetched_at")) & (day >= F.date_sub(end, days)) & (day < end), day)
    covered = parsed.groupBy(*market, held.alias("day")).agg(F.lit(1)).groupBy(*market).agg(F.collect_set("day").alias("covered"))
    wanted = F.sequence(F.date_sub(end, days), F.date_sub(end, 1))
    missing = covered.where(end.isNotNull()).select(*market, F.array_except(wanted, "covered").alias("missing"))

    def request(starts, day):
        reached = F.coalesce(day < F.date_add(F.try_element_at(starts, F.lit(-1)), limit), F.lit(False))
        return F.when(reached, starts).otherwise(F.array_append(starts, day))

    starts = F.aggregate("missing", F.array().cast("array<date>"), request)
    requests = missing.select(*market, "missing", F.posexplode(starts).alias("pos", "first_day"))
    within = F.filter("missing", lambda x: (x >= F.col("first_day")) & (x < F.date_add("first_day", limit)))
    return requests.select(
        *market, (F.col("pos") + 1).cast("long").alias("request_no"), "first_day",
        F.array_max(within).alias("last_day"), F.size(within).cast("long").alias("n_missing"),
    )
