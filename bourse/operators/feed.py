"""Raw market-data socket log: split by message tag into typed tables.

Each payload is parsed once into a ``VARIANT`` (``try_parse_json``: broken JSON gives null), and
each table reads its fields with ``try_variant_get``, so a field of an unexpected type becomes
null instead of failing the job. Tags: ``q`` quote, ``t`` trade, ``te`` trade with side,
``b``/``bc`` candle (forming/closed), ``mi`` market index, ``f`` foreign flows, ``e`` expected
price, ``sd`` security definition, ``o`` order; messages without a tag are control messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.timeutil import local_date


def parsed(log: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed payload, null when broken) and ``tag``.

    ``tag`` is T when the payload is a JSON object with a string T, ``control`` for an object
    without one, and ``broken`` when the payload does not parse as an object.
    """
    v = F.try_parse_json("payload")
    df = log.withColumn("v", v)
    is_obj = F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    t_type = F.schema_of_variant(F.variant_get("v", "$.T", "variant"))
    t = F.try_variant_get("v", "$.T", "string")
    tag = (
        F.when(~is_obj, F.lit("broken"))
        .when(F.coalesce(t_type == "STRING", F.lit(False)), t)
        .otherwise(F.lit("control"))
    )
    return df.withColumn("tag", tag)


def json_field(path: str, typ: str) -> Column:
    """A field of the parsed payload ``v``; null if it is absent or of another type."""
    return F.try_variant_get("v", path, typ)


def _board_filter(df: DataFrame, board: str | None) -> DataFrame:
    return df if board is None else df.where(json_field("$.boardId", "string") == F.lit(board))


def instant_from_json(path: str) -> Column:
    """A time given as ISO text, epoch seconds or ``{seconds, nanos}``; anything else is null."""
    kind = F.schema_of_variant(F.variant_get("v", path, "variant"))
    text = json_field(path, "string")
    as_text = F.when(kind == "STRING", F.try_to_timestamp(text))
    as_number = F.when(kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"),
                       F.timestamp_micros((json_field(path, "double") * 1_000_000).cast("long")))
    secs = json_field(f"{path}.seconds", "bigint")
    nanos = F.coalesce(json_field(f"{path}.nanos", "bigint"), F.lit(0))
    as_obj = F.when(kind.startswith("OBJECT") & secs.isNotNull(),
                    F.timestamp_micros(secs * 1_000_000 + F.floor(nanos / 1000).cast("long")))
    return F.coalesce(as_text, as_number, as_obj)


def _levels(path: str) -> Column:
    return json_field(path, "array<struct<price double, qtty bigint>>")


def quotes(p: DataFrame, board: str | None = None) -> DataFrame:
    q = _board_filter(p.where(F.col("tag") == "q"), board)
    return q.select(
        "seq", "received_at",
        json_field("$.symbol", "string").alias("symbol"),
        json_field("$.boardId", "string").alias("board_id"),
        F.transform(_levels("$.bid"), lambda x: F.struct(x["price"].alias("price"), x["qtty"].alias("quantity"))).alias("bid"),
        F.transform(_levels("$.offer"), lambda x: F.struct(x["price"].alias("price"), x["qtty"].alias("quantity"))).alias("offer"),
        json_field("$.totalBidQtty", "bigint").alias("total_bid_qty"),
        json_field("$.totalOfferQtty", "bigint").alias("total_offer_qty"),
    )


def quote_spread(p: DataFrame, board: str | None = None) -> DataFrame:
    """Best bid and ask (the first level of each side) and their spread, per quote message."""
    q = quotes(p, board)
    bid = F.try_element_at("bid", F.lit(1))
    ask = F.try_element_at("offer", F.lit(1))
    return q.select(
        "seq", "symbol", "board_id",
        bid["price"].alias("best_bid"), bid["quantity"].alias("bid_qty"),
        ask["price"].alias("best_ask"), ask["quantity"].alias("ask_qty"),
        (ask["price"] - bid["price"]).alias("spread"),
    )


def foreign_flows(p: DataFrame, board: str | None = None) -> DataFrame:
    f = _board_filter(p.where(F.col("tag") == "f"), board)
    return f.select(
        "seq", "received_at",
        json_field("$.symbol", "string").alias("symbol"),
        json_field("$.boardId", "string").alias("board_id"),
        F.timestamp_millis(json_field("$.transactTime", "bigint")).alias("transact_time"),
        json_field("$.buyVolume", "bigint").alias("buy_volume"),
        json_field("$.sellVolume", "bigint").alias("sell_volume"),
        json_field("$.buyTradedAmount", "double").alias("buy_amount"),
        json_field("$.sellTradedAmount", "double").alias("sell_amount"),
        json_field("$.foreignerBuyPossibleQuantity", "bigint").alias("foreign_room"),
    )


# Table each tag is decoded into.
TAG_TABLES = {
    "q": "quotes", "t": "trades", "te": "trades", "b": "candles", "bc": "candles",
    "mi": "market_indices", "f": "foreign_flows", "e": "expected_prices",
    "sd": "security_definitions", "o": "orders", "control": "control_messages", "broken": "rejected",
}


def decoded_envelope(log: DataFrame) -> DataFrame:
    """One row per message: its tag, target table, symbol, board and main price and quantity.

    Unknown tags are kept with a null table, so nothing is silently lost.
    """
    p = parsed(log)
    mapping = F.create_map(*[F.lit(x) for kv in TAG_TABLES.items() for x in kv])
    price = F.coalesce(
        json_field("$.matchPrice", "double"), json_field("$.close", "double"), json_field("$.valueIndexes", "double"),
        json_field("$.expectedMatchPrice", "double"), json_field("$.price", "double"), json_field("$.basicPrice", "double"),
    )
    qty = F.coalesce(
        json_field("$.matchQtty", "bigint"), json_field("$.volume", "bigint"), json_field("$.expectedMatchQtty", "bigint"),
        json_field("$.quantity", "bigint"), json_field("$.totalVolumeTraded", "bigint"),
    )
    return p.select(
        "seq", "received_at", "tag",
        F.try_element_at(mapping, F.col("tag")).alias("table_name"),
        F.coalesce(json_field("$.symbol", "string"), json_field("$.indexName", "string")).alias("symbol"),
        json_field("$.boardId", "string").alias("board_id"),
        price.alias("price"),
        qty.alias("quantity"),
        (F.col("tag") != "broken").alias("accepted"),
    )


def foreign_flow_daily(p: DataFrame) -> DataFrame:
    """Per symbol and local day: what foreign investors bought and sold, and the balance. All boards count together."""
    totals = ["buy_volume", "sell_volume", "buy_amount", "sell_amount"]
    flows = foreign_flows(p).where(F.col("symbol") != "")
    per_day = flows.groupBy("symbol", local_date(F.col("received_at")).alias("day")).agg(
        F.count("*").alias("messages"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in totals]
    )
    return per_day.select(
        "*", (F.col("buy_volume") - F.col("sell_volume")).alias("net_volume"),
        (F.col("buy_amount") - F.col("sell_amount")).alias("net_amount"),
    )


def message_counts(log: DataFrame) -> DataFrame:
    """Messages per arrival minute and tag; broken and control messages counted apart."""
    p = parsed(log)
    return p.groupBy(F.date_trunc("minute", "received_at").alias("minute"), "tag").agg(F.count("*").alias("n"))
