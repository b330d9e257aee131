"""The raw socket log as typed tables, one for each kind of message, from one write.

All tables lie under one folder, partitioned by table name. A field has the same type in every table, so a single write fills them all,
and each table is read with its own declared schema. Broken and unknown messages are kept as text in ``rejected``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bourse.functions.numeric import round_half_away
from bourse.operators.feed import instant_from_json, json_field
from bourse.sources import tables as tb

#: Replies of the server to requests; they carry an ``action``.
CONTROL_ACTIONS = ("subscribed", "ping", "pong", "error")
#: Table of each message tag.
TAGS = {
    "t": "trade", "te": "trade_extra", "e": "expected_price", "sd": "security_definition", "q": "quote", "b": "ohlc", "bc": "ohlc_closed",
    "o": "order", "p": "position", "mi": "market_index", "a": "account", "f": "foreign",
}
_TRADE = "marketId boardId isin symbol matchPrice matchQtty totalVolumeTraded grossTradeAmount highestPrice lowestPrice openPrice tradingSessionId"
_OHLC = "symbol resolution open high low close volume time type lastUpdated"
#: The fields of each table, by their names in the messages.
FIELDS = {name: fields.split() for name, fields in {
    "trade": _TRADE,
    "trade_extra": f"{_TRADE} side avgPrice",
    "expected_price": "marketId boardId isin symbol closePrice expectedMatchPrice expectedMatchQtty",
    "security_definition": "marketId boardId symbol isin productGrpId securityGroupId basicPrice ceilingPrice floorPrice openInterestQuantity securityStatus "
                           "symbolAdminStatusCode symbolTradingMethodStatusCode symbolTradingSanctionStatusCode finalTradeDate listingDate",
    "quote": "marketId boardId symbol isin bid offer totalBidQtty totalOfferQtty",
    "ohlc": _OHLC,
    "ohlc_closed": _OHLC,
    "order": "id side accountNo symbol price priceSecure averagePrice quantity fillQuantity canceledQuantity leaveQuantity orderType orderStatus "
             "loanPackageId marketType transDate createdDate modifiedDate",
    "position": "symbol quantity averagePrice marketValue costBasis unrealizedPl unrealizedPlPercent timestamp",
    "market_index": "indexName changedRatio changedValue fluctuationSteadinessIssueCount fluctuationDownIssueCount fluctuationUpIssueCount "
                    "lowestValueIndexes highestValueIndexes priorValueIndexes valueIndexes grossTradeAmount totalVolumeTraded currencyCode "
                    "indexTypeCode marketId tradingSessionId transactTime",
    "account": "cash buyingPower portfolioValue equity timestamp",
    "foreign": "marketId boardId tradingSessionId symbol transactTime foreignInvestorTypeCode sellVolume sellTradedAmount buyVolume buyTradedAmount "
               "totalSellVolume totalSellTradedAmount totalBuyVolume totalBuyTradedAmount foreignerOrderLimitQuantity foreignerBuyPossibleQuantity",
    "control": "action payload",
    "rejected": "payload",
}.items()}
_LEVELS = "array<struct<price:double,quantity:bigint>>"
#: Types of the fields that aren't text.
_TYPES = {name: kind for kind, names in {
    "double": "matchPrice grossTradeAmount highestPrice lowestPrice openPrice avgPrice closePrice expectedMatchPrice basicPrice ceilingPrice floorPrice "
              "open high low close price priceSecure averagePrice marketValue costBasis unrealizedPl unrealizedPlPercent changedRatio changedValue "
              "lowestValueIndexes highestValueIndexes priorValueIndexes valueIndexes cash buyingPower portfolioValue equity sellTradedAmount "
              "buyTradedAmount totalSellTradedAmount totalBuyTradedAmount",
    "bigint": "matchQtty totalVolumeTraded expectedMatchQtty openInterestQuantity totalBidQtty totalOfferQtty volume lastUpdated quantity fillQuantity "
              "canceledQuantity leaveQuantity fluctuationSteadinessIssueCount fluctuationDownIssueCount fluctuationUpIssueCount sellVolume buyVolume "
              "totalSellVolume totalBuyVolume foreignerOrderLimitQuantity foreignerBuyPossibleQuantity",
    "date": "finalTradeDate listingDate transDate",
    "timestamp": "time timestamp createdDate modifiedDate transactTime",
    _LEVELS: "bid offer",
}.items() for name in names.split()}
#: The price that a table is summed up by.
_PRICES = {"trade": "matchPrice", "trade_extra": "matchPrice", "security_definition": "basicPrice", "market_index": "valueIndexes", "order": "price", "ohlc": "close", "ohlc_closed": "close"}


def column_name(field: str) -> str:
    """``matchPrice`` as ``match_price``."""
    return re.sub("([A-Z])", r"_\1", field).lower()


def table_schema(name: str) -> StructType:
    """Declared schema of a typed table: number and arrival of the message, then its fields."""
    fields = ", ".join(f"`{column_name(f)}` {_TYPES.get(f, 'string')}" for f in FIELDS[name])
    return StructType.fromDDL(f"seq bigint, received_at timestamp, {fields}")


def _value(field: str) -> Column:
    kind, path = _TYPES.get(field, "string"), f"$.{field}"
    if field == "payload":
        return F.col("payload")
    if field in ("open", "high", "low", "close"):
        return round_half_away(json_field(path, "double"), 2)
    if kind == _LEVELS:
        levels = json_field(path, "array<struct<price double, qtty bigint>>")
        return F.transform(levels, lambda x: F.struct(x["price"].alias("price"), x["qtty"].alias("quantity")))
    if field == "transactTime":
        return F.coalesce(F.timestamp_millis(json_field(path, "bigint")), instant_from_json(path))
    if kind == "timestamp":
        return instant_from_json(path)
    if kind == "date":
        return F.date_from_unix_date(F.floor(F.unix_seconds(instant_from_json(path)) / 86400).cast("int"))
    return json_field(path, kind)


def table_of_message() -> Column:
    """The table that a message with the parsed payload ``v`` belongs to."""
    is_object = F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    is_text = F.coalesce(F.schema_of_variant(F.variant_get("v", "$.T", "variant")) == "STRING", F.lit(False))
    tags = F.create_map(*[F.lit(x) for pair in TAGS.items() for x in pair])
    known = F.when(is_text, F.try_element_at(tags, json_field("$.T", "string")))
    control = F.coalesce(json_field("$.action", "string").isin(*CONTROL_ACTIONS), F.lit(False))
    return F.when(is_object & control, "control").when(is_object & known.isNotNull(), known).otherwise("rejected")


def feed_rows(log: DataFrame) -> DataFrame:
    """Every message of ``log(seq, received_at, payload)`` with its ``table_name`` and the columns of all tables, in order of tables.

    Messages are gathered and sorted by table as they came, and only then spread over the columns of all tables: rows with all those
    columns take several times the memory. A table name is never null, so the writer takes this order and doesn't sort again.
    """
    table = F.coalesce(table_of_message(), F.lit("rejected"))
    named = log.select("seq", "received_at", "payload", F.try_parse_json("payload").alias("v")).select("seq", "received_at", "payload", table.alias("table_name"))
    routed = named.hint("rebalance", "table_name").sortWithinPartitions("table_name").withColumn("v", F.try_parse_json("payload"))
    users = {f: [t for t, fields in FIELDS.items() if f in fields] for fields in FIELDS.values() for f in fields}
    columns = [F.when(F.col("table_name").isin(*tables), _value(f)).alias(column_name(f)) for f, tables in users.items()]
    return routed.select("seq", "received_at", *columns, "table_name")


def write_feed_tables(log: DataFrame, path: str) -> None:
    """Write every message of ``log(seq, received_at, payload)`` to its table under ``path``, replacing what is there.

    Fields of another type than declared become null. Tables without messages are written too, empty.
    """
    feed_rows(log).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("table_name").parquet(path)
    for name in FIELDS:
        if not tb.path_exists(log.sparkSession, f"{path}/table_name={name}"):
            log.sparkSession.createDataFrame([], table_schema(name)).write.parquet(f"{path}/table_name={name}")


def read_feed_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(table_schema(name)).parquet(f"{path}/table_name={name}")


def feed_table_report(spark: SparkSession, path: str) -> DataFrame:
    """What each table received: messages, least and greatest number, and the sum of its prices."""
    prices = sorted({column_name(f) for f in _PRICES.values()})
    schema = StructType.fromDDL("seq bigint, table_name string, " + ", ".join(f"{p} double" for p in prices))
    price = F.coalesce(*[F.when(F.col("table_name") == t, F.col(column_name(f))) for t, f in _PRICES.items()])
    found = spark.read.schema(schema).parquet(path).groupBy("table_name").agg(
        F.count("*").alias("messages"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.sum(price).alias("price_total")
    )
    names = spark.createDataFrame([(t,) for t in FIELDS], StructType([StructField("table_name", schema["table_name"].dataType)]))
    return names.join(found, "table_name", "left").select(
        "table_name", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"), "first_seq", "last_seq", "price_total"
    )
