"""Vendor responses of differing layouts, brought to one declared layout, united and landed.

A response is a table as the vendor names and types it. Headers are matched without case, surrounding spaces and, for spaces
inside, as underscores. A known other name stands for a column only if the column itself is absent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField, StructType

from bourse.functions.parsing import day_from_text, day_from_text_or_dmy, number_from_text
from bourse.functions.timeutil import timestamp_literal


class MissingColumns(ValueError):
    """A response lacks required columns."""


@dataclass(frozen=True)
class Layout:
    """Columns of a landed table that come from the vendor, their other names and which of them a response must have."""

    name: str
    columns: str
    aliases: dict[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


BARS = Layout(
    "daily bars", "symbol string, time date, open double, high double, low double, close double, volume bigint",
    {"date": "time", "datetime": "time", "trading_date": "time", "open_price": "open", "high_price": "high", "low_price": "low",
     "close_price": "close", "ticker": "symbol"},
    ("symbol", "time", "open", "high", "low", "close", "volume"),
)
EVENTS = Layout(
    "corporate events", "event_id string, symbol string, event_code string, event_title_vi string, value_per_share double, event_date date",
    {"id": "event_id", "ticker": "symbol", "display_date1": "event_date"},
    ("event_id", "event_code", "event_date"),
)
LISTING = Layout(
    "exchange listing", "symbol string, company_name string, exchange_code string",
    {"ticker": "symbol", "organ_name": "company_name", "com_group_code": "exchange_code"}, ("symbol",),
)
LINEAGE = "source string, batch_id string, ingested_at timestamp"


def _typed(c: Column, given: DataType, wanted: DataType) -> Column:
    """A vendor value as the declared type; what can't be read becomes null."""
    kind = wanted.typeName()
    if kind == "date":
        return day_from_text(c.cast("string"))
    if kind == "double":
        return number_from_text(c) if isinstance(given, StringType) else c.cast("double")
    if kind == "long":
        return F.coalesce(F.trim(c).try_cast("long"), number_from_text(c).try_cast("long")) if isinstance(given, StringType) else c.try_cast("long")
    return c.cast(wanted)


def normalized(response: DataFrame, layout: Layout, symbol: Column | None = None, **more: Column) -> DataFrame:
    """``response`` in the columns and types of ``layout``, followed by the columns ``more``.

    ``symbol`` is what the request asked for; it counts if the response doesn't name its symbol. Columns that are neither declared nor
    required are left out, and declared ones that are absent are null. Of headers that are equal once cleaned, the first counts.
    """
    found: dict[str, StructField] = {}
    for f in response.schema.fields:
        found.setdefault("_".join(f.name.strip().lower().split(" ")), f)
    for other, name in layout.aliases.items():
        if other in found and name not in found:
            found[name] = found.pop(other)
    values = {name: _typed(response[f"`{f.name}`"], f.dataType, layout.schema[name].dataType) for name, f in found.items() if name in layout.schema.names}
    if symbol is not None:
        values.setdefault("symbol", symbol)
    missing = sorted(set(layout.required) - values.keys())
    if missing:
        raise MissingColumns(f"a response for {layout.name} lacks the columns {missing}")
    columns = [values.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in layout.schema.fields]
    return response.select(*columns, *[c.alias(name) for name, c in more.items()])


def _wider(a: DataType, b: DataType) -> DataType:
    """A type that holds the values of both: the wider number, else text."""
    if a == b or b.typeName() == "void":
        return a
    if a.typeName() == "void":
        return b
    if isinstance(a, NumericType) and isinstance(b, NumericType):
        whole = ("byte", "short", "integer", "long")
        if a.typeName() in whole and b.typeName() in whole:
            return max(a, b, key=lambda t: whole.index(t.typeName()))
        return StructType.fromDDL("x double")["x"].dataType
    return StringType()


def union_batches(spark: SparkSession, batches: Sequence[DataFrame], schema: StructType) -> DataFrame:
    """All rows of all batches, matched by column name; repeats are kept.

    A column takes the widest of its types: the wider number, or text if the types don't mix. A column that a batch lacks is null
    there. ``schema`` gives the columns that are always there, and their types if no batch has them; without batches it is an empty table.
    """
    types: dict[str, DataType] = {}
    for batch in batches:
        for f in batch.schema.fields:
            types[f.name] = _wider(types[f.name], f.dataType) if f.name in types else f.dataType
    wanted = {f.name: types.get(f.name, f.dataType) for f in schema.fields} | types
    out = spark.createDataFrame([], StructType([StructField(n, t) for n, t in wanted.items()]))
    for batch in batches:
        out = out.unionByName(batch.select(*[(batch[f"`{n}`"] if n in batch.columns else F.lit(None)).cast(t).alias(n) for n, t in wanted.items()]))
    return out


def landing_schema(layout: Layout, more: str = LINEAGE) -> StructType:
    return StructType.fromDDL(f"{layout.columns}, {more}")


def enriched_listing(listing: DataFrame, metadata: DataFrame, watch: Sequence[str] | None = None) -> DataFrame:
    """One row per symbol of ``listing(symbol, exchange_code, source, batch_id)``, with what ``metadata`` knows about it.

    Company name, sector, profile and listing date are each taken by themselves from the metadata: the value with the greatest batch_id
    among those that are neither null nor blank (for the date: readable), ties to the greatest. A symbol in several listing rows takes the
    greatest exchange and source. With ``watch``, only these symbols are kept.
    """
    def cleaned(df: DataFrame, column: str) -> DataFrame:
        out = df.withColumn("symbol", F.upper(F.trim(column)))
        return out if watch is None else out.where(F.col("symbol").isin([x.strip().upper() for x in watch]))

    def newest(value: Column, name: str) -> Column:
        return F.max(F.when(value.isNotNull(), F.struct("batch_id", value.alias("value"))))["value"].alias(name)

    texts = [newest(F.when(F.trim(F.col(c)) != "", F.col(c)), c) for c in ("company_name", "sector_name", "company_profile")]
    known = cleaned(metadata, "ticker").groupBy("symbol").agg(*texts, newest(day_from_text_or_dmy(F.col("listing_date")), "listing_date"))
    listed = cleaned(listing, "symbol").groupBy("symbol").agg(*[F.max(c).alias(c) for c in ("exchange_code", "source", "batch_id")])
    return listed.join(known, "symbol", "left").select(
        "symbol", "company_name", "sector_name", "company_profile", "listing_date", "exchange_code", "source", "batch_id"
    )


def stamp(loaded_at: dt.datetime | None) -> Column:
    """The time of a load, now by default."""
    return F.current_timestamp() if loaded_at is None else timestamp_literal(loaded_at)
