"""Symbol dimension with dense, stable surrogate keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.timeutil import timestamp_literal

DIM_SYMBOL_COLUMNS = [
    "symbol_key", "symbol", "company_name", "sector_name", "company_profile", "listing_date",
    "exchange_code", "listed_status", "updated_at",
]

_PREFIX_LEN = 2


def dense_rank_keys(df: DataFrame, key: str, name: str) -> DataFrame:
    """Number the distinct values of ``key`` 1..N in ascending binary order.

    No task sees the whole table: values are bucketed by their first two characters (bucket
    order agrees with value order), each bucket is numbered on its own, and a small table of
    running bucket sizes, one row per bucket, shifts every bucket into place.
    """
    prefix = F.substring(F.col(key), 1, _PREFIX_LEN)
    distinct = df.select(key).distinct().withColumn("_bucket", prefix)
    sizes = distinct.groupBy("_bucket").agg(F.count("*").alias("_size"))
    starts = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size")).alias("_start"),
    )
    ranked = distinct.join(starts, "_bucket").select(
        key,
        (F.col("_start") + F.row_number().over(Window.partitionBy("_bucket").orderBy(key))).alias("_rank"),
    )
    return df.join(ranked, key).withColumn(name, F.col("_rank").cast("long")).drop("_rank")


def build_dim_symbol(listing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Symbol dimension from current listing rows, keyed 1..N in sorted symbol order."""
    keyed = dense_rank_keys(listing, "symbol", "symbol_key")
    return keyed.withColumn("updated_at", timestamp_literal(as_of)).select(*DIM_SYMBOL_COLUMNS)


def upsert_dim_symbol(existing: DataFrame, listing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type-1 upsert of a new listing into an existing symbol dimension.

    Known symbols keep their key and take every new attribute, nulls included; new symbols get
    the old maximum key plus their rank among the newcomers; symbols missing from the listing
    stay, marked ``DELISTED``. Every row is stamped ``as_of``.
    """
    attrs = [c for c in DIM_SYMBOL_COLUMNS if c not in ("symbol_key", "updated_at")]
    new_rows = listing.select(*attrs)
    keys = existing.select("symbol", "symbol_key")
    known = new_rows.join(keys, "symbol", "inner")
    newcomers = new_rows.join(keys, "symbol", "left_anti")
    offset = existing.select(F.coalesce(F.max("symbol_key"), F.lit(0))).scalar()
    fresh = dense_rank_keys(newcomers, "symbol", "_local_key")
    fresh = fresh.withColumn("symbol_key", (F.col("_local_key") + offset).cast("long")).drop("_local_key")
    gone = (
        existing.join(new_rows.select("symbol"), "symbol", "left_anti")
        .withColumn("listed_status", F.lit("DELISTED"))
        .select(*attrs, "symbol_key")
    )
    return (
        known.unionByName(fresh)
        .unionByName(gone)
        .withColumn("updated_at", timestamp_literal(as_of))
        .select(*DIM_SYMBOL_COLUMNS)
    )
