"""Splits a table into shards under a byte limit by extendible hashing.

A shard is a prefix of hash bits. Starting from one bucket for all rows, only a bucket over the limit is split, on its next
bit. The split needs no row data: bytes are summed once per directory cell, a prefix long enough that
cells stay well under the limit, and every shorter prefix is a sum of cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.stored import stored

#: Cells are aimed at this part of the limit.
FINENESS = 8
#: Bits of the longest prefix.
DEEPEST = 48


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned(F.col("__hash"), 64 - bits) if bits else F.lit(0).cast("long")


def directory(sizes: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """``(cells, bits)``: for each directory cell its ``shard`` as a string of bits, from ``sizes(__hash, __bytes)``."""
    total = sizes.agg(F.sum("__bytes")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(1, FINENESS * total / limit))))
    while True:
        cells = stored(
            sizes.groupBy(_prefix(bits).alias("__cell")).agg(F.sum("__bytes").alias("bytes"), F.min("__hash").alias("a"), F.max("__hash").alias("b")),
            "shard_cells",
        )
        if bits >= DEEPEST or not cells.filter((F.col("bytes") > limit) & (F.col("a") < F.col("b"))).take(1):
            break
        bits = min(DEEPEST, bits + 4)
    levels = cells.select("__cell", "bytes", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(__cell, {bits} - depth)")
    )
    fits = stored(
        levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes")).filter((F.col("shard_bytes") <= limit) | (F.col("depth") == bits)),
        "shard_prefixes",
    )
    best = levels.join(fits, ["depth", "prefix"]).groupBy("__cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("s"))
    name = F.concat(F.lit("b"), F.expr("if(s.depth = 0, '', lpad(bin(s.prefix), s.depth, '0'))"))
    return stored(best.select("__cell", name.alias("shard"), "s.shard_bytes"), "shard_directory"), bits


def assign_shards(docs: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, ``shard_bytes`` and ``n_bytes``, the size of the row's text.

    Each shard holds at most ``limit`` bytes of text. Rows are hashed on the key and their text, so a key that repeats with
    different texts can be split. Only exact repeats of one row can exceed the limit together, as one text
    longer than the limit does; ``shard_bytes`` then shows it. Null texts have no bytes. Columns of ``docs`` with these
    names are replaced.
    """
    rows = docs.drop("shard", "shard_bytes", "n_bytes").withColumns(
        {"__hash": F.xxhash64(key, "text"), "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")}
    )
    cells, bits = directory(rows.select("__hash", F.col("n_bytes").alias("__bytes")), limit)
    return rows.withColumn("__cell", _prefix(bits)).join(cells, "__cell").drop("__cell", "__hash")


def write_shards(docs: DataFrame, path: str, limit: int, key: str = "doc_id") -> DataFrame:
    """Writes ``docs`` to one folder per shard under ``path`` and returns the table read back from there."""
    placed = assign_shards(docs, limit, key)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
