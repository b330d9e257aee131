"""Mixes sources to target weights by Poisson replication, with DataFrame functions only.

A source with n documents and a target share w of N output documents repeats each of its documents N * w / n times on
average. Each document draws its own count from a Poisson distribution with that mean, by inverting the distribution
at a number hashed from the document and a seed. The draw needs no knowledge of other rows, so it is the same
after a lost task is run again, and no source is ever gathered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.stored import stored

#: A higher mean is drawn as a sum of parts with at most this mean each.
PART_MEAN = 16.0
#: Counts per part; the chance of a higher one is below 1e-16.
MOST = 72


def balanced_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """``source, weight``: each source's share in proportion to its document count to ``power``.

    1 keeps the present mix and 0 gives every source the same share. Null is a source of its own.
    """
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def _cumulative(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson distribution."""
    log_factorials = F.array(*[F.lit(math.lgamma(k + 1)) for k in range(MOST)])
    chances = F.transform(log_factorials, lambda f, k: F.exp(k * F.log(mean) - mean - f))
    return F.transform(chances, lambda _, k: F.aggregate(F.slice(chances, 1, k + 1), F.lit(0.0), lambda a, b: a + b))


def mix_sources(docs: DataFrame, weights: DataFrame, total: int | None = None, seed: int = 17, copy: str = "copy") -> DataFrame:
    """``docs`` repeated to the weights and shuffled; adds a column named ``copy``, 1 for a document's first copy.

    ``weights(source, weight)`` need not add up to 1. ``total`` is the expected number of output rows, as many as
    in ``docs`` by default. A source without a weight, or with one that isn't positive, gives no rows; null is a source.
    Rows come back in an order that depends only on their doc_id, text, copy and the seed. Rows equal in doc_id and text draw the
    same count. A column of ``docs`` named like ``copy`` is replaced.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    shares = weights.filter("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    rates = counts.join(shares, counts["source"].eqNullSafe(shares["source"])).select(counts["source"], "n", "weight")
    sums = rates.agg(F.sum("weight").alias("w")), counts.agg(F.sum("n").alias("n"))
    rate = F.lit(float(total)) if total is not None else sums[1].scalar()
    rates = stored(rates.withColumn("mean", rate * F.col("weight") / sums[0].scalar() / F.col("n")), "mixing_rates")
    parts = F.greatest(F.ceil(F.col("mean") / PART_MEAN), F.lit(1)).cast("int")
    rates = rates.select(F.col("source").alias("__source"), parts.alias("__parts"), _cumulative(F.col("mean") / parts).alias("__cumulative"))

    def uniform(part: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text", part), 11)
        return bits.cast("double") * (2.0**-53)

    def draw(part: Column) -> Column:
        u = uniform(part)
        return F.size(F.filter("__cumulative", lambda c: c <= u))

    count = F.aggregate(F.sequence(F.lit(1), F.col("__parts")), F.lit(0), lambda sum_, part: sum_ + draw(part))
    return (
        docs.join(rates, docs["source"].eqNullSafe(rates["__source"]))
        .withColumn("__count", count)
        .filter("__count > 0")
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("__count"))))
        .orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "text", copy), "doc_id", copy)
        .select(*[c for c in docs.columns if c != copy], copy)
    )
