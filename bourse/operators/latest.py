"""Latest version of a row per key, as one hash aggregation.

``max_by(struct(all columns), struct(ordering columns))`` is computed with a partial aggregate
before the shuffle, so a key with millions of versions is reduced on the map side and never
gathered into one task. The whole winning row is taken, so columns are never mixed across
versions. Struct ordering puts nulls lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are greatest.

    Remaining columns are appended to the ordering so that full ties are broken the same way
    on every run, whatever the input order or partitioning.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    named = [c for c in order if isinstance(c, str)]
    rest = [c for c in df.columns if c not in keys and c not in named]
    rank = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in rest])
    winner = F.max_by(F.struct(*[F.col(c) for c in df.columns if c not in keys]), rank)
    return (
        df.groupBy(*keys)
        .agg(winner.alias("_w"))
        .select(*keys, "_w.*")
        .select(*df.columns)
    )
