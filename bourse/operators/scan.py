"""Ordered per-key scans for recurrences (EMA, Wilder RSI, cooldown).

Rows are hash-partitioned by key and sorted by key and time within each partition; a single
``mapInPandas`` pass then walks each partition in order, carrying a small state per key across
Arrow batches. No key's rows are ever gathered into one in-memory group, so a key with a huge
history streams through with constant memory, and there is no per-group call overhead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def clustered(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` and sorted by ``keys + order`` within partitions."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    schema: StructType,
    make_state: Callable[[], object],
    step: Callable[[object, pd.DataFrame], pd.DataFrame],
) -> DataFrame:
    """Apply ``step(state, rows_of_one_key_in_order)`` along an already clustered ``df``.

    ``step`` is called once per run of consecutive rows with the same key inside an Arrow
    batch; the state of a key survives into the next batch when the key continues there.
    """
    key_cols = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = None
        state = None
        for pdf in batches:
            if pdf.empty:
                continue
            kdf = pdf[key_cols]
            change = (kdf != kdf.shift()).any(axis=1)
            seg = change.cumsum()
            outs = []
            for _, part in pdf.groupby(seg, sort=False):
                k = tuple(part.iloc[0][key_cols])
                if k != current_key:
                    current_key, state = k, make_state()
                outs.append(step(state, part))
            if outs:
                yield pd.concat(outs, ignore_index=True)[schema.fieldNames()]

    return df.mapInPandas(run, schema)
