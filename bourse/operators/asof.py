"""As-of lookups without an inequality join.

Probes and facts of one entity are unioned and ordered by date; the last fact seen before a
probe is carried forward with ``last(..., ignorenulls=True)``. One sort per entity replaces a
join that would compare every probe with every earlier fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(
    probes: DataFrame,
    facts: DataFrame,
    entity: str,
    probe_date: str,
    fact_date: str,
    fact_values: list[str],
    inclusive: bool,
) -> DataFrame:
    """For each probe, the latest fact of its entity dated before (``inclusive``: on or before) it.

    Returns the probe columns plus ``fact_date`` and ``fact_values`` of the match (null if none).
    """
    probe_cols = probes.columns
    p = probes.select(
        F.col(entity).alias("_e"), F.col(probe_date).alias("_d"),
        F.lit(1 if inclusive else 0).alias("_side"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("_probe"),
        F.lit(None).cast(facts.select(F.struct(F.col(fact_date), *[F.col(v) for v in fact_values])).schema[0].dataType).alias("_fact"),
    )
    f = facts.select(
        F.col(entity).alias("_e"), F.col(fact_date).alias("_d"),
        F.lit(0 if inclusive else 1).alias("_side"),
        F.lit(None).cast(p.schema["_probe"].dataType).alias("_probe"),
        F.struct(F.col(fact_date), *[F.col(v) for v in fact_values]).alias("_fact"),
    )
    # On equal dates, facts sort first when inclusive, probes first when strict.
    w = Window.partitionBy("_e").orderBy("_d", "_side").rowsBetween(
        Window.unboundedPreceding, 0
    )
    carried = p.unionByName(f).withColumn("_m", F.last("_fact", ignorenulls=True).over(w))
    return carried.where(F.col("_probe").isNotNull()).select("_probe.*", *[
        F.col(f"_m.{c}").alias(c) for c in [fact_date, *fact_values]
    ])
