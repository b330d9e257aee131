"""Declarative data-quality checks and table suites.

A check yields one outcome row: ``check_name, dimension, passed, severity, message,
failing_rows``. Every row-level check of a suite is counted in **one** aggregation over the
table; uniqueness and foreign keys add one grouped or anti-join count each. Only the outcome
rows, one per check, ever reach the driver. A column the table lacks fails its check instead
of raising.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

ERROR = "error"
WARNING = "warning"

OUTCOME_SCHEMA = StructType([
    StructField("suite", StringType(), False),
    StructField("check_name", StringType(), False),
    StructField("dimension", StringType(), False),
    StructField("passed", BooleanType(), False),
    StructField("severity", StringType(), False),
    StructField("message", StringType(), True),
    StructField("failing_rows", LongType(), False),
])

_OPS = {
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
}


@dataclass(frozen=True)
class Check:
    """One declared rule. ``violation`` marks a bad row; ``grouped`` counts bad keys itself."""

    name: str
    dimension: str
    columns: tuple[str, ...]
    severity: str = ERROR
    violation: object = None  # Callable[[], Column]
    grouped: object = None  # Callable[[DataFrame], DataFrame] giving one row with column n
    counts_rows: bool = True
    message: str = ""
    always_fail: bool = False
    extra: dict = field(default_factory=dict)


def required_columns(columns: Sequence[str]) -> Check:
    return Check(f"required_columns({','.join(columns)})", "completeness", tuple(columns), extra={"required": True})


def not_null(columns: Sequence[str]) -> Check:
    def v():
        cond = F.lit(False)
        for c in columns:
            cond = cond | F.col(c).isNull()
        return cond
    return Check(f"not_null({','.join(columns)})", "completeness", tuple(columns), violation=v,
                 counts_rows=False, message="has nulls")


def unique(columns: Sequence[str]) -> Check:
    def g(df: DataFrame) -> DataFrame:
        dup = df.groupBy(*columns).count().where(F.col("count") > 1)
        return dup.agg(F.count("*").alias("n"))
    return Check(f"unique({','.join(columns)})", "uniqueness", tuple(columns), grouped=g,
                 message="duplicated keys")


def in_range(column: str, min_value=None, max_value=None) -> Check:
    def v():
        c = F.col(column)
        cond = F.lit(False)
        if min_value is not None:
            cond = cond | (c < F.lit(min_value))
        if max_value is not None:
            cond = cond | (c > F.lit(max_value))
        return F.coalesce(cond, F.lit(False))
    lo = "" if min_value is None else f"{min_value}<="
    hi = "" if max_value is None else f"<={max_value}"
    return Check(f"in_range({lo}{column}{hi})", "validity", (column,), violation=v, message="out of range")


def positive(columns: Sequence[str]) -> Check:
    def v():
        cond = F.lit(False)
        for c in columns:
            cond = cond | F.coalesce(F.col(c) <= 0, F.lit(False))
        return cond
    return Check(f"positive({','.join(columns)})", "validity", tuple(columns), violation=v,
                 counts_rows=False, message="must be > 0")


def in_set(column: str, allowed: Sequence[str]) -> Check:
    def v():
        return F.coalesce(~F.col(column).isin(list(allowed)), F.lit(False))
    return Check(f"in_set({column})", "validity", (column,), violation=v, message="value not allowed")


def relation(left: str, op: str, right: str) -> Check:
    name = f"relation({left}{op}{right})"
    if op not in _OPS:
        return Check(name, "consistency", (left, right), always_fail=True, message=f"unknown operator {op}")

    def v():
        return F.coalesce(~_OPS[op](F.col(left), F.col(right)), F.lit(False))
    return Check(name, "consistency", (left, right), violation=v, message="relation broken")


def foreign_key(column: str, reference: DataFrame, reference_column: str, name: str | None = None) -> Check:
    def g(df: DataFrame) -> DataFrame:
        keys = df.select(F.col(column).alias("_k")).where(F.col("_k").isNotNull())
        ref = reference.select(F.col(reference_column).alias("_k"))
        return keys.join(ref, "_k", "left_anti").agg(F.count("*").alias("n"))
    label = name or f"{column}->{reference_column}"
    return Check(f"foreign_key({label})", "consistency", (column,), grouped=g, message="orphan rows")


def matches_date(column: str, expected: dt.date) -> Check:
    def v():
        return F.coalesce(F.col(column) != F.lit(expected), F.lit(False))
    return Check(f"matches_date({column}={expected.isoformat()})", "timeliness", (column,), violation=v,
                 message="rows on another day")


def daily_band(column: str, band: float = 0.07) -> Check:
    def v():
        return F.coalesce(F.abs(F.col(column)) > F.lit(band), F.lit(False))
    return Check(f"daily_band(|{column}|<={band})", "accuracy", (column,), severity=WARNING, violation=v,
                 message="outside the daily band")


def run_suite(df: DataFrame, checks: Sequence[Check], suite: str, required: Sequence[str] = ()) -> DataFrame:
    """Outcome rows of ``checks`` on ``df``; missing required columns end the suite early."""
    spark = df.sparkSession
    present = set(df.columns)
    rows: list[DataFrame] = []
    missing_required = sorted(c for c in required if c not in present)
    if required:
        rows.append(_literal_outcome(spark, suite, required_columns(required), not missing_required,
                                     f"missing columns {missing_required}" if missing_required else None, 0))
        if missing_required:
            return rows[0]
    fused: list[tuple[int, Check]] = []
    for i, chk in enumerate(checks):
        absent = sorted(c for c in chk.columns if c not in present)
        if absent:
            rows.append(_literal_outcome(spark, suite, chk, False, f"missing columns {absent}", 0))
        elif chk.always_fail:
            rows.append(_literal_outcome(spark, suite, chk, False, chk.message, 0))
        elif chk.grouped is not None:
            rows.append(_counted_outcome(chk.grouped(df), suite, chk))
        else:
            fused.append((i, chk))
    if fused:
        counts = df.agg(*[F.count_if(chk.violation()).alias(f"_c{i}") for i, chk in fused])
        structs = [
            F.struct(
                F.lit(chk.name).alias("check_name"),
                F.lit(chk.dimension).alias("dimension"),
                F.lit(chk.severity).alias("severity"),
                F.lit(chk.message).alias("message"),
                F.lit(chk.counts_rows).alias("counts_rows"),
                F.col(f"_c{i}").alias("n"),
            )
            for i, chk in fused
        ]
        exploded = counts.select(F.inline(F.array(*structs)))
        rows.append(_shape(exploded, suite))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _shape(counted: DataFrame, suite: str) -> DataFrame:
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    passed = n == 0
    return counted.select(
        F.lit(suite).alias("suite"),
        "check_name",
        "dimension",
        passed.alias("passed"),
        "severity",
        F.when(~passed, F.concat(F.lit(f"{suite}: "), F.col("check_name"), F.lit(" "), F.col("message"),
                                 F.lit(" ("), n.cast("string"), F.lit(")"))).alias("message"),
        F.when(F.col("counts_rows"), n).otherwise(F.lit(0).cast("long")).alias("failing_rows"),
    )


def _counted_outcome(counted: DataFrame, suite: str, chk: Check) -> DataFrame:
    return _shape(
        counted.select(
            F.lit(chk.name).alias("check_name"),
            F.lit(chk.dimension).alias("dimension"),
            F.lit(chk.severity).alias("severity"),
            F.lit(chk.message).alias("message"),
            F.lit(chk.counts_rows).alias("counts_rows"),
            F.col("n"),
        ),
        suite,
    )


def _literal_outcome(spark, suite: str, chk: Check, passed: bool, message: str | None, failing: int) -> DataFrame:
    msg = None if passed else f"{suite}: {chk.name} {message}"
    return spark.createDataFrame(
        [(suite, chk.name, chk.dimension, passed, chk.severity, msg, failing)], OUTCOME_SCHEMA
    )


class ValidationError(ValueError):
    """A suite found errors."""

    def __init__(self, errors: list[str]):
        super().__init__("; ".join(errors))
        self.errors = errors


@dataclass
class ValidationResult:
    """Outcomes of one suite, collected: errors and warnings apart; valid means no errors."""

    suite: str
    outcomes: list[dict]

    @property
    def errors(self) -> list[str]:
        return [o["message"] for o in self.outcomes if not o["passed"] and o["severity"] == ERROR]

    @property
    def warnings(self) -> list[str]:
        return [o["message"] for o in self.outcomes if not o["passed"] and o["severity"] == WARNING]

    @property
    def is_valid(self) -> bool:
        return not self.errors

    def raise_for_errors(self) -> None:
        if self.errors:
            raise ValidationError(self.errors)


def validate(df: DataFrame, checks: Sequence[Check], suite: str, required: Sequence[str] = ()) -> ValidationResult:
    """Run a suite and collect its outcome rows (one per check)."""
    rows = [r.asDict() for r in run_suite(df, checks, suite, required).collect()]
    return ValidationResult(suite, rows)


# ---- table suites -------------------------------------------------------------------------------

LINEAGE = ("source", "batch_id", "ingested_at")
OHLC = ("open_price", "high_price", "low_price", "close_price")


def bronze_bar_checks() -> tuple[list[Check], tuple[str, ...]]:
    req = ("symbol", "time", "open", "high", "low", "close", "volume", *LINEAGE)
    return [not_null(("symbol", "time", *LINEAGE))], req


def bronze_listing_checks() -> tuple[list[Check], tuple[str, ...]]:
    return [not_null(("symbol", *LINEAGE))], ("symbol", *LINEAGE)


def bronze_event_checks() -> tuple[list[Check], tuple[str, ...]]:
    cols = ("event_id", "symbol", "event_code", "event_date", *LINEAGE)
    return [not_null(cols)], cols


def silver_bar_checks(day: dt.date | None = None, key: str = "symbol") -> tuple[list[Check], tuple[str, ...]]:
    checks = [
        not_null((key, "trading_date")),
        unique((key, "trading_date")),
        positive(OHLC),
        in_range("volume", min_value=0),
        relation("high_price", ">=", "low_price"),
        relation("high_price", ">=", "open_price"),
        relation("high_price", ">=", "close_price"),
        relation("low_price", "<=", "open_price"),
        relation("low_price", "<=", "close_price"),
    ]
    if day is not None:
        checks.append(matches_date("trading_date", day))
    return checks, (key, "trading_date", *OHLC, "volume")


def silver_listing_checks() -> tuple[list[Check], tuple[str, ...]]:
    checks = [
        not_null(("symbol", "exchange_code", "listed_status")),
        unique(("symbol",)),
        in_set("listed_status", ["LISTED", "DELISTED"]),
    ]
    return checks, ("symbol", "exchange_code", "listed_status")


def silver_event_checks() -> tuple[list[Check], tuple[str, ...]]:
    cols = ("event_id", "symbol", "event_date", "event_code", "event_label")
    return [not_null(cols), unique(("event_id",)), in_range("value", min_value=0)], cols


def dim_date_checks() -> tuple[list[Check], tuple[str, ...]]:
    checks = [
        not_null(("date_key", "full_date")),
        unique(("date_key",)),
        unique(("full_date",)),
        in_range("cal_month", 1, 12),
        in_range("cal_quarter", 1, 4),
        in_range("day", 1, 31),
    ]
    return checks, ("date_key", "full_date")


def dim_symbol_checks() -> tuple[list[Check], tuple[str, ...]]:
    checks = [
        not_null(("symbol_key", "symbol", "exchange_code", "listed_status")),
        unique(("symbol_key",)),
        unique(("symbol",)),
        in_set("listed_status", ["LISTED", "DELISTED"]),
    ]
    return checks, ("symbol_key", "symbol", "exchange_code", "listed_status")


def market_fact_checks(dim_symbol: DataFrame, dim_date: DataFrame) -> tuple[list[Check], tuple[str, ...]]:
    checks = [
        not_null(("symbol_key", "date_key", "trading_date")),
        unique(("symbol_key", "date_key")),
        in_range("rsi14", 0, 100),
        positive(OHLC),
        in_range("volume", min_value=0),
        relation("high_price", ">=", "low_price"),
        relation("low_price", "<=", "close_price"),
        foreign_key("symbol_key", dim_symbol, "symbol_key", "dim_symbol"),
        foreign_key("date_key", dim_date, "date_key", "dim_date"),
        daily_band("pct_change", 0.07),
    ]
    return checks, ("symbol_key", "date_key", "trading_date")


def index_fact_checks(dim_date: DataFrame) -> tuple[list[Check], tuple[str, ...]]:
    checks = [
        not_null(("index_code", "date_key", "trading_date")),
        unique(("index_code", "date_key")),
        in_range("rsi14", 0, 100),
        positive(OHLC),
        in_range("volume", min_value=0),
        relation("high_price", ">=", "low_price"),
        relation("low_price", "<=", "close_price"),
        foreign_key("date_key", dim_date, "date_key", "dim_date"),
    ]
    return checks, ("index_code", "date_key", "trading_date")


def event_fact_checks(dim_symbol: DataFrame, dim_date: DataFrame) -> tuple[list[Check], tuple[str, ...]]:
    checks = [
        not_null(("event_id", "symbol_key", "date_key", "event_date")),
        unique(("event_id",)),
        in_range("value", min_value=0),
        foreign_key("symbol_key", dim_symbol, "symbol_key", "dim_symbol"),
        foreign_key("date_key", dim_date, "date_key", "dim_date"),
    ]
    return checks, ("event_id", "symbol_key", "date_key", "event_date")


def failing_batches(df: DataFrame, checks: Sequence[Check], batch_cols: Sequence[str]) -> DataFrame:
    """Batches (by ``batch_cols``) where a row-level check fails: the batch keys, ``row_count``
    and the sorted names of the failed checks. One grouped aggregation; passing batches absent.
    """
    row_checks = [c for c in checks if c.violation is not None and all(x in df.columns for x in c.columns)]
    agg = df.groupBy(*batch_cols).agg(
        F.count("*").alias("row_count"),
        *[F.max(chk.violation().cast("int")).alias(f"_v{i}") for i, chk in enumerate(row_checks)],
    )
    names = F.array(*[F.when(F.col(f"_v{i}") == 1, F.lit(chk.name)) for i, chk in enumerate(row_checks)])
    return agg.select(
        *batch_cols, "row_count", F.array_sort(F.filter(names, lambda x: x.isNotNull())).alias("errors")
    ).where(F.size("errors") > 0)
