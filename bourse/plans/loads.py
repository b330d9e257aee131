"""Repeatable loads from landed feeds to the lake, with quality gates and quarantine.

Each load stages the raw batch, types it into bronze, keeps current versions in silver,
validates every layer, quarantines failing day batches whole, and writes the gold table. A
layer written to the lake is read back before the next step, so later stages do not recompute
it and a lost executor only repeats the current step.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.parsing import day_from_text
from bourse.operators import cleaning
from bourse.operators import quality as q
from bourse.operators.calendar import build_dim_date
from bourse.operators.dimensions import build_dim_symbol, upsert_dim_symbol
from bourse.operators.facts import (
    corporate_event_fact,
    daily_index_fact,
    daily_market_fact,
    day_batch_errors,
    passing_bars,
)
from bourse.settings import CALENDAR_END, CALENDAR_START
from bourse.sources import schemas
from bourse.sources import tables as tb
from bourse.sources.feeds import BAR_FEED, EVENT_FEED, LISTING_FEED, read_feed


@dataclass
class LoadReport:
    """What a load did: rows per layer, quality outcomes per layer and quarantined batches."""

    rows: dict[str, int] = field(default_factory=dict)
    quality: dict[str, q.ValidationResult] = field(default_factory=dict)
    quarantined: list[str] = field(default_factory=list)
    paths: dict[str, str] = field(default_factory=dict)
    dropped_out_of_range: int = 0


def _lake(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/lake/{table}"


def _month(col: str = "trading_date") -> F.Column:
    return (F.year(col) * 100 + F.month(col)).cast("int")


def _write_dimension_date(spark: SparkSession, holidays: DataFrame, lake_root: str,
                          start: dt.date, end: dt.date, report: LoadReport) -> DataFrame:
    dim = build_dim_date(spark, holidays, start, end)
    checks, req = q.dim_date_checks()
    res = q.validate(dim, checks, "dim_date", req)
    report.quality["dim_date"] = res
    res.raise_for_errors()
    path = _lake(lake_root, "dim_date")
    tb.write_table(dim, path, schemas.DIM_DATE, "overwrite")
    report.paths["dim_date"] = path
    return spark.read.parquet(path)


def build_calendar(spark: SparkSession, feed_root: str, lake_root: str,
                   start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> tuple[DataFrame, LoadReport]:
    """Build, validate and write the date dimension as a whole."""
    report = LoadReport()
    dim = _write_dimension_date(spark, read_feed(spark, feed_root, "holiday_list"), lake_root, start, end, report)
    return dim, report


def _stage(spark: SparkSession, raw: DataFrame, lake_root: str, domain: str, schema, whole: bool = True) -> DataFrame:
    """Stage ``raw`` and read it back, or with ``whole`` everything that is staged."""
    tb.write_staging(raw, lake_root, domain)
    staged = tb.read_staging(spark, lake_root, domain, schema)
    if not whole:
        landings = raw.select("processing_date", "batch_id").distinct()
        staged = staged.join(landings, ["processing_date", "batch_id"], "left_semi").select(*staged.columns)
    # The landing is read by several steps; one reliable checkpoint keeps them from listing and
    # opening every staged file again.
    return staged.checkpoint()


def quarantine_bronze_batches(bronze: DataFrame, checks, lake_root: str, domain: str) -> dict[str, str]:
    """Save every staged batch that fails the bronze suite whole under quarantine/, with records.

    A batch is one (processing_date, batch_id) landing. Rows stay in bronze, where silver drops
    what it cannot read; the quarantine keeps the evidence for the vendor.
    """
    bad = q.failing_batches(bronze, checks, ["processing_date", "batch_id"])
    if bad.limit(1).count() == 0:
        return {}
    rows = bronze.join(bad.select("processing_date", "batch_id"), ["processing_date", "batch_id"], "left_semi")
    records = bad.select("processing_date", F.array("batch_id").alias("batch_ids"), "errors", "row_count")
    return {"bronze_quarantine": tb.quarantine(rows, records, lake_root, domain, "processing_date")}


def load_daily_bars(
    spark: SparkSession,
    feed_root: str,
    lake_root: str,
    as_of: dt.datetime,
    day: dt.date | None = None,
    kind: str = "stock",
) -> tuple[DataFrame, LoadReport]:
    """Load staged daily bars (``kind`` ``stock`` or ``index``) into the daily fact.

    Failing day batches are quarantined whole and left out of the history. With ``day``, only the
    landings that hold bars of that day are staged, and only that day is replaced in silver and gold; its
    indicators use the history in silver. The first load of a lake always takes in all history.
    Returns the fact rows of this run (all, or those of ``day``) read back from the lake.
    """
    report = LoadReport()
    feed, domain, key = ("bar_feed", "ohlcv", "symbol") if kind == "stock" else ("index_feed", "index", "index_code")
    silver_path = _lake(lake_root, f"silver_{domain}")
    only_day = day is not None and tb.is_table(spark, silver_path)
    raw = read_feed(spark, feed_root, feed)
    of_day = day_from_text(F.col("time")) == F.lit(day)
    if only_day:
        raw = raw.join(raw.where(of_day).select("processing_date", "batch_id").distinct(), ["processing_date", "batch_id"], "left_semi").select(*raw.columns)
    staged = _stage(spark, raw, lake_root, domain, BAR_FEED, whole=not only_day)

    bronze = cleaning.bronze_bars(staged, as_of)
    checks, req = q.bronze_bar_checks()
    report.quality["bronze"] = q.validate(bronze, checks, f"bronze_{domain}", req)
    report.paths.update(quarantine_bronze_batches(bronze, checks, lake_root, f"bronze_{domain}"))
    bronze_out = bronze if day is None else bronze.where(F.col("time") == F.lit(day))
    bronze_path = _lake(lake_root, f"bronze_{domain}")
    bronze_out = bronze_out.withColumn("month", _month("processing_date"))
    if day is None:
        tb.write_table(bronze_out, bronze_path, None, "overwrite", ["month"])
    else:
        months = [r[0] for r in bronze_out.select("month").distinct().collect()]
        tb.replace_where(spark, bronze_path, bronze_out, "month", months, F.col("time") == F.lit(day))
    report.paths["bronze"] = bronze_path

    silver = cleaning.silver_bars(staged, as_of, day if only_day else None, key).withColumn("month", _month())
    if only_day:
        tb.replace_where(spark, silver_path, silver, "month", [day.year * 100 + day.month], F.col("trading_date") == F.lit(day))
    else:
        tb.write_table(silver, silver_path, None, "overwrite", ["month"])
    silver = tb.scan_days(spark, silver_path)
    checks, req = q.silver_bar_checks(key=key)
    report.quality["silver"] = q.validate(silver, checks, f"silver_{domain}", req)
    report.paths["silver"] = silver_path

    failing = day_batch_errors(silver)
    bad_rows = silver.join(failing.select("trading_date"), "trading_date", "left_semi")
    records = failing.join(
        silver.groupBy("trading_date").agg(F.array_sort(F.collect_set("batch_id")).alias("batch_ids")),
        "trading_date",
    )
    report.quarantined = [r[0].isoformat() for r in failing.select("trading_date").orderBy("trading_date").collect()]
    if report.quarantined:
        report.paths["quarantine"] = tb.quarantine(bad_rows, records, lake_root, domain, "trading_date")

    dim_date = _write_dimension_date(spark, read_feed(spark, feed_root, "holiday_list"), lake_root,
                                     CALENDAR_START, CALENDAR_END, report)
    passing = passing_bars(silver, failing)
    if kind == "stock":
        listing = cleaning.silver_listing(read_feed(spark, feed_root, "listing_feed"), as_of)
        dim_symbol = build_dim_symbol(listing, as_of)
        fact = daily_market_fact(passing, dim_symbol, dim_date, as_of, day)
        checks, req = q.market_fact_checks(dim_symbol, dim_date)
        fact_schema, fact_name = schemas.FACT_DAILY_MARKET, "fact_daily_market"
    else:
        fact = daily_index_fact(passing, dim_date, as_of, day)
        checks, req = q.index_fact_checks(dim_date)
        fact_schema, fact_name = schemas.FACT_INDEX_DAILY, "fact_index_daily"
    # Validation and the write both read the fact; materialise its indicators once.
    fact = fact.checkpoint()
    res = q.validate(fact, checks, fact_name, req)
    report.quality["gold"] = res
    res.raise_for_errors()

    fact_path = _lake(lake_root, fact_name)
    with_month = fact.withColumn("month", _month())
    if day is None:
        tb.write_table(with_month, fact_path, None, "overwrite", ["month"])
    else:
        month = day.year * 100 + day.month
        tb.replace_where(spark, fact_path, with_month, "month", [month], F.col("trading_date") == F.lit(day))
    report.paths["gold"] = fact_path
    out = spark.read.parquet(fact_path).drop("month")
    if day is not None:
        out = out.where(F.col("trading_date") == F.lit(day))
    return tb.conform(out, fact_schema), report


def refresh_listing(spark: SparkSession, feed_root: str, lake_root: str, snapshot: str,
                    as_of: dt.datetime) -> tuple[DataFrame, LoadReport]:
    """Upsert the listing snapshot ``snapshot`` (a batch id) into the symbol dimension.

    The existing dimension is the one numbered from the snapshots before ``snapshot``; the
    dimension is validated before it is overwritten as a whole.
    """
    report = LoadReport()
    raw = read_feed(spark, feed_root, "listing_feed")
    new_raw = raw.where(F.col("batch_id") == snapshot)
    staged_path = f"{lake_root.rstrip('/')}/staging/symbols/processing_date=latest"
    new_raw.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.schema(LISTING_FEED).parquet(staged_path)
    bronze = cleaning.bronze_listing(staged, as_of)
    checks, req = q.bronze_listing_checks()
    report.quality["bronze"] = q.validate(bronze, checks, "bronze_symbols", req)
    tb.write_table(bronze, _lake(lake_root, "bronze_symbols"), schemas.BRONZE_LISTING, "overwrite")
    silver = cleaning.silver_listing(staged, as_of)
    checks, req = q.silver_listing_checks()
    report.quality["silver"] = q.validate(silver, checks, "silver_symbols", req)
    tb.write_table(silver, _lake(lake_root, "silver_symbols"), schemas.SILVER_LISTING, "overwrite")

    dim_path = _lake(lake_root, "dim_symbol")
    if tb.is_table(spark, dim_path):
        existing = spark.read.parquet(dim_path)
    else:
        earlier = cleaning.silver_listing(raw.where(F.col("batch_id") < snapshot), as_of)
        existing = build_dim_symbol(earlier, as_of)
    dim = upsert_dim_symbol(existing, silver, as_of)
    checks, req = q.dim_symbol_checks()
    res = q.validate(dim, checks, "dim_symbol", req)
    report.quality["dim_symbol"] = res
    res.raise_for_errors()
    tb.overwrite_via_scratch(spark, dim, dim_path, schemas.DIM_SYMBOL)
    report.paths["dim_symbol"] = dim_path
    return spark.read.parquet(dim_path), report


def load_corporate_events(spark: SparkSession, feed_root: str, lake_root: str, as_of: dt.datetime,
                          start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> tuple[DataFrame, LoadReport]:
    """Rebuild the corporate-event fact from the full event history; every layer overwritten whole."""
    report = LoadReport()
    raw = read_feed(spark, feed_root, "event_feed")
    staged_path = f"{lake_root.rstrip('/')}/staging/events"
    raw.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.schema(EVENT_FEED).parquet(staged_path)
    bronze = cleaning.bronze_events(staged, as_of)
    checks, req = q.bronze_event_checks()
    report.quality["bronze"] = q.validate(bronze, checks, "bronze_events", req)
    tb.write_table(bronze, _lake(lake_root, "bronze_events"), schemas.BRONZE_EVENTS, "overwrite")
    silver = cleaning.silver_events(staged)
    silver_path = _lake(lake_root, "silver_events")
    tb.write_table(silver, silver_path, None, "overwrite")
    silver = spark.read.parquet(silver_path)
    checks, req = q.silver_event_checks()
    report.quality["silver"] = q.validate(silver, checks, "silver_events", req)

    dim_date = _write_dimension_date(spark, read_feed(spark, feed_root, "holiday_list"), lake_root, start, end, report)
    listing = cleaning.silver_listing(read_feed(spark, feed_root, "listing_feed"), as_of)
    dim_symbol = build_dim_symbol(listing, as_of)
    fact, dropped = corporate_event_fact(silver, dim_symbol, dim_date, start, end, as_of)
    report.dropped_out_of_range = dropped.count()
    checks, req = q.event_fact_checks(dim_symbol, dim_date)
    res = q.validate(fact, checks, "fact_corporate_events", req)
    report.quality["gold"] = res
    res.raise_for_errors()
    path = _lake(lake_root, "fact_corporate_events")
    tb.write_table(fact, path, schemas.FACT_CORPORATE_EVENTS, "overwrite")
    report.paths["gold"] = path
    return spark.read.parquet(path), report
