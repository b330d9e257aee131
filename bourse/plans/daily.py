"""Daily batch model jobs over a folder of landed feeds: bronze, silver, dimensions, facts.

Each function takes ``(spark, root)`` where ``root`` holds the landed feeds, and returns a
DataFrame. Jobs that write tables do so under a fresh folder of the shared checkpoint
directory, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import cleaning, indicators
from bourse.operators import quality as q
from bourse.operators.dimensions import build_dim_symbol, upsert_dim_symbol
from bourse.plans import loads
from bourse.plans.context import FeedContext
from bourse.settings import DEFAULT_AS_OF
from bourse.sources import schemas
from bourse.sources import tables as tb
from bourse.sources.feeds import BAR_FEED
from bourse.workspace import new_run_dir

# Instant at which ``bars_as_of`` looks back at the staged history.
BARS_KNOWN_AT = dt.datetime(2026, 11, 20, 0, 0, 0, tzinfo=dt.timezone.utc)


def bar_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Staged bars typed into bronze, every row kept; the bronze suite gates the batch."""
    ctx = FeedContext(spark, root)
    bronze = cleaning.bronze_bars(ctx.feed("bar_feed"), ctx.as_of)
    checks, req = q.bronze_bar_checks()
    q.validate(bronze, checks, "bronze_ohlcv", req)
    loads.quarantine_bronze_batches(bronze, checks, new_run_dir(spark, "bar_bronze"), "bronze_ohlcv")
    return bronze


def bar_silver(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each (symbol, trading_date); the silver suite is run and reported."""
    ctx = FeedContext(spark, root)
    checks, req = q.silver_bar_checks()
    q.validate(ctx.silver_bars, checks, "silver_ohlcv", req)
    return ctx.silver_bars


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every outcome of the silver bar suite: errors and warnings by severity."""
    ctx = FeedContext(spark, root)
    checks, _ = q.silver_bar_checks()
    return q.run_suite(ctx.silver_bars, checks, "silver_ohlcv").select("check_name", "passed", "severity", "failing_rows")


def staged_bar_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Land bar_feed under staging/ohlcv/processing_date=P/batch_id=B and read it back typed."""
    run = new_run_dir(spark, "staged_bar_roundtrip")
    ctx = FeedContext(spark, root)
    tb.write_staging(ctx.feed("bar_feed"), run, "ohlcv")
    return tb.read_staging(spark, run, "ohlcv", BAR_FEED)


def listing_silver(spark: SparkSession, root: str) -> DataFrame:
    return FeedContext(spark, root).listing


def event_silver(spark: SparkSession, root: str) -> DataFrame:
    """Latest fetch of each corporate event, labelled; the silver event suite is run."""
    ctx = FeedContext(spark, root)
    checks, req = q.silver_event_checks()
    q.validate(ctx.silver_events, checks, "silver_events", req)
    return ctx.silver_events


def dim_symbol_initial(spark: SparkSession, root: str) -> DataFrame:
    return FeedContext(spark, root).dim_symbol


def _snapshot_split(ctx: FeedContext) -> tuple[str, DataFrame, DataFrame]:
    raw = ctx.feed("listing_feed")
    snapshot = raw.agg(F.max("batch_id")).first()[0]
    existing = build_dim_symbol(cleaning.silver_listing(raw.where(F.col("batch_id") < snapshot), ctx.as_of), ctx.as_of)
    newest = cleaning.silver_listing(raw.where(F.col("batch_id") == snapshot), ctx.as_of)
    return snapshot, existing, newest


def dim_symbol_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert of the newest listing snapshot into the dimension numbered from the earlier ones."""
    ctx = FeedContext(spark, root)
    _, existing, newest = _snapshot_split(ctx)
    return upsert_dim_symbol(existing, newest, ctx.as_of)


def listing_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh job for the newest listing snapshot, with staging, layers and the dimension write."""
    ctx = FeedContext(spark, root)
    snapshot = ctx.feed("listing_feed").agg(F.max("batch_id")).first()[0]
    dim, _ = loads.refresh_listing(spark, root, new_run_dir(spark, "listing_refresh"), snapshot, ctx.as_of)
    return dim


def bars_as_of(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.bars_known_at(FeedContext(spark, root).feed("bar_feed"), BARS_KNOWN_AT)


def replace_day(spark: SparkSession, root: str) -> DataFrame:
    """Replace one day of the silver table with the re-run batches of that day, in its month only.

    The day is the latest one that has re-run rows; the replacement is stamped one day later.
    """
    ctx = FeedContext(spark, root)
    raw = ctx.feed("bar_feed")
    reruns = raw.where(F.col("batch_id").endswith("-rerun"))
    replacement = cleaning.silver_bars(reruns, ctx.as_of + dt.timedelta(days=1))
    day = replacement.agg(F.max("trading_date")).first()[0]
    existing = ctx.silver_bars
    path = f"{new_run_dir(spark, 'replace_day')}/silver_ohlcv"
    month = (F.year("trading_date") * 100 + F.month("trading_date")).cast("int")
    tb.write_table(existing.withColumn("month", month), path, None, "overwrite", ["month"])
    if day is not None:
        new_rows = replacement.where(F.col("trading_date") == F.lit(day)).withColumn("month", month)
        tb.replace_where(spark, path, new_rows, "month", [day.year * 100 + day.month],
                         F.col("trading_date") == F.lit(day))
    return spark.read.parquet(path).drop("month").select(*cleaning.SILVER_BAR_COLUMNS)


def day_batch_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Failing day batches with their errors; each is saved whole under quarantine/ with a record."""
    ctx = FeedContext(spark, root)
    run = new_run_dir(spark, "day_batch_quarantine")
    silver_path = f"{run}/silver_ohlcv"
    tb.write_table(ctx.silver_bars, silver_path, None, "overwrite")
    silver = spark.read.parquet(silver_path)
    from bourse.operators.facts import day_batch_errors

    failing = day_batch_errors(silver)
    rows = silver.join(failing.select("trading_date"), "trading_date", "left_semi")
    records = failing.join(
        silver.groupBy("trading_date").agg(F.array_sort(F.collect_set("batch_id")).alias("batch_ids")), "trading_date"
    )
    base = tb.quarantine(rows, records, run, "ohlcv", "trading_date")
    return spark.read.schema(schemas.QUARANTINE_RECORD).json(f"{base}/records").select(
        F.to_date("processing_date").alias("trading_date"), "row_count", "errors"
    )


def calendar_build(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension 2016-2027, validated and written as a whole."""
    dim, _ = loads.build_calendar(spark, root, new_run_dir(spark, "calendar_build"))
    return tb.conform(dim, schemas.DIM_DATE)


def daily_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Price change, SMA20, EMA20, MACD, RSI14 and average volume over silver bars with a close."""
    ctx = FeedContext(spark, root)
    bars = ctx.silver_bars.where(F.col("close_price").isNotNull()).select(
        "symbol", "trading_date", "close_price", "volume"
    )
    return indicators.add_daily_indicators(bars, "symbol").select(
        "symbol", "trading_date", "close_price", "volume", "price_change", "pct_change", "sma20", "ema20",
        "rsi14", "macd", "avg_volume_20d",
    )


def rsi_simple(spark: SparkSession, root: str) -> DataFrame:
    bars = FeedContext(spark, root).silver_bars.where(F.col("close_price").isNotNull())
    return indicators.simple_rsi(bars, "symbol")


def rsi_ewm(spark: SparkSession, root: str) -> DataFrame:
    bars = FeedContext(spark, root).silver_bars.where(F.col("close_price").isNotNull())
    return indicators.ewm_rsi(bars, "symbol")


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    return indicators.bar_gaps(FeedContext(spark, root).silver_bars)


def daily_bar_load(spark: SparkSession, root: str) -> DataFrame:
    """Full load of stock bars into the daily market fact (every day), with its writes."""
    fact, _ = loads.load_daily_bars(spark, root, new_run_dir(spark, "daily_bar_load"), DEFAULT_AS_OF)
    return fact


def daily_index_load(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = loads.load_daily_bars(spark, root, new_run_dir(spark, "daily_index_load"), DEFAULT_AS_OF, kind="index")
    return fact


def corporate_event_load(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = loads.load_corporate_events(spark, root, new_run_dir(spark, "corporate_event_load"), DEFAULT_AS_OF)
    return fact


def fact_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The daily market fact exported as CSV with a header and as Parquet; the CSV read back."""
    run = new_run_dir(spark, "fact_csv_export")
    fact, _ = loads.load_daily_bars(spark, root, run, DEFAULT_AS_OF)
    csv_path, _ = tb.export_csv_and_parquet(fact, run, "fact_daily_market")
    return tb.read_csv_export(spark, csv_path, schemas.FACT_DAILY_MARKET)


def publish_serving(spark: SparkSession, root: str, store: str, day: dt.date | None = None) -> DataFrame:
    """Publish gold to the serving store at ``store``: dimensions and events replaced whole,
    daily facts replaced for ``day`` (everything when no day is given), NaN stored as null.

    Rows are clustered by their key within files so that point reads of a symbol or date skip
    most row groups. Returns a manifest of table names and published row counts.
    """
    ctx = FeedContext(spark, root)
    whole = {
        "dim_date": (ctx.dim_date, schemas.DIM_DATE, ["date_key"]),
        "dim_symbol": (ctx.dim_symbol, schemas.DIM_SYMBOL, ["symbol_key"]),
        "fact_corporate_events": (ctx.event_fact, schemas.FACT_CORPORATE_EVENTS, ["symbol_key", "event_date"]),
    }
    counts = []
    for name, (df, schema, order) in whole.items():
        path = f"{store}/{name}"
        tb.overwrite_via_scratch(spark, tb.conform(df, schema), path, schema, sort_by=order)
        counts.append((name, spark.read.parquet(path).count()))
    daily_facts = {
        "fact_daily_market": (ctx.market_fact, schemas.FACT_DAILY_MARKET, ["symbol_key", "trading_date"]),
        "fact_index_daily": (ctx.index_fact, schemas.FACT_INDEX_DAILY, ["index_code", "trading_date"]),
    }
    month = (F.year("trading_date") * 100 + F.month("trading_date")).cast("int")
    for name, (df, schema, order) in daily_facts.items():
        path = f"{store}/{name}"
        rows = tb.conform(df, schema)
        if day is not None:
            rows = rows.where(F.col("trading_date") == F.lit(day)).withColumn("month", month)
            tb.replace_where(spark, path, rows, "month", [day.year * 100 + day.month],
                             F.col("trading_date") == F.lit(day))
        else:
            tb.overwrite_via_scratch(spark, rows.withColumn("month", month), path, None, ["month"], order)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def serving_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish every gold table to a fresh serving store; returns the manifest of row counts."""
    return publish_serving(spark, root, f"{new_run_dir(spark, 'serving_publish')}/serving")
