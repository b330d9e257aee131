"""Date dimension, trading-day lookups and holiday reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.labels import is_compensation
from bourse.settings import CALENDAR_END, CALENDAR_START

DIM_DATE_COLUMNS = [
    "date_key", "full_date", "day", "cal_week", "cal_month", "cal_quarter", "cal_year", "is_weekend",
    "event_name", "event_type", "is_day_off",
]


def date_key(d) -> F.Column:
    """``yyyyMMdd`` as an int."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_range(spark: SparkSession, start: dt.date, end: dt.date, name: str = "full_date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated in parallel."""
    if end < start:
        raise ValueError(f"calendar end {end} is before start {start}")
    n = (end - start).days + 1
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def holiday_names(holidays: DataFrame) -> DataFrame:
    """Per holiday date, its distinct trimmed names sorted and joined by `` | ``."""
    named = holidays.select(
        F.col("holiday_date"), F.trim("holiday_name").alias("name")
    ).where(F.col("holiday_date").isNotNull() & F.col("name").isNotNull() & (F.col("name") != ""))
    return named.groupBy("holiday_date").agg(
        F.array_join(F.array_sort(F.collect_set("name")), " | ").alias("event_name")
    )


def build_dim_date(
    spark: SparkSession,
    holidays: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Calendar from ``start`` to ``end``: ISO week, weekend and day-off flags, holiday names.

    A named date is a ``COMPENSATION`` day when its lower-cased name carries a swap phrase,
    otherwise a ``HOLIDAY``. A day off is a weekend or a named date.
    """
    days = day_range(spark, start, end)
    names = holiday_names(holidays).withColumnRenamed("holiday_date", "full_date")
    d = F.col("full_date")
    joined = days.join(names, "full_date", "left")
    weekend = F.dayofweek(d).isin(1, 7)
    return joined.select(
        date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("cal_week"),
        F.month(d).alias("cal_month"),
        F.quarter(d).alias("cal_quarter"),
        F.year(d).alias("cal_year"),
        weekend.alias("is_weekend"),
        F.col("event_name"),
        F.when(F.col("event_name").isNull(), F.lit(None).cast("string"))
        .when(is_compensation(F.lower("event_name")), F.lit("COMPENSATION"))
        .otherwise(F.lit("HOLIDAY"))
        .alias("event_type"),
        (weekend | F.col("event_name").isNotNull()).alias("is_day_off"),
    ).select(*DIM_DATE_COLUMNS)


def calendar_year_stats(dim_date: DataFrame) -> DataFrame:
    """Days, weekend days, days off and trading days per calendar year."""
    return dim_date.groupBy("cal_year").agg(
        F.count("*").alias("days"),
        F.count_if("is_weekend").alias("weekend_days"),
        F.count_if("is_day_off").alias("days_off"),
        F.count_if(~F.col("is_day_off")).alias("trading_days"),
    )


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """One row per holiday date: its distinct lower-cased names and their kinds, with the year."""
    names = holidays.select(
        "holiday_date", F.lower(F.trim("holiday_name")).alias("name")
    ).where(F.col("holiday_date").isNotNull() & F.col("name").isNotNull() & (F.col("name") != ""))
    kind = F.when(is_compensation(F.col("name")), F.lit("COMPENSATION")).otherwise(F.lit("HOLIDAY"))
    return (
        names.withColumn("kind", kind)
        .groupBy("holiday_date")
        .agg(
            F.array_join(F.array_sort(F.collect_set("name")), " | ").alias("names"),
            F.array_join(F.array_sort(F.collect_set("kind")), " | ").alias("types"),
        )
        .select("holiday_date", F.year("holiday_date").alias("cal_year"), "names", "types")
    )


def trading_day_flags(probes: DataFrame, dim_date: DataFrame, day_col: str = "day") -> DataFrame:
    """Whether each probe date is a trading day: in the calendar and not a day off."""
    cal = dim_date.select(F.col("full_date").alias(day_col), "is_day_off")
    return probes.join(cal, day_col, "left").select(
        day_col, F.coalesce(~F.col("is_day_off"), F.lit(False)).alias("is_trading_day")
    )
