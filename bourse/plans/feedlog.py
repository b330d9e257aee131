"""Reports over the raw market-data socket log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.operators import feed, feed_tables
from bourse.plans.context import FeedContext
from bourse.workspace import new_run_dir


def feed_log_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every socket message with its tag, target table and main fields; broken ones flagged."""
    return feed.decoded_envelope(FeedContext(spark, root).feed("feed_log"))


def quote_spread(spark: SparkSession, root: str) -> DataFrame:
    return feed.quote_spread(feed.parsed(FeedContext(spark, root).feed("feed_log")))


def feed_message_counts(spark: SparkSession, root: str) -> DataFrame:
    return feed.message_counts(FeedContext(spark, root).feed("feed_log"))


def foreign_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    """Net buying by foreign investors per stock and local day."""
    return feed.foreign_flow_daily(feed.parsed(FeedContext(spark, root).feed("feed_log")))


def feed_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the socket log into a typed table for each kind of message and report what each received."""
    path = f"{new_run_dir(spark, 'feed_table_load')}/feed"
    feed_tables.write_feed_tables(FeedContext(spark, root).feed("feed_log"), path)
    return feed_tables.feed_table_report(spark, path)
