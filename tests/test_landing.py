import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.plans import landing
from bourse.sources import vendor

NOW = dt.datetime(2026, 11, 28, 1)
LINEAGE = "source string, batch_id string, processing_date string"


def test_bars_of_differing_layouts_unite(spark, scratch):
    text = spark.createDataFrame(
        [(" aa", "2026-01-05T00:00:00", "1.5", "x", " 1 ", "1.2", "100.0", "a", "b1", "2026-01-05"), ("aa", "05/01/2026", "1", "1", "1", "-1", None, "a", "b1", "?")],
        "` Ticker` string, Trading_Date string, Open_Price string, High_Price string, Low_Price string, Close_Price string, `Volume ` string, " + LINEAGE,
    )
    number = spark.createDataFrame(
        [("bb", "2026-01-05", 2.0, 2.0, 2.0, 2.0, 7, "c", "b2", "2026-01-06")] * 2, "asked string, Date string, open double, high double, low double, close double, volume int, " + LINEAGE
    )
    got = landing.land_bars(spark, [(text, None), (number, F.col("asked"))], scratch, NOW)
    day = dt.date(2026, 1, 5)
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        (" AA", day, 1.5, None, 1.0, 1.2, 100, "a", "b1", NOW, day),
        ("AA", None, 1.0, 1.0, 1.0, -1.0, None, "a", "b1", NOW, None),
        *[("BB", day, 2.0, 2.0, 2.0, 2.0, 7, "c", "b2", NOW, dt.date(2026, 1, 6))] * 2,
    ], key=str)


def test_missing_columns_are_named(spark, scratch):
    bars = spark.createDataFrame([("2026-01-05", 1.0, 1.0, "a", "b", "2026-01-05")], "date string, open double, close_price double, " + LINEAGE)
    with pytest.raises(vendor.MissingColumns, match=r"\['high', 'low', 'symbol', 'volume'\]"):
        landing.land_bars(spark, [(bars, None)], scratch)
    with pytest.raises(vendor.MissingColumns, match=r"\['event_code', 'event_date'\]"):
        landing.land_events(spark, [spark.createDataFrame([("1", "a", "b")], "id string, source string, batch_id string")], scratch)


def test_known_names_yield_to_the_column_itself(spark):
    both = spark.createDataFrame([("E1", "old", "DIV", "2026-01-05")], "event_id string, id string, event_code string, event_date string")
    assert vendor.normalized(both, vendor.EVENTS).first().event_id == "E1"


def test_union_widens_types_and_has_an_empty_form(spark, scratch):
    schema = vendor.landing_schema(vendor.BARS)
    none = vendor.union_batches(spark, [], schema)
    assert none.count() == 0 and none.schema == schema
    assert landing.land_bars(spark, [], scratch).count() == 0
    a, b, c = spark.createDataFrame([(1, 2)], "x int, y int"), spark.createDataFrame([("t", 2.5)], "x string, y double"), spark.createDataFrame([(5,)], "y long")
    got = vendor.union_batches(spark, [a, b, c], a.schema)
    assert dict(got.dtypes) == {"x": "string", "y": "double"}
    assert {tuple(r) for r in got.collect()} == {("1", 2.0), ("t", 2.5), (None, 5.0)}


def test_events_without_title_and_value(spark, scratch):
    lineage = "source string, batch_id string"
    full = spark.createDataFrame([("1", " aa", "div", "2026-01-05T00:00:00", "t", "n/a", "s", "b")], f"` ID` string, Ticker string, Event_Code string, Display_Date1 string, Event_Title_VI string, Value_Per_Share string, {lineage}")
    bare = spark.createDataFrame([("1", "bb", "Div", "soon", "s", "c")], f"` ID` string, Ticker string, Event_Code string, Display_Date1 string, {lineage}")
    got = landing.land_events(spark, [full, bare], scratch, NOW).collect()
    assert {tuple(r) for r in got} == {
        ("1", " AA", "DIV", "t", None, dt.date(2026, 1, 5), "s", "b", NOW), ("1", "BB", "DIV", None, None, None, "s", "c", NOW)}


def test_listing_takes_each_field_from_the_newest_metadata_that_has_it(spark, scratch):
    listing = spark.createDataFrame([("aa ", "X", "HNX", "s", "3"), ("AA", "X", "HOSE", None, "3"), ("bb", "Y", None, "s", "3")], "` Ticker` string, `Organ Name` string, `Com Group Code` string, source string, batch_id string")
    metadata = spark.createDataFrame(
        [("aa", "Old", "Bank", "p", "05/02/2020", "1"), ("AA", "New", " ", None, "soon", "2"), ("Aa", "Newer", None, None, None, "2"), ("cc", "C", "c", "c", None, "2")],
        "ticker string, company_name string, sector_name string, company_profile string, listing_date string, batch_id string",
    )
    got = {r.symbol: tuple(r)[1:] for r in landing.land_listing(listing, metadata, scratch, NOW).collect()}
    assert got == {"AA": ("Newer", "Bank", "p", dt.date(2020, 2, 5), "HOSE", "s", "3", NOW), "BB": (None, None, None, None, None, "s", "3", NOW)}
    assert [r.symbol for r in landing.land_listing(listing, metadata, scratch, NOW, watch=["bb"]).collect()] == ["BB"]
