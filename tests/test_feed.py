import datetime as dt

from bourse.operators import feed
from bourse.operators import feed_tables as ft
from bourse.operators.latency import latency_per_minute


def test_quote_spread_and_tags(spark):
    # Made-up socket messages for the test, including one cut-off (broken) payload.
    payloads = [
        '{"T":"q","symbol":"AAA","boardId":"G1","bid":[],"offer":[{"price":10.1,"qtty":5}]}',
        '{"T":"q","symbol":"AAA","boardId":"G1","bid":[{"price":10.0,"qtty":7}],"offer":[{"price":10.2,"qtty":3}]}',
        '{"T":"q","symbol":"AAA","bid":[{"price":10.0',
        '{"action":"subscribed"}',
        '{"T":"sd","symbol":"AAA","listingDate":{"seconds":86400,"nanos":0}}',
        '{"T":"sd","symbol":"AAA","listingDate":86400}',
        '{"T":"sd","symbol":"AAA","listingDate":"junk"}',
        '[1,2]',
    ]
    t = dt.datetime(2026, 11, 2, 2, 0, 30)
    log = spark.createDataFrame([(i + 1, t, p) for i, p in enumerate(payloads)], "seq long, received_at timestamp, payload string")
    p = feed.parsed(log)
    tags = {r["seq"]: r["tag"] for r in p.select("seq", "tag").collect()}
    assert tags == {1: "q", 2: "q", 3: "broken", 4: "control", 5: "sd", 6: "sd", 7: "sd", 8: "broken"}
    spread = {r["seq"]: r for r in feed.quote_spread(p).collect()}
    assert set(spread) == {1, 2}
    assert spread[1]["best_bid"] is None and spread[1]["spread"] is None and spread[1]["ask_qty"] == 5
    assert abs(spread[2]["spread"] - 0.2) < 1e-9 and spread[2]["bid_qty"] == 7
    sd = {r["seq"]: r[1] for r in p.where("tag = 'sd'").select("seq", feed.instant_from_json("$.listingDate")).collect()}
    assert sd[5] == sd[6] == dt.datetime(1970, 1, 2) and sd[7] is None
    counts = {r["tag"]: r["n"] for r in feed.message_counts(log).collect()}
    assert counts == {"q": 2, "broken": 2, "control": 1, "sd": 3}


# One made-up message for each kind, a broken one and some with unexpected types.
MESSAGES = {
    "trade": ['{"T":"t","symbol":"AAA","matchPrice":10.5,"matchQtty":100}', '{"T":"t","symbol":"AAA","matchPrice":"?","matchQtty":100}'],
    "trade_extra": ['{"T":"te","matchPrice":1.25,"side":"SELL"}'],
    "expected_price": ['{"T":"e","expectedMatchPrice":9}'],
    "security_definition": ['{"T":"sd","basicPrice":3,"listingDate":"2020-10-15","finalTradeDate":{"seconds":1602720000,"nanos":0}}'],
    "quote": ['{"T":"q","bid":[{"price":10.1,"qtty":5},{"price":10,"qtty":1}],"offer":[]}'],
    "ohlc": ['{"T":"b","symbol":"AAA","close":1.005,"open":null,"time":60}'],
    "ohlc_closed": ['{"T":"bc","close":2.345,"volume":7}'],
    "order": ['{"T":"o","price":17.5,"quantity":10}'],
    "position": ['{"T":"p","symbol":"AAA","quantity":5,"averagePrice":2.5}'],
    "market_index": ['{"T":"mi","valueIndexes":1000.5}'],
    "account": ['{"T":"a","cash":12.5,"timestamp":86400}'],
    "foreign": [],
    "control": ['{"action":"ping"}', '{"action":"error","T":"t"}'],
    "rejected": ['{"T":"t"', "[1]", '{"T":"zz"}', '{"action":"other"}', '{"T":1}', ""],
}


def test_every_message_lands_in_its_table(spark, scratch):
    rows = [(k, table, text) for k, (table, text) in enumerate(((t, x) for t, texts in MESSAGES.items() for x in texts), 1)]
    log = spark.createDataFrame([(k, dt.datetime(2026, 11, 2), text) for k, _, text in rows], "seq long, received_at timestamp, payload string")
    ft.write_feed_tables(log, f"{scratch}/feed")
    report = {r.table_name: r for r in ft.feed_table_report(spark, f"{scratch}/feed").collect()}
    prices = {"trade": 10.5, "trade_extra": 1.25, "security_definition": 3, "ohlc": 1.01, "ohlc_closed": 2.35, "order": 17.5, "market_index": 1000.5}
    for name in MESSAGES:
        numbers = [k for k, table, _ in rows if table == name]
        table = ft.read_feed_table(spark, f"{scratch}/feed", name)
        assert table.schema == ft.table_schema(name) and sorted(r.seq for r in table.collect()) == numbers
        r = report.pop(name)
        assert (r.messages, r.first_seq, r.last_seq, r.price_total) == (len(numbers), min(numbers, default=None), max(numbers, default=None), prices.get(name))
    assert not report
    one = {name: ft.read_feed_table(spark, f"{scratch}/feed", name).orderBy("seq").first() for name in MESSAGES}
    assert [tuple(x) for x in one["quote"].bid] == [(10.1, 5), (10.0, 1)] and one["quote"].offer == []
    assert one["security_definition"].listing_date == one["security_definition"].final_trade_date == dt.date(2020, 10, 15)
    assert one["ohlc"].time == dt.datetime(1970, 1, 1, 0, 1) and one["rejected"].payload == '{"T":"t"' and one["account"].cash == 12.5


def test_messages_are_sorted_before_they_are_spread_over_columns(spark):
    log = spark.createDataFrame([(1, dt.datetime(2026, 11, 2), "{}")], "seq long, received_at timestamp, payload string")
    rows = ft.feed_rows(log)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [table_name") == 1 and "match_price" in plan and "match_price" not in plan[plan.index("Sort [") :]
    assert not rows.schema["table_name"].nullable  # else the writer sorts again
