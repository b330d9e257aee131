"""DuckDB statements that state what several jobs return, over views named after the feeds.

They are independent formulations used to test the Spark jobs; each constant is named after the
job whose result it states.
Timestamps are UTC; the local market day is the UTC+7 date.
"""

from __future__ import annotations

# ISO instant with 'T' or one space before the clock; a missing zone means UTC.
_ISO = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$'"


def _instant(col: str) -> str:
    s = f"trim({col})"
    zoned = f"CASE WHEN regexp_matches({s}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {s} ELSE {s} || 'Z' END"
    return f"CASE WHEN regexp_matches({s}, {_ISO}) THEN timezone('UTC', try_cast({zoned} AS TIMESTAMPTZ)) END"


_CANDLE_LOG = """
candle_log AS (
  SELECT received_at, to_timestamp(time) AS candle_time, symbol, resolution, open, high, low, close, volume,
         last_updated
  FROM candle_feed
  WHERE symbol IS NOT NULL AND symbol <> '' AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume >= 0
)"""

_LATEST = _CANDLE_LOG + """,
latest AS (
  SELECT symbol, timezone('UTC', candle_time) AS candle_time, open, high, low, close, volume,
         timezone('UTC', received_at) AS received_at
  FROM candle_log
  QUALIFY row_number() OVER (PARTITION BY symbol, candle_time ORDER BY received_at DESC, last_updated DESC,
          close DESC, volume DESC, open DESC, high DESC, low DESC) = 1
),
sessions AS (
  SELECT *, CAST(candle_time + INTERVAL 7 HOUR AS DATE) AS session_date,
         (epoch(candle_time)::BIGINT + 25200) % 86400 AS sod
  FROM latest
)"""


def _silver(table: str) -> str:
    """CTEs ``typed`` and ``silver``: current version of each (symbol, day) of a staged bar table."""
    return f"""
typed AS (
  SELECT upper(trim(symbol)) AS symbol,
         CAST(try_strptime(substr(time, 1, 10), '%Y-%m-%d') AS DATE) AS trading_date,
         open AS open_price, high AS high_price, low AS low_price, close AS close_price, volume, source, batch_id,
         coalesce({_instant('ingested_at')}, TIMESTAMP '2026-12-31 00:00:00') AS ingested_at
  FROM {table}
),
silver AS (
  SELECT symbol, trading_date, open_price, high_price, low_price, close_price, volume, source, batch_id,
         ingested_at, TIMESTAMP '2026-12-31 00:00:00' AS updated_at
  FROM typed WHERE trading_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trading_date ORDER BY ingested_at DESC NULLS LAST,
          batch_id DESC NULLS LAST, close_price DESC NULLS LAST, volume DESC NULLS LAST, open_price DESC NULLS LAST,
          high_price DESC NULLS LAST, low_price DESC NULLS LAST, source DESC NULLS LAST) = 1
)"""


_SILVER_BARS = _silver("bar_feed")

_CALENDAR = """
names AS (
  SELECT holiday_date, string_agg(DISTINCT trim(holiday_name), ' | ' ORDER BY trim(holiday_name)) AS event_name
  FROM holiday_list WHERE trim(holiday_name) <> '' GROUP BY holiday_date
),
cal AS (
  SELECT CAST(d AS DATE) AS full_date, year(d) AS cal_year, dayofweek(d) IN (0, 6) AS is_weekend, n.event_name,
         dayofweek(d) IN (0, 6) OR n.event_name IS NOT NULL AS is_day_off
  FROM generate_series(DATE '2016-01-01', DATE '2027-12-31', INTERVAL 1 DAY) g(d)
  LEFT JOIN names n ON n.holiday_date = CAST(d AS DATE)
)"""

# Share of each query: what it returns, as the Spark job computes it.
BAR_SILVER_SQL = f"WITH {_SILVER_BARS} SELECT * FROM silver"

SYMBOL_COVERAGE_SQL = f"""WITH {_SILVER_BARS},
per AS (SELECT symbol, count(*) AS row_count, count(DISTINCT trading_date) AS distinct_days,
               min(trading_date) AS first_date, max(trading_date) AS last_date FROM silver GROUP BY symbol)
SELECT per.*, (SELECT min(row_count) = max(row_count) FROM per) AS all_equal FROM per"""

BAR_GAPS_SQL = f"""WITH {_SILVER_BARS},
g AS (SELECT symbol, lag(trading_date) OVER (PARTITION BY symbol ORDER BY trading_date) AS prev_date, trading_date
      FROM silver)
SELECT symbol, prev_date, trading_date, CAST(trading_date - prev_date AS INTEGER) AS gap_days
FROM g WHERE trading_date - prev_date > 3"""

AUDIT_BAR_VIOLATIONS_SQL = f"""WITH {_SILVER_BARS}
SELECT symbol, trading_date, open_price, high_price, low_price, close_price, volume FROM silver
WHERE coalesce(NOT (high_price >= low_price), false) OR coalesce(NOT (high_price >= open_price), false)
   OR coalesce(NOT (high_price >= close_price), false) OR coalesce(NOT (low_price <= open_price), false)
   OR coalesce(NOT (low_price <= close_price), false) OR coalesce(NOT (low_price > 0), false)
   OR coalesce(NOT (volume >= 0), false)"""

RSI_SIMPLE_SQL = f"""WITH {_SILVER_BARS},
c AS (SELECT symbol, trading_date,
             close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY trading_date) AS ch,
             row_number() OVER (PARTITION BY symbol ORDER BY trading_date) AS n
      FROM silver WHERE close_price IS NOT NULL),
m AS (SELECT *, avg(greatest(ch, 0)) OVER w AS g, avg(greatest(-ch, 0)) OVER w AS l FROM c
      WINDOW w AS (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, trading_date,
       CASE WHEN n > 14 THEN round(CASE WHEN l = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + g / l) END, 2) END AS rsi
FROM m"""

AUDIT_RAW_BARS_SQL = """
SELECT 'missing_columns' AS check_name, 0::BIGINT AS failing
UNION ALL SELECT 'rows_with_null', count(*) FILTER (WHERE symbol IS NULL OR time IS NULL OR open IS NULL OR high IS NULL
    OR low IS NULL OR close IS NULL OR volume IS NULL) FROM bar_feed
UNION ALL SELECT 'duplicate_rows', (SELECT count(*) FROM bar_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bar_feed))
UNION ALL SELECT 'non_positive_price', count(*) FILTER (WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) FROM bar_feed
UNION ALL SELECT 'negative_volume', count(*) FILTER (WHERE volume < 0) FROM bar_feed
UNION ALL SELECT 'bad_ohlc_order', count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND (high < greatest(open, close, low) OR low > least(open, close))) FROM bar_feed"""

CANDLE_STREAM_INGEST_SQL = f"""WITH {_CANDLE_LOG}
SELECT timezone('UTC', received_at) AS received_at, timezone('UTC', candle_time) AS candle_time, symbol, resolution,
       open, high, low, close, volume, last_updated FROM candle_log"""

LATEST_CANDLE_VERSION_SQL = f"WITH {_LATEST} SELECT * FROM latest"

SESSION_VWAP_SQL = f"""WITH {_LATEST},
s AS (SELECT symbol, candle_time,
        sum(CASE WHEN sod BETWEEN 32400 AND 53100 THEN CAST(volume AS DOUBLE) END) OVER w AS sv,
        sum(CASE WHEN sod BETWEEN 32400 AND 53100 THEN (high + low + close) / 3.0 * volume END) OVER w AS spv,
        sum(CASE WHEN sod BETWEEN 32400 AND 53100 THEN (high + low + close) / 3.0 * ((high + low + close) / 3.0)
                 * volume END) OVER w AS sppv
      FROM sessions
      WINDOW w AS (PARTITION BY symbol, session_date ORDER BY candle_time ROWS UNBOUNDED PRECEDING)),
v AS (SELECT symbol, candle_time, CASE WHEN sv > 0 THEN spv / sv END AS vwap,
             CASE WHEN sv > 0 THEN sqrt(greatest(sppv / sv - (spv / sv) * (spv / sv), 0)) END AS sigma FROM s)
SELECT symbol, candle_time, vwap, sigma, vwap + 2 * sigma AS upper_band, vwap - 2 * sigma AS lower_band FROM v"""

VOLUME_RATIO_SQL = f"""WITH {_LATEST},
r AS (SELECT symbol, candle_time, volume,
             sum(volume) OVER w AS total, count(volume) OVER w AS n
      FROM sessions WINDOW w AS (PARTITION BY symbol, session_date ORDER BY candle_time
                                 ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT symbol, candle_time,
       CASE WHEN n = 20 AND total > 0 THEN ((volume * 4000 + total) // (2 * total)) / 100.0 END AS volume_ratio
FROM r"""

INTRADAY_OVERLAYS_SQL = f"""WITH {_LATEST}
SELECT symbol, candle_time, avg(close) OVER w AS ma_close, avg(volume) OVER w AS ma_volume,
       volume >= 3 * avg(volume) OVER w AS is_spike, close >= open AS is_up
FROM sessions WINDOW w AS (PARTITION BY symbol, session_date ORDER BY candle_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

_LATENCY = """lat AS (SELECT received_at, symbol, epoch_us(received_at) - CAST(time AS BIGINT) * 1000000 AS us,
                     (epoch_us(received_at) - CAST(time AS BIGINT) * 1000000) / 1000.0 AS ms
              FROM candle_feed)"""

LATENCY_HISTOGRAM_SQL = f"""WITH {_LATENCY},
b AS (SELECT CASE WHEN ms < 500 THEN '<500ms' WHEN ms < 1000 THEN '500-1000ms' WHEN ms < 1500 THEN '1000-1500ms'
                  WHEN ms < 2000 THEN '1500-2000ms' WHEN ms < 3000 THEN '2000-3000ms' ELSE '>3000ms' END AS bucket
      FROM lat),
names(bucket) AS (VALUES ('<500ms'), ('500-1000ms'), ('1000-1500ms'), ('1500-2000ms'), ('2000-3000ms'), ('>3000ms'))
SELECT names.bucket, count(b.bucket) AS n FROM names LEFT JOIN b USING (bucket) GROUP BY names.bucket"""

LATENCY_PER_MINUTE_SQL = f"""WITH {_LATENCY}
SELECT timezone('UTC', date_trunc('minute', received_at)) AS minute, count(*) AS n, round(sum(us) / count(us) / 1000.0, 1) AS mean_ms,
       round(quantile_cont(us, 0.95) / 1000.0, 1) AS p95_ms
FROM lat GROUP BY 1"""

FEED_MESSAGE_COUNTS_SQL = """
WITH p AS (SELECT received_at, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN
             CASE WHEN json_type(payload, '$.T') = 'VARCHAR' THEN payload ->> '$.T' ELSE 'control' END
           ELSE 'broken' END AS tag FROM feed_log)
SELECT timezone('UTC', date_trunc('minute', received_at)) AS minute, tag, count(*) AS n FROM p GROUP BY 1, 2"""

QUOTE_SPREAD_SQL = """
WITH q AS (SELECT seq, payload FROM feed_log
           WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.T') = 'VARCHAR'
             AND payload ->> '$.T' = 'q'),
f AS (SELECT seq, payload ->> '$.symbol' AS symbol, payload ->> '$.boardId' AS board_id,
             try_cast(json_extract(payload, '$.bid[0].price') AS DOUBLE) AS best_bid,
             try_cast(json_extract(payload, '$.bid[0].qtty') AS BIGINT) AS bid_qty,
             try_cast(json_extract(payload, '$.offer[0].price') AS DOUBLE) AS best_ask,
             try_cast(json_extract(payload, '$.offer[0].qtty') AS BIGINT) AS ask_qty FROM q)
SELECT *, best_ask - best_bid AS spread FROM f"""

HOLIDAY_CALENDAR_SQL = """
WITH n AS (SELECT holiday_date, lower(trim(holiday_name)) AS name FROM holiday_list WHERE trim(holiday_name) <> ''),
k AS (SELECT holiday_date, name, CASE WHEN name LIKE '%nghỉ bù%' OR name LIKE '%hoán đổi%' OR name LIKE '%thay cho%'
                                 THEN 'COMPENSATION' ELSE 'HOLIDAY' END AS kind FROM n)
SELECT holiday_date, year(holiday_date) AS cal_year,
       string_agg(DISTINCT name, ' | ' ORDER BY name) AS names, string_agg(DISTINCT kind, ' | ' ORDER BY kind) AS types
FROM k GROUP BY holiday_date"""

CALENDAR_YEAR_STATS_SQL = f"""WITH {_CALENDAR}
SELECT cal_year, count(*) AS days, count(*) FILTER (WHERE is_weekend) AS weekend_days,
       count(*) FILTER (WHERE is_day_off) AS days_off, count(*) FILTER (WHERE NOT is_day_off) AS trading_days
FROM cal GROUP BY cal_year"""

TRADING_DAY_FLAG_SQL = f"""WITH {_CALENDAR}
SELECT CAST(d AS DATE) AS day, coalesce(NOT cal.is_day_off, false) AS is_trading_day
FROM generate_series(DATE '2015-12-01', DATE '2028-01-31', INTERVAL 1 DAY) g(d)
LEFT JOIN cal ON cal.full_date = CAST(d AS DATE)"""

FACT_ORPHAN_CHECK_SQL = f"""WITH {_CANDLE_LOG}
SELECT symbol, count(*) AS row_count FROM candle_log
WHERE symbol NOT IN (SELECT upper(trim(ticker)) FROM listing_feed WHERE ticker IS NOT NULL)
GROUP BY symbol"""

BAR_BRONZE_SQL = f"""
SELECT upper(symbol) AS symbol, CAST(try_strptime(substr(time, 1, 10), '%Y-%m-%d') AS DATE) AS time,
       open, high, low, close, volume, source, batch_id,
       coalesce({_instant('ingested_at')}, TIMESTAMP '2026-12-31 00:00:00') AS ingested_at,
       CAST(try_strptime(processing_date, '%Y-%m-%d') AS DATE) AS processing_date
FROM bar_feed"""

# Silver bars as known at 2026-11-20T00:00:00Z: rows without a readable stamp, or stamped later, are left out.
BARS_AS_OF_SQL = f"""
WITH known AS (
  SELECT upper(trim(symbol)) AS symbol,
         CAST(try_strptime(substr(time, 1, 10), '%Y-%m-%d') AS DATE) AS trading_date,
         open AS open_price, high AS high_price, low AS low_price, close AS close_price, volume, source, batch_id,
         {_instant('ingested_at')} AS ingested_at
  FROM bar_feed
)
SELECT symbol, trading_date, open_price, high_price, low_price, close_price, volume, source, batch_id, ingested_at,
       TIMESTAMP '2026-11-20 00:00:00' AS updated_at
FROM known
WHERE trading_date IS NOT NULL AND ingested_at IS NOT NULL AND ingested_at <= TIMESTAMP '2026-11-20 00:00:00'
QUALIFY row_number() OVER (PARTITION BY symbol, trading_date ORDER BY ingested_at DESC NULLS LAST,
        batch_id DESC NULLS LAST, close_price DESC NULLS LAST, volume DESC NULLS LAST, open_price DESC NULLS LAST,
        high_price DESC NULLS LAST, low_price DESC NULLS LAST, source DESC NULLS LAST) = 1"""

_LISTING = f"""
listing AS (
  SELECT upper(trim(ticker)) AS symbol, company_name, sector_name, company_profile,
         CAST(try_strptime(listing_date, ['%Y-%m-%d', '%d/%m/%Y']) AS DATE) AS listing_date,
         coalesce(exchange_code, 'HOSE') AS exchange_code, coalesce(listed_status, 'LISTED') AS listed_status,
         source, batch_id, TIMESTAMP '2026-12-31 00:00:00' AS updated_at
  FROM listing_feed
  QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)) ORDER BY {_instant('ingested_at')} DESC NULLS LAST,
          batch_id DESC NULLS LAST, company_name DESC NULLS LAST, sector_name DESC NULLS LAST,
          company_profile DESC NULLS LAST, listing_date DESC NULLS LAST, exchange_code DESC NULLS LAST,
          listed_status DESC NULLS LAST, source DESC NULLS LAST) = 1
)"""

LISTING_SILVER_SQL = f"WITH {_LISTING} SELECT * FROM listing"

DIM_SYMBOL_INITIAL_SQL = f"""WITH {_LISTING}
SELECT row_number() OVER (ORDER BY symbol) AS symbol_key, symbol, company_name, sector_name, company_profile,
       listing_date, exchange_code, listed_status, updated_at
FROM listing"""

SECTOR_DISTRIBUTION_SQL = f"""WITH {_LISTING}
SELECT coalesce(sector_name, '(unknown)') AS sector, count(*) AS symbols FROM listing
GROUP BY 1 ORDER BY symbols DESC, sector LIMIT 15"""

_EVENT_SILVER = f"""
WITH typed AS (
  SELECT id AS event_id, upper(trim(ticker)) AS symbol,
         CAST(try_strptime(substr(display_date, 1, 10), '%Y-%m-%d') AS DATE) AS event_date,
         upper(trim(event_code)) AS event_code, event_title AS title_vi,
         try_cast(trim(value_per_share) AS DOUBLE) AS value, source, batch_id,
         {_instant('ingested_at')} AS ingested_at
  FROM event_feed
)
SELECT event_id, symbol, event_date, event_code,
       CASE event_code
         WHEN 'DIV' THEN 'Cổ tức tiền mặt' WHEN 'ISS' THEN 'Phát hành cổ phiếu'
         WHEN 'DDIND' THEN 'GD nội bộ (cá nhân)' WHEN 'DDINS' THEN 'GD nội bộ (tổ chức)'
         WHEN 'DDRP' THEN 'GD nội bộ (liên quan)' WHEN 'AGME' THEN 'ĐHĐCĐ thường niên'
         WHEN 'EGME' THEN 'ĐHĐCĐ bất thường' WHEN 'AIS' THEN 'Niêm yết thêm' WHEN 'OTHE' THEN 'Sự kiện khác'
         ELSE event_code END AS event_label,
       title_vi, value, source, ingested_at
FROM typed
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC NULLS LAST, batch_id DESC NULLS LAST,
        title_vi DESC NULLS LAST, symbol DESC NULLS LAST, event_date DESC NULLS LAST, event_code DESC NULLS LAST,
        value DESC NULLS LAST, source DESC NULLS LAST) = 1"""

EVENT_SILVER_SQL = _EVENT_SILVER

LATEST_PRICES_SQL = f"""WITH {_LATEST}
SELECT symbol, arg_max(close, candle_time) AS last_close, arg_max(volume, candle_time) AS last_volume,
       max(candle_time) AS last_time, arg_min(close, candle_time) AS first_close
FROM latest GROUP BY symbol"""

# Window of ten minutes before the newest arrival, on that arrival's local day.
LATENCY_SUMMARY_SQL = """WITH
now AS (SELECT max(received_at) AS t FROM candle_feed)
SELECT count(*) AS n, round(sum(us) / count(us) / 1000.0, 1) AS mean_ms,
       round(quantile_cont(us, 0.5) / 1000.0, 1) AS p50_ms, round(quantile_cont(us, 0.95) / 1000.0, 1) AS p95_ms,
       round(quantile_cont(us, 0.99) / 1000.0, 1) AS p99_ms, round(min(ms), 1) AS min_ms, round(max(ms), 1) AS max_ms
FROM (
  SELECT epoch_us(c.received_at) - CAST(c.time AS BIGINT) * 1000000 AS us,
         (epoch_us(c.received_at) - CAST(c.time AS BIGINT) * 1000000) / 1000.0 AS ms
  FROM candle_feed c, now
  WHERE CAST(to_timestamp(c.time) AT TIME ZONE 'UTC' + INTERVAL 7 HOUR AS DATE)
          = CAST(now.t AT TIME ZONE 'UTC' + INTERVAL 7 HOUR AS DATE)
    AND epoch(to_timestamp(c.time)) >= epoch(now.t) - 600
)"""


_BAD_BAR = """open_price IS NULL OR open_price <= 0 OR high_price IS NULL OR high_price <= 0 OR low_price IS NULL
  OR low_price <= 0 OR close_price IS NULL OR close_price <= 0 OR volume IS NULL OR volume < 0
  OR high_price < low_price OR high_price < open_price OR high_price < close_price
  OR low_price > open_price OR low_price > close_price"""


def _fact(table: str) -> str:
    """CTE ``fact``: silver rows of the days where no row breaks the bar rules, with the daily change."""
    return _silver(table) + f""",
failing AS (SELECT trading_date FROM silver GROUP BY trading_date HAVING bool_or({_BAD_BAR})),
fact AS (
  SELECT s.*, close_price - lag(close_price) OVER w AS price_change,
         (close_price - lag(close_price) OVER w) / nullif(lag(close_price) OVER w, 0) AS pct_change
  FROM silver s WHERE trading_date NOT IN (SELECT trading_date FROM failing)
  WINDOW w AS (PARTITION BY symbol ORDER BY trading_date)
)"""


FACT_FRESHNESS_SQL = f"""WITH {_fact('bar_feed')}
SELECT max(trading_date) AS latest_date, count(*) AS row_count FROM fact"""

AUDIT_DAY_OFF_BARS_SQL = f"""WITH {_fact('bar_feed')}, {_CALENDAR}
SELECT trading_date, count(*) AS row_count FROM fact JOIN cal ON cal.full_date = fact.trading_date
WHERE cal.is_day_off GROUP BY trading_date"""

AUDIT_MISSING_DAYS_SQL = f"""WITH {_fact('bar_feed')}, {_CALENDAR}
SELECT full_date AS missing_date FROM cal
WHERE NOT is_day_off AND full_date BETWEEN (SELECT min(trading_date) FROM fact) AND (SELECT max(trading_date) FROM fact)
  AND full_date NOT IN (SELECT trading_date FROM fact)"""

LATEST_EOD_CLOSE_SQL = f"""WITH {_fact('bar_feed')}
SELECT symbol, trading_date, close_price FROM fact WHERE trading_date = (SELECT max(trading_date) FROM fact)"""

TOP_VOLUME_SQL = f"""WITH {_fact('bar_feed')}
SELECT symbol, round(avg(volume), 0) AS avg_volume, round(avg(close_price), 2) AS avg_close,
       round(avg(pct_change), 4) AS avg_pct_change, count(*) AS days
FROM fact GROUP BY symbol ORDER BY avg(volume) DESC, symbol LIMIT 10"""

MONTHLY_COVERAGE_SQL = f"""
WITH market AS (
  WITH {_fact('bar_feed')}
  SELECT 'market' AS fact, CAST(year(trading_date) * 100 + month(trading_date) AS INTEGER) AS year_month,
         count(*) AS row_count, count(DISTINCT symbol) AS entities FROM fact GROUP BY 1, 2
),
idx AS (
  WITH {_fact('index_feed')}
  SELECT 'index' AS fact, CAST(year(trading_date) * 100 + month(trading_date) AS INTEGER) AS year_month,
         count(*) AS row_count, count(DISTINCT symbol) AS entities FROM fact GROUP BY 1, 2
)
SELECT * FROM market UNION ALL SELECT * FROM idx"""

# EMA and Wilder averages are stated as the recurrences they are: one recursive step per row of a symbol.
def _indicators(rows: str) -> str:
    """CTEs ``seeded`` (the rows of CTE ``rows`` with row number, change, moving means) and ``rec``
    (the EMA and Wilder recurrences per row); join them on (symbol, n)."""
    return f"""
base AS (
  SELECT *, row_number() OVER w AS n,
         close_price - lag(close_price) OVER w AS ch,
         lag(close_price) OVER w AS prev_close,
         avg(close_price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS mean_close,
         avg(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS mean_volume
  FROM {rows}
  WINDOW w AS (PARTITION BY symbol ORDER BY trading_date)
),
seeded AS (
  SELECT *, avg(greatest(ch, 0)) OVER (PARTITION BY symbol ORDER BY n ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g14,
         avg(greatest(-ch, 0)) OVER (PARTITION BY symbol ORDER BY n ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l14
  FROM base
),
rec AS (
  SELECT symbol, n, close_price AS e12, close_price AS e20, close_price AS e26,
         CAST(NULL AS DOUBLE) AS ag, CAST(NULL AS DOUBLE) AS al,
         CAST(NULL AS DOUBLE) AS eg, CAST(NULL AS DOUBLE) AS el
  FROM seeded WHERE n = 1
  UNION ALL
  SELECT s.symbol, s.n,
         (1 - 2.0 / 13) * r.e12 + (2.0 / 13) * s.close_price,
         (1 - 2.0 / 21) * r.e20 + (2.0 / 21) * s.close_price,
         (1 - 2.0 / 27) * r.e26 + (2.0 / 27) * s.close_price,
         CASE WHEN s.n = 15 THEN s.g14 WHEN s.n > 15 THEN (13 * r.ag + greatest(s.ch, 0)) / 14 END,
         CASE WHEN s.n = 15 THEN s.l14 WHEN s.n > 15 THEN (13 * r.al + greatest(-s.ch, 0)) / 14 END,
         CASE WHEN s.n = 2 THEN greatest(s.ch, 0) ELSE (13.0 / 14) * r.eg + (1.0 / 14) * greatest(s.ch, 0) END,
         CASE WHEN s.n = 2 THEN greatest(-s.ch, 0) ELSE (13.0 / 14) * r.el + (1.0 / 14) * greatest(-s.ch, 0) END
  FROM rec r JOIN seeded s ON s.symbol = r.symbol AND s.n = r.n + 1
)"""


_INDICATOR_COLUMNS = """s.ch AS price_change, s.ch / nullif(s.prev_close, 0) AS pct_change,
       CASE WHEN s.n >= 20 THEN s.mean_close END AS sma20,
       CASE WHEN s.n >= 20 THEN r.e20 END AS ema20,
       CASE WHEN s.n >= 15 THEN CASE WHEN r.al = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1 + r.ag / r.al) END END AS rsi14,
       CASE WHEN s.n >= 26 THEN r.e12 - r.e26 END AS macd,
       CASE WHEN s.n >= 20 THEN s.mean_volume END AS avg_volume_20d"""

DAILY_INDICATORS_SQL = f"""
WITH RECURSIVE {_SILVER_BARS},
closes AS (SELECT symbol, trading_date, close_price, volume FROM silver WHERE close_price IS NOT NULL),
{_indicators('closes')}
SELECT s.symbol, s.trading_date, s.close_price, s.volume, {_INDICATOR_COLUMNS}
FROM seeded s JOIN rec r USING (symbol, n)"""

RSI_EWM_SQL = f"""
WITH RECURSIVE {_SILVER_BARS},
closes AS (SELECT symbol, trading_date, close_price, volume FROM silver WHERE close_price IS NOT NULL),
{_indicators('closes')}
SELECT s.symbol, s.trading_date, CASE WHEN s.n >= 15 AND r.el <> 0 THEN 100.0 - 100.0 / (1 + r.eg / r.el) END AS rsi
FROM seeded s JOIN rec r USING (symbol, n)"""


def _daily_load(table: str, key: str) -> str:
    fact = _fact(table).replace("\nfact AS (", "\nfact_rows AS (")
    if key == "symbol_key":
        keyed = f"""{_LISTING},
keys AS (SELECT symbol, row_number() OVER (ORDER BY symbol) AS symbol_key FROM listing)"""
        key_col, join = "k.symbol_key", "JOIN keys k ON k.symbol = s.symbol"
    else:
        keyed, key_col, join = "no_keys AS (SELECT 1)", "s.symbol AS index_code", ""
    return f"""
WITH RECURSIVE {fact}, {keyed},
{_indicators('fact_rows')}
SELECT {key_col}, CAST(strftime(s.trading_date, '%Y%m%d') AS INTEGER) AS date_key, s.trading_date,
       s.open_price, s.high_price, s.low_price, s.close_price, s.volume, {_INDICATOR_COLUMNS},
       TIMESTAMP '2026-12-31 00:00:00' AS updated_at
FROM seeded s JOIN rec r USING (symbol, n) {join}"""


DAILY_BAR_LOAD_SQL = _daily_load("bar_feed", "symbol_key")
DAILY_INDEX_LOAD_SQL = _daily_load("index_feed", "index_code")
FACT_CSV_EXPORT_SQL = DAILY_BAR_LOAD_SQL

DAILY_SIGNALS_SQL = f"""
WITH load AS ({DAILY_BAR_LOAD_SQL})
SELECT symbol_key, date_key,
       CASE WHEN sma20 IS NULL THEN 'Trung tính' WHEN close_price > sma20 THEN 'Mua' ELSE 'Bán' END AS sma_signal,
       CASE WHEN ema20 IS NULL THEN 'Trung tính' WHEN close_price > ema20 THEN 'Mua' ELSE 'Bán' END AS ema_signal,
       CASE WHEN rsi14 >= 70 THEN 'Bán' WHEN rsi14 <= 30 THEN 'Mua' ELSE 'Trung tính' END AS rsi_signal,
       CASE WHEN macd IS NULL THEN 'Trung tính' WHEN macd > 0 THEN 'Mua' ELSE 'Bán' END AS macd_signal,
       close_price >= ema20 AS above_ema20
FROM load"""


# Events dated inside the default calendar 2016-01-01 .. 2027-12-31, keyed like the symbol dimension.
CORPORATE_EVENT_LOAD_SQL = f"""
WITH events AS ({_EVENT_SILVER}), {_LISTING},
keys AS (SELECT symbol, row_number() OVER (ORDER BY symbol) AS symbol_key FROM listing)
SELECT e.event_id, k.symbol_key, CAST(strftime(e.event_date, '%Y%m%d') AS INTEGER) AS date_key, e.symbol, e.event_date,
       e.event_code, e.event_label, e.title_vi, e.value, TIMESTAMP '2026-12-31 00:00:00' AS updated_at
FROM events e JOIN keys k USING (symbol)
WHERE e.event_date BETWEEN DATE '2016-01-01' AND DATE '2027-12-31'"""

EVENTS_BY_CODE_SQL = f"""
WITH fact AS ({CORPORATE_EVENT_LOAD_SQL})
SELECT event_code, min(event_label) AS event_label, count(*) AS events, count(DISTINCT symbol) AS symbols,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM fact GROUP BY event_code"""

EVENTS_BY_SYMBOL_SQL = f"""
WITH fact AS ({CORPORATE_EVENT_LOAD_SQL})
SELECT symbol, count(*) AS events, count(DISTINCT event_code) AS codes FROM fact GROUP BY symbol"""

PREVIOUS_CLOSE_SQL = f"""
WITH {_fact('bar_feed')}, {_CALENDAR}, {_LATEST},
probes AS (SELECT DISTINCT symbol, session_date AS day FROM sessions),
tradable AS (
  SELECT f.symbol, f.trading_date AS prev_date, f.close_price AS prev_close
  FROM fact f JOIN cal ON cal.full_date = f.trading_date WHERE NOT cal.is_day_off
)
SELECT p.symbol, p.day, t.prev_date, t.prev_close
FROM probes p ASOF LEFT JOIN tradable t ON p.symbol = t.symbol AND p.day > t.prev_date"""

EVENT_MARKERS_SQL = f"""
WITH {_fact('bar_feed')},
events AS ({CORPORATE_EVENT_LOAD_SQL}),
span AS (SELECT symbol, min(trading_date) AS lo, max(trading_date) AS hi FROM fact GROUP BY symbol),
inside AS (SELECT e.* FROM events e JOIN span s USING (symbol) WHERE e.event_date BETWEEN s.lo AND s.hi),
bars AS (SELECT symbol, trading_date AS bar_date, high_price FROM fact)
SELECT i.event_id, i.symbol, i.event_date, b.bar_date, b.high_price * 1.02 AS marker_y,
       CASE WHEN i.title_vi IS NULL THEN i.event_label ELSE i.event_label || ': ' || i.title_vi END AS label
FROM inside i ASOF JOIN bars b ON i.symbol = b.symbol AND i.event_date >= b.bar_date"""
