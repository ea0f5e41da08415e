"""Reference SQL (DuckDB) for the filing-choice and quote operators, over the landed tables.

Each constant states in plain SQL what the matching job returns, built on
the landed-table readers' SQL; the tests run both on small tables and
compare the rows.
"""

from kessan.sources.reference_sql import CURRENT_FILINGS_SQL, DAILY_BARS_SQL, LISTED_COMPANIES_SQL

_BASE = f"""
WITH filings AS ({CURRENT_FILINGS_SQL}),
companies AS ({LISTED_COMPANIES_SQL}),
universe AS (
    SELECT code, name, market, sector33_en AS sector FROM companies
    WHERE length(code) = 4 AND (contains(lower(market), 'standard') OR contains(lower(market), 'growth'))
),
periodic AS (
    SELECT doc_id, code, doc_type, description, list_date, list_ord FROM filings
    WHERE doc_type IN ('010', '120', '130', '150')
       OR (doc_type = '140' AND (contains(description, '第2') OR contains(description, '第２')
                                 OR contains(description, '第二') OR contains(description, 'Quarter')))
),
annual_window AS (
    SELECT doc_id, code, submit_ts, list_date FROM filings
    WHERE doc_type = '120' AND list_date > DATE '2025-12-31' - INTERVAL 730 DAY AND list_date <= DATE '2025-12-31'
)
"""

INVESTABLE_UNIVERSE_SQL = _BASE + "SELECT * FROM universe"

ANNUAL_REPORTS_IN_WINDOW_SQL = _BASE + "SELECT * FROM annual_window"

PERIODIC_REPORTS_SQL = _BASE + "SELECT * FROM periodic"

UNIVERSE_FILINGS_SQL = _BASE + """
SELECT doc_id, code, doc_type, description, submit_ts, list_date, list_ord
FROM filings WHERE code IN (SELECT code FROM universe)
"""

COMPANY_SECTORS_SQL = _BASE + """
SELECT f.code, coalesce(c.sector33_ja, '不明') AS sector
FROM (SELECT DISTINCT code FROM filings) f LEFT JOIN companies c ON f.code = c.code
"""

SECTOR_GROUP_OF_UNIVERSE_SQL = _BASE + """
SELECT u.code, u.sector, coalesce(g.sector17, 'Others') AS sector17
FROM universe u LEFT JOIN sector_groups g ON g.sector_key = u.sector
"""

LATEST_ANNUAL_FILING_SQL = _BASE + """
SELECT code, doc_id, submit_ts, list_date FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY submit_ts DESC NULLS LAST, doc_id) AS rn
    FROM annual_window WHERE code IN (SELECT code FROM listings)
) WHERE rn = 1
"""

FILING_AS_OF_SQL = _BASE + """
, dates AS (SELECT make_date(y, 6, 30) AS as_of FROM range(2016, 2025) t(y))
SELECT as_of, code, doc_id, doc_type, description, list_date FROM (
    SELECT d.as_of, p.*,
           row_number() OVER (PARTITION BY d.as_of, p.code ORDER BY p.list_date DESC, p.list_ord, p.doc_id) AS rn
    FROM periodic p JOIN dates d
      ON p.list_date <= d.as_of AND p.list_date > d.as_of - INTERVAL 120 DAY
    WHERE p.code IN (SELECT code FROM universe)
) WHERE rn = 1
"""

FINANCIAL_COMPANIES_SQL = _BASE + """
SELECT code, name, sector33_ja AS sector,
       contains(name, '銀行') OR contains(name, '証券') OR contains(name, '保険') OR contains(name, 'リース')
       OR contains(name, '投資')
       OR sector33_ja IN ('銀行業', '証券、商品先物取引業', '保険業', 'その他金融業') AS is_financial
FROM companies
"""

LIVE_QUOTE_FEATURES_SQL = f"""
WITH bars AS ({DAILY_BARS_SQL}),
q AS (
    SELECT regexp_replace(symbol, '\\.T$', '') AS code,
           arg_max({{'p': last_price, 'm': market_cap, 's': shares_outstanding, 'h': year_high, 'l': year_low}},
                   fetched_at) AS r
    FROM quote_snapshots WHERE fetched_at < TIMESTAMP '2025-10-01 00:00:00'
    GROUP BY 1
), clean AS (
    SELECT code,
           CASE WHEN NOT isnan(r.p) THEN r.p END AS p,
           CASE WHEN NOT isnan(r.m) THEN r.m END AS m,
           CASE WHEN NOT isnan(r.s) THEN r.s END AS s,
           CASE WHEN NOT isnan(r.h) THEN r.h END AS h,
           CASE WHEN NOT isnan(r.l) THEN r.l END AS l
    FROM q
), first_close AS (
    SELECT code, arg_min(adj_close, date) AS c FROM bars
    WHERE date > DATE '2025-08-31' AND date <= DATE '2025-09-30' AND adj_close IS NOT NULL
    GROUP BY code
)
SELECT DATE '2025-09-30' AS as_of, k.code, p AS price_raw, p AS price,
       coalesce(m, p * coalesce(s, 0)) AS market_cap,
       CASE WHEN h IS NOT NULL AND l IS NOT NULL AND h > l THEN (p - l) / (h - l) ELSE 0.5 END AS price_range,
       CASE WHEN f.c > 0 THEN p / f.c - 1 ELSE 0 END AS momentum_1m
FROM clean k LEFT JOIN first_close f ON k.code = f.code
WHERE p IS NOT NULL
"""

__all__ = [
    "ANNUAL_REPORTS_IN_WINDOW_SQL", "COMPANY_SECTORS_SQL", "FILING_AS_OF_SQL", "FINANCIAL_COMPANIES_SQL",
    "INVESTABLE_UNIVERSE_SQL", "LATEST_ANNUAL_FILING_SQL", "LIVE_QUOTE_FEATURES_SQL", "PERIODIC_REPORTS_SQL",
    "SECTOR_GROUP_OF_UNIVERSE_SQL", "UNIVERSE_FILINGS_SQL",
]
