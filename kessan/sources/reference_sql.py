"""Reference SQL (DuckDB) for the landed-table readers, over the landed tables as views.

Each constant states in plain SQL what the matching Spark reader returns; the
tests run both on small tables and compare the rows.
"""

# Unicode white space as Java's (?U)\s sees it, for trimming (U+3000 included).
WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

CURRENT_FILINGS_SQL = r"""
WITH latest AS (
    SELECT doc_id, max(fetched_at) AS fetched_at FROM filing_index GROUP BY doc_id
), v AS (
    SELECT f.doc_id,
           max(f.list_date) AS list_date, max(f.list_ord) AS list_ord,
           max(f.edinet_code) AS edinet_code, max(f.sec_code) AS sec_code,
           max(f.filer_name) AS filer_name, max(f.doc_type_code) AS doc_type_code,
           max(f.period_end) AS period_end, max(f.submit_datetime) AS submit_datetime,
           max(f.doc_description) AS doc_description, max(f.withdrawal_status) AS withdrawal_status
    FROM filing_index f JOIN latest l ON f.doc_id = l.doc_id AND f.fetched_at = l.fetched_at
    GROUP BY f.doc_id
)
SELECT doc_id, substr(sec_code, 1, 4) AS code, edinet_code, doc_type_code AS doc_type,
       doc_description AS description, filer_name,
       CASE WHEN regexp_full_match(submit_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(submit_datetime, '%Y-%m-%d %H:%M') END AS submit_ts,
       CASE WHEN regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE) END AS period_end,
       list_date, list_ord
FROM v
WHERE coalesce(withdrawal_status, '') <> '1' AND sec_code IS NOT NULL AND sec_code <> ''
"""

LISTED_COMPANIES_SQL = rf"""
SELECT code,
       arg_max(name, row_ord) AS name,
       arg_max(market, row_ord) AS market,
       arg_max(sector33_code, row_ord) AS sector33_code,
       arg_max(sector33_en, row_ord) AS sector33_en,
       regexp_replace(arg_max(sector33_ja, row_ord), '^{WS}+|{WS}+$', '', 'g') AS sector33_ja
FROM listings
GROUP BY code
"""

DAILY_BARS_SQL = r"""
WITH h AS (
    SELECT regexp_replace(symbol, '\.T$', '') AS code, series, fetched_at,
           trade_dates, open, high, low, close
    FROM price_histories
), latest AS (
    SELECT code, series,
           arg_max({'d': trade_dates, 'o': open, 'h': high, 'l': low, 'c': close}, fetched_at) AS r
    FROM h GROUP BY code, series
), adj AS (
    SELECT code, unnest(r.d) AS date, unnest(r.o) AS o, unnest(r.h) AS h, unnest(r.l) AS l, unnest(r.c) AS c
    FROM latest WHERE series = 'adjusted'
), raw AS (
    SELECT code, unnest(r.d) AS date, unnest(r.o) AS o, unnest(r.h) AS h, unnest(r.l) AS l, unnest(r.c) AS c
    FROM latest WHERE series = 'raw'
), adj_bars AS (
    SELECT code, date, max(o) AS o, max(h) AS h, max(l) AS l, max(c) AS c
    FROM adj WHERE date IS NOT NULL GROUP BY code, date
), raw_bars AS (
    SELECT code, date, max(o) AS o, max(h) AS h, max(l) AS l, max(c) AS c
    FROM raw WHERE date IS NOT NULL GROUP BY code, date
), has_raw AS (
    SELECT DISTINCT code FROM latest WHERE series = 'raw'
)
SELECT a.code, a.date,
       CASE WHEN hr.code IS NOT NULL THEN r.o ELSE a.o END AS open,
       CASE WHEN hr.code IS NOT NULL THEN r.h ELSE a.h END AS high,
       CASE WHEN hr.code IS NOT NULL THEN r.l ELSE a.l END AS low,
       CASE WHEN hr.code IS NOT NULL THEN r.c ELSE a.c END AS close,
       a.o AS adj_open, a.c AS adj_close
FROM adj_bars a
LEFT JOIN has_raw hr ON a.code = hr.code
LEFT JOIN raw_bars r ON a.code = r.code AND a.date = r.date
"""
