"""Reference SQL of the jobs whose result plain SQL over the landed tables can state.

Maps a job name (see ``kessan.jobs``) to DuckDB SQL over the landed tables
registered as views under their own names. Jobs that read XBRL archives, RSS
bodies or need streaming have no entry: SQL cannot open them, and their
tests use hand-built rows instead.
"""

from kessan.operators import reference_sql as ops
from kessan.sources import reference_sql as src

ORACLE_SQL: dict[str, str] = {
    "ingest_filing_index": src.CURRENT_FILINGS_SQL,
    "merge_filing_index": src.CURRENT_FILINGS_SQL,
    "ingest_listings": src.LISTED_COMPANIES_SQL,
    "ingest_price_bars": src.DAILY_BARS_SQL,
    "investable_universe": ops.INVESTABLE_UNIVERSE_SQL,
    "annual_reports_in_window": ops.ANNUAL_REPORTS_IN_WINDOW_SQL,
    "periodic_reports": ops.PERIODIC_REPORTS_SQL,
    "universe_filings": ops.UNIVERSE_FILINGS_SQL,
    "company_sectors": ops.COMPANY_SECTORS_SQL,
    "map_sector_groups": ops.SECTOR_GROUP_OF_UNIVERSE_SQL,
    "latest_annual_filing": ops.LATEST_ANNUAL_FILING_SQL,
    "filing_as_of": ops.FILING_AS_OF_SQL,
    "flag_financial_companies": ops.FINANCIAL_COMPANIES_SQL,
    "quote_features": ops.LIVE_QUOTE_FEATURES_SQL,
}
