"""Runnable jobs: one function per published table, each ``(spark, landing_dir) -> DataFrame``.

``landing_dir`` is a folder holding the landed tables as
``<name>.parquet`` (filing_index, filing_archives, listings, price_histories,
quote_snapshots, news_feeds, concept_tags, sector_groups). Each job reads them
through a :class:`~kessan.plans.pipeline.Pipeline`, which stores the costly
stage tables (filings, members, XBRL items, statements, fundamentals, price
features) once in the session's shared warehouse folder and reads them back,
so a job never re-parses archives that another job already shredded.

Run parameters that the screens use in production are module constants here:
the risk screen's date, the historical holding periods and the live date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan import config
from kessan.functions.columns import wall_clock
from kessan.operators import auditor as aud
from kessan.operators import disclosures
from kessan.operators import facts as fx
from kessan.operators import factors as fa
from kessan.operators import filings as fl
from kessan.operators import fundamentals as fd
from kessan.operators import governance as gv
from kessan.operators import headlines as hl
from kessan.operators import history as hs
from kessan.operators import portfolio as pf
from kessan.operators import prices as pr
from kessan.operators import reports as rp
from kessan.operators import risk
from kessan.plans import snapshots
from kessan.plans.pipeline import RISK_AS_OF, Pipeline, history_periods
from kessan.sources import archives, filing_index
from kessan.sources import prices as price_src

# The risk screen looks at annual reports listed in the two years up to this date.
RISK_WINDOW_DAYS = config.RISK_WINDOW_DAYS
# Historical study: entries on 30 June 2016-2024, exits one year later.
PERIODS = history_periods()
HISTORY_DATES = [p[0] for p in PERIODS]
LOOKBACK = config.HISTORY_LOOKBACK_DAYS
# Buy-and-hold study: every entry is held to this one exit.
HOLD_EXIT = dt.date(2025, 6, 30)
# The live screen's date and size.
LIVE_AS_OF = dt.date(2025, 9, 30)
LIVE_TOP_N = 30
# Historical picks per period, and the top-pick marker of the scatter view.
PERIOD_TOP_N = 20
MARK_TOP_N = 30
# Upsert example: rows fetched from this moment on form the new batch.
MERGE_CUT = dt.datetime(2025, 6, 30, 0, 0)


def _p(spark: SparkSession, landing_dir: str) -> Pipeline:
    return Pipeline.of(spark, landing_dir)


# ======================================================== landed -> silver

def ingest_filing_index(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One current row per listed-company filing (latest fetch, withdrawals removed)."""
    return _p(spark, landing_dir).filings().select(*filing_index.FILINGS_COLUMNS)


def merge_filing_index(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the filings table from rows fetched before MERGE_CUT, then upsert
    the later rows as one batch (applied twice: a replay changes nothing)."""
    p = _p(spark, landing_dir)
    rows = p.raw("filing_index")
    cut = wall_clock(MERGE_CUT)
    table = p.scratch_path("merged_filings")
    filing_index.write_versions(rows.filter(F.col("fetched_at") < cut), table)
    batch = rows.filter(F.col("fetched_at") >= cut)
    filing_index.merge_filing_batch(batch, table)
    filing_index.merge_filing_batch(batch, table)
    return filing_index.read_filings(spark, table).select(*filing_index.FILINGS_COLUMNS)


def ingest_listings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per listed code; the last sheet line wins."""
    return _p(spark, landing_dir).listings().select(
        "code", "name", "market", "sector33_code", "sector33_en", "sector33_ja")


def ingest_price_bars(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One bar per code and date with raw and adjusted prices."""
    return _p(spark, landing_dir).bars()


def unpack_filing_archives(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Public XBRL instance members of each document's latest good download.

    Stores the members table (paths, sizes, encoding), and unzips the bytes for this result.
    """
    p = _p(spark, landing_dir)
    p.members()
    return p.member_contents().select(
        "doc_id", "file_ord", "path", "n_bytes", "valid_utf8", "content")


def shred_xbrl_facts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per XBRL fact, in document order."""
    return _p(spark, landing_dir).facts().select(*archives.FACT_COLUMNS)


def shred_xbrl_contexts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per readable XBRL context."""
    return _p(spark, landing_dir).contexts()


def unusable_filings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Periodic filings that cannot be analysed, with the reason (the stored quarantine table)."""
    return _p(spark, landing_dir).unusable_filings()


def parse_news_feeds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per headline with its feed position and fetch status."""
    return _p(spark, landing_dir).news_items()


# ======================================================= choosing filings

def investable_universe(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ordinary shares on the Standard or Growth markets."""
    return _p(spark, landing_dir).universe()


def annual_reports_in_window(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Annual reports listed in the two years up to the risk-screen date."""
    return fl.annual_reports_in_window(_p(spark, landing_dir).filings(), RISK_AS_OF, RISK_WINDOW_DAYS)


def periodic_reports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Filings the factor screen may read fundamentals from."""
    return fl.periodic_reports(_p(spark, landing_dir).filings())


def universe_filings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Filings of the investable universe."""
    p = _p(spark, landing_dir)
    return fl.universe_filings(p.filings(), p.universe())


def company_sectors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Japanese 33-sector name of every filing company."""
    return _p(spark, landing_dir).company_sectors()


def map_sector_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each universe company's 17-group sector."""
    p = _p(spark, landing_dir)
    return fl.map_sector_groups(p.universe(), p.sector_groups())


def latest_annual_filing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each listed company's newest annual report in the risk window."""
    return _p(spark, landing_dir).latest_annual()


def filing_as_of(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Point-in-time filing of each universe company on each historical date."""
    return _p(spark, landing_dir).selected(HISTORY_DATES, LOOKBACK)


def flag_financial_companies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Banks, brokers, insurers, lessors and investment firms."""
    return _p(spark, landing_dir).financial_flags()


# ================================================= facts -> risk statements

def _latest_docs(p: Pipeline) -> DataFrame:
    return p.latest_annual().select("doc_id", "code")


def _latest_docs_with_members(p: Pipeline) -> DataFrame:
    return _latest_docs(p).join(p.kept_members().select("doc_id"), "doc_id", "left_semi")


def filing_metadata(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Period end, accounting standard and consolidation flag of each newest annual report."""
    p = _p(spark, landing_dir)
    return (p.annual_metadata().join(_latest_docs(p), "doc_id", "left_semi")
            .select("doc_id", "period_end_text", "period_end", "standard", "is_consolidated"))


def infer_period_end(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fallback period end of newest annual reports without a cover-page one."""
    p = _p(spark, landing_dir)
    return fx.infer_period_end(_latest_docs(p), p.facts(), p.member_info())


def classify_statement_contexts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current- and previous-year statement contexts of each newest annual report."""
    p = _p(spark, landing_dir)
    ctx = p.contexts().join(_latest_docs(p), "doc_id", "left_semi")
    return fx.classify_statement_contexts(ctx, p.annual_metadata())


def normalize_fact_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Numeric value of every fact, scale and sign applied."""
    return fx.normalize_fact_values(_p(spark, landing_dir).facts())


def annualize_flows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every numeric fact with a known context, scaled to a yearly rate."""
    return fx.annualize_flows(_p(spark, landing_dir).facts())


def bind_facts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Facts with their context dates and mapped concepts."""
    p = _p(spark, landing_dir)
    return fx.bind_facts(p.facts(), p.concepts()).select(
        "doc_id", "file_ord", "fact_ord", "profile", "concept", "tag", "tag_ord",
        "context_id", "start_date", "end_date", "text")


def related_party_mentions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Related-party mentions in each newest annual report."""
    p = _p(spark, landing_dir)
    return fx.related_party_mentions(_latest_docs(p), p.member_info())


def related_party_amounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Total disclosed related-party transactions of each newest annual report."""
    p = _p(spark, landing_dir)
    docs = _latest_docs_with_members(p)
    return fx.related_party_amounts(docs, p.facts().join(docs.select("doc_id"), "doc_id", "left_semi"))


def _latest_bound(p: Pipeline) -> DataFrame:
    return fx.bind_facts(p.facts().join(_latest_docs(p), "doc_id", "left_semi"), p.concepts())


def resolve_by_priority(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Risk screen: one value per statement concept and period, by tag priority."""
    p = _p(spark, landing_dir)
    return fx.resolve_by_priority(_latest_bound(p), p.annual_metadata())


def sum_tag_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Risk screen: receivables, inventory and payables summed over their tags."""
    p = _p(spark, landing_dir)
    return fx.sum_tag_groups(_latest_bound(p), p.annual_metadata())


def _latest_statements(p: Pipeline) -> DataFrame:
    return p.statements().join(_latest_docs(p), "doc_id", "left_semi")


def pivot_statements(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Two-period, fourteen-item statement of each newest annual report."""
    return _latest_statements(_p(spark, landing_dir)).select("doc_id", "code", *fx.STATEMENT_COLUMNS)


def statement_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Eight headline items in millions of yen."""
    return fx.statement_summary(_latest_statements(_p(spark, landing_dir)))


# ================================================================ checks

def big_bath_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Net loss relative to total assets of each newest annual report."""
    return risk.big_bath_check(_latest_statements(_p(spark, landing_dir)))


def related_party_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Related-party mentions and amount relative to sales of each newest annual report."""
    p = _p(spark, landing_dir)
    return risk.related_party_check(_latest_statements(p), p.rp_mentions(), p.rp_amounts())


def late_filing_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Days from fiscal period end to submission of each newest annual report."""
    p = _p(spark, landing_dir)
    return risk.late_filing_check(_latest_statements(p), p.latest_annual(), p.annual_metadata())


def dechow_probability(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Earnings-manipulation probability from accrual changes of each newest annual report."""
    return risk.dechow_probability(_latest_statements(_p(spark, landing_dir)))


def sloan_ratio_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accrual (Sloan) ratio on current total assets, with the sector's limit."""
    p = _p(spark, landing_dir)
    return risk.sloan_ratio_check(_latest_statements(p), p.company_sectors())


def turnover_months(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receivable, inventory and payable turnover in months and its change."""
    return risk.turnover_months(_latest_statements(_p(spark, landing_dir)))


def altman_z_score(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Altman distress score in its manufacturing or non-manufacturing form."""
    p = _p(spark, landing_dir)
    return risk.altman_z_score(_latest_statements(p), p.company_sectors(), p.financial_flags())


def extract_auditor(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The audit firm match of each newest annual report, with its tier and member
    (NULL for a report whose archive has no readable instance)."""
    p = _p(spark, landing_dir)
    return aud.extract_auditor(_latest_docs(p), p.annual_metadata())


def clean_auditor_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The matched audit-firm text of each newest annual report, cleaned."""
    return aud.clean_auditor_names(extract_auditor(spark, landing_dir))


def classify_auditor(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Large-network or other auditor of each newest annual report."""
    return aud.classify_auditor(clean_auditor_names(spark, landing_dir))


def risk_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One governance and accounting risk row per company from its newest annual report (stored,
    beside the list of filings that cannot be analysed, with reasons)."""
    p = _p(spark, landing_dir)
    p.unusable_filings()
    return p.store.stage("risk_report", lambda: p.risk_report(RISK_AS_OF, RISK_WINDOW_DAYS),
                         params={"as_of": RISK_AS_OF, "days": RISK_WINDOW_DAYS})


def risk_report_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The accounting checks of every annual report ever filed."""
    return _p(spark, landing_dir).annual_checks().select(
        "doc_id", "code", "period_end", "submit_ts", "sector", "standard", "is_financial", "auditor_category",
        "big_bath", "related_party", "related_party_large", "late_filing", "dechow", "sloan", "turnover_flags",
        "altman")


def auditor_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Annual reports whose audit firm differs from the company's previous annual report."""
    p = _p(spark, landing_dir)
    reports = (p.annual_checks().select("code", "doc_id", "period_end", "submit_ts")
               .join(p.annual_auditors(), "doc_id"))
    return gv.auditor_changes(reports)


def auditor_tenure(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Consecutive annual reports signed by the same audit firm, as of each report."""
    p = _p(spark, landing_dir)
    reports = (p.annual_checks().select("code", "doc_id", "period_end", "submit_ts")
               .join(p.annual_auditors(), "doc_id"))
    return gv.auditor_tenure(reports)


def risk_verdict_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accounting checks whose verdict changed from a company's previous annual report."""
    return gv.risk_verdict_changes(risk_report_history(spark, landing_dir))


def restatements(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Statement figures that each corrected annual report changed, and by how much."""
    return _p(spark, landing_dir).restatements()


def risk_check_backtest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How often annual reports with each risk verdict later had their figures corrected."""
    p = _p(spark, landing_dir)
    return hs.risk_check_backtest(p.report_checks(), p.restatements())


def filing_delay_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Days from fiscal year end to submission of each annual report, and the change from the one before."""
    return hs.filing_delay_trend(_p(spark, landing_dir).filings().filter(F.col("doc_type") == "120"))


def statement_anomalies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Risk ratios of every annual report against the company's own five to ten reports before it."""
    p = _p(spark, landing_dir)
    return hs.statement_anomalies(p.report_docs().filter(F.col("doc_type") == "120"), p.statements())


def disclosure_text_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How much of each text section of an annual report last year's report had too."""
    p = _p(spark, landing_dir)
    facts = p.facts()
    reports = p.report_docs().filter(F.col("doc_type") == "120").join(facts.select("doc_id"), "doc_id", "left_semi")
    return disclosures.disclosure_text_changes(reports, facts)


# ======================================================== news headlines

def classify_headlines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each headline graded OUT, WARN or INFO."""
    return hl.classify_headlines(_p(spark, landing_dir).news_items())


def first_headlines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The first five headlines of each company's latest news fetch."""
    return hl.first_headlines(_p(spark, landing_dir).news_items(), RISK_AS_OF)


def news_verdict(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One officer-news verdict per company from its latest fetch."""
    return _p(spark, landing_dir).news_verdicts()


def officer_news_matches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Headlines naming a listed company with a finance-officer role and a departure word."""
    p = _p(spark, landing_dir)
    return hl.officer_news_matches(p.news_items(), p.listings())


# ============================================== point-in-time fundamentals

def _fund_inputs(p: Pipeline) -> tuple[DataFrame, DataFrame]:
    return p.targets(HISTORY_DATES, LOOKBACK), p.candidates(HISTORY_DATES, LOOKBACK)


def admit_contexts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Contexts admitted point-in-time for each historical date's chosen filing."""
    return _p(spark, landing_dir).admitted(HISTORY_DATES, LOOKBACK)[0]


def anchor_target_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The reporting date each chosen filing's fundamentals are read around."""
    return _p(spark, landing_dir).targets(HISTORY_DATES, LOOKBACK)


def resolve_current_by_score(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One current value per scored concept, by context score near the target date."""
    p = _p(spark, landing_dir)
    t, c = _fund_inputs(p)
    return fd.resolve_current_by_score(c, t, p.concepts())


def resolve_prior_by_score(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One prior-year value per concept, preferring contexts labelled as prior."""
    p = _p(spark, landing_dir)
    t, c = _fund_inputs(p)
    return fd.resolve_prior_by_score(c, t, p.concepts())


def sum_debt_components(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Interest-bearing debt as the sum of separately resolved debt tags."""
    t, c = _fund_inputs(_p(spark, landing_dir))
    return fd.sum_debt_components(c, t)


def _fund_values(p: Pipeline) -> DataFrame:
    return p.fundamentals(HISTORY_DATES, LOOKBACK)


def _by_doc(p: Pipeline) -> DataFrame:
    """Fundamentals keyed by (as_of, doc_id), only filings with a target date."""
    return _fund_values(p).filter(F.col("period_end").isNotNull())


def net_shares(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Shares outstanding net of treasury shares."""
    return _by_doc(_p(spark, landing_dir)).select(
        "as_of", "doc_id", "issued_shares", "treasury_shares", "net_shares")


def cash_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """EBITDA, net debt and free cash flow."""
    return _by_doc(_p(spark, landing_dir)).select(
        "as_of", "doc_id", "ebitda", "prev_ebitda", "net_debt", "capex", "fcf")


def asset_growth(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Year-on-year growth of total assets, doubled for half-year reports."""
    return _by_doc(_p(spark, landing_dir)).select("as_of", "doc_id", "assets", "prev_assets", "asset_growth")


def extract_fundamentals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Point-in-time fundamentals per company and historical date."""
    return _fund_values(_p(spark, landing_dir))


# ===================================================== point-in-time prices

def _stats(p: Pipeline) -> DataFrame:
    return p.price_stats(PERIODS, LOOKBACK)


def asof_close_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Last closes on or before the entry, the exit and one month before the entry."""
    return pr.asof_close_prices(_stats(_p(spark, landing_dir)))


def next_open_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Entry price: the first adjusted open after the ranking date."""
    return pr.next_open_prices(_stats(_p(spark, landing_dir)))


def price_range_position(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Entry close within the past year's low-high range."""
    return pr.price_range_position(_stats(_p(spark, landing_dir)))


def momentum_1m(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One-month price momentum into the entry."""
    return pr.momentum_1m(_stats(_p(spark, landing_dir)))


def holding_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Realised return from entry open to exit close."""
    return pr.holding_returns(_stats(_p(spark, landing_dir)))


def price_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Point-in-time price inputs of the factor model for every period."""
    return _p(spark, landing_dir).price_features(PERIODS, LOOKBACK)


def quote_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Live price inputs from each company's latest quote poll."""
    p = _p(spark, landing_dir)
    bars = p.bars(LIVE_AS_OF - dt.timedelta(days=31), LIVE_AS_OF)
    return pr.quote_features(price_src.latest_quotes(p.raw("quote_snapshots"), LIVE_AS_OF), bars, LIVE_AS_OF)


# ============================================================ the model

def assemble_dataset(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Model input of every historical period."""
    return _p(spark, landing_dir).dataset(PERIODS, LOOKBACK)


def dataset_snapshots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored model input per as-of date, building only dates not yet stored."""
    p = _p(spark, landing_dir)
    return snapshots.dataset_snapshots(p, PERIODS, LOOKBACK)


def _scored(p: Pipeline) -> DataFrame:
    return p.scored(PERIODS, LOOKBACK)


def coerce_model_inputs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The fifteen numeric model inputs with missing or invalid values as zero."""
    return fa.coerce_model_inputs(assemble_dataset(spark, landing_dir)).select(
        "as_of", "code", *config.MODEL_INPUTS)


def resolve_market_cap(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Market capitalisation of each cross-section row; rows without one dropped."""
    d = fa.coerce_model_inputs(assemble_dataset(spark, landing_dir))
    return fa.resolve_market_cap(d).select("as_of", "code", "market_cap")


def _prepared(spark: SparkSession, landing_dir: str) -> DataFrame:
    p = _p(spark, landing_dir)
    return fa.prepare_cross_section(assemble_dataset(spark, landing_dir), p.sector_groups())


def valuation_ratios(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Enterprise value, FCF yield, ROA and price-to-book."""
    return _prepared(spark, landing_dir).select(
        "as_of", "code", "tev", "market_cap_b", "tev_b", "fcf_yield", "roa", "pbr")


def investment_efficiency(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Whether asset growth was matched by EBITDA growth."""
    return _prepared(spark, landing_dir).select("as_of", "code", "is_efficient")


def modified_sloan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accrual ratio on mean total assets and its fraud flag."""
    return _prepared(spark, landing_dir).select("as_of", "code", "sloan_ratio", "fraud_flag")


def robust_zscores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Market-wide robust z-scores of FCF yield, log price-to-book and ROA."""
    return fa.market_zscores(_prepared(spark, landing_dir)).select("as_of", "code", "m_fcf", "m_pbr", "m_roa")


def sector_neutral_zscores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Robust z-scores within each sector group for six factors."""
    return fa.sector_zscores(_prepared(spark, landing_dir)).select(
        "as_of", "code", "sector17", "z_fcf", "z_roa", "z_mom", "z_tech", "z_pbr", "z_size")


def composite_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weighted total score of every cross-section row."""
    return _scored(_p(spark, landing_dir)).select("as_of", "code", "sector17", "s_val", "m_val", "s_tech",
                                                  "total_score")


def apply_screen(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Scored companies passing the size, valuation, cash-flow, growth, efficiency and fraud filters."""
    return fa.apply_screen(_scored(_p(spark, landing_dir))).select(
        "as_of", "code", "total_score", "market_cap_b", "fcf_yield", "pbr", "roa")


def screen_funnel(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows of each cross-section before and after the screen."""
    return fa.screen_funnel(_scored(_p(spark, landing_dir)))


def rank_top_n(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The best twenty screened companies per historical date."""
    ranked = _p(spark, landing_dir).ranked(PERIODS, LOOKBACK)
    return ranked.filter(F.col("rank") <= PERIOD_TOP_N).select("as_of", "rank", "code", "total_score")


def factor_screen(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every historical cross-section scored, screened and ranked."""
    return _p(spark, landing_dir).ranked(PERIODS, LOOKBACK).select(*fa.FACTOR_SCREEN_COLUMNS)


def score_attribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What each factor adds to the total score of every screened company."""
    return fa.score_attribution(_p(spark, landing_dir).ranked(PERIODS, LOOKBACK))


def period_screen(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The factor screen of each holding period with each pick's realised return."""
    p = _p(spark, landing_dir)
    return p.period_screen(PERIODS, LOOKBACK)


def live_screen(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Today's top companies from a year of filings and the latest quotes (the stored picks)."""
    return _p(spark, landing_dir).live_picks(LIVE_AS_OF, LIVE_TOP_N)


def vetted_picks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Today's picks with the accounting and governance verdicts known today, to see which need a closer look."""
    return _p(spark, landing_dir).vetted_picks(LIVE_AS_OF, LIVE_TOP_N)


# ============================================================ portfolios

def top_n_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Equal-weight return of the best N picks in each holding period."""
    return pf.top_n_returns(period_screen(spark, landing_dir))


def annual_rebalance_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Yearly rebalanced top-N returns, an empty year counting as zero."""
    p = _p(spark, landing_dir)
    return p.annual_returns(PERIODS, LOOKBACK)


def buy_and_hold_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Top-N portfolios bought each 30 June and held to one common exit."""
    p = _p(spark, landing_dir)
    held = [(d, HOLD_EXIT) for d in HISTORY_DATES if d <= HOLD_EXIT]
    picks = p.period_screen(held, LOOKBACK)
    return pf.buy_and_hold_returns(pf.top_n_returns(picks))


def screen_turnover(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of each top-N portfolio replaced at each yearly rebalance."""
    return pf.screen_turnover(_p(spark, landing_dir).periods_table(PERIODS), period_screen(spark, landing_dir))


def trailing_cumulative_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compounded returns over the last 3, 5 and 9 years and the mean yearly return."""
    return pf.trailing_cumulative_returns(annual_rebalance_returns(spark, landing_dir))


def performance_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """CAGR, Sharpe ratio, maximum drawdown and win rate per portfolio size."""
    return pf.performance_stats(annual_rebalance_returns(spark, landing_dir))


def survivorship_gap(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How much the mean yearly return gains when only companies still listed today are looked at."""
    p = _p(spark, landing_dir)
    periods, bars = p.periods_table(PERIODS), p.bars()
    held = bars.select("code", "date").join(F.broadcast(periods), (F.col("date") > F.col("as_of")) & (F.col("date") <= F.col("exit_date")))
    probes = held.select("as_of", "exit_date", "code").distinct()
    return pf.survivorship_gap(periods, pr.holding_returns(pr.probe_bar_stats(probes, bars)), p.listings())


def screen_rule_effects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Portfolio performance with one screening rule left out at a time, and with all rules."""
    p = _p(spark, landing_dir)
    passed = fa.with_dropped_rule(_scored(p)).select(
        "dropped_rule", "as_of", "exit_date", "code", "total_score", "actual_return")
    return pf.screen_rule_effects(p.periods_table(PERIODS), passed, ["none", *fa.screen_rules()])


# =============================================================== reports

def picks_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Display table of the top twenty picks per period."""
    return rp.picks_table(period_screen(spark, landing_dir), PERIOD_TOP_N)


def mark_top_picks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every screened company's value and quality with a top-30 flag and the score cutoff."""
    return rp.mark_top_picks(factor_screen(spark, landing_dir), MARK_TOP_N)


def score_histogram(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Screened total scores in 30 equal-width bins per date."""
    return rp.score_histogram(factor_screen(spark, landing_dir))


def sector_score_distribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Box-plot statistics of screened scores per sector group and date."""
    return rp.sector_score_distribution(factor_screen(spark, landing_dir))
