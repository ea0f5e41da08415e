"""The stage graph of one landing folder.

Landed tables (bronze) -> filings, listings, bars, members, XBRL items, news
(silver) -> statements, risk checks, fundamentals, price features (gold).
Each stage is built once per version of the landed tables it is made from and
per library version, stored as Parquet (see ``storage``), and read back by every
job that needs it, so the Python stages (archive unpacking, XML and RSS parsing)
run once, and a new news response parses no archive.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kessan import config, schemas
from kessan.operators import auditor as aud
from kessan.operators import facts as fx
from kessan.operators import filings as fl
from kessan.operators import fundamentals as fd
from kessan.operators import factors as fa
from kessan.operators import headlines as hl
from kessan.operators import history as hs
from kessan.operators import portfolio as pf
from kessan.operators import prices as pr
from kessan.operators import quarantine, risk
from kessan.plans.storage import CODE_VERSION, FileSystem, StageStore, warehouse_root
from kessan.sources import archives, filing_index, listings, news, prices

RISK_AS_OF = dt.date(2025, 12, 31)
RISK_REPORT_COLUMNS = (
    "code", "doc_id", "name", "sector", "standard", "is_financial", "news", "auditor_category", "big_bath",
    "related_party", "related_party_large", "late_filing", "dechow", "sloan", "turnover_flags", "altman",
)
# The landed tables that each stored stage is made from. Stages not named here depend on all of them.
REPORTS = ("concept_tags", "filing_archives", "filing_index", "listings")
PRICED = (*REPORTS, "price_histories")
STAGE_INPUTS = {
    "filings": ("filing_index",), "listings": ("listings",), "bars": ("price_histories",),
    "archive_downloads": ("filing_archives",), "news_items": ("news_feeds",),
    "unusable_filings": ("filing_archives", "filing_index"),
    "annual_metadata": REPORTS, "statements": REPORTS, "report_checks": REPORTS, "restatements": REPORTS,
    "risk_report": (*REPORTS, "news_feeds"),
    "selected": ("filing_index", "listings"),
    "targets": REPORTS, "candidates": REPORTS, "fundamentals": REPORTS,
    "price_stats": PRICED, "price_features": PRICED, "dataset": PRICED,
    "scored": (*PRICED, "sector_groups"), "ranked": (*PRICED, "sector_groups"), "annual_returns": (*PRICED, "sector_groups"),
}
# Archives are megabytes each: the stage that opens them gets a few at a time.
ARROW_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
}


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in ARROW_LIMITS}
    for name, value in ARROW_LIMITS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def history_periods(first: int = config.HISTORY_FIRST_YEAR, last: int = config.HISTORY_LAST_YEAR,
                    exit_date: dt.date | None = None) -> list[tuple[dt.date, dt.date]]:
    """Entries on 30 June; exits a year later, or one common exit date."""
    out = []
    for d in config.june_30_dates(first, last):
        out.append((d, exit_date or dt.date(d.year + 1, 6, 30)))
    return out


class Pipeline:
    """Stage tables derived from the landed tables in ``raw_dir``."""

    _cache: dict[tuple[str, str, str], "Pipeline"] = {}

    def __init__(self, spark: SparkSession, raw_dir: str, root: str | None = None,
                 signatures: dict[str, str] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self.signatures = signatures or self.landed_signatures(spark, self.raw_dir)
        base = f"{(root or warehouse_root(spark)).rstrip('/')}/{CODE_VERSION}"
        self.root = f"{base}/{self.version()}"
        self.store = StageStore(spark, f"{base}/stages", self.version)
        self._memo: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, raw_dir: str) -> "Pipeline":
        """The pipeline of a folder; a new one if files have landed there since the last call."""
        key = (spark.sparkContext.applicationId, warehouse_root(spark), raw_dir.rstrip("/"))
        signatures = cls.landed_signatures(spark, key[2])
        if key not in cls._cache or cls._cache[key].signatures != signatures:
            cls._cache[key] = cls(spark, raw_dir, signatures=signatures)
        return cls._cache[key]

    @staticmethod
    def landed_signatures(spark: SparkSession, raw_dir: str) -> dict[str, str]:
        fs = FileSystem(spark)
        return {name: fs.tree_signature(f"{raw_dir}/{name}.parquet") for name in sorted(schemas.LANDED)}

    def version(self, stage: str | None = None) -> str:
        """A digest of the landed files that a stage (by default, anything) is made from."""
        used = STAGE_INPUTS.get(stage, tuple(self.signatures))
        return hashlib.sha1("-".join(self.signatures[n] for n in sorted(used)).encode()).hexdigest()[:12]

    def _path(self, name: str) -> str:
        return f"{self.raw_dir}/{name}.parquet"

    def scratch_path(self, name: str) -> str:
        """A fresh folder under this pipeline's root for a table built by one run."""
        return f"{self.root}/scratch/{name}/{uuid.uuid4().hex}"

    def _once(self, key: str, make) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = make()
        return self._memo[key]

    # ------------------------------------------------------------ landed
    def landed(self, name: str) -> DataFrame:
        """A landed table as its files hold it, with their metadata."""
        return self.spark.read.schema(schemas.LANDED[name]).parquet(self._path(name))

    def raw(self, name: str) -> DataFrame:
        return self.landed(name).select(*schemas.LANDED[name].names)

    def concepts(self) -> DataFrame:
        return self._once("concepts", lambda: fx.concept_map(self.raw("concept_tags")))

    def sector_groups(self) -> DataFrame:
        return self.raw("sector_groups")

    # ------------------------------------------------------------ silver
    def filings(self) -> DataFrame:
        return self.store.stage("filings", lambda: filing_index.ingest_filing_index(self.raw("filing_index")),
                                range_by=("list_date",))

    def listings(self) -> DataFrame:
        return self.store.stage("listings", lambda: listings.ingest_listings(self.raw("listings")))

    def universe(self) -> DataFrame:
        return fl.investable_universe(self.listings())

    def bars(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Daily bars; with `first` and `last`, only the folders of those dates' years are read."""
        def build() -> DataFrame:
            return prices.ingest_price_bars(self.raw("price_histories")).withColumn("year", F.year("date"))
        bars = self.store.stage("bars", build, partition_by=("year",))
        if first and last:
            bars = bars.filter(F.col("year").between(first.year, last.year))
        return bars.select(*prices.BAR_COLUMNS)

    def items(self) -> DataFrame:
        """XBRL facts, contexts, member summaries and archive statuses, from one pass over each archive."""
        return self._once("items", self._grown_items)

    def _grown_items(self) -> DataFrame:
        """Parse the downloads that no earlier run over this folder has parsed, and read all items.

        Items are stored by batch of new downloads. What a later download of a document replaces,
        and what two runs parsed at once, stays stored but is left out.
        """
        home = f"{self.store.root}/xbrl_items/{hashlib.sha1(self.raw_dir.encode()).hexdigest()[:12]}"
        landed = self.landed("filing_archives")
        latest = self.store.stage("archive_downloads", lambda: archives.latest_download_keys(landed))

        def stored(batches: list[str]) -> DataFrame:
            schema = T.StructType([*schemas.XBRL_ITEMS.fields, T.StructField("batch", T.StringType())])
            return (self.spark.read.schema(schema).option("basePath", home)
                    .parquet(*[f"{home}/batch={b}" for b in batches]))

        def parsed(batches: list[str]) -> DataFrame:
            return stored(batches).filter(F.col("kind").isin("member", "archive")).select("doc_id", "fetched_at", "batch").distinct()

        done = self.store.batches(home)
        new = latest.join(parsed(done), ["doc_id", "fetched_at"], "left_anti") if done else latest
        if not done or not new.isEmpty():
            with _small_batches(self.spark):
                # Parsing takes far longer than moving the archives, and landed files may hold very many of them.
                (archives.shred_archives(archives.chosen_downloads(landed, new).repartition("doc_id"))
                 .write.partitionBy("kind").parquet(f"{home}/batch={uuid.uuid4().hex}"))
            done = self.store.batches(home)
        known = parsed(done)
        current = known.join(latest, ["doc_id", "fetched_at"]).groupBy("doc_id").agg(F.min("batch").alias("batch"))
        replaced = known.select("doc_id", "batch").distinct().join(current, ["doc_id", "batch"], "left_anti")
        items = stored(done)
        if not replaced.isEmpty():
            items = items.join(replaced, ["doc_id", "batch"], "left_anti")
        return items.drop("batch")

    def members(self) -> DataFrame:
        """Public instance members (file_ord set) and archive status rows (file_ord NULL), without bytes."""
        return self.items().filter(F.col("kind").isin("member", "archive")).select(*archives.MEMBER_COLUMNS)

    def member_contents(self) -> DataFrame:
        """The bytes of every public instance member, unpacked on demand (not stored)."""
        return archives.unpack_archives(archives.latest_downloads(self.raw("filing_archives"))) \
            .filter(F.col("file_ord").isNotNull())

    def facts(self) -> DataFrame:
        return self.items().filter(F.col("kind") == "fact").select(
            *archives.FACT_COLUMNS, "context_id", "period_type", "start_date", "end_date", "first_member")

    def contexts(self) -> DataFrame:
        return self.items().filter(F.col("kind") == "context").select(*archives.CONTEXT_COLUMNS)

    def member_info(self) -> DataFrame:
        return self.items().filter(F.col("kind") == "member").select(
            "doc_id", "file_ord", "well_formed", "rp_mentions", "ctx_max_end_text")

    def unusable_filings(self) -> DataFrame:
        """Periodic filings that cannot be analysed, with the reason (stored)."""
        return self.store.stage("unusable_filings", lambda: quarantine.unusable_filings(
            self.filings(), self.raw("filing_archives").select("doc_id"), self.members(), self.member_info()))

    def kept_members(self) -> DataFrame:
        return self.members().filter(F.col("file_ord").isNotNull())

    def news_items(self) -> DataFrame:
        return self.store.stage("news_items", lambda: news.parse_news_feeds(self.raw("news_feeds")))

    # ------------------------------------------------------- risk screen
    def latest_annual(self, as_of: dt.date = RISK_AS_OF, days: int = config.RISK_WINDOW_DAYS) -> DataFrame:
        window = fl.annual_reports_in_window(self.filings(), as_of, days)
        return fl.latest_annual_filing(window, self.listings())

    def report_docs(self) -> DataFrame:
        """Every annual report and correction of one, of companies listed today or not, that has a public instance."""
        annual = self.filings().filter(F.col("doc_type").isin("120", "130"))
        return annual.join(self.kept_members().select("doc_id"), "doc_id", "left_semi").select(
            "doc_id", "code", "doc_type", "submit_ts", "period_end", "list_date")

    def annual_docs(self) -> DataFrame:
        """Every annual report of a listed code that has a public instance."""
        return (self.report_docs().filter(F.col("doc_type") == "120")
                .join(self.listings().select("code"), "code", "left_semi")
                .select("doc_id", "code", "submit_ts", "list_date"))

    def annual_metadata(self) -> DataFrame:
        """Cover-page facts and auditor of every report in `report_docs` (stored)."""
        def build() -> DataFrame:
            docs = self.report_docs()
            facts = self.facts().join(docs.select("doc_id"), "doc_id", "left_semi")
            info = self.member_info().join(docs.select("doc_id"), "doc_id", "left_semi")
            found = aud.member_auditors(facts, aud.firm_names(self.facts()))
            return fx.filing_metadata(docs, self.kept_members(), facts, info, found)
        return self.store.stage("annual_metadata", build)

    def annual_bound(self) -> DataFrame:
        docs = self.report_docs().select("doc_id")
        return fx.bind_facts(self.facts().join(docs, "doc_id", "left_semi"), self.concepts())

    def statements(self) -> DataFrame:
        """The two-period statement of every report in `report_docs` (stored)."""
        def build() -> DataFrame:
            meta = self.annual_metadata()
            bound = self.annual_bound()
            return fx.pivot_statements(self.report_docs(), fx.resolve_by_priority(bound, meta),
                                       fx.sum_tag_groups(bound, meta))
        return self.store.stage("statements", build)

    def rp_mentions(self) -> DataFrame:
        return fx.related_party_mentions(self.report_docs(), self.member_info())

    def rp_amounts(self) -> DataFrame:
        docs = self.report_docs()
        return fx.related_party_amounts(docs, self.facts().join(docs.select("doc_id"), "doc_id", "left_semi"))

    def company_sectors(self) -> DataFrame:
        return fl.company_sectors(self.filings(), self.listings())

    def financial_flags(self) -> DataFrame:
        return fl.flag_financial_companies(self.listings())

    def annual_auditors(self) -> DataFrame:
        """The cleaned, classified auditor of every report in `report_docs`."""
        return aud.classify_auditor(aud.extract_auditor(self.report_docs(), self.annual_metadata()))

    def report_checks(self) -> DataFrame:
        """Every check for every annual report ever filed, delisted companies included (stored)."""
        def build() -> DataFrame:
            reports = self.report_docs().filter(F.col("doc_type") == "120")
            row = (self.statements()
                   .join(reports.select("doc_id", "submit_ts", F.col("period_end").alias("listed_period_end")), "doc_id")
                   .join(self.annual_metadata().select("doc_id", "period_end", "standard"), "doc_id", "left")
                   .join(self.annual_auditors().select("doc_id", F.col("category").alias("auditor_category")), "doc_id", "left")
                   .join(self.rp_mentions(), "doc_id", "left").join(self.rp_amounts(), "doc_id", "left")
                   .join(self.company_sectors(), "code", "left")
                   .join(self.financial_flags().select("code", "is_financial"), "code", "left")
                   .withColumns({"sector": F.coalesce("sector", F.lit(config.UNKNOWN_SECTOR)),
                                 "standard": F.coalesce("standard", F.lit("Japan GAAP")),
                                 "is_financial": F.coalesce("is_financial", F.lit(False)),
                                 "auditor_category": F.coalesce("auditor_category", F.lit("OTHER"))}))
            return row.select("doc_id", "code", "period_end", "listed_period_end", "submit_ts", "sector", "standard",
                              "is_financial", "auditor_category", *risk.all_verdicts(),
                              F.year("period_end").alias("fiscal_year"))
        return self.store.stage("report_checks", build, partition_by=("fiscal_year",))

    def annual_checks(self) -> DataFrame:
        """Every check for every annual report of the companies listed today."""
        return self.report_checks().join(self.listings().select("code"), "code", "left_semi")

    def restatements(self) -> DataFrame:
        """What each corrected annual report changed in the statement (stored)."""
        return self.store.stage("restatements", lambda: hs.restatements(
            self.report_docs(), self.statements(), fx.STATEMENT_COLUMNS))

    # ----------------------------------------------------- factor screen
    def dates_table(self, dates: Sequence[dt.date]) -> DataFrame:
        return fl.as_of_dates(self.spark, list(dates))

    def periods_table(self, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
        return fl.as_of_dates(self.spark, [p[0] for p in periods], [p[1] for p in periods])

    def selected(self, dates: Sequence[dt.date], days_back: int) -> DataFrame:
        """The point-in-time filing of each universe company on each date (stored)."""
        return self.store.stage("selected", lambda: fl.filing_as_of(
            fl.periodic_reports(self.filings()), self.universe(), self.dates_table(dates), days_back),
            params={"dates": list(dates), "days_back": days_back})

    def usable(self) -> DataFrame:
        return fd.usable_first_members(self.members(), self.member_info())

    def admitted(self, dates: Sequence[dt.date], days_back: int) -> tuple[DataFrame, DataFrame]:
        sel = self.selected(dates, days_back)
        return (fd.admit_contexts(sel, self.contexts(), self.usable()),
                fd.admitted_facts(sel, self.facts(), self.usable()))

    def targets(self, dates: Sequence[dt.date], days_back: int) -> DataFrame:
        """The target reporting date of each (as_of, doc_id) (stored)."""
        def build() -> DataFrame:
            ctx, fxs = self.admitted(dates, days_back)
            return fd.anchor_target_date(ctx, fxs)
        return self.store.stage("targets", build, params={"dates": list(dates), "days_back": days_back})

    def candidates(self, dates: Sequence[dt.date], days_back: int) -> DataFrame:
        """Scored-concept candidate facts of each (as_of, doc_id) beside its target (stored)."""
        def build() -> DataFrame:
            _, fxs = self.admitted(dates, days_back)
            return fd.scored_candidates(fxs, self.targets(dates, days_back), self.concepts())
        return self.store.stage("candidates", build, params={"dates": list(dates), "days_back": days_back})

    def fundamentals(self, dates: Sequence[dt.date], days_back: int) -> DataFrame:
        def build() -> DataFrame:
            t = self.targets(dates, days_back)
            c = self.candidates(dates, days_back)
            cur = fd.resolve_current_by_score(c, t, self.concepts())
            prior = fd.resolve_prior_by_score(c, t, self.concepts())
            debt = fd.sum_debt_components(c, t)
            values = fd.fundamentals_from(cur, prior, debt)
            return fd.extract_fundamentals(self.selected(dates, days_back), self.usable(), t, values)
        return self.store.stage("fundamentals", build, partition_by=("as_of",),
                                params={"dates": list(dates), "days_back": days_back})

    def price_stats(self, periods: Sequence[tuple[dt.date, dt.date]], days_back: int) -> DataFrame:
        def build() -> DataFrame:
            f = self.fundamentals([p[0] for p in periods], days_back).select("as_of", "code")
            probes = f.join(F.broadcast(self.periods_table(periods)), "as_of")
            return pr.probe_bar_stats(probes, self.bars())
        return self.store.stage("price_stats", build,
                                params={"periods": list(periods), "days_back": days_back})

    def price_features(self, periods: Sequence[tuple[dt.date, dt.date]], days_back: int) -> DataFrame:
        return self.store.stage("price_features", lambda: pr.price_features(self.price_stats(periods, days_back)),
                                partition_by=("as_of",), params={"periods": list(periods), "days_back": days_back})

    def dataset(self, periods: Sequence[tuple[dt.date, dt.date]], days_back: int = config.HISTORY_LOOKBACK_DAYS
                ) -> DataFrame:
        """The model input of each period: universe x fundamentals x price features (stored)."""
        return self.store.stage("dataset", lambda: self.assemble(periods, days_back), partition_by=("as_of",),
                                params={"periods": list(periods), "days_back": days_back})

    def assemble(self, periods: Sequence[tuple[dt.date, dt.date]], days_back: int) -> DataFrame:
        """The plan of the model input (not stored)."""
        dates = [p[0] for p in periods]
        f = self.fundamentals(dates, days_back)
        p = self.price_features(periods, days_back)
        titles = self.selected(dates, days_back).select("as_of", "code", "description")
        u = self.universe()
        out = (u.join(f.drop("doc_id"), "code").join(p, ["as_of", "code"])
               .join(titles, ["as_of", "code"], "left"))
        return out.select(
            "as_of", "exit_date", "code", "name", "sector", "market",
            F.coalesce("description", F.lit("")).alias("doc_title"),
            "price_raw", "price", "exit_price", "actual_return", "price_range", "momentum_1m",
            "assets", "net_assets", "cash", "debt", "net_shares", "op_income", "net_income", "depreciation",
            "op_cash_flow", "capex", "ebitda", "net_debt", "fcf", "prev_assets", "prev_ebitda", "asset_growth")

    def live_dataset(self, as_of: dt.date, days_back: int = config.LIVE_LOOKBACK_DAYS) -> DataFrame:
        f = self.fundamentals([as_of], days_back)
        q = pr.quote_features(prices.latest_quotes(self.raw("quote_snapshots"), as_of),
                              self.bars(as_of - dt.timedelta(days=31), as_of), as_of)
        titles = self.selected([as_of], days_back).select("as_of", "code", "description")
        u = self.universe()
        out = (u.join(f.drop("doc_id"), "code").join(q, ["as_of", "code"])
               .join(titles, ["as_of", "code"], "left"))
        return out.select(
            "as_of", "code", "name", "sector", "market", F.coalesce("description", F.lit("")).alias("doc_title"),
            "price_raw", "price", "market_cap", "price_range", "momentum_1m",
            "assets", "net_assets", "cash", "debt", "net_shares", "op_income", "net_income", "depreciation",
            "op_cash_flow", "capex", "ebitda", "net_debt", "fcf", "prev_assets", "prev_ebitda", "asset_growth")

    def risk_report(self, as_of: dt.date = RISK_AS_OF, days: int = config.RISK_WINDOW_DAYS) -> DataFrame:
        """One risk row per listed company from its newest annual report up to as_of."""
        latest = self.latest_annual(as_of, days).select("doc_id", "code")
        checks = self.annual_checks().join(latest, ["doc_id", "code"], "left_semi")
        names = self.listings().select("code", "name")
        news = self.news_verdicts(as_of).select("code", F.col("verdict").alias("news"))
        return checks.join(names, "code", "left").join(news, "code", "left").select(*RISK_REPORT_COLUMNS)

    def vetted_picks(self, as_of: dt.date, n: int) -> DataFrame:
        """The live picks of a date beside the risk verdicts known on that date; nothing is dropped or moved."""
        verdicts = self.risk_report(as_of).select("code", "doc_id", *RISK_REPORT_COLUMNS[7:])
        news = self.news_verdicts(as_of).select("code", F.col("verdict").alias("news"))
        picks = self.live_picks(as_of, n).select("as_of", "code", "rank", "name", "sector17", "total_score")
        return picks.join(verdicts, "code", "left").join(news, "code", "left").select(
            "as_of", "code", "rank", "name", "sector17", "total_score", "doc_id", "news", *RISK_REPORT_COLUMNS[7:])

    # -------------------------------------------------------------- news
    def news_verdicts(self, as_of: dt.date = RISK_AS_OF) -> DataFrame:
        return hl.news_verdict(self.news_items(), as_of)

    # ------------------------------------------------------ screens, returns
    def scored(self, periods: Sequence[tuple[dt.date, dt.date]],
               days_back: int = config.HISTORY_LOOKBACK_DAYS) -> DataFrame:
        """Every historical cross-section with its factors and scores, before the screen (stored)."""
        return self.store.stage(
            "scored", lambda: fa.score_cross_sections(self.dataset(periods, days_back), self.sector_groups()),
            partition_by=("as_of",), params={"periods": list(periods), "days_back": days_back})

    def ranked(self, periods: Sequence[tuple[dt.date, dt.date]],
               days_back: int = config.HISTORY_LOOKBACK_DAYS) -> DataFrame:
        """The screened companies of every cross-section with rank, return and parts of the score (stored)."""
        return self.store.stage(
            "ranked", lambda: fa.rank_screened(self.scored(periods, days_back), extra=("exit_date", "actual_return", *fa.SCORE_PARTS)),
            partition_by=("as_of",), params={"periods": list(periods), "days_back": days_back})

    def period_screen(self, periods: Sequence[tuple[dt.date, dt.date]],
                      days_back: int = config.HISTORY_LOOKBACK_DAYS) -> DataFrame:
        """The factor screen of each holding period with each pick's exit and return."""
        return self.ranked(periods, days_back).select(*fa.FACTOR_SCREEN_COLUMNS, "exit_date", "actual_return")

    def annual_returns(self, periods: Sequence[tuple[dt.date, dt.date]],
                       days_back: int = config.HISTORY_LOOKBACK_DAYS) -> DataFrame:
        """Yearly top-N returns of every period; an empty period counts as 0.0."""
        def build() -> DataFrame:
            returns = pf.top_n_returns(self.period_screen(periods, days_back))
            return pf.annual_rebalance_returns(self.periods_table(periods), returns)
        return self.store.stage("annual_returns", build,
                                params={"periods": list(periods), "days_back": days_back})

    def live_cross_section(self, as_of: dt.date, days_back: int = config.LIVE_LOOKBACK_DAYS) -> DataFrame:
        """The assembled live cross-section of a date, stored once and reused."""
        return self.store.stage("live_dataset", lambda: self.live_dataset(as_of, days_back),
                                params={"as_of": as_of, "days_back": days_back})

    def live_scored(self, as_of: dt.date, days_back: int = config.LIVE_LOOKBACK_DAYS) -> DataFrame:
        """The live cross-section of a date with its factors and scores (stored)."""
        return self.store.stage(
            "live_scored",
            lambda: fa.score_cross_sections(self.live_cross_section(as_of, days_back), self.sector_groups()),
            params={"as_of": as_of, "days_back": days_back})

    def live_screen(self, as_of: dt.date, n: int, days_back: int = config.LIVE_LOOKBACK_DAYS) -> DataFrame:
        """The ranked live picks of a date (rank <= n)."""
        return fa.rank_screened(self.live_scored(as_of, days_back)).filter(F.col("rank") <= n)

    def live_picks(self, as_of: dt.date, n: int) -> DataFrame:
        """The live screen of a date, stored."""
        return self.store.stage("live_picks", lambda: self.live_screen(as_of, n), params={"as_of": as_of, "n": n})
