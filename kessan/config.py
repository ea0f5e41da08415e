"""Fixed parameters of the two screens: keyword lists, thresholds and weights.

The word lists are data the checks match against; they are stated here in the
order the checks use them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Finance-officer roles and departure words a headline must both contain to
# count as officer news.
OFFICER_ROLES = ("CFO", "最高財務責任者", "財務", "経理", "役員")
DEPARTURE_WORDS = ("辞任", "退任", "交代", "辞職", "更迭", "解任")

# Headline grading: short-tenure words make a headline OUT, risk words WARN.
SHORT_TENURE_WORDS = ("短期間", "わずか", "就任直後", "ヶ月", "スピード")
RISK_WORDS = ("更迭", "一身上", "突然", "不正", "処分", "不明朗", "交代", "異動")

# Financial companies: name fragments and Japanese 33-sector names.
FINANCIAL_NAME_WORDS = ("銀行", "証券", "保険", "リース", "投資")
FINANCIAL_SECTORS = ("銀行業", "証券、商品先物取引業", "保険業", "その他金融業")

# Auditor names containing one of these are large-network firms.
BIG4_KEYWORDS = ("トーマツ", "あずさ", "新日本", "PwC", "ＰｗＣ", "あらた", "Deloitte", "EY", "KPMG")

# Japanese sectors scored with the manufacturing form of the Altman Z-score.
MANUFACTURING_SECTORS = (
    "水産・農林業", "鉱業", "建設業", "食料品", "繊維製品", "パルプ・紙", "化学", "医薬品",
    "石油・石炭製品", "ゴム製品", "ガラス・土石製品", "鉄鋼", "非鉄金属", "金属製品", "機械",
    "電気機器", "輸送用機器", "精密機器", "その他製品",
)

# Sectors whose accrual (Sloan) ratio uses the looser limit.
LOOSE_SLOAN_SECTORS = ("情報・通信業", "サービス業")

UNKNOWN_SECTOR = "不明"
UNKNOWN_AUDITOR = "不明"
OTHER_SECTOR_GROUP = "Others"
RELATED_PARTY_WORD = "関連当事者"

# Statement concepts of the risk screen, in column order.
PRIORITY_CONCEPTS = (
    ("Sales", "sales"),
    ("OpIncome", "op_income"),
    ("NetIncome", "net_income"),
    ("TotalAssets", "total_assets"),
    ("NetAssets", "net_assets"),
    ("OpCashFlow", "op_cash_flow"),
    ("CurrentAssets", "current_assets"),
    ("CurrentLiabilities", "current_liabilities"),
    ("RetainedEarnings", "retained_earnings"),
    ("CashAndEquivalents", "cash"),
    ("PPE", "ppe"),
)
ADDITIVE_CONCEPTS = (
    ("Receivables", "receivables"),
    ("Inventory", "inventory"),
    ("Payables", "payables"),
)
STATEMENT_CONCEPTS = PRIORITY_CONCEPTS + ADDITIVE_CONCEPTS

# Report view of the statement: item name and its statement column.
SUMMARY_ITEMS = (
    ("Sales", "sales"),
    ("OpIncome", "op_income"),
    ("NetIncome", "net_income"),
    ("OpCashFlow", "op_cash_flow"),
    ("TotalAssets", "total_assets"),
    ("Receivables", "receivables"),
    ("Inventory", "inventory"),
    ("Payables", "payables"),
)

# Factor screen: tags whose contexts anchor the target reporting date.
ANCHOR_TAGS = ("NetAssets", "Assets", "AssetsIFRS", "TotalAssetsIFRSSummaryOfBusinessResults", "Sales", "OperatingIncome")
# Scored concepts whose duration values are annualised.
FLOW_CONCEPTS = ("OpIncome", "NetIncome", "Depreciation", "OpeCF", "Capex")
# Scored concepts also resolved one year earlier.
PRIOR_CONCEPTS = ("Assets", "OpIncome", "Depreciation")
# The one scored concept that prefers parent-only contexts.
PARENT_PREFERRED_CONCEPTS = ("IssuedShares",)

# Model inputs that are made total (missing or invalid -> 0) before scoring.
MODEL_INPUTS = (
    "price_raw", "net_shares", "net_debt", "fcf", "ebitda", "assets", "net_assets", "prev_assets",
    "prev_ebitda", "price_range", "momentum_1m", "asset_growth", "op_income", "net_income", "op_cash_flow",
)

PORTFOLIO_SIZES = (10, 15, 20, 30)


@dataclass(frozen=True)
class ScreenLimits:
    """Filters applied after scoring (market cap in billions of yen)."""

    min_cap_b: float = 5.0
    max_cap_b: float = 1000.0
    max_fcf_yield: float = 0.80
    min_pbr: float = 0.10
    sloan_limit: float = 0.10


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the composite score."""

    value: float = 0.40
    quality: float = 0.30
    technical: float = 0.175
    size: float = 0.125
    sector_share: float = 0.7
    market_share: float = 0.3
    fcf_in_value: float = 0.6
    pbr_in_value: float = 0.4
    range_in_technical: float = 0.8
    momentum_in_technical: float = 0.2


@dataclass(frozen=True)
class RobustZ:
    """Robust z-score: 0.6745 (x - median) / MAD, clipped."""

    scale: float = 0.6745
    clip: float = 3.5
    log_floor: float = 1e-9


@dataclass(frozen=True)
class FactorConfig:
    limits: ScreenLimits = field(default_factory=ScreenLimits)
    weights: ScoreWeights = field(default_factory=ScoreWeights)
    robust: RobustZ = field(default_factory=RobustZ)


DEFAULT_FACTOR_CONFIG = FactorConfig()


def june_30_dates(first_year: int, last_year: int) -> list[dt.date]:
    """Rebalance dates: 30 June of each year, inclusive."""
    return [dt.date(y, 6, 30) for y in range(first_year, last_year + 1)]


# Historical study: entries 30 June 2016-2024, each held one year.
HISTORY_FIRST_YEAR = 2016
HISTORY_LAST_YEAR = 2024
HISTORY_LOOKBACK_DAYS = 120
LIVE_LOOKBACK_DAYS = 365
RISK_WINDOW_DAYS = 730
