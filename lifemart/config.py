"""Business constants and code sets.

Each output classifies policy status codes its own way; the sets are kept
separate on purpose so that changing one feature table cannot silently change
another.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The usual reporting month-end.
DEFAULT_AS_OF = "2026-12-31"

# Fixed local-currency-to-reporting-currency exchange rate used by the value tables.
FX_RATE = 23.145

# Policy status codes that mean "in force" for the value, performance and snapshot tables.
IN_FORCE = ("1", "2", "3", "5", "7")
# Stricter in-force set used for agency book assignment (orphan status).
IN_FORCE_STRICT = ("1", "2", "3", "5")
# Ended codes that are still in force when the end date lies after the reporting date.
ENDED_LATER_IN_FORCE = ("B", "D", "E", "F", "H", "M", "T", "X")
# Status codes treated as "ended" by the customer profile (last terminated policy).
PROFILE_ENDED = ("A", "B", "C", "D", "E", "F", "H", "L", "M", "T")
# Codes that are shown as 'ended_later' in the month image when they end after the month.
SNAPSHOT_ENDED = ("A", "B", "C", "D", "E", "F", "H", "L", "M", "N", "R", "T", "X")
# Not-issued codes for agent RFM sales (not taken A N, rejected R X).
RFM_NOT_ISSUED = ("A", "N", "R", "X")
# Not-issued codes for agent performance KPIs.
PERF_NOT_ISSUED = ("A", "N", "R")

# Point-in-time status groups of the agent RFM table.
STATUS_LAPSED = ("B", "E")
STATUS_MATURED = ("F", "H")
STATUS_NOT_TAKEN = ("A", "N")
STATUS_REJECTED = ("R", "X")
STATUS_CLAIMED = ("D", "M", "T")

# Web hit validation: sources that are never user traffic, and the allowed portal pages and host.
EXCLUDED_SOURCES = ("5", "7", "8", "9")
PORTAL_PAGES = ("policies", "home")
PORTAL_HOST = "portal.insurer.example"

# Disciplinary remark keywords (matched case-insensitively as substrings).
VIOLATION_WORDS = ("verbal", "remind", "warning", "temp")

# Agent classes.
ROSTER_CLASSES = ("01", "98")
ORPHAN_WRITER_CLASSES = ("01", "97", "98")
ORPHAN_SERVICER_CLASSES = ("01", "04", "97", "98")

# Title code to tier label when an agent has no award.
TITLE_TIERS = {"S": "Silver", "G": "Gold", "P": "Platinum"}

# Award ladder: tier and its sales target, in ascending order; the top tier is its own next tier.
TIER_LADDER = (
    ("Silver", "60000"),
    ("Gold", "360000"),
    ("Platinum", "600000"),
    ("MDRT", "721626.6"),
    ("COT", "2164879.8"),
    ("TOT", "4329759.6"),
)

# VIP tiers on total APE in reporting currency.
VIP_ELITE = 12961.76
VIP_PLATINUM = 6480.88
VIP_GOLD = 2808.38
VIP_SILVER = 864.12

# Declared insured-to-owner relationship codes.
RELATIONSHIP_LABELS = {
    "01": "Self",
    "02": "Spouse",
    "03": "Child",
    "51": "Parent",
    "00": "Others",
    "04": "Others",
    "05": "Others",
    "10": "Others",
    "31": "Others",
    "52": "Others",
}

# Family relationship flags of the customer value table (flag: codes).
FAMILY_CODES = {
    "grandparent": ("05",),
    "parent": ("51", "52"),
    "spouse": ("02",),
    "child": ("03",),
    "sibling": ("04",),
    "other": ("10", "31"),
}

# Plan needs, in the order used for need flags.
NEEDS = (
    "accident",
    "critical_illness",
    "disability",
    "glh",
    "investment",
    "life",
    "savings",
    "medical",
)

# Margin used for the fixed-rate channel.
FIXED_MARGIN = "-1.25"

# Sentinel birth date meaning "unknown".
SENTINEL_DATE = "2200-01-01"

# Income growth per tenure year, and income bounds, for the value deciles.
INCOME_GROWTH = 0.0298
INCOME_NEGATIVE = 864.0
INCOME_CAP = 20000.0
INCOME_FLOOR = 43.0


#: The insurer's calendar is this many hours ahead of UTC, in which hits are logged.
UTC_OFFSET_HOURS = 8

#: Statuses of policies whose premiums fall due, and the first day from which receipts are matched to them.
PREMIUM_PAYING = ("1", "2", "3", "5")
SETTLEMENT_START = "2024-01-01"

#: Insured spouses and children belong to the owner's household.
HOUSEHOLD_RELATIONSHIPS = ("02", "03")

#: Names of sales campaigns hold this.
SALES_CAMPAIGNS = "MIL-"

#: Categories of basic training and school education, which the training counts leave out.
EXCLUDED_TRAINING = {
    "exam": ("MIT", "MITBASIC", "MITPRODUCT"),
    "course": (
        "ABO", "BABO", "BCOL", "BUNI", "COL", "EFNA", "FABO", "FCOL", "FUNI", "HIG", "IABO", "ICOL", "IUNI",
        "MIT", "MIT CERT", "MITB", "MITP", "UNI",
    ),
}


@dataclass(frozen=True)
class AgentRankScale:
    """Orders rank codes for the rank-jump feature.

    A rank code ``R<n>`` has order ``base + n``; orders from ``knee`` on are
    stretched tenfold, so that senior ranks weigh more.
    """

    base: int = 60
    knee: int = 70
    agency_channel: str = "Agency"


@dataclass(frozen=True)
class ChannelMargins:
    """Which plan margin column applies to a sale, by policy channel and agent location."""

    no_location: dict = field(
        default_factory=lambda: {
            "BK": "margin_bank",
            "AF": "margin_affinity",
            "AG": "margin_agency",
            "*": "margin_agency",
            "DM": "margin_direct",
        }
    )
    fixed_channel: str = "FX"
    partner_prefixes: tuple = (("BA", "margin_partner_a"), ("BB", "margin_partner_b"))
