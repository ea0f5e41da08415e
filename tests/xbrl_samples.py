"""Small hand-made XBRL instances and archives for the tests (all content made up for the tests)."""

from __future__ import annotations

import io
import zipfile

HEAD = ('<?xml version="1.0" encoding="UTF-8"?>\n'
        '<xbrli:xbrl xmlns:xbrli="http://www.xbrl.org/2003/instance" '
        'xmlns:xbrldi="http://xbrl.org/2006/xbrldi" '
        'xmlns:jppfs_cor="http://example.test/jppfs" xmlns:jpdei_cor="http://example.test/jpdei" '
        'xmlns:jpcrp_cor="http://example.test/jpcrp" '
        'xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance">\n')
TAIL = "</xbrli:xbrl>\n"


def instant(cid: str, day: str, member: str | None = None) -> str:
    scen = (f"<xbrli:scenario><xbrldi:explicitMember dimension=\"a:Axis\"> {member} </xbrldi:explicitMember>"
            f"</xbrli:scenario>") if member else ""
    return (f'<xbrli:context id="{cid}"><xbrli:entity><xbrli:identifier scheme="x">E1</xbrli:identifier>'
            f"</xbrli:entity><xbrli:period><xbrli:instant> {day} </xbrli:instant></xbrli:period>{scen}"
            f"</xbrli:context>\n")


def duration(cid: str, start: str, end: str, member: str | None = None) -> str:
    scen = (f"<xbrli:scenario><xbrldi:explicitMember dimension=\"a:Axis\">{member}</xbrldi:explicitMember>"
            f"</xbrli:scenario>") if member else ""
    return (f'<xbrli:context id="{cid}"><xbrli:entity><xbrli:identifier scheme="x">E1</xbrli:identifier>'
            f"</xbrli:entity><xbrli:period><xbrli:startDate>{start}</xbrli:startDate>"
            f"<xbrli:endDate>{end}</xbrli:endDate></xbrli:period>{scen}</xbrli:context>\n")


def fact(tag: str, ctx: str, text: str | None, prefix: str = "jppfs_cor", **attrs: str) -> str:
    a = "".join(f' {k.replace("_", ":")}="{v}"' for k, v in attrs.items())
    if text is None:
        return f'<{prefix}:{tag} contextRef="{ctx}"{a}/>\n'
    return f'<{prefix}:{tag} contextRef="{ctx}"{a}>{text}</{prefix}:{tag}>\n'


def instance(*parts: str) -> bytes:
    return (HEAD + "".join(parts) + TAIL).encode("utf-8")


def archive(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def annual_report() -> bytes:
    """An annual report for the fiscal year ending 2024-03-31 with two periods."""
    return instance(
        instant("FilingDateInstant", "2024-06-25"),
        duration("CurrentYearDuration", "2023-04-01", "2024-03-31"),
        duration("Prior1YearDuration", "2022-04-01", "2023-03-31"),
        instant("CurrentYearInstant", "2024-03-31"),
        instant("Prior1YearInstant", "2023-03-31"),
        instant("CurrentYearInstant_NonConsolidatedMember", "2024-03-31", "jppfs_cor:NonConsolidatedMember"),
        instant("CurrentYearInstant_SegmentMember", "2024-03-31"),
        instant("CurrentYearInstant_OtherMember", "2024-03-31", "jpcrp_cor:OtherMember"),
        instant("BadDate", "2024/03/31"),
        instant("CurrentYearInstant", "1999-01-01"),  # a repeated id: the first one counts
        fact("CurrentPeriodEndDateDEI", "FilingDateInstant", "2024-03-31", "jpdei_cor"),
        fact("AccountingStandardsDEI", "FilingDateInstant", "Japan GAAP", "jpdei_cor"),
        fact("WhetherConsolidatedFinancialStatementsArePreparedDEI", "FilingDateInstant", "true", "jpdei_cor"),
        fact("NetSales", "CurrentYearDuration", "1000"),
        fact("NetSales", "Prior1YearDuration", "900"),
        fact("OperatingIncome", "CurrentYearDuration", "120"),
        fact("OrdinaryIncome", "CurrentYearDuration", "130"),
        fact("NetIncome", "CurrentYearDuration", "-150"),
        fact("TotalAssets", "CurrentYearInstant", "1000"),
        fact("TotalAssets", "Prior1YearInstant", "800"),
        fact("TotalAssets", "CurrentYearInstant_SegmentMember", "5"),
        fact("NotesReceivableTrade", "CurrentYearInstant", "5"),
        fact("NotesReceivableTrade", "CurrentYearInstant", "5"),
        fact("NotesReceivableTrade", "CurrentYearInstant_NonConsolidatedMember", "9"),
        fact("AccountsReceivableTrade", "CurrentYearInstant_NonConsolidatedMember", "3"),
        fact("CashAndDeposits", "CurrentYearInstant", "1,000"),
        fact("Depreciation", "CurrentYearDuration", "12", scale="3", sign="-"),
        fact("PropertyPlantAndEquipment", "CurrentYearInstant", None, xsi_nil="true"),
        fact("RelatedPartyTransactionsAmount", "CurrentYearDuration", " -40 "),
        fact("RelatedPartyTransactionsAmount", "Prior1YearDuration", "10"),
        fact("Unknown", "NoSuchContext", "1"),
        fact("TextBlock", "FilingDateInstant", "関連当事者との取引 &lt;p&gt;関連当事者&lt;/p&gt;", "jpcrp_cor"),
    )


def second_file() -> bytes:
    """A later public instance of the same report."""
    return instance(
        instant("CurrentYearInstant", "2024-03-31"),
        fact("NotesReceivableTrade", "CurrentYearInstant", "7"),
        fact("AuditFirmNameDEI", "CurrentYearInstant", "有限責任 あずさ監査法人", "jpdei_cor"),
    )
