"""Classification rules for use codes, zoning and document dates.

The bands and prefixes are data, passed as arguments, so a new county needs a
new table rather than new code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow.functions.text import clean, parse_long

# Alameda numeric use-code bands as (lowest, highest, use type), tested in
# order; None means unbounded. 7300-7430 is tested before the wider
# 7000-8000 band, and 8000 and 9000 belong to the lower band.
ALAMEDA_USE_CODE_BANDS = [
    (None, 999, "EXEMPT"),
    (1000, 1999, "RESIDENTIAL_SF"),
    (2000, 2999, "RESIDENTIAL_MF"),
    (3000, 3999, "COMMERCIAL_SHOPPING"),
    (4000, 4999, "INDUSTRIAL"),
    (5000, 5999, "RURAL"),
    (6000, 6999, "INSTITUTIONAL"),
    (7300, 7430, "COMMERCIAL_CONDO"),
    (7000, 8000, "COMMERCIAL_RESIDENTIAL"),
    (8001, 9000, "COMMERCIAL_IMPROVED"),
    (9001, None, "COMMERCIAL_MISC"),
]
UNKNOWN_USE_CODE = "UNKNOWN"

# Sacramento zoning prefixes as (prefix, use type); first match wins and
# matching is case-sensitive.
SACRAMENTO_ZONING_PREFIXES = [
    ("C-1", "COMMERCIAL_LIGHT"),
    ("C-2", "COMMERCIAL_SHOPPING"),
    ("C-3", "COMMERCIAL_BUSINESS"),
    ("C-4", "COMMERCIAL_HEAVY"),
    ("R-1", "RESIDENTIAL_SF"),
    ("R-2", "RESIDENTIAL_MULTI_SF"),
    ("RD", "RESIDENTIAL_UNKNOWN"),
    ("R-", "COMMERCIAL_RESIDENTIAL"),
    ("M-1", "LIGHT_INDUSTRIAL"),
    ("M-2", "HEAVY_INDUSTRIAL"),
    ("RMX", "COMMERCIAL_MIXED"),
    ("ARP-F", "FLOODPLAIN"),
]
NULL_ZONING = "UNKNOWN_NULL"
UNMATCHED_ZONING = "UNKNOWN"

# Two-digit years at or above this pivot belong to the 1900s.
CENTURY_PIVOT = 69


def classify_use_code(code_text: str | Column, bands=ALAMEDA_USE_CODE_BANDS,
                      unknown: str = UNKNOWN_USE_CODE) -> Column:
    """Numeric use code (as text) to a use type via ordered inclusive bands."""
    return classify_use_number(parse_long(code_text), bands, unknown)


def classify_use_number(code: Column, bands=ALAMEDA_USE_CODE_BANDS, unknown: str = UNKNOWN_USE_CODE) -> Column:
    """Use type of an already parsed use code (a long column).

    Pass a column computed in an earlier projection: the CASE chain refers to
    the code once per band, and a column reference is cheap to repeat.
    """
    expr = None
    for lo, hi, label in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (code >= lo)
        if hi is not None:
            cond = cond & (code <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(code.isNull(), unknown).otherwise(expr.otherwise(unknown))


def classify_zoning(zoning: Column, prefixes=SACRAMENTO_ZONING_PREFIXES,
                    null_label: str = NULL_ZONING, other: str = UNMATCHED_ZONING) -> Column:
    """Zoning text (already cleaned) to a use type by first matching prefix."""
    expr = F.when(zoning.isNull(), null_label)
    for prefix, label in prefixes:
        expr = expr.when(zoning.startswith(prefix), label)
    return expr.otherwise(other)


def parse_day_month_year(text: Column) -> Column:
    """`d-MMM-yy` text (month in any case) to a date, NULL when unreadable.

    Two-digit years from the pivot up are read in the 1900s, the rest in the
    2000s. Impossible dates such as `31-FEB-19` are NULL.
    """
    shaped = text.rlike(r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$")
    parsed = F.try_to_date(F.initcap(text), "d-MMM-yy")
    yy = F.substring_index(text, "-", -1).try_cast("int")
    return F.when(shaped, F.when(yy >= CENTURY_PIVOT, F.add_months(parsed, -1200)).otherwise(parsed))


def reformat_document_date(raw: str | Column) -> Column:
    """Cleaned `d-MMM-yy` text to `yyyyMMdd`; anything unreadable passes through cleaned."""
    text = clean(raw)
    return F.coalesce(F.date_format(parse_day_month_year(text), "yyyyMMdd"), text)
