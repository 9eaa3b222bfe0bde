"""Expressions over downloaded documents: failure markers, bill amounts, links.

All are native regular-expression, JSON (variant) and string functions, so
parsing runs in the JVM next to the scan instead of in Python workers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow.functions.text import UNICODE_WHITESPACE

# Text that marks a downloaded body as an outage or error page, per county.
ERROR_MARKERS = {
    "ALAMEDA": "System is temporarily unavailable",
    "SACRAMENTO": "Exception",
}

# Comment markers around the amounts of an Alameda bill page, in page order.
CURRENT_BILL_START = "DISPLAY CURRENT BILL RESULTS"
DELINQUENT_BILL_START = "DISPLAY PRIOR YEAR DELINQUENT TAX INFORMATION"
TAX_HISTORY_START = "DISPLAY TAX HISTORY"
# (start marker, end marker) of each amount.
CURRENT_BILL_MARKERS = (CURRENT_BILL_START, DELINQUENT_BILL_START)
DELINQUENT_BILL_MARKERS = (DELINQUENT_BILL_START, TAX_HISTORY_START)

# JSON paths of the amounts in a Sacramento tax document.
CURRENT_BILL_PATH = "$.Bills[0].BillAmount"
DELINQUENT_BILL_PATH = "$.Delinquent.RedemptionOutstanding"
# The exact text that marks a Sacramento summary as delinquent.
DELINQUENT_FLAG_TEXT = '"IsDelinquent":true'

# Listing links start with this prefix; a link runs to the next double quote.
LISTING_PREFIX = "https://rentals.example/"

BILL_TYPE = "decimal(14,2)"
_DECIMAL_RUN = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def failed_attempt(markers: dict[str, str] = ERROR_MARKERS) -> Column:
    """True for a missing body or a body carrying its county's error marker (case-sensitive)."""
    body, county = F.col("body"), F.col("county")
    cond = body.isNull()
    for c, marker in markers.items():
        cond = cond | ((county == c) & F.contains(body, F.lit(marker)))
    return F.coalesce(cond, F.lit(False))


def html_amount(body: Column, markers: tuple[str, str]) -> Column:
    """Dollar amount after `start`: the first `$` after it, the run of digits,
    commas and dots right after, with `end` somewhere later. Line breaks are
    ignored; commas are dropped; no match, a malformed run or zero give NULL."""
    start, end = markers
    section = F.get(F.split(F.translate(body, "\r\n", ""), re.escape(start), 2), F.lit(1))
    money = F.get(F.split(section, "[$]", 2), F.lit(1))
    run = F.translate(F.regexp_extract(money, "^[0-9.,]+", 0), ",", "")
    amount = F.when(F.contains(money, F.lit(end)) & run.rlike(_DECIMAL_RUN), run.try_cast(BILL_TYPE))
    return F.nullif(amount, F.lit(0).cast(BILL_TYPE))


# Standard JSON only.
_STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _last_member(document: Column, path: str) -> Column:
    """Text at `path`, the last of repeated keys counting."""
    value = document
    for name, index in re.findall(r"\.(\w+)|\[(\d+)\]", path):
        if name:
            members = F.from_json(value, "map<string,string>", _STRICT_JSON)
            place = F.array_size(F.map_keys(members)) - F.array_position(F.reverse(F.map_keys(members)), name)
            value = F.get(F.map_values(members), place.cast("int"))
        else:
            value = F.get(F.from_json(value, "array<string>", _STRICT_JSON), F.lit(int(index)))
    return value


def json_text(document: Column, path: str) -> Column:
    """Text of the value at `path` of a JSON document; where keys repeat, the last one counts."""
    parsed = F.try_parse_json(document)
    return F.when(parsed.isNotNull(), F.try_variant_get(parsed, path, "string")).otherwise(_last_member(document, path))


def json_amount(document: Column, path: str) -> Column:
    """Amount at `path` of a JSON document, as a number or a plain decimal string.

    Numbers may have an exponent. Invalid JSON, a missing member, comma grouping
    or other text give NULL; zero stays zero.
    """
    text = json_text(document, path)
    value = F.try_variant_get(F.try_parse_json(document), path, "variant")
    number = F.coalesce(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.lit(False))
    return F.when(is_json_object_text(document) & (number | text.rlike(_PLAIN_DECIMAL)), text.try_cast(BILL_TYPE))


def is_json_object_text(document: Column) -> Column:
    """Text that is one JSON object and nothing else but surrounding whitespace; keys may repeat.

    The JSON parser tolerates trailing text after a complete value. Inside an
    array and inside an object such text is an error or a second value.
    """
    trimmed = F.btrim(document, F.lit(UNICODE_WHITESPACE))
    listed = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), "array<map<string,string>>", _STRICT_JSON)
    nested = F.from_json(F.concat(F.lit('{"d":'), trimmed, F.lit("}")), "map<string,map<string,string>>", _STRICT_JSON)
    return F.coalesce(trimmed.startswith("{") & trimmed.endswith("}") & (F.size(listed) == 1)
                      & (F.size(nested) == 1), F.lit(False))


def first_listing_url(body: Column, prefix: str = LISTING_PREFIX) -> Column:
    """Text from the first `prefix` up to the next double quote; NULL if absent or if it has `&`."""
    url = F.nullif(F.regexp_extract(body, f"(?s)({re.escape(prefix)}[^\"]*)", 1), F.lit(""))
    return F.when(~F.contains(url, F.lit("&")), url)


# A unit of a listing page: its number, bedrooms and monthly rent.
LISTING_UNIT = r'<li class="unit">Unit [0-9]+: ([0-9]+) bd, [$]([0-9]+)/mo</li>'


def unit_numbers(body: Column, group: int) -> Column:
    """Bedrooms (group 1) or monthly rent (group 2) of each unit on a listing page."""
    return F.transform(F.regexp_extract_all(body, F.lit(LISTING_UNIT), F.lit(group)), lambda n: n.try_cast("long"))


def takes_detail(summary: Column) -> Column:
    """A summary with the exact delinquent flag text that ends with a closing brace and white space."""
    return (F.contains(summary, F.lit(DELINQUENT_FLAG_TEXT))
            & F.rtrim(summary, F.lit(UNICODE_WHITESPACE)).endswith("}"))


def merge_detail(summary: Column, detail: Column) -> Column:
    """Nest `detail` under a top-level "Delinquent" key of a summary that takes it.

    The member is inserted before the final brace and every other character is
    kept. Without a detail the summary is returned unchanged.
    """
    end = F.char_length(F.rtrim(summary, F.lit(UNICODE_WHITESPACE)))
    head = F.substring(summary, F.lit(1), end - 1)
    tail = F.substring(summary, end, F.char_length(summary))
    merged = F.concat(head, F.lit(',"Delinquent":'), detail, tail)
    return F.when(F.coalesce(takes_detail(summary) & detail.isNotNull(), F.lit(False)), merged).otherwise(summary)
