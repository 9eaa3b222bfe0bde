"""Edge cases of the column rules, each on a few rows built here."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelflow.functions.codes import classify_use_code, classify_zoning, reformat_document_date
from parcelflow.functions.documents import (
    CURRENT_BILL_MARKERS, CURRENT_BILL_PATH, DELINQUENT_BILL_MARKERS, DELINQUENT_BILL_PATH, failed_attempt,
    first_listing_url, html_amount, json_amount, merge_detail,
)
from parcelflow.functions.text import clean, parse_long, split_city_state
from parcelflow.operators.history import owner_occupancy
from parcelflow.operators.rolls import sacramento_parcel_id
from parcelflow.operators.taxes import interesting


def one_column(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("x"))).collect()]


def test_clean_strips_unicode_whitespace_and_blanks(spark):
    got = one_column(spark, ["\t oak \r", "", "   ", None, " a b　", "in ner"], clean)
    assert got == ["oak", None, None, None, "a b", "in ner"]


def test_parse_long_accepts_only_sign_and_digits(spark):
    values = [" 12 ", "+5", "007", "3000000000", "-4", "1,000", "12.7", "1e3", "", "N/A",
              "99999999999999999999", None]
    assert one_column(spark, values, parse_long) == [12, 5, 7, 3000000000, -4, None, None, None, None, None,
                                                     None, None]


def test_split_city_state(spark):
    df = spark.createDataFrame([(" SAN MARCO  CA ",), ("RENO, NV",), ("CANADA",), (None,), ("  ",)], "x string")
    city, state = split_city_state("x")
    got = [tuple(r) for r in df.select(city, state).collect()]
    assert got == [("SAN MARCO", "CA"), ("RENO,", "NV"), (None, "CANADA"), (None, None), (None, None)]


def test_sacramento_parcel_id_concatenates_and_nulls(spark):
    df = spark.createDataFrame([("001", " 0020", "003", "0000"), ("001", "0020", None, "0000")],
                               "mapb string, pg string, pcl string, psub string")
    assert [r[0] for r in df.select(sacramento_parcel_id()).collect()] == ["00100200030000", None]


@pytest.mark.parametrize("code,expected", [
    ("999", "EXEMPT"), ("-5", "EXEMPT"), ("1000", "RESIDENTIAL_SF"), ("6999", "INSTITUTIONAL"),
    ("7000", "COMMERCIAL_RESIDENTIAL"), ("7299", "COMMERCIAL_RESIDENTIAL"), ("7431", "COMMERCIAL_RESIDENTIAL"),
    ("8000", "COMMERCIAL_RESIDENTIAL"), ("7300", "COMMERCIAL_CONDO"), ("7430", "COMMERCIAL_CONDO"),
    ("8001", "COMMERCIAL_IMPROVED"), ("9000", "COMMERCIAL_IMPROVED"), ("9001", "COMMERCIAL_MISC"),
    ("x", "UNKNOWN"), (None, "UNKNOWN"), (" 2500 ", "RESIDENTIAL_MF"), ("12.7", "UNKNOWN"),
])
def test_use_code_bands(spark, code, expected):
    assert one_column(spark, [code], classify_use_code) == [expected]


def test_zoning_prefixes(spark):
    values = ["R-1A", "R-10", "R-2B", "R-9", "RD-5", "r-1", "C-5", None, "RMX-2", "ARP-F", "M-2", "C-1"]
    got = one_column(spark, values, lambda c: classify_zoning(clean(c)))
    assert got == ["RESIDENTIAL_SF", "RESIDENTIAL_SF", "RESIDENTIAL_MULTI_SF", "COMMERCIAL_RESIDENTIAL",
                   "RESIDENTIAL_UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN_NULL", "COMMERCIAL_MIXED", "FLOODPLAIN",
                   "HEAVY_INDUSTRIAL", "COMMERCIAL_LIGHT"]


def test_document_dates(spark):
    values = ["20-DEC-19", "1-jan-69", "31-DEC-68", "31-FEB-19", None, "UNKNOWN", " 5-Mar-99 ", "005-MAR-99"]
    got = one_column(spark, values, reformat_document_date)
    assert got == ["20191220", "19690101", "20681231", "31-FEB-19", None, "UNKNOWN", "19990305", "005-MAR-99"]


BILL_PAGE = ("<!-- DISPLAY CURRENT BILL RESULTS --><td>$4,210.50</td>{nl}"
             "<!-- DISPLAY PRIOR YEAR DELINQUENT TAX INFORMATION --><td>$12,000.75</td>{nl}"
             "<!-- DISPLAY TAX HISTORY -->")


@pytest.mark.parametrize("nl", ["\n", "\r\n"])
def test_html_amounts(spark, nl):
    page = BILL_PAGE.format(nl=nl)
    df = spark.createDataFrame([(page,)], "b string")
    got = df.select(html_amount(F.col("b"), CURRENT_BILL_MARKERS), html_amount(F.col("b"), DELINQUENT_BILL_MARKERS))
    assert tuple(got.first()) == (Decimal("4210.50"), Decimal("12000.75"))


@pytest.mark.parametrize("current", ["$0.00", "$ 5", "$12.50.", "none"])
def test_html_amount_rejects(spark, current):
    page = (f"<!-- DISPLAY CURRENT BILL RESULTS --><td>{current}</td>"
            "<!-- DISPLAY PRIOR YEAR DELINQUENT TAX INFORMATION -->")
    assert one_column(spark, [page], lambda c: html_amount(c, CURRENT_BILL_MARKERS)) == [None]


def test_html_amount_needs_end_marker(spark):
    page = "<!-- DISPLAY CURRENT BILL RESULTS --><td>$5.00</td>"
    assert one_column(spark, [page], lambda c: html_amount(c, CURRENT_BILL_MARKERS)) == [None]


def test_json_amounts(spark):
    docs = ['{"Bills":[{"BillAmount":12.5}]}', '{"Bills":[{"BillAmount":"12.5"}]}', '{"Bills":[{"BillAmount":0}]}',
            '{"Bills":[{"BillAmount":"1,200.50"}]}', '{"Bills":[]}', "not json", '{"Bills":[{"BillAmount":1}]} x',
            '{"Bills":[{"BillAmount":"4210.50"}]', None]
    got = one_column(spark, docs, lambda c: json_amount(c, CURRENT_BILL_PATH))
    assert got == [Decimal("12.50"), Decimal("12.50"), Decimal("0.00"), None, None, None, None, None, None]
    nested = '{"IsDelinquent":true,"Delinquent":{"RedemptionOutstanding":"12000.75"}}'
    assert one_column(spark, [nested], lambda c: json_amount(c, DELINQUENT_BILL_PATH)) == [Decimal("12000.75")]


def test_listing_url_first_match_only(spark):
    pages = ['<a href="https://rentals.example/a&b/">x</a><a href="https://rentals.example/ok/">',
             '<a href="https://rentals.example/oak-court/7/">', "<p>no link</p>", None,
             "tail https://rentals.example/end"]
    got = one_column(spark, pages, first_listing_url)
    assert got == [None, "https://rentals.example/oak-court/7/", None, None, "https://rentals.example/end"]


def test_merge_detail(spark):
    rows = [('{"IsDelinquent":true,"Bills":[]}', '{"RedemptionOutstanding":"1"}'),
            ('{"IsDelinquent": true,"Bills":[]}', '{"RedemptionOutstanding":"1"}'),
            ('{"IsDelinquent":true}  \n', '{"R":2}'),
            ('{"IsDelinquent":true}', None),
            ('{"IsDelinquent":true} tail', '{"R":3}')]
    df = spark.createDataFrame(rows, "s string, d string")
    got = [r[0] for r in df.select(merge_detail(F.col("s"), F.col("d"))).collect()]
    assert got == ['{"IsDelinquent":true,"Bills":[],"Delinquent":{"RedemptionOutstanding":"1"}}',
                   '{"IsDelinquent": true,"Bills":[]}',
                   '{"IsDelinquent":true,"Delinquent":{"R":2}}  \n',
                   '{"IsDelinquent":true}',
                   '{"IsDelinquent":true} tail']


def test_failed_attempts(spark):
    # Made-up response bodies for the test.
    rows = [("ALAMEDA", None), ("ALAMEDA", "System is temporarily unavailable"), ("ALAMEDA", "Exception"),
            ("SACRAMENTO", "java.lang.Exception: boom"), ("SACRAMENTO", "exception"), ("SACRAMENTO", "{}")]
    df = spark.createDataFrame(rows, "county string, body string")
    assert [r[0] for r in df.select(failed_attempt()).collect()] == [True, True, False, True, False, False]


def test_owner_occupancy_substrings(spark):
    rows = [("12", "OAK ST", "112 OAK ST"), ("12", None, "12 OAK ST"), ("12", "OAK ST", None),
            ("12", "OAK ST", "PO BOX 9"), ("12", "oak st", "12 OAK ST")]
    df = spark.createDataFrame(rows, "address_street_num string, address_street_name string, ma_street_address string")
    assert [r[0] for r in df.select(owner_occupancy()).collect()] == [True, False, False, False, False]


def test_interesting_threshold(spark):
    df = spark.createDataFrame([(Decimal("10000.00"),), (Decimal("10000.01"),), (None,)],
                               "delinquent_tax_bill decimal(14,2)")
    assert [r[0] for r in df.select(interesting()).collect()] == [False, True, False]


def test_control_characters_are_no_part_of_an_integer(spark):
    assert one_column(spark, ["5\x00", "\x015", "5\x7f", "+-5", "5-", "+", "5"], parse_long) == [None] * 6 + [5]


def test_json_amounts_in_exponent_form_and_after_broken_ends(spark):
    bill = '{"Bills":[{"BillAmount":%s}]}'
    docs = [bill % "1.25E7", bill % "12.5", bill % '"12.5"', bill % '"1e3"', bill % "true", bill % "null", bill % "7" + " }",
            (bill % "7") * 2, bill % "7" + "]}", bill % "7" + " \n"]
    got = one_column(spark, docs, lambda c: json_amount(c, CURRENT_BILL_PATH))
    assert got == [Decimal("12500000.00"), Decimal("12.50"), Decimal("12.50"), *[None] * 6, Decimal("7.00")]
