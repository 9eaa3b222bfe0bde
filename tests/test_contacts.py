"""Owner contacts and listing rents against plain-Python walks over the jobs they build on."""

from __future__ import annotations

import re

import pytest

from parcelflow.operators.fetch_log import listing_rents
from parcelflow.plans import fetches as PF
from parcelflow.plans import owners as PO


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_rents_count_every_unit(spark, tables):
    pages = {(r.county, r.parcel_id): r.html_contents for r in PF.build_listing_pages(spark, tables).collect()}
    values = {(r.county, r.parcel_id): (r.taxes_land_value, r.taxes_improvement_value) for r in PO.value_table(spark, tables).collect()}
    got = PF.listing_rents(spark, tables).collect()
    assert len(got) == len(pages)
    for r in got:
        units = re.findall(r'<li class="unit">Unit [0-9]+: ([0-9]+) bd, \$([0-9]+)/mo</li>', pages[r.county, r.parcel_id])
        land, building = values.get((r.county, r.parcel_id), (None, None))
        value = None if land is None or building is None else land + building
        rent = sum(int(u[1]) for u in units)
        assert (r.units, r.bedrooms, r.monthly_rent, r.assessed_value) == (len(units), sum(int(u[0]) for u in units), rent, value)
        assert r.gross_yield == (pytest.approx(12 * rent / value) if units and value else None)


def test_rents_skip_what_is_no_unit(spark):
    # A made-up listing page with one unit given twice and two items in other forms.
    page = ('<li class="unit">Unit 1: 2 bd, $1500/mo</li>' * 2 + '<li class="unit">Unit 2: 1 bd, $1,200/mo</li>'
            '<li class="unit">Unit A: 1 bd, $900/mo</li>')
    pages = spark.createDataFrame([("A", "1", page), ("A", "2", None)], "county string, parcel_id string, html_contents string")
    values = spark.createDataFrame([("A", "1", 300_000, 60_000), ("A", "2", 1, None)],
                                   "county string, parcel_id string, taxes_land_value long, taxes_improvement_value long")
    got = sorted(map(tuple, listing_rents(pages, values).collect()))
    assert got == [("A", "1", 2, 4, 3000, 360_000, 0.1), ("A", "2", 0, 0, 0, None, None)]
