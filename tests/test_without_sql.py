"""Jobs without an exact SQL statement, checked against brute force or their tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelflow.operators.rolls import SACRAMENTO_VALUE_MAP, VALUE_COLUMNS
from parcelflow.plans import analytics as PA
from parcelflow.plans import owners as PO
from parcelflow.plans.inputs import roll_info
from parcelflow.sources.layouts import ALAMEDA_FIELDS, SACRAMENTO_FIELDS


def test_approx_distinct_owners_within_five_percent(spark, medium):
    got = {(r.county, r.source_info_date): r.owners for r in PA.approx_distinct_owners(spark, medium).collect()}
    exact = (roll_info(spark, medium).groupBy("county", "source_info_date")
             .agg(F.count_distinct("owner_name").alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[(r.county, r.source_info_date)] - r.n) <= 0.05 * r.n


def test_value_quantiles_rank_within_one_percent(spark, medium):
    got = PA.value_quantiles_by_use_type(spark, medium).collect()
    roll = roll_info(spark, medium)
    newest = roll.groupBy("county").agg(F.max("source_info_date").alias("source_info_date"))
    values = defaultdict(list)
    for r in (roll.join(newest, ["county", "source_info_date"])
              .select("county", "use_type", (F.col("taxes_land_value") + F.col("taxes_improvement_value")).alias("v"))
              .filter("v IS NOT NULL").collect()):
        values[(r.county, r.use_type)].append(r.v)
    assert {(r.county, r.use_type) for r in got} == set(values)
    for r in got:
        vs = sorted(values[(r.county, r.use_type)])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (r, q)
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1.0)


def _c(x):
    if x is None:
        return None
    y = x.strip()
    return y or None


def _is_int(x):
    return re.fullmatch(r"[+-]?[0-9]+", x) is not None


def _readable_date(x):
    if not re.fullmatch(r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}", x):
        return False
    try:
        dt.datetime.strptime(x.title(), "%d-%b-%y")
        return True
    except ValueError:
        return False


def expected_problems(tables):
    out = Counter()
    for row in pq.read_table(os.path.join(tables, "alameda_roll_lines.parquet")).to_pylist():
        f = row["source_file"]
        if all(_c(row[k]) is None for k in ALAMEDA_FIELDS):
            out[(f, "empty_row", None, None)] += 1
            continue
        if _c(row["apn_short"]) is None:
            out[(f, "missing_parcel_id", "apn_short", None)] += 1
        for k in VALUE_COLUMNS:
            if _c(row[k]) is not None and not _is_int(_c(row[k])):
                out[(f, "not_an_integer", k, row[k])] += 1
    for row in pq.read_table(os.path.join(tables, "sacramento_roll_lines.parquet")).to_pylist():
        f = row["source_file"]
        if _c(row["mapb"]) == "MAPB":
            out[(f, "header_row", None, None)] += 1
            continue
        if all(_c(row[k]) is None for k in SACRAMENTO_FIELDS):
            out[(f, "empty_row", None, None)] += 1
            continue
        missing = [p for p in ("mapb", "pg", "pcl", "psub") if _c(row[p]) is None]
        if missing:
            out[(f, "missing_parcel_id", missing[0], None)] += 1
        for k in SACRAMENTO_VALUE_MAP:
            if _c(row[k]) is not None and not _is_int(_c(row[k])):
                out[(f, "not_an_integer", k, row[k])] += 1
        d = _c(row["value_dt"])
        if d is not None and not _readable_date(d):
            out[(f, "bad_date", "value_dt", row["value_dt"])] += 1
    return out


def test_owner_clusters_match_union_find(spark, small):
    rows = (roll_info(spark, small).filter(F.col("owner_name").isNotNull())
            .select("owner_name", "ma_street_address", "ma_city", "ma_state").distinct().collect())
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_address = defaultdict(list)
    for r in rows:
        parent.setdefault(r.owner_name, r.owner_name)
        if r.ma_street_address is not None:
            by_address[(r.ma_street_address, r.ma_city, r.ma_state)].append(r.owner_name)
    for owners in by_address.values():
        for o in owners[1:]:
            a, b = find(owners[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for o in parent:
        members[find(o)].append(o)
    want = {o: (min(ms), len(ms)) for ms in members.values() for o in ms}
    got = {r.owner_name: (r.cluster_id, r.cluster_size) for r in PO.owner_address_clusters(spark, small).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def _latest_attempts(tables, kind):
    """Latest logged attempt per (county, parcel_id) of one document kind, by (fetched_at, fetch_id)."""
    latest = {}
    for r in pq.read_table(os.path.join(tables, "web_fetches.parquet")).to_pylist():
        if r["doc_kind"] != kind:
            continue
        k = (r["county"], r["parcel_id"])
        if k not in latest or (r["fetched_at"], r["fetch_id"]) > (latest[k]["fetched_at"], latest[k]["fetch_id"]):
            latest[k] = r
    return latest


def _failed(r):
    body = r["body"]
    return body is None or (r["county"] == "ALAMEDA" and "System is temporarily unavailable" in body) or \
        (r["county"] == "SACRAMENTO" and "Exception" in body)


def test_replayed_bill_downloads_store_latest_successes_only(spark, small):
    from parcelflow.plans import enrich as PE
    got = {(r.county, r.parcel_id): (r.html_contents, r.last_downloaded)
           for r in PE.refresh_tax_html(spark, small).collect()}
    latest = _latest_attempts(small, "tax_bill_html")
    parcels = {(r.county, r.parcel_id) for r in roll_info(spark, small).select("county", "parcel_id").collect()}
    assert set(got) == parcels
    for key, (html, at) in got.items():
        rec = latest.get(key)
        if key[0] == "ALAMEDA" and rec is not None and not _failed(rec):
            assert html == rec["body"]
            assert at.replace(tzinfo=None) == rec["fetched_at"].replace(tzinfo=None)
        else:
            assert html is None and at is None


def test_replayed_listing_downloads_follow_latest_search(spark, small):
    from parcelflow.plans import enrich as PE
    got = {(r.county, r.parcel_id): (r.url, r.html_contents) for r in PE.fetch_listing_pages(spark, small).collect()}
    searches = _latest_attempts(small, "search_html")
    pages = _latest_attempts(small, "listing_html")
    parcels = {(r.county, r.parcel_id) for r in roll_info(spark, small).select("county", "parcel_id").collect()}
    want = {}
    for key, s in searches.items():
        body = s["body"] or ""
        i = body.find("https://rentals.example/")
        if key not in parcels or i < 0:
            continue
        end = body.find('"', i)
        url = body[i:] if end < 0 else body[i:end]
        page = pages.get(key)
        if "&" in url or page is None or _failed(page):
            continue
        want[key] = (url, page["body"])
    assert got == want


def _clusters_by_union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_address = defaultdict(list)
    for r in rows:
        parent.setdefault(r.owner_name, r.owner_name)
        if r.ma_street_address is not None:
            by_address[(r.ma_street_address, r.ma_city, r.ma_state)].append(r.owner_name)
    for owners in by_address.values():
        for o in owners[1:]:
            a, b = find(owners[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for o in parent:
        members[find(o)].append(o)
    return {o: min(ms) for ms in members.values() for o in ms}


def test_cluster_delinquency_matches_brute_force(spark, small):
    from decimal import Decimal

    from parcelflow.operators.taxes import tax_flags
    from parcelflow.plans import taxes as PT
    roll = roll_info(spark, small)
    cluster_of = _clusters_by_union_find(
        roll.filter(F.col("owner_name").isNotNull())
        .select("owner_name", "ma_street_address", "ma_city", "ma_state").distinct().collect())
    flags = {(r.county, r.parcel_id): r for r in tax_flags(PT.extract_tax_status(spark, small)).collect()}
    newest = {r.county: r.d for r in roll.groupBy("county").agg(F.max("source_info_date").alias("d")).collect()}
    groups = defaultdict(lambda: {"owners": set(), "parcels": set(), "delinquent": set(), "interesting": set(),
                                  "total": Decimal("0")})
    seen = set()
    for r in roll.filter(F.col("owner_name").isNotNull()).collect():
        if r.source_info_date != newest[r.county]:
            continue
        g = groups[(r.county, cluster_of[r.owner_name])]
        g["owners"].add(r.owner_name)
        g["parcels"].add(r.parcel_id)
        f = flags.get((r.county, r.parcel_id))
        if f is not None and f.delinquent_tax_bill is not None and f.delinquent_tax_bill > 0:
            g["delinquent"].add(r.parcel_id)
            if (r.county, r.parcel_id, r.owner_name) not in seen:
                g["total"] += f.delinquent_tax_bill
        if f is not None and f.interesting_property:
            g["interesting"].add(r.parcel_id)
        seen.add((r.county, r.parcel_id, r.owner_name))
    want = {k: (len(g["owners"]), len(g["parcels"]), len(g["delinquent"]), len(g["interesting"]), g["total"])
            for k, g in groups.items() if g["delinquent"]}
    got = {(r.county, r.cluster_id): (r.owners, r.parcel_count, r.delinquent_parcels, r.interesting_parcels,
                                      r.delinquent_total)
           for r in PO.delinquency_by_owner_cluster(spark, small).collect()}
    assert got == want
