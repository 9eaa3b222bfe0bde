"""Delivered files, requests, releases and incremental signals against full rebuilds and plain-Python walks."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import enrich as E
from parcelflow.operators import san_francisco as SF
from parcelflow.operators import taxes as T
from parcelflow.operators.owners import owner_holdings
from parcelflow.plans import rolls as PR
from parcelflow.plans import taxes as PT
from parcelflow.plans.inputs import manifest, roll_info
from parcelflow.sources.layouts import ALAMEDA_FIELDS, SACRAMENTO_FIELDS
from parcelflow.streaming import request_stream as RQ

BOTH = ["small", "odd"]


@pytest.fixture(params=BOTH)
def tables(request):
    return request.getfixturevalue(request.param)


def _deliver(spark, tables, folder):
    """The staged lines as text files, one per roll file."""
    folder.mkdir()
    for table, fields, sep in (("alameda_roll_lines", ALAMEDA_FIELDS, "\t"), ("sacramento_roll_lines", SACRAMENTO_FIELDS, ";")):
        files = defaultdict(list)
        for row in spark.read.parquet(f"{tables}/{table}.parquet").collect():
            text = [(row[f] or "").translate(dict.fromkeys(map(ord, sep + "\r\n"), " ")) for f in fields]
            files[row["source_file"]].append(sep.join(text))
        for name, lines in files.items():
            (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8", newline="")


def test_requests_with_repeated_keys_are_read(spark):
    # Made-up messages: members that repeat, and text after the object.
    rows = [("t", 0, 1, '{"county":"x","county":" Alameda "}', '{"path":"a/b.tsv","path":"a/c.tsv"}'),
            ("t", 0, 2, '{"county":"x"} y', '{"path":"a"}')]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string").withColumn(
        "timestamp", F.current_timestamp())
    got = {r.offset: (r.ok, r.county, r.path) for r in RQ.decode(df).collect()}
    assert got[1] == (True, "ALAMEDA", "a/c.tsv") and not got[2][0]


def _walk_arrears(log, bills):
    """Read the log parcel by parcel, in order."""
    parcels = defaultdict(dict)
    for r in log:
        parcels[r.county, r.parcel_id][r.fetch_id] = r
    out = set()
    for (county, parcel), attempts in parcels.items():
        page = {"ALAMEDA": "tax_bill_html", "SACRAMENTO": "tax_summary_json"}[county]
        marker = {"ALAMEDA": "System is temporarily unavailable", "SACRAMENTO": "Exception"}[county]
        good = sorted((r for r in attempts.values() if r.body is not None and marker not in r.body),
                      key=lambda r: (r.fetched_at, r.fetch_id))
        pages = [i for i, r in enumerate(good) if r.doc_kind == page]
        last = None
        for i, end in zip(pages, [*pages[1:], len(good)]):
            detail = next((r.body for r in good[i:end] if r.doc_kind == "tax_detail_json"), None)
            current, delinquent = bills[good[i].fetch_id, detail if county == "SACRAMENTO" else None]
            if current is None and delinquent is None:
                continue
            was, now = (last[0] or 0) if last else 0, delinquent or 0
            change = None if last is None else ("new" if now > 0 >= was else "cleared" if was > 0 >= now else
                                                "same" if now == was or now <= 0 else "raised" if now > was else "lowered")
            out.add((good[i].fetch_id, current, delinquent, last[0] if last else None, change))
            last = (delinquent,)
    return out


def test_arrears_match_a_walk_through_the_log(spark, tables):
    log = spark.read.parquet(f"{tables}/web_fetches.parquet").filter(
        F.col("doc_kind").isin("tax_bill_html", "tax_summary_json", "tax_detail_json"))
    # Bills of every summary with every detail of its parcel, by the whole-document path.
    detail = log.filter("doc_kind = 'tax_detail_json'").select("county", "parcel_id", F.col("body").alias("detail")).distinct()
    none = log.select("county", "parcel_id", F.lit(None).cast("string").alias("detail")).distinct()
    pairs = log.join(detail.unionByName(none), ["county", "parcel_id"])
    from parcelflow.functions.documents import merge_detail
    current, delinquent = T.bill_amounts(F.col("county"), merge_detail(F.col("body"), F.col("detail")))
    bills = {(r[0], r[1]): (r[2], r[3]) for r in pairs.select("fetch_id", "detail", current, delinquent).collect()}
    got = PT.tax_arrears_changes(spark, tables).collect()
    assert len(got) == len({r.fetch_id for r in got})
    assert {(r.fetch_id, r.current_tax_bill, r.delinquent_tax_bill, r.prev_delinquent_tax_bill, r.change)
            for r in got} == _walk_arrears(log.collect(), bills)


def test_holdings_match_a_walk_through_each_parcel(spark, tables):
    roll = roll_info(spark, tables)
    parcels, newest = defaultdict(list), {}
    for r in roll.orderBy("source_info_date").collect():
        parcels[r.county, r.parcel_id].append((r.source_info_date, r.owner_name))
        newest[r.county] = max(newest.get(r.county, ""), r.source_info_date)
    want = set()
    for key, rows in parcels.items():
        runs = []
        for date, owner in rows:
            if owner is not None and runs and runs[-1][0] == owner:
                runs[-1][1].append(date)
            elif owner is not None:
                runs.append((owner, [date]))
        for i, (owner, dates) in enumerate(runs):
            after = runs[i + 1][0] if i + 1 < len(runs) else None
            want.add((*key, owner, dates[0], dates[-1], len(dates), after,
                      after is None and rows[-1][0] == newest[key[0]]))
    got = owner_holdings(roll).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_sale_and_buy_back_are_two_periods(spark):
    rows = [("A", "1", d, o) for d, o in (("1", "X"), ("2", "Y"), ("3", None), ("4", "X"))]
    roll = spark.createDataFrame(rows, "county string, parcel_id string, source_info_date string, owner_name string")
    got = sorted((r.owner_name, r.first_snapshot, r.next_owner, r.is_current) for r in owner_holdings(roll).collect())
    assert got == [("X", "1", "Y", False), ("X", "4", None, True), ("Y", "2", "X", False)]


def _text(x):
    return (x or "").strip() or None


def test_san_francisco_lots_join_three_extracts(spark, tables):
    got = PR.build_sf_parcels(spark, tables).collect()
    dates = {r.file_name: r.source_info_date for r in manifest(spark, tables).collect()}
    read = lambda name: [r for r in spark.read.parquet(f"{tables}/{name}.parquet").collect() if dates.get(r.source_file)]
    names, blocks, lots = defaultdict(set), defaultdict(set), set()
    for r in read("sf_owner_lines"):
        lot = (_text(r.key), dates[r.source_file])
        lots.add(lot)
        number = _text(r.sequence)
        number = int(number) if number and number.lstrip("+-").isdigit() else None
        if _text(r.owner_name):
            names[lot].add((number is None, number or 0, _text(r.owner_name)))
    for r in read("sf_mailing_lines"):
        lot = (_text(r.line[:12]), dates[r.source_file])
        lots.add(lot)
        if _text(r.line[19:119]):
            blocks[lot].add(_text(r.line[19:119]))
    lots |= {(_text(r.rp1prclid), dates[r.source_file]) for r in read("sf_secured_lines")}
    assert {(r.parcel_id, r.source_info_date) for r in got} == {lot for lot in lots if lot[0]}
    for r in got:
        lot = (r.parcel_id, r.source_info_date)
        assert r.owner_names == [n for *_, n in sorted(names[lot])]
        assert r.mailing_blocks == sorted(blocks[lot])


def test_a_lot_in_one_extract_only_still_appears(spark):
    files = spark.createDataFrame([("m", "2023")], "file_name string, source_info_date string")
    secured = spark.createDataFrame([], "source_file string, rp1prclid string, situs string, zone string, rp1lndval string, "
                                        "rp1impval string, rp1fxtval string, rp1pptval string")
    owners = spark.createDataFrame([], "source_file string, key string, sequence string, owner_name string")
    mailing = spark.createDataFrame([("m", "0001"), ("x", "0002")], "source_file string, line string")
    got = SF.build_parcels(secured, owners, mailing, files).collect()
    assert [tuple(r) for r in got] == [("0001", "2023", None, None, None, None, None, None, [], [])]


def test_pages_are_downloaded_once_however_often_they_are_read(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()

    def fetch(request):
        (calls / f"{request['url'][-1]}-{random.random()}").touch()
        return {"status": 200, "body": '{"IsDelinquent":true}', "error": None}     # a made-up summary

    queue = spark.createDataFrame([("SACRAMENTO", "1"), ("SACRAMENTO", "2")], "county string, parcel_id string").select(
        "*", F.lit(None).cast("string").alias("html_contents"), F.lit(None).cast("timestamp").alias("last_downloaded"),
        F.lit(None).cast("string").alias("use_type"))
    updated = E.refresh_tax_json(queue, fetch, datetime(2024, 1, 1))
    updated.collect()
    updated.collect()
    assert len(list(calls.iterdir())) == 4         # a summary and a detail for each parcel


def test_bills_survive_repeated_keys(spark):
    from parcelflow.functions.documents import CURRENT_BILL_PATH, DELINQUENT_BILL_PATH, json_amount
    # Made-up documents: repeated members, and text after the object.
    docs = ['{"Bills":[{"BillAmount":1}],"Bills":[{"BillAmount":"2.50","BillAmount":3.25}]}',
            '{"a":1,"a":2,"Delinquent":{"RedemptionOutstanding":4}}', '{"Bills":[{"BillAmount":1}],"Bills":[]} x']
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, d string")
    got = [(float(r[0]) if r[0] is not None else None, float(r[1]) if r[1] is not None else None) for r in df.orderBy("i").select(
        json_amount(F.col("d"), CURRENT_BILL_PATH), json_amount(F.col("d"), DELINQUENT_BILL_PATH)).collect()]
    assert got == [(3.25, None), (None, 4.0), (None, None)]


def test_roll_filters_run_before_its_shuffle(spark, small):
    plan = PR.roll_as_of(spark, small).select("county", "owner_name")._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "roll_files" in line)
    assert "LessThanOrEqual(source_info_date,2021)" in scan
    shuffle = next(line for line in plan.splitlines() if "hashpartitioning(parcel_id" in line)
    assert plan.index("LessThanOrEqual") > plan.index(shuffle)
    optimized = PR.roll_as_of(spark, small).select("county", "owner_name")._jdf.queryExecution().optimizedPlan()
    below = optimized.toString().split("RepartitionByExpression")[1].splitlines()[1]
    assert below.count(" AS ") <= 5 and "ma_street_address" not in below
