"""Upserts, raw-file readers, resumable loads and streams survive reruns and restarts."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import rolls as R
from parcelflow.operators.upsert import upsert_columns, upsert_rows
from parcelflow.sources.layouts import ALAMEDA_FIELDS, SACRAMENTO_FIELDS, SF_MAILING_SLICES
from parcelflow.sources.raw_files import scan_delimited, scan_text_lines, slice_fixed_width


def test_upsert_columns_sets_clears_keeps_and_inserts(spark):
    target = spark.createDataFrame([("A", "1", "x", "keep")], "county string, parcel_id string, a string, b string")
    patch = spark.createDataFrame([("A", "1", None), ("A", "2", "new")], "county string, parcel_id string, a string")
    got = sorted(map(tuple, upsert_columns(target, patch, ["county", "parcel_id"]).collect()))
    assert got == [("A", "1", None, "keep"), ("A", "2", "new", None)]


def test_upsert_rows_replaces_by_key_and_is_idempotent(spark):
    target = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    updates = spark.createDataFrame([("k2", 20), ("k3", 30)], "k string, v int")
    once = upsert_rows(target, updates, ["k"])
    twice = upsert_rows(once, updates, ["k"])
    assert sorted(map(tuple, once.collect())) == [("k1", 1), ("k2", 20), ("k3", 30)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
ROW = "county string, d string, k string, v int"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_delimited_files_read_back_the_staged_lines(spark, tmp_path):
    # Made-up roll lines: padding, blanks and a stray quote that must not swallow fields.
    ala = [["001-1", " 001 ", "17-1", "", "12", "OAK ST", "", "OAK PARK", "94000", "", *["100"] * 10,
            "A", "1", "20200101", "20200102", 'SMITH "JO', "", "", "12 OAK ST", "", "OAK PARK CA", "94000", "",
            "1", "2", "19990101", "A", "1000", "Y", ""]]
    sac = [["MAPB", "PG", "PCL", "PSUB", *[f.upper() for f in SACRAMENTO_FIELDS[4:]]],
           ["001", "0020", "003", "0000", *["x"] * (len(SACRAMENTO_FIELDS) - 4)]]
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "ala_2020.tsv").write_text("\n".join("\t".join(r) for r in ala) + "\n")
    (folder / "sac_2020.txt").write_text("\r\n".join(";".join(r) for r in sac) + "\r\n")
    got_ala = scan_delimited(spark, str(folder / "ala_2020.tsv"), ALAMEDA_FIELDS, "\t").collect()
    assert len(got_ala) == 1 and got_ala[0]["source_file"] == "ala_2020.tsv"
    assert got_ala[0]["owner_name"] == 'SMITH "JO' and got_ala[0]["apn_short"] == " 001 "
    assert got_ala[0]["apn_inactive_date"] is None
    got_sac = scan_delimited(spark, str(folder / "sac_2020.txt"), SACRAMENTO_FIELDS, ";").collect()
    assert [r["mapb"] for r in got_sac] == ["MAPB", "001"]
    manifest = spark.createDataFrame([("sac_2020.txt", "SACRAMENTO", "2020", "semicolon_29", ";")],
                                     "file_name string, county string, source_info_date string, layout string, "
                                     "separator string")
    loaded = R.load_county(scan_delimited(spark, str(folder / "sac_2020.txt"), SACRAMENTO_FIELDS, ";"), manifest,
                           R.SACRAMENTO).collect()
    assert [(r["parcel_id"], r["source_info_date"]) for r in loaded] == [("00100200030000", "2020")]


def test_fixed_width_mailing_lines(spark, tmp_path):
    path = tmp_path / "mail.dat"
    # Made-up mailing lines: a full line, a truncated one and one with a carriage return.
    path.write_text("0000047     0007302KORSAB TRUST 1 ELM ST" + " " * 70 + "CA94112\n"
                    "0000089  \n"
                    "0000139     0007785FENCAS 7 OAK DR\r\n")
    sliced = R.slice_mailing(scan_text_lines(spark, str(path)))
    got = [tuple(r) for r in sliced.collect()]
    assert got[0][0] == "0000047" and got[0][1].startswith("KORSAB TRUST 1 ELM ST")
    assert got[1] == ("0000089", None)
    assert got[2] == ("0000139", "FENCAS 7 OAK DR")
    assert len(slice_fixed_width(scan_text_lines(spark, str(path)), SF_MAILING_SLICES).columns) == 2


def _landing_folder(spark, tables_dir, name, folder, parts):
    """Copy a staged table into `parts` files, shuffled, with some rows written twice."""
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    doubled = df.unionByName(df.sample(fraction=0.2, seed=5))
    doubled.orderBy(F.rand(11)).repartition(parts).write.mode("overwrite").parquet(folder)
    return df.schema


def test_manifest_driven_scan_reads_each_layout_in_one_pass(spark, tmp_path):
    from parcelflow.sources.raw_files import scan_manifest_files
    folder = tmp_path / "delivered"
    folder.mkdir()
    # Made-up Sacramento files for two snapshots.
    row = ";".join(["001", "0020", "003", "0000", *["x"] * (len(SACRAMENTO_FIELDS) - 4)])
    (folder / "roll_2019.txt").write_text(row + "\n")
    (folder / "roll_2020.txt").write_text(row + "\n" + row.replace("003", "004") + "\n")
    manifest = spark.createDataFrame(
        [("roll_2019.txt", "SACRAMENTO", "2019", "semicolon_29", ";"),
         ("roll_2020.txt", "SACRAMENTO", "2020", "semicolon_29", None)],
        "file_name string, county string, source_info_date string, layout string, separator string")
    lines = scan_manifest_files(spark, manifest, str(folder), "semicolon_29", SACRAMENTO_FIELDS)
    loaded = R.load_county(lines, manifest, R.SACRAMENTO)
    got = sorted((r.parcel_id, r.source_info_date) for r in loaded.collect())
    assert got == [("00100200030000", "2019"), ("00100200030000", "2020"), ("00100200040000", "2020")]
