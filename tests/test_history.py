"""Point-in-time histories, flags and labels on small rolls built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelflow.operators import history as H
from parcelflow.operators.rolls import ROLL_SCHEMA


def roll(spark, rows):
    """Roll rows from dicts; unspecified columns are NULL."""
    full = [tuple(r.get(f.name) for f in ROLL_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, ROLL_SCHEMA)


def snap(parcel, date, **kw):
    return {"county": "X", "parcel_id": parcel, "source_info_date": date, **kw}


def by_key(df, *cols):
    return {(r["parcel_id"], r["source_info_date"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_parcel_missing_from_early_snapshots_starts_late_and_carries_forward(spark):
    rows = [snap("a", "1", owner_name="A"), snap("a", "2", owner_name="A"), snap("a", "3", owner_name="A"),
            snap("b", "2", owner_name="B")]
    h = H.history_as_of(roll(spark, rows), ["owner_name"])
    got = by_key(h, "owner_name_list")
    assert ("b", "1") not in got
    assert got[("b", "2")] == (["B"],)
    assert got[("b", "3")] == (["B"],)
    assert got[("a", "3")] == (["A", "A", "A"],)


def test_owner_change_sequences(spark):
    sequences = {"p1": ["A"], "p2": ["A", "B"], "p3": ["A", "B", "B"], "p4": ["A", None, "B"],
                 "p5": ["A", "B", None]}
    rows = [snap(p, str(i + 1), owner_name=o) for p, seq in sequences.items() for i, o in enumerate(seq)]
    flags = H.change_flags(roll(spark, rows))
    last = {p: str(len(seq)) for p, seq in sequences.items()}
    got = {r["parcel_id"]: r["owner_name_change"] for r in flags.collect()
           if r["source_info_date"] == "3" or (r["parcel_id"], r["source_info_date"]) in last.items()}
    assert got == {"p1": False, "p2": True, "p3": False, "p4": True, "p5": True}


def test_mail_left_city(spark):
    rows = [snap("p1", "1", address_city="X", ma_city="X"), snap("p1", "2", address_city="X", ma_city="Y"),
            snap("p2", "1", address_city="X", ma_city="Y"), snap("p2", "2", address_city="X", ma_city="Z"),
            snap("p3", "1", address_city="X", ma_city="Y"), snap("p3", "2", address_city="X", ma_city="X")]
    got = by_key(H.mail_left_city_flags(roll(spark, rows)), "ma_different_city")
    assert [got[(p, "2")][0] for p in ("p1", "p2", "p3")] == [True, False, False]


def test_mail_left_address(spark):
    rows = [snap("p", "1", address_street_num="12", address_street_name="OAK ST", ma_street_address="12 OAK ST"),
            snap("p", "2", address_street_num="12", address_street_name="OAK ST", ma_street_address="PO BOX 9")]
    got = by_key(H.mail_left_address_flags(roll(spark, rows)), "ma_different_addr")
    assert got[("p", "1")] == (False,) and got[("p", "2")] == (True,)


def test_future_sale_label(spark):
    rows = [snap("p", "1", last_doc_date="a"), snap("p", "2", last_doc_date="a"), snap("p", "3", last_doc_date="b")]
    got = by_key(H.future_sale_labels(roll(spark, rows)), "future_sale")
    assert [got[("p", d)][0] for d in ("1", "2", "3")] == [False, True, None]


def test_later_snapshot_does_not_change_earlier_rows(spark):
    base = [snap("p", "1", owner_name="A", last_doc_date="x"), snap("p", "2", owner_name="B", last_doc_date="x")]
    more = base + [snap("p", "3", owner_name="C", last_doc_date="y"), snap("q", "3", owner_name="Q")]
    cols = ["owner_name", "last_doc_date"]
    before = by_key(H.history_as_of(roll(spark, base), cols), "owner_name_list", "last_doc_date_list")
    after = by_key(H.history_as_of(roll(spark, more), cols), "owner_name_list", "last_doc_date_list")
    assert all(after[k] == v for k, v in before.items())


def test_result_independent_of_row_order_and_partitions(spark):
    rows = [snap(f"p{i % 7}", str(1 + i % 4), owner_name=f"O{i % 3}", ma_city=f"C{i % 2}") for i in range(28)]
    df = roll(spark, rows).dropDuplicates(["county", "parcel_id", "source_info_date"])
    a = sorted(map(tuple, H.change_flags(df).collect()))
    b = sorted(map(tuple, H.change_flags(df.repartition(5).orderBy(F.rand(3))).collect()))
    assert a == b


def test_bills_join_once_per_parcel_and_show_on_the_newest_snapshot(spark):
    rows = [snap(p, d, owner_name="A") for p in ("p", "q") for d in "123"]
    flags = spark.createDataFrame([("X", "p", 5, 7, True)], "county string, parcel_id string, current_tax_bill int, "
                                                            "delinquent_tax_bill int, interesting_property boolean")
    features = H.parcel_features(roll(spark, rows), flags, columns=["owner_name"])
    got = by_key(features, *H.TAX_COLUMNS)
    assert got.pop(("p", "3")) == (5, 7, True)
    assert len(got) == 5 and set(got.values()) == {(None, None, None)}
    # The plan prints inputs below what reads them: the bills meet parcels, not their repeated snapshots.
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.index("Join LeftOuter")
