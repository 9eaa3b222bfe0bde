"""Model, enrichment, ranking and plan-shape checks on rows built here or the small tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelflow.operators import enrich as E
from parcelflow.operators import model as M
from parcelflow.operators import rolls as R
from parcelflow.operators.owners import top_k_per_group
from parcelflow.operators.taxes import global_positions, seed_tax_queue
from parcelflow.plans import model as PM
from parcelflow.plans import owners as PO
from parcelflow.plans.fetches import search_requests_for
from parcelflow.plans.inputs import alameda_lines, manifest, roll_info
from parcelflow.sources.layouts import ALAMEDA_FIELDS, SACRAMENTO_FIELDS


def test_split_bucket_matches_md5_rule(spark):
    rows = spark.createDataFrame([("ALAMEDA", "000-1"), ("SACRAMENTO", "00100200030000")],
                                 "county string, parcel_id string")
    got = {(r.county, r.parcel_id): (r.bucket, r.is_train) for r in M.train_test_split(rows, 0.8, 7).collect()}
    for (county, parcel), (bucket, is_train) in got.items():
        h = int(hashlib.md5(f"7|{county}|{parcel}".encode()).hexdigest()[:8], 16) % 10000
        assert bucket == h and is_train == (h < 8000)


def test_als_scores_track_cell_means(spark):
    rng = random.Random(3)
    means = {(0, 0): 0.05, (0, 3): 0.4, (1, 1): 0.8, (1, 6): 0.2}
    rows = [(u, i, int(rng.random() < m)) for (u, i), m in means.items() for _ in range(400)]
    train = spark.createDataFrame(rows, "user int, item int, future_sale int")
    scores = M.cell_scores(M.fit_sale_model(train), train).collect()
    observed = {(r.user, r.item): r for r in scores}
    cell_mean = {k: sum(x[2] for x in rows if (x[0], x[1]) == k) / 400 for k in means}
    for k, mean in cell_mean.items():
        assert abs(observed[k].score - mean) <= 0.05
        assert observed[k].train_rows == 400
    top = M.top_signals(spark.createDataFrame(scores), 10).filter("user = 0").orderBy("rank").collect()
    assert [r.item for r in top] == [3, 0]


def test_sale_model_jobs_are_consistent(spark, medium):
    run = PM.SaleModelRun(spark, medium)
    scored = run.scored_test()
    err = run.record_error().first()
    assert err.n == scored.count()
    brute = scored.select(F.sqrt(F.avg((F.col("prediction") - F.col("future_sale")) ** 2))).first()[0]
    assert abs(err.rmse - brute) < 1e-9
    means = run.split_rows().filter("is_train").groupBy("user", "item").agg(F.avg("future_sale").alias("m"), F.count("*").alias("n"))
    for r in run.scores.join(means, ["user", "item"]).collect():
        if r.n >= 30:
            assert abs(r.score - r.m) <= 0.05


def test_global_positions_equal_a_single_sort(spark):
    rows = [(f"c{i % 3}", f"p{i:04d}", float(i % 17) if i % 5 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "county string, parcel_id string, r double").repartition(7)
    order = [F.col("r").asc_nulls_last(), F.col("county"), F.col("parcel_id")]
    got = {(x.county, x.parcel_id): x.position for x in
           global_positions(df, order, lambda d: d.checkpoint(eager=True)).collect()}
    expected = sorted(rows, key=lambda t: (t[2] is None, t[2] if t[2] is not None else 0, t[0], t[1]))
    assert got == {(c, p): i + 1 for i, (c, p, _) in enumerate(expected)}


def test_top_k_per_group_equals_brute_force(spark):
    rng = random.Random(1)
    rows = [("big" if i < 900 else f"g{i % 4}", f"o{i}", rng.randint(1, 50)) for i in range(1000)]
    df = spark.createDataFrame(rows, "county string, owner_name string, parcel_count long")
    got = top_k_per_group(df, ["county"], [F.desc("parcel_count"), F.asc("owner_name")], 10, "owner_name", salt=8)
    w = Window.partitionBy("county").orderBy(F.desc("parcel_count"), F.asc("owner_name"))
    want = df.withColumn("rank", F.row_number().over(w)).filter("rank <= 10")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_live_fetch_stage_paces_and_keeps_failures_pending(spark, small):
    now = dt.datetime(2024, 1, 2, 3, 4, 5)
    queue = seed_tax_queue(roll_info(spark, small))

    def fake_fetch(request):
        # Made-up responses: every third parcel gets an outage page.
        if hash(request["parcel_id"]) % 3 == 0:
            return {"status": 200, "body": "System is temporarily unavailable", "error": None}
        return {"status": 200, "body": f"<!-- DISPLAY CURRENT BILL RESULTS -->$1.00 {request['parcel_id']}",
                "error": None}

    updated = E.refresh_tax_html(queue, fake_fetch, now, n=25)
    done = updated.filter(F.col("last_downloaded").isNotNull()).collect()
    assert 0 < len(done) <= 25
    assert all("System is temporarily unavailable" not in r.html_contents for r in done)
    assert updated.count() == queue.count()
    assert {r.county for r in done} == {"ALAMEDA"}


def test_fetch_stage_sleeps_between_requests_to_one_host(spark):
    calls = spark.createDataFrame([(f"p{i}", "https://one.example/x") for i in range(3)],
                                  "parcel_id string, url string")
    started = dt.datetime.now()
    out = E.fetch_pages(calls, lambda r: {"status": 200, "body": "ok", "error": None},
                        dt.datetime(2024, 1, 1), delay_seconds=0.4, partitions=2).collect()
    assert len(out) == 3 and all(r.body == "ok" for r in out)
    assert (dt.datetime.now() - started).total_seconds() >= 0.8


def test_discover_listings_stamps_every_batch_row(spark, small):
    from parcelflow.operators.fetch_log import build_address_info
    from parcelflow.operators.owners import address_table
    fetches = spark.read.parquet(f"{small}/web_fetches.parquet")
    addresses = address_table(roll_info(spark, small))
    never = build_address_info(addresses, fetches.limit(0))
    now = dt.datetime(2024, 1, 1)
    updated = E.discover_listings(never, fetches, now, search_requests_for, n=40)
    stamped = updated.filter(F.col("last_downloaded").isNotNull())
    assert stamped.count() == 40
    assert updated.count() == never.count()


def test_history_plan_has_one_roll_shuffle_whatever_the_snapshot_count(spark, small):
    from parcelflow.operators.history import history_as_of
    roll = roll_info(spark, small)
    few = history_as_of(roll.filter(F.col("source_info_date") <= "2019"), ["owner_name"])
    many = history_as_of(roll, ["owner_name"])

    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert exchanges(few) == exchanges(many)


def test_reseeding_the_queue_keeps_downloads(spark, small):
    from parcelflow.operators.taxes import build_tax_info, reseed_tax_queue
    roll = roll_info(spark, small)
    fetches = spark.read.parquet(f"{small}/web_fetches.parquet")
    queue = build_tax_info(roll, fetches)
    again = reseed_tax_queue(queue, roll)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, queue.collect()))
    emptied = queue.filter(F.col("county") == "SACRAMENTO")
    grown = reseed_tax_queue(emptied, roll)
    assert grown.count() == queue.select("county", "parcel_id").distinct().count() - \
        queue.filter((F.col("county") == "ALAMEDA") & F.col("use_type").isNull()).count()
    assert grown.filter((F.col("county") == "ALAMEDA") & F.col("last_downloaded").isNotNull()).count() == 0


def test_scoring_reuses_a_saved_model(spark, small, tmp_path, monkeypatch):
    first = PM.SaleModelRun(spark, small, str(tmp_path / "model"))
    monkeypatch.setattr(M, "fit_sale_model", None)        # a second fit would fail
    second = PM.SaleModelRun(spark, small, str(tmp_path / "model"))
    assert first.path == second.path
    assert sorted(map(tuple, first.scores.collect())) == sorted(map(tuple, second.scores.collect()))


def test_sale_model_builds_the_roll_once_for_fit_and_error(spark, small, tmp_path, monkeypatch):
    built = []

    def counted(*args):
        built.append(args)
        return roll_info(*args)

    monkeypatch.setattr(PM, "roll_info", counted)
    run = PM.SaleModelRun(spark, small, str(tmp_path / "model"))
    assert run.record_error().count() == 1
    assert len(built) == 1


def _counted_roll(spark, tables, monkeypatch, plans):
    """Let the jobs of `plans` read a roll that counts each row whenever it is computed."""
    seen, roll = spark.sparkContext.accumulator(0), roll_info(spark, tables)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(plans, "roll_info", lambda *args: roll.mapInArrow(count, roll.schema))
    return seen, roll.count()


def test_delinquency_by_owner_cluster_computes_the_roll_once(spark, small, monkeypatch):
    seen, rows = _counted_roll(spark, small, monkeypatch, PO)
    PO.delinquency_by_owner_cluster(spark, small).collect()
    assert seen.value == rows


def test_roll_lines_are_cleaned_in_methods_that_the_jvm_compiles(spark, small, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")        # else no code is generated before the plan runs
    try:
        R.normalize_alameda(alameda_lines(spark, small), manifest(spark, small)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_line_digest_reads_missing_fields_as_empty(spark):
    row = spark.createDataFrame([("a", None, " b")], "x string, y string, z string")
    assert row.select(R.line_digest(["x", "y", "z"])).first()[0] == hashlib.md5(b"a\t\t b").hexdigest()


def test_good_roll_lines_are_not_checked_field_by_field(spark):
    def lines(fields, *rows):
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows],
                                     ", ".join(f"{f} string" for f in fields))

    alameda = lines(ALAMEDA_FIELDS, {"apn_short": "1-2", "net_total_value": " +12\u3000", "hpp_value": " "},
                    {"apn_short": "1-3", "net_total_value": "1\t2"}, {"apn_short": " "})
    found = R.alameda_line_problems(alameda).select("apn_short", "problems.problem").collect()
    assert [tuple(r) for r in found] == [("1-3", ["not_an_integer"]), (" ", ["empty_row"])]
    good = {"mapb": "1", "pg": "2", "pcl": "3", "psub": "4", "land": "7", "value_dt": "1-jan-20"}
    sacramento = lines(SACRAMENTO_FIELDS, good, good | {"value_dt": "31-FEB-19"}, good | {"pg": None},
                       good | {"land": "x"}, {"mapb": "MAPB"}, {})
    found = R.sacramento_line_problems(sacramento).select("problems.problem").collect()
    assert [r[0] for r in found] == [["bad_date"], ["missing_parcel_id"], ["not_an_integer"], ["header_row"], ["empty_row"]]
