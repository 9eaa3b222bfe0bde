"""Table enrichment over HTTP: one fetch stage and the pipelines built on it.

The fetch stage is the only place where Python runs per row, because a
download is I/O, not a column expression. Requests are hash-partitioned by
host so that one task owns each host and can pace its requests; a batch is
a bounded queue slice (the next `n` pending rows) when fetching live. The
caller passes the `fetch` function, so tests need no network, and a recorded
download log can be replayed as a keyed join. Fetches are treated as
at-least-once: results are merged into the stored tables with keyed upserts,
and failures stay pending.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.functions.documents import DELINQUENT_FLAG_TEXT, failed_attempt, first_listing_url, merge_detail
from parcelflow.operators import taxes as TX
from parcelflow.operators.fetch_log import (
    LISTING_HTML, SEARCH_HTML, TAX_BILL_HTML, TAX_DETAIL_JSON, TAX_SUMMARY_JSON, dedupe_fetch_log,
)
from parcelflow.operators.rolls import KEY
from parcelflow.operators.upsert import upsert_columns
from parcelflow.session import work_dir
from parcelflow.sources.store import TableSpec, TableStore

# Default pause between two requests to the same host, per kind of site.
HOST_DELAY_SECONDS = {"tax": 30.0, "listing": 10.0, "search": 5.0}
# Default request timeout and number of retries after a failed attempt.
REQUEST_TIMEOUT_SECONDS = 30.0
MAX_RETRIES = 2
FETCH_PARTITIONS = 16

RESULT_FIELDS = [
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
]


def http_fetch(request: dict, timeout: float = REQUEST_TIMEOUT_SECONDS, retries: int = MAX_RETRIES) -> dict:
    """GET the request's url, or POST its form when it has one, with a timeout and bounded retries."""
    data = request.get("form")
    payload = data.encode("utf-8") if isinstance(data, str) else None
    error = None
    for attempt in range(retries + 1):
        try:
            req = urllib.request.Request(request["url"], data=payload,
                                         headers={"Content-Type": "application/x-www-form-urlencoded"}
                                         if payload is not None else {})
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return {"status": resp.status, "body": body, "error": None}
        except urllib.error.HTTPError as e:
            error = f"HTTP {e.code}"
            if e.code < 500:
                return {"status": e.code, "body": None, "error": error}
        except (urllib.error.URLError, TimeoutError, OSError) as e:
            error = str(e)
        if attempt < retries:
            time.sleep(min(2.0 ** attempt, 30.0))
    return {"status": None, "body": None, "error": error}


def fetch_pages(queue: DataFrame, fetch, now: dt.datetime, delay_seconds: float = 0.0,
                partitions: int = FETCH_PARTITIONS) -> DataFrame:
    """Fetch every queue row (needs `url`; `form` optional); adds status, body, error, fetched_at.

    `fetch` is either a function of the request row returning a dict with
    status, body and error (optionally its own fetched_at), or a recorded
    download log (a DataFrame shaped like `web_fetches`) to replay.

    Live fetching happens at once and stores every response; reading the result
    again asks for nothing. The queue is hash-partitioned by URL host, so a
    host's requests share one task, which sleeps `delay_seconds` between them. Replaying is a
    keyed join of the queue (county, parcel_id, doc_kind) to each key's latest
    recorded attempt, with no Python at all.
    """
    if isinstance(fetch, DataFrame):
        return replay_pages(queue, fetch)
    q = queue if "form" in queue.columns else queue.withColumn("form", F.lit(None).cast("string"))
    q = q.withColumn("_host", F.coalesce(F.parse_url(F.col("url"), F.lit("HOST")), F.lit("")))
    out_schema = T.StructType([f for f in q.schema.fields] + RESULT_FIELDS)
    names = q.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_call: dict[str, float] = {}
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                host = rec["_host"]
                if delay_seconds and host in last_call:
                    wait = delay_seconds - (time.monotonic() - last_call[host])
                    if wait > 0:
                        time.sleep(wait)
                result = fetch(rec)
                last_call[host] = time.monotonic()
                rows.append({**{n: rec[n] for n in names}, "status": result.get("status"),
                             "body": result.get("body"), "error": result.get("error"),
                             "fetched_at": result.get("fetched_at") or now})
            out = pd.DataFrame(rows, columns=[f.name for f in out_schema.fields])
            out["status"] = out["status"].astype("Int64")
            yield out

    # Stored before anyone reads it, so that no later step asks a site again.
    path = work_dir(queue.sparkSession, "responses")
    q.repartition(partitions, "_host").mapInPandas(run, out_schema).drop("_host").write.parquet(path)
    return queue.sparkSession.read.parquet(path)


def replay_pages(queue: DataFrame, recorded: DataFrame) -> DataFrame:
    """Answer each request with the latest recorded attempt of its (county, parcel_id, doc_kind).

    A missing record gives an error and no body, so the row stays pending.
    """
    latest = recorded.groupBy("county", "parcel_id", "doc_kind").agg(
        F.max_by(F.struct("body", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("_rec"))
    q = queue if "form" in queue.columns else queue.withColumn("form", F.lit(None).cast("string"))
    joined = q.join(latest, ["county", "parcel_id", "doc_kind"], "left")
    return joined.select(
        *q.columns,
        F.when(F.col("_rec.body").isNotNull(), F.lit(200)).cast("int").alias("status"),
        F.col("_rec.body").alias("body"),
        F.when(F.col("_rec").isNull(), F.lit("no recorded response")).alias("error"),
        F.col("_rec.fetched_at").alias("fetched_at"))


def _succeeded(results: DataFrame) -> DataFrame:
    return results.filter(~failed_attempt() & F.col("fetched_at").isNotNull())


def next_batch(rows: DataFrame, order: list, n: int | None) -> DataFrame:
    """The first `n` rows by `order` (a distributed top-n), or every row when `n` is None."""
    return rows if n is None else rows.orderBy(*order).limit(n)


def refresh_tax_html(tax_info: DataFrame, fetch, now: dt.datetime, n: int | None = 100,
                     endpoints=TX.TAX_ENDPOINTS, delay_seconds: float = 0.0) -> DataFrame:
    """Download pending Alameda bill pages; successes are stored, outage pages stay pending.

    Returns the updated queue (tax_info).
    """
    pending = TX.pending(tax_info, TX.ALAMEDA)
    batch = next_batch(pending, ["county", "parcel_id"], n)
    requests = TX.tax_requests(batch, endpoints).withColumn("doc_kind", F.lit(TAX_BILL_HTML))
    ok = _succeeded(fetch_pages(requests, fetch, now, delay_seconds))
    patch = ok.select(*KEY, F.col("body").alias("html_contents"), F.col("fetched_at").alias("last_downloaded"))
    return upsert_columns(tax_info, patch, KEY)


# Sacramento detail documents (delinquent parcels only) are fetched from this base URL.
DETAIL_ENDPOINT = "https://eproptax.rivermont-county.example/api/delinquent/"


def refresh_tax_json(tax_info: DataFrame, fetch, now: dt.datetime, n: int | None = 100,
                     endpoints=TX.TAX_ENDPOINTS, detail_endpoint: str = DETAIL_ENDPOINT,
                     delay_seconds: float = 0.0) -> DataFrame:
    """Download Sacramento summaries, then details for delinquent ones; store the merged document."""
    pending = TX.pending(tax_info, TX.SACRAMENTO)
    batch = next_batch(pending, ["county", "parcel_id"], n)
    requests = TX.tax_requests(batch, endpoints).withColumn("doc_kind", F.lit(TAX_SUMMARY_JSON))
    summaries = _succeeded(fetch_pages(requests, fetch, now, delay_seconds))
    delinquent = summaries.filter(F.contains(F.col("body"), F.lit(DELINQUENT_FLAG_TEXT)))
    detail_requests = delinquent.select(*KEY, F.concat(F.lit(detail_endpoint), F.col("parcel_id")).alias("url"),
                                        F.lit(None).cast("string").alias("form"),
                                        F.lit(TAX_DETAIL_JSON).alias("doc_kind"))
    details = _succeeded(fetch_pages(detail_requests, fetch, now, delay_seconds)).select(
        *KEY, F.col("body").alias("_detail"))
    merged = summaries.join(details, KEY, "left").select(
        *KEY, merge_detail(F.col("body"), F.col("_detail")).alias("html_contents"),
        F.col("fetched_at").alias("last_downloaded"))
    return upsert_columns(tax_info, merged, KEY)


def discover_listings(address_info: DataFrame, fetch, now: dt.datetime, build_requests, n: int | None = 100,
                      delay_seconds: float = 0.0) -> DataFrame:
    """Search for the stalest addresses' listings and stamp every row of the batch, hit or miss.

    `build_requests(addresses)` gives (county, parcel_id, url) for the rows
    worth searching; the other rows of the batch are stamped with a NULL url.
    A search that fails (no body or an error page) also leaves a NULL url.
    """
    order = [F.col("last_downloaded").asc_nulls_first(), "county", "parcel_id"]
    batch = next_batch(address_info, order, n)
    addresses = batch.select(*KEY, "use_type", F.col("street_number").alias("address_street_num"),
                             F.col("street_name").alias("address_street_name"),
                             F.col("city").alias("address_city"), F.col("zipcode").alias("address_zip"))
    requests = build_requests(addresses).withColumn("doc_kind", F.lit(SEARCH_HTML))
    results = fetch_pages(requests, fetch, now, delay_seconds)
    found = results.select(*KEY, F.when(~failed_attempt(), first_listing_url(F.col("body"))).alias("_url"),
                           F.col("fetched_at").alias("_at"))
    patch = batch.select(*KEY).join(found, KEY, "left").select(
        *KEY, F.col("_url").alias("url"),
        F.coalesce(F.col("_at"), F.lit(now).cast("timestamp")).alias("last_downloaded"))
    return upsert_columns(address_info, patch, KEY)


def fetch_listing_pages(listing_queue: DataFrame, listing_pages: DataFrame, fetch, now: dt.datetime,
                        n: int | None = 100, delay_seconds: float = HOST_DELAY_SECONDS["listing"]) -> DataFrame:
    """Download listing URLs that have no stored page yet; store body and time by key.

    `listing_queue` has (county, parcel_id, url). Failures are not stored, so
    they stay pending for the next run. Returns the updated listing_pages.
    """
    pending = listing_queue.filter(F.col("url").isNotNull()).join(listing_pages.select(*KEY), KEY, "left_anti")
    batch = next_batch(pending.select(*KEY, "url"), ["county", "parcel_id"], n)
    requests = batch.withColumn("doc_kind", F.lit(LISTING_HTML))
    ok = _succeeded(fetch_pages(requests, fetch, now, delay_seconds))
    patch = ok.select(*KEY, "url", F.col("body").alias("html_contents"), F.col("fetched_at").alias("last_downloaded"))
    return upsert_columns(listing_pages, patch, KEY)


ANSWERS = {"tax_answers": TableSpec((*KEY, "doc_kind", "attempt"), ("doc_kind", "attempt", "part"))}
ANSWER_COLUMNS = [*KEY, "doc_kind", "attempt", "body", "fetched_at"]


def recorded_answers(log: DataFrame):
    """A fetcher that answers the n-th request for a parcel's document with the n-th attempt in a download log."""
    w = Window.partitionBy(*KEY, "doc_kind").orderBy("fetched_at", "fetch_id")
    numbered = dedupe_fetch_log(log).select(*KEY, "doc_kind", F.row_number().over(w).alias("attempt"), "body", "fetched_at")
    return lambda requests: requests.join(numbered, [*KEY, "doc_kind", "attempt"], "left")


def live_answers(fetch, now: dt.datetime, delay_seconds: float = HOST_DELAY_SECONDS["tax"]):
    """A fetcher that calls `fetch` for each request, pausing between requests to one site."""
    return lambda requests: fetch_pages(requests, fetch, now, delay_seconds)


def _requests(queue: DataFrame, detail: bool, detail_endpoint: str) -> DataFrame:
    if detail:
        return queue.select(*KEY, F.concat(F.lit(detail_endpoint), "parcel_id").alias("url"),
                            F.lit(None).cast("string").alias("form"), F.lit(TAX_DETAIL_JSON).alias("doc_kind"))
    kind = F.when(F.col("county") == TX.ALAMEDA, TAX_BILL_HTML).when(F.col("county") == TX.SACRAMENTO, TAX_SUMMARY_JSON)
    return TX.tax_requests(queue).withColumn("doc_kind", kind).filter(F.col("doc_kind").isNotNull())


def drain_tax_queue(queue: DataFrame, ask, store: TableStore, tries: int = 3, parts: int = 1,
                    detail_endpoint: str = DETAIL_ENDPOINT) -> DataFrame:
    """Download the tax documents of every queued parcel; returns each parcel's document and numbers of requests.

    `ask(requests)` adds `body` and `fetched_at` to requests. Failed documents
    are asked for again, up to `tries` times. Answers are stored before they are
    used. A restart with the same store asks only for what has no stored answer.
    Each round is stored in `parts` steps, so that a stop loses one step at most.
    """
    rounds = [(detail, attempt, part) for detail in (False, True) for attempt in range(1, tries + 1)
              for part in range(parts)]
    for detail, attempt, part in rounds:
        wanted = queue if not detail else _delinquent_summaries(store.read("tax_answers"))
        wanted = wanted.filter(F.pmod(F.xxhash64("parcel_id"), F.lit(parts)) == part)
        requests = _requests(wanted, detail, detail_endpoint)
        if store.has("tax_answers"):
            answers = store.read("tax_answers")
            settled = answers.filter((F.col("attempt") >= attempt) | ~failed_attempt())
            requests = requests.join(settled.select(*KEY, "doc_kind"), [*KEY, "doc_kind"], "left_anti")
        answered = ask(requests.withColumn("attempt", F.lit(attempt))).select(*ANSWER_COLUMNS, F.lit(part).alias("part"))
        store.commit(ANSWERS, upserts={"tax_answers": answered})
    return _drained(queue, store.read("tax_answers"))


def _delinquent_summaries(answers: DataFrame) -> DataFrame:
    flagged = F.contains("body", F.lit(DELINQUENT_FLAG_TEXT))
    return answers.filter((F.col("doc_kind") == TAX_SUMMARY_JSON) & ~failed_attempt() & flagged).select(*KEY)


def _drained(queue: DataFrame, answers: DataFrame) -> DataFrame:
    """Each queued parcel's document, or NULL where a needed one never came."""
    is_detail, ok = F.col("doc_kind") == TAX_DETAIL_JSON, ~failed_attempt()
    got = answers.groupBy(*KEY).agg(
        F.max(F.when(~is_detail & ok, F.struct("body", "fetched_at"))).alias("page"),
        F.max(F.when(is_detail & ok, F.col("body"))).alias("detail"),
        F.count_if(~is_detail).alias("page_requests"), F.count_if(is_detail).alias("detail_requests"))
    body = F.col("page.body")
    complete = (F.col("county") != TX.SACRAMENTO) | ~F.contains(body, F.lit(DELINQUENT_FLAG_TEXT)) | F.col("detail").isNotNull()
    document = F.when(complete, F.when(F.col("county") == TX.SACRAMENTO, merge_detail(body, F.col("detail"))).otherwise(body))
    return queue.select(*KEY).join(got, KEY, "left").select(
        *KEY, document.alias("html_contents"), F.when(document.isNotNull(), F.col("page.fetched_at")).alias("last_downloaded"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("page_requests", "detail_requests")])
