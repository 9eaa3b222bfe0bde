"""Enrichment jobs replayed from the download log.

Each job runs its pipeline over the whole pending queue with the recorded
download log as the fetch source, which rebuilds the enriched tables from
logged downloads without contacting any site. Live runs pass `http_fetch`
(or another function) and a batch size instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import enrich as E
from parcelflow.operators import owners as O
from parcelflow.operators import taxes as T
from parcelflow.operators.fetch_log import build_address_info
from parcelflow.operators.rolls import KEY
from parcelflow.plans.fetches import search_requests_for
from parcelflow.plans.inputs import roll_info, web_fetches
from parcelflow.plans.tables import job_store, upserted
from parcelflow.sources.store import TableStore


def _log_time(fetches: DataFrame):
    """The newest time in the log, used to stamp rows that had no request."""
    return fetches.agg(F.max("fetched_at")).first()[0]


def refresh_tax_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    fetches = web_fetches(spark, tables_dir)
    queue = T.seed_tax_queue(roll_info(spark, tables_dir))
    return E.refresh_tax_html(queue, fetches, _log_time(fetches), n=None)


def refresh_tax_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    fetches = web_fetches(spark, tables_dir)
    queue = T.seed_tax_queue(roll_info(spark, tables_dir))
    return E.refresh_tax_json(queue, fetches, _log_time(fetches), n=None)


def discover_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    fetches = web_fetches(spark, tables_dir)
    addresses = O.address_table(roll_info(spark, tables_dir))
    never_searched = build_address_info(addresses, fetches.limit(0))
    return E.discover_listings(never_searched, fetches, _log_time(fetches), search_requests_for, n=None)


def fetch_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    fetches = web_fetches(spark, tables_dir)
    queue = build_address_info(O.address_table(roll_info(spark, tables_dir)), fetches)
    empty = spark.createDataFrame([], "county string, parcel_id string, url string, html_contents string, "
                                      "last_downloaded timestamp")
    return E.fetch_listing_pages(queue.select("county", "parcel_id", "url"), empty, fetches,
                                 _log_time(fetches), n=None, delay_seconds=0.0)


def drain_tax_queue(spark: SparkSession, tables_dir: str, store: TableStore | None = None, ask=None,
                    tries: int = 3) -> DataFrame:
    """Download the tax documents of every parcel on the roll and store them in the tax queue.

    Without `ask`, the recorded download log answers.
    """
    store = store or job_store(spark, tables_dir, "tax_downloads")
    queue = T.seed_tax_queue(roll_info(spark, tables_dir))
    if not store.has("tax_info"):
        upserted(store, "tax_info", queue)
    queue = store.read("tax_info")
    drained = E.drain_tax_queue(queue, ask or E.recorded_answers(web_fetches(spark, tables_dir)), store, tries)
    done = drained.filter(F.col("html_contents").isNotNull()).join(queue.select(*KEY, "use_type"), KEY)
    upserted(store, "tax_info", done.select(*T.TAX_INFO_COLUMNS))
    return drained.drop("last_downloaded")
