"""Download-log jobs: deduplication, progress, retries, listing links and pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import fetch_log as L
from parcelflow.operators import owners as O
from parcelflow.operators.rolls import KEY
from parcelflow.plans.inputs import roll_info, web_fetches
from parcelflow.plans.tables import job_store, upserted
from parcelflow.session import work_dir
from parcelflow.sources.store import TableStore

# Listing searches are restricted to the rental site and sent to this search page.
SEARCH_SITE = "rentals.example"
SEARCH_URL = "https://search.example/search?q="
# Addresses of this use type are multi-unit rentals worth searching for.
SEARCH_USE_TYPE = "COMMERCIAL_RESIDENTIAL"


def dedupe_fetch_log(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the log with each fetch_id once and return the stored copy."""
    target = path or os.path.join(work_dir(spark, "fetch_log"), "web_fetches")
    L.dedupe_fetch_log(web_fetches(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*L.FETCH_COLUMNS)


def flag_error_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.flag_error_responses(web_fetches(spark, tables_dir))


def fetch_queue_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.fetch_queue_status(web_fetches(spark, tables_dir))


def retry_failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.retry_failed_fetches(web_fetches(spark, tables_dir))


def extract_listing_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.extract_listing_urls(web_fetches(spark, tables_dir))


def build_listing_pages(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store each parcel's latest listing page."""
    store = store or job_store(spark, tables_dir, "listing_pages")
    return upserted(store, "listing_pages", L.build_listing_pages(web_fetches(spark, tables_dir)))


def address_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.build_address_info(O.address_table(roll_info(spark, tables_dir)), web_fetches(spark, tables_dir))


def build_address_info(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store each parcel's address with the listing that its latest search found."""
    store = store or job_store(spark, tables_dir, "address_info")
    return upserted(store, "address_info", address_info(spark, tables_dir))


def stalest_address_batch(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The `n` addresses searched longest ago, never-searched first (a distributed top-n)."""
    info = address_info(spark, tables_dir)
    return (info.orderBy(F.col("last_downloaded").asc_nulls_first(), "county", "parcel_id").limit(n)
            .select("county", "parcel_id", "last_downloaded"))


def search_requests_for(addresses: DataFrame, site: str = SEARCH_SITE, search_url: str = SEARCH_URL,
                        use_type: str = SEARCH_USE_TYPE) -> DataFrame:
    """A site-restricted search URL per multi-unit address; NULL parts are skipped, text is form-encoded."""
    rows = addresses.filter((F.col("use_type") == use_type) & F.col("address_street_num").isNotNull())
    query = F.concat_ws(" ", F.lit(f"site:{site}"), "address_street_num", "address_street_name", "address_city",
                        "address_zip")
    return rows.select(*KEY, F.concat(F.lit(search_url), F.url_encode(query)).alias("url"))


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_requests_for(O.address_table(roll_info(spark, tables_dir)))


def listing_rents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the listed buildings rent for, against what they are assessed at."""
    return L.listing_rents(L.build_listing_pages(web_fetches(spark, tables_dir)), O.value_table(roll_info(spark, tables_dir)))
