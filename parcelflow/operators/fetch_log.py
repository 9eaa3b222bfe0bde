"""The download log: deduplication, failure flags, progress and latest documents.

Downloads are at-least-once, so the log can hold the same attempt twice
(same fetch_id, identical row). Jobs that count attempts deduplicate by
fetch_id; jobs that only pick the latest attempt per parcel do not need to,
because an identical copy cannot change a maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.documents import failed_attempt, first_listing_url, unit_numbers

FETCH_COLUMNS = ["fetch_id", "county", "parcel_id", "doc_kind", "url", "body", "fetched_at"]
TAX_BILL_HTML = "tax_bill_html"
TAX_SUMMARY_JSON = "tax_summary_json"
TAX_DETAIL_JSON = "tax_detail_json"
SEARCH_HTML = "search_html"
LISTING_HTML = "listing_html"
# Document kind that makes up each county's stored tax document.
TAX_DOCUMENT_KIND = {"ALAMEDA": TAX_BILL_HTML, "SACRAMENTO": TAX_SUMMARY_JSON}


def dedupe_fetch_log(fetches: DataFrame) -> DataFrame:
    """One row per fetch_id; copies are identical, so any one serves."""
    return fetches.dropDuplicates(["fetch_id"]).select(*FETCH_COLUMNS)


def with_failed(fetches: DataFrame) -> DataFrame:
    return fetches.withColumn("failed", failed_attempt())


def flag_error_responses(fetches: DataFrame) -> DataFrame:
    """Each attempt with `failed`: no body, or its county's outage or error marker."""
    return with_failed(dedupe_fetch_log(fetches)).select("fetch_id", "county", "parcel_id", "doc_kind", "failed")


def fetch_queue_status(fetches: DataFrame) -> DataFrame:
    """Attempts, failures, parcels and served parcels per county and document kind."""
    attempts = with_failed(dedupe_fetch_log(fetches))
    return attempts.groupBy("county", "doc_kind").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("failed"), 1)).alias("failed"),
        F.count_distinct("parcel_id").alias("parcels"),
        F.count_distinct(F.when(~F.col("failed"), F.col("parcel_id"))).alias("parcels_ok"),
        F.max("fetched_at").alias("last_fetch"))


def latest_by_time(value: F.Column) -> F.Column:
    """`value` of the latest attempt: greatest fetched_at, then greatest fetch_id."""
    return F.max_by(value, F.struct("fetched_at", "fetch_id"))


def retry_failed_fetches(fetches: DataFrame, kinds=(TAX_BILL_HTML, TAX_SUMMARY_JSON)) -> DataFrame:
    """Tax downloads whose every attempt failed, with the latest attempt's URL."""
    attempts = with_failed(dedupe_fetch_log(fetches.filter(F.col("doc_kind").isin(list(kinds)))))
    grouped = attempts.groupBy("county", "parcel_id", "doc_kind").agg(
        F.bool_and("failed").alias("_all_failed"),
        F.count(F.lit(1)).alias("failed_attempts"),
        F.max("fetched_at").alias("last_attempt"),
        latest_by_time(F.col("url")).alias("url"))
    return grouped.filter("_all_failed").drop("_all_failed")


def extract_listing_urls(fetches: DataFrame) -> DataFrame:
    """The first listing-site link of each search result page."""
    pages = dedupe_fetch_log(fetches.filter(F.col("doc_kind") == SEARCH_HTML))
    return pages.select("fetch_id", "county", "parcel_id", first_listing_url(F.col("body")).alias("listing_url"))


def latest_successful(fetches: DataFrame, kind: str, county: str | None = None) -> DataFrame:
    """(county, parcel_id, body, fetched_at) of each parcel's latest successful `kind` attempt."""
    rows = fetches.filter(F.col("doc_kind") == kind)
    if county is not None:
        rows = rows.filter(F.col("county") == county)
    rows = rows.filter(~failed_attempt())
    picked = rows.groupBy("county", "parcel_id").agg(
        latest_by_time(F.struct("body", "fetched_at")).alias("_l"))
    return picked.select("county", "parcel_id", F.col("_l.body").alias("body"),
                         F.col("_l.fetched_at").alias("fetched_at"))


def build_listing_pages(fetches: DataFrame) -> DataFrame:
    """Latest downloaded listing page per parcel; attempts without a body never replace one."""
    pages = fetches.filter((F.col("doc_kind") == LISTING_HTML) & F.col("body").isNotNull())
    picked = pages.groupBy("county", "parcel_id").agg(
        latest_by_time(F.struct("url", "body", "fetched_at")).alias("_l"))
    return picked.select("county", "parcel_id", F.col("_l.url").alias("url"),
                         F.col("_l.body").alias("html_contents"), F.col("_l.fetched_at").alias("last_downloaded"))


def latest_searches(fetches: DataFrame) -> DataFrame:
    """(county, parcel_id, url, last_downloaded) from each parcel's latest search attempt."""
    pages = fetches.filter(F.col("doc_kind") == SEARCH_HTML)
    picked = pages.groupBy("county", "parcel_id").agg(
        latest_by_time(F.struct(first_listing_url(F.col("body")).alias("url"), "fetched_at")).alias("_l"))
    return picked.select("county", "parcel_id", F.col("_l.url").alias("url"),
                         F.col("_l.fetched_at").alias("last_downloaded"))


def build_address_info(addresses: DataFrame, fetches: DataFrame) -> DataFrame:
    """Current situs per parcel with the listing URL its latest search found.

    `addresses` is the address table (upper-cased situs per parcel). A search
    miss leaves url NULL but stamps the time; never-searched rows have both NULL.
    """
    searches = latest_searches(fetches)
    joined = addresses.join(searches, ["county", "parcel_id"], "left")
    return joined.select(
        "county", "parcel_id", "use_type",
        F.col("address_city").alias("city"), F.col("address_street_name").alias("street_name"),
        F.col("address_street_num").alias("street_number"), F.col("address_unit_num").alias("unit_number"),
        F.col("address_zip").alias("zipcode"), F.col("address_zip_extension").alias("zipcode_extension"),
        "url", "last_downloaded")


def listing_rents(pages: DataFrame, values: DataFrame) -> DataFrame:
    """Units, bedrooms and rent of each listing page beside the building's assessed value and gross yield."""
    def total(numbers: F.Column) -> F.Column:
        return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, n: a + F.coalesce(n, F.lit(0)))

    page = F.coalesce("html_contents", F.lit(""))
    rents = pages.select("county", "parcel_id", F.size(unit_numbers(page, 1)).cast("long").alias("units"),
                         total(unit_numbers(page, 1)).alias("bedrooms"), total(unit_numbers(page, 2)).alias("monthly_rent"))
    assessed = values.select("county", "parcel_id",
                             (F.col("taxes_land_value") + F.col("taxes_improvement_value")).alias("assessed_value"))
    gross = F.when(F.col("units") > 0, F.try_divide(12 * F.col("monthly_rent"), F.col("assessed_value")))
    return rents.join(assessed, ["county", "parcel_id"], "left").withColumn("gross_yield", gross.cast("double"))
