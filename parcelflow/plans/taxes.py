"""Tax jobs: queue, stored documents, bill amounts, flags and delinquency reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.documents import CURRENT_BILL_MARKERS, DELINQUENT_BILL_MARKERS, html_amount, json_amount
from parcelflow.functions.documents import CURRENT_BILL_PATH, DELINQUENT_BILL_PATH
from parcelflow.operators import history as H
from parcelflow.operators.export import export_csv, read_exported_csv, stringify_arrays
from parcelflow.operators import taxes as T
from parcelflow.operators.fetch_log import TAX_BILL_HTML, dedupe_fetch_log
from parcelflow.plans.inputs import roll_calendar, roll_info, web_fetches
from parcelflow.plans.tables import job_store, upserted
from parcelflow.session import reliable_checkpoint, work_dir
from parcelflow.sources.store import TableStore

# Usual report parameters: the first Alameda snapshot with bills, and Sacramento's history.
REPORT_DATE = "2023-08-01"
HISTORY_COUNTY = "SACRAMENTO"


def tax_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.build_tax_info(roll_info(spark, tables_dir), web_fetches(spark, tables_dir))


def tax_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.extract_tax_status(T.tax_documents(web_fetches(spark, tables_dir)))


def seed_tax_queue(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Queue every parcel for its tax bill; documents that the stored queue holds already stay."""
    store = store or job_store(spark, tables_dir, "tax_queue")
    roll = roll_info(spark, tables_dir)
    queue = T.reseed_tax_queue(store.read("tax_info"), roll) if store.has("tax_info") else T.seed_tax_queue(roll)
    return upserted(store, "tax_info", queue)


def merge_delinquency_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.merge_delinquency_detail(web_fetches(spark, tables_dir)).select("county", "parcel_id", "document")


def build_tax_info(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store each queued parcel's latest tax document."""
    return upserted(store or job_store(spark, tables_dir, "tax_info"), "tax_info", tax_info(spark, tables_dir))


def html_bill_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = dedupe_fetch_log(web_fetches(spark, tables_dir).filter(
        (F.col("doc_kind") == TAX_BILL_HTML) & F.col("body").isNotNull()))
    return pages.select("fetch_id", html_amount(F.col("body"), CURRENT_BILL_MARKERS).alias("current_tax_bill"),
                        html_amount(F.col("body"), DELINQUENT_BILL_MARKERS).alias("delinquent_tax_bill"))


def json_bill_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = T.merge_delinquency_detail(web_fetches(spark, tables_dir))
    return docs.select("county", "parcel_id",
                       json_amount(F.col("document"), CURRENT_BILL_PATH).alias("current_tax_bill"),
                       json_amount(F.col("document"), DELINQUENT_BILL_PATH).alias("delinquent_tax_bill"))


def extract_tax_status(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store each downloaded parcel's current and delinquent bills."""
    store = store or job_store(spark, tables_dir, "tax_info_status")
    return upserted(store, "tax_info_status", tax_status(spark, tables_dir))


def flag_interesting(spark: SparkSession, tables_dir: str, threshold=T.INTERESTING_THRESHOLD) -> DataFrame:
    return T.flag_interesting(tax_status(spark, tables_dir), threshold)


def attach_tax_status(spark: SparkSession, tables_dir: str, dates: dict[str, str] | None = None) -> DataFrame:
    """Bills and flag on each county's newest history rows, or on those of the date that `dates` names for it;
    other history rows carry NULLs."""
    roll = roll_info(spark, tables_dir)
    flags = T.tax_flags(tax_status(spark, tables_dir))
    frame = H.history_spine(roll, [])
    return H.attach_tax_status(frame.select("county", "parcel_id", "source_info_date", "is_newest"), flags, dates).select(
        "county", "parcel_id", "source_info_date", *H.TAX_COLUMNS)


def build_parcel_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full parcel feature table with tax status on the newest snapshots."""
    roll = roll_info(spark, tables_dir)
    flags = T.tax_flags(tax_status(spark, tables_dir))
    return H.parcel_features(roll, flags, calendar=roll_calendar(spark, tables_dir))


def delinquency_report(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE) -> DataFrame:
    roll = roll_info(spark, tables_dir)
    status = tax_status(spark, tables_dir)
    return T.delinquency_report(status, roll, date)


def rank_by_bill_ratio(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE) -> DataFrame:
    return T.rank_by_bill_ratio(delinquency_report(spark, tables_dir, date), reliable_checkpoint)


def county_delinquency_history(spark: SparkSession, tables_dir: str, county: str = HISTORY_COUNTY) -> DataFrame:
    roll = roll_info(spark, tables_dir)
    status = tax_status(spark, tables_dir)
    return T.county_delinquency_history(status, roll, county)


def portfolio_delinquency(spark: SparkSession, tables_dir: str) -> DataFrame:
    roll = roll_info(spark, tables_dir)
    flags = T.tax_flags(tax_status(spark, tables_dir))
    return T.portfolio_delinquency(roll, flags)


def delinquency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    roll = roll_info(spark, tables_dir)
    flags = T.tax_flags(tax_status(spark, tables_dir))
    return T.delinquency_summary(roll, flags)


def leads_with_tax_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moved-owner leads at every county's newest snapshot, with bills and the delinquency flag."""
    roll = roll_info(spark, tables_dir)
    flags = T.tax_flags(tax_status(spark, tables_dir))
    features = H.parcel_features(roll, columns=H.LEAD_COLUMNS, keep=["is_newest"],
                                 calendar=roll_calendar(spark, tables_dir)).drop(*H.TAX_COLUMNS)
    leads = H.attach_tax_status(features.filter(F.col("is_newest") & H.lead_condition()), flags)
    return leads.select("county", "parcel_id", "owner_name_last", "ma_street_address_last", "ma_city_last",
                        "ma_state_last", "current_tax_bill", "delinquent_tax_bill",
                        F.coalesce("interesting_property", F.lit(False)).alias("interesting_property"))


def pending_tax_batch(spark: SparkSession, tables_dir: str, n: int = 100, county: str | None = None) -> DataFrame:
    return T.pending_tax_batch(tax_info(spark, tables_dir), n, county)


def tax_requests(spark: SparkSession, tables_dir: str, endpoints=T.TAX_ENDPOINTS) -> DataFrame:
    return T.tax_requests(tax_info(spark, tables_dir), endpoints)


def export_parcel_features(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export the parcel feature table as headerless CSV (arrays as JSON text) and read it back."""
    target = path or os.path.join(work_dir(spark, "export"), "roll_info_agg_csv")
    features = build_parcel_features(spark, tables_dir)
    export_csv(features, target)
    return read_exported_csv(spark, target, stringify_arrays(features).schema)


def tax_arrears_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrears that appear, grow, shrink or clear between a parcel's successive tax documents."""
    return T.tax_arrears_changes(web_fetches(spark, tables_dir))
