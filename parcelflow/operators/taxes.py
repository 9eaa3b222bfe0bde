"""Tax queue, stored tax documents, bill amounts and delinquency reports.

The queue (`tax_info`) has one row per parcel; each county's stored document
is its latest successful download: the bill page for Alameda, the summary with
its delinquency detail nested in it for Sacramento. Amounts are parsed with
native expressions, so the whole chain from the download log to the reports
is one plan of scans, group-bys and joins keyed by (county, parcel_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.documents import (
    BILL_TYPE, CURRENT_BILL_MARKERS, CURRENT_BILL_PATH, DELINQUENT_BILL_MARKERS, DELINQUENT_BILL_PATH,
    failed_attempt, html_amount, is_json_object_text, json_amount, merge_detail, takes_detail,
)
from parcelflow.operators.broadcast import bounded_broadcast
from parcelflow.operators.fetch_log import (
    TAX_BILL_HTML, TAX_DETAIL_JSON, TAX_DOCUMENT_KIND, TAX_SUMMARY_JSON, dedupe_fetch_log, latest_successful,
)
from parcelflow.operators.owners import at_newest_snapshot, current_use_types
from parcelflow.operators.rolls import KEY
from parcelflow.operators.upsert import upsert_columns

ALAMEDA = "ALAMEDA"
SACRAMENTO = "SACRAMENTO"
# Delinquent bills strictly above this amount mark a parcel as interesting.
INTERESTING_THRESHOLD = 10000
TAX_INFO_COLUMNS = ["county", "parcel_id", "html_contents", "last_downloaded", "use_type"]
STATUS_COLUMNS = ["county", "parcel_id", "current_tax_bill", "delinquent_tax_bill"]


def seed_tax_queue(roll: DataFrame) -> DataFrame:
    """Every parcel with its current use type, not yet downloaded."""
    return current_use_types(roll).select(
        *KEY, "use_type", F.lit(None).cast("string").alias("html_contents"),
        F.lit(None).cast("timestamp").alias("last_downloaded"))


def reseed_tax_queue(queue: DataFrame, roll: DataFrame) -> DataFrame:
    """Add new parcels to an existing queue and refresh use types, keeping stored documents.

    Only the key and use_type are patched, so html_contents and
    last_downloaded of queued parcels survive; new parcels arrive pending.
    """
    return upsert_columns(queue.select(*TAX_INFO_COLUMNS), current_use_types(roll), KEY).select(*TAX_INFO_COLUMNS)


def merge_delinquency_detail(fetches: DataFrame) -> DataFrame:
    """Latest successful Sacramento summary per parcel, with its latest detail nested when delinquent."""
    summary = latest_successful(fetches, TAX_SUMMARY_JSON, SACRAMENTO)
    detail = latest_successful(fetches, TAX_DETAIL_JSON, SACRAMENTO).select(
        *KEY, F.col("body").alias("_detail"))
    joined = summary.join(detail, KEY, "left")
    return joined.select(*KEY, merge_detail(F.col("body"), F.col("_detail")).alias("document"),
                         F.col("fetched_at").alias("last_downloaded"))


def tax_documents(fetches: DataFrame) -> DataFrame:
    """(county, parcel_id, html_contents, last_downloaded): each parcel's stored tax document."""
    alameda = latest_successful(fetches, TAX_BILL_HTML, ALAMEDA).select(
        *KEY, F.col("body").alias("html_contents"), F.col("fetched_at").alias("last_downloaded"))
    sacramento = merge_delinquency_detail(fetches).select(
        *KEY, F.col("document").alias("html_contents"), "last_downloaded")
    return alameda.unionByName(sacramento)


def build_tax_info(roll: DataFrame, fetches: DataFrame) -> DataFrame:
    """The tax queue: every queued or downloaded parcel, its stored document and use type.

    One full outer join on the key: queue rows without a success stay
    pending (NULL document and time); downloaded parcels missing from the roll
    keep a NULL use type.
    """
    queue = current_use_types(roll)
    docs = tax_documents(fetches)
    joined = queue.join(docs, KEY, "full_outer")
    return joined.select(*TAX_INFO_COLUMNS)


def bill_amounts(county: Column, document: Column) -> tuple[Column, Column]:
    """(current, delinquent) bills of a stored document by its county's format."""
    current = (F.when(county == ALAMEDA, html_amount(document, CURRENT_BILL_MARKERS))
               .when(county == SACRAMENTO, json_amount(document, CURRENT_BILL_PATH)))
    delinquent = (F.when(county == ALAMEDA, html_amount(document, DELINQUENT_BILL_MARKERS))
                  .when(county == SACRAMENTO, json_amount(document, DELINQUENT_BILL_PATH)))
    return current.cast(BILL_TYPE), delinquent.cast(BILL_TYPE)


AMOUNT_COLUMNS = ["current", "delinquent", "takes_detail", "readable"]


def document_amounts(attempts: DataFrame) -> DataFrame:
    """The amounts in each successful tax document, so that later steps need not carry pages.

    A delinquency detail is read as it will stand inside its summary: `readable`
    tells whether the two together are valid, `takes_detail` whether a summary
    asks for one.
    """
    is_detail = F.col("doc_kind") == TAX_DETAIL_JSON
    kinds = (F.col("county") == SACRAMENTO) & is_detail
    for county, kind in TAX_DOCUMENT_KIND.items():
        kinds = kinds | ((F.col("county") == county) & (F.col("doc_kind") == kind))
    nested = F.concat(F.lit('{"Summary":0,"Delinquent":'), F.col("body"), F.lit("}"))
    current, delinquent = bill_amounts(F.col("county"), F.col("body"))
    return attempts.filter(kinds & ~failed_attempt()).select(
        *KEY, "doc_kind", "fetched_at", "fetch_id", F.when(~is_detail, current).alias("current"),
        F.when(is_detail, json_amount(nested, DELINQUENT_BILL_PATH)).otherwise(delinquent).alias("delinquent"),
        ((F.col("doc_kind") == TAX_SUMMARY_JSON) & takes_detail(F.col("body"))).alias("takes_detail"),
        (~is_detail | is_json_object_text(nested)).alias("readable"))


def nested_bills(page: Column, detail: Column) -> tuple[Column, Column]:
    """(current, delinquent) bills of a summary or page with its detail, both given as amounts."""
    nested = page["takes_detail"] & detail.isNotNull()
    readable = ~nested | detail["readable"]
    return (F.when(readable, page["current"]),
            F.when(readable, F.when(nested, detail["delinquent"]).otherwise(page["delinquent"])))


def tax_arrears_changes(fetches: DataFrame) -> DataFrame:
    """How each parcel's delinquent bill changed from one tax document to the next.

    A summary's detail is the first one fetched after it and before the
    parcel's next summary. Only amounts are sorted, not pages, and a parcel's
    documents are never gathered into one row.
    """
    w = Window.partitionBy(*KEY).orderBy("fetched_at", "fetch_id")
    is_detail = F.col("doc_kind") == TAX_DETAIL_JSON
    rows = document_amounts(dedupe_fetch_log(fetches)).withColumn(
        "_round", F.count(F.when(~is_detail, True)).over(w))
    within = (Window.partitionBy(*KEY, "_round").orderBy("fetched_at", "fetch_id")
              .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = F.first(F.when(is_detail, F.struct(*AMOUNT_COLUMNS)), ignorenulls=True).over(within)
    current, delinquent = nested_bills(F.struct(*AMOUNT_COLUMNS), F.col("_detail"))
    bills = (rows.withColumn("_detail", found).filter(~is_detail)
             .select("fetch_id", *KEY, "fetched_at", current.alias("current_tax_bill"),
                     delinquent.alias("delinquent_tax_bill"))
             .filter(F.col("current_tax_bill").isNotNull() | F.col("delinquent_tax_bill").isNotNull()))
    before = F.col("prev_delinquent_tax_bill")
    owed, owes = F.coalesce(before > 0, F.lit(False)), F.coalesce(F.col("delinquent_tax_bill") > 0, F.lit(False))
    change = (F.when(F.col("_first"), None).when(owes & ~owed, "new").when(owed & ~owes, "cleared")
              .when(owes & (F.col("delinquent_tax_bill") > before), "raised")
              .when(owes & (F.col("delinquent_tax_bill") < before), "lowered").otherwise("same"))
    return (bills.withColumn("prev_delinquent_tax_bill", F.lag("delinquent_tax_bill").over(w))
            .withColumn("_first", F.lag("fetch_id").over(w).isNull())
            .withColumn("change", change).drop("_first"))


def extract_tax_status(tax_info: DataFrame) -> DataFrame:
    """Current and delinquent bills of every downloaded parcel."""
    done = tax_info.filter(F.col("last_downloaded").isNotNull())
    current, delinquent = bill_amounts(F.col("county"), F.col("html_contents"))
    return done.select(*KEY, current.alias("current_tax_bill"), delinquent.alias("delinquent_tax_bill"))


def interesting(threshold: int | float = INTERESTING_THRESHOLD) -> Column:
    """Delinquent bill strictly above the threshold; NULL gives false."""
    return F.coalesce(F.col("delinquent_tax_bill") > F.lit(threshold), F.lit(False))


def flag_interesting(status: DataFrame, threshold: int | float = INTERESTING_THRESHOLD) -> DataFrame:
    return status.select(*KEY, "delinquent_tax_bill", interesting(threshold).alias("interesting_property"))


def tax_flags(status: DataFrame, threshold: int | float = INTERESTING_THRESHOLD) -> DataFrame:
    """Bills plus the interesting flag, one row per parcel."""
    return status.select(*STATUS_COLUMNS, interesting(threshold).alias("interesting_property"))


REPORT_ROLL_COLUMNS = ["use_type", "address_street_num", "address_street_name", "address_unit_num", "address_city",
                       "address_zip", "owner_name", "ma_street_address", "ma_unit_number", "ma_city", "ma_state",
                       "ma_zip_code"]


def _billed(status: DataFrame, county: str | None = None) -> DataFrame:
    s = status.filter(F.col("current_tax_bill").isNotNull() & F.col("delinquent_tax_bill").isNotNull())
    return s.filter(F.col("county") == county) if county is not None else s


def delinquency_report(status: DataFrame, roll: DataFrame, date: str) -> DataFrame:
    """Parcels with both bills joined to their roll row at one snapshot."""
    rows = roll.filter(F.col("source_info_date") == date).select(*KEY, *REPORT_ROLL_COLUMNS)
    return _billed(status).join(rows, KEY, "inner").select(*STATUS_COLUMNS, *REPORT_ROLL_COLUMNS)


def county_delinquency_history(status: DataFrame, roll: DataFrame, county: str) -> DataFrame:
    """Billed parcels of one county joined to every snapshot row of theirs."""
    rows = roll.filter(F.col("county") == county).select(*KEY, *REPORT_ROLL_COLUMNS, "source_info_date")
    return _billed(status, county).join(rows, KEY, "inner").select(
        *STATUS_COLUMNS, *REPORT_ROLL_COLUMNS, "source_info_date")


def global_positions(df: DataFrame, order: list[Column], checkpoint, name: str = "position") -> DataFrame:
    """Number rows 1..n in a total `order` without sending them through one task.

    The rows are range-partitioned and sorted on `order`, materialised once
    with `checkpoint` (so every later read sees the same partitions), numbered
    within each partition, and shifted by the row counts of earlier
    partitions. Only one count per partition reaches the driver-side plan,
    as a tiny broadcast table.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = checkpoint(ranged.withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = ranged.withColumn("_local", local)
    return (numbered.join(bounded_broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_offset", "_local"))


def bill_ratio() -> Column:
    """Current bill over delinquent bill; NULL when the delinquent bill is zero."""
    return F.try_divide(F.col("current_tax_bill").cast("double"), F.nullif(F.col("delinquent_tax_bill"),
                                                                          F.lit(0).cast(BILL_TYPE)).cast("double"))


def rank_by_bill_ratio(report: DataFrame, checkpoint) -> DataFrame:
    """The report ordered so the deepest arrears relative to the current bill come first."""
    with_ratio = report.withColumn("bill_ratio", bill_ratio())
    order = [F.col("bill_ratio").asc_nulls_last(), F.col("county").asc(), F.col("parcel_id").asc()]
    ranked = global_positions(with_ratio, order, checkpoint)
    return ranked.select(*report.columns, "bill_ratio", "position")


def _owner_delinquency_aggs() -> list[Column]:
    positive = F.col("delinquent_tax_bill") > 0
    return [
        F.count(F.when(positive, 1)).alias("delinquent_parcels"),
        F.count(F.when(F.col("interesting_property"), 1)).alias("interesting_parcels"),
        F.coalesce(F.sum(F.when(positive, F.col("delinquent_tax_bill"))), F.lit(0)).cast("decimal(18,2)")
        .alias("delinquent_total"),
    ]


def portfolio_delinquency(roll: DataFrame, flags: DataFrame) -> DataFrame:
    """Owners whose current parcels include delinquent ones, with counts and totals.

    The owner group-by is partially aggregated, so a very large owner is
    combined map-side before its shuffle.
    """
    cur = at_newest_snapshot(roll).filter(F.col("owner_name").isNotNull()).select(*KEY, "owner_name")
    parcels = cur.join(flags, KEY, "left")
    agg = parcels.groupBy("county", "owner_name").agg(
        F.count_distinct("parcel_id").alias("parcel_count"), *_owner_delinquency_aggs())
    return agg.filter(F.col("delinquent_parcels") >= 1)


def delinquency_summary(roll: DataFrame, flags: DataFrame) -> DataFrame:
    """Delinquency counts and totals per county and use type at the newest snapshot."""
    cur = at_newest_snapshot(roll).select(*KEY, "use_type")
    f = flags.withColumn("_has_status", F.lit(True))
    parcels = cur.join(f, KEY, "left")
    return parcels.groupBy("county", "use_type").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.count(F.col("_has_status")).alias("with_status"),
        *_owner_delinquency_aggs())


def pending(tax_info: DataFrame, county: str | None = None) -> DataFrame:
    q = tax_info.filter(F.col("last_downloaded").isNull())
    return q.filter(F.col("county") == county) if county is not None else q


def pending_tax_batch(tax_info: DataFrame, n: int = 100, county: str | None = None) -> DataFrame:
    """The next `n` pending queue rows by county and parcel id.

    Planned as a distributed top-n: each partition keeps its first `n`, and
    only those meet in the final merge.
    """
    return (pending(tax_info, county).orderBy("county", "parcel_id").limit(n)
            .select("county", "parcel_id", "use_type"))


# Each county's tax-bill endpoint: a form post for Alameda, a parcel-id URL for Sacramento.
TAX_ENDPOINTS = {
    "ALAMEDA": "https://taxbills.alder-county.example/bill",
    "SACRAMENTO": "https://eproptax.rivermont-county.example/api/summary/",
}
# Counties whose endpoint takes a form body rather than the parcel id in the URL.
FORM_COUNTIES = {"ALAMEDA"}


def tax_requests(queue: DataFrame, endpoints: dict[str, str] = TAX_ENDPOINTS) -> DataFrame:
    """Each pending parcel's request to its county's endpoint; counties without one are skipped.

    The endpoint table is a small literal mapping, so it becomes a CASE
    expression instead of a join.
    """
    rows = pending(queue).filter(F.col("county").isin(list(endpoints)))
    base = None
    for county, url in endpoints.items():
        base = (F.when(F.col("county") == county, F.lit(url)) if base is None
                else base.when(F.col("county") == county, F.lit(url)))
    is_form = F.col("county").isin(list(FORM_COUNTIES))
    form = F.concat(F.lit("displayApn="), F.url_encode("parcel_id"), F.lit("&searchBills=Search"))
    url = F.when(is_form, base).otherwise(F.concat(base, F.col("parcel_id")))
    return rows.select("county", "parcel_id", url.alias("url"), F.when(is_form, form).alias("form"))
