"""Owner and parcel tables: portfolios, counts, registries and current-row views.

Owner keys are skewed (one public owner can hold a tenth of all rows), so the
owner aggregates here are all partially aggregated before their shuffle:
distinct counts are planned as two aggregation stages, and top-k runs per
salted sub-group before the final per-county pick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.operators.broadcast import bounded_broadcast
from parcelflow.operators.history import newest_snapshots
from parcelflow.operators.rolls import DOCUMENT_COLUMNS, KEY, SITUS_COLUMNS, VALUE_COLUMNS

# Portfolio grouping columns and their names in the owner table.
PORTFOLIO_COLUMNS = {
    "county": "county",
    "source_info_date": "source_info_date",
    "owner_name": "owner_name",
    "ma_street_address": "street_address",
    "ma_city": "city",
    "ma_state": "state",
    "ma_unit_number": "unit_number",
    "ma_zip_code": "zipcode",
    "ma_zip_code_extension": "zipcode_extension",
    "ma_care_of": "care_of",
    "ma_attn_name": "attn_name",
}
OWNER_RECORD_COLUMNS = ["owner_name", "ma_care_of", "ma_attn_name", "ma_street_address", "ma_unit_number",
                        "ma_city", "ma_state", "ma_zip_code", "ma_zip_code_extension"]
# Owner-record columns kept as loaded rather than upper-cased.
OWNER_RECORD_KEEP_CASE = {"ma_city", "ma_state"}
# Sub-groups per county for the first round of top-k.
TOP_K_SALT = 512


def owner_portfolios(roll: DataFrame) -> DataFrame:
    """Parcels grouped by snapshot, owner and full mailing address.

    Parcel ids are first made distinct per group in a partially aggregated
    stage, so repeated rows never reach the collecting stage twice.
    """
    keys = list(PORTFOLIO_COLUMNS)
    members = roll.filter(F.col("owner_name").isNotNull()).select(*keys, "parcel_id").distinct()
    grouped = members.groupBy(*keys).agg(F.sort_array(F.collect_list("parcel_id")).alias("owned_properties"))
    return grouped.select(*[F.col(k).alias(v) for k, v in PORTFOLIO_COLUMNS.items()], "owned_properties")


def owner_holdings(roll: DataFrame) -> DataFrame:
    """Each unbroken period in which an owner held a parcel, and who came next.

    One row per period, so an owner of very many parcels spreads over many
    rows and tasks. Snapshots without the parcel or without an owner do not end
    a period.
    """
    parcel = Window.partitionBy("parcel_id", "county")
    w = parcel.orderBy("source_info_date")
    rows = roll.select(*KEY, "source_info_date", "owner_name").withColumn(
        "_seen", F.max("source_info_date").over(parcel)).filter(F.col("owner_name").isNotNull())
    starts = F.when(F.lag("owner_name").over(w) != F.col("owner_name"), 1).otherwise(0)
    runs = rows.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(w))
    held = runs.groupBy("parcel_id", "county", "_run", "owner_name", "_seen").agg(
        F.min("source_info_date").alias("first_snapshot"), F.max("source_info_date").alias("last_snapshot"),
        F.count(F.lit(1)).alias("snapshots")).withColumn("next_owner", F.lead("owner_name").over(parcel.orderBy("_run")))
    newest = bounded_broadcast(newest_snapshots(roll).withColumnRenamed("source_info_date", "_newest"))
    return held.join(newest, "county").select(
        *KEY, "owner_name", "first_snapshot", "last_snapshot", "snapshots", "next_owner",
        (F.col("next_owner").isNull() & (F.col("_seen") == F.col("_newest"))).alias("is_current"))


def distinct_owner_counts(roll: DataFrame) -> DataFrame:
    """Distinct owners and mailing streets each parcel has had, per use type."""
    return roll.groupBy("county", "parcel_id", "use_type").agg(
        F.count_distinct("owner_name").alias("distinct_owners"),
        F.count_distinct("ma_street_address").alias("distinct_owner_address"))


def at_newest_snapshot(roll: DataFrame) -> DataFrame:
    """Rows of each county's newest snapshot (greatest label as text)."""
    newest = bounded_broadcast(newest_snapshots(roll))
    return roll.join(newest, ["county", "source_info_date"], "left_semi")


def owner_parcel_counts(roll: DataFrame) -> DataFrame:
    """Current parcels per owner, mailing street and city-state text."""
    cur = at_newest_snapshot(roll).filter(F.col("owner_name").isNotNull())
    city_state = F.concat_ws(" ", "ma_city", "ma_state")
    city_state = F.when(F.col("ma_city").isNotNull() | F.col("ma_state").isNotNull(), city_state)
    return (cur.select("owner_name", "ma_street_address", city_state.alias("ma_city_state"), "county", "parcel_id")
            .groupBy("owner_name", "ma_street_address", "ma_city_state")
            .agg(F.count_distinct("county", "parcel_id").alias("parcel_count")))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, salt_col: str,
                    rank_name: str = "rank", salt: int = TOP_K_SALT) -> DataFrame:
    """The first `k` rows of each group under `order`, numbered 1..k.

    Round one ranks within (group, hash(salt_col) mod `salt`) so a huge group is
    spread over many tasks; only `k` rows per sub-group survive to the final
    per-group ranking, which therefore sees at most `k * salt` rows per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_col), F.lit(salt)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn(rank_name, F.row_number().over(w2)).filter(F.col(rank_name) <= k)


def top_owners_by_parcels(roll: DataFrame, k: int = 10) -> DataFrame:
    """The `k` owners with most parcels in each county's newest snapshot."""
    counts = (at_newest_snapshot(roll).filter(F.col("owner_name").isNotNull())
              .groupBy("county", "owner_name").agg(F.count_distinct("parcel_id").alias("parcel_count")))
    top = top_k_per_group(counts, ["county"], [F.desc("parcel_count"), F.asc("owner_name")], k, "owner_name")
    return top.select("county", F.col("rank").cast("int").alias("rank"), "owner_name", "parcel_count")


def latest_rows(roll: DataFrame, columns: list[str]) -> DataFrame:
    """Each parcel's row with the greatest snapshot label, restricted to `columns`."""
    picked = roll.groupBy(*KEY).agg(F.max_by(F.struct(*columns), "source_info_date").alias("_r"))
    return picked.select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in columns])


def parcel_registry(roll: DataFrame) -> DataFrame:
    return roll.select("parcel_id", "county").distinct()


def address_table(roll: DataFrame) -> DataFrame:
    """Current use type and upper-cased situs address per parcel."""
    cur = latest_rows(roll, ["use_type", *SITUS_COLUMNS])
    return cur.select(*KEY, "use_type", *[F.upper(c).alias(c) for c in SITUS_COLUMNS])


def owner_table(roll: DataFrame) -> DataFrame:
    """Distinct owner and mailing records per county; names and streets upper-cased."""
    cols = [F.col(c) if c in OWNER_RECORD_KEEP_CASE else F.upper(c).alias(c) for c in OWNER_RECORD_COLUMNS]
    return roll.filter(F.col("owner_name").isNotNull()).select("county", *cols).distinct()


def value_table(roll: DataFrame) -> DataFrame:
    """Current assessed values and last recorded document per parcel."""
    return latest_rows(roll, [*VALUE_COLUMNS, *DOCUMENT_COLUMNS])


def current_use_types(roll: DataFrame) -> DataFrame:
    """(county, parcel_id, use_type) from each parcel's newest row."""
    return latest_rows(roll, ["use_type"])


def owner_address_edges(roll: DataFrame) -> DataFrame:
    """Distinct (owner_name, address) pairs, the address being street, city and state."""
    rows = roll.filter(F.col("owner_name").isNotNull() & F.col("ma_street_address").isNotNull())
    return rows.select("owner_name", F.struct("ma_street_address", "ma_city", "ma_state").alias("address")).distinct()


def owner_address_clusters(roll: DataFrame, checkpoint) -> DataFrame:
    """Connected components of owners linked by a shared mailing address.

    Minimum-label propagation over the owner-address bipartite graph: each
    round gives every address the smallest label among its owners and every
    owner the smallest label among its addresses, then lets each owner take
    its label's own label (pointer jumping), so long chains settle in a
    logarithmic number of rounds. Both steps are ordinary
    partially aggregated group-bys, so a hot address or owner is combined
    map-side. Rounds stop when no label changes; the loop is over rounds, never
    over rows, and runs until labels settle (they only decrease, so it ends).
    `checkpoint(df)` materialises each round (a reliable checkpoint in the
    shared folder) so lineage stays short.
    """
    edges = checkpoint(owner_address_edges(roll))
    owners = roll.filter(F.col("owner_name").isNotNull()).select("owner_name").distinct()
    labels = checkpoint(owners.select("owner_name", F.col("owner_name").alias("label")))
    while True:
        addr_label = (edges.join(labels, "owner_name")
                      .groupBy("address").agg(F.min("label").alias("addr_label")))
        owner_best = (edges.join(addr_label, "address")
                      .groupBy("owner_name").agg(F.min("addr_label").alias("best")))
        hop = labels.join(owner_best, "owner_name", "left").select(
            "owner_name", "label", F.least("label", F.coalesce("best", "label")).alias("_next"))
        # Pointer jumping: an owner also takes the label of its label, which
        # halves label chains each round instead of moving one hop.
        jumped = hop.alias("a").join(hop.select(F.col("owner_name").alias("_via"), F.col("_next").alias("_far")),
                                     F.col("a._next") == F.col("_via"), "left")
        new = jumped.select("owner_name", F.least("_next", F.coalesce("_far", "_next")).alias("_new"), "label")
        new = checkpoint(new.select("owner_name", F.col("_new").alias("label"),
                                    (F.col("_new") < F.col("label")).alias("_moved")))
        moved = new.filter(F.col("_moved")).limit(1).count()
        labels = new.drop("_moved")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("owner_name", F.col("label").alias("cluster_id"), "cluster_size")


def owner_portfolio_changes(roll: DataFrame, calendar: DataFrame) -> DataFrame:
    """Parcels each owner gained and lost between consecutive snapshots of a county.

    An owner gained a parcel at d when it owns the parcel at d but did not at
    the calendar date before d; lost is the reverse. Both sides are keyed by
    (county, owner, parcel, date), so a very large owner spreads over many
    tasks; the per-owner counts are partially aggregated. `calendar` is
    `history.snapshot_calendar` (one row per county snapshot, broadcast).
    """
    held = roll.filter(F.col("owner_name").isNotNull()).select(
        "county", "owner_name", "parcel_id", "source_info_date").distinct()
    cal = bounded_broadcast(calendar.select("county", "source_info_date", "next_date"))
    moved_on = (held.join(cal, ["county", "source_info_date"])
                .filter(F.col("next_date").isNotNull())
                .select("county", "owner_name", "parcel_id", F.col("next_date").alias("source_info_date")))
    keys = ["county", "owner_name", "parcel_id", "source_info_date"]
    first = bounded_broadcast(calendar.groupBy("county").agg(F.min("source_info_date").alias("source_info_date")))
    gained = (held.join(moved_on, keys, "left_anti").join(first, ["county", "source_info_date"], "left_anti")
              .withColumn("_gained", F.lit(1)).withColumn("_lost", F.lit(0)))
    lost = moved_on.join(held, keys, "left_anti").withColumn("_gained", F.lit(0)).withColumn("_lost", F.lit(1))
    changes = gained.unionByName(lost)
    out = changes.groupBy("county", "source_info_date", "owner_name").agg(
        F.sum("_gained").cast("long").alias("parcels_gained"), F.sum("_lost").cast("long").alias("parcels_lost"))
    prev = calendar.select("county", F.col("next_date").alias("source_info_date"),
                           F.col("source_info_date").alias("prev_source_info_date"))
    return out.join(bounded_broadcast(prev), ["county", "source_info_date"]).select(
        "county", "source_info_date", "prev_source_info_date", "owner_name", "parcels_gained", "parcels_lost")


def cluster_delinquency(roll: DataFrame, clusters: DataFrame, flags: DataFrame) -> DataFrame:
    """Delinquency per cluster of related owners over each county's newest snapshot.

    `clusters` is (owner_name, cluster_id, cluster_size) from
    `owner_address_clusters`; `flags` has one row per parcel with bills and the
    interesting flag. Both joins are keyed (owner, then parcel) and the
    per-cluster sums are partially aggregated, so a huge cluster is combined
    map-side.
    """
    cur = at_newest_snapshot(roll).filter(F.col("owner_name").isNotNull()).select(*KEY, "owner_name")
    owned = cur.join(clusters.select("owner_name", "cluster_id"), "owner_name").join(flags, KEY, "left")
    positive = F.col("delinquent_tax_bill") > 0
    agg = owned.groupBy("county", "cluster_id").agg(
        F.count_distinct("owner_name").alias("owners"),
        F.count_distinct("parcel_id").alias("parcel_count"),
        F.count_distinct(F.when(positive, F.col("parcel_id"))).alias("delinquent_parcels"),
        F.count_distinct(F.when(F.col("interesting_property"), F.col("parcel_id"))).alias("interesting_parcels"),
        F.coalesce(F.sum(F.when(positive, F.col("delinquent_tax_bill"))), F.lit(0)).cast("decimal(18,2)")
        .alias("delinquent_total"))
    return agg.filter(F.col("delinquent_parcels") >= 1)


CONTACT_COLUMNS = ["owner_name_last", "ma_street_address_last", "ma_unit_number_last", "ma_city_last", "ma_state_last",
                   "ma_zip_code_last"]


def owner_contact_list(features: DataFrame) -> DataFrame:
    """One row per owner and mailing address with all their parcels that show a lead signal.

    `features` holds the current row of each parcel: the latest owner and mailing
    values, the bills, and the booleans `moved`, `left_home` and `delinquent`.
    """
    signals = ["moved", "left_home", "delinquent"]
    leads = features.filter(F.col("moved") | F.col("left_home") | F.col("delinquent")).filter(
        F.col("owner_name_last").isNotNull() & F.col("ma_street_address_last").isNotNull())
    owed = F.sum(F.when(F.col("delinquent_tax_bill") > 0, F.col("delinquent_tax_bill")))
    return leads.groupBy(*CONTACT_COLUMNS).agg(
        F.sort_array(F.collect_list(F.concat_ws(":", *KEY))).alias("parcels"), *[F.count_if(s).alias(s) for s in signals],
        F.coalesce(owed, F.lit(0)).cast("decimal(18,2)").alias("delinquent_total"))
