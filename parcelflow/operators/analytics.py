"""Roll-wide reports: snapshot calendars, churn, turnover, value changes and shares.

All are grouped aggregates with partial (map-side) aggregation, or windows
partitioned by parcel, whose partitions hold at most one row per snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.operators import history as H
from parcelflow.operators.broadcast import bounded_broadcast
from parcelflow.operators.owners import at_newest_snapshot
from parcelflow.operators.rolls import KEY

# Relative error of the approximate distinct count: well inside a 5% tolerance.
DISTINCT_RSD = 0.01
# Accuracy of approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def snapshot_counts(roll: DataFrame) -> DataFrame:
    """Rows per county and snapshot; also the snapshot calendar."""
    return roll.groupBy("county", "source_info_date").agg(F.count(F.lit(1)).alias("rows"))


def parcel_churn(roll: DataFrame) -> DataFrame:
    """Parcels added, removed and kept between consecutive snapshots of each county.

    A parcel is kept at d when its previous row is at the calendar date just
    before d, found with a per-parcel lag (bounded partitions); added and
    removed follow from the snapshot counts.
    """
    cal = H.snapshot_calendar(roll)
    prev_cal = cal.select("county", F.col("next_date").alias("source_info_date"),
                          F.col("source_info_date").alias("prev_source_info_date")).filter(
        F.col("source_info_date").isNotNull())
    w = Window.partitionBy(*KEY).orderBy("source_info_date")
    rows = roll.select(*KEY, "source_info_date").withColumn("_prev_row", F.lag("source_info_date").over(w))
    rows = rows.join(bounded_broadcast(prev_cal), ["county", "source_info_date"], "inner")
    kept = rows.groupBy("county", "source_info_date", "prev_source_info_date").agg(
        F.count(F.lit(1)).alias("n_at"),
        F.count(F.when(F.col("_prev_row") == F.col("prev_source_info_date"), 1)).alias("kept"))
    counts = snapshot_counts(roll).select("county", F.col("source_info_date").alias("prev_source_info_date"),
                                          F.col("rows").alias("n_prev"))
    return (kept.join(counts, ["county", "prev_source_info_date"], "inner")
            .select("county", "source_info_date", "prev_source_info_date",
                    (F.col("n_at") - F.col("kept")).alias("added"),
                    (F.col("n_prev") - F.col("kept")).alias("removed"),
                    "kept"))


def ownership_turnover(roll: DataFrame) -> DataFrame:
    """Per county snapshot: parcels, owner changes, new documents and owner move-outs."""
    cols = ["owner_name", "last_doc_date", "address_street_num", "address_street_name", "ma_street_address",
            H.OCCUPIED]
    frame = H.features_frame(roll, cols)
    lists = {c: F.col(f"{c}_list") for c in cols}
    return frame.groupBy("county", "source_info_date").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.count(F.when(H.changed(lists["owner_name"]), 1)).alias("owner_changes"),
        F.count(F.when(H.changed(lists["last_doc_date"]), 1)).alias("doc_changes"),
        F.count(F.when(H.owner_move_out(lists), 1)).alias("move_outs"))


def assessed_value_change(roll: DataFrame) -> DataFrame:
    """Land plus improvement value against the parcel's previous row."""
    value = F.col("taxes_land_value") + F.col("taxes_improvement_value")
    w = Window.partitionBy(*KEY).orderBy("source_info_date")
    rows = roll.select(*KEY, "source_info_date", value.alias("assessed_value"))
    paired = (rows.withColumn("prev_source_info_date", F.lag("source_info_date").over(w))
              .withColumn("prev_assessed_value", F.lag("assessed_value").over(w))
              .filter(F.col("prev_source_info_date").isNotNull()))
    return paired.select(*KEY, "source_info_date", "prev_source_info_date", "assessed_value",
                         "prev_assessed_value",
                         (F.col("assessed_value") - F.col("prev_assessed_value")).alias("change"))


def absentee_owner_share(roll: DataFrame) -> DataFrame:
    """Share of rows whose owner does not live at the parcel, per county, snapshot and city."""
    agg = roll.groupBy("county", "source_info_date", "address_city").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.count(F.when(~H.owner_occupancy(), 1)).alias("absentee"))
    return agg.withColumn("absentee_share", F.col("absentee") / F.col("parcels"))


def approx_distinct_owners(roll: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct owners per county snapshot."""
    return roll.groupBy("county", "source_info_date").agg(
        F.approx_count_distinct("owner_name", rsd).alias("owners"))


def value_quantiles_by_use_type(roll: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of land plus improvement value.

    Over each county's newest snapshot, per use type. Quantile sketches merge
    map-side, so a dominant use type does not gather its values in one task.
    """
    value = F.col("taxes_land_value") + F.col("taxes_improvement_value")
    cur = at_newest_snapshot(roll).select("county", "use_type", value.alias("value")).filter(
        F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    agg = cur.groupBy("county", "use_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("county", "use_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def signal_lift(features: DataFrame, signals: list[str]) -> DataFrame:
    """How much likelier a sale was after each signal, per county snapshot with known sales.

    `features` has one row per parcel snapshot with the boolean signals and
    `future_sale`. All signals are counted in one pass; the counts, one row per
    county snapshot, are then turned into a row per signal, flagged or not.
    """
    sold = F.col("future_sale")
    both = [F.count(F.when(F.col(s) & c, True)).alias(f"{s}_{n}") for s in signals
            for n, c in (("flagged", F.lit(True)), ("sold", sold))]
    counts = features.filter(sold.isNotNull()).groupBy("county", "source_info_date").agg(
        F.count(F.lit(1)).alias("parcels"), F.count(F.when(sold, True)).alias("sold"), *both)
    per_signal = F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(f"{s}_flagged").alias("flagged"),
                                              F.col(f"{s}_sold").alias("flagged_sold")) for s in signals]))
    rate = F.try_divide("flagged_sold", "flagged")
    return (counts.select("county", "source_info_date", per_signal.alias("s"), "parcels", "sold")
            .select("county", "source_info_date", "s.signal", "parcels", "sold", "s.flagged", "s.flagged_sold")
            .select("*", rate.alias("sale_rate"), F.try_divide(rate, F.try_divide("sold", "parcels")).alias("lift")))
