"""San Francisco lots: three extracts with different keys brought into one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.text import clean, parse_long
from parcelflow.operators.rolls import slice_mailing, snapshot_labels

LOT = ["parcel_id", "source_info_date"]
# Secured-roll value fields and their columns in the lot table.
SECURED_VALUES = {
    "rp1lndval": "taxes_land_value",
    "rp1impval": "taxes_improvement_value",
    "rp1fxtval": "fixtures_value",
    "rp1pptval": "personal_property_value",
}


def _dated(lines: DataFrame, manifest: DataFrame, parcel_id: Column) -> DataFrame:
    """Lines with their lot and snapshot; those lacking either are dropped."""
    labels = snapshot_labels(manifest).withColumnRenamed("file_name", "source_file")
    return (lines.join(labels, "source_file").withColumn("parcel_id", parcel_id)
            .filter(F.col("parcel_id").isNotNull() & F.col("source_info_date").isNotNull()))


def build_parcels(secured: DataFrame, owners: DataFrame, mailing: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per lot and snapshot found in any extract, or one per distinct secured record.

    Owner names are ordered by their sequence number, mailing blocks by text;
    both arrays are empty rather than NULL. A lot has few lines, so its arrays
    stay short.
    """
    values = _dated(secured, manifest, clean("rp1prclid")).select(
        *LOT, clean("situs").alias("situs"), clean("zone").alias("zone"),
        *[parse_long(src).alias(name) for src, name in SECURED_VALUES.items()]).distinct()
    # A missing sequence number sorts last.
    name = F.when(clean("owner_name").isNotNull(), F.struct(
        parse_long("sequence").isNull().alias("unnumbered"), parse_long("sequence").alias("sequence"),
        clean("owner_name").alias("name")))
    names = _dated(owners, manifest, clean("key")).groupBy(*LOT).agg(
        F.transform(F.array_sort(F.collect_set(name)), lambda n: n["name"]).alias("owner_names"))
    sliced = slice_mailing(mailing, keep=["source_file"])
    blocks = _dated(sliced, manifest, F.col("parcel_id")).groupBy(*LOT).agg(
        F.array_sort(F.collect_set("block")).alias("mailing_blocks"))
    lots = values.join(names, LOT, "full_outer").join(blocks, LOT, "full_outer")
    none = F.array().cast("array<string>")
    return lots.select(*LOT, "situs", "zone", *SECURED_VALUES.values(),
                       *[F.coalesce(c, none).alias(c) for c in ("owner_names", "mailing_blocks")])
