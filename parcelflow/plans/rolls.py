"""Roll loading jobs: county loads, the roll table, extracts and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.functions.text import clean
from parcelflow.operators import analytics as A
from parcelflow.operators import rolls as R
from parcelflow.operators import san_francisco as SF
from parcelflow.operators.export import conform
from parcelflow.operators.history import OCCUPIED
from parcelflow.plans.inputs import (
    SF_MAILING_LINES, SF_OWNER_LINES, SF_SECURED_LINES, alameda_lines, manifest, roll_info, roll_key_rows,
    sacramento_lines,
)
from parcelflow.plans.tables import TABLES, job_store, upserted
from parcelflow.sources.layouts import ALAMEDA_FIELDS, SACRAMENTO_FIELDS, SF_OWNER_FIELDS, SF_SECURED_FIELDS
from parcelflow.sources.raw_files import scan_manifest_files
from parcelflow.sources.store import TableSpec, TableStore
from parcelflow.sources.tables import read_table


def load_alameda_roll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.load_county(alameda_lines(spark, tables_dir), manifest(spark, tables_dir), R.ALAMEDA)


def load_sacramento_roll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.load_county(sacramento_lines(spark, tables_dir), manifest(spark, tables_dir), R.SACRAMENTO)


def load_sf_mailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.slice_mailing(read_table(spark, tables_dir, SF_MAILING_LINES))


def load_sf_owner_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.clean_all_fields(read_table(spark, tables_dir, SF_OWNER_LINES), SF_OWNER_FIELDS)


def load_sf_secured_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.clean_all_fields(read_table(spark, tables_dir, SF_SECURED_LINES), SF_SECURED_FIELDS)


def build_sf_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """San Francisco's lots with values, owners and mailing blocks from its three extracts."""
    secured, owner, mailing = (read_table(spark, tables_dir, t) for t in (SF_SECURED_LINES, SF_OWNER_LINES,
                                                                           SF_MAILING_LINES))
    return SF.build_parcels(secured, owner, mailing, manifest(spark, tables_dir))


def deed_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.deed_details(sacramento_lines(spark, tables_dir), manifest(spark, tables_dir))


def build_roll_info(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build and store the roll table; a rerun replaces rows by key, never duplicates them."""
    store = store or job_store(spark, tables_dir, "roll_info")
    return upserted(store, "roll_info", roll_info(spark, tables_dir))


def load_delivered_files(spark: SparkSession, folder: str, files: DataFrame, store: TableStore) -> DataFrame:
    """Load the roll files that counties delivered into `folder` into the stored roll table.

    `files` is the manifest: it names each file with its county, snapshot,
    layout and separator. All files of one layout are read in one scan. Loading
    a file again replaces its rows by key.
    """
    alameda = scan_manifest_files(spark, files, folder, "tab_39", ALAMEDA_FIELDS)
    sacramento = scan_manifest_files(spark, files, folder, "semicolon_29", SACRAMENTO_FIELDS)
    return upserted(store, "roll_info", R.build_roll_info(alameda, sacramento, files))


def snapshot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.snapshot_counts(roll_key_rows(spark, tables_dir))


def roll_as_of(spark: SparkSession, tables_dir: str, county: str | None = "SACRAMENTO", date: str = "2021",
               mode: str = "upto") -> DataFrame:
    """Roll rows up to (`upto`) or exactly at (`at`) a snapshot label, optionally for one county."""
    roll = roll_info(spark, tables_dir)
    cond = F.col("source_info_date") <= date if mode == "upto" else F.col("source_info_date") == date
    if mode not in ("upto", "at"):
        raise ValueError(f"mode must be 'upto' or 'at', not {mode!r}")
    if county is not None:
        cond = cond & (F.col("county") == county)
    return roll.filter(cond)


QUARANTINE = {name: TableSpec(("source_file",), ("problem",)) for name in ("rejected_alameda", "rejected_sacramento")}


def quarantine_roll_lines(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the roll table, store the lines that break its rules with their problems, and count those.

    Both happen in one step, so the quarantine always belongs to the roll beside it.
    """
    store = store or job_store(spark, tables_dir, "quarantine")
    ala = R.rejected_lines(R.alameda_line_problems(alameda_lines(spark, tables_dir)))
    sac = R.rejected_lines(R.sacramento_line_problems(sacramento_lines(spark, tables_dir)))
    store.commit({**TABLES, **QUARANTINE}, upserts={"roll_info": roll_info(spark, tables_dir)},
                 replacements=dict(zip(QUARANTINE, (ala, sac))))
    ala, sac = [store.read(name).select("source_file", "problem", "field", "raw_value") for name in QUARANTINE]
    return R.problem_counts(ala.unionByName(sac))


STORED_ROLL_SCHEMA = T.StructType([*R.ROLL_SCHEMA.fields, T.StructField(OCCUPIED, T.BooleanType())])
SET_ASIDE = {"rejected_roll_rows": TableSpec(("source_file",))}


def conform_roll_lines(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Alameda's raw lines in the declared shape of the roll table, with their text as it stands.

    Lines without a parcel or a known snapshot are stored apart with all their fields.
    """
    labels = manifest(spark, tables_dir).select(F.col("file_name").alias("source_file"), "source_info_date")
    lines = alameda_lines(spark, tables_dir).join(labels, "source_file", "left").select(
        "*", F.lit(R.ALAMEDA).alias("county"), clean("apn_short").alias("parcel_id"))
    rows, aside = conform(lines, STORED_ROLL_SCHEMA, R.SNAPSHOT_KEY)
    store = store or job_store(spark, tables_dir, "conformed_roll")
    store.commit(SET_ASIDE, replacements={"rejected_roll_rows": aside})
    return rows
