"""Owner and parcel table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import history as H
from parcelflow.operators import owners as O
from parcelflow.operators import taxes as T
from parcelflow.operators.history import snapshot_calendar
from parcelflow.operators.rolls import SNAPSHOT_KEY
from parcelflow.plans.inputs import roll_info, roll_key_rows
from parcelflow.plans.tables import job_store, replaced, upserted
from parcelflow.plans.taxes import tax_status
from parcelflow.session import reliable_checkpoint
from parcelflow.sources.store import TableStore


def build_owner_portfolios(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store each owner's parcels per snapshot and mailing address."""
    store = store or job_store(spark, tables_dir, "owner_info")
    return upserted(store, "owner_info", O.owner_portfolios(roll_info(spark, tables_dir)))


def distinct_owner_counts(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store how many owners and mailing streets each parcel has had."""
    store = store or job_store(spark, tables_dir, "roll_agg_info")
    return upserted(store, "roll_agg_info", O.distinct_owner_counts(roll_info(spark, tables_dir)))


def owner_parcel_counts(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store how many parcels each owner holds now; owners without any drop out."""
    store = store or job_store(spark, tables_dir, "owner_name_property_count")
    return replaced(store, "owner_name_property_count", O.owner_parcel_counts(roll_info(spark, tables_dir)))


def parcel_registry(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the list of all parcels."""
    store = store or job_store(spark, tables_dir, "parcel_info")
    return upserted(store, "parcel_info", O.parcel_registry(roll_key_rows(spark, tables_dir)))


def address_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.address_table(roll_info(spark, tables_dir))


def owner_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.owner_table(roll_info(spark, tables_dir))


def value_table(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store each parcel's current assessed values and last document."""
    store = store or job_store(spark, tables_dir, "value_info")
    return upserted(store, "value_info", O.value_table(roll_info(spark, tables_dir)))


def top_owners_by_parcels(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return O.top_owners_by_parcels(roll_info(spark, tables_dir), k)


def _owner_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roll's owners and mailing addresses, computed once for the steps that link and count them."""
    return reliable_checkpoint(roll_info(spark, tables_dir).select(
        *SNAPSHOT_KEY, "owner_name", "ma_street_address", "ma_city", "ma_state"))


def owner_address_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner clusters; each propagation round is checkpointed in the shared folder."""
    return O.owner_address_clusters(_owner_rows(spark, tables_dir), reliable_checkpoint)


def owner_portfolio_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels gained and lost by each owner between consecutive snapshots."""
    roll = roll_info(spark, tables_dir)
    return O.owner_portfolio_changes(roll, snapshot_calendar(roll))


def delinquency_by_owner_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delinquent parcels and totals per cluster of owners sharing mailing addresses."""
    roll = _owner_rows(spark, tables_dir)
    clusters = O.owner_address_clusters(roll, reliable_checkpoint)
    flags = T.tax_flags(tax_status(spark, tables_dir))
    return O.cluster_delinquency(roll, clusters, flags)


def owner_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat table of who held which parcel from when to when."""
    return O.owner_holdings(roll_info(spark, tables_dir))


def owner_contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom to write to: owners who moved or left their home, or owe much tax, with their parcels."""
    flags = T.tax_flags(tax_status(spark, tables_dir))
    features = H.parcel_features(roll_info(spark, tables_dir), flags, columns=[*H.LEAD_COLUMNS, H.OCCUPIED],
                                 keep=["is_newest"]).filter("is_newest")
    return O.owner_contact_list(features.select(
        "*", H.lead_condition().alias("moved"), F.col("owner_move_out").alias("left_home"),
        F.coalesce("interesting_property", F.lit(False)).alias("delinquent")))
