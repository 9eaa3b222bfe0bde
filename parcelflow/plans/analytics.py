"""Roll-wide report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators import analytics as A
from parcelflow.operators import history as H
from parcelflow.operators.signals import SIGNAL_SOURCES
from parcelflow.plans.inputs import roll_info, roll_key_rows


def parcel_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.parcel_churn(roll_key_rows(spark, tables_dir))


def ownership_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.ownership_turnover(roll_info(spark, tables_dir))


def assessed_value_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.assessed_value_change(roll_info(spark, tables_dir))


def absentee_owner_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.absentee_owner_share(roll_info(spark, tables_dir))


def approx_distinct_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_owners(roll_info(spark, tables_dir))


def value_quantiles_by_use_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.value_quantiles_by_use_type(roll_info(spark, tables_dir))


def signal_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each lead signal foretold a sale."""
    features = H.parcel_features(roll_info(spark, tables_dir), columns=SIGNAL_SOURCES)
    return A.signal_lift(features, H.FLAG_COLUMNS)
