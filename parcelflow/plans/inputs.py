"""Shared inputs of the jobs: staged roll lines, the manifest and the roll table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators.history import snapshot_calendar
from parcelflow.operators.rolls import build_roll_info, line_keys, roll_keys
from parcelflow.sources.tables import read_table

MANIFEST = "roll_files"
ALAMEDA_LINES = "alameda_roll_lines"
SACRAMENTO_LINES = "sacramento_roll_lines"
SF_MAILING_LINES = "sf_mailing_lines"
SF_OWNER_LINES = "sf_owner_lines"
SF_SECURED_LINES = "sf_secured_lines"
WEB_FETCHES = "web_fetches"
DOWNLOAD_REQUESTS = "download_requests"


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MANIFEST, spread=False)


def alameda_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ALAMEDA_LINES)


def sacramento_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SACRAMENTO_LINES)


def web_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WEB_FETCHES)


def roll_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roll table of all counties, built from the staged lines and the manifest."""
    return build_roll_info(alameda_lines(spark, tables_dir), sacramento_lines(spark, tables_dir),
                           manifest(spark, tables_dir))


def roll_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct roll keys only, for jobs that count or compare parcels per snapshot."""
    return roll_keys(alameda_lines(spark, tables_dir), sacramento_lines(spark, tables_dir),
                     manifest(spark, tables_dir))


def roll_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roll table's snapshot calendar, read from the fields that make its keys."""
    return snapshot_calendar(line_keys(alameda_lines(spark, tables_dir), sacramento_lines(spark, tables_dir),
                                       manifest(spark, tables_dir)))
