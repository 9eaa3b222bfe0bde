"""The system's stored tables and how jobs write them.

Jobs that write take an optional store. Without one, each job has a store of
its own under the shared checkpoint folder, which lasts as long as the Spark
application, so that a second run updates the tables of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators.owners import PORTFOLIO_COLUMNS
from parcelflow.operators.rolls import KEY, SNAPSHOT_KEY
from parcelflow.session import lasting_dir
from parcelflow.sources.store import TableSpec, TableStore

_SNAPSHOTS = TableSpec(tuple(SNAPSHOT_KEY), ("county", "source_info_date"))
_PARCELS = TableSpec(tuple(KEY), ("county",))
TABLES = {
    "roll_info": _SNAPSHOTS,
    "roll_info_agg": _SNAPSHOTS,
    "parcel_signals": _SNAPSHOTS,
    "tax_info": _PARCELS,
    "tax_info_status": _PARCELS,
    "owner_info": TableSpec(tuple(PORTFOLIO_COLUMNS.values()), ("county", "source_info_date")),
    "address_info": _PARCELS,
    "listing_pages": _PARCELS,
    "parcel_info": _PARCELS,
    "value_info": _PARCELS,
    "roll_agg_info": TableSpec((*KEY, "use_type"), ("county",)),
    "owner_name_property_count": TableSpec(("owner_name", "ma_street_address", "ma_city_state")),
}


def job_store(spark: SparkSession, tables_dir: str, job: str) -> TableStore:
    return TableStore(spark, lasting_dir(spark, job, tables_dir))


def upserted(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Update the stored table by key and read it back in the columns of `rows`."""
    store.commit(TABLES, upserts={name: rows})
    return store.read(name).select(*rows.columns)


def replaced(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Put `rows` in the stored table's place and read them back."""
    store.commit(TABLES, replacements={name: rows})
    return store.read(name)
