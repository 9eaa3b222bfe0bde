"""Roll lines arriving as a file stream, upserted into the roll table.

Each micro-batch is normalised with the same expressions as the batch load,
deduplicated by key and upserted into the stored roll table. The stream's checkpoint records which files were
processed; because the upsert replaces rows by key, replaying a batch after a
failure leaves the same table, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators import rolls as R
from parcelflow.sources.layouts import ALAMEDA_FIELDS, SACRAMENTO_FIELDS, string_schema
from parcelflow.sources.store import TableSpec, TableStore

ROLL_INFO = {"roll_info": TableSpec(tuple(R.SNAPSHOT_KEY), ("county", "source_info_date"))}


def line_stream(spark: SparkSession, path: str, fields: list[str], max_files: int | None = None) -> DataFrame:
    """Staged roll lines (source_file + string fields) arriving as Parquet files."""
    r = spark.readStream.schema(string_schema(["source_file", *fields]))
    if max_files is not None:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def normalized_roll_stream(spark: SparkSession, alameda_path: str, sacramento_path: str,
                           manifest: DataFrame, max_files: int | None = None) -> DataFrame:
    """Both counties' lines as roll columns; snapshot labels come from a static manifest join."""
    ala = R.to_roll_columns(R.normalize_alameda(line_stream(spark, alameda_path, ALAMEDA_FIELDS, max_files),
                                                manifest))
    sac = R.to_roll_columns(R.normalize_sacramento(
        line_stream(spark, sacramento_path, SACRAMENTO_FIELDS, max_files), manifest))
    return ala.unionByName(sac)


def start_roll_stream(spark: SparkSession, alameda_path: str, sacramento_path: str, manifest: DataFrame,
                      store: TableStore, checkpoint_path: str, available_now: bool = True,
                      max_files: int | None = None):
    """Start the ingest; returns the StreamingQuery."""
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        store.commit(ROLL_INFO, upserts={"roll_info": R.dedupe_snapshots(batch)})

    stream = normalized_roll_stream(spark, alameda_path, sacramento_path, manifest, max_files)
    writer = stream.writeStream.foreachBatch(upsert_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
