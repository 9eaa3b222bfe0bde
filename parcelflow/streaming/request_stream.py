"""Roll-file download requests: publishing messages and reading the topic as a stream.

Messages carry a JSON key (the county) and a JSON value (what to download).
No secret is ever written: a credential is referred to by name only.

The reader decodes each message once. Redeliveries (same topic, partition
and offset) are dropped by streaming deduplication keyed by that id. No
watermark is used: message timestamps run hours out of offset order, and a
watermark would drop a genuine message that arrives late. The dedupe state
holds one small key per message id (in the state store, checkpointed).
Messages whose key or value is not a JSON object go to a quarantine folder
instead of the output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.documents import is_json_object_text, json_text
from parcelflow.functions.text import UNICODE_WHITESPACE
from parcelflow.operators import rolls as R
from parcelflow.session import reliable_checkpoint
from parcelflow.sources.store import TableSpec, TableStore

MESSAGE_ID = ["topic", "partition", "offset"]
VALUE_MEMBERS = ["host", "username", "credential", "path"]
OUTPUT_COLUMNS = ["topic", "partition", "offset", "timestamp", "county", *VALUE_MEMBERS]


def request_messages(manifest: DataFrame) -> DataFrame:
    """One message per manifest file: key {county}, value {file_name, source_info_date, layout}."""
    return manifest.select(
        F.to_json(F.struct("county")).alias("key"),
        F.to_json(F.struct("file_name", "source_info_date", "layout")).alias("value"))


def publish(messages: DataFrame, folder: str | None = None, kafka_servers: str | None = None,
            topic: str = "roll_file_requests") -> None:
    """Write messages to a Kafka topic, or as JSON lines to a message folder."""
    if kafka_servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", topic).save())
        return
    if folder is None:
        raise ValueError("give a message folder or Kafka servers")
    messages.write.mode("errorifexists").json(folder)


def decode(messages: DataFrame) -> DataFrame:
    """Parse key and value; adds `ok` (both are JSON objects) and the decoded members."""
    county = F.upper(F.btrim(json_text(F.col("key"), "$.county"), F.lit(UNICODE_WHITESPACE)))
    members = [json_text(F.col("value"), f"$.{m}").alias(m) for m in VALUE_MEMBERS]
    ok = is_json_object_text(F.col("key")) & is_json_object_text(F.col("value"))
    return messages.select("topic", "partition", "offset", "timestamp", "key", "value", ok.alias("ok"),
                           county.alias("county"), *members)


def kafka_messages(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The topic's messages from the earliest offset on, in the columns that `decode` reads.

    Needs Spark's Kafka connector and a reachable broker.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"), "timestamp")


def file_messages(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Messages arriving as Parquet files in a folder."""
    r = spark.readStream.schema(schema)
    if max_files is not None:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def request_stream(messages: DataFrame) -> DataFrame:
    """Decoded messages, each (topic, partition, offset) once."""
    return decode(messages).dropDuplicates(MESSAGE_ID)


def start_request_stream(messages: DataFrame, output: str, quarantine: str, checkpoint_path: str,
                         available_now: bool = True):
    """Write decoded messages to `output` and malformed ones to `quarantine`, one folder per batch.

    A replayed batch overwrites its own folders, so output is written once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint(eager=True)
        batch.filter("ok").select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(
            os.path.join(output, f"batch={batch_id}"))
        batch.filter("NOT ok").select("topic", "partition", "offset", "timestamp", "key", "value") \
            .write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))

    writer = (request_stream(messages).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


REQUEST_TABLES = {
    "file_requests": TableSpec((*MESSAGE_ID, "batch"), ("batch",)),
    "loaded_files": TableSpec(("file_name",)),
    "roll_info": TableSpec(tuple(R.SNAPSHOT_KEY), ("county", "source_info_date")),
}


def file_requests(requests: DataFrame) -> DataFrame:
    """Decoded requests that name a file: the text after the last slash of their path."""
    return requests.filter(F.col("ok") & F.col("path").isNotNull()).select(
        *MESSAGE_ID, "timestamp", F.substring_index("path", "/", -1).alias("file_name"))


def start_request_loads(messages: DataFrame, manifest: DataFrame, read_lines, store: TableStore, checkpoint_path: str,
                        available_now: bool = True):
    """Load each roll file that a message asks for into the stored roll table, once.

    `read_lines(file_names)` gives the Alameda and the Sacramento lines of some
    files. A batch's messages, the rows of its new files and the note that
    these are loaded become visible in one commit. A batch that is replayed
    after a stop therefore finds either everything done or nothing.
    """
    roll_files = manifest.filter(F.col("layout").isin(list(R.ROLL_LAYOUTS))).select("file_name")

    def serve(batch: DataFrame, batch_id: int) -> None:
        asked = reliable_checkpoint(file_requests(batch).withColumn("batch", F.lit(batch_id).cast("long")))
        new = roll_files.join(asked, "file_name", "left_semi")
        if store.has("loaded_files"):
            new = new.join(store.read("loaded_files"), "file_name", "left_anti")
        names = [r["file_name"] for r in new.collect()]          # no more than the manifest has rows
        changes = {"file_requests": asked}
        if names:
            alameda, sacramento = read_lines(names)
            counts = R.file_parcel_counts(alameda, sacramento, manifest)
            changes["loaded_files"] = new.join(counts, "file_name", "left").fillna(0, ["rows_loaded"])
            changes["roll_info"] = R.build_roll_info(alameda, sacramento, manifest)
        store.commit(REQUEST_TABLES, upserts=changes)

    writer = request_stream(messages).writeStream.foreachBatch(serve).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def delivery_report(store: TableStore, manifest: DataFrame) -> DataFrame:
    """Each file asked for: how often, since when, and how many parcels its load brought."""
    asked = store.read("file_requests").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("requests"), F.min("timestamp").alias("first_requested"))
    report = asked.join(manifest.select("file_name", "county", "source_info_date"), "file_name", "left")
    if store.has("loaded_files"):
        report = report.join(store.read("loaded_files"), "file_name", "left")
    else:
        report = report.withColumn("rows_loaded", F.lit(None).cast("long"))
    return report.select("file_name", "county", "source_info_date", "requests", "first_requested", "rows_loaded")
