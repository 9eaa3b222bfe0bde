"""Packing tokenized documents into training sequences of bounded length with little padding."""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.storage import stored, whole_text
from parcelflow.llm.token_ids import token_ids

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut each document's ids, followed by `end_id`, into pieces of at most `capacity`.

    All but a document's last piece are full. `ids` holds little-endian
    unsigned 32-bit numbers. NULL reads as the empty text, whose single piece is
    the end id; repeated rows each give their pieces.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer)
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "ids", "doc_tokens")}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text) + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    for k, v in zip(out, (doc_id, at // 4, len(piece) // 4, piece, len(ids) // 4)):
                        out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                 ("doc_tokens", pa.int64())]))

    return (docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(cut, PIECE_SCHEMA))


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Pack a length histogram; returns patterns as (number of sequences, [(length, copies), ...]).

    Lengths are placed longest first, each into the emptiest pack that has
    room; packs with the same contents are one pattern with a count, so the
    work depends on the number of different lengths and not on the documents.
    """
    packs: dict[int, list] = defaultdict(list)   # room left -> [(count, contents)]
    rooms: list[int] = []                        # the rooms that have packs, ascending

    def put(room: int, count: int, contents: list) -> None:
        if count:
            if not packs[room]:
                bisect.insort(rooms, room)
            packs[room].append((count, contents))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if rooms and rooms[-1] >= length:
                room = rooms[-1]
                count, contents = packs[room].pop()
                if not packs[room]:
                    rooms.pop()
                used = min(count, left)
                put(room, count - used, contents)
                put(room - length, used, [*contents, (length, 1)])
                left -= used
            else:
                # A new pack stays the emptiest with room until it is full of this length.
                copies = min(capacity // length, left)
                put(capacity - copies * length, left // copies, [(length, copies)])
                left %= copies
    return [pack for room in rooms for pack in packs[room]]


def _slots(patterns, capacity: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where each length's documents go by rank."""
    slots, ranks, sequence = [], defaultdict(int), 0
    for count, contents in patterns:
        offset = 0
        for length, copies in contents:
            for _ in range(copies):
                slots.append((length, ranks[length], sequence, offset))
                ranks[length] += count
                offset += length
        sequence += count
    return np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 2048, lanes: int | None = None) -> DataFrame:
    """Give each piece a `sequence_id` and its `offset` there; sequences hold at most `capacity` ids.

    `pieces` needs `doc_id`, `start` and `length` (1 to `capacity`) and must be
    a stored table, since it is read more than once. Only the length histogram,
    of at most `capacity` rows, reaches the driver. Each length's pieces are
    ranked in `lanes` hash groups whose sizes are added up, so a length that a
    third of all documents share is ranked by many tasks.
    """
    spark = pieces.sparkSession
    lanes = lanes or max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(shortest_pack_first(histogram, capacity), capacity)
    dealt = pieces.withColumn("_lane", F.pmod(F.xxhash64("doc_id", "start"), F.lit(lanes)))
    before = Window.partitionBy("length").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    first = (dealt.groupBy("length", "_lane").agg(F.count(F.lit(1)).alias("_n"))
             .select("length", "_lane", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    within = Window.partitionBy("length", "_lane").orderBy("doc_id", "start")
    ranked = (dealt.withColumn("_rank", F.row_number().over(within) - 1).join(first, ["length", "_lane"])
              .withColumn("_rank", F.col("_rank") + F.col("_first")).drop("_lane", "_first"))
    shared = spark.sparkContext.broadcast(slots)
    columns = [c for c in ranked.columns if c != "_rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        key = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            length = batch.column("length").to_numpy(zero_copy_only=False)
            at = np.searchsorted(key, length << 44 | rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in columns]
                + [pa.array(table[at, 2] + rank - table[at, 1]), pa.array(table[at, 3])],
                names=[*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.select(*columns, F.col("_rank").cast("long")).mapInArrow(
        place, f"{schema}, sequence_id long, offset long")


def place_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenize, cut and pack documents: one row per piece with the CRC-32 of its ids and its place.

    The ids themselves are not carried through the shuffles; `token_pieces` gives
    them again for a document when its sequence is written out.
    """
    pieces = token_pieces(docs, tokenizer, capacity)
    return pack(stored(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
                       "pieces"), capacity)
