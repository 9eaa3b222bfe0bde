"""Removal of byte strings that occur more than once in a corpus, by suffix order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import Scratch, joined_ranges, stored, whole_groups, whole_text
from parcelflow.llm.suffix_order import suffix_order

LENGTH = 400
# Window starts that are compared together; their windows share all but the outer bytes.
BLOCK = 25
GROUP_LIMIT = 2_000
SYMBOLS_AT_ONCE = 50_000
SIEVE_BITS = 26

_STEP = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_RUNS = "key long, first int, last int, anchor_at int, anchor long, span long"
_BLOCKS = "core long, lead binary, trail binary, key long, start int, single boolean"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Hashes:
    """64-bit hashes of any stretch of a text, from prefix sums."""

    _powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __init__(self, text: bytes):
        n = len(text)
        if self._powers[0].size <= n:
            size = max(n + 1, 1 << 17)
            steps = np.uint64(_STEP), np.uint64(pow(_STEP, -1, 1 << 64))
            Hashes._powers = [np.cumprod(np.r_[np.uint64(1), np.full(size, s)], dtype=np.uint64) for s in steps]
        up = self._powers[0]
        self.sums = np.r_[np.uint64(0), np.cumsum(_BYTE[np.frombuffer(text, np.uint8)] * up[:n], dtype=np.uint64)]

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self._powers[1][start])


def window_runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows that have the same anchor: first and last start, anchor, and two hashes.

    A window's anchor is the place in it where the hash of half its length is
    lowest. Equal windows have their anchors at the same distance, so it is
    enough to compare windows whose anchors have equal hashes.
    """
    half = length // 2
    hashes = Hashes(text)
    starts = np.arange(len(text) - half + 1)
    grams = hashes.of(starts, starts + half)
    ranked = (grams >> np.uint64(32) << np.uint64(32)) | starts.astype(np.uint64)
    width = length - half + 1
    rows = np.r_[ranked, np.full(-ranked.size % width, ~np.uint64(0))].reshape(-1, width)
    head = np.minimum.accumulate(rows, axis=1).ravel()
    tail = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(text) - length + 1
    at = (np.minimum(tail[:n], head[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last = np.r_[first[1:], n] - 1
    span = _mixed(hashes.of(first, last + length) + (last - first).astype(np.uint64))
    return first, last, at[first], grams[at[first]].view(np.int64), span.view(np.int64)


def _shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    """The anchors that more than one run has; counted in each batch first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [window_runs(text, length)[3] for text in batch.column("text").to_pylist() if len(text) >= length]
            anchors, n = np.unique(np.concatenate(found or [np.empty(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(n, pa.int32())], names=["anchor", "n"])

    counts = docs.select("text").mapInArrow(count, "anchor long, n int").groupBy("anchor").agg(F.sum("n").alias("n"))
    return counts.filter("n > 1").select("anchor")


def _sieve(anchors: DataFrame):
    """A broadcast bitmap of fixed size that lets all the anchors through, and few others."""
    bit = F.col("anchor").bitwiseAND(F.lit((1 << SIEVE_BITS) - 1))
    found = (anchors.groupBy(F.shiftright(bit, 6).alias("place"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(anchor & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy()
    return anchors.sparkSession.sparkContext.broadcast(bits)


def _runs_with(docs: DataFrame, length: int, anchors) -> DataFrame:
    """Runs of windows whose anchor passes the sieve."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "first", "last", "anchor_at", "anchor", "span"]
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        for batch in batches:
            columns: list[list] = [[] for _ in names]
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                if len(text) >= length:
                    found = window_runs(text, length)
                    low = found[3] & ((1 << SIEVE_BITS) - 1)
                    kept = np.flatnonzero((anchors.value[low >> 6] >> (low & 63)) & 1)
                    for column, values in zip(columns, (np.full(kept.size, key), *(f[kept] for f in found))):
                        column.append(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c or [np.empty(0, np.int64)])).cast(t) for c, t in zip(columns, types)], names=names)

    return docs.mapInArrow(run, _RUNS)


def _blocks_of(docs: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """Open runs cut into blocks of BLOCK window starts at fixed distances from the anchor.

    `core` names the bytes that all windows of a block share; `lead` and `trail` are
    the bytes before and after them.
    """
    wanted = spans.groupBy("key").agg(F.collect_list(F.struct("first", "last", "anchor_at", "single")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for key, text, runs in zip(*[batch.column(c).to_pylist() for c in ("key", "text", "runs")]):
                hashes = Hashes(text)
                for r in runs:
                    at = r["anchor_at"]
                    for block in range((at - r["last"]) // BLOCK, (at - r["first"]) // BLOCK + 1):
                        high = at - block * BLOCK                 # the highest start of the block
                        low = high - BLOCK + 1
                        core = hashes.of(np.array([high]), np.array([low + length]))
                        out.append((int(core.view(np.int64)[0]) ^ block, text[max(0, low):high],
                                    text[low + length:high + length], key, max(0, low), r["single"]))
            columns = list(zip(*out)) or [()] * 6
            types = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["core", "lead", "trail", "key", "start", "single"])

    return docs.join(wanted, "key").select("key", "text", "runs").mapInArrow(cut, _BLOCKS)


def repeated_starts(cores: list, leads: list[bytes], trails: list[bytes]) -> list[np.ndarray]:
    """For each block, the places of its windows that also occur in another of the blocks.

    All blocks are written into one sequence, with the shared core of a group as a
    single symbol, and its suffixes are put in order: equal windows are
    neighbours there.
    """
    names = {c: 257 + k for k, c in enumerate(dict.fromkeys(cores))}
    text: list[int] = []
    owner: list[int] = []
    place: list[int] = []
    for k, (core, lead, trail) in enumerate(zip(cores, leads, trails)):
        text += [b + 1 for b in lead]
        text.append(names[core])
        text += [b + 1 for b in trail]
        text.append(0)
        windows = len(lead) + len(trail) + 2 - BLOCK
        size = len(lead) + len(trail) + 2
        owner += [k] * size
        place += [i if i < windows and i <= len(lead) else -1 for i in range(size)]
    places = np.array(place)
    order = np.array(suffix_order(text))
    order = order[places[order] >= 0]
    if order.size < 2:
        return [np.empty(0, int)] * len(cores)
    letters = np.array(text)[order[:, None] + np.arange(BLOCK)]
    same = (letters[1:] == letters[:-1]).all(axis=1)
    found = np.sort(order[np.r_[same, False] | np.r_[False, same]])
    owners = np.array(owner)[found]
    return np.split(places[found], np.searchsorted(owners, np.arange(1, len(cores))))


def _search(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Repeated stretches (key, start, stop) of blocks that are sorted by core."""
    for rows in whole_groups(batches, "core"):
        cores = rows["core"].to_numpy()
        first = np.flatnonzero(np.r_[True, cores[1:] != cores[:-1]])
        share = first * 2 * BLOCK // SYMBOLS_AT_ONCE
        for part in np.split(np.arange(len(rows)), first[1:][share[1:] != share[:-1]]):
            some = rows.iloc[part]
            found = repeated_starts(some["core"].tolist(), some["lead"].tolist(), some["trail"].tolist())
            out = []
            for key, start, single, places in zip(some["key"], some["start"], some["single"], found):
                if single and places.size:
                    ends = np.flatnonzero(np.diff(places) > 1)
                    out += [(key, start + a, start + b + length) for a, b in
                            zip(places[np.r_[0, ends + 1]], places[np.r_[ends, places.size - 1]])]
            yield pd.DataFrame(out, columns=["key", "start", "stop"])


def _search_crowded(blocks: DataFrame, length: int) -> DataFrame:
    """The same for cores that very many blocks share: each window is counted by its hash, map-side first."""
    lead = F.octet_length("lead")
    windows = F.filter(F.sequence(F.lit(0), lead), lambda i: F.octet_length("trail") >= BLOCK - 1 - lead + i)
    each = blocks.select("*", F.explode(windows).alias("i")).select(
        "key", "single", (F.col("start") + F.col("i")).alias("start"),
        F.xxhash64("core", F.expr("substring(lead, i + 1)"), F.expr(f"substring(trail, 1, {BLOCK - 1} - octet_length(lead) + i)"))
        .alias("window"))
    often = each.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window")
    return each.filter("single").join(often, "window").select("key", "start", (F.col("start") + length).alias("stop"))


def repeated_stretches(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, start, stop): byte ranges made of strings of `length` bytes that also start elsewhere.

    `docs` has a `key` for each row and `text` as bytes; equal rows may share a
    key. Ranges may overlap. Only windows whose anchor occurs elsewhere are kept at
    all. First whole runs of windows are compared by hash, which settles copies. Runs that share only their anchor with others, at the
    edges of repeated passages, are cut into blocks whose suffixes are put in order.
    """
    scratch = Scratch(docs.sparkSession)
    runs = scratch.stored(_runs_with(docs, length, _sieve(_shared_anchors(docs, length))), "runs")
    spans = scratch.stored(runs.groupBy("anchor", "span").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "last", "anchor_at")).alias("at")), "spans")
    shared = spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("spans")).filter("spans > 1").select("anchor")
    open_runs = spans.join(shared, "anchor").select("at.*", (F.col("n") == 1).alias("single"))
    blocks = scratch.stored(_blocks_of(docs, open_runs, length), "blocks")
    sizes = blocks.groupBy("core").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    sized = blocks.join(sizes, "core")
    calm = sized.filter(F.col("n") <= GROUP_LIMIT).drop("n").repartition("core").sortWithinPartitions("core")
    edges = calm.mapInPandas(lambda batches: _search(batches, length), "key long, start int, stop int")
    crowded = _search_crowded(sized.filter(F.col("n") > GROUP_LIMIT).drop("n"), length)
    copies = runs.join(spans.filter("n > 1").select("span"), "span").select(
        "key", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))
    found = stored(copies.unionByName(edges).unionByName(crowded), "repeats")
    scratch.clear()
    return found


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, text, removed, kept): each document's bytes without those inside repeated strings.

    A byte goes if a string of `length` bytes over it also starts anywhere else in
    the table, in the same document too, as the texts stand in the input.
    `removed` holds the maximal (start, stop) byte ranges and `kept` the other
    bytes joined. NULL reads as the empty text; a repeated row is a copy, so both
    rows lose everything if they are long enough.
    """
    rows = docs.select("doc_id", whole_text().cast("binary").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    found = repeated_stretches(rows.select("key", "text"), length)
    ranges = found.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    joined = rows.join(ranges, "key", "left").select("doc_id", "text", "found")
    spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, pairs in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
                gone = joined_ranges([(r["start"], r["stop"]) for r in pairs or ()])
                removed.append([{"start": a, "stop": b} for a, b in gone])
                edges = [0, *(x for pair in gone for x in pair), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(removed, spans), pa.array(kept, pa.binary())],
                names=["doc_id", "text", "removed", "kept"])

    schema = joined.select("doc_id", "text", F.col("found").alias("removed"), F.col("text").alias("kept")).schema
    return joined.mapInArrow(cut, schema)
