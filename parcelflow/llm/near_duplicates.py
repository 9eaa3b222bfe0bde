"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered index."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import stored, whole_groups, whole_text

BITS = 64
FAN_OUT = 8
GROUP_LIMIT = 1024
PAIRS_AT_ONCE = 4_000_000


def text_fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half of the shingles' hashes have it.

    A-Z is lower-cased, words are split at ASCII white space, and a text of
    fewer words is one shingle. A text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], 42) for a, b in zip(starts, stops)])
    votes = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of each document's whole text; the fingerprint's 64 bits are a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [text_fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each 64-bit pattern in the reflected Gray sequence, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _pairs_within(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i <= j of each run of `size` items from `first`."""
    left = np.repeat(first, size)
    place = np.arange(left.size) - np.repeat(np.cumsum(size) - size, size)
    rest = np.repeat(size, size) - place
    i = np.repeat(left + place, rest)
    return i, i + np.arange(i.size) - np.repeat(np.cumsum(rest) - rest, rest)


def linked_pairs(prints: np.ndarray, keys: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places with equal keys whose fingerprints differ in at most `distance` bits.

    Input is sorted by key and Gray rank. Runs of neighbours share an upper
    node that keeps the bits they have in common; two nodes whose common bits
    already differ too often are pruned with everything below them.
    """
    levels = [(prints, np.full(prints.size, ~np.uint64(0)), np.arange(prints.size))]
    owner = keys
    while True:
        run = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        size = np.diff(np.r_[run, owner.size])
        if size.max(initial=1) == 1:
            break
        place = np.arange(owner.size) - np.repeat(run, size)
        start = np.flatnonzero(place % FAN_OUT == 0)
        pattern, mask, _ = levels[-1]
        same = np.bitwise_and.reduceat(mask & ~(pattern ^ np.repeat(pattern[start], np.diff(np.r_[start, owner.size]))),
                                       start)
        levels.append((pattern[start], same, start))
        owner = owner[start]
    i = j = np.arange(owner.size)
    for depth in range(len(levels) - 1, 0, -1):
        start, below = levels[depth][2], levels[depth - 1]
        width = np.diff(np.r_[start, below[0].size])
        alike = i == j
        a, b = _pairs_within(start[i[alike]], width[i[alike]])
        i, j = i[~alike], j[~alike]
        n = width[i] * width[j]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        wide = np.repeat(width[j], n)
        i = np.r_[a, np.repeat(start[i], n) + step // wide]
        j = np.r_[b, np.repeat(start[j], n) + step % wide]
        differ = np.bitwise_count((below[0][i] ^ below[0][j]) & below[1][i] & below[1][j])
        keep = differ <= distance
        i, j = i[keep], j[keep]
    return i[i != j], j[i != j]


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links to the smallest member of each connected group: as few as keep it connected."""
    label = np.arange(n)
    while i.size:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new][label]
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(n))
    return moved, label[moved]


def _blocks(distance: int) -> list[int]:
    """Masks of bit blocks: any two fingerprints within `distance` agree on at least one mask.

    The bits are cut into distance + 2 blocks and each mask covers two of them,
    so that a mask's value is long enough to keep its groups small.
    """
    edges = np.linspace(0, BITS, distance + 3).astype(int)
    block = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in itertools.combinations(block, 2)]


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b) links that connect all fingerprints reachable at up to `distance` differing bits.

    `prints` has distinct fingerprints in `fingerprint`. Each is dealt out under
    the value of every mask of `_blocks`, the top nodes of the index; below a
    top node the groups are sorted by Gray rank and searched as in
    `linked_pairs`. A top node with over GROUP_LIMIT members is cut into parts
    and every pair of parts is searched, so no task holds a whole large group
    and no link is lost. Of a group's links only a spanning set is returned.
    """
    masks = F.array(*[F.struct(F.lit(k).alias("mask"), F.lit(m - (1 << 64) if m >> 63 else m).cast("long").alias("bits"))
                      for k, m in enumerate(_blocks(distance))])
    dealt = (prints.select("fingerprint", F.explode(masks).alias("m"))
             .select("fingerprint", F.xxhash64("m.mask", F.col("fingerprint").bitwiseAND(F.col("m.bits"))).alias("node")))
    sizes = (dealt.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
             .select("node", F.ceil(F.col("n") / GROUP_LIMIT).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts")).cast("int")
    spread = (dealt.join(sizes, "node").withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("fingerprint", F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other"))
                      .alias("node")))
    grouped = spread.repartition("node").sortWithinPartitions("node")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "node"):
            values = rows["fingerprint"].to_numpy().view(np.uint64)
            nodes = rows["node"].to_numpy()
            order = np.lexsort((gray_rank(values), nodes))
            values, nodes = values[order], nodes[order]
            first = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
            size = np.diff(np.r_[first, nodes.size]).astype(np.int64)
            share = np.cumsum(size * size) // PAIRS_AT_ONCE
            for cut in np.split(np.arange(nodes.size), first[1:][share[1:] != share[:-1]]):
                a, b = _forest(*linked_pairs(values[cut], nodes[cut], distance), cut.size)
                yield pd.DataFrame({"a": values[cut][a].view(np.int64), "b": values[cut][b].view(np.int64)})

    return grouped.mapInPandas(search, "a long, b long").distinct()


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component): each node's smallest reachable node over undirected links (a, b).

    Each round sends the smallest label among a node's neighbours to it and then
    takes that label's own label; rounds end when nothing changes.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))),
                  "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    while True:
        labels = stored(labels, "labels")
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a")
                .agg(F.min("component").alias("near")))
        best = labels.join(near, F.col("node") == F.col("a")).select(
            "node", "component", F.least("component", "near").alias("best"))
        hop = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        moved = stored(best.join(hop, F.col("best") == F.col("via"), "left")
                       .select("node", F.least("best", F.coalesce("far", "best")).alias("next"), "component"), "labels")
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.filter("next < component").isEmpty():
            break
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents whose fingerprints link, directly or through others.

    Fingerprints link at `distance` or fewer differing bits; `component_id` is the
    smallest doc_id of a group. Links are searched between distinct fingerprints,
    so copies of one text cost one row. NULL and empty texts have fingerprint 0
    and link like any other. A NULL doc_id keeps its row and never names a group
    that has another id.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("first_id"))
    nodes = stored(distinct, "distinct")
    links = fingerprint_links(nodes.select(F.col("node").alias("fingerprint")), distance)
    found = stored(components(nodes, links).join(nodes, "node"), "components")
    ids = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = found.join(ids, "component").select("node", "component_id")
    return prints.join(named, F.col("fingerprint") == F.col("node")).select("doc_id", "fingerprint", "component_id")
