"""Finding passages of benchmark items inside training documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import joined_ranges, whole_text

WINDOW_WORDS = 13
BLOCK_WORDS = 1_000_000

# Lower-cased text bytes: everything below 0x80 but digits and letters parts words.
_TO_SPACE = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of digits, lower-cased A-Z and non-ASCII characters."""
    return (text or "").encode().lower().translate(_TO_SPACE).split()


class WindowIndex:
    """Windows of benchmark items under their rarest word.

    A window occurs in a document only if all its words do, so for exact
    containment the prefix that a join needs is one word: the rarest. Each word
    of a document that leads windows is checked at the one position where the
    window would have to start, if the document has room for it there.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], counts: dict[bytes, int]):
        self.under: dict[bytes, list] = {}
        windows: dict[tuple, set] = {}
        for item, words in items:
            for at in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
                windows.setdefault(tuple(words[at:at + WINDOW_WORDS]), set()).update([] if item is None else [item])
        for window, owners in windows.items():
            place = min(range(len(window)), key=lambda k: (counts.get(window[k], 0), window[k]))
            self.under.setdefault(window[place], []).append((place, list(window), owners))

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """(first word, end, items) of each window that occurs."""
        under = self.under
        for at in [k for k, w in enumerate(words) if w in under]:
            for place, window, owners in under[words[at]]:
                start = at - place
                if start >= 0 and words[start:start + len(window)] == window:
                    yield start, start + len(window), owners


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items in blocks of about BLOCK_WORDS words, whatever the benchmark's size; at least one block."""
    block: list = []
    size = blocks = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(row["text"])
        if words:
            block.append((row["item_id"], words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size, blocks = [], 0, blocks + 1
    if block or not blocks:
        yield block


def _word_counts(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of the vocabulary occurs over all documents."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total.update(filter(known.value.__contains__, words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())],
                                         names=["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in rows.collect()}


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add `n_words`, `hit_spans` (word ranges inside an occurring window) and `hit_items` to each document.

    A window is WINDOW_WORDS consecutive words of an item; a shorter item is one
    window. Words are ordered by their number over all documents, and a window is
    looked up under its rarest word. The benchmark goes to the executors in
    blocks of bounded size, one pass over the documents for each block. NULL and
    empty texts have no words; items without words match nothing, and items
    without an id are found but not named in `hit_items`; other
    columns of `docs` are kept, those named like the new ones are replaced.
    """
    new = ["n_words", "hit_spans", "hit_items"]
    kept = [c for c in docs.columns if c not in new]
    spans = "array<struct<start:int,stop:int>>"
    marked = docs.select(*kept, F.lit(0).cast("long").alias("n_words"), F.array().cast(spans).alias("hit_spans"),
                         F.array().cast("array<string>").alias("hit_items"))
    for block in _item_blocks(benchmark):
        counts = _word_counts(docs, {w for _, words in block for w in words})
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex(block, counts))
        marked = _mark(marked, index, spans)
    return marked


def _mark(marked: DataFrame, index, spans: str) -> DataFrame:
    names = marked.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, ranges, items = [], [], []
            before = zip(batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist())
            for text, (old_ranges, old_items) in zip(batch.column("text").to_pylist(), before):
                words = words_of(text)
                found = [(r["start"], r["stop"]) for r in old_ranges]
                owners = set(old_items)
                for start, stop, of in index.value.hits(words):
                    found.append((start, stop))
                    owners |= of
                n_words.append(len(words))
                ranges.append([{"start": a, "stop": b} for a, b in joined_ranges(found)])
                items.append(sorted(owners))
            new = {"n_words": pa.array(n_words, pa.int64()),
                   "hit_spans": pa.array(ranges, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                   "hit_items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(k)) for k, c in enumerate(names)], names=names)

    return marked.mapInArrow(run, marked.schema)


def n_hit():
    """Words of a marked document inside any occurring window."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])


def is_contaminated():
    """True where at least a twentieth of a marked document's words is benchmark text."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))
