"""Token counts and packing against the tokenizer library itself."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict

from tokenizers import Tokenizer

from parcelflow.llm.packing import place_documents, shortest_pack_first
from parcelflow.llm.token_counts import count_tokens, default_tokenizer

TEXTS = ["", None, "a", "One line.\n\n  Two  lines; it's 12345!", "Ünïcode 漢字 😀 x", "<|endoftext|> <s> [PAD]",
         "same text", "same text", "long words and more " * 1500, "\x00\t\r\n "]
ROWS = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]


def _ids(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library_and_are_cached(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, 7) for i, t in ROWS], "doc_id long, text string, n_tokens int")
    cache = str(tmp_path / "cache")
    sizes = []
    for _ in range(2):
        got = sorted(map(tuple, count_tokens(docs, default_tokenizer(), cache).collect()), key=str)
        assert got == sorted([(i, len((t or "").encode()), len(_ids(t))) for i, t in ROWS], key=str)
        sizes.append(spark.read.parquet(cache).count())
        assert spark.read.parquet(cache).select("digest").distinct().count() == len({t or "" for _, t in ROWS})
    assert sizes[0] == sizes[1]
    assert count_tokens(docs.limit(0), default_tokenizer(), cache).count() == 0


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS * 3)], "doc_id long, text string")
    rows = place_documents(docs, default_tokenizer()).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, text in enumerate(TEXTS * 3):
        ids, at = [*_ids(text), 1], 0
        for r in sorted(pieces[k], key=lambda r: r["start"]):
            part = ids[at:at + r["length"]]
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert place_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_patterns_hold_the_whole_histogram():
    histogram = {1: 1000, 7: 13, 500: 40, 1025: 9, 2048: 3}
    packed = defaultdict(int)
    for count, contents in shortest_pack_first(histogram, 2048):
        assert sum(length * copies for length, copies in contents) <= 2048
        for length, copies in contents:
            packed[length] += count * copies
    assert packed == histogram
