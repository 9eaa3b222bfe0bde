"""Near duplicates, repeated passages and benchmark passages against brute force on small tables."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from parcelflow.llm.decontamination import is_contaminated, mark_benchmark_passages, n_hit
from parcelflow.llm.near_duplicates import components, fingerprint_links, near_duplicate_groups, text_fingerprint
from parcelflow.llm.repeated_passages import remove_repeated_passages
from parcelflow.llm.suffix_order import suffix_order

WORDS = [f"w{k}" for k in range(300)]


def _prose(r, n):
    return " ".join(r.choices(WORDS, k=n))


def _groups(values, distance):
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= distance and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_fingerprint_is_the_majority_of_shingle_hashes():
    def plain(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    r = random.Random(1)
    for text in ["", " \n", "One", "a b c d", "ÀB c\x0bd e f g", *[_prose(r, n) for n in (4, 5, 30, 500)]]:
        assert text_fingerprint(text, 4) == plain(text)


def test_links_between_fingerprints_lose_nothing(spark):
    r = random.Random(2)
    values = {r.getrandbits(64) for _ in range(60)} | {0}
    for v in list(values)[:30]:
        for _ in range(8):                      # chains of close fingerprints
            for b in r.sample(range(64), r.choice([1, 3, 4, 5])):
                v ^= 1 << b
            values.add(v)
    crowd = r.getrandbits(64)
    values |= {crowd ^ (r.getrandbits(10) << 20) for _ in range(1500)}     # more than one part of a group
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame([(v,) for v in signed], "node long")
    links = fingerprint_links(nodes.withColumnRenamed("node", "fingerprint"), 4)
    found = {row["node"]: row["component"] for row in components(nodes, links).collect()}
    label = _groups(values, 4)
    assert len(found) == len(values)
    assert len(set(zip(label, (found[v] for v in signed)))) == len(set(label)) == len(set(found.values()))


def test_groups_take_their_smallest_id(spark):
    text = _prose(random.Random(3), 80)
    docs = spark.createDataFrame([(5, text, 1), (2, text, 1), (9, _prose(random.Random(4), 80), 1), (7, None, 1),
                                  (6, "", 1), (None, text, 1), (5, text, 1)], "doc_id long, text string, component_id int")
    got = sorted(((r["doc_id"] or 0, r["component_id"]) for r in near_duplicate_groups(docs).collect()))
    assert got == [(0, 2), (2, 2), (5, 2), (5, 2), (6, 6), (7, 6), (9, 9)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_suffix_order_equals_sorting():
    r = random.Random(5)
    for _ in range(300):
        text = [r.randrange(r.choice([1, 2, 3, 20])) for _ in range(r.randrange(40))]
        assert suffix_order(text) == sorted(range(len(text)), key=lambda k: text[k:])


def test_bytes_of_repeated_strings_go(spark):
    r, length = random.Random(6), 60
    passage, other = _prose(r, 60), _prose(r, 25)
    texts = [None, "", "x" * 59, "x" * 61, _prose(r, 50) + passage + _prose(r, 9), passage[7:] + " end", passage[3:70],
             other + "é" + other, "a" + other[2:], _prose(r, 300), passage[:150] + other[:70], "twin " * 30, "twin " * 30,
             passage[:59]]
    rows = [*enumerate(texts), (11, texts[11])]
    data = [(t or "").encode() for _, t in rows]
    seen: dict[bytes, int] = {}
    for text in data:
        for k in range(len(text) - length + 1):
            seen[text[k:k + length]] = seen.get(text[k:k + length], 0) + 1
    expected = []
    for (i, _), text in zip(rows, data):
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                gone[k:k + length] = b"\x01" * length
        expected.append((i, len(re.findall(b"\x01+", gone)), bytes(b for b, g in zip(text, gone) if not g)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    got = [(row["doc_id"], len(row["removed"]), bytes(row["kept"])) for row in remove_repeated_passages(docs, length).collect()]
    assert sorted(got) == sorted(expected)
    assert remove_repeated_passages(docs.limit(0), length).count() == 0


def test_passages_of_items_without_id_count(spark):
    passage = " ".join(f"w{k}" for k in range(14))
    bench = spark.createDataFrame([(None, passage), ("a", passage[:-4])], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"x {passage} y")], "doc_id long, text string")
    assert tuple(mark_benchmark_passages(docs, bench).select(n_hit(), "hit_items").first()) == (14, ["a"])


def test_benchmark_windows_equal_brute_force(spark):
    r = random.Random(7)
    items = [("b1", _prose(r, 40)), ("b2", "Short ITEM!"), ("b3", None), ("b4", "?!"), ("b5", "w1 " * 20), (None, "w2 w3"),
             ("b1", "again twice")]
    docs = [(0, None), (1, ""), (2, _prose(r, 30) + " " + items[0][1][20:90] + " " + _prose(r, 30)), (3, "a short-item; b"),
            (4, "w1 " * 12), (5, "w1," * 13), (6, items[0][1].upper()), (7, _prose(r, 400) + " short item"), (7, "again twice")]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = []
    for i, text in docs:
        found, hit, owners = words(text), set(), set()
        for item, content in items:
            w = words(content)
            for window in [w[k:k + 13] for k in range(max(1, len(w) - 12))] if w and item else []:
                for k in range(len(found) - len(window) + 1):
                    if found[k:k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        owners.add(item)
        expected.append((i, len(found), len(hit), sorted(owners), bool(hit) and 20 * len(hit) >= len(found)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    marked = mark_benchmark_passages(table, bench).select("doc_id", "n_words", n_hit(), "hit_items", is_contaminated())
    assert sorted(map(tuple, marked.collect())) == sorted(expected)
    assert mark_benchmark_passages(table, bench.limit(0)).filter("size(hit_items) > 0").count() == 0
