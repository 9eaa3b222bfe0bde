"""Lexical search, whitening and URL verdicts against brute force, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.llm import lexical_search, queries, url_filter, whitening
from parcelflow.sources.tables import table_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _best(docs, items, k=10):
    """Score every document for every item."""
    counts = {d: Counter(_terms(t)) for d, t in docs if _terms(t)}
    n, total = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(_terms(text))
    out = set()
    for item, terms in asked.items():
        scores = []
        for doc, c in counts.items():
            m = 100 - 90 + (90 * c.total() * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if c[t])
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_equals_scoring_every_document(spark, odd):
    docs = spark.read.parquet(table_path(odd, "documents")).select("doc_id", "text")
    items = spark.read.parquet(table_path(odd, "benchmark")).select("item_id", "text")
    got = queries.benchmark_search(spark, odd).select("item_id", "rank", "doc_id", "score").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _best(docs.collect(), items.collect())


def test_search_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 3)          # several blocks
    rng = random.Random(1)
    words = ["Éa", "éa", "b1", "C", "c", "d-e", "f", "g" * 50]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 3, 40])))) for i in range(300)]
    rows += [(1000 + i, "C b1") for i in range(50)] + [(2000, None), (2001, ""), (2002, "-- !"), (2003, "C " * 5000)]
    items = [(1, "c B1"), (1, "f"), (2, "nothing here"), (3, None), (4, "éa! éa"), (None, "g d"), (5, "C")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash"))
    got = lexical_search.search(docs.repartition(5), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert set(map(tuple, got)) == _best(rows, items)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []


def _check_whitening(rows, vectors):
    """`rows` of the operator against numpy's eigenvalues."""
    x = {i: tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v) for i, v in vectors.items()}
    fit = np.array(sorted(set(x.values())), dtype=np.int64)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    v = centred.T @ centred / n
    values = np.linalg.eigvalsh(v)[::-1]
    k = min(16, int((values > 1e-9 * values[0]).sum()))
    table = defaultdict(dict)
    for r in rows:
        table[r.vec_id][r.component] = r
    assert table.keys() == x.keys() and all(sorted(t) == list(range(1, k + 1)) for t in table.values())
    for i, t in table.items():
        assert t[1].deviation == sum((n * a - int(s)) ** 2 for a, s in zip(x[i], sums)) and t[1].n == n
        assert np.allclose([t[c].explained for c in t], values[[c - 1 for c in t]] / np.trace(v), rtol=1e-9)
        assert all(t[c].identity_error < 1e-9 for c in t)
    first = {x[i]: i for i in x}                                       # one row for each distinct vector
    white = np.array([[table[i][c].whitened for c in range(1, k + 1)] for i in first.values()])
    assert np.allclose(white.T @ white / n, np.eye(k), atol=1e-8) and np.allclose(white.mean(axis=0), 0, atol=1e-8)


def test_whitening_matches_a_full_decomposition(spark, odd):
    table = spark.read.parquet(table_path(odd, "embeddings"))
    vectors = {r.vec_id: r.embedding for r in table.collect() if r.embedding is not None
               and all(c is not None and math.isfinite(c) for c in r.embedding)}
    _check_whitening(queries.whitened_embeddings(spark, odd).collect(), vectors)


def test_whitening_of_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = {i: [float(c) for c in v] for i, v in enumerate(np.hstack([rng.normal(size=(200, 3)), np.zeros((200, 2))]))}
    vectors |= {1000 + i: vectors[0] for i in range(50)}
    bad = [(5000, None), (5001, []), (5002, [1.0, None, 0.0, 0.0, 0.0]), (5003, [float("nan")] * 5), (5004, [1.0, 2.0])]
    df = spark.createDataFrame([*vectors.items(), *bad], "vec_id long, embedding array<float>").withColumn("n", F.lit(1))
    _check_whitening(whitening.whiten(df).collect(), vectors)
    assert whitening.whiten(df.filter("vec_id >= 1000 AND vec_id < 5000")).collect() == []      # all equal
    assert whitening.whiten(df.limit(0)).collect() == []


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 1, 0, 0], [1e6, 1.0000001, 1, 1e-3, 0], [3, 3 - 1e-13, 1], [2], [0, 0]])
def test_spectrum_slicing_numbers_close_and_equal_eigenvalues(values):
    q, _ = np.linalg.qr(np.random.default_rng(7).standard_normal((len(values),) * 2))
    v = q @ np.diag(values).astype(float) @ q.T
    v = (v + v.T) / 2
    assert whitening.count_above(v, 0.9) == sum(x > 0.9 for x in values)
    got, vectors = whitening.leading_eigenpairs(v, 4)
    want = sorted([x for x in values if x > 0], reverse=True)[:4]
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-9)
    assert np.allclose(v @ vectors.T, vectors.T * got, atol=1e-8 * max(1, *values))


def test_spectrum_slicing_parts_crowded_eigenvalues():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        x = rng.normal(size=(4000, 48)) * rng.choice([1.0, 1.001, 3.0], 48)
        v = np.cov(x.T)
        got, vectors = whitening.leading_eigenpairs(v, 16)
        assert np.allclose(got, np.linalg.eigvalsh(v)[::-1][:16], rtol=1e-12)
        assert np.allclose(v @ vectors.T, vectors.T * got, atol=1e-11)


def _by_rules(url):
    """Host, path and the longest fitting rule, by plain Python."""
    rest = url.partition("://")[2] if url and "://" in url else ""
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(r), r, v) for v, r in url_filter.RULES
            if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_urls_follow_their_longest_rule(spark, odd):
    extra = ["http://ORG", "http://a.Example.org/es/x?y", "https://example.org/en/12#a", "ftp://notorg/x", "x://h?://org/",
             "a://b.com/de/\n1", "no scheme", "", None, "://", "https://www.example.com/fr/1/2/3//", "x://É.com/de/"]
    pages = spark.read.parquet(table_path(odd, "pages")).select("page_id", "url").unionByName(
        spark.createDataFrame([(100_000 + i, u) for i, u in enumerate(extra)], "page_id long, url string"))
    urls = {r.page_id: r.url for r in pages.collect()}
    got = url_filter.judge_urls(pages.withColumn("host", F.lit("clash"))).collect()
    assert len(got) == pages.count()
    for r in got:
        host, path, rule, verdict = _by_rules(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict in ("allow", "block") and verdict in (None, r.verdict)


def test_templates_learn_from_the_rules(spark):
    rules = (("block", "shop.test/ads/1"), ("allow", "shop.test/news/1"))
    urls = [f"http://shop.test/{kind}/{lead}{i}/item-{i}" for kind in ("ads", "news") for lead in (1, 2) for i in range(30)]
    urls += [f"http://new.test/{i}" for i in range(5)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r.page_id]: r for r in url_filter.judge_urls(pages, rules).collect()}
    learned = [(u, r) for u, r in got.items() if r.rule is None and "shop" in u]
    assert len(learned) == 60 and all((r.verdict == "block") == ("/ads/" in u) for u, r in learned)
    assert {r.template for _, r in learned} == {"/ads/*/*", "/news/*/*"}
    assert url_filter.judge_urls(pages.limit(0)).collect() == []


def test_url_verdicts_run_without_python_workers(spark, odd):
    plan = queries.page_url_verdicts(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan and "html" not in plan
