"""Ranked lexical search: a set of queries against every document, through an index stratified by length.

Documents whose length gives the same normaliser form a stratum. There a term's
contribution depends only on how often it occurs, so postings are kept by term
frequency and each contribution is computed once per frequency. The highest
frequency of each term bounds what a stratum can score; strata are visited from
the highest bound down, and left out once a query has better documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.decontamination import words_of
from parcelflow.llm.storage import stored

# Distinct terms of the queries that are searched in one pass over the documents.
BLOCK_TERMS = 200_000
PROFILE = "doc_id long, n long, terms array<int>, counts array<int>"
HIT = "query int, doc_id long, score long"


def term_weight(n_docs: int, df: int) -> int:
    """Weight of a term that `df` of `n_docs` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def normaliser(n_terms, n_docs, all_terms):
    """Length normaliser of a document: 100 at average length, and 10 at least."""
    return 10 + (90 * n_terms * n_docs) // all_terms


def impact(tf, m):
    """What a term's frequency counts for in a document with normaliser `m`, in millionths."""
    return (1_000_000_000 * tf) // (1000 * tf + 8 * m)


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, set[bytes]]]]:
    """(item_id, terms) of the items in blocks of about BLOCK_TERMS terms; rows that share an id are one item."""
    items = queries.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    block, size = [], 0
    for row in items.toLocalIterator():
        terms = set(words_of(row["text"]))
        if terms:
            block.append((row["item_id"], terms))
            size += len(terms)
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _profiles(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often each term of the vocabulary occurs in it."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                lengths.append(len(words))
                found = Counter(filter(None, map(number.get, words)))
                terms.append(list(found.keys()))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                names=["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, PROFILE)


class QuerySet:
    """The queries of a block: their terms one after another, with weights."""

    def __init__(self, terms: list[list[int]], weights: np.ndarray):
        self.terms = np.concatenate([np.array(t, np.int64) for t in terms])
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in terms])])
        self.weights = weights

    def __len__(self) -> int:
        return len(self.starts) - 1


class TopDocuments:
    """The best `k` documents of each query seen so far; equal scores by ascending id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = [np.empty(0, np.int64)] * queries
        self.ids = [np.empty(0, np.int64)] * queries
        # A query takes documents that reach this score.
        self.least = np.ones(queries, np.int64)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[query]
        scores = np.concatenate([self.scores[query], scores[good]])
        ids = np.concatenate([self.ids[query], ids[good]])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores[query], self.ids[query] = scores[best], ids[best]
        if len(best) == self.k:
            self.least[query] = scores[best[-1]]


class Stratum:
    """Documents with one normaliser: postings by term and frequency."""

    def __init__(self, m: int, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, n_terms: int):
        self.ids = ids
        order = np.lexsort((tf, term))
        self.doc, self.term = doc[order], term[order]
        frequencies, which = np.unique(tf[order], return_inverse=True)
        self.impacts = impact(frequencies, m)[which]
        self.starts = np.searchsorted(self.term, np.arange(n_terms + 1))
        # Postings of a term end with its highest frequency.
        held = self.starts[1:] > self.starts[:-1]
        self.highest = np.zeros(n_terms, np.int64)
        self.highest[held] = self.impacts[self.starts[1:][held] - 1]

    def bounds(self, queries: QuerySet) -> np.ndarray:
        """What no document here can exceed, per query."""
        parts = (queries.weights * self.highest)[queries.terms]
        return np.add.reduceat(parts, queries.starts[:-1])

    def scores(self, queries: QuerySet, query: int) -> np.ndarray:
        total = np.zeros(len(self.ids), np.int64)
        for t in queries.terms[queries.starts[query]:queries.starts[query + 1]]:
            part = slice(self.starts[t], self.starts[t + 1])
            total[self.doc[part]] += queries.weights[t] * self.impacts[part]
        return total


def _strata(batch: pa.RecordBatch, n_terms: int) -> list[Stratum]:
    """The strata in a batch of profiles that is sorted by normaliser."""
    ids, m = batch.column("doc_id").to_numpy(), batch.column("m").to_numpy()
    lists = batch.column("terms")
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    term = lists.flatten().to_numpy().astype(np.int64)
    tf = batch.column("counts").flatten().to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(ids)), np.diff(ends))
    cuts = [0, *(np.flatnonzero(np.diff(m)) + 1), len(m)]
    return [Stratum(int(m[a]), ids[a:b], doc[ends[a]:ends[b]] - a, term[ends[a]:ends[b]], tf[ends[a]:ends[b]], n_terms)
            for a, b in zip(cuts, cuts[1:]) if b > a]


def _search_block(docs: DataFrame, block: list[tuple[object, set[bytes]]], k: int) -> DataFrame:
    # Number 0 stands for words outside the vocabulary.
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*[terms for _, terms in block])), 1)}
    profiles = stored(_profiles(docs, vocabulary), "profiles")
    n_docs, all_terms = profiles.filter("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One entry for each term of the block at most.
    held = dict(profiles.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([0, *[term_weight(n_docs, held.get(i, 0)) for i in range(1, len(vocabulary) + 1)]], np.int64)
    queries = docs.sparkSession.sparkContext.broadcast(
        QuerySet([sorted(vocabulary[t] for t in terms) for _, terms in block], weights))
    m = F.lit(10) + F.expr(f"(90 * n * {n_docs}L) div {max(all_terms, 1)}L")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        top = TopDocuments(len(asked), k)
        for batch in batches:
            strata = _strata(batch, len(asked.weights))
            bounds = np.array([s.bounds(asked) for s in strata]).reshape(len(strata), len(asked))
            for query in range(len(asked)):
                for s in np.argsort(-bounds[:, query], kind="stable"):
                    if bounds[s, query] < top.least[query]:
                        break
                    top.add(query, strata[s].scores(asked, query), strata[s].ids)
        sizes = [len(s) for s in top.scores]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(asked)), sizes), pa.int32()), pa.array(np.concatenate(top.ids), pa.int64()),
                 pa.array(np.concatenate(top.scores), pa.int64())], names=["query", "doc_id", "score"])

    # Ranges of normaliser and id: one stratum may hold most documents and then spans several tasks.
    spread = (profiles.filter(F.size("terms") > 0).select(m.alias("m"), "doc_id", "terms", "counts")
              .repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id"))
    # No more than k rows for each query and task meet here.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = spread.mapInArrow(run, HIT).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` best documents for each query: (item_id, rank, doc_id, score), rank 1 being the best.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z in lower
    case. Queries go to the executors in blocks of bounded size, with one pass
    over the documents for each block. NULL and empty texts have no terms and
    are never found; queries without terms, or whose terms occur nowhere, give
    no rows. Queries that share an id are one query, NULL being an id too. Other
    columns of both tables are ignored.
    """
    spark = docs.sparkSession
    id_type = queries.schema["item_id"].dataType.simpleString()
    result = None
    for block in _query_blocks(queries):
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query int, item_id {id_type}")
        found = _search_block(docs, block, k).join(names, "query").select("item_id", "rank", "doc_id", "score")
        found = stored(found, "search-results")
        result = found if result is None else result.unionByName(found)
    return result if result is not None else spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
