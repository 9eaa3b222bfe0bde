"""Toxicity scores of documents from a learned lexicon, misspellings of its terms and the words around them."""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import stored, whole_text

WORD = re.compile(r"\w+")
TRAINING_ROWS = 20_000
STEM_LETTERS = (4, 5, 6)
CONTEXT_WORDS = 8
REMEMBERED_WORDS = 300_000
_QUOTES = re.compile("[\"“”„«»]")
# Words that report what others said, and words that address the reader.
REPORTING = frozenset("""said says say wrote writes called calls quote quoted quotes quoting term word phrase slur insult
according reported alleged dijo llamó palabra escribió sagte schrieb nannte wort dit écrit appelé mot terme""".split())
ADDRESSING = frozenset("you your youre yourself u du dich dein ihr euch tu te ti vous toi votre usted eres".split())


class LexiconTrie:
    """Terms in a trie, searched with a Levenshtein automaton.

    Terms ending in `*` match every word that starts with them.
    """

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.stems = {t[:-1]: w for t, w in weights.items() if t.endswith("*")}
        self.root: dict = {}
        self.heads, self.tails, self.longest = set(), set(), 0
        for term in weights:
            if not term.endswith("*") and len(term) >= 5:
                node = self.root
                for letter in term:
                    node = node.setdefault(letter, {})
                node[""] = term
                half = len(term) // 2
                self.longest = max(self.longest, len(term))
                self.heads.add(term[:half])
                self.tails.add(term[half:])

    def exact(self, word: str) -> float:
        """The weight of the word itself or of the heaviest stem that starts it; 0 if neither is a term."""
        return max([self.weights.get(word, 0.0), *(self.stems.get(word[:n], 0.0) for n in STEM_LETTERS)])

    def misspelled(self, word: str) -> float:
        """The weight of the heaviest term at one edit from the word; 0 if there is none.

        The automaton first reads letters that trie and word share. From each place
        on that path it takes one edit, after which the rest must follow exactly. One
        edit leaves one half of a term as it was, which rules out most words.
        """
        size = len(word)
        if size > self.longest + 1:
            return 0.0
        if not (any(word[:n] in self.heads for n in range((size - 1) // 2, (size + 1) // 2 + 1))
                or any(word[-n:] in self.tails for n in range(size // 2, size // 2 + 2))):
            return 0.0
        letters = [*word, ""]                                     # "" leads from a node to the term that ends there
        best, node = 0.0, self.root
        for at, letter in enumerate(letters):
            after = letters[at + 1] if letter else None
            if after in node:                                     # a letter too many
                best = max(best, self._ending(node, letters[at + 1:]))
            for other, below in node.items():
                if other and letter in below:                     # a letter left out
                    best = max(best, self._ending(below, letters[at:]))
                if other and after in below:                      # another letter
                    best = max(best, self._ending(below, letters[at + 1:]))
            node = node.get(letter)
            if node is None:
                break
        return best

    def _ending(self, node: dict, letters: list[str]) -> float:
        """The weight of the term that the letters lead to; 0 if they lead nowhere."""
        for letter in letters:
            node = node.get(letter)
            if node is None:
                return 0.0
        return self.weights[node]


class _Words(dict):
    """(weight, misspelled) of words met so far, None for words that are no terms; bounded."""

    def __init__(self, trie: LexiconTrie):
        super().__init__()
        self.trie = trie

    def __missing__(self, word: str):
        weight = self.trie.exact(word)
        close = 0.0 if weight or len(word) < 4 else self.trie.misspelled(word)
        found = (weight, False) if weight else (close, True) if close else None
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found
        return found


@dataclass
class ToxicityModel:
    """A lexicon with weights, and the logistic weights of what is found with it in a text."""

    lexicon: dict[str, float]
    weights: list[float] = field(default_factory=lambda: [-3.0, 1.0, 0.5, 0.0, 0.0])

    def __post_init__(self):
        self._words = None

    def __getstate__(self):
        return {"lexicon": self.lexicon, "weights": self.weights, "_words": None}

    def features(self, text: str) -> list[float]:
        """Bias, then the weights of terms, of misspelled terms and of quoted terms, and the terms' density."""
        if self._words is None:
            self._words = _Words(LexiconTrie(self.lexicon))
        lower = text.lower()
        words = WORD.findall(lower)
        known = self._words
        hits = [(k, known[w]) for k, w in enumerate(words) if known[w]]
        if not hits:
            return [1.0, 0.0, 0.0, 0.0, 0.0]
        places = [m.start() for m in WORD.finditer(lower)]
        quotes = [m.start() for m in _QUOTES.finditer(lower)]
        sums = [0.0, 0.0, 0.0]
        for k, (weight, misspelled) in hits:
            quoted = self._quotation(words, places, quotes, k)
            sums[int(misspelled)] += weight * (1 - quoted)
            sums[2] += weight * quoted
        return [1.0, *map(math.log1p, sums), math.log1p(100 * len(hits) / len(words))]

    @staticmethod
    def _quotation(words: list[str], places: list[int], quotes: list[int], k: int) -> float:
        """From 0, meant by the writer, to 1, quoted: by quote marks on both sides and words in the window."""
        first, last = max(0, k - CONTEXT_WORDS), min(len(words), k + CONTEXT_WORDS + 1)
        around = words[first:last]
        end = places[last] if last < len(places) else places[-1] + len(words[-1]) + 2
        here = bisect(quotes, places[k])
        before = here > 0 and quotes[here - 1] >= places[first] - 2
        after = here < len(quotes) and quotes[here] <= end
        score = 0.6 * (before and after) + 0.4 * any(w in REPORTING for w in around)
        return score * (0.5 if any(w in ADDRESSING for w in around) else 1.0)

    def score(self, text: str) -> float:
        """Probability that the text is toxic."""
        total = sum(w * x for w, x in zip(self.weights, self.features(text)))
        return 1 / (1 + math.exp(-max(-40.0, min(40.0, total))))


def _terms(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) >= n}


def _learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Terms and stems that mark toxic texts, with their log-odds.

    A term must pass a likelihood-ratio test whose bar rises with the number of
    terms tried, so that rare words of a few texts do not get in. All terms that
    pass are kept; the labelled sample bounds them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = (Counter(), Counter())
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                totals[label].update(_terms(text))
            terms = list(totals[0] | totals[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *[pa.array([t[x] for x in terms], pa.int64()) for t in totals]],
                names=["term", "clean", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return {}
    counts = (sample.mapInArrow(count, "term string, clean long, toxic long").groupBy("term")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    share = toxic / (toxic + clean)
    seen = F.col("clean") + F.col("toxic")
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / (seen * share))
                 + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen * (1 - share)))).otherwise(0))
    counts = stored(counts.filter(seen > 1), "terms")
    bar = 2 * math.log(max(2, counts.count())) + 1
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    rows = (counts.filter(F.col("toxic") > 0).select("term", ratio.alias("ratio"), odds.alias("odds"))
            .filter((F.col("ratio") >= bar) & (F.col("odds") >= 2)))
    return {r["term"]: r["odds"] for r in rows.collect()}


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> list[float]:
    """Logistic regression by Newton's method, with a small penalty on all weights but the bias."""
    weights = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [penalty] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge @ weights
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, slope)
        weights -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights.tolist()


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from up to about `rows` labelled documents (doc_id, toxic 0/1), chosen by a hash of their id.

    Only this sample bounds the training; equal texts count once. Without
    labels of both kinds the lexicon is empty and every score is the same.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"))
    part = min(1.0, rows / max(1, labels.count()))
    chosen = labels.filter(F.xxhash64("doc_id") <= F.lit(min((1 << 63) - 1, int((part - 0.5) * (1 << 64)))))
    sample = (docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")
              .groupBy("text").agg(F.max("toxic").alias("toxic")))
    sample = stored(sample, "labelled")
    model = ToxicityModel(_learn_lexicon(sample))
    if model.lexicon:
        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [model.features(t) for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column("toxic")],
                                                 names=["x", "toxic"])
        found = sample.mapInArrow(measure, "x array<double>, toxic int").collect()
        model.weights = _fit_logistic(np.array([r["x"] for r in found]), np.array([r["toxic"] for r in found]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity` (0 to 1) to each document; its whole text is read.

    NULL reads as the empty text, which gets the score of a text without terms.
    Other columns are kept; one named `toxicity` is replaced.
    """
    docs = docs.drop("toxicity")
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*names, "toxicity"])

    return docs.mapInArrow(score, docs.withColumn("toxicity", F.lit(0.0)).schema)
