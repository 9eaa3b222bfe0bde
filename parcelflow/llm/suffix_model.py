"""A probabilistic suffix tree over the words of a corpus that scores texts; a tree over letters spells rare words."""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import Scratch, shuffles_removed, stored, whole_text

DEPTH = 6
LEAST_SHARE = 1e-5
COMMON_SHARE = 2e-6
# Words before a word that its probability may depend on, and how often a run of words must occur to count.
WORDS_BEFORE = 2
LEAST_RUNS = 2
SIEVE_BITS = 26
# Hashes are dealt by their first bits into ranges of about so many tokens, at least 2 ** LEAST_BITS ranges.
TOKENS_IN_RANGE = 1_000_000
LEAST_BITS = 5
COUNTED_AT_ONCE = 400_000
BYTES_AT_ONCE = 8_000_000
REMEMBERED = 300_000
# Around the letters of a word; neither is a letter, as words hold no white space.
START, END = " ", "\n"
_LETTERS = 0x110000
END_OF_TEXT = b""


def _words(texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Words between ASCII white space, A-Z lower-cased, each text's end being a word.

    Returns the place of each word in the list of different words, that list, and
    where in the first each text starts.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.large_string()).fill_null("")))
    none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    ended = pc.if_else(pc.equal(trimmed, none), none, pc.binary_join_element_wise(trimmed, none, space))
    lists = pc.ascii_split_whitespace(ended)
    coded = lists.flatten().dictionary_encode()
    starts = np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))].astype(np.int64)
    return coded.indices.to_numpy(), coded.dictionary.cast(pa.large_binary()).to_pylist(), starts


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about BYTES_AT_ONCE, which bound the memory that word arrays take."""
    for batch in batches:
        rows = max(1, batch.num_rows * BYTES_AT_ONCE // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            # A copy, as Arrow's ascii_lower misreads slices that start later in an array.
            yield batch.take(pa.array(np.arange(start, min(start + rows, batch.num_rows))))


def _hashes(words: list[bytes]) -> np.ndarray:
    """What Spark's xxhash64 gives for each word."""
    return np.array([xxhash.xxh64_intdigest(w, 42) for w in words], np.uint64)


def _turned(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hashes of runs of `length` words, turned so that one more word can be added to them."""
    by = 13 * length
    return (hashes << np.uint64(by)) | (hashes >> np.uint64(64 - by))


def _runs(hashes: np.ndarray, starts: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to the longest: a key of the run of words that ends at each place, and whether its text has room.

    A run's key is that of the run without its last word, turned, xor that of the run without its first.
    """
    room = np.arange(hashes.size) - np.repeat(starts[:-1], np.diff(starts))
    keys = hashes
    for length in range(1, longest + 1):
        yield keys.view(np.int64), room >= length - 1
        keys = keys ^ _turned(np.r_[np.zeros(1, np.uint64), keys[:-1]], length)


def _packed(values: np.ndarray) -> bytes:
    """An array as bytes, all first bytes before all second ones, so that small numbers compress well."""
    return values.view(np.uint8).reshape(values.size, values.itemsize).T.tobytes()


def _unpacked(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The arrays of a column of packed ones, one after the other."""
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(p, np.uint8).reshape(width, -1).T.reshape(-1).view(kind) for p in packed.to_pylist() if p]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _unpacked_hashes(packed: pa.ChunkedArray) -> np.ndarray:
    parts = [np.cumsum(_unpacked(pa.chunked_array([[p]]), np.uint64), dtype=np.uint64) for p in packed.to_pylist() if p]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _dealt(hashes: np.ndarray, bits: int, *others: np.ndarray) -> Iterator[tuple[int, bytes, list[bytes]]]:
    """Hashes and what belongs to them, sorted and cut into ranges: (range, packed steps between hashes, packed others)."""
    order = np.argsort(hashes, kind="stable")
    hashes, others = hashes[order], [o[order] for o in others]
    cuts = np.flatnonzero(np.diff(hashes >> np.uint64(64 - bits))) + 1
    for start, stop in zip(np.r_[0, cuts].tolist(), np.r_[cuts, hashes.size].tolist()):
        if stop > start:
            steps = np.diff(hashes[start:stop], prepend=np.uint64(0))
            yield int(hashes[start] >> np.uint64(64 - bits)), _packed(steps), [_packed(o[start:stop]) for o in others]


def _range_bits(tokens: int) -> int:
    return max(LEAST_BITS, math.ceil(math.log2(max(tokens, 1) / TOKENS_IN_RANGE)))


def _flushed(totals: Counter, names: list[str], types: list, split) -> pa.RecordBatch:
    keys = [split(k) for k in totals]
    columns = [pa.array([k[i] for k in keys], t) for i, t in enumerate(types)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(totals.values(), pa.int64())], names=[*names, "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, the end of each text being a word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()
        for batch in _parts(batches):
            places, kinds, _ = _words(batch.column("text"))
            totals.update(dict(zip(kinds, np.bincount(places, minlength=len(kinds)).tolist())))
            if len(totals) >= COUNTED_AT_ONCE:
                yield _flushed(totals, ["word"], [pa.binary()], lambda w: (w,))
                totals.clear()
        yield _flushed(totals, ["word"], [pa.binary()], lambda w: (w,))

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _context_counts(words: DataFrame, depth: int) -> DataFrame:
    """(context, letter, n): in how many different words each letter follows each run of up to `depth` letters.

    Only each letter with its longest context is counted in the words; shorter
    contexts add up from those.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()
        for batch in batches:
            for word in batch.column("word").to_pylist():
                totals.update(letters_of(word, depth))
                if len(totals) >= COUNTED_AT_ONCE:
                    yield _flushed(totals, ["letters"], [pa.string()], lambda k: (k,))
                    totals.clear()
        yield _flushed(totals, ["letters"], [pa.string()], lambda k: (k,))

    longest = (words.filter(F.octet_length("word") > 0).mapInArrow(count, "letters string, n long")
               .groupBy("letters").agg(F.sum("n").alias("n")))
    return (longest.select("letters", "n", F.explode(F.sequence(F.lit(1), F.length("letters"))).alias("from"))
            .groupBy(F.expr("substring(letters, from, length(letters) - from)").alias("context"),
                     F.expr("substring(letters, -1, 1)").alias("letter")).agg(F.sum("n").alias("n")))


def letters_of(word: bytes, depth: int) -> list[str]:
    """Each letter of a word and its end, after up to `depth` letters before it."""
    line = START + word.decode() + END
    return [line[max(0, at - depth):at + 1] for at in range(1, len(line))]


class _Letters(dict):
    """Steps along the letters of words, each kept once found; bounded.

    Of the letters before a letter, only the end that begins some node's context
    can matter, now or later. Such an end with the letter after it leads to the
    letter's log10 probability and to the end that matters next.
    """

    def __init__(self, tree: SuffixTree):
        super().__init__()
        self.tree = tree
        self.begun = {context[:size] for context in tree.nodes for size in range(1, len(context) + 1)}

    def end(self, letters: str) -> str:
        """The longest end of the letters that begins a context."""
        return next((letters[at:] for at in range(len(letters)) if letters[at:] in self.begun), "")

    def __missing__(self, letters: str) -> tuple[float, str]:
        score = math.log10(self.tree.chance(self.tree.state(letters[:-1]), letters[-1]))
        if len(self) >= REMEMBERED:
            self.clear()
        self[letters] = step = score, self.end(letters)
        return step


class SuffixTree:
    """Next-letter distributions of the contexts that differ enough from their shorter ones.

    A context keeps its node if its letters' log-likelihood gains over its
    longest kept suffix more than its parameters cost (half the log of the
    sample for each). A node gives letters it has seen their share, and leaves the
    rest to the suffix in proportion to the number of different letters seen.
    """

    def __init__(self, counts: dict[str, dict[str, int]], texts: int, tokens: int):
        self.nodes: dict[str, tuple[dict[str, float], float, str | None]] = {}
        size = max(2, sum(counts.get("", {}).values()))
        self.depth = 0
        self._letters: _Letters | None = None
        for context in sorted(counts, key=lambda c: (len(c), c)):
            seen = counts[context]
            total, kinds = sum(seen.values()), len(seen)
            shorter = self.state(context[1:]) if context else None
            rest = kinds / (total + kinds)
            chances = {x: n / (total + kinds) + rest * self.chance(shorter, x) for x, n in seen.items()}
            if context:
                gain = sum(n * math.log(chances[x] / self.chance(shorter, x)) for x, n in seen.items())
                if gain <= kinds * math.log(size) / 2:
                    continue
            self.nodes[context] = (chances, rest, shorter)
            self.depth = max(self.depth, len(context))
        self.ends = math.log10(max(texts, 1) / max(tokens, 2))
        self.goes_on = math.log10(1 - min(0.999999, max(texts, 1) / max(tokens, 2)))

    def state(self, history: str) -> str | None:
        """The longest suffix of the history that has a node."""
        for first in range(max(0, len(history) - self.depth), len(history) + 1):
            if history[first:] in self.nodes:
                return history[first:]
        return None

    def chance(self, state: str | None, letter: str) -> float:
        """Probability of the letter after a state."""
        left = 1.0
        while state is not None:
            chances, rest, shorter = self.nodes[state]
            if letter in chances:
                return left * chances[letter]
            left *= rest
            state = shorter
        return left / _LETTERS

    def word(self, word: bytes) -> float:
        """log10 probability of one word, or of the end of the text, after any other word."""
        if word == END_OF_TEXT:
            return self.ends
        if self._letters is None:
            self._letters = _Letters(self)
        steps, scores, before = self._letters, [], self._letters.end(START)
        for letter in word.decode() + END:
            score, before = steps[before + letter]
            scores.append(score)
        return self.goes_on + sum(scores)

    def __getstate__(self):
        return self.__dict__ | {"_letters": None}


def learn_suffix_tree(words: DataFrame, depth: int = DEPTH, least_share: float = LEAST_SHARE) -> SuffixTree:
    """Fit the tree to counted words.

    A context needs `least_share` of all letters, so at most `depth / least_share`
    contexts reach the driver, whatever the corpus' size.
    """
    no_word = F.octet_length("word") == 0
    sums = words.agg(F.sum("n"), F.sum(F.when(no_word, F.col("n"))),
                     F.sum(F.when(~no_word, F.char_length(F.col("word").cast("string")) + 1))).first()
    each = (_context_counts(words, depth).groupBy("context")
            .agg(F.sum("n").alias("total"), F.collect_list(F.struct("letter", "n")).alias("letters"))
            .filter(F.col("total") >= max(2.0, least_share * (sums[2] or 0))).select("context", "letters"))
    kept = {r["context"]: {x["letter"]: x["n"] for x in r["letters"]} for r in each.collect()}
    return SuffixTree(kept, sums[1] or 0, sums[0] or 0)


def _spelled(words: DataFrame, tree) -> DataFrame:
    """Counted words with `spelled`, their log10 probability by the broadcast tree."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = [tree.value.word(w) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(chances, pa.float64())],
                                             names=["word", "n", "spelled"])

    return words.select("word", "n").mapInArrow(spell, "word binary, n long, spelled double")


def _sieve(keys: DataFrame):
    """A broadcast bitmap of fixed size that lets all `hash` values of a table through, and few others."""
    low = F.col("hash").bitwiseAND(F.lit((1 << SIEVE_BITS) - 1))
    found = (keys.groupBy(F.shiftright(low, 6).alias("place"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bits)


def _bitmap(keys: np.ndarray) -> np.ndarray:
    """What `_sieve` gives for keys on the driver."""
    bits = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    np.bitwise_or.at(bits, (keys & ((1 << SIEVE_BITS) - 1)) >> 6, np.int64(1) << (keys & 63))
    return bits


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bits[(keys & ((1 << SIEVE_BITS) - 1)) >> 6] >> (keys & 63)) & 1 == 1


def _count_runs(texts: DataFrame, length: int, shorter: DataFrame, bits: int) -> DataFrame:
    """(hash, context, rest, n) of runs of `length` words that occur LEAST_RUNS times.

    `context` is the run without its last word, `rest` the run without its first;
    both are in `shorter`, as they occur at least as often. Runs travel as sorted
    arrays, a range of hashes at a time.
    """
    sieve = _sieve(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            places, kinds, starts = _words(batch.column("text"))
            (less, _), (keys, room) = list(_runs(_hashes(kinds)[places], starts, length))[-2:]
            known = _passes(sieve.value, less)
            at = np.flatnonzero(room & known & np.r_[False, known[:-1]])
            found, first, n = np.unique(keys[at].view(np.uint64), return_index=True, return_counts=True)
            rows = [(k, h, *o) for k, h, o in _dealt(found, bits, less[at[first] - 1], n.astype(np.uint32))]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], names=["range", "hashes", "contexts", "counts"])

    def add_up(runs: pa.Table) -> pa.Table:
        found, first, place = np.unique(_unpacked_hashes(runs["hashes"]), return_index=True, return_inverse=True)
        n = np.bincount(place, _unpacked(runs["counts"], np.uint32)).astype(np.int64)
        more = np.flatnonzero(n >= LEAST_RUNS)
        found, contexts = found[more], _unpacked(runs["contexts"], np.uint64)[first[more]]
        rest = found ^ _turned(contexts, length - 1)
        return pa.table({"hash": found.view(np.int64), "context": contexts.view(np.int64), "rest": rest.view(np.int64),
                         "n": n[more]})

    return (texts.select("text").mapInArrow(count, "range int, hashes binary, contexts binary, counts binary")
            .groupBy("range").applyInArrow(add_up, "hash long, context long, rest long, n long"))


def learn_runs(texts: DataFrame, words: DataFrame, bits: int, before: int = WORDS_BEFORE) -> DataFrame:
    """The suffix tree over words, as (hash, n, value) of runs of words.

    `words` has the `hash`, `n` and `chance` of each word that occurs LEAST_RUNS times;
    runs are counted in 2 ** `bits` ranges of hashes.
    A context gives each word that followed it more than once its count less one,
    and leaves the rest to the context without its first word. It has a node if it
    foretells its own next words, each left out in turn, better than that shorter
    context does; nothing in this depends on the corpus' size.

    The log10 probability of a text is that of its words by themselves plus the
    values of all runs in it: a context's value is what it leaves to the shorter
    one, a longer run's value is what its last word gains over that.
    """
    known, parts, scratch = words, [], Scratch(texts.sparkSession)
    passing = Scratch(texts.sparkSession)
    for length in range(2, before + 2):
        lower = known.select(F.col("hash").alias("rest"), F.col("chance").alias("lower"))
        totals = known.select(F.col("hash").alias("context"), F.col("n").alias("total"))
        counted = passing.stored(_count_runs(texts, length, known, bits), "counts")
        seen = passing.stored(counted.join(lower, "rest").join(totals, "context"), "runs")
        sums = seen.groupBy("context").agg((F.first("total") - F.sum(F.col("n") - 1)).alias("kinds"),
                                           (F.first("total") - F.sum("n")).alias("single"))
        left_out = (F.col("n") - 2 + F.col("kinds") * F.col("lower")) / (F.col("total") - 1) / F.col("lower")
        alone = F.when(F.col("single") > 0, F.col("single") * F.log10((F.col("kinds") - 1) / (F.col("total") - 1)))
        nodes = scratch.stored(
            seen.join(sums, "context").groupBy("context", "total", "kinds", "single")
            .agg(F.sum(F.col("n") * F.log10(left_out)).alias("gain"))
            .filter(F.col("gain") + F.coalesce(alone, F.lit(0.0)) > 1e-9)
            .select("context", "total", "kinds", F.log10(F.col("kinds") / F.col("total")).alias("left")), "nodes")
        chance = (F.col("n") - 1 + F.col("kinds") * F.col("lower")) / F.col("total")
        runs = scratch.stored(seen.join(nodes.drop("total"), "context", "left").select(
            "hash", "n", F.coalesce(chance, "lower").alias("chance"),
            (F.log10(chance / F.col("lower")) - F.col("left")).alias("value")), "runs")
        parts += [runs.filter("value is not null").select("hash", "n", "value"),
                  nodes.select(F.col("context").alias("hash"), F.col("total").alias("n"), F.col("left").alias("value"))]
        passing.clear()
        known = runs.select("hash", "n", "chance")
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    result = stored(values.groupBy("hash").agg(F.max("n").alias("n"), F.sum("value").alias("value")), "values")
    scratch.clear()
    return result


# What the rows of ASKED hold: a text's own sums, hashes that texts ask for, or the numbers that hashes have.
TEXT, RARE_WORD, RARE_RUN, WORD, RUN = range(5)
ASKED = ("range int, kind int, row long, hashes binary, rows binary, numbers binary, "
         "doc_id long, n_tokens long, n_known long, logs double, score double")
_ASKED = pa.schema([("range", pa.int32()), ("kind", pa.int32()), ("row", pa.int64()), ("hashes", pa.binary()),
                    ("rows", pa.binary()), ("numbers", pa.binary()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                    ("n_known", pa.int64()), ("logs", pa.float64()), ("score", pa.float64())])


def _batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The columns in the shape of ASKED, all others NULL."""
    size = len(columns["range"])
    return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(size, f.type) for f in _ASKED],
                                      schema=_ASKED)


def _hash_rows(bits: int, kind: int, hashes: np.ndarray, numbers: np.ndarray | None = None,
               rows: np.ndarray | None = None, first: int = 0) -> pa.RecordBatch:
    """One row for each range of hashes, with their numbers and with the rows they stand in, counted from the first."""
    given = {name: x for name, x in (("rows", rows), ("numbers", numbers)) if x is not None}
    dealt = list(_dealt(hashes, bits, *given.values()))
    columns = {"range": pa.array([d[0] for d in dealt], pa.int32()), "kind": pa.array([kind] * len(dealt), pa.int32()),
               "row": pa.array([first] * len(dealt), pa.int64()), "hashes": pa.array([d[1] for d in dealt], pa.binary())}
    return _batch(columns | {name: pa.array([d[2][k] for d in dealt], pa.binary()) for k, name in enumerate(given)})


def _offered(bits: int, kind: int, column: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes with the numbers in one column, many batches at a time."""
    held: list[pa.RecordBatch] = []

    def flushed() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        held.clear()
        return _hash_rows(bits, kind, table["hash"].to_numpy().view(np.uint64), table[column].to_numpy())

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= COUNTED_AT_ONCE:
            yield flushed()
    if held:
        yield flushed()


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score each document by a suffix tree over words, learned from `training`.

    Returns doc_id, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (add-one word frequencies) and score (the model), both log10
    probabilities of the whole text, lower-cased, with its end. Each word is scored
    from the longest run of words before it that has a node in the tree, see
    `learn_runs`. Under the tree lie word frequencies: a discount comes off every
    word's count, and what that frees goes to all words as a tree over letters
    spells them. Words and runs with COMMON_SHARE of all tokens or more, at most
    1 / COMMON_SHARE of each length, go to every task; all others meet their values
    where Spark brings equal ranges of hashes together.

    NULL reads as the empty text, which is one token; repeated rows are scored
    each; an empty training table gives every text a finite score.
    """
    spark = docs.sparkSession
    with shuffles_removed(spark):
        words = stored(count_words(training), "words")
        tokens, kinds, once, twice = words.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count(F.when(F.col("n") == 1, 1)),
            F.count(F.when(F.col("n") == 2, 1))).first()
        bits = _range_bits(tokens)
        discount = once / (once + 2 * twice) if once and twice else 0.5
        freed = discount * kinds if tokens else 1.0
        size = max(tokens, 1)
        tree = spark.sparkContext.broadcast(learn_suffix_tree(words))
        share = (F.greatest(F.col("n") - discount, F.lit(0.0)) + freed * F.pow(F.lit(10.0), F.col("spelled"))) / size
        repeated = stored(_spelled(words.filter(F.col("n") >= LEAST_RUNS), tree)
                          .select("word", F.xxhash64("word").alias("hash"), "n", share.alias("chance")), "repeated")
        values = learn_runs(training, repeated.drop("word"), bits)
        often = F.col("n") >= max(2.0, COMMON_SHARE * tokens)
        common = repeated.filter(often).select("word", "n", "chance").toArrow()
        runs = values.filter(often).select("hash", "value").orderBy("hash").toArrow()
        others = values.filter(~often).select("hash", "value")
        sieve = _sieve(others)
    # A word without a place reads the last entry, which adds nothing.
    shared = spark.sparkContext.broadcast((
        {w: k for k, w in enumerate(common["word"].to_pylist())},
        np.append(common["n"].to_numpy(), 0), np.append(common["chance"].to_numpy(), 1.0),
        runs["hash"].to_numpy(), runs["value"].to_numpy(), _bitmap(runs["hash"].to_numpy())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, times, shares, run_keys, run_values, run_bits = shared.value
        spellings: dict[bytes, float] = {}
        for batch in _parts(batches):
            at, found, starts = _words(batch.column("text"))
            hashes = _hashes(found)
            place = np.array([places.get(w, -1) for w in found], np.int64)
            new = [w for w, k in zip(found, place) if k < 0 and w not in spellings]
            if len(spellings) + len(new) > REMEMBERED:
                spellings.clear()
                new = [w for w, k in zip(found, place) if k < 0]
            spellings.update((w, tree.value.word(w)) for w in new)
            spelled = np.array([spellings[w] if k < 0 else 0.0 for w, k in zip(found, place)], np.float32)
            known = (place >= 0)[at]
            sums = np.log10(shares[place])[at]
            text = np.repeat(np.arange(batch.num_rows, dtype=np.uint32), np.diff(starts))
            keys, owners = [], []
            for key, room in _runs(hashes[at], starts, WORDS_BEFORE + 1):
                likely = np.flatnonzero(room & _passes(run_bits, key))
                spot = np.searchsorted(run_keys[:-1], key[likely])
                hit = run_keys[spot] == key[likely] if run_keys.size else np.zeros(0, bool)
                sums[likely[hit]] += run_values[spot[hit]]
                room[likely[hit]] = False
                more = np.flatnonzero(room & _passes(sieve.value, key))
                keys.append(key[more])
                owners.append(text[more])
            rare = np.flatnonzero(~known)

            def total(of: np.ndarray) -> pa.Array:
                return pa.array(np.bincount(text, of, batch.num_rows))

            rows = batch.column("row")
            yield _batch({
                "range": pa.array(rows.to_numpy() & ((1 << bits) - 1), pa.int32()),
                "kind": pa.array(np.full(batch.num_rows, TEXT, np.int32)), "row": rows, "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(np.diff(starts)), "n_known": total(known).cast(pa.int64()),
                "logs": total(np.log10(times[place] + 1)[at]), "score": total(sums)})
            first = rows[0].as_py() if batch.num_rows else 0
            yield _hash_rows(bits, RARE_WORD, hashes[at[rare]], spelled[at[rare]], text[rare], first)
            yield _hash_rows(bits, RARE_RUN, np.concatenate(keys).view(np.uint64), None, np.concatenate(owners), first)

    def answer(asked: pa.Table) -> pa.Table:
        def part(kind: int) -> pa.Table:
            return asked.filter(pc.equal(asked["kind"], kind))

        def found(kind: int, values: type, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            """The value of each query's hash, 0 without one, and the row that it belongs to."""
            table = part(kind)
            hashes, numbers = _unpacked_hashes(table["hashes"]), _unpacked(table["numbers"], values)
            order = np.argsort(hashes)
            hashes, numbers = np.append(hashes[order], 0), np.append(numbers[order], 0)
            wanted = _unpacked_hashes(queries["hashes"])
            spot = np.searchsorted(hashes[:-1], wanted)
            sizes = [len(r) // 4 for r in queries["rows"].to_pylist()]
            rows = np.repeat(queries["row"].to_numpy(), sizes) + _unpacked(queries["rows"], np.uint32)
            return np.where(hashes[spot] == wanted, numbers[np.minimum(spot, numbers.size - 1)], 0), rows

        rare, run = part(RARE_WORD), part(RARE_RUN)
        n, word_rows = found(WORD, np.int64, rare)
        value, run_rows = found(RUN, np.float64, run)
        spelled = _unpacked(rare["numbers"], np.float32).astype(np.float64)
        gained = np.log10((np.maximum(n - discount, 0) + freed * 10.0 ** spelled) / size)
        rows, place = np.unique(np.concatenate([word_rows, run_rows]).astype(np.int64), return_inverse=True)
        of_word, of_run = place[:n.size], place[n.size:]
        sums = pa.table({
            "row": rows, "doc_id": pa.nulls(rows.size, pa.int64()), "n_tokens": np.zeros(rows.size, np.int64),
            "n_known": np.bincount(of_word, n > 0, rows.size).astype(np.int64),
            "logs": np.bincount(of_word, np.log10(n + 1), rows.size),
            "score": np.bincount(of_word, gained, rows.size) + np.bincount(of_run, value, rows.size)})
        texts = part(TEXT).select(sums.column_names)
        return pa.concat_tables([texts, sums.cast(texts.schema)])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       whole_text().alias("text"))
    counts = words.filter(~often).select(F.xxhash64("word").alias("hash"), "n")
    sums = (rows.mapInArrow(score, ASKED)
            .unionByName(counts.mapInArrow(functools.partial(_offered, bits, WORD, "n"), ASKED))
            .unionByName(others.mapInArrow(functools.partial(_offered, bits, RUN, "value"), ASKED))
            .groupBy("range").applyInArrow(
                answer, "row long, doc_id long, n_tokens long, n_known long, logs double, score double")
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"),
                                *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "logs", "score")]))
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * math.log10(tokens + kinds + 1)).alias("base_score"), "score")
