"""Personal data in texts: patterns, word lists and context vote, and a classifier learned from the votes decides."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import whole_text

KINDS = ["email", "ip", "card", "phone"]
# Stands for the one space or hyphen between two digits of a card number.
_JOINT = "\ue000"
_LOCAL = "A-Za-z0-9._%+-"
STRICT = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": rf"[0-9][0-9{_JOINT}]+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Cheap signs without which a text has no match.
SIGNS = {
    "email": lambda t: t.contains("@"),
    "ip": lambda t: t.rlike(r"[0-9]\.[0-9]+\.[0-9]"),
    "card": lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"),
    "phone": lambda t: t.contains("+"),
}
# Other spellings of the same data, taken only if the classifier finds them likely.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}"
             r"(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9.])[0-9]{4}(?:[./][0-9]{4}){3}(?![0-9.])",
    "phone": r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
LOOSE_SIGNS = {
    "email": lambda t: t.contains("(at)") | t.contains("[at]"),
    "ip": lambda t: t.rlike(r"(?:[0-9A-Fa-f]{1,4}:){7}"),
    "card": lambda t: t.rlike(r"[0-9]{4}[./][0-9]{4}[./][0-9]{4}"),
    "phone": lambda t: t.rlike(r"[0-9]{3}[ .-][0-9]{4}"),
}
# Gazetteer: common top-level domains; networks that belong to no person; card issuers' first digits.
KNOWN = {
    "email": r"(?i)(?:\.|dot[)\]] ?)(?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|nl|uk|us|ca|ch|at|be|mx|ar|br)$",
    "ip": r"^(?!0|10\.|127\.|255\.|192\.168\.|169\.254\.|22[4-9]\.|23[0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[4-7]|6)",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
}
# Words shortly before a span that speak for or against personal data.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|correo|kontakt|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|client|login|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|tarjeta|carte|karte)\b",
    "phone": r"(?i)\b(?:tel|phone|call|mobile|cell|fax|telefon|teléfono|téléphone)\b",
}
AGAINST = r"(?i)\b(?:version|section|isbn|issn|order|invoice|serial|build|release|page|part no)\b"
CONTEXT_CHARS = 30


def _located(text: Column, pattern: str) -> Column:
    """Array of (value, start): the leftmost non-overlapping matches with their place in code points."""
    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
                    F.transform(F.split(text, pattern, -1), lambda p: F.length(p)).alias("between"))

    def place(b: Column) -> Column:
        def start(value: Column, k: Column) -> Column:
            gaps = F.aggregate(F.slice(b["between"], F.lit(1), k + 1), F.lit(0), lambda s, n: s + n)
            past = F.aggregate(F.slice(b["values"], F.lit(1), k), F.lit(0), lambda s, v: s + F.length(v))
            return F.struct(value.alias("value"), (gaps + past).alias("start"))
        return F.transform(b["values"], start)

    return F.get(F.transform(F.array(both), place), F.lit(0))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    places = F.sequence(F.lit(0), F.length(number) - 1)

    def add(total: Column, k: Column) -> Column:
        d = F.substring(number, F.length(number) - k, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(places, F.lit(0), add) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False))),
    "card": lambda v: F.length(_digits(v)).between(14, 19) & _luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}
_CANDIDATES = "array<struct<start:int,stop:int,kind:int,strict:int,known:int,context:int>>"


def _votes(text: Column, found: Column, kind: str, strict: bool) -> Column:
    """Candidates with what each labeler says: strict pattern 0/1, word list 0/1, context -1/0/1."""
    def vote(m: Column) -> Column:
        before = F.substring(text, F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                             F.least(m["start"], F.lit(CONTEXT_CHARS)))
        context = F.when(before.rlike(CUES[kind]), 1).when(before.rlike(AGAINST), -1).otherwise(0)
        return F.struct(m["start"].alias("start"), (m["start"] + F.length(m["value"])).alias("stop"),
                        F.lit(KINDS.index(kind)).alias("kind"), F.lit(int(strict)).alias("strict"),
                        m["value"].rlike(KNOWN[kind]).cast("int").alias("known"), context.alias("context"))
    return F.transform(found, vote)


def candidates(text: Column) -> Column:
    """All spans that may be personal data, with the labelers' votes, ordered by start and kind."""
    none = F.array().cast(_CANDIDATES)
    joined = F.regexp_replace(F.translate(text, _JOINT, "x"), r"(?<=[0-9])[\x20-](?=[0-9])", _JOINT)
    sure = F.concat(*[
        F.when(SIGNS[k](text), _votes(text, F.filter(_located(joined if k == "card" else text, STRICT[k]),
                                                     lambda m: _VALID[k](m["value"])), k, True)).otherwise(none)
        for k in KINDS])
    more = F.concat(*[F.when(LOOSE_SIGNS[k](text), _votes(text, _located(text, LOOSE[k]), k, False)).otherwise(none)
                      for k in KINDS])

    def apart(found: Column) -> Column:
        free = F.filter(found["more"], lambda m: ~F.exists(
            found["sure"], lambda s: (s["start"] < m["stop"]) & (m["start"] < s["stop"])))
        return F.array_sort(F.concat(found["sure"], free))

    return F.get(F.transform(F.array(F.struct(sure.alias("sure"), more.alias("more"))), apart), F.lit(0)).cast(_CANDIDATES)


def fit_votes(counts: dict[tuple[int, int, int, int], int], rounds: int = 50) -> dict[tuple, float]:
    """Probability of personal data for each (kind, strict, known, context) pattern of votes.

    Expectation-maximisation over the counted patterns estimates how often each
    labeler votes each way on personal data and on other text. The resulting
    probabilities train a logistic classifier on the votes, whose values are
    returned. Input has at most one entry for each pattern, however many spans.
    """
    if not counts:
        return {}
    belief = {p: 0.9 if p[1] + p[2] + p[3] >= 2 else 0.5 if p[1] + p[2] + p[3] == 1 else 0.1 for p in counts}
    for _ in range(rounds):
        share, rate = [1.0, 1.0], [{}, {}]
        for p, n in counts.items():
            for side, b in enumerate((1 - belief[p], belief[p])):
                share[side] += n * b
                for labeler in (1, 2, 3):
                    rate[side][labeler, p[labeler]] = rate[side].get((labeler, p[labeler]), 0.5) + n * b
        for p in counts:
            odds = [math.log(share[s]) + sum(math.log(rate[s][k, p[k]] / (share[s] + 1)) for k in (1, 2, 3))
                    for s in (0, 1)]
            belief[p] = 1 / (1 + math.exp(min(50.0, max(-50.0, odds[0] - odds[1]))))
    total = sum(counts.values())
    features = {p: [1.0, p[1], p[2], float(p[3] > 0), float(p[3] < 0)] for p in counts}
    weights = [0.0] * 5

    def probability(p: tuple) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, sum(w * x for w, x in zip(weights, features[p]))))))

    for _ in range(2000):
        slope = [0.001 * w for w in weights]
        for p, n in counts.items():
            gap = (probability(p) - belief[p]) * n / total
            slope = [s + gap * x for s, x in zip(slope, features[p])]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return {p: probability(p) for p in counts}


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Add `personal_data`: an array of (start, stop, kind, strict) spans in code points, stop exclusive.

    Spans that match a kind's strict pattern and its checks always stay. Other
    spellings are added where the classifier, trained on the votes over all
    documents, gives them at least `least`. Only the counts of vote patterns,
    at most a few dozen rows, reach the driver. NULL and empty texts have no
    spans; a column named `personal_data` is replaced, others are kept.
    """
    text = whole_text()
    spans = docs.select(F.explode(candidates(text)).alias("c")).select("c.*")
    rows = spans.groupBy("kind", "strict", "known", "context").count().collect()
    chance = fit_votes({(r["kind"], r["strict"], r["known"], r["context"]): r["count"] for r in rows})
    likely = [f"{p[0]},{p[2]},{p[3]}" for p, x in chance.items() if p[1] == 0 and x >= least]
    pattern = (lambda c: F.concat_ws(",", c["kind"].cast("string"), c["known"].cast("string"), c["context"].cast("string")))
    kept = F.filter(candidates(text), lambda c: (c["strict"] == 1) | (pattern(c).isin(likely) if likely else F.lit(False)))
    return docs.withColumn("personal_data", F.transform(kept, lambda c: F.struct(
        c["start"].alias("start"), c["stop"].alias("stop"), c["kind"].alias("kind"), c["strict"].alias("strict"))))


def as_text(spans: Column) -> Column:
    """Spans as `kind:start:stop`, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in square brackets; overlapping spans merge into the first."""
    names = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(s: Column, m: Column) -> Column:
        gap = F.substring(text, s["at"] + 1, m["start"] - s["at"])
        new = F.concat(s["done"], gap, F.lit("["), F.upper(F.get(names, m["kind"])), F.lit("]"))
        return F.struct(F.when(m["start"] < s["at"], s["done"]).otherwise(new).alias("done"),
                        F.greatest(s["at"], m["stop"]).alias("at"))

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text)))))
