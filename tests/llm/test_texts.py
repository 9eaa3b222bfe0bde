"""Personal data, fingerprints, toxicity, language model and page text on small tables built here."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelflow.llm import personal_data, spot_signatures, suffix_model, toxicity
from parcelflow.llm.page_text import extract_main_text
from parcelflow.llm.tree_matching import Outline, align

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    double = [2 * int(d) - 9 * (int(d) > 4) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(double)) % 10 == 0


def _base_spans(text):
    found = []
    for k, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and _luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((m.start(), k, m.end()))
    return sorted(found)


def test_strict_patterns_equal_python(spark):
    # Addresses and numbers made up for the test.
    r = random.Random(1)
    parts = ["ann.b@mail.example.org", "x@y", "@", "10.0.0.1", "1.2.3.4.5.6.7.8", "999.1.1.1", "4111 1111 1111 1111", "é", "😀",
             "4111-1111-1111-1111", "+1 (555) 010-9999", "+49 30 1234567", " ", "-", ".", "7", "tel ", "a_b%c@d-e.fr_x@y.z", "\n"]
    texts = [None, "", "4111 1111 1111 1111" * 2, *["".join(r.choices(parts, k=r.randrange(1, 12))) for _ in range(400)]]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, start int")
    for row in personal_data.find_personal_data(docs).collect():
        strict = [(s["start"], s["kind"], s["stop"]) for s in row["personal_data"] if s["strict"]]
        assert sorted(strict) == _base_spans(row["text"] or ""), row["text"]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_address_parts_may_have_leading_zeros(spark):
    docs = spark.createDataFrame([(1, "host 1.0001.0002.3 up")], "doc_id long, text string")   # made up
    assert [s["start"] for s in personal_data.find_personal_data(docs).first()["personal_data"] if s["strict"]] == [5]


def test_masked_text_names_the_kind(spark):
    docs = spark.createDataFrame([(1, "mail ann@mail.example.org now")], "doc_id long, text string")   # made up
    found = personal_data.find_personal_data(docs)
    assert found.select(personal_data.redacted(F.col("text"), F.col("personal_data"))).first()[0] == "mail [EMAIL] now"


def test_edits_take_the_next_document(spark):
    texts = {9: "The quick fox and the lazy dog went to a small town 😀", 7: "short", 4: None, 2: "", 1: "The quick fox and the " * 9,
             0: "The quick fox and the " * 9}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in spot_signatures.fingerprint_edits(docs).collect()}
    order = list(texts)
    assert len(rows) == len(texts)
    for at, i in enumerate(order):
        text, following = texts[i] or "", texts[order[(at + 1) % len(order)]] or ""
        half = len(text) // 2
        assert rows[i]["edited"] == text[:len(text) - half] + following[:half]
    assert rows[1]["signatures"] == rows[0]["signatures"] != rows[9]["signatures"]
    assert spot_signatures.fingerprint_edits(docs.limit(0)).count() == 0


def test_texts_without_common_words_stay_like_their_edits(spark):
    listed = " ".join(f"item{k} {k * 7} kg" for k in range(30))
    words = listed.split()
    prose = "the quick fox and the lazy dog went to a small town by the wide river " * 3
    pairs = [(listed, " ".join(words[:45]) + " " + prose), (listed, listed.replace("item9 ", "thing ")), ("red dog", "red cat"),
             ("to be or not", "to be or"), ("!!", "!!")]
    sets = spark.createDataFrame(pairs, "a string, b string").select(
        spot_signatures.likeness(spot_signatures.signatures(F.col("a")), spot_signatures.signatures(F.col("b"))))
    assert all(r[0] > 0.3 for r in sets.collect())


def test_likeness_is_the_jaccard_similarity(spark):
    sets = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([], []), ([1], []), ([5], [5])], "a array<int>, b array<int>")
    got = [r[0] for r in sets.select(spot_signatures.likeness(F.col("a"), F.col("b"))).collect()]
    assert got == [0.5, 1.0, 0.0, 1.0]


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_misspelled_terms_are_those_at_one_edit():
    r = random.Random(2)
    terms = {"".join(r.choices("abc", k=r.randrange(5, 9))): float(k + 1) for k in range(60)}
    trie = toxicity.LexiconTrie(terms)
    for _ in range(4000):
        word = "".join(r.choices("abc", k=r.randrange(4, 11)))
        if word not in terms:
            assert trie.misspelled(word) == max([w for t, w in terms.items() if _one_edit(word, t)], default=0.0)


def test_toxicity_learns_terms_and_their_misspellings(spark):
    # Texts and labels made up for the test.
    r = random.Random(3)
    plain = [f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(200)]
    rows = []
    for k in range(600):
        words = r.choices(plain, k=30)
        if k % 3 == 0:
            words[r.randrange(30)] = r.choice(["blockhead", "nitwitted"])
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    probes = spark.createDataFrame([(0, f"{plain[3]} you blckhead {plain[5]}", 1), (1, " ".join(plain), 1), (2, None, 1), (3, "", 1)],
                                   "doc_id long, text string, toxicity int")
    score = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(probes, model).collect()}
    assert score[0] > 0.7 > 0.3 > score[1] and score[2] == score[3] < 0.3
    empty = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic").limit(0))
    assert len({r["toxicity"] for r in toxicity.score_toxicity(probes, empty).collect()}) == 1


def test_language_model_counts_and_beats_word_frequencies(spark):
    r = random.Random(4)
    stems, ends = ["walk", "talk", "jump", "climb", "paint"], ["ing", "ed", "er", "s", ""]
    texts = [" ".join(r.choice(stems) + r.choice(ends) for _ in range(40)) for _ in range(200)]
    held_out = ["Walking painters talked", None, "", "climbings unseen words", texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(held_out)), "doc_id long, text string")
    counts = Counter(w for t in texts for w in [*t.split(), ""])
    n, v = sum(counts.values()), len(counts)
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = suffix_model.score_texts(docs, training).collect()
    assert len(rows) == len(held_out)
    for row in rows:
        tokens = [*(held_out[row["doc_id"]] or "").lower().split(), ""]
        base = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens)
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), n)
        assert -1e6 < row["score"] < 0
    assert all(math.isfinite(r["score"]) for r in suffix_model.score_texts(docs, training.limit(0)).collect())


def test_words_depend_on_the_words_before_at_every_corpus_size(spark):
    r = random.Random(5)
    order = [f"w{k}" for k in range(60)]
    fluent = [" ".join(order[(s + k) % 60] for k in range(30)) for s in range(60)]
    other = [" ".join(f"v{r.randrange(3000)}" for _ in range(300)) for _ in range(1500)]
    shuffled = " ".join(r.sample(fluent[7].split(), 30))
    docs = spark.createDataFrame([(0, fluent[7]), (1, shuffled)], "doc_id long, text string")
    for texts in (fluent, fluent + other):
        score = {x["doc_id"]: x["score"] for x in suffix_model.score_texts(
            docs, spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
        assert score[0] > score[1] + 25


def test_scoring_leaves_no_shuffle_files_of_its_steps(spark):
    texts = spark.createDataFrame([(k, f"one two three {k % 5} four five") for k in range(50)], "doc_id long, text string")

    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "shuffle_" in f and f.endswith(".data")}

    before = shuffled()
    suffix_model.score_texts(texts, texts)
    for _ in range(50):      # Spark removes them in the background
        if shuffled() <= before:
            break
        time.sleep(0.2)
    assert shuffled() <= before


def test_words_are_the_same_in_parts(monkeypatch):
    monkeypatch.setattr(suffix_model, "BYTES_AT_ONCE", 60)
    texts = [f"Text {k} of Many\tWORDS é" for k in range(40)] + ["", None]
    found = []
    for part in suffix_model._parts(iter([pa.record_batch({"text": pa.array(texts, pa.string())})])):
        places, kinds, starts = suffix_model._words(part["text"])
        assert part.num_rows < 10
        found += [[kinds[k].decode() for k in places[a:b]] for a, b in zip(starts, starts[1:])]
    assert found == [[*re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split(), ""] for t in texts]


def test_next_letters_share_one():
    counts = {"": {"a": 50, "b": 50}, "a": {"b": 49, "a": 1}, "b": {"a": 50}}
    tree = suffix_model.SuffixTree(counts, 10, 100)
    assert tree.state("xa") == "a" and tree.state("x") == ""
    for state in ("", "a", "b"):
        seen = sum(tree.chance(state, x) for x in "ab")
        assert 0.9 < seen + (0x110000 - 2) * tree.chance(state, "z") < 1 + 1e-9


def test_words_are_spelled_by_few_remembered_steps():
    r = random.Random(6)
    contexts = {" ": "abc", "a": "bcé", "b": "aa\n", "ab": "cc", " abca": "bb", "bcab": "é", "é": "\n"}     # "abc" has no node
    counts = {"": dict.fromkeys("abcé\n", 9)} | {c: dict.fromkeys(x, 900 + k) for k, (c, x) in enumerate(contexts.items())}
    tree = suffix_model.SuffixTree(counts, 10, 100)
    assert {" abca", "bcab"} <= tree.nodes.keys() and "abc" not in tree.nodes
    words = ["".join(r.choices("abcé日", k=r.randrange(1, 15))).encode() for _ in range(3000)]
    for word in words:
        letters = suffix_model.letters_of(word, tree.depth)
        assert tree.word(word) == tree.goes_on + sum(math.log10(tree.chance(tree.state(x[:-1]), x[-1])) for x in letters)
    assert tree.word(b"") == tree.ends
    assert len(tree._letters) <= 6 * (1 + sum(map(len, tree.nodes)))


def test_pages_keep_the_article_only(spark):
    frame = ("<html><head><title>Site</title><script>var a = '<p>';</script></head><body><nav>Home News</nav>"
             "<div class=top>Daily site</div><div class=text>{}</div><div class=sidebar>Links</div><footer>About</footer></body></html>")
    bodies = ["<p>First &amp; <b>fo</b>remost.<p>Next\n  line &eacute;", "<p>Second text", "<p>Third text", "<p>Fourth text"]
    pages = [(k, f"https://a.example/{k}", frame.format(b)) for k, b in enumerate(bodies)]
    pages += [(8, None, None), (9, "https://b.example/", ""), (10, "https://c.example/", "<article><h1>Top</h1>Text<aside>ad</aside>")]
    got = {r["page_id"]: r["text"] for r in extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {0: "First & foremost. Next line é", 1: "Second text", 2: "Third text", 3: "Fourth text", 8: "", 9: "",
                   10: "Top Text"}


def _page_texts(spark, bodies):
    pages = [(k, f"https://a.example/{k}", f"<html><body>{b}</body></html>") for k, b in enumerate(bodies)]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(rows, key=lambda r: r["page_id"])]


def test_every_page_of_a_host_loses_its_template(spark):
    bodies = ["", *[f"<div class=top>Daily site</div><div class=text><p>Text number {k} of this site</div>" for k in range(33)]]
    assert _page_texts(spark, bodies) == ["", *[f"Text number {k} of this site" for k in range(33)]]


def test_template_inside_articles_goes_but_copies_stay(spark):
    notice = "<div class=box>Read our <b>other</b> texts</div>"
    bodies = [f"<article><p>Text number {k} of this site{notice}</article>" for k in range(5)]
    assert _page_texts(spark, bodies) == [f"Text number {k} of this site" for k in range(5)]
    assert _page_texts(spark, ["<article><p>One text<p>copied often</article>"] * 4) == ["One text copied often"] * 4


def test_short_articles_lose_long_menus(spark):
    menu = "".join(f"<div class=top>Part {k} of this long list of places to go</div>" for k in range(12))
    assert _page_texts(spark, [f"{menu}<div class=text><p>Note {k}</div>" for k in range(5)]) == [f"Note {k}" for k in range(5)]


def test_names_of_headings_and_paragraphs_do_not_matter(spark):
    body = "<article><h2 id='comments-on-policy'>Comments</h2><p class='search'>Found <mark class=search>it</mark></p>{}</article>"
    assert _page_texts(spark, [body.format("<div class=comments>First!</div>")]) == ["Comments Found it"]


def test_slots_survive_parts_that_some_pages_lack(spark):
    body = "<div>{}<div><div>{}</div><div>Read more of our texts</div></div></div>"
    bodies = [body.format("<section>Extra</section>" * (k % 2), f"Text {k}") for k in range(8)]
    assert _page_texts(spark, bodies) == [f"Text {k}" for k in range(8)]


def _most_partners(a, b):
    """The greatest weight of a matching, by trying every choice for the last children."""
    def forest(left, right):
        if not left or not right:
            return 0
        return max(forest(left[:-1], right), forest(left, right[:-1]),
                   forest(left[:-1], right[:-1]) + tree(left[-1], right[-1]))

    def tree(i, j):
        same = a.rows[i][1] == b.rows[j][1]
        return (1 + same + forest(a.below[i], b.below[j])) if a.tags[i] == b.tags[j] else 0

    return tree(0, 0)


def test_alignment_is_a_largest_matching():
    r = random.Random(3)

    def page():
        rows, depth = [(0, "body")], 0
        for _ in range(r.randrange(9)):
            depth = r.randint(1, min(3, depth + 1))
            rows.append((depth, r.choice(["div", "div a", "div b", "ul", "p"])))
        return Outline(rows)

    for _ in range(200):
        a, b = page(), page()
        partners = align(a, b)
        pairs = [(i, j) for i, j in enumerate(partners) if j >= 0]
        assert len({j for _, j in pairs}) == len(pairs)
        assert all(i == 0 or partners[a.parents[i]] == b.parents[j] for i, j in pairs)
        assert sum(1 + (a.rows[i][1] == b.rows[j][1]) for i, j in pairs) == _most_partners(a, b)
        assert str(Outline.read(str(a))) == str(a)
