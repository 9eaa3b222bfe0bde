"""Document fingerprints from spot signatures: chains of content words after common words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.storage import whole_text

# Common words of English, German, French and Spanish, after which a chain may start.
ANCHORS = """
a an and are as at be been but by for from had has have he her his if in is it its not of on or she that the their
there they this to was we were what when which who will with you
aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer es für hat ich im ist mit
nach nicht noch oder sich sie sind und von war wie wird zu zum zur über
au aux avec ce ces dans de du elle est et il ils je la le les leur mais ne nous ou par pas plus pour qui que sa se ses
son sont sur un une vous
como con del el ella en era es esta este fue ha hay las lo los más muy no para pero por porque sin sobre son su sus
también una unos y ya
""".split()
CHAIN = 3
# So many content words in a row are a stretch without common words, in which every word starts a chain.
STRETCH = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """The distinct signatures of a text, as an array of ints.

    Wherever a content word follows an anchor, the anchor and the next `chain`
    content words, common words between them skipped, form one signature. Lists,
    tables and other languages have few anchors: where none stands before a content
    word in the text, or among the STRETCH words before it, its chain counts as well.
    A text with fewer content words than a chain has each of them as a signature, or
    its common words if it has no others. A text without words has one signature of
    its own; the empty text has none.
    """
    def short(*values: Column) -> Column:
        return F.xxhash64(*values).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")

    def spots(words: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda k: ~F.get(words, k).isin(ANCHORS))
        single = _let(places, lambda content: F.when(F.size(content) == 0, words).otherwise(
            F.transform(content, lambda k: F.get(words, k))))
        return _let(places, lambda content: F.when(F.size(content) < chain, F.transform(single, lambda w: short(w))).otherwise(
            F.transform(
                F.filter(F.sequence(F.lit(0), F.size(content) - chain),
                         lambda k: (F.get(content, k) > F.coalesce(F.get(content, k - 1), F.lit(-1)) + 1)
                         | (F.get(content, k) == k) | (F.get(content, k) - F.get(content, k - STRETCH) == STRETCH)),
                lambda k: short(F.get(words, F.get(content, k) - 1),
                                *[F.get(words, F.get(content, k + n)) for n in range(chain)]))))

    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    found = _let(words, lambda w: F.when(F.size(w) > 0, spots(w)))
    alone = F.array(short(text))
    return F.when(text == "", F.array().cast("array<int>")).otherwise(
        _let(found, lambda s: F.when(F.size(s) > 0, F.array_sort(F.array_distinct(s))).otherwise(alone)))


def as_fingerprint(signature_set: Column) -> Column:
    """A signature set as text: eight hex digits for each signature, ascending."""
    return F.array_join(F.transform(signature_set, lambda s: F.lpad(F.hex(s), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.02) -> Column:
    """Jaccard similarity of two signature sets; 0 where their sizes rule out `least` or more.

    Sets fall into partitions by the logarithm of their size, each `1 / least`
    times as wide as the one before. Sets that are more than one partition apart,
    or whose sizes alone keep the similarity under `least`, are not compared. Two
    empty sets are alike.
    """
    partition = [F.floor(F.log(1 / least, F.greatest(F.size(s), F.lit(1)))) for s in (a, b)]
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    apart = (F.abs(partition[0] - partition[1]) > 1) | (small < F.lit(least) * large)
    shared = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, F.lit(1.0)).when(apart | (small == 0), F.lit(0.0))
            .otherwise(_let(shared, lambda n: n / (small + large - n))))


def with_next_text(docs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Add `next_text`, and `next_<c>` for each column in `extra`: the document with the next lower doc_id.

    The lowest takes the highest. Documents are dealt into blocks of neighbouring
    ids, about as many as there are shuffle partitions, and each block also gets
    the highest document of the block below, so that no task sees the whole
    order. Repeated ids follow each other by text; NULL ids come last.
    """
    spark = docs.sparkSession
    columns = ["text", *(extra or [])]
    rows = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    blocks = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.select(F.percentile_approx(F.col("doc_id").cast("long"), [k / blocks for k in range(1, blocks)])
                       ).first()[0] or [0]
    bounds = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))])
    block = F.size(F.filter(bounds, lambda c: c < F.col("_id")))
    tops = sorted(rows.select("_id", block.alias("block")).groupBy("block").agg(F.max("_id").alias("top")).collect())
    lent = [(r["top"], tops[(k + 1) % len(tops)]["block"]) for k, r in enumerate(tops)]
    borrowed = spark.createDataFrame(lent, "_top long, _above int")
    own = rows.withColumn("_block", block).withColumn("_lent", F.lit(False))
    more = (own.join(F.broadcast(borrowed), F.col("_id") == F.col("_top"))
            .withColumn("_block", F.col("_above")).withColumn("_lent", F.lit(True)).drop("_top", "_above"))
    order = Window.partitionBy("_block").orderBy("_lent", F.desc("_id"), "text")
    following = own.unionByName(more).select(
        "*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.filter(~F.col("_lent")).drop("_id", "_block", "_lent")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and the same text with its later half overwritten by the next document's start.

    Returns doc_id, text, edited, and the signature sets `signatures`,
    `edited_signatures` and `next_signatures`. NULL reads as the empty text; an
    empty table gives no rows.
    """
    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("signatures", signatures(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    return (with_next_text(rows, ["signatures"]).withColumn("edited", edited)
            .withColumn("edited_signatures", signatures(F.col("edited")))
            .select("doc_id", "text", "edited", "signatures", "edited_signatures",
                    F.coalesce("next_signatures", F.array().cast("array<int>")).alias("next_signatures")))
