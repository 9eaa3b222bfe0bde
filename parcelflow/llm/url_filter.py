"""URL filtering: hand-written host and path rules, and path templates that learn from them.

Each host's paths form a tree. Path segments that many of its pages share stay as
they are, variable ones become wildcards. Sibling branches whose share of blocked
pages does not differ significantly are counted together, unless they have no
label. A template is blocked
if the share of blocked pages along its branches, smoothed from the root down,
reaches one half. Labels are the verdicts of the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.storage import stored

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/"))
# A segment stays literal if at least one in LITERAL_SHARE of its host's pages has it in that place, so that a node has
# at most that many literal branches.
LITERAL_SHARE = 50
# Weight, in pages, that a branch's parent has in its smoothed share of blocked pages.
PARENT_PAGES = 4.0
# Shares of blocked pages differ if they are this many standard errors apart.
SIGNIFICANT = 2.0
BLOCKED = 0.5
# Rows of a frequent key are dealt over this many groups in joins.
SALT = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both are empty without `://`."""
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, _URL, 1), _UPPER, _LOWER), F.regexp_extract(text, _URL, 2)


def matching_rule(rules=RULES) -> Column:
    """(verdict, rule) of the longest rule that fits the columns host and path, else NULL."""
    def fits(rule: str) -> Column:
        host, path = rule.split("/", 1)
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)

    longest_first = sorted(rules, key=lambda r: -len(r[1]))
    return F.coalesce(*[F.when(fits(rule), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))
                        for verdict, rule in longest_first])


def salted_join(left: DataFrame, right: DataFrame, keys: list[str], spread: Column) -> DataFrame:
    """Left join to `right`, which has one row per key; rows of a frequent key are dealt over several tasks."""
    copies = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT - 1))))
    return left.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALT)).cast("int")).join(
        copies, [*keys, "_salt"], "left").drop("_salt")


def path_shapes(judged: DataFrame) -> DataFrame:
    """Distinct paths per host, numbers masked, with their pages and rule verdicts: what the trees are built from."""
    return judged.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("hit.verdict") == "block").alias("blocked"),
        F.count("hit").alias("labelled"))


def generalise(shapes: DataFrame) -> DataFrame:
    """Add `template`: the path's segments, with variable ones as `*`."""
    shapes = shapes.withColumn("segments", F.split("shape", "/"))
    places = shapes.select("host", "pages", F.posexplode("segments").alias("depth", "segment"))
    counts = places.groupBy("host", "depth", "segment").agg(F.sum("pages").alias("pages"))
    totals = counts.groupBy("host", "depth").agg(F.sum("pages").alias("total"))
    frequent = salted_join(counts, totals, ["host", "depth"], F.col("segment")).filter(
        (F.col("pages") * LITERAL_SHARE >= F.col("total")) & ~F.contains("segment", F.lit("#")))
    # At most LITERAL_SHARE segments for each place of a host's paths.
    literals = frequent.groupBy("host").agg(F.collect_set(F.struct("depth", "segment")).alias("literals"))
    known = F.coalesce("literals", F.array().cast("array<struct<depth:int,segment:string>>"))
    template = F.transform("segments", lambda s, i: F.when(
        F.array_contains(known, F.struct(i.alias("depth"), s.alias("segment"))), s).otherwise("*"))
    return salted_join(shapes, literals, ["host"], F.col("shape")).select(
        "host", "shape", "blocked", "labelled", template.alias("template"))


def branches(templates: DataFrame) -> DataFrame:
    """Nodes of each host's tree, (host, parent, segment), with the counts of all siblings like them."""
    counts = templates.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    nodes = counts.select("host", "blocked", "labelled", F.explode(_path_nodes()).alias("node")).groupBy(
        "host", "node").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    rate = (F.col("blocked") + 1) / (F.col("labelled") + 2)
    nodes = nodes.select("*", rate.alias("rate"), (rate * (1 - rate) / (F.col("labelled") + 3)).alias("variance"))
    siblings = Window.partitionBy("host", "node.parent")
    # Branches without labels show no likeness to others and stay apart.
    unknown = F.col("labelled") == 0
    by_rate = siblings.orderBy(unknown, "rate", "node.segment")
    gap = F.col("rate") - F.lag("rate").over(by_rate)
    differs = ((gap > SIGNIFICANT * F.sqrt(F.col("variance") + F.lag("variance").over(by_rate)))
               | (unknown & (F.lag("labelled").over(by_rate) > 0)))
    grouped = nodes.withColumn("differs", F.coalesce(differs, F.lit(False)).cast("int")).withColumn(
        "group", F.sum("differs").over(by_rate))
    alike = Window.partitionBy("host", "node.parent", "group")
    return grouped.select("host", "node", F.sum("blocked").over(alike).alias("blocked"),
                          F.sum("labelled").over(alike).alias("labelled"))


def _path_nodes() -> Column:
    """The nodes on the way to a template."""
    return F.transform("template", lambda s, i: F.struct(
        i.alias("depth"), F.array_join(F.slice("template", F.lit(1), i), "/").alias("parent"), s.alias("segment")))


def template_verdicts(templates: DataFrame) -> DataFrame:
    """(host, template, verdict) from the smoothed share of blocked pages."""
    ways = templates.select("host", "template").distinct().select("*", F.explode(_path_nodes()).alias("node"))
    steps = ways.join(branches(templates), ["host", "node"]).groupBy("host", "template").agg(
        F.array_sort(F.collect_list(F.struct("node.depth", "blocked", "labelled"))).alias("steps"))
    overall = templates.agg(((F.sum("blocked") + 1) / (F.sum("labelled") + 2)).alias("overall"))
    share = F.aggregate("steps", F.col("overall"), lambda up, s: (s["blocked"] + PARENT_PAGES * up) / (s["labelled"] + PARENT_PAGES))
    # One row, joined to every template.
    return steps.join(F.broadcast(overall)).select(
        "host", "template", share.alias("blocked_share"), F.when(share >= BLOCKED, "block").otherwise("allow").alias("learned"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Host, path, rule and verdict of each page's URL: (page_id, host, path, rule, verdict, template).

    The longest rule that fits decides, else the page's template. NULL URLs and
    those without `://` have an empty host and path, and form a host of their
    own. Repeated rows are all judged; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parsed.select("*", matching_rule(rules).alias("hit"), F.regexp_replace("path", "[0-9]+", "#").alias("shape"))
    templates = stored(generalise(path_shapes(judged)), "url-templates")
    learned = templates.join(template_verdicts(templates), ["host", "template"]).select(
        "host", "shape", "learned", F.array_join("template", "/").alias("template"))
    return salted_join(judged, learned, ["host", "shape"], F.col("page_id")).select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", "learned").alias("verdict"),
        "template")
