"""Main text of web pages, by templates that pages of one host share."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import stored
from parcelflow.llm.tree_matching import DEEPEST, Outline, align

# So many pages of a host must share a text before it can be template.
LEAST_PAGES = 3
REMEMBERED_OUTLINES = 5_000
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
APART = frozenset("aside button canvas datalist dialog embed footer form head iframe input map menu nav noscript object "
                  "option script select style svg template textarea title".split())
MAIN = frozenset(["article", "main"])
# Elements that hold running text; their names tell what the text is about, not where it stands.
RUNNING = INLINE | frozenset("blockquote body h1 h2 h3 h4 h5 h6 p pre".split()) | MAIN
# Elements that a start tag of the same group ends, as their end tags may be left out.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS |= {t: {"p"} for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                           "nav ol pre section table ul".split()}
SCOPES = frozenset("article aside body div footer header li main nav section table td th ul ol".split())
# Words in class, id or role that name parts around an article.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disqus|footer|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|respond|"
    r"search|share|sharing|sidebar|site-header|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])")


class Node:
    """An element: its tag, whether its name sets it apart, and its texts and elements in order."""

    __slots__ = ("tag", "name", "apart", "items", "parent")

    def __init__(self, tag: str, name: str, parent: Node | None):
        self.tag, self.name, self.parent, self.items = tag, name, parent, []
        self.apart = tag in APART or bool(name and tag not in RUNNING and AROUND.search(name))


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("#page", "", None)

    def handle_starttag(self, tag, attrs):
        ends = ENDS.get(tag)
        if ends:
            node = self.at
            while node.parent and node.tag not in ends and (node.tag not in SCOPES):
                node = node.parent
            if node.tag in ends and node.parent:
                self.at = node.parent
        name = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        node = Node(tag, name, self.at)
        if any(k == "hidden" for k, _ in attrs):
            node.apart = True
        self.at.items.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data):
        self.at.items.append(data)


def parse(html: str) -> Node:
    """The page's element tree; broken markup gives the tree that is left."""
    tree = _Tree()
    try:
        tree.feed(html)
        tree.close()
    except AssertionError:
        pass
    return tree.root


def _texts(node: Node, keep) -> Iterator[str]:
    """Text pieces below a node in page order, with a space where a block starts or ends."""
    open_items: list = [iter(node.items)]
    blocks = [True]
    while open_items:
        item = next(open_items[-1], None)
        if item is None:
            open_items.pop()
            if blocks.pop():
                yield " "
        elif isinstance(item, str):
            yield item
        elif keep(item):
            block = item.tag not in INLINE
            if block:
                yield " "
            open_items.append(iter(item.items))
            blocks.append(block)


def text_of(node: Node, keep=lambda n: not n.apart) -> str:
    """All text below a node that `keep` lets in, white space as single spaces."""
    return " ".join("".join(_texts(node, keep)).split())


class Block:
    """The text that a block element holds itself: keys of its slot and of the text there, and where its pieces lie."""

    __slots__ = ("slot", "tag", "pieces", "inside", "key")

    def __init__(self, slot: int, tag: str, inside: bool):
        self.slot, self.tag, self.inside, self.pieces = slot, tag, inside, []


def _key(*parts) -> int:
    """A key of 63 bits that is the same in every process."""
    return xxhash.xxh64_intdigest("\n".join(map(str, parts)).encode("utf-8", "replace")) >> 1


def _blocks_below(nodes: list[Node]) -> Iterator[Node]:
    """Block elements below some elements with no other block element between, in page order."""
    left = [item for node in reversed(nodes) for item in reversed(node.items)]
    while left:
        item = left.pop()
        if isinstance(item, Node) and not item.apart:
            if item.tag in INLINE:
                left += reversed(item.items)
            else:
                yield item


def outline_of(tree: Node) -> tuple[Outline, list[list[Node]]]:
    """The page's block elements, neighbours with equal tags and names being one, and the elements of each."""
    rows, members, left = [], [], [(0, [tree])]
    while left:
        depth, nodes = left.pop()
        rows.append((depth, " ".join([nodes[0].tag, *nodes[0].name.split()])))
        members.append(nodes)
        groups: list[list[Node]] = []
        for node in _blocks_below(nodes) if depth < DEEPEST else ():
            if groups and (groups[-1][0].tag, groups[-1][0].name) == (node.tag, node.name):
                groups[-1].append(node)
            else:
                groups.append([node])
        left += [(depth + 1, g) for g in reversed(groups)]
    return Outline(rows), members


class Aligner:
    """Finds the slots of pages: which element of their host's model page each element stands for."""

    def __init__(self):
        self.models: dict[str, Outline] = {}
        self.found: dict[tuple[str, str], list[int]] = {}

    def slots(self, tree: Node, model: str) -> dict[int, int]:
        """A key for the slot of each element by its id. Elements without a partner have slots of their own."""
        outline, members = outline_of(tree)
        known = (str(outline), model)
        if known not in self.found:
            if len(self.found) >= REMEMBERED_OUTLINES:
                self.models.clear()
                self.found.clear()
            if model not in self.models:
                self.models[model] = Outline.read(model)
            partners, keys = align(outline, self.models[model]), []
            for (_, label), parent, partner in zip(outline.rows, outline.parents, partners):
                keys.append(_key(partner) if partner >= 0 else _key(keys[parent] if keys else "", label))
            self.found[known] = keys
        return {id(node): key for key, nodes in zip(self.found[known], members) for node in nodes}


def blocks_of(tree: Node, areas: set[int], slots: dict[int, int]) -> list[Block]:
    """Blocks with text. `inside` tells those below the nodes in `areas`."""
    top = Block(slots[id(tree)], tree.tag, id(tree) in areas)
    found, left = [top], [(tree, top)]
    while left:
        node, block = left.pop()
        for k, item in enumerate(node.items):
            if isinstance(item, str):
                block.pieces.append((node, k))
            elif not item.apart and item.tag in INLINE:
                left.append((item, block))
            elif not item.apart:
                inside = id(item) in areas or block.inside and not (item.tag == "header" and id(tree) in areas)
                slot = slots.get(id(item)) or _key(block.slot, item.tag, item.name)
                found.append(Block(slot, item.tag, inside))
                left.append((item, found[-1]))
    kept = []
    for block in found:
        text = " ".join("".join(node.items[k] for node, k in block.pieces).split())
        if text:
            block.key = _key(block.slot, text)
            kept.append(block)
    return kept


def main_text(html: str, model: str, template: set[int], aligner: Aligner) -> str:
    """The article text of a page, without the texts that its host's template has in the same slots.

    Article and main elements tell where to look; without them it is the whole
    page but its header. A page where no slot there varies, or whose article's
    headline is the template's, is one of many copies of an article, and keeps it whole.
    """
    tree = parse(html)
    articles = list(_topmost(tree))
    if template:
        blocks = [b for b in blocks_of(tree, set(map(id, articles or [tree])), aligner.slots(tree, model)) if b.inside]
        headlines = [b.key in template for b in blocks if b.tag == "h1"] if articles else []
        if not all(b.key in template for b in blocks) and not (headlines and all(headlines)):
            for block in blocks:
                if block.key in template:
                    for node, k in block.pieces:
                        node.items[k] = " "
    if articles:
        return " ".join(filter(None, map(text_of, articles)))
    return text_of(tree, lambda n: not n.apart and n.tag != "header")


def _topmost(tree: Node) -> Iterator[Node]:
    """Article and main elements that lie in no other such element and in nothing set apart."""
    left = [tree]
    while left:
        node = left.pop()
        if node.tag in MAIN and not (node.name and AROUND.search(node.name)):
            inner = [n for n in _topmost_below(node)] if node.tag == "main" else []
            yield from inner or [node]
        elif not node.apart:
            left += [n for n in reversed(node.items) if isinstance(n, Node)]


def _topmost_below(node: Node) -> list[Node]:
    left, found = [n for n in reversed(node.items) if isinstance(n, Node)], []
    while left:
        n = left.pop()
        if n.tag == "article" and not (n.name and AROUND.search(n.name)):
            found.append(n)
        elif not n.apart:
            left += [x for x in reversed(n.items) if isinstance(x, Node)]
    return found


def host_models(rows: DataFrame) -> DataFrame:
    """(host, model): the outline that most pages of each host have; of equally frequent ones the shortest."""
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = Counter((host, str(outline_of(parse(html))[0]))
                             for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()))
            hosts, outlines = zip(*totals) if totals else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(outlines, pa.string()), pa.array(totals.values(), pa.int64())],
                names=["host", "model", "n"])

    counts = (rows.select("host", "html").mapInArrow(outline, "host string, model string, n long")
              .groupBy("host", "model").agg(F.sum("n").alias("n")))
    return stored(counts.groupBy("host").agg(
        F.max_by("model", F.struct("n", -F.length("model"), "model")).alias("model")), "models")


def host_templates(rows: DataFrame) -> DataFrame:
    """(host, model, template): keys of texts that most pages of a host with text in the same slot have there.

    Slots come from matching each page's tree with the host's model. All pages of a
    host count, however the table is split; LEAST_PAGES of them must share a text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner()
        for batch in batches:
            totals: Counter = Counter()
            for host, html, model in zip(*[batch.column(c).to_pylist() for c in ("host", "html", "model")]):
                tree = parse(html)
                blocks = blocks_of(tree, set(), aligner.slots(tree, model))
                totals.update({(host, b.slot, b.key) for b in blocks} | {(host, b.slot, -1) for b in blocks})
            columns = list(zip(*totals)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                 pa.array(totals.values(), pa.int64())], names=["host", "slot", "key", "n"])

    models = host_models(rows)
    counts = stored(rows.join(models, "host").select("host", "html", "model")
                    .mapInArrow(count, "host string, slot long, key long, n long")
                    .groupBy("host", "slot", "key").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_PAGES), "blocks")
    places = counts.filter("key = -1").select("host", "slot", F.col("n").alias("pages"))
    shared = counts.filter("key <> -1").join(places, ["host", "slot"]).filter(2 * F.col("n") > F.col("pages"))
    return stored(shared.groupBy("host").agg(F.collect_list("key").alias("template")).join(models, "host"), "templates")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with each page's article text.

    Each page's tree is matched with that of its host's most common form. What most
    pages repeat in the same slot is template and goes,
    also inside article and main elements. A host with few pages is read by its
    elements' names. NULL and empty pages give the empty text; pages with a NULL
    url count as one host; repeated rows each give their text.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner()
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("html", "model", "template")]
            texts = [main_text(html, model, set(t or ()), aligner) for html, model, t in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    schema = rows.select("page_id", "url", F.lit("").alias("text")).schema
    return (rows.join(host_templates(rows), "host", "left").select("page_id", "url", "html", "model", "template")
            .mapInArrow(run, schema))
