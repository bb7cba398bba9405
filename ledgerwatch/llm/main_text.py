"""Main text of web pages by a tree-structured graphical model over their elements.

Every block element of a page is a node of one of three kinds: content, something beside it, or a container of both.  How
its tag, names, text length and share of link text speak for each kind, and which kinds of children a parent has, are
counted on labelled pages.  On a new page, messages go
up from the leaves and down from the root (sum-product), which gives each element's marginal probability given the whole
tree; the text directly inside content elements is the page's main text.

Labelled pages are those that mark their article with `article` or `main`.  So the model also reads pages that mark nothing.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import slices

#: A comment, a tag (closing slash, name, attributes) or another declaration.  Quotes count only after an equals sign, what is
#: never closed reaches to the page's end, and no part is read twice, so the time is linear in the page's length.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORD = re.compile(r"[a-z]+")

#: Elements whose inside is never shown as text.
UNSEEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "svg", "iframe", "object"}
#: Elements without an inside.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that are part of the running text around them.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "del", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements that end when one of the same kind begins beside them.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
#: Tags, classes and ids that name what isn't the article.
ASIDE = {"ad", "ads", "advert", "advertisement", "aside", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
         "cookie", "cookies", "disqus", "footer", "form", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
         "popup", "promo", "related", "replies", "reply", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor",
         "sponsored", "subscribe", "widget"}
ARTICLE = {"article", "main"}

#: The kinds of elements.
KINDS = CONTAINER, BESIDE, CONTENT = 0, 1, 2

MOST_PAGES = 2000
#: Each word of ASIDE counts as seen this often outside an article, so that a word no labelled page uses has a meaning too.
KNOWN = 50.0
SMOOTHING = 0.5


class Node:
    __slots__ = ("tag", "names", "parent", "chars", "linked")

    def __init__(self, tag: str, names: tuple[str, ...], parent: int):
        self.tag, self.names, self.parent, self.chars, self.linked = tag, names, parent, 0, 0


def blocks(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and its texts in page order with the element each stands in."""
    nodes, texts, stack, run = [Node("", (), -1)], [], [("", 0)], []
    at, link, length, opened = 0, 0, len(page), Counter()

    def flush() -> None:
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            run.clear()
            if text:
                node = nodes[stack[-1][1]]
                node.chars += len(text)
                texts.append((stack[-1][1], text))

    while at < length:
        found = MARKUP.search(page, at)
        if not found:
            run.append(page[at:])
            break
        if found.start() > at:
            piece = page[at:found.start()]
            run.append(piece)
            if link:
                nodes[stack[-1][1]].linked += len(piece)
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                link = 0 if closing else 1
        elif tag == "br":
            run.append(" ")
        elif tag in UNSEEN and not closing:
            end = re.compile(f"</{re.escape(tag)}\\b[^>]*+(?:>|\\Z)", re.I).search(page, at)
            at = end.end() if end else length
        elif closing:
            flush()
            while opened[tag]:
                ended, _ = stack.pop()
                opened[ended] -= 1
                if ended == tag:
                    break
        elif tag not in EMPTY:
            flush()
            link = 0
            if stack[-1][0] == "p" or stack[-1][0] in SIBLINGS.get(tag, ()):
                opened[stack.pop()[0]] -= 1
            names = ()
            if attributes:
                names = tuple(w for value in NAMES.findall(attributes) for w in WORD.findall(value.lower()))
            nodes.append(Node(tag, names, stack[-1][1]))
            stack.append((tag, len(nodes) - 1))
            opened[tag] += 1
        elif tag == "hr":
            flush()
    flush()
    return nodes, texts


def features(node: Node) -> list[str]:
    """What is seen of an element: its tag, the words of its class, id and role, and the size and kind of its own text."""
    own = [f"tag {node.tag}", f"chars {min(node.chars, 1 << 12).bit_length() // 2}", *{f"name {w}" for w in node.names}]
    if node.chars:
        own.append(f"links {min(3, 4 * node.linked // node.chars)}")
    return own


def labels(nodes: list[Node]) -> list[int] | None:
    """The kind of each element: what lies in an article, what lies in something named as an aside, and the containers
    around them.  None if the page marks no article."""
    out, marked = [], False
    for node in nodes:
        kind = out[node.parent] if node.parent >= 0 else CONTAINER
        if node.tag in ASIDE or not ASIDE.isdisjoint(node.names):
            kind = BESIDE
        elif node.tag in ARTICLE and kind != BESIDE:
            kind, marked = CONTENT, True
        out.append(kind)
    return out if marked else None


class ContentModel:
    """Potentials from counts of (feature, own kind) and (parent's kind, own kind)."""

    def __init__(self, counts: dict[tuple[str, int], float]):
        seen = Counter({k: v for k, v in counts.items() if not k[0].startswith("parent ")})
        total = [sum(n for (f, y), n in seen.items() if y == kind and f.startswith("tag ")) + KNOWN for kind in KINDS]
        for word in ASIDE:
            seen[f"tag {word}", BESIDE] += KNOWN
            seen[f"name {word}", BESIDE] += KNOWN
        for tag in ARTICLE:
            seen[f"tag {tag}", CONTENT] += KNOWN
        self.evidence = {f: [math.log((seen[f, k] + SMOOTHING) / total[k]) for k in KINDS] for f, _ in list(seen)}
        self.child = []
        for parent in KINDS:
            n = [counts.get((f"parent {parent}", kind), 0.0) + SMOOTHING for kind in KINDS]
            self.child.append([x / sum(n) for x in n])

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of content for every element, by one sweep up the tree and one down."""
        (aa, ab, ac), (ba, bb, bc), (ca, cb, cc) = self.child
        up, sent = [], [(1.0, 1.0, 1.0)] * len(nodes)
        for node in nodes:
            seen = [e for f in features(node) if (e := self.evidence.get(f))]
            total = [sum(column) for column in zip(*seen)] or [0.0, 0.0, 0.0]
            most = max(total)
            up.append([math.exp(max(t - most, -60.0)) for t in total])
        for i in range(len(nodes) - 1, 0, -1):
            x, y, z = up[i]
            size = x + y + z
            up[i] = x, y, z = x / size, y / size, z / size
            sent[i] = m = (aa * x + ab * y + ac * z, ba * x + bb * y + bc * z, ca * x + cb * y + cc * z)
            above, most = up[nodes[i].parent], max(m)
            for k in KINDS:
                above[k] = max(above[k] * m[k] / most, 1e-200)
        belief = [(1.0, 0.0, 0.0)] * len(nodes)  # the page itself is a container
        for i in range(1, len(nodes)):
            # what the parent believes without this child's own message, then what that says of the child
            p, q, r = (b / m for b, m in zip(belief[nodes[i].parent], sent[i]))
            x, y, z = up[i]
            x, y, z = x * (p * aa + q * ba + r * ca), y * (p * ab + q * bb + r * cb), z * (p * ac + q * bc + r * cc)
            size = x + y + z
            belief[i] = (x / size, y / size, z / size)
        return [b[CONTENT] for b in belief]

    def text(self, page: str | None) -> str:
        nodes, texts = blocks(page or "")
        if not texts:
            return ""
        content = self.marginals(nodes)
        return "\n".join([text for i, text in texts if content[i] > 0.5])


def fit(pages: DataFrame, most: int = MOST_PAGES) -> ContentModel:
    """Count potentials on at most about `most` of the pages that mark their article, chosen by a hash of their html."""
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("html")
    n = marked.count()
    share = F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < int(min(1.0, most / max(n, 1)) * (1 << 30))

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for page in batch["html"].to_pylist():
                nodes, _ = blocks(page)
                known = labels(nodes)
                for node, label in zip(nodes[1:], known[1:]) if known else ():
                    seen.update((f, label) for f in features(node))
                    seen[f"parent {known[node.parent]}", label] += 1
        rows = [{"feature": f, "label": y, "n": float(v)} for (f, y), v in seen.items()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("feature", pa.string()), ("label", pa.int32()), ("n", pa.float64())]))

    counted = marked.where(share).mapInArrow(count, "feature string, label int, n double")
    return ContentModel({(f, y): n for f, y, n in counted.groupBy("feature", "label").agg(F.sum("n")).collect()})


def extract(pages: DataFrame, model: ContentModel) -> DataFrame:
    """page_id, url and text of every page: the texts of its content elements in page order, one line each.

    Character references are decoded and white space inside a text becomes one space.  A page without content, empty or
    null has an empty text.  Every row is read by itself; other columns are ignored.
    """

    def read(batches):
        for batch in slices(batches, "html"):
            text = [model.text(page) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(text, pa.string())], ["page_id", "url", "text"])

    kind = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url", "html").mapInArrow(read, f"page_id {kind}, url string, text string")
