"""Main text of web pages, by belief propagation on the tree of their blocks.

Every block element of a page is a node that is content or not. How it looks (its tag, the
words in its class and id, its text and links) gives each node a potential, and parents and
children are tied by how often their labels agree. Sum-product messages up and down the tree
yield every node's marginal. The potentials are counted on labelled pages: those that mark
their main text with an <article> or <main> element. Prior counts stand for what such pages
rarely show, such as the usual names of page furniture.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.common import ship, without

#: Most labelled pages that the potentials are counted on.
TRAINING_PAGES = 5_000

BLOCKS = frozenset(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address details summary hgroup nav header footer aside form fieldset menu dialog".split()
)
#: Elements whose text is never shown, or is part of a control. Drawings and formulas show theirs, apart from notes.
HIDDEN = frozenset("head script style noscript template defs symbol desc metadata annotation annotation-xml iframe object select option button textarea input label datalist title canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of the key closes an open element of the value.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that an implied end does not reach beyond.
BOUNDARY = frozenset("ul ol dl table article main section div nav aside header footer form blockquote body html".split())
#: Tags and class words of page furniture and of content: prior beliefs, before any page is seen.
FURNITURE = (
    "nav header footer aside form menu dialog menu navbar navigation breadcrumb breadcrumbs sidebar footer banner cookie cookies consent notice "
    "alert popup modal ad ads advert adverts advertisement sponsor sponsored promo share social related recommended "
    "comment comments reply replies respond discussion disqus newsletter subscribe signup login search pagination toolbar widget copyright"
).split()
CONTENT = "article main post entry content story body text".split()
PRIOR = 200.0


class _Tree(HTMLParser):
    """Blocks of a page: parent, tag and names of each node, and its runs of text in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.names = [-1], ["html"], [""]
        self.linked, self.size = [0], [0]
        self.runs: list[tuple[int, list[str]]] = []
        self.open = [("html", 0)]
        self.links, self.broken = 0, True

    def _hidden(self) -> bool:
        return self.open[-1][1] < 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in HIDDEN:
            self.open.append((tag, -1))
            return
        if self._hidden() and tag not in ("body", "article", "main"):
            return
        if tag == "a":
            self.links += 1
        if tag not in BLOCKS:
            return
        while self.open[-1][1] < 0 and len(self.open) > 1:
            self.open.pop()  # <head> left open before the body
        if self.open[-1][0] == "p":
            self._close(len(self.open) - 1)
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in IMPLIED_END.get(tag, ()):
                self._close(i)
                break
            if self.open[i][0] in BOUNDARY:
                break
        values = dict(attrs)
        self.parent.append(self.open[-1][1])
        self.tag.append(tag)
        self.names.append(f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}")
        self.linked.append(0)
        self.size.append(0)
        self.open.append((tag, len(self.tag) - 1))
        self.broken = True

    def _close(self, at: int) -> None:
        del self.open[at:]
        self.broken, self.links = True, 0

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS or tag in HIDDEN:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    if self.open[i][1] >= 0:
                        self._close(i)
                    else:
                        del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        node = self.open[-1][1]
        if node < 0:
            return
        if self.broken or self.runs[-1][0] != node:
            self.runs.append((node, []))
            self.broken = False
        self.runs[-1][1].append(data)
        n = len(data) - data.count(" ")
        self.size[node] += n
        if self.links:
            self.linked[node] += n


def parse(html: str | None) -> _Tree:
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    return tree


def features(tree: _Tree) -> list[list[str]]:
    """What each node looks like."""
    out = []
    for tag, names, size, linked in zip(tree.tag, tree.names, tree.size, tree.linked):
        own = [f"tag {tag}", f"length {min(size, 999).bit_length() if size else 0}"]
        if size:
            own.append(f"links {4 * linked // size}")
        out.append(own + [f"name {w}" for w in set(re.findall(r"[a-z]+", names.lower()))])
    return out


def labels(tree: _Tree) -> list[int]:
    """1 for nodes in an <article> or <main>, but for page furniture inside it."""
    furniture, out = set(FURNITURE), []
    for parent, tag, names in zip(tree.parent, tree.tag, tree.names):
        above = out[parent] if parent >= 0 else 0
        own = 1 if above or tag in ("article", "main") else 0
        out.append(0 if tag in furniture or furniture & set(re.findall(r"[a-z]+", names.lower())) else own)
    return out


class Potentials:
    """Log-odds of content by feature, and how labels follow those of the parent."""

    def __init__(self, counts: dict[tuple[str, int], float]):
        n = Counter(counts)
        for word in FURNITURE:
            n[f"name {word}", 0] += PRIOR
            n[f"tag {word}", 0] += PRIOR
        for word in CONTENT:
            n[f"name {word}", 1] += PRIOR / 4
        n["tag article", 1] += PRIOR
        n["tag main", 1] += PRIOR
        total = [sum(n[f, y] for f, _ in counts if f.startswith("tag ") and (f, y) in counts) + 1 for y in (0, 1)]
        self.odds = {
            f: float(np.clip(np.log((n[f, 1] + 0.5) / (n[f, 0] + 0.5) * (total[0] + 1) / (total[1] + 1)), -6, 6))
            for f in {f for f, _ in n} if not f.startswith("edge")
        }
        # follow[a, b]: probability that a child is b when its parent is a; content seldom starts, and seldom stops.
        edge = np.array([[n[f"edge {a}", b] for b in (0, 1)] for a in (0, 1)]) + [[20, 1], [1, 20]]
        self.follow = edge / edge.sum(1, keepdims=True)

    def marginals(self, tree: _Tree) -> np.ndarray:
        """Probability that each node is content; exact, since the blocks form a tree."""
        n = len(tree.tag)
        odds = np.array([sum(self.odds.get(f, 0.0) for f in own) for own in features(tree)])
        own = np.stack([np.ones(n), np.exp(np.clip(odds, -12, 12))], 1)
        up, message = own.copy(), np.ones((n, 2))
        for i in range(n - 1, 0, -1):  # children come after their parents
            up[i] /= up[i].sum()
            message[i] = self.follow @ up[i]
            up[tree.parent[i]] *= message[i]
            up[tree.parent[i]] /= up[tree.parent[i]].sum()
        down, out = np.ones((n, 2)), np.empty(n)
        down[0] = [0.9, 0.1]
        for i in range(n):
            if i:
                p = tree.parent[i]
                down[i] = (down[p] * up[p] / message[i]) @ self.follow
                down[i] /= down[i].sum()
            both = down[i] * up[i]
            out[i] = both[1] / both.sum()
        return out


def main_text(html: str | None, potentials: Potentials) -> str:
    tree = parse(html)
    content = potentials.marginals(tree) >= 0.5
    blocks = (" ".join("".join(parts).split()) for node, parts in tree.runs if content[node])
    return "\n\n".join(b for b in blocks if b)


def learn_potentials(pages: DataFrame, html_col: str = "html", training_pages: int = TRAINING_PAGES) -> Potentials:
    """Counts over at most ``training_pages`` pages with an <article> or <main>, chosen by a hash."""
    marked = pages.where(F.lower(html_col).rlike("<(article|main)[\\s>]")).select(F.xxhash64(html_col).alias("hash"), html_col)
    # The sample is bounded, so its hashes can be sent to every task.
    chosen = F.broadcast(marked.select("hash").distinct().orderBy("hash").limit(training_pages))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for html in batch.column(0).to_pylist():
                tree = parse(html)
                own = labels(tree)
                for y, names, parent in zip(own, features(tree), tree.parent):
                    found.update((f, y) for f in names)
                    if parent >= 0:
                        found[f"edge {own[parent]}", y] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([f for f, _ in found], pa.string()), pa.array([y for _, y in found], pa.int32()), pa.array(found.values(), pa.float64())],
            names=["feature", "label", "n"])

    counts = marked.join(chosen, "hash").select(html_col).mapInArrow(count, "feature string, label int, n double")
    return Potentials({(r.feature, r.label): r.n for r in counts.groupBy("feature", "label").agg(F.sum("n").alias("n")).collect()})


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Every row of ``pages`` with ``text``, the page's main text.

    Character references are decoded, white space inside a block becomes one space, and blocks
    follow in page order, separated by an empty line. Pages without main text, null and empty
    ones included, have an empty text. An input column ``text`` is replaced. There is no shuffle.
    """
    ship(pages.sparkSession)
    potentials = pages.sparkSession.sparkContext.broadcast(learn_potentials(pages, html_col))
    rows = without(pages, ["text"] if html_col != "text" else [])
    at = rows.columns.index(html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, potentials.value) for h in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return rows.mapInArrow(extract, rows.select("*", F.lit("").alias("text")).schema)
