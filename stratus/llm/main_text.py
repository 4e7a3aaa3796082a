"""Main text of web pages by a tree-structured graphical model.

A page becomes a tree of its block elements. Each block is either main text or
not; its own evidence (tag, words of its class, id and role, text length, share
of linked text) and a parent-child potential tie the blocks together. One pass of sum-product
messages up the tree and one down give every block's probability of being main
text. Evidence and potentials are counted on hand-labelled pages.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.labelled_pages import PAGES

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text.
HIDDEN = frozenset("head script style template noscript title textarea select option iframe svg object canvas".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var".split())
#: An open element of the value's kinds ends where an element of the key's kind starts.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_SCOPE = frozenset("ul ol dl table".split())
#: Characters from which a block counts as long; a short block says nothing either way.
LONG_TEXT = 80
MAIN_FROM = 0.5


class PageTree(HTMLParser):
    """The block elements of a page in document order, each after its parent.

    Parts of the page that no tag closes, stray end tags and broken markup are
    taken as browsers take them: the text is kept where it stands.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.hints = [-1], ["html"], [()]
        self.chars, self.linked = [0], [0]
        self.mark: list[str | None] = [None]
        self.texts: list[tuple[int, list[str]]] = []  # runs of text that no block boundary interrupts, with their block
        self._open: list[tuple[str, int]] = [("html", 0)]  # open elements with their nearest block
        self._places: dict[str, list[int]] = defaultdict(list)  # where each kind of element stands among them
        self._hidden = self._links = 0
        self._run = False
        self.feed(html)
        self.close()

    def _pop(self, to: int) -> None:
        for tag, _ in self._open[to:]:
            self._hidden -= tag in HIDDEN
            self._links -= tag == "a"
            self._places[tag].pop()
        del self._open[to:]

    def _last(self, tags: tuple[str, ...], scope: frozenset[str] = frozenset()) -> int:
        """The place of the innermost open element of ``tags``, 0 if there is none or one of ``scope`` is open within it."""
        at, border = (max((self._places[t][-1] for t in kinds if self._places.get(t)), default=0) for kinds in (tags, scope))
        return at if at > border else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self._run &= tag not in ("br", "hr")
            return
        if tag == "body" and (at := self._last(("head",))):
            self._pop(at)  # a head that was never closed
        if tag in ("html", "body"):
            return
        if tag not in INLINE and tag not in HIDDEN:
            if at := self._last(("p",), _SCOPE):
                self._pop(at)
            if tag in _ENDS and (at := self._last(_ENDS[tag], _SCOPE)):
                self._pop(at)
        block = self._open[-1][1]
        if tag not in INLINE:
            self._run = False
            if tag not in HIDDEN:
                found = dict(attrs)
                words = " ".join(found.get(k) or "" for k in ("class", "id", "role")).lower()
                self.parent.append(block)
                self.tag.append(tag)
                self.hints.append(tuple(set(re.findall("[a-z]+", words))))
                self.mark.append(found.get("data-main"))
                self.chars.append(0)
                self.linked.append(0)
                block = len(self.parent) - 1
        self._hidden += tag in HIDDEN
        self._links += tag == "a"
        self._places[tag].append(len(self._open))
        self._open.append((tag, block))

    def handle_endtag(self, tag: str) -> None:
        if at := self._last((tag,)):
            self._pop(at)
        if tag not in INLINE:
            self._run = False

    def handle_data(self, data: str) -> None:
        if self._hidden:
            return
        block = self._open[-1][1]
        if not (self._run and self.texts[-1][0] == block):
            self.texts.append((block, []))
        self._run = True
        self.texts[-1][1].append(data)
        size = len(data) if not data.isspace() else 0
        self.chars[block] += size
        self.linked[block] += size if self._links else 0

    def evidence(self, block: int) -> list[str]:
        chars = self.chars[block]
        found = [f"tag:{self.tag[block]}", *[f"hint:{h}" for h in self.hints[block]]]
        if chars:
            found.append(f"linked:{round(2 * self.linked[block] / chars)}")
        if chars >= LONG_TEXT:
            found.append("long")
        return found


class MainTextModel:
    """Evidence weights and parent-child potentials, counted on labelled pages."""

    def __init__(self, pages: list[str], smoothing: float = 0.5, trust: float = 0.5):
        seen, total, pairs = (Counter(), Counter()), Counter(), Counter()
        for html in pages:
            tree, label = PageTree(html), [0]
            for block in range(1, len(tree.parent)):
                mark, above = tree.mark[block], label[tree.parent[block]]
                label.append(above if mark is None else int(mark))
                seen[label[block]].update(tree.evidence(block))
                total[label[block]] += 1
                pairs[above, label[block]] += 1
        rate = [{f: (seen[y][f] + smoothing) / (total[y] + 2 * smoothing) for f in seen[0] | seen[1]} for y in (0, 1)]
        # Evidence is partly explained by the parent already, so it counts for less than independent evidence would.
        self.weight = {f: trust * math.log(rate[1][f] / rate[0][f]) for f in rate[0]}
        self.child = [[(pairs[a, b] + smoothing) / (pairs[a, 0] + pairs[a, 1] + 2 * smoothing) for b in (0, 1)] for a in (0, 1)]

    def probabilities(self, tree: PageTree) -> list[float]:
        """Each block's probability of being main text, from one pass up the tree and one down."""
        n, child = len(tree.parent), self.child
        own = [math.exp(max(-30.0, min(30.0, sum(self.weight.get(f, 0.0) for f in tree.evidence(b))))) for b in range(n)]
        below = [[1 / (1 + x), x / (1 + x)] for x in own]
        below[0] = [1.0, 0.0]  # the page as a whole is not a text block
        up = [[1.0, 1.0] for _ in range(n)]
        for b in range(n - 1, 0, -1):  # children come after their parents
            no, yes = below[b]
            up[b] = [child[a][0] * no + child[a][1] * yes for a in (0, 1)]
            above = below[tree.parent[b]]
            above[0], above[1] = above[0] * up[b][0], above[1] * up[b][1]
            scale = above[0] + above[1]
            above[0], above[1] = above[0] / scale, above[1] / scale
        main = [0.0] * n
        belief = [[1.0, 0.0]] + [[0.0, 0.0]] * (n - 1)
        for b in range(1, n):
            above = belief[tree.parent[b]]
            rest = [above[a] / up[b][a] if up[b][a] else 0.0 for a in (0, 1)]  # what the parent knows without this child
            both = [below[b][y] * (rest[0] * child[0][y] + rest[1] * child[1][y]) for y in (0, 1)]
            scale = both[0] + both[1] or 1.0
            belief[b] = [both[0] / scale, both[1] / scale]
            main[b] = belief[b][1]
        return main

    def text(self, html: str) -> str:
        """The main text: blocks in page order joined by a space, white space within them made one space."""
        tree = PageTree(html)
        main = self.probabilities(tree)
        blocks = (" ".join("".join(parts).split()) for block, parts in tree.texts if main[block] >= MAIN_FROM)
        return " ".join(filter(None, blocks))


@functools.lru_cache(maxsize=1)
def trained_model() -> MainTextModel:
    """The model of the bundled pages, trained once in each Python worker."""
    return MainTextModel(PAGES)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with a column ``text``: the main text of the whole page, empty if there is none or ``html`` is null."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = trained_model()
        for batch in batches:
            yield batch.map(model.text)

    return pages.withColumn("text", extract(F.coalesce(F.col(html), F.lit(""))))
